"""Every job that SQL can state equals its DuckDB statement on the odd tables."""

import pytest

from compare import diff, duck, rows_of_duck, rows_of_spark
from cumulus.plans.reference_sql import reference_sql_texts
from jobs import job

SQL = reference_sql_texts()


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, odd, name):
    got = rows_of_spark(job(name)(spark, odd))
    want = rows_of_duck(duck(odd), SQL[name])
    only_spark, only_duck, counts = diff(got, want)
    assert counts == (0, 0), (only_spark, only_duck)


def test_every_sql_file_names_a_job():
    for name in SQL:
        assert callable(job(name))
