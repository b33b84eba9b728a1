"""Keys found in data against a test of every set of columns."""

from itertools import combinations

import pytest
from pyspark.sql import functions as F

from cumulus.operators import checks
from cumulus.operators.checks import minimal_keys
from cumulus.plans.quality import MEASURES, candidate_keys
from cumulus.sources.readers import read_source
from cumulus.sources.schemas import SOURCES
from tables import write_tables


def every_minimal_key(rows, columns):
    rows, keys = set(rows), []
    for size in range(1, len(columns) + 1):
        for part in combinations(range(len(columns)), size):
            tells_apart = len({tuple(r[i] for i in part) for r in rows}) == len(rows)
            if rows and tells_apart and not any(set(k) <= set(part) for k in keys):
                keys.append(part)
    return {tuple(columns[i] for i in k) for k in keys}


@pytest.mark.parametrize("first_rows", [1, 4, 1000])
def test_minimal_keys_do_not_depend_on_the_rows_looked_at_first(spark, first_rows):
    columns = ["a", "b.c", "d", "e"]
    rows = [(i // 6, i % 6, "x " if i % 2 else "x", None if i % 5 else i) for i in range(36)]
    df = spark.createDataFrame(rows + rows[:7], "a int, `b.c` int, d string, e int")
    got = minimal_keys(df, columns, first_rows)
    assert set(got) == every_minimal_key(rows, columns) and len(got) == len(set(got))
    assert ("a", "b.c") in got


def test_few_sets_are_tested_on_the_whole_table(spark, monkeypatch):
    columns = list("abcdef")
    rows = [(i, i % 2, i % 3, i % 5, i % 7, None) for i in range(210)] + [(i, 0, 0, 0, 0, None) for i in range(210)]
    df = spark.createDataFrame(rows, "a int, b int, c int, d int, e int, f int")
    group, grouped = type(df).groupBy, []

    def counted(self, *by):
        grouped.append(by)
        return group(self, *by)

    monkeypatch.setattr(type(df), "groupBy", counted)
    assert set(minimal_keys(df, columns, first_rows=1)) == every_minimal_key(rows, columns)
    assert len(grouped) < 20  # of 63 sets


def test_equal_hashes_of_different_values_refute_nothing(spark, monkeypatch):
    real = checks._row_hash
    monkeypatch.setattr(checks, "_row_hash", lambda columns: real(columns) if len(columns) == 3 else F.lit(1))
    rows = [(i, i // 2, i % 2) for i in range(10)]
    df = spark.createDataFrame(rows, "a int, b int, c int")
    assert set(minimal_keys(df, ["a", "b", "c"], first_rows=1)) == every_minimal_key(rows, ["a", "b", "c"])


def test_source_tables_match_a_test_of_every_set(spark, odd):
    got = {(r.table_name, r.key_columns, r.num_columns) for r in candidate_keys(spark, odd).collect()}
    want = set()
    for name, schema in SOURCES.items():
        columns = [c for c in schema.names if c not in MEASURES.get(name, [])]
        rows = [tuple(r) for r in read_source(spark, odd, name).select(columns).collect()]
        want |= {(name, ",".join(k), len(k)) for k in every_minimal_key(rows, columns)}
    assert got == want


def test_empty_tables_have_no_keys(spark, tmp_path):
    assert candidate_keys(spark, write_tables(spark, tmp_path / "none")).count() == 0
