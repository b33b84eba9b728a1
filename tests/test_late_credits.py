"""Late film credits against building the snapshots and the history from all credits."""

import random

import pytest
from pyspark.sql import functions as F

from cumulus.plans.late import apply_late_credits, correct_snapshots, store_actors
from cumulus.plans.warehouse import Warehouse
from cumulus.sources.schemas import ACTOR_FILMS
from cumulus.tables import PartitionedTable, VersionedTable
from test_late import files


def made_up_credits():
    """Actors with ratings that change class, one with late credits only, one without any, one credit too late."""
    r = random.Random(8)
    rows = [(f"Actor {a}", f"a{a}", f"F{i}", r.randrange(1990, 2000), i, r.choice([None, 5.0, 6.5, 7.5, 9.0]), f"f{i}")
            for i in range(40) for a in r.sample(range(5), 2)]
    late = [x for x in rows if x[4] % 4 == 0 and x[3] > 1993 and x[1] != "a3"]
    return [x for x in rows if x not in late], late + [
        ("New", "new", "N", 1995, 1, 8.5, "n1"), ("Future", "future", "Z", 2005, 1, 8.5, "z1"),
        ("Renamed", "a1", "R", 1999, 1, None, "r1"), ("Nobody", None, "Q", 1999, 1, 3.0, "q1")]


def content(wh):
    return [sorted(map(str, table.read().collect())) for table in (wh.actors, wh.actors_history_scd)]


def runs(wh):
    return {(r.actorid, r.start_year, r.end_year, r.quality_class, r.is_active) for r in wh.actors_history_scd.read().collect()}


def test_equals_backfill_resumes_and_repeats(spark, tmp_path, monkeypatch):
    early, late = made_up_credits()
    known = [x for x in early + late if x[1] is not None]
    early, late, known = (spark.createDataFrame(x, ACTOR_FILMS) for x in (early, late, known))
    whole = Warehouse(spark, str(tmp_path / "whole"))
    store_actors(whole, known, 2001, 2000)
    wh = Warehouse(spark, str(tmp_path / "wh"))
    store_actors(wh, early, 2001, 2000)
    before, untouched = runs(wh), files(wh, "actors", "current_year=1993")
    assert content(wh) != content(whole)

    # A stop after the snapshots and the planned changes, before the history is replaced.
    with monkeypatch.context() as m:
        m.setattr(VersionedTable, "replace", lambda *_: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError):
            apply_late_credits(wh, late, early, 2001, 2000)
    with pytest.raises(RuntimeError):
        apply_late_credits(wh, late.limit(1), early, 2001, 2000)
    changes = apply_late_credits(wh, late, early, 2001, 2000).collect()
    assert content(wh) == content(whole)
    assert files(wh, "actors", "current_year=1993") == untouched

    side = lambda name: {(r.actorid, r.start_year, r.end_year, r.quality_class, r.is_active) for r in changes if r.change == name}
    assert side("removed") == before - runs(wh) and side("added") == runs(wh) - before
    assert {r.actorid for r in changes} <= {"a0", "a1", "a2", "a4", "new"}
    stored = files(wh, "actors", "current_year=1999")
    assert sorted(apply_late_credits(wh, late, early, 2001, 2000).collect(), key=str) == sorted(changes, key=str)
    assert files(wh, "actors", "current_year=1999") == stored and content(wh) == content(whole)


def test_no_late_credits_and_no_early_ones(spark, tmp_path):
    early, late = made_up_credits()
    early, none = spark.createDataFrame(early, ACTOR_FILMS), spark.createDataFrame([], ACTOR_FILMS)
    wh = Warehouse(spark, str(tmp_path / "a"))
    store_actors(wh, early, 2001, 2000)
    before = content(wh)
    assert apply_late_credits(wh, none, early, 2001, 2000).count() == 0 and content(wh) == before
    first = Warehouse(spark, str(tmp_path / "b"))
    store_actors(first, none, 2001, 2000)
    apply_late_credits(first, early, none, 2001, 2000)
    assert content(first) == before


def test_stored_snapshots_are_not_shuffled_to_find_late_actors(spark, tmp_path, monkeypatch):
    early, late = (spark.createDataFrame(x, ACTOR_FILMS) for x in made_up_credits())
    wh, whole = Warehouse(spark, str(tmp_path / "wh")), Warehouse(spark, str(tmp_path / "whole"))
    store_actors(wh, early, 2001, 2000)
    store_actors(whole, early.unionByName(late).where("actorid is not null"), 2001, 2000)
    first_late = late.where("actorid is not null and year <= 2001").groupBy("actorid").agg(F.min("year").alias("first_year"))
    plans, write = [], PartitionedTable.write

    def seen(table, df, *args, **kwargs):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        write(table, df, *args, **kwargs)

    monkeypatch.setattr(PartitionedTable, "write", seen)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as for tables that are too large to be sent around
    try:
        assert correct_snapshots(wh.actors, whole.actors.read(), first_late)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert len(plans) == 1 and "SortMergeJoin" not in plans[0]
    assert content(wh)[0] == content(whole)[0]
