"""Stored-table jobs after a rerun, a stop or a gap, and tables kept as folders."""

import datetime as dt

import pytest

from compare import rows_of_spark
from cumulus.operators.graph import linked_components
from cumulus.plans import actors, league_graph, runs, web
from cumulus.plans.warehouse import Warehouse, dates_present
from cumulus.streaming import web_streams
from tables import write_tables

D = dt.date


def test_datelist_backfill_fills_holes(spark, odd, tmp_path):
    root, table = str(tmp_path), Warehouse(spark, str(tmp_path)).host_activity_datelist
    full = rows_of_spark(web.host_datelist_backfill(spark, odd, D(2023, 1, 10)))
    for day in ("2023-01-01", "2023-01-06"):
        table.write(web.host_datelist_backfill(spark, odd, D(2023, 1, 6)).where(f"date = '{day}'"))
    assert rows_of_spark(web.host_datelist_backfill(spark, odd, D(2023, 1, 10), warehouse=root)) == full
    assert len(dates_present(table)) == 10


def test_day_step_needs_the_day_before(spark, odd, tmp_path):
    with pytest.raises(FileNotFoundError):
        web.user_datelist_day(spark, odd, D(2023, 1, 9), warehouse=str(tmp_path))


def test_metric_arrays_never_shrink(spark, odd, tmp_path):
    root, table = str(tmp_path), Warehouse(spark, str(tmp_path)).array_metrics
    web.user_metric_array_backfill(spark, odd, D(2023, 1, 31), warehouse=root)
    before = rows_of_spark(table.read())
    again = web.user_metric_array_day(spark, odd, D(2023, 1, 15), warehouse=root)
    assert rows_of_spark(again) == rows_of_spark(web.user_metric_array_day(spark, odd, D(2023, 1, 15)))
    web.user_metric_array_backfill(spark, odd, D(2023, 1, 20), warehouse=root)
    assert rows_of_spark(table.read()) == before


def test_daily_runs_with_a_skipped_day_equal_the_backfill(spark, odd, tmp_path):
    root, wh = str(tmp_path), Warehouse(spark, str(tmp_path))
    for day in (D(2023, 1, 30), D(2023, 2, 1), D(2023, 2, 2)):
        runs.daily_activity_run(spark, odd, day, warehouse=root)
    want = web.user_metric_array_backfill(spark, odd, D(2023, 2, 2))
    assert rows_of_spark(wh.array_metrics.read()) == rows_of_spark(want)
    want = web.user_datelist_backfill(spark, odd, D(2023, 2, 2))
    assert rows_of_spark(wh.users_cumulated.read()) == rows_of_spark(want)


def test_altered_slot_is_reported(spark, odd, tmp_path):
    root, table = str(tmp_path), Warehouse(spark, str(tmp_path)).array_metrics
    rows = web.user_metric_array_backfill(spark, odd).collect()
    assert web.metric_array_reconcile(spark, odd).count() == 0
    bad = rows[0].asDict()
    bad["metric_array"] = [bad["metric_array"][0] + 5, *bad["metric_array"][1:]]
    table.write(spark.createDataFrame([bad, *[r.asDict() for r in rows[1:]]], table.schema))
    found = web.metric_array_reconcile(spark, odd, warehouse=root).collect()
    assert [(r["user_id"], r["array_value"] - r["direct_value"]) for r in found] == [(bad["user_id"], 5)]


def test_visitor_arrays_equal_daily_visitors(spark, odd):
    got = {(r["host"], r["month_start"] + dt.timedelta(days=i)): v
           for r in web.host_visitor_metric_array(spark, odd).collect() for i, v in enumerate(r["metric_array"]) if v}
    want = {(r["host"], r["day"]): r["visitors"] for r in web.host_daily_visitors(spark, odd).collect()}
    assert got == want


def test_actor_history_rerun_and_gap(spark, odd, tmp_path):
    root = str(tmp_path)
    once = rows_of_spark(actors.actors_scd_incremental(spark, odd, 2010, warehouse=root))
    assert rows_of_spark(actors.actors_scd_incremental(spark, odd, 2010, warehouse=root)) == once
    assert once == rows_of_spark(actors.actors_history_scd(spark, odd, 2010))
    with pytest.raises(ValueError):
        actors.actors_scd_incremental(spark, odd, 2015, warehouse=root)


def test_year_before_any_credit_is_empty(spark, data_root):
    assert actors.actors_year_step(spark, f"{data_root}/sf0.001", 1971).count() == 0


def test_vertices_of_one_type(spark, odd, tmp_path):
    league_graph.team_vertices(spark, odd, warehouse=str(tmp_path))
    games = league_graph.game_vertices(spark, odd, warehouse=str(tmp_path))
    assert {r["type"] for r in games.select("type").distinct().collect()} == {"game"}


def test_long_chain_is_one_component(spark):
    links = spark.range(300).selectExpr("id as a", "id + 1 as b")
    got = linked_components(links, "a", "b")
    assert got.count() == 301 and got.where("component_id != 0").count() == 0


def test_stream_of_a_folder_table(spark, odd, tmp_path):
    events = spark.read.parquet(f"{odd}/web_events.parquet")
    events.repartition(3).write.parquet(f"{tmp_path}/t/web_events.parquet")
    got = web_streams.stream_web_events_dedup(spark, f"{tmp_path}/t", root=f"{tmp_path}/r")
    assert got.count() == web_streams.stream_web_events_dedup(spark, odd, root=f"{tmp_path}/q").count() > 0


def test_yearly_run_equals_the_backfill_and_its_history(spark, tmp_path):
    # Made-up film credits with a year without films.
    films = [("A", "a", f"film {y}", y, 10, rating, f"f{y}") for y, rating in ((2000, 8.5), (2001, 8.2), (2003, 5.0))]
    folder = write_tables(spark, tmp_path / "in", actor_films=films)
    root = str(tmp_path / "wh")
    for year in (2002, 2003, 2003):
        runs.yearly_actors_run(spark, folder, year, warehouse=root)
    wh = Warehouse(spark, root)
    got = sorted((r.start_year, r.end_year, r.quality_class, r.is_active) for r in wh.actors_history_scd.read().collect())
    assert got == [(2000, 2001, "star", True), (2002, 2002, "star", False), (2003, 2003, "bad", True)]
    assert sorted((r.current_year, len(r.films)) for r in wh.actors.read().collect()) == [(2000, 1), (2001, 2), (2002, 2), (2003, 3)]
