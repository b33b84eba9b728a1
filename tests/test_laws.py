"""Steps equal backfills, reruns and resumes change nothing, layout does not matter."""

import datetime as dt

from pyspark.sql import functions as F

from compare import rows_of_spark
from cumulus.functions.bits import day_bit
from cumulus.plans import actors, games, web
from cumulus.plans.warehouse import Warehouse

D = dt.date


def test_daily_steps_equal_backfill(spark, odd, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "steps"))
    activity = web.user_days(web.events_with_day(spark, odd))
    day = D(2023, 1, 1)
    while day <= D(2023, 1, 6):
        web.datelist_step(wh.users_cumulated, activity, ["user_id"], "dates_active", day)
        day += dt.timedelta(days=1)
    stepped = wh.users_cumulated.read()
    filled = web.user_datelist_backfill(spark, odd, through=D(2023, 1, 6),
                                        warehouse=str(tmp_path / "fill"))
    assert rows_of_spark(stepped) == rows_of_spark(filled)


def test_missing_previous_snapshot_is_an_error(spark, odd, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    activity = web.user_days(web.events_with_day(spark, odd))
    try:
        web.datelist_step(wh.users_cumulated, activity, ["user_id"], "dates_active", D(2023, 1, 5))
    except FileNotFoundError:
        return
    raise AssertionError("a missing previous snapshot must fail")


def test_backfill_resumes_with_the_same_rows(spark, odd, tmp_path):
    root = str(tmp_path / "resume")
    web.host_datelist_backfill(spark, odd, through=D(2023, 1, 20), warehouse=root)
    resumed = web.host_datelist_backfill(spark, odd, warehouse=root)
    fresh = web.host_datelist_backfill(spark, odd, warehouse=str(tmp_path / "fresh"))
    assert rows_of_spark(resumed) == rows_of_spark(fresh)


def test_metric_backfill_resumes_and_equals_daily_updates(spark, odd, tmp_path):
    root = str(tmp_path / "m")
    web.user_metric_array_backfill(spark, odd, through=D(2023, 1, 10), warehouse=root)
    resumed = web.user_metric_array_backfill(spark, odd, through=D(2023, 2, 3), warehouse=root)
    fresh = web.user_metric_array_backfill(spark, odd, through=D(2023, 2, 3),
                                           warehouse=str(tmp_path / "f"))
    assert rows_of_spark(resumed) == rows_of_spark(fresh)
    wh = Warehouse(spark, str(tmp_path / "daily"))
    daily = web.user_daily_hits(web.events_with_day(spark, odd))
    for d in range(1, 5):
        web.metric_array_step(wh.array_metrics, daily, ["user_id"], "site_hits", D(2023, 2, d))
    stepped = wh.array_metrics.read().where(F.col("month_start") == F.lit(D(2023, 2, 1)))
    filled = web.metric_arrays(spark, odd, "user", D(2023, 2, 4)).where(
        F.col("month_start") == F.lit(D(2023, 2, 1)))
    assert rows_of_spark(stepped) == rows_of_spark(filled)


def test_metric_upsert_leaves_other_months_untouched(spark, odd, tmp_path):
    root = str(tmp_path)
    web.user_metric_array_backfill(spark, odd, through=D(2023, 2, 27), warehouse=root)
    wh = Warehouse(spark, root)
    before = rows_of_spark(wh.array_metrics.read().where("month_start = DATE'2023-01-01'"))
    web.user_metric_array_day(spark, odd, D(2023, 2, 28), warehouse=root)
    after = rows_of_spark(wh.array_metrics.read().where("month_start = DATE'2023-01-01'"))
    assert before == after


def test_actor_steps_equal_backfill_and_resume(spark, odd, tmp_path):
    facts = actors.credits(spark, odd)
    first = facts.agg(F.min("year")).first()[0]
    wh = Warehouse(spark, str(tmp_path / "steps"))
    actors.step_job(wh.actors, facts, first, start_empty=True)
    for y in range(first + 1, first + 5):
        actors.step_job(wh.actors, facts, y)
    stepped = wh.actors.read()
    filled = actors.snapshots(facts, first + 4)
    assert rows_of_spark(stepped) == rows_of_spark(filled)
    root = str(tmp_path / "resume")
    actors.actors_backfill(spark, odd, through=1990, warehouse=root)
    resumed = actors.actors_backfill(spark, odd, warehouse=root)
    assert rows_of_spark(resumed) == rows_of_spark(actors.snapshots(facts))


def test_history_expands_back_to_snapshots(spark, odd):
    facts = actors.credits(spark, odd)
    runs = actors.actors_history_scd(spark, odd)
    expanded = runs.select("actorid", "quality_class", "is_active",
                           F.explode(F.sequence("start_year", "end_year")).alias("current_year"))
    snaps = actors.snapshots(facts, 2020).select("actorid", "quality_class", "is_active",
                                                 "current_year")
    assert rows_of_spark(expanded) == rows_of_spark(snaps)


def test_deduplication_is_idempotent_and_layout_free(spark, odd, tmp_path):
    once = games.game_details_dedup(spark, odd)
    from cumulus.operators.dedup import deduplicate
    from cumulus.operators.facts import GRAIN, best_line_order
    twice = deduplicate(once, GRAIN, best_line_order())
    shuffled = deduplicate(once.repartition(13), GRAIN, best_line_order())
    assert rows_of_spark(once) == rows_of_spark(twice) == rows_of_spark(shuffled)


def test_mask_decodes_to_window_dates(spark, odd):
    day = D(2023, 2, 14)
    masks = web.user_activity_bitmask(spark, odd, day)
    snap = web.user_datelist_backfill(spark, odd, day, latest_only=True)
    decoded = {}
    for r in masks.collect():
        decoded[r.user_id] = {day - dt.timedelta(days=i) for i, b in enumerate(r.datelist_bits)
                              if b == "1"}
    for r in snap.collect():
        want = {d for d in r.dates_active if 0 <= (day - d).days <= 30}
        assert decoded[r.user_id] == want
    bits = spark.range(1).select(day_bit(F.lit(day), day).alias("b")).first().b
    assert bits == 2 ** 31


def test_active_counts_agree_with_masks(spark, odd):
    day = D(2023, 2, 10)
    counts = {r.day: r for r in web.active_user_counts(spark, odd).collect()}
    mau = web.user_activity_bitmask(spark, odd, day).where("dim_monthly_active").count()
    assert counts[day].mau == mau
    assert all(r.dau <= r.wau <= r.mau for r in counts.values())
