"""Restartable entry points that a scheduler calls once per day or year.

Each run executes its steps in order and records a marker per finished step
in the warehouse's run log.  After a stop, the next run skips finished steps
and redoes the interrupted one; every step replaces its own partition or
version, so redoing it gives the same tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.plans import actors as A
from cumulus.plans import web as W
from cumulus.plans.warehouse import Warehouse
from cumulus.session import new_run_dir

SUMMARY = "run string, step string, period string, rows bigint"


def _summary(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, SUMMARY)


def daily_run(spark: SparkSession, folder: str, wh: Warehouse, day: dt.date) -> DataFrame:
    """Update the three date lists and two metric arrays for ``day``.

    Missing earlier state is built by the matching backfill first, so the
    run also bootstraps an empty warehouse.  Returns one row per step with
    the stored row count of what it wrote.
    """
    key, yesterday = day.isoformat(), day - dt.timedelta(days=1)
    out = []
    for kind, (keys, list_col, table_name) in W.DATELISTS.items():
        table = getattr(wh, table_name)
        if not wh.step_done("daily", key, table_name):
            if day > W.HISTORY_START and not table.has_partition(date=yesterday.isoformat()):
                W.datelist_backfill_job(table, W._activity(kind, spark, folder, end=yesterday), keys, list_col, yesterday)
            W.datelist_step(table, W._activity(kind, spark, folder, start=day, end=day), keys, list_col, day)
            wh.mark_step("daily", key, table_name)
        out.append(("daily", table_name, key, table.read_partition(date=key).count()))
    for kind in ("user", "host"):
        keys, metric, table_name, daily_fn = W.METRICS[kind]
        table = getattr(wh, table_name)
        month = day.replace(day=1)
        if not wh.step_done("daily", key, table_name):
            stored = W.stored_days(table, metric)
            last = stored.get(yesterday.replace(day=1), 0)
            if last < yesterday.day:
                W.metric_array_backfill_job(
                    table, daily_fn(W.events_between(spark, folder, end=yesterday)), keys, metric, yesterday)
            W.metric_array_step(table, daily_fn(W.events_between(spark, folder, day, day)), keys, metric, day)
            wh.mark_step("daily", key, table_name)
        out.append(("daily", table_name, key,
                    table.read_partition(month_start=month.isoformat(), metric_name=metric).count()))
    return _summary(spark, out)


def yearly_run(spark: SparkSession, folder: str, wh: Warehouse, year: int) -> DataFrame:
    """Build snapshot ``year``, then extend the type-2 history through it."""
    facts = A.credits(spark, folder)
    key = str(year)
    out = []
    if not wh.step_done("yearly", key, "actors"):
        first = facts.agg(F.min("year")).first()[0]
        start_empty = first is None or year <= first
        if not start_empty:
            A.backfill_job(wh.actors, facts, year - 1)
        A.step_job(wh.actors, facts, year, start_empty=start_empty)
        wh.mark_step("yearly", key, "actors")
    out.append(("yearly", "actors", key, wh.actors.read_partition(current_year=year).count()))
    if not wh.step_done("yearly", key, "actors_history_scd"):
        history = wh.actors_history_scd
        if not history.exists() or history.read().agg(F.max("end_year")).first()[0] != year - 1:
            A.history_job(history, A.snapshots(facts, year - 1), year - 1)
        A.history_extend_job(history, wh.actors, year)
        wh.mark_step("yearly", key, "actors_history_scd")
    out.append(("yearly", "actors_history_scd", key, wh.actors_history_scd.read().count()))
    return _summary(spark, out)


def daily_activity_run(spark: SparkSession, folder: str, day: dt.date = W.DEFAULT_DAY,
                       warehouse: str | None = None) -> DataFrame:
    """Run the daily entry point for ``day`` into ``warehouse`` (a new one by default)."""
    wh = Warehouse(spark, warehouse or new_run_dir(spark, "daily_activity_run"))
    return daily_run(spark, folder, wh, day)


def yearly_actors_run(spark: SparkSession, folder: str, year: int = A.LAST_YEAR,
                      warehouse: str | None = None) -> DataFrame:
    """Run the yearly entry point for ``year`` into ``warehouse`` (a new one by default)."""
    wh = Warehouse(spark, warehouse or new_run_dir(spark, "yearly_actors_run"))
    return yearly_run(spark, folder, wh, year)
