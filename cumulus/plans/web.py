"""Web-event models: activity date lists, bitmasks, active-user counts,
retention, monthly hit arrays and visitor counts.

Every job reads ``web_events`` (and ``devices``) from a folder, derives a
request's day from its local event time, and either returns a DataFrame or
writes a stored table under a warehouse folder and returns what it wrote.
"""

from __future__ import annotations

import calendar
import datetime as dt
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.functions.time import event_day, local_day_range, local_timestamp
from cumulus.operators.activity import (
    active_days_per_key,
    backfill_datelist,
    cohort_retention,
    cumulate_datelist,
    datelist_bitmask,
    daily_activity,
    growth_accounting,
    last_source,
    path_steps,
    rolling_active_counts,
    sessions,
    snapshots_on,
)
from cumulus.operators.metrics import (
    array_length_profile,
    backfill_metric_array,
    daily_counts,
    sum_metric_arrays,
    unnest_metric_array,
    update_metric_array,
)
from cumulus.plans.warehouse import Warehouse, dates_present, read_date_partition
from cumulus.session import new_run_dir
from cumulus.sources.readers import read_source
from cumulus.tables import PartitionedTable, assert_keys

HISTORY_START = dt.date(2023, 1, 1)
SPAN_END = dt.date(2023, 2, 28)
DEFAULT_DAY = dt.date(2023, 1, 31)
KEYS_PER_FILE = 250_000
USER_HITS = "site_hits"
HOST_HITS = "num_host_hits"
HOST_VISITORS = "num_visitors"


# -- inputs -------------------------------------------------------------------
def events_with_day(spark: SparkSession, folder: str) -> DataFrame:
    """``web_events`` plus ``day``; NULL when the event time cannot be read."""
    ev = read_source(spark, folder, "web_events")
    return ev.withColumn("day", event_day("event_time"))


def events_between(
    spark: SparkSession, folder: str, start: dt.date | None = None, end: dt.date | None = None
) -> DataFrame:
    """:func:`events_with_day` limited to days in ``[start, end]``.

    The range is also stated on the raw event-time text, which the Parquet
    scan can use to skip row groups; the exact test on ``day`` follows.
    """
    ev = read_source(spark, folder, "web_events").where(local_day_range("event_time", start, end))
    ev = ev.withColumn("day", event_day("event_time"))
    cond = F.col("day").isNotNull()
    if start is not None:
        cond = cond & (F.col("day") >= F.lit(start))
    if end is not None:
        cond = cond & (F.col("day") <= F.lit(end))
    return ev.where(cond)


def active_rows(events: DataFrame, keys: list[str], start: dt.date = HISTORY_START) -> DataFrame:
    """``(keys, day)`` of every request since ``start`` with a readable day and
    no NULL key part.  Repeats stay: the consumers reduce them in their own
    shuffle (with map-side partial aggregation) instead of a separate one.
    """
    cond = F.col("day") >= F.lit(start)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return events.where(cond).select(*keys, "day")


def user_days(events: DataFrame, start: dt.date = HISTORY_START) -> DataFrame:
    """(user_id, day) of signed-in requests since ``start``, one per request."""
    return active_rows(events, ["user_id"], start)


def user_device_days(
    events: DataFrame, devices: DataFrame, listed: str = "browser_type", start: dt.date = HISTORY_START
) -> DataFrame:
    """(user_id, ``listed``, day) through the device listing, by default per browser.

    Requests are reduced to distinct (user, device, day) before the join, so a
    hot user or device costs one row per day; a device listed with several
    values counts for each; unknown devices and NULL values drop out.
    Two devices of one user with the same value give repeated rows, which
    the consumers reduce.
    """
    ev = daily_activity(events.where(F.col("day") >= F.lit(start)), ["user_id", "device_id"])
    dv = devices.where(
        F.col("device_id").isNotNull() & F.col(listed).isNotNull()
    ).select("device_id", listed).distinct()
    return ev.join(dv, "device_id").select("user_id", listed, "day")


def host_days(events: DataFrame, start: dt.date = HISTORY_START) -> DataFrame:
    """(host, day) of all requests, anonymous ones included, one per request."""
    return active_rows(events, ["host"], start)


def user_daily_hits(events: DataFrame) -> DataFrame:
    """(user_id, day, value): signed-in requests per day, repeats counted."""
    return daily_counts(events.where(F.col("user_id").isNotNull()), ["user_id"])


def deduplicated_signed_in(events: DataFrame) -> DataFrame:
    """Signed-in requests with repeats of (user, device, event time) removed.

    A hash aggregation on the key keeps one host per key (the least, so the
    result does not depend on order) and pre-aggregates before the shuffle.
    """
    return (
        events.where(F.col("user_id").isNotNull())
        .groupBy("user_id", "device_id", "event_time", "day")
        .agg(F.min("host").alias("host"))
    )


def host_daily_hits(events: DataFrame) -> DataFrame:
    """(host, day, value): deduplicated signed-in requests per host and day."""
    return daily_counts(deduplicated_signed_in(events), ["host"])


def host_visitors_per_day(events: DataFrame) -> DataFrame:
    """(host, day, value): distinct signed-in users per host and day."""
    users = events.where(F.col("user_id").isNotNull()).select("host", "day", "user_id").distinct()
    return daily_counts(users, ["host"])


# -- date lists ---------------------------------------------------------------
DATELISTS = {
    "user": (["user_id"], "dates_active", "users_cumulated"),
    "user_browser": (["user_id", "browser_type"], "device_activity_datelist",
                     "user_devices_cumulated"),
    "user_device_type": (["user_id", "device_type"], "device_activity_datelist",
                         "user_device_types_cumulated"),
    "host": (["host"], "host_activity_datelist", "host_activity_datelist"),
}


def activity_rows(kind: str, events: DataFrame, devices: DataFrame) -> DataFrame:
    """``(keys, day)`` rows of a date list, repeats allowed."""
    if kind == "user":
        return user_days(events)
    if kind in ("user_browser", "user_device_type"):
        return user_device_days(events, devices, DATELISTS[kind][0][1])
    return host_days(events)


def _activity(kind: str, spark: SparkSession, folder: str,
              end: dt.date | None = None, start: dt.date = HISTORY_START) -> DataFrame:
    return activity_rows(kind, events_between(spark, folder, start, end), read_source(spark, folder, "devices"))


def datelist_step(
    table: PartitionedTable,
    activity: DataFrame,
    keys: list[str],
    list_col: str,
    day: dt.date,
    history_start: dt.date = HISTORY_START,
) -> DataFrame:
    """Write snapshot ``day`` from stored snapshot ``day - 1`` and that day's activity.

    A missing previous snapshot is an error unless ``day`` is the first day
    of history.  The written partition replaces an earlier run of ``day``.
    """
    prev_day = day - dt.timedelta(days=1)
    if table.has_partition(date=prev_day.isoformat()):
        previous = read_date_partition(table, prev_day)
    elif day == history_start:
        previous = None
    else:
        raise FileNotFoundError(f"snapshot {prev_day} missing in {table.path}")
    today = activity.where(F.col("day") == F.lit(day)).select(*keys)
    table.write(cumulate_datelist(previous, today, keys, day, list_col), periods=[{"date": day}])
    return read_date_partition(table, day)


@contextmanager
def kept(df: DataFrame) -> Iterator[DataFrame]:
    """``df`` kept by the executors while it is used several times."""
    df = df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def write_snapshots(
    table: PartitionedTable, per_key: DataFrame, keys: list[str], list_col: str, dates: list[dt.date]
) -> None:
    """Store the snapshots of ``dates`` from persisted :func:`active_days_per_key` rows.

    A key that has one row there has one in each snapshot, so keys are checked
    on these rows.  Dates before the first active day are stored without rows.
    """
    assert_keys(per_key, keys, table.path)
    n, first = per_key.agg(F.count(F.lit(1)), F.min("_first")).first()
    busy = [d for d in dates if n and d >= first]
    if busy:
        table.write_checked(snapshots_on(per_key.coalesce(-(-n // KEYS_PER_FILE)), keys, busy, list_col))
    for d in dates[:len(dates) - len(busy)]:
        table.write_empty(date=d)


def datelist_backfill_job(
    table: PartitionedTable,
    activity: DataFrame,
    keys: list[str],
    list_col: str,
    through: dt.date,
    history_start: dt.date = HISTORY_START,
) -> None:
    """Write every snapshot through ``through`` from the first day that is missing.

    A stop can leave holes between stored days, so resuming at the first one
    gives the same table as an unbroken run.
    """
    done = set(dates_present(table))
    start = history_start
    while start in done:
        start += dt.timedelta(days=1)
    if start <= through:
        days = [start + dt.timedelta(days=i) for i in range((through - start).days + 1)]
        with kept(active_days_per_key(activity, keys, through)) as per_key:
            write_snapshots(table, per_key, keys, list_col, days)


def _warehouse(spark: SparkSession, name: str, warehouse: str | None) -> Warehouse:
    return Warehouse(spark, warehouse or new_run_dir(spark, name))


def _datelist_day(kind: str, spark, folder, day, warehouse):
    keys, list_col, table_name = DATELISTS[kind]
    wh = _warehouse(spark, f"{kind}_datelist_day", warehouse)
    table = getattr(wh, table_name)
    if warehouse is None and day > HISTORY_START:
        before = day - dt.timedelta(days=1)
        earlier = _activity(kind, spark, folder, end=before)
        table.write(backfill_datelist(earlier, keys, before, list_col, latest_only=True), periods=[{"date": before}])
    today = _activity(kind, spark, folder, start=day, end=day)
    return datelist_step(table, today, keys, list_col, day)


def _datelist_backfill(kind: str, spark, folder, through, latest_only, warehouse):
    keys, list_col, table_name = DATELISTS[kind]
    activity = _activity(kind, spark, folder, end=through)
    if latest_only:
        return backfill_datelist(activity, keys, through, list_col, latest_only=True)
    wh = _warehouse(spark, f"{kind}_datelist_backfill", warehouse)
    table = getattr(wh, table_name)
    datelist_backfill_job(table, activity, keys, list_col, through)
    return table.read().where(F.col("date") <= F.lit(through))


def user_datelist_day(spark: SparkSession, folder: str, day: dt.date = DEFAULT_DAY,
                      warehouse: str | None = None) -> DataFrame:
    """Store and return snapshot ``day`` of each user's active dates."""
    return _datelist_day("user", spark, folder, day, warehouse)


def user_browser_datelist_day(spark: SparkSession, folder: str, day: dt.date = DEFAULT_DAY,
                              warehouse: str | None = None) -> DataFrame:
    """Store and return snapshot ``day`` of each user and browser's active dates."""
    return _datelist_day("user_browser", spark, folder, day, warehouse)


def user_device_type_datelist_day(spark: SparkSession, folder: str, day: dt.date = DEFAULT_DAY,
                                  warehouse: str | None = None) -> DataFrame:
    """Store and return the (user, device type) date-list snapshot of ``day``."""
    return _datelist_day("user_device_type", spark, folder, day, warehouse)


def host_datelist_day(spark: SparkSession, folder: str, day: dt.date = DEFAULT_DAY,
                      warehouse: str | None = None) -> DataFrame:
    """Store and return snapshot ``day`` of each host's active dates."""
    return _datelist_day("host", spark, folder, day, warehouse)


def user_datelist_backfill(spark: SparkSession, folder: str, through: dt.date = SPAN_END,
                           latest_only: bool = False, warehouse: str | None = None) -> DataFrame:
    """Every daily user snapshot through ``through`` (or only the last)."""
    return _datelist_backfill("user", spark, folder, through, latest_only, warehouse)


def user_browser_datelist_backfill(spark: SparkSession, folder: str,
                                   through: dt.date = SPAN_END, latest_only: bool = False,
                                   warehouse: str | None = None) -> DataFrame:
    """Every daily user-and-browser snapshot through ``through`` (or only the last)."""
    return _datelist_backfill("user_browser", spark, folder, through, latest_only, warehouse)


def host_datelist_backfill(spark: SparkSession, folder: str, through: dt.date = SPAN_END,
                           latest_only: bool = False, warehouse: str | None = None) -> DataFrame:
    """Every daily host snapshot through ``through`` (or only the last)."""
    return _datelist_backfill("host", spark, folder, through, latest_only, warehouse)


# -- bitmasks and counts ------------------------------------------------------
def user_activity_bitmask(spark: SparkSession, folder: str,
                          day: dt.date = DEFAULT_DAY) -> DataFrame:
    """Each user's last 31 days as a 32-bit mask, newest day most significant."""
    snap = user_datelist_backfill(spark, folder, day, latest_only=True)
    return datelist_bitmask(snap, ["user_id"], "dates_active", day)


def user_browser_bitmask(spark: SparkSession, folder: str,
                         day: dt.date = DEFAULT_DAY) -> DataFrame:
    """Each user and browser's last 31 days as a 32-bit mask."""
    snap = user_browser_datelist_backfill(spark, folder, day, latest_only=True)
    return datelist_bitmask(snap, ["user_id", "browser_type"], "device_activity_datelist", day)


def active_user_counts(spark: SparkSession, folder: str, start: dt.date = HISTORY_START,
                       end: dt.date = SPAN_END) -> DataFrame:
    """Daily, weekly (7-day) and monthly (31-day) active users per day."""
    days = user_days(events_between(spark, folder, start, end), start)
    return rolling_active_counts(days, "user_id", start, end, {"dau": 1, "wau": 7, "mau": 31})


def user_retention_by_cohort(spark: SparkSession, folder: str, start: dt.date = HISTORY_START,
                             end: dt.date = SPAN_END) -> DataFrame:
    """Users per first-active day and how many are active each later day."""
    days = user_days(events_between(spark, folder, start, end), start)
    return cohort_retention(days, "user_id", start, end)


def user_growth_accounting(spark: SparkSession, folder: str, start: dt.date = HISTORY_START,
                           end: dt.date = SPAN_END) -> DataFrame:
    """New, retained, resurrected, churned and stale users of every day."""
    days = user_days(events_between(spark, folder, start, end), start)
    return growth_accounting(days, "user_id", start, end)


def user_sessions(spark: SparkSession, folder: str,
                  gap: dt.timedelta = dt.timedelta(minutes=30)) -> DataFrame:
    """Each user's visits: requests with no pause longer than ``gap`` between them."""
    events = read_source(spark, folder, "web_events").withColumn("time", local_timestamp("event_time"))
    signed_in = events.where(F.col("user_id").isNotNull() & F.col("time").isNotNull())
    requests = signed_in.groupBy("user_id", "time", "device_id").agg(F.collect_set("host").alias("hosts"))
    return sessions(requests, "user_id", "time", "hosts", gap)


def requested_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Signed-in requests with their local ``time`` and ``page``, the first part of the path."""
    page = F.regexp_extract("url", r"^/([^/?&#]*)", 1)
    return read_source(spark, folder, "web_events").select(
        "user_id", "referrer", local_timestamp("event_time").alias("time"),
        F.when(F.col("url").startswith("/"), page).alias("page")).where("user_id is not null and time is not null")


def user_path_steps(spark: SparkSession, folder: str, pages: tuple[str, ...] = ("pricing", "signup", "checkout"),
                    limit: dt.timedelta = dt.timedelta(days=7)) -> DataFrame:
    """When each user first reached each page of a path, at most ``limit`` after the page before."""
    return path_steps(requested_pages(spark, folder), "user_id", "time", "page", pages, limit)


def checkout_sources(spark: SparkSession, folder: str, page: str = "checkout",
                     window: dt.timedelta = dt.timedelta(days=30)) -> DataFrame:
    """Checkouts and their users per day and outside site that last sent the user."""
    site = F.regexp_extract("referrer", r"^.*?://([^/?#]*)", 1)
    requests = requested_pages(spark, folder).select(
        "user_id", "time", F.coalesce(F.col("page") == page, F.lit(False)).alias("goal"),
        F.when(site != "", site).alias("site"))
    own = read_source(spark, folder, "web_events").select(F.col("host").alias("site"), F.lit(True).alias("_own")).distinct()
    requests = requests.join(own, "site", "left").withColumn("source", F.when(F.col("_own").isNull(), F.col("site")))
    return last_source(requests, "user_id", "time", "source", "goal", window).groupBy(
        F.col("time").cast("date").alias("day"), F.coalesce("source", F.lit("(direct)")).alias("source")
    ).agg(F.count(F.lit(1)).alias("checkouts"), F.countDistinct("user_id").alias("users"))


# -- monthly hit arrays -------------------------------------------------------
METRICS = {
    "user": (["user_id"], USER_HITS, "array_metrics", user_daily_hits),
    "host": (["host"], HOST_HITS, "host_activity_reduced", host_daily_hits),
    "visitor": (["host"], HOST_VISITORS, "host_activity_reduced", host_visitors_per_day),
}


def metric_array_step(
    table: PartitionedTable,
    daily: DataFrame,
    keys: list[str],
    metric_name: str,
    day: dt.date,
) -> DataFrame:
    """Upsert ``day``'s values into the month's arrays; returns the month's rows.

    Reads only the partition of month(day) and ``metric_name``; other months
    and metrics stay untouched.  Repeated update keys fail the key check.
    """
    month = dt.date(day.year, day.month, 1)
    part = {"month_start": month.isoformat(), "metric_name": metric_name}
    existing = table.read_partition(**part) if table.has_partition(**part) else None
    todays = daily.where(F.col("day") == F.lit(day)).select(*keys, "value")
    table.write(update_metric_array(existing, todays, keys, metric_name, day), periods=[part])
    return table.read_partition(**part)


def stored_days(table: PartitionedTable, metric_name: str, month: dt.date | None = None) -> dict[dt.date, int]:
    """Days that the stored arrays of a metric hold, by month or for one month only."""
    rows = table.read().where(F.col("metric_name") == metric_name)
    if month is not None:
        rows = rows.where(F.col("month_start") == F.lit(month))
    rows = rows.groupBy("month_start").agg(F.min(F.size("metric_array")).alias("days"))
    return {r["month_start"]: r["days"] for r in rows.collect()}


def metric_array_backfill_job(
    table: PartitionedTable,
    daily: DataFrame,
    keys: list[str],
    metric_name: str,
    through: dt.date,
) -> None:
    """Write every month through ``through`` whose arrays of this metric end too early.

    Complete months are kept as they are, so no stored array gets shorter.
    """
    def ends(month: dt.date) -> int:
        this = (month.year, month.month) == (through.year, through.month)
        return through.day if this else calendar.monthrange(month.year, month.month)[1]

    complete = [m for m, n in stored_days(table, metric_name).items() if n >= ends(m)]
    open_days = daily.where(~F.trunc("day", "month").isin(complete)) if complete else daily
    table.write(backfill_metric_array(open_days, keys, metric_name, through))


def arrays_through(table: PartitionedTable, metric_name: str, through: dt.date,
                   since: dt.date | None = None) -> DataFrame:
    """Stored arrays of a metric as they stood on ``through``; later slots are left out."""
    month = dt.date(through.year, through.month, 1)
    rows = table.read().where((F.col("metric_name") == metric_name) & (F.col("month_start") <= F.lit(month)))
    if since is not None:
        rows = rows.where(F.col("month_start") >= F.lit(since))
    cut = F.when(F.col("month_start") == F.lit(month), F.slice("metric_array", 1, through.day)).otherwise(
        F.col("metric_array"))
    return rows.withColumn("metric_array", cut).where(F.exists("metric_array", lambda x: x > 0))


def _metric_day(kind, spark, folder, day, warehouse):
    keys, metric, table_name, daily_fn = METRICS[kind]
    wh = _warehouse(spark, f"{kind}_metric_array_day", warehouse)
    table = getattr(wh, table_name)
    month = day.replace(day=1)
    before = day - dt.timedelta(days=1)
    # Days that the stored arrays of this month lack are filled in first.
    if day.day > 1 and stored_days(table, metric, month).get(month, 0) < before.day:
        metric_array_backfill_job(table, daily_fn(events_between(spark, folder, month, before)),
                                  keys, metric, before)
    today = daily_fn(events_between(spark, folder, start=day, end=day))
    metric_array_step(table, today, keys, metric, day)
    return arrays_through(table, metric, day, since=month)


def metric_arrays(spark: SparkSession, folder: str, kind: str,
                  through: dt.date = SPAN_END) -> DataFrame:
    """Monthly arrays built in memory, for reports that read them."""
    keys, metric, _, daily_fn = METRICS[kind]
    daily = daily_fn(events_between(spark, folder, end=through))
    return backfill_metric_array(daily, keys, metric, through)


def _metric_backfill(kind, spark, folder, through, warehouse):
    keys, metric, table_name, daily_fn = METRICS[kind]
    wh = _warehouse(spark, f"{kind}_metric_array_backfill", warehouse)
    table = getattr(wh, table_name)
    metric_array_backfill_job(table, daily_fn(events_between(spark, folder, end=through)), keys,
                              metric, through)
    return arrays_through(table, metric, through)


def user_metric_array_day(spark: SparkSession, folder: str, day: dt.date = DEFAULT_DAY,
                          warehouse: str | None = None) -> DataFrame:
    """Upsert one day's per-user hits; returns the month's arrays."""
    return _metric_day("user", spark, folder, day, warehouse)


def host_metric_array_day(spark: SparkSession, folder: str, day: dt.date = DEFAULT_DAY,
                          warehouse: str | None = None) -> DataFrame:
    """Upsert one day's per-host hits; returns the month's arrays."""
    return _metric_day("host", spark, folder, day, warehouse)


def user_metric_array_backfill(spark: SparkSession, folder: str, through: dt.date = SPAN_END,
                               warehouse: str | None = None) -> DataFrame:
    """Store whole months of per-user daily-hits arrays through ``through``."""
    return _metric_backfill("user", spark, folder, through, warehouse)


def host_metric_array_backfill(spark: SparkSession, folder: str, through: dt.date = SPAN_END,
                               warehouse: str | None = None) -> DataFrame:
    """Store whole months of per-host daily-hits arrays through ``through``."""
    return _metric_backfill("host", spark, folder, through, warehouse)


def host_visitor_metric_array(spark: SparkSession, folder: str, through: dt.date = SPAN_END,
                              warehouse: str | None = None) -> DataFrame:
    """Store monthly arrays of distinct signed-in visitors per host beside the hit arrays."""
    return _metric_backfill("visitor", spark, folder, through, warehouse)


def metric_array_length_profile(spark: SparkSession, folder: str,
                                through: dt.date = SPAN_END) -> DataFrame:
    """Rows per array length, month and metric over user and host arrays."""
    arrays = metric_arrays(spark, folder, "user", through).select(
        "month_start", "metric_name", "metric_array"
    ).unionByName(
        metric_arrays(spark, folder, "host", through).select(
            "month_start", "metric_name", "metric_array")
    )
    return array_length_profile(arrays)


def metric_array_slot_sums(spark: SparkSession, folder: str,
                           through: dt.date = SPAN_END) -> DataFrame:
    """Per metric and month, the element-wise sum of all user arrays."""
    return sum_metric_arrays(metric_arrays(spark, folder, "user", through))


def metric_array_daily_totals(spark: SparkSession, folder: str,
                              through: dt.date = SPAN_END) -> DataFrame:
    """The summed user arrays back as one row per metric and day."""
    return unnest_metric_array(metric_array_slot_sums(spark, folder, through))


def metric_array_reconcile(spark: SparkSession, folder: str, start: dt.date = HISTORY_START,
                           end: dt.date = SPAN_END, warehouse: str | None = None) -> DataFrame:
    """User-days where the stored array slot and a direct count differ.

    Reads the stored arrays of ``warehouse``; without one, they are built first.
    """
    if warehouse is None:
        warehouse = new_run_dir(spark, "metric_array_reconcile")
        user_metric_array_backfill(spark, folder, end, warehouse)
    ev = events_between(spark, folder, start, end)
    arrays = Warehouse(spark, warehouse).array_metrics.read().where(F.col("metric_name") == USER_HITS)
    slots = arrays.select(
        "user_id", "month_start", F.posexplode("metric_array").alias("pos", "array_value")
    ).select("user_id", F.date_add("month_start", F.col("pos")).alias("day"), "array_value")
    direct = (
        ev.where(F.col("user_id").isNotNull() & F.col("day").isNotNull())
        .groupBy("user_id", "day")
        .agg(F.count(F.lit(1)).alias("direct_value"))
    )
    j = slots.join(direct, ["user_id", "day"], "full").where(
        (F.col("day") >= F.lit(start)) & (F.col("day") <= F.lit(end))
    )
    a = F.coalesce("array_value", F.lit(0)).cast("bigint")
    d = F.coalesce("direct_value", F.lit(0)).cast("bigint")
    return j.where(a != d).select("user_id", "day", a.alias("array_value"), d.alias("direct_value"))


def host_monthly_hits(spark: SparkSession, folder: str, through: dt.date = SPAN_END) -> DataFrame:
    """Per host and month: total hits, active days and the peak day."""
    arrays = metric_arrays(spark, folder, "host", through)
    arr = F.col("metric_array")
    peak = F.array_max(arr)
    return arrays.select(
        "host",
        "month_start",
        F.aggregate(arr, F.lit(0).cast("bigint"), lambda acc, x: acc + x).alias("total_hits"),
        F.size(F.filter(arr, lambda x: x > 0)).cast("int").alias("active_days"),
        F.date_add("month_start", (F.array_position(arr, peak) - 1).cast("int")).alias("peak_day"),
        peak.cast("bigint").alias("peak_hits"),
    )


def metric_array_month_over_month(spark: SparkSession, folder: str, through: dt.date = SPAN_END,
                                  warehouse: str | None = None) -> DataFrame:
    """Each host's hits of a month against the month before, from the stored arrays.

    A host without hits in one of the two months counts 0 there.  Where no host
    has an array for the month before, there is nothing to compare with: NULL.
    """
    arrays = host_metric_array_backfill(spark, folder, through, warehouse)
    total = F.aggregate("metric_array", F.lit(0).cast("bigint"), lambda acc, x: acc + x)
    hits = arrays.select("host", "month_start", total.alias("hits"))
    following = F.add_months("month_start", 1).alias("month_start")
    months = hits.select("month_start").distinct()
    compared = (
        hits.join(hits.select("host", following, F.col("hits").alias("_before")), ["host", "month_start"], "full")
        .join(months, "month_start")
        .join(months.select(following, F.lit(True).alias("_known")), "month_start", "left")
        .select("host", "month_start", F.coalesce("hits", F.lit(0)).cast("bigint").alias("hits"),
                F.when(F.col("_known"), F.coalesce("_before", F.lit(0))).cast("bigint").alias("previous_hits"))
        .withColumn("change", F.col("hits") - F.col("previous_hits"))
    )
    return compared.withColumn(
        "change_ratio", F.when(F.col("previous_hits") != 0, F.col("change") / F.col("previous_hits")))


def host_daily_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct signed-in visitors and deduplicated hits per host and day.

    Three narrowing aggregations instead of two distinct counts: distinct
    (host, day, user, device, time), then per user, then per host and day.
    """
    ev = events_with_day(spark, folder).where(
        F.col("user_id").isNotNull() & F.col("day").isNotNull()
    )
    uniq = ev.select("host", "day", "user_id", "device_id", "event_time").distinct()
    per_user = uniq.groupBy("host", "day", "user_id").agg(F.count(F.lit(1)).alias("hits"))
    return per_user.groupBy("host", "day").agg(
        F.count(F.lit(1)).alias("visitors"), F.sum("hits").cast("bigint").alias("hits")
    )
