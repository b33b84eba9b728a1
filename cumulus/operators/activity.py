"""Activity date lists and the masks and counts built from them.

A date list holds, per key and snapshot day, every distinct day the key was
active up to that snapshot, newest first.  The daily step extends yesterday's
snapshot by one day; the backfill builds any range of snapshots straight from
the activity, and both give the same rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cumulus.functions.bits import any_bit, mask_bits, window_mask


def daily_activity(df: DataFrame, keys: Sequence[str], day: str = "day") -> DataFrame:
    """Distinct ``(keys, day)`` rows whose key parts and day are all non-NULL."""
    cond = F.col(day).isNotNull()
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond).select(*keys, day).distinct()


def cumulate_datelist(
    previous: DataFrame | None,
    active_keys: DataFrame,
    keys: Sequence[str],
    day: dt.date,
    list_col: str,
    date_col: str = "date",
) -> DataFrame:
    """Snapshot ``day`` from snapshot ``day - 1`` and the keys active on ``day``.

    New key: ``[day]``.  Idle key: list unchanged.  Active key: ``day``
    prepended.  Every row gets ``date = day``.  ``previous=None`` starts an
    empty history.
    """
    today = active_keys.select(*keys).distinct().withColumn("_active", F.lit(True))
    if previous is None:
        merged = today.withColumn(list_col, F.lit(None).cast("array<date>"))
    else:
        prev = previous.select(*keys, list_col)
        merged = prev.join(today, list(keys), "full")
    d = F.lit(day)
    new_list = (
        F.when(F.col(list_col).isNull(), F.array(d))
        .when(F.col("_active").isNull(), F.col(list_col))
        .otherwise(F.array_prepend(F.col(list_col), d))
    )
    return merged.select(*keys, new_list.alias(list_col), d.alias(date_col))


def active_days_per_key(
    activity: DataFrame, keys: Sequence[str], through: dt.date, day: str = "day"
) -> DataFrame:
    """Per key: its distinct active days through ``through``, newest first.

    ``activity`` holds ``(keys, day)`` rows, repeats allowed.  This is one
    shuffle on the key: ``collect_set`` drops repeats inside each map task,
    so a hot key sends at most one entry per day and task, and the result is
    one short row per key (``_days`` and its first day ``_first``).
    """
    cond = F.col(day) <= F.lit(through)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return activity.where(cond).groupBy(*keys).agg(
        F.sort_array(F.collect_set(day), asc=False).alias("_days"),
        F.min(day).alias("_first"),
    )


def snapshots_from_days(
    per_key: DataFrame,
    keys: Sequence[str],
    through: dt.date,
    list_col: str,
    date_col: str = "date",
    since: dt.date | None = None,
    latest_only: bool = False,
) -> DataFrame:
    """Daily snapshots through ``through`` from :func:`active_days_per_key` rows.

    ``per_key`` may hold days after ``through``; each snapshot keeps only the
    days up to its own date, so one ``per_key`` serves every chunk of a long
    backfill.
    """
    t = F.lit(through)
    if latest_only:
        snap_days = F.when(F.col("_first") <= t, F.array(t)).otherwise(
            F.array().cast("array<date>")
        )
    else:
        start = F.col("_first") if since is None else F.greatest(F.col("_first"), F.lit(since))
        snap_days = F.when(start <= t, F.sequence(start, t)).otherwise(
            F.array().cast("array<date>")
        )
    out = per_key.select(*keys, "_days", F.explode(snap_days).alias(date_col))
    return out.select(
        *keys,
        F.filter("_days", lambda x: x <= F.col(date_col)).alias(list_col),
        date_col,
    )


def snapshots_on(
    per_key: DataFrame, keys: Sequence[str], dates: Sequence[dt.date], list_col: str, date_col: str = "date"
) -> DataFrame:
    """The snapshots of ``dates`` from :func:`active_days_per_key` rows, each date in tasks of its own.

    Every date reads the short rows again, so the snapshots, many times as
    large, can be stored without a shuffle or a large sort.
    """
    days = F.element_at(F.array(*[F.lit(d) for d in dates]), (F.col("id") + 1).cast("int"))
    calendar = per_key.sparkSession.range(0, len(dates), 1, len(dates)).select(days.alias(date_col))
    met = per_key.join(calendar.hint("shuffle_replicate_nl"), F.col("_first") <= F.col(date_col))
    return met.select(*keys, F.filter("_days", lambda x: x <= F.col(date_col)).alias(list_col), date_col)


def backfill_datelist(
    activity: DataFrame,
    keys: Sequence[str],
    through: dt.date,
    list_col: str,
    date_col: str = "date",
    since: dt.date | None = None,
    latest_only: bool = False,
    day: str = "day",
) -> DataFrame:
    """Every daily snapshot from each key's first active day to ``through``.

    ``activity`` holds ``(keys, day)`` rows.  ``since`` limits the output to
    snapshots on or after that day (used to resume a stopped backfill), and
    ``latest_only`` returns just snapshot ``through``.  Per key the days are
    reduced to one sorted array first, so a hot key costs one short row.
    """
    per_key = active_days_per_key(activity, keys, through, day)
    return snapshots_from_days(per_key, keys, through, list_col, date_col, since, latest_only)


def insert_days(
    snapshots: DataFrame, days: DataFrame, keys: Sequence[str], list_col: str, date_col: str = "date"
) -> DataFrame:
    """Snapshots with further active days in their places; keys that are new get a row.

    ``days`` holds, per key and snapshot, the days to have in ``_late``.  Days
    that a list has already change nothing.
    """
    every = F.concat(*[F.coalesce(c, F.array().cast("array<date>")) for c in (list_col, "_late")])
    merged = snapshots.join(days, [*keys, date_col], "full")
    return merged.select(*keys, F.sort_array(F.array_distinct(every), asc=False).alias(list_col), date_col)


def datelist_bitmask(
    snapshot: DataFrame,
    keys: Sequence[str],
    list_col: str,
    as_of: dt.date,
    window_days: int = 31,
    layout: str = "inclusive",
    date_col: str = "date",
) -> DataFrame:
    """Per key: ``datelist_int``, ``datelist_bits`` and ``dim_monthly_active``.

    Reads exactly one snapshot (``date = as_of``) and folds each list inside
    its row, with no calendar cross join.
    """
    snap = snapshot.where(F.col(date_col) == F.lit(as_of))
    mask = window_mask(F.col(list_col), as_of, window_days, layout)
    return snap.select(
        *keys,
        mask.alias("datelist_int"),
    ).select(
        *keys,
        "datelist_int",
        mask_bits(F.col("datelist_int")).alias("datelist_bits"),
        any_bit(F.col("datelist_int")).alias("dim_monthly_active"),
        F.lit(as_of).alias(date_col),
    )


def rolling_active_counts(
    activity: DataFrame,
    key: str,
    start: dt.date,
    end: dt.date,
    windows: dict[str, int],
    day: str = "day",
) -> DataFrame:
    """Distinct active keys per day over trailing windows of given lengths.

    For ``windows={'dau': 1, 'wau': 7, 'mau': 31}`` a key counts on day D in
    column ``wau`` when it was active on some day in D-6..D.  Each active day
    d of a key covers days [d, min(d + n, next active day)); these spans are
    disjoint per key, so +1/-1 events at their edges and a running sum over
    the calendar give exact distinct counts without expanding rows per day.
    """
    acts = daily_activity(
        activity.where((F.col(day) >= F.lit(start)) & (F.col(day) <= F.lit(end))),
        [key], day,
    )
    w = Window.partitionBy(key).orderBy(day)
    acts = acts.withColumn("_next", F.lead(day).over(w))
    events = []
    for name, n in windows.items():
        stop = F.date_add(F.col(day), n)
        stop = F.when(F.col("_next").isNull(), stop).otherwise(F.least(stop, F.col("_next")))
        events.append(F.struct(F.col(day).alias("d"), F.lit(name).alias("m"), F.lit(1).alias("v")))
        events.append(F.struct(stop.alias("d"), F.lit(name).alias("m"), F.lit(-1).alias("v")))
    deltas = (
        acts.select(F.explode(F.array(*events)).alias("e"))
        .select("e.*")
        .where(F.col("d") <= F.lit(end))
        .groupBy("d")
        .pivot("m", list(windows))
        .agg(F.sum("v"))
    )
    spark = activity.sparkSession
    calendar = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end))).alias("d")
    )
    daily = calendar.join(deltas, "d", "left").na.fill(0, list(windows))
    running = Window.orderBy("d").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select(
        F.col("d").alias(day),
        *[F.sum(name).over(running).cast("bigint").alias(name) for name in windows],
    )


def cohort_retention(
    activity: DataFrame, key: str, start: dt.date, end: dt.date, day: str = "day"
) -> DataFrame:
    """Users per first-active day and how many of them are active k days later.

    One row per cohort day C and offset 0..(end - C); offsets with nobody
    active give 0.
    """
    acts = daily_activity(
        activity.where((F.col(day) >= F.lit(start)) & (F.col(day) <= F.lit(end))),
        [key], day,
    )
    w = Window.partitionBy(key)
    acts = acts.withColumn("cohort_day", F.min(day).over(w))
    counts = acts.groupBy("cohort_day", F.datediff(day, "cohort_day").alias("day_offset")).agg(
        F.count(F.lit(1)).alias("active_users")
    )
    cohorts = counts.where(F.col("day_offset") == 0).select(
        "cohort_day", F.col("active_users").alias("cohort_users")
    )
    grid = cohorts.select(
        "cohort_day", "cohort_users",
        F.explode(F.sequence(F.lit(0), F.datediff(F.lit(end), "cohort_day"))).alias("day_offset"),
    )
    return grid.join(counts, ["cohort_day", "day_offset"], "left").select(
        "cohort_day",
        F.col("day_offset").cast("int").alias("day_offset"),
        F.col("cohort_users").cast("bigint").alias("cohort_users"),
        F.coalesce("active_users", F.lit(0)).cast("bigint").alias("active_users"),
    )


def growth_accounting(
    activity: DataFrame, key: str, start: dt.date, end: dt.date, day: str = "day"
) -> DataFrame:
    """Every key seen so far in one class per day: new, retained, resurrected, churned or stale.

    A key's active days are compared with their neighbours only, so it costs one
    row per active day; stale keys are the rest of all keys seen up to the day.
    """
    acts = daily_activity(
        activity.where((F.col(day) >= F.lit(start)) & (F.col(day) <= F.lit(end))), [key], day)
    w = Window.partitionBy(key).orderBy(day)
    before, after = F.lag(day).over(w), F.lead(day).over(w)
    tomorrow = F.date_add(day, 1)
    kind = F.when(before.isNull(), "new").when(F.date_add(before, 1) == F.col(day), "retained").otherwise("resurrected")
    marks = acts.select(F.array(
        F.struct(F.col(day).alias("d"), kind.alias("kind")),
        F.struct(F.when(after.isNull() | (after > tomorrow), tomorrow).alias("d"), F.lit("churned").alias("kind")),
    ).alias("marks"))
    kinds = ["new", "retained", "resurrected", "churned"]
    counts = marks.select(F.inline("marks")).groupBy("d").pivot("kind", kinds).count()
    calendar = activity.sparkSession.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("d"))
    daily = calendar.join(counts, "d", "left").na.fill(0, kinds)
    seen = F.sum("new").over(Window.orderBy("d").rowsBetween(Window.unboundedPreceding, 0))
    return daily.select(
        F.col("d").alias(day), *[F.col(k).alias(f"{k}_users") for k in kinds],
        (seen - sum(F.col(k) for k in kinds)).alias("stale_users"))


def sessions(requests: DataFrame, key: str, time: str, hosts: str, gap: dt.timedelta) -> DataFrame:
    """Runs of a key's requests with no pause longer than ``gap``.

    ``requests`` holds one row per request with the set of its hosts.  Runs are
    found within each hour first and then joined across hours, so a key with a
    large share of all requests is spread over as many tasks as it has hours.
    """
    hour = F.date_trunc("hour", F.col(time).cast("timestamp_ntz"))
    parts = requests.withColumn("_hour", hour)
    by_time = Window.partitionBy(key, "_hour").orderBy(time)
    pause = F.col(time) - F.lag(time).over(by_time) > F.lit(gap)
    parts = (
        parts.withColumn("_new", F.coalesce(pause, F.lit(False)).cast("int"))
        .withColumn("_part", F.sum("_new").over(by_time))
        .groupBy(key, "_hour", "_part")
        .agg(F.min(time).alias("_from"), F.max(time).alias("_to"), F.count(F.lit(1)).alias("_n"),
             F.array_distinct(F.flatten(F.collect_list(hosts))).alias("_hosts"))
    )
    by_part = Window.partitionBy(key).orderBy("_from")
    pause = F.col("_from") - F.lag("_to").over(by_part) > F.lit(gap)
    return (
        parts.withColumn("_new", F.coalesce(pause, F.lit(False)).cast("int"))
        .withColumn("_session", F.sum("_new").over(by_part))
        .groupBy(key, "_session")
        .agg(F.min("_from").alias("session_start"), F.max("_to").alias("session_end"),
             F.sum("_n").alias("requests"),
             F.size(F.array_distinct(F.flatten(F.collect_list("_hosts")))).cast("bigint").alias("hosts"))
        .drop("_session")
    )


def path_steps(requests: DataFrame, key: str, time: str, page: str, pages: Sequence[str], limit: dt.timedelta) -> DataFrame:
    """When each key first reached each step of an ordered path of pages.

    A request for page k counts if the key reached step k - 1 before it, by at
    most ``limit``; of all earlier requests only the last one that reached that
    step has to be known, so every step is one running value over the same
    sorted requests.  Returns ``(key, step, reached_at)``, steps from 1.
    """
    wanted = requests.where(F.col(page).isin(*pages) & F.col(key).isNotNull() & F.col(time).isNotNull())
    rows = wanted.groupBy(key, time).agg(F.collect_set(page).alias("_pages"))
    before = Window.partitionBy(key).orderBy(time).rowsBetween(Window.unboundedPreceding, -1)
    for i, name in enumerate(pages, 1):
        reached = F.array_contains("_pages", name)
        if i > 1:
            last = F.last(F.when(F.col(f"_{i - 1}"), F.col(time)), ignorenulls=True).over(before)
            reached = reached & F.coalesce(F.col(time) - last <= F.lit(limit), F.lit(False))
        rows = rows.withColumn(f"_{i}", reached)
    steps = F.array(*[
        F.struct(F.lit(i).alias("step"), F.when(F.col(f"_{i}"), F.col(time)).alias("at")) for i in range(1, len(pages) + 1)])
    return rows.select(key, F.inline(steps)).where("at is not null").groupBy(key, "step").agg(F.min("at").alias("reached_at"))


def last_source(requests: DataFrame, key: str, time: str, source: str, goal: str, window: dt.timedelta) -> DataFrame:
    """The source that last brought each key to its goals.

    ``goal`` marks the requests that reach one.  Returns ``(key, time, source)``
    for every key and time with a goal; ``source`` is that of the latest request
    that has one, at that time or up to ``window`` before, else null.
    """
    rows = requests.where(F.col(key).isNotNull() & F.col(time).isNotNull() & (F.col(goal) | F.col(source).isNotNull()))
    rows = rows.groupBy(key, time).agg(F.bool_or(goal).alias("_goal"), F.min(source).alias("_source"))
    so_far = Window.partitionBy(key).orderBy(time).rowsBetween(Window.unboundedPreceding, 0)
    seen = F.when(F.col("_source").isNotNull(), F.struct(F.col(time).alias("at"), "_source"))
    rows = rows.withColumn("_last", F.last(seen, ignorenulls=True).over(so_far)).where("_goal")
    return rows.select(key, time, F.when(F.col(time) - F.col("_last.at") <= F.lit(window), F.col("_last._source")).alias(source))
