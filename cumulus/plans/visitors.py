"""Visitors of hosts from stored summaries: any range of days, shared audiences, level shifts.

Users get numbers that never change.  A host's visitors of one day are bitmaps
over those numbers, so the visitors of a range are the union of its days and no
request is read again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cumulus.plans import web as W
from cumulus.plans.warehouse import Warehouse, dates_present
from cumulus.session import new_run_dir
from cumulus.sources.readers import read_source

#: Users are numbered in so many slices at once.
SLICES = 256
#: Binary logarithm of the users an audience summary keeps; larger audiences are
#: estimated with a standard error of about 0.8 %.
SUMMARY = 14


def number_users(wh: Warehouse, visits: DataFrame) -> None:
    """Give every user of ``(user_id, day)`` rows that has none a number, for good.

    Numbers are dense within each slice of the users, and slices are nearly
    equal, so the numbers stay close to the number of users.
    """
    known = wh.user_numbers.read()
    new = visits.groupBy("user_id").agg(F.min("day").alias("first_day")).join(known.select("user_id"), "user_id", "left_anti")
    of = lambda user: F.pmod(F.xxhash64(user), F.lit(SLICES))
    last = known.groupBy(of("user_id").alias("_slice")).agg(F.max("number").alias("_last"))
    place = F.row_number().over(Window.partitionBy("_slice").orderBy("user_id"))
    start = F.coalesce(F.floor(F.col("_last") / SLICES) + 1, F.lit(0))
    numbered = new.withColumn("_slice", of("user_id")).join(last, "_slice", "left").select(
        "user_id", ((start + place - 1) * SLICES + F.col("_slice")).cast("bigint").alias("number"), "first_day")
    # A partition is replaced whole, so it keeps the users it has already.
    days = new.select("first_day").distinct()
    wh.user_numbers.write(numbered.unionByName(known.join(days, "first_day", "left_semi").select(numbered.columns)))


def store_daily_visitors(wh: Warehouse, events: DataFrame, days: Iterable[dt.date]) -> None:
    """Store each host's signed-in visitors of the given days, replacing those days only.

    ``events`` has ``(host, user_id, day)`` rows; repeats change nothing.
    """
    days = sorted(days)
    if not days:
        return
    visits = events.where(F.col("day").isin(days) & F.col("user_id").isNotNull() & F.col("host").isNotNull()).select(
        "host", "user_id", "day")
    number_users(wh, visits)
    seen = visits.distinct().join(wh.user_numbers.read().select("user_id", "number"), "user_id")
    users = F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("users")
    wh.daily_visitors.write(
        seen.groupBy("host", F.bitmap_bucket_number("number").alias("bucket"), "day").agg(users),
        periods=[{"day": d} for d in days])


def visitors_between(wh: Warehouse, ranges: Iterable[tuple[dt.date, dt.date]]) -> DataFrame:
    """Exact distinct visitors per host and range of days, both ends included."""
    spans = wh.spark.createDataFrame(list(ranges), "first_day date, last_day date")
    days = spans.select("first_day", "last_day", F.explode(F.sequence("first_day", "last_day")).alias("day"))
    merged = wh.daily_visitors.read().join(days, "day").groupBy("host", "first_day", "last_day", "bucket").agg(
        F.bitmap_or_agg("users").alias("users"))
    return merged.groupBy("host", "first_day", "last_day").agg(F.sum(F.bitmap_count("users")).alias("visitors"))


def spans_of(lengths: Iterable[int], start: dt.date, end: dt.date) -> list[tuple[dt.date, dt.date]]:
    """All ranges of the given numbers of days within ``[start, end]``."""
    return [
        (first, first + dt.timedelta(days=n - 1))
        for n in lengths for first in (start + dt.timedelta(days=i) for i in range((end - start).days + 2 - n))]


def host_visitors_any_range(
    spark: SparkSession, folder: str, ranges: Iterable[tuple[dt.date, dt.date]] | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Distinct visitors per host over ranges of days, by default all weeks and four-week spans.

    Days that are not stored yet are added first; the ranges are answered from
    the stored days.
    """
    wh = Warehouse(spark, warehouse or new_run_dir(spark, "host_visitors_any_range"))
    ranges = list(ranges) if ranges is not None else spans_of((7, 28), W.HISTORY_START, W.SPAN_END)
    needed = {first + dt.timedelta(days=i) for first, last in ranges for i in range((last - first).days + 1)}
    missing = needed - set(dates_present(wh.daily_visitors))
    if missing:
        store_daily_visitors(wh, W.events_between(spark, folder, min(missing), max(missing)), missing)
    return visitors_between(wh, ranges)


def audience_pairs(audiences: DataFrame, blocks: int = 16) -> DataFrame:
    """Estimated overlap of every two hosts from ``(host, users)`` summaries.

    Hosts are dealt into blocks and every two blocks meet in one place, so the
    pairs, which are the result, are spread over many tasks.
    """
    block = F.pmod(F.xxhash64("host"), F.lit(blocks))
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    a = audiences.select(F.col("host").alias("host_a"), F.col("users").alias("a"), block.alias("i"), every.alias("j"))
    b = audiences.select(F.col("host").alias("host_b"), F.col("users").alias("b"), block.alias("j"), every.alias("i"))
    count = lambda sketch: F.theta_sketch_estimate(sketch)
    return a.join(b, ["i", "j"]).where("host_a < host_b").select(
        "host_a", "host_b", count(F.theta_intersection("a", "b")).alias("shared_visitors"),
        count(F.theta_difference("a", "b")).alias("only_a"), count(F.theta_difference("b", "a")).alias("only_b"))


def shared_host_audiences(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Visitors that every two hosts share and do not share, from one stored summary per host."""
    wh = Warehouse(spark, warehouse or new_run_dir(spark, "shared_host_audiences"))
    visits = read_source(spark, folder, "web_events").where("user_id is not null and host is not null")
    wh.host_audiences.replace(
        visits.groupBy("host").agg(F.theta_sketch_agg(F.col("user_id").cast("string"), F.lit(SUMMARY)).alias("users")))
    return audience_pairs(wh.host_audiences.read())


def level_cuts(values: np.ndarray, least: int = 7, price: float = 12.0) -> list[int]:
    """Where to cut a series into stretches of nearly constant level.

    The cuts minimise the squared distances from each stretch's mean plus
    ``price`` times the noise for each cut, noise being half the mean squared
    change between neighbours.  Of equal totals the one with fewer cuts wins,
    then the one with the earlier first differing cut.
    """
    n = len(values)
    if n < 2 * least:
        return []
    fee = price * float((np.diff(values) ** 2).mean()) / 2
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (values, values**2))
    spread = lambda a, b: max(0.0, squares[b] - squares[a] - (sums[b] - sums[a]) ** 2 / (b - a))
    best: dict[int, tuple[float, list[int]]] = {}
    for a in range(n - least, -1, -1):
        total, cuts = spread(a, n), []
        for b in range(a + least, n - least + 1):
            rest, more = best[b]
            found = spread(a, b) + fee + rest
            near = abs(found - total) <= 1e-9 * max(found, total)
            if (found < total and not near) or (near and len(more) + 1 < len(cuts)):
                total, cuts = found, [b, *more]
        best[a] = total, cuts
    return best[0][1]


def level_shifts(arrays: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """``(host, shift_day, level_before, level_after)`` from monthly arrays of one metric.

    A day without an array counts as zero.
    """
    days = (end - start).days + 1
    offset = F.datediff("month_start", F.lit(start))
    series = arrays.select("host", F.struct(offset.alias("at"), "metric_array").alias("part")).groupBy("host").agg(
        F.collect_list("part").alias("parts"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for host, parts in zip(batch["host"].to_pylist(), batch["parts"].to_pylist()):
                values = np.zeros(days)
                for part in parts:
                    for i, x in enumerate(part["metric_array"], part["at"]):
                        if 0 <= i < days:
                            values[i] = x
                edges = [0, *level_cuts(values), days]
                for a, b, c in zip(edges, edges[1:], edges[2:]):
                    out.append((host, start + dt.timedelta(days=b), values[a:b].mean(), values[b:c].mean()))
            columns = list(zip(*out)) if out else [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.date32(), pa.float64(), pa.float64()))],
                ["host", "shift_day", "level_before", "level_after"])

    return series.mapInArrow(run, "host string, shift_day date, level_before double, level_after double")


def host_level_shifts(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Days on which a host's daily visitors moved to a lasting new level, from the stored arrays."""
    arrays = W.host_visitor_metric_array(spark, folder, warehouse=warehouse)
    return level_shifts(arrays, W.HISTORY_START, W.SPAN_END)
