"""Bounded-error summaries of web traffic for dashboards at scale.

Distinct counts use mergeable HyperLogLog sketches (``hll_sketch_agg``):
each task builds a sketch per group and only sketches are shuffled, so memory
per group is fixed whatever the traffic, and daily sketches roll up into
months or any set of days with ``hll_union_agg``.  Quantiles use Spark's
mergeable percentile summary over per-user counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.plans.web import events_with_day

# log2 of the sketch's register count: relative standard error ~ 1.04 / 2**(k/2),
# about 0.4% at 16, so a 5% bound is more than ten standard errors away.
HLL_LG_K = 16


def _signed_in(spark: SparkSession, folder: str) -> DataFrame:
    return events_with_day(spark, folder).where(
        F.col("user_id").isNotNull() & F.col("day").isNotNull()
    )


def host_day_visitor_sketches(spark: SparkSession, folder: str, lg_k: int = HLL_LG_K) -> DataFrame:
    """(host, day, sketch): a HyperLogLog sketch of the day's signed-in users."""
    ev = _signed_in(spark, folder)
    return ev.groupBy("host", "day").agg(
        F.hll_sketch_agg(F.col("user_id").cast("string"), lg_k).alias("sketch")
    )


def approx_host_daily_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct signed-in visitors per host and day."""
    s = host_day_visitor_sketches(spark, folder)
    return s.select("host", "day", F.hll_sketch_estimate("sketch").cast("bigint").alias(
        "visitors_estimate"))


def host_month_user_sketches(spark: SparkSession, folder: str, lg_k: int = HLL_LG_K) -> DataFrame:
    """(host, month_start, sketch), merged from the daily sketches."""
    days = host_day_visitor_sketches(spark, folder, lg_k)
    return days.groupBy("host", F.trunc("day", "month").alias("month_start")).agg(
        F.hll_union_agg("sketch").alias("sketch")
    )


def approx_monthly_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct signed-in users per host and calendar month."""
    s = host_month_user_sketches(spark, folder)
    return s.select("host", "month_start",
                    F.hll_sketch_estimate("sketch").cast("bigint").alias("users_estimate"))


def approx_user_daily_hits_quantiles(
    spark: SparkSession, folder: str, accuracy: int = 10_000
) -> DataFrame:
    """Median and 95th percentile of requests per user, per host and day.

    Requests are counted per (host, day, user) with partial aggregation, then
    a percentile summary with rank error about 1/``accuracy`` is built per
    (host, day).
    """
    ev = _signed_in(spark, folder)
    per_user = ev.groupBy("host", "day", "user_id").agg(F.count(F.lit(1)).alias("hits"))
    q = per_user.groupBy("host", "day").agg(
        F.count(F.lit(1)).alias("users"),
        F.percentile_approx("hits", [0.5, 0.95], accuracy).alias("q"),
    )
    return q.select(
        "host", "day", F.col("users").cast("bigint"),
        F.col("q")[0].cast("bigint").alias("p50"), F.col("q")[1].cast("bigint").alias("p95"),
    )


def approx_top_hosts_per_day(
    spark: SparkSession, folder: str, share: float = 0.05, error: float = 0.005
) -> DataFrame:
    """Hosts with at least ``share`` of a day's requests, with their estimated hits.

    Each task keeps one frequent-items summary per day and the summaries are
    merged, so memory depends on ``error`` and not on the number of hosts.  An
    estimate is never too low, and too high by at most ``error`` of the day's
    requests; hosts within that distance below ``share`` may appear.
    """
    # A summary of n counters is off by at most 3.5 / n of all rows.
    counters = int(4 / error)
    top = F.expr(f"approx_top_k(host, {int(1 / (share - error)) + 1}, {counters})")
    days = events_with_day(spark, folder).where("day is not null").groupBy("day").agg(
        F.count(F.lit(1)).alias("_total"), top.alias("_top"))
    return days.select("day", "_total", F.inline("_top").alias("host", "est_hits")).where(
        F.col("est_hits") >= F.lit(share) * F.col("_total")
    ).select("day", "host", F.col("est_hits").cast("bigint"))
