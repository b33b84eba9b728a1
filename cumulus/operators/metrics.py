"""Monthly metric arrays: one row per key, month and metric; slot i is day i.

Arrays are dense (idle days hold 0) so a month of daily values costs one row.
The daily update writes one slot; the backfill builds whole months; the sums,
unnesting and profile turn arrays back into daily totals and checks.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def daily_counts(
    df: DataFrame, keys: Sequence[str], day: str = "day", value: str = "value"
) -> DataFrame:
    """Rows per ``(keys, day)``, NULL keys and days dropped."""
    cond = F.col(day).isNotNull()
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond).groupBy(*keys, day).agg(F.count(F.lit(1)).alias(value))


def update_metric_array(
    existing: DataFrame | None,
    daily: DataFrame,
    keys: Sequence[str],
    metric_name: str,
    day: dt.date,
    value: str = "value",
) -> DataFrame:
    """The month's rows after writing ``day``'s values into slot day-of-month.

    ``existing`` may hold any rows of the table; only month(day) and
    ``metric_name`` are read.  ``daily`` holds ``(keys, value)`` for ``day``.
    Other slots are copied (0 where absent), an idle key gets 0 in the slot,
    and a new key is zero-padded in front.  The array is as long as the
    longer of day-of-month and its current length, so rerunning an earlier
    day keeps later slots.
    """
    m = dt.date(day.year, day.month, 1)
    n = day.day
    upd = daily.select(*keys, F.col(value).cast("bigint").alias("_v"))
    if existing is None:
        merged = upd.withColumn("metric_array", F.lit(None).cast("array<bigint>"))
    else:
        old = existing.where(
            (F.col("month_start") == F.lit(m)) & (F.col("metric_name") == F.lit(metric_name))
        ).select(*keys, "metric_array")
        merged = old.join(upd, list(keys), "full")
    length = F.greatest(F.lit(n), F.coalesce(F.size("metric_array"), F.lit(0)))
    arr = F.transform(
        F.sequence(F.lit(1), length),
        lambda i: F.when(i == n, F.coalesce(F.col("_v"), F.lit(0).cast("bigint"))).otherwise(
            F.coalesce(F.try_element_at("metric_array", i), F.lit(0).cast("bigint"))
        ),
    )
    return merged.select(
        *keys,
        F.lit(m).alias("month_start"),
        F.lit(metric_name).alias("metric_name"),
        arr.alias("metric_array"),
    )


def backfill_metric_array(
    daily: DataFrame,
    keys: Sequence[str],
    metric_name: str,
    through: dt.date,
    day: str = "day",
    value: str = "value",
    since_month: dt.date | None = None,
) -> DataFrame:
    """Whole months of arrays from daily values, equal to repeated updates.

    A month ends at its last day, or at ``through`` in the month of
    ``through``.  Only keys with a value in a month get a row for it.
    ``since_month`` restricts output to that month and later.
    """
    d = daily.where(F.col(day) <= F.lit(through))
    if since_month is not None:
        d = d.where(F.col(day) >= F.lit(since_month))
    last_month = dt.date(through.year, through.month, 1)
    per_month = d.groupBy(*keys, F.trunc(day, "month").alias("month_start")).agg(
        F.map_from_entries(
            F.collect_list(F.struct(F.dayofmonth(day), F.col(value).cast("bigint")))
        ).alias("_m")
    )
    n = F.when(F.col("month_start") == F.lit(last_month), F.lit(through.day)).otherwise(
        F.dayofmonth(F.last_day("month_start"))
    )
    arr = F.transform(
        F.sequence(F.lit(1), n),
        lambda i: F.coalesce(F.try_element_at("_m", i), F.lit(0).cast("bigint")),
    )
    return per_month.select(
        *keys, "month_start", F.lit(metric_name).alias("metric_name"), arr.alias("metric_array")
    )


def set_array_slots(
    arrays: DataFrame, values: DataFrame, keys: Sequence[str], metric_name: str, day: str = "day", value: str = "value"
) -> DataFrame:
    """Arrays with the given ``(keys, day, value)`` in their slots; all others stay.

    A key that is new in a month gets an array as long as that month's others.
    Setting the same values again changes nothing.
    """
    slots = values.groupBy(*keys, F.trunc(day, "month").alias("month_start")).agg(
        F.map_from_entries(F.collect_list(F.struct(F.dayofmonth(day), F.col(value).cast("bigint")))).alias("_set"))
    lengths = arrays.groupBy("month_start").agg(F.max(F.size("metric_array")).alias("_length"))
    merged = arrays.join(slots, [*keys, "month_start"], "full").join(lengths, "month_start", "left")
    length = F.greatest("_length", F.array_max(F.map_keys("_set")))
    slot = lambda i: F.coalesce(
        F.try_element_at("_set", i), F.try_element_at("metric_array", i), F.lit(0).cast("bigint"))
    return merged.select(
        *keys, "month_start", F.lit(metric_name).alias("metric_name"),
        F.transform(F.sequence(F.lit(1), length), slot).alias("metric_array"))


def array_length_profile(arrays: DataFrame) -> DataFrame:
    """Rows per (metric, month, array length): one length means aligned."""
    return arrays.groupBy(
        "metric_name", "month_start", F.size("metric_array").cast("int").alias("array_length")
    ).agg(F.count(F.lit(1)).alias("rows"))


def sum_metric_arrays(
    arrays: DataFrame, group_by: Sequence[str] = ("metric_name", "month_start")
) -> DataFrame:
    """Element-wise sums per group; length is the longest array's.

    Slots are exploded and summed with partial aggregation, so a group never
    gathers its input arrays in one task: at most one row per slot moves.
    """
    slots = arrays.select(*group_by, F.posexplode("metric_array").alias("pos", "v"))
    sums = slots.groupBy(*group_by, "pos").agg(F.sum("v").alias("v"))
    return sums.groupBy(*group_by).agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("pos", "v"))), lambda s: s["v"]
        ).alias("summed_array")
    )


def unnest_metric_array(arrays: DataFrame, array_col: str = "summed_array") -> DataFrame:
    """Array rows back to ``(metric_name, adjusted_date, value)``."""
    return arrays.select(
        "metric_name", "month_start", F.posexplode(array_col).alias("pos", "value")
    ).select(
        "metric_name",
        F.date_add("month_start", F.col("pos")).alias("adjusted_date"),
        F.col("value").cast("bigint").alias("value"),
    )
