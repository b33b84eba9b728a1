"""Keeping one whole row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def total_order(df: DataFrame, keys: Sequence[str]) -> list[Column]:
    """Every non-key column ascending, NULLs last: a deterministic tie-break."""
    return [F.col(c).asc_nulls_last() for c in df.columns if c not in set(keys)]


def deduplicate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column] | None = None,
) -> DataFrame:
    """One whole input row per distinct ``keys`` value; NULL keys group together.

    The first row by ``order_by`` survives (by default a total order over the
    other columns, so the choice does not depend on partitioning).  Spark plans
    the ``row_number() == 1`` filter as a group limit on both sides of the
    shuffle, so a key with many copies is cut down before it is moved.
    """
    order = list(order_by) if order_by else total_order(df, keys)
    if not order:
        return df.dropDuplicates(list(keys))
    w = Window.partitionBy(*keys).orderBy(*order)
    return (
        df.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .drop("_rn")
    )
