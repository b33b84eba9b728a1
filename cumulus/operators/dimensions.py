"""Cumulative dimensions and type-2 history.

A cumulative dimension holds, per entity and period, everything the entity
has accumulated so far (here: all its film credits), a label from its latest
measured period, and whether it was active in the period.  The one-period
step and the backfill give the same rows; type-2 history collapses the
snapshots into runs of unchanged tracked attributes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Strict lower bounds of the rating bands, best first; lower means 'bad'.
QUALITY_BANDS = [("star", 8.0), ("good", 7.0), ("average", 6.0)]
QUALITY_DEFAULT = "bad"
QUALITY_RANK = {"star": 4, "good": 3, "average": 2, "bad": 1}


def classify_bands(
    measure: Column,
    bands: Sequence[tuple[str, float]] = QUALITY_BANDS,
    default: str = QUALITY_DEFAULT,
) -> Column:
    """Label by strict thresholds (``> bound``); a NULL measure gets NULL."""
    out = None
    for label, bound in bands:
        out = (F.when(measure > bound, F.lit(label)) if out is None
               else out.when(measure > bound, F.lit(label)))
    out = out.otherwise(F.lit(default)) if out is not None else F.lit(default)
    return F.when(measure.isNotNull(), out)


def _sorted_items(item_cols: Sequence[str]) -> Column:
    """Items of a group sorted by their fields ascending, NULLs last."""
    keyed = F.struct(
        *[
            part
            for c in item_cols
            for part in (F.col(c).isNull().alias(f"_n_{c}"), F.col(c).alias(c))
        ]
    )
    return F.transform(
        F.sort_array(F.collect_list(keyed)),
        lambda s: F.struct(*[s[c].alias(c) for c in item_cols]),
    )


def period_rollup(
    facts: DataFrame,
    key: str,
    period: str,
    item_cols: Sequence[str],
    measure: str,
    name: str | None = None,
) -> DataFrame:
    """Per entity and period: sorted items, mean measure, and the entity name.

    The mean ignores NULLs (NULL when none).  With several names in one
    period the greatest is kept, so the result does not depend on order.
    """
    aggs = [
        _sorted_items(item_cols).alias("_items"),
        F.avg(measure).alias("_mean"),
    ]
    if name:
        aggs.append(F.max(name).alias("_name"))
    return facts.groupBy(key, period).agg(*aggs)


def cumulate_dimension(
    previous: DataFrame | None,
    rollup: DataFrame,
    key: str,
    period_value: int,
    items_col: str = "films",
    label_col: str = "quality_class",
    active_col: str = "is_active",
    period_col: str = "current_year",
    name_col: str = "actor",
    bands: Sequence[tuple[str, float]] = QUALITY_BANDS,
    default: str = QUALITY_DEFAULT,
    since_active_col: str | None = None,
) -> DataFrame:
    """Snapshot ``period_value`` from the previous snapshot and one rollup period.

    New items go after old ones; the label comes from this period's mean, or
    is carried forward when that is NULL; ``is_active`` means the entity has
    facts this period; entities never drop out.  ``since_active_col``, when
    given, counts the periods since the entity's last active one (0 when
    active).
    """
    cur = rollup.select(
        key,
        F.col("_items").alias("_cur_items"),
        F.col("_mean").alias("_cur_mean"),
        F.col("_name").alias("_cur_name"),
        F.lit(True).alias("_seen"),
    )
    if previous is None:
        merged = cur.select(
            "*",
            F.lit(None).cast(f"array<{_items_type(rollup)}>").alias(items_col),
            F.lit(None).cast("string").alias(label_col),
            F.lit(None).cast("string").alias(name_col),
            F.lit(None).cast("int").alias("_prev_since"),
        )
    else:
        prev = previous.select(
            key, items_col, label_col, name_col,
            (F.col(since_active_col) if since_active_col else F.lit(None)).cast("int")
            .alias("_prev_since"),
        )
        merged = prev.join(cur, key, "full")
    empty = F.array().cast(f"array<{_items_type(rollup)}>")
    extra = []
    if since_active_col:
        extra.append(
            F.when(F.col("_seen").isNotNull(), F.lit(0))
            .otherwise(F.col("_prev_since") + 1)
            .cast("int")
            .alias(since_active_col)
        )
    return merged.select(
        F.coalesce("_cur_name", name_col).alias(name_col),
        key,
        F.concat(F.coalesce(items_col, empty), F.coalesce("_cur_items", empty)).alias(items_col),
        F.when(F.col("_cur_mean").isNotNull(), classify_bands(F.col("_cur_mean"), bands, default))
        .otherwise(F.col(label_col))
        .alias(label_col),
        F.coalesce(F.col("_seen"), F.lit(False)).alias(active_col),
        F.lit(period_value).cast("int").alias(period_col),
        *extra,
    )


def _items_type(rollup: DataFrame) -> str:
    return rollup.schema["_items"].dataType.elementType.simpleString()


def backfill_dimension(
    facts: DataFrame,
    key: str,
    period: str,
    item_cols: Sequence[str],
    measure: str,
    name: str,
    through: int,
    since: int | None = None,
    items_col: str = "films",
    label_col: str = "quality_class",
    active_col: str = "is_active",
    period_col: str = "current_year",
    name_col: str = "actor",
    bands: Sequence[tuple[str, float]] = QUALITY_BANDS,
    default: str = QUALITY_DEFAULT,
    since_active_col: str | None = None,
) -> DataFrame:
    """Every snapshot from each entity's first period to ``through`` at once.

    Facts are shuffled once by entity; the period rollup, the running
    concatenation of items, the carried label and the gap filling all run
    inside that partitioning.  ``since`` keeps only snapshots of that period
    and later (to resume a stopped backfill).
    """
    f = facts.where(F.col(period) <= F.lit(through)).repartition(key)
    r = period_rollup(f, key, period, item_cols, measure, name)
    w = Window.partitionBy(key).orderBy(period)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    r = r.select(
        key,
        F.col(period).alias("_p"),
        F.flatten(F.collect_list("_items").over(running)).alias(items_col),
        F.last("_mean", ignorenulls=True).over(running).alias("_mean"),
        F.col("_name").alias(name_col),
        F.lead(period).over(w).alias("_next"),
    )
    stop = F.coalesce(F.col("_next") - 1, F.lit(through))
    out = r.select(
        "*", F.explode(F.sequence(F.col("_p"), stop)).alias(period_col)
    )
    if since is not None:
        out = out.where(F.col(period_col) >= F.lit(since))
    extra = []
    if since_active_col:
        extra.append((F.col(period_col) - F.col("_p")).cast("int").alias(since_active_col))
    return out.select(
        name_col,
        key,
        items_col,
        classify_bands(F.col("_mean"), bands, default).alias(label_col),
        (F.col(period_col) == F.col("_p")).alias(active_col),
        F.col(period_col).cast("int").alias(period_col),
        *extra,
    )


def change_streaks(
    snapshots: DataFrame, key: str, period: str, tracked: Sequence[str]
) -> DataFrame:
    """Adds ``_changed`` and ``_streak``: runs of equal tracked values per key.

    Values are compared NULL-safely; the first row of a key is not a change.
    """
    w = Window.partitionBy(key).orderBy(period)
    cur = F.struct(*[F.col(c) for c in tracked])
    prev = F.lag(cur).over(w)
    changed = F.when(prev.isNull(), F.lit(0)).when(cur.eqNullSafe(prev), F.lit(0)).otherwise(F.lit(1))
    out = snapshots.withColumn("_changed", changed)
    return out.withColumn(
        "_streak",
        F.sum("_changed").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    )


def scd2_history(
    snapshots: DataFrame,
    key: str,
    period: str,
    tracked: Sequence[str],
    through: int,
    name_col: str = "actor",
) -> DataFrame:
    """One row per run of unchanged tracked values, bounds inclusive.

    A->B->A gives three rows.  The name is the one of the run's last period.
    """
    s = snapshots.where(F.col(period) <= F.lit(through))
    s = change_streaks(s, key, period, tracked)
    return s.groupBy(key, "_streak").agg(
        F.max_by(name_col, period).alias(name_col),
        *[F.first(c).alias(c) for c in tracked],
        F.min(period).alias("start_year"),
        F.max(period).alias("end_year"),
    ).select(name_col, key, *tracked, "start_year", "end_year")


def scd2_extend(
    history: DataFrame,
    snapshot: DataFrame,
    key: str,
    period_value: int,
    tracked: Sequence[str],
    name_col: str = "actor",
    period_col: str = "current_year",
) -> DataFrame:
    """History through ``period_value - 1`` extended by one snapshot.

    A run ending the period before is stretched when the new values equal
    its values (NULL equals NULL); otherwise a run ``[p, p]`` is added, as
    for an entity first seen.  Earlier runs are left as they are.
    """
    p = period_value
    open_runs = history.where(F.col("end_year") == F.lit(p - 1))
    closed = history.where(F.col("end_year") != F.lit(p - 1))
    snap = snapshot.where(F.col(period_col) == F.lit(p)).select(
        key,
        F.col(name_col).alias("_new_name"),
        *[F.col(c).alias(f"_new_{c}") for c in tracked],
        F.lit(True).alias("_in_snap"),
    )
    j = open_runs.join(snap, key, "full")
    same = F.lit(True)
    for c in tracked:
        same = same & F.col(c).eqNullSafe(F.col(f"_new_{c}"))
    has_old = F.col("start_year").isNotNull()
    has_new = F.coalesce(F.col("_in_snap"), F.lit(False))
    stretched = j.where(has_old & has_new & same).select(
        F.col("_new_name").alias(name_col), key, *tracked,
        "start_year", F.lit(p).alias("end_year"),
    )
    kept = j.where(has_old & ~(has_new & same)).select(
        name_col, key, *tracked, "start_year", "end_year"
    )
    opened = j.where(has_new & ~(has_old & same)).select(
        F.col("_new_name").alias(name_col), key,
        *[F.col(f"_new_{c}").alias(c) for c in tracked],
        F.lit(p).alias("start_year"), F.lit(p).alias("end_year"),
    )
    cols = [name_col, key, *tracked, "start_year", "end_year"]
    return (
        closed.select(*cols)
        .unionByName(stretched.select(*cols))
        .unionByName(kept.select(*cols))
        .unionByName(opened.select(*cols))
    )
