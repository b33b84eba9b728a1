"""Data checks: key and domain violations, null profiles, keys found in data."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_violations(df: DataFrame, keys: Sequence[str], table_name: str) -> DataFrame:
    """Key values that repeat or have a NULL part.

    ``key_text`` joins the parts as text with ``|``, NULL written ``NULL``;
    ``reason`` is ``null`` when a part is NULL, else ``repeated``.
    """
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    text = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("NULL")) for k in keys])
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    return counted.where(any_null | (F.col("rows") > 1)).select(
        F.lit(table_name).alias("table_name"),
        text.alias("key_text"),
        F.col("rows").cast("bigint").alias("rows"),
        F.when(any_null, F.lit("null")).otherwise(F.lit("repeated")).alias("reason"),
    )


def domain_violations(
    df: DataFrame, column: str, allowed: Sequence, table_name: str
) -> DataFrame:
    """Non-NULL values outside ``allowed`` (exact comparison), with row counts."""
    c = F.col(column)
    return (
        df.where(c.isNotNull() & ~c.isin(list(allowed)))
        .groupBy(c.cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(
            F.lit(table_name).alias("table_name"),
            F.lit(column).alias("column_name"),
            "value",
            F.col("rows").cast("bigint").alias("rows"),
        )
    )


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: table row count, NULL count and distinct non-NULL values.

    One aggregation over the table; Spark rewrites the distinct counts into a
    single expanded shuffle.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(df.columns):
        col = F.col(f"`{c}`")
        aggs.append(F.count(col).alias(f"_c{i}"))
        aggs.append(F.count_distinct(col).alias(f"_d{i}"))
    stats = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"_c{i}").alias("_nonnull"),
            F.col(f"_d{i}").alias("distinct_values"),
        )
        for i, c in enumerate(df.columns)
    ]
    return stats.select("_rows", F.explode(F.array(*entries)).alias("e")).select(
        F.lit(table_name).alias("table_name"),
        F.col("e.column_name").alias("column_name"),
        F.col("_rows").cast("bigint").alias("rows"),
        (F.col("_rows") - F.col("e._nonnull")).cast("bigint").alias("nulls"),
        F.col("e.distinct_values").cast("bigint").alias("distinct_values"),
    )


def minimal_keys(df: DataFrame, columns: Sequence[str], first_rows: int = 20_000) -> list[tuple[str, ...]]:
    """The smallest sets of ``columns`` whose values tell all distinct rows apart.

    Two rows that agree refute a set wherever they are found, so most sets fall
    on ``first_rows`` rows, looked at on the Spark driver.  The smallest sets
    left are decided over all rows; rows that refute one join those on the
    driver, where they mostly refute larger sets too.  So little more than the
    keys themselves is ever tested on the whole table.  NULLs are equal to each
    other.  Columns hold numbers, text or times.  An empty table has no keys.
    """
    rows = df.select(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(columns)])
    known = _values(rows.limit(first_rows))
    if not known:
        return []
    sets = [p for size in range(1, len(columns) + 1) for p in combinations(range(len(columns)), size)]
    found: list[tuple[int, ...]] = []
    collided: set[tuple[int, ...]] = set()
    while True:
        sets = [p for p in sets if len({tuple(r[i] for i in p) for r in known}) == len(known)]
        smallest = [p for p in sets if not any(set(q) < set(p) for q in sets)]
        due = [p for p in smallest if p not in found]
        if not due:
            return [tuple(columns[i] for i in p) for p in smallest]
        pairs = reduce(DataFrame.unionByName, [
            _agreeing_rows(rows, p, exact=p in collided).select(F.lit(n).alias("part"), "one", "other")
            for n, p in enumerate(due)]).collect()
        refuted = {due[r.part] for r in pairs}
        found += [p for p in due if p not in refuted]
        if pairs:
            ids = sorted({r.one for r in pairs} | {r.other for r in pairs})
            known |= _values(rows.where(_row_hash(rows.columns).isin(ids)).distinct())
        # Hashes of different values can be equal; a set that its rows do not refute is decided by the values themselves.
        sets = [p for p in sets if p not in refuted & collided]
        collided |= refuted


def _values(rows: DataFrame) -> set[tuple]:
    """Distinct rows on the Spark driver; NaN, which Python holds unequal to itself, is one value."""
    return {tuple("NaN" if x != x else x for x in r) for r in rows.collect()}


def _row_hash(columns: Sequence[str]) -> Column:
    """A 64-bit hash of the values; NULLs count, which ``xxhash64`` alone skips."""
    return F.xxhash64(*[x for c in columns for x in (F.col(c), F.col(c).isNull())])


def _agreeing_rows(rows: DataFrame, part: tuple[int, ...], exact: bool, most: int = 100) -> DataFrame:
    """Hashes ``one`` and ``other`` of different rows that agree in the columns of ``part``.

    Copies of a row have one hash, so they need not be removed first, and only
    three numbers per row are shuffled unless ``exact`` groups by the values.
    """
    names = [f"c{i}" for i in part]
    by = names if exact else [_row_hash(names).alias("_values")]
    whole = _row_hash(rows.columns)
    return rows.groupBy(*by).agg(F.min(whole).alias("one"), F.max(whole).alias("other")).where("one < other").limit(most)
