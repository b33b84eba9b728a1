"""Cutting a corpus into shards of nearly equal size that keep equal texts together.

Documents are ordered by a hash of their text.  The hash range is divided into
atomic groups, so copies of a text always share a group; the smallest shard
capacity that fits the ordered groups is found by binary search, each try
filling shards greedily.  Within that capacity the order is cut into even
shares.  A group so large that it sets the capacity has a shard to itself, and
the others are cut as if it were not there.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cumulus.llm.staging import stored

#: Hash bits that name an atomic group; at most 2**GROUP_BITS sizes reach the driver.
GROUP_BITS = 16


def minimax_cuts(sizes: list[int], shards: int) -> list[int]:
    """First group of every shard but the first, for the least possible largest shard.

    ``sizes`` are the ordered groups, which stay whole.  Each shard takes an
    even share of what is left, as near as that limit allows.
    """
    sums = [0, *accumulate(sizes)]

    def cuts(capacity: int) -> list[int]:
        """Ends of greedily filled shards, one per shard."""
        ends, at = [], 0
        for _ in range(shards):
            at = bisect_right(sums, sums[at] + capacity) - 1
            ends.append(at)
        return ends

    low, high = max(max(sizes, default=0), -(-sums[-1] // shards)), sums[-1]
    while low < high:
        mid = (low + high) // 2
        if cuts(mid)[-1] == len(sizes):
            high = mid
        else:
            low = mid + 1
    # By number of last shards, the first group from which on they hold the rest.
    rest = [len(sizes)]
    for _ in range(shards - 1):
        rest.append(bisect_left(sums, sums[rest[-1]] - high))
    ends, at = [], 0
    for left in range(shards - 1, 0, -1):
        share = sums[at] + (sums[-1] - sums[at]) // (left + 1)
        near = bisect_left(sums, share)
        if near and share - sums[near - 1] < sums[near] - share:
            near -= 1
        at = max(at, rest[left], min(near, bisect_right(sums, sums[at] + high) - 1))
        ends.append(at)
    return ends


def even_shards(sizes: list[int], shards: int) -> tuple[list[int], list[int]]:
    """Cuts as of ``minimax_cuts``, and the groups that have one of the last shards each.

    The largest shard is no larger than with cuts alone: a group as large as
    the largest shard shares it with nothing anyway.
    """
    sizes, alone = list(sizes), []
    while True:
        cuts = minimax_cuts(sizes, shards - len(alone))
        sums = [0, *accumulate(sizes)]
        largest = max(sums[b] - sums[a] for a, b in zip([0, *cuts], [*cuts, len(sizes)]))
        if len(alone) == shards - 1 or not largest or max(sizes) < largest:
            return cuts, alone
        alone.append(sizes.index(largest))
        sizes[alone[-1]] = 0


def shard_by_bytes(docs: DataFrame, shards: int, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Give every row of ``docs`` a shard and a gapless slot in it.

    Returns ``key``, ``size`` (UTF-8 bytes of the text plus 8), ``text_crc32``,
    ``shard`` and ``slot``.  A null text is empty; rows with a null or repeated
    key are placed like any other.  Slots number the rows of small units, hash
    ranges of the key, behind one another, so no task sorts a whole shard.
    """
    spark = docs.sparkSession
    t = F.coalesce(F.col(text), F.lit(""))
    rows = stored(docs.select(
        F.col(key),
        (F.octet_length(t) + 8).cast("long").alias("size"),
        F.crc32(t.cast("binary")).alias("text_crc32"),
        F.shiftrightunsigned(F.xxhash64(t), 64 - GROUP_BITS).cast("int").alias("_group"),
    ), "shard-rows")
    totals = [0] * (1 << GROUP_BITS)
    for r in rows.groupBy("_group").agg(F.sum("size").alias("size")).collect():
        totals[r["_group"]] = r["size"]
    shard: Column = F.lit(0)
    cuts, alone = even_shards(totals, shards)
    for cut in cuts:
        shard = shard + (F.col("_group") >= cut).cast("int")
    for i, group in enumerate(alone, len(cuts) + 1):
        shard = F.when(F.col("_group") == group, i).otherwise(shard)
    units = max(64, int(spark.conf.get("spark.sql.shuffle.partitions")))
    placed = rows.select(
        key, "size", "text_crc32", shard.alias("shard"),
        F.pmod(F.xxhash64(F.col(key), F.col("text_crc32"), F.col("size")), F.lit(units)).alias("_unit"))
    counts = placed.groupBy("shard", "_unit").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("shard").orderBy("_unit").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "_unit", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy("shard", "_unit").orderBy(key, "text_crc32", "size")
    return (
        placed.withColumn("_at", F.row_number().over(inside) - 1)
        .join(offsets, ["shard", "_unit"])
        .select(key, "size", "text_crc32", "shard", (F.col("_offset") + F.col("_at")).alias("slot"))
    )


def document_shards(spark: SparkSession, folder: str, shards: int = 24) -> DataFrame:
    """Place all documents in shards of nearly equal bytes, equal texts together."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return shard_by_bytes(docs, shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
