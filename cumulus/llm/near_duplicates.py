"""Groups of documents that share most of their word sequences.

Each text's set of five-word shingles is summarised by min-max hashing: every
permutation gives both its least and its greatest value, two signature entries
for one evaluation.  Texts that agree on all entries of a band meet in a
bucket.  Links are confirmed on the full sets; an exact search among the rarest
shingles finds those that no bucket shows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.llm.rare_first import open_pairs, rare_prefixes
from cumulus.llm.staging import stored
from cumulus.llm.words import WORD_BASE, mix, pieces, shingle_sets
from cumulus.operators.graph import linked_components

SHINGLE = 5
#: Texts are linked from this similarity on, in hundredths.
SIMILAR = 75
#: Permutations, and how many of them (two entries each) form a band.  Two texts
#: of similarity 0.75 agree on a band with a probability of about 0.9995, of 0.4
#: with 0.16; of very few shingles, less often.
PERMUTATIONS, PER_BAND = 126, 3
BANDS = PERMUTATIONS // PER_BAND

_random = np.random.default_rng(41)
_FACTORS = _random.integers(0, 2**31, (PERMUTATIONS, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _random.integers(0, 2**32, (PERMUTATIONS, 1), dtype=np.uint32)


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One bucket key per band from the extremes of every permutation."""
    low, high = np.full(PERMUTATIONS, 2**32 - 1, np.uint32), np.zeros(PERMUTATIONS, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for a in range(0, len(short), 4096):
        values = short[a : a + 4096] * _FACTORS + _SHIFTS
        np.minimum(low, values.min(axis=1), out=low)
        np.maximum(high, values.max(axis=1), out=high)
    entries = np.concatenate([low.reshape(BANDS, -1), high.reshape(BANDS, -1)], axis=1).astype(np.uint64)
    key = np.arange(1, BANDS + 1, dtype=np.uint64)
    for i in range(entries.shape[1]):
        key = key * np.uint64(WORD_BASE) + entries[:, i]
    return mix(key).view(np.int64)


def signatures(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """``(id, size, set_a, set_b, buckets)``: the shingle set's size, 128-bit print and bucket keys."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, text):
            sets = shingle_sets(batch.column(text), SHINGLE)
            with np.errstate(over="ignore"):
                prints = [(int(s.sum(dtype=np.uint64).view(np.int64)),
                           int(mix(s + np.uint64(WORD_BASE)).sum(dtype=np.uint64).view(np.int64))) for s in sets]
            keys = [band_keys(s) if len(s) else np.empty(0, np.int64) for s in sets]
            ends = np.cumsum([0] + [len(k) for k in keys]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                batch.column(doc_id), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([a for a, _ in prints], pa.int64()), pa.array([b for _, b in prints], pa.int64()),
                pa.ListArray.from_arrays(ends, np.concatenate(keys)),
            ], ["id", "size", "set_a", "set_b", "buckets"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(
        run, f"id {kind}, size long, set_a long, set_b long, buckets array<long>")


def confirmed(pairs: DataFrame, texts: DataFrame, k: int = SHINGLE, similar: int = SIMILAR) -> DataFrame:
    """The pairs ``(a, b)`` whose full sets of ``k``-word shingles are similar enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text_a"):
            keep = []
            for x, y in zip(shingle_sets(batch.column("text_a"), k), shingle_sets(batch.column("text_b"), k)):
                both = np.concatenate([x, y])
                both.sort()
                common = int((both[1:] == both[:-1]).sum())
                keep.append(100 * common >= similar * (len(both) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    first = texts.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
    second = texts.select(F.col("id").alias("b"), F.col("text").alias("text_b"))
    joined = pairs.join(first, "a").join(second, "b").select("a", "b", "text_a", "text_b")
    return joined.mapInArrow(run, pairs.select("a", "b").schema)


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The group of near copies that each document belongs to.

    Returns ``(doc_id, n_shingles, component_id, kept)`` per row:
    ``component_id`` is the smallest id reachable over links of similarity 0.75
    or more, ``kept`` marks the one document of each group with that id.  Texts
    with equal sets count as one, so copies cost nothing more.  In a bucket
    every text is compared with one other, which joins nearly all copies to
    their groups.  What is left are pairs of different groups; those that can
    still be similar share one of their rarest shingles, and all of them are
    compared, also where no bucket brought them together.  Texts without words,
    and rows with a null id, are linked with nothing and kept.  Ids should not
    repeat; of rows that share one, one text is confirmed.
    """
    sized = stored(signatures(docs, doc_id, text), "near-signatures")
    named = sized.where("size > 0 and id is not null")
    sets = stored(named.groupBy("set_a", "set_b").agg(F.min("id").alias("rep")), "near-sets")
    reps = named.join(sets.select(F.col("rep").alias("id"), "set_a", "set_b"), ["id", "set_a", "set_b"])
    entries = reps.select("id", F.explode("buckets").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(F.count(F.lit(1)).alias("members"), F.min("id").alias("hub"))
    pairs = entries.join(buckets.where("members > 1"), "bucket").where("id != hub").groupBy(F.col("id").alias("a")).agg(
        F.min("hub").alias("b"))
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).dropDuplicates(["id"])

    def linked(pairs: DataFrame) -> DataFrame:
        some = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
        return stored(confirmed(pairs, texts.join(some, "id", "left_semi"), SHINGLE, SIMILAR), "near-links")

    links = linked(stored(pairs, "near-pairs"))
    groups = linked_components(links, "a", "b").withColumnRenamed("node", "id")
    prefixes = rare_prefixes(docs, doc_id, text, SHINGLE, SIMILAR).dropDuplicates(["id"])
    rare = prefixes.join(sets.select(F.col("rep").alias("id")), "id", "left_semi").select(
        "id", "size", F.inline(F.col("prefixes")[0]))
    labelled = rare.join(groups, "id", "left").withColumn("label", F.coalesce("component_id", "id")).drop("component_id")
    rest = stored(open_pairs(stored(labelled, "near-rare"), SIMILAR), "near-open")
    groups = linked_components(links.unionByName(linked(rest)), "a", "b")
    return (
        sized.join(sets, ["set_a", "set_b"], "left")
        .join(groups.withColumnRenamed("node", "rep"), "rep", "left")
        .select(
            F.col("id").alias(doc_id), F.col("size").alias("n_shingles"),
            F.when(F.col("size") > 0, F.coalesce("component_id", "rep", "id")).otherwise(F.col("id")).alias("component_id"))
        .withColumn("kept", F.coalesce(F.col(doc_id) == F.col("component_id"), F.lit(True)))
    )


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document, and the one kept of each."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
