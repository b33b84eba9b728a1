"""Prefixes of shingle sets under several orders, rare shingles first.

Sort two sets by one order of all shingles.  If they are similar enough to be
linked, their first common shingle comes early in both: the shingles before it
are missing in the other set, and only few may be.  So it is enough to look for
partners among the sets that share a shingle of such a prefix.  With the rarest
shingles first, a prefix mostly holds shingles that no other text has, and those
need not be sent anywhere.

How many texts hold a shingle is counted over the whole corpus.  Texts are dealt
into chunks of bounded size by a hash of the id; a chunk sends each of its
shingles once, in packed form, and gets back the magnitude of its count.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cumulus.llm.exchange import CHUNK_BYTES, RANGE_BYTES, range_of
from cumulus.llm.staging import stored
from cumulus.llm.words import BYTE_BASE, WORD_BASE, mix, shingle_sets

SIZED = "size long, set_a long, set_b long, prefixes array<array<struct<shingle: long, place: int>>>"


def least_common(size_a: Column, size_b: Column, similar: int) -> Column:
    """Shingles that sets of these sizes need in common to be linked."""
    return F.ceil((similar * (size_a + size_b)) / F.lit(100.0 + similar) - F.lit(1e-9))


def reaches(size: Column, place: Column, other_size: Column, similar: int) -> Column:
    """Whether the first common shingle of a linked pair can be at ``place`` (from 0)."""
    return place <= size - least_common(size, other_size, similar)


def order_keys(shingles: np.ndarray, magnitude: np.ndarray, orders: int) -> list[np.ndarray]:
    """Sort keys of the shingles: rarest first with ties by a hash, then plainly by other hashes."""
    with np.errstate(over="ignore"):
        spread = [mix(shingles + np.uint64(WORD_BASE) * np.uint64(i + 2)) for i in range(orders)]
    return [(magnitude.astype(np.uint64) << np.uint64(56)) | (spread[0] >> np.uint64(8)), *spread[1:]]


def rare_prefixes(
    docs: DataFrame, doc_id: str, text: str, k: int, similar: int, orders: int = 1
) -> DataFrame:
    """``(id, size, set_a, set_b, prefixes)`` of every text with words, stored.

    ``size`` counts the distinct ``k``-word shingles, ``set_a`` and ``set_b``
    are a 128-bit print of the set.  ``prefixes`` has, for every order, the
    ``(shingle, place)`` of the shingles in the prefix that another text may
    hold too.  Texts without words and null ids are left out.
    """
    spark = docs.sparkSession
    kind = docs.schema[doc_id].dataType.simpleString()
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    chunks, ranges = max(2 * parts, total // CHUNK_BYTES + 1), max(parts, total // RANGE_BYTES + 1)
    dealt = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).where("id is not null").withColumn(
        "_chunk", F.pmod(F.xxhash64("id", "text"), F.lit(chunks)).cast("int"))

    def sets_of(table: pa.Table) -> tuple[pa.Table, list[np.ndarray]]:
        table = table.sort_by([("id", "ascending"), ("text", "ascending")])
        return table, shingle_sets(table["text"], k)

    def send(table: pa.Table) -> pa.Table:
        shingles, counts = np.unique(np.concatenate(sets_of(table)[1]), return_counts=True)
        cuts = np.searchsorted(range_of(shingles, ranges), np.arange(ranges + 1))
        # Within a range the lower half of a hash tells shingles apart well enough to count them.
        low, few = shingles.astype(np.uint32), np.minimum(counts, 255).astype(np.uint8)
        rows = [(int(r), cuts[r], cuts[r + 1]) for r in np.flatnonzero(np.diff(cuts))]
        return pa.table({
            "_range": pa.array([r for r, _, _ in rows], pa.int32()),
            "_chunk": pa.array([table["_chunk"][0].as_py()] * len(rows), pa.int32()),
            "shingles": pa.array([low[a:b].tobytes() for _, a, b in rows], pa.binary()),
            "counts": pa.array([few[a:b].tobytes() for _, a, b in rows], pa.binary())})

    def count(table: pa.Table) -> pa.Table:
        shingles = [np.frombuffer(x, np.uint32) for x in table["shingles"].to_pylist()]
        counts = np.concatenate([np.frombuffer(x, np.uint8) for x in table["counts"].to_pylist()])
        every = np.concatenate(shingles)
        order = np.argsort(every, kind="stable")
        merged, sums = every[order], np.concatenate([[0], np.cumsum(counts[order], dtype=np.int64)])
        answers = [
            np.log2(sums[np.searchsorted(merged, x, "right")] - sums[np.searchsorted(merged, x)]).astype(np.uint8).tobytes()
            for x in shingles]
        return pa.table({"_chunk": table["_chunk"], "_range": table["_range"], "magnitudes": pa.array(answers, pa.binary())})

    asked = dealt.groupBy("_chunk").applyInArrow(send, "_range int, _chunk int, shingles binary, counts binary")
    answers = stored(
        asked.groupBy("_range").applyInArrow(count, "_chunk int, _range int, magnitudes binary"), "rare-counts")

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        table, sets = sets_of(table)
        sizes = np.array([len(s) for s in sets])
        shingles, own = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
        found = np.frombuffer(b"".join(answers.sort_by("_range")["magnitudes"].to_pylist()), np.uint8)
        magnitude = found[np.unique(shingles, return_inverse=True)[1]] if len(shingles) else np.empty(0, np.uint8)
        first = np.cumsum(sizes) - sizes
        longest = sizes - -(-similar * sizes // 100) + 1
        prefixes = []
        for key in order_keys(shingles, magnitude, orders):
            by = np.lexsort((key, own))
            place = np.arange(len(by)) - first[own[by]]
            # A shingle of one text only can't be shared.
            use = (place < longest[own[by]]) & (magnitude[by] > 0)
            prefixes.append((own[by][use], shingles[by][use].view(np.int64), place[use].astype(np.int32)))
        with np.errstate(over="ignore"):
            prints = [(s.sum(dtype=np.uint64), mix(s + np.uint64(BYTE_BASE)).sum(dtype=np.uint64)) for s in sets]
        who = np.concatenate([o for o, _, _ in prefixes])
        which = np.repeat(np.arange(orders), [len(o) for o, _, _ in prefixes])
        by = np.lexsort((which, who))
        entries = pa.StructArray.from_arrays(
            [pa.array(np.concatenate([p[1] for p in prefixes])[by]), pa.array(np.concatenate([p[2] for p in prefixes])[by])],
            ["shingle", "place"])
        inner = np.concatenate([[0], np.cumsum(np.bincount(who * orders + which, minlength=len(sets) * orders))])
        lists = pa.ListArray.from_arrays(
            pa.array(np.arange(len(sets) + 1, dtype=np.int32) * orders),
            pa.ListArray.from_arrays(pa.array(inner.astype(np.int32)), entries))
        out = pa.table({
            "id": table["id"], "size": pa.array(sizes, pa.int64()),
            "set_a": pa.array(np.array([a for a, _ in prints], np.uint64).view(np.int64)),
            "set_b": pa.array(np.array([b for _, b in prints], np.uint64).view(np.int64)), "prefixes": lists})
        return out.filter(pa.array(sizes > 0))

    cogroups = dealt.groupBy("_chunk").cogroup(answers.groupBy("_chunk"))
    return stored(cogroups.applyInArrow(cut, f"id {kind}, {SIZED}"), "rare-prefixes")


def share_prefix(a: str, b: str, order: int, similar: int) -> Column:
    """Whether the rows in columns ``a`` and ``b`` share a prefix shingle under an order."""
    def shingles(x: str, y: str) -> Column:
        own = F.filter(F.col(f"{x}.prefixes")[order], lambda e: reaches(
            F.col(f"{x}.size"), e["place"], F.col(f"{y}.size"), similar))
        return F.transform(own, lambda e: e["shingle"])

    return F.arrays_overlap(shingles(a, b), shingles(b, a))


def open_pairs(entries: DataFrame, similar: int) -> DataFrame:
    """``(a, b)``: pairs of different groups that share a prefix shingle.

    ``entries`` has ``(id, size, shingle, place, label)``.  Under each shingle
    only members outside its largest group look for partners, so a shingle
    whose holders form one group costs nothing, however many they are.
    """
    groups = entries.groupBy("shingle", "label").agg(F.count(F.lit(1)).alias("n"))
    main = groups.groupBy("shingle").agg(
        F.max_by("label", F.struct("n", "label")).alias("main"), F.count(F.lit(1)).alias("groups"))
    mixed = entries.join(main.where("groups > 1"), "shingle")
    other = mixed.select("shingle", *[F.col(c).alias(f"other_{c}") for c in ("id", "size", "place", "label")])
    return (
        mixed.where("label != main").join(other, "shingle")
        .where((F.col("label") != F.col("other_label")) & ((F.col("other_label") == F.col("main")) | (F.col("id") > F.col("other_id"))))
        .where(reaches(F.col("size"), F.col("place"), F.col("other_size"), similar))
        .where(reaches(F.col("other_size"), F.col("other_place"), F.col("size"), similar))
        .select(F.greatest("id", "other_id").alias("a"), F.least("id", "other_id").alias("b")).distinct()
    )
