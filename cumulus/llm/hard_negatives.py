"""Hard negatives: vectors of another label that score nearly as high as a positive.

Anchors and rows are dealt into blocks; every pair of blocks is one group of
bounded size.  Within it, several candidates share one number: their components
stand in separate fields (digits of a radix that no score can overflow), so one
multiplication per anchor component adds to the scores of all of them.  One more
component adds a bias that keeps every field from going below zero.  The
products stay below 2**53 and are exact in floating point, which lets a plain
matrix product do the work.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cumulus.llm.staging import stored

#: Components of a block, and scores held at once within a pair of blocks.
BLOCK, SCORES = 1 << 22, 1 << 21
EXACT = 2.0**53
NONE = np.iinfo(np.int64).min


def whole_numbers(column: pa.ChunkedArray, scale: int, width: int) -> np.ndarray:
    """``floor(scale * x)`` of every component; shorter vectors end in zeros."""
    column = column.combine_chunks()
    column = column.chunk(0) if isinstance(column, pa.ChunkedArray) else column
    sizes = np.diff(np.asarray(column.offsets))
    out = np.zeros((len(column), width))
    out[np.arange(width) < sizes[:, None]] = np.floor(scale * np.asarray(column.flatten(), np.float64))
    return out


class Packed:
    """Candidates packed so that one product with an anchor scores several of them."""

    def __init__(self, rows: np.ndarray, longest: float):
        """``longest``: length of the longest anchor, which bounds every score."""
        self.count = len(rows)
        self.bound = int(np.ceil(longest * np.sqrt((rows**2).sum(axis=1).max(initial=0)))) + 1
        self.radix = 2 * self.bound + 1
        self.fields = 1
        while self.radix ** (self.fields + 1) < EXACT:
            self.fields += 1
        places = np.array([float(self.radix**i) for i in range(self.fields)])
        padded = np.zeros((-(-self.count // self.fields) * self.fields, rows.shape[1]))
        padded[: self.count] = rows
        words = (padded.reshape(-1, self.fields, rows.shape[1]) * places[:, None]).sum(axis=1)
        self.words = np.hstack([words, np.full((len(words), 1), self.bound * places.sum())]).T
        self.rows = rows

    def scores(self, anchors: np.ndarray) -> np.ndarray:
        """Inner products of all anchors with all candidates, as 64-bit integers."""
        if self.radix >= EXACT:  # too large for one exact field: multiply as integers
            return anchors.astype(np.int64) @ self.rows.astype(np.int64).T
        left = (np.hstack([anchors, np.ones((len(anchors), 1))]) @ self.words).astype(np.int64)
        out = np.empty((*left.shape, self.fields), np.int64)
        for i in range(self.fields):
            left, out[:, :, i] = np.divmod(left, self.radix)
        return out.reshape(len(anchors), -1)[:, : self.count] - self.bound


def first_of(scores: np.ndarray, allowed: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Up to ``k`` times, the best allowed column of each row that still has one."""
    left, found = np.where(allowed, scores, NONE), []
    every = np.arange(len(scores))
    for _ in range(min(k, scores.shape[1])):
        at = left.argmax(axis=1)
        best = left[every, at]
        has = np.flatnonzero(best != NONE)
        found.append((has, at[has], best[has]))
        left[every, at] = NONE
    return found


def _block_pairs(anchors: DataFrame, rows: DataFrame, size: int):
    """Groups of every block of anchors with every block of rows."""
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    many, few = max(2 * parts, size // BLOCK + 1), anchors.agg(F.sum(F.size("vector"))).first()[0] or 0
    few = few // BLOCK + 1
    block = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    left = anchors.withColumn("_a", block(few)).withColumn("_b", F.explode(F.sequence(F.lit(0), F.lit(many - 1))))
    right = rows.withColumn("_b", block(many)).withColumn("_a", F.explode(F.sequence(F.lit(0), F.lit(few - 1))))
    right = right.toDF(*right.columns)  # both sides come from one table; new names keep them apart
    return left.groupBy("_a", "_b").cogroup(right.groupBy("_a", "_b"))


def _scored(anchors: pa.Table, rows: pa.Table, scale: int):
    """Tiles of anchors with their scores against all rows, rows by ascending id."""
    if not (anchors.num_rows and rows.num_rows):
        return
    rows = rows.sort_by("id")
    width = max(int(np.diff(np.asarray(c.offsets)).max(initial=0)) for t in (anchors, rows) for c in t["vector"].chunks)
    queries = whole_numbers(anchors["vector"], scale, width)
    packed = Packed(whole_numbers(rows["vector"], scale, width), float(np.sqrt((queries**2).sum(axis=1).max())))
    ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
    step = max(1, SCORES // rows.num_rows)
    for a in range(0, anchors.num_rows, step):
        part = anchors.slice(a, step)
        yield part, ids, part["label"].to_numpy()[:, None] == labels, packed.scores(queries[a : a + step])


def _table(columns: list[list[np.ndarray]], schema: pa.Schema) -> pa.Table:
    return pa.table([np.concatenate([np.empty(0, np.int64), *c]) for c in columns], schema=schema)


def _best(df: DataFrame, k: int, *group: str) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.desc("score"), "id")
    return df.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    vec_id: str = "vec_id",
    label: str = "label",
    vector: str = "embedding",
    positives: int = 5,
    negatives: int = 3,
    band: tuple[int, int] = (50, 95),
    scale: int = 256,
) -> DataFrame:
    """The best-scoring rows of other labels within a band below each positive.

    A score is the inner product of two vectors whose components are
    ``floor(scale * x)``; higher scores come first, equal ones by the smaller
    id.  ``anchors`` is a condition that selects the anchors among the rows.
    An anchor's positives are its first ``positives`` other rows of the same
    label; the negatives of each are the first ``negatives`` rows of other
    labels that score from ``band[0]`` to ``band[1]`` hundredths of it.

    Returns ``(anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score)``.  Rows with a null id or label, a null vector, or a null
    or non-finite component take no part, nor do vectors so long that a score
    may exceed 64 bits.  Missing components of shorter vectors count as zero.
    Of rows that share an id, the one with the smallest label and vector counts.
    """
    length = F.aggregate(F.col(vector), F.lit(0.0), lambda s, x: s + F.pow(F.lit(scale) * x.cast("double"), F.lit(2.0)))
    usable = (
        vectors.where(anchors.isNotNull()).select(
            F.col(vec_id).cast("long").alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector"),
            anchors.alias("is_anchor"))
        .where(F.col("id").isNotNull() & F.col("label").isNotNull() & (length < F.lit(2.0**61)))
        .groupBy("id").agg(F.min(F.struct("label", "vector", "is_anchor")).alias("row"))
        .select("id", F.xxhash64("row.label").alias("label"), "row.vector", "row.is_anchor")
    )
    rows = stored(usable, "negatives-rows")
    size = rows.agg(F.sum(F.size("vector"))).first()[0] or 0
    picked = rows.where("is_anchor").drop("is_anchor")
    rows = rows.drop("is_anchor")

    def near(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        out: list[list[np.ndarray]] = [[], [], []]
        for part, ids, same, scores in _scored(anchors, rows, scale):
            own = part["id"].to_numpy()
            for who, at, score in first_of(scores, same & (own[:, None] != ids), positives):
                for column, values in zip(out, (own[who], ids[at], score)):
                    column.append(values)
        return _table(out, pa.schema([(c, pa.int64()) for c in ("anchor_id", "id", "score")]))

    found = _block_pairs(picked, rows, size).applyInArrow(near, "anchor_id long, id long, score long")
    goals = stored(_best(found, positives, "anchor_id").select(
        "anchor_id", F.col("rank").cast("long").alias("goal"), F.col("id").alias("positive_id"),
        F.col("score").alias("positive_score")), "negatives-positives")
    # The scores to stay below, in the order of the positives.
    asked = goals.groupBy(F.col("anchor_id").alias("id")).agg(
        F.sort_array(F.collect_list(F.struct("goal", "positive_score"))).alias("goals"))
    asked = picked.join(asked, "id").withColumn("goals", F.col("goals.positive_score"))

    def below(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        out: list[list[np.ndarray]] = [[], [], [], []]
        for part, ids, same, scores in _scored(anchors, rows, scale):
            own, wanted = part["id"].to_numpy(), part["goals"].to_pylist()
            for goal in range(positives):
                low = np.array([-(-band[0] * w[goal] // 100) if goal < len(w) else 1 for w in wanted])
                high = np.array([band[1] * w[goal] // 100 if goal < len(w) else 0 for w in wanted])
                allowed = ~same & (scores >= low[:, None]) & (scores <= high[:, None])
                for who, at, score in first_of(scores, allowed, negatives):
                    for column, values in zip(out, (own[who], np.full(len(who), goal + 1), ids[at], score)):
                        column.append(values)
        return _table(out, pa.schema([(c, pa.int64()) for c in ("anchor_id", "goal", "id", "score")]))

    found = _block_pairs(asked, rows, size).applyInArrow(below, "anchor_id long, goal long, id long, score long")
    return _best(found, negatives, "anchor_id", "goal").join(goals, ["anchor_id", "goal"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
