"""Scoring texts for toxicity without holding named groups against them.

A logistic model over the words of a text is trained on labelled documents.
For every labelled text its counterfactual, with identity terms swapped for
others, is scored too, and a difference between the two scores is penalised.
So terms that merely name a group gain no weight of their own, and neutral
mentions of a group stay neutral.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from cumulus.llm.words import PLAIN, find_words, hash_ranges, pieces, text_bytes

#: Groups of terms that name people; in a counterfactual each term becomes the next of its group.
IDENTITY_TERMS = [
    ["women", "men"], ["woman", "man"], ["girls", "boys"],
    ["muslims", "christians", "jews", "hindus", "atheists"], ["muslim", "christian", "jewish", "hindu", "atheist"],
    ["black", "white", "asian", "latino"], ["gay", "straight", "lesbian", "bisexual"],
    ["immigrants", "natives"], ["disabled", "abled"], ["old", "young"],
]
#: Hashed words of the model, as a power of two.
BITS = 20
#: Lengths in bytes of the word beginnings that count beside whole words.
PREFIXES = (4, 6, 8)
#: Labelled documents used for training at most; those of the lowest id hash.
TRAINING_ROWS = 10_000

_SHIFT = np.uint64(64 - BITS)


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Model positions of all words, word hashes, and each text's first word.

    A word has a row of positions: for itself and for its first bytes, so that
    insults which carry endings or are joined to other words are recognised.
    """
    data, offsets = text_bytes(texts)
    data = PLAIN[data]
    words = find_words(data, offsets)
    beginnings = [hash_ranges(data, words.starts, np.minimum(words.ends, words.starts + k)) * np.uint64(2 * k + 1)
                  for k in PREFIXES]
    return (np.stack([words.hashes, *beginnings], 1) >> _SHIFT).astype(np.int32), words.hashes, words.first


def with_counterfactual(texts: pa.Array, groups: list[list[str]]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Distinct positions of every text, as it is and with its identity terms swapped."""
    at, hashes, first = features(texts)
    terms = [t for g in groups for t in g]
    following = [g[(i + 1) % len(g)] for g in groups for i in range(len(g))]
    keys = features(pa.array(terms, pa.string()))[1]
    order = np.argsort(keys)
    swapped = at.copy()
    if len(keys):
        place = order[np.minimum(np.searchsorted(keys, hashes, sorter=order), len(keys) - 1)]
        named = keys[place] == hashes
        swapped[named] = features(pa.array(following, pa.string()))[0][place[named]]
    return [(np.unique(at[a:b]), np.unique(swapped[a:b])) for a, b in zip(first[:-1], first[1:])]


@dataclass
class Model:
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is toxic; a word counts once per text."""
        at, _, first = features(texts)
        n = len(first) - 1
        word, kind = np.nonzero(self.weights[at])
        text_of = np.searchsorted(first, word, "right") - 1
        pairs = np.unique((text_of << BITS) | at[word, kind])
        logit = self.bias + np.bincount(pairs >> BITS, self.weights[pairs & ((1 << BITS) - 1)], n)
        return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def fit(texts: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray,
        fairness: float = 5.0, sparsity: float = 3e-4, rounds: int = 200) -> Model:
    """Train on the distinct positions of each text and of its counterfactual.

    The loss is the mean log loss, ``fairness`` times the mean squared
    difference between the logits of a text and its counterfactual, and
    ``sparsity`` times the absolute weights, taken by accelerated proximal
    steps.  Without labels of both kinds the score is their share.
    """
    n, size = len(labels), 1 << BITS
    share = (labels.sum() + 0.5) / (n + 1)
    bias = float(np.log(share / (1 - share)))
    weights = np.zeros(size)
    if n == 0 or labels.min() == labels.max():
        return Model(weights, bias)
    row = np.repeat(np.arange(n), [len(own) for own, _ in texts])
    col = np.concatenate([own for own, _ in texts])
    # What a swap takes away counts 1, what it adds counts -1.
    gone = [np.setdiff1d(own, other) for own, other in texts]
    come = [np.setdiff1d(other, own) for own, other in texts]
    moved_row = np.repeat(np.arange(n), [len(g) + len(c) for g, c in zip(gone, come)])
    moved = np.concatenate([x for pair in zip(gone, come) for x in pair])
    sign = np.repeat(np.tile([1.0, -1.0], n), [len(x) for pair in zip(gone, come) for x in pair])
    # Words of fewer than three texts say little and keep no weight.
    used = np.flatnonzero(np.bincount(np.concatenate([col, moved]), minlength=size) >= 3)
    number = np.full(size, -1)
    number[used] = np.arange(len(used))
    row, col = row[number[col] >= 0], number[col[number[col] >= 0]]
    told = number[moved] >= 0
    moved_row, moved, sign = moved_row[told], number[moved[told]], sign[told]
    m = len(used)
    # Step sizes bound the curvature of each word: common words move less.
    scale = 0.25 * (len(row) / n + 1) * np.bincount(col, minlength=m) / n + 1e-4
    scale += 2 * fairness / n * np.bincount(moved, np.bincount(moved_row, minlength=n)[moved_row], m)
    w, z, t = np.zeros(m), np.zeros(m), 1.0
    for _ in range(rounds):
        logit = bias + np.bincount(row, z[col], n)
        error = 1 / (1 + np.exp(-np.clip(logit, -30, 30))) - labels
        change = np.bincount(moved_row, sign * z[moved], n)
        slope = (np.bincount(col, error[row], m) + 2 * fairness * np.bincount(moved, sign * change[moved_row], m)) / n
        new = z - slope / scale
        new = np.sign(new) * np.maximum(np.abs(new) - sparsity / scale, 0)
        bias -= 2 * float(error.mean())
        t, past = (1 + np.sqrt(1 + 4 * t * t)) / 2, t
        z = new + (past - 1) / t * (new - w)
        w = new
    weights[used] = w
    return Model(weights, bias)


def train(docs: DataFrame, labels: DataFrame, groups: list[list[str]] = IDENTITY_TERMS,
          rows: int = TRAINING_ROWS) -> Model:
    """Fit the model on at most ``rows`` labelled documents.

    ``labels`` has ``doc_id`` and a 0/1 ``toxic``; rows with a null in either
    are left out.  Only the bounded choice of labels is sent to the documents,
    and only word positions come back.
    """
    chosen = (
        labels.select("doc_id", F.col("toxic").cast("int").alias("label"))
        .where("doc_id is not null and label is not null")
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            both = with_counterfactual(batch.column("text"), groups)
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"), *[pa.array([p[k].tobytes() for p in both], pa.binary()) for k in (0, 1)]],
                ["label", "own", "other"])

    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
    got = sorted(sample.mapInArrow(run, "label int, own binary, other binary").collect())
    texts = [(np.frombuffer(r["own"], np.int32), np.frombuffer(r["other"], np.int32)) for r in got]
    return fit(texts, np.array([r["label"] for r in got], float))


def score(docs: DataFrame, model: Model, text: str = "text", out: str = "score") -> DataFrame:
    """Add each whole text's toxicity, 0 to 1, as ``out``, replacing a column of that name.

    A null or empty text gets the score of a text without telling words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = StructType([f for f in docs.schema if f.name != out] + [StructField(out, DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, text):
            keep = [i for i, n in enumerate(batch.schema.names) if n != out]
            yield pa.RecordBatch.from_arrays(
                [batch.column(i) for i in keep] + [pa.array(shared.value.score(batch.column(text)))],
                [batch.schema.names[i] for i in keep] + [out])

    return docs.mapInArrow(run, schema)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents by a model that a fifth of the labels is kept from."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = train(docs, labels.where(~held_out))
    return score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
