"""Removing passages that an earlier document already has.

To find equal passages without hashing every position, word windows are hashed
only where their position in the document falls in a difference cover: for any
two positions of a long enough match, one shift brings both into the cover, so
the two documents hash the same anchor there.  Anchors found in one place only
are out; around the others, full windows are compared exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from cumulus.llm.exchange import Chunks, hits_for
from cumulus.llm.words import Words, find_words, sequences, text_bytes

#: Words of a repeated window; a repeat of at least so many is removed.
WINDOW = 13
#: Anchors of ANCHOR words at positions in COVER modulo PERIOD.  Every
#: difference modulo 7 is one of two numbers in the cover, so any two positions
#: have a common shift below PERIOD, and ANCHOR + PERIOD - 1 = WINDOW.
PERIOD, COVER, ANCHOR = 7, (1, 2, 4), 7


def anchors(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Position and hash of every anchor in texts long enough for a window."""
    size = np.diff(words.first)
    place = np.arange(len(words.starts)) - np.repeat(words.first[:-1], size)
    use = np.isin(place % PERIOD, COVER) & (words.left() >= ANCHOR) & (np.repeat(size, size) >= WINDOW)
    at = np.flatnonzero(use)
    return at, sequences(words.hashes, ANCHOR)[at]


def windows(words: Words, answers: dict, ranges: int) -> tuple[np.ndarray, np.ndarray]:
    """Position and hash of the windows around anchors found more than once."""
    at, keys = anchors(words)
    distinct, back, n = np.unique(keys, return_inverse=True, return_counts=True)
    shared = np.zeros(len(words.starts) + PERIOD + 1, np.int64)
    shared[at[((n > 1) | hits_for(distinct, answers, ranges))[back]] + 1] = 1
    sums = np.cumsum(shared)
    near = sums[PERIOD : PERIOD + len(words.starts)] > sums[: len(words.starts)]
    at = np.flatnonzero(near & (words.left() >= WINDOW))
    return at, sequences(words.hashes, WINDOW)[at]


def cut_words(data: np.ndarray, offsets: np.ndarray, words: Words, gone: np.ndarray) -> pa.Array:
    """The texts without the marked words and the white space after them."""
    text_of = np.repeat(np.arange(len(offsets) - 1), np.diff(words.first))
    end = np.append(words.starts[1:], len(data))
    last = words.first[1:][np.diff(words.first) > 0] - 1
    end[last] = offsets[text_of[last] + 1]
    change = np.zeros(len(data) + 1, np.int32)
    np.add.at(change, words.starts[gone], 1)
    np.add.at(change, end[gone], -1)
    stays = np.cumsum(change[:-1]) == 0
    kept = np.concatenate([[0], np.cumsum(stays)])[offsets]
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(kept.astype(np.int64)), pa.py_buffer(data[stays]))


def remove_repeats(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``docs`` without the words of every window that starts in a smaller ``doc_id`` too.

    Windows are judged on the texts as given.  Adds ``n_words`` and
    ``n_removed`` (replacing columns of those names) and keeps all others; the
    white space between kept words stays as it was.  Ids are integers.  Rows
    with one id count as one document; rows with a null id, and null texts,
    are returned as they are and match nothing.
    """
    own = [f for f in docs.schema if f.name not in ("n_words", "n_removed")]
    docs = docs.select(*[f"`{f.name}`" for f in own])
    schema = StructType([*own, StructField("n_words", LongType()), StructField("n_removed", LongType())])
    corpus = Chunks(docs.where(F.col(doc_id).isNotNull() & F.col(text).isNotNull()), doc_id, text)
    ranges = corpus.ranges

    def ask_anchors(table: pa.Table, _: dict) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(anchors(find_words(*text_bytes(table[text])))[1]), np.empty(0, np.int64)

    def ask_windows(table: pa.Table, answers: dict) -> tuple[np.ndarray, np.ndarray]:
        words = find_words(*text_bytes(table[text]))
        at, keys = windows(words, answers.get(0, {}), ranges)
        distinct, first = np.unique(keys, return_index=True)
        return distinct, owners(table, words)[at[first]]

    def owners(table: pa.Table, words: Words) -> np.ndarray:
        return np.repeat(table[doc_id].to_numpy().astype(np.int64), np.diff(words.first))

    def cut(table: pa.Table, answers: dict) -> pa.Table:
        data, offsets = text_bytes(table[text])
        words = find_words(data, offsets)
        at, keys = windows(words, answers.get(0, {}), ranges)
        distinct, first, back = np.unique(keys, return_index=True, return_inverse=True)
        owner = owners(table, words)
        repeated = hits_for(distinct, answers.get(1, {}), ranges)[back] | (owner[at] > owner[at[first]][back])
        cover = np.zeros(len(words.starts) + WINDOW + 1, np.int64)
        cover[at[repeated]] += 1
        cover[at[repeated] + WINDOW] -= 1
        gone = np.cumsum(cover)[: len(words.starts)] > 0
        removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[words.first])
        new = {text: cut_words(data, offsets, words, gone).cast(pa.string()),
               "n_words": pa.array(np.diff(words.first)), "n_removed": pa.array(removed)}
        names = [f.name for f in schema]
        return pa.Table.from_arrays([new[n] if n in new else table[n] for n in names], names)

    corpus.ask(ask_anchors, "passage-anchors")
    corpus.ask(ask_windows, "passage-windows")
    rest = docs.where(F.col(doc_id).isNull() | F.col(text).isNull())
    zero = F.lit(0).cast("long")
    words = F.size(F.array_remove(F.split(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+"), "")).cast("long")
    return corpus.finish(cut, schema).unionByName(rest.withColumns({"n_words": words, "n_removed": zero}))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What each document keeps once passages of earlier documents are removed."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    words = F.array_remove(F.split(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+"), "")
    return remove_repeats(docs).select(
        "doc_id", "n_words", "n_removed",
        F.sha2(F.array_join(words, " ").cast("binary"), 256).alias("kept_sha256"))
