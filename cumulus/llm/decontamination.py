"""Finding benchmark passages in training documents, changed words included.

A spaced seed hashes some of the words in a short span and ignores the rest,
so a replaced word does not hide a passage.  Seeds of the benchmark are looked
up under several fixed masks; around each hit the two texts are laid against
each other and the longest stretch that is mostly equal is measured.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type

from cumulus.llm.words import PLAIN, WORD_BASE, Words, find_words, mix, pieces, text_bytes

#: Word positions each seed looks at; of the words between, any may differ.
#: Every stretch that counts as a leak fits one of them somewhere, wherever its
#: unequal words are.
MASKS = [(0, 1, 2, 4, 5, 7), (0, 1, 3, 4, 6, 7), (0, 2, 3, 5, 6, 7), (0, 2, 4, 6, 7, 8), (0, 4, 5, 6, 7, 8)]
#: Equal words that make a stretch a leak, and the score of an unequal one
#: (an equal word scores 1), so a stretch needs more than two in three equal.
LEAST_EQUAL, UNEQUAL = 12, -2.0
#: Words of benchmark text sent to every task at once; a larger benchmark is
#: searched for in several passes.
BLOCK_WORDS = 2_000_000

_TABLE_BITS = 20
#: Word pairs compared at once where two texts are laid on each other at every shift.
_COMPARED = 1_000_000


def seeds(words: Words, mask: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every seed of one mask that fits in its text."""
    span = mask[-1] + 1
    at = np.flatnonzero(words.left() >= span)
    h = np.full(len(at), np.uint64(len(mask)))
    for o in mask:
        h = h * np.uint64(WORD_BASE) + words.hashes[at + o]
    return at, mix(h)


def runs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Where runs of equal pairs begin, and the end of the last."""
    begins = np.ones(len(first), bool)
    begins[1:] = (first[1:] != first[:-1]) | (second[1:] != second[:-1])
    return np.append(np.flatnonzero(begins), len(first))


def counted(n: np.ndarray) -> np.ndarray:
    """0, 1, ... up to each of the given numbers, one after another."""
    return np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)


@dataclass
class Items:
    """Benchmark texts as words, with their sorted seeds under every mask."""

    ids: list
    words: Words

    def __post_init__(self):
        self.text_of = np.repeat(np.arange(len(self.ids)), np.diff(self.words.first))
        self.index = []
        for mask in MASKS:
            at, h = seeds(self.words, mask)
            order = np.lexsort((self.text_of[at], h))
            present = np.zeros(1 << _TABLE_BITS, bool)
            present[(h >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)] = True
            at, h = at[order], h[order]
            begins = runs(h, self.text_of[at])
            self.index.append((mask, h[begins[:-1]], begins, at, present))

    def hits(self, docs: Words) -> tuple[np.ndarray, np.ndarray]:
        """Where equal seeds lay texts and items on each other.

        The first array has distinct (text, item, shift) rows; word ``i`` of all
        documents lies on ``i - shift``.  The second has (text, item) rows that
        share more pairs of seeds than there are shifts, as texts that repeat a
        few words do; their pairs are not listed, and any shift may be a hit.
        """
        text_of = np.repeat(np.arange(len(docs.first) - 1), np.diff(docs.first))
        found, full = [np.empty((0, 3), np.int64)], [np.empty((0, 2), np.int64)]
        for mask, keys, begins, places, present in self.index:
            at, h = seeds(docs, mask)
            maybe = present[(h >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)]
            at, h = at[maybe], h[maybe]
            order = np.lexsort((text_of[at], h))
            at, h = at[order], h[order]
            own = runs(h, text_of[at])
            low, high = (np.searchsorted(keys, h[own[:-1]], side) for side in ("left", "right"))
            # One row per seed, text that has it and item that has it.
            a = np.repeat(np.arange(len(low)), high - low)
            b = np.repeat(low, high - low) + counted(high - low)
            n = np.diff(own)[a] * np.diff(begins)[b]
            text, item = text_of[at[own[a]]], self.text_of[places[begins[b]]]
            _, pair = np.unique(text * len(self.ids) + item, return_inverse=True)
            shifts = np.diff(docs.first)[text] + np.diff(self.words.first)[item]
            many = np.bincount(pair, n)[pair] > shifts
            full.append(np.stack([text[many], item[many]], 1))
            a, b, n = a[~many], b[~many], n[~many]
            nth, wide = counted(n), np.repeat(np.diff(begins)[b], n)
            i = at[np.repeat(own[a], n) + nth // wide]
            j = places[np.repeat(begins[b], n) + nth % wide]
            found.append(np.unique(np.stack([text_of[i], self.text_of[j], i - j], 1), axis=0))
        return np.unique(np.concatenate(found), axis=0), np.unique(np.concatenate(full), axis=0)

    def best_overlap(self, docs: Words, text: int, item: int) -> tuple[int, int, int]:
        """The best stretch on any shift, as ``overlap`` gives it for one."""
        own = self.words.hashes[self.words.first[item] : self.words.first[item + 1]]
        n, edge = len(own), np.zeros(len(own) - 1, np.uint64)
        laid = sliding_window_view(np.concatenate([edge, docs.hashes[docs.first[text] : docs.first[text + 1]], edge]), n)
        best = (0, 0, 0)
        for k in range(0, len(laid), max(1, _COMPARED // n)):
            equal = laid[k : k + max(1, _COMPARED // n)] == own
            sums = np.zeros((len(equal), n + 1))
            np.cumsum(np.where(equal, 1.0, UNEQUAL), axis=1, out=sums[:, 1:])
            gain = sums - np.minimum.accumulate(sums, axis=1)
            end = gain.argmax(axis=1)
            most = gain[np.arange(len(end)), end]
            sums[np.arange(n + 1) > end[:, None]] = np.inf
            start = sums.argmin(axis=1)
            words = np.rint((most - UNEQUAL * (end - start)) / (1 - UNEQUAL)).astype(np.int64)
            begin = np.arange(k, k + len(end)) - (n - 1)
            row = np.lexsort((begin + end, begin + start, words))[-1]
            best = max(best, (int(words[row]), int(begin[row] + start[row]), int(begin[row] + end[row])))
        return best

    def overlap(self, docs: Words, text: int, item: int, shift: int) -> tuple[int, int, int]:
        """The best stretch on one shift: equal words, first word and end within the text."""
        a, b = self.words.first[item : item + 2]
        low, high = max(a, docs.first[text] - shift), min(b, docs.first[text + 1] - shift)
        equal = self.words.hashes[low:high] == docs.hashes[low + shift : high + shift]
        sums = np.concatenate([[0.0], np.cumsum(np.where(equal, 1.0, UNEQUAL))])
        gain = sums - np.minimum.accumulate(sums)
        end = int(np.argmax(gain))
        start = int(np.argmin(sums[: end + 1]))
        begin = int(low + shift - docs.first[text])
        return int(equal[start:end].sum()), begin + start, begin + end

    def leaks(self, docs: Words) -> dict[tuple[int, int], tuple[int, int, int]]:
        """The longest leak of every (text, item) that has one."""
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        hits, full = self.hits(docs)
        stretches = chain(
            ((text, item, self.overlap(docs, text, item, shift)) for text, item, shift in hits.tolist()),
            ((text, item, self.best_overlap(docs, text, item)) for text, item in full.tolist()))
        for text, item, found in stretches:
            if found[0] >= LEAST_EQUAL and found > best.get((text, item), (0, 0, 0)):
                best[text, item] = found
        return best


def plain_words(column: pa.Array) -> Words:
    """Words without regard to case and ASCII punctuation."""
    data, offsets = text_bytes(column)
    return find_words(PLAIN[data], offsets)


def item_blocks(items: DataFrame, item_id: str, text: str) -> Iterator[Items]:
    """The distinct benchmark items in blocks of about ``BLOCK_WORDS`` words."""
    ids, texts, n = [], [], 0
    for row in items.where(f"`{text}` is not null").select(item_id, text).distinct().toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        n += len(row[1].split())
        if n >= BLOCK_WORDS:
            yield Items(ids, plain_words(pa.array(texts)))
            ids, texts, n = [], [], 0
    if ids:
        yield Items(ids, plain_words(pa.array(texts)))


def benchmark_leaks(
    docs: DataFrame, items: DataFrame, text: str = "text", doc_id: str = "doc_id", item_id: str = "item_id",
) -> DataFrame:
    """Documents that hold a passage of a benchmark item.

    Returns one row per document row and item: the two ids, the equal words
    of the longest stretch, and its word range in the document (words being
    runs of letters and digits).  Items under ``LEAST_EQUAL`` words are too
    short to be told from chance and match nothing; null texts are empty.
    """
    spark = docs.sparkSession
    docs = docs.select(doc_id, text)
    schema = (f"`{doc_id}` {docs.schema[doc_id].dataType.simpleString()}, "
              f"`{item_id}` {items.schema[item_id].dataType.simpleString()}, "
              "equal_words int, first_word int, end_word int")
    kinds = spark.createDataFrame([], schema)
    out = kinds
    for block in item_blocks(items, item_id, text):
        shared = spark.sparkContext.broadcast(block)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in pieces(batches, text):
                found = shared.value.leaks(plain_words(batch.column(text)))
                rows = list(found)
                yield pa.RecordBatch.from_arrays([
                    batch.column(doc_id).take(pa.array([t for t, _ in rows], pa.int64())),
                    pa.array([shared.value.ids[i] for _, i in rows], item_type),
                    *[pa.array([found[r][k] for r in rows], pa.int32()) for k in range(3)],
                ], names)

        names = kinds.columns
        item_type = to_arrow_type(items.schema[item_id].dataType)
        out = out.unionByName(docs.mapInArrow(run, kinds.schema))
    return out


def without_leaks(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id") -> DataFrame:
    """The rows of ``docs`` that hold no passage of any benchmark item."""
    for block in item_blocks(items, item_id, text):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in pieces(batches, text):
                keep = np.ones(batch.num_rows, bool)
                keep[[t for t, _ in shared.value.leaks(plain_words(batch.column(text)))]] = False
                yield batch.filter(pa.array(keep))

        docs = docs.mapInArrow(run, docs.schema)
    return docs


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that contains part of a benchmark item, with that item."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return benchmark_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
