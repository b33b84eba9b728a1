"""Removing every byte string of a given length that occurs more than once.

Stretches of text that can hold such a string go into a suffix array per chunk
of the corpus.  It is built by sorting the first symbols and then refining the
groups that are still tied, doubling the compared length each time; common
prefixes of neighbours show which strings occur twice in the chunk.  The
chunks' sorted classes are merged by binary search to find strings that occur
in several chunks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from cumulus.llm.exchange import Answers, Chunks, hits_for
from cumulus.llm.words import CODES, mix, powers, text_bytes

#: Bytes of a repeated string.
LENGTH = 200
#: A context of CONTEXT bytes is a landmark if its hash is the least of NEAR
#: neighbouring ones.  Any two equal strings have equal landmarks.
CONTEXT, NEAR = 64, 64
#: Symbols compared in the first sort, nine bits each.
PACKED = 7
#: Suffixes that one lane of the common prefix search walks through.
LANE = 128


def window_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` bytes from every position that has so many after it."""
    n = len(data) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    power, inverse = powers(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(CODES[data] * power, out=sums[1:])
    return mix((sums[size:] - sums[:n]) * inverse[:n])


def sliding(values: np.ndarray, size: int, least: np.ufunc) -> np.ndarray:
    """``least`` (minimum or maximum) over the ``size`` values from each position on."""
    n = len(values) - size + 1
    pad = -len(values) % size
    blocks = np.concatenate([values, np.repeat(values[-1:], pad)]).reshape(-1, size)
    forward = least.accumulate(blocks, axis=1).ravel()
    backward = least.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return least(backward[:n], forward[size - 1 : size - 1 + n])


def room(offsets: np.ndarray) -> np.ndarray:
    """Bytes from every position to the end of its text."""
    return np.repeat(offsets[1:], np.diff(offsets)) - np.arange(offsets[-1])


def landmarks(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Landmark hashes of a chunk: one per landmark, and the one that each position sees.

    The third array says where the seen landmark lies in the same text.
    """
    hashes = window_hashes(data, CONTEXT)
    if len(hashes) < NEAR:
        return np.empty(0, np.uint64), np.empty(0, np.uint64), np.empty(0, bool)
    seen = sliding(hashes, NEAR, np.minimum)
    valid = room(offsets)[: len(seen)] >= CONTEXT + NEAR - 1
    # A context is a landmark if some window around it has no smaller hash.
    usable = np.concatenate([np.zeros(NEAR - 1, np.uint64), np.where(valid, seen, 0), np.zeros(NEAR - 1, np.uint64)])
    return hashes[sliding(usable, NEAR, np.maximum) == hashes], seen, valid


def candidates(data: np.ndarray, offsets: np.ndarray, answers: Answers, ranges: int) -> np.ndarray:
    """Starts of strings all of whose landmarks are found more than once."""
    found, seen, valid = landmarks(data, offsets)
    if len(data) < LENGTH or not len(seen):
        return np.empty(0, np.int64)
    keys, n = np.unique(found, return_counts=True)
    shared = np.append((n > 1) | hits_for(keys, answers.get(0, {}), ranges), False)
    change = np.flatnonzero(np.append(True, seen[1:] != seen[:-1]))
    place = np.searchsorted(keys, seen[change])
    known = np.append(keys, 0)[place] == seen[change]
    alone = np.repeat(~(shared[place] & known), np.diff(np.append(change, len(seen))))
    sums = np.concatenate([[0], np.cumsum(alone | ~valid)])
    span = LENGTH - CONTEXT - NEAR + 2
    clear = sums[span:] == sums[:-span]
    return np.flatnonzero(clear & (room(offsets)[: len(clear)] >= LENGTH))


def packed(symbols: np.ndarray) -> np.ndarray:
    """The first ``PACKED`` symbols of every suffix as one number."""
    padded = np.concatenate([symbols, np.zeros(PACKED, symbols.dtype)]).astype(np.uint64)
    key = np.zeros(len(symbols), np.uint64)
    for k in range(PACKED):
        key = key << np.uint64(9) | padded[k : k + len(symbols)]
    return key


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """All suffixes in order.

    A suffix's rank is the first place of its group of ties.  A group is
    refined by the ranks of the suffixes that begin where the compared part
    ends; groups of one are done and are not touched again.
    """
    n = len(symbols)
    key = packed(symbols)
    order = np.argsort(key)
    ranks = np.full(n + 1, -1, np.int64)
    places, key, size = np.arange(n), key[order], PACKED
    while len(places):
        begins = np.append(True, key[1:] != key[:-1])
        head = places[np.maximum.accumulate(np.where(begins, np.arange(len(places)), 0))]
        ranks[order[places]] = head
        tied = ~(begins & np.append(begins[1:], True))
        places = places[tied]
        suffixes = order[places]
        key = ranks[suffixes] * (n + 1) + ranks[np.minimum(suffixes + size, n)] + 1
        by = np.argsort(key)
        order[places], key = suffixes[by], key[by]
        size *= 2
    return order


def common_prefixes(symbols: np.ndarray, order: np.ndarray, limit: int) -> np.ndarray:
    """Symbols each place of the order shares with the one before, up to ``limit`` and a zero.

    Going through the suffixes in text order, the common prefix shrinks by at
    most one a step, so what is known needs no second look.  That holds only
    for a complete order.  The text is walked in many lanes at once.
    """
    n = len(symbols)
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    symbols = np.concatenate([symbols, np.zeros(limit + PACKED, symbols.dtype)])
    key = packed(symbols)
    whole = sliding(symbols[: len(symbols)], PACKED, np.minimum) > 0
    shared, length = np.zeros(n, np.int64), np.zeros(-(-n // LANE), np.int64)
    for step in range(min(LANE, n)):
        at = np.arange(step, n, LANE)
        length = np.maximum(length[: len(at)] - 1, 0)
        length[before[at] < 0] = 0
        lanes = np.flatnonzero((before[at] >= 0) & (length < limit))
        one = []
        while len(lanes):
            a, b = at[lanes] + length[lanes], before[at[lanes]] + length[lanes]
            same = (key[a] == key[b]) & whole[a]
            one.append(lanes[~same])
            lanes = lanes[same]
            length[lanes] += PACKED
            lanes = lanes[length[lanes] < limit]
        lanes = np.concatenate([np.empty(0, np.int64), *one])
        while len(lanes):
            a, b = at[lanes] + length[lanes], before[at[lanes]] + length[lanes]
            lanes = lanes[(symbols[a] == symbols[b]) & (symbols[a] > 0)]
            length[lanes] += 1
        shared[at] = np.minimum(length, limit)
    return shared[order]


def classes(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The given strings of ``LENGTH`` bytes in sorted order, and where a new one begins."""
    if not len(starts):
        return starts, np.empty(0, bool)
    change = np.zeros(len(data) + 1, np.int32)
    change[starts] += 1
    np.add.at(change, starts + LENGTH, -1)
    used = np.flatnonzero(np.cumsum(change[:-1]))
    # Stretches are put one after another with a zero between them.
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    apart = np.append(False, (np.diff(used) > 1) | edge[used[1:]])
    place = np.arange(len(used)) + np.cumsum(apart)
    symbols = np.zeros(place[-1] + 2, np.int16)
    symbols[place] = data[used] + np.int16(1)
    origin = np.full(len(symbols), -1)
    origin[place] = used
    order = suffix_array(symbols)
    differs = common_prefixes(symbols, order, LENGTH) < LENGTH
    asked = np.zeros(len(data) + 1, bool)
    asked[starts] = True
    own = asked[origin[order]]
    # Between two strings of interest a new class begins if any neighbours differ.
    group = np.cumsum(differs)[own]
    return origin[order][own], np.append(True, group[1:] != group[:-1])


def remove_repeated_strings(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Cut every byte that lies in a ``LENGTH``-byte string found at two places or more.

    Texts are UTF-8 bytes, strings never cross them, and all are judged as
    given.  Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of
    removed bytes) and ``kept`` (the other bytes; a cut may split a character)
    for every row.  A null text is empty; repeated rows remove each other.
    """
    schema = StructType([
        docs.schema[doc_id], *[StructField(n, LongType()) for n in ("n_bytes", "n_removed", "n_spans")],
        StructField("kept", BinaryType())])
    filled = docs.select(doc_id, F.coalesce(F.col(text), F.lit("")).alias(text))
    corpus = Chunks(filled, doc_id, text)
    ranges = corpus.ranges

    def ask_landmarks(table: pa.Table, _: Answers) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(landmarks(*text_bytes(table[text]))[0]), np.empty(0, np.int64)

    def ask_strings(table: pa.Table, answers: Answers) -> tuple[np.ndarray, np.ndarray]:
        """A hash per class of equal strings, and whether the class has several of them."""
        data, offsets = text_bytes(table[text])
        starts, begins = classes(data, offsets, candidates(data, offsets, answers, ranges))
        first = np.flatnonzero(begins)
        keys, which = np.unique(window_hashes(data, LENGTH)[starts[first]], return_inverse=True)
        return keys, np.bincount(which, np.diff(np.append(first, len(starts))), len(keys)) > 1

    def cut(table: pa.Table, answers: Answers) -> pa.Table:
        """Remove the strings whose class has been found at several places."""
        data, offsets = text_bytes(table[text])
        starts = candidates(data, offsets, answers, ranges)
        keys, which = np.unique(window_hashes(data, LENGTH)[starts], return_inverse=True)
        gone = starts[hits_for(keys, answers.get(1, {}), ranges)[which]]
        change = np.zeros(len(data) + 1, np.int32)
        change[gone] += 1
        np.add.at(change, gone + LENGTH, -1)
        removed = np.cumsum(change[:-1]) > 0
        first = removed.copy()
        first[1:] &= ~removed[:-1]
        inner = offsets[offsets < len(data)]
        first[inner] = removed[inner]
        total = lambda marks: np.concatenate([[0], np.cumsum(marks)])[offsets]
        kept = total(~removed)
        return pa.Table.from_arrays([
            table[doc_id], pa.array(np.diff(offsets)), pa.array(np.diff(total(removed))), pa.array(np.diff(total(first))),
            pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(offsets) - 1, [
                None, pa.py_buffer(kept.astype(np.int64)), pa.py_buffer(data[~removed])]).cast(pa.binary()),
        ], schema.names)

    corpus.ask(ask_landmarks, "string-landmarks")
    corpus.ask(ask_strings, "string-classes", repeats=True)
    return corpus.finish(cut, schema)


def document_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What each document keeps once all repeated 200-byte strings are removed."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return remove_repeated_strings(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
