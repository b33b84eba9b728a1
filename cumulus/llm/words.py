"""Words of Arrow text columns as positions and 64-bit hashes.

A word is a run of bytes other than space and the control characters 9 to 13,
so words are the same for every encoding of white space outside ASCII.  All
work is done with numpy on the UTF-8 bytes of a whole batch: no Python string
is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Lower case, with every ASCII sign that is no letter or digit as a space.
PLAIN = np.array([c if c > 127 or chr(c).isalnum() else 32 for c in LOWER.tolist()], np.uint8)

#: Bytes hashed at once; bounds the scratch memory for texts of any length.
BLOCK = 1 << 20
#: Multiplier of the byte polynomial and of word sequences; both odd, so that
#: multiplication modulo 2**64 can be undone.
BYTE_BASE = 0x9E3779B97F4A7C15
WORD_BASE = 0xD6E8FEB86659FD93
#: A random 64-bit value for every byte.
CODES = np.random.default_rng(20230131).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of BYTE_BASE and of its inverse modulo 2**64."""
    have = _powers.get(0)
    if have is None or len(have[0]) < n:
        size = max(n, BLOCK + 4096)
        both = []
        for base in (BYTE_BASE, pow(BYTE_BASE, -1, 2**64)):
            p = np.full(size, base, np.uint64)
            p[0] = 1
            both.append(np.cumprod(p, dtype=np.uint64))
        have = (both[0], both[1])
        if size <= BLOCK + 4096:
            _powers[0] = have
    return have[0][:n], have[1][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (one to one)."""
    h = h ^ (h >> np.uint64(33))
    h *= np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and the offset of each text.

    A null text counts as empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks() if column.num_chunks != 1 else column.chunk(0)
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks)
    column = column.cast(pa.large_string()).fill_null("")
    n = len(column)
    offsets = np.frombuffer(column.buffers()[1], np.int64, n + 1, column.offset * 8) if n else np.zeros(1, np.int64)
    body = column.buffers()[2]
    data = np.frombuffer(body, np.uint8) if body is not None and body.size else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


@dataclass
class Words:
    """The words of several texts: byte ranges, hashes and each text's first word."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray  # text i has the words first[i] to first[i + 1]

    def left(self) -> np.ndarray:
        """Words from each word to the end of its text, itself included."""
        return np.repeat(self.first[1:], np.diff(self.first)) - np.arange(len(self.starts))


def find_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Words of the texts ``data[offsets[i]:offsets[i + 1]]``."""
    inside = ~SPACE[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(starts, ends, hash_ranges(data, starts, ends), np.searchsorted(starts, offsets))


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each byte range; the ranges follow one another.

    A range's value is its polynomial over the random byte codes: a difference
    of running sums, shifted back by the inverse power of its start.
    """
    out = np.empty(len(starts), np.uint64)
    a = 0
    while a < len(starts):
        b = max(a + 1, int(np.searchsorted(starts, starts[a] + BLOCK)))
        lo, hi = int(starts[a]), int(ends[b - 1])
        power, inverse = powers(hi - lo)
        sums = np.zeros(hi - lo + 1, np.uint64)
        np.cumsum(CODES[data[lo:hi]] * power, out=sums[1:])
        s = starts[a:b] - lo
        out[a:b] = (sums[ends[a:b] - lo] - sums[s]) * inverse[s]
        a = b
    return mix(out)


def sequences(hashes: np.ndarray, k: int) -> np.ndarray:
    """Hash of the ``k`` words from each word on (callers leave out those past a text's end)."""
    n = len(hashes) - k + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    h = hashes[:n].copy()
    for i in range(1, k):
        h *= np.uint64(WORD_BASE)
        h += hashes[i : i + n]
    return mix(h)


def shingle_sets(column: pa.Array | pa.ChunkedArray, k: int) -> list[np.ndarray]:
    """Sorted distinct hashes of every text's ``k``-word shingles, A to Z in lower case.

    A text of fewer words has its whole sequence as one shingle; a text without
    words has none.
    """
    data, offsets = text_bytes(column)
    words = find_words(LOWER[data], offsets)
    hashes = sequences(words.hashes, k)
    out = []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        n = b - a
        if n >= k:
            out.append(np.unique(hashes[a : b - k + 1]))
        else:
            out.append(mix(sequences(words.hashes[a:b], n) + np.uint64(n)) if n else np.empty(0, np.uint64))
    return out


def pieces(batches: Iterator[pa.RecordBatch], text: str, size: int = 4 * BLOCK) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows so that each holds about ``size`` bytes of text.

    A single longer text stays whole in a batch of its own.
    """
    for batch in batches:
        column = batch.column(text).cast(pa.large_string()).fill_null("")
        n = len(column)
        if not n:
            continue
        offsets = np.frombuffer(column.buffers()[1], np.int64, n + 1, column.offset * 8)
        a = 0
        while a < n:
            b = max(a + 1, int(np.searchsorted(offsets, offsets[a] + size, "right")) - 1)
            yield batch.slice(a, b - a)
            a = b
