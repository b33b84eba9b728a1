"""Byte-level BPE: texts to token ids and back.

A pre-token starts as a doubly linked list of byte symbols.  A priority queue
holds the mergeable neighbours by merge rank; an entry whose symbols have since
changed is stale and is skipped.  So a pre-token of any length takes
``n log n`` steps.  Results are kept per worker, as most words repeat.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from cumulus.llm.idle import forgets_when_idle
from cumulus.llm.words import BLOCK, pieces

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words kept per worker; a full cache is emptied, which changes no result.
CACHED = 500_000


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in vocabulary files.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the characters from 256 on, in order.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class Context(Exception):
    """A piece of text whose split depends on what stands beside it."""


class _Units(dict):
    """Token ids of texts between single spaces, by unit."""

    def __init__(self, codec: Codec, lead: str):
        super().__init__()
        self.codec, self.lead = codec, lead

    def __missing__(self, unit: str) -> tuple[int, ...]:
        if not unit and self.lead or unit[:1].isspace() or unit[-1:].isspace():
            raise Context
        ids = self.codec.encode_exactly(self.lead + unit)
        if len(self) >= CACHED:
            self.clear()
        if len(unit) < 100:
            self[unit] = ids
        return ids


class Codec:
    """Encoder and decoder for one vocabulary file (the JSON text of a byte-level BPE)."""

    def __init__(self, definition: str):
        d = json.loads(definition)
        vocabulary = d["model"]["vocab"]
        symbols = byte_symbols()
        self.byte_ids = [vocabulary[s] for s in symbols]
        # A pair of ids as one number gives its rank; a rank gives the merged id.
        self.ranks = {
            vocabulary[a] << 32 | vocabulary[b]: rank for rank, (a, b) in enumerate(d["model"]["merges"])}
        self.merged = [vocabulary[a + b] for a, b in d["model"]["merges"]]
        self.special = {t["content"]: t["id"] for t in d["added_tokens"]}
        to_byte = {s: b for b, s in enumerate(symbols)}
        self.strings = {i: bytes(to_byte[c] for c in s) for s, i in vocabulary.items()}
        self.strings |= {i: s.encode() for s, i in self.special.items()}
        self.table = pa.array([self.strings.get(i) for i in range(max(self.strings) + 1)], pa.large_binary())
        self.split = regex.compile(SPLIT)
        self.parts = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.words: dict[str, tuple[int, ...]] = {}
        self.first, self.rest = _Units(self, ""), _Units(self, " ")

    def forget(self) -> None:
        """Empty the caches; results stay the same."""
        for cache in (self.words, self.first, self.rest):
            cache.clear()

    def merge(self, word: bytes) -> tuple[int, ...]:
        """Token ids of one pre-token.

        ``rank`` holds the merge rank of every symbol with the one after it. A
        queue entry is that rank and the symbol's place in one number.
        """
        ids = [self.byte_ids[b] for b in word]
        n = len(ids)
        find, merged = self.ranks.get, self.merged
        rank = [find(a << 32 | b, -1) for a, b in zip(ids, ids[1:])]
        queue = [r * n + i for i, r in enumerate(rank) if r >= 0]
        rank.append(-1)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        heapify(queue)
        while queue:
            r, i = divmod(heappop(queue), n)
            if rank[i] != r:
                continue  # stale: one of the two symbols has been merged since
            new, j = merged[r], after[i]
            k = after[i] = after[j]
            ids[i], ids[j], rank[i], rank[j] = new, -1, -1, -1
            if k < n:
                before[k] = i
                r = rank[i] = find(new << 32 | ids[k], -1)
                if r >= 0:
                    heappush(queue, r * n + i)
            h = before[i]
            if h >= 0:
                r = rank[h] = find(ids[h] << 32 | new, -1)
                if r >= 0:
                    heappush(queue, r * n + h)
        return tuple([i for i in ids if i >= 0])

    def encode_exactly(self, text: str) -> tuple[int, ...]:
        """Token ids of a text without special tokens, pre-token by pre-token."""
        words = self.split.findall(text)
        if len(words) == 1:
            return self.words.get(text) or self.merge(text.encode())
        out: list[int] = []
        for word in words:
            ids = self.words.get(word) or word[0] == " " and self.rest.get(word[1:])
            if not ids:
                ids = self.merge(word.encode())
                if len(self.words) >= CACHED:
                    self.words.clear()
                if len(word) < 100:
                    self.words[word] = ids
            out += ids
        return tuple(out)

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a whole text; special strings in it become their tokens.

        A text is looked up by what stands between its single spaces.  Where
        more white space meets, its split depends on both sides and the text
        is split as a whole.
        """
        if self.parts and any(s in text for s in self.special):
            return np.concatenate([
                np.array([self.special[p]], np.int32) if p in self.special else self.encode(p)
                for p in self.parts.split(text)])
        if not text:
            return np.empty(0, np.int32)
        head, *units = text.split(" ")
        try:
            known = chain(self.first[head], chain.from_iterable(map(self.rest.__getitem__, units)))
            return np.fromiter(known, np.int32)
        except Context:
            return np.array(self.encode_exactly(text), np.int32)

    def decode(self, ids: list[int]) -> str:
        """The text of token ids; bytes that aren't UTF-8 become U+FFFD."""
        return b"".join(map(self.strings.__getitem__, ids)).decode("utf-8", "replace")

    def decode_all(self, tokens: pa.ListArray) -> pa.Array:
        """The texts of many rows of token ids at once; a null row gives an empty text."""
        ends = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(tokens), 0).to_numpy())])
        joined = self.table.take(tokens.flatten())
        places = np.frombuffer(joined.buffers()[1], np.int64, len(joined) + 1) if len(joined) else np.zeros(1, np.int64)
        texts = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(tokens), [None, pa.py_buffer(places[ends]), joined.buffers()[2]])
        try:
            return texts.cast(pa.large_string()).cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([t.decode("utf-8", "replace") for t in texts.to_pylist()], pa.string())


_codecs: dict[int, Codec] = {}


def codec(definition: str) -> Codec:
    """This process's codec for a vocabulary, made once and kept with its caches."""
    key = hash(definition)
    if key not in _codecs:
        _codecs[key] = Codec(definition)
    return _codecs[key]


def read_vocabulary(name: str, folder: str | None = None) -> str:
    """Text of a vocabulary file; the folder defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def _with(schema: StructType, name: str, kind) -> StructType:
    return StructType([f for f in schema if f.name != name] + [StructField(name, kind)])


def _append(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    keep = [i for i, n in enumerate(batch.schema.names) if n != name]
    return pa.RecordBatch.from_arrays(
        [batch.column(i) for i in keep] + [values], [batch.schema.names[i] for i in keep] + [name])


def _encoded(own: Codec, texts: pa.Array) -> pa.ListArray:
    ids = [own.encode(t or "") for t in texts.to_pylist()]
    return pa.ListArray.from_arrays(np.cumsum([0, *map(len, ids)]).astype(np.int32), np.concatenate(ids))


def encode(docs: DataFrame, definition: str, text: str = "text", out: str = "tokens") -> DataFrame:
    """Add the token ids of every whole text as ``out``, replacing a column of that name.

    A null or empty text has no tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(shared.value)
        with forgets_when_idle(own.forget):
            for batch in pieces(batches, text, BLOCK):
                yield _append(batch, out, _encoded(own, batch.column(text)))

    return docs.mapInArrow(run, _with(docs.schema, out, ArrayType(IntegerType())))


def decode(rows: DataFrame, definition: str, tokens: str = "tokens", out: str = "decoded") -> DataFrame:
    """Add the text of every row's token ids as ``out``; null ids give an empty text."""
    shared = rows.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(shared.value)
        with forgets_when_idle(own.forget):
            for batch in batches:
                for a in range(0, batch.num_rows, 500):
                    part = batch.slice(a, 500)
                    yield _append(part, out, own.decode_all(part.column(tokens)))

    return rows.mapInArrow(run, _with(rows.schema, out, StringType()))


def round_trip(docs: DataFrame, definition: str, text: str = "text") -> DataFrame:
    """``docs`` with its texts encoded as ``tokens``, and those decoded again as ``decoded``.

    The same as :func:`decode` after :func:`encode`, but each task needs one
    worker with one vocabulary for both, and token ids don't travel back to it.
    The text itself is left out; columns named like the new ones are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    others = StructType([f for f in docs.schema if f.name != text])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(shared.value)
        with forgets_when_idle(own.forget):
            for batch in pieces(batches, text, BLOCK):
                tokens = _encoded(own, batch.column(text))
                rest = batch.select([n for n in batch.schema.names if n != text])
                yield _append(_append(rest, "tokens", tokens), "decoded", own.decode_all(tokens))

    return docs.mapInArrow(run, _with(_with(others, "tokens", ArrayType(IntegerType())), "decoded", StringType()))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode all documents; digests of both show a round trip that fails."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return round_trip(docs, read_vocabulary("byte_bpe_50k.json")).select(
        "doc_id", F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
