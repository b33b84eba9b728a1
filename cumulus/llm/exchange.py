"""Asking, from every chunk of a corpus, about keys in all other chunks.

Documents are dealt into chunks of bounded size by a hash of the row.  A chunk
sends each of its distinct 64-bit keys once, packed by key range, however many
of its documents hold it; the task of a range compares the chunks' sorted runs
and answers with one bit per key.  As a chunk can be computed again with the
same result, positions never travel, and a key held by a large share of all
documents costs one entry per chunk.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.llm.staging import stored

ASK = "_range int, _chunk int, keys binary, owners binary"
ANSWER = "_chunk int, _range int, step int, hits binary"
#: Text bytes that share a task, and those whose keys share a range.
CHUNK_BYTES, RANGE_BYTES = 3_000_000, 64_000_000

Answers = dict[int, dict[int, np.ndarray]]
Ask = Callable[[pa.Table, Answers], tuple[np.ndarray, np.ndarray]]


class Chunks:
    """A corpus in chunks, with the answers its chunks have had so far."""

    def __init__(self, docs: DataFrame, doc_id: str, text: str):
        spark = docs.sparkSession
        size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
        parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
        chunks, self.ranges = max(2 * parts, size // CHUNK_BYTES + 1), max(parts, size // RANGE_BYTES + 1)
        self.doc_id, self.text = doc_id, text
        # A name that no column of the documents has.
        self.chunk = "_chunk" + "_" * max(map(len, docs.columns))
        self.docs = docs.withColumn(self.chunk, F.pmod(F.xxhash64(doc_id, text), F.lit(chunks)).cast("int"))
        self.answers = spark.createDataFrame([], ANSWER)
        self.steps = 0

    def ask(self, keys_of: Ask, name: str, repeats: bool = False) -> None:
        """Send every chunk's keys and store the answers as the next step.

        ``keys_of`` gets a chunk and earlier answers; it returns sorted
        distinct keys and the least owner of each in the chunk, or no owners.
        The answer is whether a smaller owner holds the key in another chunk,
        or, without owners, whether any other chunk holds it.  With
        ``repeats``, a flag for each key takes the owner's place: whether its
        chunk holds it more than once, which makes the answer yes as well.
        """
        ranges, step, doc_id, text = self.ranges, self.steps, self.doc_id, self.text

        def send(table: pa.Table, answers: pa.Table) -> pa.Table:
            if not table.num_rows:
                return pa.Table.from_pylist([], _arrow(ASK))
            keys, owners = keys_of(in_order(table, doc_id, text), read_answers(answers))
            cuts = np.searchsorted(range_of(keys, ranges), np.arange(ranges + 1))
            rows = [(int(r), cuts[r], cuts[r + 1]) for r in np.flatnonzero(np.diff(cuts))]
            return pa.Table.from_arrays([
                pa.array([r for r, _, _ in rows], pa.int32()),
                pa.array([table["_chunk"][0].as_py()] * len(rows), pa.int32()),
                pa.array([keys[a:b].tobytes() for _, a, b in rows], pa.binary()),
                pa.array([owners[a:b].tobytes() for _, a, b in rows], pa.binary()),
            ], schema=_arrow(ASK))

        def compare(table: pa.Table) -> pa.Table:
            keys = [np.frombuffer(k, np.uint64) for k in table["keys"].to_pylist()]
            owners = [np.frombuffer(o, bool if repeats else np.int64) for o in table["owners"].to_pylist()]
            if repeats:
                hits = (found | again for found, again in zip(found_elsewhere(keys), owners))
            else:
                hits = smaller_elsewhere(keys, owners) if len(owners[0]) else found_elsewhere(keys)
            return pa.Table.from_arrays([
                table["_chunk"], table["_range"], pa.array([step] * len(keys), pa.int32()),
                pa.array([np.packbits(h).tobytes() for h in hits], pa.binary()),
            ], schema=_arrow(ANSWER))

        asked = (
            self.docs.select(F.col(self.chunk).alias("_chunk"), doc_id, text).groupBy("_chunk")
            .cogroup(self.answers.groupBy("_chunk")).applyInArrow(send, ASK)
        )
        new = stored(asked.groupBy("_range").applyInArrow(compare, ANSWER), name)
        self.answers = new if not self.steps else self.answers.unionByName(new)
        self.steps += 1

    def finish(self, result_of: Callable[[pa.Table, Answers], pa.Table], schema) -> DataFrame:
        """One result table per chunk, made from its rows and all answers."""
        doc_id, text = self.doc_id, self.text

        def run(table: pa.Table, answers: pa.Table) -> pa.Table:
            return result_of(in_order(table, doc_id, text), read_answers(answers))

        return self.docs.groupBy(self.chunk).cogroup(self.answers.groupBy("_chunk")).applyInArrow(run, schema)


def in_order(table: pa.Table, doc_id: str, text: str) -> pa.Table:
    """A chunk's rows in an order that every computation of it repeats."""
    return table.sort_by([(doc_id, "ascending"), (text, "ascending")])


def range_of(keys: np.ndarray, ranges: int) -> np.ndarray:
    """Number of the key range of each key; ranges follow the keys' order."""
    return ((keys >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)


def read_answers(table: pa.Table) -> Answers:
    """Answer bits by step and key range, each range padded to whole bytes."""
    rows = sorted(zip(*(table[c].to_pylist() for c in ("step", "_range", "hits"))))
    out: Answers = {}
    for step, r, hits in rows:
        out.setdefault(step, {})[r] = np.unpackbits(np.frombuffer(hits, np.uint8)).astype(bool)
    return out


def hits_for(keys: np.ndarray, answers: dict[int, np.ndarray], ranges: int) -> np.ndarray:
    """The answer bit of each of the sorted keys a chunk has sent."""
    sizes = np.bincount(range_of(keys, ranges), minlength=ranges)
    return np.concatenate([np.empty(0, bool), *[answers[int(r)][: sizes[r]] for r in np.flatnonzero(sizes)]])


def found_elsewhere(runs: list[np.ndarray]) -> Iterator[np.ndarray]:
    """For each sorted run, which keys are in another run, by binary search in the merged order."""
    merged = np.sort(np.concatenate(runs))
    for run in runs:
        yield np.searchsorted(merged, run, "right") - np.searchsorted(merged, run) > 1


def smaller_elsewhere(runs: list[np.ndarray], owners: list[np.ndarray]) -> Iterator[np.ndarray]:
    """For each sorted run, which keys have a smaller owner in another run."""
    keys, who = np.concatenate(runs), np.concatenate(owners)
    order = np.lexsort((who, keys))
    keys, who = keys[order], who[order]
    for run, own in zip(runs, owners):
        yield who[np.searchsorted(keys, run)] < own


def _arrow(ddl: str) -> pa.Schema:
    kinds = {"int": pa.int32(), "binary": pa.binary()}
    return pa.schema([(n, kinds[k]) for n, k in (c.split() for c in ddl.split(", "))])
