"""Counting tokens without keeping them.

A text is cut at its single spaces, and the token counts of its units add up.
The units most frequent in the corpus come to every task in one small table;
the rest are encoded once per worker and remembered there.  No unit of a text
is ever shuffled.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from tokenizers import Tokenizer

from cumulus.llm.bpe import read_vocabulary
from cumulus.llm.words import BLOCK, pieces

#: Units in the broadcast table, and those each task proposes for it.
TABLE, PROPOSED = 50_000, 5_000
#: Units counted or remembered per worker before it starts anew, and those encoded in one call.
KEPT, AT_ONCE = 200_000, 4_000

_counters: dict[int, Lengths] = {}


def alone(unit: str) -> bool:
    """Whether a unit's tokens don't depend on the white space beside it."""
    return bool(unit) and not unit[0].isspace() and not unit[-1].isspace()


class Lengths:
    """Token counts of units by the table, then by what this worker has encoded."""

    def __init__(self, definition: str, table: dict[str, int]):
        self.library = Tokenizer.from_str(definition)
        self.library.no_truncation()
        self.library.no_padding()
        self.table, self.seen = table, {}

    def of(self, texts: list[str]) -> list[int]:
        """Token counts of whole texts; unknown units are encoded together."""
        table, seen = self.table, self.seen
        units = [t.split(" ") for t in texts]
        new = {u for us in units for u in us[1:] if u not in table and u not in seen}
        whole = {u for u in new if not alone(u)}
        new -= whole
        if len(seen) + len(new) > KEPT:
            self.seen = seen = {u: seen[u] for us in units for u in us[1:] if u in seen}
        fresh = list(new)
        for a in range(0, len(fresh), AT_ONCE):
            part = fresh[a : a + AT_ONCE]
            for u, e in zip(part, self.library.encode_batch_fast([" " + u for u in part], add_special_tokens=False)):
                seen[u] = len(e.ids)
        out = []
        for t, us in zip(texts, units):
            head = us[0]
            if not alone(head) or whole and not whole.isdisjoint(us[1:]):
                out.append(len(self.library.encode(t, add_special_tokens=False).ids))
                continue
            n = len(self.library.encode(head, add_special_tokens=False).ids)
            for u in us[1:]:
                n += table.get(u) or seen[u]
            out.append(n)
        for u in fresh:
            if len(u) >= 100:
                del seen[u]
        return out


def frequent_units(docs: DataFrame, text: str = "text") -> list[str]:
    """The units most frequent in all texts, at most ``TABLE`` of them.

    Each task counts its own texts and passes on only its ``PROPOSED`` most
    frequent units.  The choice affects speed, never a count.
    """

    def propose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in pieces(batches, text, BLOCK):
            for t in batch.column(text).to_pylist():
                counts.update((t or "").split(" ")[1:])
            if len(counts) > KEPT:
                counts = Counter(dict(counts.most_common(KEPT // 2)))
        top = [(u, n) for u, n in counts.most_common(PROPOSED) if alone(u) and len(u) < 100]
        yield pa.RecordBatch.from_pydict({"unit": [u for u, _ in top], "n": [n for _, n in top]},
                                         pa.schema([("unit", pa.string()), ("n", pa.int64())]))

    proposed = docs.select(text).mapInArrow(propose, "unit string, n long")
    top = proposed.groupBy("unit").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "unit").limit(TABLE)
    return [r["unit"] for r in top.collect()]


def count_tokens(docs: DataFrame, definition: str, text: str = "text", out: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of every whole text as ``out``, as the library encodes it.

    No begin or end tokens are added; a null or empty text has none.  A column
    named ``out`` is replaced.
    """
    units = frequent_units(docs, text)
    library = Tokenizer.from_str(definition)
    table = {u: len(e.ids) for u, e in zip(
        units, library.encode_batch([" " + u for u in units], add_special_tokens=False))}
    shared = docs.sparkSession.sparkContext.broadcast((definition, table))
    schema = StructType([f for f in docs.schema if f.name != out] + [StructField(out, LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = shared.id if hasattr(shared, "id") else id(shared)
        if key not in _counters:
            _counters.clear()
            _counters[key] = Lengths(*shared.value)
        lengths = _counters[key]
        for batch in pieces(batches, text, BLOCK):
            counts = lengths.of([t or "" for t in batch.column(text).to_pylist()])
            keep = [i for i, n in enumerate(batch.schema.names) if n != out]
            yield pa.RecordBatch.from_arrays(
                [batch.column(i) for i in keep] + [pa.array(counts, pa.int64())],
                [batch.schema.names[i] for i in keep] + [out])

    return docs.mapInArrow(run, schema)


def document_tokens(spark: SparkSession, folder: str, limit: int = 1024) -> DataFrame:
    """Token count of every document, and whether it exceeds a context of ``limit`` tokens."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    sized = docs.withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
    return count_tokens(sized, read_vocabulary("byte_bpe_50k.json")).select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
