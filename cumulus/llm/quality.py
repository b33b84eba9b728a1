"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document.  The ledger keeps the measurements
and one failure bit per rule; a policy is only a mask over those bits, so a
new policy version, or the effect of dropping a rule, is answered from the
ledger without reading a text again.  Everything is a built-in expression.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.llm.staging import unused_name

SPACES = r"[\x20\x09-\x0D]+"

#: Rule name -> condition under which a document fails it, over the measurements.
#: The position in this table is the rule's bit; new rules go to the end.
RULES: dict[str, str] = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "symbols": "100 * n_symbols > 10 * word_chars",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "capitals": "100 * n_capitals > 50 * word_chars",
}

MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_capitals"]


@dataclass(frozen=True)
class Policy:
    """A versioned choice of the rules whose failure rejects a document."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << list(RULES).index(r) for r in self.rules)


BASE = Policy("base", ("few_words", "repeated_words"))
STANDARD = Policy("standard-1", tuple(RULES))


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, even where inner lambdas read it."""
    return F.transform(F.array(value), use)[0]


def repeated_window_words(words: Column, k: int = 3) -> Column:
    """Words that lie in a ``k``-word window found at least twice in the array.

    Windows are compared by a 64-bit hash.  Only arrays that repeat a window
    pay for the sort that locates it.
    """

    def covered(hashes: Column) -> Column:
        ranked = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = bound(ranked, lambda r: F.filter(
            r, lambda x, i: x["h"].eqNullSafe(F.get(r, i - 1)["h"]) | x["h"].eqNullSafe(F.get(r, i + 1)["h"])))
        at = F.sort_array(F.transform(twice, lambda x: x["i"]))
        zero = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
        return F.aggregate(at, zero, lambda a, s: F.struct(
            (s + k).alias("end"), (a["n"] + k - F.greatest(a["end"] - s, F.lit(0))).alias("n")))["n"]

    def hashes_of(w: Column) -> Column:
        heads = F.slice(w, 1, F.greatest(F.size(w) - (k - 1), F.lit(0)))
        return F.transform(heads, lambda x, i: F.xxhash64(x, *[F.get(w, i + j) for j in range(1, k)]))

    return bound(words, lambda w: bound(hashes_of(w), lambda h: F.when(
        F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h))))


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the measurements of ``MEASURES`` to every row; a null text measures as empty.

    Columns of ``docs`` with those names are replaced.
    """
    t = F.coalesce(F.col(text), F.lit(""))
    words = F.array_remove(F.split(t, SPACES), "")
    lines = F.filter(F.split(t, "\n"), lambda s: s.rlike(r"[^\x20\x09-\x0D]"))
    facts = F.struct(
        bound(words, lambda w: F.struct(
            F.size(w).alias("n"), F.length(F.array_join(w, "")).alias("chars"),
            repeated_window_words(w).alias("repeats"))).alias("words"),
        bound(lines, lambda s: F.struct(
            F.size(s).alias("n"), F.size(F.array_distinct(s)).alias("distinct"))).alias("lines"),
        F.length(F.regexp_replace(t, r"[^#*$%&|<>]+", "")).alias("symbols"),
        F.length(F.regexp_replace(t, r"[^\p{Lu}]+", "")).alias("capitals"),
    )
    name = unused_name(docs, "_facts")
    found = F.col(name)
    values = {
        "n_words": found["words"]["n"],
        "word_chars": found["words"]["chars"],
        "n_symbols": found["symbols"],
        "n_lines": found["lines"]["n"],
        "n_dup_lines": found["lines"]["n"] - found["lines"]["distinct"],
        "n_repeat_words": found["words"]["repeats"],
        "n_capitals": found["capitals"],
    }
    # A one-element explode keeps the optimizer from copying the measuring
    # expressions into every column that reads them.
    once = docs.withColumn(name, F.explode(F.array(facts)))
    return once.withColumns({c: v.cast("long") for c, v in values.items()}).drop(name)


def ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the measurements and ``failed``, a bit mask of the failed rules.

    Null and empty texts fail ``few_words``; repeated rows are judged alike.
    Columns of ``docs`` with the names of the new ones are replaced.
    """
    bits = F.lit(0).cast("long")
    for i, rule in enumerate(RULES.values()):
        bits = bits + F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0))
    return measure(docs, text).withColumn("failed", bits)


def passes(policy: Policy, failed: str = "failed") -> Column:
    """True where a ledger row passes the policy."""
    return F.col(failed).bitwiseAND(F.lit(policy.mask)) == 0


def ablation(rows: DataFrame, policy: Policy) -> DataFrame:
    """What each rule of a policy rejects, in all and alone.

    Returns ``(policy, rule, rejected, only_by_rule)``: documents failing the
    rule, and documents that would pass the policy without it.  Only distinct
    bit masks leave the first aggregation; an empty ledger gives no rows.
    """
    mask = F.lit(policy.mask).cast("long")
    counted = rows.groupBy(F.col("failed").bitwiseAND(mask).alias("f")).agg(F.count(F.lit(1)).alias("n"))
    each = F.array(*[
        F.struct(F.lit(r).alias("rule"), F.lit(1 << list(RULES).index(r)).cast("long").alias("bit"))
        for r in policy.rules])
    hit, alone = F.col("f").bitwiseAND(F.col("bit")) != 0, F.col("f") == F.col("bit")
    return (
        counted.select("f", "n", F.inline(each))
        .groupBy(F.lit(policy.version).alias("policy"), "rule")
        .agg(F.sum(F.when(hit, F.col("n")).otherwise(0)).alias("rejected"),
             F.sum(F.when(alone, F.col("n")).otherwise(0)).alias("only_by_rule"))
    )


def keep_good(docs: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """The rows of ``docs`` that pass the policy, with their own columns only."""
    others = [c for c in docs.columns if c != "text"]
    judged = ledger(docs.select(F.struct(*others).alias("row"), F.col("text")))
    return judged.where(passes(policy)).select(*[F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document by the standard policy, with what was measured."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return ledger(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes(BASE)).alias("base_failed"), passes(STANDARD).alias("kept"), "failed")
