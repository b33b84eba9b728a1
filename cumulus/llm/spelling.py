"""Words that differ by one letter, and the common form each of them stands for.

A prefix of a word is a node of the forward trie of all words, a suffix one of
the trie of reversed words.  A word with one letter skipped is a pair (prefix
node, suffix node); two words with a pair in common differ in that letter alone.
A pair that leaves nothing out stands for the word itself, and equals a pair of
every word that has one more letter.  Nodes are numbered by a 64-bit hash of
their path, so that all tasks number them alike without sharing a trie.  A pair
belongs to few words, at most one per letter of the alphabet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.llm.staging import stored
from cumulus.llm.words import BYTE_BASE, mix

LETTERS = r"[A-Za-zÀ-ÿ]"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: What a node pair leaves out: nothing, a letter, or a letter unlike the one before it.
WHOLE, LETTER, NEW_LETTER = 0, 1, 2
#: Letters of all words in one batch of pairs.
BATCH = 1 << 18

PAIRS = pa.schema([
    ("id", pa.int64()), ("n", pa.int64()), ("prefix", pa.int64()), ("suffix", pa.int64()), ("skips", pa.int8())])


def letter_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", least: int = 1) -> DataFrame:
    """Every run of at least ``least`` Latin letters as ``(doc_id, word)``, A to Z in lower case.

    A null text has none.  Repeated runs stay.
    """
    runs = F.regexp_extract_all(F.col(text), F.lit(f"{LETTERS}{{{least},}}"), F.lit(0))
    return docs.select(F.col(doc_id).alias("doc_id"), F.explode(runs).alias("word")).withColumn(
        "word", F.translate("word", CAPITALS, SMALL))


def node_pairs(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Number of the word, prefix node, suffix node and what is left out, for all pairs of all words."""
    sizes = np.array([len(w) for w in words])
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.uint64)
    codes = mix(letters + np.uint64(BYTE_BASE))
    starts = np.cumsum(sizes) - sizes
    own = np.repeat(np.arange(len(words)), sizes + 1)
    # Positions 0 to the length of each word, as cuts between letters.
    cut = np.arange(len(own)) - np.repeat(starts + np.arange(len(words)), sizes + 1)
    at = np.repeat(starts, sizes + 1) + cut
    powers, back = (np.full(len(letters) + 1, x, np.uint64) for x in (BYTE_BASE, pow(BYTE_BASE, -1, 2**64)))
    powers[0] = back[0] = 1
    powers, back = np.cumprod(powers, dtype=np.uint64), np.cumprod(back, dtype=np.uint64)
    sums = np.zeros(len(letters) + 1, np.uint64)
    np.cumsum(codes * powers[:-1], out=sums[1:])
    first, last = np.repeat(starts, sizes + 1), np.repeat(starts + sizes, sizes + 1)
    prefix = mix((sums[at] - sums[first]) * back[first]).view(np.int64)
    suffix = mix((sums[last] - sums[at]) * back[at]).view(np.int64)
    inner = np.flatnonzero(at < last)
    repeats = (cut[inner] > 0) & (letters[at[inner]] == letters[at[inner] - 1])
    return (
        np.concatenate([own, own[inner]]), np.concatenate([prefix, prefix[inner]]),
        np.concatenate([suffix, suffix[inner + 1]]),
        np.concatenate([np.full(len(own), WHOLE), np.where(repeats, LETTER, NEW_LETTER)]).astype(np.int8))


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, ids, counts = batch["word"].to_pylist(), batch["id"].to_numpy(), batch["n"].to_numpy()
        ends = np.cumsum([len(w) for w in words])
        a = 0
        while a < len(words):
            b = max(a + 1, int(np.searchsorted(ends, (ends[a - 1] if a else 0) + BATCH, "right")))
            own, prefix, suffix, skips = node_pairs(words[a:b])
            yield pa.RecordBatch.from_arrays([
                pa.array(ids[a:b][own]), pa.array(counts[a:b][own]),
                pa.array(prefix), pa.array(suffix), pa.array(skips)], schema=PAIRS)
            a = b


def near_words(counted: DataFrame) -> DataFrame:
    """``(id, other, other_n)`` for all words that differ in one letter, both ways.

    ``counted`` holds distinct words as ``(id, word, n)``.  One letter is
    inserted, deleted or replaced; no pair comes twice.
    """
    pairs = counted.select("id", "word", "n").mapInArrow(_pairs, "id long, n long, prefix long, suffix long, skips byte")
    others = pairs.select(
        "prefix", "suffix", F.col("id").alias("other"), F.col("n").alias("other_n"), F.col("skips").alias("other_skips"))
    # Of equal letters in a row only the first counts as deleted, so that a pair is found once.
    deleted = (F.col("other_skips") == WHOLE) & (F.col("skips") == NEW_LETTER)
    replaced = (F.col("other_skips") != WHOLE) & (F.col("id") < F.col("other"))
    # Without the hint the pairs are taken to be as small as the words, and broadcast.
    met = pairs.where(F.col("skips") != WHOLE).hint("merge").join(others, ["prefix", "suffix"]).where(deleted | replaced)
    there = F.struct("id", "other", "other_n")
    back = F.struct(F.col("other").alias("id"), F.col("id").alias("other"), F.col("n").alias("other_n"))
    return met.select(F.inline(F.array(there, back)))


def spelling_forms(
    words: DataFrame, word: str = "word", least: int = 7, least_n: int = 2, times: int = 10
) -> DataFrame:
    """Group rare spellings under the common words they are one letter away from.

    ``words`` has one row per occurrence.  Words of at least ``least`` letters
    and ``least_n`` occurrences count.  A word's form is its most frequent near
    word (of equally frequent ones the first in code-point order), if that has
    at least ``times`` as many occurrences.

    Returns ``(word, form, root, n, n_near, form_n)`` for every such word:
    ``root`` is reached by following forms to the last.  Without a form,
    ``form`` and ``form_n`` are null and ``root`` is the word itself.  Null
    words are left out; no words give no rows.
    """
    counted = (
        words.where(F.char_length(word) >= least).groupBy(F.col(word).alias("word")).agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= least_n)
    )
    # Numbers follow the order of the words, so the smaller of two is the first in that order.
    counted = stored(counted.orderBy("word").withColumn("id", F.monotonically_increasing_id()), "spelling-words")
    best = F.max_by(F.struct("other", "other_n"), F.struct("other_n", -F.col("other")))
    near = near_words(counted).groupBy("id").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    form = F.when(F.col("best.other_n") >= times * F.col("n"), F.col("best.other"))
    found = stored(
        counted.join(near, "id", "left").select("id", "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), form.alias("form")),
        "spelling-forms")
    roots = last_forms(found.where("form is not null").select("id", F.col("form").alias("root")))
    name = lambda c: counted.select(F.col("id").alias(c), F.struct("word", "n").alias(f"{c}_word"))
    return (
        found.join(roots, "id", "left").join(name("form"), "form", "left").join(name("root"), "root", "left")
        .select(
            "word", F.col("form_word.word").alias("form"), F.coalesce("root_word.word", "word").alias("root"),
            "n", "n_near", F.col("form_word.n").alias("form_n"))
    )


def last_forms(steps: DataFrame) -> DataFrame:
    """Follow ``id -> root`` until a word that leads nowhere, twice as far each time.

    Each step leads to a more frequent word, so there are no circles.
    """
    while True:
        onward = steps.select(F.col("id").alias("root"), F.col("root").alias("_next"))
        steps = stored(steps.join(onward, "root", "left").select(
            "id", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("moved")), "spelling-roots")
        if steps.where("moved").isEmpty():
            return steps.select("id", "root")
        steps = steps.select("id", "root")
