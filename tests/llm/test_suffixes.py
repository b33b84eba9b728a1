"""Repeated byte strings against a plain search over all positions."""

import random
from collections import Counter

import numpy as np

from cumulus.llm.suffixes import LENGTH, common_prefixes, remove_repeated_strings, suffix_array


def expected(texts, k=LENGTH):
    """(removed bytes, runs, kept bytes) of each text by comparing every string."""
    data = [t.encode() for t in texts]
    n = Counter(d[a : a + k] for d in data for a in range(len(d) - k + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for a in range(len(d) - k + 1):
            if n[d[a : a + k]] > 1:
                gone[a : a + k] = b"\1" * k
        runs = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        out.append((sum(gone), runs, bytes(x for x, g in zip(d, gone) if not g)))
    return out


def test_suffix_array_and_common_prefixes():
    r = np.random.default_rng(3)
    for alphabet in (1, 2, 4):
        symbols = r.integers(0, alphabet + 1, 700).astype(np.int16)
        symbols[-1] = 0
        order = suffix_array(symbols)
        text = symbols.tolist()
        assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
        got = common_prefixes(symbols, order, 50)
        for place in range(1, len(order)):
            a, b, n = order[place - 1], order[place], 0
            while n < 50 and max(a, b) + n < len(text) and text[a + n] == text[b + n] > 0:
                n += 1
            assert got[place] == n


def test_equals_plain_search(spark):
    r = random.Random(5)
    # Made-up texts with passages around the minimum length, runs of one letter and copies.
    piece = lambda n: "".join(r.choice("abcdé ") for _ in range(n))
    shared = [piece(n) for n in (150, 170, 199, 200, 230, 500)]
    texts = ["", "x" * 199, "y" * 200, "z" * 201, "w" * 900, "ab" * 300]
    for _ in range(60):
        texts.append("".join(piece(r.randint(0, 90)) + (r.choice(shared) if r.random() < 0.6 else "") for _ in range(4)))
    texts += [texts[10], texts[10]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    got = {x["doc_id"]: x for x in remove_repeated_strings(docs).collect()}
    assert len(got) == len(texts)
    for i, want in enumerate(expected(texts)):
        x = got[i]
        assert (x["n_removed"], x["n_spans"], bytes(x["kept"])) == want, i


def test_odd_rows(spark):
    long = "".join(chr(97 + i * i % 23) for i in range(250))
    rows = [(1, None, 1), (None, long, 2), (None, long, 3), (4, "", 4)]
    got = remove_repeated_strings(spark.createDataFrame(rows, "doc_id long, text string, kept int")).collect()
    assert sorted((x["doc_id"] or 0, x["n_bytes"], x["n_removed"]) for x in got) == [
        (0, 250, 250), (0, 250, 250), (1, 0, 0), (4, 0, 0)]
    assert remove_repeated_strings(spark.createDataFrame([], "doc_id long, text string")).count() == 0
