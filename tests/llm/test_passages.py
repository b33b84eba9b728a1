"""Passage removal against a plain search over all windows."""

import random

from cumulus.llm.passages import WINDOW, remove_repeats


def expected(docs, k=WINDOW):
    """Kept words of each (doc_id, text) by comparing every window."""
    words = [(i, t.encode().split()) for i, t in docs]
    first = {}
    for i, w in words:
        for a in range(len(w) - k + 1):
            key = tuple(w[a : a + k])
            first[key] = min(first.get(key, i), i)
    out = {}
    for i, w in words:
        gone = set()
        for a in range(len(w) - k + 1):
            if first[tuple(w[a : a + k])] < i:
                gone |= set(range(a, a + k))
        out[i] = [x for n, x in enumerate(w) if n not in gone]
    return out


def corpus(n=120, seed=7):
    """Made-up texts that share passages at all alignments, overlap and repeat themselves."""
    r = random.Random(seed)
    word = lambda: "".join(r.choice("abcdeé") for _ in range(r.randint(1, 3)))
    shared = [[word() for _ in range(r.choice([12, 13, 14, 20, 40]))] for _ in range(12)]
    docs = []
    for i in range(n):
        w = []
        for _ in range(r.randint(0, 5)):
            w += [word() for _ in range(r.randint(0, 15))]
            if r.random() < 0.7:
                w += r.choice(shared)
        docs.append((i * 3, "".join(x + r.choice([" ", "\n", "  ", "\t"]) for x in w)))
    return docs + [(1000, docs[3][1]), (1001, docs[3][1]), (1002, ""), (1003, "  "), (1004, "a " * 40)]


def test_equals_plain_search(spark):
    docs = corpus()
    got = remove_repeats(spark.createDataFrame(docs, "doc_id long, text string").repartition(5)).collect()
    want = expected(docs)
    assert len(got) == len(docs)
    assert any(r["n_removed"] for r in got)
    for r in got:
        assert r["text"].encode().split() == want[r["doc_id"]]
        assert r["n_words"] - r["n_removed"] == len(want[r["doc_id"]])


def test_odd_rows_are_kept(spark):
    long = " ".join(map(str, range(30)))
    rows = [(1, long, 5), (2, long, None), (2, long, 6), (None, long, 7), (3, None, 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words int")
    got = {(r["doc_id"], r["text"], r["n_words"], r["n_removed"]) for r in remove_repeats(docs).collect()}
    assert got == {(1, long, 30, 0), (2, "", 30, 30), (None, long, 30, 0), (3, None, 0, 0)}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    got = remove_repeats(docs)
    assert got.columns == ["doc_id", "text", "lang", "n_words", "n_removed"]
    assert got.count() == 0


def test_a_column_named_like_a_chunk_is_kept(spark):
    docs = spark.createDataFrame([(1, "a b c", 77), (2, None, 88), (3, "d", 99)], "doc_id long, text string, _chunk int")
    assert {r["doc_id"]: r["_chunk"] for r in remove_repeats(docs).collect()} == {1: 77, 2: 88, 3: 99}
