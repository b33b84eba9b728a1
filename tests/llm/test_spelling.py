"""Spelling forms against comparing every pair of words."""

import random
from collections import Counter

from cumulus.llm.spelling import letter_runs, spelling_forms


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(words):
    n = {w: k for w, k in Counter(words).items() if w is not None and len(w) >= 7 and k >= 2}
    form, count = {}, {}
    for w in n:
        others = sorted((-n[o], o) for o in n if near(w, o))
        count[w] = len(others)
        form[w] = others[0][1] if others and -others[0][0] >= 10 * n[w] else None
    def root(w):
        return root(form[w]) if form[w] else w
    return {(w, form[w], root(w), n[w], count[w], n.get(form[w])) for w in n}


def test_equals_all_pairs(spark):
    r = random.Random(8)
    words = []
    for _ in range(25):
        w = "".join(r.choice("abéß") for _ in range(r.randint(7, 10)))
        words += [w] * r.choice([2, 30, 300])
        for _ in range(12):
            i, c = r.randrange(len(w)), r.choice("abéß𝄞")
            w = r.choice([w[:i] + w[i + 1:], w[:i] + c + w[i:], w[:i] + c + w[i + 1:]])
            words += [w] * r.choice([1, 2, 3, 25])
    words += ["aaaaaaa"] * 400 + ["aaaaaaaa"] * 30 + ["aaaabaaaa"] * 3 + ["aaaaaaaaa"] * 2 + [None, "", "short"] * 3 + ["long" * 3000] * 2
    got = [tuple(x) for x in spelling_forms(spark.createDataFrame([(w, 1) for w in words], "word string, n int")).collect()]
    want = expected(words)
    assert sum(x[1] is not None for x in want) > 20 and any(x[1] != x[2] and x[1] for x in want)
    assert len(got) == len(want) and set(got) == want


def test_letter_runs(spark):
    docs = [(1, "Über-ÉCOLE naïve2day ABC", 0), (2, None, 0), (3, "", 0), (3, "日本 Abcd×e", 0)]
    got = letter_runs(spark.createDataFrame(docs, "doc_id long, text string, word int"), least=4).collect()
    assert sorted(tuple(x) for x in got) == [(1, "naïve"), (1, "École"), (1, "Über"), (3, "abcd×e")]
    assert spelling_forms(spark.createDataFrame([], "word string")).count() == 0
