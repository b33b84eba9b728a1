"""Near-duplicate groups against a comparison of all pairs."""

import random

from cumulus.llm.near_duplicates import near_duplicates


def sets_of(text):
    w = [x.decode().translate({c: c + 32 for c in range(65, 91)}) for x in (text or "").encode().split()]
    return {tuple(w[i : i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set()


def expected(docs):
    """Smallest reachable id per document, comparing every pair."""
    group = {i: i for i, _ in docs}
    sets = {i: sets_of(t) for i, t in docs}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= 75 * len(sets[a] | sets[b]) and group[a] < group[b]:
                    group[b], changed = group[a], True
    return group, sets


def test_equals_all_pairs(spark):
    r = random.Random(11)
    word = lambda: "".join(r.choice("abcdefgh") for _ in range(4))
    docs = []
    # Made-up texts: chains of ever more edited copies, exact copies, shared halves.
    half = [word() for _ in range(60)]
    for _ in range(12):
        w = [word() for _ in range(r.choice([6, 40, 150]))]
        for _ in range(r.randint(1, 8)):
            docs.append(" ".join(w).capitalize() if r.random() < 0.3 else "  ".join(w))
            if r.random() < 0.8:
                w = list(w)
                w[r.randrange(len(w))] = word()
    docs += [" ".join(half + [word() for _ in range(60)]) for _ in range(25)]
    docs += ["", " \n", None, "one two", "One  two", "one two three", docs[3], docs[3]]
    docs = list(enumerate(docs, 5))
    got = near_duplicates(spark.createDataFrame(docs, "doc_id long, text string").repartition(4)).collect()
    group, sets = expected(docs)
    assert len(got) == len(docs)
    assert len(set(group.values())) < len(docs) - 20
    for x in got:
        i = x["doc_id"]
        assert (x["n_shingles"], x["component_id"], x["kept"]) == (len(sets[i]), group[i], group[i] == i)


def test_short_texts_find_each_other(spark):
    # Made-up words: pairs that have 3 of 4, or 6 of 8, shingles in common.
    docs = []
    for i in range(0, 6000, 2):
        w = [f"w{i}x{j}" for j in range(8 if i % 4 else 11)]
        docs += [(i, " ".join(w)), (i + 1, " ".join(w[:-1] + ["other"] * (len(w) == 11)))]
    got = near_duplicates(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert [x["doc_id"] for x in got if x["component_id"] != x["doc_id"] // 2 * 2] == []


def test_odd_rows(spark):
    rows = [(None, "a b c d e f", 1), (None, "a b c d e f", 2), (1, None, 3)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, size int")).collect()
    assert sorted((x["doc_id"] or 0, x["n_shingles"], x["kept"]) for x in got) == [(0, 2, True), (0, 2, True), (1, 0, True)]
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
