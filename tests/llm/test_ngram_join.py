"""The n-gram join against a comparison of all pairs."""

import random

from cumulus.llm.ngram_join import jaccard_groups


def sets_of(text, k):
    w = [x.decode().translate({c: c + 32 for c in range(65, 91)}) for x in (text or "").encode().split()]
    return {tuple(w[i : i + k]) for i in range(len(w) - k + 1)} if len(w) >= k else {tuple(w)} if w else set()


def expected(docs, k, similar):
    sets = {i: sets_of(t, k) for i, t in docs}
    links = [(a, b) for a in sets for b in sets
             if a < b and sets[a] & sets[b] and 100 * len(sets[a] & sets[b]) >= similar * len(sets[a] | sets[b])]
    group, changed = {i: i for i in sets}, True
    while changed:
        changed = False
        for a, b in links:
            least = min(group[a], group[b])
            if group[a] != least or group[b] != least:
                group[a] = group[b] = least
                changed = True
    return group, sets


def test_equals_all_pairs(spark):
    r = random.Random(21)
    word = lambda: "".join(r.choice("abcdefgh") for _ in range(4))
    docs, common = [], " ".join(word() for _ in range(25))
    # Made-up texts: chains of edited copies, edits of one text, exact copies, a shared passage.
    for _ in range(30):
        w = [word() for _ in range(r.choice([4, 9, 60, 200]))]
        for _ in range(r.randint(1, 9)):
            docs.append(" ".join(w).capitalize() if r.random() < 0.3 else "  ".join(w))
            w = list(w)
            w[r.randrange(len(w))] = word()
    base = [word() for _ in range(150)]
    for _ in range(120):
        w = list(base)
        for _ in range(r.randint(1, 9)):
            w[r.randrange(len(w))] = word()
        docs.append(" ".join(w))
    docs += [f"{common} {word()} {word()}" for _ in range(30)] + [f"{word()} {common} {word()} {word()}" for _ in range(20)]
    docs += ["", " \n", None, "one two", "One  two", "one two three", docs[3], docs[3]]
    docs = list(enumerate(docs, 5))
    r.shuffle(docs)
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(4)
    for k, similar in ((4, 85), (2, 60)):
        group, sets = expected(docs, k, similar)
        got = jaccard_groups(df, k=k, similar=similar).collect()
        assert len(got) == len(docs) and 20 < len(set(group.values())) < len(docs) - 60
        assert [x for x in got if (x["n_shingles"], x["component_id"]) != (len(sets[x["doc_id"]]), group[x["doc_id"]])] == []


def test_odd_rows(spark):
    rows = [(None, "a b c d e f", 1), (None, "a b c d e f", 2), (1, None, 3), (2, "a b c d e f", 4), (2, "a b c d e f", 4)]
    got = jaccard_groups(spark.createDataFrame(rows, "doc_id long, text string, size int")).collect()
    assert sorted((x["doc_id"] or 0, x["n_shingles"], x["component_id"]) for x in got if x["doc_id"]) == [(1, 0, 1), (2, 3, 2), (2, 3, 2)]
    assert sum(x["doc_id"] is None and x["component_id"] is None for x in got) == 2
    assert jaccard_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
