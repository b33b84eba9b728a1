"""Quality rules, shards and URL rules against plain Python."""

import random
import re
from collections import Counter

from cumulus.llm.quality import BASE, STANDARD, ablation, keep_good, ledger, passes
from cumulus.llm.sharding import even_shards, minimax_cuts, shard_by_bytes
from cumulus.llm.url_rules import PAGE_RULES, match_rules, page_verdicts


def measured(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    n = Counter(zip(w, w[1:], w[2:]))
    again = {j for i in range(len(w) - 2) if n[tuple(w[i : i + 3])] > 1 for j in range(i, i + 3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again))


def test_ledger_equals_plain_python(spark):
    r = random.Random(4)
    texts = ["".join(r.choice(["a", "b", "é🙂", " ", "  ", "\n", "\n", "#", "\u00a0"]) for _ in range(r.randint(0, 200)))
             for _ in range(150)]
    texts += [None, "", " \n ", "a b c a b c", "one two", "x " * 300, " ".join(f"word{i}" for i in range(80))]
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, n_words string")
    rows = ledger(docs)
    for x in rows.collect():
        want = measured(texts[x["doc_id"]])
        assert (x["n_words"], x["word_chars"], x["n_symbols"], x["n_dup_lines"], x["n_repeat_words"]) == want
        assert bool(x["failed"] & BASE.mask) == (want[0] < 50 or 100 * want[4] > 50 * want[0])
    kept = keep_good(docs)
    assert kept.columns == docs.columns and kept.count() == rows.where(passes(STANDARD)).count() > 0
    report = {x["rule"]: x for x in ablation(rows, STANDARD).collect()}
    assert report["few_words"]["rejected"] == sum(measured(t)[0] < 50 for t in texts)
    assert report["few_words"]["only_by_rule"] == rows.where("failed = 1").count()


def test_minimax_cuts_are_optimal():
    r = random.Random(1)
    for _ in range(200):
        sizes = [r.randint(0, 9) for _ in range(r.randint(0, 9))]
        cuts = [0, *minimax_cuts(sizes, 3), len(sizes)]
        got = max(sum(sizes[a:b]) for a, b in zip(cuts, cuts[1:]))
        n = range(len(sizes) + 1)
        assert got == min(max(sum(sizes[:a]), sum(sizes[a:b]), sum(sizes[b:])) for a in n for b in n if a <= b)


def test_shards(spark):
    rows = [(i, "copy" if i % 3 == 0 else f"text {i}" * (i % 7)) for i in range(400)] + [(None, None), (5, "again")]
    got = shard_by_bytes(spark.createDataFrame(rows, "doc_id long, text string"), 5).collect()
    assert len(got) == len(rows)
    slots = {}
    for x in got:
        slots.setdefault(x["shard"], []).append(x["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) <= set(range(5))
    assert len({x["shard"] for x in got if x["doc_id"] is not None and x["doc_id"] % 3 == 0 and x["size"] == 12}) == 1
    assert shard_by_bytes(spark.createDataFrame([], "doc_id long, text string"), 5).count() == 0


def test_large_groups_leave_the_other_shards_even(spark):
    r = random.Random(3)
    for _ in range(200):
        sizes, n = [r.choice([0, 1, 2, 3, 9, 30]) for _ in range(r.randint(1, 12))], r.randint(1, 5)
        cuts, alone = even_shards(sizes, n)
        largest = lambda s, c: max(sum(s[a:b]) for a, b in zip([0, *c], [*c, len(s)]))
        others = [0 if i in alone else x for i, x in enumerate(sizes)]
        assert len(cuts) + len(alone) == n - 1
        assert max([largest(others, cuts), *(sizes[i] for i in alone)]) == largest(sizes, minimax_cuts(sizes, n))
    texts = ["a copy " * 20] * 1500 + [f"text {i} " * 10 for i in range(4000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sizes = Counter()
    for x in shard_by_bytes(docs, 12).collect():
        sizes[x["shard"]] += x["size"]
    even = sorted(sizes.values())[:-1]
    assert len(even) == 11 and max(even) < 1.02 * min(even)


def plain_rule(url):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
    fits = [(len(h + p), h + p, v) for v, h, p in PAGE_RULES
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[1:] if fits else (None, None)))


def test_url_rules(spark):
    hosts = ["org", "EXAMPLE.org", "a.example.org", "example.com", "xorg", "org.net", "b.a.com", "", "example.org:80"]
    paths = ["", "/", "/es/", "/es", "/en/1", "/en/12/x", "/fr/a", "/de/?x=/fr/", "/DE/", "/es/#z", "?://org/"]
    urls = [f"http://{h}{p}" for h in hosts for p in paths] + [None, "", "no url", "a://b://org/", "http://org/"]
    rules = spark.createDataFrame(PAGE_RULES, "verdict string, host string, path string")
    pages = spark.createDataFrame([(i, u, "own") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    got = match_rules(pages, rules).collect()
    assert len(got) == len(urls)
    for x in got:
        assert (x["host"], x["path"], x["rule"], x["verdict"]) == plain_rule(x["url"]), x["url"]


def test_page_filter(spark, tmp_path):
    verdicts = {
        "http://a.org/en/2": ("org/", "allow"),
        "http://www.example.org/es/1": ("example.org/es/", "block"),
        "http://www.example.org/en/17": ("example.org/en/1", "block"),
        "http://www.example.org/en/2": ("org/", "allow"),
        "http://example.com/fr/1": ("com/fr/", "allow"),
        "http://example.com/de/1": ("com/de/", "block"),
        "http://example.net/de/1": (None, "allow"),
    }
    urls = list(verdicts)
    spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").write.parquet(f"{tmp_path}/pages.parquet")
    got = page_verdicts(spark, str(tmp_path)).collect()
    assert {urls[x["page_id"]]: (x["rule"], x["verdict"]) for x in got} == verdicts


def test_input_columns_with_names_used_inside(spark):
    docs = spark.createDataFrame([("a b", 1, 2, 3), (None, 4, 5, 6)], "text string, _facts int, _FACTS_ int, failed int")
    rows = ledger(docs).orderBy("_facts").collect()
    assert [(r["_facts"], r["_FACTS_"], r["failed"], r["n_words"]) for r in rows] == [(1, 2, 1, 2), (4, 5, 1, 0)]
    pages = spark.createDataFrame([("http://a.org/x", 7), (None, 8)], "url string, _fit int")
    rules = spark.createDataFrame([("org", "/", "allow")], "host string, path string, verdict string")
    got = {(r["_fit"], r["rule"], r["verdict"]) for r in match_rules(pages, rules).collect()}
    assert got == {(7, "org/", "allow"), (8, None, None)}
