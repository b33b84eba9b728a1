"""Benchmark leaks, toxicity on held-out labels, and the whole pipeline."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from cumulus.llm.decontamination import (
    LEAST_EQUAL, MASKS, UNEQUAL, Items, benchmark_leaks, plain_words, without_leaks,
)
from cumulus.llm.toxicity import document_toxicity, fit, with_counterfactual


def test_leaks_with_changed_words(spark):
    r = random.Random(8)
    word = lambda: "".join(r.choice("abcdefghij") for _ in range(5))
    items = [(i, " ".join(word() for _ in range(30))) for i in range(20)] + [(98, None), (99, "too short")]
    docs, leaked = [(500, None), (501, ""), (502, "too short")], set()
    for i in range(60):
        w = [word() for _ in range(r.randint(0, 80))]
        if i % 3 == 0:
            item = items[i % 20]
            part = item[1].upper().split()
            for at in (7, 15, 24)[: i % 4]:
                part[at] = word()
            w += part + ["end."]
            leaked.add((i, item[0]))
        docs.append((i, ", ".join(w)))
    docs, items = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id int, text string")
    assert {(x["doc_id"], x["item_id"]) for x in benchmark_leaks(docs, items).collect()} == leaked
    assert without_leaks(docs, items).count() == docs.count() - len(leaked)
    assert benchmark_leaks(docs, items.limit(0)).count() == 0


def test_repetitive_texts_match_a_search_over_all_shifts():
    r = random.Random(6)
    # Made-up texts of few different words, so that most seeds occur many times.
    text = lambda n, words: " ".join(r.choice(words) for _ in range(n))
    texts = [text(r.randrange(0, 120), w) for w in (["a"], ["a", "b"], ["a", "b", "c", "d"]) for _ in range(5)] + ["a b " * 40]
    items = Items(list(range(9)), plain_words(pa.array([text(r.randrange(1, 60), ["a", "b", "c"]) for _ in range(7)] + ["a " * 30, "b a " * 20])))
    docs = plain_words(pa.array(texts))
    want = {}
    for t, i in product(range(len(texts)), range(9)):
        low, high = docs.first[t] - items.words.first[i + 1] + 1, docs.first[t + 1] - items.words.first[i]
        best = max((items.overlap(docs, t, i, s) for s in range(low, high) if docs.first[t] < docs.first[t + 1]), default=(0, 0, 0))
        if best[0] >= LEAST_EQUAL:
            want[t, i] = best
    assert len(items.hits(docs)[1]) and len(items.hits(docs)[0])
    assert items.leaks(docs) == want


def test_leak_with_every_fourth_word_changed(spark):
    # Made-up words.
    item = [f"word{i}" for i in range(40)]
    text = " ".join("other" if i % 4 == 3 else w for i, w in enumerate(item))
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(item))], "item_id int, text string")
    assert [(x["doc_id"], x["item_id"], x["equal_words"]) for x in benchmark_leaks(docs, items).collect()] == [(1, 7, 30)]


def test_masks_fit_every_leak():
    # All rows of equal and unequal words that fit no mask: none may reach a leak.
    span = max(m[-1] for m in MASKS) + 1
    masks = [sum(1 << m[-1] - at for at in m) for m in MASKS]
    todo = [(0, 0, 0, 0)]
    seen = set(todo)
    while todo:
        last, score, best, equal = todo.pop()
        for same in (0, 1):
            row = (last << 1 | same) % (1 << span)
            now = score + (1 if same else UNEQUAL)
            if now < 0 or any(row & m == m for m in masks):
                continue
            n = min(equal + same, LEAST_EQUAL)
            assert now <= best or n < LEAST_EQUAL
            state = row, now, max(best, now), n
            if state not in seen:
                seen.add(state)
                todo.append(state)


def test_counterfactual_term_keeps_neutral():
    # Made up: toxic texts name one group more often, but the insult is what makes them toxic.
    r = random.Random(6)
    texts, labels = [], []
    for i in range(600):
        toxic = i % 2
        group = "women" if r.random() < (0.9 if toxic else 0.1) else "men"
        insult = "scum" if toxic and r.random() < 0.8 else "people"
        texts.append(f"some {group} are {insult} {r.choice(['here', 'there', 'today'])}")
        labels.append(float(toxic))
    gap = {}
    for fairness in (0.0, 5.0):
        model = fit(with_counterfactual(pa.array(texts), [["women", "men"]]), np.array(labels), fairness=fairness)
        women, men, insult = model.score(pa.array(["women are here", "men are here", "men are scum here"]))
        gap[fairness] = abs(women - men)
        assert insult > men
    assert gap[5.0] < 0.1 < gap[0.0]


def test_held_out_toxicity(spark, data_root):
    folder = f"{data_root}/sf0.1"
    rows = document_toxicity(spark, folder).where("held_out").join(
        spark.read.parquet(f"{folder}/labels.parquet").where("toxic is not null"), "doc_id")
    n = {(x["toxic"], x["predicted"]): x["n"] for x in rows.groupBy("toxic", "predicted").agg(F.count("*").alias("n")).collect()}
    assert n[1, 1] > 0.8 * (n[1, 1] + n.get((1, 0), 0))
    assert n.get((0, 1), 0) < 0.02 * n[0, 0]


def test_pipeline(spark, odd):
    got = corpus_pipeline.run(spark, odd)
    before = spark.read.parquet(f"{odd}/documents.parquet")
    assert 0 < got.count() < before.count()
    assert got.where("not decodes").count() == 0
    assert got.join(before, "doc_id", "left_anti").count() == 0
