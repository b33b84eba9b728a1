"""Own BPE and token counts against the tokenizers library."""

import random

import pytest
from tokenizers import Tokenizer

from cumulus.llm.bpe import codec, decode, encode, read_vocabulary, round_trip
from cumulus.llm.token_counts import count_tokens

TEXTS = [
    "", " ", "a", "the cat's whiskers, aren't they?", "  two  spaces \n\n and\tlines ", "é漢字🙂🙂 naïve", "x" * 5000,
    "<|endoftext|>", "a <|endoftext|> b<|endoftext|>", "1234 5678.90", "\u00a0nbsp\u00a0 \u2003x", " lead", "trail ",
]


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary("byte_bpe_50k.json")


def test_codec_equals_library(vocabulary):
    library, own, r = Tokenizer.from_str(vocabulary), codec(vocabulary), random.Random(2)
    made = ["".join(r.choice("abé'st 1\n\t.!漢") for _ in range(r.randint(1, 60))) for _ in range(2000)]
    for text in TEXTS + made:
        want = library.encode(text, add_special_tokens=False).ids
        assert own.encode(text).tolist() == want, text
        assert own.decode(want) == library.decode(want, skip_special_tokens=False)


def test_frames(spark, vocabulary):
    library = Tokenizer.from_str(vocabulary)
    rows = [(i, t, i) for i, t in enumerate([*TEXTS, None, TEXTS[3]])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, tokens int").repartition(3)
    back = decode(encode(docs, vocabulary), vocabulary).collect()
    counted = {r["doc_id"]: r["n_tokens"] for r in count_tokens(docs, vocabulary).collect()}
    assert len(back) == len(counted) == len(rows)
    for r in back:
        ids = library.encode(r["text"] or "", add_special_tokens=False).ids
        assert r["tokens"] == ids and r["decoded"] == (r["text"] or "")
        assert counted[r["doc_id"]] == len(ids)
    assert count_tokens(docs.limit(0), vocabulary).count() == encode(docs.limit(0), vocabulary).count() == 0


def test_round_trip_equals_both_steps(spark, vocabulary):
    rows = [(1, t, 5, i) for i, t in enumerate([None, "", " ", "two  words\n", "a" * 3000, "naïve 漢字 \u200b", "same", "same"])]
    docs = spark.createDataFrame(rows, "decoded int, text string, tokens int, n int")
    both = decode(encode(docs, vocabulary), vocabulary).drop("text")
    once = round_trip(docs, vocabulary)
    assert once.schema == both.select(once.columns).schema and once.columns == ["n", "tokens", "decoded"]
    assert once.orderBy("n").collect() == both.select(once.columns).orderBy("n").collect()
    assert round_trip(docs.limit(0), vocabulary).isEmpty()
