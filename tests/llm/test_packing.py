"""Packing: exact round trip of the tokens, cuts against a search of all choices, odd rows."""

import itertools
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from staylens.llm.packing import WordTokens, best_cuts, default_tokenizer, document_pieces, packed

TOKENIZER = Tokenizer.from_file(default_tokenizer())


def check_packing(rows, texts, length=2048):
    """texts: the text of each doc_id. Every token is in exactly one piece, and sequences have no gaps."""
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r["doc_id"]].append(r)
        by_sequence[r["sequence_id"]].append((r["offset"], r["length"]))
    assert set(by_doc) == set(texts)
    for doc_id, text in texts.items():
        want = [*TOKENIZER.encode(text or "", add_special_tokens=False).ids, 1]
        got = sorted(by_doc[doc_id], key=lambda r: r["start"])
        assert [r["start"] for r in got] == [0, *itertools.accumulate(r["length"] for r in got)][:-1]
        assert b"".join(bytes(r["ids"]) for r in got) == np.array(want, "<u4").tobytes()
        assert {r["doc_tokens"] for r in got} == {len(want)}
    for places in by_sequence.values():
        at = 0
        for offset, size in sorted(places):
            assert offset == at and size > 0
            at += size
        assert at <= length
    return sum(r["length"] for r in rows) / (length * len(by_sequence))


def test_corpus(spark, sf):
    docs = spark.read.parquet(f"{sf}/documents.parquet")
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert check_packing(packed(docs, default_tokenizer()).collect(), texts) > 0.97
    assert document_pieces(spark, sf).columns == [
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset",
    ]


def test_odd_rows(spark, documents):
    texts = [None, "", " ", "<|endoftext|> X <|ENDOFTEXT|>", "It's 12,5% ---  \x85 x y.", "... !). a.", "word " * 9000, "Été. ΣΑΣ. ß", "a" * 5000]
    docs = documents(texts)
    for length in (2048, 64):
        check_packing(packed(docs, default_tokenizer(), length=length).collect(), dict(enumerate(texts)), length)
    assert packed(docs.limit(0), default_tokenizer()).count() == 0
    twice = packed(documents([(None, "one two"), (3, "one two"), (3, "one two")]), default_tokenizer()).collect()
    assert sorted((r["doc_id"] or 0, r["length"]) for r in twice) == [(0, 3), (3, 3), (3, 3)]


def test_a_full_table_of_words_starts_anew():
    with open(default_tokenizer(), encoding="utf-8") as file:
        tokens = WordTokens(file.read(), limit=5)
    for texts in (["one two three four"], ["two five six. seven", "one"], ["six. two"]):
        for ids, text in zip(tokens.ids(texts), texts, strict=True):
            assert ids.tolist() == TOKENIZER.encode(text, add_special_tokens=False).ids
        assert len(tokens.known) <= 12


@pytest.mark.parametrize("odd", ["\u0130stanbul", "A\u0130.", "\u0958", "\u0958,", "\ufb2a", "\ufb2a."])
def test_letters_that_become_several_tokens_leave_other_words_alone(odd):
    with open(default_tokenizer(), encoding="utf-8") as file:
        tokens = WordTokens(file.read())
    texts = [f"apple {odd} zebra \ufb2b \uffdc", "zebra. yellow apple"]
    for _ in range(2):
        for ids, text in zip(tokens.ids(texts), texts, strict=True):
            assert ids.tolist() == TOKENIZER.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("seed", range(20))
def test_cuts_are_the_cheapest(seed):
    rng = random.Random(seed)
    places = sorted(rng.sample(range(1, 40), 9))
    places = [p for p in places if p] + [40]
    costs = [rng.choice([0, 1, 3]) for _ in places]
    length = max(b - a for a, b in itertools.pairwise([0, *places])) + rng.randint(0, 9)
    price = dict(zip(places, costs, strict=True))

    def cost(cuts):
        return sum(length - (b - a) + price[b] for a, b in itertools.pairwise(cuts))

    choices = (
        [0, *some, 40] for n in range(len(places)) for some in itertools.combinations(places[:-1], n)
    )
    least = min(cost(c) for c in choices if all(b - a <= length for a, b in itertools.pairwise(c)))
    assert cost(best_cuts(places, costs, length)) == least
