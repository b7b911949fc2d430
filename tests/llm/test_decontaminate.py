"""Benchmark overlap against a plain search of every window in every document."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from staylens.llm import decontaminate
from staylens.llm.decontaminate import benchmark_overlap, clean_documents, marked

LOW = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
ITEMS = "item_id BIGINT, text STRING"


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOW))


def plain_overlap(text, items):
    words = plain_words(text)
    hit, found = set(), set()
    for item, item_text in items:
        want = plain_words(item_text)
        size = min(10, len(want))
        for i in range(len(want) - size + 1) if want else ():
            for j in range(len(words) - size + 1):
                if words[j : j + size] == want[i : i + size]:
                    hit.update(range(j, j + size))
                    found.add(item)
    return len(words), len(hit), found


def test_corpus(spark, sf):
    items = [tuple(r) for r in spark.read.parquet(f"{sf}/benchmark.parquet").select("item_id", "text").collect()]
    docs = spark.read.parquet(f"{sf}/documents.parquet").where("length(text) < 4000").collect()
    got = {r["doc_id"]: tuple(r)[1:] for r in benchmark_overlap(spark, sf).collect()}
    seen = 0
    for doc in docs:
        n, hit, found = plain_overlap(doc["text"], items)
        digest = hashlib.sha256(",".join(sorted(map(str, found))).encode()).hexdigest()
        assert got[doc["doc_id"]] == (n, hit, len(found), digest, hit > 0)
        seen += hit > 0
    assert seen


QUESTION = "Which river flows through the old town of Graz and gives the valley its name"
SMALL = [(1, QUESTION), (2, "Blue whale"), (2, "Blue whale"), (3, None), (4, "?!"), (None, "été à Nice")]


@pytest.mark.parametrize("block_chars", [50_000_000, 1])
def test_small_rows(spark, documents, block_chars):
    texts = [
        None, "", "-- !", "whale blue whale BLUE, whale", f"x {QUESTION.upper()}? y", "été à nice!",
        "flows through the old town of Graz and gives", "bluewhale",
    ]
    docs = documents(texts).withColumn("items", F.lit("extra"))
    rows = sorted(marked(docs, spark.createDataFrame(SMALL, ITEMS), block_chars=block_chars).collect(), key=lambda r: r["doc_id"])
    for row, text in zip(rows, texts, strict=True):
        n, hit, found = plain_overlap(text, SMALL)
        assert (row["n_words"], row["n_hit"], row["items"]) == (n, hit, sorted(found - {None}))
    assert rows[3]["spans"] == [6, 28] and rows[4]["spans"] == [2, 2 + len(QUESTION)]


def test_clean_documents_keep_their_rows(spark, documents):
    docs = documents(["a blue whale", None, "a red fish", "a red fish"]).withColumn("n_hit", F.lit(7))
    out = clean_documents(docs, spark.createDataFrame(SMALL, ITEMS))
    assert out.columns == docs.columns
    assert sorted((r["doc_id"], r["text"], r["n_hit"]) for r in out.collect()) == [(1, None, 7), (2, "a red fish", 7), (3, "a red fish", 7)]
    assert clean_documents(docs, spark.createDataFrame([], ITEMS)).count() == 4
    assert clean_documents(docs.limit(0), spark.createDataFrame(SMALL, ITEMS)).count() == 0


def test_short_answers_can_be_let_through(spark, documents):
    docs = documents(["a blue whale", f"so: {QUESTION}", "fish"])
    out = clean_documents(docs, spark.createDataFrame(SMALL, ITEMS), least_words=8)
    assert sorted(r["doc_id"] for r in out.collect()) == [0, 2]


def test_many_blocks_need_each_automaton_once(spark, documents, monkeypatch):
    built, real = [], decontaminate.automaton.__wrapped__
    monkeypatch.setattr(decontaminate, "automaton", lambda packed: built.append(1) or real(packed))
    items = spark.createDataFrame([(i, f"item number {i} of the list") for i in range(8)], ITEMS)
    monkeypatch.setattr(decontaminate, "with_computed", lambda docs, fields, compute, keep: list(compute(["no item", "item number 5 of the list"] * 50)))
    n, hit, _, found = marked(documents([]), items, block_chars=1)
    assert len(built) == 8 and set(n) == {2, 6} and set(hit) == {0, 6} and found[1] == [5]
