"""Resharding: flows against a search of all flows, and exact placement of every row."""

import itertools
import random
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from staylens.llm.resharding import document_shards, hashed_shard, place_blocks, resharded, rewrite, transfers


def splits(amount, parts):
    if parts == 1:
        yield (amount,)
        return
    for first in range(amount + 1):
        for rest in splits(amount - first, parts - 1):
            yield (first, *rest)


@pytest.mark.parametrize("seed", range(15))
def test_flow_is_the_cheapest(seed):
    rng = random.Random(seed)
    sizes = [rng.randint(0, 4) for _ in range(3)]
    capacities = [rng.randint(0, 4) for _ in range(2)]
    capacities.append(max(0, sum(sizes) - sum(capacities)) + rng.randint(0, 1))
    prices = {(i, j): rng.randint(0, 5) for i in range(3) for j in range(3)}
    flow = transfers(sizes, capacities, lambda i, j: prices[i, j])
    for k in range(3):
        assert sum(a for (i, _), a in flow.items() if i == k) == sizes[k]
        assert sum(a for (_, j), a in flow.items() if j == k) <= capacities[k]
    every = itertools.product(*(splits(s, 3) for s in sizes))
    fits = (f for f in every if all(sum(row[j] for row in f) <= capacities[j] for j in range(3)))
    least = min(sum(prices[i, j] * f[i][j] for i in range(3) for j in range(3)) for f in fits)
    assert sum(prices[pair] * amount for pair, amount in flow.items()) == least


def test_growing_moves_only_what_new_shards_need():
    blocks = {(i, b): 100 + (i * b) % 7 for i in range(4) for b in range(60)}
    total = sum(blocks.values())
    place = place_blocks(blocks, [total // 5] * 4 + [total - 4 * (total // 5)])
    moved = sum(size for b, size in blocks.items() if place[b] != b[0])
    assert total / 5 <= moved + 110 and moved < total / 5 + 800
    assert place_blocks(blocks, [sum(s for b, s in blocks.items() if b[0] == i) for i in range(4)]) == {b: b[0] for b in blocks}


def test_corpus(spark, sf):
    sf = sf.replace("sf0.001", "sf0.01")
    docs = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf}/documents.parquet").collect()}
    rows = document_shards(spark, sf).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(docs)
    sizes, slots = defaultdict(int), defaultdict(list)
    for r in rows:
        raw = docs[r["doc_id"]].encode()
        assert (r["size"], r["text_crc32"], r["law"], r["grown_shard"]) == (len(raw) + 8, zlib.crc32(raw), "bytes", None)
        sizes[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert set(sizes) == set(range(24)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) < 1.02 * min(sizes.values())


def test_odd_rows(spark, documents, scratch):
    docs = documents([(None, None), (None, "x"), (1, "same"), (1, "same"), (2, ""), (3, "long " * 50)]).withColumn("slot", F.lit("old"))
    placed, _ = resharded(docs, hashed_shard(2), 3, blocks_per_shard=4)
    rows = rewrite(placed, {0, 1, 2}, f"{scratch}/a").collect()
    assert len(rows) == 6
    for shard in range(3):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert resharded(docs.limit(0), hashed_shard(2), 3)[0].count() == 0


def test_untouched_shards_are_not_rewritten(spark, documents, scratch):
    docs = documents([(i, "text of one size") for i in range(40)])
    placed, affected = resharded(docs, (F.col("doc_id") % 4).cast("int"), 4)
    assert placed.where("shard <> old_shard").count() == 0
    assert not affected and rewrite(placed, affected, f"{scratch}/b").count() == 0


@pytest.mark.parametrize("texts", [["x" * 40], ["long " * 20_000, *(f"short text {i}" for i in range(200))]])
def test_documents_of_untouched_shards_are_listed(spark, documents, scratch, texts):
    documents(texts).write.parquet(f"{scratch}/documents.parquet")
    rows = document_shards(spark, scratch).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
