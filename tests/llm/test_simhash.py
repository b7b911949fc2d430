"""SimHash groups against fingerprints and links counted one by one."""

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from staylens.llm.components import components
from staylens.llm.simhash import document_groups, fingerprint, forest, keep_first, near_duplicates, near_links

LOW = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOW))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    """Smallest id that links of up to four bits reach, by id."""
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 4 and group[b] < group[a]:
                    group[a], changed = group[b], True
    return group


@pytest.mark.parametrize("text", [None, "", " \n\t", "One", "a B c", "a b c d", "Ä b c d\x0be F g h", "x " * 50])
def test_fingerprint(text):
    assert fingerprint(text) % 2**64 == plain_fingerprint(text)


def test_fingerprint_is_that_of_spark_hashes(spark):
    value = spark.sql("SELECT xxhash64('one two three four') h").first()["h"]
    assert fingerprint("One two\nthree FOUR") == value


def test_groups_match_every_pair(spark, sf):
    docs = spark.read.parquet(f"{sf}/documents.parquet")
    prints = {r["doc_id"]: plain_fingerprint(r["text"]) for r in docs.collect()}
    want = plain_groups(prints)
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in document_groups(spark, sf).collect()}
    assert got == {i: (f"{prints[i]:016x}", want[i]) for i in prints}
    assert len(set(want.values())) < len(want)


def test_no_link_is_missed_among_close_and_far_fingerprints(spark):
    rng = random.Random(5)
    values = {0, 2**64 - 1}
    for _ in range(30):
        base = rng.getrandbits(64)
        for _ in range(8):
            base ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5)))
            values.add(base)
    prints = {v - 2**64 if v >> 63 else v: v for v in values}
    links = near_links(spark.createDataFrame([(p,) for p in prints], "fp BIGINT"))
    found = {r["node"]: r["component"] for r in components(links).collect()}
    want = plain_groups(prints)
    assert {p: found.get(p, p) for p in prints} == want


def test_forest_joins_a_chain_in_blocks():
    chain = np.cumsum(np.uint64(1) << np.arange(0, 60, dtype=np.uint64), dtype=np.uint64)
    a, b = forest(np.random.default_rng(1).permutation(chain), 4)
    assert len(a) == 59 and len(set(b.tolist())) == 1


def test_a_long_chain_settles(spark):
    links = spark.range(500).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {tuple(r) for r in components(links).collect()} == {(i, 0) for i in range(501)}


def test_odd_rows(spark, documents):
    docs = documents([(5, None), (3, ""), (4, " "), (None, ""), (7, "same words here now"), (7, "same words here now"), (None, "alone")])
    groups = sorted((r["doc_id"], r["component_id"]) for r in near_duplicates(docs).collect() if r["doc_id"])
    assert groups == [(3, 3), (4, 3), (5, 3), (7, 7), (7, 7)]
    assert {r["component_id"] for r in near_duplicates(docs).where("doc_id IS NULL").collect()} == {3, None}
    kept = keep_first(docs.withColumn("fp", F.lit("extra")).withColumn("component", F.lit(1)))
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 0, 3, 7]
    assert kept.columns == [*docs.columns, "fp", "component"]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_different_texts_of_one_id_both_stay(spark, documents):
    boat = "the boat left the harbour before dawn as it always did in spring"
    bread = "bake the bread for forty minutes until its crust is dark and firm"
    docs = documents([(5, boat), (5, bread), (6, boat), (7, bread), (5, bread)])
    assert sorted((r["doc_id"], r["text"]) for r in keep_first(docs).collect()) == [(5, bread), (5, boat)]
