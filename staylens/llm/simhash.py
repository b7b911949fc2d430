"""Near-duplicate texts by SimHash fingerprints.

A fingerprint has eight byte positions. Two fingerprints that differ in at most
k < 8 bits agree in at least 8 - k of them, which is the minimum count of
shared positional bytes that a linked pair is sure to reach. The index therefore
keys each fingerprint by every choice of 8 - k positions with their bytes: a
pair that reaches the minimum meets under such a key, any other pair is never
looked at. (An index on single bytes finds the same pairs, but each of its lists
holds a 256th of all fingerprints.) Pairs that meet are verified by their bits.

Exact copies have one fingerprint and count once in the index. A list of n
fingerprints gives at most n - 1 links, which join its components, and not its
pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.common import LOWER, read, staged, with_computed
from staylens.llm.components import components

POSITIONS = 8


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """The 64-bit fingerprint as a signed integer; 0 for a text without words.

    A bit is 1 if more than half of the shingles' XXH64 hashes have it.
    """
    words = (text or "").encode().translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    size = min(shingle_words, len(words))
    n = len(words) - size + 1
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[:n].tolist(), ends[size - 1 :].tolist(), strict=True)
    hashes = np.fromiter((digest(joined[s:e], 42) for s, e in spans), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 65536):
        part = hashes[at : at + 65536].astype(">u8").view(np.uint8).reshape(-1, POSITIONS)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int = 4, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns and fp of every row."""

    def compute(texts: list) -> list:
        return [[fingerprint(t, shingle_words) for t in texts]]

    return with_computed(docs, {"fp": "bigint"}, compute, keep=keep)


def byte_keys(max_bits: int) -> list[int]:
    """Masks that keep the bytes of each choice of positions, as signed integers."""
    keep = POSITIONS - max_bits
    masks = []
    for chosen in combinations(range(POSITIONS), keep):
        mask = bytes(255 if p in chosen else 0 for p in range(POSITIONS))
        masks.append(int.from_bytes(mask, "big", signed=True))
    return masks


def forest(values: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the components of distinct ``values`` under the bit distance: each value with its component's first."""
    n = len(values)
    label = np.arange(n)
    step = max(1, 4_000_000 // n)
    while True:
        before = label.copy()
        for at in range(0, n, step):
            near = np.bitwise_count(values[at : at + step, None] ^ values[None, :]) <= max_bits
            label[at : at + step] = np.where(near, label[None, :], n).min(axis=1)
        label = label[label]
        if (label == before).all():
            break
    linked = label != np.arange(n)
    return values[linked], values[label[linked]]


def _links(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links within the lists of the index, whose rows arrive sorted by key and fingerprint."""

    def out(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

    def lists(keys: np.ndarray, values: np.ndarray) -> Iterator[pa.RecordBatch]:
        bounds = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]]))
        sizes = np.diff(bounds)
        two = bounds[:-1][sizes == 2]
        a, b = values[two], values[two + 1]
        near = np.bitwise_count(a ^ b) <= max_bits
        found = [(a[near], b[near])]
        found += [forest(values[s : s + k], max_bits) for s, k in zip(bounds[:-1][sizes > 2], sizes[sizes > 2], strict=True)]
        yield out(np.concatenate([x for x, _ in found]), np.concatenate([y for _, y in found]))

    keys, values = np.empty(0, np.int64), np.empty(0, np.uint64)
    for batch in batches:
        keys = np.concatenate([keys, batch.column(0).to_numpy()])
        values = np.concatenate([values, batch.column(1).to_numpy().view(np.uint64)])
        last = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
        if last:
            yield from lists(keys[:last], values[:last])
            keys, values = keys[last:], values[last:]
    if len(keys):
        yield from lists(keys, values)


def near_links(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """(a, b) fingerprints that join the components of all distinct ``fp`` under the bit distance."""
    masks = [F.col("fp").bitwiseAND(F.lit(m)) for m in byte_keys(max_bits)]
    index = prints.select("fp").distinct().select(F.explode(F.array(*masks)).alias("key"), "fp")
    lists = index.repartition("key").sortWithinPartitions("key", "fp")
    return lists.mapInArrow(lambda batches: _links(batches, max_bits), "a bigint, b bigint").distinct()


def grouped(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """prints with ``component``, the same for all of a group, and ``component_id``, the group's smallest doc_id."""
    first = prints.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    joined = components(near_links(prints, max_bits)).withColumnRenamed("node", "fp")
    group = F.coalesce("component", "fp")
    rooted = first.join(joined, "fp", "left").select("fp", "first_id", group.alias("component"))
    least = rooted.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return prints.join(rooted.join(least, "component").select("fp", "component", "component_id"), "fp")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """(doc_id, fp, component_id), one row for each row of docs.

    component_id is the smallest doc_id that links of at most ``max_bits``
    differing bits reach, the document itself included. Texts that are null,
    empty or without words share fingerprint 0. Repeated rows stay repeated. A
    null doc_id gets the component of its text, which is null if all of it are.
    """
    prints = staged(fingerprints(docs, shingle_words), "fingerprints")
    return grouped(prints, max_bits).select("doc_id", "fp", "component_id")


def keep_first(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """docs with one row of each group of near-duplicates, that of the smallest doc_id.

    Texts that share a doc_id count as documents of their own. Rows without a
    doc_id can't be told apart and all stay.
    """
    named = docs.where("doc_id IS NOT NULL").withColumn("__copy", F.xxhash64("text"))
    prints = staged(fingerprints(docs.withColumn("__copy", F.xxhash64("text")), shingle_words, ("doc_id", "__copy")), "fingerprints")
    least = grouped(prints, max_bits).where("doc_id = component_id").groupBy("component")
    first = least.agg(F.min(F.struct("doc_id", "fp", "__copy")).alias("f")).select("f.doc_id", "f.__copy")
    kept = named.join(first, ["doc_id", "__copy"], "left_semi").dropDuplicates(["doc_id", "__copy"]).drop("__copy")
    return kept.unionByName(docs.where("doc_id IS NULL"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint (hexadecimal) and near-duplicate group."""
    groups = near_duplicates(read(spark, root, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
