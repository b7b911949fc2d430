"""Removing long byte strings that occur more than once in a corpus.

Sorting every suffix of a large corpus is out of reach, and not needed to find
repeats of at least ``length`` bytes. Each window of that length names one
position inside it, its anchor, by content alone: the place of the least hash of
``GRAM`` bytes. Equal windows have equal anchors in equal places, so only texts
around equal anchors need comparing.

An anchor's context is all that the windows which name it cover. Contexts that
occur twice are repeats as a whole; Spark counts them. What is left are the ends
of repeats: a few different contexts of one anchor. They are put in suffix order
by merge sort. Prefix sums of a polynomial hash tell whether two stretches are
equal, so a binary search finds how far two suffixes agree, and a comparison
takes logarithmic time. Stretches found equal are verified byte by byte. An
anchor with more than ``max_contexts`` contexts has its windows counted by
Spark instead, so no task holds a group of unbounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cmp_to_key, lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.common import read, record_batch, schema_of, staged, with_computed

GRAM = 128
# Bytes hashed at once; longer texts are taken in pieces that overlap by a window.
STRETCH = 1 << 20
BASE = 0x9E3779B97F4A7C15
# A span is one number: its first byte times 2**20 plus its length. A place also has the anchor's offset.
ROW = ("row_a", "row_b")


@lru_cache(maxsize=1)
def tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random number for each byte value, and the powers of BASE and of its inverse modulo 2**64."""
    values = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    powers = np.full((2, STRETCH + 4096), BASE, np.uint64)
    powers[1] = pow(BASE, -1, 2**64)
    powers[:, 0] = 1
    return values, *np.cumprod(powers, axis=1, dtype=np.uint64)


def prefix_sums(raw: bytes, first: int = 0) -> np.ndarray:
    """Entry i is the hash of raw[:i] as it stands from position ``first`` on."""
    values, powers, _ = tables()
    terms = values[np.frombuffer(raw, np.uint8)] * powers[first : first + len(raw)]
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])


def window_hashes(sums: np.ndarray, size: int) -> np.ndarray:
    """A mixed hash of every stretch of ``size`` bytes, equal for equal stretches anywhere."""
    inverse = tables()[2]
    hashes = (sums[size:] - sums[:-size]) * inverse[: len(sums) - size]
    hashes ^= hashes >> np.uint64(31)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(29))


def sliding_least(values: np.ndarray, size: int) -> np.ndarray:
    """The least value in every window of ``size`` values."""
    n = len(values)
    blocks = np.append(values, np.full(-n % size, np.iinfo(values.dtype).max, values.dtype)).reshape(-1, size)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: n - size + 1], ahead[size - 1 : n])


def anchors(raw: bytes, length: int) -> tuple[list[int], list[int], list[int]]:
    """For every anchor: the hash at it, the hash of its context, and its place.

    A place packs the first window's start, the number of windows and how far
    after that start the anchor lies.
    """
    marks, contexts, places = [], [], []
    for at in range(0, max(0, len(raw) - length + 1), STRETCH):
        part = raw[at : at + STRETCH + length - 1]
        grams = window_hashes(prefix_sums(part), GRAM)
        low = np.uint64((1 << 21) - 1)
        named = sliding_least((grams & ~low) | np.arange(len(grams), dtype=np.uint64), length - GRAM + 1)
        anchor = (named & low).astype(np.int64)
        first = np.flatnonzero(np.diff(anchor, prepend=-1))
        windows = np.diff(first, append=len(anchor))
        lead = anchor[first] - first
        marks += grams[anchor[first]].view(np.int64).tolist()
        shape = (windows << 10 | lead).tolist()
        starts = first.tolist()
        for start, form in zip(starts, shape, strict=True):
            context = part[start : start + (form >> 10) + length - 1]
            contexts.append(xxhash.xxh3_64_intdigest(context, form) - 2**63)
            places.append(at + start << 20 | form)
    return marks, contexts, places


class Context:
    """The text around an anchor, laid out so that the anchors of all contexts stand at one position."""

    def __init__(self, raw: bytes, lead: int, windows: int, middle: int):
        self.raw, self.lead, self.windows = raw, lead, windows
        self.begin, self.middle = middle - lead, middle
        self.sums = prefix_sums(raw, self.begin).tolist()

    def equal(self, other: Context, start: int, end: int) -> bool:
        """Whether both have the same bytes from position start to end, by their hashes."""
        a, b = self.sums, other.sums
        return (a[end - self.begin] - a[start - self.begin] - b[end - other.begin] + b[start - other.begin]) % 2**64 == 0

    def same(self, other: Context, start: int, end: int) -> bool:
        return self.raw[start - self.begin : end - self.begin] == other.raw[start - other.begin : end - other.begin]

    def agreement(self, other: Context, step: int) -> int:
        """How many bytes agree from the anchor on (step 1) or before it (step -1)."""
        ends = [len(c.raw) - c.lead if step > 0 else c.lead for c in (self, other)]
        m = self.middle

        def span(n: int) -> tuple[int, int]:
            return (m, m + n) if step > 0 else (m - n, m)

        for test in (self.equal, self.same):  # the second search runs only if hashes have collided
            low, high = 0, min(ends)
            while low < high:
                n = (low + high + 1) // 2
                low, high = (n, high) if test(other, *span(n)) else (low, n - 1)
            if self.same(other, *span(low)):
                break
        return low


def suffix_order(a: Context, b: Context) -> int:
    """Compare the suffixes that begin at the anchors."""
    n = a.agreement(b, 1)
    x, y = a.raw[a.lead + n : a.lead + n + 1], b.raw[b.lead + n : b.lead + n + 1]
    return (x > y) - (x < y)


def repeated_windows(contexts: list[Context], length: int) -> list[list[tuple[int, int]]]:
    """For each context, ranges (first, last) of its windows that another context holds too."""
    order = sorted(range(len(contexts)), key=cmp_to_key(lambda i, j: suffix_order(contexts[i], contexts[j])))
    after = [contexts[i].agreement(contexts[j], 1) for i, j in zip(order, order[1:], strict=False)]
    found: list[list[tuple[int, int]]] = [[] for _ in contexts]
    for k, i in enumerate(order):
        right = 2 * length
        for j, shared in zip(order[k + 1 :], after[k:], strict=True):
            right = min(right, shared)  # in suffix order, the least agreement between neighbours holds for all between
            left = contexts[i].agreement(contexts[j], -1)
            if left + right >= length:
                for c in (i, j):
                    lead = contexts[c].lead
                    found[c].append((lead - left, min(lead + right - length, contexts[c].windows - 1)))
    return found


CONTEXT = {"mark": "bigint", "row_a": "bigint", "row_b": "bigint", "place": "bigint", "copies": "bigint", "raw": "binary"}
SPAN = {"row_a": "bigint", "row_b": "bigint", "span": "bigint"}


def _compare(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Spans that contexts of one anchor share; rows arrive sorted by anchor hash."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
    out: list[tuple] = []
    for _, group in groupby(rows, key=lambda row: row[0]):
        group = list(group)
        contexts = [Context(raw, place & 1023, (place >> 10) & 1023, length) for _, _, _, place, _, raw in group]
        for (_, a, b, place, copies, _), ranges in zip(group, repeated_windows(contexts, length), strict=True):
            if copies == 1:
                out += [(a, b, (place >> 20) + first << 20 | last - first + length) for first, last in ranges]
        if len(out) > 10_000:
            yield record_batch(zip(*out, strict=True), SPAN)
            out = []
    if out:
        yield record_batch(zip(*out, strict=True), SPAN)


def _windows(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The hash of every window of every context, with its span."""
    for batch in batches:
        for mark, a, b, place, _, raw in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            hashes = window_hashes(prefix_sums(raw), length).view(np.int64)
            n = len(hashes)
            spans = ((place >> 20) + np.arange(n, dtype=np.int64)) << 20 | length
            yield record_batch([[mark] * n, hashes, [a] * n, [b] * n, spans], {"mark": "bigint", "window": "bigint", **SPAN})


def repeated_spans(docs: DataFrame, length: int = 400, max_contexts: int = 64) -> DataFrame:
    """(row_a, row_b, span) for bytes of docs covered by strings of ``length`` bytes that also start elsewhere.

    docs has row_a and row_b, which together name a row. Spans of a row may
    overlap and repeat.
    """
    fields = {"marks": "array<bigint>", "contexts": "array<bigint>", "places": "array<bigint>"}

    def compute(texts: list) -> Iterator:
        return zip(*(anchors((t or "").encode(), length) for t in texts), strict=True)

    arrays = with_computed(docs, fields, compute, keep=ROW).where(F.size("marks") > 0)
    each = F.explode(F.arrays_zip("marks", "contexts", "places")).alias("x")
    found = arrays.select(*ROW, each).select(
        F.col("x.marks").alias("mark"), F.col("x.contexts").alias("context"), *ROW, F.col("x.places").alias("place")
    )
    found = staged(found, "anchors")

    counted = found.groupBy("mark", "context").agg(F.count(F.lit(1)).alias("copies"))
    kinds = counted.groupBy("mark").agg(F.count(F.lit(1)).alias("contexts"), F.max("copies").alias("most"))
    shared = kinds.where("contexts > 1 OR most > 1").select("mark", "contexts")
    known = staged(counted.join(shared, "mark"), "contexts")
    joined = staged(found.join(known, ["mark", "context"]).select(*found.columns, "copies", "contexts"), "shared")

    windows = F.shiftright("place", 10).bitwiseAND(F.lit(1023))
    whole = F.shiftleft(F.shiftright("place", 20), 20) + windows + F.lit(length - 1)
    copied = joined.where("copies > 1").select(*ROW, whole.alias("span"))

    sample = F.min(F.struct(*ROW, "place")).alias("s")
    partial = joined.where("contexts > 1").groupBy("mark", "context", "copies", "contexts").agg(sample)
    partial = partial.select("mark", "copies", "contexts", "s.*")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for mark, copies, a, b, place, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                start, count = place >> 20, (place >> 10) & 1023
                rows.append((mark, a, b, place, copies, text.encode()[start : start + count + length - 1]))
            if rows:
                yield record_batch(zip(*rows, strict=True), CONTEXT)

    def texts_of(some: DataFrame) -> DataFrame:
        held = some.join(docs, list(ROW)).select("mark", "copies", *ROW, "place", "text")
        return held.mapInArrow(cut, schema_of(CONTEXT)).dropDuplicates(["mark", *ROW, "place"])

    few = texts_of(partial.where(F.col("contexts") <= max_contexts)).repartition("mark").sortWithinPartitions("mark")
    compared = few.mapInArrow(lambda batches: _compare(batches, length), schema_of(SPAN))

    many = texts_of(partial.where(F.col("contexts") > max_contexts))
    hashed = many.mapInArrow(lambda batches: _windows(batches, length), schema_of({"mark": "bigint", "window": "bigint", **SPAN}))
    hashed = staged(hashed, "windows")
    again = hashed.groupBy("mark", "window").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    matched = hashed.join(again, ["mark", "window"]).select(*ROW, "span")
    return copied.unionByName(compared).unionByName(matched)


def without_repeats(docs: DataFrame, length: int = 400, max_contexts: int = 64) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept): each text as UTF-8 without the bytes that repeat.

    A byte goes if a string of ``length`` bytes that covers it also starts at
    another place, in the same text or in another. All of them are judged on
    the texts as they came. ``kept`` is binary, as a cut may fall inside a
    character. Null texts are empty; repeated rows repeat each other.
    """
    rows = docs.select(
        "doc_id",
        F.coalesce("text", F.lit("")).alias("text"),
        F.xxhash64("doc_id", "text").alias("row_a"),
        F.xxhash64("text", F.lit(1), "doc_id").alias("row_b"),
    )
    spans = repeated_spans(rows, length, max_contexts).groupBy(*ROW).agg(F.collect_set("span").alias("spans"))

    def cut(texts: list, spans: list) -> Iterator:
        made = []
        for text, packed in zip(texts, spans, strict=True):
            raw = text.encode()
            runs: list[list[int]] = []
            for start, size in sorted((s >> 20, s & (1 << 20) - 1) for s in packed or ()):
                if runs and start <= runs[-1][1]:
                    runs[-1][1] = max(runs[-1][1], start + size)
                else:
                    runs.append([start, start + size])
            bounds = [0, *(x for run in runs for x in run), len(raw)]
            kept = b"".join(raw[a:b] for a, b in zip(bounds[::2], bounds[1::2], strict=True))
            made.append((len(raw), len(raw) - len(kept), len(runs), kept))
        return zip(*made, strict=True)

    fields = {"n_bytes": "bigint", "n_removed": "bigint", "n_spans": "bigint", "kept": "binary"}
    return with_computed(rows.join(spans, list(ROW), "left"), fields, cut, inputs=("text", "spans"), keep=["doc_id"])


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats, and a digest of the rest."""
    made = without_repeats(read(spark, root, "documents"))
    return made.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
