"""Finding benchmark questions and answers in documents.

Every item gives its windows of ten consecutive words, or itself if it is
shorter. All windows go into one Aho-Corasick automaton, which reads each
document's normalised text once and reports every window that ends at a
position, so the work doesn't grow with the number of items. Matches are mapped
back to positions in the original text.

The automaton is sent to every executor. A benchmark larger than
``block_chars`` is cut into blocks of items with an automaton each; a document
then goes through one after the other, and nothing is left out.
"""

from __future__ import annotations

import functools
import hashlib
import pickle
import re
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.common import read, with_computed

# Lower-cases A-Z; ASCII characters other than letters and digits part words.
PART = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
WORD = re.compile(rb"[^ ]+")


def words_of(text: str | None) -> list[str]:
    """Lower-cased runs of letters, digits and characters outside ASCII."""
    return [w.decode() for w in (text or "").encode().translate(PART).split()]


def windows(text: str | None, size: int = 10) -> set[str]:
    """The text's windows of ``size`` words, each between spaces; a shorter text is one window."""
    words = words_of(text)
    return {f" {' '.join(words[i : i + size])} " for i in range(max(1, len(words) - size + 1))} if words else set()


@functools.lru_cache(maxsize=4)
def automaton(packed: bytes) -> ahocorasick.Automaton:
    """The automaton over pickled {window: (word count, item ids)}; each Python worker builds it once."""
    built = ahocorasick.Automaton()
    for window, value in pickle.loads(packed).items():
        built.add_word(window, value)
    built.make_automaton()
    return built


def scan(text: str | None, built: ahocorasick.Automaton) -> tuple[int, np.ndarray, set]:
    """The number of words, which of them lie in a match, and the items that matched."""
    joined = b" ".join((text or "").encode().translate(PART).split()).decode()
    if not joined:
        return 0, np.empty(0, bool), set()
    joined = f" {joined} "
    ends, sizes, items = [], [], set()
    for end, (size, ids) in built.iter(joined):
        ends.append(end)
        sizes.append(size)
        items.update(ids)
    n = joined.count(" ") - 1
    if not ends:
        return n, np.zeros(n, bool), items
    spaces = np.flatnonzero(np.frombuffer(joined.encode("utf-32-le"), np.uint32) == 32)
    last = np.searchsorted(spaces, ends)  # the word before this space is the match's last
    edges = np.bincount(last - sizes, minlength=n + 1) - np.bincount(last, minlength=n + 1)
    return n, np.cumsum(edges)[:n] > 0, items


def original_spans(text: str, hit: np.ndarray) -> list[tuple[int, int]]:
    """Start and end, in the original text, of each run of words that are hit."""
    raw = text.encode()
    places = [m.span() for m in WORD.finditer(raw.translate(PART))]
    edges = np.flatnonzero(np.diff(np.concatenate([[0], hit.astype(np.int8), [0]])))
    at = [(places[a][0], places[b - 1][1]) for a, b in zip(edges[::2], edges[1::2], strict=True)]
    return [(len(raw[:a].decode()), len(raw[:b].decode())) for a, b in at]


def item_blocks(benchmark: DataFrame, window: int, block_chars: int) -> Iterator[dict]:
    """The windows of the benchmark with their items, in blocks of bounded size."""
    block: dict = {}
    size = 0
    for row in benchmark.select("item_id", "text").toLocalIterator():
        for w in windows(row["text"], window):
            _, items = block.setdefault(w, (w.count(" ") - 1, set()))
            items.add(row["item_id"])
            size += len(w)
        if size > block_chars:
            yield block
            block, size = {}, 0
    if block:
        yield block


def marked(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    block_chars: int = 50_000_000,
    keep: Iterable[str] | None = None,
) -> DataFrame:
    """docs (its ``keep`` columns) with what they share with the benchmark.

    New columns: n_words; ``spans``, start and end of each hit passage in the
    original text, one after the other; n_hit words in them; and ``items``, the
    ids of the items found. A null or empty text has no words and no hits.
    Items that repeat count once; an item without an id marks words but isn't
    listed.
    """
    keep = list(docs.columns if keep is None else keep)
    spark = docs.sparkSession
    blocks = [spark.sparkContext.broadcast(pickle.dumps(b)) for b in item_blocks(benchmark, window, block_chars)]
    fields = {"n_words": "bigint", "n_hit": "bigint", "spans": "array<bigint>", "items": "array<bigint>"}

    def look(texts: list[str | None]) -> Iterator[tuple]:
        if not blocks:
            yield from ((len(words_of(text)), 0, [], []) for text in texts)
            return
        found: list[tuple] = [(0, False, set())] * len(texts)
        for block in blocks:  # outermost, so that a batch needs each automaton once
            built = automaton(block.value)
            for k, text in enumerate(texts):
                n, hit, items = scan(text, built)
                found[k] = (n, found[k][1] | hit, found[k][2] | items)
        for text, (n, hit, items) in zip(texts, found, strict=True):
            spans = [x for span in original_spans(text, hit) for x in span] if hit.any() else []
            yield n, int(hit.sum()), spans, sorted(i for i in items if i is not None)

    return with_computed(docs, fields, lambda texts: zip(*look(texts), strict=True), keep=keep)


def clean_documents(docs: DataFrame, benchmark: DataFrame, window: int = 10, least_words: int = 1) -> DataFrame:
    """The documents with fewer than ``least_words`` words in windows of the benchmark, in the columns of docs.

    An answer of a word or two is a window too, and would remove most documents
    unless ``least_words`` is higher. Null and empty texts stay, and so do all
    rows that repeat a clean one.
    """
    names = {c: f"__{i}" for i, c in enumerate(docs.columns) if c != "text"}
    found = marked(docs.withColumnsRenamed(names), benchmark, window)
    return found.where(F.col("n_hit") < least_words).select(*[F.col(names.get(c, c)).alias(c) for c in docs.columns])


def item_digest(items: list[int]) -> str:
    return hashlib.sha256(",".join(sorted(map(str, items))).encode()).hexdigest()


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Every document's words inside benchmark passages, with a digest of the items found."""
    found = marked(read(spark, root, "documents"), read(spark, root, "benchmark"), keep=["doc_id"])
    listed = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(listed, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
