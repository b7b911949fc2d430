"""Scoring texts with a probabilistic suffix tree over words.

The tree's states are contexts, the one or more words before the next one. A
next word counts if it follows a context more than once in the training texts. A
context stays in the tree if its next words are distributed unlike those after
its longest suffix there. The longest context in the tree that a place in a text
ends with predicts its next word. What follows a context too rarely to be counted
shares the rest of its probability as after that suffix.

The log probability of a text is a sum over its grams, its stretches of one to
``depth + 1`` words: a gram adds what it changes, as a context and its next word,
against a shorter context, and what it changes as the context of the word after
it. So the tree is a table of grams that grows with the texts, and scoring is a
join. Grams are known by 64-bit keys. Frequent ones are looked up in every task,
which keeps them out of the join; their number is bounded by their share of all
tokens.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.common import read, record_batch, schema_of, staged

DISCOUNT = 0.75
SLICE = 256  # texts that are taken apart at a time
NONE = 0  # the key where a text has too few words for a gram
END = 1  # the key of the empty word after a text
BYTES = np.random.default_rng(5).integers(-(2**63), 2**63, 256) | 1
WORD = {"key": "bigint", "n": "bigint"}
PAIR = {"head": "bigint", "tail": "bigint", "n": "bigint"}
GRAM = {"key": "bigint", **PAIR}
# A document with its sums over frequent grams, or one of its other grams, without.
PART = {"row": "bigint", "key": "bigint", "doc_id": "bigint", "sums": "array<double>"}


def words_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of some texts in a row, each text with an empty one after it, and where texts end."""
    texts = pc.ascii_ltrim_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    # White space at its end gives a text an empty last word; an empty text is one.
    ended = pc.if_else(pc.equal(texts, ""), texts, pc.binary_join_element_wise(texts, "", " "))
    words = pc.ascii_split_whitespace(ended)
    return words.flatten().cast(pa.binary()), words.offsets.to_numpy()[1:]


def mixed(keys: np.ndarray) -> np.ndarray:
    keys = (keys ^ keys >> 29) * 0x2545F4914F6CDD1D
    return keys ^ keys >> 32


@lru_cache(maxsize=2)
def powers(size: int) -> list[np.ndarray]:
    """The first powers of a number and of its inverse modulo 2**64."""
    base = 0x1E3779B97F4A7C15
    return [np.cumprod(np.full(size, x, np.uint64)).view(np.int64) for x in (base, pow(base, -1, 2**64))]


def word_keys(words: pa.Array) -> np.ndarray:
    """Polynomial hashes of some words, equal for equal words, with a random number for each byte value."""
    sizes = pc.binary_length(words).to_numpy()
    starts = np.cumsum(sizes, dtype=np.int64) - sizes
    whole = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words), b"")
    raw = np.frombuffer(whole[0].as_buffer(), np.uint8)
    up, down = powers(1 << len(raw).bit_length())
    sums = np.add.reduceat(np.append(BYTES[raw] * up[: len(raw)], 0), starts) * down[starts]
    return np.where(sizes > 0, mixed(sums), END)


def joined(heads: np.ndarray, tails: np.ndarray) -> np.ndarray:
    """Keys of grams, from those of the grams without their last and without their first word."""
    return mixed((heads ^ heads >> 32) * 0x5851F42D4C957F2D + tails)


def before(keys: np.ndarray) -> np.ndarray:
    """The key one place earlier. What comes before a text counts as an END."""
    return np.append(END, keys[:-1])


def grams_of(texts: pa.Array, longest: int) -> tuple[list[np.ndarray], np.ndarray]:
    """For each length, keys of the grams that end at each place of some texts in a row, and where texts end."""
    words, ends = words_of(texts)
    found = [word_keys(words)]
    sizes = np.diff(ends, prepend=0)
    place = np.arange(len(words)) - np.repeat(ends - sizes, sizes)
    for length in range(2, longest + 1):
        found.append(np.where(place >= length - 2, joined(before(found[-1]), found[-1]), NONE))
    return found, ends


@dataclass(frozen=True)
class Marks:
    """A bit for each range of keys that a table has a key in. All its keys pass, and few others."""

    shift: int
    bits: np.ndarray

    def passed(self, keys: np.ndarray) -> np.ndarray:
        at = keys.view(np.uint64) >> self.shift
        return (self.bits[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)


def marks_of(table: DataFrame) -> Marks:
    """Marks with 16 to 32 bits for each key, but at most 128 MB; beyond that, more of the others pass."""
    size = min(max((16 * table.count()).bit_length(), 15), 30)
    at = F.shiftrightunsigned("key", 64 - size) + 1  # bitmaps begin at 1
    bits = F.bitmap_construct_agg(F.bitmap_bit_position(at))
    maps = table.groupBy(F.bitmap_bucket_number(at).alias("place")).agg(bits.alias("bits")).toArrow()
    found = np.zeros((2**size // 2**15, 2**12), np.uint8)
    for place, some in zip(maps.column("place").to_pylist(), maps.column("bits"), strict=True):
        found[place - 1] = np.frombuffer(some.as_buffer(), np.uint8)
    return Marks(64 - size, found.ravel())


def _summed(waiting: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    heads, tails = (np.concatenate(some) for some in zip(*waiting, strict=True))
    table = pa.table({"head": heads, "tail": tails}).group_by(["head", "tail"], use_threads=False)
    counts = table.aggregate([([], "count_all")]).combine_chunks()
    return record_batch([column.combine_chunks() for column in counts.columns], PAIR)


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = joined(batch.column(0).to_numpy(), batch.column(1).to_numpy())
        yield record_batch([keys, *batch.columns], GRAM)


def word_counts(texts: DataFrame) -> DataFrame:
    """(key, n) of every word and of END."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [grams_of(batch.column(0).slice(at, SLICE), 1)[0][0] for at in range(0, batch.num_rows, SLICE)]
            if found:
                yield record_batch(pa.array(np.concatenate(found)).value_counts().flatten(), WORD)

    return texts.mapInArrow(run, schema_of(WORD)).groupBy("key").agg(F.sum("n").alias("n"))


def gram_counts(texts: DataFrame, length: int, shorter: DataFrame, least: int) -> DataFrame:
    """(key, head, tail, n) of every gram of ``length`` words that occurs ``least`` times or more.

    Its head lacks the last word, its tail the first. Both occur as often, so
    both are in ``shorter``.
    """
    shared = texts.sparkSession.sparkContext.broadcast(marks_of(shorter))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = shared.value
        waiting, size = [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                (*_, tails, keys), _ = grams_of(batch.column(0).slice(at, SLICE), length)
                often = marks.passed(tails)
                here = (keys != NONE) & often & np.append(True, often[:-1])
                waiting.append((before(tails)[here], tails[here]))
                size += len(waiting[-1][0])
                if size > 4_000_000:
                    yield _summed(waiting)
                    waiting, size = [], 0
        if waiting:
            yield _summed(waiting)

    counts = texts.mapInArrow(run, schema_of(PAIR)).groupBy("head", "tail").agg(F.sum("n").alias("n"))
    return counts.where(F.col("n") >= least).mapInArrow(_keyed, schema_of(GRAM))


def grown(counts: DataFrame, shorter: DataFrame, least_divergence: float) -> tuple[DataFrame, DataFrame]:
    """What the tree says of counted grams, (key, n, chance, gain), and its new contexts, (key, n, gain).

    ``chance`` is the log probability of a gram's last word after the longest
    context in the tree. A context stays if its distribution diverges from that
    of its longest suffix in the tree, in nats, by ``least_divergence`` and what
    chance alone adds for each counted next word.
    """
    heads = shorter.select(F.col("key").alias("head"), F.col("n").alias("total"))
    tails = shorter.select(F.col("key").alias("tail"), F.col("chance").alias("suffix"))
    share = (F.col("n") - DISCOUNT) / F.col("total")
    entries = staged(counts.join(tails, "tail").join(heads, "head").drop("tail"), "entries").withColumn("share", share)
    sums = entries.groupBy("head").agg(
        F.max("total").alias("total"),
        ((F.count("n") + 1) / F.max("total")).alias("by_chance"),
        (1 - F.sum("share")).alias("left"),
        F.greatest(1 - F.sum(F.exp("suffix")), F.lit(1e-9)).alias("free"),  # what the suffix leaves for the others
        F.sum(F.col("share") * (F.log("share") - F.col("suffix"))).alias("divergence"),
    )
    rest = F.log(F.greatest("left", F.lit(1e-300)) / F.col("free"))
    stays = F.col("divergence") + F.col("left") * rest > least_divergence + F.col("by_chance")
    contexts = staged(sums.where(stays).select("head", F.col("total").alias("n"), rest.alias("rest")), "contexts")
    known = F.col("rest").isNotNull()
    found = entries.join(contexts.drop("n"), "head", "left").select(
        "key",
        "n",
        F.when(known, F.log("share")).otherwise(F.col("suffix")).alias("chance"),
        F.when(known, F.log("share") - F.col("rest") - F.col("suffix")).otherwise(F.lit(0.0)).alias("gain"),
    )
    return staged(found, "grams"), contexts.select(F.col("head").alias("key"), "n", F.col("rest").alias("gain"))


@dataclass(frozen=True)
class Model:
    """The tree as a table of what each gram adds to a text's sums.

    A gram has a row as a context and its next word, and one as a context.
    ``known`` is 1 for a word. ``base`` adds to the log probability by word
    counts alone and ``gain`` to that by the tree, both from 1 / ``scale`` for
    each token on.
    """

    grams: DataFrame  # key, n, known, base, gain
    tokens: int
    distinct: int
    longest: int

    @property
    def scale(self) -> int:
        return self.tokens + self.distinct + 1


def fitted(docs: DataFrame, depth: int = 2, least_count: int = 2, least_divergence: float = 0.02) -> Model:
    """Learn a tree with contexts of up to ``depth`` words from all texts of docs.

    All words count. So does every next word that follows a context
    ``least_count`` times. Null texts are empty, and repeated rows count each time.
    """
    texts = docs.select("text")
    words = staged(word_counts(texts), "words")
    tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    often = F.log(F.col("n") + 1.0)
    parts = words.select("key", "n", F.lit(1).alias("known"), often.alias("base"), often.alias("gain"))
    shorter = words.where(F.col("n") >= least_count).withColumn("chance", often - math.log(tokens + distinct + 1))
    for length in range(2, depth + 2):
        shorter, contexts = grown(gram_counts(texts, length, shorter, least_count), shorter, least_divergence)
        for some in (shorter.where("gain != 0"), contexts):
            parts = parts.unionByName(some.select("key", "n", F.lit(0).alias("known"), F.lit(0.0).alias("base"), "gain"))
    return Model(parts, tokens, distinct, depth + 1)


def scored(docs: DataFrame, model: Model, shared_share: float = 2e-7) -> DataFrame:
    """Every row's doc_id with its log10 probabilities: base_score by word counts alone, score by the tree.

    n_tokens counts words and the text's end, n_known those that occur in the
    training texts. Null texts are empty. docs has to give the same rows if it
    is read again, as a stored table does. Grams that make up ``shared_share`` of
    all tokens are sent to every task, the others joined; results are the same.
    """
    longest = model.longest
    often = F.col("n") >= shared_share * model.tokens
    sent = model.grams.where(often).groupBy("key").agg(*[F.sum(c) for c in ("known", "base", "gain")]).toArrow()
    # NONE adds nothing.
    keys, *values = (np.append(column.to_numpy(), 0) for column in sent.columns)
    order = np.argsort(keys)
    others = model.grams.where(~often)
    shared = docs.sparkSession.sparkContext.broadcast((keys[order], [column[order] for column in values], marks_of(others)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, values, marks = shared.value
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                some = batch.slice(at, SLICE)
                found, ends = grams_of(some.column(1), longest)
                sizes = np.diff(ends, prepend=0)
                rows = np.arange(row, row + len(ends))
                of = np.repeat(rows, sizes)
                sums = np.zeros((len(ends), 3))
                for keys in found:
                    place = np.minimum(np.searchsorted(frequent, keys), len(frequent) - 1)
                    here = frequent[place] == keys
                    for i in range(3) if keys is found[0] else [2]:
                        sums[:, i] += np.add.reduceat(values[i][place] * here, ends - sizes)
                    asked = ~here & marks.passed(keys)
                    nothing = pa.nulls(np.count_nonzero(asked))
                    yield record_batch([of[asked], keys[asked], nothing, nothing], PART)
                yield record_batch([rows, rows, some.column(0), np.column_stack([sizes, sums]).tolist()], PART)
                row += len(ends)

    parts = docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, schema_of(PART))
    other = F.col("sums").isNull()
    added = [F.coalesce(F.sum(F.when(other, F.col(c))), F.lit(0)).alias(c) for c in ("known", "base", "gain")]
    whole = parts.join(others.drop("n"), "key", "left").groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.max("sums").alias("sums"), *added
    )
    tokens, known, base, gain = (F.col("sums")[i] for i in range(4))
    least = tokens * math.log(model.scale)
    return whole.select(
        "doc_id",
        tokens.cast("bigint").alias("n_tokens"),
        (known.cast("bigint") + F.col("known")).alias("n_known"),
        ((base + F.col("base") - least) / math.log(10)).alias("base_score"),
        ((gain + F.col("gain") - least) / math.log(10)).alias("score"),
    )


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """The log10 probability of every document under a tree learnt from six in seven of them."""
    docs = read(spark, root, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 7 == 2
    model = fitted(docs.where(~held_out))
    tokens = F.lit(model.tokens).cast("bigint").alias("train_tokens")
    return scored(docs, model).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", tokens, "base_score", "score")
