"""A text quality score from a regularised quadratic discriminant.

Each text gives a few statistics, transformed towards normal distributions. Each
class has their mean and covariance, shrunk towards the covariance of both
classes together and towards its diagonal. The score compares the two log
densities, whose Mahalanobis distances use Cholesky factors computed once.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.common import LOWER, read, record_batch, schema_of, staged, with_computed
from staylens.llm.line_quality import CAPITALS, SYMBOLS, count

SHARES = (SYMBOLS, b"|", CAPITALS, b".!?", b",;:", b"0123456789", b"\n")
N_FEATURES = len(SHARES) + 5


def statistics(text: str | None) -> list[float]:
    """Transformed statistics of a text; shares are logarithms with half a count added, so none is infinite."""
    raw = (text or "").encode()
    words = raw.split()
    n, size = len(words), len(raw)
    small = raw.translate(LOWER).split()
    longest = max(map(len, words), default=0)
    counts = [count(raw, letters) for letters in SHARES]
    return [
        float(np.log1p(n)),
        float(np.log((size + 1) / (n + 1))),
        float(np.log1p(longest)),
        float(np.log((len(set(small)) + 1) / (n + 1))),
        float(np.log((sum(map(eq, small, small[1:])) + 0.5) / (n + 1))),
        *np.log((np.array(counts) + 0.5) / (size + 1)).tolist(),
    ]


@dataclass(frozen=True)
class Discriminant:
    """Means and inverse Cholesky factors of both classes, and the constant part of the log density difference."""

    means: np.ndarray
    factors: np.ndarray
    constant: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """From 0 to 1; above a half if class 1 is likelier.

        The difference is divided by the number of features, which keeps clear cases apart from each other.
        """
        far = [((x - m) @ f.T) ** 2 for m, f in zip(self.means, self.factors, strict=True)]
        difference = self.constant + 0.5 * (far[0].sum(axis=1) - far[1].sum(axis=1))
        return 1 / (1 + np.exp(-np.clip(difference / x.shape[1], -500, 500)))


def from_moments(moments: dict[int, tuple[float, np.ndarray, np.ndarray]], pooled: float, diagonal: float) -> Discriminant | None:
    """The discriminant of {class: (rows, sum of x, sum of x x')}, or None without rows of both classes."""
    if len(moments) < 2:
        return None
    rows = np.array([moments[k][0] for k in (0, 1)])
    means = np.array([moments[k][1] / moments[k][0] for k in (0, 1)])
    own = np.array([moments[k][2] / moments[k][0] - np.outer(m, m) for k, m in zip((0, 1), means, strict=True)])
    both = np.tensordot(rows / rows.sum(), own, axes=1)
    factors, logs = [], []
    for covariance in own:
        mixed = (1 - pooled) * covariance + pooled * both
        mixed = (1 - diagonal) * mixed + diagonal * np.diag(np.diag(mixed)) + 1e-6 * np.eye(len(mixed))
        lower = np.linalg.cholesky(mixed)
        factors.append(np.linalg.inv(lower))
        logs.append(2 * np.log(np.diag(lower)).sum())
    constant = float(np.log(rows[1] / rows[0]) + 0.5 * (logs[0] - logs[1]))
    return Discriminant(means, np.array(factors), constant)


def _partial_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each class and entry of (1, x, x x'), its sum over a partition."""
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        labels = batch.column(0).to_numpy(zero_copy_only=False)
        x = batch.column(1).flatten().to_numpy().reshape(len(labels), -1)
        whole = np.concatenate([np.ones((len(x), 1)), x], axis=1)
        for k in np.unique(labels).tolist():
            some = whole[labels == k]
            totals[k] = totals.get(k, 0) + some.T @ some
    for k, total in totals.items():
        size = total.size
        yield record_batch([[k] * size, range(size), total.ravel()], {"label": "int", "entry": "int", "total": "double"})


def fit(labelled: DataFrame, pooled: float = 0.1, diagonal: float = 0.05) -> Discriminant | None:
    """Fit on all rows of (label, features); labels are 0 and 1. What reaches the driver doesn't grow with the rows."""
    fields = schema_of({"label": "int", "entry": "int", "total": "double"})
    sums = labelled.select("label", "features").mapInArrow(_partial_moments, fields)
    found: dict[int, np.ndarray] = {}
    for row in sums.groupBy("label", "entry").agg(F.sum("total").alias("total")).collect():
        found.setdefault(row["label"], np.zeros((N_FEATURES + 1) ** 2))[row["entry"]] = row["total"]
    squares = {k: total.reshape(N_FEATURES + 1, -1) for k, total in found.items()}
    return from_moments({k: (s[0, 0], s[0, 1:], s[1:, 1:]) for k, s in squares.items()}, pooled, diagonal)


def with_statistics(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    return with_computed(docs, {"features": "array<double>"}, lambda texts: [list(map(statistics, texts))], keep=keep)


def scored(measured: DataFrame, model: Discriminant | None) -> DataFrame:
    """measured, which has ``features``, with its ``score``; a half for all without a model."""
    sent = measured.sparkSession.sparkContext.broadcast(pickle.dumps(model))

    def compute(features: list) -> Iterable:
        chosen = pickle.loads(sent.value)
        return [chosen.score(np.array(features)).tolist() if chosen else [0.5] * len(features)]

    return with_computed(measured, {"score": "double"}, compute, inputs=("features",))


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every row of docs.

    A third of the ids, those whose CRC-32 leaves 1 when divided by 3, is held
    out: their labels are never read. Null and empty texts are scored by their
    statistics like others. Rows without a doc_id are neither held out nor
    learnt from.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    measured = staged(with_statistics(docs, keep=["doc_id"]).withColumn("held_out", held_out), "statistics")
    known = labels.where("quality IN (0, 1)").select("doc_id", F.col("quality").cast("int").alias("label")).distinct()
    model = fit(measured.where("NOT held_out").join(known, "doc_id"))
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored(measured, model).select("doc_id", "held_out", "score", predicted)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality score, learnt from the labels that aren't held out."""
    return quality_scores(read(spark, root, "documents"), read(spark, root, "labels"))
