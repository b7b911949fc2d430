"""Whitening embeddings by their leading principal components.

The covariance matrix V is never formed. Each pass over the vectors multiplies
it by a thin matrix Q, as Xᵀ(XQ) of the centred vectors. A Chebyshev polynomial
of V, applied through its three-term recurrence, shrinks what Q holds of the
unwanted eigenvectors and stretches the rest. QR and Rayleigh-Ritz then turn Q
into estimates of the leading eigenvectors, and their residuals show when these
are right.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.common import read, record_batch, schema_of, staged

SCALE = 1024
LIMB = 21  # bits; sums of so many bits stay exact for 2**42 vectors
BLOCK = {"ids": "array<bigint>", "width": "bigint", "points": "binary"}
PART = {"slot": "bigint", "part": "binary"}
WHITE = {"vec_id": "bigint", "deviation": "bigint", "whitened": "array<double>"}
# A component with less than this part of the largest one's variance can't be told from rounding.
NOTHING = 1e-12


def _points(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors are whole, and these as rows of floor(1024 c), shorter ones followed by zeros."""
    lists = column.cast(pa.list_(pa.float64()))
    sizes = lists.value_lengths().fill_null(0).to_numpy()
    values = lists.flatten().to_numpy(zero_copy_only=False)  # nulls become NaN
    row = np.repeat(np.arange(len(sizes)), sizes)
    scaled = np.floor(values * SCALE)
    good = np.abs(scaled) < 2.0**62
    whole = lists.is_valid().to_numpy(zero_copy_only=False) & (np.bincount(row, ~good, len(sizes)) == 0)
    rows = np.zeros((len(sizes), int(sizes.max(initial=0))), np.int64)
    rows[row, np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = np.where(good, scaled, 0)
    return whole, rows[whole]


def blocked(vectors: DataFrame, column: str, values: int = 1 << 21) -> DataFrame:
    """BLOCK rows of the whole vectors, each with about so many numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            step = max(1, values * batch.num_rows // max(1, batch.column(1).nbytes // 4))
            for at in range(0, batch.num_rows, step):
                some = batch.slice(at, step)
                whole, points = _points(some.column(1))
                if len(points):
                    small = np.abs(points).max(initial=0) < 2**31
                    raw = points.astype(np.int32 if small else np.int64).tobytes()
                    yield record_batch([[some.column(0).filter(pa.array(whole))], [points.shape[1]], [raw]], BLOCK)

    return vectors.select(F.col("vec_id").cast("bigint"), F.col(f"`{column}`")).mapInArrow(run, schema_of(BLOCK))


def _unpacked(block: tuple, dimensions: int) -> np.ndarray:
    ids, width, raw = block
    kind = np.int32 if len(raw) == 4 * len(ids) * width else np.int64
    points = np.frombuffer(raw, kind).reshape(len(ids), width).astype(np.int64)
    return np.pad(points, ((0, 0), (0, dimensions - width))) if width < dimensions else points


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield tuple(c[i].as_py() for c in batch.columns)


def summed(blocks: DataFrame, part: Callable[[tuple], np.ndarray]) -> np.ndarray:
    """The sum of ``part``, an array of 8-byte numbers, over all blocks.

    It is added up in each task, then for groups of tasks, then here.
    """
    groups = math.isqrt(blocks.sparkSession.sparkContext.defaultParallelism) + 1

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = functools.reduce(np.add, map(part, _rows(batches)), 0)
        if np.ndim(total):
            yield record_batch([[TaskContext.get().partitionId() % groups], [total.tobytes()]], PART)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = functools.reduce(np.add, (np.frombuffer(raw, kind) for _, raw in _rows(batches)), 0)
        if np.ndim(total):
            yield record_batch([[0], [total.tobytes()]], PART)

    first = part(blocks.first())
    kind, shape = first.dtype, first.shape
    parts = blocks.mapInArrow(add, schema_of(PART)).repartition(groups, "slot").mapInArrow(merge, schema_of(PART))
    return sum(np.frombuffer(r["part"], kind) for r in parts.collect()).reshape(shape)


@dataclass(frozen=True)
class Centre:
    """The mean of n vectors: whole numbers, and what is left of the exact sums, 0 <= rest < n."""

    n: int
    whole: np.ndarray
    rest: np.ndarray

    def centred(self, block: tuple) -> np.ndarray:
        """The block's vectors less the mean. The first difference is exact, so digits aren't lost."""
        return (_unpacked(block, len(self.whole)) - self.whole) - self.rest / self.n

    def deviations(self, block: tuple) -> list[int | None]:
        """The exact sum of (n x - S)² for each vector; null if a long can't hold it."""
        near = _unpacked(block, len(self.whole)) - self.whole
        most = int(np.abs(near).max(initial=0)) + 1
        fits = most * max(most, self.n) * len(self.whole) < 2**62
        near, rest = (a.astype(np.int64 if fits else object) for a in (near, self.rest))
        fixed = sum(int(r) ** 2 for r in self.rest)
        pairs = zip((near * near).sum(1).tolist(), (near * rest).sum(1).tolist(), strict=True)
        exact = [self.n**2 * squares - 2 * self.n * crossed + fixed for squares, crossed in pairs]
        return [x if x < 2**63 else None for x in exact]


def centre_of(blocks: DataFrame) -> Centre | None:
    """The exact mean of all vectors, or None if there is nothing to average."""
    n, dimensions = blocks.agg(F.sum(F.size("ids")), F.max("width")).first()
    if not n or not dimensions:
        return None

    def limbs(block: tuple) -> np.ndarray:
        x, low = _unpacked(block, dimensions), (1 << LIMB) - 1
        return np.stack([(x & low).sum(0), (x >> LIMB & low).sum(0), (x >> 2 * LIMB).sum(0)])

    sums = [sum(int(v) << LIMB * k for k, v in enumerate(limb)) for limb in summed(blocks, limbs).T]
    return Centre(n, np.array([s // n for s in sums]), np.array([s % n for s in sums]))


def multiplied(blocks: DataFrame, centre: Centre, q: np.ndarray) -> np.ndarray:
    """V q, for the covariance V of all vectors."""

    def part(block: tuple) -> np.ndarray:
        x = centre.centred(block)
        return x.T @ (x @ q)

    return summed(blocks, part) / centre.n


def filtered(times: Callable, q: np.ndarray, vq: np.ndarray, bound: float, top: float, degree: int) -> np.ndarray:
    """A Chebyshev polynomial of V times q: small on eigenvalues up to ``bound``, large above.

    It is scaled to be about 1 at ``top``. ``times`` multiplies by V; ``vq`` is
    V q, known already.
    """
    half = bound / 2  # the unwanted eigenvalues lie around it, at most so far away
    sigma = first = half / (top - half)
    before, now = q, (vq - half * q) * (sigma / half)
    for _ in range(degree - 1):
        after = 1 / (2 / first - sigma)
        before, now = now, 2 * (after / half) * (times(now) - half * now) - sigma * after * before
        sigma = after
    return now


def leading(
    times: Callable[[np.ndarray], np.ndarray], dimensions: int, count: int, degree: int = 8, tolerance: float = 1e-13, max_rounds: int = 200
) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance matrix V and their unit eigenvectors, as columns.

    ``times`` multiplies V by a matrix. Pairs are returned once ``V u - e u`` is
    within ``tolerance`` of the largest eigenvalue for all of them, or doesn't
    get smaller below a thousand times that, where rounding ends. The subspace
    is widened while it hardly gains, at most to all dimensions, where one
    Rayleigh-Ritz step is exact.
    """
    rng = np.random.default_rng(0)
    width, worst = min(dimensions, 4 * count), math.inf
    q = np.linalg.qr(rng.standard_normal((dimensions, width)))[0]
    for _ in range(max_rounds):
        vq = times(q)
        inner = q.T @ vq
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        q, vq = q @ turn, vq @ turn
        top = values[0]
        if top <= 0:
            return values[:0], q[:, :0]
        residuals = np.linalg.norm(vq[:, :count] - q[:, :count] * values[:count], axis=0)
        last, worst = worst, residuals.max() / top
        if worst <= tolerance or worst <= 1000 * tolerance and worst > last / 2:
            some = values[:count] > NOTHING * top
            return values[:count][some], q[:, :count][:, some]
        if worst > last / 4 and width < dimensions:
            more = min(dimensions, 2 * width) - width
            q, width = np.column_stack([q, rng.standard_normal((dimensions, more))]), width + more
            q = np.linalg.qr(q)[0]
        elif width < dimensions:
            q = np.linalg.qr(filtered(times, q, vq, max(values[-1], 1e-6 * top), top, degree))[0]
        else:
            q = np.linalg.qr(q)[0]
    raise RuntimeError(f"eigenvectors are not certain after {max_rounds} rounds: residual {worst:.1e}")


@dataclass(frozen=True)
class Whitening:
    """Leading components of a set of vectors, with what makes each of them vary by 1."""

    centre: Centre
    variances: np.ndarray
    components: np.ndarray
    explained: list[float]
    identity_error: float

    def apply(self, blocks: DataFrame) -> DataFrame:
        """WHITE rows for the vectors of these blocks."""
        centre, weights = self.centre, self.components / np.sqrt(self.variances)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in _rows(batches):
                yield record_batch([block[0], centre.deviations(block), (centre.centred(block) @ weights).tolist()], WHITE)

        return blocks.mapInArrow(run, schema_of(WHITE))


def fitted(blocks: DataFrame, count: int) -> Whitening | None:
    """The ``count`` leading components of all vectors, fewer if these vary in fewer directions."""
    centre = centre_of(blocks)
    if centre is None:
        return None
    values, components = leading(lambda q: multiplied(blocks, centre, q), len(centre.whole), count)
    weights = components / np.sqrt(values)

    def part(block: tuple) -> np.ndarray:
        x = centre.centred(block)
        white = x @ weights
        return np.append((white.T @ white).ravel(), np.square(x).sum())

    *inner, total = summed(blocks, part) / centre.n
    error = np.abs(np.reshape(inner, (len(values), -1)) - np.eye(len(values))).max(initial=0) if len(values) else 0.0
    return Whitening(centre, values, components, [float(v / total) for v in values], float(error))


def whitened(vectors: DataFrame, column: str = "embedding", count: int = 8) -> tuple[DataFrame, Whitening | None]:
    """Every vector in whitened coordinates, and the components that these stand for.

    Vectors that are null or hold a null, NaN, infinite or too large entry (over
    2**52) are left out. Entries count in steps of 1/1024; vectors shorter than
    the longest are taken to end in zeros. All others have a row with vec_id,
    deviation, the exact sum of (n x - S)² where n vectors add up to S (null if a
    long can't hold it), and whitened, their coordinates by falling variance.
    Repeated vectors count as often as they occur. If no vector differs from
    another there are no components and the coordinates are empty.
    """
    blocks = staged(blocked(vectors, column), "vectors")
    model = fitted(blocks, count)
    if model is None:
        return blocks.sparkSession.createDataFrame([], schema_of(WHITE)), None
    return model.apply(blocks), model


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Each embedding's coordinate on the eight leading components, one row each."""
    rows, model = whitened(read(spark, root, "embeddings"))
    explained = F.array(*[F.lit(x) for x in model.explained] if model else []).cast("array<double>")
    coordinate = F.posexplode(F.arrays_zip(F.col("whitened").alias("whitened"), explained.alias("explained"))).alias("at", "x")
    return rows.select("vec_id", "deviation", coordinate).select(
        "vec_id",
        (F.col("at") + 1).cast("int").alias("component"),
        F.lit(model.centre.n if model else 0).cast("bigint").alias("n"),
        "deviation",
        "x.whitened",
        "x.explained",
        F.lit(model.identity_error if model else 0.0).alias("identity_error"),
    )
