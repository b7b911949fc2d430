"""Whitening against a full eigendecomposition."""

import math

import numpy as np
import pytest

from staylens.llm.whitening import fitted, blocked, leading, whitened

VECTORS = "vec_id BIGINT, embedding ARRAY<FLOAT>, whitened STRING"


def exact(vectors):
    """(n x - S)² sums and leading coordinates of whole vectors, by the whole covariance matrix."""
    x = [[math.floor(1024 * c) for c in v] for v in vectors]
    n, sums = len(x), [sum(column) for column in zip(*x, strict=True)]
    far = [[n * a - s for a, s in zip(row, sums, strict=True)] for row in x]
    centred = np.array(far, float) / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    return [sum(a * a for a in row) for row in far], values[::-1], centred @ vectors[:, ::-1]


@pytest.mark.parametrize("decay", [0.5, 0.99])
def test_leading_eigenvectors(decay):
    rng = np.random.default_rng(1)
    basis = np.linalg.qr(rng.standard_normal((150, 150)))[0]
    values = 7 * decay ** np.arange(150)
    matrix = basis * values @ basis.T
    passes = []
    found, vectors = leading(lambda q: passes.append(1) or matrix @ q, 150, 5)
    assert np.allclose(found, values[:5], rtol=1e-12)
    assert np.allclose(np.abs((vectors * basis[:, :5]).sum(0)), 1, atol=1e-12)
    assert len(passes) < 150


def test_equal_eigenvalues():
    found, vectors = leading(lambda q: 3 * q, 40, 4)
    assert np.allclose(found, 3) and np.allclose(vectors.T @ vectors, np.eye(4))


def test_embeddings(spark, sf):
    table = spark.read.parquet(f"{sf}/embeddings.parquet")
    rows, model = whitened(table, count=8)
    got = {r["vec_id"]: r for r in rows.collect()}
    source = {r["vec_id"]: r["embedding"] for r in table.collect()}
    deviations, values, coordinates = exact(source.values())
    assert [got[i]["deviation"] for i in source] == deviations
    white = np.array([got[i]["whitened"] for i in source])
    want = coordinates[:, :8] / np.sqrt(values[:8])
    assert np.allclose(white * np.sign((white * want).sum(0)), want, atol=1e-9)
    assert np.allclose(model.explained, values[:8] / values.sum(), rtol=1e-12)
    assert model.identity_error < 1e-12
    assert np.allclose(white.T @ white / len(white), np.eye(8), atol=1e-12)


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 2.0, 0.0]), (2, [4.0, 2.0]), (2, [4.0, 2.0]), (3, None), (4, [1.0, None, 1.0]), (5, [nan, 1.0, 1.0]), (6, [inf]), (7, []), (None, [0.5, 2.0, -3.0]), (8, [1e30, 1.0, 1.0])]
    rows, model = whitened(spark.createDataFrame([(*r, "extra") for r in rows], VECTORS).repartition(3))
    whole = {1: [1.0, 2.0, 0.0], 2: [4.0, 2.0, 0.0], 7: [0.0, 0.0, 0.0], None: [0.5, 2.0, -3.0]}
    deviations, values, _ = exact([whole[i] for i in (1, 2, 2, 7, None)])
    got = rows.collect()
    assert sorted((str(r["vec_id"]), r["deviation"]) for r in got) == sorted(zip(map(str, (1, 2, 2, 7, None)), deviations, strict=True))
    assert {len(r["whitened"]) for r in got} == {3}
    assert np.allclose(model.variances, values)


def test_few_directions(spark):
    line = spark.range(50).selectExpr("id AS vec_id", "array(id / 8D, id / 4D, 1D, 3D) AS embedding")
    rows, model = whitened(line)
    assert len(model.variances) == 1 and {len(r["whitened"]) for r in rows.collect()} == {1}
    rows, model = whitened(line.where("vec_id = 3"))
    assert [(r["deviation"], r["whitened"]) for r in rows.collect()] == [(0, [])]
    rows, model = whitened(line.limit(0))
    assert model is None and rows.count() == 0


def test_huge_entries_stay_exact(spark):
    rows = [(i, [float(2**40 * (i % 3)), float(i)], "") for i in range(7)]
    table = spark.createDataFrame(rows, VECTORS)
    model = fitted(blocked(table, "embedding"), 2)
    sums = [sum(math.floor(1024 * v[k]) for _, v, _ in rows) for k in (0, 1)]
    assert [model.centre.n * int(w) + int(r) for w, r in zip(model.centre.whole, model.centre.rest, strict=True)] == sums
    assert {r["deviation"] for r in whitened(table)[0].collect()} == {None}
