"""The quality score: densities against numpy's, accuracy on held-out labels, odd rows."""

import zlib

import numpy as np
from pyspark.sql import functions as F

from staylens.llm.discriminant import N_FEATURES, document_quality, from_moments, quality_scores, statistics


def test_score_compares_normal_densities():
    rng = np.random.default_rng(2)
    groups = [rng.normal(size=(400, 3)) * [1, 2, 3], rng.normal(size=(600, 3)) @ rng.normal(size=(3, 3)) + 1]
    model = from_moments({k: (len(g), g.sum(axis=0), g.T @ g) for k, g in enumerate(groups)}, 0.0, 0.0)
    x = rng.normal(size=(20, 3))

    def log_density(group):
        covariance = np.cov(group.T, bias=True) + 1e-6 * np.eye(3)
        d = x - group.mean(axis=0)
        return -0.5 * (np.einsum("ij,jk,ik->i", d, np.linalg.inv(covariance), d) + np.linalg.slogdet(covariance)[1])

    difference = log_density(groups[1]) - log_density(groups[0]) + np.log(600 / 400)
    assert np.allclose(model.score(x), 1 / (1 + np.exp(-difference / 3)))


def test_held_out_documents(spark, sf):
    sf = sf.replace("sf0.001", "sf0.1")
    scores = document_quality(spark, sf)
    rows = scores.join(spark.read.parquet(f"{sf}/labels.parquet"), "doc_id").where("held_out").collect()
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 3 == 1) for r in rows)
    good, bad = ([r["score"] for r in rows if r["quality"] == k] for k in (1, 0))
    above = np.searchsorted(np.sort(bad), good, side="left").mean() / len(bad)
    assert above > 0.97
    assert np.mean([r["predicted"] == r["quality"] for r in rows]) > 0.95


def test_odd_rows(spark, documents):
    docs = documents([(1, None), (2, ""), (3, "Some words here."), (3, "Some words here."), (None, "A | B | C")])
    docs = docs.withColumn("score", F.lit("extra")).withColumn("quality", F.lit(9))
    labels = spark.createDataFrame([(3, 1), (3, 1), (2, 0), (None, 1), (1, None)], "doc_id BIGINT, quality INT")
    rows = quality_scores(docs, labels).collect()
    assert len(rows) == 5 and all(0 <= r["score"] <= 1 for r in rows)
    assert {r["score"] for r in quality_scores(docs, labels.limit(0)).collect()} == {0.5}
    assert quality_scores(docs.limit(0), labels).count() == 0
    assert len(statistics(None)) == N_FEATURES and np.isfinite(statistics("x" * 100_000)).all()
