"""The corpus pipeline end to end: each stage on what the one before it kept."""

from pyspark.sql import functions as F

import corpus_pipeline
from staylens.llm.common import read, staged
from staylens.llm.packing import PIECES


def test_stages_keep_the_columns_and_their_decisions_hold(spark, sf):
    docs = read(spark, sf, "documents")
    columns, seen = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = staged(stage(spark, docs, sf), "stage")
        assert docs.dtypes == columns
        seen.append({r["doc_id"] for r in docs.collect()})
        assert docs.where("n_chars <> length(text)").isEmpty()
    assert seen[0] > seen[1] > seen[2] == seen[3]
    assert docs.where(F.col("text").rlike("[a-z]@mail[0-9]")).isEmpty()
    pieces = corpus_pipeline.run(spark, sf)
    assert pieces.columns == list(PIECES)
    assert {r["doc_id"] for r in pieces.select("doc_id").distinct().collect()} == seen[3]


def test_odd_tables(spark, sf):
    odd = sf.replace("sf0.001", "odd")
    assert corpus_pipeline.run(spark, odd).count() > 0
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, read(spark, odd, "documents").limit(0), odd).count() == 0
