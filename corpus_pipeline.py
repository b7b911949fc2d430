"""From raw documents to packed training sequences, in stages that can be run one by one.

Each stage takes (spark, docs, root), where root holds the tables of the corpus,
and returns a DataFrame. ``run`` writes a stage's result to shared storage and
reads it again for the next one, so a lost executor or a stopped run costs one
stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylens.llm import decontaminate, line_quality, packing, private_data, simhash
from staylens.llm.common import read, staged


def good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Remove lines that break the quality rules, and documents that lose too much by it."""
    return line_quality.cleaned(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_first(docs, shingle_words=4, max_bits=4)


def unseen_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Remove documents that hold passages of the benchmark, but not those that happen to hold a short answer."""
    return decontaminate.clean_documents(docs, read(spark, root, "benchmark"), least_words=8)


def anonymous_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Put the kind of each piece of personal data in its place."""
    return private_data.masked(docs, private_data.fit_selector(docs))


def packed_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut the documents' tokens into pieces that fill training sequences."""
    return packing.packed(docs, packing.default_tokenizer())


STAGES = [
    ("quality rules", good_documents),
    ("near-duplicates", distinct_documents),
    ("benchmark decontamination", unseen_documents),
    ("personal data", anonymous_documents),
    ("packing", packed_documents),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The packed sequences of the documents table."""
    docs = read(spark, root, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
