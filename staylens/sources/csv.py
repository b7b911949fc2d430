"""Raw tables delivered as CSV files with one header row.

Listing titles may hold commas, doubled quotes and newlines inside quoted
fields, so the listings reader parses quoted fields across lines; such a
file is read whole by one task, which is why only listings use that mode.
The other tables are line-oriented and split freely across tasks. Every
reader applies the declared schema instead of inferring one. A value that does
not fit its column's type fails the read, and so does a header whose names
differ from the declared columns, as bad input must not turn into NULL unseen.
Deliver listings as many files, since each is one task; a warning names files
that are too large for one.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from staylens.sources.tables import SCHEMAS

# Tables whose text fields may span lines.
MULTILINE_TABLES = frozenset({"listings"})
# Bytes that one task should read at most.
LARGE_FILE = 1 << 30

log = logging.getLogger(__name__)


def large_files(spark: SparkSession, path: str, limit: int = LARGE_FILE) -> list[tuple[str, int]]:
    """Files at path of more than ``limit`` bytes, with their size; their content isn't read."""
    files = spark.read.format("binaryFile").load(path).where(f"length > {limit}")
    return [tuple(r) for r in files.select("path", "length").orderBy("path").collect()]


def read_csv(spark: SparkSession, path: str, name: str, multiline: bool | None = None) -> DataFrame:
    """Read raw table ``name`` from CSV at ``path`` with its declared schema."""
    if multiline is None:
        multiline = name in MULTILINE_TABLES
    for file, size in large_files(spark, path) if multiline else ():
        log.warning("%s has %d MB and is read by one task; deliver it as several files", file, size >> 20)
    reader = (
        spark.read.schema(SCHEMAS[name])
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .option("enforceSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("multiLine", multiline)
    )
    return reader.csv(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write rows as CSV with a header, quoting as ``read_csv`` expects; outer
    blanks of text stay, as they are part of the value."""
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
