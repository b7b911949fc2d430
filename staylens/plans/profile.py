"""A profile of every column of the raw tables: what needs cleansing, and what could be a key."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators.months import day_set, month
from staylens.sources.tables import SCHEMAS, read_table

MEASURES = ("row_count", "null_count", "distinct_count")


def as_text(df: DataFrame, column: str) -> Column:
    """The column as text that is equal for equal values only; both zeros of a double are one value."""
    value = df[column]
    return (value + 0.0 if dict(df.dtypes)[column] == "double" else value).cast("string").alias(column)


def distinct_groups(df: DataFrame) -> DataFrame:
    """df's rows in groups, with their number ``n`` and how many of them are distinct.

    Rows that differ only by their ``date`` within a month are one group, which
    leaves fewer and smaller rows to shuffle. Others are grouped by all columns.
    """
    n = F.count(F.lit(1)).alias("n")
    if "date" not in df.columns:
        return df.groupBy(*df.columns).agg(n).withColumn("different", F.lit(1))
    others = [c for c in df.columns if c != "date"]
    groups = df.groupBy(*others, month()).agg(n, day_set().alias("days"))
    return groups.select(*others, F.col("month").alias("date"), "n", F.bit_count("days").alias("different"))


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column, and one named ``*`` for whole rows.

    Values are counted per column and value before anything is counted as
    distinct, so a frequent value reaches the shuffle once per task.
    """
    values = (
        df.select([as_text(df, c) for c in df.columns])
        .unpivot([], df.columns, "column_name", "value")
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # Without rows, a table still has its columns.
    named = df.sparkSession.createDataFrame([(c, None, 0) for c in df.columns], values.schema)
    columns = values.unionByName(named).groupBy("column_name").agg(
        F.sum("n").alias("row_count"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("null_count"),
        F.count("value").alias("distinct_count"),
    )
    any_null = reduce(Column.__or__, [F.col(c).isNull() for c in df.columns])
    rows = distinct_groups(df).agg(
        F.lit("*").alias("column_name"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("row_count"),
        F.coalesce(F.sum(F.when(any_null, F.col("n"))), F.lit(0)).alias("null_count"),
        F.coalesce(F.sum("different"), F.lit(0)).alias("distinct_count"),
    )
    could_be_key = F.col("distinct_count") == F.col("row_count")
    return columns.withColumn("could_be_key", could_be_key & (F.col("null_count") == 0)).unionByName(
        rows.withColumn("could_be_key", could_be_key)
    )


def raw_table_profile(spark: SparkSession, root: str) -> DataFrame:
    profiles = [
        column_profile(read_table(spark, root, name)).select(F.lit(name).alias("table_name"), "*") for name in SCHEMAS
    ]
    return reduce(DataFrame.unionByName, profiles)


def _profile_sql() -> str:
    parts = []
    for table, schema in SCHEMAS.items():
        for c in schema.names:
            parts.append(
                f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS row_count, "
                f"count(*) - count({c}) AS null_count, count(DISTINCT {c}) AS distinct_count, "
                f"count(DISTINCT {c}) = count(*) AS could_be_key FROM {table}"
            )
        nulls = " OR ".join(f"{c} IS NULL" for c in schema.names)
        parts.append(
            f"SELECT '{table}', '*', (SELECT count(*) FROM {table}), (SELECT count(*) FROM {table} WHERE {nulls}), "
            f"count(*), count(*) = (SELECT count(*) FROM {table}) FROM (SELECT DISTINCT * FROM {table}) d"
        )
    return " UNION ALL ".join(parts)


RAW_TABLE_PROFILE_SQL = _profile_sql()
