"""Stacking per-market results and turning wide index files into long series."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.sources.tables import INDEX_MARKET_COLUMNS


def distinct_per_market(df: DataFrame, *cols: str, market: str = "market") -> DataFrame:
    """Distinct rows of ``cols`` within each market, markets stacked.

    The market takes part in the distinct and is then dropped, so equal rows
    from two markets stay two rows, as a union of per-market tables would.
    """
    return df.select(market, *cols).distinct().drop(market)


def wide_to_long(
    index: DataFrame,
    value_name: str,
    columns: Mapping[str, str] = INDEX_MARKET_COLUMNS,
) -> DataFrame:
    """One row per (date, value, city) from a file with one column per market.

    ``city`` is the row's own city when set, else the column's market name.
    Distinct rows are kept per source column, NULL values included, so a
    revised month keeps both versions and an exact repeat gives one row.
    """
    source_market = F.create_map(*[F.lit(x) for kv in columns.items() for x in kv])
    long = index.unpivot(
        ids=["date", "city"],
        values=list(columns),
        variableColumnName="source",
        valueColumnName=value_name,
    )
    return (
        long.select(
            "date",
            value_name,
            F.coalesce(F.col("city"), source_market[F.col("source")]).alias("city"),
            "source",
        )
        .distinct()
        .drop("source")
    )


def market_long(index: DataFrame, value_name: str, columns: Mapping[str, str] = INDEX_MARKET_COLUMNS) -> DataFrame:
    """Every row of a wide index file as (date, market, value), repeats kept."""
    source_market = F.create_map(*[F.lit(x) for kv in columns.items() for x in kv])
    return index.unpivot(
        ids=["date"], values=list(columns), variableColumnName="source", valueColumnName=value_name
    ).select("date", source_market[F.col("source")].alias("market"), value_name)
