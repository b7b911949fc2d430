"""Pairing each period of a series with the next one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def consecutive_year_pairs(yearly: DataFrame, key: str, year: str = "year", value: str = "value") -> DataFrame:
    """Pair each (key, Y) with (key, Y + 1) when both exist.

    Returns key, year1, year2, value1, value2. A missing year pairs nothing
    across it. ``yearly`` is already one row per (key, year), so this is a
    self-join of an aggregate whose size is keys x years.
    """
    a = yearly.select(F.col(key).alias("k"), F.col(year).alias("year1"), F.col(value).alias("value1"))
    b = yearly.select(F.col(key).alias("k"), F.col(year).alias("year2"), F.col(value).alias("value2"))
    joined = a.join(b, (a["k"] == b["k"]) & (b["year2"] == a["year1"] + 1), "inner")
    return joined.select(a["k"].alias(key), "year1", "year2", "value1", "value2")
