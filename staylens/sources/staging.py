"""Typed staging layouts of the raw tables.

The listing and review tables stage unchanged. The calendar stages with its
availability flag as a boolean and its money text as numbers, so every later
query reads typed columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions import listing_flag, money


def stage_calendar(raw: DataFrame, *others: F.Column) -> DataFrame:
    """Raw calendar rows with ``available`` as boolean and prices as doubles.

    One row per input row: repeats, rows from an earlier scrape and NULL
    listing ids all stay. ``others`` are added at the end.
    """
    return raw.select(
        "listing_id",
        "date",
        listing_flag("available").alias("available"),
        money("price").alias("price"),
        money("adjusted_price").alias("adjusted_price"),
        "minimum_nights",
        "maximum_nights",
        "market",
        *others,
    )


UNPARSED = {"price": "_bad_price", "adjusted_price": "_bad_adjusted_price"}


def stage_checked_calendar(raw: DataFrame) -> DataFrame:
    """``stage_calendar`` with whether each money column had a text that is no amount.

    The texts are carried along until then, so that each is parsed once.
    """
    rows = stage_calendar(raw, *[F.col(text).alias(name) for text, name in UNPARSED.items()])
    return rows.withColumns({name: F.col(text).isNull() & F.col(name).isNotNull() for text, name in UNPARSED.items()})


def calendar_parse_report(staged: DataFrame) -> DataFrame:
    """Per market: rows, and how many flags and money values did not parse."""
    return staged.groupBy("market").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("available").isNull()).alias("bad_flags"),
        F.count_if(UNPARSED["price"]).alias("bad_prices"),
        F.count_if(UNPARSED["adjusted_price"]).alias("bad_adjusted_prices"),
    )
