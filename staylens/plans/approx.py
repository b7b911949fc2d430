"""Approximate percentiles and distinct counts with stated error bounds.

Both sketches merge partial results across tasks, so a group holding a third
of all rows is summarised on every map task and shuffled as one sketch per
task, never as raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions import month_start, year_number
from staylens.sources.staging import stage_calendar
from staylens.sources.tables import read_table

# Sketch accuracy: rank error at most 1/ACCURACY of n, well inside the 1% promised.
ACCURACY = 1_000
# Relative standard deviation of the distinct-count sketch; 5% is five of them.
DISTINCT_RSD = 0.01
QUARTILES = (0.25, 0.5, 0.75, 0.9)


def price_quantiles_for(listings: DataFrame) -> DataFrame:
    """Approximate p25, p50, p75 and p90 of listing price per market and room type."""
    q = F.percentile_approx("price", list(QUARTILES), ACCURACY)
    stats = (
        listings.where(F.col("price").isNotNull())
        .groupBy("market", "room_type")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    )
    return stats.select(
        "market",
        "room_type",
        "n",
        *[F.col("q")[i].cast("bigint").alias(name) for i, name in enumerate(("p25", "p50", "p75", "p90"))],
    )


def calendar_median_for(calendar: DataFrame) -> DataFrame:
    """Approximate median calendar price per market and month."""
    return (
        calendar.where(F.col("price").isNotNull())
        .groupBy("market", month_start("date").alias("month_start"))
        .agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("price", 0.5, ACCURACY).alias("median_price"))
    )


def reviewed_listings_estimate_for(reviews: DataFrame) -> DataFrame:
    """Approximate distinct reviewed listings per market and year."""
    return (
        reviews.where(F.col("listing_id").isNotNull())
        .groupBy("market", year_number("date").alias("year"))
        .agg(F.approx_count_distinct("listing_id", DISTINCT_RSD).cast("bigint").alias("listings_estimate"))
    )


def listing_price_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    return price_quantiles_for(read_table(spark, root, "listings"))


def calendar_price_median_approx(spark: SparkSession, root: str) -> DataFrame:
    return calendar_median_for(stage_calendar(read_table(spark, root, "listing_calendar")))


def reviewed_listings_approx(spark: SparkSession, root: str) -> DataFrame:
    return reviewed_listings_estimate_for(read_table(spark, root, "listing_reviews"))
