"""Rule-driven merges of duplicate listing and host rows.

Both merges are one ``groupBy().agg()``, so Spark aggregates partially on the
map side and shuffles one partial row per key and task, never whole groups.
Descriptive columns come from the smallest member row by value, which is one
of the member rows and does not depend on input order or partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LISTING_KEY = ("host_id", "listing_id")
HOST_KEY = ("host_id",)

# Merged listing columns and types, in output order.
MERGED_LISTING_DDL = (
    "host_id BIGINT, listing_id BIGINT, name STRING, room_type STRING, city STRING, price DOUBLE, "
    "min_night BIGINT, max_night BIGINT, availability BIGINT, number_of_reviews BIGINT, "
    "last_review DATE, reviews_per_month DOUBLE"
)
MERGED_HOST_DDL = "host_id BIGINT, host_name STRING, listings_count BIGINT"

# Seeds of the stay limits: a merged minimum never exceeds a year, a maximum is never negative.
MIN_NIGHT_SEED = 365
MAX_NIGHT_SEED = 0

LISTING_MERGE_INPUT = (
    "listing_id",
    "host_id",
    "name",
    "room_type",
    "city",
    "price",
    "minimum_nights",
    "maximum_nights",
    "availability_365",
    "number_of_reviews",
    "last_review",
    "reviews_per_month",
)
HOST_MERGE_INPUT = ("host_id", "host_name", "listings_count")


def merge_listings(apartment: DataFrame) -> DataFrame:
    """One row per (host_id, listing_id); a NULL is a key value like any other.

    price and reviews_per_month are means of non-NULL values; min_night is the
    least minimum stay capped at 365; max_night the greatest maximum stay, at
    least 0; availability sums availability_365 over rows that have a price;
    number_of_reviews sums the reviews. name, room_type, city and last_review
    come together from one member row.
    """
    described = F.min(F.struct("name", "room_type", "city", "last_review")).alias("described")
    merged = apartment.groupBy(*LISTING_KEY).agg(
        described,
        F.avg("price").alias("price"),
        F.least(F.min("minimum_nights"), F.lit(MIN_NIGHT_SEED).cast("bigint")).alias("min_night"),
        F.greatest(F.max("maximum_nights"), F.lit(MAX_NIGHT_SEED).cast("bigint")).alias("max_night"),
        F.coalesce(
            F.sum(F.when(F.col("price").isNotNull(), F.coalesce(F.col("availability_365"), F.lit(0)))),
            F.lit(0),
        ).alias("availability"),
        F.coalesce(F.sum("number_of_reviews"), F.lit(0)).alias("number_of_reviews"),
        F.avg("reviews_per_month").alias("reviews_per_month"),
    )
    return merged.select(
        F.col("host_id").cast("bigint"),
        F.col("listing_id").cast("bigint"),
        "described.name",
        "described.room_type",
        "described.city",
        F.col("price").cast("double"),
        F.col("min_night").cast("bigint"),
        F.col("max_night").cast("bigint"),
        F.col("availability").cast("bigint"),
        F.col("number_of_reviews").cast("bigint"),
        "described.last_review",
        F.col("reviews_per_month").cast("double"),
    )


def merge_hosts(hosts: DataFrame) -> DataFrame:
    """One row per host_id: one member row's name and the summed listing count.

    The count sums non-NULL listings_count, 0 if none, so a host with equal
    rows in two markets counts both.
    """
    merged = hosts.groupBy(*HOST_KEY).agg(
        F.min("host_name").alias("host_name"),
        F.coalesce(F.sum("listings_count"), F.lit(0)).alias("listings_count"),
    )
    return merged.select(
        F.col("host_id").cast("bigint"),
        F.col("host_name").cast("string"),
        F.col("listings_count").cast("bigint"),
    )


def keyed_records(rows: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Each row as (key, record), in key order so that a key's records are adjacent.

    This is the grouped view of the input for inspection. It never gathers a
    group into one value, and it range-partitions on the key plus a hash of
    the record, so a key with a third of all rows spreads over consecutive
    tasks instead of landing on one.
    """
    key = F.struct(*keys).alias("key")
    record = F.struct(*rows.columns).alias("record")
    spread = F.xxhash64(F.col("record")).alias("spread")
    return (
        rows.select(key, record)
        .withColumn("spread", spread)
        .repartitionByRange("key", "spread")
        .sortWithinPartitions("key", "spread")
        .drop("spread")
    )
