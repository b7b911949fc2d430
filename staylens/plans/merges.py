"""The entity merges as read-only queries: their keyed inputs, records by key,
the repeatable trial sample, the merged rows and the host foreign-key misses.

The jobs in ``staylens.jobs.cleanse`` write these same results with dumps;
these queries return them without writing anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.jobs.cleanse import trial_sample
from staylens.operators.keys import not_in_parent
from staylens.operators.merge import (
    HOST_KEY,
    LISTING_KEY,
    LISTING_MERGE_INPUT,
    keyed_records,
    merge_hosts,
    merge_listings,
)
from staylens.operators.reshape import market_long
from staylens.plans.mart import apartments, hosts
from staylens.sources.tables import read_table


def keyed_listing_rows(apartment: DataFrame) -> DataFrame:
    """Apartment rows in the merge's own names, key first."""
    return apartment.select(
        "host_id",
        "listing_id",
        "name",
        "room_type",
        "city",
        "price",
        F.col("minimum_nights").alias("min_night"),
        F.col("maximum_nights").alias("max_night"),
        F.col("availability_365").alias("availability"),
        "number_of_reviews",
        "last_review",
        "reviews_per_month",
    )


def records_as_json(rows: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Each row as its key and its whole record, both as JSON text with NULL
    fields written out, in key order."""
    options = {"ignoreNullFields": "false"}
    return keyed_records(rows, keys).select(
        F.to_json("key", options).alias("key"), F.to_json("record", options).alias("record")
    )


def _apartments(spark: SparkSession, root: str) -> DataFrame:
    return apartments(read_table(spark, root, "listings"), read_table(spark, root, "listing_calendar"))


def _hosts(spark: SparkSession, root: str) -> DataFrame:
    return hosts(read_table(spark, root, "listings"))


def listing_merge_input(spark: SparkSession, root: str) -> DataFrame:
    return keyed_listing_rows(_apartments(spark, root))


def host_merge_input(spark: SparkSession, root: str) -> DataFrame:
    return _hosts(spark, root).select(*HOST_KEY, "host_name", "listings_count")


def merged_listings(spark: SparkSession, root: str) -> DataFrame:
    return merge_listings(_apartments(spark, root))


def merged_hosts(spark: SparkSession, root: str) -> DataFrame:
    return merge_hosts(_hosts(spark, root))


def listing_records_by_key(spark: SparkSession, root: str) -> DataFrame:
    return records_as_json(_apartments(spark, root).select(*LISTING_MERGE_INPUT), LISTING_KEY)


def apartment_trial_sample(spark: SparkSession, root: str) -> DataFrame:
    return trial_sample(_apartments(spark, root).select(*LISTING_MERGE_INPUT))


def rent_by_market(spark: SparkSession, root: str) -> DataFrame:
    """Every rent index row as (date, market, rent), NULL rents kept."""
    return market_long(read_table(spark, root, "rent_index"), "rent")


def listings_with_unknown_host(spark: SparkSession, root: str) -> DataFrame:
    """Merged listings whose host is ``NOT IN`` the host table's ids."""
    return not_in_parent(merged_listings(spark, root), "host_id", _hosts(spark, root), "host_id")


def _sqls() -> tuple[str, str, str, str]:
    from staylens.plans.mart import APARTMENTS_SQL, HOSTS_SQL

    listing_input = f"""
SELECT host_id, listing_id, name, room_type, city, price, minimum_nights AS min_night,
       maximum_nights AS max_night, availability_365 AS availability, number_of_reviews, last_review,
       reviews_per_month
FROM ({APARTMENTS_SQL}) a
"""
    sample = f"""
SELECT listing_id, host_id, name, room_type, city, price, minimum_nights, maximum_nights, availability_365,
       number_of_reviews, last_review, reviews_per_month
FROM ({APARTMENTS_SQL}) a
ORDER BY listing_id NULLS FIRST, host_id NULLS FIRST, name NULLS FIRST, room_type NULLS FIRST, city NULLS FIRST,
         price NULLS FIRST, minimum_nights NULLS FIRST, maximum_nights NULLS FIRST, availability_365 NULLS FIRST,
         number_of_reviews NULLS FIRST, last_review NULLS FIRST, reviews_per_month NULLS FIRST
LIMIT 100
"""
    rent = """
SELECT date, 'Austin' AS market, austin AS rent FROM rent_index
UNION ALL SELECT date, 'Boston', boston FROM rent_index
UNION ALL SELECT date, 'LA', la FROM rent_index
"""
    return listing_input, HOSTS_SQL, sample, rent


LISTING_MERGE_INPUT_SQL, HOST_MERGE_INPUT_SQL, APARTMENT_TRIAL_SAMPLE_SQL, RENT_BY_MARKET_SQL = _sqls()
