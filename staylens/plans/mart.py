"""Mart models: hosts, locations, apartments, calendar, reviews and long index series.

Each model removes duplicates within a market and then stacks the markets, so a
row that appears in two markets stays twice. The ``*_SQL`` constants state the
same tables in plain SQL over the raw tables, as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens import MARKETS
from staylens.functions import city_or_market
from staylens.operators.months import day_set, each_day, month
from staylens.operators.reshape import distinct_per_market, wide_to_long
from staylens.sources.staging import stage_calendar
from staylens.sources.tables import read_table

APARTMENT_COLUMNS = (
    "listing_id",
    "city",
    "host_id",
    "name",
    "room_type",
    "price",
    "minimum_nights",
    "maximum_nights",
    "availability_365",
    "number_of_reviews",
    "last_review",
    "reviews_per_month",
)


def hosts(listings: DataFrame) -> DataFrame:
    """Distinct (host_id, host_name, listings_count) per market, markets stacked."""
    return distinct_per_market(
        listings.withColumnRenamed("calculated_host_listings_count", "listings_count"),
        "host_id",
        "host_name",
        "listings_count",
    )


def locations(listings: DataFrame) -> DataFrame:
    """Distinct places of listings with an id, per market, neighbourhood as text."""
    return distinct_per_market(
        listings.where(F.col("id").isNotNull()).select(
            "market",
            F.col("id").alias("listing_id"),
            "neighbourhood_group",
            F.col("neighbourhood").cast("string").alias("neighbourhood"),
            "latitude",
            "longitude",
        ),
        "listing_id",
        "neighbourhood_group",
        "neighbourhood",
        "latitude",
        "longitude",
    )


def apartments(listings: DataFrame, calendar: DataFrame) -> DataFrame:
    """Listings paired with their own market's calendar, one row per distinct
    listing and stay-limit combination.

    Only ``maximum_nights`` comes from the calendar, so the calendar shrinks to
    its distinct (market, listing_id, maximum_nights) before the join; that
    partial aggregate collapses even a listing with a tenth of all calendar
    rows to a handful. The distinct after the join reuses the join's
    partitioning on (market, id).
    """
    stays = (
        calendar.where(F.col("listing_id").isNotNull())
        .select("market", "listing_id", "maximum_nights")
        .distinct()
    )
    rows = listings.where(F.col("id").isNotNull())
    joined = rows.join(stays, (rows["market"] == stays["market"]) & (rows["id"] == stays["listing_id"]), "inner")
    return (
        joined.select(
            rows["market"],
            rows["id"].alias("listing_id"),
            city_or_market(rows["city"], rows["market"]).alias("city"),
            rows["host_id"],
            rows["name"],
            rows["room_type"],
            rows["price"],
            rows["minimum_nights"],
            stays["maximum_nights"],
            rows["availability_365"],
            rows["number_of_reviews"],
            rows["last_review"],
            rows["reviews_per_month"],
        )
        .distinct()
        .drop("market")
    )


def calendar_days(calendar: DataFrame) -> DataFrame:
    """Distinct (listing_id, date, available) of a typed calendar per market, NULL ids dropped."""
    free = F.col("available")
    months = (
        calendar.where(F.col("listing_id").isNotNull())
        .groupBy("market", "listing_id", month())
        .agg(day_set(free).alias("free"), day_set(~free).alias("taken"), day_set(free.isNull()).alias("unknown"))
    )
    statuses = {"free": F.lit(True), "taken": F.lit(False), "unknown": F.lit(None).cast("boolean")}
    sets = F.array(*[F.struct(status.alias("available"), F.col(name).alias("days")) for name, status in statuses.items()])
    return each_day(months.select("listing_id", "month", F.inline(sets)), "days").select("listing_id", "date", "available")


def review_days(reviews: DataFrame) -> DataFrame:
    """Distinct (listing_id, date) per market; same-day reviews collapse, NULL ids stay."""
    return distinct_per_market(reviews, "listing_id", "date")


def long_rent(rent_index: DataFrame) -> DataFrame:
    return wide_to_long(rent_index, "rental").select("date", F.col("rental").cast("double"), "city")


def long_home_value(home_value_index: DataFrame) -> DataFrame:
    return wide_to_long(home_value_index, "home_value").select("date", F.col("home_value").cast("double"), "city")


def long_inventory(inventory_index: DataFrame) -> DataFrame:
    return wide_to_long(inventory_index, "inventory").select("date", F.col("inventory").cast("bigint"), "city")


def cities(spark: SparkSession) -> DataFrame:
    """The city dimension: the three market names."""
    return spark.createDataFrame([(m,) for m in MARKETS], "city STRING")


def model_host(spark: SparkSession, root: str) -> DataFrame:
    return hosts(read_table(spark, root, "listings"))


def model_location(spark: SparkSession, root: str) -> DataFrame:
    return locations(read_table(spark, root, "listings"))


def model_apartment(spark: SparkSession, root: str) -> DataFrame:
    return apartments(read_table(spark, root, "listings"), read_table(spark, root, "listing_calendar"))


def model_calendar(spark: SparkSession, root: str) -> DataFrame:
    return calendar_days(stage_calendar(read_table(spark, root, "listing_calendar")))


def model_review(spark: SparkSession, root: str) -> DataFrame:
    return review_days(read_table(spark, root, "listing_reviews"))


def model_longrent(spark: SparkSession, root: str) -> DataFrame:
    return long_rent(read_table(spark, root, "rent_index"))


def model_home_value(spark: SparkSession, root: str) -> DataFrame:
    return long_home_value(read_table(spark, root, "home_value_index"))


def model_inventory(spark: SparkSession, root: str) -> DataFrame:
    return long_inventory(read_table(spark, root, "inventory_index"))


HOSTS_SQL = """
SELECT host_id, host_name, listings_count FROM (
  SELECT DISTINCT market, host_id, host_name, calculated_host_listings_count AS listings_count
  FROM listings) t
"""

LOCATIONS_SQL = """
SELECT listing_id, neighbourhood_group, neighbourhood, latitude, longitude FROM (
  SELECT DISTINCT market, id AS listing_id, neighbourhood_group,
         CAST(neighbourhood AS VARCHAR) AS neighbourhood, latitude, longitude
  FROM listings WHERE id IS NOT NULL) t
"""

APARTMENTS_SQL = """
SELECT listing_id, city, host_id, name, room_type, price, minimum_nights, maximum_nights,
       availability_365, number_of_reviews, last_review, reviews_per_month FROM (
  SELECT DISTINCT l.market, l.id AS listing_id, coalesce(l.city, l.market) AS city, l.host_id, l.name,
         l.room_type, l.price, l.minimum_nights, c.maximum_nights, l.availability_365,
         l.number_of_reviews, l.last_review, l.reviews_per_month
  FROM listings l JOIN listing_calendar c ON c.market = l.market AND c.listing_id = l.id) t
"""

CALENDAR_DAYS_SQL = """
SELECT listing_id, date, available FROM (
  SELECT DISTINCT market, listing_id, date,
         CASE available WHEN 't' THEN TRUE WHEN 'f' THEN FALSE END AS available
  FROM listing_calendar WHERE listing_id IS NOT NULL) t
"""

REVIEW_DAYS_SQL = """
SELECT listing_id, date FROM (SELECT DISTINCT market, listing_id, date FROM listing_reviews) t
"""


def _long_sql(table: str, value: str, cast: str) -> str:
    branches = [
        f"SELECT * FROM (SELECT DISTINCT date, CAST({col} AS {cast}) AS {value}, "
        f"coalesce(city, '{market}') AS city FROM {table}) t_{col}"
        for col, market in (("austin", "Austin"), ("boston", "Boston"), ("la", "LA"))
    ]
    return "\nUNION ALL\n".join(branches)


LONG_RENT_SQL = _long_sql("rent_index", "rental", "DOUBLE")
LONG_HOME_VALUE_SQL = _long_sql("home_value_index", "home_value", "DOUBLE")
LONG_INVENTORY_SQL = _long_sql("inventory_index", "inventory", "BIGINT")
