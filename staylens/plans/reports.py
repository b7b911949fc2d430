"""Cross-dataset reports: long-term index series beside merged short-term listings.

Each report aggregates both sides to one row per city (or city and room type)
before pairing them, so the join is between two small aggregates whatever the
size of the inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions import in_later_year, ratio
from staylens.plans.mart import long_home_value, long_inventory, long_rent
from staylens.plans.merges import merged_listings
from staylens.plans.trends import yoy_inventory_for, yoy_rent_for
from staylens.sources.tables import read_table


def value_to_price_for(home_value: DataFrame, merged: DataFrame, after_year: int = 2015) -> DataFrame:
    """Mean home value per city after ``after_year`` beside the mean merged nightly
    price per (city, room_type), with the value-to-price ratio."""
    value = (
        home_value.where(in_later_year("date", after_year) & F.col("city").isNotNull())
        .groupBy("city")
        .agg(F.avg("home_value").alias("home_value"))
    )
    price = merged.groupBy("city", "room_type").agg(F.avg("price").alias("avg_apt_price_day"))
    return (
        value.join(price, "city", "inner")
        .select(
            "home_value",
            "city",
            "avg_apt_price_day",
            F.col("room_type").alias("type_room"),
            ratio("home_value", "avg_apt_price_day").alias("homeval_to_apt_ratio"),
        )
        .orderBy(F.col("city").asc_nulls_first(), F.col("type_room").asc_nulls_first())
    )


def occupancy_by_city(merged: DataFrame) -> DataFrame:
    """Per city: share of merged listings with no free day; cities where every
    listing is fully booked are left out, as their share has no base to compare."""
    return (
        merged.groupBy("city")
        .agg(F.count(F.lit(1)).alias("tot"), F.count_if(F.col("availability") > 0).alias("avail"))
        .where(F.col("avail") > 0)
        .select("city", (F.lit(100) * (F.col("tot") - F.col("avail")) / F.col("tot")).alias("occupy_rate"))
    )


def rent_vs_occupancy_for(longrent: DataFrame, merged: DataFrame, after_year: int = 2017) -> DataFrame:
    """Mean yearly rent change for base years after ``after_year`` beside the occupancy rate."""
    rent = (
        yoy_rent_for(longrent)
        .where(F.col("year1") > after_year)
        .groupBy(F.col("city1").alias("city"))
        .agg(F.avg("percent_rent_increase").alias("avg_percent_rent_inc"))
    )
    return rent.join(occupancy_by_city(merged), "city", "inner").select("avg_percent_rent_inc", "city", "occupy_rate")


def inventory_vs_availability_for(inventory: DataFrame, merged: DataFrame) -> DataFrame:
    """Mean merged-listing availability per city beside the mean yearly inventory change."""
    change = (
        yoy_inventory_for(inventory)
        .groupBy("city")
        .agg(F.avg("percent_inventory_increase").alias("avg_change_inventory"))
    )
    availability = merged.groupBy("city").agg(F.avg("availability").alias("avg_listing_availability"))
    return availability.join(change, "city", "inner").select("avg_listing_availability", "avg_change_inventory", "city")


def report_value_to_price(spark: SparkSession, root: str) -> DataFrame:
    return value_to_price_for(long_home_value(read_table(spark, root, "home_value_index")), merged_listings(spark, root))


def report_rent_vs_occupancy(spark: SparkSession, root: str) -> DataFrame:
    return rent_vs_occupancy_for(long_rent(read_table(spark, root, "rent_index")), merged_listings(spark, root))


def report_inventory_vs_availability(spark: SparkSession, root: str) -> DataFrame:
    return inventory_vs_availability_for(
        long_inventory(read_table(spark, root, "inventory_index")), merged_listings(spark, root)
    )
