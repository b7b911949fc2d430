"""Build the nine mart tables from the staging tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylens.jobs.loads import (
    load_calendar_into,
    load_listings_into,
    load_reference_files_into,
    load_reviews_into,
)
from staylens.plans import mart
from staylens.sources.sinks import Layout, count_rows, ensure_namespace, output_root, save_counted


def build_datamart_from(spark: SparkSession, layout: Layout) -> DataFrame:
    """Write host, location, apartment, calendar, review, longrent, home_value,
    inventory and cities into the mart namespace; return each table's row count.

    Reads the staged tables, so staging must have run first. Every table is
    overwritten, so a rerun replaces the mart.
    """

    def st(table: str) -> DataFrame:
        return spark.table(layout.name(layout.staging, table))

    listings, calendar, reviews = st("listings"), st("calendar"), st("reviews")
    ensure_namespace(spark, layout.mart)
    models = {
        "host": mart.hosts(listings),
        "location": mart.locations(listings),
        "apartment": mart.apartments(listings, calendar),
        "calendar": mart.calendar_days(calendar),
        "review": mart.review_days(reviews),
        "longrent": mart.long_rent(st("rent")),
        "home_value": mart.long_home_value(st("home_value")),
        "inventory": mart.long_inventory(st("inventory")),
        "cities": mart.cities(spark),
    }
    counted = {name: save_counted(df, layout, layout.mart, name)[1] for name, df in models.items()}
    return count_rows(spark, counted, "table_name")


def stage_all(spark: SparkSession, raw_root: str, layout: Layout, fmt: str = "parquet") -> None:
    """Stage every raw table under ``raw_root``, given as Parquet or CSV files."""
    load_listings_into(spark, raw_root, layout, fmt)
    load_calendar_into(spark, raw_root, layout, fmt)
    load_reviews_into(spark, raw_root, layout, fmt)
    load_reference_files_into(spark, raw_root, layout, fmt)


def build_datamart(spark: SparkSession, root: str) -> DataFrame:
    """Stage the raw tables under the session's warehouse, then build the mart."""
    layout = Layout(output_root(spark))
    stage_all(spark, root, layout)
    return build_datamart_from(spark, layout)


def _build_sql() -> str:
    names = {
        "host": mart.HOSTS_SQL,
        "location": mart.LOCATIONS_SQL,
        "apartment": mart.APARTMENTS_SQL,
        "calendar": mart.CALENDAR_DAYS_SQL,
        "review": mart.REVIEW_DAYS_SQL,
        "longrent": mart.LONG_RENT_SQL,
        "home_value": mart.LONG_HOME_VALUE_SQL,
        "inventory": mart.LONG_INVENTORY_SQL,
    }
    parts = [f"SELECT '{n}' AS table_name, count(*) AS row_count FROM ({sql}) t_{n}" for n, sql in names.items()]
    parts.append("SELECT 'cities', 3")
    return "\nUNION ALL\n".join(parts)


BUILD_DATAMART_SQL = _build_sql()
