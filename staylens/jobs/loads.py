"""Staging loads: raw tables into typed staging tables, one per market.

A market-level table is written once, in a single pass over the input,
partitioned by a folder key derived from the market, with the market kept as
a data column; every partition folder is therefore a complete table of its
market, registered as ``<table>_<market>`` beside the all-markets table.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.sources.csv import read_csv
from staylens.sources.sinks import Layout, count_rows, output_root, point_table, save_counted, save_table
from staylens.sources.staging import calendar_parse_report, stage_checked_calendar
from staylens.plans.quality import calendar_failures
from staylens.sources.tables import check_schema, read_table, table_path

PART = "market_part"


def market_folder(market: F.Column) -> F.Column:
    """A folder-safe key per market, which every row needs: the bytes of a name of usual length as hex digits."""
    return F.when(F.octet_length(market).between(1, 100), F.hex(market)).otherwise(market_part(market))


def market_parts(spark: SparkSession, folders: list[str]) -> dict[str, str]:
    """The ``market_part`` of each ``market_folder``."""
    coded = [folder for folder in folders if "_" not in folder]
    rows = spark.createDataFrame(pa.table({"folder": pa.array(coded, pa.string())}))
    market = F.unhex("folder").cast("string")
    return {folder: folder for folder in folders} | dict(rows.select("folder", market_part(market)).collect())


def market_part(market: F.Column) -> F.Column:
    """A readable key per market: a lower-case slug, then a hash of the exact
    text, so two spellings never share one."""
    slug = F.regexp_replace(F.lower(market), "[^a-z0-9]+", "_")
    tag = F.lower(F.hex(F.xxhash64(market)))
    return F.when(market.isNull(), F.lit("no_market")).otherwise(F.concat(slug, F.lit("_"), tag))


def per_market_tables(spark: SparkSession, layout: Layout, table: str) -> list[str]:
    """Register one table per market over its partition folder of the staging table.

    The markets come from the names of the table's files, so no data is read.
    A market's table is ``<table>_<slug>``, or ``<table>_<slug>_<hash>`` when
    two markets share a slug. Tables of markets that are gone are dropped.
    """
    staged = spark.table(layout.name(layout.staging, table))
    found = (re.match(rf"(.*/{PART}=([^/]+))/", file) for file in staged.inputFiles())
    folders = {m[2]: m[1] for m in found if m}
    parts = market_parts(spark, list(folders))
    folders = {parts[key]: folder for key, folder in folders.items()}
    slugs = {part: re.sub(r"_[0-9a-f]+$", "", part).strip("_") or "market" for part in sorted(folders)}
    names = []
    for part, slug in slugs.items():
        suffix = slug if list(slugs.values()).count(slug) == 1 else part
        names.append(f"{layout.staging}.{table}_{suffix}")
        point_table(spark, names[-1], folders[part], staged.schema, market_of=table)
    for other in spark.catalog.listTables(layout.staging, f"{table}_*"):
        name = f"{layout.staging}.{other.name}"
        if name not in names and spark.sql(f"SHOW TBLPROPERTIES {name} ('market_of')").first()["value"] == table:
            spark.sql(f"DROP TABLE {name}")
    return names


def read_raw(spark: SparkSession, raw_root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Raw table ``name`` under ``raw_root`` as ``<name>.parquet`` or ``<name>.csv``,
    rejected unless its columns and types are the declared ones."""
    if fmt == "csv":
        return read_csv(spark, f"{raw_root.rstrip('/')}/{name}.csv", name)
    if fmt != "parquet":
        raise ValueError(f"unknown raw format {fmt!r}")
    df = spark.read.parquet(table_path(raw_root, name))
    check_schema(df, name)
    return df


def stage_market_table(spark: SparkSession, df: DataFrame, layout: Layout, table: str) -> DataFrame:
    """Write ``df`` as the all-markets staging table and one table per market."""
    keyed = df.withColumn(PART, market_folder(F.col("market")))
    name = save_table(keyed, layout, layout.staging, table, partition_by=(PART,))
    per_market_tables(spark, layout, table)
    return spark.table(name)


def load_listings_into(spark: SparkSession, raw_root: str, layout: Layout, fmt: str = "parquet") -> DataFrame:
    """Stage listing rows as they arrive: repeats, versions and NULL ids stay."""
    return stage_market_table(spark, read_raw(spark, raw_root, "listings", fmt), layout, "listings")


@dataclass
class CalendarLoad:
    rows: DataFrame
    parse_report: DataFrame


def load_calendar_into(spark: SparkSession, raw_root: str, layout: Layout, fmt: str = "parquet") -> CalendarLoad:
    """Stage calendar rows typed, and record per market how many values did not parse."""
    raw = read_raw(spark, raw_root, "listing_calendar", fmt)
    staged = stage_checked_calendar(raw)
    rows = stage_market_table(spark, staged, layout, "calendar")
    files = layout.written[layout.name(layout.staging, "calendar")]
    written = spark.read.schema(staged.schema).option("recursiveFileLookup", True).parquet(files)
    report = save_table(calendar_parse_report(written), layout, layout.staging, "calendar_parse_report")
    return CalendarLoad(rows, spark.table(report))


def load_reviews_into(spark: SparkSession, raw_root: str, layout: Layout, fmt: str = "parquet") -> DataFrame:
    return stage_market_table(spark, read_raw(spark, raw_root, "listing_reviews", fmt), layout, "reviews")


REFERENCE_TABLES = {
    "neighbourhoods": "neighbourhoods",
    "rent": "rent_index",
    "home_value": "home_value_index",
    "inventory": "inventory_index",
}


def load_reference_files_into(spark: SparkSession, raw_root: str, layout: Layout, fmt: str = "parquet") -> DataFrame:
    """Stage the neighbourhood list and the three wide index files unchanged."""
    counted = {
        table: save_counted(read_raw(spark, raw_root, source, fmt), layout, layout.staging, table)[1]
        for table, source in REFERENCE_TABLES.items()
    }
    return count_rows(spark, counted, "table_name")


def load_listings(spark: SparkSession, root: str) -> DataFrame:
    return load_listings_into(spark, root, Layout(output_root(spark)))


def load_calendar(spark: SparkSession, root: str) -> DataFrame:
    return load_calendar_into(spark, root, Layout(output_root(spark))).rows


def load_reviews(spark: SparkSession, root: str) -> DataFrame:
    return load_reviews_into(spark, root, Layout(output_root(spark)))


def load_reference_files(spark: SparkSession, root: str) -> DataFrame:
    return load_reference_files_into(spark, root, Layout(output_root(spark)))


def quarantine_calendar(spark: SparkSession, raw_root: str, layout: Layout) -> DataFrame:
    """Write calendar rows that fail validation to the staging quarantine table."""
    raw = read_table(spark, raw_root, "listing_calendar")
    return spark.table(save_table(calendar_failures(raw), layout, layout.staging, "calendar_quarantine"))


def calendar_bad_rows(spark: SparkSession, root: str) -> DataFrame:
    """Write calendar rows that fail validation to a quarantine table and return them."""
    return quarantine_calendar(spark, root, Layout(output_root(spark)))


LOAD_LISTINGS_SQL = "SELECT * FROM listings"
LOAD_REVIEWS_SQL = "SELECT listing_id, date, market FROM listing_reviews"
LOAD_CALENDAR_SQL = """
SELECT listing_id, date, CASE available WHEN 't' THEN TRUE WHEN 'f' THEN FALSE END AS available,
       TRY_CAST(replace(replace(price, '$', ''), ',', '') AS DOUBLE) AS price,
       TRY_CAST(replace(replace(adjusted_price, '$', ''), ',', '') AS DOUBLE) AS adjusted_price,
       minimum_nights, maximum_nights, market
FROM listing_calendar
"""
LOAD_REFERENCE_FILES_SQL = """
SELECT 'neighbourhoods' AS table_name, count(*) AS row_count FROM neighbourhoods
UNION ALL SELECT 'rent', count(*) FROM rent_index
UNION ALL SELECT 'home_value', count(*) FROM home_value_index
UNION ALL SELECT 'inventory', count(*) FROM inventory_index
"""
