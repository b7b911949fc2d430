"""The raw source tables and their declared schemas.

Each raw table is one Parquet file (or folder) named after the table under an
input root. Readers select the declared columns so that every query gets the
same types, and Catalyst still prunes the columns a query does not use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_TYPES = {
    "BIGINT": T.LongType(),
    "INT": T.IntegerType(),
    "DOUBLE": T.DoubleType(),
    "STRING": T.StringType(),
    "DATE": T.DateType(),
    "BOOLEAN": T.BooleanType(),
}


def struct(columns: str) -> T.StructType:
    """A schema from ``"name TYPE, ..."`` text, every column nullable."""
    fields = [c.split() for c in columns.split(",")]
    return T.StructType([T.StructField(name, _TYPES[kind], True) for name, kind in fields])


LISTINGS = struct(
    "id BIGINT, name STRING, host_id BIGINT, host_name STRING, neighbourhood_group STRING, "
    "neighbourhood STRING, latitude DOUBLE, longitude DOUBLE, room_type STRING, price BIGINT, "
    "minimum_nights BIGINT, number_of_reviews BIGINT, last_review DATE, reviews_per_month DOUBLE, "
    "calculated_host_listings_count BIGINT, availability_365 BIGINT, city STRING, market STRING"
)
LISTING_CALENDAR = struct(
    "listing_id BIGINT, date DATE, available STRING, price STRING, adjusted_price STRING, "
    "minimum_nights BIGINT, maximum_nights BIGINT, market STRING"
)
LISTING_REVIEWS = struct("listing_id BIGINT, date DATE, market STRING")
NEIGHBOURHOODS = struct("neighbourhood STRING, neighbourhood_group STRING, market STRING")
RENT_INDEX = struct(
    "date DATE, usa DOUBLE, austin DOUBLE, boston DOUBLE, la DOUBLE, city STRING"
)
HOME_VALUE_INDEX = struct("date DATE, austin DOUBLE, boston DOUBLE, la DOUBLE, city STRING")
INVENTORY_INDEX = struct("date DATE, austin BIGINT, boston BIGINT, la BIGINT, city STRING")

SCHEMAS: dict[str, T.StructType] = {
    "listings": LISTINGS,
    "listing_calendar": LISTING_CALENDAR,
    "listing_reviews": LISTING_REVIEWS,
    "neighbourhoods": NEIGHBOURHOODS,
    "rent_index": RENT_INDEX,
    "home_value_index": HOME_VALUE_INDEX,
    "inventory_index": INVENTORY_INDEX,
}

# Wide index columns and the market each one belongs to.
INDEX_MARKET_COLUMNS = {"austin": "Austin", "boston": "Boston", "la": "LA"}


class SchemaMismatch(ValueError):
    """The input's columns or types differ from the declared schema."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def check_schema(df: DataFrame, name: str) -> None:
    """Raise SchemaMismatch unless df has exactly the declared columns and types."""
    want = [(f.name, f.dataType) for f in SCHEMAS[name].fields]
    got = [(f.name, f.dataType) for f in df.schema.fields]
    if want != got:
        raise SchemaMismatch(f"{name}: expected {want}, found {got}")


def read_table(spark: SparkSession, root: str, name: str, strict: bool = False) -> DataFrame:
    """Read raw table ``name`` under ``root`` with its declared columns.

    With ``strict`` the file must carry exactly the declared schema; otherwise
    columns are selected and cast to the declared types.
    """
    df = spark.read.parquet(table_path(root, name))
    if strict:
        check_schema(df, name)
        return df
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields])


def read_tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]
