"""Mart queries: prices by city and room type, and year-over-year change of the index series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions import in_year, month_number, percent_change, year_number
from staylens.operators.periods import consecutive_year_pairs
from staylens.plans.mart import apartments, long_home_value, long_inventory, long_rent
from staylens.sources.tables import read_table


def city_room_price_for(apartment: DataFrame, min_nights_below: int | None = None, min_nights_above: int | None = None) -> DataFrame:
    """Mean price per (city, room_type) over unmerged apartment rows.

    Duplicate rows weight the mean. Optional bounds keep only rows whose
    minimum stay is below or above a number of nights.
    """
    rows = apartment
    if min_nights_below is not None:
        rows = rows.where(F.col("minimum_nights") < min_nights_below)
    if min_nights_above is not None:
        rows = rows.where(F.col("minimum_nights") > min_nights_above)
    return (
        rows.groupBy("city", "room_type")
        .agg(F.avg("price").alias("avg_price"))
        .orderBy(F.col("city").asc_nulls_first(), F.col("room_type").asc_nulls_first())
        .select("avg_price", "city", "room_type")
    )


def above_average_months_for(inventory: DataFrame, city: str = "Boston", year: int = 2019) -> DataFrame:
    """Months of a year whose mean inventory in a city beats the mean of all that year's rows."""
    rows = inventory.where((F.col("city") == city) & in_year("date", year))
    year_mean = rows.select(F.avg("inventory")).scalar()
    return (
        rows.groupBy(month_number("date").alias("month"))
        .agg(F.avg("inventory").alias("inventory_in_month"))
        .where(F.col("inventory_in_month") > year_mean)
        .orderBy(F.col("inventory_in_month").asc(), F.col("month").asc())
        .select("inventory_in_month", "month")
    )


def yearly_city_means(series: DataFrame, value: str) -> DataFrame:
    """Mean of non-NULL ``value`` per (city, year), NULL cities left out."""
    return (
        series.where(F.col("city").isNotNull())
        .groupBy("city", year_number("date").alias("year"))
        .agg(F.avg(value).alias("value"))
    )


def year_over_year(series: DataFrame, value: str, change: str, first: str, second: str, city_name: str) -> DataFrame:
    """Percent change of the yearly mean between consecutive years, per city."""
    pairs = consecutive_year_pairs(yearly_city_means(series, value), key="city")
    return pairs.select(
        percent_change("value1", "value2").alias(change),
        F.col("value1").alias(first),
        F.col("value2").alias(second),
        "year1",
        "year2",
        F.col("city").alias(city_name),
    )


def yoy_rent_for(longrent: DataFrame) -> DataFrame:
    return year_over_year(longrent, "rental", "percent_rent_increase", "rent1", "rent2", "city1")


def yoy_home_value_for(home_value: DataFrame) -> DataFrame:
    return year_over_year(home_value, "home_value", "percent_home_value_increase", "home_value1", "home_value2", "city1")


def yoy_inventory_for(inventory: DataFrame) -> DataFrame:
    return year_over_year(inventory, "inventory", "percent_inventory_increase", "inventory1", "inventory2", "city")


def rent_trend_for(longrent: DataFrame) -> DataFrame:
    """Least-squares slope of yearly mean rent on year per city, in dollars and percent."""
    yearly = yearly_city_means(longrent, "rental").where(F.col("value").isNotNull())
    return (
        yearly.groupBy("city")
        .agg(
            F.count(F.lit(1)).alias("years"),
            F.regr_slope("value", F.col("year").cast("double")).alias("slope_per_year"),
            F.avg("value").alias("mean_value"),
        )
        .where(F.col("years") >= 2)
        .select(
            "city",
            "years",
            "slope_per_year",
            F.try_divide(F.lit(100) * F.col("slope_per_year"), F.col("mean_value")).alias("pct_per_year"),
        )
    )


def _apartments(spark: SparkSession, root: str) -> DataFrame:
    return apartments(read_table(spark, root, "listings"), read_table(spark, root, "listing_calendar"))


def city_room_price(spark: SparkSession, root: str) -> DataFrame:
    return city_room_price_for(_apartments(spark, root))


def city_room_price_short_stay(spark: SparkSession, root: str) -> DataFrame:
    return city_room_price_for(_apartments(spark, root), min_nights_below=10)


def city_room_price_long_stay(spark: SparkSession, root: str) -> DataFrame:
    return city_room_price_for(_apartments(spark, root), min_nights_above=90)


def above_average_inventory_months(spark: SparkSession, root: str) -> DataFrame:
    return above_average_months_for(long_inventory(read_table(spark, root, "inventory_index")))


def yoy_rent_change(spark: SparkSession, root: str) -> DataFrame:
    return yoy_rent_for(long_rent(read_table(spark, root, "rent_index")))


def yoy_home_value_change(spark: SparkSession, root: str) -> DataFrame:
    return yoy_home_value_for(long_home_value(read_table(spark, root, "home_value_index")))


def yoy_inventory_change(spark: SparkSession, root: str) -> DataFrame:
    return yoy_inventory_for(long_inventory(read_table(spark, root, "inventory_index")))


def rent_trend_slope(spark: SparkSession, root: str) -> DataFrame:
    return rent_trend_for(long_rent(read_table(spark, root, "rent_index")))


def _city_room_price_sql(where: str) -> str:
    from staylens.plans.mart import APARTMENTS_SQL

    return f"""
SELECT avg(price) AS avg_price, city, room_type FROM ({APARTMENTS_SQL}) a {where}
GROUP BY city, room_type ORDER BY city NULLS FIRST, room_type NULLS FIRST
"""


CITY_ROOM_PRICE_SQL = _city_room_price_sql("")
CITY_ROOM_PRICE_SHORT_STAY_SQL = _city_room_price_sql("WHERE minimum_nights < 10")
CITY_ROOM_PRICE_LONG_STAY_SQL = _city_room_price_sql("WHERE minimum_nights > 90")


def _above_average_sql() -> str:
    from staylens.plans.mart import LONG_INVENTORY_SQL

    return f"""
WITH inv AS (SELECT * FROM ({LONG_INVENTORY_SQL}) x WHERE city = 'Boston' AND year(date) = 2019)
SELECT avg(inventory) AS inventory_in_month, CAST(month(date) AS BIGINT) AS month FROM inv
GROUP BY month(date) HAVING avg(inventory) > (SELECT avg(inventory) FROM inv)
ORDER BY inventory_in_month, month
"""


ABOVE_AVERAGE_INVENTORY_MONTHS_SQL = _above_average_sql()


def _yoy_sql(long_sql: str, value: str, change: str, first: str, second: str, city_name: str) -> str:
    return f"""
WITH y AS (SELECT city, CAST(year(date) AS BIGINT) AS year, avg({value}) AS v
           FROM ({long_sql}) s WHERE city IS NOT NULL GROUP BY city, year(date))
SELECT CASE WHEN a.v = 0 THEN NULL ELSE 100 * (b.v - a.v) / a.v END AS {change},
       a.v AS {first}, b.v AS {second}, a.year AS year1, b.year AS year2, a.city AS {city_name}
FROM y a JOIN y b ON a.city = b.city AND b.year = a.year + 1
"""


def _sqls():
    from staylens.plans.mart import LONG_HOME_VALUE_SQL, LONG_INVENTORY_SQL, LONG_RENT_SQL

    return (
        _yoy_sql(LONG_RENT_SQL, "rental", "percent_rent_increase", "rent1", "rent2", "city1"),
        _yoy_sql(LONG_HOME_VALUE_SQL, "home_value", "percent_home_value_increase", "home_value1", "home_value2", "city1"),
        _yoy_sql(LONG_INVENTORY_SQL, "inventory", "percent_inventory_increase", "inventory1", "inventory2", "city"),
        f"""
WITH y AS (SELECT city, CAST(year(date) AS DOUBLE) AS year, avg(rental) AS v
           FROM ({LONG_RENT_SQL}) s WHERE city IS NOT NULL GROUP BY city, year(date) HAVING avg(rental) IS NOT NULL)
SELECT city, count(*) AS years, regr_slope(v, year) AS slope_per_year,
       CASE WHEN avg(v) = 0 THEN NULL ELSE 100 * regr_slope(v, year) / avg(v) END AS pct_per_year
FROM y GROUP BY city HAVING count(*) >= 2
""",
    )


YOY_RENT_CHANGE_SQL, YOY_HOME_VALUE_CHANGE_SQL, YOY_INVENTORY_CHANGE_SQL, RENT_TREND_SLOPE_SQL = _sqls()
