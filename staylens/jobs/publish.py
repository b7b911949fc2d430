"""Report views for dashboards, stored in the reports namespace.

The views are SQL over saved mart and merged tables, so any later session
sees them and a view read later reflects the tables as they are then. They
state the same reports as ``staylens.plans.reports`` and
``staylens.plans.trends``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylens.sources.sinks import Layout, ensure_namespace, row_counts

_YEARLY_RENT = """
  yearly AS (SELECT city, CAST(year(date) AS BIGINT) AS year, avg(rental) AS v
             FROM {mart}.longrent WHERE city IS NOT NULL GROUP BY city, year(date)),
  rent_change AS (SELECT try_divide(100 * (b.v - a.v), a.v) AS percent_rent_increase, a.v AS rent1, b.v AS rent2,
                         a.year AS year1, b.year AS year2, a.city AS city1
                  FROM yearly a JOIN yearly b ON a.city = b.city AND b.year = a.year + 1)"""

VIEWS = {
    "City_room_price": """
SELECT avg(price) AS avg_price, city, room_type FROM {mart}.apartment
GROUP BY city, room_type ORDER BY city, room_type""",
    "Percent_rent_increase": "WITH" + _YEARLY_RENT + "\nSELECT * FROM rent_change",
    "Homeval_Aptprice": """
WITH value AS (SELECT city, avg(home_value) AS home_value FROM {mart}.home_value
               WHERE year(date) > 2015 AND city IS NOT NULL GROUP BY city),
     price AS (SELECT city, room_type, avg(price) AS avg_apt_price_day FROM {mart}.apartment_merged
               GROUP BY city, room_type)
SELECT value.home_value, value.city, price.avg_apt_price_day, price.room_type AS type_room,
       try_divide(value.home_value, price.avg_apt_price_day) AS homeval_to_apt_ratio
FROM value JOIN price ON value.city = price.city ORDER BY city, type_room""",
    "Rent_Inc_Occ": "WITH" + _YEARLY_RENT + """,
  rent AS (SELECT city1 AS city, avg(percent_rent_increase) AS avg_percent_rent_inc
           FROM rent_change WHERE year1 > 2017 GROUP BY city1),
  occupancy AS (SELECT city, 100 * (count(*) - count_if(availability > 0)) / count(*) AS occupy_rate
                FROM {mart}.apartment_merged GROUP BY city HAVING count_if(availability > 0) > 0)
SELECT rent.avg_percent_rent_inc, rent.city, occupancy.occupy_rate
FROM rent JOIN occupancy ON rent.city = occupancy.city""",
    "Inventory_vs_Availability": """
WITH yearly AS (SELECT city, CAST(year(date) AS BIGINT) AS year, avg(inventory) AS v
                FROM {mart}.inventory WHERE city IS NOT NULL GROUP BY city, year(date)),
     change AS (SELECT a.city, avg(try_divide(100 * (b.v - a.v), a.v)) AS avg_change_inventory
                FROM yearly a JOIN yearly b ON a.city = b.city AND b.year = a.year + 1 GROUP BY a.city),
     availability AS (SELECT city, avg(availability) AS avg_listing_availability
                      FROM {mart}.apartment_merged GROUP BY city)
SELECT availability.avg_listing_availability, change.avg_change_inventory, change.city
FROM availability JOIN change ON availability.city = change.city""",
}


def publish_reports_into(spark: SparkSession, layout: Layout) -> DataFrame:
    """Create or replace the five report views; return each view's row count."""
    ensure_namespace(spark, layout.reports)
    names = {}
    for view, sql in VIEWS.items():
        name = f"{layout.reports}.{view}"
        text = sql.format(mart=layout.mart)
        # Altering a view keeps it readable throughout; replacing one drops it first.
        spark.sql(f"CREATE VIEW IF NOT EXISTS {name} AS {text}")
        spark.sql(f"ALTER VIEW {name} AS {text}")
        names[view] = name
    return row_counts(spark, names, "view_name")
