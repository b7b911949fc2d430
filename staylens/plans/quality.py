"""Data-quality queries: quarantined calendar rows, orphans, unknown
neighbourhoods, re-scraped duplicates, host count mismatches and key checks."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators.keys import missing_parent, not_in_parent
from staylens.sources.tables import read_table

# First day of the calendar window; earlier rows come from an older scrape.
CALENDAR_WINDOW_START = dt.date(2020, 12, 20)

# Money text: '$', digits ungrouped or grouped in threes by commas, '.', two digits.
MONEY_PATTERN = r"^\$([0-9]+|[0-9]{1,3}(,[0-9]{3})+)\.[0-9]{2}\z"


def calendar_failures(calendar: DataFrame, window_start: dt.date = CALENDAR_WINDOW_START) -> DataFrame:
    """Raw calendar rows failing any check, tagged with the first failed one."""
    price = F.col("price")
    reason = (
        F.when(F.col("listing_id").isNull(), "null_listing_id")
        .when(~F.coalesce(F.col("available").isin("t", "f"), F.lit(False)), "bad_available")
        .when(price.isNull(), "null_price")
        .when(~price.rlike(MONEY_PATTERN), "bad_price")
        .when(F.col("date") < F.lit(window_start), "stale_date")
    )
    return (
        calendar.select("listing_id", "date", "available", "price", "market", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def counted_without(counted: DataFrame, known: DataFrame, count_name: str) -> DataFrame:
    """Keys with their counts that equal no row of ``known``, which has the key columns alone.

    The condition on the count holds for every key. It keeps the join above the
    counting: by keys alone, Spark joins the rows first and has to sort them all.
    """
    same = [counted[c] == known[c] for c in known.columns]
    return counted.join(known, [*same, counted[count_name] > 0], "left_anti")


def orphan_rows(rows: DataFrame, listings: DataFrame, count_name: str) -> DataFrame:
    """(market, listing_id) of rows whose id no listing row of that market carries, with row counts.

    Rows are counted per key before the anti-join, so a listing with a tenth
    of all rows reaches the join as one row per map task.
    """
    counted = (
        rows.where(F.col("listing_id").isNotNull())
        .groupBy("market", "listing_id")
        .agg(F.count(F.lit(1)).alias(count_name))
    )
    known = listings.where(F.col("id").isNotNull()).select("market", F.col("id").alias("listing_id")).distinct()
    return counted_without(counted, known, count_name)


def unknown_neighbourhoods_for(listings: DataFrame, neighbourhoods: DataFrame) -> DataFrame:
    """Listing neighbourhoods missing from their market's list, exact text, with row counts."""
    counted = listings.groupBy("market", "neighbourhood").agg(F.count(F.lit(1)).alias("listing_rows"))
    known = neighbourhoods.select("market", "neighbourhood").distinct()
    return counted_without(counted, known, "listing_rows")


def duplicate_versions_for(listings: DataFrame) -> DataFrame:
    """Listing ids seen more than once in a market: rows, distinct versions, price spread.

    The ids that repeat are found first, and only their rows are compared
    whole. Exact repeats collapse before versions are counted.
    """
    known = listings.where(F.col("id").isNotNull())
    repeated = known.groupBy("market", "id").agg(F.count(F.lit(1)).alias("n")).where("n >= 2").drop("n")
    rows = known.join(repeated, ["market", "id"], "left_semi")
    versions = rows.groupBy(*listings.columns).agg(F.count(F.lit(1)).alias("n"))
    return (
        versions.groupBy("market", "id")
        .agg(
            F.sum("n").alias("row_count"),
            F.count(F.lit(1)).alias("versions"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
        .select("market", "id", "row_count", "versions", "min_price", "max_price")
    )


def host_count_mismatch_for(listings: DataFrame) -> DataFrame:
    """Hosts whose stated listing count in a market differs from the distinct listings there."""
    stated = F.col("calculated_host_listings_count")
    return (
        listings.groupBy("market", "host_id")
        .agg(
            F.count_distinct("id").alias("actual_listings"),
            F.min(stated).alias("stated_min"),
            F.max(stated).alias("stated_max"),
        )
        .where(
            F.col("stated_min").isNotNull()
            & ((F.col("stated_min") != F.col("actual_listings")) | (F.col("stated_max") != F.col("actual_listings")))
        )
        .select("market", "host_id", "actual_listings", "stated_min", "stated_max")
    )


INTEGRITY_CHECKS = (
    "listing_rows", "listing_key_repeats", "host_rows", "host_key_repeats", "host_orphans", "host_orphans_strict",
)


def integrity_checks_for(merged_listings: DataFrame, merged_hosts: DataFrame, hosts: DataFrame) -> DataFrame:
    """Primary-key checks of both merged tables and the listing-to-host foreign key.

    Six rows of (check, value, passed), all from one pass over each table.
    ``host_orphans`` follows SQL ``NOT IN``, which one NULL parent key
    silences; ``host_orphans_strict`` does not.
    """

    def per_key(rows: DataFrame, *keys: str) -> DataFrame:
        return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))

    total = F.sum("n")
    repeats = total - F.count(F.lit(1))
    parents = hosts.select(F.col("host_id").alias("parent_id")).distinct()
    listed = per_key(merged_listings, "host_id", "listing_id").join(parents, F.col("host_id") == F.col("parent_id"), "left")
    orphans = F.sum(F.when(F.col("host_id").isNotNull() & F.col("parent_id").isNull(), F.col("n")))
    counts = [
        listed.agg(total.alias("listing_rows"), repeats.alias("listing_key_repeats"), orphans.alias("host_orphans_strict")),
        per_key(merged_hosts, "host_id").agg(total.alias("host_rows"), repeats.alias("host_key_repeats")),
        parents.agg(F.count_if(F.col("parent_id").isNull()).alias("null_parents")),
    ]
    stacked = reduce(lambda x, y: x.unionByName(y, allowMissingColumns=True), counts)
    one_row = stacked.agg(*[F.coalesce(F.max(c), F.lit(0)).alias(c) for c in stacked.columns])
    silenced = F.when(F.col("null_parents") == 0, F.col("host_orphans_strict")).otherwise(0)
    one_row = one_row.withColumn("host_orphans", silenced)

    def check(name: str) -> F.Column:
        passed = F.lit(None).cast("boolean") if name.endswith("_rows") else F.col(name) == 0
        return F.struct(F.lit(name).alias("check"), F.col(name).alias("value"), passed.alias("passed"))

    return one_row.select(F.inline(F.array(*map(check, INTEGRITY_CHECKS))))


def calendar_bad_rows_for(spark: SparkSession, root: str) -> DataFrame:
    return calendar_failures(read_table(spark, root, "listing_calendar"))


def orphan_calendar_listings(spark: SparkSession, root: str) -> DataFrame:
    return orphan_rows(read_table(spark, root, "listing_calendar"), read_table(spark, root, "listings"), "calendar_rows")


def orphan_review_listings(spark: SparkSession, root: str) -> DataFrame:
    return orphan_rows(read_table(spark, root, "listing_reviews"), read_table(spark, root, "listings"), "review_rows")


def unknown_neighbourhoods(spark: SparkSession, root: str) -> DataFrame:
    return unknown_neighbourhoods_for(read_table(spark, root, "listings"), read_table(spark, root, "neighbourhoods"))


def duplicate_listing_versions(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_versions_for(read_table(spark, root, "listings"))


def host_count_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return host_count_mismatch_for(read_table(spark, root, "listings"))


CALENDAR_BAD_ROWS_SQL = """
SELECT listing_id, date, available, price, market, reason FROM (
  SELECT *, CASE
    WHEN listing_id IS NULL THEN 'null_listing_id'
    WHEN available IS NULL OR available NOT IN ('t', 'f') THEN 'bad_available'
    WHEN price IS NULL THEN 'null_price'
    WHEN NOT regexp_full_match(price, '\\$([0-9]+|[0-9]{1,3}(,[0-9]{3})+)\\.[0-9]{2}') THEN 'bad_price'
    WHEN date < DATE '2020-12-20' THEN 'stale_date'
  END AS reason FROM listing_calendar) t
WHERE reason IS NOT NULL
"""


def _orphan_sql(table: str, count_name: str) -> str:
    return f"""
SELECT market, listing_id, count(*) AS {count_name} FROM {table} r
WHERE listing_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM listings l WHERE l.market = r.market AND l.id = r.listing_id)
GROUP BY market, listing_id
"""


ORPHAN_CALENDAR_LISTINGS_SQL = _orphan_sql("listing_calendar", "calendar_rows")
ORPHAN_REVIEW_LISTINGS_SQL = _orphan_sql("listing_reviews", "review_rows")

UNKNOWN_NEIGHBOURHOODS_SQL = """
SELECT market, neighbourhood, count(*) AS listing_rows FROM listings l
WHERE NOT EXISTS (SELECT 1 FROM neighbourhoods n WHERE n.market = l.market AND n.neighbourhood = l.neighbourhood)
GROUP BY market, neighbourhood
"""

DUPLICATE_LISTING_VERSIONS_SQL = """
SELECT market, id, count(*) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM listings d WHERE d.market = l.market AND d.id = l.id) v) AS versions,
       min(price) AS min_price, max(price) AS max_price
FROM listings l WHERE id IS NOT NULL
GROUP BY market, id HAVING count(*) >= 2
"""

HOST_COUNT_MISMATCH_SQL = """
SELECT market, host_id, count(DISTINCT id) AS actual_listings,
       min(calculated_host_listings_count) AS stated_min, max(calculated_host_listings_count) AS stated_max
FROM listings GROUP BY market, host_id
HAVING min(calculated_host_listings_count) IS NOT NULL
   AND (min(calculated_host_listings_count) <> count(DISTINCT id) OR max(calculated_host_listings_count) <> count(DISTINCT id))
"""


def _integrity_sql() -> str:
    from staylens.plans.mart import APARTMENTS_SQL, HOSTS_SQL

    return f"""
WITH apt AS ({APARTMENTS_SQL}), hosts AS ({HOSTS_SQL}),
merged_listings AS (SELECT host_id, listing_id FROM apt GROUP BY host_id, listing_id),
merged_hosts AS (SELECT host_id FROM hosts GROUP BY host_id)
SELECT 'listing_rows' AS "check", (SELECT count(*) FROM merged_listings) AS value, CAST(NULL AS BOOLEAN) AS passed
UNION ALL SELECT 'listing_key_repeats', v, v = 0 FROM (
  SELECT (SELECT count(*) FROM merged_listings) - (SELECT count(*) FROM (SELECT DISTINCT listing_id, host_id FROM merged_listings) d) AS v) t
UNION ALL SELECT 'host_rows', (SELECT count(*) FROM merged_hosts), NULL
UNION ALL SELECT 'host_key_repeats', v, v = 0 FROM (
  SELECT (SELECT count(*) FROM merged_hosts) - (SELECT count(*) FROM (SELECT DISTINCT host_id FROM merged_hosts) d) AS v) t
UNION ALL SELECT 'host_orphans', v, v = 0 FROM (
  SELECT count(*) AS v FROM merged_listings WHERE host_id IS NOT NULL AND host_id NOT IN (SELECT host_id FROM hosts)) t
UNION ALL SELECT 'host_orphans_strict', v, v = 0 FROM (
  SELECT count(*) AS v FROM merged_listings m WHERE host_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM hosts h WHERE h.host_id = m.host_id)) t
"""


INTEGRITY_CHECKS_SQL = _integrity_sql()


def key_check(rows: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """One row: rows, distinct keys (NULL counting as a value) and whether the key is unique."""
    counted = rows.agg(
        F.count(F.lit(1)).alias("row_count"), F.count_distinct(F.struct(*keys)).alias("distinct_keys")
    )
    return counted.select("row_count", "distinct_keys", (F.col("row_count") == F.col("distinct_keys")).alias("is_unique"))


def row_count(rows: DataFrame) -> DataFrame:
    return rows.agg(F.count(F.lit(1)).alias("row_count"))


def _merged(spark: SparkSession, root: str):
    from staylens.plans.merges import host_merge_input, merged_hosts, merged_listings

    return merged_listings(spark, root), merged_hosts(spark, root), host_merge_input(spark, root)


def check_listing_row_count(spark: SparkSession, root: str) -> DataFrame:
    return row_count(_merged(spark, root)[0])


def check_listing_primary_key(spark: SparkSession, root: str) -> DataFrame:
    return key_check(_merged(spark, root)[0], ("listing_id", "host_id"))


def check_host_row_count(spark: SparkSession, root: str) -> DataFrame:
    return row_count(_merged(spark, root)[1])


def check_host_primary_key(spark: SparkSession, root: str) -> DataFrame:
    return key_check(_merged(spark, root)[1], ("host_id",))


def check_host_foreign_key(spark: SparkSession, root: str) -> DataFrame:
    """Merged listings whose host id is NOT IN the host table, counted."""
    listings, _, hosts = _merged(spark, root)
    return not_in_parent(listings, "host_id", hosts, "host_id").agg(F.count(F.lit(1)).alias("orphans"))


def _check_sqls() -> tuple[str, str, str, str, str]:
    from staylens.plans.mart import APARTMENTS_SQL, HOSTS_SQL

    merged_listings = f"(SELECT host_id, listing_id FROM ({APARTMENTS_SQL}) a GROUP BY host_id, listing_id)"
    merged_hosts = f"(SELECT host_id FROM ({HOSTS_SQL}) h GROUP BY host_id)"
    return (
        f"SELECT count(*) AS row_count FROM {merged_listings} m",
        f"""SELECT count(*) AS row_count, count(DISTINCT (listing_id, host_id)) AS distinct_keys,
                   count(*) = count(DISTINCT (listing_id, host_id)) AS is_unique FROM {merged_listings} m""",
        f"SELECT count(*) AS row_count FROM {merged_hosts} m",
        f"""SELECT count(*) AS row_count, count(DISTINCT (host_id)) AS distinct_keys,
                   count(*) = count(DISTINCT (host_id)) AS is_unique FROM {merged_hosts} m""",
        f"""SELECT count(*) AS orphans FROM {merged_listings} m
            WHERE host_id IS NOT NULL AND host_id NOT IN (SELECT host_id FROM ({HOSTS_SQL}) h)""",
    )


(
    CHECK_LISTING_ROW_COUNT_SQL,
    CHECK_LISTING_PRIMARY_KEY_SQL,
    CHECK_HOST_ROW_COUNT_SQL,
    CHECK_HOST_PRIMARY_KEY_SQL,
    CHECK_HOST_FOREIGN_KEY_SQL,
) = _check_sqls()
