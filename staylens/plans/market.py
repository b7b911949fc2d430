"""Market insight across all markets: calendar price and availability by
month, correlations, host portfolios, neighbourhood profiles and demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.functions import is_weekend, month_number, month_start, percent_change, ratio
from staylens.operators.reshape import market_long
from staylens.operators.topk import top_k_per_group
from staylens.sources.staging import stage_calendar
from staylens.sources.tables import read_table

ENTIRE_HOME = "Entire home/apt"


def monthly_unavailability_for(calendar: DataFrame) -> DataFrame:
    """Share of distinct listing-days not available, per market and month.

    A listing's month is one row with a bit for each day on which a flag
    occurs, so the shuffle carries months and not days.
    """
    day = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.coalesce(F.day("date"), F.lit(0)))
    flag = F.col("available")

    def days(condition: F.Column) -> F.Column:
        return F.coalesce(F.bit_count(F.bit_or(F.when(condition, day))), F.lit(0)).cast("bigint")

    months = (
        calendar.where(F.col("listing_id").isNotNull())
        .groupBy("market", "listing_id", month_start("date").alias("month_start"))
        .agg(days(~flag).alias("unavailable"), (days(flag) + days(flag.isNull())).alias("other"))
    )
    return (
        months.groupBy("market", "month_start")
        .agg(
            F.sum(F.col("unavailable") + F.col("other")).alias("listing_days"),
            F.sum("unavailable").alias("unavailable_days"),
        )
        .select(
            "market",
            "month_start",
            "listing_days",
            "unavailable_days",
            (F.lit(100) * F.col("unavailable_days") / F.col("listing_days")).alias("unavailable_pct"),
        )
    )


def monthly_nightly_price_for(calendar: DataFrame) -> DataFrame:
    """Count, mean, least and greatest calendar price per market and month."""
    return (
        calendar.where(F.col("price").isNotNull())
        .groupBy("market", month_start("date").alias("month_start"))
        .agg(
            F.count(F.lit(1)).alias("priced_days"),
            F.avg("price").alias("avg_price"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
    )


def short_vs_long_term_for(calendar: DataFrame, rent_index: DataFrame) -> DataFrame:
    """Mean nightly price beside mean monthly rent per market and month of year."""
    nightly = calendar.groupBy("market", month_number("date").alias("month")).agg(
        F.avg("price").alias("avg_nightly_price")
    )
    rent = market_long(rent_index, "rent").groupBy("market", month_number("date").alias("month")).agg(
        F.avg("rent").alias("avg_monthly_rent")
    )
    return nightly.join(rent, ["market", "month"], "inner").select(
        "market",
        "month",
        "avg_nightly_price",
        "avg_monthly_rent",
        ratio("avg_nightly_price", "avg_monthly_rent").alias("nightly_to_rent_ratio"),
    )


def pearson_by_market(listings: DataFrame, x: str, y: str) -> DataFrame:
    """Pearson correlation of two listing columns per market, NULL without two
    rows or when either column is constant."""
    rows = listings.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    a, b = F.col(x).cast("double"), F.col(y).cast("double")
    stats = rows.groupBy("market").agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_pop(a, b).alias("covariance"),
        (F.stddev_pop(a) * F.stddev_pop(b)).alias("scale"),
        # Rounding can leave a constant column with a variance, but not with two values.
        ((F.min(x) < F.max(x)) & (F.min(y) < F.max(y))).alias("varied"),
    )
    r = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.try_divide("covariance", "scale")))
    return stats.select("market", "n", F.when(F.col("varied"), r).alias("correlation"))


def host_portfolio_for(listings: DataFrame) -> DataFrame:
    """Hosts listing in two or more markets: market count, distinct listings, market names."""
    return (
        listings.where(F.col("id").isNotNull())
        .groupBy("host_id")
        .agg(
            F.count_distinct("market").alias("market_count"),
            F.count_distinct("id").alias("listing_count"),
            F.array_sort(F.collect_set("market")).alias("markets"),
        )
        .where(F.col("market_count") >= 2)
        .select("host_id", "market_count", "listing_count", "markets")
    )


def neighbourhood_profile_for(listings: DataFrame) -> DataFrame:
    """Rows, distinct listings, mean price, share of entire homes and mean availability per neighbourhood."""
    return (
        listings.where(F.col("id").isNotNull())
        .groupBy("market", "neighbourhood")
        .agg(
            F.count(F.lit(1)).alias("listing_rows"),
            F.count_distinct("id").alias("distinct_listings"),
            F.avg("price").alias("avg_price"),
            F.count_if(F.col("room_type") == ENTIRE_HOME).alias("entire"),
            F.avg("availability_365").alias("avg_availability"),
        )
        .select(
            "market",
            "neighbourhood",
            "listing_rows",
            "distinct_listings",
            "avg_price",
            (F.lit(100) * F.col("entire") / F.col("listing_rows")).alias("entire_home_pct"),
            "avg_availability",
        )
    )


def room_type_mix_for(listings: DataFrame) -> DataFrame:
    """Distinct listings of each room type per market and their share of the market's listings."""
    rows = listings.where(F.col("id").isNotNull())
    by_type = rows.select("market", "room_type", "id").distinct().groupBy("market", "room_type").agg(
        F.count(F.lit(1)).alias("listings")
    )
    totals = rows.select("market", "id").distinct().groupBy("market").agg(F.count(F.lit(1)).alias("total"))
    return by_type.join(totals, "market", "inner").select(
        "market", "room_type", "listings", (F.lit(100) * F.col("listings") / F.col("total")).alias("pct")
    )


def availability_profile_for(listings: DataFrame, width: int = 30, last_bucket: int = 12) -> DataFrame:
    """Listing rows per 30-day bucket of free days per market, with each bucket's share."""
    bucket = F.least(F.floor(F.col("availability_365") / width), F.lit(last_bucket)).cast("bigint")
    counted = (
        listings.where(F.col("id").isNotNull() & F.col("availability_365").isNotNull())
        .groupBy("market", bucket.alias("bucket"))
        .agg(F.count(F.lit(1)).alias("listing_rows"))
    )
    # At most 13 buckets per market reach this window.
    market_rows = F.sum("listing_rows").over(Window.partitionBy("market"))
    return counted.select("market", "bucket", "listing_rows", (F.lit(100) * F.col("listing_rows") / market_rows).alias("pct"))


def weekend_premium_for(calendar: DataFrame) -> DataFrame:
    """Mean Friday and Saturday price against other nights, per market."""
    weekend = is_weekend("date")
    return (
        calendar.where(F.col("price").isNotNull())
        .groupBy("market")
        .agg(
            F.avg(F.when(weekend, F.col("price"))).alias("weekend_avg"),
            F.avg(F.when(~weekend, F.col("price"))).alias("weekday_avg"),
        )
        .select("market", "weekend_avg", "weekday_avg", percent_change("weekday_avg", "weekend_avg").alias("premium_pct"))
    )


def review_activity_for(reviews: DataFrame) -> DataFrame:
    """Reviews and distinct reviewed listings per market and month."""
    return reviews.groupBy("market", month_start("date").alias("month_start")).agg(
        F.count(F.lit(1)).alias("review_rows"), F.count_distinct("listing_id").alias("reviewed_listings")
    )


def top_hosts_for(listings: DataFrame, k: int = 10) -> DataFrame:
    """The k hosts with the most distinct listings in each market."""
    per_host = listings.groupBy("market", "host_id").agg(F.count_distinct("id").alias("listings"))
    ranked = top_k_per_group(
        per_host, ["market"], [F.col("listings").desc(), F.col("host_id").asc_nulls_last()], k
    )
    return ranked.select("market", "rank", "host_id", "listings")


# Minimum stay from which a listing rents by the month rather than by the night.
LONG_STAY_NIGHTS = 30
# Lower bounds of the review-count bands: 0, 1-9, 10-49, 50-99, 100 and more.
REVIEW_BANDS = (0, 1, 10, 50, 100)


def host_policy_for(listings: DataFrame, long_stay: int = LONG_STAY_NIGHTS) -> DataFrame:
    """Per market: listing rows, mean minimum stay, share of rows requiring at
    least ``long_stay`` nights, and share of rows whose host lists two or more
    distinct ids in that market.

    Rows are summed per host first and then per market, so a host holding a
    twentieth of all listings is one partial row per task, never a join key.
    """
    per_host = (
        listings.where(F.col("id").isNotNull())
        .groupBy("market", "host_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("id").alias("ids"),
            F.sum("minimum_nights").alias("nights"),
            F.count("minimum_nights").alias("with_nights"),
            F.count_if(F.col("minimum_nights") >= long_stay).alias("long_rows"),
        )
    )
    return (
        per_host.groupBy("market")
        .agg(
            F.sum("rows").alias("listing_rows"),
            F.sum("nights").alias("nights"),
            F.sum("with_nights").alias("with_nights"),
            F.sum("long_rows").alias("long_rows"),
            F.sum(F.when(F.col("ids") >= 2, F.col("rows")).otherwise(F.lit(0))).alias("multi_rows"),
        )
        .select(
            "market",
            "listing_rows",
            F.try_divide(F.col("nights"), F.col("with_nights")).alias("avg_minimum_nights"),
            (F.lit(100) * F.col("long_rows") / F.col("listing_rows")).alias("long_stay_pct"),
            (F.lit(100) * F.col("multi_rows") / F.col("listing_rows")).alias("multi_listing_host_pct"),
        )
    )


def review_band(reviews: F.Column) -> F.Column:
    """The lower bound of the review-count band a listing falls in."""
    band = F.lit(None).cast("bigint")
    for bound in REVIEW_BANDS:
        band = F.when(reviews >= bound, F.lit(bound).cast("bigint")).otherwise(band)
    return band


def price_by_review_band_for(listings: DataFrame) -> DataFrame:
    """Per market and review band: rows, mean price and mean free days."""
    return (
        listings.where(F.col("id").isNotNull() & F.col("number_of_reviews").isNotNull())
        .groupBy("market", review_band(F.col("number_of_reviews")).alias("min_reviews"))
        .agg(
            F.count(F.lit(1)).alias("listing_rows"),
            F.avg("price").alias("avg_price"),
            F.avg("availability_365").alias("avg_availability"),
        )
    )


def supply_vs_inventory_for(calendar: DataFrame, inventory_index: DataFrame) -> DataFrame:
    """Per market and month: distinct listings with calendar rows and available
    listing-days, beside the mean for-sale inventory of that month."""
    supply = (
        calendar.where(F.col("listing_id").isNotNull())
        .groupBy("market", month_start("date").alias("month_start"))
        .agg(
            F.count_distinct("listing_id").alias("active_listings"),
            F.count_if(F.col("available") == F.lit(True)).alias("available_days"),
        )
    )
    homes = (
        market_long(inventory_index, "inventory")
        .groupBy("market", month_start("date").alias("month_start"))
        .agg(F.avg("inventory").alias("avg_inventory"))
    )
    return supply.join(homes, ["market", "month_start"], "inner").select(
        "market",
        "month_start",
        "active_listings",
        "available_days",
        "avg_inventory",
        ratio(F.col("active_listings"), F.col("avg_inventory")).alias("listings_per_home_for_sale"),
    )


def price_dispersion_for(listings: DataFrame) -> DataFrame:
    """Per neighbourhood with two or more priced rows: rows, mean, sample
    standard deviation and coefficient of variation of price."""
    return (
        listings.where(F.col("price").isNotNull())
        .groupBy("market", "neighbourhood")
        .agg(
            F.count(F.lit(1)).alias("priced_rows"),
            F.avg("price").alias("avg_price"),
            F.stddev_samp(F.col("price").cast("double")).alias("stddev_price"),
        )
        .where(F.col("priced_rows") >= 2)
        .select(
            "market",
            "neighbourhood",
            "priced_rows",
            "avg_price",
            "stddev_price",
            ratio(F.col("stddev_price"), F.col("avg_price")).alias("variation"),
        )
    )


def host_price_spread_for(listings: DataFrame) -> DataFrame:
    """Hosts pricing listings in two or more markets: their cheapest and dearest
    market by mean price, and the spread between the two means."""
    per_market = (
        listings.where(F.col("id").isNotNull() & F.col("price").isNotNull())
        .groupBy("host_id", "market")
        .agg(F.avg("price").alias("avg_price"))
    )
    return (
        per_market.groupBy("host_id")
        .agg(
            F.count(F.lit(1)).alias("market_count"),
            F.min_by("market", F.struct("avg_price", "market")).alias("cheapest_market"),
            F.min("avg_price").alias("cheapest_avg_price"),
            F.max_by("market", F.struct("avg_price", F.col("market"))).alias("dearest_market"),
            F.max("avg_price").alias("dearest_avg_price"),
        )
        .where(F.col("market_count") >= 2)
        .select(
            "host_id",
            "market_count",
            "cheapest_market",
            "cheapest_avg_price",
            "dearest_market",
            "dearest_avg_price",
            (F.col("dearest_avg_price") - F.col("cheapest_avg_price")).alias("spread"),
        )
    )


def _listings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "listings")


def _calendar(spark: SparkSession, root: str) -> DataFrame:
    return stage_calendar(read_table(spark, root, "listing_calendar"))


def monthly_unavailability_by_market(spark: SparkSession, root: str) -> DataFrame:
    return monthly_unavailability_for(_calendar(spark, root))


def monthly_nightly_price_by_market(spark: SparkSession, root: str) -> DataFrame:
    return monthly_nightly_price_for(_calendar(spark, root))


def short_vs_long_term_by_month(spark: SparkSession, root: str) -> DataFrame:
    return short_vs_long_term_for(_calendar(spark, root), read_table(spark, root, "rent_index"))


def price_availability_correlation(spark: SparkSession, root: str) -> DataFrame:
    return pearson_by_market(_listings(spark, root), "price", "availability_365")


def review_price_correlation(spark: SparkSession, root: str) -> DataFrame:
    return pearson_by_market(_listings(spark, root), "price", "number_of_reviews")


def host_multi_market_portfolio(spark: SparkSession, root: str) -> DataFrame:
    return host_portfolio_for(_listings(spark, root))


def neighbourhood_profile(spark: SparkSession, root: str) -> DataFrame:
    return neighbourhood_profile_for(_listings(spark, root))


def room_type_mix(spark: SparkSession, root: str) -> DataFrame:
    return room_type_mix_for(_listings(spark, root))


def availability_profile(spark: SparkSession, root: str) -> DataFrame:
    return availability_profile_for(_listings(spark, root))


def weekend_price_premium(spark: SparkSession, root: str) -> DataFrame:
    return weekend_premium_for(_calendar(spark, root))


def review_activity_by_month(spark: SparkSession, root: str) -> DataFrame:
    return review_activity_for(read_table(spark, root, "listing_reviews"))


def top_hosts_by_market(spark: SparkSession, root: str) -> DataFrame:
    return top_hosts_for(_listings(spark, root))


PRICE_SQL = "TRY_CAST(replace(replace(price, '$', ''), ',', '') AS DOUBLE)"
FLAG_SQL = "CASE available WHEN 't' THEN TRUE WHEN 'f' THEN FALSE END"

MONTHLY_UNAVAILABILITY_SQL = f"""
SELECT market, CAST(date_trunc('month', date) AS DATE) AS month_start, count(*) AS listing_days,
       CAST(count(*) FILTER (WHERE available = FALSE) AS BIGINT) AS unavailable_days,
       100 * count(*) FILTER (WHERE available = FALSE) / count(*) AS unavailable_pct
FROM (SELECT DISTINCT market, listing_id, date, {FLAG_SQL} AS available
      FROM listing_calendar WHERE listing_id IS NOT NULL) d
GROUP BY 1, 2
"""

MONTHLY_NIGHTLY_PRICE_SQL = f"""
SELECT market, CAST(date_trunc('month', date) AS DATE) AS month_start, count(*) AS priced_days,
       avg(p) AS avg_price, min(p) AS min_price, max(p) AS max_price
FROM (SELECT market, date, {PRICE_SQL} AS p FROM listing_calendar) c WHERE p IS NOT NULL
GROUP BY 1, 2
"""

SHORT_VS_LONG_TERM_SQL = f"""
WITH nightly AS (SELECT market, CAST(month(date) AS BIGINT) AS month, avg({PRICE_SQL}) AS avg_nightly_price
                 FROM listing_calendar GROUP BY 1, 2),
rent AS (SELECT market, CAST(month(date) AS BIGINT) AS month, avg(v) AS avg_monthly_rent FROM (
           SELECT date, 'Austin' AS market, austin AS v FROM rent_index
           UNION ALL SELECT date, 'Boston', boston FROM rent_index
           UNION ALL SELECT date, 'LA', la FROM rent_index) r GROUP BY 1, 2)
SELECT n.market, n.month, avg_nightly_price, avg_monthly_rent,
       CASE WHEN avg_monthly_rent = 0 THEN NULL ELSE avg_nightly_price / avg_monthly_rent END AS nightly_to_rent_ratio
FROM nightly n JOIN rent r ON n.market = r.market AND n.month = r.month
"""


def _corr_sql(y: str) -> str:
    return f"""
SELECT market, count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_pop(price) > 0 AND var_pop({y}) > 0 THEN corr(price, {y}) END AS correlation
FROM listings WHERE price IS NOT NULL AND {y} IS NOT NULL GROUP BY market
"""


PRICE_AVAILABILITY_CORRELATION_SQL = _corr_sql("availability_365")
REVIEW_PRICE_CORRELATION_SQL = _corr_sql("number_of_reviews")

HOST_MULTI_MARKET_PORTFOLIO_SQL = """
SELECT host_id, count(DISTINCT market) AS market_count, count(DISTINCT id) AS listing_count,
       list_sort(list(DISTINCT market)) AS markets
FROM listings WHERE id IS NOT NULL GROUP BY host_id HAVING count(DISTINCT market) >= 2
"""

NEIGHBOURHOOD_PROFILE_SQL = """
SELECT market, neighbourhood, count(*) AS listing_rows, count(DISTINCT id) AS distinct_listings,
       avg(price) AS avg_price,
       100 * count(*) FILTER (WHERE room_type = 'Entire home/apt') / count(*) AS entire_home_pct,
       avg(availability_365) AS avg_availability
FROM listings WHERE id IS NOT NULL GROUP BY market, neighbourhood
"""

ROOM_TYPE_MIX_SQL = """
SELECT t.market, t.room_type, count(DISTINCT t.id) AS listings,
       100 * count(DISTINCT t.id) / (SELECT count(DISTINCT id) FROM listings m WHERE m.market = t.market AND m.id IS NOT NULL) AS pct
FROM listings t WHERE t.id IS NOT NULL GROUP BY t.market, t.room_type
"""

AVAILABILITY_PROFILE_SQL = """
SELECT market, CAST(least(floor(availability_365 / 30), 12) AS BIGINT) AS bucket, count(*) AS listing_rows,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY market) AS pct
FROM listings WHERE id IS NOT NULL AND availability_365 IS NOT NULL GROUP BY 1, 2
"""

WEEKEND_PRICE_PREMIUM_SQL = f"""
WITH c AS (SELECT market, dayofweek(date) IN (5, 6) AS weekend, {PRICE_SQL} AS p FROM listing_calendar),
m AS (SELECT market, avg(p) FILTER (WHERE weekend) AS weekend_avg, avg(p) FILTER (WHERE NOT weekend) AS weekday_avg
      FROM c WHERE p IS NOT NULL GROUP BY market)
SELECT market, weekend_avg, weekday_avg,
       CASE WHEN weekday_avg = 0 THEN NULL ELSE 100 * (weekend_avg - weekday_avg) / weekday_avg END AS premium_pct
FROM m
"""

REVIEW_ACTIVITY_SQL = """
SELECT market, CAST(date_trunc('month', date) AS DATE) AS month_start, count(*) AS review_rows,
       count(DISTINCT listing_id) AS reviewed_listings
FROM listing_reviews GROUP BY 1, 2
"""

TOP_HOSTS_SQL = """
SELECT market, rank, host_id, listings FROM (
  SELECT market, CAST(row_number() OVER (PARTITION BY market ORDER BY listings DESC, host_id ASC NULLS LAST) AS BIGINT) AS rank,
         host_id, listings
  FROM (SELECT market, host_id, count(DISTINCT id) AS listings FROM listings GROUP BY market, host_id) h) r
WHERE rank <= 10
"""


def host_policy_by_market(spark: SparkSession, root: str) -> DataFrame:
    return host_policy_for(_listings(spark, root))


def price_by_review_band(spark: SparkSession, root: str) -> DataFrame:
    return price_by_review_band_for(_listings(spark, root))


def market_supply_vs_inventory(spark: SparkSession, root: str) -> DataFrame:
    return supply_vs_inventory_for(_calendar(spark, root), read_table(spark, root, "inventory_index"))


def neighbourhood_price_dispersion(spark: SparkSession, root: str) -> DataFrame:
    return price_dispersion_for(_listings(spark, root))


HOST_POLICY_SQL = """
WITH h AS (SELECT market, host_id, count(DISTINCT id) AS ids FROM listings WHERE id IS NOT NULL GROUP BY 1, 2)
SELECT l.market, count(*) AS listing_rows, avg(l.minimum_nights) AS avg_minimum_nights,
       100 * count(*) FILTER (WHERE l.minimum_nights >= 30) / count(*) AS long_stay_pct,
       100 * count(*) FILTER (WHERE h.ids >= 2) / count(*) AS multi_listing_host_pct
FROM listings l JOIN h ON h.market = l.market AND h.host_id IS NOT DISTINCT FROM l.host_id
WHERE l.id IS NOT NULL GROUP BY l.market
"""

PRICE_BY_REVIEW_BAND_SQL = """
SELECT market, CAST(CASE WHEN number_of_reviews >= 100 THEN 100 WHEN number_of_reviews >= 50 THEN 50
            WHEN number_of_reviews >= 10 THEN 10 WHEN number_of_reviews >= 1 THEN 1
            WHEN number_of_reviews >= 0 THEN 0 END AS BIGINT) AS min_reviews,
       count(*) AS listing_rows, avg(price) AS avg_price, avg(availability_365) AS avg_availability
FROM listings WHERE id IS NOT NULL AND number_of_reviews IS NOT NULL GROUP BY 1, 2
"""

MARKET_SUPPLY_VS_INVENTORY_SQL = """
WITH supply AS (
  SELECT market, CAST(date_trunc('month', date) AS DATE) AS month_start, count(DISTINCT listing_id) AS active_listings,
         count(*) FILTER (WHERE available = 't') AS available_days
  FROM listing_calendar WHERE listing_id IS NOT NULL GROUP BY 1, 2),
homes AS (
  SELECT market, CAST(date_trunc('month', date) AS DATE) AS month_start, avg(v) AS avg_inventory FROM (
    SELECT date, 'Austin' AS market, austin AS v FROM inventory_index
    UNION ALL SELECT date, 'Boston', boston FROM inventory_index
    UNION ALL SELECT date, 'LA', la FROM inventory_index) x GROUP BY 1, 2)
SELECT s.market, s.month_start, s.active_listings, s.available_days, h.avg_inventory,
       CASE WHEN h.avg_inventory = 0 THEN NULL ELSE s.active_listings / h.avg_inventory END AS listings_per_home_for_sale
FROM supply s JOIN homes h ON s.market = h.market AND s.month_start = h.month_start
"""

NEIGHBOURHOOD_PRICE_DISPERSION_SQL = """
SELECT market, neighbourhood, count(*) AS priced_rows, avg(price) AS avg_price, stddev_samp(price) AS stddev_price,
       CASE WHEN avg(price) = 0 THEN NULL ELSE stddev_samp(price) / avg(price) END AS variation
FROM listings WHERE price IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 2
"""


def host_portfolio_price_spread(spark: SparkSession, root: str) -> DataFrame:
    return host_price_spread_for(_listings(spark, root))


HOST_PORTFOLIO_PRICE_SPREAD_SQL = """
WITH m AS (SELECT host_id, market, avg(price) AS avg_price FROM listings
           WHERE id IS NOT NULL AND price IS NOT NULL GROUP BY host_id, market)
SELECT host_id, count(*) AS market_count,
       arg_min(market, (avg_price, market)) AS cheapest_market, min(avg_price) AS cheapest_avg_price,
       arg_max(market, (avg_price, market)) AS dearest_market, max(avg_price) AS dearest_avg_price,
       max(avg_price) - min(avg_price) AS spread
FROM m GROUP BY host_id HAVING count(*) >= 2
"""
