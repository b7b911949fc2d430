"""How listings behave over time: stay limits, free spells, cohorts, income, reviews and the market panel by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.functions import month_start, ratio
from staylens.operators.months import day_set, each_day, month, spread
from staylens.operators.reshape import market_long
from staylens.plans.market import monthly_unavailability_for
from staylens.sources.sinks import Layout, output_root, save_table
from staylens.sources.staging import stage_calendar
from staylens.sources.tables import read_table

LISTING = ("market", "listing_id")


def stay_limit_changes(calendar: DataFrame) -> DataFrame:
    """Dates on which a listing's maximum stays differ from those of its date before."""
    months = (
        calendar.where("listing_id IS NOT NULL AND maximum_nights IS NOT NULL")
        .groupBy(*LISTING, "maximum_nights", month())
        .agg(day_set().alias("days"))
    )
    limits = (
        each_day(spread(months, *LISTING), "days")
        .groupBy(*LISTING, "date")
        .agg(F.array_sort(F.collect_set("maximum_nights")).alias("limits_after"))
    )
    by_date = Window.partitionBy(*LISTING).orderBy("date")
    return (
        limits.withColumn("limits_before", F.lag("limits_after").over(by_date))
        .where("limits_before <> limits_after")
        .select(*LISTING, F.col("date").alias("change_date"), "limits_before", "limits_after")
    )


def vacancy_spells_for(calendar: DataFrame) -> DataFrame:
    """Unbroken runs of free dates, and whether a stay of the least length allowed fits in one."""
    free = (
        calendar.where("listing_id IS NOT NULL AND available = 't'")
        .groupBy(*LISTING, "date")
        .agg(F.min(F.coalesce("minimum_nights", F.lit(1))).alias("least_stay"))
    )
    day = F.unix_date("date")
    run = (day - F.row_number().over(Window.partitionBy(*LISTING).orderBy("date"))).alias("run")
    spells = free.select(*LISTING, "date", (day + F.col("least_stay")).alias("leaves"), run).groupBy(*LISTING, "run")
    return spells.agg(
        F.min("date").alias("first_night"),
        F.max("date").alias("last_night"),
        F.count(F.lit(1)).alias("nights"),
        (F.min("leaves") <= F.unix_date(F.max("date")) + 1).alias("bookable"),
    ).drop("run")


def cohort_retention(reviews: DataFrame) -> DataFrame:
    """Of the listings first reviewed in a year, the share reviewed in each year since."""
    years = reviews.where("listing_id IS NOT NULL").select(*LISTING, F.year("date").cast("bigint").alias("year")).distinct()
    first = F.min("year").over(Window.partitionBy(*LISTING)).alias("cohort_year")
    active = years.select("market", "year", first).groupBy("market", "cohort_year", "year")
    active = active.agg(F.count(F.lit(1)).alias("active_listings"))
    # All listings of a cohort are active in its first year, which is also its greatest count.
    size = F.max("active_listings").over(Window.partitionBy("market", "cohort_year")).alias("cohort_listings")
    return active.select("market", "cohort_year", "year", size, "active_listings").withColumn(
        "retention_pct", 100 * F.col("active_listings") / F.col("cohort_listings")
    )


def income_comparison(calendar: DataFrame, rent: DataFrame) -> DataFrame:
    """Per listing, what its taken nights earned beside a lease at the market's rent over the same dates.

    Several units on one date count as one average unit. Monthly rents are
    spread over the days of their month; dates without one are left out.
    """
    month = month_start("date").alias("month_start")
    let = F.when(~F.col("available"), F.col("price")).otherwise(0.0)
    nights = (
        calendar.where("listing_id IS NOT NULL AND price IS NOT NULL").groupBy(*LISTING, "date").agg(F.avg(let).alias("income"))
    )
    monthly = market_long(rent, "v").groupBy("market", month).agg(F.avg("v").alias("rent")).where("rent IS NOT NULL")
    daily = monthly.select("market", "month_start", (F.col("rent") / F.day(F.last_day("month_start"))).alias("rent"))
    totals = (
        nights.withColumn("month_start", month)
        .join(daily, ["market", "month_start"])
        .groupBy(*LISTING)
        .agg(
            F.count(F.lit(1)).alias("days"),
            F.sum("income").alias("short_let_income"),
            F.sum("rent").alias("lease_income"),
        )
    )
    return totals.withColumn("income_ratio", ratio("short_let_income", "lease_income"))


def review_lags(calendar: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per market and month, how many days after a listing's last taken night its reviews arrive.

    A review counts if the calendar covers every date since that night. Each
    calendar date therefore carries the last taken night of its unbroken run,
    and a review is joined to the date before it.
    """
    months = (
        calendar.where("listing_id IS NOT NULL")
        .groupBy(*LISTING, month())
        .agg(day_set().alias("days"), day_set(F.col("available") == "f").alias("taken"))
    )
    days = each_day(spread(months, *LISTING), "days", "taken")
    by_date = Window.partitionBy(*LISTING).orderBy("date")
    runs = days.withColumn("run", F.unix_date("date") - F.row_number().over(by_date))
    last = F.max(F.when(F.col("taken"), F.struct("date", "run"))).over(by_date).alias("last")
    nights = (
        runs.select(*LISTING, "date", "run", last)
        .where("last.run = run")
        .select(*LISTING, F.date_add("date", 1).alias("date"), F.col("last.date").alias("night"))
    )
    counted = reviews.where("listing_id IS NOT NULL").groupBy(*LISTING, "date").agg(F.count(F.lit(1)).alias("n"))
    lags = (
        counted.join(nights, [*LISTING, "date"])
        .groupBy("market", month_start("date").alias("month_start"), F.date_diff("date", "night").alias("lag"))
        .agg(F.sum("n").alias("n"))
    )
    return lags.groupBy("market", "month_start").agg(
        F.sum("n").alias("reviews"),
        (F.sum(F.col("lag") * F.col("n")) / F.sum("n")).alias("avg_lag_days"),
        F.percentile("lag", 0.5, F.col("n")).alias("median_lag_days"),
    )


PANEL = ("avg_nightly_price", "unavailable_pct", "reviews", "monthly_rent", "home_value", "inventory")


def prices_at_reviews(calendar: DataFrame, reviews: DataFrame) -> DataFrame:
    """Each day on which a listing was reviewed, with its latest known nightly price until then.

    Reviews and prices first shrink to one row for each listing and date, so
    that the window runs over a listing's days, however many rows they have.
    Nights after the last review of all are nobody's latest, so they stay out.
    """
    nothing = F.lit(None).cast("double")
    in_time = F.coalesce(F.col("date") <= reviews.agg(F.max("date")).scalar(), F.lit(True))
    priced = calendar.where(in_time & F.col("price").isNotNull()).select(*LISTING, "date", "price", F.lit(0).alias("review"))
    reviewed = reviews.select(*LISTING, "date", nothing.alias("price"), F.lit(1).alias("review"))
    days = (
        priced.unionByName(reviewed)
        .where("listing_id IS NOT NULL")
        .groupBy(*LISTING, "date")
        .agg(F.sum("review").alias("reviews"), F.avg("price").alias("price"))
    )
    known = F.when(F.col("price").isNotNull(), F.struct("date", "price"))
    latest = F.last(known, ignorenulls=True).over(Window.partitionBy(*LISTING).orderBy("date")).alias("latest")
    return (
        days.select(*LISTING, "date", "reviews", latest)
        .where("reviews > 0")
        .select(
            *LISTING,
            F.col("date").alias("review_date"),
            "reviews",
            F.col("latest.date").alias("price_date"),
            F.col("latest.price").alias("price"),
        )
    )


def week_costs(calendar: DataFrame, nights: int = 7) -> DataFrame:
    """What a stay of so many nights costs, for every market and date on which a listing can take one.

    Units of a listing that are free on one date count as one, at the lowest
    price; a stay may change between them.
    """
    free = F.col("available")
    fits = (F.coalesce("minimum_nights", F.lit(nights)) <= nights) & (F.coalesce("maximum_nights", F.lit(nights)) >= nights)
    days = (
        calendar.where(free & F.col("listing_id").isNotNull())
        .groupBy(*LISTING, "date")
        .agg(F.min("price").alias("price"), F.bool_or(fits).alias("arrive"))
        .where("price IS NOT NULL")
    )
    stay = Window.partitionBy(*LISTING).orderBy(F.unix_date("date")).rangeBetween(0, nights - 1)
    totals = days.select("market", "date", "arrive", F.sum("price").over(stay).alias("total"), F.count("price").over(stay).alias("n"))
    return (
        totals.where(F.col("arrive") & (F.col("n") == nights))
        .groupBy("market", F.col("date").alias("arrival_date"))
        .agg(
            F.count(F.lit(1)).alias("listings"),
            F.min("total").alias("cheapest_total"),
            F.median("total").alias("median_total"),
        )
    )


def market_month_panel_for(
    calendar: DataFrame, reviews: DataFrame, rent: DataFrame, home_value: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Short-term and long-term measures side by side, per market and month that any source covers."""
    month = month_start("date").alias("month_start")

    def mean(rows: DataFrame, column: str, name: str) -> DataFrame:
        return rows.groupBy("market", month).agg(F.avg(column).alias(name))

    measures = [
        mean(calendar, "price", "avg_nightly_price"),
        monthly_unavailability_for(calendar).select("market", "month_start", "unavailable_pct"),
        reviews.groupBy("market", month).agg(F.count(F.lit(1)).alias("reviews")),
        mean(market_long(rent, "v"), "v", "monthly_rent"),
        mean(market_long(home_value, "v"), "v", "home_value"),
        mean(market_long(inventory, "v"), "v", "inventory"),
    ]
    stacked = measures[0]
    for measure in measures[1:]:
        stacked = stacked.unionByName(measure, allowMissingColumns=True)
    panel = stacked.groupBy("market", "month_start").agg(*[F.max(c).alias(c) for c in PANEL])
    return panel.where(F.coalesce(*PANEL).isNotNull())


def listing_stay_limit_history(spark: SparkSession, root: str) -> DataFrame:
    return stay_limit_changes(read_table(spark, root, "listing_calendar"))


def vacancy_spells(spark: SparkSession, root: str) -> DataFrame:
    return vacancy_spells_for(read_table(spark, root, "listing_calendar"))


def listing_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return cohort_retention(read_table(spark, root, "listing_reviews"))


def short_let_vs_lease_income(spark: SparkSession, root: str) -> DataFrame:
    calendar = stage_calendar(read_table(spark, root, "listing_calendar"))
    return income_comparison(calendar, read_table(spark, root, "rent_index"))


def review_lag_after_stay(spark: SparkSession, root: str) -> DataFrame:
    return review_lags(read_table(spark, root, "listing_calendar"), read_table(spark, root, "listing_reviews"))


def price_at_review(spark: SparkSession, root: str) -> DataFrame:
    calendar = stage_calendar(read_table(spark, root, "listing_calendar"))
    return prices_at_reviews(calendar, read_table(spark, root, "listing_reviews"))


def week_stay_cost(spark: SparkSession, root: str) -> DataFrame:
    return week_costs(stage_calendar(read_table(spark, root, "listing_calendar")))


def market_month_panel(spark: SparkSession, root: str) -> DataFrame:
    """Write the panel as a mart table, in place of an earlier one, and return it."""
    layout = Layout(output_root(spark))
    series = (read_table(spark, root, f"{name}_index") for name in ("rent", "home_value", "inventory"))
    calendar = stage_calendar(read_table(spark, root, "listing_calendar"))
    panel = market_month_panel_for(calendar, read_table(spark, root, "listing_reviews"), *series)
    return spark.table(save_table(panel, layout, layout.mart, "market_month_panel"))


LISTING_STAY_LIMIT_HISTORY_SQL = """
WITH limits AS (SELECT market, listing_id, date, list_sort(list(DISTINCT maximum_nights)) AS l FROM listing_calendar
                WHERE listing_id IS NOT NULL AND maximum_nights IS NOT NULL GROUP BY ALL)
SELECT market, listing_id, date AS change_date, lag(l) OVER w AS limits_before, l AS limits_after
FROM limits WINDOW w AS (PARTITION BY market, listing_id ORDER BY date) QUALIFY lag(l) OVER w <> l
"""

VACANCY_SPELLS_SQL = """
WITH free AS (SELECT market, listing_id, date, min(coalesce(minimum_nights, 1)) AS least FROM listing_calendar
              WHERE listing_id IS NOT NULL AND available = 't' GROUP BY ALL),
     runs AS (SELECT *, date - CAST(row_number() OVER (PARTITION BY market, listing_id ORDER BY date) AS INT) AS run FROM free),
     ends AS (SELECT *, max(date) OVER (PARTITION BY market, listing_id, run) AS last_night FROM runs)
SELECT market, listing_id, min(date) AS first_night, last_night, count(*) AS nights,
       bool_or(least <= last_night - date + 1) AS bookable
FROM ends GROUP BY market, listing_id, run, last_night
"""

LISTING_COHORT_RETENTION_SQL = """
WITH cohorts AS (SELECT market, listing_id, min(year(date)) AS cohort_year FROM listing_reviews
                 WHERE listing_id IS NOT NULL GROUP BY ALL),
     sizes AS (SELECT market, cohort_year, count(*) AS cohort_listings FROM cohorts GROUP BY ALL),
     active AS (SELECT market, cohort_year, year(date) AS year, count(DISTINCT listing_id) AS active_listings
                FROM cohorts JOIN listing_reviews USING (market, listing_id) GROUP BY ALL)
SELECT market, cohort_year, year, cohort_listings, active_listings, 100 * active_listings / cohort_listings AS retention_pct
FROM active JOIN sizes USING (market, cohort_year)
"""

SHORT_LET_VS_LEASE_INCOME_SQL = """
WITH nights AS (
       SELECT market, listing_id, date, avg(CASE WHEN available = 'f' THEN p ELSE 0 END) AS income
       FROM (SELECT *, TRY_CAST(replace(replace(price, '$', ''), ',', '') AS DOUBLE) AS p FROM listing_calendar) c
       WHERE listing_id IS NOT NULL AND p IS NOT NULL GROUP BY ALL),
     rents AS (
       SELECT market, date_trunc('month', date) AS m, avg(rent) / day(last_day(any_value(date))) AS rent
       FROM (SELECT date, 'Austin' AS market, austin AS rent FROM rent_index
             UNION ALL SELECT date, 'Boston', boston FROM rent_index
             UNION ALL SELECT date, 'LA', la FROM rent_index) r
       WHERE rent IS NOT NULL GROUP BY ALL)
SELECT n.market, listing_id, count(*) AS days, sum(income) AS short_let_income, sum(rent) AS lease_income,
       CASE WHEN sum(rent) <> 0 THEN sum(income) / sum(rent) END AS income_ratio
FROM nights n JOIN rents r ON r.market = n.market AND r.m = date_trunc('month', n.date)
GROUP BY n.market, listing_id
"""

REVIEW_LAG_AFTER_STAY_SQL = """
WITH days AS (SELECT market, listing_id, date, bool_or(available = 'f') AS taken FROM listing_calendar
              WHERE listing_id IS NOT NULL GROUP BY ALL),
     numbered AS (SELECT *, row_number() OVER (PARTITION BY market, listing_id ORDER BY date) AS k FROM days),
     reviewed AS (SELECT r.market, r.listing_id, r.date, max(d.date) AS night
                  FROM listing_reviews r JOIN days d ON d.market = r.market AND d.listing_id = r.listing_id
                   AND d.taken AND d.date < r.date
                  GROUP BY r.market, r.listing_id, r.date),
     covered AS (SELECT v.* FROM reviewed v
                 JOIN numbered a ON a.market = v.market AND a.listing_id = v.listing_id AND a.date = v.night
                 JOIN numbered b ON b.market = v.market AND b.listing_id = v.listing_id AND b.date = v.date - 1
                 WHERE b.k - a.k = b.date - a.date)
SELECT market, CAST(date_trunc('month', date) AS DATE) AS month_start, count(*) AS reviews,
       avg(date - night) AS avg_lag_days, median(date - night) AS median_lag_days
FROM listing_reviews JOIN covered USING (market, listing_id, date) GROUP BY ALL
"""

PRICE_AT_REVIEW_SQL = """
WITH priced AS (SELECT market, listing_id, date AS price_date,
                       avg(TRY_CAST(replace(replace(price, '$', ''), ',', '') AS DOUBLE)) AS price
                FROM listing_calendar WHERE listing_id IS NOT NULL GROUP BY ALL HAVING price IS NOT NULL),
     reviewed AS (SELECT market, listing_id, date AS review_date, count(*) AS reviews
                  FROM listing_reviews WHERE listing_id IS NOT NULL GROUP BY ALL)
SELECT r.market, r.listing_id, review_date, reviews, price_date, price
FROM reviewed r ASOF LEFT JOIN priced p
  ON p.market = r.market AND p.listing_id = r.listing_id AND p.price_date <= r.review_date
"""

WEEK_STAY_COST_SQL = """
WITH free AS (SELECT *, TRY_CAST(replace(replace(price, '$', ''), ',', '') AS DOUBLE) AS p FROM listing_calendar
              WHERE listing_id IS NOT NULL AND available = 't'),
     nights AS (SELECT market, listing_id, date, min(p) AS p FROM free GROUP BY ALL HAVING min(p) IS NOT NULL),
     arrivals AS (SELECT DISTINCT market, listing_id, date FROM free
                  WHERE coalesce(minimum_nights, 7) <= 7 AND coalesce(maximum_nights, 7) >= 7),
     stays AS (SELECT a.market, a.listing_id, a.date, sum(p) AS total
               FROM arrivals a JOIN nights n ON n.market = a.market AND n.listing_id = a.listing_id
                AND n.date BETWEEN a.date AND a.date + 6
               GROUP BY ALL HAVING count(*) = 7)
SELECT market, date AS arrival_date, count(*) AS listings, min(total) AS cheapest_total, median(total) AS median_total
FROM stays GROUP BY ALL
"""
