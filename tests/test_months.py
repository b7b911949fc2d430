"""Sets of days as bits, and the queries that shuffle a listing's months instead of its dates."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from staylens.operators.months import day_set, each_day, month
from staylens.plans import activity, mart
from staylens.streaming.jobs import calendar_look

CALENDAR = "market STRING, listing_id BIGINT, date DATE, available STRING, maximum_nights BIGINT"


@pytest.fixture
def year(spark):
    """Two years of nights of one listing, every third one taken."""
    days = [dt.date(2020, 1, 1) + dt.timedelta(days=i) for i in range(731)]
    return spark.createDataFrame([("LA", 1, d, "f" if i % 3 == 0 else "t", 30) for i, d in enumerate(days)], CALENDAR)


def shuffled_rows(df):
    """The rows that each shuffle of a finished query wrote."""
    df.collect()
    todo, found = [df._jdf.queryExecution().executedPlan()], []
    while todo:
        node = todo.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            todo.append(node.executedPlan())
        elif "QueryStage" in node.nodeName():
            todo.append(node.plan())
        else:
            if node.nodeName() == "Exchange":
                found.append(node.metrics().apply("shuffleRecordsWritten").value())
            todo += [node.children().apply(i) for i in range(node.children().size())]
    return found


def test_days_come_back(spark, year):
    rows = year.unionByName(year.limit(1).withColumn("date", F.lit(None).cast("date")))
    months = rows.groupBy("listing_id", month()).agg(day_set().alias("days"), day_set(F.col("available") == "f").alias("taken"))
    assert months.count() == 25
    got = {(r["date"], r["taken"]) for r in each_day(months, "days", "taken").collect()}
    assert got == {(r["date"], r["available"] == "f") for r in rows.collect()}


def test_a_look_has_a_row_for_each_month(year):
    assert calendar_look(year).count() == 24


def test_months_are_shuffled_not_dates(spark, year):
    reviews = spark.createDataFrame([("LA", 1, dt.date(2021, 5, 5))], "market STRING, listing_id BIGINT, date DATE")
    typed = year.withColumn("available", F.col("available") == "t")
    for df in (activity.stay_limit_changes(year), activity.review_lags(year, reviews), mart.calendar_days(typed)):
        assert 0 < max(shuffled_rows(df)) < 40  # a month may lie in two tasks


def test_nights_after_the_last_review_are_left_out(spark, year):
    reviews = spark.createDataFrame([("LA", 1, dt.date(2020, 1, 9))], "market STRING, listing_id BIGINT, date DATE")
    prices = activity.prices_at_reviews(year.withColumn("price", F.lit(80.0)), reviews)
    assert max(shuffled_rows(prices)) <= 10
    assert [(r["price_date"], r["price"]) for r in prices.collect()] == [(dt.date(2020, 1, 9), 80.0)]
