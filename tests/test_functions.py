"""Column expressions on hand-made edge values."""

import datetime as dt

import pytest

from staylens.functions import is_weekend, listing_flag, money, percent_change, ratio, title_key
from staylens.plans.quality import calendar_failures


def one(spark, expr, value, ddl):
    return spark.createDataFrame([(value,)], f"v {ddl}").select(expr.alias("out")).first().out


@pytest.mark.parametrize(
    "text,number",
    [("$1,085.00", 1085.0), ("$85.50", 85.5), ("12", 12.0), ("", None), ("$", None), ("free", None), (None, None),
     ("$1,234,567.89", 1234567.89)],
)
def test_money(spark, text, number):
    assert one(spark, money("v"), text, "STRING") == number


@pytest.mark.parametrize("text,flag", [("t", True), ("f", False), ("T", None), ("true", None), ("", None), (None, None)])
def test_listing_flag(spark, text, flag):
    assert one(spark, listing_flag("v"), text, "STRING") is flag


def test_percent_change_and_ratio_are_null_on_zero(spark):
    df = spark.createDataFrame([(0.0, 5.0), (100.0, 110.0), (None, 1.0)], "old DOUBLE, new DOUBLE")
    got = [tuple(r) for r in df.select(percent_change("old", "new"), ratio("new", "old")).collect()]
    assert got[0] == (None, None)
    assert got[1][0] == pytest.approx(10.0) and got[1][1] == pytest.approx(1.1)
    assert got[2] == (None, None)


def test_weekend_is_friday_and_saturday(spark):
    days = [dt.date(2021, 1, d) for d in range(1, 8)]  # 1 January 2021 was a Friday
    df = spark.createDataFrame([(d,) for d in days], "d DATE")
    assert [r[0] for r in df.select(is_weekend("d")).collect()] == [True, True, False, False, False, False, False]


def test_title_key_trims_and_folds_fully(spark):
    # Made up for the test: titles that match only under full case folding.
    df = spark.createDataFrame([("  Straße View\t",), ("STRASSE VIEW",), (None,)], "v STRING")
    got = [r[0] for r in df.select(title_key("v")).collect()]
    assert got == ["strasse view", "strasse view", None]


def test_quarantine_tags_the_first_failed_check(spark):
    # Made up for the test: one calendar row per check, in check order, plus a clean one.
    rows = [
        (None, dt.date(2021, 1, 1), "x", None, "Austin"),
        (1, dt.date(2021, 1, 1), "x", None, "Austin"),
        (1, dt.date(2021, 1, 1), "t", None, "Austin"),
        (1, dt.date(2021, 1, 1), "t", "$1,08.00", "Austin"),
        (1, dt.date(2021, 1, 1), "t", "$1,085.00\n", "Austin"),
        (1, dt.date(2021, 1, 1), "t", "1085.00", "Austin"),
        (1, dt.date(2020, 6, 1), "f", "$1085.00", "Austin"),
        (1, dt.date(2021, 1, 1), "f", "$1,085.00", "Austin"),
    ]
    df = spark.createDataFrame(rows, "listing_id BIGINT, date DATE, available STRING, price STRING, market STRING")
    got = [r.reason for r in calendar_failures(df).collect()]
    assert got == ["null_listing_id", "bad_available", "null_price", "bad_price", "bad_price", "bad_price", "stale_date"]


def test_money_reads_plain_decimal_numbers_only(spark):
    # Made up for the test: money text and text that only looks like a number.
    texts = ["$1,085.00", "12.5", ".5", "7.", "", None, "12d", "NaN", "Infinity", "-$5.00", "1e3", "+4", "0x10", "."]
    rows = spark.createDataFrame([(t,) for t in texts], "t STRING").select(money("t").alias("v")).collect()
    assert [r.v for r in rows] == [1085.0, 12.5, 0.5, 7.0] + [None] * 10
