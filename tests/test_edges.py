"""Edge cases on small hand-made tables, and operator laws on generated ones."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from staylens.operators.keys import missing_parent, not_in_parent
from staylens.operators.periods import consecutive_year_pairs
from staylens.plans.mart import long_rent
from staylens.plans.reports import occupancy_by_city
from staylens.plans.trends import yoy_inventory_for, yoy_rent_for

RENT = "date DATE, usa DOUBLE, austin DOUBLE, boston DOUBLE, la DOUBLE, city STRING"


def month_end(year, month=6):
    return dt.date(year, month, 30)


def test_gap_year_pairs_nothing_across_it(spark):
    # Made up for the test: rents for 2017, 2018 and 2020, with 2019 missing.
    rows = [(month_end(2017), None, 100.0, None, None, None), (month_end(2018), None, 110.0, None, None, None),
            (month_end(2020), None, 150.0, None, None, None)]
    out = yoy_rent_for(long_rent(spark.createDataFrame(rows, RENT))).where("city1 = 'Austin'").collect()
    assert [(r.year1, r.year2, r.percent_rent_increase) for r in out] == [(2017, 2018, 10.0)]


def test_null_index_value_keeps_its_row(spark):
    rows = [(month_end(2019), 1.0, 10.0, None, 30.0, None)]
    out = long_rent(spark.createDataFrame(rows, RENT)).collect()
    assert len(out) == 3 and sum(r.rental is None for r in out) == 1


def test_zero_base_gives_null_change(spark):
    inv = spark.createDataFrame([(month_end(2019), 0, "Boston"), (month_end(2020), 5, "Boston")],
                                "date DATE, inventory BIGINT, city STRING")
    [r] = yoy_inventory_for(inv).collect()
    assert r.percent_inventory_increase is None and (r.inventory1, r.inventory2) == (0.0, 5.0)


def test_fully_booked_city_is_absent_and_share_counts_listings(spark):
    merged = spark.createDataFrame([("A", 0), ("A", 0), ("A", 0), ("A", 9), ("B", 0), ("B", 0)],
                                   "city STRING, availability BIGINT")
    assert {r.city: r.occupy_rate for r in occupancy_by_city(merged).collect()} == {"A": 75.0}


def test_orphans_with_a_null_parent(spark):
    kids = spark.createDataFrame([(1,), (2,), (None,)], "k BIGINT")
    parents = spark.createDataFrame([(1,), (None,)], "k BIGINT")
    assert not_in_parent(kids, "k", parents, "k").count() == 0
    assert [r.k for r in missing_parent(kids, "k", parents, "k").collect()] == [2]
    assert [r.k for r in not_in_parent(kids, "k", parents.where("k IS NOT NULL"), "k").collect()] == [2]


SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(2000, 2010), st.one_of(st.none(), st.floats(0, 100))),
                min_size=1, max_size=25, unique_by=lambda t: (t[0], t[1])))
def test_year_pairs_match_python(spark, rows):
    df = spark.createDataFrame(rows, "k STRING, year BIGINT, value DOUBLE")
    got = sorted(tuple(r) for r in consecutive_year_pairs(df, "k").collect())
    have = {(k, y): v for k, y, v in rows}
    expected = sorted((k, y, y + 1, v, have[(k, y + 1)]) for (k, y), v in have.items() if (k, y + 1) in have)
    assert got == expected


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.integers(0, 6)), max_size=12), st.lists(st.one_of(st.none(), st.integers(0, 6)), max_size=8))
def test_not_in_follows_three_valued_logic(spark, kids, parents):
    k = spark.createDataFrame([(v,) for v in kids], "k BIGINT")
    p = spark.createDataFrame([(v,) for v in parents], "k BIGINT")
    got = sorted(r.k for r in not_in_parent(k, "k", p, "k").collect())
    if None in parents:
        expected = []
    else:
        expected = sorted(v for v in kids if v is not None and v not in parents)
    assert got == expected


def test_correlation_with_a_constant_column_is_null(spark):
    from staylens.plans.market import pearson_by_market

    for price, n in ((1, 98), (3, 490)):
        # Made up for the test: one price throughout, over several partitions.
        rows = spark.range(0, n, 1, 7).selectExpr("'Austin' AS market", f"{price}L AS price", "id AS free")
        assert [tuple(r) for r in pearson_by_market(rows, "price", "free").collect()] == [("Austin", n, None)]
    both = spark.range(0, 50, 1, 7).selectExpr("'Austin' AS market", "id AS price", "-2 * id AS free")
    [row] = pearson_by_market(both, "price", "free").collect()
    assert abs(row.correlation + 1) < 1e-12


def test_profile_of_rows_that_differ_by_date(spark):
    from staylens.plans.profile import column_profile, distinct_groups

    days = ["2021-01-01", "2021-01-31", "2021-01-31", "2021-02-01", None, None]
    rows = [(1, d) for d in days] + [(None, "2021-01-31"), (2, None)]
    df = spark.createDataFrame(rows, "listing_id BIGINT, date STRING").withColumn("date", F.to_date("date"))
    whole = column_profile(df).where("column_name = '*'").first()
    assert tuple(whole) == ("*", 8, 4, 6, False)
    assert distinct_groups(df).count() == 5, "one group for each listing and month"
    assert tuple(column_profile(df.limit(0)).where("column_name = '*'").first()) == ("*", 0, 0, 0, True)
