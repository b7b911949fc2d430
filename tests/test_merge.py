"""Merge rules on small hand-made rows, and laws on generated ones."""

import datetime as dt
import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from staylens.operators.merge import merge_hosts, merge_listings

APT = (
    "listing_id BIGINT, host_id BIGINT, name STRING, room_type STRING, city STRING, price BIGINT, "
    "minimum_nights BIGINT, maximum_nights BIGINT, availability_365 BIGINT, number_of_reviews BIGINT, "
    "last_review DATE, reviews_per_month DOUBLE"
)
HOSTS = "host_id BIGINT, host_name STRING, listings_count BIGINT"


def apt_rows(spark, tuples):
    """(price, min nights, max nights, availability, reviews, reviews per month) for one key."""
    rows = [(1, 7, "Loft", "Private room", "Austin", *t[:5], dt.date(2020, 1, 1), t[5]) for t in tuples]
    return spark.createDataFrame(rows, APT)


def merged_tuple(spark, tuples):
    [r] = merge_listings(apt_rows(spark, tuples)).collect()
    return (r.price, r.min_night, r.max_night, r.availability, r.number_of_reviews, r.reviews_per_month)


def test_sums_pass_a_year_and_means_skip_null(spark):
    got = merged_tuple(spark, [(100, 2, 30, 200, 5, 1.0), (200, 3, None, 200, 5, None)])
    assert got == (150.0, 2, 30, 400, 10, 1.0)


def test_stay_limit_seeds_show_through(spark):
    assert merged_tuple(spark, [(80, 400, None, 0, None, None)]) == (80.0, 365, 0, 0, 0, None)


def test_unpriced_row_adds_no_availability(spark):
    got = merged_tuple(spark, [(None, 1, 10, 50, 1, 0.5), (60, None, 20, 70, 2, 1.5)])
    assert got == (60.0, 1, 20, 70, 3, 1.0)


def test_no_price_gives_null_price(spark):
    assert merged_tuple(spark, [(None, 1, 5, 9, 0, None)]) == (None, 1, 5, 0, 0, None)


def test_null_availability_adds_zero(spark):
    assert merged_tuple(spark, [(50, 1, 5, None, 0, None)]) == (50.0, 1, 5, 0, 0, None)


def test_descriptive_columns_come_from_one_row(spark):
    # Made up for the test: one listing scraped twice with different descriptions.
    rows = [
        (1, 7, "B name", "Hotel room", "LA", 10, 1, 1, 1, 1, dt.date(2020, 1, 2), None),
        (1, 7, "A name", "Private room", "Los Angeles", 20, 1, 1, 1, 1, dt.date(2019, 1, 1), None),
    ]
    [r] = merge_listings(spark.createDataFrame(rows, APT)).collect()
    assert (r.name, r.room_type, r.city, r.last_review) in {(x[2], x[3], x[4], x[10]) for x in rows}


def test_null_key_is_a_key(spark):
    rows = [(1, None, "x", "y", "z", 10, 1, 1, 1, 1, None, None)] * 2
    out = merge_listings(spark.createDataFrame(rows, APT)).collect()
    assert len(out) == 1 and out[0].host_id is None and out[0].price == 10.0


def test_host_in_two_markets_counts_both(spark):
    # Made up for the test: host 7 with equal rows in two markets, host 8 without a count.
    rows = [(7, "Sam", 2), (7, "Sam", 2), (8, "Lee", None)]
    out = {r.host_id: r for r in merge_hosts(spark.createDataFrame(rows, HOSTS)).collect()}
    assert out[7].listings_count == 4 and out[7].host_name == "Sam"
    assert out[8].listings_count == 0


host_rows = st.lists(
    st.tuples(
        st.integers(1, 6),
        st.one_of(st.none(), st.sampled_from(["Ann", "Bo", "ann", "Émile", " Cy "])),
        st.one_of(st.none(), st.integers(0, 50)),
    ),
    min_size=1,
    max_size=40,
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=host_rows, seed=st.integers(0, 1000))
def test_host_merge_laws(spark, rows, seed):
    shuffled = list(rows)
    random.Random(seed).shuffle(shuffled)
    a = merge_hosts(spark.createDataFrame(rows, HOSTS).repartition(1)).collect()
    b = merge_hosts(spark.createDataFrame(shuffled, HOSTS).repartition(3)).collect()
    assert sorted(a) == sorted(b)
    assert len({r.host_id for r in a}) == len(a)
    assert sum(r.listings_count for r in a) == sum(c for _, _, c in rows if c is not None)
    names = {}
    for h, n, _ in rows:
        names.setdefault(h, set()).add(n)
    for r in a:
        assert r.host_name in names[r.host_id]


apt_rows_strategy = st.lists(
    st.tuples(
        st.integers(1, 4),
        st.integers(1, 2),
        st.sampled_from(["a", "b", None]),
        st.one_of(st.none(), st.integers(0, 500)),
        st.one_of(st.none(), st.integers(1, 1200)),
        st.one_of(st.none(), st.integers(1, 1200)),
        st.one_of(st.none(), st.integers(0, 365)),
        st.one_of(st.none(), st.integers(0, 99)),
        st.one_of(st.none(), st.sampled_from([0.25, 0.5, 1.0, 2.75])),
    ),
    min_size=1,
    max_size=40,
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=apt_rows_strategy, seed=st.integers(0, 1000))
def test_listing_merge_matches_row_by_row_fold(spark, rows, seed):
    full = [(lid, hid, n, "Private room", "Austin", p, mn, mx, av, nr, None, rpm) for lid, hid, n, p, mn, mx, av, nr, rpm in rows]
    shuffled = list(full)
    random.Random(seed).shuffle(shuffled)
    got = merge_listings(spark.createDataFrame(shuffled, APT).repartition(3)).collect()
    groups = {}
    for r in full:
        groups.setdefault((r[1], r[0]), []).append(r)
    assert len(got) == len(groups)
    for g in got:
        members = groups[(g.host_id, g.listing_id)]
        prices = [m[5] for m in members if m[5] is not None]
        rpm = [m[11] for m in members if m[11] is not None]
        assert g.price == (sum(prices) / len(prices) if prices else None)
        assert g.min_night == min([m[6] for m in members if m[6] is not None] + [365])
        assert g.max_night == max([m[7] for m in members if m[7] is not None] + [0])
        assert g.availability == sum((m[8] or 0) for m in members if m[5] is not None)
        assert g.number_of_reviews == sum(m[9] for m in members if m[9] is not None)
        assert g.reviews_per_month == (sum(rpm) / len(rpm) if rpm else None)
        assert g.name in {m[2] for m in members}


def fold_listings(rows):
    """The merge rules applied to collected rows, one key at a time, in plain Python."""
    groups = {}
    for r in rows:
        groups.setdefault((r.host_id, r.listing_id), []).append(r)
    out = {}
    for key, members in groups.items():
        prices = [m.price for m in members if m.price is not None]
        rpm = [m.reviews_per_month for m in members if m.reviews_per_month is not None]
        out[key] = (
            sum(prices) / len(prices) if prices else None,
            min([m.minimum_nights for m in members if m.minimum_nights is not None] + [365]),
            max([m.maximum_nights for m in members if m.maximum_nights is not None] + [0]),
            sum((m.availability_365 or 0) for m in members if m.price is not None),
            sum(m.number_of_reviews for m in members if m.number_of_reviews is not None),
            sum(rpm) / len(rpm) if rpm else None,
            {(m.name, m.room_type, m.city, m.last_review) for m in members},
        )
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_listing_merge_on_real_rows_matches_the_fold(spark, scale):
    from staylens.plans.mart import model_apartment
    from tests.conftest import data_dir

    apartment = model_apartment(spark, data_dir(scale))
    expected = fold_listings(apartment.collect())
    got = merge_listings(apartment).collect()
    assert len(got) == len(expected)
    for g in got:
        price, low, high, avail, reviews, rpm, described = expected[(g.host_id, g.listing_id)]
        assert (g.min_night, g.max_night, g.availability, g.number_of_reviews) == (low, high, avail, reviews)
        assert (g.price is None and price is None) or abs(g.price - price) < 1e-9
        assert (g.reviews_per_month is None and rpm is None) or abs(g.reviews_per_month - rpm) < 1e-9
        assert (g.name, g.room_type, g.city, g.last_review) in described


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_host_merge_on_real_rows_matches_the_fold(spark, scale):
    from staylens.plans.mart import model_host
    from tests.conftest import data_dir

    hosts = model_host(spark, data_dir(scale))
    rows = hosts.collect()
    got = {r.host_id: r for r in merge_hosts(hosts).collect()}
    totals, names = {}, {}
    for h, n, c in rows:
        totals[h] = totals.get(h, 0) + (c or 0)
        names.setdefault(h, set()).add(n)
    assert {h: r.listings_count for h, r in got.items()} == totals
    assert all(r.host_name in names[h] for h, r in got.items())
