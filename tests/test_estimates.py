"""Approximate queries within their stated bounds; entity components against a
brute-force union-find; the price model against a mean-only guess on held-out rows."""

import math
import statistics
from collections import defaultdict

import pytest

from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.sql import functions as F

from staylens.plans import approx, entities, pricing
from staylens.sources.staging import stage_calendar
from staylens.sources.tables import read_table
from tests.conftest import data_dir


def within_rank_error(values, q, reported, rel=0.01):
    values = sorted(values)
    n = len(values)
    target, slack = math.ceil(q * n), math.ceil(rel * n)
    positions = [i + 1 for i, v in enumerate(values) if v == reported]
    return any(abs(p - target) <= slack for p in positions)


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_listing_price_quantiles_within_one_percent_of_rank(spark, scale):
    listings = read_table(spark, data_dir(scale), "listings")
    groups = defaultdict(list)
    for r in listings.where("price IS NOT NULL").select("market", "room_type", "price").collect():
        groups[(r.market, r.room_type)].append(r.price)
    out = approx.price_quantiles_for(listings).collect()
    assert len(out) == len(groups)
    for r in out:
        values = groups[(r.market, r.room_type)]
        assert r.n == len(values)
        for q, v in zip(approx.QUARTILES, (r.p25, r.p50, r.p75, r.p90)):
            assert within_rank_error(values, q, v), (r, q)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_calendar_median_within_one_percent_of_rank(spark, scale):
    cal = stage_calendar(read_table(spark, data_dir(scale), "listing_calendar"))
    groups = defaultdict(list)
    for r in cal.where("price IS NOT NULL").select("market", F.trunc("date", "month").alias("m"), "price").collect():
        groups[(r.market, r.m)].append(r.price)
    out = approx.calendar_median_for(cal).collect()
    assert len(out) == len(groups)
    for r in out:
        assert r.n == len(groups[(r.market, r.month_start)])
        assert within_rank_error(groups[(r.market, r.month_start)], 0.5, r.median_price)


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_reviewed_listings_within_five_percent(spark, scale):
    reviews = read_table(spark, data_dir(scale), "listing_reviews")
    exact = {
        (r.market, r.year): r.d
        for r in reviews.where("listing_id IS NOT NULL")
        .groupBy("market", F.year("date").alias("year"))
        .agg(F.count_distinct("listing_id").alias("d"))
        .collect()
    }
    out = approx.reviewed_listings_estimate_for(reviews).collect()
    assert len(out) == len(exact)
    for r in out:
        d = exact[(r.market, r.year)]
        assert r.listings_estimate >= 1 and 0.95 * d <= r.listings_estimate <= 1.05 * d


def brute_force_components(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first_of_group = {}
    for id_, host, name in rows:
        parent.setdefault(id_, id_)
    for id_, host, name in rows:
        if name is None or host is None:
            continue
        key = (host, name.strip().casefold())
        other = first_of_group.setdefault(key, id_)
        a, b = find(id_), find(other)
        if a != b:
            parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for x in parent:
        members[find(x)].append(x)
    return {x: (min(m), len(m)) for m in members.values() for x in m}


def test_entity_components_match_brute_force(spark):
    # Made up for the test: titles that differ only in case, outer blanks or
    # full case folding ('ß' folds to 'ss'), chained through shared ids.
    made_up = [
        (1, 7, "Sunny Loft"), (2, 7, " sunny loft "), (2, 7, "Strasse View"), (3, 7, "STRASSE VIEW"),
        (4, 7, "Straße view"), (5, 8, "Sunny Loft"), (6, 7, None), (6, 7, None), (None, 7, "Sunny Loft"),
        (9, 9, "Cabin"), (10, 9, "cabin "),
    ]
    listings = spark.createDataFrame(made_up, "id BIGINT, host_id BIGINT, name STRING")
    got = {r.listing_id: (r.entity_id, r.entity_size) for r in entities.entity_components_for(listings).collect()}
    assert got == brute_force_components([r for r in made_up if r[0] is not None])
    assert got[4] == (1, 4) and got[5] == (5, 1) and got[10] == (9, 2)


def test_entity_components_on_odd_rows(spark):
    listings = read_table(spark, data_dir("odd"), "listings")
    rows = [(r.id, r.host_id, r.name) for r in listings.where("id IS NOT NULL").select("id", "host_id", "name").collect()]
    got = {r.listing_id: (r.entity_id, r.entity_size) for r in entities.entity_components_for(listings).collect()}
    assert got == brute_force_components(rows)


def test_price_model_beats_the_mean_on_held_out_rows(spark):
    features = pricing.price_features(read_table(spark, data_dir("sf0.1"), "listings"))
    held_out = F.abs(F.xxhash64("id")) % 5 == 0
    model = pricing.fit_price_model(features.where(~held_out))
    scored = model.transform(features.where(held_out & F.col("label").isNotNull()))
    r2 = RegressionEvaluator(labelCol="label", metricName="r2").evaluate(scored)
    assert r2 > 0.2
    drivers = pricing.price_drivers(model)
    markets = {m for _, m, _, _ in drivers if m}
    assert markets == {"Austin", "Boston", "LA"}
    for market in markets:
        slopes = {lv for a, m, lv, _ in drivers if m == market and a in pricing.NUMERIC}
        assert slopes == set(pricing.NUMERIC)


def test_price_drivers_by_market_rows(spark):
    out = pricing.price_drivers_by_market(spark, data_dir("sf0.01"))
    assert out.columns == ["attribute", "market", "level", "weight"]
    rows = out.collect()
    assert {r.attribute for r in rows} >= {"room_type", "neighbourhood", *pricing.NUMERIC}
    assert all(r.weight == r.weight for r in rows)


def test_price_model_scores_every_row_with_an_id(spark):
    root = data_dir("sf0.01")
    out = pricing.price_driver_model(spark, root)
    assert out.count() == read_table(spark, root, "listings").where("id IS NOT NULL").count()
    assert out.where("price IS NULL OR price <= 0").count() > 0
    assert out.where("predicted_price IS NULL OR predicted_price <= 0").count() == 0


def test_price_model_takes_thousands_of_levels(spark):
    # Made up for the test: every listing has a neighbourhood of its own.
    listings = read_table(spark, data_dir("sf0.001"), "listings").where("price > 0").drop("id", "neighbourhood")
    copies = listings.join(spark.range(60), how="cross").withColumn("neighbourhood", F.expr("uuid()"))
    features = pricing.price_features(copies.withColumn("label", F.lit(0)))
    assert features.select("market_neighbourhood").distinct().count() > 4096
    assert pricing.predict_prices(pricing.fit_price_model(features), features.limit(5)).count() == 5


def test_long_chain_settles_in_few_rounds(spark):
    # Made up for the test: listing i shares a title with listing i + 1 only.
    n = 300
    rows = [(i, 1, f"title {i}") for i in range(n)] + [(i + 1, 1, f"title {i}") for i in range(n - 1)]
    members = spark.createDataFrame(rows, "id BIGINT, host_id BIGINT, name STRING")
    got = {r.id: r.label for r in entities.connected_components(entities.id_groups(members), max_rounds=15).collect()}
    assert got == {i: 0 for i in range(n)}


def test_price_estimates_beat_the_market_median_and_ignore_the_own_price(spark):
    listings = read_table(spark, data_dir("sf0.1"), "listings")
    rows = pricing.price_estimates(listings).collect()
    assert len(rows) == listings.where("id IS NOT NULL").select("market", "id").distinct().count()
    assert all(r.estimated_price and math.isfinite(r.estimated_price) for r in rows)
    priced = defaultdict(list)
    for r in rows:
        if r.listed_price:
            priced[r.market].append(r)
    ours = [abs(math.log(r.estimated_price / r.listed_price)) for market in priced.values() for r in market]
    medians = {m: statistics.median(r.listed_price for r in found) for m, found in priced.items()}
    plain = [abs(math.log(medians[m] / r.listed_price)) for m, found in priced.items() for r in found]
    assert sum(ours) < 0.9 * sum(plain)

    changed = next(r for r in rows if r.listed_price)
    for price in (F.lit(9_999), F.lit(None)):
        own = (F.col("id") == changed.listing_id) & (F.col("market") == changed.market)
        again = pricing.price_estimates(listings.withColumn("price", F.when(own, price).otherwise(F.col("price"))))
        got = {(r.market, r.listing_id): r.estimated_price for r in again.collect()}
        assert got[changed.market, changed.listing_id] == changed.estimated_price
        assert got != {(r.market, r.listing_id): r.estimated_price for r in rows}
