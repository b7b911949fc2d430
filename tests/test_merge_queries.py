"""Read-only merge queries: inputs, records by key, the trial sample and host misses."""

import json

import pytest

from staylens.plans import merges, quality
from staylens.plans.mart import model_apartment
from tests.conftest import data_dir
from tests.oracle import assert_same_rows

CASES = [
    (merges.listing_merge_input, merges.LISTING_MERGE_INPUT_SQL, False),
    (merges.host_merge_input, merges.HOST_MERGE_INPUT_SQL, False),
    (merges.apartment_trial_sample, merges.APARTMENT_TRIAL_SAMPLE_SQL, True),
    (merges.rent_by_market, merges.RENT_BY_MARKET_SQL, False),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[q.__name__ for q, _, _ in CASES])
def test_query_matches_sql(spark, scale, query, sql, ordered):
    root = data_dir(scale)
    assert_same_rows(query(spark, root), root, sql, ordered=ordered)


def test_records_by_key_hold_every_row_once_in_key_order(spark):
    root = data_dir("odd")
    got = merges.listing_records_by_key(spark, root).collect()
    assert len(got) == model_apartment(spark, root).count()
    keys = [json.loads(r.key) for r in got]
    records = [json.loads(r.record) for r in got]
    assert all(k == {"host_id": rec["host_id"], "listing_id": rec["listing_id"]} for k, rec in zip(keys, records))
    assert all(set(rec) >= {"price", "reviews_per_month", "last_review"} for rec in records)
    order = [tuple((v is not None, v) for v in (k["host_id"], k["listing_id"])) for k in keys]
    assert order == sorted(order)


def test_unknown_host_rows_count_as_the_key_check_does(spark):
    root = data_dir("sf0.01")
    orphans = merges.listings_with_unknown_host(spark, root).count()
    checks = {r.check: r.value for r in quality.integrity_checks_for(
        merges.merged_listings(spark, root), merges.merged_hosts(spark, root),
        merges.host_merge_input(spark, root)).collect()}
    assert orphans == checks["host_orphans"]


CHECKS = [
    (quality.check_listing_row_count, quality.CHECK_LISTING_ROW_COUNT_SQL),
    (quality.check_listing_primary_key, quality.CHECK_LISTING_PRIMARY_KEY_SQL),
    (quality.check_host_row_count, quality.CHECK_HOST_ROW_COUNT_SQL),
    (quality.check_host_primary_key, quality.CHECK_HOST_PRIMARY_KEY_SQL),
    (quality.check_host_foreign_key, quality.CHECK_HOST_FOREIGN_KEY_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CHECKS, ids=[q.__name__ for q, _ in CHECKS])
def test_key_checks_match_sql(spark, scale, query, sql):
    root = data_dir(scale)
    assert_same_rows(query(spark, root), root, sql)


def test_key_check_fails_on_a_repeated_key(spark):
    rows = spark.createDataFrame([(1, 10), (1, 10), (None, 20), (None, 20)], "host_id BIGINT, listing_id BIGINT")
    [r] = quality.key_check(rows, ("listing_id", "host_id")).collect()
    assert (r.row_count, r.distinct_keys, r.is_unique) == (4, 2, False)
