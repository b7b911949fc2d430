"""Physical plans: no cartesian or nested-loop joins, no Python in the hot path,
filters and column pruning pushed to the Parquet scans."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from staylens.jobs.loads import market_folder
from staylens.plans import approx, market, mart, quality, reports
from staylens.sources.staging import stage_checked_calendar
from staylens.sources.tables import read_table
from tests.conftest import data_dir


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_top_hosts_limit_each_group_before_the_shuffle(spark):
    text = plan(market.top_hosts_by_market(spark, data_dir("sf0.01")))
    assert text.count("WindowGroupLimit") >= 2


def test_apartment_distinct_reuses_the_join_partitioning(spark):
    """At scale neither side is broadcast: the calendar shrinks to distinct stay
    limits, both sides shuffle once on (market, id), and the distinct after the
    join needs no shuffle of its own."""
    import re

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan(mart.model_apartment(spark, data_dir("sf0.01")))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    exchanges = re.findall(r"^\(\d+\) Exchange", text, flags=re.M)
    assert "SortMergeJoin" in text
    assert len(exchanges) == 3, text


def test_merges_aggregate_on_the_map_side(spark):
    from staylens.plans import merges

    for query in (merges.merged_listings, merges.merged_hosts):
        text = plan(query(spark, data_dir("sf0.01")))
        assert text.count("SortAggregate") + text.count("HashAggregate") >= 2, query.__name__
        assert "Partial" in text or "partial_" in text, query.__name__


def test_orphan_rows_are_counted_before_the_anti_join(spark):
    text = plan(quality.orphan_calendar_listings(spark, data_dir("sf0.01")))
    join = text.index("LeftAnti")
    assert "partial_count" in text[join:], "calendar rows are counted below the join"


@pytest.mark.parametrize("query", [quality.orphan_calendar_listings, quality.orphan_review_listings, quality.unknown_neighbourhoods])
def test_no_single_rows_are_sorted_for_the_anti_join(spark, query):
    """Spark moves an anti-join with a small side below the counting, unless it is kept from that."""
    text = plan(query(spark, data_dir("sf0.01")))
    tree = text[: text.index("\n(1)")]
    assert "Aggregate" not in tree[: tree.index("LeftAnti")], tree


def test_staging_parses_each_amount_once(spark, sf0001):
    staged = stage_checked_calendar(read_table(spark, sf0001, "listing_calendar"))
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        staged.explain("extended")
    assert out.getvalue().split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0].count("as double)") == 2


def test_folder_key_of_an_ordinary_market_is_plain_hex(spark):
    assert spark.createDataFrame([("LA",)], "market STRING").select(market_folder(F.col("market"))).first()[0] == "4C41"
