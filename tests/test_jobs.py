"""Jobs that write: staging loads, the mart build, merges with dumps, views and the full refresh."""

import datetime as dt
import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from staylens.jobs import cleanse, datamart, loads, publish, refresh
from staylens.plans import quality, reports, trends
from staylens.plans.mart import long_home_value, long_inventory, long_rent
from staylens.sources.sinks import Layout, read_json_lines, save_table, unused_folders
from staylens.sources.tables import SchemaMismatch
from tests.oracle import assert_same_frames, assert_same_rows


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_full_refresh_twice_gives_same_tables_and_checks(spark, sf0001, scratch):
    first = rows(refresh.run_full_refresh(spark, sf0001, scratch))
    counts = {t: spark.table(f"mart.{t}").count() for t in ("apartment", "apartment_merged", "host_merged", "calendar")}
    second = rows(refresh.run_full_refresh(spark, sf0001, scratch))
    assert first == second
    assert counts == {t: spark.table(f"mart.{t}").count() for t in counts}
    assert {r[0] for r in first} == {
        "listing_rows", "listing_key_repeats", "host_rows", "host_key_repeats", "host_orphans", "host_orphans_strict",
    }
    assert_same_rows(spark.table("mart.integrity_checks"), sf0001, quality.INTEGRITY_CHECKS_SQL)


def test_rerun_after_a_stop_finishes_without_duplicates(spark, sf0001, scratch):
    layout = Layout(scratch)
    datamart.stage_all(spark, sf0001, layout)  # stopped after staging
    checks = rows(refresh.run_full_refresh(spark, sf0001, scratch))
    assert spark.table("staging.listings").count() == spark.read.parquet(f"{sf0001}/listings.parquet").count()
    assert rows(refresh.check_keys(spark, layout)) == checks


def test_staging_keeps_every_row_per_market(spark, sf0001, scratch):
    layout = Layout(scratch)
    staged = loads.load_listings_into(spark, sf0001, layout)
    raw = spark.read.parquet(f"{sf0001}/listings.parquet")
    assert staged.exceptAll(raw).count() == 0 and raw.exceptAll(staged).count() == 0
    for market, n in raw.groupBy("market").count().collect():
        per_market = spark.table(f"staging.listings_{market.lower()}")
        assert per_market.count() == n
        assert per_market.where(F.col("market") != market).count() == 0
    assert "listings_austin" in [t.name for t in spark.catalog.listTables("staging")]


def test_staging_rejects_a_wrong_schema(spark, scratch):
    bad = os.path.join(scratch, "raw")
    # Made up for the test: a listings file with the wrong columns.
    spark.createDataFrame([(1, "x")], "id INT, name STRING").write.parquet(f"{bad}/listings.parquet")
    with pytest.raises(SchemaMismatch):
        loads.load_listings_into(spark, bad, Layout(os.path.join(scratch, "out")))


def test_calendar_load_types_and_reports_parse_failures(spark, scratch):
    raw = os.path.join(scratch, "raw")
    # Made up for the test: a clean row, an unreadable flag and unreadable money text.
    cal = [
        (1, "2021-01-01", "t", "$1,085.00", "$1,000.00", 1, 5, "Austin"),
        (1, "2021-01-02", "x", "12.5", None, 1, 5, "Austin"),
        (2, "2021-01-02", "f", "free", "", 1, 5, "Boston"),
    ]
    spark.createDataFrame(cal, "listing_id BIGINT, date STRING, available STRING, price STRING, adjusted_price STRING, "
                          "minimum_nights BIGINT, maximum_nights BIGINT, market STRING").withColumn(
        "date", F.to_date("date")).select("listing_id", "date", "available", "price", "adjusted_price",
                                          "minimum_nights", "maximum_nights", "market").write.parquet(f"{raw}/listing_calendar.parquet")
    load = loads.load_calendar_into(spark, raw, Layout(os.path.join(scratch, "out")))
    got = {(r.listing_id, str(r.date)): (r.available, r.price, r.adjusted_price) for r in load.rows.collect()}
    assert got[(1, "2021-01-01")] == (True, 1085.0, 1000.0)
    assert got[(1, "2021-01-02")] == (None, 12.5, None)
    assert got[(2, "2021-01-02")] == (False, None, None)
    report = {r.market: (r.bad_flags, r.bad_prices, r.bad_adjusted_prices) for r in load.parse_report.collect()}
    assert report == {"Austin": (1, 0, 0), "Boston": (0, 1, 1)}


def test_merge_job_writes_three_dumps_with_explicit_nulls(spark, sf0001, scratch):
    layout = Layout(scratch)
    apartment = trends._apartments(spark, sf0001)
    merged = cleanse.run_merge(spark, apartment, cleanse.LISTING_MERGE, layout, stamp="run1")
    folder = layout.run_folder("listing_cleanse", "run1")
    lines = {}
    for part in ("input", "grouped", "merged"):
        files = glob.glob(f"{folder}/{part}/part-*")
        lines[part] = [json.loads(x) for f in files for x in open(f, encoding="utf-8")]
    assert len(lines["input"]) == apartment.count() == len(lines["grouped"])
    assert len(lines["merged"]) == merged.count()
    assert all(set(r) == set(merged.columns) for r in lines["merged"])
    assert any(r["reviews_per_month"] is None for r in lines["input"])
    assert dict(merged.dtypes) == {
        "host_id": "bigint", "listing_id": "bigint", "name": "string", "room_type": "string", "city": "string",
        "price": "double", "min_night": "bigint", "max_night": "bigint", "availability": "bigint",
        "number_of_reviews": "bigint", "last_review": "date", "reviews_per_month": "double",
    }


def test_trial_merges_the_first_hundred_rows_in_its_own_table(spark, sf001, scratch):
    layout = Layout(scratch)
    hosts = cleanse._host_rows(spark, sf001)
    trial = cleanse.run_merge(spark, hosts, cleanse.HOST_MERGE, layout, trial=True)
    full = cleanse.run_merge(spark, hosts, cleanse.HOST_MERGE, layout)
    sample = sorted(hosts.collect(), key=lambda r: tuple((v is not None, v) for v in r))[:100]
    expected = {}
    for h, _, c in sample:
        expected[h] = expected.get(h, 0) + (c or 0)
    assert {r.host_id: r.listings_count for r in trial.collect()} == expected
    assert trial.count() <= 100 < full.count()
    assert spark.table("mart.host_merged_trial").count() == trial.count()


def test_views_equal_the_dataframe_reports(spark, sf0001, scratch):
    refresh.run_full_refresh(spark, sf0001, scratch)
    merged = spark.table("mart.apartment_merged")
    pairs = {
        "City_room_price": trends.city_room_price_for(spark.table("mart.apartment")),
        "Percent_rent_increase": trends.yoy_rent_for(long_rent(spark.read.parquet(f"{sf0001}/rent_index.parquet"))),
        "Homeval_Aptprice": reports.value_to_price_for(long_home_value(spark.read.parquet(f"{sf0001}/home_value_index.parquet")), merged),
        "Rent_Inc_Occ": reports.rent_vs_occupancy_for(long_rent(spark.read.parquet(f"{sf0001}/rent_index.parquet")), merged),
        "Inventory_vs_Availability": reports.inventory_vs_availability_for(
            long_inventory(spark.read.parquet(f"{sf0001}/inventory_index.parquet")), merged),
    }
    for view, df in pairs.items():
        assert_same_frames(spark.table(f"reports.{view}"), df)
    counts = {r.view_name: r.row_count for r in publish.publish_reports_into(spark, Layout(scratch)).collect()}
    assert set(counts) == set(publish.VIEWS)


KEYS = "host_id BIGINT, listing_id BIGINT"


def check_values(spark, listings, merged_hosts, hosts):
    out = quality.integrity_checks_for(
        spark.createDataFrame(listings, KEYS),
        spark.createDataFrame(merged_hosts, "host_id BIGINT"),
        spark.createDataFrame(hosts, "host_id BIGINT"),
    )
    return {r.check: (r.value, r.passed) for r in out.collect()}


def test_key_checks_fail_on_repeated_keys(spark):
    got = check_values(spark, [(1, 10), (1, 10), (2, 20)], [(1,), (1,), (2,)], [(1,), (2,)])
    assert got["listing_key_repeats"] == (1, False)
    assert got["host_key_repeats"] == (1, False)
    assert got["listing_rows"] == (3, None)


def test_orphans_under_not_in_and_strict(spark):
    listings = [(1, 10), (2, 20), (None, 30)]
    assert check_values(spark, listings, [(1,)], [(1,)])["host_orphans"] == (1, False)
    nulls = check_values(spark, listings, [(1,)], [(1,), (None,)])
    assert nulls["host_orphans"] == (0, True)
    assert nulls["host_orphans_strict"] == (1, False)


def test_resumed_run_skips_finished_steps(spark, sf0001, scratch, monkeypatch):
    from staylens.jobs import refresh as job

    expected = rows(refresh.run_full_refresh(spark, sf0001, os.path.join(scratch, "clean")))
    out = os.path.join(scratch, "resumed")
    real_merge = job.run_merge

    def stop_at_hosts(spark_, rows_, spec, layout, **kw):
        if spec is job.HOST_MERGE:
            raise RuntimeError("stopped")
        return real_merge(spark_, rows_, spec, layout, **kw)

    monkeypatch.setattr(job, "run_merge", stop_at_hosts)
    with pytest.raises(RuntimeError):
        job.run_full_refresh(spark, sf0001, out, run_id="r1")
    monkeypatch.setattr(job, "run_merge", real_merge)

    def must_not_run(*args, **kw):
        raise AssertionError("a finished step ran again")

    monkeypatch.setattr(job, "load_listings_into", must_not_run)
    monkeypatch.setattr(job, "build_datamart_from", must_not_run)
    assert rows(job.run_full_refresh(spark, sf0001, out, run_id="r1")) == expected
    assert job.Progress(spark, Layout(out), "r1").done() == {s for s, _ in job.refresh_steps(spark, sf0001, Layout(out), "parquet")}


def test_merge_without_dumps_writes_only_the_table(spark, sf0001, scratch):
    layout = Layout(scratch)
    merged = cleanse.run_merge(spark, cleanse._host_rows(spark, sf0001), cleanse.HOST_MERGE, layout, dumps=False)
    assert merged.count() > 0
    assert not os.path.exists(os.path.join(scratch, "runs"))


def test_resume_with_an_empty_catalog(spark, sf0001, scratch, monkeypatch):
    expected = rows(refresh.run_full_refresh(spark, sf0001, os.path.join(scratch, "clean")))
    out = os.path.join(scratch, "resumed")
    with monkeypatch.context() as patch:
        patch.setattr(refresh, "check_keys", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            refresh.run_full_refresh(spark, sf0001, out, run_id="r1")
    other = spark.table("mart.host").limit(0)  # another run's table, which this one must not take up
    save_table(other, Layout(out), "mart", "host")
    for namespace in ("staging", "mart", "reports"):  # as a new process would find them
        spark.sql(f"DROP SCHEMA {namespace} CASCADE")
    assert rows(refresh.run_full_refresh(spark, sf0001, out, run_id="r1")) == expected
    assert spark.table("staging.reviews_austin").count() > 0


def test_jobs_at_once_leave_each_other_alone(spark, sf0001, scratch):
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(3) as pool:
        runs = [pool.submit(refresh.run_full_refresh, spark, sf0001, scratch) for _ in range(2)]
        runs.append(pool.submit(lambda: loads.load_reviews_into(spark, sf0001, Layout(scratch)).count()))
        first, second, _ = (r.result() for r in runs)
    assert rows(first) == rows(second)


def test_tables_of_markets_that_are_gone_are_dropped(spark, sf0001, scratch):
    layout = Layout(os.path.join(scratch, "out"))
    loads.load_reviews_into(spark, sf0001, layout)
    raw = spark.read.parquet(f"{sf0001}/listing_reviews.parquet").where("market <> 'Austin'")
    raw.write.parquet(f"{scratch}/raw/listing_reviews.parquet")
    loads.load_reviews_into(spark, f"{scratch}/raw", layout)
    names = {t.name for t in spark.catalog.listTables("staging", "reviews*")}
    assert names == {"reviews", "reviews_boston", "reviews_la"}


def test_folders_that_no_table_uses(spark, sf0001, scratch):
    layout = Layout(scratch)
    for _ in range(3):
        loads.load_reviews_into(spark, sf0001, layout)
    unused = unused_folders(spark, layout, dt.timedelta(0))
    assert len(unused) == 2 and not any(f in file for f in unused for file in spark.table("staging.reviews").inputFiles())
    assert unused_folders(spark, layout, dt.timedelta(hours=1)) == []
    assert unused_folders(spark, Layout(f"{scratch}/none"), dt.timedelta(0)) == []


def test_merge_reads_its_input_once_and_keeps_nothing_on_executors(spark, sf0001, scratch):
    source = cleanse._apartment_rows(spark, sf0001)
    cleanse.run_merge(spark, source, cleanse.LISTING_MERGE, Layout(scratch), stamp="s")
    assert source.storageLevel.useDisk is source.storageLevel.useMemory is False
    dump = read_json_lines(spark, f"{scratch}/runs/listing_cleanse/s/input", source.select(*cleanse.LISTING_MERGE.inputs).schema)
    assert_same_frames(dump, source.select(*cleanse.LISTING_MERGE.inputs))


def test_every_odd_market_name_has_its_table(spark, scratch):
    markets = ["Los Angeles", "los angeles", "L'Aquila", "Köln", "a/b=%41", "x" * 150, "", " ", None]
    days = [(i, dt.date(2021, 1, 1), m) for i, m in enumerate(markets)]
    layout = Layout(scratch)
    staged = loads.stage_market_table(spark, spark.createDataFrame(days, "listing_id BIGINT, date DATE, market STRING"), layout, "odd_reviews")
    names = loads.per_market_tables(spark, layout, "odd_reviews")
    assert {"staging.odd_reviews_l_aquila", "staging.odd_reviews_k_ln", "staging.odd_reviews_no_market"} <= set(names)
    assert sum(name.startswith("staging.odd_reviews_los_angeles_") for name in names) == 2
    assert [spark.table(name).count() for name in names] == [1] * len(markets)
    assert {r["market"] for name in names for r in spark.table(name).collect()} == {r["market"] for r in staged.collect()} == set(markets)
