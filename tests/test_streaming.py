"""Streams resume from their checkpoints and end where a batch run over all input ends."""

import os

import pyarrow.parquet as pq

from staylens.operators.merge import merge_hosts, merge_listings
from staylens.plans.mart import apartments, hosts
from staylens.streaming import jobs
from staylens.streaming.jobs import FileStream
from tests.conftest import data_dir
from tests.oracle import assert_same_frames


def split(root: str, table: str, folder: str, parts: int) -> list[str]:
    """Write a raw table as ``parts`` files with shuffled row order; return their paths."""
    t = pq.read_table(os.path.join(root, f"{table}.parquet"))
    order = sorted(range(t.num_rows), key=lambda i: (i * 7919) % t.num_rows)
    t = t.take(order)
    step = -(-t.num_rows // parts)
    paths = []
    for i in range(parts):
        paths.append(os.path.join(folder, f"{table}-{i}.parquet"))
        chunk = t.slice(i * step, step)
        pq.write_table(chunk, paths[-1] + ".tmp")
    return paths


def publish(path: str) -> None:
    os.rename(path + ".tmp", path)


def same(a, b):
    assert_same_frames(a, b.select(*a.columns))


def test_review_dedup_resumes_without_loss_or_repeats(spark, scratch):
    root = data_dir("odd")
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    files = split(root, "listing_reviews", src, 3)
    source = FileStream(src, "listing_reviews-*.parquet", "listing_reviews", max_files_per_trigger=1)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    for f in files[:2]:
        publish(f)
    jobs.run_review_dedup(spark, source, out, ckpt)
    publish(files[2])
    got = jobs.run_review_dedup(spark, source, out, ckpt)
    again = jobs.run_review_dedup(spark, source, out, ckpt)
    expected = spark.read.parquet(os.path.join(root, "listing_reviews.parquet")).select(*jobs.REVIEW_KEY).distinct()
    same(got.select(*jobs.REVIEW_KEY), expected)
    same(again.select(*jobs.REVIEW_KEY), expected)


def test_daily_counts_resume_and_equal_the_batch_aggregate(spark, scratch):
    root = data_dir("sf0.001")
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    files = split(root, "listing_calendar", src, 3)
    source = FileStream(src, "listing_calendar-*.parquet", "listing_calendar", max_files_per_trigger=1)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    publish(files[0])
    jobs.run_daily_availability(spark, source, out, ckpt)
    for f in files[1:]:
        publish(f)
    got = jobs.run_daily_availability(spark, source, out, ckpt)
    batch = jobs.daily_availability(spark.read.parquet(os.path.join(root, "listing_calendar.parquet")))
    same(got, batch)
    assert got.groupBy("market", "date").count().where("count > 1").count() == 0


def test_listing_merge_incremental_ends_at_the_batch_merge(spark, scratch):
    root = data_dir("sf0.001")
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    listing_files = split(root, "listings", src, 2)
    calendar_files = split(root, "listing_calendar", src, 2)
    listings = FileStream(src, "listings-*.parquet", "listings", max_files_per_trigger=1)
    calendar = FileStream(src, "listing_calendar-*.parquet", "listing_calendar", max_files_per_trigger=1)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    publish(listing_files[0])
    publish(calendar_files[1])
    first = jobs.run_listing_merge(spark, listings, calendar, out, ckpt)
    assert first.groupBy("host_id", "listing_id").count().where("count > 1").count() == 0
    publish(listing_files[1])
    publish(calendar_files[0])
    got = jobs.run_listing_merge(spark, listings, calendar, out, ckpt)
    raw_l = spark.read.parquet(os.path.join(root, "listings.parquet"))
    raw_c = spark.read.parquet(os.path.join(root, "listing_calendar.parquet"))
    same(got, merge_listings(apartments(raw_l, raw_c)))


def test_host_merge_incremental_ends_at_the_batch_merge(spark, scratch):
    root = data_dir("odd")
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    files = split(root, "listings", src, 3)
    source = FileStream(src, "listings-*.parquet", "listings", max_files_per_trigger=1)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    publish(files[0])
    jobs.run_host_merge(spark, source, out, ckpt)
    for f in files[1:]:
        publish(f)
    got = jobs.run_host_merge(spark, source, out, ckpt)
    expected = merge_hosts(hosts(spark.read.parquet(os.path.join(root, "listings.parquet"))))
    same(got, expected)


def test_tables_stored_as_folders_are_streamed_whole(spark, scratch):
    root = data_dir("sf0.001")
    for table in ("listings", "listing_calendar", "listing_reviews"):
        spark.read.parquet(os.path.join(root, f"{table}.parquet")).repartition(3).write.parquet(f"{scratch}/raw/{table}.parquet")
    for job in (
        jobs.review_stream_dedup,
        jobs.calendar_stream_daily_availability,
        jobs.listing_merge_incremental,
        jobs.host_merge_incremental,
    ):
        got = job(spark, f"{scratch}/raw")
        assert got.count() > 0
        same(got, job(spark, root))


def test_known_facts_rewrite_nothing(spark, scratch):
    root = data_dir("sf0.001")
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    pq.write_table(pq.read_table(os.path.join(root, "listings.parquet")), os.path.join(src, "listings-a.parquet"))
    source = FileStream(src, "listings-*.parquet", "listings")
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    before = jobs.run_host_merge(spark, source, out, ckpt).inputFiles()
    pq.write_table(pq.read_table(os.path.join(root, "listings.parquet")), os.path.join(src, "listings-b.parquet"))
    assert sorted(jobs.run_host_merge(spark, source, out, ckpt).inputFiles()) == sorted(before)


def test_availability_flips_resume(spark, scratch):
    """The nights are made up for the test."""
    source = FileStream(os.path.join(scratch, "in"), "*.parquet", "listing_calendar")
    looks = [
        [(1, "2021-03-31", "t"), (1, "2021-03-31", "f"), (1, "2021-04-01", "f"), (2, "2021-04-01", "t"), (None, "2021-04-01", "t")],
        [(1, "2021-03-31", "f"), (1, "2021-04-01", "f"), (2, "2021-04-02", "f"), (2, "2021-04-01", "?"), (None, "2021-04-01", "f")],
        [(1, "2021-03-31", "t"), (1, "2021-04-01", "t"), (2, "2021-04-01", "t"), (2, "2021-04-02", None)],
    ]
    want, sizes = set(), []
    for look in looks:
        rows = spark.createDataFrame(look, "listing_id BIGINT, date STRING, available STRING")
        nothing = "CAST(NULL AS STRING) AS price, CAST(NULL AS STRING) AS adjusted_price, 1L AS minimum_nights, 9L AS maximum_nights"
        rows = rows.selectExpr("listing_id", "CAST(date AS DATE) AS date", "available", *nothing.split(", "), "'LA' AS market")
        rows.coalesce(1).write.mode("append").parquet(source.folder)
        for _ in range(2):  # the second run finds nothing new
            got = jobs.run_availability_flips(spark, source, os.path.join(scratch, "out"), os.path.join(scratch, "ckpt"))
        sizes.append(got.count())
        want = {(r["listing_id"], str(r["date"]), r["change"], r["free"]) for r in got.collect()}
    assert sizes == [0, 1, 3]
    assert want == {(1, "2021-03-31", 1, False), (1, "2021-03-31", 2, True), (1, "2021-04-01", 1, True)}
