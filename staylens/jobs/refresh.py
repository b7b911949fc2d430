"""The whole flow, raw files to report views, as one restartable job.

Steps run in order, each on the saved outputs of the steps before it: stage
the raw tables, build the mart, merge listings and hosts, check keys, publish
the views. Every step overwrites what it writes, so rerunning after a stop at
any step, or running twice, leaves the same tables, views and check rows.

A run given a ``run_id`` records each finished step under the output root;
rerunning with the same id after a stop skips the steps already done.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession

from staylens.jobs.cleanse import HOST_MERGE, LISTING_MERGE, run_merge
from staylens.jobs.datamart import build_datamart_from, stage_all
from staylens.jobs.loads import (
    load_calendar_into,
    load_listings_into,
    load_reference_files_into,
    load_reviews_into,
    per_market_tables,
)
from staylens.jobs.publish import publish_reports_into
from staylens.plans.quality import integrity_checks_for
from staylens.sources.sinks import Layout, attach_tables, output_root, read_if_written, run_stamp, save_table
from staylens.sources.tables import struct


def merge_entities(spark: SparkSession, layout: Layout) -> tuple[DataFrame, DataFrame]:
    listings = run_merge(spark, spark.table(layout.name(layout.mart, "apartment")), LISTING_MERGE, layout)
    hosts = run_merge(spark, spark.table(layout.name(layout.mart, "host")), HOST_MERGE, layout)
    return listings, hosts


def check_keys(spark: SparkSession, layout: Layout) -> DataFrame:
    checks = integrity_checks_for(
        spark.table(layout.name(layout.mart, "apartment_merged")),
        spark.table(layout.name(layout.mart, "host_merged")),
        spark.table(layout.name(layout.mart, "host")),
    )
    return spark.table(save_table(checks, layout, layout.mart, "integrity_checks"))


STEP_SCHEMA = struct("step STRING, table STRING, folder STRING")
STAGED_BY_MARKET = {"stage_listings": "listings", "stage_calendar": "calendar", "stage_reviews": "reviews"}


class Progress:
    """Steps finished by one run and the folders of the tables they wrote, kept under the output root."""

    def __init__(self, spark: SparkSession, layout: Layout, run_id: str):
        self.spark, self.layout = spark, layout
        self.path = f"{layout.root.rstrip('/')}/_progress/{run_id}"

    def done(self) -> set[str]:
        return {r["step"] for r in self._rows()}

    def tables(self) -> dict[str, str]:
        """The folder of each table that a finished step wrote, whatever other runs have written since."""
        return {r["table"]: r["folder"] for r in self._rows() if r["table"]}

    def _rows(self) -> list[Row]:
        return read_if_written(self.spark, self.path, STEP_SCHEMA).collect()

    def run(self, step: str, action: Callable[[], object]) -> None:
        before = set(self.layout.written.items())
        action()
        written = [(step, *item) for item in self.layout.written.items() if item not in before]
        rows = self.spark.createDataFrame(written or [(step, None, None)], STEP_SCHEMA).coalesce(1)
        rows.write.mode("overwrite").parquet(f"{self.path}/at={step}")


def refresh_steps(spark: SparkSession, raw_root: str, layout: Layout, fmt: str) -> list[tuple[str, Callable[[], object]]]:
    return [
        ("stage_listings", lambda: load_listings_into(spark, raw_root, layout, fmt)),
        ("stage_calendar", lambda: load_calendar_into(spark, raw_root, layout, fmt)),
        ("stage_reviews", lambda: load_reviews_into(spark, raw_root, layout, fmt)),
        ("stage_reference_files", lambda: load_reference_files_into(spark, raw_root, layout, fmt)),
        ("build_mart", lambda: build_datamart_from(spark, layout)),
        ("merge_listings", lambda: run_merge(spark, spark.table(layout.name(layout.mart, "apartment")), LISTING_MERGE, layout)),
        ("merge_hosts", lambda: run_merge(spark, spark.table(layout.name(layout.mart, "host")), HOST_MERGE, layout)),
        ("check_keys", lambda: check_keys(spark, layout)),
        ("publish_reports", lambda: publish_reports_into(spark, layout)),
    ]


def run_full_refresh(
    spark: SparkSession, raw_root: str, out_root: str, fmt: str = "parquet", run_id: str | None = None
) -> DataFrame:
    """Run every step from the raw tables under ``raw_root`` (Parquet or CSV)
    into ``out_root``; return the key-check rows of this run.

    Pass the ``run_id`` of a stopped run to resume it: finished steps are
    skipped, the rest run in order. That may be a new process with an empty catalog.
    """
    layout = Layout(out_root)
    progress = Progress(spark, layout, run_id or run_stamp())
    finished = progress.done() if run_id else set()
    if finished:
        attach_tables(spark, progress.tables())
        for step, table in STAGED_BY_MARKET.items():
            if step in finished:
                per_market_tables(spark, layout, table)
    for step, action in refresh_steps(spark, raw_root, layout, fmt):
        if step not in finished:
            progress.run(step, action)
    return spark.table(layout.name(layout.mart, "integrity_checks"))


def full_refresh(spark: SparkSession, root: str) -> DataFrame:
    return run_full_refresh(spark, root, output_root(spark))


def publish_reports(spark: SparkSession, root: str) -> DataFrame:
    """Bring staging, mart and merged tables up to date, then publish the views."""
    layout = Layout(output_root(spark))
    stage_all(spark, root, layout)
    build_datamart_from(spark, layout)
    merge_entities(spark, layout)
    return publish_reports_into(spark, layout)


def integrity_checks(spark: SparkSession, root: str) -> DataFrame:
    """Key checks of the merged tables computed from the raw tables, without writing."""
    from staylens.operators.merge import merge_hosts, merge_listings
    from staylens.plans.mart import apartments, hosts
    from staylens.sources.tables import read_table

    listings = read_table(spark, root, "listings")
    host_rows = hosts(listings)
    merged = merge_listings(apartments(listings, read_table(spark, root, "listing_calendar")))
    return integrity_checks_for(merged, merge_hosts(host_rows), host_rows)
