"""Entity merges as batch jobs: listings per (host_id, listing_id), hosts per host_id.

A run works out its input once and writes it as JSON lines under a folder
stamped with the run time. From that dump, which all executors share, it makes
two more (the rows clustered by key, the merged rows) and overwrites the merged
table with the declared column types. The dumps can be turned off for runs where
nobody inspects them. A trial run does the same on a fixed 100-row sample, into
its own table.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators.merge import (
    HOST_KEY,
    HOST_MERGE_INPUT,
    LISTING_KEY,
    LISTING_MERGE_INPUT,
    MERGED_HOST_DDL,
    MERGED_LISTING_DDL,
    keyed_records,
    merge_hosts,
    merge_listings,
)
from staylens.plans.mart import apartments, hosts
from staylens.sources.sinks import Layout, output_root, read_json_lines, run_stamp, save_table, typed, write_json_lines
from staylens.sources.tables import read_table

TRIAL_ROWS = 100


@dataclass(frozen=True)
class MergeSpec:
    """One merge job: its name, output table, input columns, key, output types and rules."""

    job: str
    table: str
    inputs: tuple[str, ...]
    key: tuple[str, ...]
    ddl: str
    merge: Callable[[DataFrame], DataFrame]


LISTING_MERGE = MergeSpec(
    "listing_cleanse", "apartment_merged", LISTING_MERGE_INPUT, LISTING_KEY, MERGED_LISTING_DDL, merge_listings
)
HOST_MERGE = MergeSpec("host_cleanse", "host_merged", HOST_MERGE_INPUT, HOST_KEY, MERGED_HOST_DDL, merge_hosts)


def trial_sample(rows: DataFrame, n: int = TRIAL_ROWS) -> DataFrame:
    """The first n rows ordered by every column ascending, NULLs first: a
    repeatable sample, taken as a distributed top-n."""
    return rows.orderBy(*[F.col(c).asc_nulls_first() for c in rows.columns]).limit(n)


def run_merge(
    spark: SparkSession,
    rows: DataFrame,
    spec: MergeSpec,
    layout: Layout,
    trial: bool = False,
    stamp: str | None = None,
    dumps: bool = True,
) -> DataFrame:
    """Merge ``rows``, write the merged table and, unless ``dumps`` is off, the
    three run dumps; return the merged table."""
    source = rows.select(*spec.inputs)
    if trial:
        source = trial_sample(source)
    job = spec.job + ("_trial" if trial else "")
    table = spec.table + ("_trial" if trial else "")
    if not dumps:
        return spark.table(save_table(typed(spec.merge(source), spec.ddl), layout, layout.mart, table))
    folder = layout.run_folder(job, stamp or run_stamp())
    write_json_lines(source, f"{folder}/input")
    source = read_json_lines(spark, f"{folder}/input", source.schema)
    write_json_lines(keyed_records(source, spec.key), f"{folder}/grouped")
    name = save_table(typed(spec.merge(source), spec.ddl), layout, layout.mart, table)
    merged = spark.table(name)
    write_json_lines(merged, f"{folder}/merged")
    return merged


def _apartment_rows(spark: SparkSession, root: str) -> DataFrame:
    return apartments(read_table(spark, root, "listings"), read_table(spark, root, "listing_calendar"))


def _host_rows(spark: SparkSession, root: str) -> DataFrame:
    return hosts(read_table(spark, root, "listings"))


def listing_cleanse_job(spark: SparkSession, root: str) -> DataFrame:
    return run_merge(spark, _apartment_rows(spark, root), LISTING_MERGE, Layout(output_root(spark)))


def host_cleanse_job(spark: SparkSession, root: str) -> DataFrame:
    return run_merge(spark, _host_rows(spark, root), HOST_MERGE, Layout(output_root(spark)))


def listing_cleanse_trial(spark: SparkSession, root: str) -> DataFrame:
    return run_merge(spark, _apartment_rows(spark, root), LISTING_MERGE, Layout(output_root(spark)), trial=True)


def host_cleanse_trial(spark: SparkSession, root: str) -> DataFrame:
    return run_merge(spark, _host_rows(spark, root), HOST_MERGE, Layout(output_root(spark)), trial=True)
