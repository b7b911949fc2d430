"""Where jobs write, and how.

Tables are saved under an output root given by the caller, one folder per
namespace and table, and registered in the session catalog. Every write makes a
new folder and then moves the table to it, so a rerun replaces a table instead
of appending to it or failing, and jobs can run at once.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def output_root(spark: SparkSession) -> str:
    """The session's warehouse folder, where jobs run without an explicit root keep their tables."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/staylens"


def require_checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder that ``DataFrame.checkpoint()`` writes to.

    It is the one the cluster names in ``spark.checkpoint.dir``. Only when the
    session has none is one set, under the warehouse folder, which every
    executor can reach as it holds the tables.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{output_root(spark)}/checkpoints")
    return sc.getCheckpointDir()


def run_stamp() -> str:
    """The run time, to the microsecond, as a folder name."""
    return dt.datetime.now().strftime("%Y_%m_%d_%H_%M_%S_%f")


@dataclass(frozen=True)
class Layout:
    """Namespaces and folders of one deployment under ``root``.

    Deployments that share a catalog need namespaces of their own. ``written``
    has the newest folder of each table saved through this layout.
    """

    root: str
    staging: str = "staging"
    mart: str = "mart"
    reports: str = "reports"
    written: dict[str, str] = field(default_factory=dict, compare=False, repr=False)

    def path(self, namespace: str, table: str) -> str:
        return f"{self.root.rstrip('/')}/{namespace}/{table}"

    def name(self, namespace: str, table: str) -> str:
        return f"{namespace}.{table}"

    def run_folder(self, job: str, stamp: str) -> str:
        return f"{self.root.rstrip('/')}/runs/{job}/{stamp}"


def ensure_namespace(spark: SparkSession, name: str) -> None:
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {name}")


def read_if_written(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The Parquet files under path, or no rows if nothing has been written there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as failure:
        if failure.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def point_table(spark: SparkSession, name: str, folder: str, schema: T.StructType, market_of: str = "") -> None:
    """Make ``name`` the table of the files in folder and below.

    A table that exists is moved to the folder in one step, so readers see
    either the old files or the new ones.
    """
    columns = [(f.name, f.dataType.simpleString()) for f in schema.fields if not f.name.startswith("_")]
    if spark.catalog.tableExists(name) and spark.table(name).dtypes != columns:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    ddl = ", ".join(f"`{c}` {kind}" for c, kind in columns)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({ddl}) USING parquet OPTIONS (recursiveFileLookup 'true') "
        f"LOCATION '{folder}' TBLPROPERTIES ('market_of' '{market_of}')"
    )
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{folder}'")
    spark.catalog.refreshTable(name)


@contextmanager
def unsorted_partitions(spark: SparkSession) -> Iterator[None]:
    """Let a task keep the files of several partitions open, instead of sorting all its rows by partition.

    A task that meets more partitions than this sorts the rest.
    """
    key = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(key)
    if before == "0":
        spark.conf.set(key, "16")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def save_table(
    df: DataFrame, layout: Layout, namespace: str, table: str, partition_by: tuple[str, ...] = ()
) -> str:
    """Make df the content of table ``namespace.table`` and return its name.

    Every write goes to a folder of its own, so jobs that run at once don't
    touch each other's files, and a query that has begun on the old files can
    finish. Folders of earlier writes stay until an operator removes them;
    ``unused_folders`` names them.
    ``partition_by`` columns name subfolders and aren't columns of the table.
    Neither are those whose names begin with ``_``, but the files keep them.
    """
    spark = df.sparkSession
    ensure_namespace(spark, namespace)
    folder = f"{layout.path(namespace, table)}/run-{run_stamp()}-{uuid.uuid4().hex[:8]}"
    with unsorted_partitions(spark):
        df.write.partitionBy(*partition_by).parquet(folder)
    name = layout.name(namespace, table)
    point_table(spark, name, folder, df.drop(*partition_by).schema)
    layout.written[name] = folder
    return name


def written_folders(spark: SparkSession, layout: Layout, namespace: str) -> list[str]:
    """The folders under a namespace that writes have made, oldest first for each table."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet")
    try:
        files = reader.load(f"{layout.root.rstrip('/')}/{namespace}").inputFiles()
    except AnalysisException as failure:
        if failure.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return sorted({m[1] for file in files if (m := re.match(rf"(.*/{namespace}/[^/]+/run-[^/]+)/", file))})


def unused_folders(spark: SparkSession, layout: Layout, older_than: dt.timedelta) -> list[str]:
    """Folders of earlier writes that no table points to, for an operator to remove.

    Queries that began on a table's old files may still read them, so choose
    ``older_than`` longer than any query runs.
    """
    before = (dt.datetime.now() - older_than).strftime("run-%Y_%m_%d_%H_%M_%S_%f")
    unused = []
    for namespace in (layout.staging, layout.mart):
        ensure_namespace(spark, namespace)
        tables = [r["tableName"] for r in spark.sql(f"SHOW TABLES IN {namespace}").collect()]
        places = [spark.sql(f"DESCRIBE TABLE EXTENDED {namespace}.{t}").where("col_name = 'Location'").first() for t in tables]
        used = {name for place in places if place for name in re.findall(r"/(run-[^/]+)", place["data_type"])}
        every = ((folder, folder.rsplit("/", 1)[1]) for folder in written_folders(spark, layout, namespace))
        unused += [folder for folder, name in every if name < before and name not in used]
    return unused


def attach_tables(spark: SparkSession, folders: dict[str, str]) -> None:
    """Register tables over folders written earlier, as a new process may start with an empty catalog."""
    for name, folder in folders.items():
        ensure_namespace(spark, name.split(".")[0])
        point_table(spark, name, folder, spark.read.option("recursiveFileLookup", True).parquet(folder).schema)


def save_counted(df: DataFrame, layout: Layout, namespace: str, table: str) -> tuple[str, int]:
    """Overwrite the table like ``save_table`` and return its name with the
    number of rows written, counted during the write instead of by a scan."""
    rows = Observation(f"rows_{namespace}_{table}")
    name = save_table(df.observe(rows, F.count(F.lit(1)).alias("rows")), layout, namespace, table)
    return name, int(rows.get["rows"])


def count_rows(spark: SparkSession, counted: dict[str, int], label: str) -> DataFrame:
    """One row per table: ``label`` and its row count."""
    return spark.createDataFrame(list(counted.items()), f"{label} STRING, row_count BIGINT")


def typed(df: DataFrame, ddl: str) -> DataFrame:
    """Select df's columns cast to the declared ``name TYPE, ...`` list, in that order."""
    cols = [c.split() for c in ddl.split(",")]
    return df.select(*[F.col(name).cast(kind.lower()).alias(name) for name, kind in cols])


def write_json_lines(df: DataFrame, path: str) -> None:
    """One JSON object per row, NULL fields written out explicitly."""
    line = F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("value")
    df.select(line).write.mode("errorifexists").text(path)


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows that ``write_json_lines`` wrote from a DataFrame of this schema."""
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)


def row_counts(spark: SparkSession, named: dict[str, str], label: str) -> DataFrame:
    """One row per table: ``label`` and the table's row count."""
    parts = [
        spark.table(table).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(key).alias(label), "row_count")
        for key, table in named.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
