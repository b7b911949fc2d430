"""Streaming jobs over the raw tables read as streams of files.

Every job keeps its progress in a checkpoint folder, so a restart resumes
where the last committed micro-batch ended, without losing or repeating input.
None of them cuts off late rows: a row for an old date or key still updates
its result.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens.operators.merge import MERGED_HOST_DDL, MERGED_LISTING_DDL, merge_hosts, merge_listings
from staylens.operators.months import day_set, each_day, month
from staylens.plans.mart import apartments, hosts
from staylens.sources.sinks import output_root, read_if_written
from staylens.sources.tables import SCHEMAS, struct, table_path


@dataclass(frozen=True)
class FileStream:
    """Files of one raw table: a folder and a glob matching the table's files in it."""

    folder: str
    glob: str
    table: str
    max_files_per_trigger: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.schema(SCHEMAS[self.table]).option("pathGlobFilter", self.glob)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_trigger)
        return reader.parquet(self.folder)


def raw_stream(spark: SparkSession, root: str, table: str) -> FileStream:
    """The stream of a raw table stored as ``<root>/<table>.parquet``, a file or a folder of files."""
    path = table_path(root, table)
    files = spark.read.schema(SCHEMAS[table]).parquet(path).inputFiles()
    if any(file.endswith(f"/{table}.parquet") for file in files):
        return FileStream(root, f"{table}.parquet", table)
    return FileStream(path, "*.parquet", table)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---- deduplicated reviews -------------------------------------------------------

REVIEW_KEY = ["listing_id", "date", "market"]


def dedup_reviews(reviews: DataFrame) -> DataFrame:
    """Distinct (listing_id, date, market); NULL ids are a value like any other."""
    return reviews.select(*REVIEW_KEY).dropDuplicates(REVIEW_KEY)


def run_review_dedup(spark: SparkSession, source: FileStream, table_path: str, checkpoint: str) -> DataFrame:
    """Append each review key not seen before to the Parquet table at ``table_path``.

    The file sink's own log makes each micro-batch's files visible exactly
    once; the deduplication state lives in the checkpoint.
    """
    query = (
        dedup_reviews(source.read(spark))
        .writeStream.format("parquet")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    return spark.read.schema(SCHEMAS["listing_reviews"]).parquet(table_path)


# ---- daily availability counts --------------------------------------------------

DAILY_COUNTS = struct(
    "market STRING, date DATE, calendar_rows BIGINT, available_rows BIGINT, unavailable_rows BIGINT"
)


def daily_availability(calendar: DataFrame) -> DataFrame:
    """Calendar rows, available rows and unavailable rows per (market, date)."""
    return calendar.groupBy("market", "date").agg(
        F.count(F.lit(1)).alias("calendar_rows"),
        F.count_if(F.col("available") == "t").alias("available_rows"),
        F.count_if(F.col("available") == "f").alias("unavailable_rows"),
    )


def run_daily_availability(spark: SparkSession, source: FileStream, table_path: str, checkpoint: str) -> DataFrame:
    """Keep per-(market, date) counts current.

    The counts live in the checkpoint; there is one row for each market and day,
    so each micro-batch writes the table anew.
    """
    query = (
        daily_availability(source.read(spark))
        .writeStream.outputMode("complete")
        .foreachBatch(lambda rows, epoch: rows.write.mode("overwrite").parquet(table_path))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    return read_if_written(spark, table_path, DAILY_COUNTS)


# ---- changes of availability ------------------------------------------------------

FLIPS = struct("market STRING, listing_id BIGINT, date DATE, change BIGINT, free BOOLEAN")
# The days of a listing's month with a known status, and those of them that are free.
NIGHTS = struct("market STRING, listing_id BIGINT, month DATE, known INT, free INT")
NIGHT = ("market", "listing_id", "date")


def calendar_look(calendar: DataFrame) -> DataFrame:
    """What some calendar rows say of each listing's month; a night is free if any of the listing's units is."""
    rows = calendar.where("listing_id IS NOT NULL AND available IN ('t', 'f')")
    return rows.groupBy("market", "listing_id", month()).agg(
        day_set().alias("known"), day_set(F.col("available") == "t").alias("free")
    )


def _epochs(spark: SparkSession, path: str, schema: T.StructType, epoch: int) -> DataFrame:
    """What micro-batches before ``epoch`` stored, each in a folder of its own."""
    full = T.StructType([*schema.fields, T.StructField("epoch", T.LongType())])
    return read_if_written(spark, path, full).where(F.col("epoch") < epoch)


def run_availability_flips(spark: SparkSession, source: FileStream, table_path: str, checkpoint: str) -> DataFrame:
    """Append the changes that newly arrived calendar files bring to the table at ``table_path``.

    The rows of one micro-batch are one look at the calendar. A night changes
    if a look shows it free where the last word was taken, or the reverse. What
    is known of a listing's month is stored beside the checkpoint's own files
    whenever a look brings rows for it. A replayed micro-batch starts from the
    same earlier ones and writes the same rows.
    """
    nights = f"{checkpoint}/nights"

    def compare(batch: DataFrame, epoch: int) -> None:
        session = batch.sparkSession
        look = calendar_look(batch).select("market", "listing_id", "month", F.struct("known", "free").alias("look"))
        state = F.struct("epoch", "known", "free").alias("state")
        both = _epochs(session, nights, NIGHTS, epoch).select("market", "listing_id", "month", state)
        months = (
            both.unionByName(look, allowMissingColumns=True)
            .groupBy("market", "listing_id", "month")
            .agg(F.max("state").alias("state"), F.max("look").alias("look"))
            .where("look IS NOT NULL")
        )
        known, free = (F.coalesce(f"state.{c}", F.lit(0)) for c in ("known", "free"))
        seen, now = F.col("look.known"), F.col("look.free")
        after = months.select(
            "market",
            "listing_id",
            "month",
            known.bitwiseOR(seen).alias("known"),
            free.bitwiseAND(F.bitwise_not(seen)).bitwiseOR(now).alias("free"),
            known.bitwiseAND(seen).bitwiseAND(free.bitwiseXOR(now)).alias("turned"),
        )
        after.write.mode("overwrite").parquet(f"{nights}/epoch={epoch}")
        stored = T.StructType([*NIGHTS.fields, T.StructField("turned", T.IntegerType())])
        turned = each_day(session.read.schema(stored).parquet(f"{nights}/epoch={epoch}"), "turned", "free")
        earlier = _epochs(session, table_path, FLIPS, epoch).select(*NIGHT, "change")
        changes = (
            earlier.unionByName(turned.select(*NIGHT, "free"), allowMissingColumns=True)
            .groupBy(*NIGHT)
            .agg((F.coalesce(F.max("change"), F.lit(0)) + 1).alias("change"), F.max("free").alias("free"))
            .where("free IS NOT NULL")
        )
        changes.write.mode("overwrite").parquet(f"{table_path}/epoch={epoch}")

    query = (
        source.read(spark)
        .writeStream.foreachBatch(compare)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    return read_if_written(spark, table_path, FLIPS).select(*FLIPS.fieldNames())


# ---- incremental merges -----------------------------------------------------------

BUCKET = T.StructField("bucket", T.LongType())


def _bucket(column: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(buckets)).cast("bigint").alias("bucket")


class Facts:
    """Distinct rows that a stream has brought, kept by micro-batch and bucket."""

    def __init__(self, path: str, schema: T.StructType, by: str, buckets: int):
        self.path, self.schema, self.by, self.buckets = path, schema, by, buckets

    def until(self, spark: SparkSession, epoch: int) -> DataFrame:
        """Rows of micro-batches up to ``epoch``, with their bucket."""
        full = T.StructType([*self.schema.fields, T.StructField("epoch", T.LongType()), BUCKET])
        return read_if_written(spark, self.path, full).where(F.col("epoch") <= epoch).drop("epoch")

    def add(self, rows: DataFrame, epoch: int) -> set[int]:
        """Store the rows that no earlier micro-batch brought; return their buckets.

        A replayed micro-batch finds the same earlier ones and writes the same rows.
        """
        names = self.schema.fieldNames()
        new = rows.select(*names).subtract(self.until(rows.sparkSession, epoch - 1).select(*names))
        folder = f"{self.path}/epoch={epoch}"
        dealt = new.withColumn("bucket", _bucket(self.by, self.buckets)).repartition("bucket")
        dealt.write.mode("overwrite").partitionBy("bucket").parquet(folder)
        written = rows.sparkSession.read.schema(T.StructType([*self.schema.fields, BUCKET])).parquet(folder)
        return {r["bucket"] for r in written.select("bucket").distinct().collect()}


def _replace(merged: DataFrame, by: str, buckets: int, table: str) -> None:
    """Put the merged rows in the place of their buckets' rows; other buckets stay."""
    dealt = merged.withColumn("bucket", _bucket(by, buckets)).repartition("bucket")
    dealt.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(table)


def _merged(spark: SparkSession, table: str, ddl: str) -> DataFrame:
    return read_if_written(spark, table, T.StructType([*struct(ddl).fields, BUCKET])).drop("bucket")


LISTING_COLUMNS = [f.name for f in SCHEMAS["listings"].fields]
STAY_SCHEMA = struct("market STRING, listing_id BIGINT, maximum_nights BIGINT")


def run_listing_merge(
    spark: SparkSession, listings: FileStream, calendar: FileStream, table_root: str, checkpoint: str, buckets: int = 64
) -> DataFrame:
    """Keep the merged listings current as listing and calendar files arrive.

    Each micro-batch merges anew the buckets of listing ids for which it brings
    facts not seen before, from all stored facts. ``buckets`` must stay the
    same for a table.
    """
    table = f"{table_root}/merged"
    known = Facts(f"{table_root}/listings", SCHEMAS["listings"], "id", buckets)
    stays = Facts(f"{table_root}/stays", STAY_SCHEMA, "listing_id", buckets)

    def merge(batch: DataFrame, epoch: int) -> None:
        touched = known.add(batch.where("kind = 'listing' AND id IS NOT NULL"), epoch)
        touched |= stays.add(batch.where("kind = 'calendar' AND listing_id IS NOT NULL"), epoch)
        if touched:
            both = (f.until(batch.sparkSession, epoch).where(F.col("bucket").isin(touched)).drop("bucket") for f in (known, stays))
            _replace(merge_listings(apartments(*both)), "listing_id", buckets, table)

    listing_rows = listings.read(spark).select(
        F.lit("listing").alias("kind"),
        *LISTING_COLUMNS,
        F.lit(None).cast("bigint").alias("listing_id"),
        F.lit(None).cast("bigint").alias("maximum_nights"),
    )
    calendar_rows = calendar.read(spark).select(
        F.lit("calendar").alias("kind"),
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in SCHEMAS["listings"].fields if f.name != "market"],
        F.col("market"),
        F.col("listing_id"),
        F.col("maximum_nights"),
    )
    query = (
        listing_rows.unionByName(calendar_rows)
        .writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    return _merged(spark, table, MERGED_LISTING_DDL)


HOST_ROW_SCHEMA = struct("market STRING, host_id BIGINT, host_name STRING, calculated_host_listings_count BIGINT")


def run_host_merge(
    spark: SparkSession, listings: FileStream, table_root: str, checkpoint: str, buckets: int = 64
) -> DataFrame:
    """Keep the merged hosts current as listing files arrive, as ``run_listing_merge`` does for listings."""
    table = f"{table_root}/merged"
    known = Facts(f"{table_root}/hosts", HOST_ROW_SCHEMA, "host_id", buckets)

    def merge(batch: DataFrame, epoch: int) -> None:
        touched = known.add(batch, epoch)
        if touched:
            rows = known.until(batch.sparkSession, epoch).where(F.col("bucket").isin(touched)).drop("bucket")
            _replace(merge_hosts(hosts(rows)), "host_id", buckets, table)

    query = (
        listings.read(spark)
        .select(*HOST_ROW_SCHEMA.fieldNames())
        .writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    return _merged(spark, table, MERGED_HOST_DDL)


# ---- entry points over a folder of raw tables -------------------------------------

def _places(spark: SparkSession, job: str, root: str) -> tuple[str, str]:
    """Output and checkpoint folders of a job over one input root.

    The checkpoint sits beside the output it describes, so progress and
    results always move, and disappear, together.
    """
    tag = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]
    base = f"{output_root(spark)}/streams/{job}/{tag}"
    return f"{base}/table", f"{base}/checkpoint"


def review_stream_dedup(spark: SparkSession, root: str) -> DataFrame:
    out, ckpt = _places(spark, "review_dedup", root)
    return run_review_dedup(spark, raw_stream(spark, root, "listing_reviews"), out, ckpt)


def calendar_stream_daily_availability(spark: SparkSession, root: str) -> DataFrame:
    out, ckpt = _places(spark, "daily_availability", root)
    return run_daily_availability(spark, raw_stream(spark, root, "listing_calendar"), out, ckpt)


def listing_merge_incremental(spark: SparkSession, root: str) -> DataFrame:
    out, ckpt = _places(spark, "listing_merge", root)
    return run_listing_merge(spark, raw_stream(spark, root, "listings"), raw_stream(spark, root, "listing_calendar"), out, ckpt)


def host_merge_incremental(spark: SparkSession, root: str) -> DataFrame:
    out, ckpt = _places(spark, "host_merge", root)
    return run_host_merge(spark, raw_stream(spark, root, "listings"), out, ckpt)


REVIEW_STREAM_DEDUP_SQL = "SELECT DISTINCT listing_id, date, market FROM listing_reviews"
CALENDAR_STREAM_DAILY_AVAILABILITY_SQL = """
SELECT market, date, count(*) AS calendar_rows, count(*) FILTER (WHERE available = 't') AS available_rows,
       count(*) FILTER (WHERE available = 'f') AS unavailable_rows
FROM listing_calendar GROUP BY market, date
"""
