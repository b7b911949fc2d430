"""What the text jobs share: reading tables, staging results and Arrow batches."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens.sources.sinks import require_checkpoint_dir
from staylens.sources.tables import table_path

# The Arrow and Spark type of each kind of column that the jobs make.
TYPES = {
    "bigint": (pa.int64(), T.LongType()),
    "int": (pa.int32(), T.IntegerType()),
    "double": (pa.float64(), T.DoubleType()),
    "boolean": (pa.bool_(), T.BooleanType()),
    "string": (pa.string(), T.StringType()),
    "binary": (pa.binary(), T.BinaryType()),
    "array<bigint>": (pa.list_(pa.int64()), T.ArrayType(T.LongType())),
    "array<double>": (pa.list_(pa.float64()), T.ArrayType(T.DoubleType())),
    "array<string>": (pa.list_(pa.string()), T.ArrayType(T.StringType())),
}

# Lower-cases A-Z and leaves every other byte as it is.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def run_folder(spark: SparkSession, label: str) -> str:
    """A new folder of this run in the storage that all executors share."""
    return f"{require_checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def staged(df: DataFrame, label: str) -> DataFrame:
    """df written once to shared storage and read from there.

    Later uses neither recompute it nor depend on the executors that made it.
    """
    folder = run_folder(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def record_batch(columns: Iterable, fields: dict[str, str]) -> pa.RecordBatch:
    arrays = [pa.array(c, type=TYPES[kind][0]) for c, kind in zip(columns, fields.values(), strict=True)]
    return pa.RecordBatch.from_arrays(arrays, names=list(fields))


def schema_of(fields: dict[str, str]) -> T.StructType:
    return T.StructType([T.StructField(name, TYPES[kind][1]) for name, kind in fields.items()])


def with_computed(
    df: DataFrame,
    fields: dict[str, str],
    compute: Callable[..., Iterable],
    inputs: tuple[str, ...] = ("text",),
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """The ``keep`` columns of df (default: all) with new columns that ``compute`` makes of the inputs.

    ``compute`` gets a batch of rows as one list of values for each input column
    and returns one list for each field. A column of df that bears a new
    column's name is replaced; inputs are read before that.
    """
    taken = {name.lower() for name in fields}
    kept = [c for c in (df.columns if keep is None else keep) if c.lower() not in taken]
    source = df.select(*kept, *[c for c in inputs if c not in kept])
    at = [source.columns.index(c) for c in inputs]
    schema = T.StructType([source.schema[c] for c in kept] + schema_of(fields).fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = list(compute(*[batch.column(i).to_pylist() for i in at])) if batch.num_rows else [[]] * len(fields)
            new = record_batch(made, fields)
            yield pa.RecordBatch.from_arrays(batch.columns[: len(kept)] + new.columns, names=kept + list(fields))

    return source.mapInArrow(run, schema)


def with_text(docs: DataFrame, text: Column, columns: Sequence[str]) -> DataFrame:
    """``columns`` of docs, their text replaced and its length in n_chars, if they have it, brought up to date."""
    new = {"text": text, "n_chars": F.length(text).cast("bigint")}
    return docs.select(*[new.get(c, F.col(f"`{c}`")).alias(c) for c in columns])
