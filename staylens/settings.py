"""Session settings the jobs are planned for.

Adaptive execution re-plans joins from runtime sizes (broadcasting only a side
measured under the threshold), coalesces small shuffle partitions and splits
skewed ones, so a key holding a third of the rows is cut across tasks. Size
``spark.sql.shuffle.partitions`` for the largest shuffle (about 128 MB per
partition after the map side) and let adaptive execution coalesce the rest.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def recommended(shuffle_partitions: int) -> dict[str, str]:
    return {
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
        "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
    }


def configure(builder: SparkSession.Builder, shuffle_partitions: int) -> SparkSession.Builder:
    for key, value in recommended(shuffle_partitions).items():
        builder = builder.config(key, value)
    return builder
