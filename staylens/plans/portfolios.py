"""What hosts have in common: the neighbourhoods they combine, and their kinds."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.sources.tables import read_table


def neighbourhood_patterns(listings: DataFrame, least_hosts: int = 5, least_pct: int = 1) -> DataFrame:
    """Sets of two or more neighbourhoods that many hosts all have.

    Hosts with at least two neighbourhoods count. A set needs ``least_hosts`` of
    them and ``least_pct`` percent. Sets of any size are found by growing
    patterns from common ones (FP-growth), which Spark spreads by their least
    common member.
    """
    place = F.concat_ws("/", "market", "neighbourhood")
    baskets = listings.groupBy("host_id").agg(F.collect_set(place).alias("items")).where("size(items) > 1").select("items")
    total = baskets.count()
    least = max(least_hosts, -(-total * least_pct // 100))
    # Half a host below the least share, so that rounding can't raise it.
    found = FPGrowth(itemsCol="items", minSupport=min(1.0, (least - 0.5) / max(total, 1))).fit(baskets).freqItemsets
    return found.where((F.size("items") > 1) & (F.col("freq") >= least)).select(
        F.array_sort("items").alias("neighbourhoods"),
        F.size("items").cast("bigint").alias("size"),
        F.col("freq").alias("hosts"),
        (100 * F.col("freq") / F.lit(max(total, 1))).alias("host_pct"),
    )


def host_neighbourhood_patterns(spark: SparkSession, root: str) -> DataFrame:
    return neighbourhood_patterns(read_table(spark, root, "listings"))
