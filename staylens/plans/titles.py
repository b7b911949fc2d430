"""Listings that advertise under nearly the same title.

Two titles within two edits of each other still share half of their text: cut
one into four pieces, and at least two of them stand in the other unchanged, at
most two characters away from their place. So each title is filed under every
two of its pieces and looked up under the two pieces that such a neighbour could
have. Only titles that meet under one key are compared, and equal titles are
compared once for all their listings.
"""

from __future__ import annotations

from itertools import combinations, product

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens.plans.entities import connected_components
from staylens.sources.sinks import require_checkpoint_dir
from staylens.sources.tables import read_table

LISTING = ("market", "listing_id")
LINK = ("one", "other")


@F.pandas_udf(T.StringType())
def _plain(titles: pd.Series) -> pd.Series:
    return titles.str.casefold().str.split().str.join(" ")


def listing_titles(listings: DataFrame) -> DataFrame:
    """Distinct (market, listing_id, title, node): case folded, each run of white space one blank; node stands for the title."""
    title = _plain("name").alias("title")
    rows = listings.where("id IS NOT NULL AND name IS NOT NULL").select("market", F.col("id").alias("listing_id"), title)
    return rows.where("title <> ''").distinct().withColumn("node", F.md5(F.concat_ws("\n", "market", "title")))


def _pieces(edits: int) -> int:
    return edits + 2


def _searches(edits: int) -> list[tuple[int, int, int, int, int]]:
    """(first, second, longer, first_shift, second_shift): which pieces of a title to look for, and where.

    ``longer`` is by how much the searching title is longer. A shift costs as
    many insertions or deletions as it differs from the one before it.
    """
    pairs, shifts = combinations(range(_pieces(edits)), 2), range(-edits, edits + 1)
    every = product(pairs, range(edits + 1), shifts, shifts)
    return [(i, j, d, a, b) for (i, j), d, a, b in every if abs(a) + abs(b - a) + abs(d - b) <= edits]


def _filed(titles: DataFrame, searches: list[tuple[int, int, int, int, int]], edits: int) -> DataFrame:
    """titles once for each search, with the key that it looks under."""
    names = ("first", "second", "longer", "first_shift", "second_shift")
    options = F.array(*[F.struct(*[F.lit(v).alias(n) for n, v in zip(names, s, strict=True)]) for s in searches])
    rows = titles.select("market", "node", "title", F.length("title").alias("size"), F.explode(options).alias("s"))
    rows = rows.select("market", "node", "title", "size", "s.*").withColumn("length", F.col("size") - F.col("longer"))

    def start(piece: Column) -> Column:
        return F.floor(piece * F.col("length") / _pieces(edits))

    def part(piece: str) -> tuple[Column, Column, Column]:
        at, shift = F.col(piece), F.col(f"{piece}_shift")
        begin, size = start(at) + shift, start(at + 1) - start(at)
        return F.substr("title", begin + 1, size), begin, begin + size

    first, begin, _ = part("first")
    second, _, end = part("second")
    key = F.xxhash64("market", "length", "first", "second", first, second).alias("key")
    return rows.where((begin >= 0) & (end <= F.col("size"))).select(key, "node", "title", "longer")


def near_titles(titles: DataFrame, edits: int, shortest: int) -> DataFrame:
    """(one, other): nodes of different titles of a market, ``edits`` or fewer insertions, deletions and replacements apart.

    Both have at least ``shortest`` characters, which must be twice the number
    of pieces or more.
    """
    long = titles.where(F.length("title") >= shortest).select("market", "node", "title").distinct()
    filed = _filed(long, [s for s in _searches(edits) if s[2:] == (0, 0, 0)], edits).toDF("key", "one", "one_title", "zero")
    sought = _filed(long, _searches(edits), edits).toDF("key", "other", "other_title", "longer")
    once = (F.col("longer") > 0) | (F.col("one_title") < F.col("other_title"))
    near = F.levenshtein("one_title", "other_title", edits) >= 0
    return filed.join(sought, "key").where(once & near).select(*LINK).distinct()


def near_title_groups(listings: DataFrame, edits: int = 2, shortest: int = 10) -> DataFrame:
    """Listings of a market that are linked by equal or nearly equal titles, directly or through others.

    Titles under ``shortest`` characters have to be equal. Listings without a
    link have no row.
    """
    require_checkpoint_dir(listings.sparkSession)
    titles = listing_titles(listings).checkpoint()
    near = near_titles(titles, edits, shortest)
    # Titles belong together if they are near, or if one listing has had them both.
    ends = near.select(F.explode(F.array(*LINK)).alias("id"), *LINK)
    by_listing = titles.groupBy(*LISTING).agg(F.min("node").alias("least"), F.max("node").alias("most")).where("least < most")
    both = titles.join(by_listing, [*LISTING]).select(F.col("node").alias("id"), "market", F.col("listing_id").cast("string"))
    labels = connected_components(ends.unionByName(both.toDF("id", *LINK)), LINK).toDF("node", "label")
    named = titles.join(labels, "node", "left").groupBy(*LISTING).agg(F.min(F.coalesce("label", "node")).alias("label"))

    hosts = listings.where("host_id IS NOT NULL").select("market", F.col("id").alias("listing_id"), "host_id").distinct()
    groups = named.join(hosts, [*LISTING], "left").groupBy("label").agg(
        F.min("listing_id").alias("group_id"),
        F.count_distinct("listing_id").alias("group_size"),
        F.count_distinct("host_id").alias("group_hosts"),
    )
    return named.join(groups.where("group_size > 1"), "label").select(*LISTING, "group_id", "group_size", "group_hosts")


def listing_near_title_groups(spark: SparkSession, root: str) -> DataFrame:
    return near_title_groups(read_table(spark, root, "listings"))
