"""Listing ids that are one property under several ids.

Two ids link when a row of each shares host_id and title (trimmed, fully
case-folded). Each (host_id, title) group is a hyperedge over its ids; the
connected components come from iterative min-label propagation: every group
takes the least label of its members, every id the least label of its groups,
and then the label of its label (pointer jumping, so a chain of n linked
titles settles in about log n rounds rather than n), until no label falls. Links are never expanded into pairs, so a group of a
million ids costs a million rows, not a trillion. Each round is checkpointed
to the cluster's checkpoint folder, which keeps the plan short and lets a
lost executor's work be recomputed from the last round only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions import title_key
from staylens.sources.sinks import require_checkpoint_dir
from staylens.sources.tables import read_table

GROUP = ("host_id", "title")


def id_groups(listings: DataFrame) -> DataFrame:
    """Distinct (id, host_id, title) of rows with an id; title NULL where the name is NULL."""
    return (
        listings.where(F.col("id").isNotNull())
        .select(F.col("id"), "host_id", title_key("name").alias("title"))
        .distinct()
    )


def connected_components(members: DataFrame, group: tuple[str, str] = GROUP, max_rounds: int = 10_000) -> DataFrame:
    """(id, label) with label the least id of its component.

    ``members`` holds id and the two columns that name a group; rows with a NULL
    in one of these belong to no group, but their id is still a node.
    """
    require_checkpoint_dir(members.sparkSession)
    nodes = members.select("id").distinct()
    links = members.where(" AND ".join(f"{c} IS NOT NULL" for c in group)).select("id", *group).distinct()
    links = links.checkpoint()
    labels = nodes.select("id", F.col("id").alias("label")).checkpoint()
    for _ in range(max_rounds):
        group_label = links.join(labels, "id").groupBy(*group).agg(F.min("label").alias("group_label"))
        best = links.join(group_label, list(group)).groupBy("id").agg(F.min("group_label").alias("candidate"))
        step = labels.join(best, "id", "left").select(
            "id",
            F.least("label", "candidate").alias("label"),
            F.coalesce(F.col("candidate") < F.col("label"), F.lit(False)).alias("fell"),
        )
        pointer = step.select(F.col("id").alias("pointer"), F.col("label").alias("pointer_label"))
        step = step.join(pointer, step["label"] == pointer["pointer"], "left").select(
            "id",
            F.least("label", "pointer_label").alias("label"),
            (F.col("fell") | F.coalesce(F.col("pointer_label") < F.col("label"), F.lit(False))).alias("fell"),
        )
        step = step.checkpoint()
        if step.where("fell").isEmpty():
            return step.select("id", "label")
        labels = step.select("id", "label")
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")


def entity_components_for(listings: DataFrame) -> DataFrame:
    """One row per listing id: its entity (least id of its component) and the entity's size."""
    labels = connected_components(id_groups(listings))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("entity_size"))
    return labels.join(sizes, "label").select(
        F.col("id").alias("listing_id"), F.col("label").alias("entity_id"), "entity_size"
    )


def listing_entity_components(spark: SparkSession, root: str) -> DataFrame:
    return entity_components_for(read_table(spark, root, "listings"))
