"""Foreign-key and membership checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def missing_parent(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Child rows with a non-NULL key that equals no non-NULL parent key.

    A shuffled anti-join on the key, with the parent reduced to distinct keys
    first; it does not need either side to fit in memory.
    """
    keys = parent.where(F.col(parent_col).isNotNull()).select(F.col(parent_col).alias("_parent_key")).distinct()
    kids = child.where(F.col(child_col).isNotNull())
    return kids.join(keys, kids[child_col] == keys["_parent_key"], "left_anti")


def not_in_parent(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Child rows whose non-NULL key is ``NOT IN`` the parent column, under SQL
    three-valued logic: one NULL parent key makes the predicate unknown for
    every row, so nothing is returned then.

    Spark's own null-aware anti-join is planned only as a broadcast; this form
    stays a shuffled anti-join plus one scalar count, whatever the sizes.
    """
    parent_nulls = parent.where(F.col(parent_col).isNull()).select(F.count(F.lit(1))).scalar()
    return missing_parent(child, child_col, parent, parent_col).where(parent_nulls == 0)
