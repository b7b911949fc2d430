"""Sets of days, kept as the bits of one number for each month.

A listing's dates then are a row a month, and grouping them by month shrinks
them before they are shuffled. ``each_day`` turns such rows into dates again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions import month_start

def month() -> Column:
    """The month of a row's date, to group by."""
    return month_start("date").alias("month")


def day_set(where: Column | None = None) -> Column:
    """An aggregate over rows of one ``month()``: the days of their dates, or of the rows that meet a condition.

    Rows without a date form a month of their own, with one day.
    """
    bit = F.call_function("shiftleft", F.lit(1), F.coalesce(F.day("date"), F.lit(1)) - 1)
    return F.coalesce(F.bit_or(bit if where is None else F.when(where, bit)), F.lit(0))


def each_day(months: DataFrame, days: str, *others: str) -> DataFrame:
    """A row for each date in the set ``days``; the other sets become whether they hold that date."""
    rows = months.where(F.col(days) != 0).withColumn("day", F.explode(F.array(*map(F.lit, range(31)))))
    held = {name: F.getbit(name, "day") == 1 for name in others}
    return (
        rows.where(F.getbit(days, "day") == 1)
        .withColumns({"date": F.date_add("month", F.col("day")), **held})
        .drop("month", "day", days)
    )


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """rows dealt by keys to the session's number of shuffle partitions, however small they look.

    Spark merges small partitions into a few tasks, which is wrong for rows that
    grow after the shuffle.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)
