"""Periods of steady nightly prices, by market.

A market has one mean price a date, so its series is short however many rows
its calendar has. The best cuts of a series follow from the best cuts of its
beginnings.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.functions import percent_change
from staylens.sources.staging import stage_calendar
from staylens.sources.tables import read_table


def best_periods(values: np.ndarray, periods: int, shortest: int) -> list[int]:
    """Where to start each period so that the squared differences from the periods' means add up to the least.

    A series too short for so many periods of ``shortest`` values stays whole.
    """
    n = len(values)
    if n < periods * shortest:
        return [0]
    values = values - values.mean()  # so that squares of like size aren't subtracted
    sums, squares = (np.append(0, np.cumsum(v)) for v in (values, values * values))
    cost = np.full(n + 1, np.inf)  # of the values before each place, in the periods so far
    cost[0] = 0
    starts = []
    for _ in range(periods):
        now, start = np.full(n + 1, np.inf), np.zeros(n + 1, int)
        for end in range(shortest, n + 1):
            at = np.arange(end - shortest + 1)
            inside = squares[end] - squares[at] - (sums[end] - sums[at]) ** 2 / (end - at)
            every = cost[at] + inside
            start[end] = np.argmin(every)
            now[end] = every[start[end]]
        starts.append(start)
        cost = now
    cuts, end = [], n
    for start in reversed(starts):
        end = int(start[end])
        cuts.append(end)
    return cuts[::-1]


def price_periods(calendar: DataFrame, periods: int = 5, shortest: int = 14) -> DataFrame:
    """Each market's dates in periods of steady mean price, with the change from one to the next."""
    daily = calendar.where("price IS NOT NULL").groupBy("market", "date").agg(F.avg("price").alias("level"))

    def cut(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("date")
        levels, dates = rows["level"].to_numpy(), rows["date"].to_numpy()
        starts = best_periods(levels, periods, shortest)
        ends = [*starts[1:], len(levels)]
        made = [
            [*key, k, dates[a], dates[b - 1], b - a, levels[a:b].mean()]
            for k, (a, b) in enumerate(zip(starts, ends, strict=True), 1)
        ]
        return pd.DataFrame(made, columns=["market", "period", "start_date", "end_date", "days", "avg_level"])

    schema = "market STRING, period BIGINT, start_date DATE, end_date DATE, days BIGINT, avg_level DOUBLE"
    before = F.lag("avg_level").over(Window.partitionBy("market").orderBy("period"))
    return daily.groupBy("market").applyInPandas(cut, schema).withColumn("change_pct", percent_change(before, "avg_level"))


def market_price_changepoints(spark: SparkSession, root: str) -> DataFrame:
    return price_periods(stage_calendar(read_table(spark, root, "listing_calendar")))
