"""How listing prices differ between neighbourhoods, and how sure that is.

Listings are first counted by price, or averaged by neighbourhood. What is then
worked on in one piece grows with the number of different prices or places, not
with the number of listings.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.plans.comparables import EARTH_RADIUS_M
from staylens.sources.tables import read_table

AREA = ("market", "neighbourhood")
CUBE = ("market", "room_type", "neighbourhood")


def price_cube_for(listings: DataFrame) -> DataFrame:
    """Prices for every combination of market, room type and neighbourhood, with all subtotals; NULL means all."""
    return (
        listings.where("id IS NOT NULL")
        .cube(*CUBE)
        .agg(
            F.count(F.lit(1)).alias("listing_rows"),
            F.count_distinct("id").alias("listings"),
            F.avg("price").alias("avg_price"),
            F.median("price").alias("median_price"),
        )
    )


def _rng(*key: str) -> np.random.Generator:
    """Random numbers that are the same on every run."""
    return np.random.default_rng(zlib.crc32("\n".join(key).encode()))


def price_intervals(listings: DataFrame, draws: int = 4000, least: int = 30) -> DataFrame:
    """Each neighbourhood's mean price with a 95% interval, from means of resampled listings.

    Drawing n of n listings with replacement comes down to drawing how often
    each price comes up, so a neighbourhood is one group of prices and counts.
    Below ``least`` listings there is no interval.
    """
    price = listings.where("id IS NOT NULL AND price IS NOT NULL").groupBy(*AREA, "id").agg(F.avg("price").alias("price"))
    counts = price.groupBy(*AREA, "price").agg(F.count(F.lit(1)).alias("n"))

    def interval(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("price")
        prices, times = rows["price"].to_numpy(), rows["n"].to_numpy()
        total = int(times.sum())
        limits: list = [None, None]
        if total >= least:
            rng, means = _rng(*key), []
            step = max(1, 4_000_000 // len(prices))
            for at in range(0, draws, step):
                means.append(rng.multinomial(total, times / total, min(step, draws - at)) @ prices / total)
            limits = np.quantile(np.concatenate(means), [0.025, 0.975]).tolist()
        return pd.DataFrame([[*key, total, float(times @ prices / total), *limits]], columns=rows_out)

    rows_out = [*AREA, "listings", "avg_price", "lower", "upper"]
    schema = "market STRING, neighbourhood STRING, listings BIGINT, avg_price DOUBLE, lower DOUBLE, upper DOUBLE"
    return counts.groupBy(*AREA).applyInPandas(interval, schema)


def _neighbours(latitude: np.ndarray, longitude: np.ndarray, nearest: int) -> np.ndarray:
    """For each place the indices of its nearest others by metres on the globe; of ties, the first ones."""
    phi, theta = np.radians(latitude), np.radians(longitude)
    found = np.empty((len(phi), nearest), int)
    for i in range(len(phi)):
        half = np.sin((phi - phi[i]) / 2) ** 2 + np.cos(phi) * np.cos(phi[i]) * np.sin((theta - theta[i]) / 2) ** 2
        metres = np.rint(2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(np.minimum(half, 1))))
        metres[i] = np.inf
        found[i] = np.argsort(metres, kind="stable")[:nearest]
    return found


def price_autocorrelation(listings: DataFrame, nearest: int = 5, deals: int = 20_000) -> DataFrame:
    """Whether dear neighbourhoods lie next to dear ones (Moran's I over the nearest neighbours), by market.

    p_value is the share of ``deals``, each of which hands the market's price
    levels out to its neighbourhoods at random, that look at least as clustered.
    """
    levels = listings.where("price > 0").groupBy(*AREA).agg(
        F.median("price").alias("level"), F.avg("latitude").alias("latitude"), F.avg("longitude").alias("longitude")
    )

    def clustered(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        columns = ["market", "neighbourhoods", "autocorrelation", "p_value"]
        if len(rows) < nearest + 2:
            return pd.DataFrame(columns=columns)
        rows = rows.sort_values("neighbourhood")  # by code point, which settles ties
        around = _neighbours(rows["latitude"].to_numpy(), rows["longitude"].to_numpy(), nearest)
        z = rows["level"].to_numpy() - rows["level"].mean()
        if rows["level"].nunique() == 1:
            return pd.DataFrame([[*key, len(rows), None, None]], columns=columns)

        def statistic(dealt: np.ndarray) -> np.ndarray:
            return (dealt * dealt[:, around].mean(2)).sum(1) / (z @ z)

        found, rng, least = statistic(z[None])[0], _rng(*key), 0
        step = max(1, 2_000_000 // around.size)
        for at in range(0, deals, step):
            dealt = rng.permuted(np.tile(z, (min(step, deals - at), 1)), axis=1)
            least += int((statistic(dealt) >= found - 1e-9).sum())
        return pd.DataFrame([[*key, len(rows), found, least / deals]], columns=columns)

    schema = "market STRING, neighbourhoods BIGINT, autocorrelation DOUBLE, p_value DOUBLE"
    return levels.groupBy("market").applyInPandas(clustered, schema)


def price_cube(spark: SparkSession, root: str) -> DataFrame:
    return price_cube_for(read_table(spark, root, "listings"))


def neighbourhood_price_interval(spark: SparkSession, root: str) -> DataFrame:
    return price_intervals(read_table(spark, root, "listings"))


def neighbourhood_price_autocorrelation(spark: SparkSession, root: str) -> DataFrame:
    return price_autocorrelation(read_table(spark, root, "listings"))


PRICE_CUBE_SQL = """
SELECT market, room_type, neighbourhood, count(*) AS listing_rows, count(DISTINCT id) AS listings,
       avg(price) AS avg_price, median(price) AS median_price
FROM listings WHERE id IS NOT NULL GROUP BY CUBE (market, room_type, neighbourhood)
"""
