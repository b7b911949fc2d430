"""Neighbourhood prices, price periods and host patterns against plain versions on the tables and on made-up rows."""

import itertools
import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from staylens.plans import areas, levels, portfolios
from staylens.sources.tables import SCHEMAS, read_table
from tests.conftest import data_dir


def listing_rows(spark, rows):
    """Listings made up of dicts."""
    fields = SCHEMAS["listings"].fields
    return spark.createDataFrame([tuple(r.get(f.name) for f in fields) for r in rows], SCHEMAS["listings"])


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_intervals_hold_the_right_share_of_resampled_means(spark, scale):
    listings = read_table(spark, data_dir(scale), "listings")
    prices = defaultdict(lambda: defaultdict(list))
    for r in listings.collect():
        if r["id"] is not None and r["price"] is not None:
            prices[r["market"], r["neighbourhood"]][r["id"]].append(r["price"])
    got = areas.price_intervals(listings).collect()
    assert len(got) == len(prices)
    assert sorted(got) == sorted(areas.price_intervals(listings.repartition(7)).collect())
    rng, checked = np.random.default_rng(1), 0
    for r in got:
        some = np.array([np.mean(p) for p in prices[r["market"], r["neighbourhood"]].values()])
        assert r["listings"] == len(some) and math.isclose(r["avg_price"], some.mean())
        assert (r["lower"] is None) == (r["upper"] is None) == (len(some) < 30)
        if r["lower"] is not None and checked < 20:
            checked += 1
            means = rng.choice(some, (10_000, len(some))).mean(1)
            assert 0.015 < (means <= r["lower"]).mean() and (means < r["lower"] - 1e-9).mean() < 0.04
            assert 0.015 < (means >= r["upper"]).mean() and (means > r["upper"] + 1e-9).mean() < 0.04


def test_autocorrelation_of_few_neighbourhoods_against_all_permutations(spark):
    places = [(0, 0, 10), (0, 1, 12), (0, 2, 15), (1, 0, 9), (1, 1, 40), (2, 2, 70), (2, 3, 90)]
    rows = [
        {"market": "LA", "neighbourhood": f"n{i}", "latitude": 30 + a / 50, "longitude": b / 50, "price": p + d}
        for i, (a, b, p) in enumerate(places) for d in (-1, 0, 1)
    ]
    rows += [{"market": "Flat", "neighbourhood": f"n{i}", "latitude": 1.0 * i, "longitude": 0.0, "price": 5} for i in range(8)]
    rows += [{"market": "Few", "neighbourhood": f"n{i}", "latitude": 1.0 * i, "longitude": 0.0, "price": i} for i in range(7)]
    got = {r["market"]: tuple(r)[1:] for r in areas.price_autocorrelation(listing_rows(spark, rows)).collect()}
    assert got["Flat"] == (8, None, None) and "Few" not in got

    def metres(a, b):
        (p, s), (q, t) = ((math.radians(30 + x / 50), math.radians(y / 50)) for x, y, _ in (a, b))
        return round(6_371_000 * math.acos(min(1, math.sin(p) * math.sin(q) + math.cos(p) * math.cos(q) * math.cos(s - t))))

    near = [sorted((j for j in range(7) if j != i), key=lambda j: (metres(places[i], places[j]), j))[:5] for i in range(7)]

    def moran(level):
        z = np.array(level) - np.mean(level)
        return sum(z[i] * z[near[i]].mean() for i in range(7)) / (z @ z)

    found = moran([p for _, _, p in places])
    share = np.mean([moran(deal) >= found - 1e-9 for deal in itertools.permutations([p for _, _, p in places])])
    assert got["LA"][0] == 7 and math.isclose(got["LA"][1], found) and abs(got["LA"][2] - share) < 0.02


def test_best_periods_against_every_cut():
    rng = np.random.default_rng(2)
    for n in (9, 12, 14):
        values = np.repeat(rng.normal(size=5), 3)[:n] + rng.normal(size=n) / 5 + 1e6

        def cost(starts):
            return sum(((p - p.mean()) ** 2).sum() for p in np.split(values, starts[1:]))

        every = [(0, *c) for c in itertools.combinations(range(1, n), 2) if min(np.diff([0, *c, n])) >= 3]
        assert math.isclose(cost(levels.best_periods(values, 3, 3)), min(map(cost, every)), rel_tol=1e-6)
    assert levels.best_periods(np.arange(8.0), 3, 3) == [0]


def test_price_periods(spark):
    rows = levels.market_price_changepoints(spark, data_dir("odd")).orderBy("market", "period").collect()
    assert {r["market"]: r["period"] for r in rows} == {"Austin": 5, "Boston": 5, "LA": 5}
    for a, b in itertools.pairwise(rows):
        if a["market"] == b["market"]:
            assert a["end_date"] < b["start_date"] and b["days"] >= 14
            assert math.isclose(b["change_pct"], 100 * (b["avg_level"] / a["avg_level"] - 1), abs_tol=1e-9)
        else:
            assert b["change_pct"] is None
    short = spark.sql("SELECT 'LA' AS market, date'2021-01-01' + id AS date, double(id) AS price FROM (SELECT int(id) AS id FROM range(69))")
    assert [tuple(r)[1:2] + tuple(r)[4:] for r in levels.price_periods(short).collect()] == [(1, 69, 34.0, None)]


@pytest.mark.parametrize("scale", ["odd", "sf0.01", None])
def test_patterns_against_counting_every_set(spark, scale):
    if scale:
        listings = read_table(spark, data_dir(scale), "listings")
    else:
        hosts = [["a", "b", "c"]] * 6 + [["b", "c", "d"]] * 4 + [["a", "d"]] * 5 + [["a"]] * 90
        listings = listing_rows(spark, [{"market": "LA", "neighbourhood": n, "host_id": i} for i, some in enumerate(hosts) for n in some + some[:1]])
    places = defaultdict(set)
    for r in listings.collect():
        places[r["host_id"]].add(f"{r['market']}/{r['neighbourhood']}")
    baskets = [sorted(p) for p in places.values() if len(p) > 1]
    least = max(5, len(baskets) / 100)
    want, size = {}, 2
    common = {p for p, n in Counter(itertools.chain(*baskets)).items() if n >= least}
    while found := {s: n for s, n in Counter(s for b in baskets for s in itertools.combinations([p for p in b if p in common], size)).items() if n >= least}:
        want |= found
        size += 1
    got = {tuple(r["neighbourhoods"]): (r["hosts"], r["size"], r["host_pct"]) for r in portfolios.neighbourhood_patterns(listings).collect()}
    assert {s: x[0] for s, x in got.items()} == want
    assert all(x == (want[s], len(s), 100 * want[s] / len(baskets)) for s, x in got.items())
    if not scale:
        assert ("LA/a", "LA/b", "LA/c") in got


def test_no_listings(spark):
    nothing = listing_rows(spark, [])
    for query in (areas.price_intervals, areas.price_autocorrelation, portfolios.neighbourhood_patterns):
        assert query(nothing).count() == 0
