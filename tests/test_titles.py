"""Near titles against a comparison of every two. All titles are made up for the test."""

import random

from pyspark.sql import functions as F

from staylens.plans.titles import listing_titles, near_title_groups, near_titles
from staylens.sources.tables import SCHEMAS, read_table
from tests.conftest import data_dir


def distance(a, b, most=2):
    """Edits between two texts, or most + 1 if there are more."""
    if abs(len(a) - len(b)) > most:
        return most + 1
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        if min(row) > most:
            return most + 1
    return row[-1]


def grouped(rows):
    """{(market, id): (group_id, size, hosts)} for (market, id, host, name) rows."""
    titles, hosts = {}, {}
    for market, i, host, name in rows:
        if i is None:
            continue
        hosts.setdefault((market, i), set()).add(host)
        if name and (title := " ".join(name.casefold().split())):
            titles.setdefault((market, title), set()).add((market, i))
    parent = {x: x for some in titles.values() for x in some}

    def top(x):
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    for some in titles.values():
        for x in some:
            parent[top(x)] = top(min(some))
    long = sorted((k for k in titles if len(k[1]) >= 10), key=lambda k: len(k[1]))
    for n, a in enumerate(long):
        for b in long[n + 1 :]:
            if len(b[1]) > len(a[1]) + 2:
                break
            if a[0] == b[0] and distance(a[1], b[1]) <= 2:
                parent[top(min(titles[a]))] = top(min(titles[b]))
    groups = {}
    for x in parent:
        groups.setdefault(top(x), []).append(x)
    return {
        x: (min(some)[1], len(some), len({h for y in some for h in hosts[y] if h is not None}))
        for some in groups.values() if len(some) > 1 for x in some
    }


def found(listings):
    return {(r["market"], r["listing_id"]): (r["group_id"], r["group_size"], r["group_hosts"]) for r in near_title_groups(listings).collect()}


def test_listings(spark):
    for scale in ("odd", "sf0.001"):
        listings = read_table(spark, data_dir(scale), "listings")
        rows = listings.select("market", "id", "host_id", "name").collect()
        assert found(listings) == grouped(rows)


def edited(rng, text, edits):
    for _ in range(edits):
        at = rng.randrange(len(text) + 1)
        text = text[:at] + rng.choice(["", "x", "é", "🏠"]) + text[at + rng.choice([0, 1]) :]
    return text


def test_made_up_titles(spark):
    rng = random.Random(4)
    rows = []
    for i in range(400):
        base = "".join(rng.choices("ab cdé", k=rng.choice([9, 10, 11, 12, 13, 40, 900])))
        rows += [(rng.choice(["LA", "Boston"]), 10 * i + k, rng.randint(0, 50), edited(rng, base, rng.randint(0, 3))) for k in range(rng.randint(1, 3))]
    rows += [("LA", 7, 1, "Cosy  FLAT\n"), ("LA", 8, None, " cosy flat"), ("LA", 9, 3, ""), ("LA", 9, 3, None), ("LA", None, 3, "cosy flat"), ("Boston", 7, 1, "cosy flat")]
    names = {"market": 0, "id": 1, "host_id": 2, "name": 3}
    full = [tuple(r[names[f.name]] if f.name in names else None for f in SCHEMAS["listings"].fields) for r in rows]
    assert found(spark.createDataFrame(full, SCHEMAS["listings"])) == grouped(rows)


def test_every_pair_within_two_edits_is_found(spark):
    rng = random.Random(5)
    titles = list({edited(rng, "sunny loft by the river", rng.randint(0, 4)) for _ in range(150)})
    table = spark.createDataFrame([("LA", i, t) for i, t in enumerate(titles)], "market STRING, id BIGINT, name STRING")
    made = listing_titles(table)
    title = {r["node"]: r["title"] for r in made.collect()}
    got = {frozenset((title[r["one"]], title[r["other"]])) for r in near_titles(made, 2, 10).collect()}
    plain = sorted(set(title.values()))
    assert got == {frozenset((a, b)) for a in plain for b in plain if a < b and distance(a, b) <= 2}
    assert near_titles(made.where(F.lit(False)), 2, 10).count() == 0
