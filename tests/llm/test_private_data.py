"""Personal data: strict formats against plain patterns, trees on held-out rows, odd rows.

All addresses, numbers and keys in this file are made up for the test.
"""

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from staylens.llm.boosting import BoostedTrees
from staylens.llm.private_data import KINDS, NAMED_PHONE, document_private_data, fit_selector, masked, spans_of, strict_spans

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, match):
    digits = re.sub("[^0-9]", "", match)
    if kind == "ip":
        return all(int(p.lstrip("0")[:4] or 0) <= 255 for p in match.split("."))
    if kind == "card":
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return 16 <= len(digits) <= 19 and sum(d // 10 + d % 10 for d in doubled) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def plain_spans(text):
    text = text or ""
    return [f"{k}:{m.start()}:{m.end()}" for k, p in PATTERNS.items() for m in re.finditer(p, text) if valid(k, m[0])]


TEXTS = [
    None, "", "a@b@c.de.f x@y .z@q.r-", "1.2.3.4.5.6.7.8 999.1.1.1 001.002.003.0255 1.2.3", "é@b.co ü.x@b.co@d.ee",
    "4111 1111 1111 1111 and 4111-1111-1111-1112 4111  1111", "+1 (017) 555-7713. +1 ( +49 30 1234567890123456789",
    "+12345678 +1234567-", "@" * 50 + "a@b" * 30 + ".c", "1" * 5000 + ".1.1.1", "0" * 5000 + "1.1.1.1", "x" * 30000,
]


@pytest.mark.parametrize("text", TEXTS)
def test_strict_formats(text):
    assert [f"{KINDS[k]}:{s}:{e}" for k, s, e in strict_spans(text or "")] == plain_spans(text)


def test_corpus(spark, sf):
    sf = sf.replace("sf0.001", "sf0.01")
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf}/documents.parquet").collect()}
    rows = document_private_data(spark, sf).collect()
    assert len(rows) == len(texts)
    secrets = 0
    for row in rows:
        want = plain_spans(texts[row["doc_id"]])
        assert row["base_sha256"] == hashlib.sha256(",".join(want).encode()).hexdigest()
        assert [row[f"n_{k}"] for k in PATTERNS] == [sum(w.startswith(k) for w in want) for k in PATTERNS]
        assert set(want) <= set(row["spans"].split(","))
        secrets += row["spans"].count("secret:")
    known = sum(len(re.findall(r'token = "[0-9a-fA-F]{40}"', t, re.IGNORECASE)) for t in texts.values())
    assert secrets >= 0.9 * known > 0


def test_trees_learn_an_interaction():
    rng = np.random.default_rng(3)
    x = rng.random((4000, 5))
    y = ((x[:, 1] > 0.5) ^ (x[:, 3] > 0.4)).astype(int)
    p = BoostedTrees().fit(x[:3000], y[:3000]).probability(x[3000:])
    assert ((p > 0.5) == y[3000:]).mean() > 0.95


def test_masking_and_odd_rows(spark, documents):
    docs = documents([None, "", "mail ann@example.org, now", "ip 10.0.0.1\n", "plain", "plain"]).withColumn("strict", F.lit(1))
    selector = fit_selector(docs)
    rows = {r["doc_id"]: r for r in masked(docs, selector).collect()}
    assert [rows[i]["text"] for i in range(6)] == [None, "", "mail [EMAIL], now", "ip [IP]\n", "plain", "plain"]
    assert rows[2]["n_chars"] == len("mail [EMAIL], now") and rows[2]["strict"] == 1
    assert {r["spans"] for r in spans_of(docs, selector).collect()} == {"", "email:5:20", "ip:3:11"}
    assert fit_selector(docs.limit(0)).private("token = 'abc123abc123abc123abc123'", []) == []
    assert masked(docs.limit(0), selector).count() == 0


def test_disguised_addresses_and_national_numbers(spark, documents):
    rng = np.random.default_rng(5)
    texts = [
        f"Write to {name}{i}@example{i % 7}.org or +49 30 {rng.integers(10**6, 10**7)}. Order {rng.integers(10**7, 10**9)} is paid."
        for i, name in enumerate(["ann", "bob.lee", "cy", "dora"] * 100)
    ]
    selector = fit_selector(documents(texts))
    odd = [
        "Ask jane (at) example (dot) com. Thanks", "Ask jane[at]example[dot]com now", "Please call 030 5557713 today",
        "Fax: (017) 555-7713", "Order 305557713 is paid.", "Meet 12 people @ noon",
    ]
    rows = {r["doc_id"]: r["text"] for r in masked(documents(odd), selector).collect()}
    assert [rows[i] for i in range(6)] == [
        "Ask [CONTACT]. Thanks", "Ask [CONTACT] now", "Please call [NUMBER] today", "Fax: [NUMBER]", odd[4], odd[5],
    ]


def test_private_data_without_telling_words(documents):
    """The trees find what the expressions that choose their examples can't."""
    rng = np.random.default_rng(6)
    words = "stone river lamp green early market window paper silver road".split()

    def made(i):
        name, digits = words[i % 10], rng.integers(10**6, 10**7)
        private = [f"{name}{i}@{words[i % 7]}.org", f"+49 {rng.integers(30, 99)} {digits}"][i % 2]
        return f"{' '.join(rng.choice(words, 6))} {private} {' '.join(rng.choice(words, 4))} {rng.integers(10**7, 10**9)} of 2021-03-{i % 28 + 1:02d} {name} @ {words[i % 3]}"

    selector = fit_selector(documents([made(i) for i in range(600)]))
    private = [f"the {words[i % 10]} 0{rng.integers(30, 99)} {rng.integers(10**6, 10**7)} by the road" for i in range(50)]
    private += [f"the road {words[i % 10]}{i} (at) {words[i % 7]} (dot) org is early" for i in range(50)]
    ordinary = [f"the {words[i % 10]} {rng.integers(10**7, 10**9)} of 2021-03-{i % 28 + 1:02d} by the road" for i in range(100)]
    found = [bool(selector.private(t, strict_spans(t))) for t in private + ordinary]
    assert sum(found[:50]) > 40 and sum(found[50:100]) > 40 and sum(found[100:]) < 5
    assert not any(NAMED_PHONE.search(t[: t.index("0")]) for t in private[:50])
