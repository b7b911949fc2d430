"""Quoted messages put back into the conversations they were made from. All messages are made up for the test."""

import random

from pyspark.sql import functions as F

from staylens.llm.quotes import conversations, levels, matches

MESSAGES = "message_id BIGINT, conv_id BIGINT, role STRING, text STRING"


def quote(text):
    return "\n".join(f"> {line}" if not line.startswith(">") else f">{line}" for line in text.split("\n"))


def test_levels():
    text = "Yes.\n\nAnn wrote:\n> Shall we?\n> \n> Bob wrote:\n>> It rains.\n> > Still.\nBye"
    assert levels(text)[:3] == [["Yes.", "", "Bye"], ["Shall we?", ""], ["It rains.", "Still."]]


def test_threads_come_back(spark):
    rng = random.Random(3)
    words = "sea wind boat rope sail tide rock gull net oar".split()
    rows, want, full, own = [], {}, {}, {}
    for group in range(3):
        ids = []
        for k in range(60):
            i = k * 3 + group
            own[i] = "\n".join(" ".join(rng.choices(words, k=8)) for _ in range(rng.randint(1, 3)))
            parent = rng.choice(ids) if ids and rng.random() < 0.95 else None
            full[i] = own[i] + (f"\n\nSomeone wrote:\n{quote(full[parent])}" if parent is not None else "")
            start, depth = (want[parent][1], want[parent][2] + 1) if parent is not None else (i, 0)
            want[i] = (parent, start, depth, own[i])
            rows.append((i, group, "user", full[i]))
            ids.append(i)
    rng.shuffle(rows)
    got = conversations(spark.createDataFrame(rows, MESSAGES)).collect()
    assert {r["message_id"]: (r["parent_id"], r["thread_id"], r["depth"], r["text"]) for r in got} == want


def test_rewrapped_and_partial_quotes(spark):
    rows = [
        (1, 1, "user", "The ferry leaves at nine.\nBring your own lunch, please."),
        (2, 1, "user", "> the ferry  leaves at nine. Bring\n> your own lunch, please.\nFine."),
        (3, 1, "user", "> Bring your own lunch, please.\nWhy?"),
        (4, 2, "user", "> Bring your own lunch, please.\nFiled elsewhere"),
    ]
    got = conversations(spark.createDataFrame(rows, MESSAGES))
    assert {r["message_id"]: (r["parent_id"], r["text"]) for r in got.where("message_id > 1").collect()} == {
        2: (1, "Fine."), 3: (1, "Why?"), 4: (1, "Filed elsewhere"),
    }


def test_odd_rows(spark):
    rows = [(1, 1, None, None), (2, 1, "user", ""), (2, 1, "user", ""), (None, 1, "user", "lost"), (3, None, "user", "> > >"), (4, 1, "a", "same"), (5, 1, "a", "same\n> same")]
    messages = spark.createDataFrame(rows, MESSAGES).withColumn("depth", F.lit("extra"))
    got = sorted(tuple(r[c] for c in ("message_id", "parent_id", "depth", "text")) for r in conversations(messages).collect())
    assert got == [(1, None, 0, ""), (2, None, 0, ""), (3, None, 0, ""), (4, None, 0, "same"), (5, 4, 1, "same")]
    assert conversations(messages.limit(0)).count() == 0


def test_context_tells_common_passages_apart(spark):
    rows = [
        (1, 1, "user", "Is the boat in?"),
        (2, 2, "user", "Is the rope dry?"),
        (3, 1, "user", "Yes.\n> Is the boat in?"),
        (4, 2, "user", "Yes.\n> Is the rope dry?"),
        (5, None, "user", "Good.\n> Yes.\n>> Is the boat in?"),
        (6, 7, "user", "Fine.\n> Yes.\n>> Is the rope dry?"),
    ]
    got = conversations(spark.createDataFrame(rows, MESSAGES)).collect()
    assert {r["message_id"]: (r["parent_id"], r["thread_id"]) for r in got} == {
        1: (None, 1), 2: (None, 2), 3: (1, 1), 4: (2, 2), 5: (3, 1), 6: (4, 2),
    }


def test_a_passage_that_spans_many_tasks(spark):
    known = spark.range(0, 4000, 4).selectExpr("7L AS key", "id AS message_id")
    quoted = spark.range(0, 4000).selectExpr("7L AS key", "id AS message_id", "5L AS worth")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {r["message_id"]: r["parent_id"] for r in matches(known, quoted).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert got == {i: (i - 1) // 4 * 4 for i in range(1, 4000)}
