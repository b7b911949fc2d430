"""Repairs against a search through every string of edits. All turns are made up for the test."""

import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from staylens.llm.turn_repair import cheapest, repaired, repairs

TURNS = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
SOUND = re.compile("(s?(ua)+)?")
PRICE = {"K": 0, "R": 1, "D": 2, "I": 5}


def brute(kinds, most_inserts=2):
    """The cheapest edits of all, and the first of these, by trying them."""
    found = []
    for edits in itertools.product("DKR", repeat=len(kinds)):
        if any(k == "d" and e != "D" for k, e in zip(kinds, edits, strict=True)):
            continue
        late = 5 * sum(k.isupper() and e != "D" for k, e in zip(kinds, edits, strict=True))
        for inserts in range(most_inserts + 1):
            for places in itertools.combinations_with_replacement(range(len(kinds) + 1), inserts):
                audit = "".join("I" * places.count(i) + e for i, e in enumerate([*edits, ""]))
                slots = [kinds[i].lower() if e == "K" else "*" for i, e in enumerate(edits) if e != "D"]
                at = [i for i, e in enumerate(edits) if e != "D"]
                for i in reversed(places):
                    slots.insert(sum(x < i for x in at), "*")
                for m in ("ua" * (len(slots) // 2), "s" + "ua" * (len(slots) // 2)):
                    if len(m) == len(slots) and SOUND.fullmatch(m) and all(a == b or a == "*" and b != "s" for a, b in zip(slots, m, strict=True)):
                        found.append((sum(PRICE[e] for e in audit) + late, audit))
    return min(found)


@pytest.mark.parametrize("length", [1, 2, 3, 4])
def test_every_short_conversation(length):
    for kinds in map("".join, itertools.product("suaxdSU"[: 7 if length < 4 else 5], repeat=length)):
        cost, edits, _ = cheapest([kinds])
        assert (cost, "".join(edits)) == brute(kinds), kinds


def test_longer_conversations_in_blocks():
    rng = random.Random(5)
    for _ in range(60):
        kinds = "".join(rng.choices("suaxdSUA", [1, 6, 6, 1, 2, 1, 1, 1], k=rng.randint(5, 7)))
        want = brute(kinds, 1 if len(kinds) > 6 else 2)
        for size in (1, 2, 3, 7):
            cost, edits, _ = cheapest([kinds[i : i + size] for i in range(0, len(kinds), size)])
            assert (cost, "".join(edits)) <= want, (kinds, size)
            assert (cost, "".join(edits)) == want or "".join(edits).count("I") > 1


def test_blocks_do_not_change_long_conversations():
    rng = random.Random(6)
    for _ in range(30):
        kinds = "".join(rng.choices("suaxdSUA", [1, 9, 9, 1, 2, 1, 1, 1], k=60))
        whole = cheapest([kinds])
        for size in (1, 7, 25):
            cost, edits, _ = cheapest([kinds[i : i + size] for i in range(0, len(kinds), size)])
            assert (cost, "".join(edits)) == (whole[0], "".join(whole[1]))
    assert repairs("ua" * 32)["N", "A"] == (0, "K" * 64)


def collected(turns, **options):
    audits, after = repaired(turns, **options)
    rows = sorted(after.collect(), key=lambda r: (r["conv_id"] is not None, r["conv_id"], r["block"], r["place"]))
    texts = {}
    for r in rows:
        texts.setdefault(r["conv_id"], []).append((r["edit"], r["role"], r["text"]))
    return {r["conv_id"]: tuple(r)[1:] for r in audits.collect()}, texts


def test_faults_and_texts(spark):
    rows = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello. "), (1, 1, "assistant", "Hello. "), (1, 4, "user", "Where is"), (1, 5, "tool", "Here."),
        (2, 3, "assistant", "Alone!"),
        (3, None, "user", None), (3, None, None, "?"), (3, 7, "user", "\u00a0"),
        (None, 1, "system", "Be kind."), (None, 2, "user", "Yes?"), (None, 2, "assistant", "Yes?"),
    ]
    turns = spark.createDataFrame(rows, TURNS).withColumn("block", F.lit("extra"))
    audits, texts = collected(turns)
    assert audits == {
        1: (2, 0, 1, 1, 2, 6, "KKDDD"),
        2: (0, 0, 0, 0, 0, 2, "D"),
        3: (0, 1, 0, 1, 2, 6, "DDD"),
        None: (0, 0, 0, 0, 1, 2, "KRR"),
    }
    assert texts[1] == [("K", "user", "Hi."), ("K", "assistant", "Hello. ")]
    assert 2 not in texts
    assert texts[None] == [("K", "system", "Be kind."), ("R", "user", "Yes?"), ("R", "assistant", "Yes?")]
    audits, after = repaired(turns.limit(0))
    assert audits.count() == after.count() == 0


def test_a_long_conversation_spans_tasks(spark):
    rng = random.Random(8)
    texts = ["Yes.", "No.", "Why?", "So", "", "It is late.", "Fine!"]
    rows = [(1, i // 2, rng.choice(["user", "assistant"]), rng.choice(texts) + (f" {i}." if rng.random() < 0.8 else "")) for i in range(3000)]
    rows += [(c, t, "ua"[t % 2] + "x", f"{t}.") for c in range(2, 40) for t in range(4)]
    turns = spark.createDataFrame(rows, TURNS).repartition(5)
    small, small_texts = collected(turns, block_turns=5)
    large, large_texts = collected(turns.coalesce(1), block_turns=500)
    assert small == large and small_texts == large_texts
    seen, last, counts = set(), None, [0, 0, 0, 0]
    for _, _, role, text in sorted(r for r in rows if r[0] == 1):
        said = text.strip()
        counts[0 if not said else 1 if (role, text) in seen else 2 if said[-1] not in ".!?" else 3] += 1
        seen.add((role, text))
    assert list(small[1][1:4]) == counts[:3]
    assert SOUND.fullmatch("".join(t[1][0] for t in small_texts[1]))
    assert small[2] == (0, 0, 0, 0, 0, 0, "KKKK")
