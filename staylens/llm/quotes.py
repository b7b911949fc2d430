"""Rebuilding conversations from messages that quote what they answer.

Quoted lines start with one ``>`` for each level. The passage at level one is
what the answered message said itself; level two is what that message quoted in
turn. Normalised passages are hashed and looked up among those of all messages;
where many said the same, the passage that it answered tells them apart.
Replies then follow from message to message up to the start of their
conversation, and quotes are left out of the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.common import record_batch, schema_of, staged, with_computed

MARKS = re.compile(r"(?:[ \t]?>)+")
# The line above a quote that says whose words follow.
CREDIT = re.compile(r"\b(?:wrote|writes|said|schrieb|a écrit|escribió) ?:\s*$", re.IGNORECASE)
# What a match is worth: a passage with the one it answers, a passage, or a line's length.
WITH_CONTEXT, WHOLE = 1 << 40, 1 << 24


def levels(text: str | None) -> list[list[str]]:
    """The lines of a message by quote level, without their marks; level 0 is the author's own."""
    found: list[list[str]] = [[], [], []]
    after = 0  # the level of the next line that isn't blank
    for line in reversed((text or "").split("\n")):
        marks = MARKS.match(line)
        level = marks[0].count(">") if marks else 0
        body = line[marks.end() :].removeprefix(" ") if marks else line
        if level < after and CREDIT.search(body):
            continue
        if body.strip():
            after = level
        while len(found) <= level:
            found.append([])
        found[level].append(body)
    return [lines[::-1] for lines in found]


def key(*passages: list[str]) -> int | None:
    """A hash of passages that wrapping, spacing and case don't change; None if one is empty."""
    plain = [" ".join(" ".join(lines).split()).lower() for lines in passages]
    return xxhash.xxh3_64_intdigest("\n".join(plain)) - 2**63 if all(plain) else None


def keys(own: list[str], below: list[str]) -> dict[int, int]:
    """The hashes by which a passage is known, with what a match of each is worth."""
    found = {key([line]): len(line) for line in own}
    found |= {key(own): WHOLE, key(own, below): WITH_CONTEXT}
    found.pop(None, None)
    return found


def parsed(text: str | None) -> tuple:
    """A message's own text, the hashes it is known by, and those of what it quotes with their worth."""
    own, first, second = levels(text)[:3]
    quoted = keys(first, second)
    return "\n".join(own).strip(), list(keys(own, first)), list(quoted), list(quoted.values())


FOUND = {"message_id": "bigint", "key": "bigint", "worth": "bigint", "parent_id": "bigint"}


def _last_known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """FOUND for the quoted passages of sorted (key, message_id, worth) rows; known ones have worth 0.

    The last row has no message_id and holds the last known passage.
    """
    last_key, last_id = np.zeros(1, np.int64), np.full(1, -1, np.int64)
    some = False  # whether a known passage has come yet
    for batch in batches:
        if not batch.num_rows:
            continue
        key, message, worth = (c.to_numpy() for c in batch.columns)
        known = worth == 0
        at = np.maximum.accumulate(np.where(known, np.arange(1, len(key) + 1), 0))
        keys, ids = np.append(last_key, key), np.append(last_id, message)
        missing = (keys[at] != key) | ((at == 0) & (not some))
        asked = ~known
        parents = pa.array(ids[at][asked], mask=missing[asked])
        yield record_batch([message[asked], key[asked], worth[asked], parents], FOUND)
        last_key, last_id = keys[at[-1:]], ids[at[-1:]]
        some = some or bool(known.any())
    if some:
        yield record_batch([[None], last_key, [None], last_id], FOUND)


def matches(known: DataFrame, quoted: DataFrame) -> DataFrame:
    """(message_id, parent_id, worth): for each quoted key, the latest earlier message known by it.

    Rows are sorted by key and message and dealt out in ranges, so a passage
    that very many messages share is spread over many tasks. What lies before
    the start of a range is looked up among the ranges' last passages.
    """
    rows = known.select("key", "message_id", F.lit(0).cast("bigint").alias("worth")).unionByName(quoted)
    dealt = rows.repartitionByRange("key", "message_id").sortWithinPartitions("key", "message_id", F.desc("worth"))
    found = staged(dealt.mapInArrow(_last_known, schema_of(FOUND)), "matches")
    ends = found.where("message_id IS NULL").select("key", F.col("parent_id").alias("end_id"))
    before = found.where("message_id IS NOT NULL AND parent_id IS NULL").join(F.broadcast(ends), "key")
    before = before.where("end_id < message_id").groupBy("message_id", "key", "worth").agg(F.max("end_id").alias("parent_id"))
    inside = found.where("message_id IS NOT NULL AND parent_id IS NOT NULL")
    return inside.unionByName(before).select("message_id", "parent_id", "worth")


def conversations(messages: DataFrame) -> DataFrame:
    """messages with their own text only, and parent_id, thread_id and depth.

    message_id rises with time. A message answers the earlier one, of all
    messages, that its quotes match best; of equal messages, the latest.
    thread_id is the message that starts the conversation, depth the number of
    answers from there, so that thread_id, depth and message_id give reply
    order. Rows without a message_id are left out, as nothing can answer them;
    of rows that repeat one, one stays. Null texts are empty.
    """
    fields = {"__own": "string", "__known": "array<bigint>", "__quoted": "array<bigint>", "__worth": "array<bigint>"}
    rows = messages.where("message_id IS NOT NULL").dropDuplicates(["message_id"])
    made = with_computed(rows, fields, lambda texts: zip(*map(parsed, texts), strict=True))
    made = staged(made, "messages")

    known = made.select(F.explode("__known").alias("key"), "message_id")
    pairs = F.explode(F.arrays_zip(F.col("__quoted").alias("key"), F.col("__worth").alias("worth"))).alias("x")
    quoted = made.select(pairs, "message_id").select("x.key", "message_id", "x.worth")
    votes = matches(known, quoted)
    worth = votes.groupBy("message_id", "parent_id").agg(F.sum("worth").alias("worth"))
    best = F.max_by("parent_id", F.struct("worth", "parent_id")).alias("parent_id")
    parents = worth.groupBy("message_id").agg(best)

    # Every message points up the thread. Each round doubles how far, for those that have not reached its start.
    up = made.select("message_id").join(parents, "message_id", "left")
    up = up.select(
        "message_id",
        "parent_id",
        F.coalesce("parent_id", "message_id").alias("thread_id"),
        F.col("parent_id").isNotNull().cast("bigint").alias("depth"),
        F.col("parent_id").alias("next"),
    )
    up = staged(up, "threads")
    links, climbing = up.where("next IS NULL"), up.where("next IS NOT NULL")
    while not climbing.isEmpty():
        above = F.struct("thread_id", "depth", F.col("next").alias("n")).alias("above")
        seen = links.unionByName(climbing).select(F.col("message_id").alias("next"), above)
        climbed = climbing.join(seen, "next").select(
            "message_id",
            "parent_id",
            "above.thread_id",
            (F.col("depth") + F.col("above.depth")).alias("depth"),
            F.col("above.n").alias("next"),
        )
        climbed = staged(climbed, "threads")
        links, climbing = links.unionByName(climbed.where("next IS NULL")), climbed.where("next IS NOT NULL")

    links = links.drop("next")
    names = [c for c in messages.columns if c.lower() not in {"parent_id", "thread_id", "depth"}]
    own = [F.col("__own").alias("text") if c == "text" else F.col(f"`{c}`") for c in names]
    return made.select(*own).join(links, "message_id")
