"""Repairing the order of roles in conversations with the fewest edits.

A sound conversation may start with a system turn, then user and assistant take
turns, the assistant last: its role initials are ``(s?(ua)+)?``. Turns are
aligned to that string at each length it can have, as in the edit distance
between two strings. Only cells that a known repair's cost can pay for are
filled in. Of equally cheap repairs the one whose edits read first in
alphabetical order counts.

Turns are dealt out in ranges of (conversation, turn), and long conversations
are aligned in blocks: what a block costs depends on the rest only through the
role before it and its own last role.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.common import record_batch, schema_of, staged

SPACE = " \t\n\v\f\r"
DELETE, REROLE, INSERT, UNFINISHED = 2, 1, 5, 5
NEVER = 1 << 60
LEGAL = {"su", "ua", "au"}
# What stands before a turn: nothing, a system turn, a user's or an assistant's.
STATES = "NSUA"
# The insertions that end a conversation properly after each of them.
ENDINGS = {"N": "", "S": "II", "U": "I", "A": ""}

Repairs = dict[tuple[str, str], tuple[int, str]]


def kind(role: str, fault: str) -> str:
    """One character for what an alignment needs to know of a turn: ``d`` must go, capitals are unfinished."""
    if fault in ("blank", "duplicate"):
        return "d"
    initial = role[:1] if role[:1] in ("s", "u", "a") else "x"
    return initial.upper() if fault == "truncated" else initial


def _wanted(last: str, left: int) -> str:
    """The role initial with ``left`` turns to go, itself included, when ``last`` ends them."""
    return last if left % 2 else "ua"[last == "u"]


def _incumbent(kinds: str, expected: str, last: str) -> int:
    """The cost of some repair that starts with ``expected`` and ends with ``last``."""
    cost, other, kept = 0, 0, 0  # other: the cost if roles were the other way round
    for k in kinds:
        if k not in "suax":
            cost, other = cost + DELETE, other + DELETE
        else:
            want = expected if kept % 2 == 0 else "ua"[expected == "u"]
            cost, other, kept = cost + (k != want), other + (k == want or k in "sx"), kept + 1
    odd = expected == last
    if kept > 2:  # drop the first turn, the last one or both
        return min(cost, other + 2 * DELETE) if kept % 2 == odd else min(cost, other) + DELETE
    if kept % 2 == odd and (kept or odd):
        return cost
    return other + INSERT + (0 if kept or odd else INSERT)


class Alignment:
    """The cheapest ways to turn a block of turns into roles that end with ``last``.

    ``rest[i][j]`` is the cost of aligning the turns from i on to the last j
    roles; all lengths share the table as all their strings end alike. Nothing
    is inserted after the block's last turn: the next block does that.
    """

    def __init__(self, kinds: str, last: str, limit: int):
        self.kinds, self.last, n = kinds, last, len(kinds)
        self.longest = n + limit // INSERT
        self.rest = [[NEVER] * (self.longest + 1) for _ in range(n + 1)]
        self.rest[n][0] = 0
        for i in range(n - 1, -1, -1):
            row, below, left = self.rest[i], self.rest[i + 1], n - i
            for j in range(max(0, left - limit // DELETE), min(self.longest, left + limit // INSERT) + 1):
                cost = DELETE + below[j]
                if j:
                    cost = min(cost, self.price(i, j) + below[j - 1], INSERT + row[j - 1])
                row[j] = cost
        # The same with a system turn, kept from the block, before the last j roles.
        self.after_system = [[NEVER] * (self.longest + 1) for _ in range(n + 1)]
        for i in range(n - 1, -1, -1):
            keep = {"s": 0, "S": UNFINISHED}.get(kinds[i], NEVER)
            for j in range(self.longest + 1):
                self.after_system[i][j] = min(DELETE + self.after_system[i + 1][j], keep + self.rest[i + 1][j])

    def price(self, i: int, j: int) -> int:
        """What it costs that turn i takes the role with j roles to go."""
        k = self.kinds[i]
        if k == "d":
            return NEVER
        return (k.lower() != _wanted(self.last, j)) * REROLE + k.isupper() * UNFINISHED

    def audit(self, j: int, system: bool) -> str:
        """The alphabetically first edits of least cost."""
        edits, i = [], 0
        while i < len(self.kinds):
            table = self.after_system if system else self.rest
            cost = table[i][j]
            if cost == DELETE + table[i + 1][j]:
                edits.append("D")
                i += 1
            elif system:
                edits.append("K")
                i, system = i + 1, False
            elif j and cost == INSERT + table[i][j - 1]:
                edits.append("I")
                j -= 1
            else:
                edits.append("K" if self.kinds[i].lower() == _wanted(self.last, j) else "R")
                i, j = i + 1, j - 1
        return "".join(edits)

    def best(self, lengths: Iterator[int], system: bool = False) -> tuple[int, str] | None:
        """The cheapest cost over these lengths, and the first of the audits that have it."""
        costs = {j: (self.after_system if system else self.rest)[0][j] for j in lengths}
        least = min(costs.values(), default=NEVER)
        if least >= NEVER:
            return None
        return least, min(self.audit(j, system) for j, cost in costs.items() if cost == least)


@functools.lru_cache(maxsize=20_000)
def repairs(kinds: str) -> Repairs:
    """The cheapest edits of a block for each state before it and each at its end."""
    gone, edits = DELETE * len(kinds), "D" * len(kinds)
    found: Repairs = dict.fromkeys(((s, s) for s in STATES), (gone, edits))
    for system, cost in (("S", UNFINISHED), ("s", 0)):
        if (i := kinds.rfind(system)) >= 0:  # a system turn alone
            found["N", "S"] = (gone - DELETE + cost, edits[:i] + "K" + edits[i + 1 :])
    for last in "ua":
        limit = max(_incumbent(kinds, first, last) for first in "ua")
        table = Alignment(kinds, last, limit)
        odd, even = range(1, table.longest + 1, 2), range(2, table.longest + 1, 2)
        from_user, from_assistant = (odd, even) if last == "u" else (even, odd)
        options = {s: [table.best(from_user)] for s in "NSA"} | {"U": [table.best(from_assistant)]}
        options["N"].append(table.best(from_user, system=True))
        for state, some in options.items():
            if state == last.upper():
                some.append(found[state, state])
            found[state, last.upper()] = min(x for x in some if x)
    return found


def cheapest(blocks: list[str]) -> tuple[int, list[str], list[str]]:
    """The cost of repairing a conversation, and for each block its edits and the state before it.

    Edits so far are compared by rank: none is the start of another, as they
    treat the same turns and end with one.
    """
    now = {"N": (0, 0)}  # for each state, its cost and rank
    back: list[dict[str, str]] = []
    for kinds in blocks:
        ways = repairs(kinds)
        best: dict[str, tuple] = {}
        for (before, after), (cost, edits) in ways.items():
            if before in now:
                option = (now[before][0] + cost, now[before][1], edits, before)
                best[after] = min(best.get(after, option), option)
        order = sorted(best, key=lambda s: best[s][1:3])
        now = {s: (best[s][0], rank) for rank, s in enumerate(order)}
        back.append({s: x[3] for s, x in best.items()})
    cost, _, state = min((cost + INSERT * len(ENDINGS[s]), rank, s) for s, (cost, rank) in now.items())
    edits, states, end = [], [], ENDINGS[state]
    for kinds, before in zip(reversed(blocks), reversed(back), strict=True):
        edits.append(repairs(kinds)[before[state], state][1] + end)
        state, end = before[state], ""
        states.append(state)
    return cost, edits[::-1], states[::-1]


def edited(edits: str, state: str, roles: list[str], texts: list[str]) -> Iterator[tuple[str, str, str]]:
    """(edit, role, text) of every turn that a block has after its edits."""
    at = 0
    for edit in edits:
        if edit == "K":
            state = roles[at][:1].upper()
            yield edit, roles[at], texts[at]
        elif edit != "D":
            state = "A" if state == "U" else "U"
            yield edit, "assistant" if state == "A" else "user", texts[at] if edit == "R" else ""
        at += edit != "I"


FAULTS = ("blank", "duplicate", "truncated")
BLOCK = {
    "conv_id": "bigint",
    "block": "bigint",
    "kinds": "string",
    **dict.fromkeys((*FAULTS, "illegal", "turns", "first_turn", "last_turn"), "bigint"),
    "first": "string",
    "last": "string",
    "roles": "array<string>",
    "texts": "array<string>",
}
PLAN = {
    "conv_id": "bigint",
    **dict.fromkeys(("gaps", *FAULTS, "illegal", "cost"), "bigint"),
    "blocks": "array<bigint>",
    "edits": "array<string>",
    "states": "array<string>",
}
TURN = {"conv_id": "bigint", "block": "bigint", "place": "bigint", "edit": "string", "role": "string", "text": "string"}


class Block:
    """Consecutive turns of one conversation."""

    def __init__(self, conv_id: int | None, number: int):
        self.row = dict.fromkeys(BLOCK) | {"conv_id": conv_id, "block": number}
        self.row |= dict.fromkeys((*FAULTS, "illegal", "turns"), 0)
        self.kinds: list[str] = []
        self.roles: list[str] = []
        self.texts: list[str] = []
        self.size = 0

    def add(self, turn: int | None, role: str, text: str, repeated: bool) -> None:
        row, said = self.row, text.rstrip(SPACE)
        fault = "blank" if not said else "duplicate" if repeated else "truncated" if said[-1] not in ".!?" else ""
        if fault:
            row[fault] += 1
        if self.roles:
            row["illegal"] += self.roles[-1][:1] + role[:1] not in LEGAL
        if turn is not None and turn != row["last_turn"]:
            row["turns"] += 1
            row["last_turn"] = turn
            if row["first_turn"] is None:
                row["first_turn"] = turn
        self.kinds.append(kind(role, fault))
        self.roles.append(role)
        self.texts.append(text)
        self.size += len(text)

    def done(self) -> list:
        ends = {"first": self.roles[0][:1], "last": self.roles[-1][:1]}
        return list((self.row | ends | {"kinds": "".join(self.kinds), "roles": self.roles, "texts": self.texts}).values())


def blocked(turns: DataFrame, block_turns: int, block_chars: int = 8_000_000) -> DataFrame:
    """BLOCK rows of conversations in order; block numbers rise with it."""
    text, role = F.coalesce("text", F.lit(" ")).alias("text"), F.coalesce("role", F.lit(" ")).alias("role")
    rows = turns.select(F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), role, text)
    same = [F.xxhash64("role", "text").alias("same"), F.crc32("text").alias("sum")]
    # The first turn of all texts that a conversation repeats; null if a row without a turn has it.
    first = F.when(F.count("turn") == F.count(F.lit(1)), F.min("turn")).alias("first_at")
    repeated = rows.groupBy("conv_id", *same).agg(first, F.count(F.lit(1)).alias("times")).where("times > 1")
    key = [F.col("conv_id").eqNullSafe(F.col("c")), F.col("same") == F.col("s"), F.col("sum") == F.col("m")]
    repeated = repeated.toDF("c", "s", "m", "first_at", "times")
    later = (F.col("times").isNotNull() & ~F.col("turn").eqNullSafe(F.col("first_at"))).alias("later")
    marked = rows.select("*", *same).join(repeated, key, "left").select("conv_id", "turn", "role", "text", later)
    start = F.substring("text", 1, 64)
    dealt = marked.repartitionByRange("conv_id", "turn", "role", start).sortWithinPartitions("conv_id", "turn", "role", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, block, before, out = TaskContext.get().partitionId() << 33, None, None, []
        size = 0
        for batch in batches:
            for row in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                conv_id, turn, role, text, later = row
                full = block and (len(block.roles) >= block_turns or block.size >= block_chars)
                if block is None or full or conv_id != block.row["conv_id"]:
                    if block:
                        out.append(block.done())
                        size += block.size
                    if size >= block_chars or len(out) >= 10_000:
                        yield record_batch(zip(*out, strict=True), BLOCK)
                        out, size = [], 0
                    number += 1
                    block = Block(conv_id, number)
                block.add(turn, role, text, later or row[:4] == before)
                before = row[:4]
        if block:
            yield record_batch(zip(*out, block.done(), strict=True), BLOCK)

    return dealt.mapInArrow(run, schema_of(BLOCK))


def _plan(rows: list[tuple]) -> list:
    """The PLAN row of one conversation's blocks."""
    conv_id = rows[0][0]
    blocks, kinds, faults = [], [], [0, 0, 0, 0]
    turns, first_turn, last_turn, last = 0, None, None, None
    for _, block, some, *counts, distinct, start, end, opens, closes in rows:
        blocks.append(block)
        kinds.append(some)
        faults = [a + b for a, b in zip(faults, counts, strict=True)]
        faults[3] += last is not None and last + opens not in LEGAL
        if distinct:
            turns += distinct - (start == last_turn)
            first_turn, last_turn = start if first_turn is None else first_turn, end
        last = closes
    gaps = last_turn - first_turn + 1 - turns if turns else 0
    cost, edits, states = cheapest(kinds)
    return [conv_id, gaps, *faults, cost, blocks, edits, states]


def _plans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """PLAN rows for BLOCK rows, without roles and texts, that come sorted."""
    rows: list[tuple] = []
    for batch in batches:
        out = []
        for row in zip(*[c.to_pylist() for c in batch.columns], strict=True):
            if rows and rows[0][0] != row[0]:
                out.append(_plan(rows))
                rows = []
            rows.append(row)
        if out:
            yield record_batch(zip(*out, strict=True), PLAN)
    if rows:
        yield record_batch(zip(*[_plan(rows)], strict=True), PLAN)


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """TURN rows for (conv_id, block, edits, state, roles, texts)."""
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            out = []
            for conv_id, block, *rest in zip(*[c.to_pylist() for c in batch.slice(at, 256).columns], strict=True):
                out += [(conv_id, block, place, *turn) for place, turn in enumerate(edited(*rest))]
            if out:
                yield record_batch(zip(*out, strict=True), TURN)


def repaired(turns: DataFrame, block_turns: int = 64) -> tuple[DataFrame, DataFrame]:
    """Every conversation's audit, and its turns after the repair.

    ``turns`` has conv_id, turn, role and text; null roles and texts count as
    one space. A conversation's rows are taken by turn, those without one first,
    then by role and text. A turn's first fault counts: blank, duplicate (the
    same role and text came before) or truncated (it doesn't end a sentence).
    Blank and duplicate turns are deleted. Keeping a turn is free, a new role
    costs 1, a deletion 2, an insertion of an empty turn 5, and a truncated turn
    that stays 5 more.

    The audits have one row a conversation: gaps (turn numbers missing between
    the first and the last), blank, duplicate, truncated, illegal (neighbours
    whose roles can't follow each other), cost and audit, the initials of the
    edits Keep, Rerole, Delete and Insert in order. The repaired turns have
    conv_id, edit, role and text, in order of block and place. Rows without a
    conv_id are one conversation. The result doesn't depend on ``block_turns``.
    """
    blocks = staged(blocked(turns, block_turns), "turn-blocks")
    light = blocks.drop("roles", "texts").repartition("conv_id").sortWithinPartitions("conv_id", "block")
    plans = staged(light.mapInArrow(_plans, schema_of(PLAN)), "turn-plans")
    audits = plans.select(*[c for c in PLAN if c not in ("blocks", "edits", "states")], F.array_join("edits", "").alias("audit"))
    of_block = plans.select(F.explode(F.arrays_zip("blocks", "edits", "states")).alias("x"))
    of_block = of_block.select(F.col("x.blocks").alias("block"), "x.edits", "x.states")
    joined = blocks.join(of_block, "block").select("conv_id", "block", "edits", "states", "roles", "texts")
    return audits, joined.mapInArrow(_edited, schema_of(TURN))
