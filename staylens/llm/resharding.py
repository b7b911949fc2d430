"""Moving a sharded corpus to new shard capacities with the fewest bytes moved.

Documents belong to small blocks of their old shard. Only the blocks' sizes, a
bounded number of rows, reach the driver. There a minimum-cost flow from old
shard sizes to new capacities says how many bytes each shard passes to which;
whole blocks are then chosen for these transfers. Files are rewritten for the
shards that lose or gain blocks and for no others.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.llm.common import read, run_folder

Block = tuple[int, int]


def transfers(
    sizes: list[int], capacities: list[int], cost: Callable[[int, int], int] = lambda old, new: int(old != new)
) -> dict[tuple[int, int], int]:
    """The cheapest amounts to send from each old shard to each new one: a minimum-cost flow.

    The capacities add up to at least the sizes. Flow is augmented along
    cheapest paths, found by relaxation, until every old shard is empty.
    """
    left, room = dict(enumerate(sizes)), dict(enumerate(capacities))
    flow: dict[tuple[int, int], int] = defaultdict(int)
    while any(left.values()):
        far = {("old", i): 0 for i, amount in left.items() if amount}
        before: dict = {}
        changed = True
        while changed:
            changed = False
            for i in left:
                for j in room:
                    there, back = far.get(("old", i), math.inf) + cost(i, j), far.get(("new", j), math.inf) - cost(i, j)
                    if there < far.get(("new", j), math.inf):
                        far["new", j], before["new", j], changed = there, ("old", i), True
                    if flow[i, j] and back < far.get(("old", i), math.inf):
                        far["old", i], before["old", i], changed = back, ("new", j), True
        _, end = min((far["new", j], j) for j, amount in room.items() if amount and ("new", j) in far)
        path = [("new", end)]
        while path[-1] in before:
            path.append(before[path[-1]])
        steps = list(zip(path[1:], path, strict=False))
        amount = min([room[end], left[path[-1][1]], *(flow[b[1], a[1]] for a, b in steps if a[0] == "new")])
        for a, b in steps:
            flow[(a[1], b[1]) if a[0] == "old" else (b[1], a[1])] += amount if a[0] == "old" else -amount
        left[path[-1][1]] -= amount
        room[end] -= amount
    return {pair: amount for pair, amount in flow.items() if amount}


def place_blocks(blocks: dict[Block, int], capacities: list[int]) -> dict[Block, int]:
    """The new shard of each (old shard, block), given the blocks' sizes.

    Blocks follow the flow, largest first, each to where most is still due.
    What whole blocks leave uneven is then mended by single moves from the
    fullest shard to the emptiest.
    """
    sizes = [0] * (1 + max((shard for shard, _ in blocks), default=0))
    for (shard, _), size in blocks.items():
        sizes[shard] += size
    due = transfers(sizes, capacities)
    place: dict[Block, int] = {}
    over = [-capacity for capacity in capacities]
    members = defaultdict(list)
    for block in sorted(blocks, key=lambda b: (-blocks[b], b)):
        new = max((j for i, j in due if i == block[0]), key=lambda j: (due[block[0], j], j == block[0], -j), default=0)
        due[block[0], new] = due.get((block[0], new), 0) - blocks[block]
        place[block] = new
        over[new] += blocks[block]
        members[new].append(block)
    while True:
        full, empty = over.index(max(over)), over.index(min(over))
        gap = over[full] - over[empty]
        best = min(members[full], key=lambda b: (abs(2 * blocks[b] - gap), b), default=None)
        if best is None or not 0 < blocks[best] < gap:
            return place
        members[full].remove(best)
        members[empty].append(best)
        place[best] = empty
        over[full] -= blocks[best]
        over[empty] += blocks[best]


def byte_size() -> Column:
    """The bytes that a row takes: its UTF-8 text, if any, and eight for its id."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + 8


def hashed_shard(shards: int) -> Column:
    return F.pmod(F.xxhash64("doc_id", "text"), F.lit(shards)).cast("int")


def resharded(
    docs: DataFrame, old_shard: Column, new_shards: int, blocks_per_shard: int = 1024, file_bytes: int = 256 << 20
) -> tuple[DataFrame, set[int]]:
    """docs with old_shard, shard and slot, and the shards that lose or gain rows.

    A slot is a row's place in its new shard, from 0 without gaps.

    New shards get equal bytes. Rows without a text count as empty; repeated
    rows share a block and get slots of their own. Rows come dealt out by new
    shard, in parts of about ``file_bytes``.
    """
    block = F.pmod(F.shiftright(F.xxhash64("text", "doc_id"), 20), F.lit(blocks_per_shard)).cast("int")
    names = [c for c in docs.columns if c.lower() not in {"old_shard", "shard", "slot"}]
    keyed = docs.select(*names, old_shard.alias("old_shard"), block.alias("__block"), byte_size().alias("__size"))
    sums = keyed.groupBy("old_shard", "__block").agg(F.sum("__size").alias("size"), F.count(F.lit(1)).alias("rows"))
    found = {(r["old_shard"], r["__block"]): (r["size"], r["rows"]) for r in sums.collect()}

    total = sum(size for size, _ in found.values())
    capacities = [(total + k) // new_shards for k in range(new_shards)]
    place = place_blocks({b: size for b, (size, _) in found.items()}, capacities)
    parts = max(1, round(total / new_shards / file_bytes))
    first = [0] * new_shards
    moves = []
    for b, new in sorted(place.items()):
        moves.append((*b, new, b[1] % parts, first[new]))
        first[new] += found[b][1]
    plan = docs.sparkSession.createDataFrame(moves, "old_shard INT, __block INT, shard INT, __part INT, __first BIGINT")

    placed = keyed.join(F.broadcast(plan), ["old_shard", "__block"]).repartition("shard", "__part")
    in_block = Window.partitionBy("shard", "__part", "old_shard", "__block").orderBy("doc_id", F.xxhash64("text"))
    slot = (F.col("__first") + F.row_number().over(in_block) - 1).alias("slot")
    affected = {shard for (old, _), new in place.items() if old != new for shard in (old, new)}
    return placed.select(*names, "old_shard", "shard", slot), affected


def rewrite(placed: DataFrame, affected: set[int], folder: str) -> DataFrame:
    """Write the files of the shards that lost or gained rows, a folder for each, and return what they hold.

    The folder must be new. Shards that stay as they are keep their old files.
    """
    placed.where(F.col("shard").isin(sorted(affected))).write.partitionBy("shard").parquet(folder)
    return placed.sparkSession.read.schema(placed.schema).parquet(folder)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place after 16 hashed shards have become 24 of equal bytes.

    It is read from the new files, and for shards that stay as they are from the documents.
    """
    docs = read(spark, root, "documents").select("doc_id", "text")
    placed, affected = resharded(docs, hashed_shard(16), 24)
    whole = rewrite(placed, affected, run_folder(spark, "shards"))
    untouched = sorted(set(range(24)) - affected)
    if untouched:
        whole = whole.unionByName(placed.where(F.col("shard").isin(untouched)))
    return whole.select(
        "doc_id",
        byte_size().alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
