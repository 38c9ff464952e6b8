"""Resharding a corpus by minimum-cost flow.

Each old shard is cut into blocks by a hash of the row id.  From the sizes of
the old shards and the capacities of the new ones, a minimum-cost flow says
how many bytes go from where to where so that the fewest bytes change their
shard.  Whole blocks then follow that flow, and only shards that gain or lose
blocks are written.

The driver sees one row per block, at most ``BLOCKS`` per old shard.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCKS = 256
ROW_BYTES = 8  # counted for each row beside its text
FILE_BYTES = 256 << 20
FAR = 1 << 60


def min_cost_flow(supply: Sequence[int], demand: Sequence[int], cost: np.ndarray) -> np.ndarray:
    """Amounts (supplier by receiver) that move all supply at the least cost.

    ``demand`` must add up to at least the supply.  Each step sends as much as
    it can along the cheapest path that is left, which may take back earlier
    amounts.
    """
    givers, takers = map(np.arange, cost.shape)
    have, want, flow = np.array(supply, np.int64), np.array(demand, np.int64), np.zeros(cost.shape, np.int64)
    while have.any():
        # cheapest paths from the suppliers with a rest, over receivers and, by taking back, over other suppliers
        to_giver, to_taker = np.where(have > 0, 0, FAR), np.full(len(takers), FAR)
        giver_before, taker_before = np.full(len(takers), -1), np.full(len(givers), -1)
        while True:
            paths = to_giver[:, None] + cost
            near = paths.argmin(0)
            shorter = paths[near, takers] < to_taker
            giver_before[shorter], to_taker[shorter] = near[shorter], paths[near, takers][shorter]
            back = np.where(flow > 0, to_taker - cost, FAR)
            near = back.argmin(1)
            shorter = back[givers, near] < to_giver
            if not shorter.any():
                break
            taker_before[shorter], to_giver[shorter] = near[shorter], back[givers, near][shorter]
        end = taker = int(np.where(want > 0, to_taker, 2 * FAR).argmin())
        more, less = [], []
        while True:
            giver = int(giver_before[taker])
            more.append((giver, taker))
            taker = int(taker_before[giver])
            if taker < 0:
                break
            less.append((giver, taker))
        amount = min(have[giver], want[end], *(flow[x] for x in less))
        for x in more:
            flow[x] += amount
        for x in less:
            flow[x] -= amount
        have[giver] -= amount
        want[end] -= amount
    return flow


@dataclass
class Placement:
    """New shard, file and first slot of every block, and the shards whose rows change."""

    blocks: list[tuple[int, int, int, int, int]]  # old shard, block, new shard, file, first slot
    changed: list[int]
    moved_bytes: int


def place_blocks(blocks: Sequence[tuple[int, int, int, int]], capacities: Sequence[int]) -> Placement:
    """Send blocks ``(old shard, block, bytes, rows)`` to new shards along the cheapest flow, the largest first."""
    olds = 1 + max((b[0] for b in blocks), default=-1)
    supply = np.zeros(olds, np.int64)
    for old, _, size, _ in blocks:
        supply[old] += size
    room = np.array(capacities, np.int64)
    flow = min_cost_flow(supply, room, 1 - np.eye(olds, len(room), dtype=np.int64))
    target, moved = {}, 0
    for old, block, size, _ in sorted(blocks, key=lambda b: (-b[2], b)):
        allowed = np.where(flow[old] > 0, np.minimum(flow[old], room), -FAR)
        new = int(allowed.argmax()) if (flow[old] > 0).any() else int(room.argmax())
        flow[old, new] -= size
        room[new] -= size
        target[old, block] = new
        moved += size * (new != old)
    placed, file, held, slots, last = [], -1, 0, 0, None
    for old, block, size, rows in sorted(blocks, key=lambda b: (target[b[0], b[1]], b)):
        new = target[old, block]
        if new != last or held >= FILE_BYTES:
            file, held, slots, last = file + 1, 0, 0 if new != last else slots, new
        placed.append((old, block, new, file, slots))
        held, slots = held + size, slots + rows
    changed = sorted({s for (old, _), new in target.items() if old != new for s in (old, new)})
    return Placement(placed, changed, moved)


def row_bytes(text: Column) -> Column:
    """Bytes that a row counts for."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_BYTES).cast("long")


def plan_reshard(docs: DataFrame, old_shard: Column, shards: int, id_col: str = "doc_id",
                 text_col: str = "text") -> Placement:
    """Placement of all rows in ``shards`` new shards of near equal bytes.

    A null text counts as empty and a null id is an id like any other.  An
    empty table gives a placement without blocks.
    """
    found = docs.select(old_shard.cast("int").alias("old"), _block(id_col).alias("block"), row_bytes(F.col(text_col)).alias("size")).groupBy(
        "old", "block").agg(F.sum("size"), F.count(F.lit(1))).collect()
    total = sum(r[2] for r in found)
    return place_blocks([tuple(r) for r in found], [total // shards + (i < total % shards) for i in range(shards)])


def _block(id_col: str) -> Column:
    return F.pmod(F.xxhash64(id_col), F.lit(BLOCKS)).cast("int")


def write_shards(docs: DataFrame, old_shard: Column, placement: Placement, folder: str, id_col: str = "doc_id",
                 only_changed: bool = False) -> DataFrame:
    """Write rows with their new ``shard`` and ``slot`` (gapless per shard) to ``folder``, a subfolder per shard.

    Returns the written rows.  With ``only_changed``, shards that keep exactly
    their old rows are not written again.  ``old_shard`` numbers the old shards
    from 0; columns called ``shard`` or ``slot`` are replaced.  Each file is
    written by a task of its own, so no task gets much more than ``FILE_BYTES``.
    An empty table writes no files.
    """
    spark = docs.sparkSession
    wanted = [b for b in placement.blocks if not only_changed or b[2] in placement.changed]
    places = spark.createDataFrame(wanted, "old int, block int, shard int, file int, first long")
    kept = F.struct(*[c for c in docs.columns if c not in ("shard", "slot")]).alias("row")
    rows = docs.select(kept, F.col(id_col).alias("id"), old_shard.cast("int").alias("old"), _block(id_col).alias("block"))
    files = 1 + max((b[3] for b in wanted), default=0)
    dealt = rows.join(F.broadcast(places), ["old", "block"]).repartitionById(files, "file")
    order = Window.partitionBy("file", "old", "block").orderBy("id")
    numbered = dealt.withColumn("slot", F.col("first") + F.row_number().over(order) - 1)
    out = numbered.select("row.*", "shard", "slot", F.col("shard").alias("_shard"))
    out.write.partitionBy("_shard").parquet(folder)
    return spark.read.schema(out.drop("_shard").schema).parquet(folder).select(*out.columns[:-1])
