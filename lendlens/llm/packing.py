"""Packing token streams into fixed-length sequences by hierarchical best fit.

Tasks pack their items by best fit, largest first.  Bins that are nearly full
are done.  The others go on as single items to fewer tasks, which pack them
again, until a round no longer saves bins.  Every task holds a bounded number
of items, however large the corpus is.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import settled
from .encoding import END_ID, text_encoder

ITEMS_PER_TASK = 65_536
END = np.array([END_ID], "<u4").tobytes()


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, id_col: str = "doc_id", text_col: str = "text",
                 with_ids: bool = False) -> DataFrame:
    """Each document's ids and an end id, cut into pieces only where it exceeds ``capacity``.

    Gives ``doc_id``, ``piece`` (from 0), ``start`` (ids before it),
    ``length``, ``ids_crc32``, and with ``with_ids`` the ids themselves as
    little-endian unsigned 32-bit integers.  A null text counts as empty.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part, rows = batch.slice(at, 256), []
                for key, ids in zip(part.column(0).to_pylist(), map(encoder.encode, part.column(1).to_pylist())):
                    ids += END
                    for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                        cut = ids[start:start + 4 * capacity]
                        rows.append((key, piece, start // 4, len(cut) // 4, zlib.crc32(cut), cut if with_ids else None))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    texts = docs.select(F.col(id_col).cast("long"), F.col(text_col))
    pieces = texts.mapInArrow(run, "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary")
    return pieces if with_ids else pieces.drop("ids")


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin (named by its first item) and offset of every item: largest first, each into the fullest bin with room."""
    bins, offsets = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
    room: list[list[int]] = [[] for _ in range(capacity + 1)]
    filled = 0  # bit r is set if some bin has room r
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        fitting = filled >> size
        if fitting:
            left = size + (fitting & -fitting).bit_length() - 1
            target = room[left].pop()
            if not room[left]:
                filled ^= 1 << left
        else:
            target, left = item, capacity
        bins[item], offsets[item] = target, capacity - left
        room[left - size].append(target)
        filled |= 1 << (left - size)
    return bins, offsets


def _pack_round(items: DataFrame, count: int, capacity: int) -> DataFrame:
    """``item``, ``bin``, ``shift``, ``fill`` (of the bin) for items ``item``, ``size``."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = list(batches)
        if parts:
            part = pd.concat(parts).sort_values("item")
            keys, sizes = part["item"].to_numpy(), part["size"].to_numpy()
            bins, offsets = best_fit(sizes, capacity)
            fill = np.bincount(bins, sizes, len(sizes)).astype(np.int64)
            yield pd.DataFrame({"item": keys, "bin": keys[bins], "shift": offsets, "fill": fill[bins]})

    tasks = -(-count // ITEMS_PER_TASK)
    return settled(items.repartition(max(1, tasks), "item").mapInPandas(run, "item long, bin long, shift long, fill long"))


def pack(pieces: DataFrame, capacity: int, slack: int | None = None) -> DataFrame:
    """``pieces`` plus ``sequence_id`` and ``offset``: where each lies in a sequence of at most ``capacity``.

    ``length`` must lie between 1 and ``capacity``.  Offsets leave no gaps.
    Bins with at most ``slack`` free places (by default a 128th) are not
    packed again.  An empty table gives no rows.
    """
    slack = capacity // 128 if slack is None else slack
    placed = settled(pieces.withColumn("item", F.monotonically_increasing_id()))
    items, rounds = placed.select("item", F.col("length").alias("size")), []
    count = items.count()
    while count:
        packed = _pack_round(items, count, capacity)
        rounds.append(packed)
        items = packed.where((F.col("item") == F.col("bin")) & (F.col("fill") < capacity - slack)).select(
            "item", F.col("fill").alias("size"))
        left = items.count()
        if left <= 1 or left > 0.99 * count or count <= ITEMS_PER_TASK:
            break
        count = left
    out = placed.select("*", F.col("item").alias("sequence_id"), F.lit(0).cast("long").alias("offset")).drop("item")
    for packed in rounds:
        moves = packed.select(F.col("item").alias("sequence_id"), "bin", "shift")
        out = out.join(moves, "sequence_id", "left").withColumns({
            "offset": F.col("offset") + F.coalesce("shift", F.lit(0)),
            "sequence_id": F.coalesce("bin", "sequence_id")}).drop("bin", "shift")
    return out


def sequences(packed: DataFrame) -> DataFrame:
    """``sequence_id`` and its ``ids`` from packed pieces that carry their ids."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.aggregate("parts", F.lit(b""), lambda ids, part: F.concat(ids, part["ids"])).alias("ids"))
