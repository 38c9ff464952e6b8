"""Exact duplicates with a two-pass Bloom filter.

The first pass counts how many texts fall on each filter cell and keeps the
cells hit more than once.  The second pass tests every row against that
filter: a row with an unshared cell is certainly unique and passes straight
through; only the others are shuffled and compared by their full digest.
The filter has a fixed largest size.  Beyond its capacity more unique rows
are shuffled, but the result stays exact.

Texts are equal when they are identical without white space
(``[\\x20\\x09-\\x0D]``).  Of equal texts the one with the most code points
stays, then the smallest id.  A null text counts as empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import settled

BLOCK_BITS = 32768  # bits of one built-in bitmap
CELLS_PER_ROW = 16
MAX_BLOCKS = 4096  # 16 MB, the most that is broadcast
SPACES = " \t\n\x0b\x0c\r"


def text_digest(text: Column) -> Column:
    """SHA-256 (hex) of the text without white space."""
    packed = F.coalesce(text, F.lit(""))
    for space in SPACES:
        packed = F.replace(packed, F.lit(space), F.lit(""))
    return F.sha2(packed, 256)


def _cells(blocks: int) -> list[Column]:
    """Filter block of a digest, and its two bits in that block."""
    h = F.xxhash64("digest")
    return [F.pmod(h, F.lit(blocks)).cast("int").alias("block"),
            F.shiftrightunsigned(h, 32).bitwiseAND(BLOCK_BITS - 1).cast("int").alias("bit_1"),
            F.shiftrightunsigned(h, 48).bitwiseAND(BLOCK_BITS - 1).cast("int").alias("bit_2")]


def repeated_cells(digests: DataFrame) -> DataFrame:
    """Bitmaps (``block``, ``bits``) of the filter cells that more than one row of ``digest`` hits."""
    rows = digests.count()
    blocks = min(MAX_BLOCKS, max(1, rows * CELLS_PER_ROW // BLOCK_BITS))
    cell = digests.select(*_cells(blocks)).select("block", F.explode(F.array_distinct(F.array("bit_1", "bit_2")))
                                                  .alias("bit"))
    shared = cell.groupBy("block", "bit").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    bits = shared.groupBy("block").agg(F.bitmap_construct_agg("bit").alias("bits"))
    return settled(bits.withColumn("blocks", F.lit(blocks)))


def _maybe_repeated(rows: DataFrame, cells: DataFrame) -> DataFrame:
    """``rows`` (with ``digest``) plus ``suspect``: false only where the digest is surely unique."""
    first = cells.first()
    if first is None:
        return rows.withColumn("suspect", F.lit(False))

    def is_set(bit: str) -> Column:
        byte = F.expr(f"substring(bits, {bit} div 8 + 1, 1)")
        return F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), F.col(bit) % 8) == 1

    test = F.coalesce(is_set("bit_1") & is_set("bit_2"), F.lit(False))
    return (rows.select("*", *_cells(first["blocks"]))
            .join(F.broadcast(cells.select("block", "bits")), "block", "left")
            .withColumn("suspect", test).drop("block", "bits", "bit_1", "bit_2"))


def _facts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).alias("id"), F.coalesce(F.length(text_col), F.lit(0)).alias("n_chars"),
                       text_digest(F.col(text_col)).alias("digest"))


def _groups(suspects: DataFrame) -> DataFrame:
    """Per digest: the row that stays, and the number of rows."""
    best = F.max(F.struct("n_chars", (-F.col("id")).alias("minus_id")))
    return suspects.groupBy("digest").agg(best.alias("best"), F.count(F.lit(1)).alias("size")).select(
        "digest", "size", (-F.col("best.minus_id")).alias("keep_id"), F.col("best.n_chars").alias("keep_chars"))


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id_col``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Ids are integers.  Rows that repeat an id and its text share one
    ``keep_id`` and are all marked kept; ``drop_copies`` keeps one of them.
    An empty table gives no rows, and other columns are ignored.
    """
    facts = settled(_facts(docs, id_col, text_col))
    flagged = _maybe_repeated(facts, repeated_cells(facts))
    unique = flagged.where("not suspect").select("id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias(
        "group_size"), F.lit(True).alias("kept"), "digest")
    suspects = flagged.where("suspect").drop("suspect")
    # stored first, so that the join below has two plain exchanges and a digest with very many rows is split
    groups = settled(_groups(suspects))
    grouped = suspects.join(groups, "digest").select(
        "id", "keep_id", F.col("size").alias("group_size"), F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "digest")
    return unique.unionByName(grouped).withColumnsRenamed({"id": id_col, "digest": "text_sha256"})


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns as they were."""
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"),
                       F.coalesce(F.length(text_col), F.lit(0)).alias("n_chars"),
                       text_digest(F.col(text_col)).alias("digest"))
    facts = settled(_facts(docs, id_col, text_col))
    cells = repeated_cells(facts)
    keep = _groups(_maybe_repeated(facts, cells).where("suspect"))
    flagged = _maybe_repeated(rows, cells)
    suspects = flagged.where("suspect").alias("s").join(
        keep.alias("k"), F.expr("s.digest = k.digest and s.id <=> k.keep_id and s.n_chars = k.keep_chars"))
    once = suspects.select("s.row", "s.digest").dropDuplicates(["digest"])
    return flagged.where("not suspect").select("row.*").unionByName(once.select("row.*"))
