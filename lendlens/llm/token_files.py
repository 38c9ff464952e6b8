"""Binary token shards with constant-time access by document key.

A shard is two files.  ``<name>.ids`` holds the token ids of its documents one
after the other, as unsigned 16- or 32-bit integers.  ``<name>.idx`` holds the
document keys in that order and a minimal perfect hash over them: every key
maps to its own slot without any probing, and the slot stores a fingerprint
of the key with the place and the length of its ids.  A foreign key is told
apart by the fingerprint.

Documents lie in ascending key order, within a shard and from shard to shard.
"""

from __future__ import annotations

import io
import posixpath
import secrets
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import settled
from .encoding import END_ID, text_encoder

SHARD_TOKENS = 1 << 25
SPREAD = 1.5  # bits per key that a level of the hash has
MANIFEST = "shard string, first long, keys long, tokens long"


def mix(keys: np.ndarray, seed: int) -> np.ndarray:
    """Well mixed 64-bit hashes of 64-bit keys."""
    x = keys.astype(np.uint64) + np.uint64(((seed + 1) * 0x9E3779B97F4A7C15) % (1 << 64))
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


@dataclass
class PerfectHash:
    """Levels of bits; a key belongs to the first level where its bit is set, and its slot is that bit's rank."""

    levels: list[np.ndarray]

    def __post_init__(self) -> None:
        # counted once, so that a lookup takes the same time among any number of keys
        self.ranks, below = [], 0
        for bits in self.levels:
            self.ranks.append(np.cumsum(bits) + (below - 1))
            below += int(bits.sum())

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """Over different keys.  Keys that share a bit with another key move on to the next level."""
        levels = []
        while len(keys):
            size = int(len(keys) * SPREAD) + 1
            place = (mix(keys, len(levels)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(place, minlength=size) == 1
            levels.append(alone)
            keys = keys[~alone[place]]
        return cls(levels)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key from 0 to the number of keys; -1 for keys that are surely foreign."""
        slots, open_ = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, bits in enumerate(self.levels):
            place = (mix(keys[open_], level) % np.uint64(len(bits))).astype(np.int64)
            here = bits[place]
            slots[open_[here]] = self.ranks[level][place[here]]
            open_ = open_[~here]
        return slots


class Shard:
    """Read access to one shard."""

    def __init__(self, folder: str, name: str):
        self.files, self.root = pafs.FileSystem.from_uri(folder)
        self.name = name
        with np.load(io.BytesIO(self._read(f"{name}.idx"))) as index:
            self.keys, self.prints, self.starts, self.lengths = (index[k] for k in ("keys", "prints", "starts", "lengths"))
            self.hash = PerfectHash([np.unpackbits(index[f"level_{i}"], count=int(n)).astype(bool)
                                     for i, n in enumerate(index["level_sizes"])])
            self.width = np.dtype(str(index["width"]))

    def _read(self, name: str) -> bytes:
        with self.files.open_input_file(posixpath.join(self.root, name)) as f:
            return f.read()

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and length of the ids of each key in the shard; -1 and 0 for a key that it lacks."""
        if not len(self.prints):
            return np.full(len(keys), -1), np.zeros(len(keys), np.int64)
        slots = self.hash.slots(keys)
        known = (slots >= 0) & (self.prints[slots] == fingerprint(keys))
        return np.where(known, self.starts[slots], -1), np.where(known, self.lengths[slots], 0)

    def tokens(self, key: int) -> np.ndarray | None:
        """The ids of one document, read from its place in the file; None if the shard lacks it."""
        start, length = (int(x[0]) for x in self.find(np.array([key], np.int64)))
        if start < 0:
            return None
        with self.files.open_input_file(posixpath.join(self.root, f"{self.name}.ids")) as f:
            f.seek(start * self.width.itemsize)
            return np.frombuffer(f.read(length * self.width.itemsize), self.width)

    def all_tokens(self) -> np.ndarray:
        return np.frombuffer(self._read(f"{self.name}.ids"), self.width)


def fingerprint(keys: np.ndarray) -> np.ndarray:
    return (mix(keys, 1 << 20) >> np.uint64(32)).astype(np.uint32)


def write_shard(folder: str, name: str, keys: list[int], ids: list[bytes], width: str) -> tuple[str, int, int, int]:
    """Write one shard from keys in order and their ids (unsigned 32-bit); gives its row of the manifest.

    If a key repeats, its ids are all stored and the index finds the first.
    """
    files, root = pafs.FileSystem.from_uri(folder)
    files.create_dir(root, recursive=True)
    own, lengths = np.array(keys, np.int64), np.array([len(i) // 4 for i in ids], np.int64)
    starts = np.cumsum(lengths) - lengths
    once, first = np.unique(own, return_index=True)
    perfect = PerfectHash.build(once)
    order = first[np.argsort(perfect.slots(once))]
    index = io.BytesIO()
    np.savez(index, keys=own, prints=fingerprint(own[order]), starts=starts[order], lengths=lengths[order], width=width,
             level_sizes=np.array([len(x) for x in perfect.levels], np.int64),
             **{f"level_{i}": np.packbits(x) for i, x in enumerate(perfect.levels)})
    payload = np.frombuffer(b"".join(ids), "<u4").astype(width)
    for part, data in (("ids", payload.tobytes()), ("idx", index.getbuffer())):
        with files.open_output_stream(posixpath.join(root, f"{name}.{part}")) as f:
            f.write(data)
    return name, int(own[0]), len(own), len(payload)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                      shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Tokenize every document, close it with an end id and write shards below ``folder``.

    Gives the manifest: ``shard``, its ``first`` key, ``keys``, ``tokens`` and
    ``start``, the ids in all shards before it.  ``folder`` must be shared by
    the executors.  Each attempt of a task writes files of its own names and
    only those of the attempt that succeeded are in the manifest.  A null
    text counts as empty, rows with a null key are left out.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = text_encoder(tokenizer), TaskContext.get().partitionId()
        width = "<u2" if len(encoder.vocabulary) + len(encoder.special) <= 1 << 16 else "<u4"
        end, shards, keys, ids, held = np.array([END_ID], "<u4").tobytes(), [], [], [], 0

        def close() -> None:
            shards.append(write_shard(folder, f"part-{part:06d}-{len(shards):04d}-{secrets.token_hex(4)}", keys, ids, width))

        for batch in batches:
            for key, text in zip(batch.column(0), batch.column(1)):
                keys.append(key.as_py())
                ids.append(encoder.encode(text.as_py()) + end)
                held += len(ids[-1]) // 4
                if held >= shard_tokens:
                    close()
                    keys, ids, held = [], [], 0
        if keys:
            close()
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*shards) if shards else [[]] * 4, types)],
                                         ["shard", "first", "keys", "tokens"])

    types = [pa.string(), pa.int64(), pa.int64(), pa.int64()]
    rows = docs.select(F.col(id_col).cast("long").alias("key"), F.col(text_col).alias("text"))
    ordered = rows.where("key is not null").repartitionByRange("key").sortWithinPartitions("key")
    # one row per shard, so the running total fits one task and the list fits the driver
    shards = sorted(settled(ordered.mapInArrow(run, MANIFEST)).collect(), key=lambda r: r["shard"])
    starts = np.cumsum([0, *(r["tokens"] for r in shards)]).tolist()
    return docs.sparkSession.createDataFrame([(*r, s) for r, s in zip(shards, starts)], f"{MANIFEST}, start long")


def read_token_files(spark: SparkSession, manifest: DataFrame, folder: str) -> DataFrame:
    """``key``, ``start`` (ids of all documents before it), ``length`` and ``ids`` (unsigned 32-bit) per document.

    Each document is looked up through its shard's hash.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                shard = Shard(folder, row.shard)
                payload, (starts, lengths) = shard.all_tokens(), shard.find(shard.keys)
                for at in range(0, len(starts), 1024):
                    s, n = starts[at:at + 1024], lengths[at:at + 1024]
                    yield pd.DataFrame({"key": shard.keys[at:at + 1024], "start": row.start + s, "length": n, "ids": [
                        payload[a:a + b].astype("<u4").tobytes() for a, b in zip(s, n)]})

    shards = max(1, manifest.count())
    return manifest.repartition(shards, "shard").mapInPandas(run, "key long, start long, length long, ids binary")
