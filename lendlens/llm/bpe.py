"""Byte-pair encoding and decoding of whole texts.

A word starts as a doubly linked list of symbols.  A priority queue holds the
possible merges by rank, then by place.  Taking the best merge rewrites one
link and queues the new neighbours; queued merges whose symbols have changed
since are stale and skipped.  Decoding joins the vocabulary strings of the ids.
"""

from __future__ import annotations

import functools
import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .encoding import REMEMBERED, TextEncoder


class BytePairCodec(TextEncoder):
    """Encoder and decoder that apply the merges of a tokenizer file themselves."""

    def load_merges(self, path: str, spec: dict) -> None:
        model, ids = spec["model"], self.vocabulary
        self.end = model.get("end_of_word_suffix") or ""
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self.merges = {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(pairs)}
        self.strings = {i: s for s, i in (ids | self.special).items()}
        self.bytes = {s: b for b, s in self.symbols.items()}
        self.spaced = spec["decoder"] is None  # without a decoder, vocabulary strings are joined by spaces
        self.merge = functools.lru_cache(REMEMBERED // 2)(self.merge)

    def merge(self, symbols: str) -> list[int]:
        ids = [self.vocabulary[s] for s in symbols[:-1]] + [self.vocabulary[symbols[-1] + self.end]]
        size, rule = len(ids), self.merges.get
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        queue = [(found[0], i, found[1], *pair) for i, pair in enumerate(zip(ids, ids[1:])) if (found := rule(pair))]
        heapq.heapify(queue)
        while queue:
            _, left, merged, a, b = heapq.heappop(queue)
            right = after[left]
            if ids[left] != a or right >= size or ids[right] != b:
                continue  # stale: one of the symbols has been merged elsewhere
            ids[left], ids[right] = merged, -1
            following, previous = after[right], before[left]
            after[left] = following
            if following < size:
                before[following] = left
                if found := rule((merged, ids[following])):
                    heapq.heappush(queue, (found[0], left, found[1], merged, ids[following]))
            if previous >= 0 and (found := rule((ids[previous], merged))):
                heapq.heappush(queue, (found[0], previous, found[1], ids[previous], merged))
        return [i for i in ids if i >= 0]

    def decode(self, ids: bytes) -> str:
        """The text of ids given as little-endian unsigned 32-bit integers."""
        strings = map(self.strings.__getitem__, np.frombuffer(ids, "<u4").tolist())
        if self.spaced:
            return " ".join(strings)
        return b"".join(s.encode() if s in self.special else bytes(map(self.bytes.__getitem__, s))
                        for s in strings).decode("utf-8", "replace")


@functools.lru_cache(maxsize=2)
def codec(path: str) -> BytePairCodec:
    """One codec per file and Python worker."""
    return BytePairCodec(path)


def encode_and_decode(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``ids`` (little-endian unsigned 32-bit) and the ``decoded`` text of every row.

    A null text counts as empty and decodes to an empty text.  Repeated rows
    are encoded each for itself, other columns are ignored, and an empty
    table gives no rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(tokenizer)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                ids = [bpe.encode(t.as_py()) for t in part.column(1)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(ids, pa.binary()), pa.array(map(bpe.decode, ids), pa.string())],
                    ["id", "ids", "decoded"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "id long, ids binary, decoded string")
