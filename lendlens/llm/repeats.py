"""Removing long passages that repeat anywhere in a corpus, by level-wise doubling.

A window of ``window`` words can only repeat if every shorter window inside it
repeats too.  So short windows are compared first; only where they repeat are
windows of twice that length compared, until the wanted length is reached or
no candidates are left.  At each level a long window is represented by the
shorter window inside it with the least hash, so neighbouring windows mostly
ask about the same one and few hashes are shuffled.  At the wanted length
every candidate is compared.

Texts are kept in blocks of many documents.  A block asks about each hash once,
or twice if it holds it at two places, so a passage that a third of all
documents share reaches the task that counts it once per block.

Two different windows count as equal if their 64-bit hashes are, a chance of
2^-64 for each pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import settled

SHORTEST = 8  # words; shorter windows repeat by chance too often to be worth comparing
BLOCK_WORDS = 1 << 20  # in a block, beyond which no further document is added
BUCKET_WORDS = 1 << 22  # words of the corpus for each bucket of hashes
REMEMBERED = 400_000  # word hashes per Python worker
ASKED = "bucket long, block long, hashes binary"
ANSWER = "block long, hashes binary"


class WordHashes(dict):
    """64-bit hashes of the words met so far; starts again when full."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        found = self[word] = xxhash.xxh64_intdigest(word)
        return found


WORD_HASHES = WordHashes()


def sliding(x: np.ndarray, width: int, join: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """``join`` over each run of ``width`` values; runs double and the last step overlaps."""
    size = 1
    while size < width:
        step = min(size, width - size)
        x = join(x[:-step], x[step:]) if len(x) > step else x[:0]
        size += step
    return x


def mix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of two neighbouring windows from theirs."""
    x = (left ^ (left >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + right
    return (x ^ (x >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)


def level_lengths(window: int) -> list[int]:
    """Window lengths to compare, each at most twice the one before, up to ``window``."""
    lengths = [window]
    while lengths[0] >= 2 * SHORTEST:
        lengths.insert(0, -(-lengths[0] // 2))
    return lengths


class Block:
    """The words of some documents and the windows that may repeat."""

    def __init__(self, row: pd.Series, window: int):
        self.ids, self.counts, self.window = row["ids"], np.asarray(row["counts"], np.int64), window
        body = pa.Codec("zstd").decompress(row["body"], int(row["size"]), asbytes=True)
        self.words = body.split()
        self.hashes = np.fromiter(map(WORD_HASHES.__getitem__, self.words), np.uint64, len(self.words))
        ends = np.repeat(np.cumsum(self.counts), self.counts)
        # windows inside one document, by their first word
        self.open = (np.arange(len(ends)) + window <= ends)[:max(0, len(ends) - window + 1)]

    def least(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all windows of ``length`` words, and the least of them in each long window."""
        short = sliding(self.hashes, length, mix)
        return short, sliding(short, self.window - length + 1, np.minimum)

    def keep(self, length: int, repeated: np.ndarray) -> None:
        """Leave open only the windows whose representative of ``length`` words repeats."""
        self.open &= np.isin(self.least(length)[1], repeated)

    def asks(self, length: int) -> np.ndarray:
        """Hashes of the open windows' representatives; twice if they stand at two places."""
        short, least = self.least(length)
        pad = np.zeros(self.window - length, np.uint64)
        picked = short == sliding(np.concatenate([pad, np.where(self.open, least, 0), pad]), self.window - length + 1,
                                  np.maximum) if self.open.any() else np.zeros(len(short), bool)
        hashes, places = np.unique(short[picked], return_counts=True)
        return np.concatenate([hashes, hashes[places > 1]])

    def covered(self) -> np.ndarray:
        """True for each word in an open window."""
        pad = np.zeros(self.window - 1, bool)
        return sliding(np.concatenate([pad, self.open, pad]), self.window, np.logical_or)[:len(self.words)] if len(
            self.open) else np.zeros(len(self.words), bool)


def text_blocks(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Documents in compressed blocks: ``block``, ``ids``, ``counts`` (of words), ``body`` and its ``size``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, counts, texts, held = [], [], [], 0

        def block() -> pa.RecordBatch:
            body = b" ".join(texts)
            return pa.RecordBatch.from_arrays(
                [pa.array([ids], pa.list_(pa.string())), pa.array([counts], pa.list_(pa.int64())),
                 pa.array([pa.Codec("zstd", 3).compress(body, asbytes=True)], pa.binary()), pa.array([len(body)], pa.int64())],
                ["ids", "counts", "body", "size"])

        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py() or b""
                ids.append(key)
                texts.append(text)
                counts.append(len(text.split()))
                held += counts[-1]
                if held >= BLOCK_WORDS:
                    yield block()
                    ids, counts, texts, held = [], [], [], 0
        if ids:
            yield block()

    rows = docs.select(F.col(id_col).cast("string"), F.col(text_col).cast("binary"))
    blocks = rows.mapInArrow(run, "ids array<string>, counts array<bigint>, body binary, size long")
    return blocks.select(F.monotonically_increasing_id().alias("block"), "*")


def _joined(hashes: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(hashes), np.uint64)


def _repeated(bucket: pd.DataFrame) -> pd.DataFrame:
    """For each block that asked, those of its hashes that were asked about more than once."""
    hashes = _joined(bucket["hashes"])
    _, which, times = np.unique(hashes, return_inverse=True, return_counts=True)
    repeated, ends = times[which] > 1, np.cumsum(bucket["hashes"].map(len)) // 8
    answers = [h[r].tobytes() for h, r in zip(np.split(hashes, ends[:-1]), np.split(repeated, ends[:-1]))]
    return pd.DataFrame({"block": bucket["block"], "hashes": answers})[[bool(a) for a in answers]]


def without_repeats(docs: DataFrame, window: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every text without the words of any ``window``-word passage that also starts elsewhere.

    Gives one row per row of ``docs``: ``id_col``, ``n_words``, ``n_removed``
    and ``kept``, the other words with one space between them.  Words are runs
    between ASCII white space.  A passage counts as repeated wherever else it
    starts, also in the same text or in an equal one, and every copy of it is
    removed.  A null text has no words, a text shorter than ``window`` keeps
    all, an empty table gives no rows, and other columns are ignored.

    A block holds whole documents, so a task's memory is bounded by
    ``BLOCK_WORDS`` or the longest text.
    """
    blocks = settled(text_blocks(docs, id_col, text_col))
    words = blocks.agg(F.sum(F.expr("aggregate(counts, 0L, (a, b) -> a + b)"))).first()[0] or 0
    buckets = 1 + words // BUCKET_WORDS

    def ask(number: int, block: Block, length: int) -> pd.DataFrame:
        hashes = block.asks(length)
        bucket = (mix(hashes, hashes) >> np.uint64(32)) % np.uint64(buckets)
        order = np.argsort(bucket, kind="stable")
        names, starts = np.unique(bucket[order], return_index=True)
        return pd.DataFrame({"bucket": names.astype(np.int64), "block": number, "hashes": [
            part.tobytes() for part in np.split(hashes[order], starts[1:])] if len(names) else []})

    def first(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, row in batch.iterrows():
                yield ask(row["block"], Block(row, window), lengths[0])

    def extend(before: int, length: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
        def run(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
            block = Block(rows.iloc[0], window)
            block.keep(before, _joined(answers["hashes"]))
            return ask(rows["block"][0], block, length)
        return run

    def finish(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        block, kept, at = Block(rows.iloc[0], window), [], 0
        block.keep(window, _joined(answers["hashes"]))
        stays = ~block.covered()
        for count in block.counts:
            kept.append(b" ".join(compress(block.words[at:at + count], stays[at:at + count])).decode())
            at += count
        left = np.diff(np.concatenate([[0], np.cumsum(stays)])[np.concatenate([[0], np.cumsum(block.counts)])])
        return pd.DataFrame({"id": block.ids, "n_words": block.counts, "n_removed": block.counts - left, "kept": kept})

    lengths = level_lengths(window)
    asked, answers = blocks.mapInPandas(first, ASKED), None
    for before, length in zip([None, *lengths], lengths):
        if before:
            asked = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(extend(before, length), ASKED)
        answers = asked.groupBy("bucket").applyInPandas(_repeated, ANSWER)
        if length < window:
            answers = settled(answers)  # few; the last ones are read once
            if answers.isEmpty():
                break
    done = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(
        finish, "id string, n_words long, n_removed long, kept string")
    return done.select(F.col("id").cast(docs.schema[id_col].dataType).alias(id_col), "n_words", "n_removed", "kept")
