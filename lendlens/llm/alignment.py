"""Aligning two tokenizers' tokens of the same text by the bytes where both end.

Tokens of both kinds that end at the same byte are linked, and such places cut
a text into groups of tokens that stand for the same bytes.

A text may be read in byte ranges, cut anywhere.  A range gives a fragment: an
open prefix (tokens up to its first common end, whose group may have begun
before), closed groups, and an open suffix (tokens after its last common end).
Fragments join associatively: a suffix and the next prefix make one group.  So
ranges of a very long text are read by different tasks and joined as a tree.

A range is tokenized from the last cut place before it to the next one after it.
Cut places lie before a space or line end that follows another character; neither
tokenizer has a token across one, so tokens are those of the whole text.
"""

from __future__ import annotations

import functools
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import BROADCAST_IDS, settled
from .encoding import byte_level_encoding

RANGE_CHARS = 1 << 16  # of a long text that one fragment covers, or more if it has no cut place
JOINED_AT_ONCE = 16  # fragments that one step of the tree joins
PAIR = 1 << 32  # a pair of ids is the first times this, plus the second

Tokens = tuple[tuple[int, ...], tuple[int, ...]]  # ids of both kinds


def _plus(x: Tokens, y: Tokens) -> Tokens:
    return x[0] + y[0], x[1] + y[1]


def group_text(group: Tokens) -> str:
    """A group as ``a1,a2|b1``."""
    return f"{','.join(map(str, group[0]))}|{','.join(map(str, group[1]))}"


@dataclass
class Fragment:
    """The alignment of a byte range.  Without a common end all tokens are in ``prefix`` and ``closed`` is None."""

    prefix: Tokens = ((), ())
    closed: str | None = None  # groups after the prefix, joined by semicolons; each one has one before it
    suffix: Tokens = ((), ())

    def __add__(self, other: Fragment) -> Fragment:
        if self.closed is None:
            return Fragment(_plus(self.prefix, other.prefix), other.closed, other.suffix)
        if other.closed is None:
            return Fragment(self.prefix, self.closed, _plus(self.suffix, other.prefix))
        between = ";" + group_text(_plus(self.suffix, other.prefix))
        return Fragment(self.prefix, self.closed + between + other.closed, other.suffix)

    @classmethod
    def load(cls, stored: str) -> Fragment:
        prefix, closed, suffix = json.loads(stored)
        return cls(tuple(map(tuple, prefix)), closed, tuple(map(tuple, suffix)))

    def dump(self) -> str:
        return json.dumps([self.prefix, self.closed, self.suffix])

    def text(self) -> str:
        """All groups of a whole text, whose end is a common end."""
        return "" if self.closed is None else group_text(self.prefix) + self.closed


class Aligner:
    """Both tokenizers, and the bytes and lengths of their tokens."""

    def __init__(self, byte_file: str, piece_file: str):
        from sentencepiece import SentencePieceProcessor

        with open(byte_file, encoding="utf-8") as f:
            self.a = byte_level_encoding(json.load(f))
        if self.a is None:
            raise ValueError(f"{byte_file} is no plain byte-level vocabulary in the order of its merges")
        self.b = SentencePieceProcessor(model_file=piece_file)
        self.a_sizes = np.zeros(self.a.n_vocab, np.int64)
        for token in self.a.token_byte_values():
            self.a_sizes[self.a.encode_single_token(token)] = len(token)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(pieces)]
        self.b_sizes = np.array(list(map(len, self.b_bytes)))
        if any(re.search(rb"[^\s] |.\n|\n.", b) for b in self.b_bytes):
            raise ValueError(f"{piece_file} has pieces across words or lines, so texts can't be read in parts")
        # ids as text: inside a group and at the end of their side of it
        self.a_text = [f"{i}{mark}" for mark in ",|" for i in range(len(self.a_sizes))]
        self.b_text = [f"{i}{mark}" for mark in ",;" for i in range(len(pieces))]
        self.text = self.a_text + self.b_text

    def groups(self, a: np.ndarray, b: np.ndarray, a_last: np.ndarray, b_last: np.ndarray) -> str:
        """Groups as text, from ids of both kinds and the places of each group's last ones."""
        if not len(a_last):
            return ""
        a_ends, b_ends = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        a_ends[a_last], b_ends[b_last] = 1, 1
        a_group, b_group = np.cumsum(a_ends) - a_ends, np.cumsum(b_ends) - b_ends
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + np.concatenate([[0], b_last + 1])[a_group]] = a + a_ends * len(self.a_sizes)
        order[np.arange(len(b)) + (a_last + 1)[b_group]] = b + b_ends * len(self.b_sizes) + len(self.a_text)
        return "".join(map(self.text.__getitem__, order.tolist()))[:-1]

    def align(self, text: str, start: int = 0, end: int | None = None) -> tuple[Fragment, int, int, np.ndarray] | None:
        """Fragment, numbers of tokens of both kinds, and links of the tokens that end after character ``start``
        and not after ``end``; None if tokens do not give back the text.

        ``text`` begins and ends at places where neither tokenizer joins characters.
        """
        # the second tokenizer puts a space before what it reads; a line end keeps it apart from the text
        a, b = np.array(self.a.encode_ordinary(text), np.int64), self.b.encode("\n" + text)[2:]
        if b"".join(map(self.b_bytes.__getitem__, b)) != text.encode():
            return None
        b = np.array(b, np.int64)
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        if end is not None:
            limits = [len(text[:at].encode()) for at in (start, end)]
            own_a, own_b = (slice(*np.searchsorted(ends, limits, "right")) for ends in (a_ends, b_ends))
            a, b, a_ends, b_ends = a[own_a], b[own_b], a_ends[own_a], b_ends[own_b]
        _, i, j = np.intersect1d(a_ends, b_ends, assume_unique=True, return_indices=True)
        links = a[i] * PAIR + b[j]
        if not len(i):
            return Fragment((tuple(a.tolist()), tuple(b.tolist()))), len(a), len(b), links
        first, last = (i[0] + 1, j[0] + 1), (i[-1] + 1, j[-1] + 1)
        rest = self.groups(a[first[0]:last[0]], b[first[1]:last[1]], i[1:] - first[0], j[1:] - first[1])
        return Fragment((tuple(a[:first[0]].tolist()), tuple(b[:first[1]].tolist())), rest and ";" + rest,
                        (tuple(a[last[0]:].tolist()), tuple(b[last[1]:].tolist()))), len(a), len(b), links


@functools.lru_cache(maxsize=2)
def aligner(byte_file: str, piece_file: str) -> Aligner:
    """One per pair of files and Python worker."""
    return Aligner(byte_file, piece_file)


def cut_ranges(text: str, size: int) -> Iterator[tuple[str, int, int]]:
    """Ranges of ``size`` characters, as the text between the cut places around each and its start and end in there.

    A range without a cut place goes on to the next one.
    """
    def is_cut(at: int) -> bool:
        return at in (0, len(text)) or (text[at] in " \n" and not text[at - 1].isspace())

    start = left = 0
    while start < len(text):
        end = last = min(start + size, len(text))
        while not is_cut(last):
            last -= 1
        right = end
        while not is_cut(right):
            right += 1
        if last <= start:
            end = last = right
        yield text[left:right], start - left, end - left
        start, left = end, last


FRAGMENT = "row long, range long, id string, fragment string, n_a long, n_b long, pairs array<bigint>, times array<bigint>"


def _joined(fragments: pd.DataFrame) -> pd.DataFrame:
    """Neighbouring fragments of one text as one; missing if one of them is."""
    fragments = fragments.sort_values("range")
    whole = fragments["fragment"].notna().all()
    pairs, at = np.unique(np.concatenate(fragments["pairs"].to_list()), return_inverse=True)
    times = np.bincount(at, np.concatenate(fragments["times"].to_list()), len(pairs)).astype(np.int64)
    return pd.DataFrame({
        "row": fragments["row"].iloc[:1], "range": fragments["range"].iloc[0] // JOINED_AT_ONCE, "id": fragments["id"].iloc[0],
        "fragment": sum(map(Fragment.load, fragments["fragment"]), Fragment()).dump() if whole else None,
        "n_a": fragments["n_a"].sum(), "n_b": fragments["n_b"].sum(), "pairs": [pairs], "times": [times]})


def align_texts(docs: DataFrame, byte_file: str, piece_file: str, id_col: str = "doc_id", text_col: str = "text",
                range_chars: int = RANGE_CHARS) -> DataFrame:
    """Tokens of a byte-level tokenizer and of a sentencepiece one, aligned in every text after a leading space.

    Gives one row per row of ``docs``: ``id_col``, the numbers of tokens
    ``n_a`` and ``n_b``, ``groups`` (``a1,a2|b1;a3|b2,b3``: ids in order), and
    the different linked ``pairs`` with their ``times`` (see ``PAIR``).
    Strings of special tokens in a text are plain text.  A null or empty text,
    or one whose tokens do not give back its bytes, has no tokens: zeros and
    empty values.  An empty table gives no rows, and other columns are ignored.

    Texts longer than ``range_chars`` are read in ranges by different tasks.
    """
    names = [c.split()[0] for c in FRAGMENT.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = aligner(byte_file, piece_file)
        for batch in batches:
            for at in range(0, len(batch), 256):
                rows = []
                for row, part, key, text, start, end in zip(*(c.to_pylist() for c in batch.slice(at, 256).columns)):
                    found = find.align(text, start or 0, end) if text else None
                    if found is None:
                        rows.append((row, part, key, None, 0, 0, [], []))
                        continue
                    fragment, n_a, n_b, links = found
                    rows.append((row, part, key, fragment.text() if end is None else fragment.dump(), n_a, n_b,
                                 *np.unique(links, return_counts=True)))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, key, text in zip(*(c.to_pylist() for c in batch.columns)):
                for part, (piece, start, end) in enumerate(cut_ranges(text, range_chars)):
                    yield pa.RecordBatch.from_pylist([dict(row=row, range=part, id=key, text=piece, start=start, end=end)], ranges)

    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64())]
    ranges = pa.schema([("row", pa.int64()), ("range", pa.int64()), ("id", pa.string()), ("text", pa.string()),
                        ("start", pa.int64()), ("end", pa.int64())])
    text = F.when(F.length(text_col) > 0, F.concat(F.lit(" "), F.col(text_col)))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("string").alias("id"), text.alias("text"))
    long, none = F.coalesce(F.length("text") > range_chars, F.lit(False)), F.lit(None).cast("long")
    short = rows.where(~long).select("row", F.lit(0).cast("long").alias("range"), "id", "text", none.alias("start"), none.alias("end"))
    short = short.mapInArrow(read, FRAGMENT).withColumnRenamed("fragment", "groups")

    pieces = rows.where(long).mapInArrow(cut, "row long, range long, id string, text string, start long, end long")
    fragments = settled(pieces.repartition("row", "range").mapInArrow(read, FRAGMENT))
    last = fragments.agg(F.max("range")).first()[0] or 0
    while last:
        fragments = fragments.groupBy("row", F.floor(F.col("range") / JOINED_AT_ONCE)).applyInPandas(_joined, FRAGMENT)
        last //= JOINED_AT_ONCE

    @F.pandas_udf("string")
    def groups_of(stored: pd.Series) -> pd.Series:
        return stored.map(lambda f: Fragment.load(f).text(), na_action="ignore")

    both = short.unionByName(fragments.withColumn("groups", groups_of("fragment")).drop("fragment"))
    whole, nothing = F.col("groups").isNotNull(), F.array().cast("array<bigint>")
    return both.select(F.col("id").cast(docs.schema[id_col].dataType).alias(id_col), *[
        F.when(whole, F.col(c)).otherwise(empty).alias(c) for c, empty in (
            ("n_a", F.lit(0)), ("n_b", F.lit(0)), ("groups", F.lit("")), ("pairs", nothing), ("times", nothing))])


def rate_links(aligned: DataFrame) -> DataFrame:
    """``aligned`` (with ``pairs`` and ``times``) plus how its links compare with those of all rows.

    Adds ``n_links``; ``n_best``, the links whose pair is the most frequent one
    of its second id, ties included; and ``count_sum``, the sum over links of
    their pair's number in all rows.
    """
    rows = settled(aligned.withColumn("row", F.monotonically_increasing_id()))
    links = rows.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row", "link.*")
    counts = settled(links.groupBy("pairs").agg(F.sum("times").alias("count")).withColumn("second", F.col("pairs") % PAIR))
    most = counts.groupBy("second").agg(F.max("count").alias("most"))
    rated = counts.join(most, "second").select("pairs", "count", (F.col("count") == F.col("most")).alias("best"))
    if counts.count() <= BROADCAST_IDS:
        rated = F.broadcast(rated)  # the links stay where they are
    sums = links.join(rated, "pairs").groupBy("row").agg(
        F.sum("times").alias("n_links"), F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("count")).alias("count_sum"))
    return rows.join(sums, "row", "left").drop("row").fillna(0, ["n_links", "n_best", "count_sum"])
