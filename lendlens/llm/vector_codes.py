"""Product codes for integer vectors, with tables over the values of each dimension.

A vector is cut into equal consecutive parts and each part is replaced by the
number of the nearest entry of that part's codebook.  Components are small
integers, so a dimension has few different values.  For each dimension the
squared difference of every value that occurs to every entry is tabulated once
per batch; the distance of a part to all entries is then a sum of table rows,
gathered by the codes of its values.

Codebooks are refined in rounds: all parts are assigned, then every entry
becomes the mean of its parts, rounded down.  Tasks send one sum per entry, and
only the codebooks pass through the driver.  All arithmetic is on integers, so
results do not depend on how rows are partitioned.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import settled

ROWS_AT_ONCE = 512  # so that the distances of a step stay in the processor's cache
LARGEST = 1 << 24  # of a component's size; squared distances stay far within 64 bits


@dataclass
class Codebooks:
    """Entries by part: an integer array (part, entry, position)."""

    entries: np.ndarray

    def digest(self) -> str:
        """SHA-256 of all components as decimal numbers joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()

    def assign(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest entry of every part (row by part) and its squared distance; ties go to the lower number."""
        parts, entries, width = self.entries.shape
        nearest, error = np.empty((len(vectors), parts), np.int64), np.empty((len(vectors), parts), np.int64)
        for part in range(parts):
            tables, codes = [], []
            for at in range(width):
                values, code = np.unique(vectors[:, part * width + at], return_inverse=True)
                difference = values[:, None] - self.entries[part, :, at]
                tables.append(difference * difference)
                codes.append(code)
            if width * max((int(t.max()) for t in tables if t.size), default=0) < 1 << 31:
                tables = [t.astype(np.int32) for t in tables]  # half the memory to read
            for start in range(0, len(vectors), ROWS_AT_ONCE):
                rows = slice(start, start + ROWS_AT_ONCE)
                distance = tables[0][codes[0][rows]]
                for table, code in zip(tables[1:], codes[1:]):
                    distance += table[code[rows]]
                nearest[rows, part] = distance.argmin(1)
                error[rows, part] = distance.min(1)
        return nearest, error


def whole_vectors(rows: DataFrame, vector_col: str, scale: int) -> Column:
    """``floor(scale * x)`` of each component; null for a vector with a missing or non-finite component."""
    usable = F.forall(vector_col, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.when(usable, F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_list()).astype(np.int64)


def fit_codebooks(rows: DataFrame, parts: int, entries: int, rounds: int) -> Codebooks | None:
    """Codebooks for ``rows`` (``id``, ``vector`` of integers), started from the smallest ids; None without rows.

    With fewer rows than ``entries``, there is one entry for each row.
    """
    start = rows.orderBy("id", "vector").limit(entries).collect()
    if not start:
        return None
    width = len(start[0]["vector"]) // parts
    books = Codebooks(np.array([r["vector"] for r in start], np.int64).reshape(len(start), parts, width).transpose(1, 0, 2))
    sums = [f"s{i}" for i in range(width)]

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, count = np.zeros(books.entries.shape, np.int64), np.zeros(books.entries.shape[:2], np.int64)
        for batch in batches:
            if len(batch):
                vectors = _matrix(batch["vector"])
                nearest, _ = books.assign(vectors)
                for part in range(parts):
                    np.add.at(total[part], nearest[:, part], vectors[:, part * width:(part + 1) * width])
                    count[part] += np.bincount(nearest[:, part], minlength=count.shape[1])
        part, entry = np.nonzero(count)
        yield pd.DataFrame({"part": part, "entry": entry, "n": count[part, entry]} | dict(zip(sums, total[part, entry].T)))

    for _ in range(rounds):
        schema = ", ".join(f"{c} long" for c in ["part", "entry", "n", *sums])
        found = rows.select("vector").mapInPandas(add_up, schema).groupBy("part", "entry").agg(
            *[F.sum(c).alias(c) for c in ["n", *sums]]).collect()
        new = books.entries.copy()
        for row in found:
            new[row["part"], row["entry"]] = [row[s] // row["n"] for s in sums]
        books = Codebooks(new)
    return books


def encode_vectors(vectors: DataFrame, parts: int, entries: int, rounds: int, scale: int, id_col: str = "vec_id",
                   vector_col: str = "embedding") -> tuple[DataFrame, Codebooks | None]:
    """Codes of all usable rows, and the codebooks they refer to.

    The table keeps the columns of ``vectors`` but ``vector_col`` and adds
    ``codes`` (one number per part) and ``error``, the squared distance between
    the vector and what its codes stand for.  Components are scaled and rounded
    down first.  Rows with a missing vector or a missing or non-finite
    component are left out.  All other vectors must have one length, a multiple
    of ``parts``, and scaled components of at most ``LARGEST``, or the job
    fails.  Repeated rows are coded each; an empty table gives no rows.
    """
    whole = whole_vectors(vectors, vector_col, scale)
    kept = vectors.select(F.struct(*[c for c in vectors.columns if c != vector_col]).alias("row"),
                          F.col(id_col).alias("id"), whole.alias("vector")).where("vector is not null")
    sound = F.forall("vector", lambda x: F.abs(x) <= LARGEST) & (F.size("vector") % parts == 0) & (F.size("vector") > 0)
    kept = settled(kept.withColumn("vector", F.when(sound, F.col("vector")).otherwise(F.raise_error(F.lit(
        f"a vector's length is no multiple of {parts} or a component is too large")))))
    books = fit_codebooks(kept, parts, entries, rounds)

    @F.pandas_udf("struct<codes: array<int>, error: bigint>")
    def code(column: pd.Series) -> pd.DataFrame:
        if not len(column):
            return pd.DataFrame({"codes": [], "error": []})
        nearest, error = books.assign(_matrix(column))
        return pd.DataFrame({"codes": list(nearest.astype(np.int32)), "error": error.sum(1)})

    found = F.lit(None).cast("struct<codes: array<int>, error: bigint>") if books is None else code("vector")
    return kept.select("row", found.alias("found")).select("row.*", "found.codes", "found.error"), books
