"""Calibrating scores to observed default rates by isotonic regression.

Among all curves that never fall as the score rises, the one with the least
squared distance from the labels is found by pooling: neighbouring scores whose
default rates fall are merged into one block with their common rate, until
rates rise from block to block.  Pooling may start anywhere, so each task pools
one range of scores, and only the few blocks that are left are pooled again
across ranges.  No task holds all scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir

BLOCK_SCHEMA = "low double, high double, n long, defaults long"
RANGES_JOINED = 32  # ranges of scores whose blocks one task pools in a later step


def pool(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Blocks with rising default rates from blocks in ascending order of score."""
    held: list[list] = []
    for batch in batches:
        for low, high, n, defaults in zip(*(batch[c].tolist() for c in ("low", "high", "n", "defaults"))):
            held.append([low, high, n, defaults])
            # rates are compared as fractions, so ties are exact
            while len(held) > 1 and held[-2][3] * held[-1][2] >= held[-1][3] * held[-2][2]:
                _, high, n, defaults = held.pop()
                held[-1][1:] = [high, held[-1][2] + n, held[-1][3] + defaults]
    yield pd.DataFrame(held, columns=["low", "high", "n", "defaults"])


@dataclass(frozen=True)
class CalibrationCurve:
    """Points of the curve in ascending order of score; linear between them and constant beyond them."""

    scores: tuple[float, ...]
    rates: tuple[float, ...]

    def apply(self, score: Column) -> Column:
        """The calibrated probability of a score; null for a null score or a curve without points."""
        if not self.scores:
            return F.lit(None).cast("double")
        scores, rates = np.array(self.scores), np.array(self.rates)

        @F.pandas_udf("double")
        def calibrated(values: pd.Series) -> pd.Series:
            return pd.Series(np.interp(values, scores, rates)).where(values.notna().to_numpy())

        return calibrated(score)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(list(zip(self.scores, self.rates)), "score double, default_rate double")

    @classmethod
    def from_frame(cls, points: DataFrame) -> CalibrationCurve:
        rows = points.orderBy("score").collect()
        return cls(tuple(r["score"] for r in rows), tuple(r["default_rate"] for r in rows))


def fit_calibration(labeled: DataFrame, score_col: str = "default_proba",
                    label_col: str = "serious_dlq_2yrs") -> CalibrationCurve:
    """The isotonic curve of labels over scores; rows with a null score or label are ignored.

    Blocks have different rates, so their number grows far slower than that of
    rows, and the curve is small enough to be sent to every task.
    """
    spark = labeled.sparkSession
    ensure_checkpoint_dir(spark)
    score = F.col(score_col)
    blocks = labeled.where(score.isNotNull() & F.col(label_col).isNotNull()).groupBy(score.alias("low")).agg(
        F.first(score).alias("high"), F.count(F.lit(1)).alias("n"), F.sum(label_col).cast("long").alias("defaults"))
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    while True:
        # stored, so that cutting the ranges and reading them see the same rows
        blocks = blocks.checkpoint().repartitionByRange(ranges, "low").sortWithinPartitions("low").mapInPandas(pool, BLOCK_SCHEMA)
        if ranges == 1:
            break
        ranges = -(-ranges // RANGES_JOINED)
    points = {}
    for block in blocks.orderBy("low").collect():
        points[block["low"]] = points[block["high"]] = block["defaults"] / block["n"]
    return CalibrationCurve(tuple(points), tuple(points.values()))
