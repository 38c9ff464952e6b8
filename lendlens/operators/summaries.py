"""Cleaning statistics kept current from one stored summary per delivered extract.

A summary holds a mergeable quantile sketch of every statistic's values.  The
statistics over any deliveries come from merging their summaries, without
reading the extracts again; merging does not add to the rank error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .cleaning import CAP_QUANTILE, statistic_names, statistic_values

SKETCH_SIZE = 32_768  # keeps the rank error near 0.02%, in at most about a megabyte for each statistic


def summarize_extract(raw: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """One row per statistic that has values in ``raw``: ``stat`` and its ``sketch``."""
    return statistic_values(raw, with_bands=False).groupBy("stat").agg(F.kll_sketch_agg_double("v", F.lit(size)).alias("sketch"))


def statistics_from_summaries(summaries: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """``stat``, ``value`` and ``n_values`` of every cleaning statistic; without values null and 0."""
    merged = summaries.groupBy("stat").agg(F.kll_merge_agg_double("sketch", F.lit(size)).alias("sketch"))
    wanted = F.when(F.col("stat").endswith("_cap"), F.lit(CAP_QUANTILE)).otherwise(F.lit(0.5))
    found = merged.select("stat", F.kll_sketch_get_n_double("sketch").alias("n_values"),
                          F.when(wanted == 0.5, F.kll_sketch_get_quantile_double("sketch", F.lit(0.5)))
                          .otherwise(F.kll_sketch_get_quantile_double("sketch", F.lit(CAP_QUANTILE))).alias("value"))
    names = summaries.sparkSession.createDataFrame([(n,) for n in statistic_names()], "stat string")
    return names.join(found, "stat", "left").select("stat", "value", F.coalesce("n_values", F.lit(0)).cast("long").alias("n_values"))
