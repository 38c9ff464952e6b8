"""Confidence intervals for classifier metrics, to tell two models apart.

A Poisson bootstrap: in each resample a row counts 0, 1, 2, ... times, drawn
from a hash of its key.  So every model is measured on the same resamples, and
a rerun draws them again.  Rows are numbered by score and cut into blocks of
fixed size.  A first pass counts each block's positives and negatives per
resample; their running totals tell a second pass where each block starts, so
it can add up its share of every metric.  Scores that lie on a block's edge
are finished last, since other blocks may hold the same score.  No task sees
more than one block, whatever the number of rows or of equal scores.
"""

from __future__ import annotations

from math import exp, factorial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .ranking import global_row_number

RESAMPLES = 1000
SEED = 42
BLOCK_ROWS = 8192
SAMPLES_AT_ONCE = 16  # an array of a block's draws then takes 1 MB and stays in the processor's cache
METRICS = ("roc_auc", "pr_auc", "precision_at_top_decile", "recall_at_top_decile")

# How often a row is drawn, for each value of 16 random bits: Poisson with mean 1.
_DRAWS = np.searchsorted(np.cumsum([exp(-1) / factorial(n) for n in range(12)]), (np.arange(1 << 16) + 0.5) / (1 << 16))


def draws(keys: np.ndarray, samples: np.ndarray) -> np.ndarray:
    """How often each row is in each resample, ``[row, sample]``; sample 0 holds every row once."""
    z = keys.view(np.uint64)[:, None] + samples.astype(np.uint64)[None, :] * np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):  # the finishing steps of SplitMix64
        z = (z ^ (z >> np.uint64(shift))) * np.uint64(factor)
    found = _DRAWS[(z ^ (z >> np.uint64(31))) >> np.uint64(48)]
    found[:, samples == 0] = 1
    return found


def _batches(resamples: int):
    return (np.arange(start, min(start + SAMPLES_AT_ONCE, resamples + 1)) for start in range(0, resamples + 1, SAMPLES_AT_ONCE))


def _in_blocks(known: DataFrame) -> DataFrame:
    """Rows with their ``place`` by model and score and their ``block`` of places.

    Blocks are few bytes but much work, so they are spread over a fixed number of
    tasks; adaptive execution would put them all into one.
    """
    order = [F.col("model").asc(), F.col("score").desc(), F.col("source_flag").asc(), F.col("id").asc(), F.col("hit").asc()]
    tasks = max(int(known.sparkSession.conf.get("spark.sql.shuffle.partitions")), known.sparkSession.sparkContext.defaultParallelism)
    return global_row_number(known, order, "place").select(
        "model", "score", "hit", "key", "place", F.expr(f"(place - 1) div {BLOCK_ROWS}").alias("block")).repartition(tasks, "model", "block")


def resampled_metrics(rows: DataFrame, resamples: int = RESAMPLES, seed: int = SEED, fraction: float = 0.1,
                      score_col: str = "default_proba", label_col: str = "serious_dlq_2yrs") -> DataFrame:
    """The ``METRICS`` of every ``model`` in every resample; ``sample`` 0 is the rows themselves.

    Rows without a score or label don't count.  Among equal scores the top
    rows go by source and id.  A metric without a needed class is null.
    """
    label = (F.col(label_col) == 1).cast("int")
    known = rows.where(F.col(score_col).isNotNull() & F.col(label_col).isNotNull()).select(
        "model", F.col(score_col).alias("score"), label.alias("hit"), "source_flag", "id",
        F.xxhash64(F.lit(seed), "source_flag", "id").alias("key"))
    placed = _in_blocks(known)

    def count(block: pd.DataFrame) -> pd.DataFrame:
        hit, parts = block["hit"].to_numpy() == 1, []
        for samples in _batches(resamples):
            n = draws(block["key"].to_numpy(), samples)
            pos = n[hit].sum(axis=0)
            parts.append(pd.DataFrame({"sample": samples, "pos": pos, "neg": n.sum(axis=0) - pos}))
        return pd.concat(parts).assign(model=block["model"].iloc[0], block=block["block"].iloc[0])

    counts = placed.groupBy("model", "block").applyInPandas(count, "model string, block long, sample int, pos long, neg long")
    every = Window.partitionBy("model", "sample")
    before = every.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("model", "block", "sample", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("pos", "neg")],
                           *[F.sum(c).over(every).alias(f"all_{c}") for c in ("pos", "neg")])

    def measure(block: pd.DataFrame, start: pd.DataFrame) -> pd.DataFrame:
        block, start, parts = block.sort_values("place"), start.sort_values("sample"), []
        hit, score = block["hit"].to_numpy()[:, None], block["score"].to_numpy()
        first = np.flatnonzero(np.r_[True, score[1:] != score[:-1]])  # where each score begins
        for samples in _batches(resamples):
            at = start.iloc[samples[0]:samples[-1] + 1]
            pos_before, neg_before, all_pos, all_neg = (at[c].to_numpy() for c in ("pos_before", "neg_before", "all_pos", "all_neg"))
            n = draws(block["key"].to_numpy(), samples)
            top = np.maximum(1, np.ceil(fraction * (all_pos + all_neg)))
            above = pos_before + neg_before + np.cumsum(n, axis=0) - n
            hits = (np.clip(top - above, 0, n) * hit).sum(axis=0)
            pos, neg = np.add.reduceat(n * hit, first), np.add.reduceat(n * (1 - hit), first)
            tp, fp = pos_before + np.cumsum(pos, axis=0), neg_before + np.cumsum(neg, axis=0)
            inner = slice(1, len(first) - 1)
            area = (pos * (all_neg - fp + neg / 2))[inner].sum(axis=0)
            precision = (pos * tp / np.maximum(tp + fp, 1))[inner].sum(axis=0)
            whole = {"sample": samples, "all_pos": all_pos, "all_neg": all_neg}
            parts.append(pd.DataFrame(whole | {"hits": hits, "area": area, "precision": precision}))
            for edge in {0, len(first) - 1}:
                parts.append(pd.DataFrame(whole | {
                    "score": score[first[edge]], "pos": pos[edge], "neg": neg[edge],
                    "tp_before": tp[edge] - pos[edge], "fp_before": fp[edge] - neg[edge]}))
        return pd.concat(parts).assign(model=block["model"].iloc[0])

    schema = ("model string, sample int, all_pos long, all_neg long, hits double, area double, precision double, score double, "
              "pos double, neg double, tp_before double, fp_before double")

    def aligned(block: pd.DataFrame, start: pd.DataFrame) -> pd.DataFrame:
        return measure(block, start).reindex(columns=[field.split()[0] for field in schema.split(", ")])

    parts = placed.groupBy("model", "block").cogroup(starts.groupBy("model", "block")).applyInPandas(aligned, schema)
    # decimals add up to the same sum in any order
    exact = [F.sum(F.col(c).cast("decimal(38,12)")).alias(c) for c in ("hits", "area", "precision")]
    keys = ["model", "sample", "all_pos", "all_neg"]
    inner_and_edges = parts.groupBy(*keys, "score").agg(
        *exact, F.sum("pos").alias("pos"), F.sum("neg").alias("neg"), F.min("tp_before").alias("tp"), F.min("fp_before").alias("fp"))
    tp, seen = F.col("tp") + F.col("pos"), F.col("tp") + F.col("pos") + F.col("fp") + F.col("neg")
    finished = inner_and_edges.select(
        *keys, "hits", F.when(F.col("score").isNull(), F.col("area")).otherwise(
            (F.col("pos") * (F.col("all_neg") - F.col("fp") - F.col("neg") / 2)).cast("decimal(38,12)")).alias("area"),
        F.when(F.col("score").isNull(), F.col("precision")).otherwise(
            (F.col("pos") * tp / F.greatest(seen, F.lit(1.0))).cast("decimal(38,12)")).alias("precision"))
    sums = finished.groupBy(*keys).agg(*exact)
    pos, neg = F.col("all_pos").cast("double"), F.col("all_neg").cast("double")
    hits, top = F.col("hits").cast("double"), F.greatest(F.lit(1.0), F.ceil(F.lit(fraction) * (pos + neg)).cast("double"))
    return sums.select("model", "sample", F.try_divide(F.col("area").cast("double"), pos * neg).alias("roc_auc"),
                       F.try_divide(F.col("precision").cast("double"), pos).alias("pr_auc"),
                       (hits / top).alias("precision_at_top_decile"), (hits / F.greatest(pos, F.lit(1.0))).alias("recall_at_top_decile"),
                       ((pos > 0) & (neg > 0)).alias("both_classes"))


def compare_models(measured: DataFrame, first: str, second: str, level: float = 0.95) -> DataFrame:
    """Each metric of two models and of ``second`` minus ``first``, with its interval over the resamples.

    Resamples that lack a class are left out of the intervals.
    """
    value = {m: [F.max(F.when(F.col("model") == name, F.col(m))) for name in (first, second)] for m in METRICS}
    entries = [F.struct(F.lit(m).alias("metric"), F.lit(name).alias("compared"), x.alias("x"))
               for m, (a, b) in value.items() for name, x in ((first, a), (second, b), (f"{second}_minus_{first}", b - a))]
    each = measured.groupBy("sample").agg(F.min("both_classes").alias("both_classes"), F.array(*entries).alias("e")).select(
        "sample", "both_classes", F.inline("e"))
    drawn = F.when((F.col("sample") > 0) & F.col("both_classes"), F.col("x"))
    tail = (1 - level) / 2
    return each.groupBy("metric", "compared").agg(
        F.max(F.when(F.col("sample") == 0, F.col("x"))).alias("value"), F.percentile(drawn, F.lit(tail)).alias("lower"),
        F.percentile(drawn, F.lit(1 - tail)).alias("upper"))
