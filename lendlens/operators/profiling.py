"""Profiling: distributions, summaries, correlations and densities.

Every statistic is an aggregation with partial (map-side) combining.  The two
wide ones, the correlation matrix and the density grid, are numpy sums over
Arrow batches: rows are never multiplied, and a task hands on a fixed number of
sums whatever it read.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.bands import business_order
from ..functions.numeric import clip
from ..schemas import (BORROWERS_SCHEMA, CLASS_NAMES, CORRELATION_COLUMNS, LABELED, MODEL_FEATURES, UNLABELED,
                       UTILIZATION_BANDS)
from .features import class_name, clip_and_label, feature_columns, labeled
from .ranking import column_quantiles, join_on_keys, running_totals

DENSITY_POINTS = 200
QUARTILES = (0.25, 0.5, 0.75)


def missingness_before_after(raw: DataFrame, borrowers: DataFrame) -> DataFrame:
    """NULL counts before (raw) and after (borrowers) cleaning, both sources."""
    before = raw.agg(F.count_if(F.col("monthly_income").isNull()).alias("monthly_income"),
                     F.count_if(F.col("num_dependents").isNull()).alias("num_dependents"))
    st = before.select(F.struct(*before.columns)).scalar()
    after = borrowers.agg(
        F.count_if(F.col("monthly_income").isNull()).alias("mi"),
        F.count_if(F.col("num_dependents").isNull()).alias("nd"),
        F.count_if(F.col("payment_to_income_ratio").isNull()).alias("pti"),
    ).withColumn("_b", st)
    rows = F.array(
        F.struct(F.lit("monthly_income").alias("column_name"),
                 F.col("_b.monthly_income").cast("long").alias("missing_before"),
                 F.col("mi").cast("long").alias("missing_after")),
        F.struct(F.lit("num_dependents").alias("column_name"),
                 F.col("_b.num_dependents").cast("long").alias("missing_before"),
                 F.col("nd").cast("long").alias("missing_after")),
        F.struct(F.lit("payment_to_income_ratio").alias("column_name"),
                 F.lit(None).cast("long").alias("missing_before"),
                 F.col("pti").cast("long").alias("missing_after")),
    )
    return after.select(F.inline(rows))


def describe_columns(borrowers: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Count, mean, sample deviation, extremes and quartiles per numeric column."""
    if columns is None:
        numeric = ("IntegerType", "LongType", "DoubleType")
        columns = [f.name for f in BORROWERS_SCHEMA.fields
                   if type(f.dataType).__name__ in numeric and f.name != "id"]
    simple = {"count": F.count, "mean": F.avg, "std": F.stddev_samp, "min": F.min, "max": F.max}
    also = [stat(F.col(c).cast("double")).alias(f"{c}_{name}") for c in columns for name, stat in simple.items()]
    quarts, stats = column_quantiles(borrowers, {c: F.col(c) for c in columns}, QUARTILES, also)
    rows = [(c, *[stats[f"{c}_{name}"] for name in ("count", "mean", "std", "min")],
             *[quarts.get((c, q)) for q in QUARTILES], stats[f"{c}_max"]) for c in columns]
    return borrowers.sparkSession.createDataFrame(
        rows, "column_name string, count long, mean double, std double, min double, p25 double, p50 double, "
              "p75 double, max double")


def feature_summary(borrowers: DataFrame) -> DataFrame:
    """Per source: ratio mean, median, quartiles and NULLs; delinquency mean, median, range."""
    columns, also = {}, []
    for s in (UNLABELED, LABELED):
        here = F.col("source_flag") == s
        pti, pdc = (F.when(here, F.col(c)) for c in ("payment_to_income_ratio", "prior_delinquency_count"))
        columns |= {f"{s}_pti": pti, f"{s}_pdc": pdc}
        also += [F.count_if(here).alias(f"{s}_rows"), F.avg(pti).alias(f"{s}_pti_mean"),
                 F.count_if(here & pti.isNull()).alias(f"{s}_pti_nulls"), F.avg(pdc).alias(f"{s}_pdc_mean"),
                 F.min(pdc).alias(f"{s}_pdc_min"), F.max(pdc).alias(f"{s}_pdc_max")]
    quarts, stats = column_quantiles(borrowers, columns, QUARTILES, also)
    rows = [(s, stats[f"{s}_rows"], stats[f"{s}_pti_mean"], *[quarts.get((f"{s}_pti", q)) for q in (0.5, 0.25, 0.75)],
             stats[f"{s}_pti_nulls"], stats[f"{s}_pdc_mean"], quarts.get((f"{s}_pdc", 0.5)), stats[f"{s}_pdc_min"],
             stats[f"{s}_pdc_max"]) for s in sorted((UNLABELED, LABELED)) if stats[f"{s}_rows"]]
    return borrowers.sparkSession.createDataFrame(
        rows, "source_flag string, rows long, pti_mean double, pti_median double, pti_p25 double, pti_p75 double, "
              "pti_nulls long, pdc_mean double, pdc_median double, pdc_min double, pdc_max double")


def delinquency_distribution(borrowers: DataFrame, smallest: int = 10) -> DataFrame:
    """Per source: row counts of the ``smallest`` lowest distinct delinquency counts.

    The rank filter lets Spark keep only the first values of each group in
    every task before the exchange.
    """
    counts = (borrowers.where(F.col("prior_delinquency_count").isNotNull())
              .groupBy("source_flag", "prior_delinquency_count").agg(F.count(F.lit(1)).alias("count")))
    w = Window.partitionBy("source_flag").orderBy("prior_delinquency_count")
    return (counts.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= smallest).drop("_r")
            .orderBy("source_flag", "prior_delinquency_count"))


def bucket_distribution(borrowers: DataFrame) -> DataFrame:
    """Per source: count and percent per utilization band, empty bands as 0, NULL band if present."""
    counts = borrowers.groupBy("source_flag", "revolving_utilization_bucket").agg(
        F.count(F.lit(1)).alias("count"))
    sources = counts.select("source_flag").distinct()
    named = sources.select("source_flag", F.explode(F.array(*[F.lit(b) for b in UTILIZATION_BANDS]))
                           .alias("revolving_utilization_bucket"))
    full = join_on_keys(named, counts, ["source_flag", "revolving_utilization_bucket"])
    extra = counts.where(F.col("revolving_utilization_bucket").isNull()
                         | ~F.col("revolving_utilization_bucket").isin(*UTILIZATION_BANDS))
    rows = full.unionByName(extra).withColumn("count", F.coalesce("count", F.lit(0)).cast("long"))
    pct = 100.0 * F.col("count") / F.sum("count").over(Window.partitionBy("source_flag"))
    return (rows.withColumn("pct", pct.cast("double"))
            .orderBy("source_flag", business_order(F.col("revolving_utilization_bucket"), UTILIZATION_BANDS)))


def utilization_crosstab(borrowers: DataFrame) -> DataFrame:
    """Band by label counts with row percentages (2 places, half to even)."""
    rows = labeled(borrowers).where(F.col("revolving_utilization_bucket").isin(*UTILIZATION_BANDS)
                                    & F.col("serious_dlq_2yrs").isNotNull())
    tab = rows.groupBy("revolving_utilization_bucket").agg(
        F.count_if(F.col("serious_dlq_2yrs") == 0).alias("n_0"),
        F.count_if(F.col("serious_dlq_2yrs") == 1).alias("n_1"))
    tot = F.col("n_0") + F.col("n_1")
    return (tab.select("revolving_utilization_bucket", F.col("n_0").cast("long"), F.col("n_1").cast("long"),
                       F.bround(100.0 * F.col("n_0") / tot, 2).alias("pct_0"),
                       F.bround(100.0 * F.col("n_1") / tot, 2).alias("pct_1"))
            .orderBy(business_order(F.col("revolving_utilization_bucket"), UTILIZATION_BANDS)))


def class_histogram(borrowers: DataFrame, cap: float = 10.0) -> DataFrame:
    """Share of each clipped delinquency count within each class."""
    rows = labeled(borrowers).where(F.col("prior_delinquency_count").isNotNull()
                                    & F.col("serious_dlq_2yrs").isin(*CLASS_NAMES.keys()))
    counts = rows.groupBy(class_name(F.col("serious_dlq_2yrs")).alias("class"),
                          clip(F.col("prior_delinquency_count"), upper=cap).alias("value")
                          ).agg(F.count(F.lit(1)).alias("count"))
    share = F.col("count") / F.sum("count").over(Window.partitionBy("class"))
    return counts.withColumn("share", share.cast("double")).orderBy("class", "value")


def class_density(borrowers: DataFrame, points: int = DENSITY_POINTS) -> DataFrame:
    """Gaussian kernel density of the clipped ratio per class on a fixed grid.

    Bandwidth h = sample deviation * n^(-1/5); the grid spans min - 3h to
    max + 3h in ``points`` steps.  Every task adds its rows to the grid in
    Arrow batches and hands on one sum per class and point.
    """
    rows = clip_and_label(borrowers).where(F.col("class").isNotNull()).select("class", "ratio_clipped")
    stats = rows.groupBy("class").agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("ratio_clipped").alias("sd"),
                                      F.min("ratio_clipped").alias("lo"), F.max("ratio_clipped").alias("hi")).collect()
    grids, norms = {}, {}
    for r in stats:
        if r["n"] >= 2 and r["sd"] > 0:
            h = r["sd"] * r["n"] ** -0.2
            grids[r["class"]] = np.linspace(r["lo"] - 3 * h, r["hi"] + 3 * h, points), h
            norms[r["class"]] = r["n"] * h * math.sqrt(2 * math.pi)

    def kernel_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = {c: np.zeros(points) for c in grids}
        for batch in batches:
            for c, (grid, h) in grids.items():
                x = batch.loc[batch["class"] == c, "ratio_clipped"].to_numpy()
                sums[c] += [np.exp(-0.5 * ((g - x) / h) ** 2).sum() for g in grid]
        for c, found in sums.items():
            yield pd.DataFrame({"class": c, "point_index": np.arange(points, dtype="int32"), "x": grids[c][0],
                                "density": found / norms[c]})

    schema = "class string, point_index int, x double, density double"
    return (rows.mapInPandas(kernel_sums, schema).groupBy("class", "point_index", "x").agg(F.sum("density").alias("density"))
            .orderBy("class", "point_index"))


def _correlations(rows: DataFrame, columns: Sequence[str]) -> dict[tuple[str, str], float | None]:
    """Pearson r of every pair over the rows holding both values; None for under two rows or a constant column.

    The sums of all pairs are matrix products over Arrow batches of rows; every
    task hands on one row per pair.  Values are taken from their column's mean,
    which keeps the sums exact enough to subtract.
    """
    values = rows.select(*[F.col(c).cast("double") for c in columns])
    means = np.array([m or 0.0 for m in values.agg(*[F.avg(c) for c in columns]).first()])
    size = len(columns)

    def pair_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((4, size, size))
        low, high = np.full((size, size), np.inf), np.full((size, size), -np.inf)
        for batch in batches:
            x = batch.to_numpy(dtype=float) - means
            known = ~np.isnan(x)
            filled, there = np.where(known, x, 0.0), known.astype(float)
            sums += [there.T @ there, filled.T @ there, (filled**2).T @ there, filled.T @ filled]
            for b in range(size):  # extremes of every column over the rows that hold column b
                both = known & known[:, [b]]
                low[:, b] = np.minimum(low[:, b], np.where(both, x, np.inf).min(axis=0, initial=np.inf))
                high[:, b] = np.maximum(high[:, b], np.where(both, x, -np.inf).max(axis=0, initial=-np.inf))
        a, b = np.indices((size, size), dtype="int32")
        found = {"a": a, "b": b, **dict(zip(("n", "sx", "sxx", "sxy"), sums)), "low": low, "high": high}
        yield pd.DataFrame({name: m.ravel() for name, m in found.items()})

    schema = "a int, b int, n double, sx double, sxx double, sxy double, low double, high double"
    found = {(r["a"], r["b"]): r for r in values.mapInPandas(pair_sums, schema).groupBy("a", "b").agg(
        *[F.sum(c).alias(c) for c in ("n", "sx", "sxx", "sxy")], F.min("low").alias("low"), F.max("high").alias("high")).collect()}

    def pearson(ab, ba) -> float | None:
        if not ab or ab["low"] >= ab["high"] or ba["low"] >= ba["high"]:
            return None
        n = ab["n"]
        spread = (ab["sxx"] - ab["sx"] ** 2 / n) * (ba["sxx"] - ba["sx"] ** 2 / n)
        return (ab["sxy"] - ab["sx"] * ba["sx"] / n) / math.sqrt(spread)

    return {(columns[a], columns[b]): pearson(found.get((a, b)), found.get((b, a))) for a in range(size) for b in range(size)}


def correlation_matrix(rows: DataFrame, columns: Sequence[str] = CORRELATION_COLUMNS) -> DataFrame:
    """Pearson r for every ordered pair, dropping NULLs per pair; long format."""
    return rows.sparkSession.createDataFrame([(a, b, r) for (a, b), r in _correlations(rows, columns).items()],
                                             "column_a string, column_b string, r double")


def target_correlation(rows: DataFrame, label: str = "serious_dlq_2yrs",
                       columns: Sequence[str] = CORRELATION_COLUMNS) -> DataFrame:
    """Correlation of each column with the label (3 places), strongest first."""
    r = _correlations(rows, [label, *[c for c in columns if c != label]])
    found = rows.sparkSession.createDataFrame([(c, v) for (c, other), v in r.items() if other == label != c],
                                              "feature string, r double")
    return found.select("feature", F.bround("r", 3).alias("r")).orderBy(F.abs("r").desc_nulls_last(), "feature")


def extract_drift(borrowers: DataFrame) -> DataFrame:
    """Greatest gap between the two extracts' cumulative distributions, per model feature.

    This is the two-sample Kolmogorov-Smirnov statistic, exact: values are
    counted per extract, then summed in value order.  NULL if an extract has
    no value of the feature.
    """
    values = F.array(*[F.struct(F.lit(f).alias("feature"), c.alias("value")) for f, c in feature_columns().items()])
    long = borrowers.select("source_flag", F.inline(values)).where(F.col("value").isNotNull())
    counts = long.groupBy("feature", "value").agg(*[
        F.count_if(F.col("source_flag") == s).alias(s) for s in (LABELED, UNLABELED)])
    totals = running_totals(counts, "value", [LABELED, UNLABELED], ["feature"])
    below = [F.try_divide(f"{s}_cum", f"{s}_total") for s in (LABELED, UNLABELED)]
    found = totals.groupBy("feature").agg(
        *[F.max(f"{s}_total").alias(f"{s}_values") for s in (LABELED, UNLABELED)],
        F.max(F.abs(below[0] - below[1])).alias("max_gap"))
    domain = borrowers.sparkSession.createDataFrame([(f,) for f in MODEL_FEATURES], "feature string")
    return domain.join(found, "feature", "left").fillna(0, ["train_values", "test_values"])
