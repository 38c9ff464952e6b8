"""Scores to risk tiers, tier reports and the outreach list.

Tiers cut the score distribution of all scored rows at its 70th and 90th
percentiles: High at or above p90, Medium at or above p70, else Low.  The
cut points are exact and equal scores always share a tier.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.bands import business_order
from ..functions.scorecard import scorecard_probability
from ..schemas import LABELED, RISK_TIERS, UTILIZATION_BANDS
from .ranking import global_row_number, quantiles, top_k_threshold

TIER_QUANTILES = {"p70": 0.7, "p90": 0.9}


def score_with_scorecard(borrowers: DataFrame) -> DataFrame:
    """Add ``default_proba`` from the fixed scorecard."""
    return borrowers.withColumn("default_proba", scorecard_probability())


def tier_cutoffs(scored: DataFrame, score_col: str = "default_proba") -> DataFrame:
    """Two rows (p70, p90): the interpolated percentile and the scored-row count.

    ``threshold`` is the order statistic at the upper side of the
    interpolation, which selects exactly the rows at or above the
    percentile without last-digit rounding effects.
    """
    q = quantiles(scored, score_col, sorted(TIER_QUANTILES.values()))
    names = F.when(F.col("q") == 0.7, F.lit("p70")).otherwise(F.lit("p90"))
    return q.select(names.alias("cut_name"), F.col("value").alias("cut_value"),
                    F.col("count").alias("n_scored"), F.col("upper").alias("threshold"))


@dataclass(frozen=True)
class TierCutoffs:
    """Frozen cut points; ``*_threshold`` are the order statistics tiers compare with."""

    p70: float | None
    p90: float | None
    p70_threshold: float | None
    p90_threshold: float | None
    n_scored: int

    def to_frame(self, spark) -> DataFrame:
        return spark.createDataFrame(
            [("p70", self.p70, self.n_scored, self.p70_threshold),
             ("p90", self.p90, self.n_scored, self.p90_threshold)],
            "cut_name string, cut_value double, n_scored long, threshold double")

    @classmethod
    def from_frame(cls, table: DataFrame) -> "TierCutoffs":
        rows = {r["cut_name"]: r for r in table.collect()}
        p70, p90 = rows.get("p70"), rows.get("p90")
        n = (p70 or p90)["n_scored"] if (p70 or p90) else 0
        return cls(p70 and p70["cut_value"], p90 and p90["cut_value"],
                   p70 and p70["threshold"], p90 and p90["threshold"], int(n or 0))


def fit_tier_cutoffs(scored: DataFrame, score_col: str = "default_proba") -> TierCutoffs:
    """Exact cut points over all non-NULL scores (two numbers reach the driver)."""
    rows = {r["cut_name"]: r for r in tier_cutoffs(scored, score_col).collect()}
    if not rows:
        return TierCutoffs(None, None, None, None, 0)
    return TierCutoffs(rows["p70"]["cut_value"], rows["p90"]["cut_value"],
                       rows["p70"]["threshold"], rows["p90"]["threshold"], int(rows["p70"]["n_scored"]))


def tier_expr(score, cutoffs: TierCutoffs):
    s = F.col(score) if isinstance(score, str) else score
    hi = F.lit(cutoffs.p90_threshold).cast("double")
    mid = F.lit(cutoffs.p70_threshold).cast("double")
    return (F.when(s.isNull(), F.lit(None).cast("string"))
            .when(s >= hi, F.lit("High")).when(s >= mid, F.lit("Medium")).otherwise(F.lit("Low")))


def assign_risk_tiers(scored: DataFrame, cutoffs: TierCutoffs | None = None,
                      score_col: str = "default_proba") -> DataFrame:
    """Add ``risk_tier``; fits the cut points on ``scored`` unless given."""
    cutoffs = cutoffs or fit_tier_cutoffs(scored, score_col)
    return scored.withColumn("risk_tier", tier_expr(score_col, cutoffs))


def tier_order():
    return business_order(F.col("risk_tier"), RISK_TIERS)


def tier_distribution(tiered: DataFrame) -> DataFrame:
    """Count and percent per tier; all three tiers present, empty ones as 0."""
    counts = tiered.where(F.col("risk_tier").isNotNull()).agg(
        *[F.count_if(F.col("risk_tier") == t).alias(t) for t in RISK_TIERS])
    rows = F.array(*[F.struct(F.lit(t).alias("risk_tier"), F.col(t).cast("long").alias("count"))
                     for t in RISK_TIERS])
    total = sum((F.col(t) for t in RISK_TIERS), F.lit(0))
    return (counts.withColumn("_total", total).select("_total", F.inline(rows))
            .select("risk_tier", "count",
                    F.try_divide(100.0 * F.col("count"), F.col("_total").cast("double")).alias("pct")))


def delinquency_by_tier_utilization(tiered: DataFrame) -> DataFrame:
    """Labeled count and unrounded default rate per (tier, band) cell with rows."""
    rows = tiered.where((F.col("source_flag") == LABELED) & F.col("risk_tier").isNotNull()
                        & F.col("revolving_utilization_bucket").isNotNull())
    out = rows.groupBy("risk_tier", "revolving_utilization_bucket").agg(
        F.count(F.lit(1)).alias("count"),
        (F.sum("serious_dlq_2yrs") / F.count(F.lit(1))).cast("double").alias("default_rate"))
    return out.orderBy(tier_order(), business_order(F.col("revolving_utilization_bucket"), UTILIZATION_BANDS))


def top_k_rows(scored: DataFrame, order, score_col: str = "default_proba",
               fraction: float = 0.1, rank_name: str = "rank") -> DataFrame:
    """The top ``k = max(1, ceil(fraction * n))`` rows by score, ranked 1..k.

    The k-th highest score is found exactly from distinct-score counts; only
    rows at or above it are ranked, with a global row number over ``order``
    (score descending first, then a unique tie-break).
    """
    scored = scored.where(F.col(score_col).isNotNull())
    cut = top_k_threshold(scored, score_col,
                          lambda n: F.greatest(F.lit(1), F.ceil(F.lit(fraction) * n)))
    c = cut.select(F.struct("k", "threshold").alias("c")).scalar()
    candidates = scored.withColumn("_c", c).where(F.col(score_col) >= F.col("_c.threshold"))
    ranked = global_row_number(candidates, order, rank_name)
    return ranked.where(F.col(rank_name) <= F.col("_c.k")).drop("_c")


def top_risk_decile(scored: DataFrame, score_col: str = "default_proba") -> DataFrame:
    """Highest-scored tenth of all scored rows, ties broken by source, then id."""
    order = [F.col(score_col).desc(), F.col("source_flag").asc(), F.col("id").asc()]
    top = top_k_rows(scored.select("source_flag", "id", score_col), order, score_col)
    return top.select(F.col("rank").cast("long"), "source_flag", "id",
                      F.col(score_col).alias("default_proba")).orderBy("rank")


def top_per_tier(tiered: DataFrame, n: int = 3, score_col: str = "default_proba") -> DataFrame:
    """The ``n`` highest-scored borrowers of each tier (ties by source, then id).

    The rank filter becomes a per-task group limit before the exchange, so a
    tier holding most rows still ships only ``n`` rows per task.
    """
    w = Window.partitionBy("risk_tier").orderBy(F.col(score_col).desc(), "source_flag", "id")
    ranked = (tiered.where(F.col("risk_tier").isNotNull())
              .select("risk_tier", "source_flag", "id", score_col)
              .withColumn("rank", F.row_number().over(w)))
    return ranked.where(F.col("rank") <= n).select(
        "risk_tier", F.col("rank").cast("int"), "source_flag", "id",
        F.col(score_col).alias("default_proba")).orderBy(tier_order(), "rank")


def positions_by_risk(tiered: DataFrame, score_col: str = "default_proba") -> DataFrame:
    """Position of every borrower within its source: highest score first, NULL scores last, then by id."""
    order = [F.col("source_flag").asc(), F.col(score_col).desc_nulls_last(), F.col("id").asc()]
    ranked = global_row_number(tiered.select("source_flag", "id", score_col, "risk_tier"), order, "place")
    before = ranked.groupBy("source_flag").agg((F.min("place") - 1).alias("before"))
    return ranked.join(F.broadcast(before), "source_flag").select(
        "source_flag", (F.col("place") - F.col("before")).alias("position"), "id",
        F.col(score_col).alias("default_proba"), "risk_tier")


def tier_migration(tiered: DataFrame, observed_counts: DataFrame, cutoffs: TierCutoffs) -> DataFrame:
    """Borrowers per (tier from the extract, tier with delinquencies recounted from repayments).

    ``observed_counts`` holds per (source_flag, borrower_id) the 30-59, 60-89
    and 90+ days-late counts recomputed from repayment history; the
    scorecard is re-run with their sum in place of the extract's count and
    cut at the same (frozen) cut points.  Borrowers without loans keep their
    extract count.
    """
    recount = (observed_counts.select(
        "source_flag", F.col("borrower_id").alias("id"),
        (F.col("times_30_59") + F.col("times_60_89") + F.col("times_90_plus")).cast("double")
        .alias("_observed")))
    joined = tiered.join(recount, ["source_flag", "id"], "left")
    count = F.coalesce(F.col("_observed"), F.col("prior_delinquency_count"))
    rescored = scorecard_probability(count, F.col("revolving_utilization"), F.col("age"))
    moved = joined.select(F.col("risk_tier").alias("tier_extract"),
                          tier_expr(rescored, cutoffs).alias("tier_repayments"),
                          F.col("_observed").isNotNull().alias("has_repayments"))
    out = moved.groupBy("tier_extract", "tier_repayments").agg(
        F.count(F.lit(1)).alias("borrowers"), F.count_if("has_repayments").alias("with_repayments"))
    return out.orderBy(business_order(F.col("tier_extract"), RISK_TIERS),
                       business_order(F.col("tier_repayments"), RISK_TIERS))
