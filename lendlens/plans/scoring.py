"""Scorecard queries: tiers, classifier metrics, survival and collections economics.

The fixed scorecard stands in for a trained model, so every query here is
fully determined by the extracts and the scenario table in ``data_dir``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cleaning, economics, metrics, outreach, ranking, summaries, survival, tiers
from ..operators.features import labeled
from ..schemas import LABELED, UNLABELED
from ..session import workspace
from ..sources import stages
from ..sources.extracts import read_extract
from .tables import borrowers, extract_paths, fitted, raw_population, scenarios

# Ways to contact a borrower that an outreach plan chooses from.
OUTREACH_SCENARIOS = ("base", "cheap_digital", "three_attempts")


def scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Borrowers with the fixed scorecard's ``default_proba``."""
    return tiers.score_with_scorecard(borrowers(spark, data_dir))


def scorecard_cutoffs(spark: SparkSession, data_dir: str) -> tiers.TierCutoffs:
    """Tier cut points of the scorecard over all borrowers (fitted once per input files)."""
    return fitted(spark, "scorecard-tiers", extract_paths(data_dir),
                  lambda: tiers.fit_tier_cutoffs(scored(spark, data_dir)))


def balance(spark: SparkSession, data_dir: str) -> float | None:
    """The balance proxy (fitted once per input files)."""
    return fitted(spark, "balance-proxy", extract_paths(data_dir),
                  lambda: economics.fit_balance(borrowers(spark, data_dir)))


def tiered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored borrowers with risk tiers cut over all scored rows."""
    return tiers.assign_risk_tiers(scored(spark, data_dir), scorecard_cutoffs(spark, data_dir))


def assign_risk_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scorecard score and risk tier of every borrower."""
    return tiered(spark, data_dir).select("source_flag", "id", "default_proba", "risk_tier")


def tier_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exact 70th and 90th score percentiles and the number of scored borrowers."""
    return tiers.tier_cutoffs(scored(spark, data_dir)).select("cut_name", "cut_value", "n_scored")


def approx_tier_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """p70 and p90 from a mergeable sketch: one pass, rank error at most 0.1%."""
    q = ranking.approx_quantiles(scored(spark, data_dir), "default_proba", [0.7, 0.9])
    name = F.when(F.col("q") == 0.7, F.lit("p70")).otherwise(F.lit("p90"))
    return q.select(name.alias("cut_name"), F.col("value").alias("cut_value"), F.col("count").alias("n_scored"))


def _statistic_name() -> Column:
    """Reported name of a cleaning statistic: ``median_`` or ``cap_`` and its column."""
    return F.when(F.col("stat") == "income_median", F.lit("median_income")).otherwise(
        F.when(F.col("stat").endswith("_cap"), F.concat(F.lit("cap_"), F.regexp_replace("stat", "_cap$", "")))
        .otherwise(F.concat(F.lit("median_"), F.regexp_replace("stat", "_median$", ""))))


def approx_cleaning_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaning medians and caps from one sketch pass, rank error at most 0.1%."""
    values = cleaning.statistic_values(raw_population(spark, data_dir), with_bands=False)
    q = ranking.approx_quantiles(values, "v", [0.5, 0.99], ["stat"])
    wanted = F.when(F.col("stat").endswith("_cap"), F.lit(0.99)).otherwise(F.lit(0.5))
    return q.where(F.col("q") == wanted).select(_statistic_name().alias("statistic_name"), "value",
                                                F.col("count").alias("n_values"))


def deliver_extract(raw: DataFrame, name: str, folder: str) -> None:
    """Store the summary of a delivered extract; delivering it again replaces its earlier summary."""
    stages.write_table(summaries.summarize_extract(raw).coalesce(1), f"{folder}/{name}")


def delivered_statistics(spark: SparkSession, names: Sequence[str], folder: str) -> DataFrame:
    """Cleaning medians and caps over the named deliveries, from their stored summaries alone."""
    stored = reduce(DataFrame.unionByName, [stages.read_table(spark, f"{folder}/{name}") for name in names])
    return summaries.statistics_from_summaries(stored).select(_statistic_name().alias("statistic_name"), "value", "n_values")


def cleaning_statistics_refresh(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Deliver the labeled, then the unlabeled extract; the cleaning statistics after each delivery."""
    folder = folder or workspace(spark, "extract-summaries", data_dir)
    delivered, reports = [], []
    for source, path in zip((LABELED, UNLABELED), extract_paths(data_dir)):
        deliver_extract(read_extract(spark, path), source, folder)
        delivered.append(source)
        reports.append(delivered_statistics(spark, delivered, folder).select(F.lit(len(delivered)).alias("deliveries"), "*"))
    return reduce(DataFrame.unionByName, reports)


def outreach_within_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whom to contact and how, for the greatest expected benefit that attempts and money allow."""
    policies = [economics.policy_from_scenarios(scenarios(spark, data_dir), name) for name in OUTREACH_SCENARIOS]
    return outreach.plan_outreach(tiered(spark, data_dir), balance(spark, data_dir), policies)


def tier_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and percent of scored borrowers per tier."""
    return tiers.tier_distribution(tiered(spark, data_dir))


def delinquency_by_tier_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard table: labeled count and default rate per tier and utilization band."""
    return tiers.delinquency_by_tier_utilization(tiered(spark, data_dir))


def top_risk_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The highest-scored tenth of all borrowers, ranked, as an outreach list."""
    return tiers.top_risk_decile(scored(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC-AUC of the scorecard on labeled borrowers (ties count one half)."""
    return metrics.roc_auc(labeled(scored(spark, data_dir)))


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Step-wise average precision of the scorecard on labeled borrowers."""
    return metrics.average_precision(labeled(scored(spark, data_dir)))


def top_decile_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall of the scorecard in the top tenth of labeled borrowers."""
    return metrics.top_decile_metrics(labeled(scored(spark, data_dir)))


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall at every distinct score, plus the end point."""
    return metrics.precision_recall_curve(labeled(scored(spark, data_dir)))


def evaluate_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """The metric record of the scorecard on labeled borrowers."""
    return metrics.evaluate_classifier(labeled(scored(spark, data_dir)), "fixed_scorecard")


def construct_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministic months-to-default of labeled borrowers, censored at 24 months."""
    return survival.construct_duration(tiered(spark, data_dir))


def survival_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard table: Kaplan-Meier survival per tier for months 0 to 24."""
    return survival.survival_by_tier(survival.construct_duration(tiered(spark, data_dir)))


def survival_at_horizons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival at 6, 12 and 24 months per tier."""
    return survival.survival_at_horizons(survival_by_tier(spark, data_dir))


def survival_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kaplan-Meier survival of all labeled borrowers for months 0 to 24."""
    durations = survival.construct_duration(tiered(spark, data_dir))
    return survival.kaplan_meier(durations).orderBy("time_months")


def cox_hazards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cox coefficients of constructed durations on delinquency, utilization and age."""
    covariates = ["prior_delinquency_count", "revolving_utilization", "age"]
    return survival.cox_hazards(survival.construct_duration(tiered(spark, data_dir), keep=covariates), covariates)


def balance_proxy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median of six months of debt payments where the debt ratio is plausible."""
    return economics.balance_proxy(borrowers(spark, data_dir))


def _economics_inputs(spark: SparkSession, data_dir: str):
    return (tiered(spark, data_dir), balance(spark, data_dir),
            economics.policy_from_scenarios(scenarios(spark, data_dir)))


def collections_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard table: flagged, contacted, recovered and written-off counts per tier."""
    t = tiered(spark, data_dir)
    return economics.collections_funnel(t, economics.policy_from_scenarios(scenarios(spark, data_dir)))


def net_benefit_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collections cost, expected savings and net benefit per tier under the base policy."""
    t, balance, policy = _economics_inputs(spark, data_dir)
    return economics.net_benefit_by_tier(t, balance, policy)


def cumulative_net_benefit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running net benefit with tiers worked High, Medium, then Low."""
    t, balance, policy = _economics_inputs(spark, data_dir)
    return economics.cumulative_net_benefit(economics.net_benefit_by_tier(t, balance, policy))


def tier_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean score against observed default rate per tier."""
    return economics.tier_calibration(tiered(spark, data_dir))


def policy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected loss per tier without action and with early intervention."""
    t, balance, policy = _economics_inputs(spark, data_dir)
    return economics.policy_comparison(t, balance, policy)


def recovery_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net benefit and recommendation per tier under every collection scenario."""
    return economics.recovery_sensitivity(tiered(spark, data_dir), balance(spark, data_dir),
                                          scenarios(spark, data_dir))


def top_borrowers_per_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three highest-scored borrowers in each risk tier, as a review list."""
    return tiers.top_per_tier(tiered(spark, data_dir), 3)


def head_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every borrower's position by risk within its source, for previews of any length."""
    return tiers.positions_by_risk(tiered(spark, data_dir))
