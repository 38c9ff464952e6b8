"""Collections economics per risk tier.

A tier's numbers come from one aggregation over the scored rows (count,
mean score, labeled count and observed default rate); everything after
that works on at most three rows per policy scenario.  Policy parameters
come from the collection scenarios table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import FUNNEL_STAGES, LABELED, RISK_TIERS
from .ranking import quantiles
from .tiers import tier_order

BASE_SCENARIO = "base"
BALANCE_MONTHS = 6
PLAUSIBLE_DEBT_RATIO = 5.0


@dataclass(frozen=True)
class Policy:
    """Collection-policy assumptions of one scenario."""

    success_rate: float = 0.20
    contact_fraction: float = 1.0
    cost_per_attempt: float = 15.0
    attempts: int = 2
    loss_given_default: float = 0.70
    name: str = BASE_SCENARIO


def policy_from_scenarios(scenarios: DataFrame, name: str = BASE_SCENARIO) -> Policy:
    """Read one named scenario row (the table is a small fixed list)."""
    rows = scenarios.where(F.col("scenario_name") == name).limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"expected exactly one scenario named {name!r}, found {len(rows)}")
    r = rows[0]
    return Policy(r["success_rate"], r["contact_fraction"], r["cost_per_attempt"], int(r["attempts"]),
                  r["loss_given_default"], name)


def tier_statistics(tiered: DataFrame, score_col: str = "default_proba") -> DataFrame:
    """Per non-NULL tier: scored rows, mean score, labeled rows, observed default rate."""
    rows = tiered.where(F.col("risk_tier").isNotNull())
    is_labeled = F.col("source_flag") == LABELED
    return rows.groupBy("risk_tier").agg(
        F.count(F.lit(1)).alias("scored_rows"),
        F.avg(score_col).alias("mean_score"),
        F.count_if(is_labeled).alias("labeled_rows"),
        F.avg(F.when(is_labeled, F.col("serious_dlq_2yrs"))).alias("observed_default_rate"))


def tier_calibration(tiered: DataFrame) -> DataFrame:
    return tier_statistics(tiered).orderBy(tier_order())


def balance_proxy(borrowers: DataFrame) -> DataFrame:
    """Median of six months of debt payments where the debt ratio is plausible."""
    v = F.col("debt_ratio") * F.col("monthly_income") * F.lit(float(BALANCE_MONTHS))
    vals = borrowers.where(F.col("debt_ratio") < PLAUSIBLE_DEBT_RATIO).select(v.alias("v"))
    med = quantiles(vals, "v", [0.5])
    counts = vals.agg(F.count("v").alias("rows_used"))
    m = med.select(F.struct("value").alias("m")).scalar()
    return counts.withColumn("_m", m).select(F.col("_m.value").alias("balance_proxy"),
                                             F.col("rows_used").cast("long"))


def fit_balance(borrowers: DataFrame) -> float | None:
    row = balance_proxy(borrowers).first()
    return None if row is None else row["balance_proxy"]


def _benefit_columns(n: Column, m: Column, balance: Column, success: Column, contact: Column,
                     attempts: Column, cost_per_attempt: Column, lgd: Column) -> dict[str, Column]:
    cost = n * contact * attempts * cost_per_attempt
    savings = n * contact * m * success * lgd * balance
    return {"cost": cost, "savings": savings, "net_benefit": savings - cost,
            "loss_no_action": n * m * lgd * balance}


def _policy_columns(p: Policy) -> dict[str, Column]:
    return {"success": F.lit(float(p.success_rate)), "contact": F.lit(float(p.contact_fraction)),
            "attempts": F.lit(float(p.attempts)), "cost_per_attempt": F.lit(float(p.cost_per_attempt)),
            "lgd": F.lit(float(p.loss_given_default))}


def net_benefit_by_tier(tiered: DataFrame, balance: float | None, policy: Policy = Policy()) -> DataFrame:
    """Cost, savings and net benefit per tier under one policy."""
    st = tier_statistics(tiered)
    pc = _policy_columns(policy)
    cols = _benefit_columns(F.col("scored_rows").cast("double"), F.col("mean_score"),
                            F.lit(balance).cast("double"), pc["success"], pc["contact"], pc["attempts"],
                            pc["cost_per_attempt"], pc["lgd"])
    return st.select(F.col("risk_tier"), F.col("scored_rows").cast("long").alias("borrowers"),
                     F.col("mean_score").alias("mean_default_proba"), cols["cost"].alias("cost"),
                     cols["savings"].alias("savings"), cols["net_benefit"].alias("net_benefit")
                     ).orderBy(tier_order())


def cumulative_net_benefit(net: DataFrame) -> DataFrame:
    """Running net benefit with tiers worked High, then Medium, then Low."""
    priority = F.array_position(F.array(*[F.lit(t) for t in reversed(RISK_TIERS)]), F.col("risk_tier")).cast("int")
    w = Window.orderBy("priority").rowsBetween(Window.unboundedPreceding, 0)
    return (net.select(priority.alias("priority"), "risk_tier", "net_benefit")
            .withColumn("cumulative_net_benefit", F.sum("net_benefit").over(w)).orderBy("priority"))


def policy_comparison(tiered: DataFrame, balance: float | None, policy: Policy = Policy()) -> DataFrame:
    """Expected loss per tier with no action against intervention."""
    st = tier_statistics(tiered)
    pc = _policy_columns(policy)
    cols = _benefit_columns(F.col("scored_rows").cast("double"), F.col("mean_score"),
                            F.lit(balance).cast("double"), pc["success"], pc["contact"], pc["attempts"],
                            pc["cost_per_attempt"], pc["lgd"])
    with_action = cols["loss_no_action"] - cols["savings"] + cols["cost"]
    return st.select("risk_tier", cols["loss_no_action"].alias("loss_no_action"),
                     with_action.alias("loss_with_action"),
                     (with_action < cols["loss_no_action"]).alias("intervention_better")).orderBy(tier_order())


def recovery_sensitivity(tiered: DataFrame, balance: float | None, scenarios: DataFrame) -> DataFrame:
    """Net benefit and recommendation per (scenario, tier).

    The tier statistics (at most three rows) ride along each scenario row
    as a scalar array, so the small scenario table is never joined.
    """
    st = tier_statistics(tiered)
    arr = st.agg(F.collect_list(F.struct("risk_tier", "scored_rows", "mean_score")).alias("a")).select("a").scalar()
    rows = scenarios.select("scenario_id", "scenario_name", "success_rate", "contact_fraction", "attempts",
                            "cost_per_attempt", "loss_given_default", F.inline(arr))
    cols = _benefit_columns(F.col("scored_rows").cast("double"), F.col("mean_score"),
                            F.lit(balance).cast("double"), F.col("success_rate"), F.col("contact_fraction"),
                            F.col("attempts").cast("double"), F.col("cost_per_attempt"),
                            F.col("loss_given_default"))
    return rows.select("scenario_id", "scenario_name", "risk_tier", cols["net_benefit"].alias("net_benefit"),
                       (cols["net_benefit"] > 0).alias("recommended")).orderBy("scenario_id", tier_order())


def collections_funnel(tiered: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Four stages per tier: flagged, contacted, projected recovered and written off.

    Counts are rounded to one decimal, half to even.  Recovered and
    written-off counts are projections from the mean score, not outcomes.
    """
    st = tier_statistics(tiered)
    n = F.col("scored_rows").cast("double")
    contacted = n * F.lit(float(policy.contact_fraction))
    expected = contacted * F.col("mean_score")
    success = float(policy.success_rate)
    notes = {
        "flagged": "All scored rows of this tier.",
        "contacted": f"Tier size times the policy's contact fraction of {policy.contact_fraction:g}.",
        "recovered": f"Contacted rows times mean score times the success rate of {success:g}.",
        "written_off": "Contacted rows times mean score, less the recovered count.",
    }
    values = {"flagged": n, "contacted": contacted, "recovered": expected * F.lit(success),
              "written_off": expected * F.lit(1.0 - success)}
    stages = F.array(*[F.struct(F.lit(i).alias("_stage_pos"), F.lit(s).alias("stage"),
                                F.bround(values[s], 1).alias("count"),
                                F.lit("observed_model_flag" if s in ("flagged", "contacted") else "model_projected")
                                .alias("stage_type"), F.lit(notes[s]).alias("notes"))
                       for i, s in enumerate(FUNNEL_STAGES)])
    return (st.select("risk_tier", F.inline(stages)).orderBy(tier_order(), "_stage_pos")
            .drop("_stage_pos"))
