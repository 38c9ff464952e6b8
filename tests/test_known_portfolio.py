"""A portfolio given as counts, whose survival and collections figures are known."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lendlens.operators import economics, survival

# Per tier: loans, defaults by month, survival at month 24; all other loans are censored there.
DEFAULTS = {
    "Low": (105178, {16: 95, 18: 23, 20: 431, 22: 122, 23: 883}, 0.985225047063074),
    "Medium": (29874, {10: 5, 12: 18, 14: 239, 16: 1242, 18: 330, 20: 530, 22: 317, 23: 105}, 0.9067416482560086),
    "High": (14948, {1: 291, 2: 194, 4: 292, 6: 386, 8: 557, 10: 797, 12: 1014, 14: 1180, 16: 558, 18: 222, 20: 160, 22: 26, 23: 9},
             0.6196146641691191),
}
# Per tier: borrowers, mean score, recovered, written off, cost, savings, net benefit.
COLLECTIONS = {
    "Low": (176052, 0.16661793, 5866.7, 23466.7, 5281560, 40201306, 34919746),
    "Medium": (50300, 0.56338363, 5667.6, 22670.5, 1509000, 38837357, 37328357),
    "High": (25151, 0.86280650, 4340.1, 17360.3, 754530, 29740353, 28985823),
}
BALANCE = 9789.25


def test_survival_of_known_default_months(spark):
    rows = []
    for tier, (n, months, _) in DEFAULTS.items():
        rows += [(tier, m, 1, d) for m, d in months.items()] + [(tier, 24, 0, n - sum(months.values()))]
    durations = spark.createDataFrame(rows, "risk_tier string, duration_months int, event int, loans long")
    curves = survival.kaplan_meier(durations, ["risk_tier"], weight_col="loans")
    at_end = {r.risk_tier: r.survival_probability for r in curves.where("time_months = 24").collect()}
    for tier, (_, _, survived) in DEFAULTS.items():
        assert at_end[tier] == pytest.approx(survived, abs=1e-12)


def test_collections_figures_of_known_tiers(spark):
    tiers = spark.createDataFrame([(t, n, score) for t, (n, score, *_) in COLLECTIONS.items()],
                                  "risk_tier string, n long, default_proba double")
    people = tiers.select("risk_tier", "default_proba", F.lit("test").alias("source_flag"),
                          F.lit(None).cast("int").alias("serious_dlq_2yrs"), F.explode(F.sequence(F.lit(1), "n")).alias("id"))
    funnel = {(r.risk_tier, r.stage): r["count"] for r in economics.collections_funnel(people).collect()}
    benefit = {r.risk_tier: r for r in economics.net_benefit_by_tier(people, BALANCE).collect()}
    for tier, (n, _, recovered, written_off, cost, savings, net) in COLLECTIONS.items():
        assert funnel[tier, "flagged"] == funnel[tier, "contacted"] == n
        assert funnel[tier, "recovered"] == pytest.approx(recovered, abs=0.11)
        assert funnel[tier, "written_off"] == pytest.approx(written_off, abs=0.11)
        assert benefit[tier].cost == pytest.approx(cost, abs=2)
        assert benefit[tier].savings == pytest.approx(savings, abs=2)
        assert benefit[tier].net_benefit == pytest.approx(net, abs=2)
