"""Time to default: constructed durations, Kaplan-Meier curves, Cox model.

Kaplan-Meier first reduces rows to (group, duration) counts of rows and
events with partial aggregation; everything after that works on a table
of at most (groups x distinct months) rows.  The Cox model runs Newton
steps whose every iteration is one distributed aggregation per event
time; only p-sized sums reach the driver.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.bands import utilization_band_ordinal
from ..functions.numeric import clip
from ..schemas import LABELED, RISK_TIERS
from .ranking import join_on_keys
from .tiers import tier_order

HORIZON_MONTHS = 24
CONSTRUCTED_SOURCE = "constructed_deterministic_not_observed"


def construct_duration(tiered: DataFrame, horizon: int = HORIZON_MONTHS, keep: Sequence[str] = ()) -> DataFrame:
    """Deterministic months-to-default for labeled rows (not observed).

    severity = delinquency count (0 if NULL) + 2 * band ordinal (0 if NULL).
    Defaulters get ``horizon - 2 * severity`` limited to [1, horizon - 1]
    and rounded half to even; everyone else is censored at ``horizon``.
    Columns named in ``keep`` are carried along.
    """
    rows = tiered.where(F.col("source_flag") == LABELED)
    band_ord = F.coalesce(utilization_band_ordinal(F.col("revolving_utilization_bucket")), F.lit(0.0))
    severity = F.coalesce(F.col("prior_delinquency_count"), F.lit(0.0)) + 2 * band_ord
    event_months = F.bround(clip(F.lit(float(horizon)) - 2 * severity, 1.0, float(horizon - 1)), 0)
    event = F.col("serious_dlq_2yrs").cast("int")
    duration = F.when(event == 1, event_months).otherwise(F.lit(horizon)).cast("int")
    return rows.select("source_flag", "id", "risk_tier", event.alias("event"),
                       duration.alias("duration_months"), F.lit(True).alias("duration_is_constructed"), *keep)


def kaplan_meier(durations: DataFrame, group_cols: Sequence[str] = (), horizon: int = HORIZON_MONTHS,
                 duration_col: str = "duration_months", event_col: str = "event",
                 weight_col: str | None = None) -> DataFrame:
    """Survival S(t) for t = 0..horizon per group.

    S(t) is the product over event months d <= t of (1 - e_d / r_d), where
    r_d counts rows with duration >= d.  Groups come from the rows present.
    ``weight_col`` lets each row stand for that many subjects (rows that
    were pre-aggregated upstream).
    """
    g = list(group_cols)
    w = F.col(weight_col) if weight_col else F.lit(1)
    counts = (durations.where(F.col(duration_col).isNotNull())
              .groupBy(*g, F.col(duration_col).alias("d"))
              .agg(F.sum(w).alias("n_d"), F.sum(w * F.coalesce(F.col(event_col), F.lit(0))).alias("e_d")))
    later = Window.partitionBy(*g).orderBy(F.col("d").desc()).rowsBetween(Window.unboundedPreceding, 0)
    factors = (counts.withColumn("r_d", F.sum("n_d").over(later))
               .select(*g, F.col("d").alias("time_months"),
                       (F.lit(1.0) - F.col("e_d") / F.col("r_d")).alias("factor")))
    grid = (counts.select(*g).distinct() if g else durations.sparkSession.range(1).select())
    grid = grid.select(*g, F.explode(F.sequence(F.lit(0), F.lit(horizon))).alias("time_months"))
    joined = join_on_keys(grid, factors, g + ["time_months"])
    upto = Window.partitionBy(*g).orderBy("time_months").rowsBetween(Window.unboundedPreceding, 0)
    surv = F.product(F.coalesce(F.col("factor"), F.lit(1.0))).over(upto)
    return joined.select(*g, "time_months", surv.alias("survival_probability"))


def survival_by_tier(durations: DataFrame, horizon: int = HORIZON_MONTHS,
                     source: str = CONSTRUCTED_SOURCE) -> DataFrame:
    """Kaplan-Meier per non-NULL tier, tagged with where durations came from."""
    rows = durations.where(F.col("risk_tier").isNotNull())
    km = kaplan_meier(rows, ["risk_tier"], horizon)
    return (km.withColumn("duration_source", F.lit(source))
            .orderBy(tier_order(), "time_months"))


def survival_at_horizons(curves: DataFrame, months: Sequence[int] = (6, 12, 24)) -> DataFrame:
    """One row per tier with survival at each horizon month."""
    picked = curves.where(F.col("time_months").isin(*months))
    out = picked.groupBy("risk_tier").agg(
        *[F.max(F.when(F.col("time_months") == m, F.col("survival_probability"))).alias(f"survival_{m}m")
          for m in months])
    return out.orderBy(tier_order())


def cox_hazards(rows: DataFrame, covariates: Sequence[str], duration_col: str = "duration_months",
                event_col: str = "event", max_iter: int = 50, tol: float = 1e-9) -> DataFrame:
    """Cox proportional-hazards coefficients with Efron's tie handling.

    Newton-Raphson with step halving on the partial likelihood.  Each
    iteration is one aggregation grouped by event time of exp(x.b)-weighted
    sums (risk-set and tied-event terms); the driver combines those
    per-time sums, whose size is bounded by the number of distinct times
    times p^2.
    """
    p = len(covariates)
    data = rows.select(F.col(duration_col).cast("double").alias("t"), F.col(event_col).cast("int").alias("e"),
                       *[F.col(c).cast("double").alias(f"x{i}") for i, c in enumerate(covariates)])
    data = data.dropna().cache()
    beta = np.zeros(p)
    try:
        loglik, grad, hess = _efron_terms(_per_time_sums(data, beta, p), beta, p)
        for _ in range(max_iter):
            step = np.linalg.solve(-hess, grad)
            trial = beta + step
            for _ in range(30):
                t_loglik, t_grad, t_hess = _efron_terms(_per_time_sums(data, trial, p), trial, p)
                if np.isfinite(t_loglik) and t_loglik >= loglik - 1e-12 * abs(loglik):
                    break
                step = step / 2
                trial = beta + step
            beta, improvement = trial, t_loglik - loglik
            loglik, grad, hess = t_loglik, t_grad, t_hess
            if np.max(np.abs(step)) < tol or abs(improvement) < tol * max(1.0, abs(loglik)):
                break
    finally:
        data.unpersist()
    spark = rows.sparkSession
    return spark.createDataFrame([(c, float(b), float(np.exp(b))) for c, b in zip(covariates, beta)],
                                 "covariate string, coefficient double, hazard_ratio double")


def _per_time_sums(data: DataFrame, beta, p: int):
    """One aggregation: per distinct time, risk-set and event sums at ``beta`` (times descending)."""
    eta = sum((F.col(f"x{i}") * F.lit(float(beta[i])) for i in range(p)), F.lit(0.0))
    w = F.exp(eta)
    died = F.col("e") == 1
    aggs = [F.sum(w).alias("s0"), F.sum(F.when(died, w).otherwise(0.0)).alias("d0"),
            F.count_if(died).alias("dn")]
    for i in range(p):
        xi = F.col(f"x{i}")
        aggs += [F.sum(w * xi).alias(f"s1_{i}"), F.sum(F.when(died, w * xi).otherwise(0.0)).alias(f"d1_{i}"),
                 F.sum(F.when(died, xi).otherwise(0.0)).alias(f"ex_{i}")]
        for j in range(i, p):
            xj = F.col(f"x{j}")
            aggs += [F.sum(w * xi * xj).alias(f"s2_{i}_{j}"),
                     F.sum(F.when(died, w * xi * xj).otherwise(0.0)).alias(f"d2_{i}_{j}")]
    return data.groupBy("t").agg(*aggs).orderBy(F.col("t").desc()).collect()


def _efron_terms(per_time, beta, p):
    """Log partial likelihood, gradient and Hessian from per-time sums (times descending)."""
    loglik = 0.0
    grad = np.zeros(p)
    hess = np.zeros((p, p))
    r0, r1, r2 = 0.0, np.zeros(p), np.zeros((p, p))

    def sym(row, prefix):
        m = np.zeros((p, p))
        for i in range(p):
            for j in range(i, p):
                m[i, j] = m[j, i] = row[f"{prefix}_{i}_{j}"]
        return m

    for row in per_time:
        r0 += row["s0"]
        r1 = r1 + np.array([row[f"s1_{i}"] for i in range(p)])
        r2 = r2 + sym(row, "s2")
        d = int(row["dn"])
        if d == 0:
            continue
        d0 = row["d0"]
        d1 = np.array([row[f"d1_{i}"] for i in range(p)])
        d2 = sym(row, "d2")
        ex = np.array([row[f"ex_{i}"] for i in range(p)])
        # The l-th of d tied events sees the risk set less l/d of the tied rows: a_l = r0 - l/d * d0.
        unit = d0 / d
        logs, inv, inv2 = _progression_sums(r0 / unit - d + 1, d)
        logs, inv, inv2 = logs + d * np.log(unit), inv / unit, inv2 / unit**2
        # sums of (l/d)/a_l, (l/d)/a_l^2 and (l/d)^2/a_l^2, by l/d = (r0 - a_l) / d0
        f_inv = (r0 * inv - d) / d0
        f_inv2 = (r0 * inv2 - inv) / d0
        ff_inv2 = (r0 * f_inv2 - f_inv) / d0
        cross = np.outer(r1, d1)
        loglik += float(ex @ beta) - logs
        grad += ex - r1 * inv + d1 * f_inv
        hess -= r2 * inv - d2 * f_inv - (np.outer(r1, r1) * inv2 - (cross + cross.T) * f_inv2 + np.outer(d1, d1) * ff_inv2)
    return loglik, grad, hess


def _progression_sums(x: float, d: int, head: int = 128) -> tuple[float, float, float]:
    """Sums of log(x+j), 1/(x+j) and 1/(x+j)^2 for j = 0..d-1, in time and memory that do not grow with ``d``.

    The first terms are added one by one, the others by the Euler-Maclaurin formula, exact to double precision there.
    """
    first = x + np.arange(min(d, head))
    logs, inv, inv2 = float(np.log(first).sum()), float((1 / first).sum()), float((1 / first**2).sum())
    m = d - head
    if m > 0:
        a, b = x + head, x + d
        growth = np.log1p(m / a)
        logs += m * np.log(b) - m + (a - 0.5) * growth + (1 / b - 1 / a) / 12 - (b**-3 - a**-3) / 360
        inv += growth + (1 / a - 1 / b) / 2 + (a**-2 - b**-2) / 12 - (a**-4 - b**-4) / 120
        inv2 += m / (a * b) + (a**-2 - b**-2) / 2 + (a**-3 - b**-3) / 6 - (a**-5 - b**-5) / 30
    return logs, inv, inv2


def survival_with_errors(counts: DataFrame) -> DataFrame:
    """Kaplan-Meier survival per tier after every month with loans, with Greenwood's standard error.

    ``counts`` has ``risk_tier``, ``duration_months``, ``loans`` and
    ``defaults``.  The error is null once no loan of the tier survives.
    """
    later = Window.partitionBy("risk_tier").orderBy("duration_months").rowsBetween(0, Window.unboundedFollowing)
    so_far = Window.partitionBy("risk_tier").orderBy("duration_months").rowsBetween(Window.unboundedPreceding, 0)
    rows = counts.withColumn("at_risk", F.sum("loans").over(later)).withColumn(
        "survival", F.product(1 - F.col("defaults") / F.col("at_risk")).over(so_far))
    term = F.try_divide("defaults", F.col("at_risk") * (F.col("at_risk") - F.col("defaults")))
    error = F.when(F.col("survival") > 0, F.col("survival") * F.sqrt(F.sum(term).over(so_far)))
    return rows.select("risk_tier", "duration_months", "at_risk", "defaults", "survival", error.alias("standard_error")).orderBy(
        tier_order(), "duration_months")


def log_rank(counts: DataFrame) -> DataFrame:
    """Log-rank test of every pair of tiers, the riskier first.

    ``counts`` as in ``survival_with_errors``: one row per tier and month, so
    three tiers make a few hundred rows, however many loans there are.
    """
    spark, tier = counts.sparkSession, F.col("risk_tier")
    pairs = F.array(*[F.struct(F.lit(a).alias("tier_a"), F.lit(b).alias("tier_b"))
                      for b, a in itertools.combinations(RISK_TIERS, 2)])
    rows = counts.select("*", F.inline(F.filter(pairs, lambda p: (p["tier_a"] == tier) | (p["tier_b"] == tier))))

    def of_a(name: str) -> Column:
        return F.sum(F.when(tier == F.col("tier_a"), F.col(name)).otherwise(0))

    months = rows.groupBy("tier_a", "tier_b", "duration_months").agg(
        of_a("loans").alias("loans_a"), F.sum("loans").alias("loans"), of_a("defaults").alias("defaults_a"), F.sum("defaults").alias("e"))
    later = Window.partitionBy("tier_a", "tier_b").orderBy("duration_months").rowsBetween(0, Window.unboundedFollowing)
    at_risk = months.withColumns({"r_a": F.sum("loans_a").over(later), "r": F.sum("loans").over(later)})
    share = F.col("r_a") / F.col("r")
    spread = F.coalesce(F.try_divide(F.col("e") * share * (1 - share) * (F.col("r") - F.col("e")), F.col("r") - 1), F.lit(0.0))
    tests = at_risk.groupBy("tier_a", "tier_b").agg(
        F.sum("defaults_a").alias("defaults_a"), F.sum(F.col("e") * share).alias("expected_a"), F.sum(spread).alias("v"),
        F.sum("loans_a").alias("loans_a"), F.sum("loans").alias("loans")).where("loans_a > 0 and loans_a < loans")
    found = []
    for t in tests.orderBy("tier_a", "tier_b").collect():  # at most three rows
        chi = (t["defaults_a"] - t["expected_a"]) ** 2 / t["v"] if t["v"] > 0 else None
        found.append((t["tier_a"], t["tier_b"], t["defaults_a"], t["expected_a"], chi, None if chi is None else math.erfc(math.sqrt(chi / 2))))
    return spark.createDataFrame(
        found, "tier_a string, tier_b string, defaults_a long, expected_a double, chi_square double, p_value double")
