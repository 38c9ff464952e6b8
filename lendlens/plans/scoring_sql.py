"""DuckDB statements that state what the scorecard queries return.

They extend ``SCORED_CTE`` (borrowers, fixed scorecard, tiers) and run over
the extracts and ``collection_scenarios`` registered as views.
"""

from .borrowers_sql import SCORED_CTE

ASSIGN_RISK_TIERS_SQL = SCORED_CTE + """
SELECT source_flag, id, default_proba, risk_tier FROM scored
"""

TIER_CUTOFFS_SQL = SCORED_CTE + """
SELECT 'p70' AS cut_name, p70 AS cut_value, n_scored FROM cuts
UNION ALL
SELECT 'p90', p90, n_scored FROM cuts
"""

TIER_DISTRIBUTION_SQL = SCORED_CTE + """,
tiers(risk_tier, pos) AS (VALUES ('Low', 1), ('Medium', 2), ('High', 3)),
counts AS (SELECT risk_tier, count(*) AS n FROM scored WHERE risk_tier IS NOT NULL GROUP BY risk_tier)
SELECT t.risk_tier, coalesce(c.n, 0) AS count,
       100.0 * coalesce(c.n, 0) / sum(coalesce(c.n, 0)) OVER () AS pct
FROM tiers t LEFT JOIN counts c ON c.risk_tier = t.risk_tier
ORDER BY t.pos
"""

DELINQUENCY_BY_TIER_UTILIZATION_SQL = SCORED_CTE + """
SELECT risk_tier, revolving_utilization_bucket, count(*) AS count,
       sum(serious_dlq_2yrs) / count(*) AS default_rate
FROM scored
WHERE source_flag = 'train' AND risk_tier IS NOT NULL AND revolving_utilization_bucket IS NOT NULL
GROUP BY risk_tier, revolving_utilization_bucket
ORDER BY CASE risk_tier WHEN 'Low' THEN 1 WHEN 'Medium' THEN 2 ELSE 3 END,
         CASE revolving_utilization_bucket WHEN 'Low (<30%)' THEN 1 WHEN 'Medium (30-70%)' THEN 2 ELSE 3 END
"""

TOP_RISK_DECILE_SQL = SCORED_CTE + """,
ranked AS (
  SELECT row_number() OVER (ORDER BY default_proba DESC, source_flag, id) AS rank,
         source_flag, id, default_proba, count(*) OVER () AS n
  FROM scored WHERE default_proba IS NOT NULL
)
SELECT rank, source_flag, id, default_proba FROM ranked
WHERE rank <= greatest(1, ceil(0.1 * n)) ORDER BY rank
"""

LABELED_SCORES_CTE = SCORED_CTE + """,
lab AS (
  SELECT id, default_proba AS s, serious_dlq_2yrs AS y FROM scored
  WHERE source_flag = 'train' AND default_proba IS NOT NULL AND serious_dlq_2yrs IS NOT NULL
),
cnt AS (
  SELECT s, CAST(count(*) FILTER (WHERE y = 1) AS DOUBLE) AS pos,
         CAST(count(*) FILTER (WHERE y <> 1) AS DOUBLE) AS neg
  FROM lab GROUP BY s
),
cum AS (
  SELECT *, sum(pos) OVER (ORDER BY s DESC) AS tp, sum(neg) OVER (ORDER BY s DESC) AS fp,
         sum(pos) OVER () AS P, sum(neg) OVER () AS N
  FROM cnt
),
metric AS (
  SELECT CASE WHEN max(P) > 0 AND max(N) > 0 THEN sum(pos * (N - fp + neg / 2.0)) / (max(P) * max(N)) END
           AS roc_auc,
         CASE WHEN max(P) > 0 THEN sum(pos * tp / (tp + fp)) / max(P) END AS average_precision,
         CAST(coalesce(max(P), 0) AS BIGINT) AS positives, CAST(coalesce(max(N), 0) AS BIGINT) AS negatives,
         count(*) + 1 AS pr_curve_points
  FROM cum
),
top AS (
  SELECT y, row_number() OVER (ORDER BY s DESC, id) AS rk, count(*) OVER () AS n FROM lab
),
topm AS (
  SELECT CAST(greatest(1, ceil(0.1 * (SELECT count(*) FROM lab))) AS BIGINT) AS top_decile_n,
         (SELECT count(*) FROM top WHERE rk <= greatest(1, ceil(0.1 * n)) AND y = 1) AS hits,
         (SELECT count(*) FROM lab WHERE y = 1) AS p
)
"""

ROC_AUC_SQL = LABELED_SCORES_CTE + """
SELECT roc_auc, positives, negatives FROM metric
"""

AVERAGE_PRECISION_SQL = LABELED_SCORES_CTE + """
SELECT average_precision FROM metric
"""

TOP_DECILE_METRICS_SQL = LABELED_SCORES_CTE + """
SELECT top_decile_n, hits, hits / top_decile_n AS precision_at_top_decile,
       hits / greatest(p, 1) AS recall_at_top_decile
FROM topm
"""

PRECISION_RECALL_CURVE_SQL = LABELED_SCORES_CTE + """
SELECT s AS threshold, tp / (tp + fp) AS precision, CASE WHEN P > 0 THEN tp / P END AS recall FROM cum
UNION ALL
SELECT NULL, 1.0, 0.0
"""

EVALUATE_CLASSIFIER_SQL = LABELED_SCORES_CTE + """
SELECT 'fixed_scorecard' AS model, m.roc_auc, m.average_precision AS pr_auc,
       t.hits / t.top_decile_n AS precision_at_top_decile, t.hits / greatest(t.p, 1) AS recall_at_top_decile,
       t.top_decile_n, m.pr_curve_points
FROM metric m, topm t
"""

DURATIONS_CTE = SCORED_CTE + """,
dur AS (
  SELECT source_flag, id, risk_tier, serious_dlq_2yrs AS event,
         CAST(CASE WHEN serious_dlq_2yrs = 1 THEN round_even(least(greatest(24 - 2 * (
                coalesce(prior_delinquency_count, 0)
                + 2 * CASE revolving_utilization_bucket WHEN 'Low (<30%)' THEN 0 WHEN 'Medium (30-70%)' THEN 1
                                                         WHEN 'High (>70%)' THEN 2 ELSE 0 END), 1), 23), 0)
              ELSE 24 END AS INTEGER) AS duration_months
  FROM scored WHERE source_flag = 'train'
),
km_counts AS (
  SELECT risk_tier, duration_months AS d, count(*) AS n_d, sum(event) AS e_d FROM dur
  WHERE risk_tier IS NOT NULL GROUP BY risk_tier, duration_months
),
km_factors AS (
  SELECT risk_tier, d, 1 - e_d / sum(n_d) OVER (PARTITION BY risk_tier ORDER BY d DESC) AS factor FROM km_counts
),
km_grid AS (
  SELECT t.risk_tier, g.m FROM (SELECT DISTINCT risk_tier FROM km_counts) t, range(0, 25) g(m)
),
km AS (
  SELECT g.risk_tier, CAST(g.m AS INTEGER) AS time_months,
         product(coalesce(f.factor, 1.0)) OVER (PARTITION BY g.risk_tier ORDER BY g.m) AS survival_probability
  FROM km_grid g LEFT JOIN km_factors f ON f.risk_tier = g.risk_tier AND f.d = g.m
)
"""

CONSTRUCT_DURATION_SQL = DURATIONS_CTE + """
SELECT source_flag, id, risk_tier, event, duration_months, true AS duration_is_constructed FROM dur
"""

SURVIVAL_BY_TIER_SQL = DURATIONS_CTE + """
SELECT risk_tier, time_months, survival_probability,
       'constructed_deterministic_not_observed' AS duration_source
FROM km ORDER BY CASE risk_tier WHEN 'Low' THEN 1 WHEN 'Medium' THEN 2 ELSE 3 END, time_months
"""

SURVIVAL_AT_HORIZONS_SQL = DURATIONS_CTE + """
SELECT risk_tier,
       max(survival_probability) FILTER (WHERE time_months = 6) AS survival_6m,
       max(survival_probability) FILTER (WHERE time_months = 12) AS survival_12m,
       max(survival_probability) FILTER (WHERE time_months = 24) AS survival_24m
FROM km GROUP BY risk_tier
"""

SURVIVAL_OVERALL_SQL = DURATIONS_CTE + """,
all_counts AS (SELECT duration_months AS d, count(*) AS n_d, sum(event) AS e_d FROM dur GROUP BY 1),
all_factors AS (SELECT d, 1 - e_d / sum(n_d) OVER (ORDER BY d DESC) AS factor FROM all_counts)
SELECT CAST(g.m AS INTEGER) AS time_months,
       product(coalesce(f.factor, 1.0)) OVER (ORDER BY g.m) AS survival_probability
FROM range(0, 25) g(m) LEFT JOIN all_factors f ON f.d = g.m
ORDER BY 1
"""

BALANCE_PROXY_SQL = SCORED_CTE + """
SELECT quantile_cont(v, 0.5) AS balance_proxy, count(v) AS rows_used
FROM (SELECT debt_ratio * monthly_income * 6 AS v FROM borrowers WHERE debt_ratio < 5)
"""

ECONOMICS_CTE = SCORED_CTE + """,
base AS (SELECT * FROM collection_scenarios WHERE scenario_name = 'base'),
bal AS (
  SELECT quantile_cont(v, 0.5) AS balance
  FROM (SELECT debt_ratio * monthly_income * 6 AS v FROM borrowers WHERE debt_ratio < 5)
),
tier_stats AS (
  SELECT risk_tier, count(*) AS n, avg(default_proba) AS m,
         count(*) FILTER (WHERE source_flag = 'train') AS labeled_rows,
         avg(CASE WHEN source_flag = 'train' THEN serious_dlq_2yrs END) AS observed_default_rate
  FROM scored WHERE risk_tier IS NOT NULL GROUP BY risk_tier
),
benefit AS (
  SELECT t.risk_tier, t.n, t.m,
         t.n * p.contact_fraction * p.attempts * p.cost_per_attempt AS cost,
         t.n * p.contact_fraction * t.m * p.success_rate * p.loss_given_default * b.balance AS savings,
         t.n * t.m * p.loss_given_default * b.balance AS loss_no_action,
         CASE t.risk_tier WHEN 'Low' THEN 1 WHEN 'Medium' THEN 2 ELSE 3 END AS pos
  FROM tier_stats t, base p, bal b
)
"""

NET_BENEFIT_BY_TIER_SQL = ECONOMICS_CTE + """
SELECT risk_tier, n AS borrowers, m AS mean_default_proba, cost, savings, savings - cost AS net_benefit
FROM benefit ORDER BY pos
"""

CUMULATIVE_NET_BENEFIT_SQL = ECONOMICS_CTE + """
SELECT CAST(4 - pos AS INTEGER) AS priority, risk_tier, savings - cost AS net_benefit,
       sum(savings - cost) OVER (ORDER BY 4 - pos) AS cumulative_net_benefit
FROM benefit ORDER BY priority
"""

TIER_CALIBRATION_SQL = ECONOMICS_CTE + """
SELECT risk_tier, n AS scored_rows, m AS mean_score, labeled_rows, observed_default_rate
FROM tier_stats ORDER BY CASE risk_tier WHEN 'Low' THEN 1 WHEN 'Medium' THEN 2 ELSE 3 END
"""

POLICY_COMPARISON_SQL = ECONOMICS_CTE + """
SELECT risk_tier, loss_no_action, loss_no_action - savings + cost AS loss_with_action,
       loss_no_action - savings + cost < loss_no_action AS intervention_better
FROM benefit ORDER BY pos
"""

RECOVERY_SENSITIVITY_SQL = ECONOMICS_CTE + """
SELECT s.scenario_id, s.scenario_name, t.risk_tier,
       t.n * s.contact_fraction * t.m * s.success_rate * s.loss_given_default * b.balance
         - t.n * s.contact_fraction * s.attempts * s.cost_per_attempt AS net_benefit,
       t.n * s.contact_fraction * t.m * s.success_rate * s.loss_given_default * b.balance
         - t.n * s.contact_fraction * s.attempts * s.cost_per_attempt > 0 AS recommended
FROM collection_scenarios s, tier_stats t, bal b
ORDER BY s.scenario_id, CASE t.risk_tier WHEN 'Low' THEN 1 WHEN 'Medium' THEN 2 ELSE 3 END
"""

COLLECTIONS_FUNNEL_SQL = ECONOMICS_CTE + """,
stages(stage, spos, stage_type) AS (VALUES
  ('flagged', 1, 'observed_model_flag'), ('contacted', 2, 'observed_model_flag'),
  ('recovered', 3, 'model_projected'), ('written_off', 4, 'model_projected'))
SELECT t.risk_tier, s.stage,
       round_even(CASE s.stage WHEN 'flagged' THEN t.n
                               WHEN 'contacted' THEN t.n * p.contact_fraction
                               WHEN 'recovered' THEN t.n * p.contact_fraction * t.m * p.success_rate
                               ELSE t.n * p.contact_fraction * t.m * (1 - p.success_rate) END, 1) AS count,
       s.stage_type
FROM tier_stats t, base p, stages s
ORDER BY CASE t.risk_tier WHEN 'Low' THEN 1 WHEN 'Medium' THEN 2 ELSE 3 END, s.spos
"""

TOP_BORROWERS_PER_TIER_SQL = SCORED_CTE + """
SELECT risk_tier, CAST(rank AS INTEGER) AS rank, source_flag, id, default_proba FROM (
  SELECT risk_tier, source_flag, id, default_proba,
         row_number() OVER (PARTITION BY risk_tier ORDER BY default_proba DESC, source_flag, id) AS rank
  FROM scored WHERE risk_tier IS NOT NULL)
WHERE rank <= 3
"""

HEAD_PER_GROUP_SQL = SCORED_CTE + """
SELECT source_flag, row_number() OVER (PARTITION BY source_flag ORDER BY default_proba DESC NULLS LAST, id) AS position,
       id, default_proba, risk_tier
FROM scored
"""
