"""DuckDB statements that state what the borrower queries return.

They run over the extracts registered as views ``borrower_train`` and
``borrower_test`` and are used by the tests as an independent second
implementation.  ``BORROWERS_CTE`` builds, in order: ``raw`` (the stacked
extracts with NaN as NULL), ``stats`` (the cleaning statistics), ``clean``
and ``borrowers`` (the 17-column table); ``SCORED_CTE`` adds the fixed
scorecard and risk tiers.
"""

BORROWERS_CTE = """
WITH raw AS (
  SELECT id, serious_dlq_2yrs,
         CASE WHEN isnan(revolving_utilization) THEN NULL ELSE revolving_utilization END AS revolving_utilization,
         age, times_30_59_days_late,
         CASE WHEN isnan(debt_ratio) THEN NULL ELSE debt_ratio END AS debt_ratio,
         CASE WHEN isnan(monthly_income) THEN NULL ELSE monthly_income END AS monthly_income,
         num_open_credit_lines, times_90_days_late, num_real_estate_loans, times_60_89_days_late,
         CASE WHEN isnan(num_dependents) THEN NULL ELSE num_dependents END AS num_dependents,
         'train' AS source_flag
  FROM borrower_train
  UNION ALL
  SELECT id, serious_dlq_2yrs,
         CASE WHEN isnan(revolving_utilization) THEN NULL ELSE revolving_utilization END,
         age, times_30_59_days_late,
         CASE WHEN isnan(debt_ratio) THEN NULL ELSE debt_ratio END,
         CASE WHEN isnan(monthly_income) THEN NULL ELSE monthly_income END,
         num_open_credit_lines, times_90_days_late, num_real_estate_loans, times_60_89_days_late,
         CASE WHEN isnan(num_dependents) THEN NULL ELSE num_dependents END,
         'test'
  FROM borrower_test
),
stats AS (
  SELECT
    (SELECT quantile_cont(age, 0.5) FROM raw WHERE age <> 0) AS age_median,
    (SELECT quantile_cont(monthly_income, 0.5) FROM raw) AS income_median,
    (SELECT num_dependents FROM raw WHERE num_dependents IS NOT NULL
      GROUP BY num_dependents ORDER BY count(*) DESC, num_dependents LIMIT 1) AS dependents_mode,
    (SELECT quantile_cont(debt_ratio, 0.99) FROM raw) AS debt_ratio_cap,
    (SELECT quantile_cont(revolving_utilization, 0.99) FROM raw) AS revolving_utilization_cap,
    (SELECT quantile_cont(times_30_59_days_late, 0.5) FROM raw
      WHERE times_30_59_days_late NOT IN (96, 98)) AS times_30_59_days_late_median,
    (SELECT quantile_cont(times_60_89_days_late, 0.5) FROM raw
      WHERE times_60_89_days_late NOT IN (96, 98)) AS times_60_89_days_late_median,
    (SELECT quantile_cont(times_90_days_late, 0.5) FROM raw
      WHERE times_90_days_late NOT IN (96, 98)) AS times_90_days_late_median
),
aged AS (
  SELECT raw.*,
         CAST(CASE WHEN age = 0 THEN coalesce(stats.age_median, age) ELSE age END AS DOUBLE) AS age_clean
  FROM raw, stats
),
banded AS (
  SELECT *, CASE WHEN age_clean < 30 THEN 'under_30' WHEN age_clean < 45 THEN '30_44'
                 WHEN age_clean < 60 THEN '45_59' WHEN age_clean IS NOT NULL THEN '60_plus' END AS age_band
  FROM aged
),
band_medians AS (
  SELECT age_band, quantile_cont(monthly_income, 0.5) AS band_median
  FROM banded WHERE monthly_income IS NOT NULL GROUP BY age_band
),
clean AS (
  SELECT b.id, b.serious_dlq_2yrs,
    CASE WHEN b.revolving_utilization > s.revolving_utilization_cap THEN s.revolving_utilization_cap
         ELSE b.revolving_utilization END AS revolving_utilization,
    b.age_clean AS age,
    CAST(CASE WHEN b.times_30_59_days_late IN (96, 98) THEN s.times_30_59_days_late_median
         ELSE b.times_30_59_days_late END AS DOUBLE) AS times_30_59_days_late,
    CASE WHEN b.debt_ratio > s.debt_ratio_cap THEN s.debt_ratio_cap ELSE b.debt_ratio END AS debt_ratio,
    coalesce(b.monthly_income, bm.band_median, s.income_median) AS monthly_income,
    b.num_open_credit_lines,
    CAST(CASE WHEN b.times_90_days_late IN (96, 98) THEN s.times_90_days_late_median
         ELSE b.times_90_days_late END AS DOUBLE) AS times_90_days_late,
    b.num_real_estate_loans,
    CAST(CASE WHEN b.times_60_89_days_late IN (96, 98) THEN s.times_60_89_days_late_median
         ELSE b.times_60_89_days_late END AS DOUBLE) AS times_60_89_days_late,
    CAST(coalesce(b.num_dependents, s.dependents_mode) AS DOUBLE) AS num_dependents,
    b.source_flag,
    CASE WHEN coalesce(b.times_30_59_days_late IN (96, 98), false)
           OR coalesce(b.times_60_89_days_late IN (96, 98), false)
           OR coalesce(b.times_90_days_late IN (96, 98), false) THEN 1 ELSE 0 END AS late_payment_code_artifact
  FROM banded b CROSS JOIN stats s
  LEFT JOIN band_medians bm ON b.age_band IS NOT DISTINCT FROM bm.age_band
),
borrowers AS (
  SELECT *,
    (debt_ratio * monthly_income) / NULLIF(monthly_income, 0) AS payment_to_income_ratio,
    times_30_59_days_late + times_60_89_days_late + times_90_days_late AS prior_delinquency_count,
    CASE WHEN revolving_utilization < 0.30 THEN 'Low (<30%)'
         WHEN revolving_utilization < 0.70 THEN 'Medium (30-70%)'
         WHEN revolving_utilization IS NOT NULL THEN 'High (>70%)' END AS revolving_utilization_bucket
  FROM clean
),
labeled AS (SELECT * FROM borrowers WHERE source_flag = 'train')
"""

SCORED_CTE = BORROWERS_CTE + """,
points AS (
  SELECT *, 5 + 60 * prior_delinquency_count + floor(120 * revolving_utilization)
            + floor((100 - age) / 4) AS z
  FROM borrowers
),
probs AS (SELECT *, z / (z + 200) AS default_proba FROM points),
cuts AS (
  SELECT quantile_cont(default_proba, 0.7) AS p70, quantile_cont(default_proba, 0.9) AS p90,
         count(default_proba) AS n_scored
  FROM probs
),
scored AS (
  SELECT p.*, CASE WHEN p.default_proba IS NULL THEN NULL
                   WHEN p.default_proba >= c.p90 THEN 'High'
                   WHEN p.default_proba >= c.p70 THEN 'Medium' ELSE 'Low' END AS risk_tier
  FROM probs p CROSS JOIN cuts c
)
"""

COMBINE_SOURCES_SQL = BORROWERS_CTE + """
SELECT id, serious_dlq_2yrs, revolving_utilization, age, times_30_59_days_late, debt_ratio,
       monthly_income, num_open_credit_lines, times_90_days_late, num_real_estate_loans,
       times_60_89_days_late, num_dependents, source_flag
FROM raw
"""

KEY_VIOLATIONS_SQL = BORROWERS_CTE + """
SELECT source_flag, id, count(*) AS occurrences,
       CASE WHEN source_flag IS NULL OR id IS NULL THEN 'null_key' ELSE 'duplicate_key' END AS reason
FROM raw GROUP BY source_flag, id
HAVING source_flag IS NULL OR id IS NULL OR count(*) > 1
"""

LOAD_AUDIT_SQL = BORROWERS_CTE + """
SELECT count(*) AS total_rows,
       count(*) FILTER (WHERE source_flag = 'train') AS train_rows,
       count(*) FILTER (WHERE source_flag = 'test') AS test_rows,
       count(*) FILTER (WHERE source_flag = 'test' AND serious_dlq_2yrs IS NULL) AS test_null_label,
       count(*) >= 200000 AS reaches_200k
FROM raw
"""

IMPUTE_INVALID_AGE_SQL = BORROWERS_CTE + """
SELECT source_flag, id, age_clean, coalesce(age = 0, false) AS age_was_zero FROM aged
"""

IMPUTE_GROUP_MEDIAN_SQL = BORROWERS_CTE + """
SELECT b.source_flag, b.id, b.age_band,
       coalesce(b.monthly_income, bm.band_median, s.income_median) AS income_clean,
       b.monthly_income IS NULL AS was_filled
FROM banded b CROSS JOIN stats s LEFT JOIN band_medians bm ON b.age_band IS NOT DISTINCT FROM bm.age_band
"""

IMPUTE_MODE_SQL = BORROWERS_CTE + """
SELECT r.source_flag, r.id, coalesce(r.num_dependents, s.dependents_mode) AS dependents_clean,
       r.num_dependents IS NULL AS was_filled
FROM raw r CROSS JOIN stats s
"""

CAP_AT_QUANTILE_SQL = BORROWERS_CTE + """
SELECT r.source_flag, r.id,
  CASE WHEN r.debt_ratio > s.debt_ratio_cap THEN s.debt_ratio_cap ELSE r.debt_ratio END AS debt_ratio,
  CASE WHEN r.revolving_utilization > s.revolving_utilization_cap THEN s.revolving_utilization_cap
       ELSE r.revolving_utilization END AS revolving_utilization
FROM raw r CROSS JOIN stats s
"""

REPLACE_SENTINELS_SQL = BORROWERS_CTE + """
SELECT source_flag, id, times_30_59_days_late, times_60_89_days_late, times_90_days_late,
       late_payment_code_artifact
FROM clean
"""

CLEAN_BORROWERS_SQL = BORROWERS_CTE + """
SELECT id, serious_dlq_2yrs, revolving_utilization, age, times_30_59_days_late, debt_ratio,
       monthly_income, num_open_credit_lines, times_90_days_late, num_real_estate_loans,
       times_60_89_days_late, num_dependents, source_flag, late_payment_code_artifact
FROM clean
"""

ENGINEER_FEATURES_SQL = BORROWERS_CTE + """
SELECT * FROM borrowers
"""

RATE_PCT = "round(100.0 * sum(serious_dlq_2yrs) / count(*), 2)"

DEFAULT_RATE_OVERALL_SQL = BORROWERS_CTE + f"""
SELECT count(*) AS borrower_count, sum(serious_dlq_2yrs) AS defaults,
       CAST({RATE_PCT} AS DOUBLE) AS default_rate_pct
FROM labeled
"""

DEFAULT_RATE_BY_UTILIZATION_SQL = BORROWERS_CTE + f"""
SELECT revolving_utilization_bucket, count(*) AS borrower_count,
       CAST({RATE_PCT} AS DOUBLE) AS default_rate_pct
FROM labeled GROUP BY revolving_utilization_bucket
ORDER BY CASE revolving_utilization_bucket WHEN 'Low (<30%)' THEN 1 WHEN 'Medium (30-70%)' THEN 2
         WHEN 'High (>70%)' THEN 3 ELSE 4 END
"""

DEFAULT_RATE_BY_DELINQUENCY_SQL = BORROWERS_CTE + f"""
SELECT bucket AS prior_delinquency_bucket, count(*) AS borrower_count,
       CAST({RATE_PCT} AS DOUBLE) AS default_rate_pct
FROM (SELECT *, CASE WHEN prior_delinquency_count = 0 THEN '0'
                     WHEN prior_delinquency_count BETWEEN 1 AND 2 THEN '1-2'
                     WHEN prior_delinquency_count BETWEEN 3 AND 5 THEN '3-5' ELSE '6+' END AS bucket
      FROM labeled)
GROUP BY bucket ORDER BY bucket
"""

DEFAULT_RATE_BY_AGE_DECADE_SQL = BORROWERS_CTE + f"""
SELECT CAST(floor(age / 10) * 10 AS INTEGER) AS age_decade_start, count(*) AS borrower_count,
       CAST({RATE_PCT} AS DOUBLE) AS default_rate_pct
FROM labeled GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

AVG_PTI_BY_STATUS_SQL = BORROWERS_CTE + """
SELECT serious_dlq_2yrs, count(*) AS borrower_count,
       round(avg(payment_to_income_ratio), 4) AS avg_payment_to_income_ratio
FROM labeled GROUP BY serious_dlq_2yrs ORDER BY serious_dlq_2yrs
"""

MEDIAN_PTI_BY_STATUS_SQL = BORROWERS_CTE + """
SELECT serious_dlq_2yrs, quantile_cont(payment_to_income_ratio, 0.5) AS median_pti
FROM labeled GROUP BY serious_dlq_2yrs ORDER BY serious_dlq_2yrs
"""

CLASS_BALANCE_SQL = BORROWERS_CTE + """
SELECT serious_dlq_2yrs, count(*) AS count, count(*) / sum(count(*)) OVER () AS share
FROM labeled GROUP BY serious_dlq_2yrs ORDER BY serious_dlq_2yrs
"""

MISSINGNESS_BEFORE_AFTER_SQL = BORROWERS_CTE + """
SELECT 'monthly_income' AS column_name,
       (SELECT count(*) FROM raw WHERE monthly_income IS NULL) AS missing_before,
       (SELECT count(*) FROM borrowers WHERE monthly_income IS NULL) AS missing_after
UNION ALL
SELECT 'num_dependents', (SELECT count(*) FROM raw WHERE num_dependents IS NULL),
       (SELECT count(*) FROM borrowers WHERE num_dependents IS NULL)
UNION ALL
SELECT 'payment_to_income_ratio', NULL,
       (SELECT count(*) FROM borrowers WHERE payment_to_income_ratio IS NULL)
"""

CLEANING_AUDIT_SQL = BORROWERS_CTE + """
SELECT 'impute_invalid_age' AS rule, 'age' AS column_name,
       (SELECT count(*) FROM raw WHERE age = 0) AS rows_changed, s.age_median AS statistic,
       CAST(NULL AS DOUBLE) AS max_before, CAST(NULL AS DOUBLE) AS max_after FROM stats s
UNION ALL
SELECT 'impute_group_median', 'monthly_income', (SELECT count(*) FROM raw WHERE monthly_income IS NULL),
       s.income_median, NULL, NULL FROM stats s
UNION ALL
SELECT 'impute_mode', 'num_dependents', (SELECT count(*) FROM raw WHERE num_dependents IS NULL),
       s.dependents_mode, NULL, NULL FROM stats s
UNION ALL
SELECT 'cap_at_quantile', 'debt_ratio', (SELECT count(*) FROM raw WHERE debt_ratio > s.debt_ratio_cap),
       s.debt_ratio_cap, (SELECT max(debt_ratio) FROM raw), (SELECT max(debt_ratio) FROM clean) FROM stats s
UNION ALL
SELECT 'cap_at_quantile', 'revolving_utilization',
       (SELECT count(*) FROM raw WHERE revolving_utilization > s.revolving_utilization_cap),
       s.revolving_utilization_cap, (SELECT max(revolving_utilization) FROM raw),
       (SELECT max(revolving_utilization) FROM clean) FROM stats s
UNION ALL
SELECT 'replace_sentinels', 'times_30_59_days_late',
       (SELECT count(*) FROM raw WHERE times_30_59_days_late IN (96, 98)),
       s.times_30_59_days_late_median, NULL, NULL FROM stats s
UNION ALL
SELECT 'replace_sentinels', 'times_60_89_days_late',
       (SELECT count(*) FROM raw WHERE times_60_89_days_late IN (96, 98)),
       s.times_60_89_days_late_median, NULL, NULL FROM stats s
UNION ALL
SELECT 'replace_sentinels', 'times_90_days_late',
       (SELECT count(*) FROM raw WHERE times_90_days_late IN (96, 98)),
       s.times_90_days_late_median, NULL, NULL FROM stats s
"""

FEATURE_SUMMARY_SQL = BORROWERS_CTE + """
SELECT source_flag, count(*) AS rows,
       avg(payment_to_income_ratio) AS pti_mean, quantile_cont(payment_to_income_ratio, 0.5) AS pti_median,
       quantile_cont(payment_to_income_ratio, 0.25) AS pti_p25,
       quantile_cont(payment_to_income_ratio, 0.75) AS pti_p75,
       count(*) FILTER (WHERE payment_to_income_ratio IS NULL) AS pti_nulls,
       avg(prior_delinquency_count) AS pdc_mean, quantile_cont(prior_delinquency_count, 0.5) AS pdc_median,
       min(prior_delinquency_count) AS pdc_min, max(prior_delinquency_count) AS pdc_max
FROM borrowers GROUP BY source_flag ORDER BY source_flag
"""

DELINQUENCY_DISTRIBUTION_SQL = BORROWERS_CTE + """
SELECT source_flag, prior_delinquency_count, count FROM (
  SELECT source_flag, prior_delinquency_count, count(*) AS count,
         row_number() OVER (PARTITION BY source_flag ORDER BY prior_delinquency_count) AS rn
  FROM borrowers WHERE prior_delinquency_count IS NOT NULL GROUP BY 1, 2)
WHERE rn <= 10 ORDER BY 1, 2
"""

BUCKET_DISTRIBUTION_SQL = BORROWERS_CTE + """,
counts AS (SELECT source_flag, revolving_utilization_bucket AS b, count(*) AS n FROM borrowers GROUP BY 1, 2),
named(b) AS (VALUES ('Low (<30%)'), ('Medium (30-70%)'), ('High (>70%)')),
cells AS (
  SELECT s.source_flag, nm.b, coalesce(c.n, 0) AS n
  FROM (SELECT DISTINCT source_flag FROM counts) s CROSS JOIN named nm
  LEFT JOIN counts c ON c.source_flag = s.source_flag AND c.b = nm.b
  UNION ALL
  SELECT source_flag, b, n FROM counts
  WHERE b IS NULL OR b NOT IN ('Low (<30%)', 'Medium (30-70%)', 'High (>70%)')
)
SELECT source_flag, b AS revolving_utilization_bucket, n AS count,
       100.0 * n / sum(n) OVER (PARTITION BY source_flag) AS pct
FROM cells
"""

UTILIZATION_CROSSTAB_SQL = BORROWERS_CTE + """
SELECT revolving_utilization_bucket, n_0, n_1,
       round_even(100.0 * n_0 / (n_0 + n_1), 2) AS pct_0, round_even(100.0 * n_1 / (n_0 + n_1), 2) AS pct_1
FROM (SELECT revolving_utilization_bucket,
             count(*) FILTER (WHERE serious_dlq_2yrs = 0) AS n_0, count(*) FILTER (WHERE serious_dlq_2yrs = 1) AS n_1
      FROM labeled
      WHERE revolving_utilization_bucket IN ('Low (<30%)', 'Medium (30-70%)', 'High (>70%)')
        AND serious_dlq_2yrs IS NOT NULL
      GROUP BY 1)
"""

CLASS_HISTOGRAM_SQL = BORROWERS_CTE + """
SELECT class, value, count(*) AS count, count(*) / sum(count(*)) OVER (PARTITION BY class) AS share
FROM (SELECT CASE serious_dlq_2yrs WHEN 0 THEN 'Non-default' ELSE 'Default' END AS class,
             least(prior_delinquency_count, 10.0) AS value
      FROM labeled WHERE prior_delinquency_count IS NOT NULL AND serious_dlq_2yrs IN (0, 1))
GROUP BY class, value
"""

CLIP_AND_LABEL_SQL = BORROWERS_CTE + """
SELECT source_flag, id, greatest(least(payment_to_income_ratio, 5.0), 0.0) AS ratio_clipped,
       CASE WHEN prior_delinquency_count > 10 THEN 10.0 ELSE prior_delinquency_count END AS delinquency_clipped,
       CASE serious_dlq_2yrs WHEN 0 THEN 'Non-default' WHEN 1 THEN 'Default' END AS class
FROM labeled WHERE payment_to_income_ratio IS NOT NULL AND serious_dlq_2yrs IS NOT NULL
"""

CLASS_DENSITY_SQL = BORROWERS_CTE + """,
pts AS (
  SELECT CASE serious_dlq_2yrs WHEN 0 THEN 'Non-default' ELSE 'Default' END AS class,
         greatest(least(payment_to_income_ratio, 5.0), 0.0) AS x
  FROM labeled WHERE payment_to_income_ratio IS NOT NULL AND serious_dlq_2yrs IN (0, 1)
),
params AS (
  SELECT class, count(*) AS n, stddev_samp(x) * pow(count(*), -0.2) AS h, min(x) AS lo_x, max(x) AS hi_x
  FROM pts GROUP BY class HAVING count(*) >= 2 AND stddev_samp(x) > 0
),
grid AS (
  SELECT p.class, g.j, p.n, p.h, p.lo_x - 3 * p.h + g.j * ((p.hi_x + 3 * p.h) - (p.lo_x - 3 * p.h)) / 199 AS gx
  FROM params p, range(0, 200) g(j)
)
SELECT g.class, CAST(g.j AS INTEGER) AS point_index, g.gx AS x,
       sum(exp(-0.5 * pow((g.gx - t.x) / g.h, 2))) / (g.n * g.h * sqrt(2 * pi())) AS density
FROM grid g JOIN pts t ON t.class = g.class
GROUP BY g.class, g.j, g.gx, g.n, g.h
"""

CORRELATION_COLUMNS_SQL = (
    "serious_dlq_2yrs", "payment_to_income_ratio", "prior_delinquency_count", "revolving_utilization", "age",
    "times_30_59_days_late", "debt_ratio", "monthly_income", "num_open_credit_lines", "times_90_days_late",
    "times_60_89_days_late", "num_dependents",
)


def _pair_select(a: str, b: str) -> str:
    both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
    return (f"SELECT '{a}' AS column_a, '{b}' AS column_b, "
            f"CASE WHEN count(*) FILTER (WHERE {both}) >= 2 "
            f"AND var_pop({a}) FILTER (WHERE {both}) > 0 AND var_pop({b}) FILTER (WHERE {both}) > 0 "
            f"THEN covar_pop({a}, {b}) FILTER (WHERE {both}) / sqrt(var_pop({a}) FILTER (WHERE {both}) "
            f"* var_pop({b}) FILTER (WHERE {both})) END AS r FROM labeled")


CORRELATION_MATRIX_SQL = BORROWERS_CTE + "\nUNION ALL\n".join(
    _pair_select(a, b) for a in CORRELATION_COLUMNS_SQL for b in CORRELATION_COLUMNS_SQL)

TARGET_CORRELATION_SQL = BORROWERS_CTE + "SELECT column_b AS feature, round_even(r, 3) AS r FROM (\n" + \
    "\nUNION ALL\n".join(_pair_select("serious_dlq_2yrs", b) for b in CORRELATION_COLUMNS_SQL[1:]) + ")"

DESCRIBE_COLUMNS_SQL = BORROWERS_CTE + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std, "
    f"CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.5) AS p50, "
    f"quantile_cont({c}, 0.75) AS p75, CAST(max({c}) AS DOUBLE) AS max FROM borrowers"
    for c in ("serious_dlq_2yrs", "revolving_utilization", "age", "times_30_59_days_late", "debt_ratio",
              "monthly_income", "num_open_credit_lines", "times_90_days_late", "num_real_estate_loans",
              "times_60_89_days_late", "num_dependents", "late_payment_code_artifact", "payment_to_income_ratio",
              "prior_delinquency_count"))

MODEL_FEATURES_SELECT = """
  CAST(revolving_utilization AS DOUBLE) AS revolving_utilization, CAST(age AS DOUBLE) AS age,
  CAST(times_30_59_days_late AS DOUBLE) AS times_30_59_days_late, CAST(debt_ratio AS DOUBLE) AS debt_ratio,
  CAST(monthly_income AS DOUBLE) AS monthly_income, CAST(num_open_credit_lines AS DOUBLE) AS num_open_credit_lines,
  CAST(times_90_days_late AS DOUBLE) AS times_90_days_late,
  CAST(num_real_estate_loans AS DOUBLE) AS num_real_estate_loans,
  CAST(times_60_89_days_late AS DOUBLE) AS times_60_89_days_late, CAST(num_dependents AS DOUBLE) AS num_dependents,
  CAST(late_payment_code_artifact AS DOUBLE) AS late_payment_code_artifact,
  payment_to_income_ratio, prior_delinquency_count,
  CASE revolving_utilization_bucket WHEN 'Low (<30%)' THEN 0.0 WHEN 'Medium (30-70%)' THEN 1.0
       WHEN 'High (>70%)' THEN 2.0 END AS revolving_utilization_bucket_ord
"""

FEATURE_MATRIX_SQL = BORROWERS_CTE + f"""
SELECT source_flag, id, {MODEL_FEATURES_SELECT}, serious_dlq_2yrs FROM labeled
"""

EXTRACT_DRIFT_SQL = BORROWERS_CTE + f""",
features AS (SELECT source_flag, {MODEL_FEATURES_SELECT} FROM borrowers),
long AS (UNPIVOT (SELECT source_flag, CAST(COLUMNS(* EXCLUDE source_flag) AS DOUBLE) FROM features)
         ON COLUMNS(* EXCLUDE source_flag) INTO NAME feature VALUE v),
counted AS (
  SELECT feature, v, count(*) FILTER (WHERE source_flag = 'train') AS a, count(*) FILTER (WHERE source_flag = 'test') AS b
  FROM long GROUP BY 1, 2
),
summed AS (
  SELECT feature, sum(a) OVER w AS ca, sum(b) OVER w AS cb,
         sum(a) OVER (PARTITION BY feature) AS na, sum(b) OVER (PARTITION BY feature) AS nb
  FROM counted WINDOW w AS (PARTITION BY feature ORDER BY v)
)
SELECT feature, max(na) AS train_values, max(nb) AS test_values, max(abs(ca / na - cb / nb)) AS max_gap
FROM summed GROUP BY feature
"""
