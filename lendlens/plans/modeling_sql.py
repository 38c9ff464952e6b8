"""DuckDB statements that state what the preprocessing queries return."""

from .borrowers_sql import BORROWERS_CTE, MODEL_FEATURES_SELECT

FEATURES = ("revolving_utilization", "age", "times_30_59_days_late", "debt_ratio", "monthly_income",
            "num_open_credit_lines", "times_90_days_late", "num_real_estate_loans", "times_60_89_days_late",
            "num_dependents", "late_payment_code_artifact", "payment_to_income_ratio", "prior_delinquency_count",
            "revolving_utilization_bucket_ord")

FEATURES_CTE = BORROWERS_CTE + f""",
feats AS (SELECT source_flag, id, serious_dlq_2yrs, {MODEL_FEATURES_SELECT} FROM borrowers),
meds AS (SELECT {", ".join(f"quantile_cont({f}, 0.5) AS m_{f}" for f in FEATURES)}
         FROM feats WHERE source_flag = 'train'),
imputed AS (
  SELECT source_flag, id, serious_dlq_2yrs, {", ".join(f"coalesce({f}, m_{f}) AS {f}" for f in FEATURES)}
  FROM feats, meds
),
moments AS (SELECT {", ".join(f"avg({f}) AS a_{f}, stddev_pop({f}) AS s_{f}" for f in FEATURES)}
            FROM imputed WHERE source_flag = 'train')
"""

IMPUTE_TRAIN_MEDIAN_SQL = FEATURES_CTE + f"""
SELECT source_flag, id, {", ".join(FEATURES)} FROM imputed
"""

STANDARDIZE_FEATURES_SQL = FEATURES_CTE + f"""
SELECT source_flag, id,
  {", ".join(f"({f} - a_{f}) / CASE WHEN s_{f} = 0 OR s_{f} IS NULL THEN 1 ELSE s_{f} END AS {f}"
             for f in FEATURES)}
FROM imputed, moments
"""

CLASS_WEIGHTS_SQL = BORROWERS_CTE + """
SELECT serious_dlq_2yrs, count(*) AS n_class,
       (SELECT count(*) FROM labeled) / (2.0 * count(*)) AS logistic_weight,
       CASE WHEN serious_dlq_2yrs = 1
            THEN (SELECT count(*) FILTER (WHERE serious_dlq_2yrs = 0) FROM labeled)
                 / greatest((SELECT count(*) FILTER (WHERE serious_dlq_2yrs = 1) FROM labeled), 1)
            ELSE 1.0 END AS boosted_weight
FROM labeled GROUP BY serious_dlq_2yrs
"""
