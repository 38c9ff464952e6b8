"""DuckDB statements that state what the loan-book queries and the servicing load return."""

from .servicing_sql import CUTOFF_US, DAY_US, SERVICING_CTE

LOAN_ROLL_RATES_SQL = SERVICING_CTE + f""",
ends AS (
  SELECT row_number() OVER (ORDER BY m) AS k, CAST(m + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) AS month_end,
         epoch_us(m + INTERVAL 1 MONTH - INTERVAL 1 SECOND) AS us
  FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2026-07-01', INTERVAL 1 MONTH) r(m)
),
judged AS (
  SELECT l.loan_id, l.n_installments, e.k, e.month_end, e.us, st.due_at,
         coalesce(st.status = 'paid' AND (st.paid_at IS NULL OR epoch_us(st.paid_at) <= e.us), false) AS settled
  FROM loans l JOIN ends e ON epoch_us(l.originated_at) <= e.us LEFT JOIN st ON st.loan_id = l.loan_id
),
summed AS (
  SELECT loan_id, k, month_end, n_installments, count(*) FILTER (WHERE settled) AS done,
         max(floor((us - epoch_us(due_at)) / {DAY_US})) FILTER (WHERE NOT settled) AS d
  FROM judged GROUP BY ALL
),
states AS (
  SELECT loan_id, k, month_end, CASE WHEN done >= n_installments THEN 'paid_off' WHEN d >= 90 THEN '90+'
         WHEN d >= 60 THEN '60-89' WHEN d >= 30 THEN '30-59' ELSE 'current' END AS s
  FROM summed
)
SELECT b.month_end, a.s AS from_state, b.s AS to_state, count(*) AS loans,
       count(*) / sum(count(*)) OVER (PARTITION BY b.month_end, a.s) AS share
FROM states a JOIN states b ON a.loan_id = b.loan_id AND a.k + 1 = b.k GROUP BY 1, 2, 3
"""

VINTAGE_DEFAULT_CURVES_SQL = SERVICING_CTE + f""",
book AS (
  SELECT CAST(date_trunc('month', make_timestamp(epoch_us(l.originated_at))) AS DATE) AS cohort_month, l.n_installments,
         l.principal, CASE WHEN d.event = 1 THEN d.duration_months END AS lost_month,
         floor(floor(({CUTOFF_US} - epoch_us(l.originated_at)) / {DAY_US}) / 30) AS age
  FROM loans l LEFT JOIN durations d ON d.loan_id = l.loan_id
),
cohorts AS (
  SELECT cohort_month, n_installments, count(*) AS loans, sum(principal) AS total, min(age) AS last FROM book GROUP BY 1, 2
),
curves AS (
  SELECT c.cohort_month, c.n_installments, CAST(g.m AS INTEGER) AS months_on_book, c.loans, c.total,
         coalesce(sum(b.principal), 0) AS lost
  FROM cohorts c JOIN range(0, 60) g(m) ON g.m <= c.last
  LEFT JOIN book b ON b.cohort_month = c.cohort_month AND b.n_installments = c.n_installments AND b.lost_month <= g.m
  GROUP BY ALL
)
SELECT *, lost / nullif(total, 0) AS default_share FROM curves
"""

OBSERVED_RECOVERY_BY_TIER_SQL = SERVICING_CTE + """
SELECT s.risk_tier, count(*) AS late_installments, sum(dl.amount_due) AS late_amount,
       count(*) FILTER (WHERE dl.status = 'paid') AS recovered_installments,
       sum(coalesce(dl.amount_paid, 0)) AS recovered_amount,
       sum(coalesce(dl.amount_paid, 0)) / nullif(sum(dl.amount_due), 0) AS recovery_rate,
       (SELECT success_rate FROM collection_scenarios WHERE scenario_name = 'base') AS assumed_success_rate
FROM dl JOIN loans l ON l.loan_id = dl.loan_id
LEFT JOIN scored s ON s.source_flag = l.source_flag AND s.id = l.borrower_id
WHERE dl.days_late >= 30 GROUP BY s.risk_tier
"""

SERVICING_LOAD_JOB_SQL = SERVICING_CTE + """,
kept AS (
  SELECT loan_id FROM loans l WHERE EXISTS (FROM borrowers b WHERE b.source_flag = l.source_flag AND b.id = l.borrower_id)
),
n AS (
  SELECT (SELECT count(*) FROM borrowers) AS people, (SELECT count(*) FROM loans) AS loans, (SELECT count(*) FROM kept) AS kept,
         (SELECT count(*) FROM repayments) AS feed, (SELECT count(*) FROM ev) AS ev,
         (SELECT count(*) FROM valid WHERE loan_id IN (SELECT loan_id FROM kept)) AS good
)
SELECT 'borrowers' AS table_name, people AS rows_read, 0 AS copies_dropped, people AS rows_loaded, 0 AS rows_quarantined FROM n
UNION ALL SELECT 'loans', loans, 0, kept, loans - kept FROM n
UNION ALL SELECT 'payment_history', feed, feed - ev, good, ev - good FROM n
"""
