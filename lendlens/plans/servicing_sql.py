"""DuckDB statements that state what the servicing queries return.

They extend ``SCORED_CTE`` with the distinct events, valid events,
installment state and days late as of the servicing cut-off, over the
``repayments`` and ``loans`` views.  Instants are compared as microseconds
since the epoch so no session time zone enters.
"""

from .borrowers_sql import SCORED_CTE

CUTOFF_US = "epoch_us(TIMESTAMPTZ '2026-06-30 23:59:59+00')"
DAY_US = "86400000000"

SERVICING_CTE = SCORED_CTE + f""",
ev AS (
  SELECT DISTINCT ON (event_id) event_id, loan_id, installment_no, merchant_id, due_at, paid_at, amount_due,
         amount_paid, lower(trim(status)) AS status, channel, received_at, note
  FROM repayments
),
valid AS (
  SELECT * FROM ev
  WHERE status IN ('paid', 'partial', 'missed', 'reversed') AND loan_id IN (SELECT loan_id FROM loans)
),
st AS (
  SELECT loan_id, installment_no, due_at, paid_at, amount_due, amount_paid, status,
         event_id AS last_event_id, received_at AS last_received_at
  FROM valid
  QUALIFY row_number() OVER (PARTITION BY loan_id, installment_no ORDER BY received_at DESC, event_id DESC) = 1
),
dl AS (
  SELECT *, coalesce(status = 'paid', false) AS settled,
         CAST(CASE WHEN status = 'paid'
                   THEN greatest(0, coalesce(floor((epoch_us(paid_at) - epoch_us(due_at)) / {DAY_US}), 0))
                   ELSE floor(({CUTOFF_US} - epoch_us(due_at)) / {DAY_US}) END AS INTEGER) AS days_late
  FROM st
),
per_loan AS (
  SELECT loan_id, min(CASE WHEN days_late >= 90 THEN epoch_us(due_at) + 90 * {DAY_US} END) AS default_us
  FROM dl GROUP BY loan_id
),
durations AS (
  SELECT p.loan_id, l.source_flag, l.borrower_id, l.merchant_id,
         CASE WHEN p.default_us IS NOT NULL THEN 1 ELSE 0 END AS event,
         CAST(floor(floor((coalesce(p.default_us, {CUTOFF_US}) - epoch_us(l.originated_at)) / {DAY_US}) / 30)
              AS INTEGER) AS duration_months
  FROM per_loan p JOIN loans l ON l.loan_id = p.loan_id
)
"""

REPAYMENT_VALIDATION_SQL = SERVICING_CTE + """
SELECT event_id, 'unknown_loan' AS reason FROM ev WHERE loan_id NOT IN (SELECT loan_id FROM loans)
UNION ALL
SELECT event_id, 'bad_status' FROM ev
WHERE status IS NULL OR status NOT IN ('paid', 'partial', 'missed', 'reversed')
"""

INSTALLMENT_STATE_UPSERT_SQL = SERVICING_CTE + """
SELECT * FROM st
"""

DELINQUENCY_COUNTS_FROM_PAYMENTS_SQL = SERVICING_CTE + f"""
SELECT l.source_flag, l.borrower_id, count(*) AS installments,
       count(*) FILTER (WHERE days_late >= 30 AND days_late < 60) AS times_30_59,
       count(*) FILTER (WHERE days_late >= 60 AND days_late < 90) AS times_60_89,
       count(*) FILTER (WHERE days_late >= 90) AS times_90_plus
FROM dl JOIN loans l ON l.loan_id = dl.loan_id
WHERE epoch_us(dl.due_at) > {CUTOFF_US} - 730 * {DAY_US} AND epoch_us(dl.due_at) <= {CUTOFF_US}
GROUP BY l.source_flag, l.borrower_id
"""

OBSERVED_DEFAULT_DURATIONS_SQL = SERVICING_CTE + """
SELECT loan_id, source_flag, borrower_id, event, duration_months FROM durations
"""

MERCHANT_DELINQUENCY_SQL = SERVICING_CTE + """
SELECT merchant_id, count(*) AS loans, sum(event) AS defaulted_loans, sum(event) / count(*) AS default_rate
FROM durations GROUP BY merchant_id
"""

SURVIVAL_OBSERVED_BY_TIER_SQL = SERVICING_CTE + """,
obs AS (
  SELECT s.risk_tier, d.duration_months, d.event
  FROM durations d JOIN scored s ON s.source_flag = d.source_flag AND s.id = d.borrower_id
  WHERE s.risk_tier IS NOT NULL
),
oc AS (SELECT risk_tier, duration_months AS d, count(*) AS n_d, sum(event) AS e_d FROM obs GROUP BY 1, 2),
ofac AS (SELECT risk_tier, d, 1 - e_d / sum(n_d) OVER (PARTITION BY risk_tier ORDER BY d DESC) AS factor FROM oc),
ogrid AS (SELECT t.risk_tier, g.m FROM (SELECT DISTINCT risk_tier FROM oc) t, range(0, 31) g(m))
SELECT g.risk_tier, CAST(g.m AS INTEGER) AS time_months,
       product(coalesce(f.factor, 1.0)) OVER (PARTITION BY g.risk_tier ORDER BY g.m) AS survival_probability,
       'observed_repayments' AS duration_source
FROM ogrid g LEFT JOIN ofac f ON f.risk_tier = g.risk_tier AND f.d = g.m
"""

COLLECTIONS_QUEUE_SQL = SERVICING_CTE + f""",
overdue AS (
  SELECT l.source_flag, l.borrower_id, count(*) AS overdue_installments,
         sum((dl.amount_due - coalesce(dl.amount_paid, 0))::DECIMAL(20, 6))::DOUBLE AS overdue_amount,
         max(dl.days_late) AS max_days_late
  FROM dl JOIN loans l ON l.loan_id = dl.loan_id
  WHERE NOT dl.settled AND epoch_us(dl.due_at) < {CUTOFF_US}
  GROUP BY l.source_flag, l.borrower_id
)
SELECT row_number() OVER (ORDER BY CASE s.risk_tier WHEN 'High' THEN 1 WHEN 'Medium' THEN 2
                                                    WHEN 'Low' THEN 3 ELSE 4 END,
                                   o.overdue_amount DESC, o.source_flag, o.borrower_id) AS queue_rank,
       o.source_flag, o.borrower_id, s.risk_tier, o.overdue_installments, o.overdue_amount,
       CAST(o.max_days_late AS INTEGER) AS max_days_late
FROM overdue o LEFT JOIN scored s ON s.source_flag = o.source_flag AND s.id = o.borrower_id
ORDER BY queue_rank
"""

SURVIVAL_OBSERVED_OVERALL_SQL = SERVICING_CTE + """,
ac AS (SELECT duration_months AS d, count(*) AS n_d, sum(event) AS e_d FROM durations GROUP BY 1),
af AS (SELECT d, 1 - e_d / sum(n_d) OVER (ORDER BY d DESC) AS factor FROM ac)
SELECT CAST(g.m AS INTEGER) AS time_months,
       product(coalesce(f.factor, 1.0)) OVER (ORDER BY g.m) AS survival_probability
FROM range(0, 31) g(m) LEFT JOIN af f ON f.d = g.m
"""

TIER_MIGRATION_SQL = SERVICING_CTE + f""",
recount AS (
  SELECT l.source_flag, l.borrower_id AS id,
         CAST(count(*) FILTER (WHERE days_late >= 30) AS DOUBLE) AS observed
  FROM dl JOIN loans l ON l.loan_id = dl.loan_id
  WHERE epoch_us(dl.due_at) > {CUTOFF_US} - 730 * {DAY_US} AND epoch_us(dl.due_at) <= {CUTOFF_US}
  GROUP BY 1, 2
),
rescored AS (
  SELECT s.risk_tier AS tier_extract, r.observed IS NOT NULL AS has_repayments,
         (5 + 60 * coalesce(r.observed, s.prior_delinquency_count) + floor(120 * s.revolving_utilization)
            + floor((100 - s.age) / 4)) AS z
  FROM scored s LEFT JOIN recount r ON r.source_flag = s.source_flag AND r.id = s.id
),
upper_cuts AS (
  SELECT min(default_proba) FILTER (WHERE default_proba >= p70) AS t70,
         min(default_proba) FILTER (WHERE default_proba >= p90) AS t90
  FROM probs, cuts
)
SELECT tier_extract,
       CASE WHEN z / (z + 200) IS NULL THEN NULL WHEN z / (z + 200) >= t90 THEN 'High'
            WHEN z / (z + 200) >= t70 THEN 'Medium' ELSE 'Low' END AS tier_repayments,
       count(*) AS borrowers, count(*) FILTER (WHERE has_repayments) AS with_repayments
FROM rescored, upper_cuts
GROUP BY 1, 2
"""
