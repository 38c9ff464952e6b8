"""DuckDB statements that state the final results of the streaming queries."""

from .borrowers_sql import SCORED_CTE
from .servicing_sql import SERVICING_CTE

BORROWER_SCORING_STREAM_SQL = SCORED_CTE + """
SELECT source_flag, id, default_proba, risk_tier FROM scored WHERE source_flag = 'test'
"""

LABELED_RATE_STREAM_SQL = SCORED_CTE + """
SELECT revolving_utilization_bucket, count(*) AS borrower_count,
       CAST(round(100.0 * sum(serious_dlq_2yrs) / count(*), 2) AS DOUBLE) AS default_rate_pct
FROM labeled GROUP BY revolving_utilization_bucket
"""

REPAYMENT_INGEST_STREAM_SQL = SERVICING_CTE + """
SELECT * FROM ev
"""

PAYMENTS_RECEIVED_DAILY_STREAM_SQL = SERVICING_CTE + """
SELECT CAST(to_timestamp(floor(epoch_us(received_at) / 86400000000) * 86400) AT TIME ZONE 'UTC' AS DATE)
         AS receipt_date,
       count(*) AS events,
       coalesce(sum(amount_paid) FILTER (WHERE status IN ('paid', 'partial')), 0) AS paid_amount
FROM ev GROUP BY 1
"""
