"""DuckDB reference queries that tests compare with the final output of the streaming jobs."""

from vaultmart.functions.expected_sql import hashed, label
from vaultmart.lake.expected_sql import (
    TIMESTAMP_COLUMNS,
    TYPED_PAYMENTS,
    TYPED_TRAFFIC,
    late,
    typed,
)
from vaultmart.reports.expected_sql import PERIOD_TOTALS
from vaultmart.vault.expected_sql import LINK_COLUMNS, cleaned_payments_sql

COMPACTED_YEARS = f"""
    SELECT period_year, 1::BIGINT AS batch_count, count(*) AS row_count,
           coalesce(sum(bytes_received), 0)::BIGINT AS bytes_received
    FROM ({TYPED_TRAFFIC}) GROUP BY period_year
"""

COUNTED_TRAFFIC_MART = f"""
    SELECT user_id, period_year AS event_year, count(*) AS record_count,
           max(bytes_received) AS max_bytes_received, min(bytes_received) AS min_bytes_received,
           avg(bytes_received)::FLOAT AS avg_bytes_received
    FROM ({TYPED_TRAFFIC}) GROUP BY ALL
"""

HOURLY_LOAD = f"""
    SELECT date_trunc('hour', event_ts) AS hour_start, count(*) AS record_count,
           count(DISTINCT user_id) AS user_count,
           coalesce(sum(bytes_sent), 0)::BIGINT AS bytes_sent,
           coalesce(sum(bytes_received), 0)::BIGINT AS bytes_received
    FROM ({TYPED_TRAFFIC}) GROUP BY hour_start
"""

_LINE = ", file_name, line_no"
_LOADED_LINES = " UNION ALL ".join(
    f"SELECT period_year {_LINE} FROM ({typed(feed, late(feed, _LINE), keep=_LINE)})"
    for feed in TIMESTAMP_COLUMNS
)
FILE_LOAD_SUMMARY = f"""
    SELECT feed, file_name, count(*) AS line_count, count(period_year) AS loaded_lines,
           line_count - loaded_lines AS rejected_lines, min(period_year) AS first_year,
           max(period_year) AS last_year
    FROM feed_lines LEFT JOIN ({_LOADED_LINES}) USING (file_name, line_no) GROUP BY feed, file_name
"""

DISTINCT_TYPED_PAYMENTS = f"SELECT DISTINCT * FROM ({TYPED_PAYMENTS})"

LINK_COMBINATIONS = f"""
    SELECT DISTINCT {hashed(*LINK_COLUMNS)} AS pay_pk, {", ".join(LINK_COLUMNS)} FROM ({cleaned_payments_sql(1, 9999)})
"""

CURRENT_PHONES = f"""
    SELECT user_id, last(cleaned ORDER BY pay_date, cleaned) AS phone,
           min(pay_date) AS first_pay_date, max(pay_date) AS last_pay_date
    FROM (SELECT user_id, pay_date, {label("phone")} AS cleaned FROM ({TYPED_PAYMENTS}))
    WHERE user_id IS NOT NULL AND cleaned IS NOT NULL GROUP BY user_id
"""

SETTLEMENTS = f"""
    SELECT *, CASE WHEN charge_count = 0 THEN 'unbilled' WHEN paid >= billed THEN 'settled'
                   WHEN payment_count = 0 THEN 'unpaid' ELSE 'short' END AS status
    FROM ({PERIOD_TOTALS})
"""
