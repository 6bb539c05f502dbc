"""DuckDB reference queries over the feeds, used by tests to validate the mart jobs' output."""

from vaultmart.functions.expected_sql import label, year_start
from vaultmart.lake.expected_sql import (
    TYPED_BILLING,
    TYPED_ISSUES,
    TYPED_PAYMENTS,
    TYPED_TRAFFIC,
    typed,
)
from vaultmart.reports.expected_sql import PHONE_HISTORY
from vaultmart.vault.expected_sql import (
    DOCUMENT_COLUMNS,
    LINK_COLUMNS,
    cleaned_payments_sql,
)

DIMENSIONS = {
    "dm_dim_user": "user_id",
    "dm_dim_account": "account",
    "dm_dim_billing_period": "billing_period",
    "dm_dim_pay_doc_type": "pay_doc_type",
}

DISTINCT_PAYMENTS = f"""
    SELECT DISTINCT {", ".join(LINK_COLUMNS + DOCUMENT_COLUMNS)}, year(pay_date)::INT AS period_year
    FROM ({cleaned_payments_sql(2012)})
"""

DIMENSION_MEMBERS = f"WITH payments AS ({DISTINCT_PAYMENTS}) " + " UNION ALL ".join(
    f"""SELECT '{name}' AS dim_name, {column}::TEXT AS member_key, min(period_year) AS first_year
        FROM payments GROUP BY {column}"""
    for name, column in DIMENSIONS.items()
)

PAYMENT_FACTS = f"""
    SELECT period_year, {", ".join(LINK_COLUMNS)}, count(*) AS payment_count, sum(amount) AS total_amount
    FROM ({DISTINCT_PAYMENTS}) GROUP BY ALL
"""

BILLING_ROLLUP = f"""
    SELECT CASE grouping(period_year, service, tariff)
               WHEN 0 THEN 'tariff' WHEN 1 THEN 'service' WHEN 3 THEN 'year' ELSE 'all'
           END AS grain,
           period_year, service, tariff, count(*) AS charge_count,
           count(DISTINCT user_id) AS user_count, coalesce(sum(amount), 0) AS revenue,
           revenue::DOUBLE / nullif(user_count, 0) AS revenue_per_user
    FROM (
        SELECT * REPLACE ({label("service")} AS service, {label("tariff")} AS tariff)
        FROM ({TYPED_BILLING})
    )
    GROUP BY ROLLUP (period_year, service, tariff) HAVING count(*) > 0
"""

ISSUE_RESOLUTION = f"""
    SELECT period_year, service, count(*) AS issue_count, count(took) AS timed_count,
           list(took ORDER BY took NULLS LAST)[(count(took) + 1) // 2] AS median_seconds,
           list(took ORDER BY took NULLS LAST)[(9 * count(took) + 9) // 10] AS p90_seconds,
           avg(took) AS avg_seconds
    FROM (
        SELECT period_year, {label("service")} AS service,
               CASE WHEN start_time <= end_time
                    THEN (epoch_us(end_time) - epoch_us(start_time)) // 1000000 END AS took
        FROM ({TYPED_ISSUES})
    ) GROUP BY period_year, service
"""

MOSCOW_TRAFFIC_MART = f"""
    SELECT user_id, event_year, count(*) AS record_count,
           count(*) FILTER (event_year <> period_year) AS moved_rows,
           max(bytes_received) AS max_bytes_received, min(bytes_received) AS min_bytes_received,
           avg(bytes_received)::FLOAT AS avg_bytes_received
    FROM (
        SELECT *, year(event_ts + to_hours(if(event_ts < '2014-10-25 22:00:00', 4, 3)))::INT
                      AS event_year
        FROM ({typed("traffic", where="true")})
    ) WHERE event_year BETWEEN 2012 AND 2020 GROUP BY ALL
"""

SUBSCRIBER_PROFILES = f"""
    SELECT user_id, period_year, coalesce(sum(billed), 0) AS billed, coalesce(sum(paid), 0) AS paid,
           count(end_time) AS issue_count, count(event_ts) AS record_count,
           coalesce(sum(bytes_sent), 0)::BIGINT AS bytes_sent,
           coalesce(sum(bytes_received), 0)::BIGINT AS bytes_received,
           count(DISTINCT {label("device_id")}) AS device_count
    FROM (
        SELECT user_id, period_year, amount AS billed FROM ({TYPED_BILLING})
        UNION ALL BY NAME SELECT user_id, period_year, amount AS paid FROM ({TYPED_PAYMENTS})
        UNION ALL BY NAME SELECT user_id, period_year, end_time FROM ({TYPED_ISSUES})
        UNION ALL BY NAME FROM ({TYPED_TRAFFIC})
    ) WHERE user_id IS NOT NULL GROUP BY user_id, period_year
"""

YEAR_END_SNAPSHOTS = f"""
    WITH activity AS (
        SELECT user_id, period_year, created_at FROM ({TYPED_BILLING})
        UNION ALL BY NAME SELECT user_id, period_year, end_time FROM ({TYPED_ISSUES})
        UNION ALL BY NAME SELECT user_id, period_year, pay_date FROM ({TYPED_PAYMENTS})
        UNION ALL BY NAME SELECT user_id, period_year, event_ts FROM ({TYPED_TRAFFIC})
    ), snapshots AS (
        SELECT user_id, {year_start("y")} AS snapshot_at, max(created_at) AS last_billed_at,
               max(end_time) AS last_issue_at, max(pay_date) AS last_paid_at,
               max(event_ts) AS last_traffic_at
        FROM activity JOIN range(2013, 2022) years(y) ON period_year < y
        WHERE user_id IS NOT NULL GROUP BY ALL
    )
    SELECT s.user_id, snapshot_at, phone,
           last_billed_at, last_issue_at, last_paid_at, last_traffic_at
    FROM snapshots s LEFT JOIN ({PHONE_HISTORY}) h
      ON h.user_id = s.user_id AND valid_from < snapshot_at
     AND snapshot_at <= coalesce(valid_to, 'infinity')
"""
