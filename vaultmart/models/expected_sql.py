"""The rows that the models make a prediction for, as DuckDB SQL. Tests compare the two."""

from vaultmart.functions.expected_sql import label
from vaultmart.lake.expected_sql import (
    TRAFFIC_MART,
    TYPED_BILLING,
    TYPED_ISSUES,
    TYPED_PAYMENTS,
    TYPED_TRAFFIC,
)

ISSUES_TO_LABEL = f"""
    SELECT user_id, end_time, title, {label("service")} AS actual_service
    FROM ({TYPED_ISSUES}) WHERE period_year = 2020 OR actual_service IS NULL
"""

CHURN_OUTCOMES = f"""
    SELECT user_id, NOT bool_or(billing_period = 202012) AS churned
    FROM ({TYPED_BILLING}) WHERE user_id IS NOT NULL
    GROUP BY user_id HAVING bool_or(billing_period = 201912)
"""

USAGE_LEVELS = f"""
    SELECT user_id, period_year, ln(1 + avg(bytes_sent)) AS log_sent,
           ln(1 + avg(bytes_received)) AS log_received
    FROM ({TYPED_TRAFFIC}) WHERE user_id IS NOT NULL AND bytes_sent >= 0 AND bytes_received >= 0
    GROUP BY user_id, period_year
"""

LAST_TWO_MEANS = f"""
    SELECT user_id, max(avg_bytes_received) FILTER (event_year = 2019) AS last_avg,
           max(avg_bytes_received) FILTER (event_year = 2020) AS actual_avg
    FROM ({TRAFFIC_MART}) WHERE user_id IS NOT NULL GROUP BY user_id HAVING last_avg > 0
"""

PAYMENTS_TO_SCORE = f"""
    SELECT *, count(*) AS copies FROM ({TYPED_PAYMENTS}) WHERE user_id IS NOT NULL GROUP BY ALL
"""
