"""Reference DuckDB SQL over the feeds, used by tests to verify the data quality jobs."""

from vaultmart.functions.expected_sql import (
    is_number,
    millis_time,
    money,
    period,
    time,
    whole,
)
from vaultmart.lake.expected_sql import TIMESTAMP_COLUMNS, TYPED_PAYMENTS, typed
from vaultmart.marts.expected_sql import DIMENSIONS, DISTINCT_PAYMENTS, PAYMENT_FACTS
from vaultmart.vault.expected_sql import (
    HUBS,
    LINK_COLUMNS,
    cleaned_payments_sql,
    document_versions_sql,
    full_history_run_filters,
    phone_versions_sql,
)


def _number(text: str) -> str:
    return f"nullif({is_number(text)}, false)"


_CASTS = {
    "stg_billing": {"billing_period": period, "amount": money, "created_at": time},
    "stg_issue": {
        "user_id": lambda c: whole(c, "BIGINT"),
        "start_time": time,
        "end_time": time,
    },
    "stg_payment": {
        "pay_doc_num": whole,
        "billing_period": period,
        "pay_date": time,
        "amount": money,
    },
    "stg_traffic": {
        "event_millis": _number,
        "bytes_sent": whole,
        "bytes_received": whole,
    },
}
CAST_PROFILE = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
               count(*) - count({column}) AS null_count,
               count(*) FILTER (trim({column}, ' ') = '') AS blank_count,
               count({cast(column)}) AS typed_count,
               count(*) FILTER (trim({column}, ' ') <> '' AND ({cast(column)}) IS NULL)
                   AS lost_count
        FROM {table}"""
    for table, casts in _CASTS.items()
    for column, cast in casts.items()
)

REJECTED_ROWS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, user_id::TEXT AS raw_user_id, {column} AS raw_time,
               CASE WHEN coalesce(trim({column}, ' '), '') = '' THEN 'missing'
                    WHEN ({_CASTS[table][column](column)}) IS NULL THEN 'unreadable'
                    ELSE 'out_of_range' END AS reason
        FROM {table} WHERE coalesce(year({cast(column)}), 0) NOT BETWEEN 2012 AND 2020"""
    for table, column, cast in [
        ("stg_billing", "created_at", time),
        ("stg_issue", "end_time", time),
        ("stg_payment", "pay_date", time),
        ("stg_traffic", "event_millis", millis_time),
    ]
)

_DUPLICATE_AMOUNT = "coalesce(sum(amount::DECIMAL(38, 2) * (copies - 1)), 0)"
DUPLICATE_PROFILE = " UNION ALL ".join(
    f"""SELECT 'ods_{feed}' AS table_name, period_year, sum(copies)::BIGINT AS row_count,
               count(*) AS distinct_rows, count(*) FILTER (copies > 1) AS repeated_groups,
               max(copies) AS max_copies,
               {_DUPLICATE_AMOUNT if feed in ("billing", "payment") else "NULL"} AS surplus_amount
        FROM (SELECT *, count(*) AS copies FROM ({typed(feed)}) GROUP BY ALL)
        GROUP BY period_year"""
    for feed in TIMESTAMP_COLUMNS
)

PAYMENT_RECONCILIATION = f"""
    SELECT period_year, count(pay_date) AS ods_rows, coalesce(sum(amount), 0) AS ods_amount,
           coalesce(sum(payment_count), 0)::BIGINT AS fact_rows,
           coalesce(sum(total_amount), 0) AS fact_amount,
           ods_rows - fact_rows AS repeat_rows, ods_amount - fact_amount AS repeat_amount,
           true AS balanced
    FROM (
        SELECT y::INT AS period_year FROM range(2012, 2021) years(y)
        UNION ALL BY NAME SELECT period_year, pay_date, amount FROM ({TYPED_PAYMENTS})
        UNION ALL BY NAME SELECT period_year, payment_count, total_amount FROM ({PAYMENT_FACTS})
    ) GROUP BY period_year
"""

_LAKE_ROWS = {f"ods_{feed}": typed(feed) for feed in TIMESTAMP_COLUMNS}
_LAKE_ROWS["dm_traffic"] = (
    f"SELECT DISTINCT user_id, period_year FROM ({typed('traffic')})"
)
_USER_ROWS = {
    "lake": _LAKE_ROWS,
    "warehouse": {
        "ods_payment": "FROM payments",
        "ods_payment_hashed": "FROM payments",
        "dds_link_payment": f"SELECT DISTINCT {', '.join(LINK_COLUMNS)} FROM payments",
        "dds_sat_user_info": phone_versions_sql(2012, full_history_run_filters(2012)),
        "dds_sat_link_payment": document_versions_sql(2012),
        "dm_tmp_payment": DISTINCT_PAYMENTS,
        "dm_fct_payment": PAYMENT_FACTS,
    },
}
_MEMBER_KEYS = {**{hub: key for hub, (_, key) in HUBS.items()}, **DIMENSIONS}
_USER_YEARS = (
    f"SELECT user_id, period_year FROM ({query})" for query in _LAKE_ROWS.values()
)
_RETAINED_FILTER = "FILTER (user_id IS NULL OR user_id NOT IN (FROM expired))"

ERASURE_ROW_COUNTS = f"""
    WITH payments AS MATERIALIZED ({cleaned_payments_sql(2012)}),
    expired AS MATERIALIZED (
        SELECT user_id FROM ({" UNION ALL ".join(_USER_YEARS)})
        WHERE user_id IS NOT NULL GROUP BY user_id HAVING max(period_year) < 2018
    )
""" + " UNION ALL ".join(
    [
        f"""SELECT '{store}' AS store, '{name}' AS table_name, count(*) AS rows_before,
                   count(*) {_RETAINED_FILTER} AS rows_after FROM ({query})"""
        for store, tables in _USER_ROWS.items()
        for name, query in tables.items()
    ]
    + [f"""SELECT 'warehouse', '{name}', count(DISTINCT [{key}]),
                   count(DISTINCT [{key}]) {_RETAINED_FILTER if key in ("user_id", "account") else ""}
            FROM payments""" for name, key in _MEMBER_KEYS.items()]
)
