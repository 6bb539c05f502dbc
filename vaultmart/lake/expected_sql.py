"""DuckDB SQL over the feeds that computes the expected results of the lake jobs for tests."""

from vaultmart.functions.expected_sql import millis_time, money, period, time, whole

YEAR_FILTER = "period_year BETWEEN 2012 AND 2020"

STAGED_FIELDS = {
    "billing": "user_id billing_period service tariff amount created_at",
    "issue": "user_id start_time end_time title description service",
    "payment": "user_id pay_doc_type pay_doc_num account phone billing_period pay_date amount",
    "traffic": "user_id event_millis device_id device_ip_addr bytes_sent bytes_received",
}
TYPED_FIELDS = {
    "billing": f"""
        user_id, {period("billing_period")} AS billing_period, service, tariff,
        {money("amount")} AS amount, {time("created_at")} AS created_at""",
    "issue": f"""
        {whole("user_id", "BIGINT")} AS user_id, {time("start_time")} AS start_time,
        {time("end_time")} AS end_time, title, description, service""",
    "payment": f"""
        user_id, pay_doc_type, {whole("pay_doc_num")} AS pay_doc_num, account, phone,
        {period("billing_period")} AS billing_period, {time("pay_date")} AS pay_date,
        {money("amount")} AS amount""",
    "traffic": f"""
        user_id, {millis_time("event_millis")} AS event_ts, device_id, device_ip_addr,
        {whole("bytes_sent")} AS bytes_sent, {whole("bytes_received")} AS bytes_received""",
}
TIMESTAMP_COLUMNS = {
    "billing": "created_at",
    "issue": "end_time",
    "payment": "pay_date",
    "traffic": "event_ts",
}


def typed(
    feed: str, source: str | None = None, where: str = YEAR_FILTER, keep: str = ""
) -> str:
    """Build SQL that casts a feed's staging table, or `source`; `keep` lists extra columns."""
    return f"""
        SELECT * FROM (
            SELECT *, year({TIMESTAMP_COLUMNS[feed]})::INT AS period_year
            FROM (SELECT {TYPED_FIELDS[feed]} {keep} FROM {source or f"stg_{feed}"})
        ) WHERE {where}
    """


def late(feed: str, keep: str = "") -> str:
    """Build SQL that parses a feed's late-arriving lines into its staging schema."""
    fields = {
        name: rf"nullif(string_split(raw_line, chr(1))[{position}], '\N')"
        for position, name in enumerate(STAGED_FIELDS[feed].split(), start=1)
    }
    if feed != "issue":
        digits = f"regexp_extract({fields['user_id']}, '^[+-]?[0-9]+$')"
        fields["user_id"] = f"TRY_CAST({digits} AS BIGINT)"
    columns = ", ".join(f"{expr} AS {name}" for name, expr in fields.items())
    return f"(SELECT {columns} {keep} FROM feed_lines WHERE feed = '{feed}')"


def _build_mart_sql(traffic_sql: str) -> str:
    return f"""
        SELECT user_id, max(bytes_received) AS max_bytes_received,
               min(bytes_received) AS min_bytes_received,
               avg(bytes_received)::FLOAT AS avg_bytes_received,
               period_year AS event_year, period_year
        FROM ({traffic_sql}) GROUP BY user_id, period_year
    """


def _build_totals_sql(sql_by_feed: dict[str, str]) -> str:
    return f"""
        WITH stored AS (
            SELECT 'ods_billing' AS name, period_year, user_id, amount::DECIMAL(38, 2) AS control
            FROM ({sql_by_feed["billing"]})
            UNION ALL SELECT 'ods_issue', period_year, user_id, (start_time IS NOT NULL)::INT
            FROM ({sql_by_feed["issue"]})
            UNION ALL SELECT 'ods_payment', period_year, user_id, amount FROM ({sql_by_feed["payment"]})
            UNION ALL SELECT 'ods_traffic', period_year, user_id, bytes_received
            FROM ({sql_by_feed["traffic"]})
            UNION ALL SELECT 'dm_traffic', period_year, user_id, max_bytes_received
            FROM ({_build_mart_sql(sql_by_feed["traffic"])})
        ), lines AS (
            SELECT y, unnest(
                ['ods_billing', 'ods_issue', 'ods_payment', 'ods_traffic', 'dm_traffic']
            ) AS table_name
            FROM range(2012, 2021) years(y)
        )
        SELECT table_name, y::INT AS period_year, count(name) AS row_count,
               count(DISTINCT user_id) AS user_count,
               coalesce(sum(control), 0)::DECIMAL(38, 2) AS control_total
        FROM lines LEFT JOIN stored ON name = table_name AND stored.period_year = y
        GROUP BY table_name, y
    """


TYPED_BILLING = typed("billing")
TYPED_ISSUES = typed("issue")
TYPED_PAYMENTS = typed("payment")
TYPED_TRAFFIC = typed("traffic")
TRAFFIC_MART = _build_mart_sql(TYPED_TRAFFIC)
LAKE_TOTALS = _build_totals_sql({feed: typed(feed) for feed in TIMESTAMP_COLUMNS})

_TYPED_WITH_LATE_ROWS = {
    feed: typed(feed, f"(FROM stg_{feed} UNION ALL FROM {late(feed)})")
    for feed in TIMESTAMP_COLUMNS
}

COUNTS_AROUND_RESTART = f"""
    SELECT table_name, period_year, if(reloaded, 0, row_count) AS rows_at_stop,
           row_count AS rows_final, reloaded
    FROM (
        SELECT *, table_name = 'dm_traffic' AND period_year = 2020 AS reloaded FROM ({LAKE_TOTALS})
    )
"""

COUNTS_AROUND_LATE_FILES = f"""
    SELECT table_name, period_year, old.row_count AS rows_before, new.row_count AS rows_after,
           bool_or(new.row_count > old.row_count)
               OVER (PARTITION BY period_year, split_part(table_name, '_', 2)) AS reloaded
    FROM ({LAKE_TOTALS}) old JOIN ({_build_totals_sql(_TYPED_WITH_LATE_ROWS)}) new USING (table_name, period_year)
"""

RESTATED_MART_ROWS = f"""
    SELECT new.user_id, new.event_year, late_rows, old.event_year IS NULL AS is_new,
           old.max_bytes_received AS old_max, old.min_bytes_received AS old_min,
           old.avg_bytes_received AS old_avg, new.max_bytes_received AS new_max,
           new.min_bytes_received AS new_min, new.avg_bytes_received AS new_avg
    FROM (
        SELECT user_id, period_year, count(*) AS late_rows
        FROM ({typed("traffic", late("traffic"))}) GROUP BY ALL
    ) late
    JOIN ({_build_mart_sql(_TYPED_WITH_LATE_ROWS["traffic"])}) new
      ON new.user_id IS NOT DISTINCT FROM late.user_id AND new.period_year = late.period_year
    LEFT JOIN ({TRAFFIC_MART}) old
      ON old.user_id IS NOT DISTINCT FROM late.user_id AND old.period_year = late.period_year
"""

_DELIVERY_COLUMNS = ", delivered_at, file_name, line_no"
MERGED_DOCUMENTS = f"""
    WITH old AS (
        SELECT * FROM ({TYPED_PAYMENTS})
        QUALIFY 1 = row_number() OVER (
            PARTITION BY pay_doc_type, pay_doc_num
            ORDER BY pay_date DESC, amount DESC NULLS LAST, user_id DESC NULLS LAST)
    ), new AS (
        SELECT * FROM ({typed("payment", late("payment", _DELIVERY_COLUMNS), keep=_DELIVERY_COLUMNS)})
        QUALIFY 1 = row_number() OVER (
            PARTITION BY pay_doc_type, pay_doc_num
            ORDER BY delivered_at DESC, file_name DESC, line_no DESC)
    )
    SELECT pay_doc_type, pay_doc_num,
           if(line_no IS NULL, old.user_id, new.user_id) AS user_id,
           if(line_no IS NULL, old.pay_date, new.pay_date) AS pay_date,
           if(line_no IS NULL, old.amount, new.amount) AS amount,
           CASE WHEN old.pay_date IS NULL THEN 'inserted'
                WHEN line_no IS NULL OR (old.user_id, old.pay_date, old.amount)
                    IS NOT DISTINCT FROM (new.user_id, new.pay_date, new.amount) THEN 'unchanged'
                ELSE 'updated' END AS outcome
    FROM old FULL JOIN new USING (pay_doc_type, pay_doc_num)
    WHERE pay_doc_type IS NOT NULL AND pay_doc_num IS NOT NULL
"""

SPLIT_LINES = f"""
    SELECT feed, user_id, NULL::TEXT AS issue_user_id, * EXCLUDE (feed, user_id)
    FROM {late("billing", ", feed")}
    UNION ALL BY NAME SELECT * RENAME (user_id AS issue_user_id) FROM {late("issue", ", feed")}
    UNION ALL BY NAME FROM {late("payment", ", feed")}
    UNION ALL BY NAME FROM {late("traffic", ", feed")}
"""
