"""Expected results of the vault jobs, as DuckDB SQL over the feeds, for comparison in tests.

Satellites are computed one run at a time, using business keys instead of hashes.
"""

from collections.abc import Mapping, Sequence

from vaultmart.functions.expected_sql import (
    matches_timestamp_pattern,
    hashed,
    label,
    money,
    time,
    year_start,
)
from vaultmart.lake.expected_sql import TIMESTAMP_COLUMNS, TYPED_TRAFFIC, late, typed

LINK_COLUMNS = ("user_id", "account", "billing_period", "pay_doc_type")
DOCUMENT_COLUMNS = ("pay_doc_num", "pay_date", "amount")
HUBS = {
    "dds_hub_user": ("user_pk", "user_id"),
    "dds_hub_account": ("account_pk", "account"),
    "dds_hub_billing": ("billing_period_pk", "billing_period"),
    "dds_hub_paydoctype": ("pay_doc_type_pk", "pay_doc_type"),
}


def cleaned_payments_sql(
    first_year: int, last_year: int = 2020, source: str = "stg_payment"
) -> str:
    """Return SQL for the cleaned payments in an inclusive range of years."""
    return f"""
        SELECT *, pay_date AS effective_date, date_trunc('year', pay_date)::TIMESTAMP AS load_date
        FROM (
            SELECT user_id, {label("account")} AS account,
                   {label("billing_period")} AS billing_period,
                   {label("pay_doc_type")} AS pay_doc_type, {label("pay_doc_num")} AS pay_doc_num,
                   {label("phone")} AS phone, {time("pay_date")} AS pay_date,
                   {money("amount")} AS amount
            FROM {source}
        ) WHERE year(pay_date) BETWEEN {first_year} AND {last_year}
    """


def satellite(
    source_sql: str,
    key_columns: Sequence[str],
    tracked_columns: Sequence[str],
    run_filters: Mapping[int, str],
) -> str:
    """Return SQL for the rows each run appends, with `run_year`. Each run filters `source_sql`."""
    join_condition = " AND ".join(
        f"l.{name} IS NOT DISTINCT FROM s.{name}"
        for name in (*key_columns, *tracked_columns)
    )
    ctes = [
        f"source AS MATERIALIZED (SELECT DISTINCT * FROM ({source_sql}))",
        "after_0 AS (SELECT 0 AS run_year, * FROM source WHERE false)",
    ]
    for index, (year, run_filter) in enumerate(run_filters.items()):
        ctes.append(f"""
            after_{index + 1} AS MATERIALIZED (
                FROM after_{index}
                UNION ALL
                SELECT {year}, s.* FROM (FROM source WHERE {run_filter}) s ANTI JOIN (
                    FROM after_{index}
                    WHERE load_date <= (SELECT max(load_date) FROM source WHERE {run_filter})
                    QUALIFY load_date = max(load_date) OVER (PARTITION BY {", ".join(key_columns)})
                ) l ON {join_condition}
            )""")
    return f"WITH {', '.join(ctes)} SELECT * FROM after_{len(run_filters)}"


def full_history_run_filters(first_year: int) -> dict[int, str]:
    """Return a filter for each yearly run that selects all history through that year."""
    return {year: f"year(load_date) <= {year}" for year in range(first_year, 2021)}


def phone_versions_sql(first_year: int, run_filters: Mapping[int, str]) -> str:
    """Return SQL for the user satellite after the runs in `run_filters`."""
    source_sql = f"SELECT user_id, phone, effective_date, load_date FROM ({cleaned_payments_sql(first_year)})"
    return satellite(source_sql, ["user_id"], ["phone"], run_filters)


def document_versions_sql(first_year: int) -> str:
    """Return SQL for the payment satellite after all runs from `first_year` onward."""
    source_sql = f"SELECT * EXCLUDE (phone) FROM ({cleaned_payments_sql(first_year)})"
    return satellite(
        source_sql, LINK_COLUMNS, DOCUMENT_COLUMNS, full_history_run_filters(first_year)
    )


def row_load_years_sql(first_year: int) -> str:
    """Return SQL for the table name and load year `y` of every row in the vault."""
    keys_by_table = {
        "dds_link_payment": ", ".join(LINK_COLUMNS),
        **{hub: key for hub, (_, key) in HUBS.items()},
    }
    first_seen_sql = " UNION ALL ".join(
        f"SELECT '{table_name}', min(year(load_date)) FROM payments GROUP BY {key}"
        for table_name, key in keys_by_table.items()
    )
    return f"""
        WITH payments AS MATERIALIZED ({cleaned_payments_sql(first_year)})
        SELECT unnest(['ods_payment', 'ods_payment_hashed']) AS table_name, year(load_date) AS y
        FROM payments
        UNION ALL {first_seen_sql}
        UNION ALL SELECT 'dds_sat_user_info', run_year
        FROM ({phone_versions_sql(first_year, full_history_run_filters(first_year))})
        UNION ALL SELECT 'dds_sat_link_payment', run_year FROM ({document_versions_sql(first_year)})
    """


_BATCH_RUN_FILTERS = {year: f"year(load_date) = {year}" for year in range(2012, 2021)}
_PHONE_VERSIONS = phone_versions_sql(2018, full_history_run_filters(2018))
_TABLES = ["ods_payment", "ods_payment_hashed", *HUBS]
_TABLES += ["dds_link_payment", "dds_sat_user_info", "dds_sat_link_payment"]

RAW_PAYMENTS = f"""
    SELECT *, year({time("pay_date")})::INT AS period_year
    FROM stg_payment WHERE period_year BETWEEN 2018 AND 2020
"""

REJECTED_DATES = f"""
    SELECT pay_date,
           CASE WHEN trim(pay_date, ' ') = '' THEN 'blank'
                WHEN {matches_timestamp_pattern("pay_date")} THEN 'impossible' ELSE 'layout' END AS reason,
           count(*) AS row_count
    FROM stg_payment WHERE pay_date IS NOT NULL AND ({time("pay_date")}) IS NULL GROUP BY pay_date
"""

HASHED_PAYMENTS = f"""
    SELECT * EXCLUDE (effective_date, load_date),
           {", ".join(f"{hashed(key)} AS {hash_key}" for hash_key, key in HUBS.values())},
           {hashed(*LINK_COLUMNS)} AS pay_pk, {hashed("phone")} AS user_hashdiff,
           {hashed(*DOCUMENT_COLUMNS)} AS pay_hashdiff,
           effective_date, 'payment' AS record_source, load_date
    FROM ({cleaned_payments_sql(2018)})
"""

HUB_ROWS = f"WITH payments AS ({HASHED_PAYMENTS}) " + " UNION ALL ".join(
    f"""SELECT '{hub}' AS hub_name, {hash_key} AS hash_key, {key}::TEXT AS business_key,
               min(load_date) AS load_date, record_source
        FROM payments GROUP BY ALL""" for hub, (hash_key, key) in HUBS.items()
)

LINK_ROWS = f"""
    SELECT pay_pk, user_pk, account_pk, billing_period_pk, pay_doc_type_pk, {", ".join(LINK_COLUMNS)},
           min(load_date) AS load_date, record_source
    FROM ({HASHED_PAYMENTS}) GROUP BY ALL
"""

USER_SATELLITE = f"""
    SELECT {hashed("user_id")} AS user_pk, {hashed("phone")} AS user_hashdiff,
           * EXCLUDE (run_year), 'payment' AS record_source
    FROM ({_PHONE_VERSIONS})
"""

PAYMENT_SATELLITE = f"""
    SELECT {hashed(*LINK_COLUMNS)} AS pay_pk, {hashed(*DOCUMENT_COLUMNS)} AS pay_hashdiff,
           * EXCLUDE (run_year), 'payment' AS record_source
    FROM ({document_versions_sql(2018)})
"""

USER_SATELLITE_FROM_BATCHES = f"""
    SELECT * EXCLUDE (run_year) FROM ({phone_versions_sql(2012, _BATCH_RUN_FILTERS)})
"""

USER_SATELLITE_WITH_MISSED_YEAR = phone_versions_sql(
    2018,
    {
        2018: "year(load_date) = 2018",
        2020: "year(load_date) <> 2019",
        2019: "year(load_date) < 2020",
    },
)

LATEST_PHONE_VERSIONS = f"""
    SELECT {year_start("y")} AS as_of, user_id, phone, effective_date, load_date, copies
    FROM (SELECT * EXCLUDE (run_year), count(*) AS copies FROM ({_PHONE_VERSIONS}) GROUP BY ALL)
    JOIN range(2018, 2021) years(y) ON year(load_date) <= y
    QUALIFY load_date = max(load_date) OVER (PARTITION BY y, user_id)
"""

DEDUPLICATED_USER_SATELLITE = f"""
    SELECT * EXCLUDE (run_year), count(*) - 1 AS copies_removed FROM ({_PHONE_VERSIONS}) GROUP BY ALL
"""

VAULT_GROWTH = f"""
    SELECT run_year::INT AS run_year, table_name, count(*) FILTER (y <= run_year) AS row_count,
           count(*) FILTER (y = run_year) AS rows_added
    FROM (SELECT run_year, unnest({_TABLES}) AS table_name FROM range(2018, 2021) runs(run_year))
    LEFT JOIN ({row_load_years_sql(2018)}) USING (table_name)
    GROUP BY ALL
"""

COUNTS_AROUND_RESTART = f"""
    SELECT table_name,
           row_count - if(table_name = 'dds_sat_link_payment', rows_added, 0) AS rows_at_stop,
           row_count AS rows_final
    FROM ({VAULT_GROWTH}) WHERE run_year = 2020
"""

_CHILD_PARENT_PAIRS = [("dds_link_payment", hub) for hub in HUBS] + [
    ("dds_sat_user_info", "dds_hub_user")
]
ORPHANS_OF_LAGGING_HUBS = f"""
    WITH hubs AS ({cleaned_payments_sql(2018, 2019)}), dds_link_payment AS ({LINK_ROWS}),
         dds_sat_user_info AS ({_PHONE_VERSIONS})
    SELECT 'dds_sat_link_payment' AS child_table, 'dds_link_payment' AS parent_table,
           count(*) AS child_rows, 0::BIGINT AS orphan_rows, 0::BIGINT AS orphan_keys
    FROM ({document_versions_sql(2018)})
""" + "".join(
    f"""UNION ALL
        SELECT '{child}', '{hub}', count(*), count(*) FILTER (orphan),
               count(DISTINCT [member]) FILTER (orphan)
        FROM (
            SELECT c.{HUBS[hub][1]} AS member, NOT EXISTS (
                FROM hubs WHERE hubs.{HUBS[hub][1]} IS NOT DISTINCT FROM c.{HUBS[hub][1]}
            ) AS orphan
            FROM {child} c
        )""" for child, hub in _CHILD_PARENT_PAIRS
)

_USER_FEED_RECORDS = " UNION ALL ".join(
    f"SELECT user_id, period_year, '{feed}' AS feed FROM ({typed(feed)})"
    for feed in TIMESTAMP_COLUMNS
)
ALL_FEED_USERS = f"""
    SELECT {hashed("user_id")} AS user_pk, user_id, {year_start("period_year")} AS load_date,
           feed AS record_source
    FROM ({_USER_FEED_RECORDS})
    QUALIFY 1 = row_number() OVER (PARTITION BY user_id ORDER BY period_year, feed)
"""

_ADDRESSES = f"""
    SELECT user_id, {label("device_id")} AS device_id, {label("device_ip_addr")} AS device_ip_addr,
           {year_start("period_year")} AS load_date
    FROM ({TYPED_TRAFFIC})
"""
ADDRESS_SATELLITE = f"""
    SELECT * EXCLUDE (run_year),
           min(load_date) OVER (PARTITION BY user_id, device_id) AS link_load_date
    FROM ({satellite(_ADDRESSES, ["user_id", "device_id"], ["device_ip_addr"], _BATCH_RUN_FILTERS)})
"""

_EVENING_LOAD_DATE = "TIMESTAMP '2020-12-31 18:30:00'"
_PAYMENTS_WITH_EVENING_RUN = f"""
    {cleaned_payments_sql(2018)}
    UNION ALL SELECT * REPLACE ({_EVENING_LOAD_DATE} AS load_date)
    FROM ({cleaned_payments_sql(2020, source=f"(FROM stg_payment UNION ALL FROM {late('payment')})")})
"""
_RUN_FILTERS_THROUGH_EVENING = {
    **{year: f"load_date <= '{year}-01-01'" for year in (2018, 2019, 2020)},
    2021: "load_date != '2020-01-01'",
}


def _versions_by_load_date_sql(
    table_name: str, key_columns: Sequence[str], tracked_columns: Sequence[str]
) -> str:
    source_sql = f"SELECT {', '.join([*key_columns, *tracked_columns])}, effective_date, load_date FROM payments"
    return f"""
        SELECT '{table_name}', load_date, load_date = max(load_date) OVER (PARTITION BY {", ".join(key_columns)})
        FROM ({satellite(source_sql, key_columns, tracked_columns, _RUN_FILTERS_THROUGH_EVENING)})
    """


_HUBS_BY_LOAD_DATE = " UNION ALL ".join(
    f"SELECT '{hub}', min(load_date), NULL FROM payments GROUP BY {key}"
    for hub, (_, key) in HUBS.items()
)

ROWS_BY_LOAD_DATE = f"""
    WITH payments AS MATERIALIZED ({_PAYMENTS_WITH_EVENING_RUN})
    SELECT table_name, load_date, count(*) AS row_count, sum(latest::INT)::BIGINT AS latest_rows
    FROM (
        SELECT 'ods_payment_hashed' AS table_name, load_date, NULL::BOOL AS latest
        FROM payments WHERE load_date != '2020-01-01'
        UNION ALL {_HUBS_BY_LOAD_DATE}
        UNION ALL SELECT 'dds_link_payment', min(load_date), NULL
        FROM payments GROUP BY {", ".join(LINK_COLUMNS)}
        UNION ALL {_versions_by_load_date_sql("dds_sat_user_info", ["user_id"], ["phone"])}
        UNION ALL {_versions_by_load_date_sql("dds_sat_link_payment", LINK_COLUMNS, DOCUMENT_COLUMNS)}
    ) GROUP BY ALL
"""
