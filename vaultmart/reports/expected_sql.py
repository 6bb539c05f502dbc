"""Reference DuckDB SQL over the feeds, used by tests to verify the reports."""

from vaultmart.functions.expected_sql import label
from vaultmart.lake.expected_sql import (
    TYPED_BILLING,
    TYPED_ISSUES,
    TYPED_PAYMENTS,
    TYPED_TRAFFIC,
    typed,
)

_VALID_USER_MONTH = (
    "user_id IS NOT NULL AND billing_period::TEXT SIMILAR TO '[0-9]{4}(0[1-9]|1[0-2])'"
)
_USAGE_MONTH = "strftime(event_ts, '%Y%m')::INT"
_KNOWN_TRAFFIC = f"(FROM ({TYPED_TRAFFIC}) WHERE user_id IS NOT NULL)"

PERIOD_TOTALS = f"""
    SELECT user_id, billing_period, count(created_at) AS charge_count,
           count(pay_date) AS payment_count,
           coalesce(sum(amount) FILTER (created_at IS NOT NULL), 0) AS billed,
           coalesce(sum(amount) FILTER (pay_date IS NOT NULL), 0) AS paid
    FROM (FROM ({TYPED_BILLING}) UNION ALL BY NAME FROM ({TYPED_PAYMENTS}))
    WHERE {_VALID_USER_MONTH} GROUP BY ALL
"""

RUNNING_BALANCES = f"""
    SELECT user_id, billing_period, billed, paid,
           sum(billed - paid) OVER (PARTITION BY user_id ORDER BY billing_period) AS balance
    FROM ({PERIOD_TOTALS})
"""

OPEN_RECEIVABLES = f"""
    WITH totals AS ({PERIOD_TOTALS}), credits AS (
        SELECT user_id, greatest(sum(paid) + sum(if(billed < 0, -billed, 0)), 0) AS credit
        FROM totals GROUP BY user_id
    ), due AS (
        SELECT *,
               sum(billed) OVER (PARTITION BY user_id ORDER BY billing_period) - billed AS earlier
        FROM totals WHERE billed > 0
    )
    SELECT user_id, billing_period, billed, billed - greatest(credit - earlier, 0) AS open_amount,
           ((2020 - billing_period // 100) * 12 + 12 - billing_period % 100)::INT AS age_months
    FROM due JOIN credits USING (user_id) WHERE earlier + billed > credit
"""

COHORT_RETENTION = f"""
    WITH active AS (
        SELECT DISTINCT user_id, billing_period FROM ({TYPED_BILLING}) WHERE {_VALID_USER_MONTH}
    ), starts AS (
        SELECT user_id, min(billing_period) AS cohort_period,
               count(*) OVER (PARTITION BY min(billing_period)) AS cohort_size
        FROM active GROUP BY user_id
    )
    SELECT cohort_period,
           date_diff('month', strptime(cohort_period::TEXT, '%Y%m'),
                     strptime(billing_period::TEXT, '%Y%m'))::INT AS months_since,
           count(*) AS active_users, cohort_size, count(*) / cohort_size AS retention
    FROM active JOIN starts USING (user_id) GROUP BY cohort_period, months_since, cohort_size
"""

TARIFF_CHANGES = f"""
    WITH labelled AS (
        SELECT * REPLACE ({label("service")} AS service, {label("tariff")} AS tariff)
        FROM ({TYPED_BILLING}) WHERE {_VALID_USER_MONTH}
    ), months AS (
        FROM labelled WHERE service IS NOT NULL AND tariff IS NOT NULL
        QUALIFY 1 = row_number() OVER (
            PARTITION BY user_id, service, billing_period ORDER BY created_at DESC, tariff DESC)
    ), steps AS (
        SELECT *,
               lag(tariff) OVER (PARTITION BY user_id, service ORDER BY billing_period) AS previous
        FROM months
    )
    SELECT billing_period // 100 AS change_year, service, previous AS from_tariff,
           tariff AS to_tariff, count(*) AS move_count, count(DISTINCT user_id) AS user_count
    FROM steps WHERE previous <> tariff GROUP BY ALL
"""

UNBILLED_MONTHS = f"""
    SELECT user_id, {_USAGE_MONTH} AS usage_month, count(*) AS record_count,
           count(DISTINCT event_ts::DATE)::INT AS active_days,
           (coalesce(sum(bytes_sent), 0) + coalesce(sum(bytes_received), 0))::BIGINT AS total_bytes
    FROM {_KNOWN_TRAFFIC} t
    ANTI JOIN ({TYPED_BILLING}) b ON b.user_id = t.user_id AND billing_period = {_USAGE_MONTH}
    GROUP BY ALL
"""

DEVICE_SESSIONS = f"""
    WITH records AS (
        SELECT * REPLACE ({label("device_id")} AS device_id) FROM {_KNOWN_TRAFFIC}
    ), pauses AS (
        SELECT *, epoch(event_ts) - lag(epoch(event_ts)) OVER device AS pause FROM records
        WINDOW device AS (PARTITION BY user_id, device_id ORDER BY event_ts)
    ), numbered AS (
        SELECT *, count(*) FILTER (pause > 1800)
                      OVER (PARTITION BY user_id, device_id ORDER BY event_ts) AS session
        FROM pauses
    )
    SELECT user_id, device_id, min(event_ts) AS session_start, max(event_ts) AS session_end,
           count(*) AS record_count, coalesce(sum(bytes_sent), 0)::BIGINT AS bytes_sent,
           coalesce(sum(bytes_received), 0)::BIGINT AS bytes_received
    FROM numbered GROUP BY user_id, device_id, session
"""

TOP_USERS = f"""
    SELECT usage_month, user_id,
           (rank() OVER (PARTITION BY usage_month ORDER BY total_bytes DESC))::INT AS user_rank,
           total_bytes,
           total_bytes / sum(total_bytes) OVER (PARTITION BY usage_month) AS month_share
    FROM (
        SELECT {_USAGE_MONTH} AS usage_month, user_id, sum(bytes_received)::BIGINT AS total_bytes
        FROM {_KNOWN_TRAFFIC} WHERE bytes_received > 0 GROUP BY ALL
    ) QUALIFY user_rank <= 10
"""

SUBNET_PEAK_HOURS = f"""
    WITH records AS (
        SELECT period_year, user_id, date_trunc('hour', event_ts) AS clock_hour,
               array_to_string(octets[1:3], '.') || '.0/24' AS subnet,
               greatest(bytes_sent, 0)::BIGINT + greatest(bytes_received, 0) AS bytes
        FROM (
            SELECT *, string_split(trim(device_ip_addr, ' '), '.') AS octets FROM ({TYPED_TRAFFIC})
        )
        WHERE len(octets) = 4
          AND list_transform(octets, lambda o: coalesce(TRY_CAST(o AS UTINYINT), 0)::TEXT) = octets
    ), peaks AS (
        SELECT period_year, subnet, clock_hour AS peak_hour, sum(bytes)::BIGINT AS peak_bytes
        FROM records GROUP BY period_year, subnet, clock_hour
        QUALIFY 1 = row_number() OVER (
            PARTITION BY period_year, subnet ORDER BY sum(bytes) DESC, clock_hour)
    )
    SELECT period_year, subnet, sum(bytes)::BIGINT AS total_bytes, peak_hour, peak_bytes,
           count(DISTINCT user_id) AS user_count
    FROM records JOIN peaks USING (period_year, subnet) GROUP BY ALL
"""

PHONE_HISTORY = f"""
    WITH seen AS (
        SELECT user_id, pay_date, max({label("phone")}) AS phone FROM ({TYPED_PAYMENTS})
        WHERE user_id IS NOT NULL AND {label("phone")} IS NOT NULL GROUP BY user_id, pay_date
    ), changes AS (
        FROM seen
        QUALIFY phone IS DISTINCT FROM lag(phone) OVER (PARTITION BY user_id ORDER BY pay_date)
    )
    SELECT user_id, (row_number() OVER subscriber)::INT AS version_no, phone,
           pay_date AS valid_from, lead(pay_date) OVER subscriber AS valid_to
    FROM changes WINDOW subscriber AS (PARTITION BY user_id ORDER BY pay_date)
"""

USAGE_BY_PHONE = f"""
    SELECT t.user_id, coalesce(h.version_no, 0) AS version_no, phone, count(*) AS record_count,
           min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts,
           coalesce(sum(bytes_received), 0)::BIGINT AS bytes_received
    FROM {_KNOWN_TRAFFIC} t
    ASOF LEFT JOIN ({PHONE_HISTORY}) h ON t.user_id = h.user_id AND event_ts >= valid_from
    GROUP BY ALL
"""

DAILY_BACKLOG = f"""
    WITH issues AS (
        SELECT {label("service")} AS service, start_time::DATE AS started, end_time::DATE AS ended
        FROM ({typed("issue", where="start_time IS NOT NULL")})
        WHERE end_time IS NULL OR end_time >= start_time
    ), days AS (
        SELECT d::DATE AS calendar_day
        FROM range(DATE '2012-01-01', DATE '2021-01-01', INTERVAL 1 DAY) calendar(d)
    )
    SELECT service, calendar_day, count(*) FILTER (started = calendar_day) AS opened,
           count(*) FILTER (ended = calendar_day) AS closed,
           count(*) FILTER (ended IS DISTINCT FROM calendar_day) AS backlog
    FROM issues JOIN days ON calendar_day BETWEEN started AND coalesce(ended, 'infinity')
    GROUP BY ALL
"""

USAGE_AROUND_ISSUES = f"""
    SELECT i.user_id, start_time, end_time,
           count(*) FILTER (event_ts >= start_time) AS records_during,
           coalesce(sum(bytes_received) FILTER (event_ts >= start_time), 0)::BIGINT AS bytes_during,
           count(*) FILTER (event_ts < start_time) AS records_before,
           coalesce(sum(bytes_received) FILTER (event_ts < start_time), 0)::BIGINT AS bytes_before
    FROM (
        SELECT DISTINCT user_id, start_time, end_time FROM ({TYPED_ISSUES})
        WHERE user_id IS NOT NULL AND start_time < end_time
    ) i LEFT JOIN ({TYPED_TRAFFIC}) t
      ON t.user_id = i.user_id AND event_ts < end_time
     AND event_ts >= start_time - (end_time - start_time)
    GROUP BY ALL
"""

NEIGHBOURS = f"""
    WITH held AS (
        SELECT user_id, 1 AS kind, {label("account")} AS item FROM stg_payment
        UNION SELECT user_id, 2, {label("phone")} FROM stg_payment
        UNION SELECT user_id, 3, {label("device_id")} FROM stg_traffic
    )
    SELECT a.user_id, b.user_id AS other FROM held a JOIN held b USING (kind, item)
    WHERE a.user_id <> b.user_id
"""

IDENTITY_GROUPS = f"""
    WITH RECURSIVE neighbours AS MATERIALIZED ({NEIGHBOURS}), reach(user_id, origin) AS (
        SELECT user_id, user_id
        FROM (SELECT user_id FROM stg_payment UNION SELECT user_id FROM stg_traffic)
        WHERE user_id IS NOT NULL
        UNION
        SELECT other, origin FROM reach JOIN neighbours USING (user_id) WHERE origin < other
    )
    SELECT user_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
    FROM reach GROUP BY user_id
"""

DEBTORS = f"""
    SELECT user_id FROM ({PERIOD_TOTALS})
    GROUP BY user_id HAVING sum(billed) > 0 AND 4 * sum(paid) < 3 * sum(billed)
"""

DEBTOR_DISTANCES = f"""
    WITH RECURSIVE neighbours AS MATERIALIZED ({NEIGHBOURS}),
    reach(user_id, hops, nearest_debtor) USING KEY (user_id) AS (
        SELECT user_id, 0, user_id FROM ({DEBTORS})
        UNION ALL
        SELECT other, min(hops) + 1, min(nearest_debtor) FROM reach JOIN neighbours USING (user_id)
        WHERE other NOT IN (SELECT user_id FROM recurring.reach) GROUP BY other
    )
    FROM reach
"""
