"""Test reports on small synthetic datasets against manually calculated results."""

from datetime import date, datetime

import pytest

from tests.support import create_df, collect_sorted_rows
from vaultmart.marts.summaries import build_local_traffic_mart
from vaultmart.reports import money
from vaultmart.reports.support import compute_daily_backlog
from vaultmart.reports.usage import find_subnet_peak_hours, rank_top_users
from vaultmart.sources.feeds import BILLING, ISSUE, TRAFFIC
from vaultmart.sources.tables import YEAR

LEDGER_ENTRY_SCHEMA = {
    "user_id": "bigint",
    "billing_period": "int",
    "amount": "decimal(20,2)",
}


def traffic(spark, *records: tuple):
    """Create a typed traffic DataFrame from (user ID, timestamp, bytes received[, IP]) tuples."""
    columns = "user_id", "event_ts", YEAR, "bytes_received", "device_ip_addr"
    rows = (
        (user_id, datetime.fromisoformat(ts), int(ts[:4]), *rest)
        for user_id, ts, *rest in records
    )
    schema = {**TRAFFIC.typed_columns, YEAR: "int"}
    return create_df(spark, schema, (dict(zip(columns, row)) for row in rows))


@pytest.fixture
def totals(spark):
    charges = [(1, 201911, 60), (1, 201911, 40), (1, 201912, 100), (1, 202001, -10)]
    charges += [(2, 201912, 80), (None, 201912, 5), (2, 201913, 5)]
    payments = [(1, 201912, 30), (1, 201912, None), (2, 202002, 60)]
    return money.compute_period_totals(
        create_df(spark, LEDGER_ENTRY_SCHEMA, charges),
        create_df(spark, LEDGER_ENTRY_SCHEMA, payments),
    )


def test_running_balance_covers_billed_and_paid_months(totals):
    assert collect_sorted_rows(money.with_running_balance(totals)) == [
        (1, 201911, 100, 0, 100),
        (1, 201912, 100, 30, 170),
        (1, 202001, -10, 0, 160),
        (2, 201912, 80, 0, 80),
        (2, 202002, 0, 60, 20),
    ]


def test_payments_and_credits_settle_oldest_charge_first(totals):
    assert collect_sorted_rows(
        money.compute_open_receivables(totals, as_of_period=202012)
    ) == [
        (1, 201911, 100, 60, 13),
        (1, 201912, 100, 100, 12),
        (2, 201912, 80, 20, 12),
    ]


def test_debtors_exclude_users_who_paid_exactly_75_percent(totals):
    assert collect_sorted_rows(money.find_debtors(totals)) == [(1,)]


def test_cohort_retention_spans_year_boundary(spark):
    charges = create_df(
        spark,
        LEDGER_ENTRY_SCHEMA,
        [(1, 201912), (1, 201912), (2, 201912), (1, 202002), (3, 202002)],
    )
    assert collect_sorted_rows(money.compute_cohort_retention(charges)) == [
        (201912, 0, 2, 2, 1.0),
        (201912, 2, 1, 2, 0.5),
        (202002, 0, 1, 1, 1.0),
    ]


def test_latest_charge_determines_monthly_tariff(spark):
    tariff_history = [
        (201912, "s ", 1),
        (202001, "L", 2),
        (202001, "m", 3),
        (202005, "M", 4),
    ]
    charges = [
        (1, month, "tv", tariff, 1, datetime(2020, 6, day))
        for month, tariff, day in tariff_history
    ]
    tariff_changes = money.count_tariff_changes(
        create_df(spark, BILLING.typed_columns, charges)
    )
    assert collect_sorted_rows(tariff_changes) == [(2020, "TV", "S", "M", 1, 1)]


def test_backlog_includes_earlier_and_unresolved_issues(spark):
    def build_issue(opened_day: int, closed_day: int | None) -> dict:
        end_time = closed_day and datetime(2020, 1, closed_day)
        return {
            "service": "tv",
            "start_time": datetime(2020, 1, opened_day),
            "end_time": end_time,
        }

    issues = [
        build_issue(1, 11),
        build_issue(11, 11),
        build_issue(14, None),
        build_issue(12, 10),
        build_issue(20, 21),
    ]
    report = compute_daily_backlog(
        create_df(spark, ISSUE.typed_columns, issues),
        date(2020, 1, 10),
        date(2020, 1, 15),
    )
    expected = [(10, 0, 0, 1), (11, 1, 2, 0), (14, 1, 0, 1), (15, 0, 0, 1)]
    assert collect_sorted_rows(report) == [
        ("TV", date(2020, 1, day), *counts) for day, *counts in expected
    ]


def test_top_users_include_ties_at_rank_cutoff(spark):
    usage = [(1, 30), (1, 20), (2, 20), (3, 20), (4, 10), (4, -5), (None, 99)]
    traffic_df = traffic(
        spark,
        *((user_id, "2020-03-01", bytes_received) for user_id, bytes_received in usage)
    )
    assert collect_sorted_rows(rank_top_users(traffic_df, places=2)) == [
        (202003, 1, 1, 50, 0.5),
        (202003, 2, 2, 20, 0.2),
        (202003, 3, 2, 20, 0.2),
    ]


def test_peak_hour_ties_resolve_to_earliest_hour(spark):
    traffic_df = traffic(
        spark,
        (1, "2020-03-01 09:59:59", 4, "10.0.0.1"),
        (2, "2020-03-01 09:00:00", 3, " 10.0.0.200"),
        (1, "2020-03-01 10:00:00", 7, "10.0.0.1"),
        (None, "2020-03-01 11:00:00", -9, "10.0.0.1"),
        (3, "2020-03-01 10:00:00", 99, "10.0.0.256"),
    )
    peak_hour = datetime(2020, 3, 1, 9)
    assert collect_sorted_rows(find_subnet_peak_hours(traffic_df)) == [
        (2020, "10.0.0.0/24", 14, peak_hour, 7, 2)
    ]


def test_local_year_uses_utc_offset_at_event_time(spark):
    traffic_df = traffic(
        spark,
        (1, "2013-12-31 20:00:00", 10),
        (1, "2014-12-31 20:59:59", 20),
        (1, "2014-12-31 21:00:00", 30),
    )
    assert collect_sorted_rows(
        build_local_traffic_mart(traffic_df, "Europe/Moscow", [2014, 2015])
    ) == [
        (1, 2014, 2, 1, 20, 10, 15.0),
        (1, 2015, 1, 1, 30, 30, 30.0),
    ]
