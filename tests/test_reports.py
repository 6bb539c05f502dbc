"""Test reports against reference SQL and approximate results against exact values."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import coalesce, col, lit, when

from tests.support import (
    assert_query_matches_sql,
    fetch_duckdb_rows,
    sort_rows,
    collect_sorted_rows,
)
from vaultmart.lake.expected_sql import TYPED_TRAFFIC
from vaultmart.reports import expected_sql, queries
from vaultmart.reports.estimates import find_heavy_hitters
from vaultmart.sources.tables import YEAR

EXPECTED = {
    queries.subscriber_period_balance: expected_sql.RUNNING_BALANCES,
    queries.receivables_aging: expected_sql.OPEN_RECEIVABLES,
    queries.billing_cohort_retention: expected_sql.COHORT_RETENTION,
    queries.tariff_migrations: expected_sql.TARIFF_CHANGES,
    queries.unbilled_usage: expected_sql.UNBILLED_MONTHS,
    queries.traffic_sessions: expected_sql.DEVICE_SESSIONS,
    queries.traffic_top_users: expected_sql.TOP_USERS,
    queries.traffic_subnet_peak_hours: expected_sql.SUBNET_PEAK_HOURS,
    queries.traffic_by_phone_as_of: expected_sql.USAGE_BY_PHONE,
    queries.issue_daily_backlog: expected_sql.DAILY_BACKLOG,
    queries.traffic_during_issues: expected_sql.USAGE_AROUND_ISSUES,
    queries.user_phone_history: expected_sql.PHONE_HISTORY,
    queries.subscriber_identity_groups: expected_sql.IDENTITY_GROUPS,
    queries.debtor_link_distance: expected_sql.DEBTOR_DISTANCES,
}


@pytest.mark.parametrize("query", EXPECTED)
def test_query_matches_reference_sql(spark, data_dirs, query):
    assert_query_matches_sql(spark, query, EXPECTED[query], data_dirs)


def test_approx_distinct_counts_are_within_five_percent(spark, data_dirs):
    exact_counts_sql = f"""
        SELECT period_year, month(event_ts), count(*), count(DISTINCT user_id),
               count(DISTINCT device_id), count(DISTINCT device_ip_addr)
        FROM ({TYPED_TRAFFIC}) GROUP BY ROLLUP (period_year, month(event_ts)) HAVING count(*) > 0
    """
    for data_dir in data_dirs:
        approx_rows = collect_sorted_rows(
            queries.approx_distinct_activity(spark, data_dir).drop("grain")
        )
        exact_rows = sort_rows(fetch_duckdb_rows(data_dir, exact_counts_sql))
        assert [row[:3] for row in approx_rows] == [row[:3] for row in exact_rows]
        for approx_row, exact_row in zip(approx_rows, exact_rows):
            for estimate, count in zip(approx_row[3:], exact_row[3:]):
                assert abs(estimate - count) <= max(0.05 * count, 2)


def test_approx_quantiles_are_within_rank_tolerance(spark, data_dirs):
    monthly_values_sql = f"""
        SELECT strftime(event_ts, '%Y%m')::INT, list(bytes_received ORDER BY bytes_received)
        FROM ({TYPED_TRAFFIC}) WHERE bytes_received IS NOT NULL GROUP BY ALL
    """
    for data_dir in data_dirs:
        values_by_month = dict(fetch_duckdb_rows(data_dir, monthly_values_sql))
        quantile_rows = collect_sorted_rows(
            queries.approx_traffic_quantiles(spark, data_dir)
        )
        assert [row[:2] for row in quantile_rows] == sorted(
            (m, len(values)) for m, values in values_by_month.items()
        )
        for month, count, *estimates in quantile_rows:
            for quantile, estimate in zip([0.5, 0.95, 0.99], estimates):
                left, right = (
                    f(values_by_month[month], estimate)
                    for f in (bisect_left, bisect_right)
                )
                tolerance = 0.002 * count + 1
                assert left < right
                assert left + 1 - tolerance <= quantile * count <= right + tolerance


def assert_heavy_hitters_found(heavy_hitters_df, exact_counts) -> None:
    estimates = {
        (year, user): (estimate, n)
        for year, user, estimate, n in heavy_hitters_df.collect()
    }
    totals = {year: 0 for year, _, _ in exact_counts}
    for year, _, count in exact_counts:
        totals[year] += count
    for year, user, count in exact_counts:
        if (year, user) in estimates:
            estimate, year_records = estimates.pop((year, user))
            assert year_records == totals[year]
            assert count >= 0.001 * totals[year] >= abs(estimate - count)
        else:
            assert count < 0.002 * totals[year]
    assert not estimates


def test_finds_heavy_hitters_in_traffic_feed(spark, data_dirs):
    exact_counts_sql = f"""
        SELECT period_year, user_id, count(*) FROM ({TYPED_TRAFFIC})
        WHERE user_id IS NOT NULL GROUP BY ALL
    """
    for data_dir in data_dirs:
        heavy_hitters_df = queries.approx_heavy_users(spark, data_dir)
        assert_heavy_hitters_found(
            heavy_hitters_df, fetch_duckdb_rows(data_dir, exact_counts_sql)
        )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    frequent_user_id = when(row_id % 3 == 0, row_id % 160).when(
        row_id % 7 == 0, 200 + row_id % 100
    )
    traffic_df = spark.range(120_000, numPartitions=4).select(
        coalesce(frequent_user_id, row_id + 1000).alias("user_id"),
        lit(2020).alias(YEAR),
    )
    exact_counts = traffic_df.groupBy(YEAR, "user_id").count().collect()
    assert_heavy_hitters_found(find_heavy_hitters(traffic_df), exact_counts)
