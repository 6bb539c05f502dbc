"""Test physical plan properties that results and timings on small datasets cannot reveal."""

import re

import pytest

from tests.support import physical_plan, settings
from vaultmart.lake.run import run_lake
from vaultmart.lake.tables import TYPED_TABLES, build_traffic_mart
from vaultmart.marts import queries as marts
from vaultmart.operators.joins import filter_by_batch_keys
from vaultmart.quality import queries as quality
from vaultmart.reports import queries as reports
from vaultmart.reports.money import filter_valid_user_months
from vaultmart.session import cached
from vaultmart.sources.delimited import read_late_lines, parse_feed_lines
from vaultmart.sources.feeds import BILLING, FEEDS, TRAFFIC, read_staged, read_staging
from vaultmart.streaming.payments import DISTINCT_PAYMENTS
from vaultmart.streaming.sinks import DAY, read_affected_days
from vaultmart.streaming.traffic import USER_HOURS
from vaultmart.vault.payments import (
    PAYMENT_SATELLITE,
    PAYMENT_VAULT,
    USER_HUB,
    USER_SATELLITE,
)
from vaultmart.vault.satellites import get_changed_rows, get_backfill_rows

REPORTS = [
    marts.mart_billing_rollup,
    marts.mart_issue_resolution,
    marts.traffic_mart_local_time,
    marts.user_point_in_time,
    quality.staging_repeated_rows,
    reports.subscriber_period_balance,
    reports.receivables_aging,
    reports.billing_cohort_retention,
    reports.tariff_migrations,
    reports.unbilled_usage,
    reports.traffic_sessions,
    reports.traffic_top_users,
    reports.traffic_subnet_peak_hours,
    reports.traffic_by_phone_as_of,
    reports.issue_daily_backlog,
    reports.traffic_during_issues,
    reports.user_phone_history,
    reports.approx_traffic_quantiles,
    reports.approx_heavy_users,
]


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_casting_avoids_shuffle_and_pushes_down_year_filter(spark, sample_dir, feed):
    plan = physical_plan(feed.typed(read_staged(spark, sample_dir, feed), [2019]))
    assert "Exchange" not in plan
    assert re.search(rf"PushedFilters: .*GreaterThanOrEqual\({feed.dated_by},", plan)


def test_filters_do_not_duplicate_parse_and_cast_expressions(spark, sample_dir):
    parsed_df = parse_feed_lines(read_late_lines(spark, sample_dir), BILLING)
    plan = physical_plan(filter_valid_user_months(BILLING.typed(parsed_df)))
    for expression in ("split(raw_line", "RLIKE(replace(", "as timestamp_ntz"):
        assert plan.count(expression) == 1, expression


def test_traffic_mart_prunes_columns_and_partitions(spark, warehouse, dirty_dir):
    run_lake(
        warehouse, read_staging(spark, dirty_dir, [TRAFFIC]), "2019-01-01", "2020-01-01"
    )
    plan = physical_plan(
        build_traffic_mart(warehouse.read(TYPED_TABLES[TRAFFIC], [2019]))
    )
    assert re.search(r"PartitionFilters: .*period_year#\d+ = 2019", plan)
    assert "ReadSchema: struct<user_id:bigint,bytes_received:int>" in plan


@pytest.mark.parametrize(("users", "broadcasts"), [(10, True), (100_000, False)])
def test_batch_is_broadcast_only_when_measured_size_is_small(spark, users, broadcasts):
    existing_df = spark.range(10**9)
    with cached(spark.range(10**6).where(f"id < {users}")) as batch_df:
        batch_df.count()
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
            plan = physical_plan(filter_by_batch_keys(existing_df, batch_df, ["id"]))
    assert ("BroadcastHashJoin" in plan) == broadcasts


@pytest.mark.parametrize("report", REPORTS)
def test_reports_avoid_forced_broadcasts_single_partitions_and_python_udfs(
    spark, sample_dir, report
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = physical_plan(report(spark, sample_dir))
    assert not re.findall(
        "Broadcast|Cartesian|SinglePartition|EvalPython|InPandas", plan
    )


@pytest.mark.parametrize(
    "report",
    [report for report in REPORTS if report is not quality.staging_repeated_rows],
)
def test_reports_except_duplicate_profile_prune_issue_description(
    spark, sample_dir, report
):
    assert not re.findall(
        "ReadSchema: .*description", physical_plan(report(spark, sample_dir))
    )


@pytest.mark.parametrize("backfill", [False, True])
def test_satellite_load_splits_skewed_partitions(spark, backfill):
    payments = spark.range(60_000, numPartitions=12).selectExpr(
        "if(id % 3 = 0, 0, id) AS user_id",
        "'+1' AS phone",
        "timestamp_ntz'2019-01-01' + make_dt_interval(0, 0, 0, id) AS effective_date",
        "int(2019 + id % 2) AS period_year",
    )
    hashed = PAYMENT_VAULT.only(USER_HUB, USER_SATELLITE).hashed(payments)
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "40k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "40k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with settings(spark, skew_join_conf):
        if backfill:
            changes_df = get_backfill_rows(USER_SATELLITE, hashed, [2019, 2020])
        else:
            changes_df = get_changed_rows(
                USER_SATELLITE, hashed, hashed.where("period_year = 2019")
            )
        changes_df.collect()
        assert "skew=true" in physical_plan(changes_df)


@pytest.mark.parametrize(
    ("satellite", "shuffles"), [(PAYMENT_SATELLITE, 3), (USER_SATELLITE, 5)]
)
def test_satellite_load_scans_existing_rows_once(spark, warehouse, satellite, shuffles):
    source_df = warehouse.read(PAYMENT_VAULT.hashed_table)
    existing_df = warehouse.read(satellite.table)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = physical_plan(get_changed_rows(satellite, source_df, existing_df))
    assert len(re.findall(rf"\d\) Scan parquet \S*{satellite.name}", plan)) == 1
    assert plan.count("hashpartitioning(") <= shuffles


@pytest.mark.parametrize(
    "table", [DISTINCT_PAYMENTS, USER_HOURS], ids=lambda table: table.name
)
def test_single_day_batch_prunes_partitions_and_pushes_down_day_filter(
    spark, warehouse, table
):
    batch_df = spark.sql(f"SELECT DATE '2019-05-01' AS {DAY}")
    plan = physical_plan(read_affected_days(warehouse, table, batch_df))
    assert re.search(r"PartitionFilters: .*period_year#\d+ = 2019", plan)
    assert re.search(rf"PushedFilters: .*EqualTo\({DAY},2019-05-01\)", plan)
