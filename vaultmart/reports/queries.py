"""Report entry points. Each reads its feeds from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from vaultmart.functions.periods import FIRST_DAY, HISTORY_YEARS, LAST_DAY
from vaultmart.reports import estimates, identity, money, support, usage
from vaultmart.sources.feeds import (
    BILLING,
    ISSUE,
    PAYMENT,
    TRAFFIC,
    read_staged,
    read_typed,
)
from vaultmart.sources.warehouse import Warehouse

LAST_PERIOD = LAST_DAY.year * 100 + LAST_DAY.month


def subscriber_period_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return charges, payments and the running balance per subscriber and billing month."""
    return money.with_running_balance(_read_period_totals(spark, data_dir))


def receivables_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subscriber's open receivables and their age as of the last billing period."""
    return money.compute_open_receivables(
        _read_period_totals(spark, data_dir), LAST_PERIOD
    )


def billing_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for subscriber cohorts defined by first billing month."""
    return money.compute_cohort_retention(read_typed(spark, data_dir, BILLING))


def tariff_migrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count subscriber tariff changes by service and year."""
    return money.count_tariff_changes(read_typed(spark, data_dir, BILLING))


def unbilled_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect revenue leakage: months in which a subscriber had traffic but no charge."""
    traffic_df = read_typed(spark, data_dir, TRAFFIC)
    return money.find_unbilled_months(traffic_df, read_typed(spark, data_dir, BILLING))


def traffic_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each device's usage records into sessions, split at inactivity gaps over 30 minutes."""
    return usage.build_device_sessions(read_typed(spark, data_dir, TRAFFIC))


def traffic_top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each month's top ten subscribers by received bytes, including ties."""
    return usage.rank_top_users(read_typed(spark, data_dir, TRAFFIC))


def traffic_subnet_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the peak hour per IPv4 subnet and year, for capacity planning."""
    return usage.find_subnet_peak_hours(read_typed(spark, data_dir, TRAFFIC))


def traffic_by_phone_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate usage by the subscriber's phone number as of each record's event time."""
    traffic_df = read_typed(spark, data_dir, TRAFFIC)
    return usage.aggregate_usage_by_phone(
        traffic_df, user_phone_history(spark, data_dir)
    )


def issue_daily_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count opened, closed and open issues per day and service, including unresolved issues."""
    issues_df = ISSUE.typed(read_staged(spark, data_dir, ISSUE), years=None)
    return support.compute_daily_backlog(issues_df, FIRST_DAY, LAST_DAY)


def traffic_during_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a subscriber's traffic during each issue with the preceding equal-length interval."""
    issues_df = read_typed(spark, data_dir, ISSUE)
    return support.compare_usage_around_issues(
        issues_df, read_typed(spark, data_dir, TRAFFIC)
    )


def user_phone_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build phone number validity intervals per subscriber from payments."""
    return identity.build_phone_history(read_typed(spark, data_dir, PAYMENT))


def subscriber_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group subscribers connected transitively by shared accounts, phones or devices."""
    return identity.find_identity_groups(_read_identifiers(spark, data_dir))


def debtor_link_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each subscriber's hops to the nearest debtor via shared accounts, phones or devices."""
    debtors_df = money.find_debtors(_read_period_totals(spark, data_dir))
    return identity.compute_debtor_distances(
        _read_identifiers(spark, data_dir), debtors_df
    )


def approx_distinct_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct subscribers, devices and IP addresses from stored monthly sketches."""
    warehouse = Warehouse.scratch(spark)
    sketches_df = estimates.build_monthly_sketches(read_typed(spark, data_dir, TRAFFIC))
    warehouse.replace(estimates.MONTHLY_SKETCHES, sketches_df, HISTORY_YEARS)
    return estimates.estimate_distinct_activity(
        warehouse.read(estimates.MONTHLY_SKETCHES)
    )


def approx_traffic_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 95th and 99th percentile of received bytes per month."""
    return estimates.estimate_monthly_quantiles(read_typed(spark, data_dir, TRAFFIC))


def approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the subscribers who produce a large share of each year's usage records."""
    return estimates.find_heavy_hitters(read_typed(spark, data_dir, TRAFFIC))


def _read_period_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    charges_df = read_typed(spark, data_dir, BILLING)
    return money.compute_period_totals(charges_df, read_typed(spark, data_dir, PAYMENT))


def _read_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    payments_df = read_staged(spark, data_dir, PAYMENT)
    return identity.extract_identifiers(
        payments_df, read_staged(spark, data_dir, TRAFFIC)
    )
