"""Data mart jobs. Each job reads its source feeds from a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from vaultmart.functions.periods import HISTORY_YEARS, get_load_dates
from vaultmart.marts import summaries
from vaultmart.marts.star import (
    DIMENSION_LOADS,
    DIMENSIONS,
    FIRST_YEAR,
    PAYMENT_STAGE,
    STAGE_LOAD,
    read_denormalized_facts,
    run_star,
    build_vault_stages,
)
from vaultmart.operators.joins import union_all
from vaultmart.plans.loads import run_load, run_stages
from vaultmart.sources.feeds import (
    BILLING,
    FEEDS,
    ISSUE,
    PAYMENT,
    TRAFFIC,
    read_staged,
    read_typed,
)
from vaultmart.sources.warehouse import Warehouse

OPERATOR_ZONE = "Europe/Moscow"


def mart_payment_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the stored payment link, its hubs and its satellite into distinct payments."""
    warehouse = _load_vault(spark, data_dir)
    run_load(warehouse, STAGE_LOAD, HISTORY_YEARS)
    return warehouse.read(PAYMENT_STAGE)


def mart_dimensions_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the four dimensions, load the latest year incrementally, and return their union."""
    warehouse = _load_vault(spark, data_dir)
    run_load(warehouse, STAGE_LOAD, HISTORY_YEARS)
    run_stages(warehouse, [DIMENSION_LOADS], HISTORY_YEARS[:-1])
    run_stages(warehouse, [DIMENSION_LOADS], HISTORY_YEARS[-1:])
    return union_all(
        warehouse.read(dim.table).select(
            lit(dim.table.name).alias("dim_name"),
            col(dim.id_column).alias("member_id"),
            col(dim.column).cast("string").alias("member_key"),
            FIRST_YEAR,
        )
        for dim in DIMENSIONS
    )


def mart_payment_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema and return the facts denormalized with their dimension values."""
    warehouse = _load_vault(spark, data_dir)
    run_star(warehouse, *get_load_dates(HISTORY_YEARS))
    return read_denormalized_facts(warehouse)


def mart_billing_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue and revenue per subscriber by year, service and tariff, with subtotals."""
    return summaries.build_billing_rollup(read_typed(spark, data_dir, BILLING))


def mart_issue_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report closed support issue counts and resolution times by year and service."""
    return summaries.summarize_issue_resolution(read_typed(spark, data_dir, ISSUE))


def traffic_mart_local_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the traffic mart in the operator's time zone, applying historical UTC offsets."""
    traffic = TRAFFIC.typed(read_staged(spark, data_dir, TRAFFIC), years=None)
    return summaries.build_local_traffic_mart(traffic, OPERATOR_ZONE, HISTORY_YEARS)


def subscriber_year_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one row per subscriber and year with billing, payment, issue and usage metrics."""
    warehouse = Warehouse.scratch(spark)
    profile = summaries.build_subscriber_profile(
        {f: read_typed(spark, data_dir, f) for f in FEEDS}
    )
    warehouse.replace(summaries.SUBSCRIBER_PROFILE, profile, HISTORY_YEARS)
    return warehouse.read(summaries.SUBSCRIBER_PROFILE).select(*profile.columns)


def user_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return year-end snapshots of each subscriber's phone number and latest activity per feed."""
    typed_feeds = {feed: read_typed(spark, data_dir, feed) for feed in FEEDS}
    return summaries.build_year_end_snapshots(typed_feeds, HISTORY_YEARS[-1])


def _load_vault(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    run_stages(
        warehouse,
        build_vault_stages(read_staged(spark, data_dir, PAYMENT)),
        HISTORY_YEARS,
    )
    return warehouse
