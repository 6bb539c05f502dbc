"""Lake jobs. Each reads a directory of feeds and runs in a scratch warehouse."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from vaultmart.functions.periods import HISTORY_YEARS, get_load_dates
from vaultmart.functions.totals import money_total, total
from vaultmart.lake.documents import (
    CURRENT_DOCUMENTS,
    load_current_documents,
    merge_corrections,
)
from vaultmart.lake.late import reload_affected_years, restate_traffic_mart
from vaultmart.lake.run import run_lake, build_typed_load
from vaultmart.lake.tables import LAKE_TABLES, TRAFFIC_MART, TYPED_TABLES
from vaultmart.operators.joins import union_all
from vaultmart.plans.counts import (
    compare_counts,
    build_report_spine,
    count_rows,
    snapshot_row_counts,
)
from vaultmart.plans.drills import failing_at
from vaultmart.plans.loads import LoadedYears, run_load
from vaultmart.session import scratch_folder
from vaultmart.sources.delimited import (
    read_delivered_feeds,
    read_late_lines,
    parse_feed_lines,
    write_feed_files,
)
from vaultmart.sources.feeds import (
    BILLING,
    FEEDS,
    ISSUE,
    PAYMENT,
    TRAFFIC,
    Feed,
    Staging,
    read_staged,
    read_staging,
    read_typed,
)
from vaultmart.sources.tables import YEAR
from vaultmart.sources.warehouse import Warehouse

HISTORY = get_load_dates(HISTORY_YEARS)


def lake_billing_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast and load the raw charges, partitioned by creation year."""
    return _load_typed_table(spark, data_dir, BILLING)


def lake_issue_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the raw support issues and load the closed ones, partitioned by closing year."""
    return _load_typed_table(spark, data_dir, ISSUE)


def lake_payment_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast and load the raw payments, partitioned by payment year."""
    return _load_typed_table(spark, data_dir, PAYMENT)


def lake_traffic_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast and load the raw usage records, partitioned by UTC event year."""
    return _load_typed_table(spark, data_dir, TRAFFIC)


def lake_traffic_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the mart of maximum, minimum and average bytes received per subscriber and year."""
    return _build_lake(spark, read_staging(spark, data_dir, [TRAFFIC])).read(
        TRAFFIC_MART
    )


def lake_yearly_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the lake and return row count, subscriber count and control total per table and year."""
    lake = _build_lake(spark, read_staging(spark, data_dir))
    control_aggs = {
        TYPED_TABLES[BILLING]: money_total("amount"),
        TYPED_TABLES[ISSUE]: count("start_time"),
        TYPED_TABLES[PAYMENT]: money_total("amount"),
        TYPED_TABLES[TRAFFIC]: total("bytes_received"),
        TRAFFIC_MART: total("max_bytes_received"),
    }
    per_user_dfs = (
        lake.read(table)
        .groupBy(YEAR, "user_id")
        .agg(count("*").alias("rows"), control_agg.alias("control"))
        .withColumn("table_name", lit(table.name))
        for table, control_agg in control_aggs.items()
    )
    return (
        union_all([_build_table_year_grid(spark), *per_user_dfs])
        .groupBy("table_name", YEAR)
        .agg(
            total("rows").alias("row_count"),
            count("user_id").alias("user_count"),
            money_total("control").alias("control_total"),
        )
    )


def lake_run_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a backfill before its last mart load, restart it, and report what was reloaded."""
    staging = read_staging(spark, data_dir)
    lake = Warehouse.scratch(spark)
    run_lake(lake, staging, *HISTORY[:-1])
    with failing_at(lake, TRAFFIC_MART) as failing_lake:
        run_lake(failing_lake, staging, *HISTORY)
    counts_at_failure = snapshot_row_counts(lake, LAKE_TABLES)
    loaded_years = run_lake(lake, staging, *HISTORY)
    counts = {
        "rows_at_stop": counts_at_failure,
        "rows_final": count_rows(lake, LAKE_TABLES),
    }
    return compare_counts(_build_table_year_grid(spark), counts).select(
        "*", _is_reloaded(loaded_years)
    )


def lake_late_files_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest late files into a loaded lake and report which tables and years were reloaded."""
    staging = read_staging(spark, data_dir)
    lake = _build_lake(spark, staging)
    counts_before = snapshot_row_counts(lake, LAKE_TABLES)
    lines_df = read_late_lines(spark, data_dir)
    late_staging = {feed: parse_feed_lines(lines_df, feed) for feed in FEEDS}
    loaded_years = reload_affected_years(
        lake, staging, late_staging, "late_files", HISTORY_YEARS
    )
    counts = {"rows_before": counts_before, "rows_after": count_rows(lake, LAKE_TABLES)}
    return compare_counts(_build_table_year_grid(spark), counts).select(
        "*", _is_reloaded(loaded_years)
    )


def traffic_mart_late_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply late-arriving records to the traffic mart and return the restated rows."""
    lake = _build_lake(spark, read_staging(spark, data_dir, [TRAFFIC]))
    late_df = TRAFFIC.typed(
        parse_feed_lines(read_late_lines(spark, data_dir), TRAFFIC), HISTORY_YEARS
    )
    return restate_traffic_mart(lake, late_df, delivery="late_files")


def payment_corrections_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert late-arriving corrected and new payment documents into the current documents table."""
    lake = Warehouse.scratch(spark)
    load_current_documents(lake, read_typed(spark, data_dir, PAYMENT))
    merge_corrections(lake, read_late_lines(spark, data_dir), HISTORY_YEARS)
    return lake.read(CURRENT_DOCUMENTS).drop(CURRENT_DOCUMENTS.partition_by)


def staging_files_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the late lines as text files and read them back as the four staging tables.

    Returns the union of the tables. The issue feed stages its subscriber ID as a string, so
    that column is renamed to `issue_user_id`.
    """
    landing_folder = scratch_folder(spark)
    write_feed_files(read_late_lines(spark, data_dir), landing_folder)
    staging = dict(read_delivered_feeds(landing_folder))
    staging[ISSUE] = staging[ISSUE].withColumnRenamed("user_id", "issue_user_id")
    union_df = union_all(
        df.withColumn("feed", lit(feed.name)) for feed, df in staging.items()
    )
    leading_columns = ["feed", "user_id", "issue_user_id"]
    return union_df.select(
        *leading_columns,
        *(name for name in union_df.columns if name not in leading_columns)
    )


def _load_typed_table(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    lake = Warehouse.scratch(spark)
    run_load(
        lake, build_typed_load(feed, read_staged(spark, data_dir, feed)), HISTORY_YEARS
    )
    return lake.read(TYPED_TABLES[feed])


def _build_lake(spark: SparkSession, staging: Staging) -> Warehouse:
    lake = Warehouse.scratch(spark)
    run_lake(lake, staging, *HISTORY)
    return lake


def _build_table_year_grid(spark: SparkSession) -> DataFrame:
    return build_report_spine(
        spark, table_name=(t.name for t in LAKE_TABLES), period_year=HISTORY_YEARS
    )


def _is_reloaded(loaded_years: LoadedYears) -> Column:
    condition = lit(False)
    for table_name, years in loaded_years.items():
        condition |= (col("table_name") == table_name) & col(YEAR).isin(*years)
    return condition.alias("reloaded")
