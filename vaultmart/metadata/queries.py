"""Metadata-driven jobs that run on a directory of feeds and metadata tables."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from vaultmart.functions.periods import HISTORY_YEARS, LoadDate, get_load_dates
from vaultmart.marts.star import PAYMENT_STAGE
from vaultmart.metadata.run import WAREHOUSE_TABLES, run_warehouse, get_completed_years
from vaultmart.metadata.specs import (
    LAYERS,
    InvalidSpecError,
    collect_ordered_specs,
    build_load_plan,
    read_specs,
)
from vaultmart.plans.counts import (
    compare_counts,
    build_report_spine,
    count_rows,
    snapshot_row_counts,
)
from vaultmart.plans.drills import failing_at
from vaultmart.plans.journal import SCHEDULED_RUN
from vaultmart.sources.delimited import read_late_lines, parse_feed_lines
from vaultmart.sources.feeds import PAYMENT, read_staged
from vaultmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

HISTORY = get_load_dates(HISTORY_YEARS)


def warehouse_load_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the load specs and return the dry-run plan for the 2020 load of schema `dwh`."""
    return build_load_plan(
        read_specs(spark, data_dir), schema="dwh", load_date="2020-01-01 00:00:00"
    )


def warehouse_metadata_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the load specs for all years and report each spec's completed runs and row count."""
    warehouse = Warehouse.scratch(spark)
    specs = read_specs(spark, data_dir)
    _run_until_invalid_spec(
        warehouse, specs, read_staged(spark, data_dir, PAYMENT), *HISTORY
    )
    runs_done = lit(0)
    for spec in collect_ordered_specs(specs):
        year_count = len(get_completed_years(warehouse, spec))
        runs_done = when(col("tbl_id") == spec.tbl_id, year_count).otherwise(runs_done)
    sizes = _get_table_sizes(specs, row_count=count_rows(warehouse, WAREHOUSE_TABLES))
    return sizes.select(
        "tbl_id", "tbl_name", "layer", runs_done.alias("runs_done"), "row_count"
    )


def warehouse_run_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerun the last year with late payments, inject a mart staging load failure, and resume."""
    warehouse = Warehouse.scratch(spark)
    specs = read_specs(spark, data_dir)
    staged = read_staged(spark, data_dir, PAYMENT)
    _run_until_invalid_spec(warehouse, specs, staged, *HISTORY)
    before = snapshot_row_counts(warehouse, WAREHOUSE_TABLES)

    all_payments = staged.unionByName(
        parse_feed_lines(read_late_lines(spark, data_dir), PAYMENT)
    )
    with failing_at(warehouse, PAYMENT_STAGE, midway=True) as failing_warehouse:
        _run_until_invalid_spec(
            failing_warehouse, specs, all_payments, HISTORY[-1], run_id="late_files"
        )
    at_failure = snapshot_row_counts(warehouse, WAREHOUSE_TABLES)
    _run_until_invalid_spec(
        warehouse, specs, all_payments, HISTORY[-1], run_id="late_files"
    )

    final = count_rows(warehouse, WAREHOUSE_TABLES)
    sizes = _get_table_sizes(
        specs, rows_before=before, rows_at_stop=at_failure, rows_final=final
    )
    return sizes.drop("layer")


def _run_until_invalid_spec(
    warehouse: Warehouse,
    specs: DataFrame,
    staged: DataFrame,
    *load_dates: LoadDate,
    run_id: str = SCHEDULED_RUN,
) -> None:
    """Run the warehouse. On an invalid spec, log and stop so the report can still be built."""
    try:
        run_warehouse(warehouse, specs, staged, *load_dates, run_id=run_id)
    except InvalidSpecError as error:
        log.error("the run ended early: %s", error)


def _get_table_sizes(specs: DataFrame, **counts: DataFrame) -> DataFrame:
    tables = build_report_spine(
        specs.sparkSession, table_name=(table.name for table in WAREHOUSE_TABLES)
    )
    return (
        specs.filter(col("layer").isin(*LAYERS))
        .join(
            compare_counts(tables, counts), col("tbl_name") == col("table_name"), "left"
        )
        .select("tbl_id", "tbl_name", "layer", *counts)
        .fillna(0, subset=list(counts))
    )
