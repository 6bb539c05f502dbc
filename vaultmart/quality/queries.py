"""Data quality job entry points. Each reads its feeds from a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from vaultmart.functions.periods import HISTORY_YEARS, get_load_dates
from vaultmart.lake.run import run_lake
from vaultmart.lake.tables import LAKE_TABLES, TYPED_TABLES
from vaultmart.marts.star import run_star, build_vault_stages
from vaultmart.metadata.run import WAREHOUSE_TABLES
from vaultmart.operators.joins import union_all
from vaultmart.plans.counts import (
    compare_counts,
    build_report_spine,
    count_rows,
    snapshot_row_counts,
)
from vaultmart.plans.loads import run_stages
from vaultmart.quality.erasure import erase_expired_users
from vaultmart.quality.reconciliation import reconcile_payments
from vaultmart.quality.staging import (
    QUARANTINE_TABLES,
    profile_casts,
    get_rejected_rows,
    profile_duplicates,
)
from vaultmart.session import run_concurrently
from vaultmart.sources.feeds import (
    FEEDS,
    PAYMENT,
    Feed,
    read_staged,
    read_staging,
    read_typed,
)
from vaultmart.sources.warehouse import Warehouse
from vaultmart.vault.payments import PAYMENT_VAULT
from vaultmart.vault.run import run_vault


def staging_cast_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that lenient casts convert to null, per cast column."""
    return union_all(
        profile_casts(feed, read_staged(spark, data_dir, feed)) for feed in FEEDS
    )


def staging_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine staged rows excluded from every yearly load and return them with the reason."""
    lake = Warehouse.scratch(spark)

    def quarantine_rejected_rows(feed: Feed) -> DataFrame:
        table = QUARANTINE_TABLES[feed]
        lake.replace(
            table,
            get_rejected_rows(feed, read_staged(spark, data_dir, feed), HISTORY_YEARS),
        )
        return lake.read(table).select(
            lit(feed.staging_table.name).alias("table_name"),
            col("user_id").cast("string").alias("raw_user_id"),
            col(feed.dated_by).alias("raw_time"),
            "reason",
        )

    return union_all(run_concurrently(spark, quarantine_rejected_rows, FEEDS))


def staging_repeated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the duplicate rows in each typed table by year."""
    return union_all(
        profile_duplicates(read_typed(spark, data_dir, feed)).select(
            lit(table.name).alias("table_name"), "*"
        )
        for feed, table in TYPED_TABLES.items()
    )


def payment_layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load payments into the lake, vault and fact table, then reconcile the lake with the facts."""
    staged_df = read_staged(spark, data_dir, PAYMENT)
    lake = Warehouse.scratch(spark)
    warehouse = Warehouse.scratch(spark)
    run_lake(lake, {PAYMENT: staged_df}, *get_load_dates(HISTORY_YEARS))
    run_stages(warehouse, build_vault_stages(staged_df, PAYMENT_VAULT), HISTORY_YEARS)
    run_star(warehouse, *get_load_dates(HISTORY_YEARS))
    return reconcile_payments(lake, warehouse, HISTORY_YEARS)


def expired_subscriber_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase subscribers last active before 2018, reload a past year, and compare row counts."""
    staging = read_staging(spark, data_dir)
    load_dates = get_load_dates(HISTORY_YEARS)
    lake = Warehouse.scratch(spark)
    warehouse = Warehouse.scratch(spark)
    run_lake(lake, staging, *load_dates)
    run_vault(warehouse, staging[PAYMENT], *load_dates)
    run_star(warehouse, *load_dates)
    stores = {"lake": (lake, LAKE_TABLES), "warehouse": (warehouse, WAREHOUSE_TABLES)}
    counts_before = {
        name: snapshot_row_counts(*store) for name, store in stores.items()
    }

    erase_expired_users(lake, warehouse, before=2018)
    run_lake(lake, staging, "2015-01-01", run_id="after_erasure")
    return union_all(
        compare_counts(
            build_report_spine(spark, table_name=(table.name for table in tables)),
            {
                "rows_before": counts_before[name],
                "rows_after": count_rows(store, tables),
            },
        ).select(lit(name).alias("store"), "*")
        for name, (store, tables) in stores.items()
    )
