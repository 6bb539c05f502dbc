"""Data Vault jobs that each process a directory of feeds in a temporary warehouse."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lit

from vaultmart.functions.periods import HISTORY_YEARS, Years, get_load_dates
from vaultmart.operators.joins import latest_with_ties, union_all
from vaultmart.plans.counts import (
    compare_counts,
    build_report_spine,
    count_rows,
    snapshot_row_counts,
)
from vaultmart.plans.drills import failing_at
from vaultmart.plans.loads import batch_load_year, run_load, run_stages
from vaultmart.sources.delimited import read_late_lines, parse_feed_lines
from vaultmart.sources.feeds import PAYMENT, TRAFFIC, read_staged, read_staging
from vaultmart.sources.warehouse import Warehouse
from vaultmart.vault.audit import count_orphans
from vaultmart.vault.feeds import (
    ADDRESS_SATELLITE,
    USER_DEVICE_LINK,
    build_all_feeds_user_load,
    run_traffic_vault,
)
from vaultmart.vault.keys import with_business_keys, with_link_keys
from vaultmart.vault.loads import build_append_stages
from vaultmart.vault.model import (
    LOAD_DATE,
    RECORD_SOURCE,
    ComparisonScope,
    Hub,
    Link,
    Satellite,
    Vault,
)
from vaultmart.vault.payments import (
    LINK_COLUMNS,
    PAYMENT_COLUMNS,
    PAYMENT_LINK,
    PAYMENT_SATELLITE,
    PAYMENT_VAULT,
    USER_HUB,
    USER_SATELLITE,
    VAULT_YEARS,
)
from vaultmart.vault.run import (
    VAULT_TABLES,
    build_direct_hashed_load,
    run_vault,
    run_vault_at,
)
from vaultmart.vault.satellites import get_latest_as_of, deduplicate_satellite
from vaultmart.vault.strict import (
    RAW_PAYMENTS,
    MalformedDatesError,
    build_raw_payment_load,
    count_rejected_dates,
)

HUBS = PAYMENT_VAULT.hubs
PHONE_VAULT = PAYMENT_VAULT.only(USER_HUB, USER_SATELLITE)
PHONE_VERSION_COLUMNS = ("user_id", "phone", "effective_date", LOAD_DATE)


def vault_payment_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged payments unchanged for each year, then reload the middle year."""
    warehouse = Warehouse.scratch(spark)
    stages = [[build_raw_payment_load(read_staged(spark, data_dir, PAYMENT))]]
    run_stages(warehouse, stages, VAULT_YEARS)
    run_stages(warehouse, stages, [VAULT_YEARS[1]], run_id="reload")
    return warehouse.read(RAW_PAYMENTS)


def vault_strict_date_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the payment reload with quarantine disabled and return dates that fail validation."""
    staged_df = read_staged(spark, data_dir, PAYMENT)
    try:
        run_load(
            Warehouse.scratch(spark),
            build_raw_payment_load(staged_df, set_aside=False),
            VAULT_YEARS,
        )
    except MalformedDatesError as error:
        return error.refused
    return count_rejected_dates(staged_df)


def vault_payment_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the cleaned payments with their hash keys, hashdiffs and load date."""
    warehouse = _create_hashed_payment_warehouse(spark, data_dir, PAYMENT_VAULT)
    return warehouse.read(PAYMENT_VAULT.hashed_table).select(
        *LINK_COLUMNS,
        "pay_doc_num",
        "phone",
        "pay_date",
        "amount",
        *PAYMENT_VAULT.hashes,
        "effective_date",
        RECORD_SOURCE,
        LOAD_DATE,
    )


def vault_hubs_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each year's new business keys to the four hubs and return the union of the hubs."""
    warehouse = _create_incremental_warehouse(spark, data_dir, *HUBS)
    return union_all(
        warehouse.read(hub.table).select(
            lit(hub.name).alias("hub_name"),
            col(hub.hash_key).alias("hash_key"),
            col(hub.business_key).cast("string").alias("business_key"),
            LOAD_DATE,
            RECORD_SOURCE,
        )
        for hub in HUBS
    )


def vault_link_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each year's new key combinations to the payment link and look up business keys."""
    warehouse = _create_incremental_warehouse(
        spark, data_dir, PAYMENT_LINK, parents=HUBS
    )
    link_df = with_business_keys(warehouse, warehouse.read(PAYMENT_LINK.table), HUBS)
    hash_keys = [PAYMENT_LINK.hash_key, *(hub.hash_key for hub in HUBS)]
    return link_df.select(*hash_keys, *LINK_COLUMNS, LOAD_DATE, RECORD_SOURCE)


def vault_user_satellite_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load subscriber phone history, comparing the full payment history on every run."""
    warehouse = _create_incremental_warehouse(
        spark, data_dir, USER_SATELLITE, parents=[USER_HUB]
    )
    satellite_df = with_business_keys(
        warehouse, warehouse.read(USER_SATELLITE.table), [USER_HUB]
    )
    return satellite_df.select(
        *USER_SATELLITE.version_key, *PHONE_VERSION_COLUMNS, RECORD_SOURCE
    )


def vault_payment_satellite_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each payment link's documents, comparing the full payment history on every run."""
    parents = [*HUBS, PAYMENT_LINK]
    warehouse = _create_incremental_warehouse(
        spark, data_dir, PAYMENT_SATELLITE, parents=parents
    )
    satellite_df = with_link_keys(
        warehouse, warehouse.read(PAYMENT_SATELLITE.table), PAYMENT_LINK
    )
    return satellite_df.select(
        *PAYMENT_SATELLITE.version_key,
        *PAYMENT_COLUMNS,
        "effective_date",
        LOAD_DATE,
        RECORD_SOURCE,
    )


def vault_yearly_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the full vault year by year and report each table's row count and growth per run."""
    warehouse = Warehouse.scratch(spark)
    staged_df = read_staged(spark, data_dir, PAYMENT)
    snapshots = []
    for load_date in get_load_dates(VAULT_YEARS):
        run_vault(warehouse, staged_df, load_date)
        counts_df = snapshot_row_counts(warehouse, VAULT_TABLES)
        snapshots.append(counts_df.withColumn("run_year", lit(load_date.year)))
    spine_df = build_report_spine(
        spark, run_year=VAULT_YEARS, table_name=(t.name for t in VAULT_TABLES)
    )
    run_window = Window.partitionBy("table_name").orderBy("run_year")
    rows_added = col("row_count") - lag("row_count", default=0).over(run_window)
    return compare_counts(spine_df, {"row_count": union_all(snapshots)}).withColumn(
        "rows_added", rows_added
    )


def vault_run_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject a failure at the final run's last table, rerun twice and compare row counts."""
    warehouse = Warehouse.scratch(spark)
    staged_df = read_staged(spark, data_dir, PAYMENT)
    *earlier_dates, last_date = get_load_dates(VAULT_YEARS)
    run_vault(warehouse, staged_df, *earlier_dates)
    with failing_at(warehouse, PAYMENT_SATELLITE.table) as failing_warehouse:
        run_vault(failing_warehouse, staged_df, last_date)
    counts_at_failure_df = snapshot_row_counts(warehouse, VAULT_TABLES)
    run_vault(warehouse, staged_df, last_date)
    run_vault(warehouse, staged_df, last_date)
    counts = {
        "rows_at_stop": counts_at_failure_df,
        "rows_final": count_rows(warehouse, VAULT_TABLES),
    }
    return compare_counts(
        build_report_spine(spark, table_name=(t.name for t in VAULT_TABLES)), counts
    )


def vault_unscheduled_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load late-arriving payments on the evening of 31 December and count rows by load date.

    For satellites, `latest_rows` counts the rows that are the latest versions for their key.
    """
    warehouse = Warehouse.scratch(spark)
    staged_df = read_staged(spark, data_dir, PAYMENT)
    run_vault(warehouse, staged_df, *get_load_dates(VAULT_YEARS))
    all_payments_df = staged_df.unionByName(
        parse_feed_lines(read_late_lines(spark, data_dir), PAYMENT)
    )
    run_vault_at(warehouse, all_payments_df, "2020-12-31T18:30:00+03:00")

    def flag_rows(
        table_name: str, df: DataFrame, stored_flag: int, latest_flag: int | None
    ) -> DataFrame:
        columns = {
            "table_name": lit(table_name),
            "stored": lit(stored_flag),
            "latest": lit(latest_flag),
        }
        return df.select(LOAD_DATE).withColumns(columns)

    parents = {
        satellite.name: satellite.parent for satellite in PAYMENT_VAULT.satellites
    }
    flagged_dfs = []
    for table in (table for table in VAULT_TABLES if LOAD_DATE in table.columns):
        table_df = warehouse.read(table)
        parent = parents.get(table.name)
        flagged_dfs.append(flag_rows(table.name, table_df, 1, 0 if parent else None))
        if parent:
            latest_df = latest_with_ties(table_df, [parent.hash_key], LOAD_DATE)
            flagged_dfs.append(flag_rows(table.name, latest_df, 0, 1))
    grouped = union_all(flagged_dfs).groupBy("table_name", LOAD_DATE)
    return grouped.agg(
        F.sum("stored").alias("row_count"), F.sum("latest").alias("latest_rows")
    )


def vault_missed_year_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the user satellite's middle year last and return the rows each run appended."""
    warehouse = Warehouse.scratch(spark)
    hashed_load = build_direct_hashed_load(
        read_staged(spark, data_dir, PAYMENT), PHONE_VAULT
    )
    first_year, missed_year, last_year = VAULT_YEARS
    for year in (first_year, last_year, missed_year):
        run_stages(
            warehouse, [[hashed_load], *build_append_stages(PHONE_VAULT)], [year]
        )
    satellite_df = with_business_keys(
        warehouse, warehouse.read_batches(USER_SATELLITE.table), [USER_HUB]
    )
    return satellite_df.select(
        batch_load_year().alias("run_year"), *PHONE_VERSION_COLUMNS
    )


def vault_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned records in a vault whose hubs are missing the last year's load."""
    warehouse = _create_hashed_payment_warehouse(spark, data_dir, PAYMENT_VAULT)
    run_stages(warehouse, build_append_stages(PAYMENT_VAULT, *HUBS), VAULT_YEARS[:-1])
    child_stages = build_append_stages(
        PAYMENT_VAULT, PAYMENT_LINK, *PAYMENT_VAULT.satellites
    )
    run_stages(warehouse, child_stages, VAULT_YEARS)
    return count_orphans(warehouse, PAYMENT_VAULT)


def satellite_batch_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load phone history, comparing only each year's batch of payments to avoid duplicates."""
    satellite = replace(USER_SATELLITE, compares=ComparisonScope.BATCH)
    warehouse = _create_backfilled_warehouse(
        spark, data_dir, PAYMENT_VAULT.only(USER_HUB, satellite), HISTORY_YEARS
    )
    satellite_df = with_business_keys(
        warehouse, warehouse.read(satellite.table), [USER_HUB]
    )
    return satellite_df.select(*PHONE_VERSION_COLUMNS)


def satellite_latest_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subscriber's latest phone versions as of every load date, including ties."""
    warehouse = _create_backfilled_warehouse(spark, data_dir, PHONE_VAULT)
    latest_df = get_latest_as_of(
        USER_SATELLITE, warehouse.read(USER_SATELLITE.table), VAULT_YEARS
    )
    satellite_df = with_business_keys(warehouse, latest_df, [USER_HUB])
    return satellite_df.select("as_of", *PHONE_VERSION_COLUMNS, "copies")


def satellite_replay_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the duplicates that full-history runs left in the user satellite."""
    warehouse = _create_backfilled_warehouse(spark, data_dir, PHONE_VAULT)
    deduplicated_df = with_business_keys(
        warehouse, deduplicate_satellite(warehouse, USER_SATELLITE), [USER_HUB]
    )
    return deduplicated_df.select(*PHONE_VERSION_COLUMNS, "copies_removed")


def hub_user_all_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the user hub from all four feeds: backfill earlier years, then load the last year."""
    warehouse = Warehouse.scratch(spark)
    load = build_all_feeds_user_load(read_staging(spark, data_dir))
    run_load(warehouse, load, HISTORY_YEARS[:-1])
    run_load(warehouse, load, HISTORY_YEARS[-1:])
    hub_df = warehouse.read(USER_HUB.table).withColumnRenamed(
        USER_HUB.business_key, "user_id"
    )
    return hub_df.select(USER_HUB.hash_key, "user_id", LOAD_DATE, RECORD_SOURCE)


def vault_traffic_extension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the IP address history of each subscriber's devices."""
    warehouse = Warehouse.scratch(spark)
    run_traffic_vault(
        warehouse, read_staged(spark, data_dir, TRAFFIC), *get_load_dates(HISTORY_YEARS)
    )
    satellite_df = with_link_keys(
        warehouse, warehouse.read(ADDRESS_SATELLITE.table), USER_DEVICE_LINK
    )
    return satellite_df.select(
        "user_id", "device_id", "device_ip_addr", LOAD_DATE, "link_load_date"
    )


def _create_hashed_payment_warehouse(
    spark: SparkSession, data_dir: str, vault: Vault, years: Years = VAULT_YEARS
) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    run_load(
        warehouse,
        build_direct_hashed_load(read_staged(spark, data_dir, PAYMENT), vault),
        years,
    )
    return warehouse


def _create_backfilled_warehouse(
    spark: SparkSession, data_dir: str, vault: Vault, years: Years = VAULT_YEARS
) -> Warehouse:
    warehouse = _create_hashed_payment_warehouse(spark, data_dir, vault, years)
    run_stages(warehouse, build_append_stages(vault), years)
    return warehouse


def _create_incremental_warehouse(
    spark: SparkSession,
    data_dir: str,
    *targets: Hub | Link | Satellite,
    parents: Sequence[Hub | Link] = (),
) -> Warehouse:
    """Backfill `parents`, needed only to resolve hash keys, then load `targets` year by year."""
    vault = PAYMENT_VAULT.only(*parents, *targets)
    warehouse = _create_hashed_payment_warehouse(spark, data_dir, vault)
    if parents:
        run_stages(warehouse, build_append_stages(vault, *parents), VAULT_YEARS)
    for year in VAULT_YEARS:
        run_stages(warehouse, build_append_stages(vault, *targets), [year])
    return warehouse
