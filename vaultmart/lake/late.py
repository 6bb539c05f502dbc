"""Handle late-arriving records for years that are already loaded."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, lit

from vaultmart.functions.periods import Years, get_load_dates
from vaultmart.lake.run import run_lake
from vaultmart.lake.tables import (
    LATE_TABLES,
    TRAFFIC_MART,
    TYPED_TABLES,
    build_traffic_mart,
)
from vaultmart.operators.joins import MAX_BROADCAST_ROWS, join_on
from vaultmart.operators.rewrites import get_partition_values, upsert
from vaultmart.plans.erased import exclude_erased
from vaultmart.plans.loads import LoadedYears
from vaultmart.session import checkpointed, run_concurrently
from vaultmart.sources.feeds import TRAFFIC, Feed, Staging
from vaultmart.sources.tables import YEAR, OverwriteScope, Table
from vaultmart.sources.warehouse import Warehouse

STATISTICS = ("max", "min", "avg")


def reload_affected_years(
    warehouse: Warehouse,
    staging: Staging,
    late_staging: Staging,
    delivery: str,
    years: Years | None = None,
) -> LoadedYears:
    """Store late staged rows as batch `delivery` and reload only the affected years.

    Subsequent loads of those years also include these rows. If `years` is given, other years
    are not reloaded by this call. Retrying a delivery resumes it without repeating work.
    """

    def reload_feed(feed: Feed) -> LoadedYears:
        _append_late_rows(warehouse, feed, feed.loadable(late_staging[feed]), delivery)
        affected_years = _get_batch_years(warehouse, LATE_TABLES[feed], delivery)
        load_dates = get_load_dates(
            affected_years if years is None else affected_years & set(years)
        )
        return run_lake(
            warehouse, {feed: staging[feed]}, *load_dates, run_id=f"late_{delivery}"
        )

    feed_results = run_concurrently(warehouse.spark, reload_feed, late_staging)
    return {
        table_name: reloaded_years
        for result in feed_results
        for table_name, reloaded_years in result.items()
    }


def append_delivery(
    warehouse: Warehouse, feed: Feed, typed_df: DataFrame, delivery: str
) -> None:
    """Append late typed rows to the lake immediately and retain them for future reloads.

    Idempotent: retries do not duplicate rows, even if their year is reloaded between attempts.
    """
    typed_table = TYPED_TABLES[feed]
    late_table = LATE_TABLES[feed]
    reloaded_years = _get_batch_years(
        warehouse, late_table, delivery
    ) - _get_batch_years(warehouse, typed_table, delivery)
    append_df = exclude_erased(
        warehouse, typed_df.filter(~col(YEAR).isin(*reloaded_years))
    )
    warehouse.append(typed_table, append_df.hint("rebalance", YEAR), delivery)
    _append_late_rows(warehouse, feed, typed_df, delivery)


def restate_traffic_mart(
    warehouse: Warehouse, late_df: DataFrame, delivery: str
) -> DataFrame:
    """Append late typed usage records to the lake and upsert the affected mart rows.

    Returns each restated row with its old and new values. An average cannot be updated from the
    mart alone, so values are recomputed from the stored records of the affected years. Records
    are stored as batch `delivery`, so retrying a delivery does not duplicate them.
    """
    keys = ["user_id", YEAR]
    append_delivery(warehouse, TRAFFIC, late_df, delivery)
    late_counts_df = checkpointed(
        late_df.groupBy(*keys).agg(count("*").alias("late_rows"))
    )
    affected_years = get_partition_values(late_counts_df, YEAR)

    old_mart_df = warehouse.read(TRAFFIC_MART, affected_years).select(
        *keys, lit(True).alias("was_stored"), *_alias_statistics("old")
    )
    traffic_df = warehouse.read(TYPED_TABLES[TRAFFIC], affected_years)
    # Broadcast a small key set to filter at the scan. With many keys, aggregating first shuffles less.
    if late_counts_df.count() <= MAX_BROADCAST_ROWS:
        traffic_df = join_on(traffic_df, broadcast(late_counts_df), keys, "left_semi")
    new_mart_df = build_traffic_mart(traffic_df)
    restated_df = checkpointed(
        join_on(join_on(new_mart_df, late_counts_df, keys), old_mart_df, keys, "left")
    )
    upsert(warehouse, TRAFFIC_MART, restated_df, keys)
    return restated_df.select(
        "user_id",
        "event_year",
        "late_rows",
        col("was_stored").isNull().alias("is_new"),
        *(f"old_{stat}" for stat in STATISTICS),
        *_alias_statistics("new"),
    )


def _append_late_rows(
    warehouse: Warehouse, feed: Feed, typed_df: DataFrame, delivery: str
) -> None:
    append_df = exclude_erased(warehouse, typed_df).hint("rebalance", YEAR)
    warehouse.append(LATE_TABLES[feed], append_df, delivery)


def _get_batch_years(warehouse: Warehouse, table: Table, batch: str) -> set[int]:
    return {
        int(part.value)
        for part in warehouse.parts(table, OverwriteScope(batches=[batch]))
    }


def _alias_statistics(prefix: str) -> list:
    return [
        col(f"{stat}_bytes_received").alias(f"{prefix}_{stat}") for stat in STATISTICS
    ]
