"""Streaming sinks for warehouse tables.

On restart, Spark replays the last micro-batch with the same rows and batch ID. These sinks are
idempotent: an append overwrites its own batch, and an upsert writes full values rather than deltas.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from vaultmart.operators.joins import join_on, filter_by_batch_keys
from vaultmart.operators.rewrites import append_version, get_partition_values
from vaultmart.sources.tables import BATCH, Table
from vaultmart.sources.warehouse import Warehouse

DAY = "event_day"


def build_batch_writer(
    stream_df: DataFrame,
    warehouse: Warehouse,
    stream_name: str,
    write_batch: Callable[[DataFrame, str], None],
) -> DataStreamWriter:
    """Pass each micro-batch to `write_batch` with a deterministic name for exactly-once appends.

    The checkpoint is stored alongside the target tables, since neither is usable without the other.
    """
    checkpoint_dir = warehouse.folder / "_streams" / stream_name
    writer = stream_df.writeStream.option("checkpointLocation", checkpoint_dir.path)
    return writer.foreachBatch(
        lambda batch_df, batch_id: write_batch(batch_df, f"{stream_name}_{batch_id}")
    )


def build_upsert_writer(
    aggregated_df: DataFrame, warehouse: Warehouse, table: Table
) -> DataStreamWriter:
    """Sync `table` with a streaming aggregation by upserting each micro-batch's updated groups."""

    def write_batch(updates_df: DataFrame, batch_name: str) -> None:
        append_version(warehouse, table, updates_df)

    return build_batch_writer(
        aggregated_df, warehouse, table.name, write_batch
    ).outputMode("update")


def append_deduplicated(
    warehouse: Warehouse, table: Table, incoming_df: DataFrame, batch_name: str
) -> None:
    """Append a cached batch of distinct rows, skipping any that other batches wrote to `table`.

    Rows are clustered by `DAY` so that later lookups can skip the files of other days.
    """
    columns = list(table.columns)
    existing_df = read_affected_days(warehouse, table, incoming_df).filter(
        col(BATCH) != batch_name
    )
    new_rows_df = join_on(
        incoming_df,
        filter_by_batch_keys(existing_df, incoming_df, columns),
        columns,
        "left_anti",
    )
    warehouse.append(table, new_rows_df.hint("rebalance", DAY), batch_name)


def read_affected_days(
    warehouse: Warehouse, table: Table, incoming_df: DataFrame
) -> DataFrame:
    """Read a year-partitioned table, filtered to the days present in `incoming_df`."""
    days = get_partition_values(incoming_df, DAY)
    date_literals = ", ".join(f"DATE '{day}'" for day in days) or "NULL"
    return warehouse.read_batches(table, {day.year for day in days}).filter(
        f"{DAY} IN ({date_literals})"
    )
