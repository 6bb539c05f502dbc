"""In-place upserts, deletes and compaction for plain Parquet tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from vaultmart.functions.hashing import pack_hashes, unpack_hashes
from vaultmart.operators.joins import broadcast_if_small, join_on
from vaultmart.session import cached
from vaultmart.sources.tables import BASE_BATCH, BATCH, OverwriteScope, Table
from vaultmart.sources.warehouse import Warehouse, get_latest_rows

# Compaction fan-in: the number of versions in one tier that merge into one of the next tier.
VERSIONS_PER_MERGE = 8


def get_partition_values(df: DataFrame, column: str) -> list[int]:
    """Collect the distinct values of a partition column, which has low cardinality by design."""
    return sorted(row[column] for row in df.select(column).distinct().collect())


def upsert(
    warehouse: Warehouse, table: Table, changes: DataFrame, keys: Sequence[str]
) -> None:
    """Upsert `changes`, which must have one row per key, into `table`.

    Only affected partitions are rewritten, so a key must always map to the same partition.
    The operation is idempotent.
    """
    with cached(changes.select(*table.columns)) as updates:
        affected_partitions = get_partition_values(updates, table.partition_by)
        if warehouse.parts(table, OverwriteScope(affected_partitions)):
            unchanged = join_on(
                warehouse.read(table, affected_partitions), updates, keys, "left_anti"
            )
            merged = unchanged.unionByName(updates)
            warehouse.rewrite(table, merged.hint("rebalance", table.partition_by))
        elif affected_partitions:
            warehouse.replace(
                table,
                updates.hint("rebalance", table.partition_by),
                affected_partitions,
            )


def append_version(warehouse: Warehouse, table: Table, changes: DataFrame) -> None:
    """Upsert `changes`, one row per key, into a keyed table by appending a numbered batch.

    Compaction is tiered: every 8th batch merges the previous 7, every 64th the previous 63, and
    so on. This keeps the batch count low and write amplification logarithmic. An interruption
    leaves at worst superseded rows, and retrying is safe.
    """
    batches = {part.batch for part in warehouse.parts(table)} - {BASE_BATCH}
    batch_versions = {batch: int(batch.removeprefix("v")) for batch in batches}
    version, merge_span = max(batch_versions.values(), default=0) + 1, 1
    while version % (merge_span * VERSIONS_PER_MERGE) == 0:
        merge_span *= VERSIONS_PER_MERGE
    batch_name = f"v{version:012}"
    batches_to_merge = [
        batch for batch in batches if batch_versions[batch] > version - merge_span
    ]
    df = changes.select(*table.columns, lit(batch_name).alias(BATCH))
    if batches_to_merge:
        existing_df = warehouse.read_batches(table).filter(
            col(BATCH).isin(batches_to_merge)
        )
        df = get_latest_rows(df.unionByName(existing_df), table.key)
    df = df.hint("rebalance", *table.folder_columns[:-1])
    warehouse.write(table, df, OverwriteScope(batches=batches_to_merge), batch_name)


def delete_rows(warehouse: Warehouse, table: Table, delete_keys: DataFrame) -> None:
    """Delete the rows that match a row of `delete_keys` on all of its columns.

    Only partitions with a match, even a superseded one, are rewritten, and an interruption loses
    no other rows. The table is shuffled only if `delete_keys` is too large to broadcast.
    """
    keys = delete_keys.columns
    partition_cols = table.folder_columns[:-1]
    delete_keys = (
        pack_hashes(delete_keys, table.hashes)
        .distinct()
        .withColumn("_doomed", lit(True))
    )
    delete_keys = broadcast_if_small(delete_keys)
    flagged = join_on(
        pack_hashes(warehouse.read(table), table.hashes), delete_keys, keys, "left"
    )
    delete_flags = flagged.select(*partition_cols, "_doomed")
    if table.key:
        versions = join_on(
            pack_hashes(warehouse.read_batches(table), table.hashes), delete_keys, keys
        )
        delete_flags = delete_flags.union(versions.select(*delete_flags.columns))
    count_exprs = count("_doomed").alias("going"), count("*").alias("rows")
    affected_partitions = (
        delete_flags.groupBy(*partition_cols)
        .agg(*count_exprs)
        .filter("going > 0")
        .collect()
    )

    def build_scope(partition_counts: list) -> OverwriteScope:
        return OverwriteScope(
            [row[0] for row in partition_counts] if partition_cols else None
        )

    retained = unpack_hashes(flagged.filter("_doomed IS NULL"), table.hashes)
    if partitions_to_rewrite := [
        row for row in affected_partitions if row.going < row.rows
    ]:
        warehouse.rewrite(
            table,
            retained.filter(build_scope(partitions_to_rewrite).covers_partition(table)),
        )
    if partitions_to_clear := [
        row for row in affected_partitions if row.going == row.rows
    ]:
        warehouse.write(
            table, retained.filter("false"), build_scope(partitions_to_clear)
        )


def compact(warehouse: Warehouse, table: Table) -> None:
    """Compact each partition with appended batches into one batch of evenly sized files.

    Batch names are lost, so replaying a batch afterwards would duplicate its rows.
    Compact only when the table's runs have finished and its streams are drained.
    """
    partition_values = {
        part.value for part in warehouse.parts(table) if part.batch != BASE_BATCH
    }
    if partition_values and table.partition_by:
        df = warehouse.read(table, [int(value) for value in partition_values])
        warehouse.rewrite(table, df.hint("rebalance", table.partition_by))
    elif partition_values:
        warehouse.rewrite(table, warehouse.read(table).hint("rebalance"))
