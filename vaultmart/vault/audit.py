"""Referential integrity checks for vault tables, since Parquet does not enforce foreign keys."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, every, lit, when

from vaultmart.functions.totals import total
from vaultmart.operators.joins import union_all
from vaultmart.sources.warehouse import Warehouse
from vaultmart.vault.model import Hub, Link, Satellite, Vault


def count_orphans(warehouse: Warehouse, vault: Vault) -> DataFrame:
    """Count the orphaned rows in each link and satellite, per parent table."""
    child_parent_pairs = [(link, hub) for link in vault.links for hub in link.hubs]
    child_parent_pairs += [
        (satellite, satellite.parent) for satellite in vault.satellites
    ]
    return union_all(
        _count_child_orphans(warehouse, child, parent)
        for child, parent in child_parent_pairs
    )


def _count_child_orphans(
    warehouse: Warehouse, child: Link | Satellite, parent: Hub | Link
) -> DataFrame:
    parent_key = parent.hash_key
    combined_keys_df = union_all(
        [
            warehouse.read(child.table).select(parent_key, lit(True).alias("in_child")),
            warehouse.read(parent.table).select(
                parent_key, lit(False).alias("in_child")
            ),
        ]
    )
    key_stats_df = combined_keys_df.groupBy(parent_key).agg(
        count_if("in_child").alias("rows"), every("in_child").alias("orphan")
    )
    return key_stats_df.select(
        lit(child.name).alias("child_table"),
        lit(parent.name).alias("parent_table"),
        total("rows").alias("child_rows"),
        total(when(col("orphan"), col("rows"))).alias("orphan_rows"),
        count_if("orphan").alias("orphan_keys"),
    )
