"""Hub and link helpers for finding new keys and resolving hash keys to business keys."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from vaultmart.functions.hashing import pack_hashes, unpack_hashes
from vaultmart.sources.warehouse import Warehouse
from vaultmart.vault.model import LOAD_DATE, Hub, Link


def get_new_keys(
    target: Hub | Link, hashed_df: DataFrame, existing_df: DataFrame
) -> DataFrame:
    """Return one row for each key in `hashed_df` that is not yet in the hub or link.

    Each key keeps its earliest load date. All rows for a key must have the same record source.
    """
    join_key = target.hash_key
    hash_columns = target.table.hashes
    incoming_df = pack_hashes(hashed_df, hash_columns)
    existing_df = pack_hashes(existing_df.select(join_key), hash_columns)

    def deduplicate_keys(df: DataFrame) -> DataFrame:
        grouped_by_key = df.groupBy(
            *(name for name in target.table.columns if name != LOAD_DATE)
        )
        return grouped_by_key.agg(F.min(LOAD_DATE).alias(LOAD_DATE))

    if isinstance(target, Hub):
        hub_df = incoming_df.withColumn(target.business_key, col(target.column))
        return unpack_hashes(
            deduplicate_keys(hub_df).join(existing_df, join_key, "left_anti"),
            hash_columns,
        )
    # Deduplication removes few link rows, so anti-join first. Sorting improves compression.
    new_keys_df = deduplicate_keys(incoming_df.join(existing_df, join_key, "left_anti"))
    return unpack_hashes(
        new_keys_df.sortWithinPartitions(*(hub.hash_key for hub in target.hubs)),
        hash_columns,
    )


def with_business_keys(
    warehouse: Warehouse, df: DataFrame, hubs: Iterable[Hub]
) -> DataFrame:
    """Join each hub on its hash key and add its business key under the source column name.

    The hash keys in `df` may be packed as binary.
    """
    binary_columns = [name for name, dtype in df.dtypes if dtype == "binary"]
    for hub in hubs:
        hub_df = pack_hashes(warehouse.read(hub.table), binary_columns)
        df = df.join(
            hub_df.select(hub.hash_key, col(hub.business_key).alias(hub.column)),
            hub.hash_key,
        )
    return df


def with_link_keys(warehouse: Warehouse, df: DataFrame, link: Link) -> DataFrame:
    """Join the link on its hash key and add its business keys and `link_load_date`."""
    link_df = with_business_keys(
        warehouse, warehouse.read(link.table), link.hubs
    ).select(
        link.hash_key,
        *(hub.column for hub in link.hubs),
        col(LOAD_DATE).alias("link_load_date")
    )
    return df.join(link_df, link.hash_key)
