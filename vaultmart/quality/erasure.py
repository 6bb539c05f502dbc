"""Permanent erasure of long-inactive subscribers from the lake, the vault and the marts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, every, lit

from vaultmart.functions.hashing import hash_key
from vaultmart.lake.documents import CURRENT_DOCUMENTS
from vaultmart.lake.tables import LAKE_TABLES, LATE_TABLES, TYPED_TABLES
from vaultmart.marts.star import DIMENSIONS, PAYMENT_FACTS, PAYMENT_STAGE, Dimension
from vaultmart.operators.joins import broadcast_if_small, union_all
from vaultmart.operators.rewrites import delete_rows
from vaultmart.plans.erased import ERASED_USERS
from vaultmart.session import checkpointed, run_concurrently
from vaultmart.sources.tables import YEAR, Table
from vaultmart.sources.warehouse import Warehouse
from vaultmart.streaming.payments import CURRENT_PHONES, DISTINCT_PAYMENTS, SETTLEMENTS
from vaultmart.streaming.traffic import LIVE_MART, USER_HOURS
from vaultmart.vault.feeds import ADDRESS_SATELLITE, TRAFFIC_VAULT, USER_DEVICE_LINK
from vaultmart.vault.payments import (
    ACCOUNT_HUB,
    PAYMENT_LINK,
    PAYMENT_SATELLITE,
    PAYMENT_VAULT,
    USER_HUB,
    USER_SATELLITE,
)
from vaultmart.vault.strict import RAW_PAYMENTS, REJECTED_PAYMENTS

# Tables of subscriber data maintained by streams and corrections, in either store.
MAINTAINED_TABLES = (
    CURRENT_DOCUMENTS,
    CURRENT_PHONES,
    DISTINCT_PAYMENTS,
    LIVE_MART,
    SETTLEMENTS,
    USER_HOURS,
)


def erase_expired_users(lake: Warehouse, warehouse: Warehouse, before: int) -> None:
    """Erase the subscribers whose last active year in the lake is earlier than `before`.

    Accounts used only by them are also deleted. The subscribers are first added to each store's
    `erased_users`, so reloads cannot restore them and an interrupted erasure can find them again.
    An interruption loses no other rows; rerun to finish. Rewritten partitions are also compacted,
    so all runs and streams on these stores must have finished.

    Streaming tables are erased too, and streams started afterwards filter out erased rows.
    Quarantined text lines and the aggregates in streaming checkpoints are retained: if a
    subscriber returns, their current phone record still has the date of their first payment.
    """
    user_years = union_all(
        lake.read(table).select("user_id", YEAR) for table in TYPED_TABLES.values()
    )
    already_erased = lake.read(ERASED_USERS).select(
        "user_id", (col("erased_before") - 1).alias(YEAR)
    )
    last_active = (
        user_years.union(already_erased)
        .dropna()
        .groupBy("user_id")
        .agg(F.max(YEAR).alias(YEAR))
    )
    expired_users = checkpointed(
        last_active.filter(col(YEAR) < before).select("user_id")
    )
    stages = {
        lake: [dict.fromkeys([*LAKE_TABLES, *LATE_TABLES.values()], expired_users)],
        warehouse: _build_deletion_stages(warehouse, expired_users),
    }

    def erase_from_store(store: Warehouse) -> None:
        entries = store.read(ERASED_USERS).union(
            expired_users.withColumn("erased_before", lit(before))
        )
        latest_cutoff = F.max("erased_before").alias("erased_before")
        store.rewrite(ERASED_USERS, entries.groupBy("user_id").agg(latest_cutoff))
        for keys_by_table in [
            dict.fromkeys(MAINTAINED_TABLES, expired_users),
            *stages[store],
        ]:
            tables = filter(store.has, keys_by_table)
            run_concurrently(
                store.spark,
                lambda table: delete_rows(store, table, keys_by_table[table]),
                tables,
            )

    run_concurrently(lake.spark, erase_from_store, stages)


def _build_deletion_stages(
    warehouse: Warehouse, users: DataFrame
) -> list[dict[Table, DataFrame]]:
    """Return each stage's delete keys by table. Keys are read only from tables in later stages."""
    user_dimension, account_dimension = DIMENSIONS[:2]
    user_keys = users.select(hash_key("user_id").alias(USER_HUB.hash_key))

    def lookup_keys(table: Table, keys: DataFrame, column: str) -> DataFrame:
        matched = warehouse.read(table).join(
            broadcast_if_small(keys), keys.columns, "left_semi"
        )
        return matched.select(column)

    def plan_dimension_deletes(
        dimension: Dimension, members: DataFrame
    ) -> dict[Table, DataFrame]:
        return {dimension.table: members, dimension.id_archive: members}

    flagged_users = broadcast_if_small(user_keys.withColumn("goes", lit(True)))
    links = warehouse.read(PAYMENT_LINK.table).join(
        flagged_users, USER_HUB.hash_key, "left"
    )
    account_flags = links.groupBy(ACCOUNT_HUB.hash_key).agg(
        every(col("goes").isNotNull()).alias("goes")
    )
    account_keys = checkpointed(
        account_flags.filter("goes").select(ACCOUNT_HUB.hash_key)
    )
    accounts = lookup_keys(
        ACCOUNT_HUB.table, account_keys, ACCOUNT_HUB.business_key
    ).toDF("account")
    staging_tables = [RAW_PAYMENTS, REJECTED_PAYMENTS, PAYMENT_STAGE]
    staging_tables += [vault.hashed_table for vault in (PAYMENT_VAULT, TRAFFIC_VAULT)]
    return [
        {
            **dict.fromkeys(staging_tables, users),
            PAYMENT_FACTS: lookup_keys(
                user_dimension.table, users, user_dimension.id_column
            ),
            USER_SATELLITE.table: user_keys,
            **{
                satellite.table: lookup_keys(
                    satellite.parent.table, user_keys, satellite.parent.hash_key
                )
                for satellite in (PAYMENT_SATELLITE, ADDRESS_SATELLITE)
                if warehouse.has(satellite.table)
            },
        },
        {
            **plan_dimension_deletes(user_dimension, users),
            **plan_dimension_deletes(account_dimension, accounts),
        },
        # Delete accounts before links: a retry needs the links to identify those accounts.
        {ACCOUNT_HUB.table: account_keys},
        {PAYMENT_LINK.table: user_keys, USER_DEVICE_LINK.table: user_keys},
        {USER_HUB.table: user_keys},
    ]
