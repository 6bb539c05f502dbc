"""Streaming jobs for staged payments and charges. Each processes all years, or only `years`.

No job uses a watermark, because late data must never be dropped. Aggregations keep one state row
per output row. Jobs that need full payment records look them up in the target table instead, and
are stateless.
"""

from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, when
from pyspark.sql.streaming import DataStreamWriter

from vaultmart.functions.periods import Years, year_of_period
from vaultmart.functions.totals import MONEY_TOTAL_TYPE
from vaultmart.operators.joins import filter_by_batch_keys
from vaultmart.plans.erased import get_loadable_rows, exclude_erased
from vaultmart.reports.identity import get_phone_observations
from vaultmart.reports.money import USER_MONTH, compute_period_totals
from vaultmart.session import cached, run_concurrently
from vaultmart.sources.feeds import BILLING, PAYMENT
from vaultmart.sources.tables import BATCH, Table, yearly_table
from vaultmart.sources.warehouse import Warehouse
from vaultmart.streaming.sinks import (
    DAY,
    append_deduplicated,
    build_batch_writer,
    build_upsert_writer,
)
from vaultmart.vault.model import LOAD_DATE, RECORD_SOURCE, Hub, Link
from vaultmart.vault.payments import PAYMENT_LINK, PAYMENT_VAULT, clean_payments
from vaultmart.vault.strict import get_payments_with_year

VAULT_STREAM = "vault_keys"

DISTINCT_PAYMENTS = yearly_table(
    "ods_payment_distinct", {**PAYMENT.typed_columns, DAY: "date"}
)

CURRENT_PHONES = Table(
    "dm_current_phone",
    {
        "user_id": "bigint",
        "phone": "string",
        "first_pay_date": "timestamp_ntz",
        "last_pay_date": "timestamp_ntz",
    },
    key=("user_id",),
)

SETTLEMENTS = Table(
    "dm_period_settlement",
    {
        "user_id": "bigint",
        "billing_period": "int",
        "charge_count": "bigint",
        "payment_count": "bigint",
        "billed": MONEY_TOTAL_TYPE,
        "paid": MONEY_TOTAL_TYPE,
        "status": "string",
        "billing_year": "int",
    },
    partition_by="billing_year",
    key=USER_MONTH,
)


def pass_on_once(
    warehouse: Warehouse, staged_df: DataFrame, years: Years | None = None
) -> DataStreamWriter:
    """Deduplicate and append typed payments. Duplicates always fall on the same payment day."""

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        with cached(
            batch_df.distinct().withColumn(DAY, col("pay_date").cast("date"))
        ) as incoming_df:
            append_deduplicated(warehouse, DISTINCT_PAYMENTS, incoming_df, batch_name)

    payments_df = get_loadable_rows(warehouse, PAYMENT, staged_df, years)
    return build_batch_writer(
        payments_df, warehouse, DISTINCT_PAYMENTS.name, write_batch
    )


def feed_vault_keys(
    warehouse: Warehouse, staged_df: DataFrame, years: Years | None = None
) -> DataStreamWriter:
    """Append new keys to the payment vault's hubs, then its link, with the batch time as load date.

    The streaming state tracks the keys this query has appended, so each micro-batch is only checked
    against rows from other writers, such as yearly runs.
    """
    hubs, link = PAYMENT_LINK.hubs, PAYMENT_LINK

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        def append_keys(target: Hub | Link) -> None:
            is_link = col(link.hash_key).isNotNull()
            candidates_df = incoming_df.filter(
                col(target.hash_key).isNotNull() & (is_link == (target is link))
            )
            existing_df = warehouse.read_batches(target.table)
            other_writers_df = existing_df.filter(
                ~col(BATCH).startswith(f"{VAULT_STREAM}_")
            )
            existing_keys_df = filter_by_batch_keys(
                other_writers_df.select(target.hash_key),
                candidates_df,
                [target.hash_key],
            )
            new_keys_df = candidates_df.join(
                existing_keys_df, target.hash_key, "left_anti"
            )
            if target is not link:
                new_keys_df = new_keys_df.withColumn(
                    target.business_key, col(target.column)
                )
            warehouse.append(target.table, new_keys_df.hint("rebalance"), batch_name)

        with cached(
            batch_df.withColumn(RECORD_SOURCE, lit(PAYMENT_VAULT.record_source))
        ) as incoming_df:
            if incoming_df.count():
                run_concurrently(warehouse.spark, append_keys, hubs)
                append_keys(link)

    payments_df = exclude_erased(warehouse, get_payments_with_year(staged_df, years))
    hashed_df = PAYMENT_VAULT.hashed(clean_payments(payments_df))
    batch_time = expr(
        "timestampadd(MICROSECOND, unix_micros(now()), TIMESTAMP_NTZ '1970-01-01')"
    )
    grouping_sets = [[hub.hash_key, hub.column] for hub in hubs]
    grouping_sets.append([link.hash_key, *(hub.hash_key for hub in hubs)])
    first_seen_df = (
        hashed_df.withColumn(LOAD_DATE, batch_time)
        .groupingSets(grouping_sets, *dict.fromkeys(chain(*grouping_sets)))
        .agg(F.min(LOAD_DATE).alias(LOAD_DATE), F.max(LOAD_DATE).alias("last_seen"))
        .filter(col(LOAD_DATE) == col("last_seen"))
    )
    return build_batch_writer(
        first_seen_df, warehouse, VAULT_STREAM, write_batch
    ).outputMode("update")


def maintain_phones(
    warehouse: Warehouse, staged_df: DataFrame, years: Years | None = None
) -> DataStreamWriter:
    """Upsert each subscriber's latest phone number, by payment date rather than arrival order."""
    latest = F.max(struct("pay_date", "phone"))
    phones_df = (
        get_phone_observations(get_loadable_rows(warehouse, PAYMENT, staged_df, years))
        .groupBy("user_id")
        .agg(
            latest["phone"].alias("phone"),
            F.min("pay_date").alias("first_pay_date"),
            latest["pay_date"].alias("last_pay_date"),
        )
    )
    return build_upsert_writer(phones_df, warehouse, CURRENT_PHONES)


def maintain_settlements(
    warehouse: Warehouse,
    charges: DataFrame,
    payments: DataFrame,
    years: Years | None = None,
) -> DataStreamWriter:
    """Upsert the settlement status per subscriber and month, regardless of arrival order."""
    status = (
        when(col("charge_count") == 0, "unbilled")
        .when(col("paid") >= col("billed"), "settled")
        .when(col("payment_count") == 0, "unpaid")
        .otherwise("short")
    )
    totals_df = compute_period_totals(
        get_loadable_rows(warehouse, BILLING, charges, years),
        get_loadable_rows(warehouse, PAYMENT, payments, years),
    )
    settlements_df = totals_df.withColumns(
        {"status": status, "billing_year": year_of_period(col("billing_period"))}
    )
    return build_upsert_writer(settlements_df, warehouse, SETTLEMENTS)
