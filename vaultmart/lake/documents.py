"""The current version of every payment document, updated by merging late-arriving corrections."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, shiftright, struct, when

from vaultmart.functions.periods import Years
from vaultmart.operators.joins import max_per_key, join_on, filter_by_batch_keys
from vaultmart.operators.rewrites import append_version, get_partition_values
from vaultmart.plans.erased import get_loadable_rows, exclude_erased
from vaultmart.session import cached
from vaultmart.sources.delimited import parse_feed_lines
from vaultmart.sources.feeds import PAYMENT
from vaultmart.sources.tables import Table
from vaultmart.sources.warehouse import Warehouse

DOCUMENT_KEY = ("pay_doc_type", "pay_doc_num")
DOCUMENT_VALUES = ("user_id", "pay_date", "amount")
DELIVERY_ORDER = ("delivered_at", "file_name", "line_no")

# A correction may change a document's date but never its number, so the table is partitioned
# by number range. Dropping 22 of the 32 bits leaves at most 1,024 partitions.
NUMBER_RANGE_BITS = 22

CURRENT_DOCUMENTS = Table(
    "ods_payment_current",
    {
        **{
            name: PAYMENT.typed_columns[name] for name in DOCUMENT_KEY + DOCUMENT_VALUES
        },
        "outcome": "string",
        "number_range": "int",
    },
    partition_by="number_range",
    key=DOCUMENT_KEY,
)


def load_current_documents(warehouse: Warehouse, payments_df: DataFrame) -> None:
    """Initialize the table with the latest typed payment per document by date, amount and user."""
    current_df = _get_latest_per_document(
        exclude_erased(warehouse, payments_df), ["pay_date", "amount", "user_id"]
    )
    warehouse.replace(
        CURRENT_DOCUMENTS, current_df.withColumn("outcome", lit("unchanged"))
    )


def merge_corrections(
    warehouse: Warehouse, lines_df: DataFrame, years: Years | None = None
) -> None:
    """Upsert the most recently delivered payment line for each document.

    `outcome` records the last change to a stored document. Lines that match the stored values
    are skipped, so the merge is idempotent. Only changed documents are written. If `years` is
    given, lines dated in other years are ignored.
    """
    corrections_df = get_loadable_rows(
        warehouse, PAYMENT, parse_feed_lines(lines_df, PAYMENT, *DELIVERY_ORDER), years
    )
    values = struct(*DOCUMENT_VALUES)
    outcome = when(col("stored").isNull(), "inserted").otherwise("updated")
    with cached(
        _get_latest_per_document(corrections_df, [*DELIVERY_ORDER, *DOCUMENT_VALUES])
    ) as latest_df:
        target_df = warehouse.read(
            CURRENT_DOCUMENTS, get_partition_values(latest_df, "number_range")
        )
        stored_df = target_df.select(*DOCUMENT_KEY, values.alias("stored"))
        joined_df = join_on(
            latest_df,
            filter_by_batch_keys(stored_df, latest_df, DOCUMENT_KEY),
            DOCUMENT_KEY,
            "left",
        )
        changed_df = joined_df.filter(~col("stored").eqNullSafe(values))
        append_version(
            warehouse, CURRENT_DOCUMENTS, changed_df.withColumn("outcome", outcome)
        )


def _get_latest_per_document(payments_df: DataFrame, order_by: list[str]) -> DataFrame:
    latest_df = max_per_key(
        payments_df.dropna(subset=DOCUMENT_KEY), DOCUMENT_KEY, order_by
    )
    return latest_df.withColumn(
        "number_range", shiftright("pay_doc_num", NUMBER_RANGE_BITS)
    )
