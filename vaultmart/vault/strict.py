"""Raw payment ingestion: stores the source strings unchanged, with strict date validation."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, unix_millis, when

from vaultmart.functions.casts import TIMESTAMP_PATTERN, is_blank, to_time
from vaultmart.functions.periods import Years
from vaultmart.plans.erased import exclude_erased
from vaultmart.plans.loads import Load, LoadContext
from vaultmart.sources.feeds import PAYMENT
from vaultmart.sources.sql_text import literal
from vaultmart.sources.tables import YEAR, Table, yearly_table
from vaultmart.sources.warehouse import Warehouse

RAW_PAYMENTS = yearly_table("ods_payment", PAYMENT.staged_columns)
REJECTED_PAYMENTS = Table(
    "ods_payment_refused",
    {**PAYMENT.staged_columns, "reason": "string"},
    partition_by="reason",
)


class MalformedDatesError(ValueError):
    """Raised when staged dates fail strict validation; `refused` lists all rejected dates."""

    def __init__(self, rejected_df: DataFrame, example: str):
        super().__init__(
            f"the staged payments hold malformed dates, such as {example!r}"
        )
        self.refused = rejected_df


def get_rejected_rows(staged_df: DataFrame) -> DataFrame:
    """Return payments with a non-null, unparseable `pay_date`, adding the rejection `reason`."""
    pay_date = col("pay_date")
    reason = (
        when(is_blank(pay_date), "blank")
        .when(pay_date.rlike(TIMESTAMP_PATTERN), "impossible")
        .otherwise("layout")
    )
    return staged_df.filter(
        pay_date.isNotNull() & to_time(pay_date).isNull()
    ).withColumn("reason", reason)


def count_rejected_dates(staged_df: DataFrame) -> DataFrame:
    """Count rejected rows by `pay_date` and rejection reason."""
    return (
        get_rejected_rows(staged_df)
        .groupBy("pay_date", "reason")
        .agg(count("*").alias("row_count"))
    )


def validate_payment_dates(staged_df: DataFrame) -> None:
    """Raise `MalformedDatesError` if any staged date is malformed, regardless of year."""
    rejected_row = get_rejected_rows(staged_df).select("pay_date").first()
    if rejected_row is not None:
        raise MalformedDatesError(
            count_rejected_dates(staged_df), rejected_row.pay_date
        )


def get_payments_with_year(staged_df: DataFrame, years: Years | None) -> DataFrame:
    """Return the staged payments for `years` (all years if None), adding only a year column."""
    dated_df = PAYMENT.dated(staged_df, years).filter(col(YEAR).isNotNull())
    return dated_df.select(*staged_df.columns, YEAR)


def build_raw_payment_load(staged_df: DataFrame, set_aside: bool = True) -> Load:
    """Build the load that overwrites a year partition of the raw payments.

    Rows with a malformed date are quarantined first. If `set_aside` is False, any such row
    fails the load before it writes.
    """

    def prepare_raw_payments(context: LoadContext) -> DataFrame:
        if set_aside:
            quarantine_rejected_payments(context.warehouse, staged_df)
        else:
            validate_payment_dates(staged_df)
        return exclude_erased(
            context.warehouse, get_payments_with_year(staged_df, context.years)
        )

    return Load(RAW_PAYMENTS, prepare_raw_payments)


def quarantine_rejected_payments(warehouse: Warehouse, staged_df: DataFrame) -> None:
    """Incrementally update `ods_payment_refused`, validating each staging file only once.

    Falls back to a full refresh if a file was modified or deleted, or the input is not file-based.
    """
    journal = warehouse.folder / "_journal" / REJECTED_PAYMENTS.name
    processed_files = set(journal.lines("files.txt"))
    current_files = _get_file_versions(staged_df)
    if not processed_files or processed_files - current_files.keys():
        journal.put("files.txt", b"")
        warehouse.replace(
            REJECTED_PAYMENTS, exclude_erased(warehouse, get_rejected_rows(staged_df))
        )
    elif new_paths := [
        literal(path)
        for version, path in current_files.items()
        if version not in processed_files
    ]:
        rejected_df = get_rejected_rows(
            staged_df.filter(f"_metadata.file_path IN ({', '.join(new_paths)})")
        )
        batch_id = f"after_{len(processed_files)}_files"
        warehouse.append(
            REJECTED_PAYMENTS, exclude_erased(warehouse, rejected_df), batch_id
        )
    journal.put("files.txt", "\n".join(current_files).encode())


def _get_file_versions(staged_df: DataFrame) -> dict[str, str]:
    """Map each input file's version (path, size and modification time) to its path."""
    try:
        metadata = staged_df.metadataColumn("_metadata")
    except AnalysisException:
        return {}
    files_df = staged_df.select(
        metadata.file_path,
        metadata.file_size,
        unix_millis(metadata.file_modification_time),
    )
    return {
        f"{path} {size} {mtime}": path
        for path, size, mtime in files_df.distinct().collect()
    }
