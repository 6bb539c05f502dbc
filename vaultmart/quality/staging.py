"""Checks for problems that lenient lake loads hide: failed casts, rejected rows and duplicates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
    year,
)

from vaultmart.functions.casts import is_blank
from vaultmart.functions.periods import Years
from vaultmart.functions.totals import money_total
from vaultmart.sources.feeds import FEEDS, Feed
from vaultmart.sources.tables import YEAR, Table

QUARANTINE_TABLES = {
    feed: Table(
        f"rejected_{feed.name}", {**feed.staged_columns, "reason": "string"}, "reason"
    )
    for feed in FEEDS
}


def profile_casts(feed: Feed, staged_df: DataFrame) -> DataFrame:
    """Count nulls, blanks, successful casts and failed casts per cast column in a single scan."""
    profiles = [
        struct(
            lit(field.name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(col(field.name).isNull()).alias("null_count"),
            count_if(is_blank(field.name)).alias("blank_count"),
            count_if(field.cast.can_read(col(field.name))).alias("typed_count"),
        )
        for field in feed.fields
        if field.cast
    ]
    failed_count = (
        col("row_count") - col("null_count") - col("blank_count") - col("typed_count")
    )
    return (
        staged_df.agg(array(*profiles).alias("profiles"))
        .select(lit(feed.staging_table.name).alias("table_name"), inline("profiles"))
        .withColumn("lost_count", failed_count)
    )


def rejection_reason(
    feed: Feed, raw_time: Column, years: Years | None = None
) -> Column:
    """Return why `raw_time` is rejected, or null if it is valid for `years` (any year if None)."""
    cast = feed.time_field.cast
    return (
        when(_is_in_years(cast.convert(raw_time), years), None)
        .when(raw_time.isNull() | is_blank(raw_time), "missing")
        .when(cast.can_read(raw_time), "out_of_range")
        .otherwise("unreadable")
    )


def get_rejected_rows(
    feed: Feed, staged_df: DataFrame, years: Years | None = None
) -> DataFrame:
    """Return the staged rows excluded from the lake, with all their columns and a `reason`."""
    is_loadable = _is_in_years(feed.time_field.typed(), years)
    rejected_df = staged_df.filter(~is_loadable.eqNullSafe(True))
    return rejected_df.withColumn(
        "reason", rejection_reason(feed, col(feed.dated_by), years)
    )


def profile_duplicates(typed_df: DataFrame) -> DataFrame:
    """Count exact duplicates per year, and sum their excess `amount` if that column exists."""
    row_counts_df = typed_df.groupBy(*typed_df.columns).agg(count("*").alias("copies"))
    measures = [
        F.sum("copies").alias("row_count"),
        count("*").alias("distinct_rows"),
        count_if(col("copies") > 1).alias("repeated_groups"),
        F.max("copies").alias("max_copies"),
    ]
    if "amount" in typed_df.columns:
        duplicate_amount = when(col("copies") > 1, col("amount") * (col("copies") - 1))
        measures.append(money_total(duplicate_amount).alias("surplus_amount"))
    return row_counts_df.groupBy(YEAR).agg(*measures)


def _is_in_years(timestamp: Column, years: Years | None) -> Column:
    return timestamp.isNotNull() if years is None else year(timestamp).isin(*years)
