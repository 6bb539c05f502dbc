"""Reports on charges and payments by billing month.

Rows are first aggregated per subscriber and month, so the number of months bounds every window.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    count_distinct,
    count_if,
    dayofmonth,
    every,
    greatest,
    lag,
    least,
    lit,
    when,
)

from vaultmart.functions.casts import to_label
from vaultmart.functions.evaluation import prevent_inlining
from vaultmart.functions.periods import (
    is_year_month,
    months_between,
    year_month,
    year_of_period,
)
from vaultmart.functions.totals import MONEY_TOTAL_TYPE, money_total, total
from vaultmart.operators.joins import max_per_key, union_all

USER_MONTH = ("user_id", "billing_period")


def filter_valid_user_months(df: DataFrame) -> DataFrame:
    """Keep typed charges or payments with a non-null user ID and a valid billing month."""
    df = df.withColumn("billing_period", prevent_inlining("billing_period"))
    return df.filter(col("user_id").isNotNull() & is_year_month(col("billing_period")))


def compute_period_totals(charges_df: DataFrame, payments_df: DataFrame) -> DataFrame:
    """Count and sum charges and payments per subscriber and billing month. Supports streaming."""
    transactions_df = union_all(
        filter_valid_user_months(df).select(
            *USER_MONTH, "amount", lit(df is charges_df).alias("is_charge")
        )
        for df in (charges_df, payments_df)
    )
    is_charge = col("is_charge")
    return transactions_df.groupBy(*USER_MONTH).agg(
        count_if(is_charge).alias("charge_count"),
        count_if(~is_charge).alias("payment_count"),
        money_total(when(is_charge, col("amount"))).alias("billed"),
        money_total(when(~is_charge, col("amount"))).alias("paid"),
    )


def with_running_balance(totals_df: DataFrame) -> DataFrame:
    """Add each subscriber's month-end running balance to the period totals."""
    user_window = Window.partitionBy("user_id").orderBy("billing_period")
    balance = F.sum(col("billed") - col("paid")).over(user_window)
    return totals_df.select(*USER_MONTH, "billed", "paid", balance.alias("balance"))


def compute_open_receivables(totals_df: DataFrame, as_of_period: int) -> DataFrame:
    """Settle monthly charges oldest first (FIFO) and return outstanding amounts with their age.

    Payments and negative billed totals are pooled per subscriber, regardless of billing month.
    """
    zero = lit(0).cast(MONEY_TOTAL_TYPE)
    user_window = Window.partitionBy("user_id").orderBy("billing_period")
    unbounded_window = user_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    credit = greatest(
        F.sum(col("paid") - least("billed", zero)).over(unbounded_window), zero
    )
    cumulative_due = F.sum(greatest("billed", zero)).over(user_window)
    return totals_df.select(
        *USER_MONTH,
        "billed",
        least("billed", cumulative_due - credit).alias("open_amount"),
        months_between(col("billing_period"), lit(as_of_period)).alias("age_months"),
    ).filter(col("open_amount") > 0)


def find_debtors(totals_df: DataFrame) -> DataFrame:
    """Return the subscribers who paid less than 75% of their total billed amount."""
    billed, paid = F.sum("billed"), F.sum("paid")
    in_debt = (billed > 0) & (paid * 4 < billed * 3)
    return (
        totals_df.groupBy("user_id")
        .agg(in_debt.alias("in_debt"))
        .filter("in_debt")
        .drop("in_debt")
    )


def compute_cohort_retention(charges_df: DataFrame) -> DataFrame:
    """Compute monthly retention for subscriber cohorts defined by first billing month."""
    cohort_period = F.min("billing_period").over(Window.partitionBy("user_id"))
    months_since = months_between(col("cohort_period"), col("billing_period"))
    return (
        filter_valid_user_months(charges_df)
        .select(*USER_MONTH)
        .distinct()
        .withColumn("cohort_period", cohort_period)
        .groupBy("cohort_period", months_since.alias("months_since"))
        .agg(count("*").alias("active_users"))
        .withColumn(
            "cohort_size",
            F.max("active_users").over(Window.partitionBy("cohort_period")),
        )
        .withColumn("retention", col("active_users") / col("cohort_size"))
    )


def count_tariff_changes(charges_df: DataFrame) -> DataFrame:
    """Count tariff changes between successive billed months, by year and service.

    Each month's tariff is taken from its latest charge.
    """
    labels = {name: to_label(name) for name in ("service", "tariff")}
    cleaned_df = (
        filter_valid_user_months(charges_df)
        .withColumns(labels)
        .dropna(subset=list(labels))
    )
    monthly_tariffs_df = max_per_key(
        cleaned_df, [*USER_MONTH, "service"], ["created_at", "tariff"]
    )
    user_service_window = Window.partitionBy("user_id", "service").orderBy(
        "billing_period"
    )
    changes_df = monthly_tariffs_df.select(
        "user_id",
        year_of_period(col("billing_period")).alias("change_year"),
        "service",
        lag("tariff").over(user_service_window).alias("from_tariff"),
        col("tariff").alias("to_tariff"),
    ).filter(col("from_tariff") != col("to_tariff"))
    return changes_df.groupBy("change_year", "service", "from_tariff", "to_tariff").agg(
        count("*").alias("move_count"), count_distinct("user_id").alias("user_count")
    )


def find_unbilled_months(traffic_df: DataFrame, charges_df: DataFrame) -> DataFrame:
    """Find the months in which a subscriber had traffic but no charge of any kind.

    The feeds are unioned and aggregated together because Spark might push an anti join below
    the aggregation, which would shuffle every record.
    """
    usage_df = traffic_df.withColumn("usage_month", year_month(col("event_ts")))
    billed_months_df = charges_df.select(
        "user_id", col("billing_period").alias("usage_month")
    )
    day_bitmask = call_function(
        "shiftleft", lit(1).cast("bigint"), dayofmonth("event_ts")
    )
    monthly_usage_df = (
        union_all([usage_df, billed_months_df])
        .filter(col("user_id").isNotNull())
        .groupBy("user_id", "usage_month")
        .agg(
            every(col("event_ts").isNotNull()).alias("only_records"),
            count("*").alias("record_count"),
            bit_count(bit_or(day_bitmask)).alias("active_days"),
            (total("bytes_sent") + total("bytes_received")).alias("total_bytes"),
        )
    )
    return monthly_usage_df.filter("only_records").drop("only_records")
