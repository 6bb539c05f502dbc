"""Yearly summaries of the typed feeds."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    col,
    convert_timezone,
    count,
    count_distinct,
    count_if,
    dayofyear,
    explode,
    get,
    grouping_id,
    lead,
    lit,
    sequence,
    struct,
    try_divide,
    when,
    year,
)

from vaultmart.functions.casts import to_label
from vaultmart.functions.periods import (
    SECONDS_PER_DAY,
    Years,
    integer_divide,
    seconds_between,
    year_start,
)
from vaultmart.functions.totals import MONEY_TOTAL_TYPE, money_sum, money_total, total
from vaultmart.lake.tables import received_bytes_aggregates
from vaultmart.operators.joins import join_on, union_all
from vaultmart.operators.ordered import rank_distinct_values
from vaultmart.sources.feeds import BILLING, ISSUE, PAYMENT, TRAFFIC, Feed
from vaultmart.sources.tables import YEAR, yearly_table

PROFILE_COUNTS = (
    "issue_count",
    "record_count",
    "bytes_sent",
    "bytes_received",
    "device_count",
)
SUBSCRIBER_PROFILE = yearly_table(
    "dm_subscriber_year",
    {
        "user_id": "bigint",
        "billed": MONEY_TOTAL_TYPE,
        "paid": MONEY_TOTAL_TYPE,
        **dict.fromkeys(PROFILE_COUNTS, "bigint"),
    },
)

LAST_ACTIVITY = {
    BILLING: "last_billed_at",
    ISSUE: "last_issue_at",
    PAYMENT: "last_paid_at",
    TRAFFIC: "last_traffic_at",
}


def build_billing_rollup(charges: DataFrame) -> DataFrame:
    """Aggregate total and per-subscriber revenue by year, service and tariff, with subtotals.

    Charges are pre-aggregated per subscriber before the rollup expands the rows.
    """
    rollup_cols = [YEAR, "service", "tariff"]
    per_user = (
        charges.withColumns({name: to_label(name) for name in rollup_cols[1:]})
        .groupBy(*rollup_cols, "user_id")
        .agg(count("*").alias("charges"), money_sum("amount").alias("amount"))
    )
    grain = get(lit(["tariff", "service", "year", "all"]), bit_count(grouping_id()))
    rollup_df = per_user.rollup(*rollup_cols).agg(
        grain.alias("grain"),
        F.sum("charges").alias("charge_count"),
        count_distinct("user_id").alias("user_count"),
        money_total("amount").alias("revenue"),
    )
    revenue_per_user = try_divide(col("revenue").cast("double"), "user_count")
    report = rollup_df.select(
        "grain", *rollup_cols, "charge_count", "user_count", "revenue"
    )
    return report.withColumn("revenue_per_user", revenue_per_user)


def summarize_issue_resolution(issues: DataFrame) -> DataFrame:
    """Summarize closed issues by year and service, with exact resolution time percentiles."""
    keys = [YEAR, "service"]
    start = col("start_time")
    end = col("end_time")
    durations = issues.select(
        YEAR,
        to_label("service").alias("service"),
        when(start <= end, seconds_between(start, end)).alias("seconds"),
    )
    stats = durations.groupBy(*keys).agg(
        count("*").alias("issue_count"),
        count("seconds").alias("timed_count"),
        avg("seconds").alias("avg_seconds"),
    )

    def percentile(percent: int) -> Column:
        target_rank = integer_divide(col("timed_count") * percent + 99, 100)
        return F.min(when(col("last_position") >= target_rank, col("seconds")))

    return (
        join_on(
            rank_distinct_values(durations, keys, "seconds", SECONDS_PER_DAY),
            stats,
            keys,
        )
        .groupBy(*stats.columns)
        .agg(
            percentile(50).alias("median_seconds"), percentile(90).alias("p90_seconds")
        )
        .select(
            *keys,
            "issue_count",
            "timed_count",
            "median_seconds",
            "p90_seconds",
            "avg_seconds",
        )
    )


def build_local_traffic_mart(
    traffic: DataFrame, time_zone: str, years: Years
) -> DataFrame:
    """Build the traffic mart by local year in `time_zone`, from typed records of any UTC year.

    `moved_rows` counts the records whose local year differs from their year in the UTC mart.
    """
    local_time = convert_timezone(lit("UTC"), lit(time_zone), "event_ts")
    # Convert only near year boundaries: offset lookups are expensive and offsets are under a day.
    is_mid_year = dayofyear("event_ts").between(2, 364)
    local_year = when(is_mid_year, col(YEAR)).otherwise(year(local_time))
    return (
        traffic.withColumn("event_year", local_year)
        .filter(col("event_year").isin(*years))
        .groupBy("user_id", "event_year")
        .agg(
            count("*").alias("record_count"),
            count_if(col(YEAR) != col("event_year")).alias("moved_rows"),
            *received_bytes_aggregates(),
        )
    )


def build_subscriber_profile(typed_feeds: Mapping[Feed, DataFrame]) -> DataFrame:
    """Aggregate charges, payments, issues and usage per subscriber and year.

    The feeds are unioned and aggregated together to avoid join fan-out.
    """
    keys = ["user_id", YEAR]
    per_device = (
        typed_feeds[TRAFFIC]
        .groupBy(*keys, to_label("device_id").alias("device"))
        .agg(
            count("*").alias("record_count"),
            F.sum("bytes_sent").alias("bytes_sent"),
            F.sum("bytes_received").alias("bytes_received"),
        )
    )
    unioned = union_all(
        [
            typed_feeds[BILLING].select(*keys, col("amount").alias("billed")),
            typed_feeds[PAYMENT].select(*keys, col("amount").alias("paid")),
            typed_feeds[ISSUE].select(*keys, lit(1).alias("issue_count")),
            per_device.withColumn(
                "device_count", col("device").isNotNull().cast("int")
            ),
        ]
    )
    return (
        unioned.filter(col("user_id").isNotNull())
        .groupBy(*keys)
        .agg(
            *(money_total(name).alias(name) for name in ("billed", "paid")),
            *(total(name).alias(name) for name in PROFILE_COUNTS),
        )
    )


def build_year_end_snapshots(
    typed_feeds: Mapping[Feed, DataFrame], last_year: int
) -> DataFrame:
    """Snapshot each subscriber's phone and latest activity per feed at the end of every year.

    A subscriber appears from their first year through `last_year`. Rows are aggregated per
    subscriber and year before they are forward-filled.
    """
    phone = to_label("phone")
    dated_phone = when(phone.isNotNull(), struct("pay_date", phone.alias("phone")))
    measures = {
        feed: {name: feed.time_field.typed_name} for feed, name in LAST_ACTIVITY.items()
    }
    measures[PAYMENT]["phone_seen"] = dated_phone
    per_feed = (
        typed_feeds[feed]
        .filter(col("user_id").isNotNull() & (col(YEAR) <= last_year))
        .groupBy("user_id", YEAR)
        .agg(*(F.max(expr).alias(name) for name, expr in exprs.items()))
        for feed, exprs in measures.items()
    )
    user_window = Window.partitionBy("user_id").orderBy(YEAR)
    forward_filled = union_all(per_feed).select(
        "user_id",
        YEAR,
        lead(YEAR, default=last_year + 1).over(user_window).alias("next_year"),
        F.max("phone_seen").over(user_window)["phone"].alias("phone"),
        *(F.max(name).over(user_window).alias(name) for name in LAST_ACTIVITY.values()),
    )
    snapshots = forward_filled.filter(col("next_year") > col(YEAR)).withColumn(
        "snapshot_year", explode(sequence(col(YEAR) + 1, "next_year"))
    )
    snapshot_at = year_start(col("snapshot_year")).alias("snapshot_at")
    return snapshots.select("user_id", snapshot_at, "phone", *LAST_ACTIVITY.values())
