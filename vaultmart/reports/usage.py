"""Reports on typed usage records."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    desc,
    greatest,
    lit,
    regexp_extract,
    struct,
    when,
)

from vaultmart.functions.casts import to_label
from vaultmart.functions.evaluation import prevent_inlining
from vaultmart.functions.periods import hour_start, year_month
from vaultmart.functions.totals import total
from vaultmart.operators.joins import join_on
from vaultmart.operators.ordered import as_of, sessionize
from vaultmart.sources.tables import YEAR

# An octet is 0-255 without leading zeros. IPV4_PATTERN captures the first three octets.
OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"
IPV4_PATTERN = rf"\A *({OCTET}\.{OCTET}\.{OCTET})\.{OCTET} *\z"


def build_device_sessions(traffic: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Sessionize records by subscriber and device, splitting on gaps over `gap_seconds`."""
    records = traffic.filter(col("user_id").isNotNull())
    measures = {
        "record_count": lit(1),
        "bytes_sent": col("bytes_sent"),
        "bytes_received": col("bytes_received"),
    }
    normalized = records.withColumn("device_id", to_label("device_id"))
    return sessionize(
        normalized, ["user_id", "device_id"], "event_ts", gap_seconds, measures
    )


def rank_top_users(traffic: DataFrame, places: int = 10) -> DataFrame:
    """Rank each month's top subscribers by bytes received, keeping ties.

    Spark applies the rank limit within each task, so only candidate rows are shuffled.
    """
    user_totals = (
        traffic.filter(col("user_id").isNotNull() & (col("bytes_received") > 0))
        .groupBy(year_month(col("event_ts")).alias("usage_month"), "user_id")
        .agg(F.sum("bytes_received").alias("total_bytes"))
    )
    monthly_totals = user_totals.groupBy("usage_month").agg(
        F.sum(col("total_bytes").cast("decimal(38,0)"))
        .cast("double")
        .alias("month_bytes")
    )
    rank = F.rank().over(Window.partitionBy("usage_month").orderBy(desc("total_bytes")))
    top_users = user_totals.withColumn("user_rank", rank).filter(
        col("user_rank") <= places
    )
    share = (col("total_bytes") / col("month_bytes")).alias("month_share")
    return join_on(top_users, monthly_totals, ["usage_month"]).select(
        "usage_month", "user_id", "user_rank", "total_bytes", share
    )


def find_subnet_peak_hours(traffic: DataFrame) -> DataFrame:
    """Find the peak traffic hour per year for each IPv4 /24 subnet.

    One aggregation uses grouping sets for hours and subscribers, so the input is scanned once.
    """
    sent, received = (
        greatest(name, lit(0)) for name in ("bytes_sent", "bytes_received")
    )
    records = traffic.select(
        YEAR,
        prevent_inlining(regexp_extract("device_ip_addr", IPV4_PATTERN, 1)).alias(
            "network"
        ),
        hour_start(col("event_ts")).alias("hour"),
        "user_id",
        (sent.cast("bigint") + received).alias("load"),
    ).filter(col("network") != "")
    keys = [YEAR, "network"]
    grouped = records.groupingSets(
        [[*keys, "hour"], [*keys, "user_id"]], *keys, "hour", "user_id"
    )
    hourly_load = when(col("hour").isNotNull(), col("load"))
    peak_sort_key = struct((-col("load")).alias("negated"), "hour")
    return (
        grouped.agg(F.sum("load").alias("load"))
        .groupBy(YEAR, concat("network", lit(".0/24")).alias("subnet"))
        .agg(
            F.sum(hourly_load).alias("total_bytes"),
            F.min(when(col("hour").isNotNull(), peak_sort_key))["hour"].alias(
                "peak_hour"
            ),
            F.max(hourly_load).alias("peak_bytes"),
            count("user_id").alias("user_count"),
        )
    )


def aggregate_usage_by_phone(traffic: DataFrame, phones: DataFrame) -> DataFrame:
    """Aggregate each subscriber's usage by the version of `phones` valid at event time.

    Records that predate the first version get version 0 and a null phone. Records are
    pre-aggregated per second, which bounds the row count per subscriber and day.
    """
    usage_per_second = (
        traffic.filter(col("user_id").isNotNull())
        .groupBy("user_id", "event_ts")
        .agg(count("*").alias("records"), F.sum("bytes_received").alias("received"))
    )
    return (
        as_of(usage_per_second, phones, ["user_id"], "event_ts")
        .groupBy("user_id", coalesce("version_no", lit(0)).alias("version_no"), "phone")
        .agg(
            F.sum("records").alias("record_count"),
            F.min("event_ts").alias("first_event_ts"),
            F.max("event_ts").alias("last_event_ts"),
            total("received").alias("bytes_received"),
        )
    )
