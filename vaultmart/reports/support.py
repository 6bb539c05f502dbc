"""Reports on support issues."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    inline,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from vaultmart.functions.casts import to_label
from vaultmart.functions.evaluation import prevent_inlining
from vaultmart.operators.ordered import sum_over_intervals


def compute_daily_backlog(
    issues_df: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Count opened, closed and still open issues per service and day.

    `issues_df` holds typed issues from any year, including open ones. Each yields one open event
    and at most one close event; only the daily aggregates are exploded to fill days without events.
    """
    start = col("start_time")
    end = col("end_time")
    day = col("day")
    day_before_range = lit(first_day - timedelta(days=1))
    events = [
        struct(
            timestamp.cast("date").alias("day"), lit(timestamp is start).alias("opens")
        )
        for timestamp in (start, end)
    ]
    daily_counts_df = (
        issues_df.withColumn("start_time", prevent_inlining(start))
        .filter(start <= coalesce(end, start))
        .select(to_label("service").alias("service"), inline(array(*events)))
        .filter(day <= last_day)
        .groupBy("service", greatest(day, day_before_range).alias("day"))
        .agg(count_if("opens").alias("opened"), count_if(~col("opens")).alias("closed"))
    )
    service_window = Window.partitionBy("service").orderBy("day")
    intervals_df = daily_counts_df.withColumns(
        {
            "backlog": F.sum(col("opened") - col("closed")).over(service_window),
            "until": coalesce(
                date_sub(lead(day).over(service_window), 1), lit(last_day)
            ),
        }
    )
    interval_end = when(col("backlog") > 0, col("until")).otherwise(day)
    exploded_df = intervals_df.withColumn(
        "offset", explode(sequence(lit(0), datediff(interval_end, day)))
    )
    count_exprs = [
        when(col("offset") == 0, col(name)).otherwise(0).alias(name)
        for name in ("opened", "closed")
    ]
    calendar_day = date_add(day, col("offset")).alias("calendar_day")
    backlog_df = exploded_df.select("service", calendar_day, *count_exprs, "backlog")
    return backlog_df.filter(col("calendar_day") >= first_day)


def compare_usage_around_issues(
    issues_df: DataFrame, traffic_df: DataFrame
) -> DataFrame:
    """Compare a subscriber's traffic during each issue with the preceding equal-length interval."""
    start = col("start_time")
    end = col("end_time")
    has_user_id = col("user_id").isNotNull()
    return sum_over_intervals(
        issues_df.filter(has_user_id & (start < end)).select("user_id", start, end),
        traffic_df.filter(has_user_id),
        keys=["user_id"],
        time="event_ts",
        spans={"during": (start, end), "before": (start - (end - start), start)},
        measures={"records": lit(1), "bytes": col("bytes_received")},
    )
