"""Approximate aggregations that scan the usage records once and shuffle only sketches."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    call_function,
    col,
    count,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    month,
    percentile_approx,
    when,
    xxhash64,
)

from vaultmart.functions.periods import year_month
from vaultmart.sources.tables import YEAR, yearly_table

# 2 ** 14 registers: each sketch uses at most 16 KiB and has a standard error of 0.8%.
SKETCH_BITS = 14
SKETCHED_COLUMNS = {
    "user": "user_id",
    "device": "device_id",
    "address": "device_ip_addr",
}
MONTHLY_SKETCHES = yearly_table(
    "dm_activity_sketch",
    {
        "event_month": "int",
        "record_count": "bigint",
        **{f"{name}_sketch": "binary" for name in SKETCHED_COLUMNS},
    },
)

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def build_monthly_sketches(traffic_df: DataFrame) -> DataFrame:
    """Build monthly HyperLogLog sketches of subscribers, devices and IP addresses.

    Values are hashed first because the sketch would otherwise ignore empty strings.
    """
    sketches = [
        hll_sketch_agg(when(col(column).isNotNull(), xxhash64(column)), SKETCH_BITS)
        for column in SKETCHED_COLUMNS.values()
    ]
    return traffic_df.groupBy(YEAR, month("event_ts").alias("event_month")).agg(
        count("*").alias("record_count"),
        *(
            sketch.alias(f"{name}_sketch")
            for name, sketch in zip(SKETCHED_COLUMNS, sketches)
        ),
    )


def estimate_distinct_activity(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct counts per month, per year and overall by merging monthly sketches."""
    grain = get(lit(["month", "year", "all"]), bit_count(grouping_id()))
    estimates = {
        f"{name}_estimate": hll_sketch_estimate(hll_union_agg(f"{name}_sketch"))
        for name in SKETCHED_COLUMNS
    }
    return (
        sketches_df.withColumnRenamed(YEAR, "event_year")
        .rollup("event_year", "event_month")
        .agg(
            grain.alias("grain"),
            F.sum("record_count").alias("record_count"),
            *(estimate.alias(name) for name, estimate in estimates.items()),
        )
        .select("grain", "event_year", "event_month", "record_count", *estimates)
    )


def estimate_monthly_quantiles(traffic_df: DataFrame) -> DataFrame:
    """Estimate the median and upper percentiles of each month's received bytes."""
    quantiles = percentile_approx(
        "bytes_received", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        traffic_df.groupBy(year_month(col("event_ts")).alias("usage_month"))
        .agg(
            count("bytes_received").alias("value_count"),
            *(quantiles[i].alias(name) for i, name in enumerate(QUANTILES)),
        )
        .filter(col("value_count") > 0)
    )


def find_heavy_hitters(traffic_df: DataFrame, share: float = 0.002) -> DataFrame:
    """Find all subscribers with at least `share` of a year's records, and none below `share / 2`.

    A frequent-items sketch with k counters has an error below 3n/k for n records. It is sized
    to keep the error within `share / 5`, and the threshold is the midpoint of the two bounds.
    """
    max_heavy_hitters = ceil(2 / share)
    num_counters = ceil(15 / share)
    frequent_items = call_function(
        "approx_top_k", col("user_id"), lit(max_heavy_hitters), lit(num_counters)
    )
    return (
        traffic_df.filter(col("user_id").isNotNull())
        .groupBy(YEAR)
        .agg(frequent_items.alias("frequent"), count("*").alias("year_records"))
        .select(
            YEAR,
            inline("frequent").alias("user_id", "estimated_records"),
            "year_records",
        )
        .filter(col("estimated_records") >= col("year_records") * (0.75 * share))
    )
