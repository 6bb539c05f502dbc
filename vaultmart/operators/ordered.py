"""Skew-tolerant operators over the ordered rows of each key.

A window partitioned by key alone would sort a hot key in one task. These operators split each
key's rows into ordered slices, such as hours. Windows run within a slice, and state is carried
across slices through one summary row per slice.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    floor,
    inline,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from vaultmart.functions.periods import epoch_seconds, hour_start, integer_divide
from vaultmart.functions.totals import total
from vaultmart.operators.joins import join_on, union_all

ROWS_THROUGH_CURRENT = (Window.unboundedPreceding, Window.currentRow)
ROWS_BEFORE_CURRENT = (Window.unboundedPreceding, -1)


def compute_running_sums(
    df: DataFrame,
    keys: Sequence[str],
    slice_by: Column,
    order_by: Sequence[str | Column],
    columns: Sequence[str],
) -> DataFrame:
    """Replace each of `columns` with its running sum per key, including the current row.

    `slice_by` must be non-decreasing along `order_by`. Each slice is seeded with an offset row
    that holds the sums of all earlier slices.
    """
    sliced = df.withColumn("_slice", slice_by)
    totals = sliced.groupBy(*keys, "_slice").agg(
        *(F.sum(name).alias(name) for name in columns)
    )
    prior_slices_window = (
        Window.partitionBy(*keys).orderBy("_slice").rowsBetween(*ROWS_BEFORE_CURRENT)
    )
    offsets = totals.withColumns(
        {name: F.sum(name).over(prior_slices_window) for name in columns}
    )
    tagged_dfs = [
        offsets.withColumn("_is_row", lit(False)),
        sliced.withColumn("_is_row", lit(True)),
    ]
    slice_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy("_is_row", *order_by)
        .rowsBetween(*ROWS_THROUGH_CURRENT)
    )
    summed = union_all(tagged_dfs).withColumns(
        {name: F.sum(name).over(slice_window) for name in columns}
    )
    return summed.filter("_is_row").select(*df.columns)


def build_validity_intervals(
    observations: DataFrame, keys: Sequence[str], time: str, value_col: str
) -> DataFrame:
    """Build contiguous SCD Type 2 validity intervals from timestamped non-null values.

    Each run of consecutive equal values gets a `version_no`, `valid_from` and exclusive
    `valid_to`, which is null for the last version. Timestamp ties resolve to the maximum value.
    """
    hour_keys = [*keys, "_hour"]
    hour_window = Window.partitionBy(*hour_keys).orderBy("valid_from")
    runs = (
        observations.groupBy(*keys, col(time).alias("valid_from"))
        .agg(F.max(value_col).alias(value_col))
        .withColumn("_hour", hour_start(col("valid_from")))
        .withColumn(
            "_repeats", lag(value_col).over(hour_window).eqNullSafe(col(value_col))
        )
        .filter(~col("_repeats"))
        .withColumn("_at", row_number().over(hour_window))
        .withColumn("_to", lead("valid_from").over(hour_window))
    )
    runs_with_context = join_on(
        runs, _build_hour_context(runs, keys, value_col), hour_keys
    )
    return runs_with_context.filter((col("_at") > 1) | ~col("_continues")).select(
        *keys,
        (col("_offset") + col("_at")).cast("int").alias("version_no"),
        value_col,
        "valid_from",
        coalesce("_to", "_next_change").alias("valid_to"),
    )


def as_of(
    facts: DataFrame, versions: DataFrame, keys: Sequence[str], time: str
) -> DataFrame:
    """As-of join each fact to the version valid at its `time`, with nulls before the first.

    `versions` comes from `build_validity_intervals`. Facts and versions are unioned and sorted
    within each day to avoid a per-key cross join. Each day is seeded with its opening version.
    """
    version = struct(*(name for name in versions.columns if name not in keys))
    version_starts = versions.select(
        *keys, col("valid_from").alias(time), version.alias("_version")
    )
    merged = union_all([facts.withColumn("_is_fact", lit(True)), version_starts])
    merged = merged.withColumn("_day", col(time).cast("date"))
    daily_versions = merged.groupBy(*keys, "_day").agg(
        max_by("_version", "_version.valid_from").alias("_version")
    )
    latest_version = last("_version", ignorenulls=True)
    prior_days_window = (
        Window.partitionBy(*keys).orderBy("_day").rowsBetween(*ROWS_BEFORE_CURRENT)
    )
    day_window = (
        Window.partitionBy(*keys, "_day")
        .orderBy(time, "_is_fact")
        .rowsBetween(*ROWS_THROUGH_CURRENT)
    )
    return (
        union_all(
            [
                merged,
                daily_versions.withColumn(
                    "_version", latest_version.over(prior_days_window)
                ),
            ]
        )
        .withColumn("_version", latest_version.over(day_window))
        .filter("_is_fact")
        .select(*facts.columns, "_version.*")
    )


def sum_over_intervals(
    entities: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    time: str,
    spans: Mapping[str, tuple[Column, Column]],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Sum the facts matching each distinct entity's key over its `spans`, as `<measure>_<span>`.

    Spans are half-open intervals, [start, end). Each total is the difference of two running
    sums, so the cost does not grow with the length or overlap of the spans.
    """
    boundaries = [
        struct(lit(name).alias("_span"), bound.alias(time), lit(sign).alias("_sign"))
        for name, bounds in spans.items()
        for bound, sign in zip(bounds, (-1, 1))
    ]
    boundary_rows = entities.distinct().select(
        *keys, struct(*entities.columns).alias("_owner"), inline(array(*boundaries))
    )
    timestamp_totals = facts.groupBy(*keys, time).agg(
        *(F.sum(m).alias(n) for n, m in measures.items())
    )
    boundaries_first = [time, col("_sign").asc_nulls_last()]
    merged = union_all([timestamp_totals, boundary_rows])
    running_sums = compute_running_sums(
        merged, keys, col(time).cast("date"), boundaries_first, list(measures)
    )
    sums = {
        f"{name}_{span}": total(when(col("_span") == span, col("_sign") * col(name)))
        for span in spans
        for name in measures
    }
    return (
        running_sums.filter(col("_sign").isNotNull())
        .groupBy(*(col("_owner")[name].alias(name) for name in entities.columns))
        .agg(*(column.alias(name) for name, column in sums.items()))
    )


def sessionize(
    events: DataFrame,
    keys: Sequence[str],
    time: str,
    gap_seconds: int,
    measures: Mapping[str, Column],
) -> DataFrame:
    """Group each key's events into sessions, splitting on inactivity longer than `gap_seconds`.

    Returns `session_start`, `session_end` and the sums of `measures`. Events in the same bucket
    of `gap_seconds` always share a session, so they are pre-aggregated. This caps the rows per
    key regardless of event volume: 17,520 a year for a 30-minute gap.
    """
    buckets = events.groupBy(*keys, floor(epoch_seconds(col(time)) / gap_seconds)).agg(
        F.min(time).alias("session_start"),
        F.max(time).alias("session_end"),
        *(F.sum(measure).alias(name) for name, measure in measures.items()),
    )
    key_window = Window.partitionBy(*keys).orderBy("session_start")
    idle_time = col("session_start") - lag("session_end").over(key_window)
    return (
        buckets.withColumn(
            "_splits", idle_time > lit(gap_seconds).cast("interval second")
        )
        .withColumn(
            "_session",
            count_if("_splits").over(key_window.rowsBetween(*ROWS_THROUGH_CURRENT)),
        )
        .groupBy(*keys, "_session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            *(total(name).alias(name) for name in measures),
        )
        .drop("_session")
    )


def rank_distinct_values(
    df: DataFrame, keys: Sequence[str], value_col: str, slice_width: int
) -> DataFrame:
    """Return each key's distinct integer values with their ascending ranks.

    `last_position` is the 1-based position of the value's last row, or 0 for null.
    """
    value_counts = df.groupBy(*keys, value_col).agg(
        count(value_col).alias("last_position")
    )
    slice_by = integer_divide(col(value_col), slice_width)
    return compute_running_sums(
        value_counts, keys, slice_by, [value_col], ["last_position"]
    )


def _build_hour_context(
    runs: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the cross-hour state that `build_validity_intervals` needs for each key and hour.

    `_continues` is true if the hour's first value equals the preceding hour's last value.
    `_offset` converts run positions within the hour to version numbers, and `_next_change` is
    the start of the first version after the hour.
    """
    hourly_summary = runs.groupBy(*keys, "_hour").agg(
        min_by(value_col, "_at").alias("_first"),
        max_by(value_col, "_at").alias("_last"),
        F.min("valid_from").alias("_start"),
        F.min("_to").alias("_second"),
        count("*").alias("_runs"),
    )
    key_window = Window.partitionBy(*keys).orderBy("_hour")
    later_hours_window = (
        Window.partitionBy(*keys)
        .orderBy(desc("_hour"))
        .rowsBetween(*ROWS_BEFORE_CURRENT)
    )
    is_continuation = lag("_last").over(key_window).eqNullSafe(col("_first"))
    first_change = when(col("_continues"), col("_second")).otherwise(col("_start"))
    new_version_count = col("_runs") - col("_continues").cast("int")
    return hourly_summary.withColumn("_continues", is_continuation).select(
        *keys,
        "_hour",
        "_continues",
        (
            F.sum(new_version_count).over(key_window.rowsBetween(*ROWS_THROUGH_CURRENT))
            - col("_runs")
        ).alias("_offset"),
        F.min(first_change).over(later_hours_window).alias("_next_change"),
    )
