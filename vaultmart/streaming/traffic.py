"""Streaming jobs for staged usage records. Each processes all years, or only `years`.

No job uses a watermark: records can arrive years late, and all of them must be counted.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import DataStreamWriter

from vaultmart.functions.periods import Years, hour_start
from vaultmart.functions.totals import total
from vaultmart.lake.loaded_files import filter_unloaded_rows
from vaultmart.lake.tables import (
    RECEIVED_BYTES_COLUMNS,
    TYPED_TABLES,
    received_bytes_aggregates,
)
from vaultmart.operators.joins import union_all
from vaultmart.operators.rewrites import get_partition_values
from vaultmart.plans.erased import get_loadable_rows, exclude_erased
from vaultmart.session import cached
from vaultmart.sources.feeds import TRAFFIC
from vaultmart.sources.files import with_source_file
from vaultmart.sources.tables import BATCH, YEAR, Table, yearly_table
from vaultmart.sources.warehouse import Warehouse
from vaultmart.streaming.sinks import (
    DAY,
    append_deduplicated,
    build_batch_writer,
    build_upsert_writer,
)

LIVE_MART = Table(
    "dm_traffic_live",
    {
        "user_id": "bigint",
        "event_year": "int",
        "record_count": "bigint",
        **RECEIVED_BYTES_COLUMNS,
    },
    partition_by="event_year",
    key=("user_id", "event_year"),
)

HOUR_MEASURES = ("record_count", "user_count", "bytes_sent", "bytes_received")
LAST_BATCH = "last_batch"
HOURS = yearly_table(
    "dm_traffic_hour",
    {
        "hour_start": "timestamp_ntz",
        **dict.fromkeys(HOUR_MEASURES, "bigint"),
        LAST_BATCH: "string",
    },
)
# Subscribers already counted in each hour, used for exact distinct counts.
USER_HOURS = yearly_table(
    "dm_traffic_user_hour",
    {"hour_start": "timestamp_ntz", "user_id": "bigint", DAY: "date"},
)


def ingest_traffic(
    warehouse: Warehouse, staged_df: DataFrame, years: Years | None = None
) -> DataStreamWriter:
    """Cast incoming records and append them to the lake's year-partitioned traffic table.

    A later yearly run overwrites that year's micro-batches, which also compacts them.
    Records that a yearly run has already loaded from the same file are skipped.
    """
    table = TYPED_TABLES[TRAFFIC]

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        batch_df = filter_unloaded_rows(warehouse, table, batch_df)
        warehouse.append(table, exclude_erased(warehouse, batch_df), batch_name)

    typed_df = TRAFFIC.loadable(with_source_file(staged_df), years)
    return build_batch_writer(typed_df, warehouse, "traffic_ingest", write_batch)


def maintain_mart(
    warehouse: Warehouse, staged_df: DataFrame, years: Years | None = None
) -> DataStreamWriter:
    """Incrementally update the yearly traffic mart, keeping one small state row per mart row."""
    mart_df = (
        get_loadable_rows(warehouse, TRAFFIC, staged_df, years)
        .groupBy("user_id", col(YEAR).alias("event_year"))
        .agg(count("*").alias("record_count"), *received_bytes_aggregates())
    )
    return build_upsert_writer(mart_df, warehouse, LIVE_MART)


def maintain_hours(
    warehouse: Warehouse, staged_df: DataFrame, years: Years | None = None
) -> DataStreamWriter:
    """Maintain traffic totals per event-time hour, with exact distinct subscriber counts.

    Subscriber-hour pairs are too numerous to keep in state indefinitely, so they live in a table.
    Each micro-batch adds its records, and any subscribers new to an hour, to the existing totals.
    The totals record the last batch applied, so a replayed batch is not double-counted.
    """

    def merge_hourly_totals(
        incoming_df: DataFrame, existing_df: DataFrame, batch_name: str
    ) -> None:
        append_deduplicated(
            warehouse, USER_HOURS, incoming_df.dropna(subset="user_id"), batch_name
        )
        new_user_hours_df = warehouse.read_batches(USER_HOURS).filter(
            col(BATCH) == batch_name
        )
        combined_df = union_all(
            [
                existing_df,
                incoming_df,
                new_user_hours_df.withColumn("user_count", lit(1)),
            ]
        )
        hourly_df = combined_df.groupBy(YEAR, "hour_start").agg(
            *_sum_columns(*HOUR_MEASURES)
        )
        warehouse.rewrite(HOURS, hourly_df.withColumn(LAST_BATCH, lit(batch_name)))

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        event_time = col("event_ts")
        events_df = batch_df.withColumns(
            {"hour_start": hour_start(event_time), DAY: event_time.cast("date")}
        )
        user_hours_df = events_df.groupBy(*USER_HOURS.columns).agg(
            count("*").alias("record_count"),
            *_sum_columns("bytes_sent", "bytes_received")
        )
        with cached(user_hours_df) as incoming_df:
            existing_df = warehouse.read(HOURS, get_partition_values(incoming_df, YEAR))
            if existing_df.filter(col(LAST_BATCH) == batch_name).isEmpty():
                merge_hourly_totals(incoming_df, existing_df, batch_name)

    return build_batch_writer(
        get_loadable_rows(warehouse, TRAFFIC, staged_df, years),
        warehouse,
        HOURS.name,
        write_batch,
    )


def _sum_columns(*names: str) -> list[Column]:
    return [total(name).alias(name) for name in names]
