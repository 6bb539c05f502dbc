"""Queries that replay a streaming job over a feed directory, with a stop and restart mid-stream."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from vaultmart.functions.periods import HISTORY_YEARS, Years
from vaultmart.functions.totals import total
from vaultmart.lake.tables import TYPED_TABLES
from vaultmart.operators.rewrites import compact
from vaultmart.sources.feeds import TRAFFIC
from vaultmart.sources.tables import BATCH, YEAR, Table
from vaultmart.sources.warehouse import Warehouse
from vaultmart.streaming import payments, routing, traffic
from vaultmart.streaming.arrivals import StreamJob, replay
from vaultmart.streaming.jobs import JOB_TABLES
from vaultmart.streaming.sinks import DAY
from vaultmart.vault.keys import with_business_keys
from vaultmart.vault.model import LOAD_DATE
from vaultmart.vault.payments import LINK_COLUMNS, PAYMENT_LINK


def stream_traffic_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast usage records as their files arrive and append them to the lake exactly once."""
    return _replay_stream(spark, data_dir, traffic.ingest_traffic).read(
        TYPED_TABLES[TRAFFIC]
    )


def stream_traffic_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the traffic stream's micro-batches in the lake and summarize each year partition."""
    table = TYPED_TABLES[TRAFFIC]
    lake = _replay_stream(spark, data_dir, traffic.ingest_traffic)
    compact(lake, table)
    grouped_by_year = lake.read_batches(table).groupBy(YEAR)
    return grouped_by_year.agg(
        count_distinct(BATCH).alias("batch_count"),
        count("*").alias("row_count"),
        total("bytes_received").alias("bytes_received"),
    )


def stream_traffic_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the yearly traffic mart from a stream of usage records."""
    return _replay_stream(spark, data_dir, traffic.maintain_mart).read(
        traffic.LIVE_MART
    )


def stream_traffic_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate network traffic per hour, updating past hours when late records arrive."""
    hourly_df = _replay_stream(spark, data_dir, traffic.maintain_hours).read(
        traffic.HOURS
    )
    return hourly_df.select("hour_start", *traffic.HOUR_MEASURES)


def stream_feed_files_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route incoming lines to typed tables or quarantine, and return a load summary per file."""
    return routing.summarize_file_loads(
        _replay_stream(spark, data_dir, routing.route_lines)
    )


def stream_payment_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a stream of payments, no matter how late the duplicates arrive."""
    warehouse = _replay_stream(spark, data_dir, payments.pass_on_once)
    return warehouse.read(payments.DISTINCT_PAYMENTS).drop(DAY)


def stream_vault_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the hubs and payment link from a stream, and return the link with its business keys."""
    warehouse = _replay_stream(spark, data_dir, payments.feed_vault_keys, years=None)
    link_df = with_business_keys(
        warehouse, warehouse.read(PAYMENT_LINK.table), PAYMENT_LINK.hubs
    )
    return link_df.select(PAYMENT_LINK.hash_key, *LINK_COLUMNS, LOAD_DATE)


def stream_current_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each subscriber's current phone number from payments that arrive out of order."""
    return _read_data_columns(
        _replay_stream(spark, data_dir, payments.maintain_phones),
        payments.CURRENT_PHONES,
    )


def stream_period_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the charge and payment streams per subscriber and billing month."""
    return _read_data_columns(
        _replay_stream(spark, data_dir, payments.maintain_settlements),
        payments.SETTLEMENTS,
    )


def _replay_stream(
    spark: SparkSession,
    data_dir: str,
    job: StreamJob,
    years: Years | None = HISTORY_YEARS,
) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    replay(partial(job, years=years), warehouse, data_dir, *JOB_TABLES[job].inputs)
    return warehouse


def _read_data_columns(warehouse: Warehouse, table: Table) -> DataFrame:
    return warehouse.read(table).select(*table.data_columns)
