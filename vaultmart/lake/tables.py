"""Lake table definitions and the traffic mart aggregation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from vaultmart.sources.feeds import FEEDS
from vaultmart.sources.tables import YEAR, yearly_table

TYPED_TABLES = {
    feed: yearly_table(f"ods_{feed.name}", feed.typed_columns) for feed in FEEDS
}
# Late-arriving rows that bypassed staging, one batch per delivery. Yearly loads also read them.
LATE_TABLES = {
    feed: yearly_table(f"late_{feed.name}", feed.typed_columns) for feed in FEEDS
}

RECEIVED_BYTES_COLUMNS = {
    "max_bytes_received": "int",
    "min_bytes_received": "int",
    "avg_bytes_received": "float",
}
TRAFFIC_MART = yearly_table(
    "dm_traffic", {"user_id": "bigint", **RECEIVED_BYTES_COLUMNS, "event_year": "int"}
)

LAKE_TABLES = (*TYPED_TABLES.values(), TRAFFIC_MART)


def received_bytes_aggregates() -> list[Column]:
    """Return the mart's aggregate expressions: maximum, minimum and average `bytes_received`."""
    return [
        F.max("bytes_received").alias("max_bytes_received"),
        F.min("bytes_received").alias("min_bytes_received"),
        avg("bytes_received").cast("float").alias("avg_bytes_received"),
    ]


def build_traffic_mart(traffic_df: DataFrame) -> DataFrame:
    """Aggregate typed usage records to one mart row per subscriber and year."""
    mart_df = traffic_df.groupBy("user_id", YEAR).agg(*received_bytes_aggregates())
    return mart_df.withColumn("event_year", col(YEAR))
