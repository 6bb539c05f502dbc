"""Feeds delivered as delimited text, one record per line.

Lines are split manually because the CSV reader drops empty lines and cannot distinguish
an empty field from a null.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, get, split, when

from vaultmart.functions.evaluation import prevent_inlining
from vaultmart.sources.feeds import FEEDS, Feed, Field, Staging, read_declared
from vaultmart.sources.folders import Folder
from vaultmart.sources.tables import Table

# Hive's default text format: no quoting and no escapes.
FIELD_SEPARATOR = "\x01"
LINE_SEPARATOR = "\n"
NULL_MARKER = r"\N"
INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"

# Late-arriving lines that are not in staging yet.
LATE_LINES = Table(
    "feed_lines",
    {
        "file_name": "string",
        "line_no": "bigint",
        "feed": "string",
        "delivered_at": "timestamp_ntz",
        "raw_line": "string",
    },
)


def read_late_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `feed_lines`, the raw lines of late-arriving files."""
    return read_declared(spark, data_dir, LATE_LINES)


def parse_lines(lines: DataFrame, feed: Feed, *extra_columns: str) -> DataFrame:
    """Parse each `raw_line` into the staging columns of `feed`, followed by `extra_columns`.

    Malformed lines never raise: missing fields are null and surplus fields are ignored.
    """
    parts = split("raw_line", FIELD_SEPARATOR, len(feed.fields) + 1)
    values = [
        _cast_staged_field(field, get("parts", i))
        for i, field in enumerate(feed.fields)
    ]
    return lines.withColumn("parts", prevent_inlining(parts)).select(
        *values, *extra_columns
    )


def parse_feed_lines(lines: DataFrame, feed: Feed, *extra_columns: str) -> DataFrame:
    """Filter `lines` to a single feed and parse them."""
    return parse_lines(lines.filter(col("feed") == feed.name), feed, *extra_columns)


def staged_time(feed: Feed) -> Column:
    """Extract the time field that determines the year, assuming `raw_line` belongs to `feed`."""
    index = feed.fields.index(feed.time_field)
    return _cast_staged_field(
        feed.time_field, get(split("raw_line", FIELD_SEPARATOR, index + 2), index)
    )


def write_feed_files(lines: DataFrame, root: Folder) -> None:
    """Append lines as text files partitioned by feed. Lines of unknown feeds are ignored."""
    known_lines = lines.filter(col("feed").isin(*(feed.name for feed in FEEDS)))
    writer = (
        known_lines.select("feed", "raw_line").write.mode("append").partitionBy("feed")
    )
    writer.text(root.path, lineSep=LINE_SEPARATOR)
    for feed in FEEDS:
        _feed_folder(root, feed).make()


def read_feed_files(root: Folder, feed: Feed) -> DataFrame:
    """Read the text files in `<root>/feed=<name>` as the feed's staging table."""
    lines = root.spark.read.text(_feed_folder(root, feed).path, lineSep=LINE_SEPARATOR)
    return parse_lines(lines.select(col("value").alias("raw_line")), feed)


def read_delivered_feeds(root: Folder) -> Staging:
    """Read the text files of every feed that has a folder in `root`."""
    entries = root.entries()
    delivered_feeds = (
        feed for feed in FEEDS if _feed_folder(root, feed).name in entries
    )
    return {feed: read_feed_files(root, feed) for feed in delivered_feeds}


def _feed_folder(root: Folder, feed: Feed) -> Folder:
    return root / f"feed={feed.name}"


def _cast_staged_field(field: Field, text: Column) -> Column:
    if field.staged_type == "string":
        return when(text != NULL_MARKER, text).alias(field.name)
    return when(text.rlike(INTEGER_PATTERN), text.try_cast(field.staged_type)).alias(
        field.name
    )
