"""File lineage: input file listings and per-row source files, with normalized URIs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace

from vaultmart.sources.folders import Folder

SOURCE_FILE = "_source_file"


def serialize_file_listing(df: DataFrame) -> bytes:
    """Serialize the input paths of `df`, one per line, reusing the listing from scan planning."""
    return "\n".join(df.inputFiles()).encode()


def read_file_listings(spark: SparkSession, folder: Folder) -> DataFrame:
    """Read stored listings as `SOURCE_FILE`, with the partition columns of their folders."""
    lines = spark.read.text(folder.path)
    return lines.withColumn(SOURCE_FILE, _normalize_uri(col("value"))).drop("value")


def with_source_file(df: DataFrame) -> DataFrame:
    """Add `SOURCE_FILE` to a DataFrame read directly from a file source."""
    return df.withColumn(
        SOURCE_FILE, _normalize_uri(df.metadataColumn("_metadata").file_path)
    )


def _normalize_uri(uri: Column) -> Column:
    """Collapse the slashes after the scheme, since Spark emits both `file:/a` and `file:///a`."""
    return regexp_replace(uri, r"^(\w+):/+", "$1:/")
