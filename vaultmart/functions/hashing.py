"""Hash keys for the vault."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, lit, lower, md5, octet_length, unhex


def hash_key(*columns: str) -> Column:
    """Return a deterministic, non-null MD5 hex digest of the columns.

    Each value is length-prefixed, so no string can be mistaken for the null marker or for a
    boundary between values.
    """
    string_cols = [F.col(name).cast("string") for name in columns]
    prefixed_cols = [
        concat(octet_length(col).cast("string"), lit(":"), col) for col in string_cols
    ]
    return md5(concat(*(coalesce(col, lit("-")) for col in prefixed_cols)))


def pack_hashes(df: DataFrame, hash_columns: Collection[str]) -> DataFrame:
    """Convert the given `hash_key` columns, where present, to binary for joins and aggregations.

    Hashes make up most of a vault row, and their hex digits do not compress in shuffles.
    """
    return df.withColumns(
        {name: unhex(name) for name in df.columns if name in hash_columns}
    )


def unpack_hashes(df: DataFrame, hash_columns: Collection[str]) -> DataFrame:
    """Convert binary hashes from `pack_hashes` back to their stored lowercase hex format."""
    return df.withColumns(
        {name: lower(F.hex(name)) for name in df.columns if name in hash_columns}
    )
