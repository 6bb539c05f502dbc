"""Null-safe joins and related helpers.

Null-safe keys also help with skew. They make Spark reshuffle both sides, even one that was just
aggregated by the same key, which adaptive query execution (AQE) requires to split a skewed key
across tasks. Nothing here is broadcast unless its size has been measured.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, struct

# Maximum measured row count for broadcasting a set of keys.
MAX_BROADCAST_ROWS = 500_000


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *conditions: Column,
) -> DataFrame:
    """Join on null-safe equality of `keys` and any extra `conditions`, keeping the left keys.

    `how` is inner, left, left_semi or left_anti.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    keys_match = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return left.join(
        right.withColumnsRenamed(aliases), [keys_match, *conditions], how
    ).drop(*aliases.values())


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Eagerly count `keys` and add a broadcast hint if the count is within the threshold.

    AQE would also choose a broadcast, but only after shuffling the other side of the join.
    """
    return broadcast(keys) if keys.count() <= MAX_BROADCAST_ROWS else keys


def filter_by_batch_keys(
    stored: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep the rows of a large table whose `keys` occur in a cached batch.

    An outer or anti join of the batch with the table would shuffle the whole table. A semi join
    lets Spark broadcast a batch that it has measured as small and only scan the table.
    """
    return join_on(stored, batch_df.select(*keys).distinct(), keys, "left_semi")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def max_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each key with its maximum `order_by` tuple. Nulls sort lowest."""
    max_df = df.groupBy(*keys).agg(F.max(struct(*order_by)).alias("_best"))
    return max_df.select(*keys, "_best.*")


def latest_with_ties(df: DataFrame, keys: Sequence[str], time: str) -> DataFrame:
    """Keep the latest rows per key, including ties. The `time` column must not contain nulls.

    Equivalent to filtering on `rank() = 1`, but a window would send all ties for a key to one
    task. Only keys with more than one distinct timestamp can have superseded rows.
    """
    time_bounds = (
        df.groupBy(*keys)
        .agg(F.min(time).alias("_oldest"), F.max(time).alias("_newest"))
        .filter("_oldest < _newest")
    )
    is_superseded = col(time) < col("_newest")
    return join_on(df, time_bounds, keys, "left_anti", is_superseded)
