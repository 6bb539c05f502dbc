"""Suppression list that prevents later loads from restoring erased subscribers' rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from vaultmart.functions.periods import Years
from vaultmart.operators.joins import join_on
from vaultmart.sources.feeds import Feed
from vaultmart.sources.tables import YEAR, Table
from vaultmart.sources.warehouse import Warehouse

ERASED_USERS = Table("erased_users", {"user_id": "bigint", "erased_before": "int"})


def exclude_erased(warehouse: Warehouse, df: DataFrame) -> DataFrame:
    """Filter out erased subscribers' rows, keeping any from the `erased_before` year onwards."""
    if not warehouse.has(ERASED_USERS):
        return df
    is_before_cutoff = (
        col(YEAR) < col("erased_before") if YEAR in df.columns else lit(True)
    )
    return join_on(
        df, warehouse.read(ERASED_USERS), ["user_id"], "left_anti", is_before_cutoff
    )


def get_loadable_rows(
    warehouse: Warehouse, feed: Feed, staged_df: DataFrame, years: Years | None
) -> DataFrame:
    """Return the typed rows for `years` (all if None), excluding those erased from this store."""
    return exclude_erased(warehouse, feed.loadable(staged_df, years))
