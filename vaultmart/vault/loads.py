"""Load builders for any vault definition."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from vaultmart.plans.loads import ClearMode, Load, LoadContext
from vaultmart.sources.tables import YEAR
from vaultmart.vault.keys import get_new_keys
from vaultmart.vault.model import ComparisonScope, Hub, Link, Satellite, Vault
from vaultmart.vault.satellites import get_changed_rows, get_backfill_rows


def build_hashed_load(
    vault: Vault, read_source: Callable[[LoadContext], DataFrame]
) -> Load:
    """Build the load that overwrites a year of the hashed table with cleaned source rows.

    Each task sorts its rows by key so that hashes compress well regardless of key cardinality.
    """
    sort_columns = [YEAR, *(hub.column for hub in vault.hubs)]

    def build_rows(context: LoadContext) -> DataFrame:
        return vault.hashed(read_source(context).sortWithinPartitions(*sort_columns))

    return Load(vault.hashed_table, build_rows)


def build_key_load(vault: Vault, target: Hub | Link) -> Load:
    """Build the load that appends new keys to a hub or link, which other vaults may also load."""

    def build_rows(context: LoadContext) -> DataFrame:
        return get_new_keys(target, context.read(vault.hashed_table), context.stored())

    return Load(
        target.table,
        build_rows,
        ClearMode.NOTHING,
        label=f"_from_{vault.record_source}",
    )


def build_satellite_load(vault: Vault, satellite: Satellite) -> Load:
    """Build the load that appends new and changed versions to a satellite."""
    compares_history = satellite.compares is ComparisonScope.HISTORY

    def can_load_in_one_pass(context: LoadContext) -> bool:
        if context.years is None or not context.starts_empty:
            return False
        hashed_years = {
            int(partition.value)
            for partition in context.warehouse.parts(vault.hashed_table)
        }
        return not compares_history or all(
            year > context.years[-1] for year in hashed_years - set(context.years)
        )

    def build_rows(context: LoadContext) -> DataFrame:
        source_df = context.read(vault.hashed_table)
        if context.years and len(context.years) > 1:
            return get_backfill_rows(satellite, source_df, context.years)
        if context.years and compares_history:
            source_df = context.warehouse.read(vault.hashed_table).filter(
                col(YEAR) <= context.years[0]
            )
        return get_changed_rows(satellite, source_df, context.stored())

    return Load(
        satellite.table, build_rows, ClearMode.NOTHING, in_one_pass=can_load_in_one_pass
    )


def build_append_stages(
    vault: Vault, *targets: Hub | Link | Satellite
) -> list[list[Load]]:
    """Build the stages after hashing: hubs and links, then satellites (only `targets` if given)."""
    selected_vault = vault.only(*targets) if targets else vault
    return [
        [
            build_key_load(vault, target)
            for target in (*selected_vault.hubs, *selected_vault.links)
        ],
        [
            build_satellite_load(vault, satellite)
            for satellite in selected_vault.satellites
        ],
    ]
