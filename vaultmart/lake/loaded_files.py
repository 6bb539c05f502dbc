"""Manifests of the staging files read by each year's last load, so streaming can skip them."""

from pyspark.sql import DataFrame

from vaultmart.functions.periods import Years
from vaultmart.sources.files import (
    SOURCE_FILE,
    serialize_file_listing,
    read_file_listings,
)
from vaultmart.sources.folders import Folder
from vaultmart.sources.tables import YEAR, Table
from vaultmart.sources.warehouse import Warehouse


def record_loaded_files(
    warehouse: Warehouse, table: Table, staged_df: DataFrame, years: Years
) -> None:
    """Write a manifest of the source files of `staged_df` for each year being loaded."""
    manifest = serialize_file_listing(staged_df)
    for year in years:
        _get_manifest_folder(warehouse, table).put(f"{YEAR}={year}/files.txt", manifest)


def filter_unloaded_rows(
    warehouse: Warehouse, table: Table, typed_df: DataFrame
) -> DataFrame:
    """Keep the typed rows whose `SOURCE_FILE` is not in the manifest of their year's last load."""
    manifest_folder = _get_manifest_folder(warehouse, table)
    if manifest_folder.first_entry() is None:
        return typed_df
    loaded_files_df = read_file_listings(typed_df.sparkSession, manifest_folder)
    return typed_df.join(loaded_files_df, [SOURCE_FILE, YEAR], "left_anti")


def _get_manifest_folder(warehouse: Warehouse, table: Table) -> Folder:
    return warehouse.folder / "_loaded_files" / table.name
