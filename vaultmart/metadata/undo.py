"""Delete rows from any Parquet table in the catalog, with a durable undo log.

Before a table is modified, its file listing and a backup of the partitions affected by the delete
are saved to a folder. Any process can later use them to roll back both the delete and any appends.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, broadcast, col, lit

from vaultmart.operators.joins import join_on, union_all
from vaultmart.session import setting
from vaultmart.sources.files import (
    SOURCE_FILE,
    serialize_file_listing,
    read_file_listings,
    with_source_file,
)
from vaultmart.sources.folders import Folder
from vaultmart.sources.sql_text import describe_table, literal

# Entries in an undo folder. A snapshot is valid only once its `<name>_COMPLETE` marker exists.
TABLE_NAME = "table.txt"
FILES = "files.txt"
BEFORE_DELETE = "before_delete"
RESTORED = "restored"
# Flags the snapshot rows to keep in the table. Other rows only identify a partition to overwrite.
KEEP_FLAG = "_stays"


@dataclass(frozen=True)
class Undo:
    """Undo log that stores one table's pre-change state in `folder`."""

    folder: Folder
    table: str

    @classmethod
    def begin(cls, folder: Folder, table: str) -> "Undo":
        """Start an undo log by recording the table's current files."""
        folder.put(FILES, serialize_file_listing(folder.spark.table(table)))
        folder.put(TABLE_NAME, table.encode())
        folder.mark(f"{FILES}_COMPLETE")
        return cls(folder, table)

    @classmethod
    def found_in(cls, folder: Folder) -> "Undo | None":
        """Return the undo log in `folder`, or None if it was interrupted before any change."""
        return (
            cls(folder, *folder.lines(TABLE_NAME))
            if folder.holds(f"{FILES}_COMPLETE")
            else None
        )

    def delete(self, condition: Column, alias: str | None = None) -> None:
        """Delete the rows matching `condition` by rewriting the affected partitions."""
        df = self.folder.spark.table(self.table)
        df = (df.alias(alias) if alias else df).withColumn(
            KEEP_FLAG, ~condition.eqNullSafe(True)
        )
        self._save(BEFORE_DELETE, self._within(df, df.filter(~col(KEEP_FLAG))))
        self._overwrite(self._copy(BEFORE_DELETE))

    def restore(self) -> None:
        """Roll back the delete and any subsequent appends. Safe to retry if interrupted."""
        if not self.folder.holds(f"{RESTORED}_COMPLETE"):
            spark = self.folder.spark
            spark.catalog.refreshTable(self.table)
            if self._partition_columns:
                spark.catalog.recoverPartitions(self.table)
            original_files = read_file_listings(spark, self.folder / FILES).withColumn(
                KEEP_FLAG, lit(True)
            )
            df = with_source_file(spark.table(self.table))
            df = df.join(broadcast(original_files), SOURCE_FILE, "left")
            df = df.fillna({KEEP_FLAG: False}).drop(SOURCE_FILE)
            df = self._within(df, df.filter(~col(KEEP_FLAG)))
            if self.folder.holds(f"{BEFORE_DELETE}_COMPLETE"):
                snapshot = self._copy(BEFORE_DELETE).withColumn(KEEP_FLAG, lit(True))
                df = union_all([self._within(df, snapshot, "left_anti"), snapshot])
            self._save(RESTORED, df)
        self._overwrite(self._copy(RESTORED))

    @cached_property
    def _partition_columns(self) -> list[str]:
        return describe_table(self.folder.spark, self.table).get(
            "partition_columns", []
        )

    def _within(
        self, df: DataFrame, other_df: DataFrame, how: str = "left_semi"
    ) -> DataFrame:
        """Filter `df` to the partitions present in `other_df`, or exclude them with `left_anti`.

        A shuffle join would send each table partition through a single task. The partition values
        are broadcast instead, as they cannot outnumber the files Spark lists to plan the scan.
        """
        if columns := self._partition_columns:
            return join_on(
                df, broadcast(other_df.select(*columns).distinct()), columns, how
            )
        return df.filter(lit(other_df.isEmpty() == (how == "left_anti")))

    def _save(self, name: str, df: DataFrame) -> None:
        snapshot_dir = self.folder.make_own(name)
        df.write.parquet(snapshot_dir.path, mode="append")
        self.folder.put(f"{name}.txt", snapshot_dir.name.encode())
        self.folder.mark(f"{name}_COMPLETE")

    def _copy(self, name: str) -> DataFrame:
        spark = self.folder.spark
        schema = spark.table(self.table).withColumn(KEEP_FLAG, lit(True)).schema
        (dir_name,) = self.folder.lines(f"{name}.txt")
        return spark.read.schema(schema).parquet((self.folder / dir_name).path)

    def _overwrite(self, snapshot: DataFrame) -> None:
        """Overwrite the partitions present in `snapshot` with its retained rows, in one job."""
        partitions = snapshot.groupBy(*self._partition_columns).agg(
            bool_or(KEEP_FLAG).alias(KEEP_FLAG)
        )
        has_rows_to_write = False
        for *values, has_retained_rows in partitions.dropna(
            subset=KEEP_FLAG
        ).toLocalIterator():
            has_rows_to_write |= has_retained_rows
            if not has_retained_rows:
                self._empty(values)
        if has_rows_to_write:
            with setting(
                self.folder.spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"
            ):
                snapshot.filter(KEEP_FLAG).drop(KEEP_FLAG).write.insertInto(
                    self.table, overwrite=True
                )

    def _empty(self, values: list) -> None:
        """Truncate one partition, since dynamic overwrite skips partitions that receive no rows."""
        pairs = zip(self._partition_columns, map(literal, values))
        partition_spec = ", ".join(f"`{name}` = {value}" for name, value in pairs)
        target = (
            f"{self.table} PARTITION ({partition_spec})"
            if partition_spec
            else self.table
        )
        nulls = ["NULL"] * (
            len(self.folder.spark.table(self.table).columns) - len(values)
        )
        self.folder.spark.sql(
            f"INSERT OVERWRITE {target} SELECT {', '.join(nulls)} WHERE false"
        )
