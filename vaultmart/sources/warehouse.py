"""Read and write a schema of partitioned Parquet tables in the session catalog.

Every write is a dynamic partition overwrite: Spark stages the new files and swaps them
in when the job commits, so a failed job leaves the table unchanged. Each table supports
only one writer at a time.
"""

from collections.abc import Collection, Sequence
from threading import RLock

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, raise_error, row_number, when

from vaultmart.operators.joins import join_on
from vaultmart.session import apply_defaults, scratch_folder
from vaultmart.sources.folders import Folder
from vaultmart.sources.sql_text import describe_table, literal, validate_identifier
from vaultmart.sources.tables import (
    BASE_BATCH,
    BATCH,
    EVERYTHING,
    Part,
    OverwriteScope,
    Table,
    schema_ddl,
)

# Rewrite markers: the staged copy is fully written; a later job published it during recovery.
COPY_COMPLETE_MARKER = "_COMPLETE"
COPY_PUBLISHED_MARKER = "_PUBLISHED"

# Spark's default, Snappy, cannot compress the hex digits of hash keys.
COMPRESSION = "zstd"


def get_latest_rows(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the latest row per key by batch name, without sorting the large base batch."""
    is_base = col(BATCH) == BASE_BATCH
    row_num = row_number().over(Window.partitionBy(*key).orderBy(desc(BATCH)))
    changed = (
        df.filter(~is_base).withColumn("_age", row_num).filter("_age = 1").drop("_age")
    )
    unchanged = join_on(
        df.filter(is_base), df.filter(~is_base).select(*key), key, "left_anti"
    )
    return unchanged.union(changed)


class Warehouse:
    """The tables of one schema, stored under one location and created on first use.

    The tables are external, so a later session can recover them from the location alone,
    with or without a persistent metastore.
    """

    def __init__(self, spark: SparkSession, schema: str, location: str):
        self.spark = spark
        self.schema = validate_identifier(schema)
        self.folder = Folder(spark, location).qualified()
        self._attached: set[str] = set()
        self._attaching = RLock()
        apply_defaults(spark)
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {self.schema} LOCATION {literal(self.folder.path)}"
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty temporary warehouse whose data is deleted on application exit."""
        folder = scratch_folder(spark)
        return cls(spark, folder.name, folder.path)

    def attach(self, table: Table) -> str:
        """Create the table if it does not exist and return its qualified name."""
        name = f"{self.schema}.{table.name}"
        with self._attaching:
            if table.name not in self._attached:
                self._create(table, name)
                self._attached.add(table.name)
                self._finish_rewrites(table)
        return name

    def has(self, table: Table) -> bool:
        """Return whether the table has ever been written, without creating it."""
        return (self.folder / table.name).first_entry() is not None

    def parts(self, table: Table, scope: OverwriteScope = EVERYTHING) -> set[Part]:
        """List the table's batch subpartitions within `scope`, using only catalog metadata."""
        show_sql = f"SHOW PARTITIONS {self.attach(table)}"
        if scope.values is None or scope.values:
            statements = [show_sql]
        else:
            # Filter by batch so that a streaming append does not list every earlier batch.
            statements = [
                f"{show_sql} PARTITION ({BATCH} = {literal(b)})" for b in scope.batches
            ]
        paths = (
            row.partition for sql in statements for row in self.spark.sql(sql).collect()
        )
        return set(filter(scope.covers, map(Part.from_path, paths)))

    def read(self, table: Table, values: Collection[int] | None = None) -> DataFrame:
        """Read the partitions with the given values, or the whole table."""
        df = self.read_batches(table, values)
        return (get_latest_rows(df, table.key) if table.key else df).select(
            *table.columns
        )

    def read_batches(
        self, table: Table, values: Collection[int] | None = None
    ) -> DataFrame:
        """Like `read`, but include the batch ID column and superseded rows."""
        # Any filter on a partition column makes Spark plan joins using the actual file sizes.
        df = self.spark.table(self.attach(table)).filter(f"{BATCH} IS NOT NULL")
        return (
            df
            if values is None
            else df.filter(OverwriteScope(values).covers_partition(table))
        )

    def replace(
        self, table: Table, df: DataFrame, values: Collection[int] | None = None
    ) -> None:
        """Overwrite the given partitions (default: all), clearing any with no rows in `df`."""
        self.write(table, df, OverwriteScope(values))

    def append(self, table: Table, df: DataFrame, batch: str) -> None:
        """Idempotently append `df` as the named batch, overwriting any earlier attempt."""
        self.write(
            table, df, OverwriteScope(batches=[validate_identifier(batch)]), batch
        )

    def write(
        self,
        table: Table,
        df: DataFrame,
        scope: OverwriteScope,
        batch: str | None = None,
    ) -> None:
        """Overwrite `scope` with `df`. Rows outside its partitions are written to `batch`."""
        fallback = batch or raise_error(
            f"a row lies outside the replaced part of {table.name}"
        )
        batch_column = when(scope.covers_partition(table), BASE_BATCH).otherwise(
            fallback
        )
        stale_parts = self.parts(table, scope)
        self._clear(
            table,
            stale_parts - self._overwrite(table, df, batch_column, watched=stale_parts),
        )

    def rewrite(self, table: Table, df: DataFrame) -> None:
        """Overwrite the partitions present in `df`, which may be derived from those partitions.

        Such data cannot be recomputed if the job fails mid-commit, so it is staged first.
        An interrupted rewrite is completed from the staged copy the next time the table is used.
        """
        self.attach(table)
        staging = self._rewrites(table).make_own("copy")
        df.select(*table.columns).write.mode("append").parquet(
            staging.path, compression=COMPRESSION
        )
        staging.mark(COPY_COMPLETE_MARKER)
        try:
            self._publish(table, staging)
        except BaseException:
            self._attached.discard(table.name)
            raise
        staging.unmark(COPY_COMPLETE_MARKER)
        staging.remove()

    def _create(self, table: Table, name: str) -> None:
        folder = self.folder / table.name
        folder.make()
        if not self.spark.catalog.tableExists(name):
            self.spark.sql(f"""
                CREATE TABLE IF NOT EXISTS {name} ({schema_ddl(table.columns)}, {BATCH} string)
                USING parquet
                OPTIONS (partitionOverwriteMode 'dynamic', compression '{COMPRESSION}')
                PARTITIONED BY ({", ".join(table.folder_columns)}) LOCATION {literal(folder.path)}
            """)
        else:
            self._require_as_declared(table, name)
        if folder.first_entry():
            self.spark.catalog.recoverPartitions(name)

    def _require_as_declared(self, table: Table, name: str) -> None:
        """Validate the table's location and columns. Inserts are positional, so order matters."""
        metadata = describe_table(self.spark, name)
        if (
            Folder(self.spark, metadata["location"]).qualified()
            != self.folder / table.name
        ):
            raise ValueError(f"{name} already exists, but at {metadata['location']}")
        columns = [column["name"] for column in metadata["columns"]]
        if columns != table.data_columns + table.folder_columns:
            raise ValueError(f"{name} already exists, but with the columns {columns}")

    def _overwrite(
        self, table: Table, df: DataFrame, batch_column: Column, watched: set[Part]
    ) -> set[Part]:
        """Overwrite the subpartitions present in `df` and return those that are in `watched`.

        Every write generates new file names, so overwrites are detected by comparing names.
        """

        def get_first_file(part: Part) -> str | None:
            return (self.folder / table.name / part.path(table)).first_entry()

        name = self.attach(table)
        previous_files = {part: get_first_file(part) for part in watched}
        df = df.withColumn(BATCH, batch_column).select(
            *table.data_columns, *table.folder_columns
        )
        df.write.insertInto(name, overwrite=True)
        if df.sparkSession is not self.spark:
            self.spark.catalog.refreshTable(name)
        return {
            part for part in watched if get_first_file(part) != previous_files[part]
        }

    def _clear(self, table: Table, parts: Collection[Part]) -> None:
        name = self.attach(table)
        empty_query = (
            f"SELECT {', '.join('NULL' for _ in table.data_columns)} WHERE false"
        )
        for part in parts:
            spec = ", ".join(
                f"{key} = {literal(value)}" for key, value in part.spec(table).items()
            )
            self.spark.sql(f"INSERT OVERWRITE {name} PARTITION ({spec}) {empty_query}")
            self.spark.sql(f"ALTER TABLE {name} DROP IF EXISTS PARTITION ({spec})")

    def _rewrites(self, table: Table) -> Folder:
        return self.folder / "_rewrites" / table.name

    def _finish_rewrites(self, table: Table) -> None:
        for name in self._rewrites(table).entries():
            staging = self._rewrites(table) / name
            markers = staging.entries()
            if COPY_COMPLETE_MARKER in markers and COPY_PUBLISHED_MARKER not in markers:
                self._publish(table, staging)
                staging.mark(COPY_PUBLISHED_MARKER)

    def _publish(self, table: Table, staging: Folder) -> None:
        bases = {
            p: Part(BASE_BATCH, p.value)
            for p in self.parts(table)
            if p.batch != BASE_BATCH
        }
        df = self.spark.read.schema(schema_ddl(table.columns)).parquet(staging.path)
        written = self._overwrite(
            table, df, lit(BASE_BATCH), watched=set(bases.values())
        )
        self._clear(table, [part for part, base in bases.items() if base in written])
