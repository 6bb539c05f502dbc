"""Recovery drills: inject a write failure at a chosen table to test how a run recovers."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import assert_true, col

from vaultmart.sources.tables import OverwriteScope, Table
from vaultmart.sources.warehouse import Warehouse

INJECTED_FAILURE_MESSAGE = "stopped by a recovery drill"


class InjectedFailure(Exception):
    """Raised by a recovery drill to simulate a write failure."""


class _FailBeforeWriteWarehouse(Warehouse):
    """A warehouse that shares another's storage but fails writes to the given tables."""

    def __init__(self, warehouse: Warehouse, *tables: Table):
        super().__init__(warehouse.spark, warehouse.schema, warehouse.folder.path)
        self._failing = {table.name for table in tables}

    def write(
        self,
        table: Table,
        df: DataFrame,
        scope: OverwriteScope,
        batch: str | None = None,
    ) -> None:
        if table.name not in self._failing:
            return super().write(table, df, scope, batch)
        self._attempt(table, df, scope, batch)
        raise InjectedFailure(f"{table.name}: {INJECTED_FAILURE_MESSAGE}")

    def _attempt(
        self, table: Table, df: DataFrame, scope: OverwriteScope, batch: str | None
    ) -> None:
        """Hook for running a partial write before the failure is raised. No-op by default."""


class _FailDuringWriteWarehouse(_FailBeforeWriteWarehouse):
    def _attempt(
        self, table: Table, df: DataFrame, scope: OverwriteScope, batch: str | None
    ) -> None:
        failing_partition = self.spark.range(1, numPartitions=1).filter(
            assert_true(col("id") < 0, INJECTED_FAILURE_MESSAGE).isNull()
        )
        failing_df = df.unionByName(
            failing_partition.select(), allowMissingColumns=True
        )
        try:
            Warehouse.write(self, table, failing_df, scope, batch)
        except PySparkException as error:
            if INJECTED_FAILURE_MESSAGE not in str(error):
                raise


@contextmanager
def failing_at(
    warehouse: Warehouse, *tables: Table, midway: bool = False
) -> Iterator[Warehouse]:
    """Yield a warehouse whose writes to `tables` fail, suppressing only the injected failure.

    With `midway`, Spark starts writing the table and one task of that job fails.
    """
    try:
        yield (_FailDuringWriteWarehouse if midway else _FailBeforeWriteWarehouse)(
            warehouse, *tables
        )
    except Exception as error:
        if not isinstance(error.__cause__ or error, InjectedFailure):
            raise
