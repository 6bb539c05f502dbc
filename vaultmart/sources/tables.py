"""Definitions of warehouse tables, their partitions and overwrite scopes."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

YEAR = "period_year"

# Every partition is subpartitioned by batch ID. This makes appends idempotent: a retry
# overwrites only the rows of its own batch.
BATCH = "batch_id"
# Batch ID of rows written by a full partition overwrite.
BASE_BATCH = "base"


def schema_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL string."""
    return ", ".join(f"{name} {type_name}" for name, type_name in columns.items())


@dataclass(frozen=True, eq=False)
class Table:
    """A Parquet table definition with a schema and an optional partition column.

    In a table with a `key`, a row is superseded by one with the same key in a later batch.
    `hashes` lists the columns generated by `hash_key`, which can be packed for a shuffle.
    """

    name: str
    columns: Mapping[str, str]
    partition_by: str | None = None
    key: tuple[str, ...] = ()
    hashes: tuple[str, ...] = ()

    @property
    def data_columns(self) -> list[str]:
        return [name for name in self.columns if name != self.partition_by]

    @property
    def folder_columns(self) -> list[str]:
        return [self.partition_by, BATCH] if self.partition_by else [BATCH]


def yearly_table(
    name: str, columns: Mapping[str, str], hashes: Collection[str] = ()
) -> Table:
    """Define a table partitioned by year, with the year as its last column."""
    return Table(
        name, {**columns, YEAR: "int"}, partition_by=YEAR, hashes=tuple(hashes)
    )


class Part(NamedTuple):
    """A batch subpartition. `value` is the parent partition's value in catalog string form."""

    batch: str
    value: str | None = None

    @classmethod
    def from_path(cls, path: str) -> "Part":
        """Read a folder path such as `period_year=2019/batch_id=base`."""
        *partition, batch = (segment.partition("=")[2] for segment in path.split("/"))
        return cls(batch, *partition)

    def path(self, table: Table) -> str:
        """Return the subpartition's path relative to the table location."""
        return "/".join(
            f"{column}={value}" for column, value in self.spec(table).items()
        )

    def spec(self, table: Table) -> dict[str, str]:
        """Return the partition spec as a mapping from column to value."""
        values = {table.partition_by: self.value, BATCH: self.batch}
        return {column: values[column] for column in table.folder_columns}


@dataclass(frozen=True)
class OverwriteScope:
    """The partitions (None for the whole table) and individual batches that a write replaces."""

    values: Collection[int] | None = ()
    batches: Collection[str] = ()

    def covers(self, part: Part) -> bool:
        """Return whether a stored subpartition is in scope."""
        partition_in_scope = self.values is None or part.value in map(str, self.values)
        return partition_in_scope or part.batch in self.batches

    def covers_partition(self, table: Table) -> Column:
        """Return a predicate matching rows whose entire partition is in scope."""
        if not self.values:
            return lit(self.values is None)
        return col(table.partition_by).isin(*self.values)

    def covers_row(self, table: Table) -> Column:
        """Return a predicate matching stored rows whose partition or batch is in scope."""
        return self.covers_partition(table) | col(BATCH).isin(*self.batches)


EVERYTHING = OverwriteScope(None)
