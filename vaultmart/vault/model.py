"""Declarative Data Vault model, from which table schemas, hashes and loads are derived."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import datetime
from enum import Enum, auto

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from vaultmart.functions.hashing import hash_key
from vaultmart.functions.periods import year_start
from vaultmart.sources.tables import YEAR, Table, yearly_table

LOAD_DATE = "load_date"
RECORD_SOURCE = "record_source"
AUDIT_COLUMNS = {LOAD_DATE: "timestamp_ntz", RECORD_SOURCE: "string"}


@dataclass(frozen=True)
class Hub:
    """Distinct business keys from one source column, stored as `<entity>_pk` and `<entity>_key`."""

    name: str
    entity: str
    column: str
    type: str = "string"

    @property
    def hash_key(self) -> str:
        return f"{self.entity}_pk"

    @property
    def business_key(self) -> str:
        return f"{self.entity}_key"

    @property
    def table(self) -> Table:
        key_columns = {self.hash_key: "string", self.business_key: self.type}
        return Table(
            self.name, {**key_columns, **AUDIT_COLUMNS}, hashes=(self.hash_key,)
        )


@dataclass(frozen=True)
class Link:
    """A relationship between hubs, stored as the distinct combinations of their hash keys."""

    name: str
    hash_key: str
    hubs: tuple[Hub, ...]

    @property
    def table(self) -> Table:
        key_columns = dict.fromkeys(
            [self.hash_key, *(hub.hash_key for hub in self.hubs)], "string"
        )
        return Table(
            self.name, {**key_columns, **AUDIT_COLUMNS}, hashes=tuple(key_columns)
        )


class ComparisonScope(Enum):
    """Which source rows a satellite load compares with the latest stored versions."""

    # All rows loaded up to the current run. Each later run re-appends superseded versions.
    HISTORY = auto()
    # Only the current run's year. Reads less data and never appends a row twice.
    BATCH = auto()


@dataclass(frozen=True, eq=False)
class Satellite:
    """The attribute history of a hub or link.

    A change in a `tracked` column creates a new version; `carried` columns are stored, not compared.
    """

    name: str
    parent: Hub | Link
    hashdiff: str
    tracked: Mapping[str, str]
    carried: Mapping[str, str] = field(default_factory=dict)
    compares: ComparisonScope = ComparisonScope.HISTORY

    @property
    def version_key(self) -> list[str]:
        return [self.parent.hash_key, self.hashdiff]

    @property
    def table(self) -> Table:
        key_columns = dict.fromkeys(self.version_key, "string")
        columns = {**key_columns, **self.tracked, **self.carried, **AUDIT_COLUMNS}
        return yearly_table(self.name, columns, hashes=key_columns)


@dataclass(frozen=True)
class Vault:
    """The hubs, links and satellites loaded from one source through one hashed staging table."""

    hashed_name: str
    record_source: str
    hubs: tuple[Hub, ...]
    links: tuple[Link, ...] = ()
    satellites: tuple[Satellite, ...] = ()

    def only(self, *targets: Hub | Link | Satellite) -> "Vault":
        """Return a copy restricted to `targets`, so that only the hashes they need are computed."""
        hubs, links, satellites = (
            tuple(target for target in targets if isinstance(target, target_type))
            for target_type in (Hub, Link, Satellite)
        )
        return replace(self, hubs=hubs, links=links, satellites=satellites)

    @property
    def source_columns(self) -> dict[str, str]:
        """The required source columns and their types, excluding the year column."""
        columns = {hub.column: hub.type for hub in self.hubs}
        for satellite in self.satellites:
            columns |= {**satellite.tracked, **satellite.carried}
        return columns

    @property
    def hashes(self) -> dict[str, list[str]]:
        """A mapping of each hash column to the source columns it is computed from."""
        return {
            **{hub.hash_key: [hub.column] for hub in self.hubs},
            **{link.hash_key: [hub.column for hub in link.hubs] for link in self.links},
            **{
                satellite.hashdiff: list(satellite.tracked)
                for satellite in self.satellites
            },
        }

    @property
    def hashed_table(self) -> Table:
        hash_columns = dict.fromkeys(self.hashes, "string")
        columns = {**self.source_columns, **hash_columns, **AUDIT_COLUMNS}
        return yearly_table(self.hashed_name, columns, hash_columns)

    def hashed(
        self, source_df: DataFrame, loaded_at: datetime | None = None
    ) -> DataFrame:
        """Add the hashes, record source and load date (by default, 1 January of the row's year)."""
        load_date = lit(str(loaded_at)) if loaded_at else year_start(col(YEAR))
        return source_df.select(
            *self.source_columns,
            *(hash_key(*columns).alias(name) for name, columns in self.hashes.items()),
            load_date.cast("timestamp_ntz").alias(LOAD_DATE),
            lit(self.record_source).alias(RECORD_SOURCE),
            YEAR,
        )
