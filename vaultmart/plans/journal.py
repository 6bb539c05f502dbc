"""Journal of committed writes, used to resume an interrupted run."""

from collections.abc import Iterable

from vaultmart.sources.tables import Table
from vaultmart.sources.warehouse import Warehouse

# Run id of the regular yearly run. Reloading a year requires a different run id.
SCHEDULED_RUN = "scheduled"


class Journal:
    """Tracks a table's committed writes: one folder per writer, with marker files named by years."""

    def __init__(self, warehouse: Warehouse, table: Table):
        self._folder = warehouse.folder / "_journal" / table.name

    def years_done(self, writer: str) -> set[int]:
        """Return the years that `writer` has loaded."""
        markers = (self._folder / writer).entries()
        return {int(year) for name in markers for year in name.split("-")}

    def years_loaded(self) -> set[int]:
        """Return the years that any writer has loaded."""
        return {
            year
            for writer in self._folder.entries()
            for year in self.years_done(writer)
        }

    def record(self, writer: str, years: Iterable[int]) -> None:
        """Record that a write has been committed."""
        (self._folder / writer).mark("-".join(map(str, years)))
