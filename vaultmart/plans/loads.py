"""Table load definitions, their overwrite modes and exactly-once execution."""

import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, substring_index

from vaultmart.functions.periods import Years
from vaultmart.plans.journal import SCHEDULED_RUN, Journal
from vaultmart.session import run_concurrently
from vaultmart.sources.sql_text import validate_identifier
from vaultmart.sources.tables import BATCH, EVERYTHING, OverwriteScope, Table
from vaultmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Maximum number of years loaded in one pass over the input.
YEARS_PER_PASS = 12

# The years that a run actually loaded, by table name. Previously completed steps are omitted.
LoadedYears = dict[str, tuple[int, ...]]


class ClearMode(Enum):
    """Which existing data a load clears from its target table before writing."""

    NOTHING = auto()
    YEAR = auto()
    EVERYTHING = auto()


@dataclass(frozen=True)
class LoadContext:
    """Context passed to `Load.fill` for one step. `years` is None for an undated load."""

    warehouse: Warehouse
    table: Table
    years: tuple[int, ...] | None
    batch: str
    replaced: OverwriteScope
    starts_empty: bool

    def read(self, table: Table) -> DataFrame:
        """Read another table, filtered to this step's years."""
        return self.warehouse.read(table, self.years)

    def stored(self) -> DataFrame:
        """Read the target, excluding rows this step overwrites or an incomplete attempt wrote."""
        is_retained = (
            lit(False) if self.starts_empty else ~self.replaced.covers_row(self.table)
        )
        return (
            self.warehouse.read_batches(self.table)
            .filter(is_retained)
            .select(*self.table.columns)
        )


@dataclass(frozen=True)
class Load:
    """Definition of a single table load.

    `fill` returns the rows to write. It receives a run's pending years together, so that a
    backfill reads its input once. If `in_one_pass` returns False, it receives one year at a time.
    `label` distinguishes multiple loads of the same table within a run.
    """

    table: Table
    fill: Callable[[LoadContext], DataFrame]
    clears: ClearMode = ClearMode.YEAR
    dated: bool = True
    in_one_pass: Callable[[LoadContext], bool] = lambda context: True
    label: str = ""

    def writer(self, run_id: str) -> str:
        """Return the writer name used for this load's journal entries and batches in a run."""
        return validate_identifier(run_id) + self.label


def run_load(
    warehouse: Warehouse, load: Load, years: Iterable[int], run_id: str = SCHEDULED_RUN
) -> tuple[int, ...]:
    """Load the `years` that `run_id` has not yet completed, and return them."""
    journal = Journal(warehouse, load.table)
    writer = load.writer(run_id)
    completed_years = journal.years_done(writer)
    years_to_load = pending_years = tuple(sorted(set(years) - completed_years))
    while pending_years:
        batch_years = pending_years[:YEARS_PER_PASS]
        context = _build_load_context(
            warehouse, load, writer, batch_years, completed_years
        )
        if len(batch_years) > 1 and not load.in_one_pass(context):
            batch_years = batch_years[:1]
            context = _build_load_context(
                warehouse, load, writer, batch_years, completed_years
            )
        warehouse.write(load.table, load.fill(context), context.replaced, context.batch)
        journal.record(writer, batch_years)
        log.info("run %s loaded %s for %s", run_id, load.table.name, list(batch_years))
        completed_years.update(batch_years)
        pending_years = pending_years[len(batch_years) :]
    return years_to_load


def run_stages(
    warehouse: Warehouse,
    stages: Iterable[Sequence[Load]],
    years: Years,
    run_id: str = SCHEDULED_RUN,
) -> LoadedYears:
    """Run stages sequentially, and the loads within each stage concurrently."""
    loaded_years = {}
    for stage in stages:
        results = run_concurrently(
            warehouse.spark,
            lambda load: run_load(warehouse, load, years, run_id),
            stage,
        )
        loaded_years.update(
            {load.table.name: result for load, result in zip(stage, results) if result}
        )
    return loaded_years


def batch_load_year() -> Column:
    """Extract the write's last year from the batch name of a `Warehouse.read_batches` row."""
    return substring_index(BATCH, "_", 1).try_cast("int")


def _build_load_context(
    warehouse: Warehouse,
    load: Load,
    writer: str,
    years: tuple[int, ...],
    completed_years: set[int],
) -> LoadContext:
    """Build a write's context and overwrite scope. Batches are named `<last year>_<writer>`."""
    parts = warehouse.parts(load.table)
    year_by_batch = {part.batch: part.batch.partition("_")[0] for part in parts}
    # Batches left by an attempt of this writer that failed before updating the journal.
    orphaned_batches = {
        batch
        for batch, year in year_by_batch.items()
        if batch == f"{year}_{writer}"
        and year.isdigit()
        and int(year) not in completed_years
    }
    if load.clears is ClearMode.EVERYTHING:
        overwrite_scope = EVERYTHING
    elif load.clears is ClearMode.NOTHING:
        overwrite_scope = OverwriteScope(batches=orphaned_batches)
    elif load.table.partition_by:
        overwrite_scope = OverwriteScope(years, orphaned_batches)
    else:
        matching_batches = {
            batch for batch, year in year_by_batch.items() if year in map(str, years)
        }
        overwrite_scope = OverwriteScope(batches=orphaned_batches | matching_batches)
    return LoadContext(
        warehouse,
        load.table,
        years if load.dated else None,
        batch=f"{years[-1]}_{writer}",
        replaced=overwrite_scope,
        starts_empty=all(map(overwrite_scope.covers, parts)),
    )
