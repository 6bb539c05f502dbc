"""Execute the statements stored in the load specs as Spark SQL.

Inserts run as written. Parquet tables do not support DELETE, so `undo` emulates it.
A spec's delete and insert are committed once they are recorded in the journal. Until then they
can be rolled back, and each run starts by rolling back uncommitted changes from earlier runs.
"""

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from vaultmart.functions.periods import LoadDate, wall_clock
from vaultmart.metadata.specs import (
    LAYERS,
    InvalidSpecError,
    Spec,
    SpecError,
    build_load_plan,
)
from vaultmart.metadata.undo import Undo
from vaultmart.plans.journal import SCHEDULED_RUN
from vaultmart.sources.folders import Folder
from vaultmart.sources.sql_text import validate_identifier
from vaultmart.sources.warehouse import Warehouse

# Regex fragments for whitespace or a SQL comment, and for a table name.
_GAP = r"(?:\s|--[^\n]*+|/\*.*?\*/)"
_TABLE = r"(?P<table>[\w.`]++)"
DELETE_STATEMENT = re.compile(
    rf"{_GAP}*(?:delete{_GAP}+from|truncate(?:{_GAP}+table)?){_GAP}+{_TABLE}"
    rf"(?:{_GAP}+(?:as{_GAP}+)?(?!where\b)(?P<alias>\w+))?"
    rf"(?:{_GAP}+where\b(?P<condition>.+?))?(?:;|{_GAP})*+",
    re.IGNORECASE | re.DOTALL,
)
FILL_TARGET = re.compile(
    rf"'(?:\\.|[^'\\])*'|{_GAP}|\binsert{_GAP}+into{_GAP}+(?:table{_GAP}+)?{_TABLE}",
    re.IGNORECASE | re.DOTALL,
)
ROLLBACK_MARKER = "_UNDONE"


def run_stored_statements(
    warehouse: Warehouse,
    specs: DataFrame,
    *load_dates: LoadDate,
    layers: Sequence[str] = LAYERS,
    run_id: str = SCHEDULED_RUN,
) -> list[Spec]:
    """Execute the statements of `layers` in order for each date, and return the executed specs.

    Each table's delete and insert commit together, even if the application crashes in between.
    The first failure aborts the run with a `SpecError`, and a restart skips committed steps.
    The tables must exist in the warehouse's schema. Statements are treated as trusted code.
    """
    journal = warehouse.folder / "_journal" / "_statements"
    undo_root = warehouse.folder / "_undo"
    for name in undo_root.entries():
        if not journal.holds(name.rpartition("_")[0]):
            _roll_back(undo_root / name)
    executed = []
    for load_ts in sorted(map(wall_clock, load_dates)):
        plan = build_load_plan(specs, warehouse.schema, str(load_ts)).filter(
            col("layer").isin(*layers)
        )
        for row in sorted(
            plan.collect(), key=lambda row: (layers.index(row.layer), row.step_no)
        ):
            spec = Spec(*(row[name] for name in Spec._fields))
            if row.status != "run":
                raise InvalidSpecError(
                    spec,
                    "has no fill or needs a date that it cannot get",
                    spec.fill_sql,
                )
            step_id = f"{validate_identifier(run_id)}_{load_ts:%Y%m%d_%H%M%S_%f}_spec_{spec.tbl_id}"
            if not journal.holds(step_id):
                attempt_dir = undo_root.make_own(step_id)
                try:
                    _execute(spec, attempt_dir)
                except SpecError:
                    _roll_back(attempt_dir)
                    attempt_dir.remove()
                    raise
                journal.mark(step_id)
                attempt_dir.remove()
                executed.append(spec)
    return executed


def _execute(spec: Spec, attempt_dir: Folder) -> None:
    delete_target = None
    if spec.delete_sql is not None:
        delete_match = DELETE_STATEMENT.fullmatch(spec.delete_sql)
        if delete_match is None:
            raise InvalidSpecError(
                spec, "deletes by neither DELETE FROM nor TRUNCATE", spec.delete_sql
            )
        with _wrap_spec_errors(spec, spec.delete_sql):
            undo = Undo.begin(
                attempt_dir / "delete", delete_target := delete_match["table"].lower()
            )
            undo.delete(
                expr(delete_match["condition"] or "true"), delete_match["alias"]
            )
    with _wrap_spec_errors(spec, spec.fill_sql):
        insert_targets = {
            name.lower() for name in FILL_TARGET.findall(spec.fill_sql) if name
        }
        for index, table in enumerate(insert_targets - {delete_target}):
            Undo.begin(attempt_dir / f"fill_{index}", table)
        attempt_dir.spark.sql(spec.fill_sql)


def _roll_back(attempt_dir: Folder) -> None:
    """Restore the insert targets first, then the delete target."""
    if not attempt_dir.holds(ROLLBACK_MARKER):
        for name in reversed(attempt_dir.entries()):
            if undo := Undo.found_in(attempt_dir / name):
                undo.restore()
        attempt_dir.mark(ROLLBACK_MARKER)


@contextmanager
def _wrap_spec_errors(spec: Spec, statement: str) -> Iterator[None]:
    try:
        yield
    except Exception as error:
        raise SpecError(spec, "failed", statement) from error
