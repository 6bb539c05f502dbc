"""End-to-end warehouse run, from raw payments to facts, in the order defined by the metadata.

A spec's table name selects one of the library's loads. Its SQL statements are not executed
here (see `stored_sql`); they only determine whether the load deletes before inserting.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame

from vaultmart.functions.periods import LoadDate, Years, get_load_years
from vaultmart.marts.star import DIMENSION_LOADS, FACT_LOAD, STAGE_LOAD
from vaultmart.metadata.specs import (
    INDEPENDENT_LAYERS,
    LAYERS,
    UNDATED_LAYERS,
    InvalidSpecError,
    Spec,
    SpecError,
    collect_ordered_specs,
)
from vaultmart.plans.journal import SCHEDULED_RUN, Journal
from vaultmart.plans.loads import ClearMode, Load, run_load
from vaultmart.session import run_concurrently
from vaultmart.sources.warehouse import Warehouse
from vaultmart.vault.loads import build_key_load, build_satellite_load
from vaultmart.vault.payments import PAYMENT_VAULT
from vaultmart.vault.run import HASHED_PAYMENT_LOAD, VAULT_TABLES
from vaultmart.vault.strict import build_raw_payment_load

WAREHOUSE_TABLES = (
    *VAULT_TABLES,
    *(load.table for load in (STAGE_LOAD, *DIMENSION_LOADS, FACT_LOAD)),
)


class _Stage(NamedTuple):
    layer: str
    loads: Sequence[Load]


def run_warehouse(
    warehouse: Warehouse,
    specs: DataFrame,
    staged: DataFrame,
    *load_dates: LoadDate,
    run_id: str = SCHEDULED_RUN,
) -> None:
    """Run the specs for each load date's year, equivalent to yearly runs in ascending order.

    Each table is committed separately, with its delete and insert applied together. A failure
    aborts the run with a `SpecError`, and restarting the run resumes at the failed spec.
    """
    ordered_specs = collect_ordered_specs(specs)
    stages = _build_stages(staged)
    loads_by_table = {load.table.name: load for stage in stages for load in stage.loads}
    years = get_load_years(load_dates)

    def run_layer(layer: str, years: Years) -> None:
        for spec in ordered_specs:
            if spec.layer == layer:
                _run_spec(
                    warehouse, spec, _resolve_load(spec, loads_by_table), years, run_id
                )

    if _can_load_table_by_table(ordered_specs, stages):
        for layers in INDEPENDENT_LAYERS:
            run_concurrently(
                warehouse.spark, lambda layer: run_layer(layer, years), layers
            )
    else:
        for year, layer in product(years, LAYERS):
            run_layer(layer, [year])


def get_completed_years(
    warehouse: Warehouse, spec: Spec, run_id: str = SCHEDULED_RUN
) -> set[int]:
    """Return the years for which the given run has completed `spec`."""
    for table in WAREHOUSE_TABLES:
        if table.name == spec.tbl_name:
            return Journal(warehouse, table).years_done(run_id + _spec_label(spec))
    return set()


def _build_stages(staged: DataFrame) -> list[_Stage]:
    """Group all known loads by stage. Each reads only its own table and those of earlier stages."""
    vault = PAYMENT_VAULT
    return [
        _Stage("ods", [build_raw_payment_load(staged)]),
        _Stage("ods", [HASHED_PAYMENT_LOAD]),
        _Stage("hub", [build_key_load(vault, hub) for hub in vault.hubs]),
        _Stage("link", [build_key_load(vault, link) for link in vault.links]),
        _Stage(
            "satellite",
            [build_satellite_load(vault, satellite) for satellite in vault.satellites],
        ),
        _Stage("dmtmp", [STAGE_LOAD]),
        _Stage("dmdim", DIMENSION_LOADS),
        _Stage("dmfct", [FACT_LOAD]),
    ]


def _can_load_table_by_table(
    ordered_specs: Sequence[Spec], stages: Sequence[_Stage]
) -> bool:
    """Return whether all specs are valid, unique, in their expected layer and in dependency order.

    Only then is loading all years table by table equivalent to loading all tables year by year.
    """
    stage_indexes = {
        (stage.layer, load.table.name): index
        for index, stage in enumerate(stages)
        for load in stage.loads
    }
    steps = [(spec.layer, spec.tbl_name) for spec in ordered_specs]
    return (
        all(spec.fill_sql is not None for spec in ordered_specs)
        and len(steps) == len(stage_indexes.keys() & steps)
        and steps == sorted(steps, key=stage_indexes.get)
    )


def _run_spec(
    warehouse: Warehouse, spec: Spec, load: Load, years: Years, run_id: str
) -> None:
    try:
        run_load(warehouse, load, years, run_id)
    except Exception as error:
        raise SpecError(spec, "failed", spec.fill_sql) from error


def _resolve_load(spec: Spec, loads_by_table: Mapping[str, Load]) -> Load:
    if spec.fill_sql is None:
        raise InvalidSpecError(spec, "has no fill statement")
    if spec.tbl_name not in loads_by_table:
        raise InvalidSpecError(
            spec, "names a table for which there is no load", spec.fill_sql
        )
    dated = spec.layer not in UNDATED_LAYERS
    if spec.delete_sql is None:
        clear_mode = ClearMode.NOTHING
    else:
        clear_mode = ClearMode.YEAR if dated else ClearMode.EVERYTHING
    return replace(
        loads_by_table[spec.tbl_name],
        clears=clear_mode,
        dated=dated,
        label=_spec_label(spec),
    )


def _spec_label(spec: Spec) -> str:
    return f"_spec_{spec.tbl_id}"
