"""Orchestration of the yearly payment vault load."""

from pyspark.sql import DataFrame

from vaultmart.functions.periods import LoadDate, get_load_years, wall_clock
from vaultmart.plans.erased import exclude_erased
from vaultmart.plans.journal import SCHEDULED_RUN
from vaultmart.plans.loads import Load, LoadedYears, LoadContext, run_stages
from vaultmart.sources.warehouse import Warehouse
from vaultmart.vault.loads import build_append_stages, build_hashed_load
from vaultmart.vault.model import Vault
from vaultmart.vault.payments import PAYMENT_VAULT, clean_payments
from vaultmart.vault.strict import (
    RAW_PAYMENTS,
    get_payments_with_year,
    build_raw_payment_load,
)

HASHED_PAYMENT_LOAD = build_hashed_load(
    PAYMENT_VAULT, lambda context: clean_payments(context.read(RAW_PAYMENTS))
)

VAULT_TABLES = (
    RAW_PAYMENTS,
    PAYMENT_VAULT.hashed_table,
    *(load.table for stage in build_append_stages(PAYMENT_VAULT) for load in stage),
)


def run_vault(
    warehouse: Warehouse,
    staged_df: DataFrame,
    *load_dates: LoadDate,
    run_id: str = SCHEDULED_RUN,
    set_aside: bool = True,
) -> LoadedYears:
    """Load the staged payments into the vault for the year of each load date.

    Overwrites the year's partition in the raw and hashed payment tables, then appends new keys
    to the hubs and link and new versions to the satellites. Payments with a malformed date are
    quarantined in `ods_payment_refused`, or fail the run if `set_aside` is False.

    Rerunning executes only pending loads. Pass a new `run_id` to reload a year.
    """
    stages = [[build_raw_payment_load(staged_df, set_aside)], [HASHED_PAYMENT_LOAD]]
    stages += build_append_stages(PAYMENT_VAULT)
    return run_stages(warehouse, stages, get_load_years(load_dates), run_id)


def run_vault_at(
    warehouse: Warehouse,
    staged_df: DataFrame,
    load_date: LoadDate,
    set_aside: bool = True,
) -> LoadedYears:
    """Run an ad hoc load of one year, using the full `load_date` timestamp instead of 1 January.

    This lets corrections supersede the year's stored versions rather than tie with them. The
    run ID is derived from the timestamp, so rerunning executes only pending loads.
    """
    load_timestamp = wall_clock(load_date)

    def hash_payments(context: LoadContext) -> DataFrame:
        return PAYMENT_VAULT.hashed(
            clean_payments(context.read(RAW_PAYMENTS)), load_timestamp
        )

    stages = [
        [build_raw_payment_load(staged_df, set_aside)],
        [Load(PAYMENT_VAULT.hashed_table, hash_payments)],
    ]
    stages += build_append_stages(PAYMENT_VAULT)
    return run_stages(
        warehouse, stages, [load_timestamp.year], f"at_{load_timestamp:%m%d_%H%M%S_%f}"
    )


def build_direct_hashed_load(
    staged_df: DataFrame, vault: Vault = PAYMENT_VAULT
) -> Load:
    """Build a load that hashes staged payments directly, for warehouses without a raw copy."""

    def get_cleaned_payments(context: LoadContext) -> DataFrame:
        return clean_payments(
            exclude_erased(
                context.warehouse, get_payments_with_year(staged_df, context.years)
            )
        )

    return build_hashed_load(vault, get_cleaned_payments)
