"""Payment star schema: a staging table loaded from the vault, four dimensions and a fact table."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from vaultmart.functions.hashing import pack_hashes
from vaultmart.functions.periods import LoadDate, get_load_years
from vaultmart.functions.totals import MONEY_TOTAL_TYPE, money_sum
from vaultmart.operators.joins import join_on, union_all
from vaultmart.operators.surrogates import assign_surrogate_keys
from vaultmart.plans.journal import SCHEDULED_RUN, Journal
from vaultmart.plans.loads import ClearMode, Load, LoadedYears, LoadContext, run_stages
from vaultmart.sources.tables import EVERYTHING, YEAR, Table, yearly_table
from vaultmart.sources.warehouse import Warehouse
from vaultmart.vault.keys import with_business_keys
from vaultmart.vault.loads import build_append_stages
from vaultmart.vault.model import Vault
from vaultmart.vault.payments import (
    LINK_COLUMNS,
    PAYMENT_COLUMNS,
    PAYMENT_LINK,
    PAYMENT_SATELLITE,
    PAYMENT_VAULT,
)
from vaultmart.vault.run import build_direct_hashed_load

FIRST_YEAR = "first_year"

VAULT_SOURCES = (*PAYMENT_LINK.hubs, PAYMENT_LINK, PAYMENT_SATELLITE)
STAR_VAULT = PAYMENT_VAULT.only(*VAULT_SOURCES)

PAYMENT_STAGE = yearly_table(
    "dm_tmp_payment",
    {name: PAYMENT_VAULT.source_columns[name] for name in PAYMENT_COLUMNS},
)


@dataclass(frozen=True)
class Dimension:
    """The distinct values of one mart staging column, each with the year it first appeared."""

    entity: str
    column: str

    @property
    def id_column(self) -> str:
        return f"{self.entity}_dim_id"

    @property
    def table(self) -> Table:
        columns = {
            self.id_column: "bigint",
            self.column: PAYMENT_STAGE.columns[self.column],
        }
        return Table(f"dm_dim_{self.entity}", {**columns, FIRST_YEAR: "int"})

    @property
    def id_archive(self) -> Table:
        """The table of surrogate keys archived whenever the dimension is cleared for a rebuild."""
        columns = {
            name: self.table.columns[name] for name in (self.id_column, self.column)
        }
        return Table(f"dm_ids_{self.entity}", columns)

    def new_members(self, step: LoadContext) -> DataFrame:
        """Return staged values missing from the dimension, including null, with surrogate keys.

        Existing facts reference these keys, so a value keeps its key across rebuilds and a key is
        never reassigned to another value.
        """
        warehouse = step.warehouse
        existing = step.stored()
        join_keys = [self.column]
        staged = (
            step.read(PAYMENT_STAGE)
            .groupBy(self.column)
            .agg(F.min(YEAR).alias(FIRST_YEAR))
        )
        new_values = join_on(
            staged, existing.select(self.column), join_keys, "left_anti"
        )
        # An append only rolls back its own incomplete batch, which no fact references.
        if step.replaced is EVERYTHING or set(step.replaced.batches) - {step.batch}:
            self._archive_ids(warehouse)
        if not warehouse.has(self.id_archive):
            return assign_surrogate_keys(
                new_values, existing, self.id_column, self.column, [FIRST_YEAR]
            )
        archive = warehouse.read(self.id_archive)
        unmatched = join_on(new_values, archive, join_keys, "left_anti")
        used_ids = union_all([existing, archive])
        assigned = assign_surrogate_keys(
            unmatched, used_ids, self.id_column, self.column, [FIRST_YEAR]
        )
        return assigned.unionByName(join_on(new_values, archive, join_keys))

    def _archive_ids(self, warehouse: Warehouse) -> None:
        archived = warehouse.read(self.id_archive)
        unarchived = warehouse.read(self.table).join(
            archived, self.id_column, "left_anti"
        )
        batch_id = f"rebuild_{uuid.uuid4().hex}"
        warehouse.append(self.id_archive, unarchived, batch_id)


DIMENSIONS = (
    Dimension("user", "user_id"),
    Dimension("account", "account"),
    Dimension("billing_period", "billing_period"),
    Dimension("pay_doc_type", "pay_doc_type"),
)

FACT_MEASURES = {"payment_count": "bigint", "total_amount": MONEY_TOTAL_TYPE}
PAYMENT_FACTS = yearly_table(
    "dm_fct_payment",
    {**{dim.id_column: "bigint" for dim in DIMENSIONS}, **FACT_MEASURES},
)


def _build_payment_stage(step: LoadContext) -> DataFrame:
    """Flatten the satellite, its link and the hubs, deduplicating re-appended satellite versions.

    The link is joined first, so only the years being loaded are shuffled for the hub joins.
    """
    link_key = PAYMENT_LINK.hash_key
    hash_columns = PAYMENT_LINK.table.hashes
    versions = step.read(PAYMENT_SATELLITE.table).select(
        link_key, *PAYMENT_SATELLITE.tracked, YEAR
    )
    links = pack_hashes(step.warehouse.read(PAYMENT_LINK.table), hash_columns)
    # Repartition by the link key so the deduplication and the join share one shuffle.
    joined = (
        pack_hashes(versions, hash_columns)
        .repartition(link_key)
        .distinct()
        .join(links, link_key)
    )
    return with_business_keys(step.warehouse, joined, PAYMENT_LINK.hubs)


def _build_payment_facts(step: LoadContext) -> DataFrame:
    """Aggregate payments first, so surrogate keys are looked up per fact rather than per payment."""
    facts = (
        step.read(PAYMENT_STAGE)
        .groupBy(YEAR, *LINK_COLUMNS)
        .agg(
            count("*").alias("payment_count"), money_sum("amount").alias("total_amount")
        )
    )
    for dim in DIMENSIONS:
        facts = join_on(
            facts, step.warehouse.read(dim.table).drop(FIRST_YEAR), [dim.column]
        )
    return facts


STAGE_LOAD = Load(PAYMENT_STAGE, _build_payment_stage)
DIMENSION_LOADS = tuple(
    Load(dim.table, dim.new_members, ClearMode.NOTHING) for dim in DIMENSIONS
)
FACT_LOAD = Load(PAYMENT_FACTS, _build_payment_facts)


def build_vault_stages(
    staged: DataFrame, vault: Vault = STAR_VAULT
) -> list[list[Load]]:
    """Build the load stages for only the vault tables that the star schema reads."""
    return [
        [build_direct_hashed_load(staged, vault)],
        *build_append_stages(vault, *VAULT_SOURCES),
    ]


def run_star(
    warehouse: Warehouse, *load_dates: LoadDate, run_id: str = SCHEDULED_RUN
) -> LoadedYears:
    """Load the star schema from the warehouse's payment vault for the year of each load date.

    Raises ValueError if the vault has not finished loading a year, as its facts would be incomplete.
    """
    years = get_load_years(load_dates)
    for source in VAULT_SOURCES:
        if (
            missing_years := set(years)
            - Journal(warehouse, source.table).years_loaded()
        ):
            raise ValueError(
                f"{source.name} has not been loaded for {sorted(missing_years)}"
            )
    return run_stages(
        warehouse, [[STAGE_LOAD], DIMENSION_LOADS, [FACT_LOAD]], years, run_id
    )


def read_denormalized_facts(warehouse: Warehouse) -> DataFrame:
    """Return the stored facts with each surrogate key replaced by its dimension value."""
    facts = warehouse.read(PAYMENT_FACTS)
    for dim in DIMENSIONS:
        facts = facts.join(warehouse.read(dim.table).drop(FIRST_YEAR), dim.id_column)
    return facts.select(YEAR, *LINK_COLUMNS, *FACT_MEASURES)
