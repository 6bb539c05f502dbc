"""The yearly lake run."""

from pyspark.sql import DataFrame

from vaultmart.functions.periods import LoadDate, get_load_years
from vaultmart.lake.loaded_files import record_loaded_files
from vaultmart.lake.tables import (
    LATE_TABLES,
    TRAFFIC_MART,
    TYPED_TABLES,
    build_traffic_mart,
)
from vaultmart.plans.erased import exclude_erased
from vaultmart.plans.journal import SCHEDULED_RUN
from vaultmart.plans.loads import Load, LoadedYears, LoadContext, run_stages
from vaultmart.sources.feeds import TRAFFIC, Feed, Staging
from vaultmart.sources.warehouse import Warehouse

TRAFFIC_MART_LOAD = Load(
    TRAFFIC_MART,
    lambda context: build_traffic_mart(context.read(TYPED_TABLES[TRAFFIC])),
)


def build_typed_load(feed: Feed, staged_df: DataFrame) -> Load:
    """Build the load that overwrites a typed table's year partitions with staged and late rows."""

    def build_rows(context: LoadContext) -> DataFrame:
        # Traffic is the only feed that a streaming job also appends from the same files.
        if feed is TRAFFIC:
            record_loaded_files(
                context.warehouse, context.table, staged_df, context.years
            )
        typed_df = feed.typed(staged_df, context.years)
        if context.warehouse.has(LATE_TABLES[feed]):
            typed_df = typed_df.select(*context.table.columns).union(
                context.read(LATE_TABLES[feed])
            )
        return exclude_erased(context.warehouse, typed_df)

    return Load(TYPED_TABLES[feed], build_rows)


def run_lake(
    warehouse: Warehouse,
    staging: Staging,
    *load_dates: LoadDate,
    run_id: str = SCHEDULED_RUN
) -> LoadedYears:
    """Overwrite each load date's year in the typed tables for `staging`, then in the traffic mart.

    Years are independent, so multiple load dates share one scan of staging.
    Restarting a run executes only its pending loads; pass a new `run_id` to reload a year.
    """
    stages = [
        [build_typed_load(feed, staged_df) for feed, staged_df in staging.items()],
        [TRAFFIC_MART_LOAD] if TRAFFIC in staging else [],
    ]
    return run_stages(warehouse, stages, get_load_years(load_dates), run_id)
