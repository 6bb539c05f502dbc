"""Vault definitions and loads for subscribers from all feeds and for their devices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from vaultmart.functions.casts import to_label
from vaultmart.functions.hashing import hash_key
from vaultmart.functions.periods import LoadDate, Years, get_load_years, year_start
from vaultmart.operators.joins import union_all
from vaultmart.plans.journal import SCHEDULED_RUN
from vaultmart.plans.loads import ClearMode, Load, LoadedYears, LoadContext, run_stages
from vaultmart.sources.feeds import TRAFFIC, Staging
from vaultmart.sources.tables import YEAR
from vaultmart.sources.warehouse import Warehouse
from vaultmart.vault.keys import get_new_keys
from vaultmart.vault.loads import build_append_stages, build_hashed_load
from vaultmart.vault.model import (
    LOAD_DATE,
    RECORD_SOURCE,
    ComparisonScope,
    Hub,
    Link,
    Satellite,
    Vault,
)
from vaultmart.vault.payments import USER_HUB

DEVICE_HUB = Hub("dds_hub_device", "device", "device_id")
USER_DEVICE_LINK = Link(
    "dds_link_user_device", "user_device_pk", (USER_HUB, DEVICE_HUB)
)
ADDRESS_SATELLITE = Satellite(
    "dds_sat_device_address",
    parent=USER_DEVICE_LINK,
    hashdiff="address_hashdiff",
    tracked={"device_ip_addr": "string"},
    compares=ComparisonScope.BATCH,
)
TRAFFIC_VAULT = Vault(
    "ods_traffic_hashed",
    record_source="traffic",
    hubs=USER_DEVICE_LINK.hubs,
    links=(USER_DEVICE_LINK,),
    satellites=(ADDRESS_SATELLITE,),
)


def run_traffic_vault(
    warehouse: Warehouse,
    staged_df: DataFrame,
    *load_dates: LoadDate,
    run_id: str = SCHEDULED_RUN
) -> LoadedYears:
    """Load staged usage records into the traffic vault for the year of each load date."""
    hashed_load = build_hashed_load(
        TRAFFIC_VAULT, lambda context: _get_distinct_addresses(staged_df, context.years)
    )
    stages = [[hashed_load], *build_append_stages(TRAFFIC_VAULT)]
    return run_stages(warehouse, stages, get_load_years(load_dates), run_id)


def build_all_feeds_user_load(staging: Staging) -> Load:
    """Build the load that appends new subscribers from all feeds to the user hub.

    The record source is the feed with the subscriber's earliest year, with ties broken by name.
    """

    def build_rows(context: LoadContext) -> DataFrame:
        feed_users_df = union_all(
            feed.typed(staged_df, context.years).select(
                "user_id", YEAR, lit(feed.name).alias(RECORD_SOURCE)
            )
            for feed, staged_df in staging.items()
        )
        first_seen = F.min(struct(YEAR, RECORD_SOURCE)).alias("first")
        users_df = (
            feed_users_df.distinct()
            .groupBy("user_id")
            .agg(first_seen)
            .select("user_id", "first.*")
        )
        hashed_df = users_df.withColumns(
            {USER_HUB.hash_key: hash_key("user_id"), LOAD_DATE: year_start(col(YEAR))}
        )
        return get_new_keys(USER_HUB, hashed_df, context.stored())

    return Load(USER_HUB.table, build_rows, ClearMode.NOTHING, label="_from_all_feeds")


def _get_distinct_addresses(staged_df: DataFrame, years: Years) -> DataFrame:
    """Return distinct IP addresses per user, device and year, leaving far fewer rows to hash."""
    label_columns = [
        to_label(name).alias(name) for name in ("device_id", "device_ip_addr")
    ]
    return (
        TRAFFIC.typed(staged_df, years)
        .select("user_id", *label_columns, YEAR)
        .distinct()
    )
