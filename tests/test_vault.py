"""Test the Data Vault loads. Hand-written payment records are synthetic."""

import random
from dataclasses import replace
from datetime import datetime

import pytest

from tests.support import (
    assert_query_matches_sql,
    list_data_files,
    create_df,
    sort_rows,
    physical_plan,
    collect_sorted_rows,
    create_staged_df,
    write_table,
)
from vaultmart.functions.periods import get_load_dates
from vaultmart.plans.loads import run_stages
from vaultmart.sources.feeds import PAYMENT, TRAFFIC, read_staged
from vaultmart.sources.tables import YEAR
from vaultmart.vault import expected_sql, queries
from vaultmart.vault.audit import count_orphans
from vaultmart.vault.feeds import TRAFFIC_VAULT, run_traffic_vault
from vaultmart.vault.loads import build_hashed_load, build_satellite_load
from vaultmart.vault.model import (
    LOAD_DATE,
    ComparisonScope,
    Hub,
    Link,
    Satellite,
    Vault,
)
from vaultmart.vault.payments import PAYMENT_VAULT, USER_HUB, VAULT_YEARS
from vaultmart.vault.run import run_vault
from vaultmart.vault.satellites import (
    get_changed_rows,
    get_backfill_rows,
    deduplicate_satellite,
)
from vaultmart.vault.strict import (
    RAW_PAYMENTS,
    REJECTED_PAYMENTS,
    MalformedDatesError,
    quarantine_rejected_payments,
)

EXPECTED = {
    queries.vault_yearly_run: expected_sql.VAULT_GROWTH,
    queries.vault_payment_reload: expected_sql.RAW_PAYMENTS,
    queries.vault_payment_hash: expected_sql.HASHED_PAYMENTS,
    queries.vault_hubs_load: expected_sql.HUB_ROWS,
    queries.vault_link_load: expected_sql.LINK_ROWS,
    queries.vault_user_satellite_load: expected_sql.USER_SATELLITE,
    queries.vault_payment_satellite_load: expected_sql.PAYMENT_SATELLITE,
    queries.vault_run_restart: expected_sql.COUNTS_AROUND_RESTART,
    queries.vault_unscheduled_run: expected_sql.ROWS_BY_LOAD_DATE,
    queries.vault_strict_date_check: expected_sql.REJECTED_DATES,
    queries.vault_missed_year_backfill: expected_sql.USER_SATELLITE_WITH_MISSED_YEAR,
    queries.vault_traffic_extension: expected_sql.ADDRESS_SATELLITE,
    queries.vault_integrity_audit: expected_sql.ORPHANS_OF_LAGGING_HUBS,
    queries.satellite_batch_load: expected_sql.USER_SATELLITE_FROM_BATCHES,
    queries.satellite_latest_versions: expected_sql.LATEST_PHONE_VERSIONS,
    queries.satellite_replay_cleanup: expected_sql.DEDUPLICATED_USER_SATELLITE,
    queries.hub_user_all_feeds: expected_sql.ALL_FEED_USERS,
}

# Minimal vault of cars and their colours. The satellite includes `plate` for use in assertions.
CAR_HUB = Hub("hub_car", "car", "plate", "int")
COLOUR_SATELLITE = Satellite(
    "sat_colour",
    CAR_HUB,
    "colour_diff",
    {"colour": "string"},
    {"plate": "int", "day": "int"},
)
CAR_VAULT = Vault("cars_hashed", "garage", (CAR_HUB,), satellites=(COLOUR_SATELLITE,))
SIGHTING_SCHEMA = {"plate": "int", "colour": "string", YEAR: "int", "day": "int"}


def hashed(spark, sightings):
    return CAR_VAULT.hashed(create_df(spark, SIGHTING_SCHEMA, sightings))


def reference_yearly_appends(sightings, years, scope: ComparisonScope) -> list[tuple]:
    """Compute the rows appended by yearly runs using a naive reference implementation."""
    stored_rows = []
    for run_year in years:
        latest_years = {
            plate: year
            for plate, _, year, _ in sorted(stored_rows, key=lambda row: row[2])
        }
        latest_versions = {
            (plate, colour)
            for plate, colour, year, _ in stored_rows
            if year == latest_years[plate]
        }
        start_year = run_year if scope is ComparisonScope.BATCH else 0
        source_rows = {row for row in sightings if start_year <= row[2] <= run_year}
        stored_rows += [row for row in source_rows if row[:2] not in latest_versions]
    return sort_rows(stored_rows)


def generate_sightings(years) -> list[tuple]:
    rng = random.Random(1)
    plates = [None, *range(400), *[0] * 200]
    return [
        (
            rng.choice(plates),
            rng.choice([*"ABC", None]),
            rng.choice(years),
            rng.choice([1, 2]),
        )
        for _ in range(3000)
    ]


def load_car_vault(warehouse, sightings, years, satellite=COLOUR_SATELLITE):
    def create_source_df(step):
        return create_df(
            warehouse.spark,
            SIGHTING_SCHEMA,
            (s for s in sightings if s[2] in step.years),
        )

    stages = [
        [build_hashed_load(CAR_VAULT, create_source_df)],
        [build_satellite_load(CAR_VAULT, satellite)],
    ]
    run_stages(warehouse, stages, years)


@pytest.mark.parametrize("query", EXPECTED)
def test_query_matches_reference_sql(spark, data_dirs, query):
    assert_query_matches_sql(spark, query, EXPECTED[query], data_dirs)


@pytest.mark.parametrize(
    ("stored", "source", "appended"),
    [
        pytest.param("", "A1 A1", "A1", id="a new key is stored once"),
        pytest.param("A1", "", "", id="an empty source adds nothing"),
        pytest.param("A1", "A1 A2", "", id="an unchanged value adds nothing"),
        pytest.param("A1", "A1 B2", "B2", id="a change is stored"),
        pytest.param("A1 B2", "A3", "A3", id="a change back is stored"),
        pytest.param("A1 B2", "A1 B2 B3", "A1", id="a superseded version comes again"),
        pytest.param("A1 B1", "A2 B2 C2", "C2", id="tied versions are all latest"),
        pytest.param(
            "A1 B3", "A1 A2 B2", "B2", id="versions after the source are ignored"
        ),
    ],
)
def test_satellite_change_detection(spark, stored, source, appended):
    def parse_sightings(versions: str) -> list[tuple]:
        return [(1, colour, 2010 + int(year), 1) for colour, year in versions.split()]

    changed_df = get_changed_rows(
        COLOUR_SATELLITE,
        hashed(spark, parse_sightings(source)),
        hashed(spark, parse_sightings(stored)),
    )
    assert collect_sorted_rows(changed_df, *SIGHTING_SCHEMA) == parse_sightings(
        appended
    )


@pytest.mark.parametrize("compares", ComparisonScope)
@pytest.mark.parametrize("years", [(2018, 2020), tuple(range(2012, 2021))])
def test_backfill_matches_sequential_yearly_runs(spark, compares, years):
    sightings = generate_sightings(years)
    backfill_df = get_backfill_rows(
        replace(COLOUR_SATELLITE, compares=compares), hashed(spark, sightings), years
    )
    assert collect_sorted_rows(
        backfill_df, *SIGHTING_SCHEMA
    ) == reference_yearly_appends(sightings, years, compares)


@pytest.mark.parametrize("compares", ComparisonScope)
def test_link_satellite_backfill_and_incremental_load_each_shuffle_once(
    spark, compares
):
    link = Link("link_parking", "parking_pk", (CAR_HUB,))
    years = (2016, 2017, 2018, 2019, 2020)
    satellite = replace(COLOUR_SATELLITE, parent=link, compares=compares)
    sightings = generate_sightings(years)
    vault = CAR_VAULT.only(CAR_HUB, link, satellite)
    source_df = vault.hashed(
        create_df(spark, SIGHTING_SCHEMA, sightings)
    ).localCheckpoint()
    backfill_df = get_backfill_rows(
        satellite, source_df.filter(f"{YEAR} < 2020"), years[:-1]
    )
    incoming_df = (
        source_df
        if compares is ComparisonScope.HISTORY
        else source_df.filter(f"{YEAR} = 2020")
    )
    # Checkpoint a copy: once executed, an adaptive plan lists both its initial and final plans.
    changed_df = get_changed_rows(
        satellite, incoming_df, backfill_df.select("*").localCheckpoint()
    )
    expected = reference_yearly_appends(sightings, years, compares)
    assert (
        collect_sorted_rows(backfill_df.union(changed_df), *SIGHTING_SCHEMA) == expected
    )
    for plan in map(physical_plan, (backfill_df, changed_df)):
        assert plan.count("hashpartitioning(") == 1 and "unhex(" in plan


@pytest.mark.parametrize("compares", ComparisonScope)
def test_backfill_can_extend_previous_backfill(warehouse, compares):
    years = (2016, 2017, 2018, 2019, 2020)
    sightings = generate_sightings(years)
    for backfill_years in (years[:3], years):
        load_car_vault(
            warehouse,
            sightings,
            backfill_years,
            replace(COLOUR_SATELLITE, compares=compares),
        )
    stored_rows = collect_sorted_rows(
        warehouse.read(COLOUR_SATELLITE.table), *SIGHTING_SCHEMA
    )
    assert stored_rows == reference_yearly_appends(sightings, years, compares)


def test_deduplicate_satellite_removes_duplicates_and_is_idempotent(warehouse):
    years = (2017, 2018, 2019, 2020)
    load_car_vault(
        warehouse, [(1, "A", 2017, 1), (1, "A", 2017, 2), (1, "B", 2018, 1)], years
    )
    removed_counts = collect_sorted_rows(
        deduplicate_satellite(warehouse, COLOUR_SATELLITE),
        "colour",
        "day",
        "copies_removed",
    )
    assert removed_counts == [("A", 1, 2), ("A", 2, 2), ("B", 1, 0)]
    assert collect_sorted_rows(
        warehouse.read(COLOUR_SATELLITE.table), "colour", "day"
    ) == [("A", 1), ("A", 2), ("B", 1)]
    files_after_dedup = list_data_files(warehouse)
    assert (
        collect_sorted_rows(
            deduplicate_satellite(warehouse, COLOUR_SATELLITE), "copies_removed"
        )
        == [(0,)] * 3
    )
    assert list_data_files(warehouse) == files_after_dedup


def test_malformed_date_fails_strict_run_and_is_quarantined_by_default(
    spark, warehouse
):
    payments_df = create_staged_df(
        spark, PAYMENT, {"pay_date": "2019-05-01"}, {"pay_date": "2013-02-30"}, {}
    )
    with pytest.raises(MalformedDatesError, match="2013-02-30"):
        run_vault(warehouse, payments_df, "2019-01-01", set_aside=False)
    assert not list_data_files(warehouse)

    run_vault(warehouse, payments_df, "2019-01-01T00:00:00+03:00")
    rejected_rows = collect_sorted_rows(
        warehouse.read(REJECTED_PAYMENTS), "pay_date", "reason"
    )
    assert rejected_rows == [("2013-02-30", "impossible")]
    assert collect_sorted_rows(warehouse.read(RAW_PAYMENTS), "pay_date") == [
        ("2019-05-01",)
    ]
    users = collect_sorted_rows(
        warehouse.read(USER_HUB.table), USER_HUB.business_key, LOAD_DATE
    )
    assert users == [(None, datetime(2019, 1, 1))]


def test_staging_file_is_validated_once_unless_modified(spark, warehouse, tmp_path):
    def stage_and_validate(file_name: str, *dates: str) -> list[str]:
        if dates:
            rows = [{"pay_date": date} for date in dates]
            write_table(
                tmp_path / "stg_payment.parquet", PAYMENT.staging_table, rows, file_name
            )
        quarantine_rejected_payments(
            warehouse, read_staged(spark, str(tmp_path), PAYMENT)
        )
        return [
            date
            for (date,) in collect_sorted_rows(
                warehouse.read(REJECTED_PAYMENTS), "pay_date"
            )
        ]

    assert stage_and_validate("monday", "soon", "2019-05-01") == ["soon"]
    initial_files = list_data_files(warehouse)
    assert (
        stage_and_validate("tuesday") == ["soon"]
        and list_data_files(warehouse) == initial_files
    )
    assert stage_and_validate("wednesday 1st", "later") == ["later", "soon"]
    assert list_data_files(warehouse) > initial_files
    assert stage_and_validate("monday", "2019-05-02") == ["later"]


def test_vaults_share_hub_and_completed_runs_are_skipped(spark, warehouse, dirty_dir):
    dates = get_load_dates(VAULT_YEARS)
    payments_df = read_staged(spark, dirty_dir, PAYMENT).filter("user_id > 1")
    run_vault(warehouse, payments_df, *dates)
    run_traffic_vault(warehouse, read_staged(spark, dirty_dir, TRAFFIC), *dates)
    users = collect_sorted_rows(
        warehouse.read(USER_HUB.table), USER_HUB.business_key, "record_source"
    )
    assert len(users) == len(dict(users))
    assert (dict(users)[1], dict(users)[2]) == ("traffic", "payment")
    for vault in (PAYMENT_VAULT, TRAFFIC_VAULT):
        assert set(
            collect_sorted_rows(count_orphans(warehouse, vault), "orphan_rows")
        ) == {(0,)}

    files_before_rerun = list_data_files(warehouse)
    assert run_vault(warehouse, payments_df, *dates) == {}
    assert list_data_files(warehouse) == files_before_rerun
