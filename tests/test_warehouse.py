"""Test warehouse table operations and exactly-once load semantics."""

import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, when

from tests.support import (
    list_data_files,
    create_df,
    sort_rows,
    physical_plan,
    collect_sorted_rows,
    settings,
)
from vaultmart.functions.hashing import hash_key
from vaultmart.operators import joins, rewrites
from vaultmart.operators.rewrites import append_version, compact, delete_rows, upsert
from vaultmart.plans.drills import failing_at
from vaultmart.plans.journal import Journal
from vaultmart.plans.loads import YEARS_PER_PASS, ClearMode, Load, run_load, run_stages
from vaultmart.sources.tables import YEAR, Table, yearly_table
from vaultmart.sources.warehouse import Warehouse

NOTES = yearly_table("notes", {"id": "int", "note": "string"})


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


def crash(*args, **kwargs):
    raise SimulatedCrash


@pytest.fixture
def notes(spark):
    return lambda *rows: create_df(spark, NOTES.columns, rows)


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    """Reopen the tables in a new schema to simulate a restart without a persistent metastore."""
    return Warehouse(
        warehouse.spark, f"{warehouse.schema}_again", warehouse.folder.path
    )


@pytest.mark.parametrize("mode", ["static", "dynamic"])
def test_replace_clears_target_partitions_and_preserves_others(
    spark, warehouse, notes, mode
):
    warehouse.replace(NOTES, notes((1, "a", 2018), (2, "b", 2019), (3, "c", 2020)))
    unaffected_files = list_data_files(warehouse, NOTES, 2018)
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": mode}):
        warehouse.replace(NOTES, notes((4, "d", 2020)), [2019, 2020])
    assert collect_sorted_rows(warehouse.read(NOTES)) == [
        (1, "a", 2018),
        (4, "d", 2020),
    ]
    assert collect_sorted_rows(reopen_warehouse(warehouse).read(NOTES)) == [
        (1, "a", 2018),
        (4, "d", 2020),
    ]
    assert (
        unaffected_files and list_data_files(warehouse, NOTES, 2018) == unaffected_files
    )


def test_replace_fails_on_row_outside_target_partitions(warehouse, notes):
    warehouse.replace(NOTES, notes((1, "a", 2018), (2, "b", 2019)))
    with pytest.raises(PySparkException, match="outside the replaced part"):
        warehouse.replace(NOTES, notes((3, "c", 2019), (4, "d", 2018)), [2019])
    assert collect_sorted_rows(warehouse.read(NOTES), "id") == [(1,), (2,)]


def test_batch_is_appended_once_and_overwritten_with_its_partition(warehouse, notes):
    warehouse.replace(NOTES, notes((1, "a", 2018)))
    for _ in range(2):
        warehouse.append(NOTES, notes((2, "b", 2018), (3, "c", 2019)), "monday")
    assert collect_sorted_rows(warehouse.read(NOTES), "id") == [(1,), (2,), (3,)]
    warehouse.replace(NOTES, notes((4, "d", 2018)), [2018])
    assert collect_sorted_rows(warehouse.read(NOTES), "id") == [(3,), (4,)]


def test_upsert_rewrites_only_affected_partitions(warehouse, notes):
    warehouse.replace(NOTES, notes((1, "a", 2018), (2, "b", 2019), (None, "c", 2019)))
    warehouse.append(NOTES, notes((5, "e", 2019)), "monday")
    unaffected_files = list_data_files(warehouse, NOTES, 2018)
    for _ in range(2):
        upsert(warehouse, NOTES, notes((None, "new", 2019), (6, "f", 2020)), ["id"])
        stored_rows = collect_sorted_rows(warehouse.read(NOTES), "id", "note")
        assert stored_rows == [(None, "new"), (1, "a"), (2, "b"), (5, "e"), (6, "f")]
    assert list_data_files(warehouse, NOTES, 2018) == unaffected_files
    assert list_data_files(warehouse) == list_data_files(warehouse, NOTES)


def test_append_version_preserves_base_files_and_merges_batches(
    warehouse, notes, monkeypatch
):
    monkeypatch.setattr(rewrites, "VERSIONS_PER_MERGE", 2)
    table = Table("versioned", NOTES.columns, YEAR, key=("id",))
    expected = {key: (key, "old", 2018) for key in (None, 1, 2)}
    warehouse.replace(table, notes(*expected.values()))
    base_files = list_data_files(warehouse)
    for version, key in enumerate([1, None, 7, 1, 7], start=1):
        expected[key] = key, f"change {version}", 2019 if key == 7 else 2018
        append_version(warehouse, table, notes(expected[key]))
        assert collect_sorted_rows(warehouse.read(table)) == sort_rows(
            expected.values()
        )
        assert (
            len({part.batch for part in warehouse.parts(table)})
            == 1 + version.bit_count()
        )
    assert base_files < list_data_files(warehouse)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(warehouse, "_clear", crash)
        append_version(warehouse, table, notes(expected[1]))
    compact(warehouse, table)
    assert collect_sorted_rows(
        warehouse.read_batches(table), *table.columns
    ) == sort_rows(expected.values())


def test_delete_removes_matching_rows_and_skips_unaffected_partitions(warehouse, notes):
    rows = [(1, "a", 2017), (None, "b", 2018), (2, "c", 2018), (2, "d", 2019)]
    warehouse.replace(NOTES, notes(*rows))
    unaffected_files = list_data_files(warehouse, NOTES, 2017)
    delete_rows(warehouse, NOTES, notes((2,), (2,)).select("id"))
    assert collect_sorted_rows(reopen_warehouse(warehouse).read(NOTES)) == sort_rows(
        rows[:2]
    )
    assert list_data_files(warehouse, NOTES, 2017) == unaffected_files


def test_delete_uses_broadcast_join_for_small_key_set(
    spark, warehouse, notes, monkeypatch
):
    warehouse.replace(NOTES, notes((1, "a", 2018), (2, "b", 2018)))
    plans = []
    monkeypatch.setattr(
        warehouse, "rewrite", lambda _, df: plans.append(physical_plan(df))
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        delete_rows(warehouse, NOTES, notes((2,)).select("id"))
    (plan,) = plans
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


@pytest.mark.parametrize("most_keys", [0, 100], ids=["shuffled", "broadcast"])
def test_delete_by_hash_key_preserves_other_keys(
    spark, warehouse, monkeypatch, most_keys
):
    table = Table("members", {"id": "bigint", "pk": "string"}, hashes=("pk",))
    members_df = spark.range(100).withColumn("pk", when(col("id") > 0, hash_key("id")))
    warehouse.replace(table, members_df)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", most_keys)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        delete_rows(warehouse, table, members_df.filter("id % 2 = 1").select("pk"))
    assert collect_sorted_rows(warehouse.read(table)) == collect_sorted_rows(
        members_df.filter("id % 2 = 0")
    )


def test_hash_keys_are_compressed_on_disk(spark, warehouse):
    table = Table("keys", {"pk": "string"})
    num_keys = 50_000
    warehouse.replace(
        table, spark.range(num_keys, numPartitions=1).withColumn("pk", hash_key("id"))
    )
    assert (
        sum(file.stat().st_size for file in list_data_files(warehouse, table))
        < 22 * num_keys
    )


@pytest.mark.parametrize(
    "table", [NOTES, Table("plain", NOTES.columns)], ids=lambda t: t.name
)
def test_compaction_reduces_file_count_and_preserves_rows(warehouse, notes, table):
    rows = [(1, "a", 2018), (None, None, 2019)]
    for day in ("monday", "tuesday", "wednesday"):
        warehouse.append(table, notes(*rows), day)
    compact(warehouse, table)
    compacted_files = list_data_files(warehouse)
    assert len(compacted_files) == (2 if table.partition_by else 1)
    assert collect_sorted_rows(reopen_warehouse(warehouse).read(table)) == sort_rows(
        rows * 3
    )
    compact(warehouse, table)
    assert list_data_files(warehouse) == compacted_files


def test_rewrite_interrupted_during_publish_recovers_on_restart(
    warehouse, notes, monkeypatch
):
    warehouse.replace(NOTES, notes((1, "a", 2018), (1, "a", 2018), (2, "b", 2019)))

    def clear_partition_and_crash(*args):
        warehouse.replace(NOTES, notes(), [2018])
        raise SimulatedCrash

    monkeypatch.setattr(warehouse, "_publish", clear_partition_and_crash)
    with pytest.raises(SimulatedCrash):
        warehouse.rewrite(NOTES, warehouse.read(NOTES, [2018]).distinct())
    reopened_warehouse = reopen_warehouse(warehouse)
    assert collect_sorted_rows(reopened_warehouse.read(NOTES), "id") == [(1,), (2,)]

    reopened_warehouse.replace(NOTES, notes((3, "c", 2018)), [2018])
    assert collect_sorted_rows(
        reopen_warehouse(reopened_warehouse).read(NOTES), "id"
    ) == [(2,), (3,)]


def test_location_supports_relative_paths_and_special_characters(
    spark, notes, tmp_path
):
    location = tmp_path / "the lake's 1st"
    for year in (2018, 2019, 2019):
        lake = Warehouse(spark, "relative", os.path.relpath(location))
        lake.replace(NOTES, notes((1, "a", year)), [year])
    assert collect_sorted_rows(lake.read(NOTES), YEAR) == [(2018,), (2019,)]
    assert len(list(location.rglob("part-*.parquet"))) == 2


def test_attach_rejects_existing_table_with_different_location_or_schema(
    spark, warehouse, tmp_path
):
    warehouse.attach(NOTES)
    with pytest.raises(ValueError, match="already exists, but at"):
        Warehouse(spark, warehouse.schema, str(tmp_path)).attach(NOTES)
    reordered_table = yearly_table(NOTES.name, {"note": "string", "id": "int"})
    with pytest.raises(ValueError, match="already exists, but with"):
        Warehouse(spark, warehouse.schema, warehouse.folder.path).attach(
            reordered_table
        )


@pytest.mark.parametrize("name", ["", "a b", "../up", "a;b", "_hidden"])
def test_rejects_identifiers_unsafe_in_sql_or_paths(spark, warehouse, tmp_path, name):
    with pytest.raises(ValueError):
        Warehouse(spark, name, str(tmp_path))
    with pytest.raises(ValueError):
        run_load(warehouse, Load(NOTES, crash), [2018], run_id=name)


def build_yearly_notes_load(notes, clear_mode: ClearMode) -> Load:
    return Load(
        NOTES, lambda step: notes(*((1, "a", year) for year in step.years)), clear_mode
    )


def test_load_skips_completed_years_unless_run_id_changes(warehouse, notes):
    load = build_yearly_notes_load(notes, ClearMode.NOTHING)
    assert run_load(warehouse, load, [2018]) == (2018,)
    assert run_load(warehouse, load, [2018, 2019]) == (2019,)
    assert run_load(warehouse, load, [2018, 2019]) == ()
    assert run_load(warehouse, load, [2019], run_id="again") == (2019,)
    assert collect_sorted_rows(warehouse.read(NOTES), YEAR) == [
        (2018,),
        (2019,),
        (2019,),
    ]


@pytest.mark.parametrize("resumed", [[2018], [2018, 2019]])
def test_crash_before_journal_commit_does_not_duplicate_append(
    warehouse, notes, monkeypatch, resumed
):
    load = build_yearly_notes_load(notes, ClearMode.NOTHING)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Journal, "record", crash)
        run_load(warehouse, load, [2018])
    reopened_warehouse = reopen_warehouse(warehouse)
    run_load(reopened_warehouse, load, resumed)
    assert collect_sorted_rows(reopened_warehouse.read(NOTES), YEAR) == [
        (year,) for year in resumed
    ]


def test_multi_pass_backfill_loads_all_years(warehouse, notes):
    years = range(2000, 2001 + YEARS_PER_PASS)
    run_load(warehouse, build_yearly_notes_load(notes, ClearMode.YEAR), years)
    assert collect_sorted_rows(warehouse.read(NOTES), YEAR) == [
        (year,) for year in years
    ]


def test_task_failure_during_load_preserves_existing_partition(warehouse, notes):
    warehouse.replace(NOTES, notes((9, "old", 2018)))
    load = build_yearly_notes_load(notes, ClearMode.YEAR)
    with failing_at(warehouse, NOTES, midway=True) as failing_warehouse:
        run_load(failing_warehouse, load, [2018])
    assert collect_sorted_rows(reopen_warehouse(warehouse).read(NOTES)) == [
        (9, "old", 2018)
    ]
    assert run_load(warehouse, load, [2018]) == (2018,)
    assert collect_sorted_rows(warehouse.read(NOTES)) == [(1, "a", 2018)]


def test_fault_injection_propagates_unrelated_errors(warehouse):
    with pytest.raises(SimulatedCrash), failing_at(
        warehouse, NOTES
    ) as failing_warehouse:
        run_load(failing_warehouse, Load(NOTES, crash), [2018])


def test_failed_load_lets_current_stage_finish_and_skips_next_stage(warehouse, notes):
    failing_table, downstream_table = (
        yearly_table(name, {"id": "int"}) for name in ("broken", "later")
    )
    stages = [
        [Load(failing_table, crash), build_yearly_notes_load(notes, ClearMode.YEAR)],
        [Load(downstream_table, lambda step: step.read(NOTES).filter(col("id") > 0))],
    ]
    with pytest.raises(SimulatedCrash):
        run_stages(warehouse, stages, [2018])
    assert (
        warehouse.read(NOTES).count(),
        warehouse.read(downstream_table).count(),
    ) == (1, 0)
