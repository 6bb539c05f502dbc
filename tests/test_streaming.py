"""Test that streaming jobs produce the expected tables regardless of batching or crashes."""

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from tests.dirty_feeds import DirtyRowGenerator
from tests.support import (
    assert_matches_sql,
    assert_query_matches_sql,
    collect_sorted_rows,
    create_staged_df,
    write_table,
)
from vaultmart.functions.periods import HISTORY_YEARS, get_load_dates
from vaultmart.lake.expected_sql import TYPED_TRAFFIC, late, typed
from vaultmart.lake.run import run_lake
from vaultmart.lake.tables import TYPED_TABLES
from vaultmart.sources.delimited import LATE_LINES
from vaultmart.sources.feeds import (
    PAYMENT,
    TRAFFIC,
    read_declared,
    read_staged,
    read_staging,
)
from vaultmart.sources.folders import Folder
from vaultmart.sources.tables import BASE_BATCH, YEAR
from vaultmart.sources.warehouse import Warehouse
from vaultmart.streaming import (
    arrivals,
    expected_sql,
    payments,
    queries,
    routing,
    traffic,
)
from vaultmart.streaming.arrivals import read_file_stream, run_available_now, replay
from vaultmart.vault.model import LOAD_DATE
from vaultmart.vault.payments import PAYMENT_LINK
from vaultmart.vault.run import run_vault


def link_without_batch_times(spark, data_dir):
    return (
        queries.stream_vault_link(spark, data_dir)
        .dropna(subset=LOAD_DATE)
        .drop(LOAD_DATE)
    )


EXPECTED = {
    queries.stream_traffic_ingest: TYPED_TRAFFIC,
    queries.stream_traffic_compaction: expected_sql.COMPACTED_YEARS,
    queries.stream_traffic_mart: expected_sql.COUNTED_TRAFFIC_MART,
    queries.stream_traffic_hourly: expected_sql.HOURLY_LOAD,
    queries.stream_feed_files_route: expected_sql.FILE_LOAD_SUMMARY,
    queries.stream_payment_dedup: expected_sql.DISTINCT_TYPED_PAYMENTS,
    link_without_batch_times: expected_sql.LINK_COMBINATIONS,
    queries.stream_current_phone: expected_sql.CURRENT_PHONES,
    queries.stream_period_settlement: expected_sql.SETTLEMENTS,
}


def inject_crash_after(function):
    """Wrap `function` to raise after it runs, before the stream can commit the micro-batch."""

    def wrapper(*args):
        function(*args)
        raise RuntimeError("crashed after writing")

    return wrapper


def crash_after_one_table(patch) -> None:
    for method in ("write", "rewrite"):
        patch.setattr(Warehouse, method, inject_crash_after(getattr(Warehouse, method)))


def crash_after_all_tables(patch) -> None:
    original_foreach_batch = DataStreamWriter.foreachBatch
    patch.setattr(
        DataStreamWriter,
        "foreachBatch",
        lambda writer, write_batch: original_foreach_batch(
            writer, inject_crash_after(write_batch)
        ),
    )


@pytest.mark.parametrize("query", EXPECTED)
def test_query_matches_reference_sql(spark, data_dirs, query):
    assert_query_matches_sql(spark, query, EXPECTED[query], data_dirs)


@pytest.mark.parametrize("query", EXPECTED)
def test_out_of_order_data_and_retried_batches_do_not_affect_results(
    spark, dirty_dir, tmp_path, monkeypatch, query
):
    crash_injectors = [
        crash_after_all_tables,
        crash_after_one_table,
        crash_after_all_tables,
    ]

    def replay_with_crashes(job, warehouse, data_dir, *tables):
        def write_inputs_and_run(part_index: int) -> None:
            for table in tables:
                rows = read_declared(spark, data_dir, table).collect()[::-1]
                write_table(
                    tmp_path / table.name,
                    table,
                    rows[part_index::3],
                    name=f"part{part_index}",
                )
            input_dirs = {
                table: Folder(spark, str(tmp_path / table.name)) for table in tables
            }
            run_available_now(
                job(
                    warehouse,
                    *(read_file_stream(input_dirs[table], table) for table in tables),
                )
            )

        for part_index, inject_crash in enumerate(crash_injectors):
            with monkeypatch.context() as patch:
                inject_crash(patch)
                with pytest.raises(
                    StreamingQueryException, match="crashed after writing"
                ):
                    write_inputs_and_run(part_index)
            write_inputs_and_run(part_index)

    monkeypatch.setattr(queries, "replay", replay_with_crashes)
    assert_matches_sql(query(spark, dirty_dir), dirty_dir, EXPECTED[query])


def test_every_line_is_routed_to_typed_table_or_quarantine(spark, warehouse, dirty_dir):
    replay(
        partial(routing.route_lines, years=HISTORY_YEARS),
        warehouse,
        dirty_dir,
        LATE_LINES,
    )
    for feed, table in TYPED_TABLES.items():
        assert_matches_sql(
            warehouse.read(table), dirty_dir, typed(feed.name, late(feed.name))
        )
    loaded_count = sum(warehouse.read(table).count() for table in TYPED_TABLES.values())
    rejected_rows = collect_sorted_rows(
        warehouse.read(routing.REJECTED_LINES), "line_no", "reason"
    )
    assert (
        loaded_count + len(rejected_rows)
        == read_declared(spark, dirty_dir, LATE_LINES).count()
    )
    assert set(dict(rejected_rows).values()) == {
        "missing",
        "unreadable",
        "out_of_range",
        "unknown_feed",
    }


def test_later_batches_preserve_existing_link_rows(spark, warehouse, tmp_path):
    table, link_snapshots = PAYMENT.staging_table, []
    for seed in range(2):
        write_table(
            tmp_path,
            table,
            DirtyRowGenerator(seed).rows(PAYMENT, 300),
            name=f"part{seed}",
        )
        file_stream = read_file_stream(Folder(spark, str(tmp_path)), table)
        run_available_now(payments.feed_vault_keys(warehouse, file_stream))
        link_snapshots.append(
            set(collect_sorted_rows(warehouse.read(PAYMENT_LINK.table)))
        )
    assert link_snapshots[0] < link_snapshots[1]


def test_yearly_run_overwrites_streamed_batches(spark, warehouse, tmp_path):
    table = TYPED_TABLES[TRAFFIC]
    records = [{"event_millis": "1800000000000"}, {"event_millis": "1546300800000"}]
    write_table(tmp_path, TRAFFIC.staging_table, records)
    file_stream = read_file_stream(Folder(spark, str(tmp_path)), TRAFFIC.staging_table)
    run_available_now(traffic.ingest_traffic(warehouse, file_stream, years=[2027]))
    assert collect_sorted_rows(warehouse.read(table), YEAR) == [(2027,)]
    run_lake(
        warehouse, {TRAFFIC: create_staged_df(spark, TRAFFIC, *records)}, "2027-01-01"
    )
    assert collect_sorted_rows(warehouse.read(table), YEAR) == [(2027,)]
    assert {part.batch for part in warehouse.parts(table)} == {BASE_BATCH}


@pytest.mark.parametrize("stream_first", [False, True])
def test_yearly_runs_and_stream_share_files_without_duplicates(
    spark, warehouse, tmp_path, stream_first
):
    feeds_dir = tmp_path / "the feeds"
    input_dir = feeds_dir / "stg_traffic.parquet"

    def run_stream() -> None:
        file_stream = read_file_stream(
            Folder(spark, str(input_dir)), TRAFFIC.staging_table
        )
        run_available_now(traffic.ingest_traffic(warehouse, file_stream))

    def run_backfill() -> None:
        staging = read_staging(spark, str(feeds_dir), [TRAFFIC])
        run_lake(warehouse, staging, *get_load_dates(HISTORY_YEARS[:-1]))

    for seed, job in enumerate(
        [*[run_backfill, run_stream][:: -1 if stream_first else 1], run_stream]
    ):
        rows = [
            *DirtyRowGenerator(seed).rows(TRAFFIC, 200),
            {"event_millis": "1800000000000"},
        ]
        write_table(input_dir, TRAFFIC.staging_table, rows, name=f"part{seed}")
        job()
    expected_df = TRAFFIC.loadable(read_staged(spark, str(feeds_dir), TRAFFIC))
    assert collect_sorted_rows(
        warehouse.read(TYPED_TABLES[TRAFFIC])
    ) == collect_sorted_rows(expected_df)
    assert warehouse.read(TYPED_TABLES[TRAFFIC], [2027]).count() == 3


def test_multiple_files_are_streamed_in_place_without_duplicating_keys(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.delattr(arrivals, "scratch_folder")
    rows = [{"user_id": user, "pay_date": "2019-05-01"} for user in range(3)]
    for index, row in enumerate(rows):
        write_table(
            tmp_path / "stg_payment.parquet",
            PAYMENT.staging_table,
            [row],
            f"day [{index}]",
        )
    run_vault(warehouse, create_staged_df(spark, PAYMENT, rows[1]), "2019-01-01")
    replay(payments.feed_vault_keys, warehouse, str(tmp_path), PAYMENT.staging_table)
    row_counts = [
        warehouse.read(target.table).count()
        for target in (PAYMENT_LINK, *PAYMENT_LINK.hubs)
    ]
    assert row_counts == [3, 3, 1, 1, 1]
