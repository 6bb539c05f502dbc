"""Tests for data lake loads. Inline rows and malformed lines are synthetic."""

from datetime import datetime
from decimal import Decimal

import pytest

from tests.support import (
    assert_matches_sql,
    assert_query_matches_sql,
    list_data_files,
    create_df,
    collect_sorted_rows,
    create_staged_df,
)
from vaultmart.functions.periods import HISTORY_YEARS, get_load_dates
from vaultmart.lake import expected_sql, queries
from vaultmart.lake.documents import (
    CURRENT_DOCUMENTS,
    load_current_documents,
    merge_corrections,
)
from vaultmart.lake.late import (
    append_delivery,
    reload_affected_years,
    restate_traffic_mart,
)
from vaultmart.lake.run import run_lake
from vaultmart.lake.tables import TRAFFIC_MART, TYPED_TABLES, build_traffic_mart
from vaultmart.sources.delimited import (
    LATE_LINES,
    read_feed_files,
    read_late_lines,
    parse_feed_lines,
)
from vaultmart.sources.feeds import (
    BILLING,
    ISSUE,
    PAYMENT,
    TRAFFIC,
    read_staging,
    read_typed,
)
from vaultmart.sources.folders import Folder
from vaultmart.sources.tables import YEAR

EXPECTED = {
    queries.lake_yearly_run: expected_sql.LAKE_TOTALS,
    queries.lake_billing_load: expected_sql.TYPED_BILLING,
    queries.lake_issue_load: expected_sql.TYPED_ISSUES,
    queries.lake_payment_load: expected_sql.TYPED_PAYMENTS,
    queries.lake_traffic_load: expected_sql.TYPED_TRAFFIC,
    queries.lake_traffic_mart: expected_sql.TRAFFIC_MART,
    queries.staging_files_read: expected_sql.SPLIT_LINES,
    queries.lake_run_restart: expected_sql.COUNTS_AROUND_RESTART,
    queries.lake_late_files_reload: expected_sql.COUNTS_AROUND_LATE_FILES,
    queries.payment_corrections_merge: expected_sql.MERGED_DOCUMENTS,
    queries.traffic_mart_late_changes: expected_sql.RESTATED_MART_ROWS,
}


@pytest.mark.parametrize("query", EXPECTED)
def test_query_matches_reference_sql(spark, data_dirs, query):
    assert_query_matches_sql(spark, query, EXPECTED[query], data_dirs)


def test_out_of_order_yearly_loads_match_backfill(spark, warehouse, dirty_dir):
    staging = read_staging(spark, dirty_dir, [TRAFFIC])
    for load_date in reversed(get_load_dates(HISTORY_YEARS)):
        run_lake(warehouse, staging, load_date)
    run_lake(warehouse, staging, "2019-01-01", run_id="again")
    typed_df = warehouse.read(TYPED_TABLES[TRAFFIC])
    assert_matches_sql(typed_df, dirty_dir, expected_sql.TYPED_TRAFFIC)
    assert_matches_sql(
        warehouse.read(TRAFFIC_MART), dirty_dir, expected_sql.TRAFFIC_MART
    )


def test_issues_are_partitioned_by_end_year(spark, warehouse):
    issues_df = create_staged_df(
        spark,
        ISSUE,
        {"user_id": "0042", "start_time": "2018-12-31", "end_time": "2019-01-01"},
        {"user_id": "43", "start_time": "2019-03-01"},
    )
    run_lake(warehouse, {ISSUE: issues_df}, "2018-01-01", "2019-01-01")
    assert collect_sorted_rows(
        warehouse.read(TYPED_TABLES[ISSUE]), "user_id", YEAR
    ) == [(42, 2019)]


def test_empty_reload_clears_partition_in_typed_table_and_mart(spark, warehouse):
    record_2019 = {"user_id": 1, "event_millis": "1546300800000", "bytes_received": "5"}
    record_2020 = {**record_2019, "event_millis": "1577836800000"}
    staging = {TRAFFIC: create_staged_df(spark, TRAFFIC, record_2019, record_2020)}
    run_lake(warehouse, staging, "2019-01-01", "2020-01-01")
    run_lake(
        warehouse,
        {TRAFFIC: create_staged_df(spark, TRAFFIC)},
        "2019-01-01",
        run_id="withdrawal",
    )
    assert collect_sorted_rows(warehouse.read(TYPED_TABLES[TRAFFIC]), YEAR) == [(2020,)]
    assert collect_sorted_rows(warehouse.read(TRAFFIC_MART)) == [
        (1, 5, 5, 5.0, 2020, 2020)
    ]


def test_late_rows_reload_only_affected_partitions(spark, warehouse):
    table = TYPED_TABLES[BILLING]
    charges = [
        {"created_at": created_at}
        for created_at in ("2018-05-01", "2019-05-01", "2011-05-01", "soon")
    ]
    staging = {BILLING: create_staged_df(spark, BILLING, *charges[:2])}
    run_lake(warehouse, staging, "2018-01-01", "2019-01-01")
    initial_2018_files = list_data_files(warehouse, table, 2018)
    late_staging = {BILLING: create_staged_df(spark, BILLING, *charges[1:])}
    reloaded_years = reload_affected_years(
        warehouse, staging, late_staging, "late", HISTORY_YEARS
    )
    assert reloaded_years == {table.name: (2019,)}
    assert collect_sorted_rows(warehouse.read(table), YEAR) == [
        (2018,),
        (2019,),
        (2019,),
    ]
    assert list_data_files(warehouse, table, 2018) == initial_2018_files
    run_lake(warehouse, staging, "2011-01-01")
    assert warehouse.read(table, [2011]).count() == 1


def test_late_rows_persist_across_deliveries_and_reloads(spark, warehouse):
    def create_traffic_df(user_id: int):
        return create_staged_df(
            spark, TRAFFIC, {"user_id": user_id, "event_millis": "1800000000000"}
        )

    staging = {TRAFFIC: create_traffic_df(1)}
    run_lake(warehouse, staging, "2027-01-01")
    reload_affected_years(warehouse, staging, {TRAFFIC: create_traffic_df(2)}, "monday")
    reload_affected_years(
        warehouse, staging, {TRAFFIC: create_traffic_df(3)}, "tuesday"
    )
    restate_traffic_mart(warehouse, TRAFFIC.typed(create_traffic_df(4)), "wednesday")
    run_lake(warehouse, staging, "2027-01-01", run_id="again")
    append_delivery(
        warehouse, TRAFFIC, TRAFFIC.typed(create_traffic_df(4)), "wednesday"
    )
    for table in (TYPED_TABLES[TRAFFIC], TRAFFIC_MART):
        assert collect_sorted_rows(warehouse.read(table), "user_id") == [
            (1,),
            (2,),
            (3,),
            (4,),
        ]


def test_restated_mart_matches_full_rebuild(spark, warehouse, dirty_dir):
    run_lake(
        warehouse,
        read_staging(spark, dirty_dir, [TRAFFIC]),
        *get_load_dates(HISTORY_YEARS)
    )
    late_df = TRAFFIC.typed(
        parse_feed_lines(read_late_lines(spark, dirty_dir), TRAFFIC), HISTORY_YEARS
    )
    expected_df = build_traffic_mart(
        read_typed(spark, dirty_dir, TRAFFIC).unionByName(late_df)
    )
    for _ in range(2):
        restate_traffic_mart(warehouse, late_df, delivery="january")
        assert collect_sorted_rows(warehouse.read(TRAFFIC_MART)) == collect_sorted_rows(
            expected_df, *TRAFFIC_MART.columns
        )


def test_merge_upserts_latest_correction_and_is_idempotent(spark, warehouse):
    def create_correction_row(
        file_name: str, day: int, doc_number: str, pay_date: str, amount: str
    ) -> tuple:
        line = "\x01".join(
            ["1", "CARD", doc_number, "A", "", "2019-05", pay_date, amount]
        )
        return file_name, 1, "payment", datetime(2021, 1, day), line

    original_payment = (1, "CARD", "7", "A", "", "2019-05", "2019-06-01", "10")
    load_current_documents(
        warehouse, PAYMENT.typed(create_staged_df(spark, PAYMENT, original_payment))
    )
    corrections = [
        create_correction_row("a", 2, "7", "2018-01-01", r"\N"),
        create_correction_row("b", 1, "7", "2020-01-01", "99"),
        create_correction_row("c", 1, "8", "2020-01-01", "5"),
    ]
    initial_files = list_data_files(warehouse)
    for _ in range(2):
        merge_corrections(warehouse, create_df(spark, LATE_LINES.columns, corrections))
        assert len(list_data_files(warehouse) ^ initial_files) == 1
        assert collect_sorted_rows(
            warehouse.read(CURRENT_DOCUMENTS), "pay_date", "amount", "outcome"
        ) == [
            (datetime(2018, 1, 1), None, "updated"),
            (datetime(2020, 1, 1), Decimal("5.00"), "inserted"),
        ]


def test_malformed_lines_are_parsed_permissively(spark, tmp_path):
    lines = ["1|2019-05||\\N| 5|2019-05-31|surplus", "2|2019-05", "", 'user_id|"quoted']
    (tmp_path / "feed=billing").mkdir()
    (tmp_path / "feed=billing" / "may.txt").write_text(
        "\n".join(lines).replace("|", "\x01")
    )
    assert collect_sorted_rows(
        read_feed_files(Folder(spark, str(tmp_path)), BILLING)
    ) == [
        (None, None, None, None, None, None),
        (None, '"quoted', None, None, None, None),
        (1, "2019-05", "", None, " 5", "2019-05-31"),
        (2, "2019-05", None, None, None, None),
    ]
