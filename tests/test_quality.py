"""Test data quality checks and subscriber erasure. Inline test payments are synthetic."""

import pytest
from pyspark.sql.functions import lit

from tests.support import (
    assert_query_matches_sql,
    collect_sorted_rows,
    create_staged_df,
    write_table,
)
from vaultmart.lake.documents import CURRENT_DOCUMENTS, load_current_documents
from vaultmart.lake.run import run_lake
from vaultmart.lake.tables import TYPED_TABLES
from vaultmart.marts.star import read_denormalized_facts, run_star
from vaultmart.operators.rewrites import append_version
from vaultmart.quality import expected_sql, queries
from vaultmart.quality.erasure import erase_expired_users
from vaultmart.quality.reconciliation import reconcile_payments
from vaultmart.quality.staging import get_rejected_rows
from vaultmart.session import run_concurrently
from vaultmart.sources.feeds import BILLING, FEEDS, PAYMENT, TRAFFIC, read_staged
from vaultmart.sources.folders import Folder
from vaultmart.sources.tables import YEAR
from vaultmart.sources.warehouse import Warehouse
from vaultmart.streaming import payments as payment_streams
from vaultmart.streaming import traffic as traffic_streams
from vaultmart.streaming.arrivals import read_file_stream, run_available_now
from vaultmart.streaming.jobs import JOB_TABLES
from vaultmart.vault.audit import count_orphans
from vaultmart.vault.payments import ACCOUNT_HUB, PAYMENT_LINK, PAYMENT_VAULT, USER_HUB
from vaultmart.vault.run import run_vault

EXPECTED = {
    queries.staging_cast_profile: expected_sql.CAST_PROFILE,
    queries.staging_rejected_rows: expected_sql.REJECTED_ROWS,
    queries.staging_repeated_rows: expected_sql.DUPLICATE_PROFILE,
    queries.payment_layer_reconciliation: expected_sql.PAYMENT_RECONCILIATION,
    queries.expired_subscriber_erasure: expected_sql.ERASURE_ROW_COUNTS,
}


@pytest.mark.parametrize("query", EXPECTED)
def test_query_matches_expected_sql(spark, data_dirs, query):
    assert_query_matches_sql(spark, query, EXPECTED[query], data_dirs)


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_every_staged_row_is_either_loaded_or_rejected(spark, dirty_dir, feed):
    staged_df = read_staged(spark, dirty_dir, feed)
    assert (
        feed.loadable(staged_df).count() + get_rejected_rows(feed, staged_df).count()
        == staged_df.count()
    )


def test_reconciliation_flags_year_missing_from_fact_table(spark, warehouse):
    pay_dates = ["2019-05-01", "2019-05-01", "2020-05-01"]
    payments = create_staged_df(
        spark,
        PAYMENT,
        *({"pay_date": pay_date, "amount": "10"} for pay_date in pay_dates),
    )
    lake = Warehouse.scratch(spark)
    run_lake(lake, {PAYMENT: payments}, *pay_dates)
    run_vault(warehouse, payments, *pay_dates)
    run_star(warehouse, "2019-01-01")
    report = reconcile_payments(lake, warehouse, [2019, 2020])
    assert collect_sorted_rows(
        report, YEAR, "ods_rows", "fact_rows", "repeat_rows", "balanced"
    ) == [
        (2019, 2, 1, 1, True),
        (2020, 1, 0, 0, False),
    ]


def test_interrupted_erasure_resumes_and_persists_after_reload(
    spark, warehouse, monkeypatch
):
    payment_specs = [
        (1, "OWN", 2016),
        (1, "SHARED", 2016),
        (2, "SHARED", 2016),
        (2, "B", 2019),
    ]
    rows = [
        {"user_id": u, "account": a, "pay_date": f"{year}-05-01"}
        for u, a, year in payment_specs
    ]
    lake = Warehouse.scratch(spark)
    load_dates = ["2016-01-01", "2019-01-01"]

    def run_pipeline(run_id: str) -> None:
        payments = create_staged_df(spark, PAYMENT, *rows)
        run_lake(lake, {PAYMENT: payments}, *load_dates, run_id=run_id)
        run_vault(warehouse, payments, *load_dates, run_id=run_id)
        run_star(warehouse, *load_dates, run_id=run_id)

    def fail_on_link_publish(table, staged_copy) -> None:
        if table.name == PAYMENT_LINK.name:
            raise RuntimeError("stopped")
        Warehouse._publish(warehouse, table, staged_copy)

    run_pipeline("first")
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(warehouse, "_publish", fail_on_link_publish)
        erase_expired_users(lake, warehouse, before=2018)
    erase_expired_users(lake, warehouse, before=2018)
    load_dates.pop()
    run_pipeline("again")
    assert collect_sorted_rows(lake.read(TYPED_TABLES[PAYMENT]), "user_id") == [
        (2,),
        (2,),
    ]
    assert collect_sorted_rows(
        read_denormalized_facts(warehouse), "user_id", "account"
    ) == [(2, "B"), (2, "SHARED")]
    assert collect_sorted_rows(warehouse.read(ACCOUNT_HUB.table), "account_key") == [
        ("B",),
        ("SHARED",),
    ]
    assert collect_sorted_rows(warehouse.read(USER_HUB.table), "user_key") == [(2,)]
    assert set(
        collect_sorted_rows(count_orphans(warehouse, PAYMENT_VAULT), "orphan_rows")
    ) == {(0,)}

    returning_user_df = create_staged_df(
        spark, PAYMENT, {"user_id": 1, "pay_date": "2021-05-01"}
    )
    run_lake(lake, {PAYMENT: returning_user_df}, "2021-01-01")
    assert collect_sorted_rows(lake.read(TYPED_TABLES[PAYMENT], [2021]), "user_id") == [
        (1,)
    ]


def test_streaming_sink_erasure_persists_after_redelivery(spark, warehouse, tmp_path):
    sinks_by_job = {
        payment_streams.pass_on_once: (payment_streams.DISTINCT_PAYMENTS, "user_id"),
        payment_streams.maintain_phones: (payment_streams.CURRENT_PHONES, "user_id"),
        payment_streams.maintain_settlements: (payment_streams.SETTLEMENTS, "user_id"),
        payment_streams.feed_vault_keys: (USER_HUB.table, "user_key"),
        traffic_streams.maintain_mart: (traffic_streams.LIVE_MART, "user_id"),
        traffic_streams.maintain_hours: (traffic_streams.USER_HOURS, "user_id"),
    }
    event_times = {
        "pay_date": "2016-05-01",
        "created_at": "2016-05-01",
        "event_millis": "1462060800000",
    }
    rows = [
        {**event_times, "user_id": n, "phone": "555", "billing_period": "2016-05"}
        for n in (1, 2)
    ]

    def run_job(job) -> list[tuple]:
        input_dir = Folder(spark, str(tmp_path))
        inputs = JOB_TABLES[job].inputs
        run_available_now(
            job(
                warehouse,
                *(read_file_stream(input_dir / table.name, table) for table in inputs),
            )
        )
        table, column = sinks_by_job[job]
        return collect_sorted_rows(warehouse.read(table), column)

    def ingest_and_collect_users(batch_name: str) -> list[list[tuple]]:
        for feed in (BILLING, PAYMENT, TRAFFIC):
            write_table(
                tmp_path / feed.staging_table.name, feed.staging_table, rows, batch_name
            )
        return run_concurrently(spark, run_job, sinks_by_job)

    assert ingest_and_collect_users("first") == [[(1,), (2,)]] * len(sinks_by_job)
    lake = Warehouse.scratch(spark)
    run_lake(lake, {PAYMENT: create_staged_df(spark, PAYMENT, rows[0])}, "2016-01-01")
    erase_expired_users(lake, warehouse, before=2018)
    assert ingest_and_collect_users("resent") == [[(2,)]] * len(sinks_by_job)


def test_erasure_removes_superseded_versions(spark, warehouse):
    payment = {
        "user_id": 1,
        "pay_doc_type": "CARD",
        "pay_doc_num": "7",
        "pay_date": "2016-05-01",
    }
    lake = Warehouse.scratch(spark)
    run_lake(lake, {PAYMENT: create_staged_df(spark, PAYMENT, payment)}, "2016-01-01")
    load_current_documents(lake, lake.read(TYPED_TABLES[PAYMENT]))
    reassigned = lake.read(CURRENT_DOCUMENTS).withColumn("user_id", lit(2))
    append_version(lake, CURRENT_DOCUMENTS, reassigned)
    erase_expired_users(lake, warehouse, before=2018)
    assert collect_sorted_rows(lake.read_batches(CURRENT_DOCUMENTS), "user_id") == [
        (2,)
    ]
