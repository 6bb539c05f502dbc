"""End-to-end CLI tests, from arguments to output tables. Inline rows are synthetic."""

import pytest

from tests.support import assert_matches_sql, collect_sorted_rows, write_table
from vaultmart.cli import main, discover_queries
from vaultmart.lake.expected_sql import TRAFFIC_MART as EXPECTED_MART
from vaultmart.lake.tables import TRAFFIC_MART, TYPED_TABLES
from vaultmart.marts.expected_sql import PAYMENT_FACTS
from vaultmart.marts.star import read_denormalized_facts
from vaultmart.reports.expected_sql import TARIFF_CHANGES
from vaultmart.sources.feeds import BILLING, TRAFFIC
from vaultmart.sources.tables import BASE_BATCH, BATCH, YEAR
from vaultmart.vault.feeds import ADDRESS_SATELLITE
from vaultmart.vault.strict import MalformedDatesError


@pytest.fixture
def run(warehouse):
    warehouse_args = ["--schema", warehouse.schema, "--location", warehouse.folder.path]
    return lambda command, *arguments: main(
        [command, *warehouse_args, *map(str, arguments)]
    )


def filter_sql_to_2019(sql: str) -> str:
    return f"SELECT * FROM ({sql}) WHERE period_year = 2019"


def test_loads_lake_year_then_late_files_for_another_year(
    run, warehouse, dirty_dir, tmp_path
):
    run("lake", "--feeds", dirty_dir, "2019-01-01T00:00:00+03:00")
    assert_matches_sql(
        warehouse.read(TRAFFIC_MART), dirty_dir, filter_sql_to_2019(EXPECTED_MART)
    )

    (tmp_path / "feed=billing").mkdir()
    line = "\x01".join(["99", "2014-05", "tv", "S", "10", "2014-05-31"])
    (tmp_path / "feed=billing" / "may.txt").write_text(line)
    run("late-files", "--feeds", dirty_dir, "--late", tmp_path, "may")
    assert collect_sorted_rows(
        warehouse.read(TYPED_TABLES[BILLING], [2014]), "user_id"
    ) == [(99,)]


def test_vault_and_star_commands_load_payment_facts(run, warehouse, dirty_dir):
    with pytest.raises(MalformedDatesError):
        run("vault", "--feeds", dirty_dir, "--strict", "2019-01-01")
    run("vault", "--feeds", dirty_dir, "2019-01-01")
    run("star", "2019-01-01")
    assert_matches_sql(
        read_denormalized_facts(warehouse), dirty_dir, filter_sql_to_2019(PAYMENT_FACTS)
    )


def test_reads_delimited_text_feeds(run, warehouse, tmp_path):
    (tmp_path / "feed=traffic").mkdir()
    line = "\x01".join(["99", "1546300800000", "d-1", "10.0.0.1", "5", "7"])
    (tmp_path / "feed=traffic" / "january.txt").write_text(line)
    run("traffic-vault", "--feeds", tmp_path, "--text", "2019-01-01")
    assert collect_sorted_rows(
        warehouse.read(ADDRESS_SATELLITE.table), "device_ip_addr"
    ) == [("10.0.0.1",)]


def test_stream_ingests_available_files(run, warehouse, tmp_path):
    record = {"event_millis": "1800000000000"}
    write_table(
        tmp_path / "stg_traffic.parquet", TRAFFIC.staging_table, [record], name="monday"
    )
    run("stream", "--feeds", tmp_path, "--compact", "ingest_traffic")
    ingested_df = warehouse.read_batches(TYPED_TABLES[TRAFFIC])
    assert collect_sorted_rows(ingested_df, YEAR, BATCH) == [(2027, BASE_BATCH)]


def test_query_writes_parquet_output(spark, dirty_dir, tmp_path):
    output_path = str(tmp_path / "moves")
    main(["query", "--feeds", dirty_dir, "--output", output_path, "tariff_migrations"])
    assert_matches_sql(spark.read.parquet(output_path), dirty_dir, TARIFF_CHANGES)


def test_all_queries_have_docstrings():
    assert all(query.__doc__ for query in discover_queries().values())


@pytest.mark.parametrize("arguments", [[], ["query", "--feeds", ".", "no_such_query"]])
def test_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit):
        main(arguments)
