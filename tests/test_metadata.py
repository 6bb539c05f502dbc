"""Runs directed by load specifications, against a plain year-by-year model of them."""

from collections import defaultdict, namedtuple
from datetime import date
from operator import attrgetter

import pytest
from pyspark.sql import DataFrame

from tests.dirty_feeds import LAYER_ROWS, build_valid_specs
from tests.support import (
    assert_matches_sql,
    assert_query_matches_sql,
    run_duckdb_query,
    create_df,
    physical_plan,
    collect_sorted_rows,
    settings,
    create_staged_df,
)
from vaultmart.functions.periods import HISTORY_YEARS, get_load_dates
from vaultmart.lake.expected_sql import late
from vaultmart.marts.expected_sql import DIMENSIONS, PAYMENT_FACTS
from vaultmart.marts.star import read_denormalized_facts
from vaultmart.metadata import expected_sql, queries
from vaultmart.metadata.run import WAREHOUSE_TABLES, run_warehouse, get_completed_years
from vaultmart.metadata.specs import (
    LAYER_TABLE,
    LAYERS,
    SPEC_TABLE,
    UNDATED_LAYERS,
    InvalidSpecError,
    SpecError,
    collect_ordered_specs,
    join_specs_to_layers,
    read_specs,
)
from vaultmart.metadata.stored_sql import run_stored_statements
from vaultmart.metadata.undo import Undo
from vaultmart.plans.counts import count_rows
from vaultmart.session import run_concurrently
from vaultmart.sources.feeds import PAYMENT, read_staged
from vaultmart.sources.folders import Folder
from vaultmart.vault.expected_sql import (
    DOCUMENT_COLUMNS,
    HUBS,
    LINK_COLUMNS,
    cleaned_payments_sql,
)
from vaultmart.vault.strict import REJECTED_PAYMENTS


class ReferenceWarehouse:
    """Every table as a list of payments, loaded one year and one table at a time."""

    def __init__(self):
        self.tables = defaultdict(list)

    def run(self, specs, payments, years) -> None:
        for year in years:
            for spec in specs:
                dated = spec.layer not in UNDATED_LAYERS
                stored = self.tables[spec.tbl_name]
                if spec.delete_sql:
                    stored[:] = [
                        row for row in stored if dated and row.pay_date.year != year
                    ]
                stored += self._fill(spec.tbl_name, payments, year)

    def sizes(self) -> dict[str, int]:
        return defaultdict(
            int, {name: len(rows) for name, rows in self.tables.items() if rows}
        )

    def _fill(self, name: str, payments, year: int) -> list:
        def of_year(rows):
            return [row for row in rows if row.pay_date.year == year]

        def unseen(rows, *columns, stored=self.tables[name]):
            key = attrgetter(*columns)
            known = set(map(key, stored))
            return list(
                {key(row): row for row in rows if key(row) not in known}.values()
            )

        def changed(keys, tracked):
            key = attrgetter(*keys)
            version = attrgetter(*keys, *tracked)
            stored = sorted(self.tables[name], key=attrgetter("load_date"))
            newest = {key(row): row.load_date for row in stored}
            latest = {
                version(row) for row in stored if row.load_date == newest[key(row)]
            }
            offered = [row for row in hashed if version(row) not in latest]
            return unseen(offered, *keys, *tracked, "effective_date", stored=[])

        hashed = self.tables["ods_payment_hashed"]
        flat = self.tables["dm_tmp_payment"]
        if name in HUBS:
            return unseen(hashed, HUBS[name][1])
        if name in DIMENSIONS:
            return unseen(flat, DIMENSIONS[name])
        documents = of_year(self.tables["dds_sat_link_payment"])
        return {
            "ods_payment": lambda: of_year(payments),
            "ods_payment_hashed": lambda: of_year(self.tables["ods_payment"]),
            "dds_link_payment": lambda: unseen(hashed, *LINK_COLUMNS),
            "dds_sat_user_info": lambda: changed(["user_id"], ["phone"]),
            "dds_sat_link_payment": lambda: changed(LINK_COLUMNS, DOCUMENT_COLUMNS),
            "dm_tmp_payment": lambda: unseen(
                documents, *LINK_COLUMNS, *DOCUMENT_COLUMNS, stored=[]
            ),
            "dm_fct_payment": lambda: unseen(of_year(flat), *LINK_COLUMNS, stored=[]),
        }[name]()


def read_payments(data_dir: str, source: str = "stg_payment") -> list:
    columns, rows = run_duckdb_query(
        data_dir, cleaned_payments_sql(2012, source=source)
    )
    return list(map(namedtuple("Payment", columns)._make, rows))


def create_specs_df(spark, rows) -> DataFrame:
    layers = create_df(spark, LAYER_TABLE.columns, LAYER_ROWS)
    return join_specs_to_layers(create_df(spark, SPEC_TABLE.columns, rows), layers)


def create_specs_with_overrides(spark, **changes: dict) -> DataFrame:
    return create_specs_df(
        spark,
        [spec | changes.get(spec["tbl_name"], {}) for spec in build_valid_specs()],
    )


def get_table_row_counts(warehouse) -> dict[str, int]:
    counts = count_rows(warehouse, WAREHOUSE_TABLES)
    return dict(counts.groupBy("table_name").sum("row_count").collect())


def test_the_load_plan_matches_its_sql(spark, data_dirs):
    assert_query_matches_sql(
        spark, queries.warehouse_load_plan, expected_sql.LOAD_PLAN, data_dirs
    )


def test_a_backfill_stores_what_yearly_runs_would(spark, data_dirs):
    def check(data_dir: str) -> None:
        specs = collect_ordered_specs(read_specs(spark, data_dir))
        model = ReferenceWarehouse()
        model.run(specs, read_payments(data_dir), HISTORY_YEARS)
        assert collect_sorted_rows(
            queries.warehouse_metadata_run(spark, data_dir)
        ) == sorted(
            (spec.tbl_id, spec.tbl_name, spec.layer, 9, model.sizes()[spec.tbl_name])
            for spec in specs
        )

    run_concurrently(spark, check, data_dirs)


def test_a_resumed_run_ends_like_an_uninterrupted_one(spark, data_dirs):
    def check(data_dir: str) -> None:
        specs = collect_ordered_specs(read_specs(spark, data_dir))
        model = ReferenceWarehouse()
        model.run(specs, read_payments(data_dir), HISTORY_YEARS)
        sizes = [model.sizes()]
        enlarged = read_payments(
            data_dir, f"(FROM stg_payment UNION ALL FROM {late('payment')})"
        )
        failed = [spec.tbl_name for spec in specs].index("dm_tmp_payment")
        for some_specs in (specs[:failed], specs[failed:]):
            model.run(some_specs, enlarged, [2020])
            sizes.append(model.sizes())
        assert collect_sorted_rows(
            queries.warehouse_run_resume(spark, data_dir)
        ) == sorted(
            (spec.tbl_id, spec.tbl_name, *(size[spec.tbl_name] for size in sizes))
            for spec in specs
        )

    run_concurrently(spark, check, data_dirs)


@pytest.mark.parametrize(
    "changes",
    [
        pytest.param(
            {"ods_payment_hashed": {"tbl_id": 1}}, id="a table before its input"
        ),
        pytest.param(
            {
                spec["tbl_name"]: {"tbl_del_query": "delete"}
                for spec in build_valid_specs()
            },
            id="every load deletes",
        ),
        pytest.param(
            {spec["tbl_name"]: {"tbl_del_query": None} for spec in build_valid_specs()},
            id="no load deletes",
        ),
    ],
)
def test_order_and_deletes_come_from_the_specifications(
    spark, warehouse, dirty_dir, changes
):
    specs = create_specs_with_overrides(spark, **changes)
    model = ReferenceWarehouse()
    payments = read_staged(spark, dirty_dir, PAYMENT)
    for run_id, years in {"scheduled": [2019, 2020], "again": [2020]}.items():
        run_warehouse(warehouse, specs, payments, *get_load_dates(years), run_id=run_id)
        model.run(collect_ordered_specs(specs), read_payments(dirty_dir), years)
        assert get_table_row_counts(warehouse) == model.sizes()


def test_a_rebuilt_dimension_keeps_every_members_id(spark, warehouse):
    specs = create_specs_with_overrides(spark, dm_dim_user={"tbl_del_query": "delete"})
    # Users 23 and 147 draw their ids from the same sequence.
    paid = [(2019, 5, 1), (2020, 147, 500), (2019, 23, 7)]
    rows = [
        {"pay_date": f"{y}-05-01", "user_id": user, "amount": str(n)}
        for y, user, n in paid
    ]
    run_warehouse(
        warehouse,
        specs,
        create_staged_df(spark, PAYMENT, *rows[:2]),
        "2019-01-01",
        "2020-01-01",
    )
    enlarged = create_staged_df(spark, PAYMENT, *rows, {"pay_date": "soon"})
    run_warehouse(warehouse, specs, enlarged, "2019-01-01", run_id="again")
    assert collect_sorted_rows(
        read_denormalized_facts(warehouse), "period_year", "user_id", "total_amount"
    ) == sorted(paid)
    assert collect_sorted_rows(warehouse.read(REJECTED_PAYMENTS), "pay_date") == [
        ("soon",)
    ]


@pytest.mark.parametrize(
    "fault", [{"tbl_fill_query": None}, {"tbl_name": "no such table"}]
)
def test_a_faulty_specification_ends_all_work(spark, warehouse, dirty_dir, fault):
    specs = create_specs_with_overrides(spark, dds_hub_billing=fault)
    payments = read_staged(spark, dirty_dir, PAYMENT)
    with pytest.raises(InvalidSpecError, match="spec 40 "):
        run_warehouse(warehouse, specs, payments, *get_load_dates(HISTORY_YEARS))
    done = [
        get_completed_years(warehouse, spec) for spec in collect_ordered_specs(specs)
    ]
    assert done == [{2012}] * 3 + [set()] * 12
    assert set(get_table_row_counts(warehouse)) == {
        "ods_payment",
        "ods_payment_hashed",
        "dds_hub_user",
    }


def test_a_failed_fill_names_its_statement_and_can_be_resumed(
    spark, warehouse, dirty_dir
):
    specs = create_specs_with_overrides(spark)
    payments = read_staged(spark, dirty_dir, PAYMENT)
    unreadable = payments.filter("assert_true(user_id != 7) IS NULL")
    with pytest.raises(SpecError, match=r"spec 10 \(ods_payment, .*insert into"):
        run_warehouse(warehouse, specs, unreadable, *get_load_dates(HISTORY_YEARS))
    run_warehouse(warehouse, specs, payments, *get_load_dates(HISTORY_YEARS))
    assert_matches_sql(read_denormalized_facts(warehouse), dirty_dir, PAYMENT_FACTS)


@pytest.fixture(params=["", "PARTITIONED BY (day)"], ids=["plain", "partitioned"])
def visits(request, spark, warehouse):
    """Make a small table for stored statements to work on, and give a way to read it."""
    table = f"{warehouse.schema}.visits"
    spark.sql(f"CREATE TABLE {table} (n int, day date) USING parquet {request.param}")
    spark.sql(f"""
        INSERT INTO {table}
        VALUES (1, DATE '2019-01-01'), (2, DATE '2020-01-01'), (3, DATE '2020-01-01'), (4, NULL)
    """)
    return lambda: dict(spark.table(table).collect())


def run_statements(
    warehouse, *statements: tuple[str | None, str | None], layer="ods"
) -> None:
    type_id = next(number for number, name in LAYER_ROWS if name == layer)
    rows = [
        (at, "visits", type_id, fill, delete)
        for at, (delete, fill) in enumerate(statements)
    ]
    specs = create_specs_df(warehouse.spark, reversed(rows))
    run_stored_statements(warehouse, specs, "2020-01-01T00:00:00+03:00")


def test_stored_statements_run_in_order_with_schema_and_date(warehouse, visits):
    fill_day = "insert into {0}.visits select 5, date('{1}')"
    run_statements(
        warehouse,
        ("delete from {0}.visits where day = '{1}'", fill_day),
        (None, "insert into {0}.visits select n + 1, day from {0}.visits where n = 5"),
        (
            "DELETE FROM {0}.visits\nWHERE n IN (4, 5);",
            "insert into {0}.visits select 7, null",
        ),
    )
    assert visits() == {1: date(2019, 1, 1), 6: date(2020, 1, 1), 7: None}


def test_a_failed_stored_fill_undoes_its_own_delete_only(warehouse, visits):
    before = visits()
    with pytest.raises(SpecError, match="spec 1 .* from nowhere"):
        run_statements(
            warehouse,
            (None, "insert into {0}.visits select 5, null"),
            ("delete from {0}.visits", "insert into {0}.visits select * from nowhere"),
            (None, "insert into {0}.visits select 6, null"),
        )
    assert visits() == before | {5: None}


@pytest.mark.parametrize("fill", [None, "insert into {0}.visits select 5, date('{1}')"])
def test_a_faulty_stored_fill_deletes_nothing(warehouse, visits, fill):
    with pytest.raises(InvalidSpecError):
        run_statements(warehouse, ("delete from {0}.visits", fill), layer="hub")
    assert len(visits()) == 4


@pytest.mark.parametrize(
    ("delete", "left"),
    [
        ("TRUNCATE TABLE {0}.visits", [9]),
        (
            "-- old rows\n/* all */ delete from {0}.visits AS v where v.n < 3 -- of them",
            [3, 4, 9],
        ),
    ],
)
def test_other_forms_of_delete(warehouse, visits, delete, left):
    run_statements(warehouse, (delete, "insert into {0}.visits select 9, null"))
    assert sorted(visits()) == left


def test_all_layers_run_in_their_order_and_only_once(spark, warehouse, visits):
    fill = "insert into {0}.visits select 10 * max(n) + %d, null from {0}.visits"
    specs = create_specs_df(
        spark, [(9 - at, "visits", at, fill % at, None) for at in range(len(LAYERS))]
    )
    assert len(run_stored_statements(warehouse, specs, "2020-01-01")) == 7
    assert run_stored_statements(warehouse, specs, "2020-01-01") == []
    assert max(visits()) == 40123456


class SimulatedCrash(BaseException):
    """The end of the application, which no handler of errors gets to see."""


@pytest.mark.parametrize(
    "moment", ["during the delete", "before the fill", "after the fill"]
)
def test_a_restart_loses_and_doubles_nothing(
    spark, warehouse, visits, monkeypatch, moment
):
    table = f"{warehouse.schema}.visits"
    step = (
        "delete from {0}.visits where n = 2",
        "insert into {0}.visits values (5, null)",
    )
    overwrite, mark = Undo._overwrite, Folder.mark

    def overwrite_and_die(undo, copy) -> None:
        overwrite(undo, copy)
        if moment == "during the delete":
            overwrite(undo, copy.withColumn("_stays", copy["n"].isNull()))
        if moment != "after the fill":
            raise SimulatedCrash

    def die_at_the_journal(folder, name) -> None:
        if "_journal" in folder.path:
            raise SimulatedCrash
        mark(folder, name)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Undo, "_overwrite", overwrite_and_die)
        patch.setattr(Folder, "mark", die_at_the_journal)
        run_statements(warehouse, step)
    for _ in range(2):
        run_statements(warehouse, step)
        assert collect_sorted_rows(spark.table(table), "n") == [(1,), (3,), (4,), (5,)]


def test_a_delete_and_its_undo_shuffle_no_partition(
    spark, warehouse, visits, monkeypatch
):
    before, save, plans = visits(), Undo._save, []

    def save_and_note_plan(undo, name, rows):
        plans.append(physical_plan(rows))
        save(undo, name, rows)

    monkeypatch.setattr(Undo, "_save", save_and_note_plan)
    delete = "delete from {0}.visits where n = 2"
    fill = "insert into {0}.visits table nowhere"
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), pytest.raises(
        SpecError
    ):
        run_statements(warehouse, (delete, fill))
    assert visits() == before
    assert len(plans) == 2
    assert not any(
        "SortMergeJoin" in plan or "ShuffledHashJoin" in plan for plan in plans
    )
