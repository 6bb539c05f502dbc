"""Tests for the star schema and yearly summary marts."""

import pytest

from tests.support import (
    assert_matches_sql,
    assert_query_matches_sql,
    collect_sorted_rows,
    create_staged_df,
)
from vaultmart.marts import expected_sql, queries
from vaultmart.marts.star import DIMENSIONS, read_denormalized_facts, run_star
from vaultmart.session import run_concurrently
from vaultmart.sources.feeds import PAYMENT
from vaultmart.sources.tables import YEAR
from vaultmart.vault.run import run_vault

EXPECTED = {
    queries.mart_payment_stage: expected_sql.DISTINCT_PAYMENTS,
    queries.mart_payment_fact: expected_sql.PAYMENT_FACTS,
    queries.mart_billing_rollup: expected_sql.BILLING_ROLLUP,
    queries.mart_issue_resolution: expected_sql.ISSUE_RESOLUTION,
    queries.traffic_mart_local_time: expected_sql.MOSCOW_TRAFFIC_MART,
    queries.subscriber_year_profile: expected_sql.SUBSCRIBER_PROFILES,
    queries.user_point_in_time: expected_sql.YEAR_END_SNAPSHOTS,
}


@pytest.mark.parametrize("query", EXPECTED)
def test_query_matches_reference_sql(spark, data_dirs, query):
    assert_query_matches_sql(spark, query, EXPECTED[query], data_dirs)


def test_dimensions_contain_all_members_with_unique_surrogate_keys(spark, data_dirs):
    def check_dimensions(data_dir: str) -> None:
        members_df = queries.mart_dimensions_load(spark, data_dir)
        assert_matches_sql(
            members_df.drop("member_id"), data_dir, expected_sql.DIMENSION_MEMBERS
        )
        member_keys = collect_sorted_rows(members_df, "dim_name", "member_id")
        assert len(set(member_keys)) == len(member_keys)
        assert all(member_id is not None for _, member_id in member_keys)

    run_concurrently(spark, check_dimensions, data_dirs)


def test_star_load_fails_if_vault_is_not_loaded(warehouse):
    with pytest.raises(ValueError, match=r"has not been loaded for \[2019]"):
        run_star(warehouse, "2019-01-01")


def test_surrogate_keys_are_stable_across_runs(spark, warehouse):
    user_dim = DIMENSIONS[0]
    users_by_date = {"2019-05-01": [5, None], "2020-05-01": [5, None, 1]}
    payments = (
        {"user_id": user_id, "pay_date": pay_date}
        for pay_date in users_by_date
        for user_id in users_by_date[pay_date]
    )
    run_vault(
        warehouse,
        create_staged_df(spark, PAYMENT, *payments),
        "2019-01-01",
        "2020-01-01",
    )
    run_star(warehouse, "2019-01-01")
    initial_members = set(collect_sorted_rows(warehouse.read(user_dim.table)))
    run_star(warehouse, "2019-01-01", "2020-01-01", run_id="again")
    members = collect_sorted_rows(warehouse.read(user_dim.table))
    assert (
        len(initial_members) == 2
        and len(members) == 3
        and initial_members < set(members)
    )
    facts = collect_sorted_rows(
        read_denormalized_facts(warehouse), YEAR, "user_id", "payment_count"
    )
    assert facts == [
        (2019, None, 1),
        (2019, 5, 1),
        (2020, None, 1),
        (2020, 1, 1),
        (2020, 5, 1),
    ]
