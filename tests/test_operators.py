"""Test skew-resistant operators against brute-force implementations on data with a hot key."""

import random
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import groupby, pairwise

import pytest
from pyspark.sql.functions import col

from tests.support import create_df, sort_rows, collect_sorted_rows
from vaultmart.operators import graph
from vaultmart.operators.joins import max_per_key, join_on, latest_with_ties
from vaultmart.operators.ordered import (
    as_of,
    rank_distinct_values,
    sessionize,
    sum_over_intervals,
    build_validity_intervals,
)
from vaultmart.operators.surrogates import NUM_SEQUENCES, assign_surrogate_keys

EVENT_SCHEMA = {"key": "int", "at": "timestamp_ntz", "value": "int"}
NODE_ITEM_SCHEMA = {"node": "int", "item": "string"}


def generate_events(
    seed: int, count: int = 600, step=timedelta(hours=7)
) -> list[tuple]:
    """Generate events on a time grid around year end to cover ties and day and month boundaries."""
    rng = random.Random(seed)
    return [
        (
            rng.choice([1, 1, 2, 3, None]),
            datetime(2020, 1, 1) + step * rng.randrange(-200, 200),
            rng.choice([1, 1, 1, 2, 3]),
        )
        for _ in range(count)
    ]


def group_by_key(rows) -> dict:
    groups = defaultdict(list)
    for key, *rest in rows:
        groups[key].append(tuple(rest))
    return {key: sorted(group) for key, group in groups.items()}


def reference_versions(events) -> list[tuple]:
    versions = []
    for key, key_events in group_by_key(events).items():
        starts = [
            next(run)
            for _, run in groupby(dict(key_events).items(), key=lambda pair: pair[1])
        ]
        for version_no, ((start, value), (end, _)) in enumerate(
            pairwise([*starts, (None, None)]), 1
        ):
            versions.append((key, version_no, value, start, end))
    return sort_rows(versions)


def reference_hop_counts(source: int, edges) -> dict[int, int]:
    hops, frontier = {}, {source}
    while frontier:
        hops |= dict.fromkeys(frontier, max(hops.values(), default=-1) + 1)
        items = {item for node, item in edges if node in frontier} - {None}
        frontier = {node for node, item in edges if item in items} - hops.keys()
    return hops


def generate_node_items(chain_length: int) -> list[tuple]:
    """Generate a shuffled chain, a hot item shared by a third of the nodes, and random edges."""
    rng = random.Random(0)
    nodes = rng.sample(range(300), 300)
    chain_edges = [
        (node, f"link {i + offset}")
        for i, node in enumerate(nodes)
        for offset in (0, 1)
    ]
    hot_item_edges = [(node, "factory default") for node in nodes[200:]]
    random_edges = [
        (node, rng.choice([None, str(rng.randrange(40))]))
        for node in nodes[120:210] * 2
    ]
    return chain_edges[: 2 * chain_length] + hot_item_edges + random_edges


def test_join_is_null_safe(spark):
    left = create_df(spark, {"key": "int", "a": "int"}, [(None, 1), (1, 2), (2, 3)])
    right = create_df(spark, {"key": "int", "b": "int"}, [(None, 4), (1, 5)])
    assert collect_sorted_rows(join_on(left, right, ["key"])) == [
        (None, 1, 4),
        (1, 2, 5),
    ]
    assert collect_sorted_rows(join_on(left, right, ["key"], "left_anti")) == [(2, 3)]


def test_max_and_latest_rows_per_key(spark):
    events = generate_events(0, count=3000)
    df = create_df(spark, EVENT_SCHEMA, events)
    max_by_key = {
        key: key_events[-1] for key, key_events in group_by_key(events).items()
    }
    actual = collect_sorted_rows(max_per_key(df, ["key"], ["at", "value"]))
    assert actual == sort_rows((key, *row) for key, row in max_by_key.items())
    latest = sort_rows(row for row in events if row[1] == max_by_key[row[0]][0])
    assert len(latest) > len(max_by_key)
    assert collect_sorted_rows(latest_with_ties(df, ["key"], "at")) == latest


@pytest.mark.parametrize(
    "step", [timedelta(minutes=m) for m in (2, 17, 60, 420)], ids=str
)
def test_validity_intervals(spark, step):
    events = generate_events(1, step=step)
    intervals = build_validity_intervals(
        create_df(spark, EVENT_SCHEMA, events), ["key"], "at", "value"
    )
    assert collect_sorted_rows(intervals) == reference_versions(events)


def test_as_of_join_selects_version_valid_at_event_time(spark):
    observations = generate_events(2, count=30)
    facts = generate_events(3)
    versions = build_validity_intervals(
        create_df(spark, EVENT_SCHEMA, observations), ["key"], "at", "value"
    )
    facts_df = create_df(spark, EVENT_SCHEMA, facts).drop("value")
    starts = group_by_key(
        (key, start, version_no)
        for key, version_no, _, start, _ in reference_versions(observations)
    )
    expected = [
        (
            key,
            ts,
            max(
                (version_no for start, version_no in starts[key] if start <= ts),
                default=None,
            ),
        )
        for key, ts, _ in facts
    ]
    joined = as_of(facts_df, versions, ["key"], "at")
    assert collect_sorted_rows(joined, "key", "at", "version_no") == sort_rows(expected)


def test_sum_over_overlapping_intervals(spark):
    facts = generate_events(4)
    intervals = {
        (key, ts, ts + timedelta(hours=7**size))
        for key, ts, size in generate_events(5, 80)
    }
    intervals_df = create_df(
        spark,
        {"key": "int", "start": "timestamp_ntz", "end": "timestamp_ntz"},
        intervals,
    )
    totals = sum_over_intervals(
        intervals_df,
        create_df(spark, EVENT_SCHEMA, facts),
        keys=["key"],
        time="at",
        spans={"inside": (col("start"), col("end"))},
        measures={"sum": col("value")},
    )
    assert collect_sorted_rows(totals) == sort_rows(
        (
            key,
            start,
            end,
            sum(value for k, ts, value in facts if k == key and start <= ts < end),
        )
        for key, start, end in intervals
    )


@pytest.mark.parametrize("step", [600, 601, 1800])
def test_sessions_split_only_when_inactivity_exceeds_gap(spark, step):
    events = generate_events(6, step=timedelta(seconds=step))
    expected = []
    for key, key_events in group_by_key(events).items():
        sessions = []
        for ts, value in key_events:
            if not sessions or ts - sessions[-1][2] > timedelta(seconds=1800):
                sessions.append([key, ts, ts, 0])
            sessions[-1][2:] = ts, sessions[-1][3] + value
        expected += sessions
    result = sessionize(
        create_df(spark, EVENT_SCHEMA, events),
        ["key"],
        "at",
        1800,
        {"sum": col("value")},
    )
    assert collect_sorted_rows(result) == sort_rows(expected)


def test_values_are_ranked_across_slices(spark):
    rng = random.Random(7)
    values = [rng.randrange(-50, 50) for _ in range(300)]
    df = create_df(
        spark, {"key": "int", "value": "int"}, [(1, value) for value in [*values, None]]
    )
    last_positions = {
        value: position for position, value in enumerate(sorted(values), start=1)
    }
    ranked = rank_distinct_values(df, ["key"], "value", slice_width=7)
    assert dict(collect_sorted_rows(ranked, "value", "last_position")) == {
        **last_positions,
        None: 0,
    }


def test_connected_components_handle_long_chains_and_hot_items(spark):
    edges = generate_node_items(chain_length=120)
    components = graph.find_connected_components(
        create_df(spark, NODE_ITEM_SCHEMA, edges)
    )
    nodes = {node for node, _ in edges}
    assert collect_sorted_rows(components) == sort_rows(
        (node, min(reference_hop_counts(node, edges))) for node in nodes
    )


def test_nearest_source_search_checkpoints_edges_once(spark, monkeypatch):
    checkpointed_columns = []
    original_checkpointed = graph.checkpointed

    def record_checkpoint(df):
        checkpointed_columns.append(set(df.columns))
        return original_checkpointed(df)

    monkeypatch.setattr(graph, "checkpointed", record_checkpoint)
    chain = spark.range(6).selectExpr("(id + 1) div 2 AS node", "id div 2 AS item")
    assert graph.find_nearest_sources(chain, chain.filter("node = 0")).count() == 4
    assert sum({"node", "item"} <= columns for columns in checkpointed_columns) == 1


def test_finds_nearest_source_for_every_reachable_node(spark, monkeypatch):
    monkeypatch.setattr(graph, "LEVELS_PER_MERGE", 3)
    edges = generate_node_items(chain_length=15)
    sources = [edges[0][0], edges[29][0], edges[40][0], edges[50][0], 999]
    distances = [
        (n, hops, s)
        for s in sources
        for n, hops in reference_hop_counts(s, edges).items()
    ]
    result = graph.find_nearest_sources(
        create_df(spark, NODE_ITEM_SCHEMA, edges),
        create_df(spark, {"node": "int"}, zip(sources)),
    )
    expected = sort_rows(
        (node, *candidates[0]) for node, candidates in group_by_key(distances).items()
    )
    assert collect_sorted_rows(result, "node", "hops", "source") == expected


def test_surrogate_keys_are_unique_and_independent_of_partitioning(spark):
    members = spark.range(3 * NUM_SEQUENCES).toDF("key")
    empty_df = create_df(spark, {"id": "bigint"}, [])
    existing_df = assign_surrogate_keys(
        members.filter("key % 2 = 0"), empty_df, "id", "key"
    )
    new_rows, repartitioned_rows = (
        collect_sorted_rows(
            assign_surrogate_keys(
                members.filter("key % 2 = 1").repartition(n), existing_df, "id", "key"
            )
        )
        for n in (1, 5)
    )
    assert new_rows == repartitioned_rows
    assert len(dict(collect_sorted_rows(existing_df) + new_rows)) == 3 * NUM_SEQUENCES
