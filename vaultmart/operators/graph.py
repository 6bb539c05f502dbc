"""Algorithms for graphs in which two nodes are neighbours if they share an item.

The input has one row per `node` and `item`. Neighbour pairs are never enumerated, so an item's
cost is linear in its rows even if a third of all nodes share it. Every iteration ends in a
reliable checkpoint, which truncates lineage and survives executor loss.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    inline,
    lit,
    struct,
    when,
)

from vaultmart.operators.joins import MAX_BROADCAST_ROWS, join_on, union_all
from vaultmart.session import apply_defaults, checkpointed

# Number of BFS levels to accumulate before merging them into one checkpoint.
LEVELS_PER_MERGE = 32


def find_connected_components(node_items: DataFrame) -> DataFrame:
    """Return every `node` with `group`, the smallest node in its connected component.

    Null items create no edges. Iterations alternate the large-star and small-star steps of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
    iterations grows logarithmically with path length.
    """
    apply_defaults(node_items.sparkSession)
    node_items = checkpointed(node_items.distinct())
    non_null_items = node_items.filter(col("item").isNotNull())
    min_node_per_item = non_null_items.groupBy("item").agg(
        F.min("node").alias("lesser")
    )
    edges = _materialize_edges(join_on(non_null_items, min_node_per_item, ["item"]))
    while not _is_star_forest(edges):
        edges = _materialize_edges(_small_star(_large_star(edges)))
    labels = union_all([edges, node_items.select("node", col("node").alias("lesser"))])
    return labels.groupBy("node").agg(F.min("lesser").alias("group"))


def find_nearest_sources(node_items: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each `node` reachable from `sources`, with `hops` and the nearest `source`.

    Runs a multi-source breadth-first search (BFS), breaking ties by smallest source. `node_items`
    is checkpointed once, and each iteration checkpoints only its frontier. While the frontier is
    small enough to broadcast, `node_items` is scanned without a shuffle.
    """
    apply_defaults(node_items.sparkSession)
    node_items = checkpointed(_filter_shared_items(node_items))
    frontier = checkpointed(
        sources.select("node", col("node").alias("source")).distinct()
    )
    levels = [frontier.withColumn("hops", lit(0))]
    previous = frontier
    for hops in count(1):
        item_sources = checkpointed(
            _propagate_min_source(node_items, frontier, "node", "item")
        )
        # Any previously visited neighbour must be in one of the last two levels.
        visited = frontier.union(previous).select("node")
        neighbours = _propagate_min_source(node_items, item_sources, "item", "node")
        previous = frontier
        frontier = checkpointed(join_on(neighbours, visited, ["node"], "left_anti"))
        if frontier.isEmpty():
            break
        levels.append(frontier.withColumn("hops", lit(hops)))
        if len(levels) > LEVELS_PER_MERGE:
            levels = [checkpointed(union_all(levels).hint("rebalance"))]
    return union_all(levels)


def _propagate_min_source(
    node_items: DataFrame, frontier: DataFrame, from_col: str, to_col: str
) -> DataFrame:
    """Propagate the minimum `source` from the frontier's nodes to their items, or vice versa."""
    if frontier.count() <= MAX_BROADCAST_ROWS:
        frontier = broadcast(frontier)
    return (
        join_on(node_items, frontier, [from_col])
        .groupBy(to_col)
        .agg(F.min("source").alias("source"))
    )


def _filter_shared_items(node_items: DataFrame) -> DataFrame:
    distinct_pairs = node_items.filter(col("item").isNotNull()).distinct()
    shared_items = (
        distinct_pairs.groupBy("item")
        .agg(F.count("node").alias("holders"))
        .filter("holders > 1")
    )
    return join_on(distinct_pairs, shared_items, ["item"], "left_semi")


def _materialize_edges(edges: DataFrame) -> DataFrame:
    """Checkpoint the distinct (`node`, `lesser`) edges, dropping self-loops."""
    return checkpointed(
        edges.filter("node != lesser").select("node", "lesser").distinct()
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    directions = [("node", "lesser"), ("lesser", "node")]
    pairs = [
        struct(col(src).alias("centre"), col(dst).alias("other"))
        for src, dst in directions
    ]
    return edges.select(inline(array(*pairs)))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("node").agg(F.min("lesser").alias("least"))
    joined = join_on(
        edges, min_neighbours.withColumnRenamed("node", "lesser"), ["lesser"], "left"
    )
    return joined.select("node", coalesce("least", "lesser").alias("lesser")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("lesser").alias("least"))
    src = when(col("lesser") == col("least"), col("node")).otherwise(col("lesser"))
    return (
        join_on(edges, min_neighbours, ["node"])
        .select(src, "least")
        .toDF("node", "lesser")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    is_unconverged = (F.min("other") < col("centre")) & (F.count("*") > 1)
    centres = (
        _symmetrize_edges(edges)
        .groupBy("centre")
        .agg(is_unconverged.alias("unsettled"))
    )
    return centres.filter("unsettled").isEmpty()
