"""Iterative graph traversals with no depth limit.

Each iteration is materialized to truncate the lineage, so losing an executor only reruns its own
tasks. Pointer jumping traverses long chains in a logarithmic number of iterations. Materialized
inputs also let Spark split joins that are skewed by a node with a very high in-degree.
"""

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from cataloom.operators.relational import latest_by, lookup_join, union_all
from cataloom.sources.scratch import materialize, materialize_all

_JUMPS_PER_PASS = 3
_PLAIN_LEVELS = 4
_MAX_DOUBLINGS = 30
_MAX_PARTS = 16


def find_chain_roots(parents: DataFrame) -> DataFrame:
    """Follow `node, parent` edges to a root (null parent) and return `node, root, depth`.

    Every parent must also appear as a node. Nodes on a cycle or leading into one are omitted.
    """
    is_root = col("parent").isNull()
    state = materialize(
        parents.select(
            "node",
            coalesce("parent", "node").alias("ancestor"),
            (~is_root).cast("bigint").alias("depth"),
            is_root.alias("rooted"),
        )
    )
    resolved, stride = state.filter("rooted"), 1
    # All depths below the stride are resolved. Depths are contiguous, so if no node has depth
    # stride - 1, the remaining nodes are all on a cycle or lead into one.
    while not state.filter(col("rooted") & (col("depth") == stride - 1)).isEmpty():
        pending = state.filter("NOT rooted")
        ancestors = pending.unionByName(resolved).toDF(
            "ancestor", "next", "further", "rooted"
        )
        for _ in range(_JUMPS_PER_PASS):
            pending = (
                pending.drop("rooted")
                .join(ancestors, "ancestor")
                .selectExpr(
                    "node", "next AS ancestor", "depth + further AS depth", "rooted"
                )
            )
        state = materialize(pending)
        resolved = resolved.unionByName(state.filter("rooted"))
        stride *= 1 + _JUMPS_PER_PASS
    return resolved.select("node", col("ancestor").alias("root"), "depth")


def walk_chains(start_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Follow `node, target` edges from each distinct start `node` and return `start, node, depth`.

    Each node has at most one outgoing edge. A walk stops at a node with none, or before it would
    revisit a node.
    """
    visited = start_nodes.select(
        col("node").alias("start"), "node", lit(0).alias("depth")
    )
    jumps = edges.withColumn("length", lit(1))
    stride = 1
    while True:
        unvisited = _expand_frontier(visited, jumps, "start").join(
            visited, ["start", "node"], "left_anti"
        )
        new_nodes, jumps = materialize_all(unvisited, _double_jumps(jumps))
        visited = visited.unionByName(new_nodes)
        stride = 2 * stride
        if new_nodes.filter(col("depth") == stride - 1).isEmpty():
            return visited


def shortest_depths(start_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return `node, depth` with the shortest distance from any start node to each reachable node.

    `edges` is read twice and has columns `node, target, chained`, where `chained` is a hint marking
    edges that tend to form long paths. The first few levels cover nearly all of a crawl, so they
    are searched breadth-first in one query that shuffles the edges once. After that, only edges
    into unvisited nodes are kept.
    """
    edges = edges.filter("node IS NOT NULL AND target IS NOT NULL")
    levels = [start_nodes.select("node").filter("node IS NOT NULL").distinct()]
    for _ in range(_PLAIN_LEVELS):
        outgoing = lookup_join(
            edges.select("node", "target"), levels[-1], ["node"], "left_semi"
        )
        levels.append(outgoing.select(col("target").alias("node")).distinct())
    reached = union_all(
        nodes.withColumn("depth", lit(depth)) for depth, nodes in enumerate(levels)
    )
    visited = materialize(_min_depths(reached))
    remaining_edges = edges.join(
        visited.withColumnRenamed("node", "target"), "target", "left_anti"
    )
    # Use bigint: a shortcut may loop around a cycle many times, so candidate depths can far exceed
    # the true ones.
    remaining_depths = _search_with_shortcuts(
        visited.filter(col("depth") == _PLAIN_LEVELS),
        materialize(remaining_edges.withColumn("length", lit(1).cast("bigint"))),
    )
    return visited.unionByName(
        remaining_depths.withColumn("depth", col("depth").cast("int"))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of the undirected edges `a, b` with a `component`, the id of one member.

    Nodes with only self-loops are omitted. Each iteration contracts every node into the minimum of
    itself and its neighbours under some ordering. Random orderings shrink any graph
    geometrically (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    Each ordering is used twice, which collapses a star of any size. The first ordering is by id.
    """
    mappings = []
    for iteration in itertools.count():
        edges = materialize(
            edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
            .filter("a <> b")
            .distinct()
        )
        if edges.isEmpty():
            break
        sort_keys = [
            _node_sort_key(col(endpoint), seed=iteration // 2)
            for endpoint in ("a", "b")
        ]
        mapping = materialize(
            edges.select(
                explode(array("a", "b")).alias("node"),
                least(*sort_keys).alias("lesser"),
            )
            .groupBy("node")
            .agg(F.min("lesser")["id"].alias("into"))
        )
        mappings.append(mapping)
        edges = (
            edges.join(mapping.toDF("a", "new_a"), "a")
            .join(mapping.toDF("b", "new_b"), "b")
            .select(col("new_a").alias("a"), col("new_b").alias("b"))
        )

    components = edges.toDF("node", "component")
    for mapping in reversed(mappings):
        components = lookup_join(
            mapping, components.toDF("into", "component"), ["into"], "left"
        ).select("node", coalesce("component", "into").alias("component"))
    return components


def _node_sort_key(node: Column, seed: int) -> Column:
    priority = xxhash64(lit(seed), node) if seed else node
    return struct(priority.alias("place"), node.alias("id"))


def _search_with_shortcuts(frontier: DataFrame, edges: DataFrame) -> DataFrame:
    """Relax edges until the depths converge, adding shortcuts twice as long in each iteration.

    Shortcuts follow one edge per node, so each node has at most one shortcut of a given length.
    They only speed up the search: the original edges alone determine the result.
    """
    non_terminal_edges = edges.join(
        edges.select(col("node").alias("target")), "target", "left_semi"
    )
    jumps = latest_by(non_terminal_edges, ["node"], ["chained", "target"]).drop(
        "chained"
    )
    edge_dfs = [edges.drop("chained")]
    depth_dfs = [frontier.limit(0)]
    while not frontier.isEmpty():
        if len(depth_dfs) > _MAX_PARTS:
            depth_dfs = [materialize(_min_depths(union_all(depth_dfs)))]
        known_depths = union_all(depth_dfs).toDF("known_node", "known_depth")
        not_shorter = (col("node") == col("known_node")) & (
            col("depth") >= col("known_depth")
        )
        improved = _expand_frontier(frontier, union_all(edge_dfs)).join(
            known_depths, not_shorter, "left_anti"
        )
        if len(edge_dfs) <= _MAX_DOUBLINGS:
            frontier, jumps = materialize_all(improved, _double_jumps(jumps))
            edge_dfs.append(jumps)
        else:
            frontier = materialize(improved)
        depth_dfs.append(frontier)
    return _min_depths(union_all(depth_dfs))


def _expand_frontier(frontier: DataFrame, edges: DataFrame, *keys: str) -> DataFrame:
    """Return the nodes one edge away from `frontier`, each with its minimum depth."""
    neighbours = frontier.join(edges, "node").select(
        *keys,
        col("target").alias("node"),
        (col("depth") + col("length")).alias("depth")
    )
    return _min_depths(neighbours, *keys)


def _min_depths(depths: DataFrame, *keys: str) -> DataFrame:
    return depths.groupBy(*keys, "node").agg(F.min("depth").alias("depth"))


def _double_jumps(jumps: DataFrame) -> DataFrame:
    """Compose each pair of consecutive jumps into one (pointer doubling)."""
    next_jumps = jumps.select("node", "target", "length").toDF(
        "target", "end", "further"
    )
    return jumps.join(next_jumps, "target").select(
        "node",
        col("end").alias("target"),
        (col("length") + col("further")).alias("length"),
    )
