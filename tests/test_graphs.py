import random

import pytest

from cataloom.operators import graphs
from cataloom.sources import scratch
from cataloom.sources.tables import create_small_df
from tests.support import sorted_rows

LONG_CHAIN_LENGTH = 700


@pytest.fixture
def writes(monkeypatch):
    """Record the DataFrames materialized by the traversal under test."""
    materialized_dfs = []
    materialize = graphs.materialize

    def materialize_spy(df):
        materialized_dfs.append(df)
        return materialize(df)

    monkeypatch.setattr(graphs, "materialize", materialize_spy)
    monkeypatch.setattr(scratch, "materialize", materialize_spy)
    return materialized_dfs


def compute_bfs_depths(start_nodes, edges):
    depths, frontier = {}, set(start_nodes)
    while frontier:
        depths |= dict.fromkeys(frontier, len(set(depths.values())))
        frontier = {target for node, target in edges if node in frontier} - set(depths)
    return depths


def test_find_chain_roots_resolves_long_chain_and_excludes_cycles(spark, writes):
    chain = [(0, None), *((node, node - 1) for node in range(1, LONG_CHAIN_LENGTH))]
    cycles = [(-1, -1), (-2, -3), (-3, -4), (-4, -2), (-5, -2)]
    parents = create_small_df(
        spark, [*chain, *cycles, (-9, None)], "node bigint, parent bigint"
    )
    expected = [(-9, -9, 0), *((node, 0, node) for node in range(LONG_CHAIN_LENGTH))]
    assert sorted_rows(graphs.find_chain_roots(parents)) == expected
    assert len(writes) < 15


def test_walk_chains_stops_at_sink_or_before_revisiting_node(spark, writes):
    edges = [
        *((node, node + 1) for node in range(LONG_CHAIN_LENGTH)),
        (LONG_CHAIN_LENGTH, 300),
        (-1, -1),
        (-2, -3),
    ]
    start_nodes = [0, 500, -1, -2, -7]
    walks = graphs.walk_chains(
        create_small_df(spark, [(start,) for start in start_nodes], "node bigint"),
        create_small_df(spark, edges, "node bigint, target bigint"),
    )
    expected = [
        (node, *step)
        for node in start_nodes
        for step in compute_bfs_depths([node], edges).items()
    ]
    assert sorted_rows(walks) == sorted(expected)
    assert len(writes) < 25


@pytest.mark.parametrize("hinted", [True, False])
def test_shortest_depths_match_bfs_when_shortcuts_overestimate(spark, writes, hinted):
    rng = random.Random(0)
    chain = [(node, node + 1) for node in range(LONG_CHAIN_LENGTH)]
    leaf_edges = [(node, -node) for node in range(1, LONG_CHAIN_LENGTH, 7)]
    random_edges = [
        (node, node + rng.randrange(-30, 30)) for node in rng.sample(range(40, 200), 6)
    ]
    edges = [
        *((*edge, hinted) for edge in chain),
        *((*edge, False) for edge in leaf_edges + random_edges),
    ]
    depths = graphs.shortest_depths(
        create_small_df(spark, [(10,), (10,), (5000,)], "node bigint"),
        create_small_df(spark, edges, "node bigint, target bigint, chained boolean"),
    )
    expected = compute_bfs_depths([10, 5000], chain + leaf_edges + random_edges)
    assert sorted_rows(depths) == sorted(expected.items())
    assert len(writes) < 80


def test_shortest_depths_do_not_overflow_on_cycle_at_max_shortcut_length(spark):
    self_loop_chain = [
        (node, node + step, step == 0) for node in range(38) for step in (0, 1)
    ]
    cycle = [(38 + node, 38 + (node + 1) % 101, True) for node in range(101)]
    depths = graphs.shortest_depths(
        create_small_df(spark, [(0,)], "node bigint"),
        create_small_df(
            spark,
            self_loop_chain + cycle,
            "node bigint, target bigint, chained boolean",
        ),
    )
    expected = compute_bfs_depths([0], [edge[:2] for edge in self_loop_chain + cycle])
    assert sorted_rows(depths) == sorted(expected.items())


def test_connected_components_on_path_star_and_random_edges(spark, writes):
    rng = random.Random(0)
    path = [(node, node + 1) for node in range(LONG_CHAIN_LENGTH)]
    star = [(node, 1000) for node in range(1000, 1200)]
    random_edges = [tuple(rng.sample(range(2000, 2300), 2)) for _ in range(150)]
    edges = [*path, *star, *random_edges, *random_edges]
    edges_df = create_small_df(spark, edges, "a bigint, b bigint")
    labelled_nodes = graphs.connected_components(edges_df).collect()

    undirected_edges = edges + [(b, a) for a, b in edges]
    expected = {
        node: label
        for label in {row.component for row in labelled_nodes}
        for node in compute_bfs_depths([label], undirected_edges)
    }
    assert sorted_rows(labelled_nodes) == sorted(expected.items())
    assert set(expected) == {node for edge in edges for node in edge}
    assert len(writes) < 40
