import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cataloom.operators.skyline import (
    _replicate_to_block_pairs,
    pareto_front_indices,
    skyline,
)
from cataloom.sources.tables import create_small_df

COORDINATE = st.integers(-2, 2) | st.sampled_from([2**63 - 1, 2**63 - 2, -(2**63)])


def brute_force_pareto_front(points):
    return {
        index
        for index, point in enumerate(points)
        if not ((points >= point).all(axis=1) & (points > point).any(axis=1)).any()
    }


def generate_anticorrelated_points(rng, n_points):
    """Generate anticorrelated points so that a large share of them lies on the Pareto front."""
    xy_coords = rng.integers(0, 300, (n_points, 2))
    return np.column_stack(
        [xy_coords, rng.integers(0, 9, n_points) - xy_coords.sum(axis=1)]
    )


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(COORDINATE, COORDINATE, COORDINATE), min_size=1, max_size=90))
def test_pareto_front_preserves_ties_and_int64_precision(rows):
    points = np.array(rows, np.int64)
    assert set(pareto_front_indices(points)) == brute_force_pareto_front(points)


def test_pareto_front_handles_block_requiring_multiple_passes():
    points = generate_anticorrelated_points(np.random.default_rng(0), 3500)
    assert set(pareto_front_indices(points)) == brute_force_pareto_front(points)


@pytest.mark.usefixtures("spread_out")
@pytest.mark.parametrize("shape", ["small front", "large front"])
def test_skyline_handles_groups_exceeding_block_size(spark, shape):
    rng = np.random.default_rng(0)
    large_group = (
        generate_anticorrelated_points(rng, 400)
        if shape == "large front"
        else rng.integers(0, 99, (1500, 3))
    )
    groups = {
        "large": large_group,
        "copies": np.ones((200, 3), int),
        None: np.tri(3, dtype=int),
    }
    rows = [
        (tag, n, *point)
        for tag, points in groups.items()
        for n, point in enumerate(points)
    ]
    df = create_small_df(spark, rows, "tag string, n int, x bigint, y bigint, z bigint")
    actual = skyline(
        df.repartition(60), "tag", ["x", "y", "z"], block_rows=60
    ).collect()
    expected = {
        (tag, n)
        for tag, points in groups.items()
        for n in brute_force_pareto_front(points)
    }
    assert {(row.tag, row.n) for row in actual} == expected
    assert len(actual) == len(expected)


def test_prunes_block_pairs_that_cannot_dominate_each_other(spark):
    non_dominated_df = spark.range(5000).selectExpr("'t' AS tag", "id AS x", "-id AS y")
    unpruned_count = 5000 * 50
    assert (
        _replicate_to_block_pairs(
            non_dominated_df, "tag", ["x", "y"], block_rows=100
        ).count()
        < unpruned_count / 5
    )
