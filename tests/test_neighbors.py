import numpy as np
import pytest

from cataloom.functions.attributes import CORE_COLUMNS
from cataloom.operators import neighbors
from cataloom.operators.entities import core_profiles
from cataloom.operators.neighbors import nearest_neighbors
from cataloom.queries.modelling import similar_entities
from cataloom.sources.tables import read_catalogue
from tests.builders import make_profile_tables

K = 5


def validate_and_compute_recall(result, profiles) -> float:
    """Validate neighbor ids, ranks and distances, then return recall against brute-force k-NN."""
    points = profiles.toPandas().set_index("id")[list(CORE_COLUMNS)].astype(float)
    result = result.toPandas().sort_values(["id", "distance", "neighbor_id"])
    n_neighbors = min(K, len(points) - 1)
    assert list(result["id"]) == list(np.repeat(sorted(points.index), n_neighbors))
    assert list(result["place"]) == list(range(1, n_neighbors + 1)) * len(points)
    assert not result.duplicated(["id", "neighbor_id"]).any()
    assert (result["id"] != result["neighbor_id"]).all()
    diffs = (
        points.loc[result["id"]].to_numpy()
        - points.loc[result["neighbor_id"]].to_numpy()
    )
    assert np.allclose(
        result["distance"], np.linalg.norm(diffs, axis=1), rtol=1e-12, atol=0
    )

    matrix = points.to_numpy()
    kth_distances = {
        id_: np.partition(np.linalg.norm(matrix - point, axis=1), n_neighbors)[
            n_neighbors
        ]
        for id_, point in zip(points.index, matrix, strict=True)
    }
    return (result["distance"] <= result["id"].map(kth_distances) * (1 + 1e-12)).mean()


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_similar_entities_returns_exact_nearest_neighbors(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    profiles = core_profiles(*read_catalogue(spark, data_dir))
    assert validate_and_compute_recall(similar_entities(spark, data_dir), profiles) == 1


def test_handles_many_cells_with_duplicates_and_outlier(spark):
    points = np.random.default_rng(0).normal(60, 25, (9000, 6)).round()
    points[::3] = 60
    points[1] = 2**40
    profiles = core_profiles(*make_profile_tables(spark, points))
    result = nearest_neighbors(profiles, CORE_COLUMNS, K, cell_rows=1000)
    assert validate_and_compute_recall(result, profiles) == 1


def test_handles_ties_at_split_points_and_distant_clusters(spark, spread_out):
    rng = np.random.default_rng(1)
    points = rng.integers(0, 4, (6000, 6)) * 5
    points[:2000, 0] = 2**50
    points[2000:2003] -= 2**45
    profiles = core_profiles(*make_profile_tables(spark, points))
    result = nearest_neighbors(profiles, CORE_COLUMNS, K, cell_rows=400)
    assert validate_and_compute_recall(result, profiles) == 1


@pytest.mark.parametrize("sample_rows", [64, 100_000])
def test_rows_per_task_are_bounded_regardless_of_sample_size(
    spark, monkeypatch, sample_rows
):
    original_search = neighbors._search

    def bounded_search(queries, candidates, radius, k):
        if max(len(queries), len(candidates)) > 2 * 200:
            raise MemoryError(f"{len(queries)} seekers and {len(candidates)} hosts")
        return original_search(queries, candidates, radius, k)

    monkeypatch.setattr(neighbors, "_search", bounded_search)
    points = np.random.default_rng(3).normal(60, 25, (3000, 6)).round()
    points[::3] = 60
    profiles = core_profiles(*make_profile_tables(spark, points))
    result = nearest_neighbors(
        profiles, CORE_COLUMNS, K, cell_rows=200, sample_rows=sample_rows
    )
    assert validate_and_compute_recall(result, profiles) == 1


def test_handles_cells_with_fewer_than_k_rows(spark):
    points = np.random.default_rng(2).integers(-50, 50, (40, 6))
    profiles = core_profiles(*make_profile_tables(spark, points))
    assert (
        validate_and_compute_recall(
            nearest_neighbors(profiles, CORE_COLUMNS, K, cell_rows=2), profiles
        )
        == 1
    )


@pytest.mark.parametrize("n_entities", [2, 6, 7])
def test_small_input_returns_up_to_k_neighbors(spark, n_entities):
    profiles = core_profiles(
        *make_profile_tables(spark, [[n // 2] * 6 for n in range(n_entities)])
    )
    assert (
        validate_and_compute_recall(
            nearest_neighbors(profiles, CORE_COLUMNS, K), profiles
        )
        == 1
    )


@pytest.mark.parametrize("n_entities", [0, 1])
def test_returns_no_rows_for_fewer_than_two_entities(spark, n_entities):
    profiles = core_profiles(*make_profile_tables(spark, [[1] * 6] * n_entities))
    assert nearest_neighbors(profiles, CORE_COLUMNS, K).collect() == []
