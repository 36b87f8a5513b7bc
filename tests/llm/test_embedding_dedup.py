import math

import numpy as np
import pytest

from cataloom.llm import embedding_dedup, queries
from cataloom.llm.embedding_dedup import find_near_duplicate_vectors
from cataloom.llm.polytopes import (
    NO_BUCKET,
    PolytopeIndex,
    hadamard_transform,
    min_collision_bucket,
)
from cataloom.llm.sketches import Sketches, sketch
from tests.llm.support import (
    make_embeddings_df,
    reference_connected_components,
    with_conflicting_columns,
)
from tests.support import sorted_rows


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def vectors_at_cosine(cosine, vectors, rng):
    noise = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def reference_groups(vectors):
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )
    components = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (id_, adjacency[id_].sum(), component_id, id_ == component_id)
        for id_, component_id in components.items()
    ]


def test_fast_hadamard_transform_matches_matrix_product():
    matrix = np.ones((1, 1))
    for _ in range(5):
        matrix = np.block([[matrix, matrix], [matrix, -matrix]])
    columns = np.random.default_rng(0).normal(size=(32, 7))
    assert np.allclose(hadamard_transform(columns), matrix @ columns)


@pytest.mark.parametrize(("n_vectors", "width"), [(100, 3), (10**5, 64), (10**8, 100)])
def test_recall_at_threshold_holds_across_index_sizes(n_vectors, width):
    rng = np.random.default_rng(1)
    index = PolytopeIndex.sized_for(
        n_vectors, width, cosine=0.9, recall=0.99, n_probes=6, seed=0
    )
    vectors = l2_normalize(rng.normal(size=(500, width)))
    left_probes, right_probes = (
        index.probes(np.pad(side, [(0, 0), (0, index.n_axes - width)]))
        for side in (vectors, vectors_at_cosine(0.9, vectors, rng))
    )
    collisions = [
        min_collision_bucket(left_probes[:, i], right_probes[:, i]) != NO_BUCKET
        for i in range(index.n_tables)
    ]
    assert np.any(collisions, axis=0).mean() > 0.97


@pytest.mark.parametrize("cosine", [0.5, 0.9, 0.9999, 1.0])
def test_sketch_filter_has_no_false_negatives_at_threshold(cosine):
    rng = np.random.default_rng(4)
    samples = [
        rng.normal(size=(500, 64)),
        rng.standard_cauchy((500, 64)),
        np.eye(64),
        np.tri(64),
    ]
    vectors = l2_normalize(np.vstack(samples))
    sketches = Sketches(
        sketch(np.vstack([vectors, vectors_at_cosine(cosine, vectors, rng)]))
    )
    candidate_mask = sketches.may_reach(
        cosine, slice(len(vectors)), slice(len(vectors), None)
    )
    assert candidate_mask.diagonal().all()


def test_only_candidate_vectors_are_shuffled_to_buckets(spark, monkeypatch):
    original_in_cells = embedding_dedup._in_cells
    nodes_per_call = []

    def in_cells_spy(assignments, *args):
        nodes_per_call.append(
            {row.node for row in assignments.select("node").collect()}
        )
        return original_in_cells(assignments, *args)

    monkeypatch.setattr(embedding_dedup, "_in_cells", in_cells_spy)
    rng = np.random.default_rng(5)
    base_vectors = l2_normalize(rng.normal(size=(1000, 64)))
    vectors = np.vstack([base_vectors, vectors_at_cosine(0.97, base_vectors[:10], rng)])
    result = find_near_duplicate_vectors(
        make_embeddings_df(spark, enumerate(vectors.tolist()))
    )
    sketch_nodes, vector_nodes = nodes_per_call
    assert len(sketch_nodes) > 500
    assert vector_nodes == {*range(10), *range(1000, 1010)}
    assert sorted_rows(result) == reference_groups(vectors)


def test_edges_in_clusters_chains_and_duplicates_are_counted_once(spark):
    rng = np.random.default_rng(2)
    base_vectors = l2_normalize(rng.normal(size=(200, 48)))
    neighbor_batches = (
        vectors_at_cosine(cosine, base_vectors[:1].repeat(80, 0), rng)
        for cosine in (0.999, 0.99, 0.98)
    )
    cluster = np.vstack(list(neighbor_batches))
    angles = np.arange(12)[:, None] * 0.3
    chain = np.cos(angles) * np.eye(48)[0] + np.sin(angles) * np.eye(48)[1]
    below_threshold = vectors_at_cosine(0.899, base_vectors[1:60], rng)
    vectors = np.vstack(
        [
            base_vectors,
            cluster,
            chain,
            below_threshold,
            cluster[:20],
            5 * base_vectors[100:110],
        ]
    )
    result = find_near_duplicate_vectors(
        make_embeddings_df(spark, enumerate(vectors.tolist())), tile_rows=32
    )
    assert sorted_rows(result) == reference_groups(vectors)


def test_dense_cluster_edges_are_counted_without_pairwise_comparison(
    spark, monkeypatch
):
    original_verify = embedding_dedup._verified_links
    assignment_counts = []

    def verify_spy(assignments, *args):
        assignment_counts.append(assignments.count())
        return original_verify(assignments, *args)

    monkeypatch.setattr(embedding_dedup, "_verified_links", verify_spy)
    cluster = vectors_at_cosine(0.998, np.eye(64)[[0] * 3000], np.random.default_rng(3))
    result = find_near_duplicate_vectors(
        make_embeddings_df(spark, enumerate(cluster.tolist())), tile_rows=32
    )
    assert result.select("n_links", "component_id").distinct().collect() == [(2999, 0)]
    assert assignment_counts == [0]


def test_embedding_groups_query_matches_brute_force(spark, small_dir):
    rows = queries.read_embeddings(spark, small_dir).sort("vec_id").collect()
    vectors = np.array([row.embedding for row in rows])
    assert sorted_rows(queries.embedding_groups(spark, small_dir)) == reference_groups(
        vectors
    )


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf],
    ] * 2
    similar_rows = [
        (20, [1.0]),
        (20, [1.0]),
        (21, [1e300, 0.0]),
        (22, [1e-300, -0.0]),
        (None, [1.0]),
    ]
    result = find_near_duplicate_vectors(
        with_conflicting_columns(
            make_embeddings_df(spark, [*enumerate(invalid_vectors), *similar_rows])
        )
    )
    assert sorted_rows(result) == [
        *((id_, 0, id_, True) for id_ in range(len(invalid_vectors))),
        *((id_, 2, 20, id_ == 20) for id_ in (20, 21, 22)),
    ]


def test_vectors_differing_only_by_signed_zero_are_duplicates(spark, spread_out):
    result = find_near_duplicate_vectors(
        make_embeddings_df(spark, [(1, [2.0, 0.0]), (2, [2.0, -0.0])])
    )
    assert sorted_rows(result) == [(1, 1, 1, True), (2, 1, 1, False)]


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_vectors(make_embeddings_df(spark, [])).collect() == []
