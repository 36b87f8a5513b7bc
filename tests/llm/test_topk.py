import math

import duckdb
import numpy as np
import pytest
from pyspark.errors import PythonException

from cataloom.llm import queries, sql
from cataloom.llm.topk import top_k
from tests.llm.support import make_embeddings_df, with_conflicting_columns
from tests.support import assert_same_table, sorted_rows


def reference_top_k(vectors, query_ids, k):
    quantized = {
        id_: [math.floor(256 * x) for x in vector] for id_, vector in vectors.items()
    }
    rows = []
    for query_id in query_ids:
        scores = {
            id_: sum(map(math.prod, zip(quantized[query_id], quantized[id_])))
            for id_ in quantized
        }
        top_ids = sorted(
            set(quantized) - {query_id}, key=lambda id_: (-scores[id_], id_)
        )[:k]
        rows += [
            (query_id, rank, id_, scores[id_]) for rank, id_ in enumerate(top_ids, 1)
        ]
    return sorted(rows)


def test_top_inner_products_query_matches_reference_sql(spark, small_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{small_dir}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = connection.sql(sql.TOP_INNER_PRODUCTS).to_arrow_table()
    assert_same_table(queries.top_inner_products(spark, small_dir).toArrow(), expected)


@pytest.mark.parametrize("spread", [0.01, 1, 10**6])
def test_handles_ties_duplicates_and_large_scores_across_blocks(spark, spread):
    points = np.random.default_rng(0).normal(0, spread, (400, 10))
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist(), -50))
    corpus_df = make_embeddings_df(spark, vectors.items())
    result_df = top_k(
        corpus_df.filter("vec_id % 4 = 0"), corpus_df, k=7, n_lists=3, block_rows=60
    )
    assert sorted_rows(result_df) == reference_top_k(
        vectors, [id_ for id_ in vectors if id_ % 4 == 0], 7
    )


def test_finds_best_match_not_ranked_first_in_any_list(spark):
    extreme_vectors = [[9.0, -9.0], [-9.0, 9.0]] * 5
    corpus_df = make_embeddings_df(spark, enumerate([[1.0, 1.0], *extreme_vectors]))
    result_df = top_k(
        corpus_df.filter("vec_id = 0"),
        corpus_df,
        k=1,
        scale=1,
        n_lists=2,
        exclude_own=False,
    )
    assert result_df.collect() == [(0, 1, 0, 2)]


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid = {1: [1.0, -2.0], 2: [-1.0], 3: [], 4: [0.0, 0.0, 0.0]}
    invalid = [
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan]),
        (8, [-math.inf]),
        (None, [1.0]),
    ]
    corpus_df = with_conflicting_columns(
        make_embeddings_df(spark, [*valid.items(), *valid.items(), *invalid])
    )
    assert sorted_rows(top_k(corpus_df, corpus_df)) == reference_top_k(valid, valid, 5)


def test_empty_queries_or_corpus_produce_no_rows(spark):
    nonempty_df = make_embeddings_df(spark, [(1, [1.0])])
    empty_df = make_embeddings_df(spark, [])
    assert (
        top_k(nonempty_df, empty_df).collect()
        == top_k(empty_df, nonempty_df).collect()
        == []
    )


def test_raises_on_score_overflow(spark):
    large_values_df = make_embeddings_df(spark, [(1, [1e9]), (2, [1e9])])
    with pytest.raises(PythonException, match="63 bits"):
        top_k(large_values_df, large_values_df).collect()
