"""Exact top-k inner-product search using three-phase uniform threshold (TPUT; Cao and Wang, 2004).

The dimensions are split into m slices. For each query, every slice of a corpus block produces a
local list of partial scores, and a vector's score is the sum of its m partial scores.

1. Collect the top vectors from every list. The k-th highest score among them is a safe cutoff,
   since k vectors score at least that high.
2. Send the cutoff to every block. A vector that meets it has a partial score of at least cutoff / m
   in some list, so only vectors meeting that uniform threshold are candidates.
3. Look up the candidates' remaining partial scores to compute their exact scores.

All m lists of a block are processed in one task, so candidates are scored locally and at most k
result rows per query and block are shuffled. Queries are also split into blocks, so neither side
has to fit in memory.
"""

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    xxhash64,
)

from cataloom.llm.vectors import (
    count_and_width,
    is_finite,
    to_padded_matrix,
    deduplicate_vectors_by_id,
)
from cataloom.sources.scratch import materialize_all

# Exclusive bound on absolute scores, so its negative is a cutoff that every vector passes.
_SCORE_BOUND = 1 << 62
# Integers below this bound are exactly representable as doubles, which are much faster to multiply.
_DOUBLE_EXACT_BOUND = 1 << 52
_QUERY_BATCH_SIZE = 64
_SCORES_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "id": pa.int64(), "score": pa.int64()}
)

# Maps partial scores `[list, query, vector]` and query cutoffs to a mask `[query, vector]`.
_CandidateSelector = Callable[[np.ndarray, np.ndarray], np.ndarray]


def top_k(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 5,
    scale: float = 256,
    *,
    exclude_own: bool = True,
    n_lists: int = 4,
    block_rows: int = 4096,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return up to `k` highest-scoring vectors per query as `query_id, rank, <id>, score`.

    Components are quantized to `floor(scale * x)` and scored by integer inner product. Ties go to
    the smaller ID. Scores that might not fit in 63 bits raise an error instead of wrapping around.

    Rows with a null ID, a null vector, or null or non-finite components are ignored. Rows are
    deduplicated by ID, and shorter vectors are zero-padded.

    Args:
        exclude_own: Whether to exclude the corpus row with the same ID as the query.
        n_lists: Number of slices to split the dimensions into.
        block_rows: Approximate number of rows from each side that a task holds at once.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    deduplicated = (
        deduplicate_vectors_by_id(df, id_column, vector_column)
        for df in (queries, corpus)
    )
    queries, corpus = materialize_all(*(_quantize(df, scale) for df in deduplicated))
    (n_queries, query_dims), (n_vectors, vector_dims) = map(
        count_and_width, (queries, corpus)
    )
    n_dims = n_lists * max(1, math.ceil(max(query_dims, vector_dims) / n_lists))
    grid = {
        "query_block": max(1, math.ceil(n_queries / block_rows)),
        "vector_block": max(1, math.ceil(n_vectors / block_rows)),
    }

    def search(query_df: DataFrame, selector: _CandidateSelector) -> DataFrame:
        def scan(query_rows: pa.Table, vector_rows: pa.Table) -> pa.Table:
            return _scan_block(
                query_rows, vector_rows, selector, k, n_dims, n_lists, exclude_own
            )

        scores = (
            _group_by_grid_cell(query_df, "query_block", "vector_block", grid)
            .cogroup(_group_by_grid_cell(corpus, "vector_block", "query_block", grid))
            .applyInArrow(scan, "query_id bigint, id bigint, score bigint")
        )
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "id")
        return scores.withColumn("rank", row_number().over(rank_window)).filter(
            col("rank") <= k
        )

    initial_top_k = search(
        queries.withColumn("cutoff", lit(-_SCORE_BOUND)), partial(_select_list_heads, k)
    )
    cutoffs = initial_top_k.filter(col("rank") == k).selectExpr(
        "query_id AS id", "score AS cutoff"
    )
    results = search(
        queries.join(cutoffs, "id", "left"), _select_above_uniform_threshold
    )
    return results.select("query_id", "rank", col("id").alias(id_column), "score")


def _quantize(vectors: DataFrame, scale: float) -> DataFrame:
    quantized = transform("vector", lambda x: floor(x * scale))
    return vectors.filter(is_finite("vector")).withColumn("vector", quantized)


def _group_by_grid_cell(
    df: DataFrame, hash_axis: str, replicate_axis: str, grid: dict[str, int]
):
    """Group by grid cell, hashing rows along `hash_axis` and replicating along `replicate_axis`."""
    return df.select(
        "*",
        pmod(xxhash64("id"), grid[hash_axis]).cast("int").alias(hash_axis),
        explode(sequence(lit(0), lit(grid[replicate_axis] - 1))).alias(replicate_axis),
    ).groupBy(*grid)


def _select_list_heads(k: int, entries: np.ndarray, cutoffs: np.ndarray) -> np.ndarray:
    """Select the top k + 1 vectors from each list, since one may be the query itself."""
    n_top = min(k + 1, entries.shape[2])
    is_candidate = np.zeros(entries.shape[1:], bool)
    for top_indices in np.argpartition(entries, -n_top, axis=2)[:, :, -n_top:]:
        np.put_along_axis(is_candidate, top_indices, True, axis=1)
    return is_candidate


def _select_above_uniform_threshold(
    entries: np.ndarray, cutoffs: np.ndarray
) -> np.ndarray:
    thresholds = -(-cutoffs // len(entries))
    return (entries >= thresholds[:, None]).any(axis=0)


def _scan_block(
    queries: pa.Table,
    vectors: pa.Table,
    selector: _CandidateSelector,
    k: int,
    n_dims: int,
    n_lists: int,
    exclude_own: bool,
) -> pa.Table:
    """Return each query's top k candidates that meet its cutoff, with exact scores."""
    results = [_SCORES_SCHEMA.empty_table()]
    if not vectors.num_rows:
        return results[0]
    ids = vectors["id"].to_numpy()
    matrix = to_padded_matrix(vectors["vector"], n_dims)
    query_matrix = to_padded_matrix(queries["vector"], n_dims)
    dtype = _exact_number_type(query_matrix, matrix)
    vector_slices = matrix.T.reshape(n_lists, -1, len(ids)).astype(dtype)
    for start in range(0, queries.num_rows, _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        query_ids = queries["id"][batch].to_numpy()
        cutoffs = queries["cutoff"][batch].fill_null(-_SCORE_BOUND).to_numpy()
        query_slices = np.stack(np.hsplit(query_matrix[batch].astype(dtype), n_lists))
        partial_scores = (query_slices @ vector_slices).astype(np.int64)

        query_idx, vector_idx = np.nonzero(selector(partial_scores, cutoffs))
        scores = partial_scores[:, query_idx, vector_idx].sum(axis=0)
        mask = scores >= cutoffs[query_idx]
        if exclude_own:
            mask &= query_ids[query_idx] != ids[vector_idx]
        results.append(
            _top_k_per_query(
                query_ids[query_idx[mask]], ids[vector_idx[mask]], scores[mask], k
            )
        )
    return pa.concat_tables(results)


def _exact_number_type(*matrices: np.ndarray) -> type:
    """Return the fastest dtype that represents every partial sum exactly.

    Partial sums are bounded by the product of the matrices' largest row norms.
    """
    bound = math.prod(
        np.linalg.norm(matrix, axis=1).max(initial=0) for matrix in matrices
    )
    if bound >= _SCORE_BOUND:
        raise OverflowError("scores may not fit 63 bits; choose a smaller scale")
    return np.float64 if bound < _DOUBLE_EXACT_BOUND else np.int64


def _top_k_per_query(
    query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> pa.Table:
    order = np.lexsort((ids, -scores, query_ids))
    sorted_query_ids = query_ids[order]
    top_idx = order[
        np.arange(len(order)) - np.searchsorted(sorted_query_ids, sorted_query_ids) < k
    ]
    return pa.table(
        [query_ids[top_idx], ids[top_idx], scores[top_idx]], schema=_SCORES_SCHEMA
    )
