"""The exact Pareto front (skyline) of groups of any size."""

import itertools
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    ceil,
    col,
    collect_list,
    count,
    explode,
    getbit,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    spark_partition_id,
    transform,
    xxhash64,
    zip_with,
)

from cataloom.functions.general import let
from cataloom.operators.arrays import as_matrix, positions_by_label
from cataloom.operators.relational import count_by, global_max, lookup_join
from cataloom.sources.scratch import materialize

_CANDIDATES_PER_PASS = 1024
_MIN_ROWS_TO_PRUNE = 32
_BITS_PER_AXIS = 6


def skyline(
    df: DataFrame, group: str, axes: Sequence[str], block_rows: int = 20_000
) -> DataFrame:
    """Return the non-dominated rows of each group.

    A row dominates another if it is at least as large on all `axes` and larger on at least one.

    A row dominated within any subset is also dominated globally, so rows are pruned map-side first,
    then in hash blocks of about `block_rows` for as long as that removes enough rows. The rest are
    range-partitioned into blocks. Each pair of blocks is compared unless their bounds rule out
    dominance, and the points that survive every comparison form the front. No task ever holds more
    than two blocks.
    """
    candidates = materialize(_prune_within_batches(df, group, axes))
    points = candidates.select(group, *axes).distinct()
    max_blocks = math.inf
    for iteration in itertools.count():
        block_counts = points.groupBy(group).agg(
            ceil(count("*") / block_rows).alias("n_blocks")
        )
        block = pmod(xxhash64(lit(iteration), *axes), col("n_blocks"))
        blocked = lookup_join(points, block_counts, [group]).withColumn("block", block)
        prev_max = max_blocks
        max_blocks = global_max(block_counts, "n_blocks").first()[0] or 0
        if max_blocks <= 2 or max_blocks > prev_max / 2:
            break
        points = materialize(
            _pareto_fronts_by_group(blocked, [group, "block"], axes).select(
                group, *axes
            )
        )

    pair_fronts = _pareto_fronts_by_group(
        _replicate_to_block_pairs(points, group, axes, block_rows),
        [group, "low", "high"],
        axes,
    )
    front_counts = count_by(pair_fronts, [group, *axes, "n_meetings"])
    front = front_counts.filter(col("n") == col("n_meetings")).select(group, *axes)
    return lookup_join(candidates, front, [group, *axes], "left_semi")


def pareto_front_indices(points: np.ndarray) -> np.ndarray:
    """Return the indices of the non-dominated rows of an integer matrix.

    Rows with the highest sums are tried as dominators first, because they prune the most rows.
    """
    remaining = np.argsort(-points.sum(axis=1, dtype=float))
    n_checked = 0
    while n_checked < len(remaining) > 1:
        candidates = remaining[n_checked : n_checked + _CANDIDATES_PER_PASS]
        keep_mask = ~_is_dominated(points[remaining], points[candidates])
        n_checked = np.count_nonzero(keep_mask[: n_checked + len(candidates)])
        remaining = remaining[keep_mask]
    return remaining


def _is_dominated(points: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Return whether any candidate dominates each point. Candidate sets are uint64 bitsets."""
    n_words = -(-len(candidates) // 64)
    all_ge = ~np.zeros((len(points), n_words), np.uint64)
    any_gt = np.zeros((len(points), n_words), np.uint64)
    for point_values, candidate_values in zip(points.T, candidates.T, strict=True):
        order = np.argsort(candidate_values)
        bits = np.zeros((len(candidates) + 1, n_words), np.uint64)
        bits[np.arange(len(candidates)), order // 64] = np.uint64(1) << (
            order % 64
        ).astype(np.uint64)
        suffix_masks = np.bitwise_or.accumulate(bits[::-1])[::-1]
        all_ge &= suffix_masks[
            np.searchsorted(candidate_values[order], point_values, "left")
        ]
        any_gt |= suffix_masks[
            np.searchsorted(candidate_values[order], point_values, "right")
        ]
    return (all_ge & any_gt).any(axis=1)


def _prune_within_batches(df: DataFrame, group: str, axes: Sequence[str]) -> DataFrame:
    """Drop rows that are dominated within their own Arrow batch, before any shuffle."""

    def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = as_matrix(batch, axes)
            labels = batch[group].dictionary_encode("encode").indices.to_numpy()
            keep_indices = [
                (
                    rows[pareto_front_indices(points[rows])]
                    if len(rows) >= _MIN_ROWS_TO_PRUNE
                    else rows
                )
                for _, rows in positions_by_label(labels)
            ]
            yield batch.take(np.concatenate(keep_indices))

    return df.mapInArrow(prune, df.schema)


def _replicate_to_block_pairs(
    points: DataFrame, group: str, axes: Sequence[str], block_rows: int
) -> DataFrame:
    """Replicate each point to its block pairs `low, high`, with the pair count in `n_meetings`."""
    n_blocks = max(1, math.ceil(points.count() / block_rows))
    z_ordered = points.repartitionByRange(
        n_blocks, group, _z_order(points, axes), *axes
    )
    blocked = materialize(z_ordered.withColumn("block", spark_partition_id()))
    bounds = blocked.groupBy(group, "block").agg(
        array(*map(F.min, axes)).alias("least"), array(*map(F.max, axes)).alias("most")
    )

    def may_dominate(max_col: str, min_col: str) -> Column:
        return array_min(zip_with(max_col, min_col, lambda high, low: high >= low))

    comparable_blocks = (
        lookup_join(
            bounds, bounds.toDF(group, "other", "its_least", "its_most"), [group]
        )
        .filter(may_dominate("most", "its_least") | may_dominate("its_most", "least"))
        .groupBy(group, "block")
        .agg(collect_list("other").alias("others"))
    )
    pair_key = {"low": least("block", "other"), "high": greatest("block", "other")}
    pair_cols = (size("others").alias("n_meetings"), explode("others").alias("other"))
    replicated = lookup_join(blocked, comparable_blocks, [group, "block"]).select(
        *blocked.columns, *pair_cols
    )
    return replicated.withColumns(pair_key)


def _z_order(points: DataFrame, axes: Sequence[str]) -> Column:
    """Interleave the bits of each axis's quantile bucket into a locality-preserving Z-order key."""
    probabilities = np.linspace(0, 1, 2**_BITS_PER_AXIS, endpoint=False)[1:].tolist()
    quantiles = points.approxQuantile(list(axes), probabilities, relativeError=0.001)

    def bucketize(axis: str, splits: list[float]) -> Column:
        return size(
            F.filter(lit(splits).cast("array<double>"), lambda x: x < col(axis))
        )

    def interleave_bits(buckets: Column) -> Column:
        bits = sequence(lit(_BITS_PER_AXIS - 1), lit(0))
        return transform(bits, lambda bit: transform(buckets, lambda x: getbit(x, bit)))

    return let(array(*map(bucketize, axes, quantiles)), interleave_bits)


def _pareto_fronts_by_group(
    points: DataFrame, keys: Sequence[str], axes: Sequence[str]
) -> DataFrame:
    def compute_front(block: pa.Table) -> pa.Table:
        return block.take(pareto_front_indices(as_matrix(block, axes)))

    return points.groupBy(*keys).applyInArrow(compute_front, points.schema)
