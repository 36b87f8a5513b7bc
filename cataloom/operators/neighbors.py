"""Exact k-nearest-neighbour search for every row, over a small number of numeric columns.

The feature space is partitioned into cells of similar size, and Spark searches in three shuffles:

1. Rows are grouped by cell and searched locally. The distance to the k-th nearest local neighbour
   becomes the row's search radius, an upper bound on the distance to any closer neighbour.
2. Each row is replicated to the other cells within that radius to search for closer neighbours.
3. The candidates are grouped by row, and the nearest k are kept.

Each row is compared only with nearby rows, so the work scales linearly with the row count.
Oversized cells are range-partitioned into parts, and the queries for each part are salted into
groups, so no task holds more than a few times `cell_rows` rows.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    ceil,
    col,
    count,
    explode,
    greatest,
    inline,
    lit,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    sqrt,
    struct,
    xxhash64,
)

from cataloom.functions.general import hashed_fraction
from cataloom.operators.arrays import as_lists, as_matrix, positions_by_label
from cataloom.operators.relational import count_by, lookup_join
from cataloom.sources.scratch import materialize

_MIN_CELL_ROWS = 1024
_SAMPLE_PER_CELL = 32
# Minimum rows per leaf of a task's local k-d tree, and the number of query rows searched per batch.
_BOX_ROWS = 128
_QUERY_BATCH_SIZE = 16_384

_NEIGHBORS_SCHEMA = "found array<struct<neighbor_id: bigint, squared: double>>"


def nearest_neighbors(
    df: DataFrame,
    axes: Sequence[str],
    k: int,
    cell_rows: int = 32_768,
    sample_rows: int = 1 << 19,
) -> DataFrame:
    """Return the `k` nearest neighbours of each `id` as `id, place, neighbor_id, distance`.

    Distances are Euclidean, and ties for the k-th rank are broken arbitrarily. Any number of rows
    may have identical coordinates: they are spread over many cells and search only their own.

    Cell boundaries are computed from a sample of up to about `sample_rows` rows. The sample size
    affects neither the result nor the size of a task.
    """
    points_df = materialize(df.select("id", *axes))
    cell_tree = _partition_into_cells(points_df, axes, cell_rows, sample_rows)
    row_schema = (
        ", ".join(f"`{name}` {dtype}" for name, dtype in points_df.dtypes)
        + ", cell bigint"
    )

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "cell", pa.array(cell_tree.holding(_Points.of(batch, axes)))
            )

    def search_local_cell(cell: pa.Table) -> pa.Table:
        points = _Points.of(cell, axes)
        neighbors, reach = _search(points, points, np.full(len(cell), np.inf), k)
        nearby_cells = as_lists(*cell_tree.others_within(points, reach), len(cell))
        new_columns = {"found": neighbors, "reach": reach, "visits": nearby_cells}
        return pa.table(
            dict(zip(cell.column_names, cell.columns, strict=True)) | new_columns
        )

    def search_remote_cell(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        reach = queries["reach"].to_numpy()
        neighbors, _ = _search(
            _Points.of(queries, axes), _Points.of(candidates, axes), reach, k
        )
        return pa.table({"id": queries["id"], "found": neighbors})

    local_schema = f"{row_schema}, part int, {_NEIGHBORS_SCHEMA}, reach double, visits array<bigint>"
    local_df = materialize(
        _split_skewed_cells(
            points_df.mapInArrow(assign_cells, row_schema), axes, cell_rows
        )
        .groupBy("cell", "part")
        .applyInArrow(search_local_cell, local_schema)
    )
    replicated_df = materialize(_replicate_to_candidate_cells(local_df, axes))
    n_groups = ceil(count("*") / cell_rows).alias("n_groups")
    group_counts_df = replicated_df.groupBy("cell", "part").agg(n_groups)
    query_salt = pmod(xxhash64("id"), col("n_groups"))
    all_salts = explode(sequence(lit(0), col("n_groups") - 1))
    queries_df, candidates_df = (
        lookup_join(side_df, group_counts_df, ["cell", "part"]).select(
            # Alias the columns to avoid ambiguous references, since both sides share a lineage.
            *(col(name).alias(name) for name in replicated_df.columns),
            salt.alias("group"),
        )
        for side_df, salt in ((replicated_df, query_salt), (local_df, all_salts))
    )
    remote_df = (
        queries_df.groupBy("cell", "part", "group")
        .cogroup(candidates_df.groupBy("cell", "part", "group"))
        .applyInArrow(search_remote_cell, f"id bigint, {_NEIGHBORS_SCHEMA}")
    )
    nearest_first = Window.partitionBy("id").orderBy("distance", "neighbor_id")
    return (
        local_df.select("id", "found")
        .unionByName(remote_df)
        .select("id", inline("found"))
        .withColumn("distance", sqrt("squared"))
        .select(
            "id",
            row_number().over(nearest_first).alias("place"),
            "neighbor_id",
            "distance",
        )
        .filter(col("place") <= k)
    )


@dataclass(frozen=True)
class _Points:
    ids: np.ndarray
    coordinates: np.ndarray

    @classmethod
    def of(cls, batch: pa.Table | pa.RecordBatch, axes: Sequence[str]) -> "_Points":
        return cls(batch["id"].to_numpy(), as_matrix(batch, axes).astype(float))

    def __len__(self) -> int:
        return len(self.ids)

    def __getitem__(self, index: np.ndarray | slice) -> "_Points":
        return _Points(self.ids[index], self.coordinates[index])


@dataclass(frozen=True)
class _Boxes:
    """A k-d tree with median splits. Node 1 is the root; node n has children 2n and 2n + 1.

    Ties at a split value are broken by id, so the tree stays balanced even with duplicate points.
    """

    depth: int
    low: np.ndarray
    high: np.ndarray
    axis: np.ndarray
    last_id: np.ndarray

    @classmethod
    def around(cls, points: _Points, depth: int) -> "_Boxes":
        """Build a tree of the given `depth`, which must leave at least one point in every leaf."""
        unbounded = np.full((2 << depth, points.coordinates.shape[1]), np.inf)
        tree = cls(depth, -unbounded, unbounded, *np.zeros((2, 1 << depth), np.int64))
        points_by_node = {1: points}
        for node in range(1, 1 << depth):
            subset = points_by_node.pop(node)
            ordered = np.sort(subset.coordinates, axis=0)
            trim = len(subset) // 8
            axis = np.lexsort(
                (ordered[-1] - ordered[0], ordered[-1 - trim] - ordered[trim])
            )[-1]
            lower, upper = np.array_split(
                np.lexsort((subset.ids, subset.coordinates[:, axis])), 2
            )
            children = [2 * node, 2 * node + 1]
            split_value = subset.coordinates[lower[-1], axis]
            tree.axis[node], tree.last_id[node] = axis, subset.ids[lower[-1]]
            tree.low[children], tree.high[children] = tree.low[node], tree.high[node]
            tree.high[children[0], axis] = tree.low[children[1], axis] = split_value
            points_by_node[children[0]], points_by_node[children[1]] = (
                subset[lower],
                subset[upper],
            )
        return tree

    def holding(self, points: _Points) -> np.ndarray:
        """Return the leaf node containing each point."""
        node = np.ones(len(points), np.int64)
        rows = np.arange(len(points))
        for _ in range(self.depth):
            delta = (
                points.coordinates[rows, self.axis[node]]
                - self.high[2 * node, self.axis[node]]
            )
            node = 2 * node + np.where(
                delta == 0, points.ids > self.last_id[node], delta > 0
            )
        return node

    def others_within(
        self, points: _Points, reach: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return point indices paired with leaves closer than `reach`, excluding each point's own.

        `reach` is the search radius and, like all distances here, is squared.
        """
        rows = np.arange(len(points))
        node = np.ones(len(points), int)
        dist = np.zeros(len(points))
        for _ in range(self.depth):
            axis = self.axis[node]
            coord = points.coordinates[rows, axis]
            split_delta = coord - self.high[2 * node, axis]
            bounds_delta = coord - coord.clip(
                self.low[node, axis], self.high[node, axis]
            )
            # The near child has its parent's distance. The far child differs on this axis only.
            is_far = np.column_stack([split_delta > 0, split_delta <= 0])
            child_dists = (
                dist[:, None] + is_far * (split_delta**2 - bounds_delta**2)[:, None]
            )
            matches, child = np.divmod(
                np.flatnonzero(child_dists < reach[rows, None]), 2
            )
            rows = rows[matches]
            node = 2 * node[matches] + child
            dist = child_dists[matches, child]
        is_other_leaf = node != self.holding(points)[rows]
        return rows[is_other_leaf], node[is_other_leaf]


def _split_skewed_cells(
    df: DataFrame, axes: Sequence[str], cell_rows: int
) -> DataFrame:
    """Add `part`: ranges of about `cell_rows` rows in cells over twice that size, otherwise 0."""
    skewed_df = count_by(df, ["cell"]).filter(col("n") > 2 * cell_rows)
    unsplit_df = df.withColumn("part", lit(0))
    if not (n_rows := skewed_df.agg(F.sum("n")).first()[0]):
        return unsplit_df
    split_df = (
        lookup_join(df, skewed_df, ["cell"], "left_semi")
        .repartitionByRange(math.ceil(n_rows / cell_rows), "cell", *axes, "id")
        .withColumn("part", spark_partition_id())
    )
    return lookup_join(unsplit_df, skewed_df, ["cell"], "left_anti").unionByName(
        materialize(split_df)
    )


def _replicate_to_candidate_cells(
    local_df: DataFrame, axes: Sequence[str]
) -> DataFrame:
    """Replicate each row to every other `cell, part` whose bounding box is within its `reach`."""
    bounds = (array(F.min(axis), F.max(axis)).cast("array<double>") for axis in axes)
    bounds_df = local_df.groupBy("cell", "part").agg(array(*bounds).alias("box"))
    axis_dists = (
        greatest(col("box")[i][0] - col(axis), col(axis) - col("box")[i][1], lit(0.0))
        for i, axis in enumerate(axes)
    )
    part_key = struct("cell", "part")
    candidate_cells = explode(array_append("visits", col("cell"))).alias("cell")
    queries_df = local_df.select(
        "id", *axes, "reach", part_key.alias("home"), candidate_cells
    )
    return (
        lookup_join(queries_df, bounds_df, ["cell"])
        .filter(
            (part_key != col("home")) & (sum(d * d for d in axis_dists) < col("reach"))
        )
        .drop("home", "box")
    )


def _partition_into_cells(
    df: DataFrame, axes: Sequence[str], cell_rows: int, sample_rows: int
) -> _Boxes:
    """Build the cell tree from a bounded sample. Splits affect load balance, never the result."""
    n_rows = df.count()
    rows_per_core = n_rows / df.sparkSession.sparkContext.defaultParallelism
    n_cells = n_rows / min(cell_rows, max(rows_per_core, _MIN_CELL_ROWS))
    depth = min(
        math.ceil(math.log2(max(n_cells, 1))),
        _floor_log2(sample_rows // _SAMPLE_PER_CELL),
    )
    sample_fraction = (_SAMPLE_PER_CELL << depth) / max(n_rows, 1)
    sample = _Points.of(
        df.filter(hashed_fraction(col("id")) < sample_fraction).toArrow(), axes
    )
    return _Boxes.around(sample, min(depth, _floor_log2(len(sample))))


def _search(
    queries: _Points, candidates: _Points, reach: np.ndarray, k: int
) -> tuple[pa.ListArray, np.ndarray]:
    """Return each query's `k` nearest candidates closer than `reach`, and its updated `reach`."""
    tree = _Boxes.around(
        candidates, _floor_log2(len(candidates) // max(_BOX_ROWS, k + 1))
    )
    rows_by_leaf = dict(positions_by_label(tree.holding(candidates)))
    sq_dists = reach[:, None].repeat(k, axis=1)
    nearest = np.zeros(sq_dists.shape, int)

    def search_leaf(rows: np.ndarray, leaf: int) -> None:
        leaf_rows = rows_by_leaf[leaf]
        dists = np.hstack(
            [sq_dists[rows], _squared_distances(queries[rows], candidates[leaf_rows])]
        )
        top_k = np.argpartition(dists, k - 1, axis=1)[:, :k]
        previous = np.take_along_axis(nearest[rows], top_k.clip(max=k - 1), axis=1)
        nearest[rows] = np.where(
            top_k < k, previous, leaf_rows[(top_k - k).clip(min=0)]
        )
        sq_dists[rows] = np.take_along_axis(dists, top_k, axis=1)

    for batch in np.array_split(
        np.arange(len(queries)), 1 + len(queries) // _QUERY_BATCH_SIZE
    ):
        # Search each query's own leaf first, because that shrinks its radius for the other leaves.
        for leaf, indices in positions_by_label(tree.holding(queries[batch])):
            search_leaf(batch[indices], leaf)
        query_indices, nearby_leaves = tree.others_within(
            queries[batch], sq_dists[batch, -1]
        )
        for leaf, indices in positions_by_label(nearby_leaves):
            rows = batch[query_indices[indices]]
            search_leaf(
                rows[
                    _may_be_within_radius(
                        queries[rows],
                        candidates[rows_by_leaf[leaf]],
                        sq_dists[rows, -1],
                    )
                ],
                leaf,
            )

    is_neighbor = sq_dists < reach[:, None]
    neighbor_arrays = [candidates.ids[nearest[is_neighbor]], sq_dists[is_neighbor]]
    neighbors = pa.StructArray.from_arrays(neighbor_arrays, ["neighbor_id", "squared"])
    return (
        as_lists(np.nonzero(is_neighbor)[0], neighbors, len(queries)),
        sq_dists[:, -1],
    )


def _may_be_within_radius(
    queries: _Points, candidates: _Points, reach: np.ndarray
) -> np.ndarray:
    """Prefilter queries, returning False only where no candidate is within `reach`.

    Uses a single matrix product, with a tolerance for floating-point rounding.
    """
    x, y = (
        points.coordinates - candidates.coordinates[0]
        for points in (queries, candidates)
    )
    x_sq_norm, y_sq_norm = (
        np.square(coords).sum(axis=1) * (1 - 1e-12) for coords in (x, y)
    )
    return (y @ (-2 * x.T) + y_sq_norm[:, None]).min(axis=0) + x_sq_norm < reach


def _squared_distances(queries: _Points, candidates: _Points) -> np.ndarray:
    """Return pairwise squared distances from queries to candidates; self-matches are infinite."""
    sq_dists = np.where(queries.ids[:, None] == candidates.ids, np.inf, 0.0)
    for x, y in zip(
        queries.coordinates.T, candidates.coordinates.T.copy(), strict=True
    ):
        deltas = x[:, None] - y
        sq_dists += np.square(deltas, out=deltas)
    return sq_dists


def _floor_log2(n: int) -> int:
    """Return floor(log2(n)), or 0 if `n` is 0."""
    return max(n.bit_length() - 1, 0)
