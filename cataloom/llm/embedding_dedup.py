"""Near-duplicate detection for embeddings using cross-polytope LSH and exact cosine verification.

Exact duplicates are merged first, and only ids are shuffled to the buckets. A compact sketch is
joined in for buckets that have candidate pairs, and the full vector only where the sketches cannot
rule out a link. Hot buckets are split into tiles and compared across many tasks. A pair that
collides in several buckets is counted in the first, so links are counted without materializing an
edge list.

Dense clusters of near-duplicates skip pairwise comparison. Vectors within half the threshold angle
of a pivot are all within the threshold of each other, so they form a clique whose link counts
follow from its size.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    count_if,
    exists,
    lit,
    min_by,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
)

from cataloom.llm.polytopes import NO_BUCKET, PolytopeIndex, min_collision_bucket
from cataloom.llm.sketches import Sketches, sketch, sketch_bytes
from cataloom.llm.tiles import (
    replicate_to_tile_pairs,
    find_local_roots,
    with_component_ids,
)
from cataloom.llm.vectors import (
    count_and_width,
    is_finite,
    to_padded_matrix,
    deduplicate_vectors_by_id,
)
from cataloom.operators.arrays import as_matrix
from cataloom.operators.relational import latest_by, lookup_join
from cataloom.sources.scratch import materialize

_TILE_PAIR_KEYS = ["bucket", "low", "high"]
_TILES_PER_CELL = 8
_HASH_BATCH_SIZE = 1024
# A pivot is chosen from each bucket that is the primary bucket of more than this many vectors.
_HOT_BUCKET_THRESHOLD = 64


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.9,
    *,
    recall: float = 0.99,
    n_probes: int = 6,
    seed: int = 0,
    tile_rows: int = 512,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Cluster near-duplicate vectors and return `n_links`, `component_id` and `kept` for each id.

    `component_id` is the smallest id in the connected component, and `kept` is true for that id.

    Two vectors are linked if they collide in a bucket and their double-precision cosine similarity
    is at least `threshold`. Identical vectors are always linked. Vectors that are null, empty, zero
    or contain null or non-finite elements are never linked. Rows are deduplicated by id, null ids
    are dropped, and shorter vectors are zero-padded.

    Args:
        recall: probability of finding a pair exactly at the threshold. Higher for closer pairs.
        n_probes: number of buckets a vector probes per table, including its primary bucket.
        tile_rows: approximate number of vectors per tile. A bucket is compared two tiles at a time.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("threshold must lie in (0, 1] and recall in (0, 1)")
    is_valid = is_finite("vector") & exists("vector", lambda x: x != 0)
    rows = materialize(deduplicate_vectors_by_id(embeddings, id_column, vector_column))
    index = PolytopeIndex.sized_for(
        *count_and_width(rows), threshold, recall, n_probes, seed
    )
    nodes = materialize(
        rows.filter(is_valid)
        .groupBy("vector")
        .agg(F.min("id").alias("node"), count("*").alias("copies"))
        .withColumn("probes", _map_unit_vectors(index.probes, "bigint", index.n_axes))
    )
    members = materialize(_find_clique_members(nodes, index, threshold))
    assignments = materialize(_assign_tile_pairs(nodes, members, index, tile_rows))
    verified = _verified_links(assignments, nodes, index, threshold, tile_rows)
    links = materialize(verified.unionByName(_count_clique_links(members)))

    degrees = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    components = with_component_ids(
        nodes.withColumn("first_id", col("node")),
        links.selectExpr("node AS a", "root AS b"),
    )
    n_links = col("copies") - 1 + coalesce("n_links", lit(0))
    node_results = components.join(degrees, "node", "left").select(
        "node", n_links.alias("n_links"), "component_id"
    )
    component_id = coalesce("component_id", "id")
    return lookup_join(
        _map_ids_to_nodes(rows, nodes), node_results, ["node"], "left"
    ).select(
        col("id").alias(id_column),
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == col("id")).alias("kept"),
    )


def _map_ids_to_nodes(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return `id, node` for every row. Only exact duplicates can map to another row's id."""
    hashed = (
        df.withColumn("hash", xxhash64("vector"))
        for df in (rows, nodes.filter("copies > 1").select("vector", "node"))
    )
    # With the hash as the first join key, the sort rarely has to compare full vectors.
    joined = lookup_join(*hashed, ["hash", "vector"], "left")
    return joined.select("id", coalesce("node", "id").alias("node"))


def _map_unit_vectors(
    func: Callable[[np.ndarray], np.ndarray], element_type: str, n_axes: int
) -> Column:
    """Apply `func` to the L2-normalized `vector` column, returning a flat array per row."""

    @arrow_udf(f"array<{element_type}>")
    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), _HASH_BATCH_SIZE):
                vectors, norms = _rescale_with_norms(
                    batch[start : start + _HASH_BATCH_SIZE], n_axes
                )
                values = func(vectors / norms[:, None])
                offsets = np.arange(0, values.size + 1, values[0].size, dtype=np.int32)
                yield pa.ListArray.from_arrays(offsets, values.ravel())

    return map_batches("vector")


def _rescale_with_norms(
    lists: pa.Array | pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Rescale each vector by a power of two and return the scaled vectors and their norms.

    The scaling is exact and prevents overflow and underflow when squaring.
    """
    vectors = to_padded_matrix(lists, width)
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    scaled = np.ldexp(vectors, -exponents)
    return scaled, np.linalg.norm(scaled, axis=1)


def _explode_probes(nodes: DataFrame, index: PolytopeIndex) -> DataFrame:
    """Return one row per node and probed `bucket`, with `at_home` marking primary buckets."""
    probes = nodes.select("*", posexplode("probes").alias("probe", "bucket"))
    return probes.withColumn("at_home", col("probe") % index.n_probes == 0).drop(
        "probes"
    )


def _find_clique_members(
    nodes: DataFrame, index: PolytopeIndex, threshold: float
) -> DataFrame:
    """Return `node, copies, clique` for nodes within half the threshold angle of their pivot.

    Each node is compared only with the pivot of the largest hot bucket it probes.
    """

    @arrow_udf("double")
    def cosine(vectors: pa.Array, pivots: pa.Array) -> pa.Array:
        scaled, norms = zip(
            *(_rescale_with_norms(array, index.n_axes) for array in (vectors, pivots))
        )
        return pa.array(np.vecdot(*scaled) / math.prod(norms))

    probes = _explode_probes(nodes, index)
    hot_buckets = materialize(
        probes.filter("at_home")
        .groupBy("bucket")
        .agg(count("*").alias("n"), min_by("node", xxhash64("node")).alias("clique"))
        .filter(col("n") > _HOT_BUCKET_THRESHOLD)
    )
    pivot_id = F.max(struct("n", "clique"))["clique"].alias("clique")
    candidates = (
        lookup_join(probes, hot_buckets, ["bucket"])
        .groupBy("node")
        .agg(pivot_id)
        .join(nodes, "node")
    )
    pivots = nodes.selectExpr("node AS clique", "vector AS pivot").join(
        hot_buckets, "clique", "semi"
    )
    # The margin is well above the floating-point rounding error of a cosine.
    min_cosine = math.sqrt((1 + threshold) / 2) + 1e-9
    members = lookup_join(candidates, pivots, ["clique"]).filter(
        cosine("vector", "pivot") >= min_cosine
    )
    return members.select("node", "copies", "clique")


def _count_clique_links(members: DataFrame) -> DataFrame:
    sizes = members.groupBy("clique").agg(F.sum("copies").alias("size"))
    members_with_size = lookup_join(members, sizes, ["clique"])
    return members_with_size.selectExpr(
        "node", "size - copies AS n_links", "clique AS root"
    )


def _assign_tile_pairs(
    nodes: DataFrame, members: DataFrame, index: PolytopeIndex, tile_rows: int
) -> DataFrame:
    """Assign each `node, clique` to every tile pair in which it has candidates to compare with.

    A bucket has four sections, in order: primary probes from its largest clique, other primary
    probes, other secondary probes, and secondary probes from that clique. Pairs of secondary probes
    and pairs within the clique need no comparison, so each section is compared with one contiguous
    range of sections.
    """
    probes = _explode_probes(
        nodes.select("node", "probes").join(members, "node", "left"), index
    )
    count_exprs = (count_if("at_home").alias("homes"), count("*").alias("n"))
    clique_counts = (
        probes.dropna(subset="clique").groupBy("bucket", "clique").agg(*count_exprs)
    )
    largest_cliques = latest_by(clique_counts, ["bucket"], ["n", "clique"]).selectExpr(
        "bucket", "clique AS largest", "homes AS its_homes", "n - homes AS its_guests"
    )
    bucket_bounds = (
        probes.groupBy("bucket")
        .agg(*count_exprs)
        .filter("homes > 0 AND n > 1")
        .join(largest_cliques, "bucket", "left")
        .fillna(0, ["its_homes", "its_guests"])
        .selectExpr(
            "bucket",
            "largest",
            "array(0, its_homes, homes, n - its_guests, n) AS bounds",
        )
    )
    in_clique = col("clique") == col("largest")
    is_primary = col("at_home")
    section = (
        when(is_primary & in_clique, 0)
        .when(is_primary, 1)
        .when(in_clique, 3)
        .otherwise(2)
    )

    def get_bound(*index_by_section: int) -> Column:
        return col("bounds")[lit(list(index_by_section))[section]]

    start = get_bound(0, 1, 2, 3)
    compare_start = get_bound(1, 0, 0, 1)
    compare_end = get_bound(3, 4, 2, 2)
    slot = start + pmod(xxhash64("node"), get_bound(1, 2, 3, 4) - start)
    candidates = lookup_join(probes, bucket_bounds, ["bucket"]).filter(
        compare_start < compare_end
    )
    assignments = replicate_to_tile_pairs(
        candidates, slot, compare_start, compare_end - 1, tile_rows
    )
    return assignments.select(*_TILE_PAIR_KEYS, "tile", "node", "clique")


def _verified_links(
    assignments: DataFrame,
    nodes: DataFrame,
    index: PolytopeIndex,
    threshold: float,
    tile_rows: int,
) -> DataFrame:
    """Return `node, n_links, root`: each node's link count and local root per tile pair."""

    def verify(cell: pa.Table) -> pa.Table:
        return _verify_cell(cell, index, threshold)

    candidates = materialize(
        _prune_by_sketch(assignments, nodes, index.n_axes, threshold, tile_rows)
    )
    cells = _in_cells(candidates, nodes, tile_rows)
    return cells.applyInArrow(verify, "node bigint, n_links bigint, root bigint")


def _prune_by_sketch(
    assignments: DataFrame,
    nodes: DataFrame,
    n_axes: int,
    threshold: float,
    tile_rows: int,
) -> DataFrame:
    """Drop assignments where the sketches prove that the node has no link in the tile pair."""

    def prune_cell(cell: pa.Table) -> pa.Table:
        cell, tile_pairs = _group_by_tile_pair(cell)
        sketches = Sketches(to_padded_matrix(cell["sketch"], sketch_bytes(n_axes)))
        is_candidate = np.zeros(cell.num_rows, bool)
        for _, left_tile, right_tile in tile_pairs:
            may_link = sketches.may_reach(threshold, left_tile, right_tile)
            if left_tile == right_tile:
                np.fill_diagonal(may_link, False)
            is_candidate[left_tile], is_candidate[right_tile] = may_link.any(
                axis=1
            ), may_link.any(axis=0)
        return cell.drop_columns("sketch").filter(is_candidate)

    node_sketches = nodes.select(
        "node", _map_unit_vectors(sketch, "tinyint", n_axes).alias("sketch")
    )
    return _in_cells(assignments, node_sketches, tile_rows).applyInArrow(
        prune_cell, assignments.schema
    )


def _in_cells(assignments: DataFrame, nodes: DataFrame, tile_rows: int) -> GroupedData:
    """Join assignments to their nodes and group them into cells by a hash of the tile pair.

    Most buckets hold only two or three vectors, so each cell batches many complete tile pairs.
    """
    n_cells = max(1, math.ceil(assignments.count() / (tile_rows * _TILES_PER_CELL)))
    return lookup_join(assignments, nodes, ["node"]).groupBy(
        pmod(xxhash64(*_TILE_PAIR_KEYS), n_cells)
    )


def _group_by_tile_pair(
    cell: pa.Table,
) -> tuple[pa.Table, list[tuple[int, slice, slice]]]:
    """Return the sorted cell and, for each tile pair, its bucket and both tiles' row slices."""
    cell = cell.sort_by(
        [(key, "ascending") for key in (*_TILE_PAIR_KEYS, "tile", "node")]
    )
    keys = as_matrix(cell, _TILE_PAIR_KEYS)
    tiles = cell["tile"].to_numpy()
    starts = np.flatnonzero(np.diff(keys, axis=0, prepend=-1).any(axis=1)).tolist()
    tile_pairs = []
    for start, end in zip(starts, [*starts[1:], len(tiles)], strict=True):
        bucket, low, high = keys[start].tolist()
        split = (
            end if low == high else start + np.count_nonzero(tiles[start:end] == low)
        )
        left_tile = slice(start, split)
        right_tile = slice(start if low == high else split, end)
        tile_pairs.append((bucket, left_tile, right_tile))
    return cell, tile_pairs


def _verify_cell(cell: pa.Table, index: PolytopeIndex, threshold: float) -> pa.Table:
    cell, tile_pairs = _group_by_tile_pair(cell)
    nodes, copies = as_matrix(cell, ["node", "copies"]).T
    cliques = (
        cell["clique"]
        .combine_chunks()
        .dictionary_encode()
        .indices.fill_null(-1)
        .to_numpy()
    )
    vectors, norms = _rescale_with_norms(cell["vector"], index.n_axes)
    probes = to_padded_matrix(cell["probes"], index.n_tables * index.n_probes)
    probes = probes.reshape(len(nodes), index.n_tables, index.n_probes)

    n_links = np.zeros(len(nodes), np.int64)
    roots = nodes.copy()
    for bucket, left_tile, right_tile in tile_pairs:
        cosines = (
            vectors[left_tile]
            @ vectors[right_tile].T
            / (norms[left_tile, None] * norms[right_tile])
        )
        left, right = np.nonzero(cosines >= threshold)
        left = left + left_tile.start
        right = right + right_tile.start
        is_uncounted = (left < right) & (
            (cliques[left] != cliques[right]) | (cliques[left] < 0)
        )
        if not is_uncounted.any():
            continue
        left, right = _filter_first_collisions(
            bucket, probes, left[is_uncounted], right[is_uncounted]
        )
        np.add.at(n_links, left, copies[right])
        np.add.at(n_links, right, copies[left])
        start, end = left_tile.start, right_tile.stop
        roots[start:end] = nodes[
            start + find_local_roots(end - start, left - start, right - start)
        ]
    return pa.table({"node": nodes, "n_links": n_links, "root": roots}).filter(
        n_links > 0
    )


def _filter_first_collisions(
    bucket: int, probes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs that collide in `bucket` and in no earlier hash table."""
    bucket_table = bucket % probes.shape[1]
    for table in range(bucket_table + 1):
        collision_buckets = min_collision_bucket(
            probes[left, table], probes[right, table]
        )
        mask = collision_buckets == (bucket if table == bucket_table else NO_BUCKET)
        left, right = left[mask], right[mask]
        if not len(left):
            break
    return left, right
