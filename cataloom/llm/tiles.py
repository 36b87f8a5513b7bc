"""Helpers for tiled pairwise comparison and for grouping matches into connected components.

Groups of any size are split into tiles of bounded size. Each tile pair is compared in one task,
which emits at most one edge per row instead of every matching pair.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, explode, floor, greatest, least, sequence

from cataloom.operators.graphs import connected_components
from cataloom.operators.relational import lookup_join
from cataloom.sources.scratch import materialize


def replicate_to_tile_pairs(
    df: DataFrame, slot: Column, first_slot: Column, last_slot: Column, tile_rows: int
) -> DataFrame:
    """Replicate each row to the tile pairs (`low, high`) that need it, and add its own `tile`.

    `slot` is the row's position within its group. The row must be compared with those at positions
    `first_slot` through `last_slot`, inclusive.
    """

    def get_tile_id(position: Column) -> Column:
        return floor(position / tile_rows)

    candidate_tiles = explode(sequence(get_tile_id(first_slot), get_tile_id(last_slot)))
    pair_columns = {
        "low": least("tile", "partner"),
        "high": greatest("tile", "partner"),
    }
    replicated = df.select(
        "*", get_tile_id(slot).alias("tile"), candidate_tiles.alias("partner")
    )
    return replicated.withColumns(pair_columns).drop("partner")


def find_local_roots(n_rows: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the minimum index in each row's connected component, given edges `left, right`."""
    roots = np.arange(n_rows)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    return roots


def with_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `component_id`, the minimum `first_id` in each node's connected component.

    Each row of `edges` connects two `node` values, `a` and `b`.
    """
    components = connected_components(edges).join(
        nodes.select("node", "first_id"), "node"
    )
    members = materialize(components)
    min_ids = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = lookup_join(members, min_ids, ["component"]).select("node", "component_id")
    labeled_nodes = nodes.join(labels, "node", "left")
    return labeled_nodes.withColumn(
        "component_id", coalesce("component_id", "first_id")
    )
