"""Multi-probe cross-polytope LSH (Andoni et al., "Practical and optimal LSH", 2015).

Each hash function rotates a vector with three rounds of random sign flips and fast Hadamard
transforms, then maps it to the nearest signed axis. Several hashes are concatenated to form the
vector's primary bucket in a table. The next closest buckets are probed as well.
"""

import math
from dataclasses import dataclass, replace

import numpy as np

NO_BUCKET = np.iinfo(np.int64).max

_ROUNDS = 3
# In fewer dimensions, sign flips and Hadamard transforms produce too few distinct rotations.
_MIN_AXES = 32
_N_TRIAL_PAIRS = 2_000


@dataclass(frozen=True)
class PolytopeIndex:
    """Hash functions for all LSH tables. A bucket ID modulo `n_tables` gives its table index."""

    n_axes: int
    n_hashes: int
    n_tables: int
    n_probes: int
    seed: int

    @classmethod
    def sized_for(
        cls,
        n_vectors: int,
        n_dims: int,
        cosine: float,
        recall: float,
        n_probes: int,
        seed: int,
    ) -> "PolytopeIndex":
        """Build an index where pairs with similarity `cosine` collide with probability `recall`.

        The target recall holds at any dataset size. There are more buckets than total probes, so
        dissimilar vectors rarely collide. The number of tables is derived from the single-table
        collision rate of synthetic pairs with that cosine similarity.
        """
        n_axes = max(_MIN_AXES, 1 << (n_dims - 1).bit_length())
        n_hashes = math.ceil(math.log(2 * n_probes * max(n_vectors, 1), 2 * n_axes))
        index = cls(n_axes, n_hashes, 1, min(n_probes, n_axes), seed)
        planes = np.random.default_rng(seed).normal(size=(_N_TRIAL_PAIRS, n_axes, 2))
        anchors, orthogonal = np.moveaxis(np.linalg.qr(planes).Q, 2, 0)
        neighbors = cosine * anchors + math.sqrt(1 - cosine**2) * orthogonal
        collided = (
            min_collision_bucket(
                index.probes(anchors)[:, 0], index.probes(neighbors)[:, 0]
            )
            != NO_BUCKET
        )
        collision_rate = (collided.sum() + 1) / (_N_TRIAL_PAIRS + 2)
        return replace(
            index, n_tables=math.ceil(math.log(1 - recall, 1 - collision_rate))
        )

    def probes(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket IDs to probe for unit vectors, indexed by `[vector, table, probe]`.

        Probes are ordered from most to least likely, so probe 0 is the primary bucket.
        """
        shape = (self.n_tables, self.n_hashes, _ROUNDS, self.n_axes, 1)
        signs = np.random.default_rng(self.seed).choice(np.float32([-1, 1]), shape)
        columns = np.ascontiguousarray(vectors.T, np.float32)
        codes = np.stack(
            [self._probe_table(columns, table_signs) for table_signs in signs], axis=1
        )
        return codes * self.n_tables + np.arange(self.n_tables)[:, None]

    def _probe_table(self, columns: np.ndarray, signs: np.ndarray) -> np.ndarray:
        """Find a table's lowest-cost bucket codes by beam search, adding one hash per step."""
        n_vectors = columns.shape[1]
        codes, costs = np.zeros((n_vectors, 1), np.int64), np.zeros(
            (n_vectors, 1), np.float32
        )
        for hash_signs in signs:
            rotated = columns
            for round_signs in hash_signs:
                rotated = hadamard_transform(rotated * round_signs)
            rotated = np.ascontiguousarray(rotated.T)
            axes = np.argsort(-np.abs(rotated), axis=1)[:, : self.n_probes]
            projections = np.take_along_axis(rotated, axes, axis=1)
            vertices = 2 * axes + (projections < 0)
            axis_costs = np.square(np.abs(projections[:, :1]) - np.abs(projections))
            codes = (codes[:, :, None] * 2 * self.n_axes + vertices[:, None]).reshape(
                n_vectors, -1
            )
            costs = (costs[:, :, None] + axis_costs[:, None]).reshape(n_vectors, -1)
            best_indices = np.argsort(costs, axis=1)[:, : self.n_probes]
            codes, costs = (
                np.take_along_axis(arr, best_indices, axis=1) for arr in (codes, costs)
            )
        return codes


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the unnormalized Walsh-Hadamard transform to columns of power-of-two length."""
    n_axes, n_columns = columns.shape
    for level in range(n_axes.bit_length() - 1):
        halves = columns.reshape(n_axes >> (level + 1), 2, n_columns << level)
        columns = np.empty_like(halves)
        np.add(halves[:, 0], halves[:, 1], out=columns[:, 0])
        np.subtract(halves[:, 0], halves[:, 1], out=columns[:, 1])
    return columns.reshape(n_axes, n_columns)


def min_collision_bucket(
    left_probes: np.ndarray, right_probes: np.ndarray
) -> np.ndarray:
    """Return the smallest bucket ID in one table where each row pair collides, or `NO_BUCKET`.

    Two rows collide if either one probes the other's primary bucket.
    """
    collisions = (
        np.where((query == indexed[:, :1]).any(axis=1), indexed[:, 0], NO_BUCKET)
        for indexed, query in ((left_probes, right_probes), (right_probes, left_probes))
    )
    return np.minimum(*collisions)
