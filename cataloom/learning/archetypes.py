"""Archetypes: k-means clusters of the core profiles.

MLlib's k-means draws its starting centres per partition and cannot be given any, so its result
changes with the layout of the files. Here they are drawn by k-means++ from hashes of the ids.
Several runs are seeded, refined and scored side by side, and every step is an aggregate over all
profiles. Only the centres come back from it.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, struct

from cataloom.functions.attributes import CORE_COLUMNS
from cataloom.functions.general import hashed_fraction
from cataloom.learning.moments import WIDTH
from cataloom.operators.arrays import as_matrix
from cataloom.operators.entities import core_profiles
from cataloom.sources.scratch import materialize
from cataloom.sources.snapshots import publish_table
from cataloom.sources.tables import small_table

ARCHETYPES = "archetypes"

_PROFILE = ", ".join(f"{column} double" for column in CORE_COLUMNS)


@dataclass(frozen=True)
class _Grouping:
    """All profiles grouped by their nearest centre: the groups' sizes and means, and the cost."""

    centres: np.ndarray
    sizes: np.ndarray
    means: np.ndarray
    cost: float

    @property
    def gain(self) -> float:
        """By how much moving each centre to its group's mean lowers the cost."""
        return self.sizes @ np.square(self.means - self.centres).sum(axis=1)


def cluster_archetypes(
    entity: DataFrame,
    attrs: DataFrame,
    out_dir: str,
    k: int = 8,
    n_runs: int = 12,
    tolerance: float = 0.001,
) -> DataFrame:
    """`id, cluster, distance` for each entity with a profile.

    The distance is to the cluster's mean. The clusters' sizes and means are published in `out_dir`.

    Args:
        n_runs: runs from different seeds, of which the one with the least cost is kept.
        tolerance: a run has converged once moving its centres would gain less than this share.
    """
    profiles = materialize(core_profiles(entity.select("id"), attrs))
    runs = _refine(profiles, _seed(profiles, k, n_runs), tolerance)
    # Rounding keeps the order in which costs were added up from deciding between equal runs.
    best = min(runs, key=lambda run: np.float32(run.cost - run.gain), default=None)

    clusters = (
        [(at, size, *best.means[at]) for at, size in enumerate(best.sizes)]
        if best
        else []
    )
    schema = f"cluster int, n_entities bigint, {_PROFILE}"
    table = small_table(entity.sparkSession, clusters, schema).coalesce(1)
    publish_table(table, out_dir, ARCHETYPES)

    def assign(batch: pa.RecordBatch, points: np.ndarray) -> Iterator[dict]:
        cluster = (
            _squared_distances(points, best.centres).argmin(axis=0).astype(np.int32)
        )
        distance = np.linalg.norm(points - best.means[cluster], axis=1)
        yield {"id": batch["id"], "cluster": cluster, "distance": distance}

    return _per_batch(profiles, assign, "id bigint, cluster int, distance double")


def _seed(profiles: DataFrame, k: int, n_runs: int) -> dict[int, np.ndarray]:
    """Up to `k` distinct profiles per run, each drawn in proportion to its cost so far.

    A draw is a race: every profile has an exponential waiting time, and the shortest wins.
    """
    centres: dict[int, np.ndarray] = {}

    def race(batch: pa.RecordBatch, points: np.ndarray) -> Iterator[dict]:
        for run, luck in enumerate(
            batch["luck"].flatten().to_numpy().reshape(-1, n_runs).T
        ):
            costs = (
                _squared_distances(points, centres[run]).min(axis=0) if centres else 1
            )
            speeds = costs / -np.log(luck)
            fastest = speeds.argmax()
            yield {
                "run": [run],
                "speed": [speeds[fastest]],
                "profile": [points[fastest]],
            }

    for draw in range(k):
        luck = array(
            *(hashed_fraction(col("id"), run * k + draw) for run in range(n_runs))
        )
        schema = "run bigint, speed double, profile array<double>"
        heats = _per_batch(profiles.withColumn("luck", luck), race, schema).filter(
            "speed > 0"
        )
        winners = (
            heats.groupBy("run")
            .agg(F.max(struct("speed", "profile"))["profile"])
            .collect()
        )
        if not winners:
            break
        centres = {
            run: np.array([*centres.get(run, ()), drawn])
            for run, drawn in sorted(winners)
        }
    return centres


def _refine(
    profiles: DataFrame, seeds: dict[int, np.ndarray], tolerance: float
) -> list[_Grouping]:
    """Lloyd's passes until every run has converged, or could go on only by losing a cluster."""
    runs: dict[int, _Grouping] = {}
    moving = seeds
    while moving:
        improved = {
            run: found
            for run, found in _group(profiles, moving).items()
            if found.sizes.all() and (run not in runs or found.cost < runs[run].cost)
        }
        runs |= improved
        moving = {
            run: of.means
            for run, of in improved.items()
            if of.gain > tolerance * of.cost
        }
    return list(runs.values())


def _group(profiles: DataFrame, centres: dict[int, np.ndarray]) -> dict[int, _Grouping]:
    def add_up(_: pa.RecordBatch, points: np.ndarray) -> Iterator[dict]:
        for run, own in centres.items():
            distances = _squared_distances(points, own)
            nearest = distances.argmin(axis=0)
            terms = zip(
                ("n", "cost", *CORE_COLUMNS), (None, distances.min(axis=0), *points.T)
            )
            sums = {name: np.bincount(nearest, term, len(own)) for name, term in terms}
            yield {"run": [run] * len(own), "cluster": np.arange(len(own)), **sums}

    schema = f"run bigint, cluster bigint, n bigint, cost double, {_PROFILE}"
    totals = _per_batch(profiles, add_up, schema).groupBy("run", "cluster")
    rows = np.array(sorted(totals.sum("n", "cost", *CORE_COLUMNS).collect()))
    groupings = {}
    for run, own in centres.items():
        _, _, sizes, costs, *sums = rows[rows[:, 0] == run].T
        means = (sums / np.maximum(sizes, 1)).T
        groupings[run] = _Grouping(own, sizes.astype(int), means, costs.sum())
    return groupings


def _per_batch(
    profiles: DataFrame,
    compute: Callable[[pa.RecordBatch, np.ndarray], Iterable[dict]],
    schema: str,
) -> DataFrame:
    def over_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = as_matrix(batch, CORE_COLUMNS).astype(float)
            yield from map(pa.record_batch, compute(batch, points))

    return profiles.mapInArrow(over_batches, schema)


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """One row per centre and one column per point."""
    return sum(np.square(points[:, at] - centres[:, [at]]) for at in range(WIDTH))
