"""Mean and covariance of profiles, and column expressions built from fitted parameters."""

import itertools
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, count, covar_pop

from cataloom.functions.attributes import CORE_COLUMNS

N_FEATURES = len(CORE_COLUMNS)


@dataclass(frozen=True)
class Moments:
    """Count, mean vector and sample covariance of a set of profiles. Undefined values are zero."""

    n: int
    mean: np.ndarray
    covariance: np.ndarray


def compute_profile_moments(profiles: DataFrame) -> Moments:
    """Compute the moments of all profiles in a single aggregation."""
    n, mean, scatter = profiles.agg(
        count("*"), mean_profile(), scatter_entries()
    ).first()
    if n == 0:
        return Moments(0, np.zeros(N_FEATURES), np.zeros((N_FEATURES, N_FEATURES)))
    return Moments(n, np.array(mean), symmetric_matrix(scatter) / max(n - 1, 1))


def mean_profile() -> Column:
    """Return an aggregate expression for the array of core column means."""
    return array(*map(avg, CORE_COLUMNS))


def scatter_entries() -> Column:
    """Return an aggregate expression for the upper triangle of the scatter matrix."""
    pairs = itertools.combinations_with_replacement(CORE_COLUMNS, 2)
    return array(*(covar_pop(a, b) * count("*") for a, b in pairs))


def symmetric_matrix(upper_triangle: Sequence[float]) -> np.ndarray:
    """Build the full symmetric matrix from the output of `scatter_entries`."""
    matrix = np.zeros((N_FEATURES, N_FEATURES))
    matrix[np.triu_indices(N_FEATURES)] = upper_triangle
    return matrix + np.triu(matrix, 1).T


def precision_matrix(covariance: np.ndarray) -> np.ndarray:
    """Compute a pseudo-inverse that is robust to constant columns and widely differing scales."""
    stddev = np.sqrt(np.diag(covariance))
    scale = np.outer(*[np.where(stddev > 0, stddev, 1)] * 2)
    return np.linalg.pinv(covariance / scale, rcond=1e-14, hermitian=True) / scale


def linear_combination(weights: Sequence[float], terms: Sequence[Column]) -> Column:
    """Return the weighted sum of `terms`."""
    return sum(
        term * float(weight) for weight, term in zip(weights, terms, strict=True)
    )
