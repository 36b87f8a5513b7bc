"""Principal component analysis (PCA) of the core attributes, with explained variance."""

import numpy as np
from pyspark.sql import DataFrame

from cataloom.functions.attributes import CORE_ATTRS
from cataloom.learning.moments import compute_profile_moments
from cataloom.operators.entities import core_profiles
from cataloom.sources.tables import create_small_df

_SCHEMA = (
    "component int, attr string, loading double, variance double, variance_share double"
)


def compute_principal_components(entity: DataFrame, attrs: DataFrame) -> DataFrame:
    """Return PCA loadings for the unscaled profiles, numbering components by descending variance.

    Each component's sign is chosen so that its largest-magnitude loading is positive. The result
    is empty if the profiles have zero variance.
    """
    covariance = compute_profile_moments(core_profiles(entity, attrs)).covariance
    rows = []
    if (total_variance := np.trace(covariance)) > 0:
        variances, eigenvectors = np.linalg.eigh(covariance)
        for component, index in enumerate(np.argsort(-variances), start=1):
            vector, variance = eigenvectors[:, index], max(variances[index], 0.0)
            vector = vector * np.sign(vector[np.argmax(np.abs(vector))])
            rows += [
                (component, attr, loading, variance, variance / total_variance)
                for attr, loading in zip(CORE_ATTRS, vector, strict=True)
            ]
    return create_small_df(entity.sparkSession, rows, _SCHEMA)
