"""Linear regression imputation of a missing core attribute from the other five."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from cataloom.functions.attributes import CORE_ATTRS, CORE_COLUMNS
from cataloom.learning.moments import (
    N_FEATURES,
    Moments,
    linear_combination,
    precision_matrix,
    compute_profile_moments,
)
from cataloom.operators.entities import core_values
from cataloom.sources.scratch import materialize
from cataloom.sources.snapshots import Snapshot
from cataloom.sources.tables import create_small_df

MODELS = "imputation_models"
IMPUTED = "imputed_attrs"

_MODEL_SCHEMA = "attr string, intercept double, weights array<double>"


def impute_missing_attrs(
    entity: DataFrame, attrs: DataFrame, out_dir: str
) -> DataFrame:
    """Return `id, attr, actual, estimate` wherever an entity's other five core values are known.

    The models and imputed values are published to `out_dir`, separately from the stored
    attributes. Rows with a non-null `actual` can be used to evaluate the estimates.
    """
    spark = entity.sparkSession
    features = core_values(entity.select("id"), attrs)
    features = materialize(features.dropna(thresh=N_FEATURES - 1, subset=CORE_COLUMNS))
    models = fit_regressions(compute_profile_moments(features.dropna()))
    estimates = estimate_attrs(features, models)
    Snapshot.open(spark, out_dir).publish(
        {
            MODELS: create_small_df(spark, models, _MODEL_SCHEMA).coalesce(1),
            IMPUTED: estimates.filter("actual IS NULL").drop("actual"),
        }
    )
    return estimates


def fit_regressions(moments: Moments) -> list[tuple[str, float, list[float]]]:
    """Fit a least-squares model `(attr, intercept, weights)` for each core attribute.

    All six models are derived from one covariance matrix, and the target's own weight is 0. With
    no training data, the estimate falls back to the mean of the other five values.
    """
    models = []
    for target, attr in enumerate(CORE_ATTRS):
        is_predictor = np.arange(N_FEATURES) != target
        weights = is_predictor / (N_FEATURES - 1)
        if moments.n:
            precision = precision_matrix(
                moments.covariance[np.ix_(is_predictor, is_predictor)]
            )
            weights[is_predictor] = precision @ moments.covariance[is_predictor, target]
        intercept = moments.mean[target] - weights @ moments.mean
        models.append((attr, float(intercept), weights.tolist()))
    return models


def estimate_attrs(
    features: DataFrame, models: list[tuple[str, float, list[float]]]
) -> DataFrame:
    """Apply fitted or saved models to a DataFrame with `id` and the core columns."""
    estimates = []
    for attr, intercept, weights in models:
        target_col = CORE_COLUMNS[CORE_ATTRS.index(attr)]
        terms = [
            lit(0) if column == target_col else col(column) for column in CORE_COLUMNS
        ]
        estimate = (linear_combination(weights, terms) + intercept).alias("estimate")
        estimates.append(
            struct(lit(attr).alias("attr"), col(target_col).alias("actual"), estimate)
        )
    return features.select("id", inline(array(*estimates))).filter(
        "estimate IS NOT NULL"
    )
