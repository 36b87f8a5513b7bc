"""Predict an entity's first tag from its profile using linear discriminant analysis (LDA).

The model consists of each tag's mean profile and frequency plus a shared covariance matrix, so
fitting takes a single aggregation regardless of the number of tags.
"""

import logging
import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    get,
    greatest,
    least,
    lit,
    pandas_udf,
    percentile_approx,
    pmod,
    struct,
    when,
    xxhash64,
)

from cataloom.functions.attributes import CORE_COLUMNS
from cataloom.functions.general import hashed_fraction
from cataloom.functions.tags import distinct_tags
from cataloom.learning.moments import (
    N_FEATURES,
    linear_combination,
    mean_profile,
    precision_matrix,
    scatter_entries,
    symmetric_matrix,
)
from cataloom.operators.entities import core_profiles
from cataloom.sources.scratch import materialize, scratch_scope
from cataloom.sources.snapshots import Snapshot

MODEL = "tag_model"
PREDICTIONS = "tag_predictions"

# Approximate number of model rows (a few megabytes) shipped to the tasks at once.
_TAGS_PER_BLOCK = 50_000
_MAX_SCORES_PER_BATCH = 2_000_000
# Variance of integer rounding error, added to keep the covariance matrix invertible.
_ROUNDING_VARIANCE = 1 / 12

log = logging.getLogger(__name__)


def predict_first_tag(
    entity: DataFrame, attrs: DataFrame, out_dir: str, test_percent: int = 20
) -> DataFrame:
    """Return `id, actual, split, predicted` for each entity with a profile, tagged or not.

    The train/test split is based on a hash of the id. The model, predictions and test accuracy
    are published to `out_dir`.
    """
    spark = entity.sparkSession
    labels = entity.select("id", get(distinct_tags(col("tags")), 0).alias("actual"))
    split = (
        when(col("actual").isNull(), "unlabelled")
        .when(hashed_fraction(col("id")) < test_percent / 100, "test")
        .otherwise("train")
    )
    with scratch_scope(spark):
        examples = materialize(core_profiles(labels, attrs).withColumn("split", split))
        model = materialize(fit_tag_model(examples.where("split = 'train'")))
        predictions = predict_tags(examples, model).select(
            "id", "actual", "split", "predicted"
        )
        snapshot = Snapshot.open(spark, out_dir).publish(
            {MODEL: model, PREDICTIONS: predictions}
        )
    correct = (col("predicted") == col("actual")).cast("double")
    test_rows = snapshot.read(PREDICTIONS).where("split = 'test'")
    n_test, accuracy = test_rows.agg(count("*"), avg(correct)).first()
    log.info("first tag accuracy on %d test rows: %s", n_test, accuracy)
    return snapshot.publish({}, n_test=n_test, test_accuracy=accuracy).read(PREDICTIONS)


def fit_tag_model(train: DataFrame) -> DataFrame:
    """Fit an LDA model on profiles labelled by `actual` and return `tag, n, weights, bias`.

    The model predicts the tag with the highest linear score.
    """
    tag_stats = materialize(
        _clip_outliers(train)
        .groupBy("actual")
        .agg(count("*"), mean_profile(), scatter_entries())
        .toDF("tag", "n", "mean", "scatter")
    )
    indices = range(N_FEATURES * (N_FEATURES + 1) // 2)
    pooled = tag_stats.agg(
        *(F.sum(col("scatter")[i]) / F.sum("n") for i in indices)
    ).fillna(0)
    covariance = symmetric_matrix(pooled.first()) + _ROUNDING_VARIANCE * np.eye(
        N_FEATURES
    )
    mean = [col("mean")[i] for i in range(N_FEATURES)]
    weights = array(
        *(linear_combination(row, mean) for row in precision_matrix(covariance))
    )
    bias = F.log("n") - sum(col("weights")[i] * mean[i] for i in range(N_FEATURES)) / 2
    return tag_stats.withColumn("weights", weights).select(
        "tag", "n", "weights", bias.alias("bias")
    )


def predict_tags(profiles: DataFrame, model: DataFrame) -> DataFrame:
    """Add a `predicted` column using a fitted or saved model; null only if the model is empty.

    A model too large to ship to the tasks at once is applied one block of tags at a time.
    """
    n_blocks = math.ceil(model.count() / _TAGS_PER_BLOCK)
    scored = profiles.withColumn(
        "best", lit(None).cast("struct<score: double, tag: string>")
    )
    for block_id in range(n_blocks):
        block = model.where(pmod(xxhash64("tag"), lit(n_blocks)) == block_id).toArrow()
        if len(block):
            prev = materialize(scored) if block_id else scored
            scored = prev.withColumn(
                "best", greatest("best", _best_tag(block.sort_by("tag")))
            )
    return scored.withColumn("predicted", col("best.tag")).drop("best")


def _best_tag(block: pa.Table) -> Column:
    tags = block["tag"].to_numpy()
    bias = block["bias"].to_numpy()
    weights = np.stack(block["weights"].to_numpy())

    @pandas_udf("score double, tag string")
    def predict_batch(profiles: pd.DataFrame) -> pd.DataFrame:
        n_chunks = 1 + len(profiles) * len(tags) // _MAX_SCORES_PER_BATCH
        results = []
        for chunk in np.array_split(profiles.to_numpy(float), n_chunks):
            # Unlike BLAS, einsum sums in a fixed order, so equal profiles break ties the same way.
            scores = np.einsum("pw,tw->pt", chunk, weights) + bias
            results.append(
                pd.DataFrame({"score": scores.max(1), "tag": tags[scores.argmax(1)]})
            )
        return pd.concat(results, ignore_index=True)

    return predict_batch(struct(*CORE_COLUMNS))


def _clip_outliers(train: DataFrame) -> DataFrame:
    """Clip extreme outliers, since a single one could dominate its column's variance."""
    ranges = train.agg(
        *(percentile_approx(column, [0.01, 0.99]) for column in CORE_COLUMNS)
    )
    clipped = {}
    for column, percentiles in zip(CORE_COLUMNS, ranges.first(), strict=True):
        low, high = map(float, percentiles or (0, 0))
        margin = 3 * (high - low)
        clipped[column] = least(greatest(column, lit(low - margin)), lit(high + margin))
    return train.withColumns(clipped)
