"""Anomaly detection for incoming records, based on the distribution of stored attributes.

The same rules apply regardless of catalogue size. Estimates from small samples are shrunk towards
a broader prior.
"""

import itertools

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    lower,
    map_keys,
    percentile_approx,
    regexp_replace,
    size,
    sqrt,
    struct,
    when,
)

from cataloom.functions.attributes import CORE_ATTRS
from cataloom.learning.moments import (
    N_FEATURES,
    Moments,
    precision_matrix,
    compute_profile_moments,
)
from cataloom.operators.entities import core_profiles, join_attrs
from cataloom.operators.records import with_attr_map
from cataloom.operators.relational import lookup_join, drop_duplicate_rows
from cataloom.sources.scratch import materialize, materialize_all, scratch_scope
from cataloom.sources.snapshots import Snapshot
from cataloom.sources.tables import create_small_df

RANGES = "plausible_ranges"
PROFILE_MODEL = "plausible_profile"
VERDICTS = "record_verdicts"

# Weight of the pooled range, as a pseudo-count of values per attribute.
_POOLED_RANGE_WEIGHT = 10
# Weight of the high-variance, uncorrelated prior, as a pseudo-count of profiles.
_WIDE_PRIOR_WEIGHT = 2
# Margin added to each end of the 10th-90th percentile range, as a multiple of its width.
_MARGIN = 2.5


def flag_suspect_records(
    load_records: DataFrame,
    entity: DataFrame,
    attrs: DataFrame,
    out_dir: str,
    max_distance: float = 8.0,
    min_spelling_share: float = 0.2,
) -> DataFrame:
    """Validate incoming records against the stored catalogue, and publish the model and results.

    Returns `record_id, load_id, id, suspect, reason, attr, distance`, where `attr` is the offending
    attribute, if any, and `reason` is the first of these that applies:

    * 'out_of_range': a value is far outside the attribute's stored range, or has the wrong sign;
    * 'rare_spelling': this spelling accounts for less than `min_spelling_share` of the values
      stored under the same name, ignoring case and punctuation;
    * 'unknown_attr': no stored entity has a value for the attribute;
    * 'unlikely_profile': the available core values are a multivariate outlier. Their Mahalanobis
      `distance` from the stored profiles, in standard deviations, exceeds `max_distance`;
    * 'no_attrs': the record would delete all attributes of a stored entity;
    * 'lost_attr': the record would delete a core attribute of a stored entity.
    """
    spark = entity.sparkSession
    with scratch_scope(spark):
        deduplicated = drop_duplicate_rows(load_records, "record_id").drop(
            "received_at", "name", "tags"
        )
        stored_attrs = join_attrs(
            entity.select("id"), attrs.filter("value IS NOT NULL")
        )
        values, records = materialize_all(stored_attrs, with_attr_map(deduplicated))
        ranges = materialize(fit_ranges(values))
        in_range = lookup_join(attrs, ranges, ["attr"]).filter(~_is_out_of_range())
        moments = compute_profile_moments(core_profiles(entity, in_range))

        core_name = when(col("attr").isin(*CORE_ATTRS), col("attr"))
        stored_core_attrs = values.groupBy("id").agg(
            collect_set(core_name).alias("held")
        )
        missing_attr = array_min(array_except("held", map_keys("attrs")))
        violation = coalesce(
            "fault",
            _violation_when(col("distance") > max_distance, "unlikely_profile"),
            _violation_when((size("attrs") == 0) & col("held").isNotNull(), "no_attrs"),
            _violation_when(missing_attr.isNotNull(), "lost_attr", missing_attr),
        )
        results = (
            lookup_join(
                _with_profile_distance(records, moments),
                stored_core_attrs,
                ["id"],
                "left",
            )
            .join(
                _find_worst_violations(records, ranges, min_spelling_share),
                "record_id",
                "left",
            )
            .withColumns({"fault": violation, "suspect": violation.isNotNull()})
            .select("record_id", "load_id", "id", "suspect", "fault.*", "distance")
        )
        profile_model = create_small_df(
            spark,
            [(moments.n, moments.mean.tolist(), moments.covariance.tolist())],
            "n bigint, mean array<double>, covariance array<array<double>>",
        )
        tables = {RANGES: ranges, PROFILE_MODEL: profile_model, VERDICTS: results}
        return Snapshot.open(spark, out_dir).publish(tables).read(VERDICTS)


def fit_ranges(values: DataFrame) -> DataFrame:
    """Compute the value count `n`, plausible range `low, high` and `spelling_share` per `attr`.

    The 10th-90th percentile range is shrunk towards the pooled range of all attributes, then
    widened by a margin. The result crosses zero only if it did so before widening.
    """
    percentiles = percentile_approx(col("value").cast("double"), [0.1, 0.9])
    pooled = values.agg(percentiles).scalar()
    weight = col("n") / (col("n") + _POOLED_RANGE_WEIGHT)
    low, high = (
        weight * col("own")[i] + (1 - weight) * col("pooled")[i] for i in (0, 1)
    )
    margin = _MARGIN * greatest(high - low, F.abs(high) / 4)
    attr_stats = (
        values.groupBy("attr")
        .agg(count("*").alias("n"), percentiles.alias("own"))
        .withColumn("folded", regexp_replace(lower("attr"), r"[^\p{L}\p{N}]", ""))
    )
    name_counts = attr_stats.groupBy("folded").agg(F.sum("n").alias("n_any_spelling"))
    return (
        lookup_join(attr_stats.withColumn("pooled", pooled), name_counts, ["folded"])
        .withColumn("low", greatest(low - margin, when(low >= 0, 0.0)))
        .withColumn("high", least(high + margin, when(high < 0, 0.0)))
        .selectExpr("attr", "n", "low", "high", "n / n_any_spelling AS spelling_share")
    )


def _is_out_of_range() -> Column:
    return coalesce(~col("value").between(col("low"), col("high")), lit(False))


def _violation_when(
    condition: Column, reason: str, attr: Column | None = None
) -> Column:
    attr_col = lit(attr).cast("string").alias("attr")
    return when(condition, struct(lit(reason).alias("reason"), attr_col))


def _find_worst_violations(
    records: DataFrame, ranges: DataFrame, min_spelling_share: float
) -> DataFrame:
    """Return `record_id, fault` for records with an implausible attribute value or name."""
    entries = records.select("record_id", explode("attrs").alias("attr", "value"))
    violation = coalesce(
        _violation_when(_is_out_of_range(), "out_of_range", col("attr")),
        _violation_when(
            col("spelling_share") < min_spelling_share, "rare_spelling", col("attr")
        ),
        _violation_when(col("n").isNull(), "unknown_attr", col("attr")),
    )
    return (
        entries.join(ranges, "attr", "left")
        .filter(violation.isNotNull())
        .groupBy("record_id")
        .agg(F.min(violation).alias("fault"))
    )


def _with_profile_distance(records: DataFrame, moments: Moments) -> DataFrame:
    """Add the Mahalanobis `distance`, using the marginal covariance of each record's core values.

    The distance is null if the record has no core values or there are no stored profiles.
    """
    prior = np.diag(np.square(moments.mean / 2) + np.diag(moments.covariance) + 1)
    covariance = np.average(
        [moments.covariance, prior], 0, [moments.n, _WIDE_PRIOR_WEIGHT]
    )
    marginals = []
    for present in itertools.product([False, True], repeat=N_FEATURES):
        if moments.n and any(present):
            precision = np.zeros((N_FEATURES, N_FEATURES))
            block = np.ix_(present, present)
            precision[block] = precision_matrix(covariance[block])
            marginals.append((present, precision.ravel().tolist()))
    schema = "present array<boolean>, precision array<double>"
    precision_lookup = broadcast(
        create_small_df(records.sparkSession, marginals, schema)
    )

    features = [col("attrs")[attr] for attr in CORE_ATTRS]
    deviations = [
        coalesce(features[i] - float(moments.mean[i]), lit(0.0))
        for i in range(N_FEATURES)
    ]
    indices = enumerate(itertools.product(range(N_FEATURES), repeat=2))
    squared_distance = " + ".join(
        f"precision[{idx}] * offsets[{i}] * offsets[{j}]" for idx, (i, j) in indices
    )
    return (
        records.withColumn("present", array(*map(isnotnull, features)))
        .withColumn("offsets", array(*deviations))
        .join(precision_lookup, "present", "left")
        .select(*records.columns, sqrt(expr(squared_distance)).alias("distance"))
    )
