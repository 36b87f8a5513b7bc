"""Approximate aggregations using mergeable sketches whose size does not grow with the data."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    arrays_zip,
    coalesce,
    col,
    count,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    spark_partition_id,
    transform,
    try_element_at,
    when,
)

from cataloom.operators.entities import per_single_tag, total_per_entity
from cataloom.sources.scratch import materialize
from cataloom.sources.snapshots import publish_table

TAG_SKETCHES = "tag_sketches"

# 2**14 registers give distinct counts a standard error of 0.8%.
_HLL_LOG_REGISTERS = 14
# KLL sketches of this size have a rank error within 0.1%, and are exact for fewer values than this.
_KLL_SIZE = 4096
# Each tag's totals are summarized by 2**7 - 1 quantiles, giving percentile ranks to within 0.4%.
_GRID_BITS = 7
# Per-task URL sketches are merged in this many buckets to avoid a single-task bottleneck.
_MERGE_BUCKETS = 64


def sketch_entities_per_tag(load_records: DataFrame, out_dir: str) -> DataFrame:
    """Publish a HyperLogLog sketch of the entity ids per tag and load, as `tag, load_id, ids`."""
    id_sketch = hll_sketch_agg("id", _HLL_LOG_REGISTERS).alias("ids")
    sketches = per_single_tag(load_records).groupBy("tag", "load_id").agg(id_sketch)
    return publish_table(sketches, out_dir, TAG_SKETCHES)


def estimate_entities(sketches: DataFrame, keys: Sequence[str] = ("tag",)) -> DataFrame:
    """Estimate distinct entities per key from any subset of sketches, such as a week's loads."""
    estimate = hll_sketch_estimate(hll_union_agg("ids"))
    return sketches.groupBy(*keys).agg(estimate.alias("n_entities"))


def approx_attribute_quantiles(
    attrs: DataFrame, percentiles: Sequence[int] = (1, 25, 50, 75, 90, 99)
) -> DataFrame:
    """Return `attr, pct, n, value` with an observed value near each percentile, per attribute."""
    sketch = kll_sketch_agg_bigint("value", _KLL_SIZE)
    quantiles = kll_sketch_get_quantile_bigint(
        sketch, lit([pct / 100 for pct in percentiles])
    )
    return (
        attrs.filter("value IS NOT NULL")
        .groupBy("attr")
        .agg(count("*").alias("n"), quantiles.alias("value"))
        .withColumn("pct", lit(list(percentiles)))
        .select("attr", "n", inline(arrays_zip("pct", "value")))
        .select("attr", "pct", "n", "value")
    )


def approx_standing_in_tag(entity: DataFrame, attrs: DataFrame) -> DataFrame:
    """Estimate, per entity and tag, the fraction of that tag's entities with a higher total.

    Returns `tag, id, total, share_above`. To avoid a sort, each tag's totals are summarized by
    evenly spaced quantiles, and each entity is ranked against them by binary search.
    """
    totals = total_per_entity(entity.select("id", "tags"), attrs).dropna(subset="total")
    tagged_totals = materialize(per_single_tag(totals))
    # The sketch is non-deterministic. Materialize the quantiles so retried tasks stay consistent.
    ranked = tagged_totals.join(
        materialize(_quantiles_per_tag(tagged_totals)), "tag"
    ).withColumn("passed", lit(0))
    for bit in reversed(range(_GRID_BITS)):
        next_pos = col("passed") + 2**bit
        should_advance = try_element_at("marks", next_pos) <= col("total")
        ranked = ranked.withColumn(
            "passed", when(should_advance, next_pos).otherwise(col("passed"))
        )
    share_above = coalesce(get("shares_from", "passed"), lit(0.0))
    return ranked.select("tag", "id", "total", share_above.alias("share_above"))


def approx_hot_urls(responses: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return `url, n_rows` for every URL that accounts for at least `min_share` of the log.

    URLs below half that share are never returned. Uses frequent-items sketches in a single pass,
    without shuffling per-URL counts. The error of each estimate is less than `min_share / 5` of
    the total row count.
    """
    k = math.ceil(10 / min_share)
    top_k = expr(f"approx_top_k(url, {k}, {4 * k})")
    buckets = materialize(
        responses.withColumn("lane", spark_partition_id() % _MERGE_BUCKETS)
        .groupBy("lane")
        .agg(top_k.alias("top"), count("*").alias("n"))
    )
    return (
        buckets.select(inline("top"))
        .groupBy(col("item").alias("url"))
        .agg(F.sum("count").alias("n_rows"))
        .filter(col("n_rows") >= buckets.agg(F.sum("n")).scalar() * min_share * 0.75)
    )


def _quantiles_per_tag(tagged_totals: DataFrame) -> DataFrame:
    """Return each tag's distinct quantiles, ascending, and the share of totals at or above each."""
    n_quantiles = 2**_GRID_BITS - 1
    quantiles = kll_sketch_get_quantile_bigint(
        kll_sketch_agg_bigint("total", _KLL_SIZE),
        lit([(i + 0.5) / n_quantiles for i in range(n_quantiles)]),
    )
    shares_at_or_above = transform(
        "marks",
        lambda quantile: 1 - (array_position("quantiles", quantile) - 1) / n_quantiles,
    )
    return (
        tagged_totals.groupBy("tag")
        .agg(quantiles.alias("quantiles"))
        .withColumn("marks", array_distinct("quantiles"))
        .select("tag", "marks", shares_at_or_above.alias("shares_from"))
    )
