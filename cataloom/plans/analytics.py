"""Analytical queries over the stored catalogue: rankings, distributions and tag co-occurrence."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    avg,
    bitwise_not,
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    stddev_samp,
    struct,
    when,
)

from cataloom.functions.attributes import CORE_ATTRS, CORE_COLUMNS, FOCUS_ATTRS
from cataloom.functions.tags import distinct_tags
from cataloom.operators.entities import (
    core_profiles,
    core_value_columns,
    join_attrs,
    per_single_tag,
    score_entities,
    total_per_entity,
)
from cataloom.operators.neighbors import nearest_neighbors
from cataloom.operators.ranking import quantiles_within, rank_within, top_ranked
from cataloom.operators.relational import count_by, global_max, lookup_join
from cataloom.operators.skyline import skyline
from cataloom.sources.scratch import materialize


def entity_profiles(entity: DataFrame, attrs: DataFrame) -> DataFrame:
    """Return one wide row per entity: its core values, `n_other` count, `total` and `top_attr`.

    Aggregating strings requires a sort-based aggregate, so only non-core attributes go through
    one. Core attributes are compared for `top_attr` after they are pivoted into columns.
    """

    def build_sort_key(attr: Column, value: Column) -> Column:
        # Bitwise negation reverses the order of 64-bit integers without overflowing.
        sort_key = struct(bitwise_not(value).alias("negated"), attr.alias("attr"))
        return when(value.isNotNull(), sort_key)

    is_non_core = ~col("attr").isin(*CORE_ATTRS)
    wide_df = attrs.groupBy("entity_id").agg(
        *core_value_columns(),
        count_if(is_non_core).alias("n_other"),
        F.sum("value").alias("total")
    )
    top_non_core = F.min(build_sort_key(col("attr"), col("value"))).alias("top_other")
    non_core_df = attrs.filter(is_non_core).groupBy("entity_id").agg(top_non_core)
    core_sort_keys = map(build_sort_key, map(lit, CORE_ATTRS), map(col, CORE_COLUMNS))
    return (
        join_attrs(entity, wide_df.join(non_core_df, "entity_id", "left"), "left")
        .fillna({"n_other": 0})
        .withColumn("top_attr", least("top_other", *core_sort_keys)["attr"])
        .drop("top_other")
    )


def tag_attribute_summary(entity: DataFrame, attrs: DataFrame) -> DataFrame:
    """Compute each attribute's count, min, max, mean and stddev per tag and overall (null tag)."""
    groups = array_append(distinct_tags(col("tags")), lit(None).cast("string"))
    return (
        join_attrs(
            entity.select("id", groups.alias("groups")),
            attrs.filter("value IS NOT NULL"),
        )
        .withColumn("tag", explode("groups"))
        .groupBy("tag", "attr")
        .agg(
            count("*").alias("n"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            avg("value").alias("mean"),
            stddev_samp("value").alias("stddev"),
        )
    )


def total_quartiles_by_combination(entity: DataFrame, attrs: DataFrame) -> DataFrame:
    """Compute the exact quartiles of the attribute total for each tag combination."""
    quartiles = {"q1": 0.25, "median": 0.5, "q3": 0.75}
    quartiles_df = quantiles_within(
        total_per_entity(entity, attrs), ["tags"], "total", quartiles
    )
    return quartiles_df.withColumnRenamed("n", "n_entities")


def rank_overall(entity: DataFrame, attrs: DataFrame) -> DataFrame:
    """Rank every entity by attribute total across the whole catalogue."""
    return rank_within(
        total_per_entity(entity.select("id", "name"), attrs), [], "total"
    )


def top_entities_per_tag(
    entity: DataFrame, attrs: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the top `limit` entities by attribute total for each tag, including ties."""
    totals = total_per_entity(entity, attrs).dropna(subset="total")
    candidates = per_single_tag(totals).select("tag", "id", "name", "total")
    return top_ranked(candidates, ["tag"], "total", limit)


def attribute_leaders(entity: DataFrame, attrs: DataFrame) -> DataFrame:
    """Return all entities that have the maximum value of each attribute, ignoring orphan rows."""
    matched_attrs = join_attrs(entity.select("id"), attrs)
    maxima = materialize(
        matched_attrs.groupBy("attr").agg(F.max("value").alias("value")).dropna()
    )
    flagged = maxima.withColumn(
        "is_overall_max", col("value") == global_max(maxima, "value").scalar()
    )
    leaders = join_attrs(entity, attrs.join(flagged, ["attr", "value"]))
    return leaders.select("attr", "id", "name", "tags", "value", "is_overall_max")


def dominant_share_by_tag(
    entity: DataFrame, attrs: DataFrame, focus: Sequence[str] = FOCUS_ATTRS
) -> DataFrame:
    """Count each tag's entities with attributes, and the number and share that are dominant."""
    combination_counts = count_by(
        score_entities(entity, attrs, focus), ["tags", "dominant"]
    )
    tag_counts = (
        per_single_tag(combination_counts)
        .groupBy("tag")
        .agg(
            F.sum("n").alias("n_entities"),
            F.sum(when(col("dominant"), col("n")).otherwise(0)).alias("n_dominant"),
        )
    )
    return mark_top(
        tag_counts.withColumn("share", col("n_dominant") / col("n_entities"))
    )


def mark_top(counts: DataFrame) -> DataFrame:
    """Add `is_top`, which is true where `n_dominant` is positive and equals the global maximum."""
    max_count = global_max(counts, "n_dominant").scalar()
    return counts.withColumn(
        "is_top", (col("n_dominant") > 0) & (col("n_dominant") == max_count)
    )


def tag_pairs(entity: DataFrame) -> DataFrame:
    """Compute the co-occurrence count and `lift` of each pair of tags.

    Entities are first aggregated by distinct tag set, so pair generation scales with the tag
    vocabulary rather than the catalogue. The shuffle between the two explodes spreads a very large
    tag set across tasks.
    """
    tag_set = col("tag_set")
    tag_sets = materialize(
        count_by(entity, ["tags"])
        .groupBy(sort_array(distinct_tags(col("tags"))).alias("tag_set"))
        .agg(F.sum("n").alias("n"))
    ).filter(size(tag_set) > 0)
    exploded = tag_sets.select("*", posexplode(tag_set).alias("pos", "tag_a"))
    pair_counts = (
        exploded.groupBy(
            "tag_a", F.slice(tag_set, col("pos") + 2, size(tag_set)).alias("later")
        )
        .agg(F.sum("n").alias("n"))
        .withColumn("tag_b", explode("later"))
        .groupBy("tag_a", "tag_b")
        .agg(F.sum("n").alias("n_entities"))
    )
    tag_counts = exploded.groupBy("tag_a").agg(F.sum("n").cast("double"))
    n_tagged = tag_sets.agg(F.sum("n").cast("double")).scalar()
    pairs = lookup_join(pair_counts, tag_counts.toDF("tag_a", "n_a"), ["tag_a"])
    pairs = lookup_join(pairs, tag_counts.toDF("tag_b", "n_b"), ["tag_b"])
    lift = col("n_entities") * n_tagged / (col("n_a") * col("n_b"))
    return pairs.select("tag_a", "tag_b", "n_entities", lift.alias("lift"))


def pareto_front_by_tag(entity: DataFrame, attrs: DataFrame) -> DataFrame:
    """Return the entities on each tag's Pareto front, maximizing all core values."""
    profiles = per_single_tag(core_profiles(entity.select("id", "tags"), attrs))
    core_total = sum(col(column) for column in CORE_COLUMNS)
    front = skyline(profiles, "tag", CORE_COLUMNS)
    return front.select("tag", "id", core_total.alias("core_total"))


def similar_entities(entity: DataFrame, attrs: DataFrame, k: int = 5) -> DataFrame:
    """Find each entity's `k` nearest neighbours by unscaled core values.

    The result has the columns `id, place, neighbor_id, distance`.
    """
    return nearest_neighbors(core_profiles(entity, attrs), CORE_COLUMNS, k)
