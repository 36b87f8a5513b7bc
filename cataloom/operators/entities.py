"""Transformations on the `entity(id, name, tags)` and `attrs(entity_id, attr, value)` tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, explode, posexplode, size, when

from cataloom.functions.attributes import (
    CORE_ATTRS,
    CORE_COLUMNS,
    FOCUS_ATTRS,
    focus_value,
    is_dominant,
)
from cataloom.functions.general import append_text
from cataloom.functions.tags import SEPARATOR, normalize_tag, distinct_tags, split_tags


def join_attrs(entity: DataFrame, attrs: DataFrame, how: str = "inner") -> DataFrame:
    """Join entities to any DataFrame keyed by `entity_id`, using an inner join by default."""
    return entity.join(attrs.withColumnRenamed("entity_id", "id"), "id", how)


def flatten_catalogue(entity: DataFrame, attrs: DataFrame) -> DataFrame:
    """Return one row per entity and attribute, or one row with null `attr` if the entity has none.

    Avoids a left join, where Spark could not split the skewed partition of an entity with very many
    attribute rows.
    """
    ids_with_attrs = attrs.select("entity_id").distinct()
    without_attrs = join_attrs(entity, ids_with_attrs, "left_anti")
    return join_attrs(entity, attrs).unionByName(
        without_attrs, allowMissingColumns=True
    )


def explode_tags(df: DataFrame, sep: str = SEPARATOR) -> DataFrame:
    """Explode `tags` into one normalised `tag` per row, keeping duplicate and empty tags."""
    exploded = df.withColumn("tag", explode(split_tags(col("tags"), sep))).drop("tags")
    return exploded.withColumn("tag", normalize_tag(col("tag")))


def drop_empty_tags(tag_rows: DataFrame) -> DataFrame:
    """Drop the rows whose `tag` is null or empty."""
    return tag_rows.filter(col("tag") != "")


def per_single_tag(df: DataFrame, sep: str = SEPARATOR) -> DataFrame:
    """Explode `tags` into one row per distinct `tag`."""
    return df.withColumn("tag", explode(distinct_tags(col("tags"), sep))).drop("tags")


def split_tags_recursive(entity: DataFrame, sep: str = SEPARATOR) -> DataFrame:
    """Return `id, step, tag, rest` for each step of a recursive head/tail split of `tags`.

    The remainder after step n is the elements from n + 1 on, so one split yields every step. A
    recursive query would need a pass per step and is subject to Spark's depth and row limits.
    """
    pieces = col("pieces")
    terminated_tags = append_text(col("tags"), sep)
    return (
        entity.select("id", split_tags(terminated_tags, sep).alias("pieces"))
        .select(
            "*", posexplode(F.slice(pieces, 1, size(pieces) - 1)).alias("pos", "piece")
        )
        .select(
            "id",
            (col("pos") + 1).alias("step"),
            normalize_tag(col("piece")).alias("tag"),
            array_join(F.slice(pieces, col("pos") + 2, size(pieces)), sep).alias(
                "rest"
            ),
        )
    )


def total_per_entity(entity: DataFrame, attrs: DataFrame) -> DataFrame:
    """Return entities that have attribute rows, with the `total` of their non-null values."""
    return join_attrs(
        entity, attrs.groupBy("entity_id").agg(F.sum("value").alias("total"))
    )


def aggregate_focus_stats(
    attrs: DataFrame, focus: Sequence[str] = FOCUS_ATTRS
) -> DataFrame:
    """Compute `total`, `top_value` and `top_focus_value` per entity in a single pass.

    `top_focus_value` is the maximum value, treating every attribute outside `focus` as 0.
    """
    return attrs.groupBy("entity_id").agg(
        F.sum("value").alias("total"),
        F.max("value").alias("top_value"),
        F.max(focus_value(col("attr"), col("value"), focus)).alias("top_focus_value"),
    )


def score_entities(
    entity: DataFrame, attrs: DataFrame, focus: Sequence[str] = FOCUS_ATTRS
) -> DataFrame:
    """Return entities that have attribute rows, with their `total` and a `dominant` flag."""
    dominant = is_dominant(col("top_value"), col("top_focus_value")).alias("dominant")
    return join_attrs(
        entity,
        aggregate_focus_stats(attrs, focus).select("entity_id", "total", dominant),
    )


def filter_dominant(scored: DataFrame) -> DataFrame:
    """Keep the entities that `score_entities` flagged as dominant."""
    return scored.filter("dominant").drop("dominant")


def core_value_columns() -> list[Column]:
    """Build aggregate expressions that pivot an entity's core attributes into one column each."""
    return [
        F.max(when(col("attr") == attr, col("value"))).alias(column)
        for attr, column in zip(CORE_ATTRS, CORE_COLUMNS, strict=True)
    ]


def core_values(entity: DataFrame, attrs: DataFrame) -> DataFrame:
    """Return entities that have any core attribute row, with one column per core attribute."""
    core_rows = attrs.filter(col("attr").isin(*CORE_ATTRS))
    return join_attrs(entity, core_rows.groupBy("entity_id").agg(*core_value_columns()))


def core_profiles(entity: DataFrame, attrs: DataFrame) -> DataFrame:
    """Return `core_values` for entities with a *profile*: a value for every core attribute."""
    return core_values(entity, attrs).dropna(subset=CORE_COLUMNS)
