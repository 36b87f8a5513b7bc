"""Transform incoming records (`id, name, tags, attrs`) and apply them to the stored tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, explode, size

from cataloom.functions.attributes import build_attr_map
from cataloom.operators.relational import latest_by, lookup_join, semi_join, upsert

ENTITY_KEY = ["id"]
ATTR_KEY = ["entity_id", "attr"]
FEED_ORDER = ["load_id", "record_id"]


def latest_record_per_key(
    load_records: DataFrame, keys: Sequence[str] = ("id",)
) -> DataFrame:
    """Return the last record of the latest load for each key, with `attrs` as a map.

    The latest record is kept in full rather than merged with earlier ones, so the result does not
    depend on how the feed is batched. Also supports streaming DataFrames.
    """
    feed = load_records.select("id", *FEED_ORDER, "name", "tags", "attrs")
    return with_attr_map(latest_by(feed, keys, FEED_ORDER).drop("record_id"))


def with_attr_map(load_records: DataFrame) -> DataFrame:
    """Convert `attrs` from an array of entries to an attribute map."""
    return load_records.withColumn(
        "attrs", build_attr_map(col("attrs.attr"), col("attrs.value"))
    )


def project_entities(records: DataFrame) -> DataFrame:
    """Select the entity columns of each record."""
    return records.select("id", "name", "tags")


def project_entity_ids(records: DataFrame) -> DataFrame:
    """Select each record's `id` as `entity_id`, the attribute table's foreign key."""
    return records.select(col("id").alias("entity_id"))


def unpivot_attrs(records: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode each record into one row per attribute, passing through `extra_cols`."""
    return records.select(
        *extra_cols,
        col("id").alias("entity_id"),
        explode("attrs").alias("attr", "value")
    )


def upsert_entities(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert entities by id, replacing matched rows in full and keeping the rest."""
    return upsert(current, incoming, ENTITY_KEY)


def upsert_attrs(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert attribute rows by their composite key, keeping unmatched rows."""
    return upsert(current, incoming, ATTR_KEY)


def delete_attrs(current: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop the attribute rows whose key is in `keys`. A key containing a null matches nothing."""
    return current.join(distinct_keys(keys), ATTR_KEY, "left_anti")


def distinct_keys(attrs: DataFrame) -> DataFrame:
    """Return the distinct `entity_id, attr` pairs."""
    return attrs.select(ATTR_KEY).distinct()


def existing_keys(attrs: DataFrame, records: DataFrame) -> DataFrame:
    """Return the stored attribute keys of the entities that `records` will replace."""
    return semi_join(attrs.select(ATTR_KEY), project_entity_ids(records))


def stale_keys(attrs: DataFrame, records: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the stored keys missing from their entity's record, with the record's `extra_cols`.

    Requires one record per id. A record without attributes makes all its stored keys stale.
    """
    entities = records.select(*extra_cols, col("id").alias("entity_id"))
    stored = lookup_join(attrs, entities, ["entity_id"])
    # Force a sort-merge join: the planner ignores the explode's fan-out and would broadcast it.
    incoming = unpivot_attrs(records).hint("merge")
    return stored.join(incoming, ATTR_KEY, "left_anti").select(*extra_cols, *ATTR_KEY)


def compare_attrs(records: DataFrame, attrs: DataFrame) -> DataFrame:
    """Add counts of the stored attribute rows each record would add, remove and update.

    The columns are `n_added`, `n_removed` and `n_updated`. A stored null differs from any value.
    """
    incoming = unpivot_attrs(records).withColumnRenamed("value", "incoming")
    is_updated = col("incoming").isNotNull() & ~col("incoming").eqNullSafe(col("value"))
    change_counts = (
        lookup_join(attrs, project_entity_ids(records), ["entity_id"], "left_semi")
        .join(incoming.hint("merge"), ATTR_KEY, "left")
        .groupBy(col("entity_id").alias("id"))
        .agg(
            count("incoming").alias("n_shared"),
            count_if(col("incoming").isNull()).alias("n_removed"),
            count_if(is_updated).alias("n_updated"),
        )
    )
    return (
        records.join(change_counts, "id", "left")
        .fillna(0, ["n_shared", "n_removed", "n_updated"])
        .withColumn("n_added", size("attrs") - col("n_shared"))
        .drop("n_shared")
    )
