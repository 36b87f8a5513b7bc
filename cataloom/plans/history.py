"""Derive the catalogue's change history from a series of loads without replaying them.

The feed is first deduplicated to one *version* per id and load. A window partitioned by id then
holds at most one row per load, regardless of how many records the id has.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lag,
    lead,
    lit,
    map_entries,
    map_keys,
    map_zip_with,
    row_number,
    sequence,
    size,
    sort_array,
    stack,
    struct,
    when,
)

from cataloom.functions.attributes import attr_total
from cataloom.functions.general import array_sum
from cataloom.operators.entities import per_single_tag, total_per_entity
from cataloom.operators.ranking import rank_within
from cataloom.operators.records import (
    ATTR_KEY,
    stale_keys,
    unpivot_attrs,
    upsert_entities,
    latest_record_per_key,
)
from cataloom.operators.relational import count_by, count_distinct_by, latest_by
from cataloom.plans.sync import FULL
from cataloom.sources.scratch import materialize, materialize_all, scratch_scope
from cataloom.sources.snapshots import Partitioned, Snapshot, publish_table

CHANGE_FEED = "attr_changes"
HISTORY = "entity_history"

_VERSION_KEY = ["id", "load_id"]


def attr_change_feed(
    load_records: DataFrame, attrs: DataFrame, out_dir: str
) -> DataFrame:
    """Publish each load's attribute inserts, updates and deletes, partitioned by `load_id`.

    All loads are treated as incremental. Applying the changes in load order gives the synced table.
    """
    spark = attrs.sparkSession
    previous_attrs = lag("attrs").over(Window.partitionBy("id").orderBy("load_id"))
    old, new = col("old_value"), col("new_value")
    with scratch_scope(spark):
        versions = latest_record_per_key(load_records, _VERSION_KEY).select(
            *_VERSION_KEY, "attrs"
        )
        versions = materialize(versions.withColumn("previous", previous_attrs))
        pairs = _pair_with_stored(
            versions.filter("previous IS NULL"), attrs
        ).unionByName(
            _pair_with_previous(
                versions.filter(map_entries("previous") != map_entries("attrs"))
            )
        )
        change_type = (
            when(new.isNull(), "delete")
            .when(~col("existed"), "insert")
            .when(~old.eqNullSafe(new), "update")
        )
        feed = pairs.select("load_id", *ATTR_KEY, change_type.alias("change"), old, new)
        by_load = Partitioned(
            feed.dropna(subset="change").hint("rebalance", "load_id"), "load_id"
        )
        return (
            Snapshot.open(spark, out_dir)
            .publish({CHANGE_FEED: by_load})
            .read(CHANGE_FEED)
        )


def entity_history(load_records: DataFrame, out_dir: str) -> DataFrame:
    """Publish an SCD Type 2 history: one row per entity and load range with unchanged content."""
    id_window = Window.partitionBy("id").orderBy("load_id")
    content = struct("name", "tags", sort_array(map_entries("attrs")).alias("entries"))
    history = (
        latest_record_per_key(load_records, _VERSION_KEY)
        .select(*_VERSION_KEY, content.alias("content"))
        .withColumn(
            "unchanged", col("content").eqNullSafe(lag("content").over(id_window))
        )
        .filter("NOT unchanged")
        .select(
            "id",
            col("load_id").alias("from_load"),
            lead("load_id").over(id_window).alias("to_load"),
            "content.name",
            "content.tags",
            size("content.entries").cast("bigint").alias("n_attrs"),
            array_sum(col("content.entries.value")).alias("total"),
        )
    )
    return publish_table(history, out_dir, HISTORY)


def load_summary(
    load_runs: DataFrame, load_records: DataFrame, attrs: DataFrame
) -> DataFrame:
    """Summarize each load: records received, rows written, stale attributes deleted, id range."""
    loads = _build_load_schedule(load_runs)
    attr_names = map_keys("attrs")
    previous_names = lag(attr_names).over(
        Window.partitionBy("id", "epoch").orderBy("load_id")
    )
    versions = materialize(
        latest_record_per_key(load_records, _VERSION_KEY)
        .join(loads, "load_id")
        .select(
            *_VERSION_KEY,
            size("attrs").alias("n_attrs"),
            array_size(array_except(previous_names, attr_names)).alias("n_dropped"),
            # Only an id's first version, before any full load, is compared with the stored rows.
            when(previous_names.isNull() & (col("epoch") == 0), col("attrs")).alias(
                "attrs"
            ),
        )
    )
    write_stats = versions.groupBy("load_id").agg(
        count("*").alias("n_entities"),
        F.sum("n_attrs").alias("n_attrs"),
        F.sum("n_dropped").alias("n_dropped"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
    )
    stale_attrs = stale_keys(attrs, versions.filter("attrs IS NOT NULL"), "load_id")
    received_counts = count_distinct_by(
        load_records, ["load_id"], "record_id", "n_records"
    )
    count_cols = ["n_records", "n_entities", "n_attrs"]
    return (
        load_runs.join(received_counts, "load_id", "left")
        .join(write_stats, "load_id", "left")
        .join(count_by(stale_attrs, ["load_id"], "n_stale"), "load_id", "left")
        .fillna(0, [*count_cols, "n_dropped", "n_stale"])
        .withColumn("n_deleted", col("n_dropped") + col("n_stale"))
        .select("load_id", *count_cols, "n_deleted", "min_id", "max_id")
    )


def count_by_tag_per_load(
    load_runs: DataFrame, load_records: DataFrame, entity: DataFrame
) -> DataFrame:
    """Count the entities per individual tag after each load.

    Each version contributes +1 to its own tags and -1 to the previous version's tags. The counts
    are running totals of these deltas, so the catalogue is read once rather than once per load.
    """
    loads = _build_load_schedule(load_runs)
    versions = latest_by(load_records, _VERSION_KEY, ["record_id"]).join(
        loads, "load_id"
    )
    baseline = entity.select("id", "tags", lit(0).alias("epoch"), lit(0).alias("step"))
    previous_tags = lag("tags").over(Window.partitionBy("id", "epoch").orderBy("step"))
    deltas = (
        baseline.unionByName(versions.select(baseline.columns))
        .withColumn("replaced", previous_tags)
        .select("epoch", "step", stack(lit(2), "tags", lit(1), "replaced", lit(-1)))
        .toDF("epoch", "since", "tags", "change")
        .groupBy("epoch", "since", "tags")
        .agg(F.sum("change").alias("change"))
    )
    tag_window = Window.partitionBy("tag", "epoch").orderBy("since")
    running_counts = (
        per_single_tag(deltas)
        .groupBy("tag", "epoch", "since")
        .agg(F.sum("change").alias("change"))
        .withColumn("n_entities", F.sum("change").over(tag_window))
        .withColumn("until", lead("since").over(tag_window) - 1)
        .filter("n_entities > 0")
    )
    # Forward-fill each count until the tag's next change or the end of its epoch.
    steps = sequence("since", coalesce("until", "last_step"))
    return (
        running_counts.join(
            loads.groupBy("epoch").agg(F.max("step").alias("last_step")), "epoch"
        )
        .select("tag", "n_entities", explode(steps).alias("step"))
        .join(loads, "step")
        .select("load_id", "tag", "n_entities")
    )


def rank_movement(
    entity: DataFrame, attrs: DataFrame, load_records: DataFrame
) -> DataFrame:
    """Rank each entity within its tag combination before and after syncing the whole feed."""
    total = attr_total(col("attrs")).alias("total")
    old_totals, incoming_totals = materialize_all(
        total_per_entity(entity.select("id", "tags"), attrs),
        latest_record_per_key(load_records).select("id", "tags", total),
    )
    # A record without attributes still replaces its entity, which removes it from the ranking.
    new_totals = upsert_entities(
        old_totals.withColumn("ranked", lit(True)),
        incoming_totals.withColumn("ranked", col("total").isNotNull()),
    ).filter("ranked")

    def compute_ranks(totals: DataFrame, prefix: str) -> DataFrame:
        ranked = rank_within(totals, ["tags"], "total").select("id", "tags", "rank")
        return ranked.toDF("id", f"{prefix}_tags", f"{prefix}_rank")

    same_group = col("old_tags").eqNullSafe(col("new_tags"))
    return (
        compute_ranks(old_totals, "old")
        .join(compute_ranks(new_totals, "new"), "id", "full")
        .withColumn(
            "places_gained", when(same_group, col("old_rank") - col("new_rank"))
        )
    )


def _build_load_schedule(load_runs: DataFrame) -> DataFrame:
    """Assign each `load_id` a 1-based `step` and an `epoch` (the running count of full loads).

    No state carries over between epochs. The unpartitioned window holds only one row per load,
    regardless of data volume.
    """
    load_window = Window.orderBy("load_id")
    return load_runs.select(
        "load_id",
        row_number().over(load_window).alias("step"),
        count_if(col("mode") == FULL).over(load_window).alias("epoch"),
    )


def _pair_with_stored(first_versions: DataFrame, attrs: DataFrame) -> DataFrame:
    """Full outer join each id's first version to its stored rows on the attribute key."""
    first_loads = first_versions.select("load_id", col("id").alias("entity_id"))
    old = attrs.join(first_loads, "entity_id").withColumnRenamed("value", "old_value")
    new = unpivot_attrs(first_versions, "load_id").withColumnRenamed(
        "value", "new_value"
    )
    pairs = old.withColumn("existed", lit(True)).join(
        new, ["load_id", *ATTR_KEY], "full"
    )
    return pairs.fillna({"existed": False})


def _pair_with_previous(later_versions: DataFrame) -> DataFrame:
    """Pair each later version's attribute values with those of the previous version."""
    zipped_attrs = map_zip_with(
        "previous",
        "attrs",
        lambda _, old, new: struct(old.alias("old_value"), new.alias("new_value")),
    )
    pairs = unpivot_attrs(later_versions.withColumn("attrs", zipped_attrs), "load_id")
    existed = col("value.old_value").isNotNull().alias("existed")
    return pairs.select("load_id", *ATTR_KEY, "value.*", existed)
