"""Jobs that apply incoming records to the stored catalogue.

Each job takes a base `Snapshot` and returns the newly published one. Records have one row per id
and are read several times, so materialize them if they are expensive. Every job is idempotent.
"""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    size,
    struct,
    when,
)

from cataloom.operators import records as record_ops
from cataloom.operators.records import (
    ATTR_KEY,
    ENTITY_KEY,
    compare_attrs,
    project_entity_ids,
    project_entities,
    stale_keys,
    unpivot_attrs,
    latest_record_per_key,
)
from cataloom.operators.relational import disable_broadcast_if_large, union_all
from cataloom.schemas import ENTITY, ENTITY_ATTR
from cataloom.sources.scratch import materialize, scratch_scope
from cataloom.sources.snapshots import Change, Patch, Snapshot

INCREMENTAL = "incremental"
FULL = "full"

# Audit tables published with the catalogue: the latest job's metrics and per-key outcomes.
LOAD_REPORT = "load_report"
LOAD_OUTCOMES = "load_outcomes"


def compute_load_metrics(df: DataFrame, **aggregates: Column) -> DataFrame:
    """Compute named aggregates over `df` in one pass and return `figure, n` load report rows."""
    totals = df.agg(
        *(
            coalesce(agg, lit(0)).cast("bigint").alias(name)
            for name, agg in aggregates.items()
        )
    )
    return totals.unpivot([], list(aggregates), "figure", "n")


def build_record_patches(records: DataFrame) -> dict[str, Patch]:
    """Build patches that overwrite each incoming entity's name, tags and attributes.

    Attribute rows are replaced per entity, which upserts them and deletes stale keys in one step.
    A record without attributes therefore deletes all of its entity's attribute rows.
    """
    return {
        ENTITY: Patch(project_entities(records), ENTITY_KEY),
        ENTITY_ATTR: Patch(
            unpivot_attrs(records), ["entity_id"], scope=project_entity_ids(records)
        ),
    }


def build_load_changes(
    snapshot: Snapshot,
    records: DataFrame,
    mode: str,
    extra_metrics: Sequence[DataFrame] = (),
) -> dict[str, Change]:
    """Build the changes to both catalogue tables and the load report for a load in `mode`."""
    check_mode(mode)
    hinted_records = disable_broadcast_if_large(records)
    deleted = stale_keys(
        snapshot.read(ENTITY_ATTR, project_entity_ids(hinted_records)), hinted_records
    )
    tables: Mapping[str, Change] = build_record_patches(records)
    if mode == FULL:
        tables = {
            ENTITY: project_entities(records),
            ENTITY_ATTR: unpivot_attrs(records),
        }
        deleted = deleted.limit(0)
    metrics = [
        *extra_metrics,
        compute_load_metrics(records, **_write_count_aggregates()),
        compute_load_metrics(deleted, attrs_deleted=count("*")),
    ]
    return {**tables, LOAD_REPORT: union_all(metrics).coalesce(1)}


def check_mode(mode: str) -> None:
    """Raise `ValueError` for an unknown load mode so that the job fails fast."""
    if mode not in (INCREMENTAL, FULL):
        raise ValueError(f"mode must be {INCREMENTAL!r} or {FULL!r}, not {mode!r}")


def sync_incremental(snapshot: Snapshot, records: DataFrame) -> Snapshot:
    """Upsert the incoming entities and replace their attributes. Other entities are unchanged."""
    return snapshot.publish(build_load_changes(snapshot, records, INCREMENTAL))


def full_refresh(snapshot: Snapshot, records: DataFrame) -> Snapshot:
    """Overwrite both catalogue tables with `records`."""
    return snapshot.publish(build_load_changes(snapshot, records, FULL))


def sync_changed_only(
    snapshot: Snapshot,
    records: DataFrame,
    extra_tables: Mapping[str, Change] | None = None,
    **properties: Any,
) -> Snapshot:
    """Upsert records like `sync_incremental`, but skip unchanged ones.

    The outcomes table holds each record's `status` (new, changed or unchanged) and its counts of
    added, removed and updated attributes. `extra_tables` and `properties` are published in the
    same commit.
    """
    count_cols = ["n_added", "n_removed", "n_updated"]
    content = struct("name", "tags")
    records = disable_broadcast_if_large(records)
    entities = snapshot.read(ENTITY, records.select("id"))
    existing = entities.select("id", content.alias("before")).hint("merge")
    attr_diffs = compare_attrs(
        records, snapshot.read(ENTITY_ATTR, project_entity_ids(records))
    )
    is_unchanged = (col("before") == content) & (greatest(*count_cols) == 0)
    status = (
        when(col("before").isNull(), "new")
        .when(is_unchanged, "unchanged")
        .otherwise("changed")
    )
    with scratch_scope(records.sparkSession):
        classified = materialize(
            attr_diffs.join(existing, "id", "left")
            .withColumn("status", status)
            .drop("before")
        )
        changed = classified.filter("status <> 'unchanged'")
        report = compute_load_metrics(
            changed, **_write_count_aggregates(), attrs_deleted=F.sum("n_removed")
        )
        outcomes = classified.select("id", "status", *count_cols)
        tables = {
            **build_record_patches(changed),
            LOAD_REPORT: report,
            LOAD_OUTCOMES: outcomes,
        }
        return snapshot.publish({**tables, **(extra_tables or {})}, **properties)


def upsert_entities(snapshot: Snapshot, incoming: DataFrame) -> Snapshot:
    """Upsert entity rows by id and record each id's `action` in the outcomes table."""
    actions = _upsert_actions(
        snapshot.read(ENTITY, incoming.select("id")), incoming, ENTITY_KEY
    )
    return snapshot.publish(
        {ENTITY: Patch(incoming, ENTITY_KEY), LOAD_OUTCOMES: actions}
    )


def upsert_attrs(snapshot: Snapshot, incoming: DataFrame) -> Snapshot:
    """Upsert attribute rows by key and record each key's `action` in the outcomes table."""
    with scratch_scope(incoming.sparkSession):
        existing = materialize(
            snapshot.read(ENTITY_ATTR, _distinct_entity_ids(incoming))
        )
        patch = Patch(
            record_ops.upsert_attrs(existing, incoming),
            ["entity_id"],
            _distinct_entity_ids(incoming),
        )
        actions = _upsert_actions(existing, incoming, ATTR_KEY)
        return snapshot.publish({ENTITY_ATTR: patch, LOAD_OUTCOMES: actions})


def delete_attrs(snapshot: Snapshot, keys: DataFrame) -> Snapshot:
    """Delete the attribute rows matching `keys` and record the count in the load report."""
    with scratch_scope(keys.sparkSession):
        existing = materialize(snapshot.read(ENTITY_ATTR, _distinct_entity_ids(keys)))
        patch = Patch(
            record_ops.delete_attrs(existing, keys),
            ["entity_id"],
            _distinct_entity_ids(existing),
        )
        deleted = existing.join(record_ops.distinct_keys(keys), ATTR_KEY, "left_semi")
        report = compute_load_metrics(deleted, attrs_deleted=count("*"))
        return snapshot.publish({ENTITY_ATTR: patch, LOAD_REPORT: report})


def replay_loads(
    snapshot: Snapshot,
    load_runs: DataFrame,
    load_records: DataFrame,
    loads_per_commit: int = 10,
) -> Snapshot:
    """Apply pending loads in order, resuming after the snapshot's `last_load_id` property.

    Applying consecutive loads is equivalent to applying their latest record per id, so up to
    `loads_per_commit` loads are batched into one commit. Loads superseded by a later full load
    are not read.
    """
    while loads := _get_pending_loads(
        load_runs, snapshot.properties.get("last_load_id"), loads_per_commit
    ):
        load_ids = [load.load_id for load in loads]
        mode = FULL if loads[0].mode == FULL else INCREMENTAL
        with scratch_scope(load_runs.sparkSession):
            batch = load_records.filter(col("load_id").isin(load_ids))
            changes = build_load_changes(
                snapshot, materialize(latest_record_per_key(batch)), mode
            )
            snapshot = snapshot.publish(changes, last_load_id=load_ids[-1])
    return snapshot


def _get_pending_loads(
    load_runs: DataFrame, last_load_id: int | None, limit: int
) -> list:
    """Return the next pending loads, skipping superseded ones. Only the first can be a full load."""
    load_id = col("load_id")
    pending = (
        load_runs if last_load_id is None else load_runs.filter(load_id > last_load_id)
    )
    last_full_id = pending.filter(col("mode") == FULL).agg(F.max(load_id)).scalar()
    return (
        pending.filter(load_id >= coalesce(last_full_id, load_id))
        .orderBy(load_id)
        .take(limit)
    )


def _write_count_aggregates() -> dict[str, Column]:
    return {"entities_written": count("*"), "attrs_written": F.sum(size("attrs"))}


def _distinct_entity_ids(attrs: DataFrame) -> DataFrame:
    return attrs.select("entity_id").distinct()


def _upsert_actions(
    existing: DataFrame, incoming: DataFrame, key_cols: list[str]
) -> DataFrame:
    replaced = existing.select(*key_cols, lit("replaced").alias("action"))
    return (
        incoming.select(key_cols)
        .join(replaced, key_cols, "left")
        .fillna({"action": "inserted"})
    )
