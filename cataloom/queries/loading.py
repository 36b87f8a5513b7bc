"""Queries that run loads against a working copy of the catalogue or preview their effects."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros

from cataloom.operators import records
from cataloom.operators.documents import latest_per_url
from cataloom.operators.relational import count_by, lookup_join
from cataloom.plans import analytics, fetching, history, reports, sync, updates
from cataloom.plans import ingest as ingestion
from cataloom.schemas import ENTITY, ENTITY_ATTR
from cataloom.sources import catalogue
from cataloom.sources.catalogue import catalogue_rows
from cataloom.sources.scratch import materialize, new_folder
from cataloom.sources.snapshots import Snapshot
from cataloom.sources.tables import read_catalogue, read_crawl, read_table
from cataloom.sources.transports import ReplayTransport
from cataloom.streaming.runner import read_stream

# Simulated start time for the `refresh_crawl` replay.
REFRESH_START = datetime(2025, 3, 10, tzinfo=UTC)


def create_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a catalogue from the stored tables, reopen it and return its rows."""
    root = _create_working_copy(spark, data_dir).root
    return catalogue_rows(catalogue.create_tables(spark, root))


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the attribute table back from a published catalogue."""
    return catalogue.scan_table(
        spark, _create_working_copy(spark, data_dir).root, ENTITY_ATTR
    )


def ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an incremental ingest and report row counts: found per hop, written and deleted."""
    return _run_ingest(spark, data_dir, sync.INCREMENTAL).read(sync.LOAD_REPORT)


def ingest_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the crawled documents incrementally and return the updated catalogue."""
    return catalogue_rows(_run_ingest(spark, data_dir, sync.INCREMENTAL))


def ingest_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully rebuild the catalogue from the crawled documents and return its rows."""
    return catalogue_rows(_run_ingest(spark, data_dir, sync.FULL))


def ingest_skipped_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the URLs skipped at any hop of an incremental ingest, with the skip reason."""
    return _run_ingest(spark, data_dir, sync.INCREMENTAL).read(ingestion.SKIPPED_URLS)


def ingest_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the log in two batches split at its time midpoint; return the second's changes."""
    sites, responses = read_crawl(spark, data_dir)
    root = _create_working_copy(spark, data_dir).root
    input_dir = new_folder(spark, "inbox")
    fetched_us = unix_micros("fetched_at")
    is_first_half = (
        2 * fetched_us < responses.agg(F.min(fetched_us) + F.max(fetched_us)).scalar()
    )
    for batch_filter in (is_first_half, ~is_first_half):
        responses.filter(batch_filter).write.mode("append").parquet(input_dir)
        updated = updates.ingest_changes(
            sites, read_stream(spark, input_dir, "responses"), root
        )
    return updated.read(sync.LOAD_OUTCOMES).filter("status <> 'unchanged'")


def refresh_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay a crawl refresh at `REFRESH_START` using later responses and return the URLs due."""
    sites, responses = read_crawl(spark, data_dir)
    prior_responses = responses.filter(col("fetched_at") < lit(REFRESH_START))
    refreshed = fetching.refresh_crawl(
        sites,
        ReplayTransport(materialize(latest_per_url(responses))),
        crawl_dir=fetching.open_log(
            spark, new_folder(spark, "crawl"), prior_responses
        ).root,
        root=_create_working_copy(spark, data_dir).root,
        started_at=REFRESH_START,
    )
    return refreshed.read(fetching.REFRESHED_URLS)


def retire_vanished_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete entities removed from the source and return the outcome for each stored entity."""
    snapshot = _create_working_copy(spark, data_dir)
    responses = read_table(spark, data_dir, "responses")
    return updates.retire_vanished_entities(snapshot, responses).read(
        sync.LOAD_OUTCOMES
    )


def ingest_all_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill every collection into new tables, and summarise the load per collection."""
    snapshot = ingestion.backfill(
        *read_crawl(spark, data_dir), new_folder(spark, "catalogue")
    )
    return snapshot.read(ingestion.COLLECTION_SUMMARY)


def ingest_then_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest, run the reports and return total and dominant entity counts per tag combination."""
    root = _run_ingest(spark, data_dir, sync.INCREMENTAL).root
    out_dir = new_folder(spark, "reports")
    reports.report_on_catalogue(spark, root, out_dir)
    snapshot = Snapshot.open(spark, out_dir)
    dominant = snapshot.read("classify_dominant").filter(
        col("label") == reports.DOMINANCE_LABELS[0]
    )
    counts = snapshot.read("count_by_combination")
    counts = lookup_join(
        counts, count_by(dominant, ["tags"], "n_dominant"), ["tags"], "left"
    )
    return analytics.mark_top(counts.fillna({"n_dominant": 0}))


def sync_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all incoming records into the catalogue and return its rows."""
    snapshot = _create_working_copy(spark, data_dir)
    return catalogue_rows(
        sync.sync_incremental(snapshot, _read_incoming_records(spark, data_dir))
    )


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the catalogue with the incoming records and return its rows."""
    snapshot = _create_working_copy(spark, data_dir)
    return catalogue_rows(
        sync.full_refresh(snapshot, _read_incoming_records(spark, data_dir))
    )


def sync_changed_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync only new and changed entities, and report the changes for each incoming entity."""
    snapshot = _create_working_copy(spark, data_dir)
    return sync.sync_changed_only(
        snapshot, _read_incoming_records(spark, data_dir)
    ).read(sync.LOAD_OUTCOMES)


def replay_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay every load in its recorded mode and return the resulting catalogue."""
    snapshot = _create_working_copy(spark, data_dir)
    return catalogue_rows(
        sync.replay_loads(snapshot, *_read_load_tables(spark, data_dir))
    )


def upsert_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming entities and return the entity table with each row's action."""
    incoming = records.project_entities(_read_incoming_records(spark, data_dir))
    snapshot = sync.upsert_entities(
        _create_working_copy(spark, data_dir, ENTITY), incoming
    )
    return _with_actions(snapshot, ENTITY, records.ENTITY_KEY)


def upsert_attrs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming attributes and return the attribute table with each row's action."""
    incoming = records.unpivot_attrs(_read_incoming_records(spark, data_dir))
    snapshot = sync.upsert_attrs(
        _create_working_copy(spark, data_dir, ENTITY_ATTR), incoming
    )
    return _with_actions(snapshot, ENTITY_ATTR, records.ATTR_KEY)


def delete_attrs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the keys listed in `attr_deletes` and return the remaining attribute rows."""
    keys = read_table(spark, data_dir, "attr_deletes")
    return sync.delete_attrs(
        _create_working_copy(spark, data_dir, ENTITY_ATTR), keys
    ).read(ENTITY_ATTR)


def stale_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored attribute keys that an incremental sync would delete."""
    return records.stale_keys(
        read_table(spark, data_dir, ENTITY_ATTR),
        _read_incoming_records(spark, data_dir),
    )


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the rows written, rows deleted and ID range of each load."""
    attrs = read_table(spark, data_dir, ENTITY_ATTR)
    return history.load_summary(*_read_load_tables(spark, data_dir), attrs)


def attr_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attribute inserts, updates and deletes produced by each load."""
    return history.attr_change_feed(
        read_table(spark, data_dir, "load_records"),
        read_table(spark, data_dir, ENTITY_ATTR),
        new_folder(spark, "changes"),
    )


def entity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entity version with the range of loads for which it was valid."""
    load_records = read_table(spark, data_dir, "load_records")
    return history.entity_history(load_records, new_folder(spark, "history"))


def count_by_tag_per_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count entities per tag after each load."""
    entity = read_table(spark, data_dir, ENTITY)
    return history.count_by_tag_per_load(*_read_load_tables(spark, data_dir), entity)


def rank_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how an incremental sync changes each entity's rank within its tag combination."""
    load_records = read_table(spark, data_dir, "load_records")
    return history.rank_movement(*read_catalogue(spark, data_dir), load_records)


def _create_working_copy(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> Snapshot:
    """Copy both stored tables into a new catalogue, or populate only `table` if given."""
    entity, attrs = (
        read_table(spark, data_dir, name) if table in (None, name) else None
        for name in (ENTITY, ENTITY_ATTR)
    )
    return catalogue.create_tables(spark, new_folder(spark, "catalogue"), entity, attrs)


def _run_ingest(spark: SparkSession, data_dir: str, mode: str) -> Snapshot:
    root = _create_working_copy(spark, data_dir).root
    return ingestion.ingest(*read_crawl(spark, data_dir), root, mode=mode)


def _read_incoming_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        records.latest_record_per_key(read_table(spark, data_dir, "load_records"))
    )


def _read_load_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "load_runs"), read_table(
        spark, data_dir, "load_records"
    )


def _with_actions(snapshot: Snapshot, table: str, key: list[str]) -> DataFrame:
    actions = snapshot.read(sync.LOAD_OUTCOMES)
    return snapshot.read(table).join(actions, key, "left").fillna({"action": "kept"})
