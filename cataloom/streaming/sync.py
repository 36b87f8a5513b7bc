"""Streaming jobs that incrementally update the stored catalogue."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from cataloom.functions.documents import record_columns
from cataloom.operators.documents import (
    FETCH_ORDER,
    decode_as,
    rejected_details,
    prune_response_bodies,
)
from cataloom.operators.records import latest_record_per_key
from cataloom.operators.relational import latest_by
from cataloom.plans.decoding import QUARANTINE
from cataloom.plans.sync import build_record_patches
from cataloom.schemas import DEFAULT_LAYOUT, SourceLayout
from cataloom.sources.catalogue import create_tables
from cataloom.sources.snapshots import Patch, Snapshot
from cataloom.streaming.runner import CATCH_UP, StreamOptions, publish_stream


def sync_records(
    load_records: DataFrame, root: str, options: StreamOptions = CATCH_UP
) -> StreamingQuery:
    """Upsert a stream into the catalogue in `root`. Late records never overwrite newer ones."""
    create_tables(load_records.sparkSession, root)
    latest = latest_record_per_key(load_records)
    return publish_stream(
        latest, root, lambda _, records: build_record_patches(records), options
    )


def ingest_details(
    responses: DataFrame,
    root: str,
    layout: SourceLayout = DEFAULT_LAYOUT,
    options: StreamOptions = CATCH_UP,
) -> StreamingQuery:
    """Upsert the latest valid detail per id into the catalogue in `root` as responses arrive.

    A failed, malformed or invalid response leaves its entity unchanged and is written to the
    'quarantine' table, which is committed atomically with the catalogue.
    """
    create_tables(responses.sparkSession, root)
    details = decode_as(
        prune_response_bodies(responses.filter("kind = 'detail'")), "detail", layout
    )
    # Project first: the aggregation sorts repeatedly, and records are far smaller than documents.
    valid = details.filter("rejection IS NULL")
    records = valid.select(*FETCH_ORDER, *record_columns(col("detail")))
    latest = latest_by(records, ["id"], FETCH_ORDER).drop(*FETCH_ORDER)
    # Rejected responses bypass the aggregation, so their bodies never enter the state store.
    updates = latest.unionByName(rejected_details(details), allowMissingColumns=True)

    def build_changes(_: Snapshot, batch: DataFrame) -> dict[str, Patch]:
        rejected = batch.filter(col("reason").isNotNull()).dropDuplicates(
            ["response_id"]
        )
        quarantined = rejected.select("url", "response_id", "reason", "body")
        return {
            **build_record_patches(batch.filter(col("reason").isNull())),
            QUARANTINE: Patch(quarantined, ["response_id"]),
        }

    return publish_stream(updates, root, build_changes, options)
