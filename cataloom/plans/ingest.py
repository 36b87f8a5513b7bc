"""Ingest crawled documents: follow links, validate, flatten and publish."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count, map_keys

from cataloom.operators.documents import decode_latest_documents
from cataloom.operators.hops import (
    UnusableIndexError,
    source_from_documents,
    source_from_responses,
    follow_links,
    reached_records,
    skipped_urls,
)
from cataloom.operators.links import (
    DEFAULT_COLLECTIONS,
    filter_collections,
    index_urls,
    list_collections,
    read_indexes,
    trace_collections,
)
from cataloom.operators.relational import lookup_join
from cataloom.plans.sync import (
    FULL,
    INCREMENTAL,
    LOAD_REPORT,
    check_mode,
    compute_load_metrics,
    build_load_changes,
)
from cataloom.schemas import DEFAULT_LAYOUT, SourceLayout
from cataloom.sources.catalogue import create_tables
from cataloom.sources.scratch import materialize_all, scratch_scope
from cataloom.sources.snapshots import Change, Snapshot

# Audit tables that every ingest publishes alongside the catalogue and the load report.
COLLECTION_SUMMARY = "collection_summary"
SKIPPED_SITES = "skipped_sites"
SKIPPED_URLS = "skipped_urls"

_BACKFILL_DOCUMENTS = "backfill_documents"

log = logging.getLogger(__name__)


def ingest(
    sites: DataFrame,
    responses: DataFrame,
    root: str,
    names: Sequence[str] | None = DEFAULT_COLLECTIONS,
    mode: str = INCREMENTAL,
    layout: SourceLayout = DEFAULT_LAYOUT,
    require_indexes: bool = False,
) -> Snapshot:
    """Load the named collections of all sites from a response log into the catalogue in `root`.

    Only documents reachable from those collections are decoded. Failed fetches and invalid
    details are skipped. The tables are created if missing, and are published together with a
    load report, a per-collection summary, and the skipped sites and URLs.

    Args:
        sites: the sites to load, with columns `site_id, base_url`.
        responses: the response log; the latest response for each URL is used.
        root: the catalogue's root directory.
        names: the collections to load, or None for all.
        mode: 'incremental' upserts the entities found; 'full' also deletes all others.
        layout: the source-specific field names.
        require_indexes: fail without publishing if any site's index is missing or unusable. This
            prevents an outage from emptying the tables in a full refresh.
    """
    check_mode(mode)
    snapshot = create_tables(sites.sparkSession, root)
    with scratch_scope(sites.sparkSession):
        hops = follow_links(
            sites,
            source_from_responses(responses, layout),
            names,
            layout,
            require_indexes,
        )
        return load_hops(snapshot, sites, hops, names, mode, layout)


def backfill(
    sites: DataFrame,
    responses: DataFrame,
    root: str,
    layout: SourceLayout = DEFAULT_LAYOUT,
    require_indexes: bool = False,
) -> Snapshot:
    """Rebuild the catalogue from every collection of every site, resuming an interrupted run.

    Nearly all of the log is needed, so it is decoded in one pass and published first as a
    checkpoint. An unfinished backfill resumes from that checkpoint without decoding again.
    """
    spark = sites.sparkSession
    snapshot = create_tables(spark, root)
    if snapshot.properties.get("backfill_decoded_at") != snapshot.version:
        checkpoint = {_BACKFILL_DOCUMENTS: decode_latest_documents(responses, layout)}
        snapshot = snapshot.publish(
            checkpoint, backfill_decoded_at=snapshot.version + 1
        )
    documents = snapshot.read(_BACKFILL_DOCUMENTS)
    with scratch_scope(spark):
        try:
            hops = follow_links(
                sites, source_from_documents(documents), None, layout, require_indexes
            )
        except UnusableIndexError:
            # Invalidate the checkpoint so that a retry after the outage rereads the log.
            snapshot.publish({}, backfill_decoded_at=None)
            raise
        return load_hops(snapshot, sites, hops, None, FULL, layout)


def load_hops(
    snapshot: Snapshot,
    sites: DataFrame,
    hops: Mapping[str, DataFrame],
    names: Sequence[str] | None,
    mode: str,
    layout: SourceLayout,
    **extra_tables: Change,
) -> Snapshot:
    """Load the output of `follow_links`, publishing `extra_tables` in the same commit."""
    indexes = read_indexes(index_urls(sites, layout), hops["index"].hint("merge"))
    collections = filter_collections(list_collections(indexes, "site_id"), names)
    traces = trace_collections(hops["collection"], hops["member"], hops["detail"])
    with scratch_scope(sites.sparkSession):
        indexes, summary, records = materialize_all(
            indexes, summarize_collections(collections, traces), reached_records(hops)
        )
        metrics = [
            compute_load_metrics(
                indexes, sites=count("*"), sites_skipped=count("reason")
            ),
            compute_load_metrics(
                summary,
                collections=count("*"),
                members=F.sum("n_members"),
                default_urls=F.sum("n_default_urls"),
                records=F.sum("n_records"),
            ),
        ]
        audit_tables = {
            COLLECTION_SUMMARY: summary,
            SKIPPED_SITES: indexes.filter("reason IS NOT NULL").select(
                "site_id", "url", "reason"
            ),
            SKIPPED_URLS: skipped_urls(hops),
        }
        changes = build_load_changes(snapshot, records, mode, metrics)
        published = snapshot.publish(changes | audit_tables | extra_tables)
    if log.isEnabledFor(logging.INFO):
        log.info("%s load: %s", mode, dict(published.read(LOAD_REPORT).collect()))
    return published


def summarize_collections(collections: DataFrame, traces: DataFrame) -> DataFrame:
    """Return the row count after each hop and the id range for each listed collection.

    Counts are not deduplicated: a member or id that is listed twice is counted twice.
    """
    count_exprs = {
        "n_members": count("*"),
        "n_default_urls": count("detail_url"),
        "n_records": count("record.id"),
        "n_attrs": F.sum(array_size(map_keys("record.attrs"))),
    }
    url_stats = traces.groupBy(col("collection_url").alias("url")).agg(
        *(expr.alias(name) for name, expr in count_exprs.items()),
        F.min("record.id").alias("min_id"),
        F.max("record.id").alias("max_id"),
    )
    summary = lookup_join(collections, url_stats.hint("merge"), ["url"], "left").fillna(
        0, list(count_exprs)
    )
    return summary.drop("url").withColumnRenamed("name", "collection")
