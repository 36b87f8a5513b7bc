"""Queries that replay the stored tables through the streaming jobs until all input is processed."""

from pyspark.sql import DataFrame, SparkSession

from cataloom.sources.catalogue import catalogue_rows, create_tables, scan_table
from cataloom.sources.scratch import new_folder
from cataloom.sources.snapshots import Snapshot
from cataloom.sources.tables import read_catalogue, read_table
from cataloom.streaming import crawl, reports, sync
from cataloom.streaming.runner import StreamOptions, replay_options, replay_table


def stream_sync_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the stream of incoming records and return the updated catalogue."""
    root = new_folder(spark, "catalogue")
    create_tables(spark, root, *read_catalogue(spark, data_dir))
    records, options = _replay(spark, data_dir, "load_records")
    sync.sync_records(records, root, options=options).awaitTermination()
    return catalogue_rows(Snapshot.open(spark, root))


def stream_ingest_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the stream of detail responses and return the updated catalogue."""
    root = new_folder(spark, "catalogue")
    create_tables(spark, root, *read_catalogue(spark, data_dir))
    responses, options = _replay(spark, data_dir, "responses")
    sync.ingest_details(responses, root, options=options).awaitTermination()
    return catalogue_rows(Snapshot.open(spark, root))


def stream_count_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain entity counts per tag from the record stream."""
    root = new_folder(spark, "tag-counts")
    entity = read_table(spark, data_dir, "entity")
    records, options = _replay(spark, data_dir, "load_records")
    reports.count_by_tag(records, entity, root, options=options).awaitTermination()
    return scan_table(spark, root, reports.REPORT)


def stream_top_dominant_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the tag combinations with the most dominant entities from the record stream."""
    root = new_folder(spark, "dominance")
    tables = read_catalogue(spark, data_dir)
    records, options = _replay(spark, data_dir, "load_records")
    reports.top_dominant_combinations(
        records, *tables, root, options=options
    ).awaitTermination()
    return scan_table(spark, root, reports.REPORT)


def stream_tag_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the top ten entities per tag by attribute total from the record stream."""
    root = new_folder(spark, "leaderboard")
    records, options = _replay(spark, data_dir, "load_records")
    reports.tag_leaderboard(records, root, options=options).awaitTermination()
    return scan_table(spark, root, reports.REPORT)


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fetch counts, failures and response time by hour and document kind."""
    root = new_folder(spark, "health")
    responses, options = _replay(spark, data_dir, "responses")
    crawl.fetch_health(responses, root, options=options).awaitTermination()
    return scan_table(spark, root, crawl.HOURLY_HEALTH)


def stream_request_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each fetch request to its response within ten minutes, keeping unmatched requests."""
    root = new_folder(spark, "matches")
    requests = replay_table(spark, data_dir, "fetch_queue")
    responses = replay_table(spark, data_dir, "responses")
    crawl.match_requests(requests, responses, root).awaitTermination()
    return scan_table(spark, root, crawl.MATCHES).drop("requested_at")


def stream_resolve_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each member to its default detail document, or report why it is still unresolved."""
    root = new_folder(spark, "members")
    responses, options = _replay(spark, data_dir, "responses")
    crawl.resolve_members(responses, root, options=options).awaitTermination()
    return scan_table(spark, root, crawl.MEMBER_LINKS)


def _replay(
    spark: SparkSession, data_dir: str, table: str
) -> tuple[DataFrame, StreamOptions]:
    return replay_table(spark, data_dir, table), replay_options(spark, data_dir, table)
