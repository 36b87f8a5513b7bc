"""Queries that fetch and decode source documents and follow their links."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode_outer

from cataloom.operators import links
from cataloom.operators.documents import decode_latest_of_kind, latest_per_url
from cataloom.plans import audits, crawl_graph, crawl_health, decoding, fetching
from cataloom.sources.catalogue import catalogue_rows
from cataloom.sources.scratch import materialize, new_folder
from cataloom.sources.tables import read_catalogue, read_crawl, read_table
from cataloom.sources.transports import ReplayTransport


def fetch_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch each queued URL once by replaying the response log, and store the responses."""
    return fetching.fetch_urls(
        read_table(spark, data_dir, "fetch_queue"),
        ReplayTransport(read_table(spark, data_dir, "responses")),
        new_folder(spark, "answers"),
    )


def crawl_live_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl the sites hop by hop by replaying the response log, and return the loaded rows."""
    sites, responses = read_crawl(spark, data_dir)
    snapshot = fetching.crawl_sites(
        sites,
        ReplayTransport(materialize(latest_per_url(responses))),
        crawl_dir=new_folder(spark, "crawl"),
        root=new_folder(spark, "catalogue"),
    )
    return catalogue_rows(snapshot)


def refetch_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the URLs that an interrupted or partially failed crawl must fetch next."""
    return fetching.refetch_frontier(
        *read_crawl(spark, data_dir), new_folder(spark, "frontier")
    )


def parse_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the whole log into typed and quarantine tables, and return each response's outcome."""
    responses = read_table(spark, data_dir, "responses")
    parsed = decoding.parse_responses(responses, new_folder(spark, "parsed")).read(
        decoding.PARSED
    )
    return parsed.select("response_id", "url", "kind", "outcome", "n_items")


def list_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the collections on each site's first index page, flagging those loaded by default."""
    collections = crawl_graph.list_first_page_collections(*read_crawl(spark, data_dir))
    return collections.withColumn(
        "selected", links.is_selected(links.DEFAULT_COLLECTIONS)
    )


def list_collections_paged(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the collections on all pages of each site's index."""
    return crawl_graph.list_collections_paged(*read_crawl(spark, data_dir))


def list_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the member links in each collection's latest document."""
    responses = read_table(spark, data_dir, "responses")
    return links.list_members(decode_latest_of_kind(responses, "collection"))


def default_variant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detail URL of each member's first default variant."""
    responses = read_table(spark, data_dir, "responses")
    return links.default_variant(decode_latest_of_kind(responses, "member"))


def normalize_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each URL's latest detail document, if valid, into entity and attribute rows."""
    responses = read_table(spark, data_dir, "responses")
    records = decoding.normalize_details(responses, new_folder(spark, "records"))
    attrs = explode_outer("attrs").alias("attr", "value")
    return records.select("url", "id", "name", "tags", attrs)


def quarantine_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest detail documents that a load would skip, with their rejection reasons."""
    responses = read_table(spark, data_dir, "responses")
    return decoding.quarantine_details(responses, new_folder(spark, "quarantine")).drop(
        "body"
    )


def resolve_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each listed member to its entity, or report the hop at which resolution fails."""
    return links.resolve_links(
        *crawl_graph.trace_all_collections(*read_crawl(spark, data_dir))
    )


def compare_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare collections by size, mean attribute total and dominant entities."""
    return crawl_graph.compare_collections(*read_crawl(spark, data_dir))


def variants_against_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the variants that a load skips with their member's default variant."""
    return crawl_graph.variants_against_default(
        read_table(spark, data_dir, "responses")
    )


def crawl_reachability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each URL's distance from the site indexes, with dangling links and orphan documents."""
    return crawl_graph.crawl_reachability(*read_crawl(spark, data_dir))


def member_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build member hierarchies from parent links, with each member's root and depth."""
    return crawl_graph.member_lineage(read_table(spark, data_dir, "responses"))


def url_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run of consecutive failed fetches per URL."""
    return crawl_health.url_outages(read_table(spark, data_dir, "responses"))


def document_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each document's content changes between fetches."""
    changes = crawl_health.document_changes(read_table(spark, data_dir, "responses"))
    return changes.drop("first_fetched_at", "last_fetched_at")


def document_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that each document has changed since it was last fetched."""
    return crawl_health.document_staleness(read_table(spark, data_dir, "responses"))


def document_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift: the top-level fields and JSON types of each document kind over time."""
    return crawl_health.document_field_drift(read_table(spark, data_dir, "responses"))


def reconcile_with_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored catalogue with the crawled source by id."""
    sites, responses = read_crawl(spark, data_dir)
    return audits.reconcile_with_source(
        sites, responses, *read_catalogue(spark, data_dir)
    )


def overwritten_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detail documents that a load discards when deduplicating by id."""
    return audits.overwritten_details(*read_crawl(spark, data_dir))
