"""Large loads must not broadcast their data through the driver, even if it is small on disk."""

import pytest

from cataloom.plans import fetching, ingest, sync
from cataloom.sources.catalogue import create_tables
from cataloom.sources.transports import ReplayTransport
from tests.builders import make_response, make_small_site, table
from tests.support import broadcasts_of_long_lists, sorted_rows


@pytest.fixture
def crawl(spark, root):
    """Return a synthetic site and its response log, seeding `root` with one of its entities."""
    entity = table(spark, "entity", [(1, "old", "z")])
    create_tables(spark, root, entity, table(spark, "entity_attr", [(1, "luck", 3)]))
    responses = [
        make_response(url, *document) for url, document in make_small_site().items()
    ]
    return table(spark, "api_sites", [(1, "s")]), table(spark, "responses", responses)


def test_large_refresh_does_not_broadcast(crawl, root, tmp_path):
    sites, log = crawl
    with broadcasts_of_long_lists() as broadcast_joins:
        snapshot = fetching.refresh_crawl(
            sites, ReplayTransport(log), str(tmp_path / "log"), root
        )
    assert broadcast_joins == []
    assert sorted_rows(snapshot.read("entity")) == [(1, "one", "x/y"), (2, "two", "")]


def test_large_load_reports_skipped_urls_without_broadcasts(crawl, root):
    with broadcasts_of_long_lists() as broadcast_joins:
        skipped_urls = ingest.ingest(*crawl, root).read(ingest.SKIPPED_URLS)
    assert broadcast_joins == []
    reasons = dict(skipped_urls.select("url", "reason").collect())
    assert reasons == {"d4": "invalid", "m3": "no_links", "m9": "never_fetched"}


def test_large_load_reports_row_counts_without_broadcasts(crawl, root):
    with broadcasts_of_long_lists() as broadcast_joins:
        report = dict(ingest.ingest(*crawl, root).read(sync.LOAD_REPORT).collect())
    assert broadcast_joins == []
    assert (report["members"], report["attrs_written"], report["attrs_deleted"]) == (
        5,
        2,
        1,
    )


def test_large_backfill_does_not_broadcast_decoded_documents(crawl, root):
    with broadcasts_of_long_lists() as broadcast_joins:
        entities = ingest.backfill(*crawl, root).read("entity")
    assert broadcast_joins == []
    assert sorted_rows(entities) == [
        (1, "one", "x/y"),
        (2, "two", ""),
        (5, "five", "x"),
    ]
