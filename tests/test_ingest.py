import pytest
from pyspark.sql.functions import col, expr, raise_error, when

from cataloom.operators import documents
from cataloom.plans import decoding, ingest, reports
from cataloom.plans.sync import LOAD_REPORT
from cataloom.schemas import SourceLayout
from cataloom.sources.catalogue import catalogue_rows, create_tables
from cataloom.sources.scratch import materialize
from cataloom.sources.snapshots import Snapshot
from tests.builders import (
    make_detail,
    make_member,
    make_response,
    make_small_site,
    table,
)
from tests.support import sorted_rows, stop_before_publishing

EXISTING_ROWS = [(1, "old", "z", "luck", 3), (8, "gone", "z", None, None)]
LOADED_ROWS = [
    (1, "one", "x/y", "hp", 5),
    (1, "one", "x/y", "speed", 7),
    (2, "two", "", None, None),
]
SECOND_COLLECTION_ROWS = [(5, "five", "x", "hp", 1)]


@pytest.fixture
def sites(spark):
    return table(spark, "api_sites", [(1, "s"), (2, "down")])


@pytest.fixture
def log(spark):
    def make_log(*extra_responses):
        responses = [
            make_response(url, *document) for url, document in make_small_site().items()
        ]
        return table(spark, "responses", [*responses, *extra_responses])

    return make_log


@pytest.fixture
def stored(spark, root):
    entity = table(spark, "entity", [row[:3] for row in EXISTING_ROWS])
    return create_tables(
        spark, root, entity, table(spark, "entity_attr", [(1, "luck", 3)])
    )


def rows(snapshot):
    return sorted_rows(catalogue_rows(snapshot))


def test_default_mode_upserts_entities_and_reports_counts_per_hop(
    sites, log, root, stored
):
    snapshot = ingest.ingest(sites, log(), root)
    assert rows(snapshot) == [*LOADED_ROWS, EXISTING_ROWS[1]]
    assert snapshot.read(ingest.SKIPPED_SITES).collect() == [
        (2, "down/generation", "never_fetched")
    ]
    assert dict(snapshot.read(LOAD_REPORT).collect()) == {
        "sites": 2,
        "sites_skipped": 1,
        "collections": 1,
        "members": 5,
        "default_urls": 3,
        "records": 2,
        "entities_written": 2,
        "attrs_written": 2,
        "attrs_deleted": 1,
    }


def test_interrupted_full_refresh_preserves_tables_until_rerun(
    spark, sites, log, root, stored
):
    with stop_before_publishing(version=stored.version + 1):
        ingest.ingest(sites, log(), root, mode="full")
    assert rows(Snapshot.open(spark, root)) == EXISTING_ROWS
    assert rows(ingest.ingest(sites, log(), root, mode="full")) == LOADED_ROWS


def test_ingest_uses_latest_response_and_last_listed_record(sites, log, root):
    responses = log(
        make_response("d2", "detail", None, minute=1, status=503),
        make_response("m9", "member", make_member("d9")),
        make_response(
            "d9", "collection", make_detail(1, "listed last", attack=1), minute=-5
        ),
    )
    assert rows(ingest.ingest(sites, responses, root)) == [
        (1, "listed last", "x", "attack", 1)
    ]


def test_record_listed_twice_is_ordered_by_last_position(sites, log, root):
    members = [{"url": url} for url in ("m1", "", "m9", None, "m1")]
    responses = log(
        make_response("c1", "collection", {"species": members}, minute=1),
        make_response("m9", "member", make_member("d9")),
        make_response("d9", "detail", make_detail(1, "listed between", attack=1)),
    )
    assert rows(ingest.ingest(sites, responses, root)) == LOADED_ROWS[:2]


def test_ingest_supports_custom_source_layout(sites, log, root):
    renamed_responses = log().withColumns(
        {
            "url": expr("replace(url, '/generation', '/list')"),
            "body": expr(
                "replace(replace(body, 'species', 'items'), 'entity', 'thing')"
            ),
        }
    )
    layout = SourceLayout("/list", "items", "thing")
    snapshot = ingest.ingest(
        sites, renamed_responses, root, ["generation-ii"], layout=layout
    )
    assert rows(snapshot) == SECOND_COLLECTION_ROWS


def test_require_indexes_raises_on_missing_index(spark, sites, log, root, stored):
    with pytest.raises(RuntimeError, match="down/generation"):
        ingest.ingest(sites, log(), root, mode="full", require_indexes=True)
    assert Snapshot.open(spark, root).version == stored.version


def test_ingest_rejects_invalid_mode(sites, log, root):
    with pytest.raises(ValueError, match="mode"):
        ingest.ingest(sites, log(), root, mode="Full")


def test_ingest_publishes_skipped_urls(sites, log, root):
    snapshot = ingest.ingest(
        sites, log(make_response("d2", "detail", None, minute=1, status=503)), root
    )
    assert sorted_rows(
        snapshot.read(ingest.SKIPPED_URLS).select("hop", "url", "reason")
    ) == [
        ("detail", "d2", "http_error"),
        ("detail", "d4", "invalid"),
        ("index", "down/generation", "never_fetched"),
        ("member", "m3", "no_links"),
        ("member", "m9", "never_fetched"),
    ]


def test_documents_in_unselected_collections_are_not_parsed(
    sites, log, root, monkeypatch
):
    original_decode = documents.decode_document

    def decode_or_raise(body, kind, layout):
        guard = when(col("url").isin("c2", "m5", "d5"), raise_error("not reached"))
        return original_decode(guard.otherwise(body), kind, layout)

    monkeypatch.setattr(documents, "decode_document", decode_or_raise)
    assert rows(ingest.ingest(sites, log(), root)) == LOADED_ROWS


def test_null_stats_in_large_body_preserves_existing_attrs(sites, log, root, stored):
    large_body = {"id": 1, "name": "one", "stats": None, "note": "x" * 21_000_000}
    snapshot = ingest.ingest(
        sites,
        materialize(log(make_response("d1", "detail", large_body, minute=1))),
        root,
    )
    assert rows(snapshot) == [EXISTING_ROWS[0], LOADED_ROWS[2], EXISTING_ROWS[1]]


def test_backfill_requiring_indexes_fails_until_site_recovers(
    spark, sites, log, root, stored
):
    with pytest.raises(RuntimeError, match="down/generation"):
        ingest.backfill(sites, log(), root, require_indexes=True)
    assert rows(Snapshot.open(spark, root)) == EXISTING_ROWS
    recovered_log = log(make_response("down/generation", "index", {}))
    snapshot = ingest.backfill(sites, recovered_log, root, require_indexes=True)
    assert rows(snapshot) == LOADED_ROWS + SECOND_COLLECTION_ROWS


def test_interrupted_backfill_resumes_without_response_log(spark, sites, log, root):
    with stop_before_publishing(version=3):
        ingest.backfill(sites, log(), root)
    assert rows(Snapshot.open(spark, root)) == []

    empty_log = log().limit(0)
    resumed = ingest.backfill(sites, empty_log, root)
    assert rows(resumed) == LOADED_ROWS + SECOND_COLLECTION_ROWS
    assert sorted_rows(resumed.read(ingest.COLLECTION_SUMMARY)) == [
        (1, 0, "generation-i", 5, 3, 2, 2, 1, 2),
        (1, 1, "generation-ii", 1, 1, 1, 1, 5, 5),
    ]
    restarted = ingest.backfill(sites, empty_log, root)
    assert rows(restarted) == []


def test_reports_depend_only_on_published_tables(spark, sites, log, root, tmp_path):
    ingest.ingest(sites, log(), root)
    counts = reports.report_on_catalogue(spark.newSession(), root, tmp_path / "reports")
    assert dict(counts.collect())["rank_in_tag"] == 2


def test_parse_responses_writes_typed_table_per_kind_and_quarantine(log, root):
    # The truncated body is synthetic test data.
    invalid = [
        make_response("a", "detail", '{"id"'),
        make_response("b", "index", "busy", status=503),
    ]
    parsed = decoding.parse_responses(
        log(*invalid, *invalid, make_response("c", "sitemap", "{}")), root
    )

    details = parsed.read("detail").select("url", "id", "stats.base_stat")
    assert sorted_rows(details) == [
        ("d1", 1, [5, 7]),
        ("d2", 2, []),
        ("d4", 0, []),
        ("d5", 5, [1]),
    ]
    indexes = parsed.read("index")
    assert indexes.select("results.url").collect() == [(["c1", "c2"],)]
    assert sorted_rows(parsed.read("quarantine").select("outcome", "body")) == [
        ("http_error", "busy"),
        ("malformed", '{"id"'),
        ("ok", "{}"),
    ]


def test_quarantine_preserves_raw_body(log, root):
    responses = log(make_response("d4", "detail", "busy", minute=1, status=503))
    quarantined = decoding.quarantine_details(responses, root)
    assert quarantined.select("url", "reason", "body").collect() == [
        ("d4", "failed", "busy")
    ]
