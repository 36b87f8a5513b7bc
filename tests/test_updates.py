import random

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import raise_error, when

from cataloom.operators import documents, relational
from cataloom.operators.documents import decode_latest_documents
from cataloom.plans import ingest, sync, updates
from cataloom.sources import snapshots
from cataloom.sources.catalogue import catalogue_rows, create_tables
from cataloom.sources.snapshots import Snapshot
from cataloom.sources.tables import read_table
from cataloom.streaming.runner import read_stream
from tests.builders import (
    timestamp_at,
    make_detail,
    make_member,
    make_response,
    make_small_site,
    table,
)
from tests.odd_tables import generate_edge_case_tables
from tests.support import sorted_rows, stop_before_publishing, write_rows


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a helper that adds a response file to the source directory and returns its stream."""

    def append_batch(*responses):
        source_dir = tmp_path / "inbox"
        write_rows(
            source_dir / f"{len(list(source_dir.glob('*')))}.parquet",
            "responses",
            responses,
        )
        return read_stream(spark, str(source_dir), "responses")

    return append_batch


def rows(snapshot):
    return sorted_rows(catalogue_rows(snapshot))


def test_incremental_ingest_reprocesses_only_affected_entities(spark, deliver, root):
    def ingest_batch(*responses, names=("generation-i",)):
        sites_df = table(spark, "api_sites", [(1, "s")])
        updated = updates.ingest_changes(sites_df, deliver(*responses), root, names)
        return dict(updated.read(sync.LOAD_OUTCOMES).select("id", "status").collect())

    renamed_detail = make_response(
        "d2", "detail", make_detail(2, "renamed", ()), minute=1
    )
    initial_responses = [
        make_response(url, *document) for url, document in make_small_site().items()
    ]
    conflicting = [
        make_response("m9", "member", make_member("d9")),
        make_response("d9", "detail", make_detail(2, "rival")),
    ]
    assert ingest_batch(*initial_responses, *conflicting) == {1: "new", 2: "new"}

    late_response = make_response("d1", "detail", make_detail(1, "late"), minute=-1)
    conflicting_member_failure = make_response(
        "m9", "member", None, minute=1, status=503
    )
    assert ingest_batch(renamed_detail, late_response, conflicting_member_failure) == {
        2: "changed"
    }
    assert ingest_batch(names=None) == {5: "new"}
    assert {row[1] for row in rows(Snapshot.open(spark, root))} == {
        "one",
        "renamed",
        "five",
    }


def test_out_of_order_incremental_ingest_matches_batch_ingest(
    spark, odd_dir, deliver, tmp_path
):
    sites_df = read_table(spark, odd_dir, "api_sites")
    responses = generate_edge_case_tables(seed=1)["responses"]
    shuffled_responses = random.Random(0).sample(responses, len(responses))
    received_responses = []
    for batch in (
        shuffled_responses[:-60],
        shuffled_responses[-60:-15],
        shuffled_responses[-15:],
    ):
        received_responses += batch
        updated = updates.ingest_changes(
            sites_df, deliver(*batch), tmp_path / "updated", None
        )
        reloaded = ingest.ingest(
            sites_df,
            table(spark, "responses", received_responses),
            tmp_path / "all",
            None,
        )
        assert rows(updated) == rows(reloaded) != []
    actual_df = Snapshot.open(spark, tmp_path / "updated" / "decoded").read(
        updates.DOCUMENTS
    )
    expected_df = decode_latest_documents(read_table(spark, odd_dir, "responses"))
    assert (
        actual_df.drop("version").sort("url").collect()
        == expected_df.sort("url").collect()
    )


def test_stale_response_is_not_parsed(deliver, root, monkeypatch):
    original_decode = documents.decode_object

    def decode_or_fail_if_late(body, ddl):
        return original_decode(
            when(body.contains("late"), raise_error("parsed")).otherwise(body), ddl
        )

    monkeypatch.setattr(documents, "decode_object", decode_or_fail_if_late)
    updates.update_documents(
        deliver(make_response("a", "detail", make_detail(1, "first"))), root
    )
    late_response = make_response("a", "detail", make_detail(1, "late"), minute=-1)
    snapshot = updates.update_documents(
        deliver(late_response, make_response("b", "detail", make_detail(2))), root
    )
    names_df = snapshot.read(updates.DOCUMENTS).select("url", "detail.name")
    assert sorted_rows(names_df) == [("a", "first"), ("b", "n")]


def test_decoded_documents_are_written_once(deliver, root, monkeypatch):
    original_write = DataFrameWriter.parquet
    written_columns = []

    def write_and_record_columns(writer, path):
        written_columns.extend(writer._df.columns)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_record_columns)
    updates.update_documents(
        deliver(make_response("a", "detail", make_detail(1))), root
    )
    assert written_columns.count("detail") == 1


def test_updates_above_broadcast_threshold_match_batch_ingest(
    spark, deliver, tmp_path, monkeypatch
):
    tables = generate_edge_case_tables(seed=1)
    sites_df = table(spark, "api_sites", tables["api_sites"])
    responses = tables["responses"]
    reloaded = ingest.ingest(
        sites_df, table(spark, "responses", responses[::2]), tmp_path / "all", None
    )
    reloaded = ingest.ingest(
        sites_df, table(spark, "responses", responses), reloaded.root, None
    )
    monkeypatch.setattr(relational, "_MAX_BROADCAST_ROWS", 1)
    monkeypatch.setattr(snapshots, "_MAX_BROADCAST_SCOPE_BYTES", 1)
    for batch in (responses[::2], responses[1::2]):
        updated = updates.ingest_changes(
            sites_df, deliver(*batch), tmp_path / "updated", None
        )
    assert rows(updated) == rows(reloaded) != []


def test_retires_entities_only_when_all_urls_return_404_or_410(spark, root):
    status_history = {
        "a": (1, [200, 404, 503, 410]),
        "b": (2, [200, 503]),
        "c": (3, [200, 404, 200]),
        "d": (4, [200, 410]),
        "e": (4, [200]),
        "f": (9, [200, 404]),
    }
    responses = [
        make_response(url, "detail", make_detail(id_), minute, status)
        for url, (id_, statuses) in status_history.items()
        for minute, status in enumerate(statuses)
    ]
    responses_df = table(spark, "responses", responses)
    entity_df = table(spark, "entity", [(id_, "n", "x") for id_ in range(1, 6)])
    attr_rows = [(1, "hp", 1), (1, "luck", None), (2, "hp", 2), (9, "hp", 9)]
    initial = create_tables(
        spark, root, entity_df, table(spark, "entity_attr", attr_rows)
    )
    with stop_before_publishing(version=initial.version + 1):
        updates.retire_vanished_entities(initial, responses_df)

    updated = updates.retire_vanished_entities(Snapshot.open(spark, root), responses_df)
    assert sorted_rows(updated.read(sync.LOAD_OUTCOMES).toArrow()) == [
        (1, "retired", timestamp_at(1), 2),
        *((id_, "kept", None, 0) for id_ in (2, 3, 4)),
        (5, "unclaimed", None, 0),
    ]
    for snapshot in (updated, updates.retire_vanished_entities(updated, responses_df)):
        assert sorted_rows(snapshot.read("entity")) == sorted_rows(entity_df)[1:]
        assert sorted_rows(snapshot.read("entity_attr")) == attr_rows[2:]
