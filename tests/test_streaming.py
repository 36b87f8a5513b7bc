"""Tests that streaming jobs recover to the correct state regardless of where they are interrupted."""

import random
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from cataloom.plans.decoding import QUARANTINE
from cataloom.queries.sql import duckdb_sql, prepend_definitions
from cataloom.sources.catalogue import catalogue_rows, create_tables, scan_table
from cataloom.sources.snapshots import Patch, Snapshot, rewrite_patched
from cataloom.sources.tables import read_catalogue
from cataloom.streaming import crawl, reports, runner, sync
from cataloom.streaming.runner import StreamOptions, read_stream, replay_table
from tests.builders import (
    timestamp_at,
    make_detail,
    make_member,
    make_record,
    make_response,
)
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    assert_same_table,
    run_sql,
    sorted_rows,
    write_rows,
    write_tables,
)

# Each job has two functions: one starts it from its input streams and the stored catalogue,
# and the other reads its output.
JOBS = {
    "stream_sync_records": (
        lambda open_stream, _, root: sync.sync_records(
            open_stream("load_records"), root
        ),
        catalogue_rows,
    ),
    "stream_ingest_details": (
        lambda open_stream, _, root: sync.ingest_details(
            open_stream("responses"), root
        ),
        catalogue_rows,
    ),
    "stream_count_by_tag": (
        lambda open_stream, catalogue, root: reports.count_by_tag(
            open_stream("load_records"), catalogue[0], root
        ),
        lambda snapshot: snapshot.read(reports.REPORT),
    ),
    "stream_top_dominant_combinations": (
        lambda open_stream, catalogue, root: reports.top_dominant_combinations(
            open_stream("load_records"), *catalogue, root
        ),
        lambda snapshot: snapshot.read(reports.REPORT),
    ),
    "stream_tag_leaderboard": (
        lambda open_stream, _, root: reports.tag_leaderboard(
            open_stream("load_records"), root
        ),
        lambda snapshot: snapshot.read(reports.REPORT),
    ),
    "stream_fetch_health": (
        lambda open_stream, _, root: crawl.fetch_health(open_stream("responses"), root),
        lambda snapshot: snapshot.read(crawl.HOURLY_HEALTH),
    ),
    "stream_request_matching": (
        lambda open_stream, _, root: crawl.match_requests(
            open_stream("fetch_queue"), open_stream("responses"), root
        ),
        lambda snapshot: snapshot.read(crawl.MATCHES).drop("requested_at"),
    ),
    "stream_resolve_members": (
        lambda open_stream, _, root: crawl.resolve_members(
            open_stream("responses"), root
        ),
        lambda snapshot: snapshot.read(crawl.MEMBER_LINKS),
    ),
}
N_BATCHES = 4


@pytest.fixture(scope="module")
def after_two_stops(spark, odd_dir, tmp_path_factory):
    """Return a future of each job's final snapshot after recovery from two injected failures.

    One failure occurs just before a batch is published, the other just after the next is published.
    """
    base_dir = tmp_path_factory.mktemp("streams")
    for table in ("load_records", "responses", "fetch_queue"):
        rows = generate_edge_case_tables(seed=1)[table]
        for batch_id in range(N_BATCHES):
            write_rows(
                base_dir / table / f"{batch_id}.parquet",
                table,
                rows[batch_id::N_BATCHES],
            )

    original_publish = Snapshot.publish
    seen_batches = set()

    def publish_with_failures(self, changes, **properties):
        batch_key = (self.root, properties.get("last_batch_id"))
        new_batch_id = None if batch_key in seen_batches else batch_key[1]
        seen_batches.add(batch_key)
        snapshot = (
            None if new_batch_id == 1 else original_publish(self, changes, **properties)
        )
        if new_batch_id in (1, 2):
            raise InterruptedError("made-up stop")
        return snapshot

    def open_stream(table):
        return read_stream(spark, str(base_dir / table), table, files_per_batch=1)

    def run_job(name):
        start_query = JOBS[name][0]
        root = str(base_dir / name)
        catalogue = read_catalogue(spark, odd_dir)
        create_tables(spark, root, *catalogue)
        for _ in range(2):
            with pytest.raises(StreamingQueryException, match="made-up stop"):
                start_query(open_stream, catalogue, root).awaitTermination()
        start_query(open_stream, catalogue, root).awaitTermination()
        return Snapshot.open(spark, root)

    with pytest.MonkeyPatch.context() as monkeypatch, ThreadPoolExecutor(
        len(JOBS)
    ) as pool:
        monkeypatch.setattr(Snapshot, "publish", publish_with_failures)
        monkeypatch.setattr(
            runner, "rewrite_patched", lambda snapshot, _: rewrite_patched(snapshot, 2)
        )
        return {name: pool.submit(run_job, name) for name in JOBS}


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a helper that adds a file to a table's source directory and returns its stream."""

    def append_batch(table, *rows):
        source_dir: Path = tmp_path / table
        write_rows(
            source_dir / f"{len(list(source_dir.glob('*')))}.parquet", table, rows
        )
        return read_stream(spark, str(source_dir), table)

    return append_batch


def test_rejected_responses_are_quarantined_exactly_once(after_two_stops, odd_dir):
    rejected_sql = prepend_definitions(
        "-- uses: judged\n"
        "SELECT url, response_id, rejection AS reason, body FROM judged "
        "WHERE kind = 'detail' AND rejection IS NOT NULL"
    )
    quarantine_df = after_two_stops["stream_ingest_details"].result().read(QUARANTINE)
    assert_same_table(quarantine_df.toArrow(), run_sql(rejected_sql, odd_dir))


def test_redelivered_batch_is_not_republished(spark, deliver, root):
    def run_query(records_df):
        query = runner.publish_stream(
            records_df, root, lambda _, batch_df: {"seen": Patch(batch_df)}
        )
        query.awaitTermination()
        return query

    records_df = deliver("load_records", make_record(1, 1, id_=1))
    run_query(records_df)
    # Delete the checkpoint's commit log so Spark treats the batch as incomplete.
    for commit_file in Path(root, "_progress", "commits").iterdir():
        commit_file.unlink()
    assert run_query(records_df).lastProgress.numInputRows == 1
    assert scan_table(spark, root, "seen").count() == 1


def test_replay_uses_multiple_batches_and_preserves_session_conf(
    spark, small_dir, root
):
    original_conf = spark.conf.getAll
    query = sync.sync_records(
        replay_table(spark, small_dir, "load_records", n_batches=3), root
    )
    query.awaitTermination()
    assert Snapshot.open(spark, root).properties["last_batch_id"] == 2
    assert spark.conf.getAll == original_conf


def test_state_partition_count_is_independent_of_session_conf(spark, deliver, root):
    original_conf = spark.conf.getAll
    records_df = deliver("load_records", make_record(1, 1, id_=1))
    query = sync.sync_records(records_df, root, StreamOptions(state_partitions=3))
    query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numShufflePartitions == 3
    assert spark.conf.getAll == original_conf


def test_replay_state_partitions_scale_with_table_size(spark, tmp_path):
    def get_state_partitions(gigabytes):
        # A dummy sparse file is enough because only its size is read.
        with open(tmp_path / "responses.parquet", "wb") as file:
            file.truncate(gigabytes * 2**30)
        return runner.replay_options(spark, str(tmp_path), "responses").state_partitions

    assert [get_state_partitions(gigabytes) for gigabytes in (2, 1, 0)] == [64, 32, 2]


def test_state_store_contains_records_but_not_documents(spark, deliver, root):
    responses_df = deliver(
        "responses", make_response("d", "detail", make_detail(1, hp=5))
    )
    sync.ingest_details(responses_df, root).awaitTermination()
    state_schema = (
        spark.read.format("statestore").load(f"{root}/_progress").schema.simpleString()
    )
    assert "attrs" in state_schema and "base_stat" not in state_schema


def test_leaderboard_refills_candidates_when_exhausted(spark, deliver, root, tmp_path):
    rng = random.Random(0)
    initial_records = [
        make_record(id_, 1, id_, "x/y" if id_ % 2 else "x", hp=id_ // 2)
        for id_ in range(20)
    ]
    score_decreases = [
        make_record(id_ + 20, 2, id_, "x/z", hp=rng.randrange(3))
        for id_ in range(16, 20)
    ]
    tag_changes = [make_record(id_ + 40, 3, id_, "z") for id_ in range(1, 16, 2)]
    processed_records = []
    for batch in (initial_records, score_decreases, tag_changes):
        stream_df = deliver("load_records", *batch)
        reports.tag_leaderboard(stream_df, root, limit=2, reserve=1).awaitTermination()
        processed_records += batch
        data_dir = write_tables(
            tmp_path / "so-far", {"load_records": processed_records}
        )
        top_two_sql = (
            f"SELECT * FROM ({duckdb_sql('stream_tag_leaderboard')}) WHERE rank <= 2"
        )
        leaderboard_df = scan_table(spark, root, reports.REPORT)
        assert_same_table(leaderboard_df.toArrow(), run_sql(top_two_sql, data_dir))


def test_leaderboard_promotes_next_entity_when_top_entity_changes_tag(
    spark, deliver, root
):
    def update_leaderboard(*records):
        reports.tag_leaderboard(
            deliver("load_records", *records), root, limit=1
        ).awaitTermination()
        return sorted_rows(scan_table(spark, root, reports.REPORT).select("tag", "id"))

    assert update_leaderboard(
        make_record(1, 1, id_=1, hp=9), make_record(2, 1, id_=2, hp=5)
    ) == [("x", 1)]
    assert update_leaderboard(make_record(3, 3, id_=1, tags="y", hp=9)) == [
        ("x", 2),
        ("y", 1),
    ]
    late_record = make_record(4, 2, id_=1, hp=99)
    assert update_leaderboard(late_record) == [("x", 2), ("y", 1)]


def test_watermark_bounds_state_and_counts_rows_within_max_lateness(
    spark, deliver, root
):
    def run_query(*minutes):
        responses = [
            make_response("u", "detail", "", minute, response_id=minute)
            for minute in minutes
        ]
        query = crawl.fetch_health(
            deliver("responses", *responses), root, max_lateness="3 hours"
        )
        query.awaitTermination()
        return query

    run_query(1, 2, 2, 500, 600)
    state_operators = run_query(499, 500).lastProgress.stateOperators
    assert sorted(operator.numRowsTotal for operator in state_operators) == [2, 3]
    hourly_df = scan_table(spark, root, crawl.HOURLY_HEALTH).sort("hour_start")
    assert [row.n_responses for row in hourly_df.collect()] == [2, 2, 1]


def test_late_response_updates_published_match(spark, deliver, root):
    def update_matches(requests, responses):
        streams = deliver("fetch_queue", *requests), deliver("responses", *responses)
        crawl.match_requests(*streams, root).awaitTermination()
        return (
            scan_table(spark, root, crawl.MATCHES)
            .select("response_id", "wait_ms")
            .collect()
        )

    def response_at(response_id, minute):
        return make_response("u", "detail", "", minute, response_id=response_id)

    assert update_matches(
        [(1, "u", timestamp_at(7))], [response_at(1, 6.999), response_at(2, 17.001)]
    ) == [(None, None)]
    assert update_matches([], [response_at(3, 17)]) == [(3, 600_000)]
    assert update_matches([], [response_at(5, 7), response_at(4, 7)]) == [(4, 0)]


def test_change_on_either_join_side_updates_or_deletes_member_link(
    spark, deliver, root
):
    def update_links(*responses):
        crawl.resolve_members(deliver("responses", *responses), root).awaitTermination()
        return (
            scan_table(spark, root, crawl.MEMBER_LINKS).select("state", "id").collect()
        )

    assert update_links(make_response("m", "member", make_member("d"))) == [
        ("waiting", None)
    ]
    assert update_links(make_response("d", "detail", make_detail(3))) == [
        ("resolved", 3)
    ]
    assert update_links(make_response("m", "member", None, minute=1, status=500)) == []
