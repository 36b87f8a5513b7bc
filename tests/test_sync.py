import pytest

from cataloom.operators import records as record_ops
from cataloom.plans import history, sync
from cataloom.queries.sql import duckdb_sql
from cataloom.sources.catalogue import catalogue_rows, create_tables
from cataloom.sources.scratch import materialize
from cataloom.sources.snapshots import Snapshot
from cataloom.sources.tables import read_catalogue, read_table
from tests.builders import timestamp_at, make_record, table
from tests.support import (
    assert_same_table,
    run_sql,
    sorted_rows,
    stop_before_publishing,
)

LOADED_ROWS = [
    (1, "n", "x", "s1", 11),
    (1, "n", "x", "s3", 30),
    (2, "n", "x", None, None),
    (4, "n", "x", "s1", 0),
]
UNCHANGED_ROWS = [(3, "old", "y", "s1", 10), (3, "old", "y", "s2", 10)]


@pytest.fixture
def stored(spark, root):
    entity_df = table(spark, "entity", [(id_, "old", "y") for id_ in (1, 2, 3)])
    attr_rows = [(id_, attr, 10) for id_ in (1, 2, 3, 99) for attr in ("s1", "s2")]
    return create_tables(spark, root, entity_df, table(spark, "entity_attr", attr_rows))


@pytest.fixture
def records(spark):
    rows = [
        make_record(1, 2, id_=1, s1=11, s3=30),
        make_record(2, 2, id_=2),
        make_record(3, 2, id_=4, s2=5),
        make_record(4, 2, id_=4, s1=0),
        make_record(5, 1, id_=4, s2=6),
    ]
    return record_ops.latest_record_per_key(table(spark, "load_records", rows))


@pytest.fixture
def odd_records(spark, odd_dir):
    return materialize(
        record_ops.latest_record_per_key(read_table(spark, odd_dir, "load_records"))
    )


def read_load_report(snapshot):
    return dict(snapshot.read(sync.LOAD_REPORT).collect())


def read_entity_and_attr_rows(snapshot):
    return sorted_rows(snapshot.read("entity")), sorted_rows(
        snapshot.read("entity_attr")
    )


def test_tables_are_created_empty_with_declared_schemas(spark, root):
    snapshot = create_tables(spark, root)
    assert snapshot.read("entity").schema == table(spark, "entity", []).schema
    assert read_entity_and_attr_rows(snapshot) == ([], [])


def test_create_tables_is_idempotent(spark, root, stored):
    assert create_tables(spark, root).version == stored.version


def test_sync_fully_replaces_incoming_entities_and_is_idempotent(stored, records):
    first_run = sync.sync_incremental(stored, records)
    assert sorted_rows(catalogue_rows(first_run)) == sorted_rows(
        LOADED_ROWS + UNCHANGED_ROWS
    )
    assert first_run.read("entity_attr").filter("entity_id = 99").count() == 2
    assert read_load_report(first_run) == {
        "entities_written": 3,
        "attrs_written": 3,
        "attrs_deleted": 3,
    }

    second_run = sync.sync_incremental(first_run, records)
    assert read_entity_and_attr_rows(second_run) == read_entity_and_attr_rows(first_run)
    assert read_load_report(second_run)["attrs_deleted"] == 0


def test_sync_does_not_rewrite_existing_files(stored, records):
    synced = sync.sync_incremental(stored, records)
    files_before, files_after = (
        set(snapshot.read("entity_attr").inputFiles()) for snapshot in (stored, synced)
    )
    assert files_before < files_after


def test_initial_sync_matches_full_refresh_and_leaves_no_patch(
    spark, tmp_path, records
):
    synced = sync.sync_incremental(create_tables(spark, tmp_path / "a"), records)
    refreshed = sync.full_refresh(create_tables(spark, tmp_path / "b"), records)
    assert read_entity_and_attr_rows(synced) == read_entity_and_attr_rows(refreshed)
    files = synced.read("entity_attr").inputFiles()
    assert (
        sorted_rows(spark.read.parquet(*files))
        == read_entity_and_attr_rows(refreshed)[1]
    )


def test_empty_sync_preserves_data_and_reports_zero_counts(stored, records):
    synced = sync.sync_incremental(stored, records.filter("false"))
    assert read_entity_and_attr_rows(synced) == read_entity_and_attr_rows(stored)
    assert set(read_load_report(synced).values()) == {0}


def test_full_refresh_overwrites_all_existing_rows(stored, records):
    refreshed = sync.full_refresh(stored, records)
    assert sorted_rows(catalogue_rows(refreshed)) == LOADED_ROWS
    assert refreshed.read("entity_attr").count() == 3


def test_sync_matches_sequential_delete_and_upsert(spark, root, odd_dir, odd_records):
    entity_df, attrs_df = read_catalogue(spark, odd_dir)
    incoming_df = record_ops.unpivot_attrs(odd_records)
    existing_keys_df = record_ops.existing_keys(attrs_df, odd_records)
    stale_keys_df = existing_keys_df.subtract(record_ops.distinct_keys(incoming_df))
    assert sorted_rows(stale_keys_df) == sorted_rows(
        record_ops.stale_keys(attrs_df, odd_records)
    )

    synced = sync.sync_incremental(
        create_tables(spark, root, entity_df, attrs_df), odd_records
    )
    assert read_entity_and_attr_rows(synced) == (
        sorted_rows(
            record_ops.upsert_entities(
                entity_df, record_ops.project_entities(odd_records)
            )
        ),
        sorted_rows(
            record_ops.upsert_attrs(
                record_ops.delete_attrs(attrs_df, stale_keys_df), incoming_df
            )
        ),
    )


def test_sync_changed_only_matches_incremental_sync(
    spark, tmp_path, odd_dir, odd_records
):
    target_a, target_b = (
        create_tables(spark, tmp_path / n, *read_catalogue(spark, odd_dir))
        for n in "ab"
    )
    synced = sync.sync_changed_only(target_a, odd_records)
    assert read_entity_and_attr_rows(synced) == read_entity_and_attr_rows(
        sync.sync_incremental(target_b, odd_records)
    )

    resynced = sync.sync_changed_only(synced, odd_records)
    assert {row.status for row in resynced.read(sync.LOAD_OUTCOMES).collect()} == {
        "unchanged"
    }
    assert read_load_report(resynced)["entities_written"] == 0


def test_upserts_delete_nothing_and_are_idempotent(stored, records):
    def upsert_entities_and_attrs(snapshot):
        snapshot = sync.upsert_entities(snapshot, record_ops.project_entities(records))
        return sync.upsert_attrs(snapshot, record_ops.unpivot_attrs(records))

    upserted = upsert_entities_and_attrs(stored)
    first_entity_attrs_df = upserted.read("entity_attr").filter("entity_id = 1")
    assert sorted_rows(first_entity_attrs_df) == [
        (1, "s1", 11),
        (1, "s2", 10),
        (1, "s3", 30),
    ]
    assert read_entity_and_attr_rows(
        upsert_entities_and_attrs(upserted)
    ) == read_entity_and_attr_rows(upserted)


def test_delete_attrs_counts_matched_rows_once_and_is_idempotent(spark, stored):
    key_rows = [
        (1, "s1"),
        (1, "s1"),
        (1, "s2"),
        (2, "S1"),
        (2, None),
        (None, "s1"),
        (99, "s2"),
    ]
    keys_df = table(spark, "attr_deletes", key_rows)
    first_run = sync.delete_attrs(stored, keys_df)
    second_run = sync.delete_attrs(first_run, keys_df)
    assert (read_load_report(first_run), read_load_report(second_run)) == (
        {"attrs_deleted": 3},
        {"attrs_deleted": 0},
    )
    assert read_entity_and_attr_rows(second_run) == read_entity_and_attr_rows(first_run)
    assert (
        stored.read("entity_attr").count(),
        first_run.read("entity_attr").count(),
    ) == (8, 5)


@pytest.mark.parametrize("loads_per_commit", [1, 2])
def test_replay_result_is_independent_of_commit_size(
    spark, root, odd_dir, loads_per_commit
):
    snapshot = create_tables(spark, root, *read_catalogue(spark, odd_dir))
    runs_df, records_df = (
        read_table(spark, odd_dir, name) for name in ("load_runs", "load_records")
    )
    partial_snapshot = sync.replay_loads(
        snapshot, runs_df.filter("load_id < 3"), records_df, loads_per_commit
    )
    replayed_df = catalogue_rows(
        sync.replay_loads(partial_snapshot, runs_df, records_df, loads_per_commit)
    )
    assert_same_table(
        replayed_df.toArrow(), run_sql(duckdb_sql("replay_loads"), odd_dir)
    )


def test_replay_resumes_after_last_published_load(spark, root, stored):
    runs_df = table(
        spark, "load_runs", [(load_id, None, timestamp_at(0)) for load_id in (1, 2, 3)]
    )
    records_df = table(
        spark, "load_records", [make_record(n, n, id_=10 + n) for n in (1, 2, 3, 4)]
    )
    with stop_before_publishing(version=stored.version + 2):
        sync.replay_loads(stored, runs_df, records_df, loads_per_commit=1)
    interrupted = Snapshot.open(spark, root)
    assert interrupted.properties["last_load_id"] == 1

    late_records_df = table(spark, "load_records", [make_record(9, 1, id_=50)])
    resumed = sync.replay_loads(interrupted, runs_df, records_df.union(late_records_df))
    assert {row.id for row in resumed.read("entity").collect()} == {1, 2, 3, 11, 12, 13}
    assert sync.replay_loads(resumed, runs_df, records_df).version == resumed.version


def test_empty_full_load_truncates_tables(spark, stored):
    runs_df = table(
        spark, "load_runs", [(1, None, timestamp_at(0)), (2, "full", timestamp_at(0))]
    )
    records_df = table(spark, "load_records", [make_record(1, 1, id_=7, hp=1)])
    assert read_entity_and_attr_rows(
        sync.replay_loads(stored, runs_df, records_df)
    ) == ([], [])


def test_applying_change_feed_reproduces_synced_table(
    spark, tmp_path, odd_dir, odd_records
):
    entity_df, attrs_df = read_catalogue(spark, odd_dir)
    records_df = read_table(spark, odd_dir, "load_records")
    values = {(row.entity_id, row.attr): row.value for row in attrs_df.collect()}
    changes_df = history.attr_change_feed(records_df, attrs_df, tmp_path / "feed")
    for change in changes_df.sort("load_id").collect():
        assert values.pop((change.entity_id, change.attr), None) == change.old_value
        if change.change != "delete":
            values[change.entity_id, change.attr] = change.new_value

    synced = sync.sync_incremental(
        create_tables(spark, tmp_path / "t", entity_df, attrs_df), odd_records
    )
    assert read_entity_and_attr_rows(synced)[1] == sorted_rows(
        (*key, value) for key, value in values.items()
    )
