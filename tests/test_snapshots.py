import random
import threading
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from cataloom.sources.scratch import (
    materialize,
    scratch_scope,
    shared_folder,
    run_concurrently,
)
from cataloom.sources.snapshots import (
    Partitioned,
    Patch,
    Snapshot,
    create_missing,
    rewrite_patched,
)
from cataloom.sources.tables import create_small_df
from tests.support import sorted_rows


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_small_df(
        spark, rows, "key bigint, value string"
    ).coalesce(1)


def test_publish_preserves_old_versions_and_unchanged_tables(spark, root, pairs):
    first = Snapshot.open(spark, root).publish(
        {"a": pairs((1, "x")), "b": pairs()}, note="kept"
    )
    first.publish({"a": pairs((2, "y"))})
    latest = Snapshot.open(spark, root)
    assert (latest.version, latest.properties) == (2, {"note": "kept"})
    assert latest.read("a").collect() == [(2, "y")]
    assert latest.read("b").collect() == []
    assert Snapshot.open(spark, root, version=1).read("a").collect() == [(1, "x")]


def test_column_names_support_special_characters(spark, root, pairs):
    snapshot = Snapshot.open(spark, root).publish(
        {"a": pairs((1, "x")).toDF("a.b", "c`d")}
    )
    assert snapshot.read("a").first().asDict() == {"a.b": 1, "c`d": "x"}


def test_reading_unknown_table_raises_key_error(spark, root):
    with pytest.raises(KeyError, match="no table 'a'"):
        Snapshot.open(spark, root).read("a")


def test_partial_write_is_not_visible_and_needs_no_cleanup(spark, root, pairs):
    snapshot = Snapshot.open(spark, root).publish(
        {"a": pairs((1, "x")), "b": pairs((1, "x"))}
    )
    failing_df = spark.range(1).select(
        raise_error("made-up failure").cast("string").alias("value")
    )
    with pytest.raises(PySparkException, match="made-up failure"):
        snapshot.publish({"a": pairs((2, "y")), "b": failing_df})
    assert len(list(Path(root).glob("a/*/_SUCCESS"))) == 2
    assert Snapshot.open(spark, root).read("a").collect() == [(1, "x")]

    retried = Snapshot.open(spark, root).publish(
        {"a": pairs((2, "y")), "b": pairs((2, "y"))}
    )
    assert retried.read("a").collect() == retried.read("b").collect() == [(2, "y")]


def test_conflicting_concurrent_write_is_rejected(spark, root, pairs):
    base_snapshot = Snapshot.open(spark, root)
    base_snapshot.publish({"a": pairs((1, "fast"))})
    with pytest.raises(FileExistsError):
        base_snapshot.publish({"a": pairs((1, "slow"))})
    assert Snapshot.open(spark, root).read("a").collect() == [(1, "fast")]


def test_unused_paths_lists_only_unreferenced_directories(spark, root, pairs):
    first = Snapshot.open(spark, root).publish({"a": pairs((1, "x"))})
    third = first.publish({"a": pairs((2, "y"))}).publish(
        {"a": Patch(pairs((3, "z")), ["key"])}
    )
    assert third.unused_paths() == [str(path) for path in Path(root).glob("a/v1-*")]
    assert first.unused_paths() == []


def test_patch_must_match_table_schema_and_key(spark, root, pairs):
    snapshot = create_missing(spark, root, {"a": "key bigint, value string"})
    snapshot = snapshot.publish({"a": Patch(pairs((1, "x")), ["key"])})
    with pytest.raises(ValueError, match="has columns"):
        snapshot.publish({"a": Patch(pairs().drop("value"), ["key"])})
    with pytest.raises(ValueError, match="is patched by"):
        snapshot.publish({"a": Patch(pairs(), ["value"])})


@pytest.mark.parametrize("n_stored", [5, 20_000])
def test_patches_preserve_base_files_and_compaction_preserves_rows(
    spark, root, pairs, n_stored
):
    rng = random.Random(n_stored)
    expected = [(key, "stored") for key in range(n_stored)]
    snapshot = Snapshot.open(spark, root).publish({"a": pairs(*expected)})
    base_files = set(snapshot.read("a").inputFiles())
    for step in range(9):
        scope_keys = rng.sample(range(9), 3)
        rows = [
            (key, f"{step}.{n}") for key in scope_keys for n in range(rng.randrange(3))
        ]
        patch = Patch(
            pairs(*rows), ["key"], scope=pairs(*((key, "") for key in scope_keys))
        )
        snapshot = snapshot.publish({"a": patch})
        expected = [row for row in expected if row[0] not in scope_keys] + rows
        assert sorted_rows(Snapshot.open(spark, root).read("a").toArrow()) == sorted(
            expected
        )
    assert base_files <= set(snapshot.read("a").inputFiles())

    compacted_df = rewrite_patched(snapshot).read("a")
    assert sorted_rows(compacted_df.toArrow()) == sorted(expected)
    assert len({Path(file).parent for file in compacted_df.inputFiles()}) == 1


def test_key_lookup_applies_all_patches(spark, root, pairs):
    snapshot = Snapshot.open(spark, root).publish(
        {"a": pairs(*((key, "old") for key in range(5)))}
    )
    snapshot = snapshot.publish(
        {"a": Patch(pairs((1, "new"), (2, "new"), (4, "new")), ["key"])}
    )
    snapshot = snapshot.publish(
        {"a": Patch(pairs((1, "newer")), ["key"], pairs((1, ""), (2, "")))}
    )
    lookup_df = pairs(*((key, "") for key in (0, 1, 1, 2, 9, None)))
    assert sorted_rows(snapshot.read("a", lookup_df.select("key"))) == [
        (0, "old"),
        (1, "newer"),
    ]
    with pytest.raises(ValueError, match="is patched by"):
        snapshot.read("a", lookup_df.select("value"))


def test_keyless_patches_append_and_skip_compaction(spark, root, pairs):
    snapshot = Snapshot.open(spark, root)
    for _ in range(4):
        snapshot = snapshot.publish({"a": Patch(pairs((1, "x")))})
    assert snapshot.read("a").collect() == [(1, "x")] * 4
    assert rewrite_patched(snapshot).version == snapshot.version


def test_single_partition_can_be_read_directly(spark, root, pairs):
    partitioned = Partitioned(pairs((1, "x"), (-2, "y")), "key")
    snapshot = Snapshot.open(spark, root).publish({"a": partitioned})
    assert sorted_rows(snapshot.read("a")) == [(-2, "y"), (1, "x")]
    assert spark.read.parquet(f"{root}/a/*/key=-2").select("value").collect() == [
        ("y",)
    ]


def test_partitions_can_be_published_as_tables_even_if_empty(spark, root, pairs):
    partitioned = Partitioned(
        pairs((1, "x"), (2, "y")), "value", as_tables={"x": ["key"], "z": ["key"]}
    )
    Snapshot.open(spark, root).publish({"a": partitioned})
    assert Snapshot.open(spark, root).read("x").collect() == [(1,)]
    assert Snapshot.open(spark, root).read("z").collect() == []


def test_scratch_scope_cleans_up_only_its_own_tables(spark, pairs):
    def get_data_dir(df):
        return Path(df.inputFiles()[0].removeprefix("file://")).parent

    outer_dir = get_data_dir(materialize(pairs((1, "x"))))
    with scratch_scope(spark):
        inner_dir = get_data_dir(materialize(pairs((1, "x"))))
        assert inner_dir.exists()
    assert outer_dir.exists() and not inner_dir.exists()
    assert inner_dir.is_relative_to(spark.conf.get("spark.checkpoint.dir"))


def test_concurrent_jobs_inherit_isolated_local_properties(spark):
    sc = spark.sparkContext
    barrier = threading.Barrier(2)

    def run_job(name):
        inherited = sc.getLocalProperty("owner")
        sc.setLocalProperty("owner", name)
        barrier.wait(timeout=60)
        return inherited, sc.getLocalProperty("owner")

    sc.setLocalProperty("owner", "caller")
    results = run_concurrently(spark, [partial(run_job, "a"), partial(run_job, "b")])
    assert results == [("caller", "a"), ("caller", "b")]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=sc))
