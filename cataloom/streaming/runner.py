"""Helpers for streaming from Parquet folders and committing micro-batches as snapshots."""

import math
import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cataloom.operators.relational import build_pushdown_filter
from cataloom.schemas import TABLE_SCHEMAS
from cataloom.sources.files import Folder
from cataloom.sources.scratch import materialize, new_folder, scratch_scope
from cataloom.sources.snapshots import Change, Snapshot, rewrite_patched
from cataloom.sources.tables import read_table

BatchChanges = Callable[[Snapshot, DataFrame], Mapping[str, Change]]

_MIN_FILE_ROWS = 10_000
_MIN_BYTES_PER_STATE_PARTITION = 2**20
_MAX_BYTES_PER_STATE_PARTITION = 32 * 2**20
_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# State has one row per key, so it needs an on-disk store with changelog checkpointing. These
# defaults apply only to settings that the session has not configured.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Each partition retains a write buffer between batches, and an executor may host many.
    "spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB": "16",
}
_query_start_lock = threading.Lock()


@dataclass(frozen=True)
class StreamOptions:
    """Trigger, state store and compaction options for a streaming job.

    Attributes:
        every: the trigger interval, such as '1 minute'. None processes available data and stops.
        state_partitions: the number of state partitions, defaulting to the session's shuffle
            partitions. Each adds a task and a few files per batch. It is fixed on the first run.
        rewrite_after: the number of patches after which a table is compacted between batches. None
            disables this; run `rewrite_patched` instead while the stream is stopped.
    """

    every: str | None = None
    state_partitions: int | None = None
    rewrite_after: int | None = 32


CATCH_UP = StreamOptions()


def read_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from `folder` using the declared schema of `table`."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def replay_table(
    spark: SparkSession, data_dir: str, table: str, n_batches: int = 3
) -> DataFrame:
    """Replay a stored table as a stream of about `n_batches` micro-batches, for a backfill.

    Batches consist of whole files. A table with too few files is first copied into enough smaller
    files to use all cores in every batch.
    """
    df = read_table(spark, data_dir, table)
    folder = f"{data_dir}/{table}.parquet"
    n_files = len(df.inputFiles())
    if n_files < max(n_batches, 2):
        rows_per_batch = df.count() / n_batches
        n_tasks = min(
            spark.sparkContext.defaultParallelism, 1 + rows_per_batch // _MIN_FILE_ROWS
        )
        folder = new_folder(spark, table)
        df.write.option(
            "maxRecordsPerFile", math.ceil(rows_per_batch / n_tasks)
        ).parquet(folder)
        n_files = len(spark.read.schema(df.schema).parquet(folder).inputFiles())
    return read_stream(spark, folder, table, math.ceil(n_files / n_batches))


def replay_options(spark: SparkSession, data_dir: str, table: str) -> StreamOptions:
    """Return options for a job that stops after `replay_table`, so the table bounds its state size.

    Replay batches grow with the table, and Spark never splits state partitions. For a large table,
    the partition count scales to keep the data per task constant, whatever the session default.
    """
    size_bytes = Folder(spark, data_dir).size(f"{table}.parquet")
    min_partitions = math.ceil(size_bytes / _MAX_BYTES_PER_STATE_PARTITION)
    max_partitions = 2 + size_bytes // _MIN_BYTES_PER_STATE_PARTITION
    with _query_start_lock:
        default = int(spark.conf.get(_SHUFFLE_PARTITIONS))
    return StreamOptions(
        state_partitions=max(min_partitions, min(max_partitions, default))
    )


def read_by_keys(snapshot: Snapshot, name: str, keys: DataFrame) -> DataFrame:
    """Read the rows matching `keys`. For small batches, predicate pushdown skips other pages."""
    return snapshot.read(name, keys).filter(build_pushdown_filter(keys))


def publish_stream(
    updates: DataFrame,
    root: str,
    build_changes: BatchChanges,
    options: StreamOptions = CATCH_UP,
    condense: Callable[[DataFrame], DataFrame] | None = lambda batch: batch,
) -> StreamingQuery:
    """Start a query that commits `build_changes(snapshot, batch)` to `root` for each micro-batch.

    The checkpoint is stored alongside the tables, so restarting with the same `root` resumes the
    query. If it stops just after a commit, Spark replays that batch. The manifest records the last
    batch ID, which makes commits idempotent.

    Args:
        updates: the streaming DataFrame, run in update mode.
        root: the folder that contains the tables.
        build_changes: builds the changes to commit from the latest snapshot and a batch.
        options: the trigger, state store and compaction options.
        condense: reduces a batch before it is materialized, using operations unsupported on
            streams. None skips materialization, which is only suitable for stateless streams.
    """
    spark = updates.sparkSession

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            # Run the stateful plan once, even for a replayed batch, whose state may be uncommitted.
            df = materialize(condense(batch), session=spark) if condense else batch
            snapshot = Snapshot.open(spark, root)
            if snapshot.properties.get("last_batch_id") != batch_id:
                snapshot = snapshot.publish(
                    build_changes(snapshot, df), last_batch_id=batch_id
                )
        if options.rewrite_after:
            rewrite_patched(snapshot, options.rewrite_after)

    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    writer = (
        updates.writeStream.outputMode("update")
        .trigger(**trigger)
        .foreachBatch(publish_batch)
    )
    with _query_start_lock, _state_settings(spark, options):
        return writer.start(checkpointLocation=f"{root}/_progress")


@contextmanager
def _state_settings(spark: SparkSession, options: StreamOptions) -> Iterator[None]:
    """Apply state settings temporarily. A query copies them on start, so restoring them is safe."""
    original = {
        key: spark.conf.get(key, None)
        for key in (*_STATE_DEFAULTS, _SHUFFLE_PARTITIONS)
    }
    overrides = {
        key: value for key, value in _STATE_DEFAULTS.items() if original[key] is None
    }
    if options.state_partitions:
        overrides[_SHUFFLE_PARTITIONS] = str(options.state_partitions)
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in overrides:
            if original[key] is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, original[key])
