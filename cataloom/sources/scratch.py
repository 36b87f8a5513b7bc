"""Intermediate tables in the cluster's shared folder, `spark.checkpoint.dir`.

Writing a frame there cuts its lineage in a way that survives the loss of any executor. It also
gives the planner the frame's true size, so that Spark broadcasts it only if it is small and can
split a skewed join against it otherwise.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from cataloom.sources.files import Folder

_Result = TypeVar("_Result")

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors.

    It may be unset only in local mode, which falls back to a temporary directory deleted on exit.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="cataloom-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the active `scratch_scope`, or else the shared directory."""
    return f"{_scope_folder.get() or shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(
    df: DataFrame,
    *,
    partition_by: Sequence[str] = (),
    session: SparkSession | None = None,
) -> DataFrame:
    """Write `df` to a scratch directory as Parquet and read it back, using `session` if given."""
    spark = session or df.sparkSession
    path = new_folder(spark, "stage")
    df.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_all(*frames: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(
        frames[0].sparkSession, (partial(materialize, df) for df in frames)
    )


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], _Result]]
) -> list[_Result]:
    """Run independent jobs concurrently to make use of idle cores.

    Jobs inherit the caller's job group and scratch scope. If a job fails, its exception is raised
    after all jobs have finished.
    """
    # Each wrapper needs its own copy of Spark's local properties, as running queries mutate them.
    wrapped_jobs = [inheritable_thread_target(spark)(job) for job in jobs]
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(copy_context().run, job) for job in wrapped_jobs]
    return [future.result() for future in futures]


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables materialized inside this context on exit."""
    parent = Folder(spark, shared_folder(spark))
    scope_name = f"scope-{uuid.uuid4().hex}"
    token = _scope_folder.set(parent.path_of(scope_name))
    try:
        yield
    finally:
        _scope_folder.reset(token)
        parent.remove(scope_name)
