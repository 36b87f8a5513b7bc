"""Jobs that fetch URLs. Fetching has side effects, so responses are persisted before use.

Responses are appended to a 'responses' table with the standard response log schema, so any job
that reads a response log can also read a live crawl.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftleft,
    spark_partition_id,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from cataloom.functions.documents import is_successful
from cataloom.operators.documents import decode_latest_documents
from cataloom.operators.hops import (
    source_from_documents,
    union_hops,
    source_from_responses,
    follow_links,
)
from cataloom.operators.links import DEFAULT_COLLECTIONS
from cataloom.operators.relational import (
    count_distinct_by,
    global_max,
    lookup_join,
    disable_broadcast_if_large,
)
from cataloom.plans.ingest import load_hops
from cataloom.plans.sync import INCREMENTAL, check_mode
from cataloom.schemas import DEFAULT_LAYOUT, TABLE_SCHEMAS, SourceLayout
from cataloom.sources.catalogue import create_tables
from cataloom.sources.scratch import materialize, scratch_scope
from cataloom.sources.snapshots import Patch, Snapshot, create_missing, publish_table
from cataloom.sources.transports import Transport

RESPONSES = "responses"
FETCH_QUEUE = "fetch_queue"
REFRESHED_URLS = "refreshed_urls"

MAX_PARALLEL = 64
MAX_AGE = timedelta(days=7)

# Default URLs per request slot in a batch. Very long queues use more to cap the number of batches.
_URLS_PER_SLOT = 2_000
_MAX_WAVES = 64


def fetch_urls(
    queue: DataFrame,
    transport: Transport,
    root: str,
    max_parallel: int = MAX_PARALLEL,
    urls_per_commit: int | None = None,
) -> DataFrame:
    """Fetch each queued `url` that has no response in `root` yet, and return all stored responses.

    Returns `url, status, body, error, ok`. Failures are stored like any other response and are not
    retried here; use `refresh_crawl` to retry them.

    Args:
        queue: any DataFrame with a `url` column. Duplicate, null and empty URLs are ignored.
        transport: the transport used to fetch responses.
        root: the directory of the response log.
        max_parallel: the maximum number of concurrent requests across the cluster.
        urls_per_commit: the approximate batch size for committing responses. An interruption loses
            at most one batch. The default is derived from `max_parallel` and the queue length.
    """
    fetcher = _Fetcher(transport, root, max_parallel, urls_per_commit)
    responses = fetcher.answer(queue, kind="unknown")
    return responses.select(
        "url", "status", "body", "error", is_successful().alias("ok")
    )


def crawl_sites(
    sites: DataFrame,
    transport: Transport,
    crawl_dir: str,
    root: str,
    collection_names: Sequence[str] | None = DEFAULT_COLLECTIONS,
    mode: str = INCREMENTAL,
    layout: SourceLayout = DEFAULT_LAYOUT,
    max_parallel: int = MAX_PARALLEL,
    urls_per_commit: int | None = None,
    require_indexes: bool = False,
) -> Snapshot:
    """Crawl the named collections of all sites hop by hop, then load the catalogue in `root`.

    Each response is stored once in `crawl_dir`. Rerun with the same directory to resume an
    interrupted crawl, and use `refresh_crawl` to keep it up to date. With `require_indexes`, an
    unavailable site aborts the crawl before anything is loaded, so an outage cannot empty the
    tables in 'full' mode. That failure is also stored, so use a new directory when retrying.
    """
    check_mode(mode)
    fetcher = _Fetcher(transport, crawl_dir, max_parallel, urls_per_commit)

    def fetch_documents(links: DataFrame, kind: str) -> DataFrame:
        return source_from_responses(fetcher.answer(links, kind), layout)(links, kind)

    with scratch_scope(sites.sparkSession):
        hops = follow_links(
            sites, fetch_documents, collection_names, layout, require_indexes
        )
        return load_hops(
            create_tables(sites.sparkSession, root),
            sites,
            hops,
            collection_names,
            mode,
            layout,
        )


def refresh_crawl(
    sites: DataFrame,
    transport: Transport,
    crawl_dir: str,
    root: str,
    collection_names: Sequence[str] | None = DEFAULT_COLLECTIONS,
    started_at: datetime | None = None,
    max_age: timedelta = MAX_AGE,
    layout: SourceLayout = DEFAULT_LAYOUT,
    max_parallel: int = MAX_PARALLEL,
) -> Snapshot:
    """Recrawl, fetching only new, failed or stale URLs, and sync the catalogue.

    Each response is appended to the log in `crawl_dir` and becomes the latest for its URL, even if
    a failure supersedes a success. The 'refreshed_urls' table is published with the catalogue in
    `root`. It has `hop, url, reason, status, usable, id` for every URL reached, where `reason` is
    'new', 'failed', 'stale' or, for URLs that were not fetched, 'fresh'.

    Args:
        started_at: identifies the run and is the reference time for response age. Rerunning with
            the same value fetches only what that run has not stored. By default an unfinished run
            is resumed if there is one; otherwise a new run starts at the current time.
        max_age: the age beyond which a usable response is considered stale.
    """
    spark = sites.sparkSession
    log = _begin_run(open_log(spark, crawl_dir), started_at)
    run = log.properties["run"]
    fetcher = _Fetcher(transport, crawl_dir, max_parallel, first_id=run["first_id"])
    lookup_previous = source_from_responses(
        log.read(RESPONSES).filter(col("response_id") < run["first_id"]), layout
    )
    is_stale = unix_micros("fetched_at") < run["start"] - max_age // timedelta(
        microseconds=1
    )
    freshness = when(is_stale, "stale").otherwise("fresh")

    def refresh_documents(links: DataFrame, kind: str) -> DataFrame:
        reason = when(col("response_id").isNull(), "new").when(
            col(kind).isNull(), "failed"
        )
        previous = lookup_previous(links, kind).drop("body")
        classified = materialize(
            previous.withColumn("due", reason.otherwise(freshness))
        )
        to_fetch = classified.filter("due <> 'fresh'")
        responses = fetcher.answer(to_fetch, kind, timestamp_micros(lit(run["stamp"])))
        refreshed = source_from_responses(responses, layout)(to_fetch, kind).drop(
            "body"
        )
        reasons = disable_broadcast_if_large(to_fetch.select("url", "due"))
        return classified.filter("due = 'fresh'").unionByName(
            refreshed.join(reasons, "url")
        )

    with scratch_scope(spark):
        hops = follow_links(sites, refresh_documents, collection_names, layout)
        valid_id = when(col("rejection").isNull(), col("detail.id")).alias("id")
        columns = [
            "hop",
            "url",
            col("due").alias("reason"),
            "status",
            "usable",
            valid_id,
        ]
        audit_tables = {REFRESHED_URLS: union_hops(hops).select(columns)}
        catalogue = create_tables(spark, root)
        updated_catalogue = load_hops(
            catalogue,
            sites,
            hops,
            collection_names,
            INCREMENTAL,
            layout,
            **audit_tables,
        )
    open_log(spark, crawl_dir).publish({}, run=run | {"finished": True})
    return updated_catalogue


def refetch_frontier(
    sites: DataFrame,
    responses: DataFrame,
    out_dir: str,
    layout: SourceLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Publish a queue of the URLs a crawl of all collections needs but has no usable response for.

    The output columns are `hop, url, reason, n_attempts`.
    """
    with scratch_scope(sites.sparkSession):
        documents = materialize(decode_latest_documents(responses, layout))
        reached = union_hops(
            follow_links(sites, source_from_documents(documents), None, layout)
        )
        reason = when(~col("succeeded"), "failed").otherwise(col("dead_end"))
        frontier = reached.filter("NOT usable").select(
            "hop", "url", reason.alias("reason")
        )
        attempts = lookup_join(responses, frontier, ["url"], "left_semi")
        attempt_counts = count_distinct_by(
            attempts, ["url"], "response_id", "n_attempts"
        )
        queue = lookup_join(frontier, attempt_counts, ["url"], "left").fillna(
            {"n_attempts": 0}
        )
        return publish_table(queue, out_dir, FETCH_QUEUE)


def open_log(
    spark: SparkSession, crawl_dir: str, responses: DataFrame | None = None
) -> Snapshot:
    """Open the response log in `crawl_dir`. If missing, create it empty or from `responses`."""
    schema_or_df = TABLE_SCHEMAS[RESPONSES] if responses is None else responses
    return create_missing(spark, crawl_dir, {RESPONSES: schema_or_df})


@dataclass(frozen=True)
class _Fetcher:
    """Appends fetched responses to the log in `crawl_dir`, ignoring rows before `first_id`."""

    transport: Transport
    crawl_dir: str
    max_parallel: int
    urls_per_commit: int | None = None
    first_id: int = -(2**63)

    def __post_init__(self) -> None:
        if self.max_parallel < 1:
            raise ValueError("max_parallel must be at least 1")

    def answer(
        self, queue: DataFrame, kind: str, fetched_at: Column | None = None
    ) -> DataFrame:
        """Fetch and store a response for each queued URL without one, and return all responses."""
        log = open_log(queue.sparkSession, self.crawl_dir)
        urls = queue.select("url").filter(col("url") != "").distinct()
        timestamp = current_timestamp() if fetched_at is None else fetched_at
        next_id = 0
        with scratch_scope(queue.sparkSession):
            pending = materialize(
                urls.join(self._answers(log).hint("merge"), "url", "left_anti")
            )
            for batch in self._waves(pending):
                next_id = _next_id(log, next_id)
                metadata_columns = dict(
                    response_id=_generate_ids(next_id),
                    kind=lit(kind),
                    fetched_at=timestamp,
                )
                responses = self.transport(batch, self.max_parallel).withColumns(
                    metadata_columns
                )
                new_rows = responses.to(StructType.fromDDL(TABLE_SCHEMAS[RESPONSES]))
                log = log.publish({RESPONSES: Patch(new_rows)})
        return self._answers(log)

    def _answers(self, log: Snapshot) -> DataFrame:
        return log.read(RESPONSES).filter(col("response_id") >= self.first_id)

    def _waves(self, urls: DataFrame) -> list[DataFrame]:
        n_urls = urls.count()
        batch_size = self.urls_per_commit or max(
            self.max_parallel * _URLS_PER_SLOT, n_urls / _MAX_WAVES
        )
        n_batches = math.ceil(n_urls / batch_size)
        if n_batches <= 1:
            return [urls] * n_batches
        with_batch_id = urls.withColumn("wave", pmod(xxhash64("url"), lit(n_batches)))
        partitioned = materialize(
            with_batch_id.repartition("wave"), partition_by=["wave"]
        )
        return [
            partitioned.filter(col("wave") == batch_id).drop("wave")
            for batch_id in range(n_batches)
        ]


def _begin_run(log: Snapshot, started_at: datetime | None) -> Snapshot:
    """Resume or start a run, and return the log with its `run` property set.

    The run's responses get ids starting at `first_id` and the timestamp `stamp`, which is no
    earlier than any stored row's. Timestamps are in microseconds.
    """
    run = log.properties.get("run")
    start_micros = round((started_at or datetime.now(UTC)).timestamp() * 1e6)
    if run and (run["start"] == start_micros or not (started_at or run["finished"])):
        return log
    (last_fetch_micros,) = (
        log.read(RESPONSES).agg(F.max(unix_micros("fetched_at"))).first()
    )
    timestamps = {
        "start": start_micros,
        "stamp": max(start_micros, last_fetch_micros or start_micros),
    }
    return log.publish(
        {}, run={**timestamps, "first_id": _next_id(log), "finished": False}
    )


def _next_id(log: Snapshot, min_id: int = 0) -> int:
    recent_responses = log.read(RESPONSES).filter(col("response_id") >= min_id)
    (max_id,) = global_max(recent_responses, "response_id").first()
    return min_id if max_id is None else max_id + 1


def _generate_ids(first_id: int) -> Column:
    """Generate unique ids, offset by `first_id`, without a shuffle.

    The high bits hold the row's index within its partition, and the low bits the partition id.
    """
    row_index = monotonically_increasing_id().bitwiseAND(2**33 - 1)
    return shiftleft(row_index, 20) + spark_partition_id() + first_id
