"""Crawl, load and report on a catalogue of tagged entities.

Options can be stored in a file, one per line, and passed as @FILE.
"""

import argparse
import inspect
import json
import logging
import os
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from cataloom.functions.attributes import FOCUS_ATTRS
from cataloom.operators.links import DEFAULT_COLLECTIONS
from cataloom.plans import fetching, ingest, reports, sync, updates
from cataloom.queries import named_queries
from cataloom.schemas import DEFAULT_LAYOUT, SourceLayout
from cataloom.sources.catalogue import create_tables, scan_table
from cataloom.sources.scratch import scratch_scope
from cataloom.sources.snapshots import Snapshot, rewrite_patched
from cataloom.sources.tables import read_crawl, read_table, create_small_df
from cataloom.sources.transports import HttpTransport
from cataloom.streaming import sync as streaming_sync
from cataloom.streaming.runner import StreamOptions, read_stream

_MAX_DISPLAY_ROWS = 20

# Spark config for standalone runs only. Submitted jobs get all settings from `spark-submit`.
_STANDALONE_SETTINGS = {
    "spark.sql.shuffle.partitions": os.cpu_count() or 1,
    "spark.ui.enabled": False,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    if args.command is _list_queries:
        _list_queries()
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("cataloom").setLevel(logging.INFO)
    args.command(get_spark_session(), args)


def get_spark_session() -> SparkSession:
    """Get or create the SparkSession for a `spark-submit` or standalone run."""
    is_submitted = "PYSPARK_GATEWAY_PORT" in os.environ
    settings = (
        {} if is_submitted or SparkSession.getActiveSession() else _STANDALONE_SETTINGS
    )
    return SparkSession.builder.appName("cataloom").config(map=settings).getOrCreate()


def _crawl(spark: SparkSession, args: Namespace) -> None:
    """Crawl live sites one link level at a time and load the results."""
    snapshot = fetching.crawl_sites(
        _build_sites_df(spark, args),
        HttpTransport(),
        args.crawl_dir,
        args.catalogue,
        _get_collections(args),
        args.mode,
        _build_layout(args),
        args.max_parallel,
        require_indexes=args.require_indexes,
    )
    _show_rows(snapshot.read(sync.LOAD_REPORT))


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Refresh an earlier crawl by fetching and loading only new, failed or stale URLs."""
    snapshot = fetching.refresh_crawl(
        _build_sites_df(spark, args),
        HttpTransport(),
        args.crawl_dir,
        args.catalogue,
        _get_collections(args),
        max_age=timedelta(hours=args.max_age_hours),
        layout=_build_layout(args),
        max_parallel=args.max_parallel,
    )
    _show_rows(snapshot.read(sync.LOAD_REPORT))


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Load the catalogue from a response log."""
    sites, responses = read_crawl(spark, args.data)
    snapshot = ingest.ingest(
        sites,
        responses,
        args.catalogue,
        _get_collections(args),
        args.mode,
        _build_layout(args),
        args.require_indexes,
    )
    _show_rows(snapshot.read(sync.LOAD_REPORT))


def _update(spark: SparkSession, args: Namespace) -> None:
    """Load changes incrementally, reading only responses added since the last update."""
    sites = read_table(spark, args.data, "api_sites")
    # Use a glob pattern so that the path can be either a single file or a directory.
    stream = read_stream(
        spark, args.inbox or f"{args.data}/{{responses.parquet}}", "responses"
    )
    collections = _get_collections(args)
    layout = _build_layout(args)
    snapshot = updates.ingest_changes(
        sites, stream, args.catalogue, collections, layout
    )
    _show_rows(snapshot.read(sync.LOAD_REPORT))


def _retire(spark: SparkSession, args: Namespace) -> None:
    """Delete entities whose documents have been removed from the source."""
    snapshot = create_tables(spark, args.catalogue)
    responses = read_table(spark, args.data, "responses")
    outcomes = updates.retire_vanished_entities(
        snapshot, responses, _build_layout(args)
    ).read(sync.LOAD_OUTCOMES)
    _show_rows(outcomes.groupBy("state").count())


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the catalogue from all collections, resuming any interrupted backfill."""
    sites, responses = read_crawl(spark, args.data)
    snapshot = ingest.backfill(
        sites, responses, args.catalogue, _build_layout(args), args.require_indexes
    )
    _show_rows(snapshot.read(sync.LOAD_REPORT))


def _replay(spark: SparkSession, args: Namespace) -> None:
    """Apply pending scheduled loads to the catalogue."""
    runs, records = (
        read_table(spark, args.data, name) for name in ("load_runs", "load_records")
    )
    snapshot = sync.replay_loads(create_tables(spark, args.catalogue), runs, records)
    print(f"last load applied: {snapshot.properties.get('last_load_id')}")


def _follow(spark: SparkSession, args: Namespace) -> None:
    """Stream Parquet files from an input directory into the catalogue."""
    stream = read_stream(spark, args.inbox, args.table, args.files_per_batch)
    options = StreamOptions(args.every, args.state_partitions)
    if args.table == "responses":
        query = streaming_sync.ingest_details(
            stream, args.catalogue, _build_layout(args), options
        )
    else:
        query = streaming_sync.sync_records(stream, args.catalogue, options)
    query.awaitTermination()


def _report(spark: SparkSession, args: Namespace) -> None:
    """Publish the six standard reports and show the most dominant combinations."""
    _show_rows(reports.report_on_catalogue(spark, args.catalogue, args.out, args.focus))
    for row in scan_table(
        spark, args.out, "top_dominant_combinations"
    ).toLocalIterator():
        print(f"{row.n_dominant} dominant: {row.tags}")


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a directory of input tables."""
    with scratch_scope(spark):
        _write_or_show(named_queries()[args.name](spark, args.data), args)


def _show(spark: SparkSession, args: Namespace) -> None:
    """Show or export a published table."""
    _write_or_show(
        Snapshot.open(spark, args.folder, args.version).read(args.table), args
    )


def _status(spark: SparkSession, args: Namespace) -> None:
    """Print the latest snapshot's version, tables, properties and unreferenced paths."""
    snapshot = Snapshot.open(spark, args.folder)
    status = {
        "version": snapshot.version,
        "tables": sorted(snapshot.tables),
        "properties": snapshot.properties,
        "unused_paths": snapshot.unused_paths(),
    }
    print(json.dumps(status, indent=2))


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the tables patched by loads to restore read performance."""
    print(f"version: {rewrite_patched(Snapshot.open(spark, args.folder)).version}")


def _list_queries() -> None:
    """List the named queries."""
    for name, query in named_queries().items():
        print(f"{name:34}{inspect.getdoc(query)}")


def _build_sites_df(spark: SparkSession, args: Namespace) -> DataFrame:
    return create_small_df(
        spark, enumerate(args.sites), "site_id bigint, base_url string"
    )


def _get_collections(args: Namespace) -> Sequence[str] | None:
    return None if args.all_collections else args.collections


def _build_layout(args: Namespace) -> SourceLayout:
    return SourceLayout(args.index_path, args.members_field, args.detail_field)


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.out:
        df.write.format(args.format).option("header", True).save(args.out)
    else:
        _show_rows(df)


def _show_rows(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    data, catalogue, layout, crawl, mode, collections, index_check, output = (
        argparse.ArgumentParser(add_help=False) for _ in range(8)
    )
    data.add_argument("--data", required=True, help="folder of the input tables")
    catalogue.add_argument(
        "--catalogue", required=True, help="folder of the stored tables"
    )
    layout.add_argument("--index-path", default=DEFAULT_LAYOUT.index_path)
    layout.add_argument("--members-field", default=DEFAULT_LAYOUT.members_field)
    layout.add_argument("--detail-field", default=DEFAULT_LAYOUT.detail_field)
    crawl.add_argument("--sites", nargs="+", required=True, metavar="BASE_URL")
    crawl.add_argument(
        "--crawl-dir", required=True, help="holds the answers; reuse it to resume"
    )
    crawl.add_argument("--max-parallel", type=int, default=fetching.MAX_PARALLEL)
    mode.add_argument(
        "--mode", choices=[sync.INCREMENTAL, sync.FULL], default=sync.INCREMENTAL
    )
    collections.add_argument(
        "--collections", nargs="+", default=DEFAULT_COLLECTIONS, metavar="NAME"
    )
    collections.add_argument("--all-collections", action="store_true")
    index_check.add_argument(
        "--require-indexes", action="store_true", help="fail if a site is down"
    )
    output.add_argument(
        "--out", help="write all rows to this new folder instead of showing a few"
    )
    output.add_argument(
        "--format", choices=["parquet", "csv", "json"], default="parquet"
    )

    parser = argparse.ArgumentParser(
        "cataloom", description=__doc__, fromfile_prefix_chars="@"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(name, parents=parents, help=handler.__doc__)
        command.set_defaults(command=handler)
        return command

    add_command(
        "crawl", _crawl, crawl, catalogue, mode, collections, layout, index_check
    )

    command = add_command("refresh", _refresh, crawl, catalogue, collections, layout)
    default_max_age_hours = fetching.MAX_AGE / timedelta(hours=1)
    command.add_argument("--max-age-hours", type=float, default=default_max_age_hours)

    add_command(
        "ingest", _ingest, data, catalogue, mode, collections, layout, index_check
    )

    command = add_command("update", _update, data, catalogue, collections, layout)
    command.add_argument(
        "--inbox", help="folders in which responses arrive, if not under --data"
    )

    add_command("retire", _retire, data, catalogue, layout)
    add_command("backfill", _backfill, data, catalogue, layout, index_check)
    add_command("replay", _replay, data, catalogue)

    command = add_command("follow", _follow, catalogue, layout)
    command.add_argument("table", choices=["load_records", "responses"])
    command.add_argument(
        "--inbox", required=True, help="folder in which the files arrive"
    )
    command.add_argument(
        "--every", help="such as '1 minute'; without it, stop once caught up"
    )
    command.add_argument(
        "--files-per-batch", type=int, help="by default, all that have arrived"
    )
    command.add_argument(
        "--state-partitions", type=int, help="fixed by the first start"
    )

    command = add_command("report", _report, catalogue)
    command.add_argument("--out", required=True, help="folder of the reports")
    command.add_argument("--focus", nargs="+", default=FOCUS_ATTRS, metavar="ATTR")

    command = add_command("query", _query, data, output)
    command.add_argument("name", choices=named_queries(), metavar="NAME")

    command = add_command("show", _show, output)
    command.add_argument("folder")
    command.add_argument("table")
    command.add_argument(
        "--version", type=int, help="an earlier version instead of the newest"
    )

    add_command("rewrite", _compact).add_argument("folder")
    add_command("status", _status).add_argument("folder")
    add_command("list", _list_queries)
    return parser
