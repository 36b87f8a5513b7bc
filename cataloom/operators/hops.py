"""Traverse links from sites to their details hop by hop, decoding only reachable documents."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, lit, posexplode, when

from cataloom.functions.documents import failure_reason, record_columns, is_successful
from cataloom.operators.documents import (
    decode_as,
    latest_for_urls,
    prune_response_bodies,
)
from cataloom.operators.links import index_urls, outgoing_links
from cataloom.operators.relational import latest_by, union_all
from cataloom.schemas import DEFAULT_LAYOUT, KINDS, SourceLayout
from cataloom.sources.scratch import materialize

# Takes links (`url, n_paths, last_path`) and a kind. Returns the links aggregated by url, each with
# its pruned response, if any, decoded as that kind.
DocumentSource = Callable[[DataFrame, str], DataFrame]

_EXTEND_PATH_EXPR = "array_append(last_path, bigint(pos)) AS last_path"


class UnusableIndexError(RuntimeError):
    """Raised when a site's index is missing or unusable and the load requires every index."""


def source_from_responses(
    responses: DataFrame, layout: SourceLayout = DEFAULT_LAYOUT
) -> DocumentSource:
    """Create a source over a log's latest responses. Unlinked urls are dropped before parsing."""
    pruned = prune_response_bodies(responses, is_successful())

    def load_documents(links: DataFrame, kind: str) -> DataFrame:
        # The latest responses are already partitioned and sorted by url, so the sort-merge join
        # does not reshuffle them.
        return decode_as(_targets(links, latest_for_urls(links, pruned)), kind, layout)

    return load_documents


def source_from_documents(documents: DataFrame) -> DocumentSource:
    """Create a source over a table with one response per url, already decoded as every kind."""
    return lambda links, _: _targets(links, documents)


def follow_links(
    sites: DataFrame,
    source: DocumentSource,
    collection_names: Sequence[str] | None,
    layout: SourceLayout = DEFAULT_LAYOUT,
    require_indexes: bool = False,
) -> dict[str, DataFrame]:
    """Return a materialized table per kind of distinct urls reachable via the named collections.

    Each row has the url's decoded response, if any, the number of paths to it from a site
    (`n_paths`), and `dead_end`: the reason it yields neither a link nor a record, otherwise null.
    `last_path` is the greatest of those paths, encoded as the site id and each link's position.
    """
    hops = {}
    seed_urls = index_urls(sites, layout)
    links = seed_urls.selectExpr("url", "1 AS n_paths", "array(site_id) AS last_path")
    for kind in KINDS:
        hop_df = source(links, kind).drop(
            "body", *(other for other in KINDS if other != kind)
        )
        next_urls = None if kind == "detail" else outgoing_links(kind, collection_names)
        hops[kind] = hop_df = materialize(
            hop_df.withColumn("dead_end", _skip_reason(kind, next_urls))
        )
        if (
            kind == "index"
            and require_indexes
            and (unusable := hop_df.filter("index IS NULL").first())
        ):
            raise UnusableIndexError(
                f"the index {unusable.url} is unusable: {unusable.dead_end}"
            )
        if next_urls is not None:
            exploded = hop_df.select("n_paths", "last_path", posexplode(next_urls))
            links = exploded.selectExpr("col AS url", "n_paths", _EXTEND_PATH_EXPR)
    return hops


def reached_records(hops: Mapping[str, DataFrame]) -> DataFrame:
    """Return the last record per id, ordered by site, collection position and member position."""
    valid_details = hops["detail"].filter("dead_end IS NULL")
    records = valid_details.select("last_path", *record_columns(col("detail")))
    return latest_by(records, ["id"], ["last_path"]).drop("last_path")


def union_hops(hops: Mapping[str, DataFrame]) -> DataFrame:
    """Union the `follow_links` tables, adding `hop` and whether the url is `usable` at that hop."""
    labelled = (
        hop_df.withColumns({"hop": lit(kind), "usable": col(kind).isNotNull()})
        for kind, hop_df in hops.items()
    )
    return union_all(labelled, allow_missing=True)


def skipped_urls(hops: Mapping[str, DataFrame]) -> DataFrame:
    """Return `hop, url, reason, response_id, status, error, n_paths` for each skipped url."""
    columns = ["url", "dead_end AS reason", "response_id", "status", "error", "n_paths"]
    labelled = (
        hop_df.selectExpr(f"'{kind}' AS hop", *columns) for kind, hop_df in hops.items()
    )
    return union_all(labelled).filter("reason IS NOT NULL")


def _targets(links: DataFrame, documents: DataFrame) -> DataFrame:
    path_aggs = (
        F.sum("n_paths").alias("n_paths"),
        F.max("last_path").alias("last_path"),
    )
    # Force a sort-merge join: there is one document per url, even if the compressed files look
    # small enough to broadcast.
    return (
        links.groupBy("url")
        .agg(*path_aggs)
        .join(documents.hint("merge"), "url", "left")
    )


def _skip_reason(kind: str, next_urls: Column | None) -> Column:
    if next_urls is None:
        no_output_reason = when(col("rejection").isNotNull(), "invalid")
    else:
        no_output_reason = when(get(next_urls, 0).isNull(), "no_links")
    return coalesce(
        when(col("response_id").isNull(), "never_fetched"),
        failure_reason(),
        when(col(kind).isNull(), "malformed"),
        no_output_reason,
    )
