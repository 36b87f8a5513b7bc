"""Resolve links from a site to its records: index, collection, member, detail.

`documents` is a materialized table of decoded responses, one per url. Every hop is a join on url.
A collection listed by many indexes is expanded once, so the cost scales with the number of links in
the documents, not with the number of paths through them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    lit,
    posexplode,
    struct,
    when,
)

from cataloom.functions.documents import default_position, default_url, record_columns
from cataloom.functions.general import append_text, label_when
from cataloom.operators.relational import latest_by, lookup_join, semi_join
from cataloom.schemas import DEFAULT_LAYOUT, SourceLayout

# Collections to load by default.
DEFAULT_COLLECTIONS = ("generation-i",)


def index_urls(sites: DataFrame, layout: SourceLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Return `site_id, url` for the first page of each site's index."""
    return sites.select(
        "site_id", append_text(col("base_url"), layout.index_path).alias("url")
    )


def read_indexes(links: DataFrame, pages: DataFrame) -> DataFrame:
    """Left-join links to their `index` page on `url`, with a `reason` if none is usable."""
    joined = lookup_join(
        links, pages.select("url", "succeeded", "index"), ["url"], "left"
    )
    return joined.withColumn("reason", _unusable_reason(col("index").isNotNull())).drop(
        "succeeded"
    )


def list_collections(indexes: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode each `index` into one row per entry: `extra_columns`, `collection_pos, name, url`.

    Positions are zero-based and count null elements.
    """
    return (
        indexes.select(
            *extra_columns, posexplode("index.results").alias("collection_pos", "entry")
        )
        .filter(col("entry").isNotNull())
        .select(*extra_columns, "collection_pos", "entry.name", "entry.url")
    )


def is_selected(names: Sequence[str] | None, name: Column | None = None) -> Column:
    """Check if a collection's `name` exactly matches one of `names`. None selects all of them."""
    if names is None:
        return lit(True)
    return coalesce(
        (col("name") if name is None else name).isin(list(names)), lit(False)
    )


def filter_collections(
    collections: DataFrame, names: Sequence[str] | None
) -> DataFrame:
    """Keep the collections on the allow-list."""
    return collections.filter(is_selected(names))


def list_members(documents: DataFrame) -> DataFrame:
    """Return `collection_url, member_pos, member_url` for each link in a usable collection.

    Elements with a null url are dropped without affecting the rest of the collection.
    """
    return documents.select(
        col("url").alias("collection_url"),
        posexplode("collection.species.url").alias("member_pos", "member_url"),
    ).filter(col("member_url").isNotNull())


def default_variant(documents: DataFrame) -> DataFrame:
    """Return `member_url, n_varieties, default_pos, detail_url` for each usable member."""
    member = col("member")
    return documents.filter(member.isNotNull()).select(
        col("url").alias("member_url"),
        coalesce(array_size(member["varieties"]), lit(0)).alias("n_varieties"),
        default_position(member).alias("default_pos"),
        default_url(member).alias("detail_url"),
    )


def outgoing_links(kind: str, names: Sequence[str] | None) -> Column:
    """Return the non-empty urls to follow from a document decoded as `kind`, keeping duplicates."""
    if kind == "index":
        urls = F.filter(
            "index.results", lambda entry: is_selected(names, entry["name"])
        )["url"]
    elif kind == "collection":
        urls = col("collection.species.url")
    elif kind == "member":
        urls = array(default_url(col("member")))
    else:
        raise ValueError(f"a load follows no links from a document of kind {kind!r}")
    return F.filter(urls, lambda url: url != "")


def trace_members(collections: DataFrame, documents: DataFrame) -> DataFrame:
    """Resolve each member of the given collections to its record, or report which hop failed.

    Returns one row per distinct `collection_url` and `member_pos`, with `member_url`, `detail_url`,
    `outcome` and, if the outcome is 'ok', the `record` struct.
    """
    collection_docs = semi_join(
        documents.filter("collection IS NOT NULL"), collections.select("url")
    )
    return trace_collections(collection_docs, documents, documents)


def trace_collections(
    collections: DataFrame, members: DataFrame, details: DataFrame
) -> DataFrame:
    """Trace all decoded `collections` as in `trace_members`, with a document table for each hop."""
    defaults = default_variant(members).select(
        "member_url", "n_varieties", "detail_url"
    )
    is_valid = col("rejection").isNull()
    records = details.filter("detail IS NOT NULL").select(
        col("url").alias("detail_url"),
        label_when(is_valid, "ok", "invalid").alias("outcome"),
        when(is_valid, struct(*record_columns(col("detail")))).alias("record"),
    )
    outcome = (
        when(col("n_varieties").isNull(), "member_unusable")
        .when(col("detail_url").isNull(), "no_default")
        .otherwise(coalesce("outcome", lit("detail_unusable")))
    )
    # Force sort-merge joins: both sides have one row per member, even if their compressed files
    # look small enough to broadcast.
    return (
        list_members(collections)
        .join(defaults.hint("merge"), "member_url", "left")
        .join(records.hint("merge"), "detail_url", "left")
        .withColumn("outcome", outcome)
        .select(
            "collection_url",
            "member_pos",
            "member_url",
            "detail_url",
            "outcome",
            "record",
        )
    )


def resolve_links(collections: DataFrame, traces: DataFrame) -> DataFrame:
    """Join each member's trace to every index entry that lists its collection."""
    listings = collections.select(
        "site_id", "collection_pos", col("url").alias("collection_url")
    )
    return listings.join(traces, "collection_url").select(
        "site_id",
        "collection_pos",
        "member_pos",
        "member_url",
        "detail_url",
        "outcome",
        "record.id",
    )


def last_record_per_id(
    collections: DataFrame, traces: DataFrame, *group_by: str
) -> DataFrame:
    """Return the last record per id, ordered by site, collection position and member position.

    If `group_by` columns of `collections` are given, returns one record per group and id.
    """
    order_by = ["site_id", "collection_pos"]
    listings = collections.select(
        *group_by, col("url").alias("collection_url"), *order_by
    )
    last_listings = latest_by(listings, [*group_by, "collection_url"], order_by)
    records = traces.filter("outcome = 'ok'").select(
        "collection_url", "member_pos", "record.*"
    )
    joined = lookup_join(records, last_listings, ["collection_url"]).drop(
        "collection_url"
    )
    return latest_by(joined, [*group_by, "id"], [*order_by, "member_pos"]).drop(
        *order_by, "member_pos"
    )


def _unusable_reason(is_usable: Column) -> Column:
    """Return why a link's outer-joined document is unusable, or null if it is usable."""
    return (
        when(col("succeeded").isNull(), "never_fetched")
        .when(~col("succeeded"), "failed")
        .when(~is_usable, "malformed")
    )
