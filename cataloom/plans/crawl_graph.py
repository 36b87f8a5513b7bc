"""Link graph analysis of crawled documents."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    posexplode,
    size,
    struct,
    when,
)

from cataloom.functions.attributes import FOCUS_ATTRS, attr_total, has_dominant_focus
from cataloom.functions.documents import default_position, default_url, may_have_field
from cataloom.operators import links
from cataloom.operators.documents import (
    decode_latest_documents,
    decode_latest_of_kind,
    decode_as,
    decode_as_every_kind,
    latest_for_urls,
    latest_per_url,
    prune_response_bodies,
    valid_records,
)
from cataloom.operators.graphs import find_chain_roots, shortest_depths, walk_chains
from cataloom.operators.relational import count_by, lookup_join
from cataloom.schemas import DEFAULT_LAYOUT, KINDS, SourceLayout
from cataloom.sources.scratch import materialize


def list_first_page_collections(
    sites: DataFrame, responses: DataFrame, layout: SourceLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return `site_id, collection_pos, name, url` for the first page of each site's index."""
    first_pages = links.index_urls(sites, layout)
    pages = decode_as(
        latest_for_urls(first_pages, prune_response_bodies(responses)), "index", layout
    )
    return links.list_collections(lookup_join(first_pages, pages, ["url"]), "site_id")


def list_collections_paged(
    sites: DataFrame, responses: DataFrame, layout: SourceLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return `site_id, page, pos, name, url` for all pages of each index.

    Follows pagination to any depth and handles cyclic links.
    """
    may_be_page = may_have_field(col("body"), "next") | may_have_field(
        col("body"), "results"
    )
    latest = latest_per_url(prune_response_bodies(responses, may_be_page))
    pages = materialize(
        decode_as(latest, "index", layout).select("url", "index").dropna()
    )
    first_pages = links.index_urls(sites, layout).withColumnRenamed("url", "start")
    page_chains = walk_chains(
        first_pages.select(col("start").alias("node")).distinct(),
        pages.select(
            col("url").alias("node"), col("index.next").alias("target")
        ).dropna(),
    )
    visited = first_pages.join(page_chains, "start").select(
        "site_id", (col("depth") + 1).alias("page"), col("node").alias("url")
    )
    entries = links.list_collections(
        lookup_join(visited, pages, ["url"]), "site_id", "page"
    )
    return entries.withColumnRenamed("collection_pos", "pos")


def trace_all_collections(
    sites: DataFrame, responses: DataFrame, layout: SourceLayout = DEFAULT_LAYOUT
) -> tuple[DataFrame, DataFrame]:
    """Return all collections on the sites' first index pages and the traces of their members."""
    documents = materialize(decode_latest_documents(responses, layout))
    pages = documents.select("url", "index").dropna()
    indexes = lookup_join(links.index_urls(sites, layout), pages, ["url"])
    collections = materialize(links.list_collections(indexes, "site_id"))
    return collections, links.trace_members(collections, documents)


def compare_collections(
    sites: DataFrame,
    responses: DataFrame,
    focus_attrs: Sequence[str] = FOCUS_ATTRS,
    layout: SourceLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Aggregate entities by collection name across all sites.

    Returns the entity count, mean attribute total and number of entities with a dominant focus.
    """
    collections, traces = trace_all_collections(sites, responses, layout)
    attrs = col("record.attrs")
    metrics = struct(
        "record.id",
        attr_total(attrs).alias("total"),
        has_dominant_focus(attrs, focus_attrs).alias("dominant"),
    )
    named_collections = collections.withColumnRenamed("name", "collection")
    return (
        links.last_record_per_id(
            named_collections, traces.withColumn("record", metrics), "collection"
        )
        .groupBy("collection")
        .agg(
            count("*").alias("n_entities"),
            avg("total").alias("mean_total"),
            count_if("dominant").alias("n_dominant"),
        )
    )


def variants_against_default(
    responses: DataFrame, layout: SourceLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Compare the total and tags of each variety that a load skips with its member's default."""
    decoded = decode_latest_documents(responses, layout)
    documents = materialize(
        decoded.select("url", "kind", "member", "detail", "rejection")
    )
    member = col("member")
    variants = (
        documents.filter((col("kind") == "member") & (size(member["varieties"]) > 1))
        .select(
            col("url").alias("member_url"),
            default_position(member).alias("default_pos"),
            default_url(member).alias("default_url"),
            member["varieties"]["entity"]["url"].alias("urls"),
        )
        .select("*", posexplode("urls").alias("variety_pos", "variant_url"))
        .filter("variety_pos <> default_pos")
    )
    records = valid_records(documents).select(
        "url", struct("id", "tags", attr_total(col("attrs")).alias("total"))
    )
    return (
        variants.join(records.toDF("default_url", "base"), "default_url")
        .join(records.toDF("variant_url", "variant"), "variant_url")
        .select(
            "member_url",
            "variety_pos",
            col("base.id").alias("default_id"),
            col("variant.id").alias("variant_id"),
            (col("variant.total") - col("base.total")).alias("total_gain"),
            (col("variant.tags") == col("base.tags")).alias("same_tags"),
        )
    )


def member_lineage(
    responses: DataFrame, layout: SourceLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return each member's root, depth and family size, or nulls if its ancestry has a cycle."""
    valid_members = decode_latest_of_kind(responses, "member", layout).filter(
        col("member").isNotNull()
    )
    members = materialize(
        valid_members.select(
            col("url").alias("node"), col("member.parent.url").alias("link")
        )
    )
    candidate_parents = members.select(col("node").alias("parent"))
    member_roots = find_chain_roots(
        members.join(candidate_parents, col("link") == col("parent"), "left")
    )
    families = lookup_join(
        member_roots, count_by(member_roots, ["root"], "family_size"), ["root"]
    )
    return members.join(families, "node", "left").select(
        col("node").alias("member_url"),
        col("root").alias("root_url"),
        col("depth").cast("int"),
        "family_size",
    )


def crawl_reachability(
    sites: DataFrame, responses: DataFrame, layout: SourceLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return `url, depth, fetched` for every URL that is reachable from an index or was fetched.

    Dangling links have a depth but were not fetched. Unreachable documents have a null depth.
    """
    kind = col("kind")
    latest = latest_per_url(prune_response_bodies(responses, kind.isin(*KINDS[:-1])))
    chain_link = when(kind == "index", col("index.next")).when(
        kind == "member", col("member.parent.url")
    )
    listed_links = (
        when(kind == "index", col("index.results.url"))
        .when(kind == "collection", col("collection.species.url"))
        .when(kind == "member", col("member.varieties.entity.url"))
    )
    fetched = materialize(
        decode_as_every_kind(latest, layout).select(
            col("url").alias("node"),
            chain_link.alias("chain"),
            listed_links.alias("listed"),
        )
    )
    targets = concat(array("chain"), coalesce("listed", array()))
    edges = fetched.select("node", posexplode(targets).alias("pos", "target"))
    depths = shortest_depths(
        links.index_urls(sites, layout).select(col("url").alias("node")),
        edges.filter("target <> ''").selectExpr("node", "target", "pos = 0 AS chained"),
    )
    return (
        depths.join(fetched.select("node", lit(True).alias("fetched")), "node", "full")
        .fillna({"fetched": False})
        .withColumnRenamed("node", "url")
    )
