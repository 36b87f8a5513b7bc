"""Jobs that incrementally update the catalogue from a growing response log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, every, explode, lit, struct, when

from cataloom.functions.documents import is_successful
from cataloom.operators import links
from cataloom.operators.documents import (
    FETCH_ORDER,
    decode_latest_documents,
    decode_as,
    prune_response_bodies,
    valid_records,
)
from cataloom.operators.records import ENTITY_KEY, project_entity_ids
from cataloom.operators.relational import (
    count_by,
    exceeds_broadcast_limit,
    lookup_join,
    semi_join,
    disable_broadcast_if_large,
    union_all,
)
from cataloom.plans.sync import LOAD_OUTCOMES, sync_changed_only
from cataloom.schemas import DEFAULT_LAYOUT, ENTITY, ENTITY_ATTR, SourceLayout
from cataloom.sources.catalogue import create_tables
from cataloom.sources.scratch import materialize, scratch_scope
from cataloom.sources.snapshots import Patch, Snapshot, create_missing
from cataloom.streaming.runner import read_by_keys, publish_stream

DOCUMENTS = "documents"
# HTTP status codes indicating that a document was deleted at the source.
GONE_STATUSES = (404, 410)

_LISTINGS = "listings"
_CHAINS = "chains"
_CHAIN_KEY = ["collection_url", "member_pos"]
_TRACE_SCHEMAS = {
    _LISTINGS: "site_id bigint, collection_pos int, url string",
    _CHAINS: (
        "collection_url string, member_pos int, member_url string, detail_url string, id bigint"
    ),
}


def update_documents(
    response_stream: DataFrame, root: str, layout: SourceLayout = DEFAULT_LAYOUT
) -> Snapshot:
    """Upsert `decode_latest_documents` of a response stream into the 'documents' table in `root`.

    Spark's file source tracks processed files, so responses may arrive in any order. A late
    response never overwrites a newer one. Each row has the `version` in which it was published.
    """
    spark = response_stream.sparkSession

    def decode_batch(
        responses: DataFrame, version: int, existing: DataFrame | None = None
    ) -> DataFrame:
        return decode_latest_documents(responses, layout, existing).withColumn(
            "version", lit(version)
        )

    def build_changes(snapshot: Snapshot, batch: DataFrame) -> dict[str, Patch]:
        if exceeds_broadcast_limit(batch):
            existing = snapshot.read(DOCUMENTS)
        else:
            existing = read_by_keys(
                snapshot, DOCUMENTS, materialize(batch.select("url"), session=spark)
            )
        return {
            DOCUMENTS: Patch(
                decode_batch(batch, snapshot.version + 1, existing), ["url"]
            )
        }

    create_missing(spark, root, {DOCUMENTS: decode_batch(response_stream, 0).schema})
    publish_stream(
        response_stream, root, build_changes, condense=None
    ).awaitTermination()
    return Snapshot.open(spark, root)


def ingest_changes(
    sites: DataFrame,
    response_stream: DataFrame,
    root: str,
    names: Sequence[str] | None = links.DEFAULT_COLLECTIONS,
    layout: SourceLayout = DEFAULT_LAYOUT,
) -> Snapshot:
    """Ingest new responses, producing the same two catalogue tables as an incremental `ingest`.

    The decoded documents and the link chain from each listed member to its entity are stored in
    `root`. Each run decodes only new files and recomputes only chains that contain a changed URL.
    Outcomes for the affected entities are published as in `sync_changed_only`. If another job has
    published to `root` since the last run, all entities are compared again.

    Args:
        response_stream: the response log, from `read_stream`. Use the same source and the same
            `layout` in every run.
    """
    spark = sites.sparkSession
    create_tables(spark, root)
    snapshot = create_missing(spark, root, _TRACE_SCHEMAS)
    doc_snapshot = update_documents(response_stream, f"{root}/decoded", layout)
    with scratch_scope(spark):
        index_urls = links.index_urls(sites, layout)
        pages = _lookup_documents(doc_snapshot, index_urls, "url").filter(
            "index.results IS NOT NULL"
        )
        indexes = links.read_indexes(index_urls, pages.hint("merge"))
        collections = links.filter_collections(
            links.list_collections(indexes, "site_id"), names
        )
        listings = materialize(collections.drop("name"))
        previous_listings = snapshot.read(_LISTINGS)
        is_unprocessed = col("version") > snapshot.properties.get(
            "documents_version", 0
        )
        deltas = [
            listings.subtract(previous_listings),
            previous_listings.subtract(listings),
        ]
        deltas.append(doc_snapshot.read(DOCUMENTS).filter(is_unprocessed))
        changed_urls = materialize(union_all(df.select("url") for df in deltas))
        stale_chains, new_chains = _recompute_chains(
            snapshot.read(_CHAINS), changed_urls, listings, doc_snapshot
        )

        unchanged_chains = snapshot.read(_CHAINS)
        if snapshot.properties.get("updated_at") == snapshot.version:
            affected_ids = stale_chains.unionByName(new_chains).select("id").dropna()
            unchanged_chains = semi_join(
                unchanged_chains, disable_broadcast_if_large(affected_ids)
            )
        unchanged_chains = unchanged_chains.join(
            disable_broadcast_if_large(stale_chains), _CHAIN_KEY, "left_anti"
        )
        resolved_chains = unchanged_chains.unionByName(new_chains).dropna()
        traces = resolved_chains.selectExpr(
            "*", "'ok' AS outcome", "struct(id, detail_url) AS record"
        )
        last_per_id = materialize(links.last_record_per_id(listings, traces))
        records = valid_records(
            _lookup_documents(doc_snapshot, last_per_id, "detail_url")
        ).drop("url")
        chain_patch = Patch(
            new_chains, _CHAIN_KEY, scope=stale_chains.unionByName(new_chains)
        )
        return sync_changed_only(
            snapshot,
            materialize(records),
            {_LISTINGS: listings, _CHAINS: chain_patch},
            documents_version=doc_snapshot.version,
            updated_at=snapshot.version + 1,
        )


def retire_vanished_entities(
    snapshot: Snapshot, responses: DataFrame, layout: SourceLayout = DEFAULT_LAYOUT
) -> Snapshot:
    """Delete entities that were removed at the source, along with their attributes.

    Each detail URL maps to the id in its latest valid document. A URL counts as deleted once it
    returns 404 or 410 after its last successful fetch; other failures are ignored. The outcomes
    table holds each stored id's `state` ('retired' if all its URLs are deleted, 'unclaimed' if no
    URL maps to it, otherwise 'kept'), its latest deletion time `gone_since`, and `n_attrs_deleted`.
    """
    details = responses.filter("kind = 'detail'")
    fetch_order = struct(*FETCH_ORDER)
    valid_fetch = when(col("rejection").isNull(), struct(*FETCH_ORDER, "detail.id"))
    with scratch_scope(responses.sparkSession):
        ids_by_url = materialize(
            decode_as(
                prune_response_bodies(details.filter(is_successful())), "detail", layout
            )
            .groupBy("url")
            .agg(
                F.max(valid_fetch)["id"].alias("id"),
                F.max(fetch_order).alias("last_success"),
            )
            .dropna(subset="id")
        )
        deleted_urls = (
            lookup_join(
                details.filter(col("status").isin(*GONE_STATUSES)), ids_by_url, ["url"]
            )
            .filter(fetch_order > col("last_success"))
            .groupBy("url")
            .agg(F.min("fetched_at").alias("withdrawn_at"))
        )
        all_urls_deleted = every(col("withdrawn_at").isNotNull())
        source_states = (
            ids_by_url.join(deleted_urls, "url", "left")
            .groupBy("id")
            .agg(
                when(all_urls_deleted, "retired").otherwise("kept").alias("state"),
                when(all_urls_deleted, F.max("withdrawn_at")).alias("gone_since"),
            )
        )
        entity = snapshot.read(ENTITY)
        attrs = snapshot.read(ENTITY_ATTR)
        states = materialize(entity.select("id").join(source_states, "id", "left"))
        retired = states.filter("state = 'retired'")
        deleted_attrs = snapshot.read(
            ENTITY_ATTR, project_entity_ids(retired)
        ).withColumnRenamed("entity_id", "id")
        outcomes = states.join(
            count_by(deleted_attrs, ["id"], "n_attrs_deleted"), "id", "left"
        )
        return snapshot.publish(
            {
                ENTITY: Patch(entity.limit(0), ENTITY_KEY, scope=retired),
                ENTITY_ATTR: Patch(
                    attrs.limit(0), ["entity_id"], scope=project_entity_ids(retired)
                ),
                LOAD_OUTCOMES: outcomes.fillna(
                    {"state": "unclaimed", "n_attrs_deleted": 0}
                ),
            }
        )


def _lookup_documents(doc_snapshot: Snapshot, df: DataFrame, url_col: str) -> DataFrame:
    urls = df.select(col(url_col).alias("url")).filter(col("url") != "")
    if exceeds_broadcast_limit(urls):
        return doc_snapshot.read(DOCUMENTS, urls.hint("merge"))
    return read_by_keys(doc_snapshot, DOCUMENTS, urls)


def _recompute_chains(
    chains: DataFrame,
    changed_urls: DataFrame,
    listings: DataFrame,
    doc_snapshot: Snapshot,
) -> tuple[DataFrame, DataFrame]:
    """Return the stored link chains that contain a changed URL, and their replacements."""
    urls = explode(array("collection_url", "member_url", "detail_url"))
    # Treat each listed collection as a chain with no member, so `changed_urls` is joined only once.
    collection_urls = listings.selectExpr("url", "url AS collection_url")
    chains_by_url = union_all(
        [chains.withColumn("url", urls), collection_urls], allow_missing=True
    )
    affected = materialize(
        semi_join(chains_by_url, disable_broadcast_if_large(changed_urls))
        .groupBy(chains.columns)
        .agg(bool_or(col("url").eqNullSafe(col("collection_url"))).alias("relisted"))
    )
    stale_chains = affected.filter("member_pos IS NOT NULL")
    collections = _lookup_documents(
        doc_snapshot, affected.filter("member_pos IS NULL"), "collection_url"
    )
    refreshed_members = links.list_members(
        collections.filter("collection.species IS NOT NULL")
    )
    retained_members = stale_chains.filter("NOT relisted")
    members = materialize(
        refreshed_members.unionByName(
            retained_members.select(refreshed_members.columns)
        )
    )

    member_docs = _lookup_documents(doc_snapshot, members, "member_url").filter(
        "member.varieties IS NOT NULL"
    )
    default_urls = links.default_variant(member_docs).select("member_url", "detail_url")
    member_links = materialize(
        members.join(default_urls.hint("merge"), "member_url", "left")
    )
    records = valid_records(_lookup_documents(doc_snapshot, member_links, "detail_url"))
    ids_by_url = records.select(col("url").alias("detail_url"), "id").hint("merge")
    return stale_chains.drop("relisted"), materialize(
        member_links.join(ids_by_url, "detail_url", "left")
    )
