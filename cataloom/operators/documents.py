"""Deduplicate the raw response log and decode the latest response per url into typed documents.

A response is *usable* as a document kind if it succeeded and its body matches that kind's declared
schema. Decoding adds a struct column named after the kind, which is null unless the response is
usable. Decoding as `detail` also adds `rejection`, which is null only if the detail is *valid*.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    lit,
    octet_length,
    struct,
    when,
)

from cataloom.functions.documents import (
    decode_document,
    decode_object,
    record_columns,
    rejection_reason,
    is_successful,
)
from cataloom.functions.oversized import ALWAYS_READABLE_BYTES, truncate_json_column
from cataloom.operators.relational import (
    latest_by,
    lookup_join,
    semi_join,
    with_column_evaluated_once,
)
from cataloom.schemas import DEFAULT_LAYOUT, KINDS, SourceLayout

FETCH_ORDER = ["fetched_at", "response_id"]

_MAX_BROADCAST_BYTES = 64 * 2**20
# Fixed overhead per broadcast row (headers, padding and hash slots), independent of url length.
_BYTES_PER_BROADCAST_ROW = 136


def drop_failed(responses: DataFrame) -> DataFrame:
    """Keep the responses that succeeded and have a body."""
    return responses.filter(is_successful() & col("body").isNotNull())


def prune_response_bodies(
    responses: DataFrame, keep_body: Column | bool = True
) -> DataFrame:
    """Select the response columns, add `succeeded`, and null out `body` unless `keep_body` holds.

    Bodies make up nearly all of the log's size, so unneeded ones are dropped before any shuffle.
    """
    body = when(lit(keep_body), col("body")).alias("body")
    status_columns = ["status", "error", is_successful().alias("succeeded")]
    return responses.select("url", "kind", *FETCH_ORDER, *status_columns, body)


def latest_per_url(responses: DataFrame) -> DataFrame:
    """Return the latest response per url, even if it is unusable and an earlier one was usable."""
    return latest_by(responses, ["url"], FETCH_ORDER)


def latest_for_urls(urls: DataFrame, responses: DataFrame) -> DataFrame:
    """Apply `latest_per_url` to the given urls only.

    The size of `urls` is estimated first. A small list is broadcast to filter the log during the
    scan. For a large one, a pass that skips bodies finds the kinds its urls were fetched as, and
    only those kinds are shuffled, so a load normally shuffles each body once across all hops. If
    each log file holds a single kind, as in a live crawl, files of other kinds are skipped too.
    """
    urls = urls.select("url")
    if _estimate_broadcast_bytes(urls) > _MAX_BROADCAST_BYTES:
        urls = urls.hint("merge")
        candidates = responses.filter(_kind_pushdown_filter(semi_join(responses, urls)))
        return latest_per_url(semi_join(candidates, urls))
    return latest_per_url(lookup_join(responses, broadcast(urls), ["url"], "left_semi"))


def with_decoded(
    responses: DataFrame,
    name: str,
    decode: Callable[[Column], Column],
    keep_strings: bool = True,
) -> DataFrame:
    """Add column `name` to pruned responses: `decode(body)` if the response succeeded, else null.

    A large body that fails to decode may only have exceeded a parser limit, so it is truncated and
    retried. The truncated body is added as the `shortened` column.
    """
    body = when(col("succeeded"), col("body"))
    decoded = with_column_evaluated_once(responses, name, decode(body))
    oversized = when(
        col(name).isNull() & (octet_length(body) > ALWAYS_READABLE_BYTES), body
    )
    truncated = with_column_evaluated_once(
        decoded, "shortened", truncate_json_column(oversized, keep_strings)
    )
    return with_column_evaluated_once(
        truncated, name, coalesce(name, decode(col("shortened")))
    )


def decode_as(
    responses: DataFrame, kind: str, layout: SourceLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Decode pruned responses as a single document kind."""
    decoded = with_decoded(
        responses, kind, partial(decode_document, kind=kind, layout=layout)
    )
    return (_with_rejection(decoded) if kind == "detail" else decoded).drop("shortened")


def decode_as_every_kind(
    responses: DataFrame, layout: SourceLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Decode pruned responses as all four kinds, and drop the body.

    A link's target is read as the kind the link expects, regardless of how the fetch was labelled.
    The kinds share no fields, so a single parse with the combined schema covers them all. Only the
    few bodies that fail that parse are parsed again for each kind.
    """
    combined = col("combined")
    kind_columns = {}
    for kind in KINDS:
        kind_struct = struct(*(combined[field] for field in layout.fields(kind)))
        kind_columns[kind] = when(
            combined.isNotNull(), kind_struct.cast(DEFAULT_LAYOUT.schema(kind))
        ).otherwise(decode_document(_readable_body(), kind, layout))
    decoded = with_decoded(
        responses, "combined", partial(decode_object, ddl=layout.schema(*KINDS))
    )
    return _with_rejection(decoded.withColumns(kind_columns)).drop(
        "combined", "body", "shortened"
    )


def decode_latest_documents(
    responses: DataFrame,
    layout: SourceLayout = DEFAULT_LAYOUT,
    existing: DataFrame | None = None,
) -> DataFrame:
    """Return one row per url, with its latest response decoded as every kind.

    Link traversal needs no other pass over the log's bodies. Once the result is materialized, every
    hop is a join that reads a few narrow columns. For an incremental run, pass a previous result as
    `existing`: only responses newer than their url's existing row are decoded and returned.
    """
    latest = latest_per_url(prune_response_bodies(responses, is_successful()))
    return decode_as_every_kind(
        latest if existing is None else _filter_newer_than(latest, existing), layout
    )


def decode_latest_of_kind(
    responses: DataFrame, kind: str, layout: SourceLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Decode each url's latest response if it was fetched as `kind`, keeping unusable ones."""
    matches_kind = col("kind") == kind
    latest = latest_per_url(prune_response_bodies(responses, matches_kind)).filter(
        matches_kind
    )
    return decode_as(latest, kind, layout)


def valid_records(documents: DataFrame) -> DataFrame:
    """Return `url, id, name, tags, attrs` for each valid detail."""
    return documents.filter("rejection IS NULL").select(
        "url", *record_columns(col("detail"))
    )


def rejected_details(details: DataFrame) -> DataFrame:
    """Return `url, response_id, reason, body` for each rejected detail response."""
    rejected = details.filter("rejection IS NOT NULL")
    return rejected.select(
        "url", "response_id", col("rejection").alias("reason"), "body"
    )


def _filter_newer_than(latest: DataFrame, existing: DataFrame) -> DataFrame:
    """Keep responses whose url is missing from `existing` or has an older fetch there.

    `latest` is already partitioned and sorted by url, so a sort-merge join shuffles no bodies.
    """
    fetch_key = struct(*FETCH_ORDER)
    existing_fetches = existing.select("url", fetch_key.alias("known")).hint("merge")
    is_newer = col("known").isNull() | (fetch_key > col("known"))
    return latest.join(existing_fetches, "url", "left").filter(is_newer).drop("known")


def _estimate_broadcast_bytes(urls: DataFrame) -> int:
    """Estimate the size of the broadcast hash table, which stores each url as both key and row."""
    url_bytes = coalesce(octet_length("url"), lit(0))
    return urls.agg(F.sum(2 * url_bytes + _BYTES_PER_BROADCAST_ROW)).first()[0] or 0


def _kind_pushdown_filter(responses: DataFrame) -> Column:
    """Build a pushdown predicate for the kinds present. Null and undeclared kinds count as one."""
    kind = col("kind")
    is_declared = kind.isin(*KINDS)
    (found_kinds,) = responses.agg(
        collect_set(when(is_declared, kind).otherwise(""))
    ).first()
    return kind.isin(found_kinds) | (
        lit("" in found_kinds) & (kind.isNull() | ~is_declared)
    )


def _readable_body() -> Column:
    return when(col("succeeded"), coalesce("shortened", "body"))


def _with_rejection(decoded: DataFrame) -> DataFrame:
    reason = when(col("succeeded"), rejection_reason(col("detail"), _readable_body()))
    return decoded.withColumn("rejection", reason.otherwise("failed"))
