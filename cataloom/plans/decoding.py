"""Jobs that parse the response log into typed tables and quarantine unusable responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, coalesce, col, greatest, struct, when

from cataloom.functions.documents import decode_document, decode_object, failure_reason
from cataloom.functions.general import let
from cataloom.operators.documents import (
    decode_latest_of_kind,
    rejected_details,
    prune_response_bodies,
    valid_records,
    with_decoded,
)
from cataloom.operators.relational import drop_duplicate_rows
from cataloom.schemas import DEFAULT_LAYOUT, KINDS, SourceLayout
from cataloom.sources.snapshots import Partitioned, Snapshot, publish_table

PARSED = "parsed"
RECORDS = "records"
QUARANTINE = "quarantine"

# The array field whose size is reported as `n_items` for each document kind.
_ITEM_LISTS = (
    "index.results",
    "collection.species",
    "member.varieties",
    "detail.stats",
)


def parse_responses(
    responses: DataFrame, out_dir: str, layout: SourceLayout = DEFAULT_LAYOUT
) -> Snapshot:
    """Decode every response, including superseded ones, using the schema declared for its kind.

    A single pass publishes one typed table named after each kind, plus a 'quarantine' table with
    the raw bodies of all other responses. The 'parsed' table is the union of all five. Bodies are
    decoded before the shuffle, so deduplication only shuffles the retained fields.
    """
    kind = col("kind")

    def null_if_all_fields_null(struct_col: Column) -> Column:
        return when(
            greatest(*(struct_col[field].isNotNull() for field in (*KINDS, "unknown"))),
            struct_col,
        )

    def decode_by_kind(body: Column) -> Column:
        kind_columns = (
            when(kind == doc_kind, decode_document(body, doc_kind, layout)).alias(
                doc_kind
            )
            for doc_kind in KINDS
        )
        is_unknown_object = (
            ~kind.isin(*KINDS) & decode_object(body, "struct<>").isNotNull()
        )
        return let(
            struct(*kind_columns, when(is_unknown_object, True).alias("unknown")),
            null_if_all_fields_null,
        )

    decoded = with_decoded(prune_response_bodies(responses), "decoded", decode_by_kind)
    is_typed = greatest(*(col(doc_kind).isNotNull() for doc_kind in KINDS))
    parse_outcome = when(col("decoded").isNotNull(), "ok").otherwise("malformed")
    metadata_columns = ["response_id", "url", "fetched_at"]
    raw_columns = ["status", "error", "body"]
    parsed = decoded.select("*", "decoded.*").select(
        *metadata_columns,
        "kind",
        coalesce(failure_reason(), parse_outcome).alias("outcome"),
        coalesce(*map(array_size, _ITEM_LISTS)).alias("n_items"),
        *(f"{doc_kind}.*" for doc_kind in KINDS),
        *(when(~is_typed, col(column)).alias(column) for column in raw_columns),
        when(is_typed, kind).otherwise(QUARANTINE).alias("table"),
    )
    table_columns = {
        doc_kind: [*metadata_columns, *DEFAULT_LAYOUT.fields(doc_kind)]
        for doc_kind in KINDS
    }
    table_columns[QUARANTINE] = [*metadata_columns, "kind", "outcome", *raw_columns]
    snapshot = Snapshot.open(responses.sparkSession, out_dir)
    deduplicated = drop_duplicate_rows(parsed, "response_id")
    return snapshot.publish({PARSED: Partitioned(deduplicated, "table", table_columns)})


def normalize_details(
    responses: DataFrame, out_dir: str, layout: SourceLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Publish every current, valid detail as a record with `url, id, name, tags, attrs`."""
    records = valid_records(decode_latest_of_kind(responses, "detail", layout))
    return publish_table(records, out_dir, RECORDS)


def quarantine_details(
    responses: DataFrame, out_dir: str, layout: SourceLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Publish `url, response_id, reason, body` for the current details that a load would reject."""
    rejected = rejected_details(decode_latest_of_kind(responses, "detail", layout))
    return publish_table(rejected, out_dir, QUARANTINE)
