"""Column expressions that validate a response and parse its JSON body."""

import uuid

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    concat,
    exists,
    expr,
    from_json,
    get,
    lit,
    map_keys,
    nullif,
    replace,
    size,
    when,
)

from cataloom.functions.attributes import build_attr_map
from cataloom.functions.general import let, null_if_empty
from cataloom.functions.tags import join_tags
from cataloom.schemas import DEFAULT_LAYOUT, SourceLayout

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
# Keys placed before and after a body in its JSON envelope. Random, so a body cannot spoof them.
_SENTINELS = [uuid.uuid4().hex[:12] for _ in range(2)]


def failure_reason() -> Column:
    """Return 'transport_error', 'http_error' or null based on the `status` and `error` columns."""
    return expr(
        "CASE WHEN error IS NOT NULL OR status IS NULL THEN 'transport_error'"
        " WHEN status >= 400 THEN 'http_error' END"
    )


def is_successful() -> Column:
    """Return whether the response has a status below 400 and no error. Never null."""
    return expr("status IS NOT NULL AND status < 400 AND error IS NULL")


def decode_object(body: Column, ddl: str) -> Column:
    """Parse `body` as exactly one object of the struct or map type `ddl`, or return null.

    `from_json` stops after the first value and ignores trailing content, so the body is wrapped
    in an envelope between two sentinel keys. If the body closes the envelope early or injects
    keys, the parsed keys no longer match the sentinels.
    """
    start_key, end_key = _SENTINELS
    envelope = from_json(
        concat(
            lit(f'{{"sealed":{{"{start_key}":['), body, lit(f'],"{end_key}":null}}}}')
        ),
        f"struct<sealed: map<string, array<{ddl}>>, corrupt: string>",
        _STRICT_JSON,
    )

    def extract_single_value(parsed: Column) -> Column:
        values = parsed["sealed"][start_key]
        is_valid = parsed["corrupt"].isNull() & (
            map_keys(parsed["sealed"]) == lit(_SENTINELS)
        )
        return when(is_valid & (size(values) == 1), values[0])

    return let(envelope, extract_single_value)


def decode_document(
    body: Column, kind: str, layout: SourceLayout = DEFAULT_LAYOUT
) -> Column:
    """Parse `body` with the schema for `kind`; return null if any declared field is mistyped."""
    return decode_object(body, layout.schema(kind)).cast(DEFAULT_LAYOUT.schema(kind))


def may_have_field(body: Column, field: str) -> Column:
    """Build a cheap prefilter that is false only if `body` cannot contain the key, even escaped."""
    return body.contains(f'"{field}"') | body.contains("\\u")


def default_position(member: Column) -> Column:
    """Return the zero-based index of a member's first default variety, or null if it has none."""
    position = array_position(member["varieties"]["is_default"], True)
    return (nullif(position, lit(0)) - 1).cast("int")


def default_url(member: Column) -> Column:
    """Return the detail URL of the first default variety, with no fallback to later varieties."""
    return null_if_empty(
        get(member["varieties"], default_position(member))["entity"]["url"]
    )


def rejection_reason(detail: Column, body: Column) -> Column:
    """Return the first reason to reject a parsed detail document, or null if it is valid.

    An explicit JSON null in one of the lists is rejected, but a missing list is allowed. Treating
    the null as "no attributes" would cause a sync to delete valid rows.
    """
    return (
        when(detail.isNull(), "malformed")
        .when(coalesce(detail["id"], lit(0)) == 0, "bad_id")
        .when(null_if_empty(detail["name"]).isNull(), "bad_name")
        .when(~body.contains("null"), None)
        .when(_has_explicit_null(detail, body, "stats", "stat"), "null_stats")
        .when(_has_explicit_null(detail, body, "types", "type"), "null_types")
    )


def record_columns(detail: Column) -> list[Column]:
    """Flatten a parsed detail document into the columns `id, name, tags, attrs`."""
    stats = detail["stats"]
    return [
        detail["id"].alias("id"),
        detail["name"].alias("name"),
        join_tags(detail["types"]["type"]["name"]).alias("tags"),
        build_attr_map(stats["stat"]["name"], stats["base_stat"]).alias("attrs"),
    ]


def _has_explicit_null(
    detail: Column, body: Column, field: str, subfield: str
) -> Column:
    """Return whether the array `field`, an element, or an element's `subfield` is a JSON null.

    A struct cannot distinguish null from missing, so the few documents with either are reparsed
    with every null replaced by true, which is invalid for an array or object. Other fields are
    skipped, and any parse failure rejects the document.
    """
    has_null = detail[field].isNull() | exists(
        detail[field], lambda item: item[subfield].isNull()
    )
    without_nulls = replace(body, lit("null"), lit("true"))
    reparsed = decode_object(
        without_nulls, f"struct<{field}: array<struct<{subfield}: struct<>>>>"
    )
    return when(has_null & may_have_field(body, field), reparsed.isNull()).otherwise(
        False
    )
