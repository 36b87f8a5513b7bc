"""Test decoding with Python's JSON parser as the reference. All response bodies are synthetic."""

import json

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cataloom.functions.oversized import truncate_json
from cataloom.operators.documents import decode_latest_documents
from cataloom.plans import crawl_health, decoding
from cataloom.sources.tables import read_table
from tests.builders import make_response, table
from tests.support import sorted_rows, write_rows

# Values that exceed Spark's parser limits, mapped to their JSON types.
OVERSIZED_JSON_TYPES = {
    "[" * 1100 + "]" * 1100: "array",
    '{"a":' * 30_000 + "null" + "}" * 30_000: "object",
    "9" * 1200: "number",
    "0." + "9" * 1200: "number",
    '{"' + "k" * 60_000 + '": 1}': "object",
}
LINK_SCHEMA = {"name": str}
DETAIL_SCHEMA = {
    "id": int,
    "name": str,
    "stats": [{"base_stat": int, "stat": LINK_SCHEMA}],
    "types": [{"type": LINK_SCHEMA}],
}
JSON_SUFFIXES = [
    "",
    " \n",
    " x",
    "}",
    ",{}",
    '],"end":true} <html>',
    '],"x":[1',
    ']},"sealed":{"x":[{}',
]
UNKNOWN_FIELD_VALUES = [
    *OVERSIZED_JSON_TYPES,
    "[" * 1100 + "1 2" + "]" * 1100,
    r'"\null"',
    '{"stats": null}',
    "NaN",
    "01",
]


def mostly_valid_values(schema):
    """Return a strategy for values that usually match `schema` but may be null or mistyped."""
    if schema is str:
        return st.sampled_from(["n", "null", "n", "", None])
    if schema is int:
        well_typed = st.integers(-(2**63), 2**63)
    elif isinstance(schema, list):
        well_typed = st.lists(mostly_valid_values(schema[0]), max_size=2)
    else:
        well_typed = st.fixed_dictionaries(
            {},
            optional={
                key: mostly_valid_values(subschema) for key, subschema in schema.items()
            },
        )
    edge_cases = st.sampled_from([None, None, None, "7", 40.5, True, [], {}])
    return st.integers(0, 6).flatmap(
        lambda choice: edge_cases if choice == 6 else well_typed
    )


@st.composite
def bodies(draw):
    document = draw(mostly_valid_values(DETAIL_SCHEMA))
    text = json.dumps(
        {"id": 1, "name": "n"} | document if isinstance(document, dict) else document
    )
    if isinstance(document, dict) and draw(st.booleans()):
        text = f'{{"unknown": {draw(st.sampled_from(UNKNOWN_FIELD_VALUES))}, {text[1:]}'
    return draw(
        st.sampled_from(
            [text] * 3 + [text[:-1], text + draw(st.sampled_from(JSON_SUFFIXES))]
        )
    )


def matches_schema(value, schema):
    if value is None or schema is str:
        return True
    if schema is int:
        return type(value) is int and -(2**63) <= value < 2**63
    if isinstance(schema, list):
        return isinstance(value, list) and all(
            matches_schema(item, schema[0]) for item in value
        )
    return isinstance(value, dict) and all(
        matches_schema(value.get(key), subschema) for key, subschema in schema.items()
    )


def plain_rejection(body):
    for value in OVERSIZED_JSON_TYPES:
        body = body.replace(value, "0")
    try:
        document = json.loads(body, parse_constant=int)
    except ValueError:
        return "malformed"
    if document is None or not matches_schema(document, DETAIL_SCHEMA):
        return "malformed"
    if not document.get("id") or not document.get("name"):
        return "bad_name" if document.get("id") else "bad_id"
    for field, nested_field in (("stats", "stat"), ("types", "type")):
        items = document.get(field, [])
        if items is None or any(
            item is None or item.get(nested_field, {}) is None for item in items
        ):
            return f"null_{field}"
    return None


def get_rejection_reasons(spark, texts):
    responses_df = table(
        spark,
        "responses",
        [make_response(str(i), "detail", text) for i, text in enumerate(texts)],
    )
    reasons_by_url = dict(
        decode_latest_documents(responses_df).select("url", "rejection").collect()
    )
    return [reasons_by_url[str(i)] for i in range(len(texts))]


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(bodies(), min_size=60, max_size=60))
def test_detail_rejection_reasons_match_reference_parser(spark, texts):
    assert get_rejection_reasons(spark, texts) == list(map(plain_rejection, texts))


def test_rejects_trailing_content_and_json_envelope_injection(spark):
    texts = ['{"id":1,"name":"a"}' + suffix for suffix in JSON_SUFFIXES]
    assert get_rejection_reasons(spark, texts) == [None, None] + ["malformed"] * (
        len(JSON_SUFFIXES) - 2
    )


def test_oversized_unknown_fields_do_not_break_parsing_or_drift_detection(
    spark, tmp_path, root
):
    json_types = OVERSIZED_JSON_TYPES | {json.dumps("x" * 21_000_000): "string"}
    texts = [
        f'{{"id": 1, "f{i}": {value}, "stats": [{{}}]}}'
        for i, value in enumerate(json_types)
    ]
    responses = [make_response("u", "detail", text) for text in texts]
    write_rows(tmp_path / "responses.parquet", "responses", responses)
    responses_df = read_table(spark, tmp_path, "responses")

    parsed_df = decoding.parse_responses(responses_df, root).read(decoding.PARSED)
    assert parsed_df.select("outcome", "id", "n_items").collect() == [
        ("ok", 1, 1)
    ] * len(json_types)
    drift_df = crawl_health.document_field_drift(responses_df).select(
        "field", "json_type", "n_responses"
    )
    assert sorted_rows(drift_df) == [
        *((f"f{i}", json_type, 1) for i, json_type in enumerate(json_types.values())),
        ("id", "number", len(json_types)),
        ("stats", "array", len(json_types)),
    ]


@pytest.mark.parametrize(
    "broken", ["", "]", "[}", "[[]", '{"a": "]', "[] []", "[Infinity]"]
)
def test_truncate_json_returns_none_for_malformed_input(broken):
    assert truncate_json(broken) is None
    assert truncate_json('{"a":' * 20 + broken + "}" * 20) is None
