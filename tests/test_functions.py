import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, struct

from cataloom.functions.attributes import build_attr_map, attr_total, has_dominant_focus
from cataloom.functions.documents import (
    decode_document,
    default_position,
    default_url,
    failure_reason,
    rejection_reason,
    is_successful,
)
from cataloom.functions.general import split_once, label_when
from cataloom.functions.tags import join_tags, distinct_tags, split_tags
from cataloom.schemas import SourceLayout
from cataloom.sources.tables import create_small_df


def value_column():
    return col("value")


@pytest.fixture(scope="module")
def evaluate(spark):
    def evaluate_expression(expression, values, ddl="string"):
        df = create_small_df(spark, [(value,) for value in values], f"value {ddl}")
        return [row[0] for row in df.select(expression).collect()]

    return evaluate_expression


@pytest.fixture(scope="module")
def check(evaluate):
    def assert_cases(expression, cases, ddl="string"):
        assert dict(zip(cases, evaluate(expression, cases, ddl), strict=True)) == cases

    return assert_cases


def test_distinct_tags_trims_lowercases_and_deduplicates(check):
    cases = {
        " Y / /y": ["y"],
        "ÉTHER/x": ["éther", "x"],
        "x\t": ["x\t"],
        "//": [],
        None: [],
    }
    check(distinct_tags(value_column()), cases)


def test_split_tags_treats_separator_as_literal(check):
    check(
        split_tags(value_column(), ".|"),
        {"a.|b|c.|": ["a", "b|c", ""], "": [""], None: None},
    )


def test_split_once_splits_on_first_separator(check):
    cases = {
        "a::b::c": ["a", "b::c"],
        "a": ["a", ""],
        "::": ["", ""],
        None: [None, None],
    }
    check(array(*split_once(value_column(), "::")), cases)


def test_join_tags_drops_only_null_and_empty_names(check):
    cases = {("y", None, "", "X", " ", "y"): "y/X/ /y", (): "", None: ""}
    check(join_tags(value_column()), cases, "array<string>")


def test_label_when_treats_null_condition_as_false(check):
    cases = {True: "yes", False: "no", None: "no"}
    check(label_when(value_column(), "yes", "no"), cases, "boolean")


NAMES = st.sampled_from([None, "", "a", "b", "c"])
ENTRIES = st.lists(st.tuples(NAMES, st.none() | st.integers(-2, 2)))


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(ENTRIES, min_size=30, max_size=30))
def test_build_attr_map_keeps_last_entry_then_drops_nulls(evaluate, records):
    expected = [
        {
            name: value
            for name, value in dict(entries).items()
            if None not in (name, value)
        }
        for entries in records
    ]
    ddl = "array<struct<attr: string, value: bigint>>"
    attrs = build_attr_map(value_column()["attr"], value_column()["value"])
    assert evaluate(attrs, [*records, None, [None]], ddl) == [*expected, {}, {}]


def test_attr_total_and_has_dominant_focus(evaluate):
    cases = [
        ({"hp": 70, "speed": 70}, 140, True),
        ({"hp": 1, "HP": 2}, 3, False),
        ({"speed": 0}, 0, True),
        ({"hp": -1, "speed": -5}, -6, False),
        ({"hp": -1}, -1, True),
        ({}, None, False),
    ]
    expression = struct(attr_total(value_column()), has_dominant_focus(value_column()))
    actual = evaluate(expression, [attrs for attrs, *_ in cases], "map<string, bigint>")
    assert actual == [(total, dominant) for _, total, dominant in cases]


def test_successful_response_requires_status_below_400_and_no_error(spark):
    rows = [(399, None), (400, None), (None, None), (200, "reset"), (500, "reset")]
    responses = create_small_df(spark, rows, "status int, error string")
    assert responses.select(is_successful(), failure_reason()).collect() == [
        (True, None),
        (False, "http_error"),
        *[(False, "transport_error")] * 3,
    ]


def test_rejection_reason_returns_first_matching_reason(check):
    def make_body(fields):
        return '{"id": 1, "name": "n", ' + fields + "}"

    # The invalid bodies are synthetic test data.
    cases = {
        **dict.fromkeys(
            [None, "", "[]", "null", "{oops", "{'id': 1}", '{"id": 1} x'], "malformed"
        ),
        **dict.fromkeys(
            ["{}{}", "{},{}", "{}]}", '{"x": NaN}', '[{"id": 1}]'], "malformed"
        ),
        **dict.fromkeys(
            ['{"id": "7"}', '{"id": 7.0}', '{"id": 9223372036854775808}'], "malformed"
        ),
        make_body('"stats": [{"base_stat": 40.5}]'): "malformed",
        make_body('"types": {}'): "malformed",
        **dict.fromkeys(
            ["{}", '{"id": 0, "name": "n"}', '{"id": null, "stats": null}'], "bad_id"
        ),
        **dict.fromkeys(['{"id": 1}', '{"id": 1, "name": ""}'], "bad_name"),
        make_body('"types": null, "stats" :\n null'): "null_stats",
        make_body('"\\u0073tats": null'): "null_stats",
        make_body('"stats": [null]'): "null_stats",
        make_body('"stats": [{}, {"stat": null}]'): "null_stats",
        make_body('"types": [{"type": null}], "x": {"a": 1, "a": 2}'): "null_types",
        make_body(
            '"stats": [{"base_stat": null}, {"stat": {"name": null}}], "types": [{}]'
        ): None,
        make_body(
            '"note": "\\"stats\\": null", "more": {"stats": null}, "corrupt": 1'
        ): None,
        ' {"id": -1, "name": " "}\n': None,
    }
    check(
        rejection_reason(decode_document(value_column(), "detail"), value_column()),
        cases,
    )


def test_uses_only_first_default_variety(check):
    def make_member_body(*varieties):
        return '{"varieties": [' + ", ".join(varieties) + "]}"

    default = '{"is_default": true, "entity": {"url": "%s"}}'
    cases = {
        make_member_body(
            '{"is_default": false}', "null", default % "a", default % "b"
        ): (2, "a"),
        make_member_body('{"is_default": true}', default % "b"): (0, None),
        make_member_body(default % ""): (0, None),
        make_member_body('{"is_default": 1, "entity": {"url": "a"}}'): (None, None),
        make_member_body(): (None, None),
        "{}": (None, None),
    }
    member = decode_document(value_column(), "member")
    check(struct(default_position(member), default_url(member)), cases)


def test_decode_document_supports_custom_field_names(check):
    member = decode_document(
        value_column(), "member", SourceLayout(detail_field="the-item")
    )
    body = (
        '{"varieties": [{"is_default": true, "the-item": {"url": "a"}, "entity": 5}]}'
    )
    check(default_url(member), {body: "a"})
