"""Tests for the standard reports, using a catalogue small enough to verify by hand."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, translate

from cataloom.plans import reports
from cataloom.sources.snapshots import Snapshot
from tests.builders import table
from tests.support import sorted_rows

FOCUS_ATTRS = ("a1", "a3")
CATALOGUE = {
    1: ("x", {"a1": 90, "a2": 50, "a3": 40}),
    2: ("x", {"a1": 50, "a2": 90, "a3": 40}),
    3: ("x", {"a1": 10, "a2": 20, "a3": 10}),
    4: ("x/y", {"a1": 30, "a2": 70, "a3": 70}),
    5: ("y/x", {"a1": 20, "a2": 80, "a3": 20}),
    6: (" Y / /y", {"a1": 40, "a2": 60, "a3": 50}),
    7: ("z", {}),
    8: ("", {"a2": 0}),
    9: (None, {"a1": -1, "a2": -5}),
    10: ("x", {"a1": None}),
}


@pytest.fixture
def entity(spark):
    return table(
        spark, "entity", [(id_, "n", tags) for id_, (tags, _) in CATALOGUE.items()]
    )


@pytest.fixture
def attrs(spark):
    rows = [
        (id_, *entry)
        for id_, (_, values) in CATALOGUE.items()
        for entry in values.items()
    ]
    orphan_row = (99, "a1", 500)
    return table(spark, "entity_attr", [*rows, orphan_row])


def test_count_by_combination_groups_raw_tags_and_sorts_by_count_desc(entity):
    largest, *others = reports.count_by_combination(entity).collect()
    assert largest == ("x", 4)
    assert dict(others) == dict.fromkeys(["x/y", "y/x", " Y / /y", "z", "", None], 1)


def test_count_by_tag_deduplicates_tags_per_entity(entity):
    assert reports.count_by_tag(entity).collect() == [("x", 6), ("y", 3), ("z", 1)]


def test_count_by_tag_supports_custom_separator(entity):
    pipe_delimited_df = entity.withColumn("tags", translate("tags", "/", "|"))
    assert reports.count_by_tag(pipe_delimited_df, sep="|").collect() == [
        ("x", 6),
        ("y", 3),
        ("z", 1),
    ]


def test_rank_in_combination_is_sorted_with_gaps_after_ties(entity, attrs):
    ranked_rows = reports.rank_in_combination(entity, attrs).collect()
    assert [(row.tags, row.id, row.rank) for row in ranked_rows] == [
        (None, 9, 1),
        ("", 8, 1),
        (" Y / /y", 6, 1),
        *[("x", 1, 1), ("x", 2, 1), ("x", 3, 3), ("x", 10, 4)],
        ("x/y", 4, 1),
        ("y/x", 5, 1),
    ]


def test_rank_in_tag_preserves_duplicate_tags(entity, attrs):
    ranked_rows = reports.rank_in_tag(entity, attrs).collect()
    assert [(row.tag, row.id, row.rank) for row in ranked_rows] == [
        *[
            ("x", 1, 1),
            ("x", 2, 1),
            ("x", 4, 3),
            ("x", 5, 4),
            ("x", 3, 5),
            ("x", 10, 6),
        ],
        *[("y", 4, 1), ("y", 6, 2), ("y", 6, 2), ("y", 5, 4)],
    ]


def test_tied_or_zero_maximum_is_classified_as_dominant(entity, attrs):
    labelled_df = reports.classify_dominant(
        entity, attrs, FOCUS_ATTRS, labels=("yes", "no")
    )
    assert dict(labelled_df.select("id", "label").collect()) == {
        **dict.fromkeys([1, 4, 8], "yes"),
        **dict.fromkeys([2, 3, 5, 6, 9, 10], "no"),
    }


def test_top_dominant_combinations_includes_ties(entity, attrs):
    top_df = reports.top_dominant_combinations(entity, attrs, FOCUS_ATTRS)
    assert sorted_rows(top_df) == [("", 1), ("x", 1), ("x/y", 1)]


def test_top_dominant_combinations_is_empty_without_dominant_entities(entity, attrs):
    assert reports.top_dominant_combinations(
        entity, attrs.filter("value <> 0"), ["a9"]
    ).isEmpty()


def test_run_reports_overwrites_all_reports_atomically(spark, entity, attrs, root):
    assert dict(reports.run_reports(entity, attrs, root, FOCUS_ATTRS).collect()) == {
        "count_by_combination": 7,
        "count_by_tag": 3,
        "rank_in_combination": 9,
        "rank_in_tag": 10,
        "classify_dominant": 9,
        "top_dominant_combinations": 3,
    }
    rerun_df = reports.run_reports(entity.filter("id = 1"), attrs, root, FOCUS_ATTRS)
    assert {row.n_rows for row in rerun_df.collect()} == {1}

    with pytest.raises(PySparkException, match="ARITHMETIC_OVERFLOW"):
        reports.run_reports(
            entity, attrs.withColumn("value", lit(2**62)), root, FOCUS_ATTRS
        )
    assert Snapshot.open(spark, root).read("count_by_tag").collect() == [("x", 1)]
