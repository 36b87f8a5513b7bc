import math

import pytest

from cataloom.plans import audits, crawl_health
from tests.builders import make_detail, make_member, make_response, table
from tests.support import sorted_rows

DAY = 24 * 60


def test_misspelt_attrs_are_reported_with_co_occurrence_counts(spark):
    names_by_id = {
        1: ["hp", "HP"],
        2: ["hp", "sp-def"],
        3: ["hp", "sp-def"],
        4: ["HP", "sp_def ", "hq"],
    }
    attrs = [(id_, attr, 1) for id_, names in names_by_id.items() for attr in names]
    result_df = audits.find_misspelt_attrs(table(spark, "entity_attr", attrs))
    assert sorted_rows(result_df) == [("HP", "hp", 2, 1), ("sp_def ", "sp-def", 1, 0)]


def test_overwritten_details_are_compared_with_retained_record(spark):
    details = {
        "differs": make_detail(1, hp=9, speed=2),
        "reordered": make_detail(1, speed=2, hp=5),
        "invalid": make_detail(1, name=""),
        "alone": make_detail(2),
        "last": make_detail(1, hp=5, speed=2),
    }
    member_links = [{"url": f"m/{url}"} for url in ("last", "differs", *details)]
    responses = [
        make_response(
            "s/generation", "index", {"results": [{"name": "any", "url": "c"}]}
        ),
        make_response("c", "collection", {"species": member_links}),
        *(make_response(f"m/{url}", "member", make_member(url)) for url in details),
        *(make_response(url, "detail", document) for url, document in details.items()),
    ]
    sites_df = table(spark, "api_sites", [(1, "s")])
    result_df = audits.overwritten_details(
        sites_df, table(spark, "responses", responses)
    )
    assert sorted_rows(result_df) == [
        ("differs", 1, "last", False),
        ("reordered", 1, "last", True),
    ]


def test_staleness_probability_increases_with_change_rate(spark):
    bodies = {"busy": "abc", "calm": "aaa"}
    responses = [
        *(
            make_response(url, "detail", bodies[url][day], day * DAY)
            for url in bodies
            for day in range(3)
        ),
        make_response("busy", "detail", None, 4 * DAY, status=503),
        make_response("fresh", "detail", "a", 4 * DAY),
    ]
    result_df = crawl_health.document_staleness(table(spark, "responses", responses))
    probabilities = dict(result_df.select("url", "chance_stale").collect())
    assert probabilities["busy"] > probabilities["calm"] > probabilities["fresh"] == 0
    assert probabilities["calm"] == pytest.approx(1 - math.exp(-2 / (2 + 5 / 3)))
