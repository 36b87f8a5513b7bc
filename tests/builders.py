"""Builders for synthetic test responses, documents and records."""

import itertools
import json
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from cataloom.functions.attributes import CORE_ATTRS
from cataloom.schemas import TABLE_SCHEMAS
from cataloom.sources.tables import create_small_df

_response_ids = itertools.count(1)


def table(spark: SparkSession, name: str, rows) -> DataFrame:
    return create_small_df(spark, rows, TABLE_SCHEMAS[name])


def timestamp_at(minutes: float) -> datetime:
    return datetime(2025, 3, 1, tzinfo=UTC) + timedelta(minutes=minutes)


def make_response(
    url, kind, body, minute=0, status=200, error=None, response_id=None
) -> tuple:
    text = json.dumps(body) if isinstance(body, dict) else body
    return (
        response_id or next(_response_ids),
        url,
        kind,
        timestamp_at(minute),
        status,
        text,
        error,
        10,
    )


def make_record(record_id, load_id, id_, tags="x", name="n", **attrs) -> tuple:
    return record_id, load_id, timestamp_at(0), id_, name, tags, list(attrs.items())


def make_member(detail_url: str) -> dict:
    return {"varieties": [{"is_default": True, "entity": {"url": detail_url}}]}


def make_detail(id_, name="n", types=("x",), **stats) -> dict:
    return {
        "id": id_,
        "name": name,
        "types": [{"type": {"name": tag}} for tag in types],
        "stats": [
            {"base_stat": value, "stat": {"name": attr}}
            for attr, value in stats.items()
        ],
    }


def make_small_site() -> dict[str, tuple[str, dict]]:
    """Map URLs to (kind, document) for mock site 's'. Only ids 1 and 2 of its first collection load."""
    collections = [
        {"name": "generation-i", "url": "c1"},
        {"name": "generation-ii", "url": "c2"},
    ]
    return {
        "s/generation": ("index", {"results": collections}),
        "c1": (
            "collection",
            {"species": [{"url": url} for url in ("m1", "m2", "m3", "m4", "m9")]},
        ),
        "c2": ("collection", {"species": [{"url": "m5"}]}),
        "m1": ("member", make_member("d1")),
        "m2": ("member", make_member("d2")),
        "m3": ("member", {"varieties": []}),
        "m4": ("member", make_member("d4")),
        "m5": ("member", make_member("d5")),
        "d1": ("detail", make_detail(1, "one", ("x", "y"), hp=5, speed=7)),
        "d2": ("detail", make_detail(2, "two", ())),
        "d4": ("detail", make_detail(0)),
        "d5": ("detail", make_detail(5, "five", hp=1)),
    }


def make_profile_tables(
    spark: SparkSession, profiles, tags=None
) -> tuple[DataFrame, DataFrame]:
    """Build `entity` and `entity_attr` tables where entity n has core attributes `profiles[n]`."""
    entities = [(id_, "n", tags[id_] if tags else "x") for id_ in range(len(profiles))]
    attrs = [
        (id_, attr, None if value is None else int(value))
        for id_, profile in enumerate(profiles)
        for attr, value in zip(CORE_ATTRS, profile, strict=True)
    ]
    return table(spark, "entity", entities), table(spark, "entity_attr", attrs)
