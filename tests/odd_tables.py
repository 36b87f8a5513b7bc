"""Generate small input tables with a high proportion of edge cases.

All data is synthetic, including the deliberately malformed bodies. URLs, IDs and timestamps are
drawn from small pools to produce cross-kind, dangling and cyclic links, ties and duplicate keys.
"""

import json
import random
from datetime import UTC, datetime, timedelta

from cataloom.functions.attributes import CORE_ATTRS
from cataloom.schemas import KINDS

START = datetime(2025, 3, 1, tzinfo=UTC)

TAG_PIECES = [*"xxyzX 😀￡", " y ", "", "z\t", "Éther", "éther", "a.b"]
NAMES = ["ann", "Ann ", "", " ", "bo", "null", *(f"name {n}" for n in range(150))]
OTHER_ATTRS = ["HP", "defense ", "luck", "", "agilité"]
VALUES = [None, 0, -3, 2**40, -(2**45), *([1, 2, 3, 50] * 8)]
BROKEN_BODIES = [
    None,
    "",
    "{}",
    "[]",
    "null",
    "7",
    "<html>",
    '{"id": 1',
    '{"id": 1} x',
    "{}{}",
]
POOL_SIZES = {"index": 8, "collection": 10, "member": 50, "detail": 50}


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every input table. The output is deterministic for a given seed."""
    rng = random.Random(seed)
    unique_fetches = [
        (url, kind) for kind in KINDS for url in _urls(kind) if rng.random() < 0.93
    ]
    fetch_log = [
        fetch for fetch in unique_fetches for _ in range(rng.choice([1, 1, 2, 4]))
    ]
    fetch_log += [unique_fetches[-1]] * (len(fetch_log) // 2) + [("", "detail")]
    responses = [_random_response(rng, i, *fetch) for i, fetch in enumerate(fetch_log)]
    queue_urls = [None, "", "nowhere", *(url for url, _ in fetch_log)]
    modes = ["incremental", None, "FULL", "incremental", "full", "incremental"]
    rng.shuffle(modes)
    return {
        "api_sites": [
            (site_id, f"https://s{site_id % 5}.example") for site_id in range(7)
        ],
        "responses": _shuffle_with_duplicates(rng, responses),
        "fetch_queue": _shuffle_with_duplicates(
            rng,
            [(i, rng.choice(queue_urls), _random_timestamp(rng)) for i in range(150)],
        ),
        "entity": [
            (
                id_,
                rng.choice([None, *NAMES]),
                rng.choice([None, *[_random_tags(rng)] * 9]),
            )
            for id_ in range(-2, 70)
        ],
        "entity_attr": [
            (id_, attr, rng.choice(VALUES))
            for id_ in range(-1, 76)
            for attr in _random_attr_names(rng)
        ],
        "load_runs": [
            (load_id, mode, START) for load_id, mode in zip([-1, 2, 3, 5, 8, 9], modes)
        ],
        "load_records": _shuffle_with_duplicates(
            rng, [_random_record(rng, i) for i in range(160)]
        ),
        "attr_deletes": [
            (
                rng.choice([None, *range(20)]),
                rng.choice([None, *CORE_ATTRS, *OTHER_ATTRS]),
            )
            for _ in range(120)
        ],
    }


def _shuffle_with_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    """Return the rows in random order, with a sample of them duplicated."""
    rows = rows + rng.sample(rows, len(rows) // 8)
    return rng.sample(rows, len(rows))


def _random_timestamp(rng: random.Random) -> datetime:
    return START + timedelta(
        minutes=5 * rng.randrange(30), microseconds=rng.choice([0, 0, 1, 999])
    )


def _random_tags(rng: random.Random) -> str:
    return "/".join(rng.choices(TAG_PIECES, k=rng.choice([0, 1, 1, 1, 2, 3])))


def _random_attr_names(rng: random.Random) -> list[str]:
    core_attrs = rng.sample(CORE_ATTRS, rng.choice([0, 1, 5, 6, 6, 6, 6]))
    return core_attrs + rng.sample(OTHER_ATTRS, rng.choice([0, 0, 0, 1, 2]))


def _random_attr_entries(rng: random.Random) -> list[tuple]:
    names = _random_attr_names(rng) + rng.choice(
        [[], [], ["hp"], [None], ["luck", "luck"]]
    )
    return [(name, rng.choice(VALUES)) for name in rng.sample(names, len(names))]


def _random_record(rng: random.Random, record_id: int) -> tuple:
    entity_id = rng.choice([7, rng.randrange(40, 80), rng.randrange(60, 80)])
    # Each entity has only two content variants, so updates often repeat or revert its content.
    content_rng = random.Random(2 * entity_id + rng.randrange(2))
    entries = _random_attr_entries(content_rng)
    if rng.random() < 0.3:
        entries.reverse()
    load_id = rng.choice([-1, 2, 3, 4, 8, 9])
    return (
        record_id,
        load_id,
        _random_timestamp(rng),
        entity_id,
        content_rng.choice(NAMES),
        _random_tags(content_rng),
        entries,
    )


def _urls(kind: str) -> list[str]:
    path = "generation" if kind == "index" else kind
    return [f"https://s{i}.example/{path}" for i in range(POOL_SIZES[kind])]


def _random_response(
    rng: random.Random, response_id: int, url: str, kind: str
) -> tuple:
    body = json.dumps(
        _corrupt_fields(rng, _random_document(rng, kind)),
        indent=rng.choice([None, None, 1]),
    )
    if rng.random() < 0.06:
        body = rng.choice(BROKEN_BODIES)
    if rng.random() < 0.05:
        kind = rng.choice([*KINDS, "sitemap"])
    failures = [
        (400, None),
        (503, None),
        (None, None),
        (None, "timeout"),
        (200, "reset"),
    ]
    status, error = rng.choice(
        failures if rng.random() < 0.12 else [(200, None), (399, None)]
    )
    return (
        response_id,
        url,
        kind,
        _random_timestamp(rng),
        status,
        body,
        error,
        rng.choice([None, 5, 80]),
    )


def _random_document(rng: random.Random, kind: str) -> dict:
    def random_link(target_kind: str) -> str:
        noise_url = rng.choice(["", "nowhere", rng.choice(_urls(rng.choice(KINDS)))])
        return noise_url if rng.random() < 0.12 else rng.choice(_urls(target_kind))

    if kind == "index":
        names = rng.choices(
            ["generation-i", "generation-i", "Generation-I", "other"], k=4
        )
        entries = [{"name": name, "url": random_link("collection")} for name in names]
        return {"next": random_link("index"), "results": entries}
    if kind == "collection":
        return {
            "species": [
                {"url": random_link("member")} for _ in range(rng.randrange(14))
            ]
        }
    if kind == "member":
        flags = rng.choice(
            [[], [False], [True], [True], [False, True], [True, False, True]]
        )
        varieties = [
            {"is_default": flag, "entity": {"url": random_link("detail")}}
            for flag in flags
        ]
        parent = rng.choice(
            [None, {"url": random_link("member")}, {"url": random_link("member")}]
        )
        return {"id": 90, "name": "a member", "parent": parent, "varieties": varieties}
    return {
        "id": rng.randrange(-2, 85),
        "name": rng.choice(NAMES),
        "note": rng.choice(['"stats": null', 1.5, True, "7", {}, [], None]),
        "types": [{"type": {"name": tag}} for tag in _random_tags(rng).split("/")],
        "stats": [
            {"base_stat": value, "stat": {"name": name}}
            for name, value in _random_attr_entries(rng)
        ],
    }


def _corrupt_fields(rng: random.Random, value: object) -> object:
    """Return a copy with a few fields randomly dropped, set to null or given the wrong type."""
    if rng.random() < 0.012:
        is_null_or_str = value is None or isinstance(value, str)
        return (
            None
            if is_null_or_str
            else rng.choice([None, None, None, "7", 40.5, 1, [], {}])
        )
    if isinstance(value, dict):
        return {
            key: _corrupt_fields(rng, item)
            for key, item in value.items()
            if rng.random() > 0.02
        }
    if isinstance(value, list):
        return [_corrupt_fields(rng, item) for item in value]
    return value
