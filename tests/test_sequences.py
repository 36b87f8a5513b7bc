"""Tests that per-URL sequence results are independent of range slice boundaries."""

import random

import pytest

from cataloom.operators.sequences import assign_range_slices, forward_asof_join
from cataloom.queries import crawling
from cataloom.queries.sql import duckdb_sql
from cataloom.sources.tables import create_small_df
from tests.builders import make_response
from tests.support import (
    assert_same_table,
    run_sql,
    settings,
    sorted_rows,
    write_tables,
)

pytestmark = pytest.mark.usefixtures("spread_out")


def test_hot_key_is_sliced_evenly_with_identical_timestamps(spark):
    events_df = spark.range(8000).selectExpr("'hot' AS key", "0 AS time", "id")
    slice_sizes = (
        assign_range_slices(events_df, "key", ["time", "id"])
        .groupBy("slice")
        .count()
        .collect()
    )
    assert len(slice_sizes) == 8
    assert max(size for _, size in slice_sizes) < 2000


@pytest.mark.parametrize("n_slices", [3, 41])
@pytest.mark.parametrize("query", [crawling.url_outages, crawling.document_changes])
def test_runs_are_merged_across_slice_boundaries(spark, tmp_path, query, n_slices):
    rng, responses = random.Random(n_slices), []
    for url, n_runs in {"a": 3, "hot": 40, "z": 3}.items():
        for run_index in range(n_runs):
            status, body = rng.choice([200, 503]), rng.choice(["one", "two", None])
            run_length = rng.choice([1, 1, 2, 40])
            responses += [
                make_response(url, "detail", body, run_index // 2, status)
                for _ in range(run_length)
            ]
    data_dir = write_tables(
        tmp_path, {"responses": rng.sample(responses * 2, len(responses) * 3 // 2)}
    )
    with settings(spark, {"spark.sql.shuffle.partitions": n_slices}):
        actual = query(spark, data_dir).toArrow()
    assert_same_table(actual, run_sql(duckdb_sql(query.__name__), data_dir))


def test_forward_asof_join_matches_across_multiple_slices(spark):
    rng = random.Random(0)
    keys = ["hot"] * 8 + ["a", "b", None]
    probes = [(n, rng.choice(keys), rng.randrange(20)) for n in range(400)]
    events = [(1, "hot", 3), (3, "hot", 15), (2, "hot", 15), (4, "a", 10)]
    joined_df = forward_asof_join(
        create_small_df(spark, probes, "probe_id bigint, key string, asked int"),
        create_small_df(spark, events, "event_id bigint, key string, came int"),
        "key",
        ("asked", "probe_id"),
        ("came", "event_id"),
    )

    def find_next_event(key, probe_time):
        return min(
            (
                (t, n)
                for n, event_key, t in events
                if event_key == key and t >= probe_time
            ),
            default=None,
        )

    assert sorted_rows(joined_df) == [
        (n, key, t, find_next_event(key, t)) for n, key, t in probes
    ]
