"""Test the physical plan properties that determine performance on large, skewed tables."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit

from cataloom.operators import documents
from cataloom.operators.entities import flatten_catalogue
from cataloom.operators.hops import source_from_responses
from cataloom.operators.ranking import rank_within
from cataloom.operators.records import compare_attrs, stale_keys
from cataloom.operators.relational import count_by, latest_by, lookup_join, semi_join
from cataloom.queries import crawling, reporting
from cataloom.sources.scratch import materialize
from cataloom.sources.snapshots import Patch, Snapshot
from cataloom.sources.tables import read_table
from cataloom.streaming.runner import read_by_keys
from tests.builders import make_response, table
from tests.support import settings, sorted_rows

pytestmark = pytest.mark.usefixtures("spread_out")

# Lower the AQE thresholds so that a partition of a few hundred kilobytes counts as skewed.
TINY_PARTITION_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.shuffle.partitions": 32,
}


def get_final_plan(df) -> str:
    """Execute `df` and return its final AQE physical plan as a string."""
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": 1000}):
        df.toArrow()
        return (
            df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .split("== Initial Plan ==")[0]
        )


def count_scanned_rows(df) -> int:
    """Execute `df` and return the total number of rows output by its file scans."""
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": False}):
        df.toArrow()
        leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if "Scan" in leaf.nodeName()
    )
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame in which a third of the rows share the same key and value."""
    value_expr = "if(id % 3 = 0, 0, id % 1000)"
    with settings(spark, TINY_PARTITION_CONF):
        yield spark.range(150_000, numPartitions=8).selectExpr(
            "xxhash64(id) AS id", f"{value_expr} AS key", f"{value_expr} AS value"
        )


def test_lookup_join_uses_skew_join_between_aggregations_on_join_key(skewed):
    joined = lookup_join(skewed, count_by(skewed, ["key"]), ["key"])
    assert "skew=true" in get_final_plan(
        joined.groupBy("key").agg(F.max("id"), F.max("n"))
    )


def test_semi_join_and_lookup_join_on_same_key_both_use_skew_join(skewed):
    df = materialize(skewed)
    counts = count_by(df, ["key"])
    joined = lookup_join(semi_join(df, counts.select("key")), counts, ["key"])
    assert get_final_plan(joined).count("skew=true") == 2


def test_flatten_catalogue_uses_skew_join_for_hot_key(spark, skewed):
    entity = spark.range(1000).selectExpr("id", "'n' AS name", "'x' AS tags")
    attrs = skewed.selectExpr("key AS entity_id", "string(id) AS attr", "value")
    assert "skew=true" in get_final_plan(flatten_catalogue(entity, attrs))


def test_latest_by_applies_partial_window_limit_before_shuffle(skewed):
    before_shuffle = get_final_plan(latest_by(skewed, ["key"], ["id"])).partition(
        "Exchange"
    )[2]
    assert re.search(r"WindowGroupLimit .* 1, Partial", before_shuffle)


def test_snapshot_read_filters_by_broadcast_keys_before_shuffle(spark, root, skewed):
    snapshot = Snapshot.open(spark, root).publish({"a": skewed})
    snapshot = snapshot.publish({"a": Patch(skewed.filter("key > 500"), ["id"])})
    plan = get_final_plan(snapshot.read("a", broadcast(skewed.select("id").limit(3))))
    for scan in re.finditer("FileScan", plan):
        scan_stage = plan[: scan.start()].rpartition("Exchange")[2]
        assert re.search(r"BroadcastHashJoin .* LeftSemi", scan_stage)


def test_read_by_keys_scans_small_fraction_of_large_table(spark, root):
    large_df = spark.range(4_000_000).selectExpr("id", "id % 7 AS value")
    snapshot = Snapshot.open(spark, root).publish({"a": large_df})
    snapshot = snapshot.publish(
        {"a": Patch(spark.range(50).selectExpr("id", "-id AS value"), ["id"])}
    )
    result = read_by_keys(snapshot, "a", spark.range(3, 4_000_000, 350_000))
    assert count_scanned_rows(result) < 400_000
    assert sorted_rows(result)[:2] == [(3, -3), (350_003, 3)]
    assert result.count() == 12


def test_entity_with_many_attrs_is_compared_on_composite_join_key(spark):
    columns = ["1L AS entity_id", "string(id) AS attr", "id AS value"]
    stored_attrs = materialize(spark.range(100_000).selectExpr(columns))
    shifted = spark.range(1).selectExpr("1L AS id", "sequence(2L, 100004L) AS kept")
    attrs_expr = "map_from_arrays(CAST(kept AS array<string>), kept) AS attrs"
    records = materialize(shifted.selectExpr("id", attrs_expr))
    counts = compare_attrs(records, stored_attrs).select(
        "n_added", "n_removed", "n_updated"
    )
    assert re.search(r"Join \[entity_id#\w+, attr#", get_final_plan(counts))
    assert counts.collect() == [(5, 2, 0)]
    assert sorted_rows(stale_keys(stored_attrs, records)) == [(1, "0"), (1, "1")]


@pytest.mark.parametrize(
    "query", [reporting.rank_in_tag, reporting.rank_in_combination]
)
def test_rank_reports_join_entities_to_totals_once(spark, small_dir, query):
    plan = get_final_plan(query(spark, small_dir))
    assert len(re.findall(r"Join \[id#\w+\], \[id#", plan)) == 1
    assert plan.count("FileScan") == 2


def test_rank_within_uses_skew_join_for_many_ties(skewed):
    assert "skew=true" in get_final_plan(rank_within(skewed, ["key"], "value"))


@pytest.mark.parametrize(
    "query",
    [reporting.rank_overall, reporting.rank_in_tag, reporting.top_entities_per_tag],
)
def test_rankings_scan_attrs_once_and_avoid_single_partition(spark, small_dir, query):
    plan = get_final_plan(query(spark, small_dir))
    assert re.findall(r"ReadSchema: struct<entity_id.*>", plan) == [
        "ReadSchema: struct<entity_id:bigint,value:bigint>"
    ]
    assert "SinglePartition" not in plan


@pytest.mark.parametrize(
    "query",
    [
        crawling.default_variant,
        crawling.document_changes,
        crawling.document_field_drift,
    ],
)
def test_bodies_are_read_and_parsed_once(spark, small_dir, query):
    plan = get_final_plan(query(spark, small_dir))
    assert plan.count("FileScan") == 1
    parsed_columns = re.findall(r"from_json\(.*?, (body|shortened)#", plan)
    assert parsed_columns.count("body") <= 1
    assert len(parsed_columns) == plan.count("from_json")


def test_hop_does_not_shuffle_decoded_documents(spark, odd_dir):
    urls, log = (
        read_table(spark, odd_dir, name) for name in ("fetch_queue", "responses")
    )
    links = urls.selectExpr("url", "1 AS n_paths", "array(request_id) AS last_path")
    last_stage = get_final_plan(source_from_responses(log)(links, "detail")).partition(
        "Exchange"
    )[0]
    assert "from_json" in last_stage and "SortMergeJoin" in last_stage


def test_url_outages_prunes_body_column(spark, small_dir):
    assert "body" not in get_final_plan(crawling.url_outages(spark, small_dir))


def test_large_url_list_is_not_broadcast(spark, odd_dir, monkeypatch):
    urls, log = (
        read_table(spark, odd_dir, name) for name in ("fetch_queue", "responses")
    )
    broadcast_result = documents.latest_for_urls(urls, log)
    monkeypatch.setattr(documents, "_MAX_BROADCAST_BYTES", 100)
    shuffle_result = documents.latest_for_urls(urls, log)
    assert "Broadcast" in get_final_plan(broadcast_result)
    assert "Broadcast" not in get_final_plan(shuffle_result)
    assert sorted_rows(broadcast_result) == sorted_rows(shuffle_result)


@pytest.mark.parametrize(
    "n_urls, filler", [(500_000, "lpad(id, 50, '/')"), (1_000_000, "NULL")]
)
def test_urls_are_not_broadcast_when_hash_table_exceeds_limit(spark, n_urls, filler):
    # Synthetic URLs with at most 25 MB of text, but a hash table larger than 64 MB.
    urls = spark.range(n_urls).selectExpr(f"if(id = 0, 'a', {filler}) AS url")
    fetches = [("a", "old", 0), ("a", "new", 1), ("b", "unlisted", 2)]
    log = [make_response(url, "detail", body, minute) for url, body, minute in fetches]
    result = documents.latest_for_urls(urls, table(spark, "responses", log))
    assert "Broadcast" not in get_final_plan(result)
    assert sorted_rows(result.select("url", "body")) == [("a", "new")]


@pytest.mark.parametrize("kind", ["member", "unknown", None])
def test_large_url_list_scans_only_files_of_matching_kind(
    spark, root, monkeypatch, kind
):
    for file_index, stored_kind in enumerate(["index", "detail", kind]):
        ids = spark.range(1000 * file_index, 1000 * (file_index + 1), numPartitions=1)
        fetches = ids.selectExpr(
            "string(id) AS url", "id AS response_id", "now() AS fetched_at"
        )
        responses = fetches.withColumn("kind", lit(stored_kind).cast("string"))
        responses.write.mode("append").parquet(root)
    monkeypatch.setattr(documents, "_MAX_BROADCAST_BYTES", 100)
    result = documents.latest_for_urls(fetches, spark.read.parquet(root))
    assert count_scanned_rows(result) == result.count() == 1000
