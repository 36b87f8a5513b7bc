import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
from pyspark.sql.functions import greatest, lit, spark_partition_id

from cataloom.llm import queries, sharding
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import sorted_rows

KEYS = np.random.default_rng(0).integers(-(2**63), 2**63, 20_000)


def reference_jump_hash(key, n_shards):
    shard, next_shard = -1, 0
    while next_shard < n_shards:
        key = (key * 2862933555777941757 + 1) % 2**64
        shard = next_shard
        next_shard = int((next_shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_vectorized_jump_hash_matches_scalar_reference():
    for n_shards in (1, 2, 40, 100_000):
        expected = [reference_jump_hash(key, n_shards) for key in KEYS[:500].tolist()]
        assert sharding.jump_hash(KEYS[:500], n_shards).tolist() == expected


def test_jump_hash_is_balanced_and_moves_keys_only_to_new_shard():
    before = sharding.jump_hash(KEYS, 9)
    after = sharding.jump_hash(KEYS, 10)
    assert set(after[before != after]) == {9}
    assert np.allclose(np.bincount(after), len(KEYS) / 10, rtol=0.1)


def test_jump_shards_query_returns_one_row_per_document(spark, small_dir):
    docs = queries.read_documents(spark, small_dir).collect()
    result = queries.jump_shards(spark, small_dir).collect()
    assert_contiguous_slots(result)
    assert all(row.shard < 40 and row.grown_shard in (row.shard, 40) for row in result)
    assert sorted(row[:4] for row in result) == sorted(
        (doc.doc_id, len(doc.text.encode()) + 16, zlib.crc32(doc.text.encode()), "key")
        for doc in docs
    )


def test_write_shards_preserves_edge_case_rows_and_ignores_input_partitioning(
    spark, root
):
    docs_df = with_conflicting_columns(make_documents_df(spark, EDGE_CASE_DOCUMENTS))
    written_df = sharding.write_shards(docs_df, root, 3)
    rows = written_df.collect()
    assert_contiguous_slots(rows)
    assert sorted_rows(written_df.drop("shard", "slot")) == sorted_rows(
        docs_df.drop("shard", "slot")
    )
    assert {path.name for path in Path(root).glob("shard=*")} == {
        f"shard={r.shard}" for r in rows
    }
    reassigned_df = sharding.assign_shards(docs_df.repartition(5), 3).select(
        "doc_id", "shard", "slot"
    )
    assert sorted_rows(reassigned_df) == sorted_rows(
        (row.doc_id, row.shard, row.slot) for row in rows
    )


def test_slot_assignment_distributes_skewed_key_across_tasks(spark, spread_out):
    skewed_df = spark.range(6000).withColumn("key", greatest("id", lit(5000)))
    result = sharding.assign_shards(skewed_df, 2, "key").withColumn(
        "task", spark_partition_id()
    )
    result = result.collect()
    assert_contiguous_slots(result)
    assert np.bincount([row.task for row in result]).max() < 2500


def test_resharding_moves_rows_only_to_new_shards(spark):
    moved_rows = sharding.find_moved_rows(spark.range(1000), 8, 10, "id").collect()
    assert {row.new_shard for row in moved_rows} == {8, 9}
    assert 150 < len(moved_rows) < 250


def test_empty_input_produces_no_shards(spark, root):
    assert sharding.write_shards(make_documents_df(spark, []), root, 3).collect() == []
