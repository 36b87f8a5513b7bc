"""Sharding by jump consistent hashing (Lamping and Veach, 2014).

A row's shard depends only on its key and the shard count, so no lookup table is needed. Going
from n to n + 1 shards moves about 1 / (n + 1) of the rows, all of them to the new shard.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, struct, xxhash64

from cataloom.llm.frames import (
    with_group_offsets,
    row_hash,
    get_shuffle_partitions,
    with_struct_fields,
)

# The multiplier of the paper's 64-bit linear congruential generator.
_MULTIPLIER = np.uint64(2862933555777941757)
# Each shard slice is written as one file. Several slices per partition keep tasks roughly balanced.
_SLICES_PER_PARTITION = 4


def jump_hash(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Return the shard of each 64-bit key: its last jump target below `n_shards`."""
    shards = np.zeros(len(keys), np.int32)
    active_indices = np.arange(len(keys))
    states = keys.astype(np.uint64)
    while len(active_indices):
        states = states * _MULTIPLIER + 1
        targets = (shards[active_indices] + 1.0) * (2.0**31 / ((states >> 33) + 1))
        in_range = targets < n_shards
        active_indices = active_indices[in_range]
        states = states[in_range]
        shards[active_indices] = targets[in_range]
    return shards


def shard_id(key_column: str, n_shards: int) -> Column:
    """Return each row's shard ID. Keys are hashed as strings, so type widening moves no rows."""
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")

    @arrow_udf("int")
    def jump_hash_udf(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy(), n_shards))

    return jump_hash_udf(xxhash64(col(key_column).cast("string")))


def assign_shards(
    df: DataFrame, n_shards: int, key_column: str = "doc_id"
) -> DataFrame:
    """Add `shard` and `slot`, a contiguous zero-based row index within each shard.

    Rows with equal keys, including null keys, share a shard. Slots are ordered by a hash of the
    full row, which randomizes the order within a shard and spreads skewed keys across tasks. Each
    duplicate row gets its own slot. Texts pass through unchanged, even if null, empty or very long.
    """
    sharded = df.select(
        struct("*").alias("row"),
        shard_id(key_column, n_shards).alias("shard"),
        row_hash().alias("place"),
        lit(1).alias("weight"),
    )
    n_slices = math.ceil(_SLICES_PER_PARTITION * get_shuffle_partitions(df) / n_shards)
    indexed = with_group_offsets(sharded, ["shard"], n_slices)
    row = col("row").withField("shard", col("shard")).withField("slot", col("offset"))
    return indexed.select(row.alias("row")).select("row.*")


def write_shards(
    df: DataFrame, path: str, n_shards: int, key_column: str = "doc_id"
) -> DataFrame:
    """Write the output of `assign_shards` as Parquet, partitioned by shard, and read it back.

    `path` must not already exist.
    """
    sharded = assign_shards(df, n_shards, key_column)
    sharded.write.partitionBy("shard").parquet(path)
    return df.sparkSession.read.schema(sharded.schema).parquet(path)


def find_moved_rows(
    df: DataFrame, n_shards: int, new_n_shards: int, key_column: str = "doc_id"
) -> DataFrame:
    """Return the rows that resharding would move, with their `shard` and `new_shard`."""
    shards = struct(
        shard_id(key_column, n_shards).alias("shard"),
        shard_id(key_column, new_n_shards).alias("new_shard"),
    )
    return with_struct_fields(df, shards).filter("shard <> new_shard")
