"""Near-duplicate document detection using SimHash and exact, tiled fingerprint comparison.

Fingerprints are deduplicated, sorted by popcount and split into tiles. For each tile pair, all
pairwise Hamming distances are computed with XOR and popcount. Fingerprints whose popcounts differ
by more than the Hamming radius cannot match, so those tile pairs are pruned.

Pruning alone would still leave quadratic work, so fingerprints are also hashed into buckets (the
`lane` column) of a few tiles each. The bits are split into `radius + 1` bands, and each band maps
to a bucket. Fingerprints within the radius agree on at least one band, so they share a bucket and
no match is missed.
"""

import math
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    struct,
    xxhash64,
)

from cataloom.llm.frames import row_hash
from cataloom.llm.texts import map_texts
from cataloom.llm.tiles import (
    replicate_to_tile_pairs,
    find_local_roots,
    with_component_ids,
)
from cataloom.operators.relational import count_by, latest_by, lookup_join
from cataloom.sources.scratch import materialize

_BITS = 64
_HASH_SEED = 42
_TILES_PER_BAND = 8


def fingerprint(text_column: str = "text", shingle_words: int = 3) -> Column:
    """Compute the SimHash of the full text as a signed 64-bit integer.

    Text is split on ASCII whitespace, and only A-Z is lowercased. A bit is set if it is set in more
    than half of the shingles' XXH64 hashes, counting duplicates. A text with fewer than
    `shingle_words` words forms one shingle. Null texts and texts without words have fingerprint 0.
    """

    def hash_text(text: bytes) -> bytes:
        words = text.lower().split()
        shifted = (words[start:] for start in range(min(shingle_words, len(words))))
        shingles = map(b" ".join, zip(*shifted, strict=False))
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, _BITS)
            .sum(axis=0, dtype=np.uint32)
        )
        return np.packbits(bit_counts > len(hashes) // 2).tobytes()

    def hash_batch(texts: pa.Array) -> pa.Array:
        packed = b"".join(map(hash_text, texts.cast(pa.large_binary()).to_pylist()))
        return pa.array(np.frombuffer(packed, np.int64))

    return map_texts(text_column, hash_batch, "bigint")


def group_fingerprints(
    df: DataFrame, radius: int = 2, tile_rows: int = 1024
) -> DataFrame:
    """Add `component_id` to each `id, fingerprint` row: the minimum ID in its connected component.

    Two fingerprints are connected if their Hamming distance is at most `radius`.
    """
    if not 0 <= radius < _BITS:
        raise ValueError(f"radius must be from 0 to {_BITS - 1}")
    df = materialize(df.withColumnRenamed("fingerprint", "node"))
    nodes = materialize(df.groupBy("node").agg(F.min("id").alias("first_id")))

    def find_edges(tile_pair: pa.Table) -> pa.Table:
        return _compare_tiles(tile_pair, radius)

    tile_pairs = assign_tile_pairs(nodes.select("node"), radius, tile_rows).groupBy(
        "lane", "low", "high"
    )
    edges = tile_pairs.applyInArrow(find_edges, "a bigint, b bigint")
    labels = with_component_ids(nodes, edges).select("node", "component_id")
    return lookup_join(df, labels, ["node"]).withColumnRenamed("node", "fingerprint")


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 2,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each document's ID, `fingerprint` and `component_id` (the minimum ID in its group).

    Null and empty texts are matched like any other text, and duplicate rows are preserved. Rows
    with null IDs are matched too; a group with only null IDs has a null `component_id`.
    """
    fingerprint_col = fingerprint(text_column, shingle_words).alias("fingerprint")
    grouped = group_fingerprints(
        docs.select(col(id_column).alias("id"), fingerprint_col), radius
    )
    return grouped.select(col("id").alias(id_column), "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 2,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate documents, keeping exactly one unchanged row per `group_near_duplicates` group.

    The row with the minimum ID is kept. Null IDs sort last, and ties are broken by content hash.
    """
    sort_key = struct(
        col(id_column).isNull().alias("unnamed"),
        col(id_column).alias("id"),
        xxhash64(text_column).alias("content"),
    ).alias("id")
    fingerprints = docs.select(
        sort_key, fingerprint(text_column, shingle_words).alias("fingerprint")
    )
    canonical = group_fingerprints(fingerprints, radius).filter("id = component_id")
    keyed = docs.select(
        sort_key, row_hash().alias("tiebreak"), struct("*").alias("row")
    )
    # A string key lets the join reuse the window's partitioning, so texts are shuffled only once.
    keyed, canonical = (
        df.withColumn("id", col("id").cast("string")) for df in (keyed, canonical)
    )
    return (
        latest_by(keyed, ["id"], ["tiebreak"])
        .join(canonical[["id"]].distinct(), "id")
        .select("row.*")
    )


def assign_tile_pairs(nodes: DataFrame, radius: int, tile_rows: int) -> DataFrame:
    """Replicate each distinct fingerprint (`node`) to all of its tile pairs (`lane, low, high`).

    Skewed buckets and popcounts are spread across more tiles.
    """
    n_bands = radius + 1
    n_buckets = max(1, math.ceil(nodes.count() / (tile_rows * _TILES_PER_BAND)))
    masks = (
        sum(1 << bit for bit in range(band, _BITS, n_bands)) for band in range(n_bands)
    )
    bands = (
        col("node").bitwiseAND(int(np.uint64(mask).view(np.int64))) for mask in masks
    )
    buckets = [
        pmod(xxhash64(bits), n_buckets) * n_bands + i for i, bits in enumerate(bands)
    ]
    bucketed = nodes.select(
        "node", bit_count("node").alias("ones"), explode(array(*buckets)).alias("lane")
    )

    def cumulative_count(popcount_offset: int) -> Column:
        by_popcount = Window.partitionBy("lane").orderBy("ones")
        window = by_popcount.rangeBetween(Window.unboundedPreceding, popcount_offset)
        return coalesce(F.sum("n").over(window), lit(0))

    slot_bounds = {
        "first": cumulative_count(-radius - 1),
        "end": cumulative_count(radius),
    }
    offsets = count_by(bucketed, ["lane", "ones"]).withColumns(
        {"start": cumulative_count(-1), **slot_bounds}
    )
    slot = col("start") + pmod(xxhash64("lane", "node"), col("n"))
    with_offsets = lookup_join(bucketed, offsets, ["lane", "ones"])
    replicated = replicate_to_tile_pairs(
        with_offsets, slot, col("first"), col("end") - 1, tile_rows
    )
    return replicated.select("lane", "low", "high", "tile", "node")


def _compare_tiles(tile_pair: pa.Table, radius: int) -> pa.Table:
    nodes = tile_pair["node"].to_numpy()
    tiles = tile_pair["tile"].to_numpy()
    low, high = (
        np.flatnonzero(tiles == tile_pair[side][0].as_py()) for side in ("low", "high")
    )
    bits = nodes.view(np.uint64)
    matches = np.flatnonzero(np.bitwise_count(bits[low, None] ^ bits[high]) <= radius)
    low_idx, high_idx = np.divmod(matches, len(high))
    roots = nodes[find_local_roots(len(nodes), low[low_idx], high[high_idx])]
    return pa.table({"a": nodes[roots != nodes], "b": roots[roots != nodes]})
