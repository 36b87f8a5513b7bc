"""Build hash-partitioned n-gram count tables and join n-grams to them.

One row per n-gram would make the shuffles many times larger than the corpus. Instead, each row
stores packed arrays of the distinct `hashes` and their `counts` for one `block` of text and one
`partition`. Each n-gram is therefore shuffled once per block, regardless of its frequency.

The fan-out of a block is bounded to avoid producing many tiny rows. A corpus that needs more
partitions uses multi-level aggregation: each `cohort` (group of blocks) sums its counts within a
partition, then splits the result across finer partitions as if it were a single block.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

NGRAM_SCHEMA = (
    "block bigint, cohort bigint, partition bigint, hashes binary, counts binary"
)

_GROUP_KEYS = ("cohort", "partition")


@dataclass(frozen=True)
class HashPartitions:
    """Hierarchical hash ranges: `fan_out` at level 1, each split `fan_out` ways per extra level."""

    fan_out: int
    n_levels: int

    @classmethod
    def at_least(cls, n_partitions: int, max_fan_out: int) -> "HashPartitions":
        """Create the shallowest hierarchy with at least `n_partitions` leaf partitions."""
        n_levels = math.ceil(math.log(max(n_partitions, 2), max_fan_out))
        return cls(math.ceil(max(n_partitions, 1) ** (1 / n_levels)), n_levels)

    def spread(
        self, block: int, hashes: np.ndarray, counts: np.ndarray, level: int = 1
    ) -> pa.RecordBatch:
        """Partition a block's sorted, unique hashes into `NGRAM_SCHEMA` rows, preserving order."""
        partitions = ((hashes >> 32) * self.fan_out**level >> 32).astype(np.int64)
        starts = np.flatnonzero(np.diff(partitions, prepend=-1))
        cohort = mix_hashes(np.uint64([block])).item() % self.fan_out ** (
            self.n_levels - level
        )
        return pa.record_batch(
            {
                "block": np.full(len(starts), block),
                "cohort": np.full(len(starts), cohort),
                "partition": partitions[starts],
                "hashes": _pack_column(np.split(hashes, starts)[1:]),
                "counts": _pack_column(np.split(counts, starts)[1:]),
            }
        )

    def count_table(
        self, ngrams: DataFrame, min_count: int, level: int = 1
    ) -> DataFrame:
        """Return corpus-wide n-gram counts of at least `min_count`, per cohort and partition."""
        is_last_level = level == self.n_levels

        def sum_counts(rows: pa.Table) -> pa.Table:
            hashes, index = np.unique(unpack_all(rows["hashes"]), return_inverse=True)
            counts = np.bincount(index, unpack_all(rows["counts"]))
            mask = counts >= (min_count if is_last_level else 0)
            cohort = rows["cohort"][0].as_py()
            next_level = min(level + 1, self.n_levels)
            return pa.table(self.spread(cohort, hashes[mask], counts[mask], next_level))

        sums = ngrams.groupBy(*_GROUP_KEYS).applyInArrow(sum_counts, NGRAM_SCHEMA)
        if is_last_level:
            return sums.drop("block")
        totals = join_counts(
            sums, self.count_table(sums, min_count, level + 1), inner=True
        )
        parent_partition = expr(f"partition DIV {self.fan_out}").alias("partition")
        return totals.select(
            col("block").alias("cohort"), parent_partition, "hashes", "counts"
        )


def join_counts(ngrams: DataFrame, table: DataFrame, inner: bool = False) -> DataFrame:
    """Replace each row's `counts` with the count table's values for its n-grams.

    A left join returns 0 for unmatched n-grams and nulls `hashes`, since their order is unchanged.
    An inner join keeps only the matched hashes.
    """

    def join_group(rows: pa.Table, entries: pa.Table) -> pa.Table:
        table_hashes = np.append(unpack_all(entries["hashes"]), np.uint64(2**64 - 1))
        order = np.argsort(table_hashes, kind="stable")
        table_hashes = table_hashes[order]
        totals = np.append(unpack_all(entries["counts"]), np.uint64(0))[order]
        columns = {"hashes": [], "counts": []}
        for hashes in map(unpack, rows["hashes"]):
            pos = np.searchsorted(table_hashes, hashes)
            matched = table_hashes[pos] == hashes
            columns["hashes"].append(pack(hashes[matched]) if inner else None)
            columns["counts"].append(
                pack(totals[pos][matched] if inner else totals[pos] * matched)
            )
        keys = {name: rows[name] for name in ("block", *_GROUP_KEYS)}
        return pa.table(
            keys
            | {name: pa.array(values, pa.binary()) for name, values in columns.items()}
        )

    return (
        ngrams.groupBy(*_GROUP_KEYS)
        .cogroup(table.groupBy(*_GROUP_KEYS))
        .applyInArrow(join_group, NGRAM_SCHEMA)
    )


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, so that every input bit affects every output bit."""
    hashes = (hashes ^ hashes >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ hashes >> 27) * np.uint64(0x94D049BB133111EB)
    return hashes ^ hashes >> 31


def pack(values: np.ndarray) -> bytes:
    """Split unsigned integers into byte planes (byte stream split) and compress with Zstandard."""
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T
    return zstandard.compress(np.ascontiguousarray(planes), 1)


def unpack(packed: pa.Scalar) -> np.ndarray:
    """Decode an array of integers encoded by `pack`."""
    planes = np.frombuffer(zstandard.decompress(packed.as_py()), np.uint8).reshape(
        8, -1
    )
    return np.column_stack(planes).ravel().view("<u8")


def unpack_all(column: pa.ChunkedArray) -> np.ndarray:
    """Unpack every row and concatenate the results."""
    return np.concatenate([np.empty(0, np.uint64), *map(unpack, column)])


def _pack_column(arrays: Iterable[np.ndarray]) -> pa.Array:
    return pa.array(map(pack, arrays), pa.binary())
