"""Stupid Backoff language model scoring (Brants et al., 2007), implemented with joins.

For each n-gram length, documents are exploded into n-grams, which are aggregated into a
hash-partitioned count table and then joined to that table. The counts for all lengths are then
cogrouped with their documents to score each word and sum the scores.

Documents are processed in blocks, and n-grams are identified by 64-bit hashes. Count tables are
never broadcast or fully loaded into memory; see `count_tables`.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, lit, monotonically_increasing_id, try_divide

from cataloom.llm.count_tables import (
    NGRAM_SCHEMA,
    HashPartitions,
    join_counts,
    mix_hashes,
    pack,
    unpack,
    unpack_all,
)
from cataloom.llm.texts import iter_chunks, split_lowercase_words, sanitize_text
from cataloom.operators.relational import union_all
from cataloom.sources.scratch import materialize

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def score_documents(
    docs: DataFrame,
    corpus: DataFrame | None = None,
    order: int = 3,
    backoff: float = 0.4,
    *,
    block_bytes: int = 4 << 20,
    partition_ngrams: int = 1 << 20,
    max_fan_out: int = 1024,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, `n_words`, `n_backed_off`, `log_score` and `perplexity` of each document.

    The full text is lowercased and split on ASCII whitespace. A word's score is
    count(n-gram) / count(context) for the longest seen n-gram ending in it, multiplied by `backoff`
    for each context word dropped. With no context, the score is the word's relative frequency,
    with a pseudocount of `backoff` for unseen words. `log_score` is the sum of the natural logs.

    A null or empty text has no words, a score of 0 and a null perplexity. Every row is a separate
    document, including duplicates and rows with a null id.

    Args:
        corpus: the reference texts to count n-grams in. By default each document is scored against
            all *other* rows of `docs` (leave-one-out), since otherwise every n-gram would be seen.
        block_bytes: the number of bytes of text a task processes at once.
        partition_ngrams: the approximate number of n-grams per hash partition.
        max_fan_out: the maximum number of partitions a block is split across at once. Like
            `block_bytes` and `partition_ngrams`, this affects performance but not the result.
    """
    if order < 1 or not 0 < backoff <= 1:
        raise ValueError("order must be at least 1, and backoff lie in (0, 1]")
    text = sanitize_text(text_column).alias("text")
    blocks = corpus_blocks = _build_word_blocks(
        docs.select(col(id_column).alias("id"), text), block_bytes
    )
    n_doc_words = n_corpus_words = _total_words(blocks)
    if corpus is not None:
        corpus_blocks = _build_word_blocks(
            corpus.select(lit(0).alias("id"), text), block_bytes
        )
        n_corpus_words = _total_words(corpus_blocks)
    n_partitions = math.ceil(max(n_doc_words, n_corpus_words) / partition_ngrams)
    partitions = HashPartitions.at_least(n_partitions, max_fan_out)

    def compute_counts(length: int, pass_id: int) -> DataFrame:
        in_pass = col("partition") % partitions.n_levels == pass_id
        ngrams = _explode_ngrams(
            blocks, length, partitions, weight=int(corpus is None)
        ).filter(in_pass)
        if corpus is None:
            # Prune singletons: an n-gram that occurs once cannot appear in another document.
            table = partitions.count_table(ngrams, min_count=2)
        else:
            corpus_ngrams = _explode_ngrams(
                corpus_blocks, length, partitions, weight=1
            ).filter(in_pass)
            table = partitions.count_table(
                corpus_ngrams.unionByName(ngrams), min_count=1
            )
        joined = join_counts(ngrams, table).select("block", "partition", "counts")
        return materialize(joined.withColumn("length", lit(length)))

    # Each level adds a shuffle, so split the work into one pass per level to bound peak disk usage.
    steps = product(range(1, order + 1), range(partitions.n_levels))
    with _eager_shuffle_cleanup(docs.sparkSession):
        counts = union_all(
            [compute_counts(length, pass_id) for length, pass_id in steps]
        )

    id_type = docs.schema[id_column].dataType.simpleString()
    scores = (
        blocks.groupBy("block")
        .cogroup(counts.groupBy("block"))
        .applyInArrow(
            partial(_score_block, order, backoff, n_corpus_words, corpus is None),
            f"id {id_type}, n_words bigint, n_backed_off bigint, log_score double",
        )
    )
    perplexity = exp(-try_divide("log_score", "n_words"))
    return scores.withColumn("perplexity", perplexity).withColumnRenamed(
        "id", id_column
    )


class _WordBlock:
    """The concatenated word hashes of a block of documents."""

    def __init__(self, row: pa.RecordBatch | pa.Table) -> None:
        self.words = unpack(row["hashes"][0])[unpack(row["indices"][0])]
        self.lengths = unpack(row["lengths"][0]).astype(np.int64)
        self.doc = np.repeat(np.arange(len(self.lengths)), self.lengths)
        self.place = (
            np.arange(len(self.words))
            - (np.cumsum(self.lengths) - self.lengths)[self.doc]
        )

    def ngrams(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the end positions and hashes of all n-grams of `length` words."""
        hashes = self.words
        for offset in range(1, length):
            hashes = mix_hashes(hashes[:-1]) + self.words[offset:]
        ends = np.flatnonzero(self.place >= length - 1)
        return ends, hashes[ends - (length - 1)]


def _build_word_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Tokenize texts once into blocks of word hashes, materialized to keep block ids stable."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunks(batch["text"], block_bytes):
                ids = batch["id"][chunk]
                rows, indices, words = split_lowercase_words(batch["text"][chunk])
                word_bytes = words.cast(pa.large_binary()).to_numpy(
                    zero_copy_only=False
                )
                hashes = np.fromiter(
                    map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64
                )
                yield pa.record_batch(
                    {
                        "ids": pa.ListArray.from_arrays([0, len(ids)], ids),
                        "n_words": [len(rows)],
                        "lengths": [pack(np.bincount(rows, minlength=len(ids)))],
                        "hashes": [pack(hashes)],
                        "indices": [pack(indices)],
                    }
                )

    ids_field = f"ids array<{docs.schema['id'].dataType.simpleString()}>"
    schema = (
        f"{ids_field}, n_words bigint, lengths binary, hashes binary, indices binary"
    )
    blocks = docs.mapInArrow(tokenize, schema)
    return materialize(blocks.withColumn("block", monotonically_increasing_id()))


def _total_words(blocks: DataFrame) -> int:
    return blocks.agg(F.sum("n_words")).first()[0] or 0


def _explode_ngrams(
    blocks: DataFrame, length: int, partitions: HashPartitions, weight: int
) -> DataFrame:
    """Return each block's distinct n-grams, with occurrence counts multiplied by `weight`."""

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
            hashes, counts = np.unique(
                _WordBlock(row).ngrams(length)[1], return_counts=True
            )
            yield partitions.spread(row["block"][0].as_py(), hashes, weight * counts)

    return blocks.drop("ids").mapInArrow(explode, NGRAM_SCHEMA)


def _score_block(
    order: int,
    backoff: float,
    n_corpus_words: int,
    leave_one_out: bool,
    row: pa.Table,
    joined: pa.Table,
) -> pa.Table:
    block = _WordBlock(row)
    joined = joined.sort_by("partition")

    def lookup_counts(length: int) -> np.ndarray:
        ends, hashes = block.ngrams(length)
        _, index = np.unique(hashes, return_inverse=True)
        count_rows = joined.filter(pc.field("length") == length)
        counts = np.zeros(len(block.words))
        counts[ends] = unpack_all(count_rows["counts"])[index]
        if leave_one_out:
            per_doc = np.unique(
                block.doc[ends] << 32 | index, return_inverse=True, return_counts=True
            )
            counts[ends] = np.maximum(counts[ends] - per_doc[2][per_doc[1]], 0)
        return counts

    counts = lookup_counts(1)
    n_reference_words = np.maximum(n_corpus_words - leave_one_out * block.lengths, 1)
    scores = np.maximum(counts, backoff) / n_reference_words[block.doc]
    backed_off = counts == 0
    for length in range(2, order + 1):
        context_counts, counts = counts, lookup_counts(length)
        seen = np.flatnonzero(counts)
        unseen = (block.place >= length - 1) & (counts == 0)
        scores[seen] = counts[seen] / context_counts[seen - 1]
        scores[unseen] *= backoff
        backed_off |= unseen
    n_docs = len(block.lengths)
    return pa.table(
        {
            "id": pc.list_flatten(row["ids"]),
            "n_words": block.lengths,
            "n_backed_off": np.bincount(block.doc[backed_off], minlength=n_docs),
            "log_score": np.bincount(block.doc, np.log(scores), n_docs).astype(float),
        }
    )


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files right after each write instead of at garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)
