"""Queries that take `(spark, data_dir)` and run one operator on a full table with typical settings.

`data_dir` contains the Parquet tables `documents` (doc_id, text, lang, source, n_chars) and
`embeddings` (vec_id, embedding).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, lit, lower, lpad, octet_length

from cataloom.llm import (
    backoff,
    bpe,
    digests,
    embedding_dedup,
    language,
    mixing,
    secret_scan,
    sharding,
    simhash,
    topk,
)
from cataloom.sources.scratch import materialize, new_folder

N_SHARDS = 40
QUERY_STRIDE = 50

# The token budget equals the corpus size. Curated sources and rarer languages are upweighted.
MIXTURE = mixing.MixtureConfig(
    domains={
        "books": ("src1", "src2", "src3", "src4"),
        "news": ("src5", "src6", "src7"),
        "papers": ("src8", "src9"),
    },
    default_domain="web",
    weights={
        "domain": {"web": 4, "books": 3, "news": 1, "papers": 2},
        "lang": {"en": 4, "de": 2, "fr": 2, "es": 2},
        "source": {"src0": 2, "src1": 2},
    },
    max_epochs=3,
)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, including any extra columns."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table, including any extra columns."""
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% `held_out` split from training."""
    docs = read_documents(spark, data_dir)
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = language.identify_languages(
        docs, language.fit_language_model(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token IDs and decoded text."""
    encoded = bpe.encode_and_decode(read_documents(spark, data_dir), bpe.ByteBpe())
    return encoded.select("doc_id", *digests.token_digests())


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (3-word shingles) and group (Hamming distance <= 2)."""
    groups = simhash.group_near_duplicates(read_documents(spark, data_dir), 3, radius=2)
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def jump_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write 40 shards and summarize each written document, including its shard if one is added.

    A document's size is the UTF-8 byte length of its text, plus 16 bytes for its ID and length.
    """
    docs = read_documents(spark, data_dir)
    sharded = sharding.write_shards(docs, new_folder(spark, "shards"), N_SHARDS)
    return sharded.select(
        "doc_id",
        (coalesce(octet_length("text"), lit(0)).cast("bigint") + 16).alias("size"),
        crc32("text").alias("text_crc32"),
        lit("key").alias("law"),
        "shard",
        "slot",
        sharding.shard_id("doc_id", N_SHARDS + 1).alias("grown_shard"),
    ).fillna({"text_crc32": 0})


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 other vectors by quantized inner product for every 50th embedding."""
    embeddings = read_embeddings(spark, data_dir)
    queries = embeddings.filter(col("vec_id") % QUERY_STRIDE == 0)
    return topk.top_k(queries, embeddings, k=5, scale=256)


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's matches (cosine similarity >= 0.9), duplicate group and keep flag."""
    return embedding_dedup.find_near_duplicate_vectors(
        read_embeddings(spark, data_dir), threshold=0.9
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts per regex rule, along with all detected spans."""
    scanned = secret_scan.find_secrets(
        read_documents(spark, data_dir), secret_scan.SecretScanner()
    )
    return scanned.select("doc_id", *digests.secret_digests())


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `MIXTURE` manifest: a row per sampled document and epoch, with its word count."""
    docs = read_documents(spark, data_dir)
    word_counts = docs.select(
        "doc_id", "lang", "source", mixing.word_count().alias("n_tokens")
    )
    manifest = mixing.mix_sources(
        materialize(word_counts), MIXTURE, tokens=col("n_tokens")
    )
    return manifest.select("doc_id", "epoch", *mixing.LEVELS, "n_tokens")


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a leave-one-out trigram backoff model."""
    return backoff.score_documents(
        read_documents(spark, data_dir), order=3, backoff=0.4
    )
