"""Corpus preprocessing: language filtering, deduplication, redaction, mixing and tokenization.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All
stages except the last preserve the input schema. Every stage accepts an empty DataFrame.
"""

import argparse
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from cataloom.cli import get_spark_session
from cataloom.llm import bpe, digests, language, mixing, secret_scan, simhash
from cataloom.llm.queries import MIXTURE, read_documents
from cataloom.sources.scratch import materialize, scratch_scope
from cataloom.sources.snapshots import Snapshot

# Limit mixing to one epoch so that upsampling does not reintroduce duplicates.
SINGLE_PASS_MIXTURE = replace(MIXTURE, share=0.7, max_epochs=1)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model on the labelled documents and drop texts in unknown languages.

    Null and empty texts are dropped, as are all texts if no document has a label. A null or
    incorrect label is left unchanged and does not cause the document to be dropped.
    """
    return language.filter_by_language_score(docs, language.fit_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest id, per SimHash cluster. Texts with no words share a cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, radius=2)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute `n_chars` for the affected rows. Other rows are unchanged."""
    return secret_scan.redact_secrets(
        docs, secret_scan.SecretScanner(), length_column="n_chars"
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the target weights. A null language or source is its own group."""
    packed = docs.select("doc_id", "lang", "source", struct("*").alias("doc"))
    mixed = mixing.mix_sources(
        packed, SINGLE_PASS_MIXTURE, mixing.word_count("doc.text")
    )
    return mixed.select("doc.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `token_ids` with digests of the ids and decoded text. Null text is treated as empty."""
    encoded = bpe.encode_and_decode(docs, bpe.ByteBpe())
    return encoded.select(
        "doc_id", *digests.token_digests(), "lang", "source", "token_ids"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("mix_sources", mix_sources),
    ("bpe_encode_decode", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result to shared storage."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def publish(spark: SparkSession, sf_dir: str, out_dir: str) -> Snapshot:
    """Run the pipeline resumably, publishing each stage's output to `out_dir` under its name.

    Published stages are skipped, so an interruption loses at most one stage. An output directory
    is tied to one input path and rejects any other; use a new one when documents or settings change.
    """
    snapshot = Snapshot.open(spark, out_dir)
    if (source := snapshot.properties.get("source", sf_dir)) != sf_dir:
        raise ValueError(f"{out_dir} holds results for {source}, not for {sf_dir}")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        if name not in snapshot.tables:
            with scratch_scope(spark):
                snapshot = snapshot.publish(
                    {name: stage(spark, docs, sf_dir)}, source=sf_dir
                )
        docs = snapshot.read(name)
    return snapshot


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline and print each stage's output row count."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data", required=True, help="the folder that holds documents.parquet"
    )
    parser.add_argument(
        "--out", required=True, help="the folder for the stages' results"
    )
    args = parser.parse_args(argv)
    snapshot = publish(get_spark_session(), args.data, args.out)
    for name, _ in STAGES:
        print(name, snapshot.read(name).count())


if __name__ == "__main__":
    main()
