import math
from collections import Counter

import duckdb
import pytest

from cataloom.llm import queries, sql
from cataloom.llm.backoff import score_documents
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_document,
    make_documents_df,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_table, sorted_rows


def words_of(row):
    return tuple((row[1] or "").lower().split())


def count_ngrams(rows, order):
    counts = Counter()
    for words in map(words_of, rows):
        counts[()] += len(words)
        for n in range(1, order + 1):
            counts.update(words[i : i + n] for i in range(len(words) - n + 1))
    return counts


def reference_score(row, counts, order):
    def score(ngram):
        if len(ngram) == 1:
            return max(counts[ngram], 0.4) / max(counts[()], 1)
        return (
            counts[ngram] / counts[ngram[:-1]]
            if counts[ngram]
            else 0.4 * score(ngram[1:])
        )

    words = words_of(row)
    ngrams = [words[max(0, end - order) : end] for end in range(1, len(words) + 1)]
    log_score = math.fsum(math.log(score(ngram)) for ngram in ngrams)
    return row[0], len(words), sum(not counts[ngram] for ngram in ngrams), log_score


def assert_scores(actual, expected):
    for row, expected_row in zip(
        sorted_rows(actual), sorted_rows(expected), strict=True
    ):
        perplexity = (
            math.exp(-expected_row[3] / expected_row[1]) if expected_row[1] else None
        )
        assert row == pytest.approx((*expected_row, perplexity))


def test_backoff_query_matches_reference_sql(spark, small_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{small_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(sql.BACKOFF_SCORES).to_arrow_table()
    assert_same_table(queries.backoff_scores(spark, small_dir).toArrow(), expected)


def test_leave_one_out_scoring_handles_edge_cases(spark):
    counts = count_ngrams(EDGE_CASE_DOCUMENTS, 3)
    expected = [
        reference_score(row, counts - count_ngrams([row], 3), 3)
        for row in EDGE_CASE_DOCUMENTS
    ]
    original_conf = spark.conf.getAll
    docs = with_conflicting_columns(make_documents_df(spark, EDGE_CASE_DOCUMENTS))
    two_level_options = {"block_bytes": 1, "partition_ngrams": 30_000, "max_fan_out": 3}
    assert_scores(score_documents(docs, **two_level_options), expected)
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize(("order", "max_fan_out"), [(1, 1024), (4, 1024), (2, 3)])
def test_scores_against_separate_corpus_across_blocks_partitions_and_levels(
    spark, order, max_fan_out
):
    corpus = [make_document(n, random_text("en", n, seed=n)) for n in range(60)]
    eval_rows = [
        *corpus[:5],
        make_document(70, random_text("en", 300, 70)),
        make_document(71, random_text("de", 30)),
    ]
    options = {"block_bytes": 500, "partition_ngrams": 100, "max_fan_out": max_fan_out}
    result = score_documents(
        make_documents_df(spark, eval_rows),
        make_documents_df(spark, corpus),
        order,
        **options,
    )
    assert_scores(
        result,
        [reference_score(row, count_ngrams(corpus, order), order) for row in eval_rows],
    )


def test_handles_single_document_and_empty_input(spark):
    doc = make_document(1, "all words unseen")
    result = score_documents(make_documents_df(spark, [doc]), order=2)
    assert_scores(result, [reference_score(doc, Counter(), 2)])
    assert score_documents(make_documents_df(spark, []), order=2).collect() == []
