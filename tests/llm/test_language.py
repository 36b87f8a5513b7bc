import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cataloom.llm import language, queries
from cataloom.llm.lattice import SPAN_BYTES, expected_counts, log_likelihoods
from cataloom.llm.vocabulary import PieceTrie
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_document,
    make_documents_df,
    random_text,
    with_conflicting_columns,
)
from tests.support import sorted_rows

PIECES = {piece: i for i, piece in enumerate(b"a b ab ba aab abab bbbb".split())}
WORDS = [b"", b"a", b"abab", b"", b"aababbbbbab", b"bbb"]


def segmentations(word):
    if not word:
        yield []
    for piece, piece_id in PIECES.items():
        if word.startswith(piece):
            yield from ([piece_id, *rest] for rest in segmentations(word[len(piece) :]))


@pytest.fixture(scope="module")
def model(spark):
    return language.fit_language_model(
        with_conflicting_columns(make_documents_df(spark, EDGE_CASE_DOCUMENTS))
    )


def test_lattice_matches_brute_force_segmentation():
    probs = np.random.default_rng(0).dirichlet(np.ones(len(PIECES)), 3).T
    trie, words = PieceTrie(PIECES), pa.array(WORDS)
    likelihoods = np.array(
        [
            sum(probs[piece_ids].prod(axis=0) for piece_ids in segmentations(w))
            for w in WORDS
        ]
    )
    assert np.allclose(log_likelihoods(trie, words, probs), np.log(likelihoods))

    piece_counts = np.zeros(len(PIECES))
    for occurrences, word in enumerate(WORDS):
        for piece_ids in segmentations(word):
            np.add.at(
                piece_counts,
                piece_ids,
                occurrences * probs[piece_ids, 0].prod() / likelihoods[occurrences, 0],
            )
    assert np.allclose(
        expected_counts(trie, words, probs[:, 0], np.arange(len(WORDS))), piece_counts
    )


@pytest.mark.parametrize("chance", [1e-8, 1.0])
def test_long_word_likelihood_does_not_underflow_or_overflow(chance):
    length = 5000 * SPAN_BYTES + 1
    result = log_likelihoods(
        PieceTrie({b"a": 0}), pa.array([b"a" * length]), np.array([[chance]])
    )
    assert result == pytest.approx(length * math.log(chance), abs=1e-6)


def test_predicts_language_of_held_out_documents(spark, medium_dir):
    labels = dict(
        queries.read_documents(spark, medium_dir).select("doc_id", "lang").collect()
    )
    predictions = queries.predict_languages(spark, medium_dir).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in predictions
    )
    assert all(0 <= row.score <= 1 for row in predictions)
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        > 0.97
    )


def test_returns_prediction_for_each_edge_case_row(spark, model):
    predictions = language.identify_languages(
        with_conflicting_columns(make_documents_df(spark, EDGE_CASE_DOCUMENTS[:-1])),
        model,
    )
    assert Counter(predictions.columns).most_common(1)[0][1] == 1
    assert sorted_rows(
        predictions.select("doc_id", "lang_pred", F.round("score", 3))
    ) == [
        *((doc_id, "en", 1) for doc_id in (None, 1, 1, 2)),
        (3, "de", 1),
        *((doc_id, "und", 0) for doc_id in (4, 5, 6)),
        (7, "de", 1),
    ]


def test_prediction_uses_full_text_and_ignores_label(spark, model):
    mostly_german = make_document(
        1, f"{random_text('en', 5_000)} {random_text('de', 20_000)}", "en"
    )
    predictions = language.identify_languages(
        make_documents_df(spark, [mostly_german]), model
    )
    assert predictions.first().lang_pred == "de"


def test_filters_out_unknown_languages(spark, model):
    rows = [
        *EDGE_CASE_DOCUMENTS[:7],
        make_document(9, "совсем другой язык и другое письмо"),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    filtered = language.filter_by_language_score(docs, model)
    assert sorted_rows(filtered) == sorted_rows(docs.filter("doc_id < 4"))


def test_predicts_undetermined_without_training_labels(spark):
    empty_model = language.fit_language_model(make_documents_df(spark, []))
    predictions = language.identify_languages(
        make_documents_df(spark, EDGE_CASE_DOCUMENTS[:1]), empty_model
    )
    assert predictions.select("lang_pred", "score").collect() == [("und", 0)]
    assert (
        language.identify_languages(make_documents_df(spark, []), empty_model).collect()
        == []
    )
