"""Language identification using unigram models marginalised over segmentations.

Each language is a probability distribution over the pieces of a fixed, public vocabulary. A text's
likelihood is summed over all of its segmentations, so no language depends on the segmentation that
a particular tokenizer prefers. The distributions are fitted by expectation-maximisation (EM).

Text is normalized to lowercase runs of letters, each prefixed with a space. Pieces never cross word
boundaries, so a task scores each distinct word once and sums the word scores for each text.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, get, lit, pmod, struct, xxhash64

from cataloom.llm.frames import with_struct_fields
from cataloom.llm.lattice import SPAN_BYTES, expected_counts, log_likelihoods
from cataloom.llm.texts import (
    Words,
    iter_chunks,
    split_lowercase_words,
    map_texts,
    sanitize_text,
)
from cataloom.llm.vocabulary import PieceTrie, read_ranks
from cataloom.operators.arrays import positions_by_label
from cataloom.operators.relational import count_by
from cataloom.sources.scratch import materialize

UNDETERMINED = "und"
# The model is serialized with every task, at 200 kB per language for 50,000 pieces.
MAX_LANGUAGES = 256

# Fraction of the probability mass spread uniformly, so that no piece has zero probability.
_SMOOTHING = 0.1
# Size of a scoring batch, measured as bytes of text times the number of languages.
_SCORING_CELLS = 32 << 20


@dataclass(frozen=True)
class LanguageModel:
    """Piece probabilities and priors, with one column per language and a final background column.

    The background distribution is uniform. It is never predicted, but it lowers the score of text
    that fits none of the trained languages, such as text in another script.
    """

    languages: list[str]
    trie: PieceTrie
    probs: np.ndarray
    log_priors: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the most likely language of each text and its posterior probability."""
        rows, indices, words = _extract_letter_words(texts)
        word_scores = log_likelihoods(self.trie, words, self.probs).T.copy()
        text_scores = np.column_stack(
            [np.bincount(rows, log_p[indices], len(texts)) for log_p in word_scores]
        )
        log_joint = text_scores + self.log_priors
        posteriors = np.exp(log_joint - log_joint.max(axis=1, keepdims=True))
        posteriors /= posteriors.sum(axis=1, keepdims=True)
        predictions = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            scorable_rows = np.flatnonzero(pc.match_substring_regex(texts, r"\p{L}"))
            predictions[scorable_rows] = log_joint[scorable_rows, :-1].argmax(axis=1)
            scores[scorable_rows] = posteriors[
                scorable_rows, predictions[scorable_rows]
            ]
        labels = pa.array([*self.languages, UNDETERMINED]).take(predictions)
        return pa.StructArray.from_arrays(
            [labels, pa.array(scores)], ["lang_pred", "score"]
        )


def fit_language_model(
    docs: DataFrame,
    vocabulary: str = "byte_bpe_multi_50k.tiktoken",
    *,
    docs_per_language: int = 2_000,
    passes: int = 3,
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageModel:
    """Fit a model on the texts and labels in `docs`. Rows with a null label are ignored.

    Args:
        vocabulary: a byte-level tiktoken file.
        docs_per_language: expected training sample size per language. Rows are sampled by a hash
            of the text and deduplicated. Priors are computed from all labelled rows.
        passes: number of EM iterations, starting from uniform probabilities.
    """
    labelled = docs.select(
        col(label_column).cast("string").alias("label"),
        sanitize_text(text_column).alias("text"),
    ).filter(col("label").isNotNull())
    doc_counts = dict(
        sorted(count_by(labelled, ["label"]).limit(MAX_LANGUAGES + 1).collect())
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"{label_column} holds more than {MAX_LANGUAGES} languages")

    pieces = [piece for piece in read_ranks(vocabulary) if len(piece) <= SPAN_BYTES]
    trie = PieceTrie({piece: piece_id for piece_id, piece in enumerate(pieces)})
    probs = np.full((len(pieces), len(doc_counts) + 1), 1 / len(pieces), np.float32)
    if doc_counts:
        word_counts = materialize(
            _count_words(_sample_per_language(labelled, doc_counts, docs_per_language))
        )
        for _ in range(passes):
            probs = _run_em_step(word_counts, trie, probs)
    return LanguageModel(
        list(doc_counts), trie, probs, np.log([*doc_counts.values(), 1])
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add the predicted language `lang_pred` and its probability `score`, without a shuffle.

    Predictions use the full text and no other column. Texts that are null or have no letters get
    'und' and a score of 0, as do all texts if the model has no languages. Ties go to the language
    that sorts first. Duplicate rows are preserved.
    """
    chunk_bytes = _SCORING_CELLS // max(4, len(model.languages))
    schema = "lang_pred string, score double"
    return with_struct_fields(
        docs, map_texts(text_column, model.predict, schema, chunk_bytes)
    )


def filter_by_language_score(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows, unchanged, that score at least `min_score` for a trained language."""
    packed = docs.select(struct("*").alias("row"), col(text_column).alias("text"))
    is_confident = (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    return identify_languages(packed, model).filter(is_confident).select("row.*")


def _extract_letter_words(texts: pa.Array) -> Words:
    """Normalize each word to space-prefixed runs of letters. Words without letters become empty."""
    rows, indices, raw_words = split_lowercase_words(texts.cast(pa.string()))
    prefixed = pc.binary_join_element_wise("", raw_words, " ")
    letters = pc.replace_substring_regex(prefixed, r"[^\p{L}\p{M}]+", " ")
    encoded = pc.ascii_rtrim(letters, " ").dictionary_encode()
    return Words(rows, encoded.indices.to_numpy()[indices], encoded.dictionary)


def _sample_per_language(
    labelled: DataFrame, doc_counts: dict[str, int], sample_size: int
) -> DataFrame:
    language = (array_position(lit(list(doc_counts)), col("label")) - 1).cast("int")
    is_sampled = (
        pmod(xxhash64("text"), get(lit(list(doc_counts.values())), language))
        < sample_size
    )
    return (
        labelled.filter(is_sampled)
        .select(language.alias("language"), "text")
        .distinct()
    )


def _count_words(sample: DataFrame) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for language, batch in _split_by_language(batches):
            for chunk in iter_chunks(batch["text"], 4 << 20):
                _, indices, words = _extract_letter_words(batch["text"][chunk])
                counts = np.bincount(indices, minlength=len(words))
                columns = [np.full(len(words), language), words, counts]
                yield pa.record_batch(columns, ["language", "word", "n"])

    partial_counts = sample.mapInArrow(
        count_partition, "language int, word string, n bigint"
    )
    return partial_counts.groupBy("language", "word").agg(F.sum("n").alias("n"))


def _run_em_step(
    word_counts: DataFrame, trie: PieceTrie, probs: np.ndarray
) -> np.ndarray:
    """Run one EM iteration, collecting only one row per language and used piece to the driver."""

    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for language, batch in _split_by_language(batches):
            piece_counts = expected_counts(
                trie, batch["word"], probs[:, language], batch["n"].to_numpy()
            )
            used_pieces = np.flatnonzero(piece_counts)
            flat_indices = used_pieces * probs.shape[1] + language
            yield pa.record_batch(
                {"cell": flat_indices, "uses": piece_counts[used_pieces]}
            )

    partial_counts = word_counts.mapInArrow(run_e_step, "cell bigint, uses double")
    totals = partial_counts.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    counts = np.zeros(probs.shape)
    counts.flat[totals["cell"].to_numpy()] = totals["uses"].to_numpy()
    counts[:, ~counts.any(axis=0)] = 1
    smoothed = (1 - _SMOOTHING) * counts / counts.sum(axis=0) + _SMOOTHING / len(counts)
    return smoothed.astype(np.float32)


def _split_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        for language, rows in positions_by_label(batch["language"].to_numpy()):
            yield language, batch.take(rows)
