import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cataloom.llm import bpe, queries
from cataloom.llm.merges import NO_TOKEN, MergeTable
from cataloom.llm.texts import to_flat_bytes
from cataloom.llm.vocabulary import resolve_vocabulary_path
from cataloom.sources.tables import create_small_df
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import sorted_rows

EDGE_CASE_FRAGMENTS = [
    "'",
    "s",
    "re",
    "l",
    " ",
    "\n",
    "\xa0",
    "\x1c",
    "a",
    "1",
    "中",
    "<|endoftext|>",
    "<|",
]
TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=15
).map("".join)


@pytest.fixture(scope="module")
def tokenizer():
    return bpe.ByteBpe()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(resolve_vocabulary_path("byte_bpe_50k.json")))


def encode_with_library(library, texts):
    return [
        encoding.ids
        for encoding in library.encode_batch(texts, add_special_tokens=False)
    ]


def apply_merges_sequentially(word, merges):
    pieces = [bytes([byte]) for byte in word]
    for left, right in merges:
        i = 0
        while i < len(pieces):
            if pieces[i : i + 2] == [left, right]:
                pieces[i : i + 2] = [left + right]
            i += 1
    return pieces


@settings(max_examples=60, deadline=None, database=None)
@given(st.lists(TEXTS, min_size=1, max_size=30))
def test_encoding_matches_reference_tokenizer_and_round_trips(
    tokenizer, library, texts
):
    ids = tokenizer.encode(pa.array(texts))
    assert ids.to_pylist() == encode_with_library(library, texts)
    assert tokenizer.decode(ids).to_pylist() == texts


@pytest.mark.parametrize("seed", range(5))
def test_merges_apply_in_rank_order_with_unreachable_tokens(seed):
    rng = random.Random(seed)
    tokens = [b"a", b"b"]
    merges = []
    while len(merges) < 30:
        left, right = rng.choices(tokens, k=2)
        if left + right not in tokens and len(left + right) < 8:
            merges.append((left, right))
            tokens.append(left + right)
    words = [
        *tokens,
        *(bytes(rng.choices(b"aab", k=rng.randint(1, 150))) for _ in range(200)),
    ]
    table = MergeTable(merges)
    token_ids = table.encode(*to_flat_bytes(pa.array(words)))
    expected = [
        piece for word in words for piece in apply_merges_sequentially(word, merges)
    ]
    assert [
        table.pieces[token] for token in token_ids[token_ids != NO_TOKEN]
    ] == expected


def test_falls_back_to_merging_only_when_fast_path_fails(monkeypatch):
    table = MergeTable([(b"b", b"c"), (b"a", b"b")])
    merge_inputs = []
    original_merge = table._merge_side_by_side

    def merge_spy(data, word_indices):
        merge_inputs.append(data.tobytes())
        return original_merge(data, word_indices)

    monkeypatch.setattr(table, "_merge_side_by_side", merge_spy)
    table.encode(*to_flat_bytes(pa.array([b"abab", b"abc", b"bca"])))
    assert merge_inputs == [b"abc"]


def test_edge_case_documents_round_trip(spark, tokenizer, library):
    docs = with_conflicting_columns(make_documents_df(spark, EDGE_CASE_DOCUMENTS))
    result = bpe.decode(bpe.encode(docs, tokenizer), tokenizer).toArrow()
    texts = [text or "" for text in result["text"].to_pylist()]
    assert (result.column_names, result.num_rows) == (
        docs.columns,
        len(EDGE_CASE_DOCUMENTS),
    )
    assert result["token_ids"].to_pylist() == encode_with_library(library, texts)
    assert result["decoded"].to_pylist() == texts
    assert (
        bpe.encode_and_decode(make_documents_df(spark, []), tokenizer).collect() == []
    )


def test_decoding_invalid_and_unknown_ids_matches_reference_tokenizer(
    spark, tokenizer, library
):
    invalid_utf8_ids = np.random.default_rng(0).integers(0, 300, 500).tolist()
    rows = [(invalid_utf8_ids,), ([64, None, -1, 99_999, 50_256],), (None,), ([],)]
    result = bpe.decode(
        create_small_df(spark, rows, "token_ids array<int>").coalesce(1), tokenizer
    )
    expected = [library.decode(invalid_utf8_ids), "a<|endoftext|>", "", ""]
    assert [row.decoded for row in result.collect()] == expected


def test_round_trip_query_hashes_token_ids_and_decoded_text(spark, small_dir, library):
    def sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    docs = queries.read_documents(spark, small_dir).collect()
    expected = [
        (doc.doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(doc.text))
        for doc, ids in zip(
            docs, encode_with_library(library, [doc.text for doc in docs]), strict=True
        )
    ]
    assert sorted_rows(queries.bpe_round_trip(spark, small_dir)) == sorted(expected)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.ByteBpe("word_bpe_49k.json")
