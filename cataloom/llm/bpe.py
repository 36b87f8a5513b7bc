"""Byte-level BPE encoding and decoding of text columns, matching the `tokenizers` library's ids.

Each task splits a chunk of texts into words, encodes each distinct word once (see `merges`) and
maps the token ids back to the texts. No shuffle is required.
"""

import json
import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from cataloom.llm.frames import with_struct_fields
from cataloom.llm.merges import NO_TOKEN, MergeTable
from cataloom.llm.pretokens import WordSplitter
from cataloom.llm.texts import from_flat_bytes, to_flat_bytes, map_texts
from cataloom.llm.vocabulary import resolve_vocabulary_path

# Byte-level vocabularies map these bytes to themselves, and the rest, in order, to U+0100 onwards.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# Tokenizer options that change the token ids and are disabled in plain byte-level BPE.
_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)
_ADDED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")


class ByteBpe:
    """A BPE tokenizer loaded from a file. Truncation, padding and post-processing are ignored."""

    def __init__(self, path: str = "byte_bpe_50k.json") -> None:
        spec = json.loads(resolve_vocabulary_path(path).read_bytes())
        if not _is_plain_byte_bpe(spec):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        byte_decoder = dict(
            enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), 0x100)
        )
        vocab = spec["model"]["vocab"]
        as_bytes = {
            token: token.translate(byte_decoder).encode("latin-1", "replace")
            for token in vocab
        }
        pairs = (
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
        )
        ids = {as_bytes[token]: token_id for token, token_id in vocab.items()}

        self._added = {
            token["content"].encode(): token["id"] for token in spec["added_tokens"]
        }
        self._splitter = WordSplitter()
        self._merges = MergeTable(
            [(as_bytes[left], as_bytes[right]) for left, right in pairs]
        )
        self._id_of_token = np.array(
            [ids[piece] for piece in self._merges.pieces], np.int32
        )
        by_id = {
            token_id: piece for piece, token_id in (*ids.items(), *self._added.items())
        }
        # The last entry is an empty sentinel for out-of-vocabulary ids.
        self._pieces = pa.array(
            [by_id.get(token_id, b"") for token_id in range(max(by_id) + 2)]
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each non-null text as a list of token ids."""
        data, offsets = to_flat_bytes(texts)
        added_spans = self._added_spans(data, offsets)
        is_word_start = self._splitter.word_starts(
            data, np.append(offsets, added_spans)
        )
        for start, end in added_spans:
            is_word_start[start + 1 : end] = False
        bounds = np.flatnonzero(is_word_start)
        words = from_flat_bytes(data, bounds).dictionary_encode()
        ids = self._encode_words(words.dictionary).take(words.indices)
        text_offsets = ids.offsets.take(np.searchsorted(bounds, offsets))
        return pa.ListArray.from_arrays(text_offsets, ids.values)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        unknown_id = len(self._pieces) - 1
        flat_ids = ids.flatten().fill_null(unknown_id).to_numpy().astype(np.uint32)
        data, piece_offsets = to_flat_bytes(
            self._pieces.take(np.minimum(flat_ids, unknown_id))
        )
        ends = piece_offsets[np.cumsum(ids.value_lengths().fill_null(0).to_numpy())]
        texts = (
            str(data[start:end], "utf-8", "replace")
            for start, end in pairwise([0, *ends])
        )
        return pa.array(texts, pa.string())

    def round_trip(self, texts: pa.Array) -> pa.StructArray:
        """Encode each non-null text and return both its token ids and their decoded text."""
        ids = self.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, self.decode(ids)], ["token_ids", "decoded"]
        )

    def _added_spans(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the start and end offsets of every added token found in the texts."""
        spans = []
        if self._added:
            longest_first = sorted(self._added, key=len, reverse=True)
            pattern = re.compile(b"|".join(map(re.escape, longest_first)))
            for start, end in pairwise(offsets.tolist()):
                spans += (match.span() for match in pattern.finditer(data, start, end))
        return np.array(spans, np.int64).reshape(-1, 2)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data, offsets = to_flat_bytes(words)
        tokens = self._merges.encode(data, offsets)
        ids = np.where(tokens == NO_TOKEN, NO_TOKEN, self._id_of_token[tokens])
        for content, token_id in self._added.items():
            if (word_index := words.index(content).as_py()) >= 0:
                ids[offsets[word_index] : offsets[word_index + 1]] = NO_TOKEN
                ids[offsets[word_index]] = token_id
        starts = np.flatnonzero(ids != NO_TOKEN)
        word_offsets = np.searchsorted(starts, offsets).astype(np.int32)
        return pa.ListArray.from_arrays(word_offsets, ids[starts])


def encode(docs: DataFrame, tokenizer: ByteBpe, text_column: str = "text") -> DataFrame:
    """Add a `token_ids` column that encodes the full text, without truncation.

    A null or empty text has no ids. No special tokens are inserted, but any that appear literally
    in the text are encoded as their ids. Duplicate rows are preserved.
    """
    return docs.withColumn(
        "token_ids", map_texts(text_column, tokenizer.encode, "array<int>")
    )


def decode(
    docs: DataFrame, tokenizer: ByteBpe, ids_column: str = "token_ids"
) -> DataFrame:
    """Add a `decoded` column with the text of the token ids, including special tokens.

    A null list is treated as empty, null and unknown ids are skipped, and invalid UTF-8 is replaced
    with U+FFFD.
    """

    @arrow_udf("string")
    def decode_ids(ids: pa.Array) -> pa.Array:
        return tokenizer.decode(ids)

    return docs.withColumn(
        "decoded", decode_ids(col(ids_column).try_cast("array<int>"))
    )


def encode_and_decode(
    docs: DataFrame, tokenizer: ByteBpe, text_column: str = "text"
) -> DataFrame:
    """Encode and then decode in a single pass, for checking that tokenization is lossless."""
    schema = "token_ids array<int>, decoded string"
    return with_struct_fields(
        docs, map_texts(text_column, tokenizer.round_trip, schema)
    )


def _is_plain_byte_bpe(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    options = [spec["normalizer"], pre_tokenizer.get("add_prefix_space")]
    options += map(model.get, _MODEL_OPTIONS)
    options += (
        token[option]
        for token in spec["added_tokens"]
        for option in _ADDED_TOKEN_OPTIONS
    )
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    return "merges" in model and is_byte_level and not any(options)
