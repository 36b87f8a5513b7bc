"""Credential detection and redaction using regex rules and a token-efficiency test.

A BPE vocabulary encodes natural language in few tokens, but needs nearly one token per character
for a random string. A long key-like string with few characters per token is therefore flagged,
unless it matches a known digest format or looks like an identifier.
"""

import re
from bisect import bisect_right
from collections.abc import Iterator
from functools import cached_property
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, length, struct

from cataloom.functions.general import let
from cataloom.llm.frames import with_struct_fields
from cataloom.llm.texts import map_texts
from cataloom.llm.vocabulary import read_ranks


class Rule(NamedTuple):
    """A regex rule. The secret, captured by `group`, must have at least `min_chars` characters."""

    kind: str
    pattern: str
    group: int
    min_chars: int


class Span(NamedTuple):
    """The location of a match as zero-based code point offsets, with `end` exclusive.

    The secret value begins at `value_start`, after the key name if the match is an assignment.
    """

    kind: str
    start: int
    end: int
    value_start: int


# Match credential assignments, cloud access key IDs and long hexadecimal strings.
_SECRET_KEYWORDS = "password|passwd|secret|token|api_?key"
RULES = (
    Rule(
        "assign",
        rf"""(?i)({_SECRET_KEYWORDS})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]{16,}", 0, 16),
)
RANDOM = "random"

# Allowlist of random-looking non-secrets: MD5 and SHA digests, integrity hashes, UUIDs and numbers.
_KNOWN_FORMATS = re.compile(
    r"(0x)?([0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128})"
    r"|(md5|sha1|sha256|sha384|sha512)-.*"
    r"|[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}"
    r"|[0-9+/_=-]+",
    re.IGNORECASE,
)
# Extract the words in snake_case, camelCase and paths, and detect unpronounceable ones.
_NAME_PART = re.compile(r"[A-Z]?[a-z]{2,}|[A-Z]{2,}(?![a-z])")
_UNPRONOUNCEABLE = re.compile(r"^[^aeiouy]+$|[^aeiouy]{5}", re.IGNORECASE)
_IDENTIFIER_SHARE = 0.8
# Separator lines and other repetitive strings tokenize poorly too, but use few distinct characters.
_MIN_ALPHABET = 8
# The vocabulary's pre-tokenization pattern for ASCII strings without spaces or apostrophes.
_TOKEN_SPLIT = r"[A-Za-z]+|[0-9]+|[^A-Za-z0-9]+"
# Tokenize longer strings in chunks of this length to keep the running time linear.
_CHUNK_SIZE = 1024
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), **dict.fromkeys(Span._fields[1:], pa.int32())})
)


class SecretScanner:
    """Detects secrets with `RULES`, then runs the token-efficiency test on remaining candidates.

    Args:
        vocabulary: Vocabulary file in tiktoken format.
        min_chars: Minimum string length for the token-efficiency test.
        max_chars_per_token: Strings with fewer characters per token are considered random.
    """

    def __init__(
        self,
        vocabulary: str = "byte_bpe_50k.tiktoken",
        min_chars: int = 20,
        max_chars_per_token: float = 1.9,
    ) -> None:
        self._ranks = read_ranks(vocabulary)
        self._candidates = Rule(
            RANDOM, rf"[A-Za-z0-9+/_-]{{{min_chars},}}=?=?", 0, min_chars
        )
        self._max_chars_per_token = max_chars_per_token

    def spans(self, texts: pa.Array) -> list[list[Span]]:
        """Return the secret spans in each text, sorted by start offset and then by rule order."""
        findings: list[list[Span]] = [[] for _ in range(len(texts))]
        for rule in RULES:
            for row, _, spans in _find_matches(rule, texts):
                findings[row] = _sort_by_start(findings[row] + spans)
        for row, text, spans in _find_matches(self._candidates, texts):
            candidates = _drop_contained_spans(spans, findings[row])
            random_spans = [
                span
                for span in candidates
                if self.looks_random(text[span.start : span.end])
            ]
            findings[row] = _sort_by_start(findings[row] + random_spans)
        return findings

    def looks_random(self, candidate: str) -> bool:
        """Return whether a key-like string tokenizes poorly and is not a digest or identifier."""
        if len(set(candidate)) < _MIN_ALPHABET:
            return False
        if _KNOWN_FORMATS.fullmatch(candidate) or _is_identifier(candidate):
            return False
        chunks = (
            candidate[i : i + _CHUNK_SIZE]
            for i in range(0, len(candidate), _CHUNK_SIZE)
        )
        n_tokens = sum(len(self._encoding.encode_ordinary(chunk)) for chunk in chunks)
        return len(candidate) < self._max_chars_per_token * n_tokens

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "scanner",
            pat_str=_TOKEN_SPLIT,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )


def find_secrets(
    docs: DataFrame, scanner: SecretScanner, text_column: str = "text"
) -> DataFrame:
    """Add a `secrets` column listing every `Span` detected in the full text, without a shuffle.

    Assignment spans include the key name to identify what leaked. Spans from different rules may
    overlap. Null and empty texts have no spans, and duplicate rows are preserved.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(scanner.spans(texts), _SPANS_TYPE)

    result_type = "array<struct<kind: string, start: int, end: int, value_start: int>>"
    return docs.withColumn("secrets", map_texts(text_column, scan_batch, result_type))


def redact_secrets(
    docs: DataFrame,
    scanner: SecretScanner,
    mask: str = "[REDACTED]",
    text_column: str = "text",
    length_column: str | None = None,
) -> DataFrame:
    """Replace each secret value with `mask`, merging overlapping secrets and keeping key names.

    No rows are dropped. Rows without secrets, including null texts, are unchanged. For redacted
    rows, `length_column` (if given) is updated to the new character count.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        findings = enumerate(scanner.spans(texts))
        masked = (
            _mask_spans(texts[i].as_py(), spans, mask) if spans else None
            for i, spans in findings
        )
        return pa.array(masked, pa.string())

    def build_updates(redacted_text: Column) -> Column:
        values = {text_column: redacted_text, length_column: length(redacted_text)}
        return struct(
            *(coalesce(values[name], name).alias(name) for name in values if name)
        )

    return with_struct_fields(
        docs, let(map_texts(text_column, redact_batch, "string"), build_updates)
    )


def _find_matches(rule: Rule, texts: pa.Array) -> Iterator[tuple[int, str, list[Span]]]:
    """Yield `(row, text, spans)` for each text matching the rule, prefiltering with Arrow."""
    pattern = re.compile(rule.pattern, re.ASCII)
    for row in np.flatnonzero(pc.match_substring_regex(texts, rule.pattern)).tolist():
        text = texts[row].as_py()
        matches = pattern.finditer(text)
        spans = (
            Span(rule.kind, *match.span(), match.start(rule.group)) for match in matches
        )
        yield row, text, [
            span for span in spans if span.end - span.value_start >= rule.min_chars
        ]


def _sort_by_start(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda span: span.start)


def _drop_contained_spans(spans: list[Span], known_spans: list[Span]) -> list[Span]:
    """Drop spans contained in any of `known_spans`, which must be sorted by start offset."""
    starts = [span.start for span in known_spans]
    max_ends = list(accumulate((span.end for span in known_spans), max, initial=0))
    return [
        span for span in spans if max_ends[bisect_right(starts, span.start)] < span.end
    ]


def _is_identifier(candidate: str) -> bool:
    words = (
        part
        for part in _NAME_PART.findall(candidate)
        if not _UNPRONOUNCEABLE.search(part)
    )
    return sum(map(len, words)) >= _IDENTIFIER_SHARE * sum(map(str.isalnum, candidate))


def _mask_spans(text: str, spans: list[Span], mask: str) -> str:
    parts, cursor = [], 0
    for start, end in sorted((span.value_start, span.end) for span in spans):
        if start >= cursor:
            parts += [text[cursor:start], mask]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
