"""Secret scanning tests. All keys, tokens and passwords are fake."""

import hashlib
import random
import re
import string

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cataloom.llm import queries, secret_scan
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_document,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import sorted_rows

RANDOM_KEY = "q7Zx9Kp2Vw4Jm8Rt3Yb6Nc1Hd5"
HEX_KEY = "0123456789abcdef0123"
FRAGMENTS = [
    "token",
    "API_key",
    "paſſword",
    "Secret",
    " ",
    "=",
    ":",
    '"',
    "AKIA",
    "ABCDEFG",
    "😀",
]
TEXTS = st.lists(st.sampled_from([*FRAGMENTS, "deadbeef", "12345678", ".", "\n"])).map(
    "".join
)


@pytest.fixture(scope="module")
def scanner():
    return secret_scan.SecretScanner()


def plain_spans(text):
    keywords = "password|passwd|secret|token|api_?key"
    patterns = [
        (
            "assign",
            rf"""(?ai)(?:{keywords})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            12,
        ),
        ("access", "(AKIA[A-Z0-9]+)", 18),
        ("hex", "([0-9a-f]+)", 16),
    ]
    matches = [
        (match.start(), priority, kind, match.end(), match.start(1))
        for priority, (kind, pattern, min_length) in enumerate(patterns)
        for match in re.finditer(pattern, text)
        if len(match[1]) >= min_length
    ]
    return [(kind, start, *rest) for start, _, kind, *rest in sorted(matches)]


@settings(max_examples=50, deadline=None, database=None)
@given(st.lists(TEXTS, min_size=1, max_size=30))
def test_fixed_patterns_match_reference_regexes(scanner, texts):
    result = scanner.spans(pa.array(texts))
    pattern_spans = [
        [span for span in spans if span.kind != secret_scan.RANDOM] for spans in result
    ]
    assert pattern_spans == list(map(plain_spans, texts))


def test_match_below_min_length_still_consumes_input(scanner):
    assert scanner.spans(pa.array(["token=secret: abcdefghijklmn"])) == [[]]


def test_span_covers_full_assignment_but_min_length_applies_to_value(scanner):
    texts = pa.array(["my password = hunterhunter", "my password = hunterhunte"])
    assert scanner.spans(texts) == [[("assign", 3, 26, 14)], []]


def test_detects_random_keys_with_high_recall(scanner):
    rng = random.Random(0)
    alphabet = string.ascii_letters + string.digits + "+/"
    keys = ["".join(rng.choices(alphabet, k=rng.randint(20, 60))) for _ in range(500)]
    assert sum(map(scanner.looks_random, keys)) >= 490
    assert scanner.looks_random("".join(rng.choices(alphabet, k=200_000)))


@pytest.mark.parametrize(
    "harmless",
    [
        hashlib.sha256(b"").hexdigest().upper(),
        "sha384-oqVuAfXRKap7fdgcCY5uykM6",
        "123e4567-e89b-12d3-a456-426614174000",
        "getElementsByTagNameNS",
        "MAX_BROADCAST_TABLE_BYTES",
        "usr/lib/x86_64-linux-gnu/libexample",
        "Donaudampfschifffahrtsgesellschaft",
        "2024-01-31_19-45-07_000123",
        "+-_/" * 10,
    ],
)
def test_digests_identifiers_and_words_are_not_flagged_as_random(scanner, harmless):
    assert not scanner.looks_random(harmless)


def test_edge_case_documents_are_fully_scanned_and_redacted(spark, scanner):
    prefix = EDGE_CASE_DOCUMENTS[7][1] + " 😀 "
    doc_with_secrets = make_document(9, f"{prefix}{RANDOM_KEY} token = '{HEX_KEY}xyz'.")
    docs = with_conflicting_columns(
        make_documents_df(spark, [*EDGE_CASE_DOCUMENTS, doc_with_secrets])
    )
    result = sorted_rows(
        secret_scan.find_secrets(docs, scanner).select("doc_id", "secrets")
    )
    offset = len(prefix)
    spans = [
        ("random", offset, offset + 26, offset),
        ("assign", offset + 27, offset + 59, offset + 36),
        ("hex", offset + 36, offset + 56, offset + 36),
    ]
    assert [secrets for _, secrets in result] == [[]] * len(EDGE_CASE_DOCUMENTS) + [
        spans
    ]

    redacted_doc = (
        9,
        f"{prefix}[REDACTED] token = '[REDACTED]'.",
        *doc_with_secrets[2:],
    )
    expected = with_conflicting_columns(
        make_documents_df(spark, [*EDGE_CASE_DOCUMENTS, redacted_doc])
    )
    assert sorted_rows(secret_scan.redact_secrets(docs, scanner)) == sorted_rows(
        expected
    )
    assert (
        secret_scan.find_secrets(make_documents_df(spark, []), scanner).collect() == []
    )


def test_secret_spans_query_returns_counts_and_digests(spark, medium_dir):
    expected = []
    for doc in queries.read_documents(spark, medium_dir).collect():
        spans = plain_spans(doc.text)
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end, _ in spans)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        expected.append(
            (
                doc.doc_id,
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    assert any(row[-1] for row in expected)
    assert sorted_rows(queries.secret_spans(spark, medium_dir)) == sorted(expected)
