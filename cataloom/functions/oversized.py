"""Truncation of valid JSON that exceeds Spark's parser limits on nesting depth or value length.

This is the only Python UDF between a response and a record. It receives only long bodies that
Spark's parser rejected, and its output goes back to that parser to keep validation in one place.
"""

import json
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

# The parser allows 1,000 nesting levels, 1,000 digits and 50,000-character keys, so a body of up
# to this many bytes never exceeds its limits.
ALWAYS_READABLE_BYTES = 1_000

_MAX_KEY_LENGTH = 50_000
_MAX_INTEGER_LENGTH = len(str(-(2**63)))
# Deeper than any field in the document schemas.
_MAX_NESTING_DEPTH = 8
_STRING_OR_BRACKET = re.compile(
    r'"(?:[^"\\]++|\\.)*+"?|(?P<open>[\[{])|(?P<close>[\]}])', re.S
)


def truncate_json_column(body: Column, keep_strings: bool = True) -> Column:
    """Apply `truncate_json` to a column, preserving nulls."""

    @arrow_udf("string")
    def truncate_batch(bodies: pa.Array) -> pa.Array:
        if bodies.null_count == len(bodies):
            return bodies
        truncated = (
            text and truncate_json(text, keep_strings) for text in bodies.to_pylist()
        )
        return pa.array(truncated, bodies.type)

    return truncate_batch(make_valid_utf8(body))


def truncate_json(body: str, keep_strings: bool = True) -> str | None:
    """Truncate JSON, preserving value types and declared field values. Return None if invalid.

    Deeply nested arrays and objects are emptied. Floats and oversized integers become 0.5.
    """

    def build_object(pairs: list[tuple[str, object]]) -> dict:
        return {
            key[:_MAX_KEY_LENGTH]: value if keep_strings else _empty_value(value)
            for key, value in pairs
        }

    decode = json.JSONDecoder(
        object_pairs_hook=build_object,
        parse_int=lambda digits: (
            int(digits) if len(digits) <= _MAX_INTEGER_LENGTH else 0.5
        ),
        parse_float=lambda _: 0.5,
        parse_constant=_reject_constant,
    ).decode

    # Validate each deeply nested level separately, innermost first, to bound recursion depth.
    stack: list[list[str]] = [[]]
    offset = 0
    try:
        for token in _STRING_OR_BRACKET.finditer(body):
            if token.lastgroup == "open":
                stack[-1].append(body[offset : token.start()])
                stack.append([])
                offset = token.start()
            elif token.lastgroup == "close":
                text, offset = (
                    "".join([*stack.pop(), body[offset : token.end()]]),
                    token.end(),
                )
                is_too_deep = len(stack) > _MAX_NESTING_DEPTH
                stack[-1].append(
                    json.dumps(_empty_value(decode(text))) if is_too_deep else text
                )
        (root_parts,) = stack
        return json.dumps(decode("".join([*root_parts, body[offset:]])))
    except (ValueError, IndexError):
        return None


def _empty_value(value: object) -> object:
    return type(value)()


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")
