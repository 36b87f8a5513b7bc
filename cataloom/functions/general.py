"""General-purpose column expression helpers, independent of the catalogue."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    length,
    lit,
    nullif,
    shiftrightunsigned,
    size,
    substr,
    substring_index,
    transform,
    when,
    xxhash64,
)


def append_text(text: Column, suffix: str) -> Column:
    """Append `suffix` to `text`, preserving nulls."""
    return concat(text, lit(suffix))


def split_once(text: Column, sep: str) -> tuple[Column, Column]:
    """Return the text before and after the first `sep`, or `(text, '')` if it is not found."""
    head = substring_index(text, sep, 1)
    return head, substr(text, length(head) + len(sep) + 1)


def null_if_empty(text: Column) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def label_when(condition: Column, true_label: str, false_label: str) -> Column:
    """Return `true_label` if the condition is true, or `false_label` if it is false or null."""
    return when(condition, true_label).otherwise(false_label)


def array_sum(values: Column) -> Column:
    """Return the sum of an array of non-null integers, or null for an empty array."""
    total = aggregate(values, lit(0).cast("bigint"), lambda acc, value: acc + value)
    return when(size(values) > 0, total)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if `func` references it repeatedly."""
    return transform(array(value), lambda x: func(x))[0]


def hashed_fraction(key: Column, seed: int = 0) -> Column:
    """Hash `key` to a pseudorandom number in [0, 1) that is deterministic across retries."""
    return shiftrightunsigned(xxhash64(lit(seed), key), 11) / 2.0**53
