"""Column expressions for tag combinations.

A *combination* is the raw delimited string, such as ``' Moss/ore'``. Its *single tags* are the
tokens between separators, trimmed and lowercased, with empty tokens dropped.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    concat_ws,
    lit,
    lower,
    split,
    transform,
    trim,
)

SEPARATOR = "/"


def split_tags(tags: Column, sep: str = SEPARATOR) -> Column:
    """Split a combination into raw tokens, including empty ones. `sep` is literal, not a regex."""
    return split(tags, re.escape(sep))


def normalize_tag(piece: Column) -> Column:
    """Trim spaces (not tabs) and lowercase using Unicode rules."""
    return lower(trim(piece))


def distinct_tags(tags: Column, sep: str = SEPARATOR) -> Column:
    """Return the distinct single tags in order of first appearance, or an empty array for null."""
    normalized = transform(split_tags(coalesce(tags, lit("")), sep), normalize_tag)
    return array_remove(array_distinct(normalized), "")


def join_tags(names: Column, sep: str = SEPARATOR) -> Column:
    """Concatenate tag names in order without normalizing them, skipping null and empty names."""
    return concat_ws(sep, array_remove(names, ""))
