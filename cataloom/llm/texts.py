"""Working on Arrow arrays of texts inside tasks, a bounded number of bytes at a time."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

CHUNK_BYTES = 2 << 20


class Words(NamedTuple):
    """The words of some texts, in order: each one's text, and its index among the distinct ones."""

    rows: np.ndarray
    indices: np.ndarray
    distinct: pa.Array


def sanitize_text(column: str) -> Column:
    """A text column as valid UTF-8, with null read as empty."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def map_texts(
    column: str,
    compute: Callable[[pa.Array], pa.Array],
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """One value per row, from `compute` on chunks of the `whole_text` of a column."""

    @arrow_udf(result_type)
    def over_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for rows in iter_chunks(texts, chunk_bytes):
                yield compute(texts[rows])

    # Without this mark the optimizer runs the function again for every filter on its result.
    return over_texts.asNondeterministic()(sanitize_text(column))


def iter_chunks(texts: pa.Array, limit: int) -> Iterator[slice]:
    """Consecutive runs of rows that hold at most `limit` bytes, or a single longer text."""
    _, offsets = to_flat_bytes(texts)
    start = 0
    while start < len(texts):
        end = max(
            start + 1, np.searchsorted(offsets, offsets[start] + limit, "right") - 1
        )
        yield slice(start, end)
        start = end


def to_flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null texts, end to end and uncopied, and the offsets of their bounds."""
    wide = texts.cast(pa.large_binary())
    _, offset_buffer, data_buffer = wide.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(wide) + 1, 8 * wide.offset)
    data = np.frombuffer(data_buffer or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def from_flat_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of `flat_bytes`, as binary values."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def split_lowercase_words(texts: pa.Array) -> Words:
    """The lower-cased runs of characters between ASCII white space. `distinct` may repeat one."""
    pieces = pc.ascii_split_whitespace(texts)
    encoded = pieces.flatten().dictionary_encode()
    indices = encoded.indices.to_numpy()
    filled = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[indices]
    rows = pc.list_parent_indices(pieces).to_numpy()
    return Words(rows[filled], indices[filled], pc.utf8_lower(encoded.dictionary))
