"""NumPy helpers shared by the operators that work on Arrow batches inside tasks."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa


def as_matrix(batch: pa.Table | pa.RecordBatch, columns: Sequence[str]) -> np.ndarray:
    """Stack the given non-null numeric columns into a matrix with one row per batch row."""
    return np.column_stack([batch[column].to_numpy() for column in columns])


def positions_by_label(labels: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return a `(label, positions)` pair for each distinct label, in ascending label order."""
    order = np.argsort(labels, kind="stable")
    unique_labels, starts = np.unique(labels[order], return_index=True)
    return zip(unique_labels, np.split(order, starts)[1:], strict=True)


def as_lists(
    row_indices: np.ndarray, values: np.ndarray | pa.Array, n_rows: int
) -> pa.ListArray:
    """Group `values` into `n_rows` lists by `row_indices`, which must be sorted ascending."""
    offsets = np.searchsorted(row_indices, np.arange(n_rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)
