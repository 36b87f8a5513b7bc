"""Helpers for preparing embedding tables for the vector similarity operators."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, forall, lit, size

from cataloom.operators.relational import latest_by


def deduplicate_vectors_by_id(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Return `id, vector` with the greatest vector per non-null integer id, cast to doubles."""
    vectors = df.select(
        col(id_column).cast("bigint").alias("id"),
        col(vector_column).cast("array<double>").alias("vector"),
    )
    return latest_by(vectors.filter(col("id").isNotNull()), ["id"], ["vector"])


def is_finite(vector_column: str) -> Column:
    """Check that a vector is non-null and all its components are finite. Never returns null."""
    return coalesce(
        forall(vector_column, lambda x: F.abs(x) < float("inf")), lit(False)
    )


def count_and_width(vectors: DataFrame) -> tuple[int, int]:
    """Return the row count and the maximum `vector` length."""
    n_rows, width = vectors.agg(count("*"), F.max(size("vector"))).first()
    return n_rows, width or 0


def to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow list array to a matrix with one row per list, zero-padded to `width`."""
    values = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(vectors), width), values.dtype)
    matrix[np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        values
    )
    return matrix
