"""DataFrame helpers shared by several operators, using only built-in Spark functions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    lit,
    shiftright,
    xxhash64,
)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of `struct` as a column, replacing any existing column of the same name."""
    temp_column = "_" * (1 + max(map(len, df.columns)))
    struct_df = df.withColumn(temp_column, struct)
    fields = {
        name: col(temp_column)[name]
        for name in struct_df.schema[temp_column].dataType.names
    }
    return struct_df.withColumns(fields).drop(temp_column)


def row_hash() -> Column:
    """Return a hash of all columns, regardless of their names and types."""
    return xxhash64(F.struct("*").cast("string"))


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_group_offsets(df: DataFrame, keys: Sequence[str], n_slices: int) -> DataFrame:
    """Add `offset`, the exclusive prefix sum of `weight` per group, ordered by the hash `place`.

    To avoid sorting a whole group in one task, each group is split into `n_slices` hash ranges.
    Each slice starts with a synthetic row holding the total weight of all preceding slices. `df` is
    scanned twice.
    """
    sliced = df.withColumn("slice", shiftright(shiftright("place", 32) * n_slices, 32))

    def sum_preceding_weights(window: Window) -> Column:
        preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
        return coalesce(F.sum("weight").over(preceding_rows), lit(0))

    slice_offsets = (
        sliced.groupBy(*keys, "slice")
        .agg(F.sum("weight").alias("weight"))
        .withColumn(
            "weight", sum_preceding_weights(Window.partitionBy(*keys).orderBy("slice"))
        )
    )
    slice_window = Window.partitionBy(*keys, "slice").orderBy(asc_nulls_first("place"))
    return (
        sliced.unionByName(slice_offsets, allowMissingColumns=True)
        .withColumn("offset", sum_preceding_weights(slice_window))
        .filter(col("place").isNotNull())
        .drop("slice")
    )
