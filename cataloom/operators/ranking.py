"""Exact ranks and quantiles for groups of any size.

`rank().over(partitionBy(group))` sorts each group in one task. These operators instead count the
rows per distinct value, derive each value's position from the counts, and join that back.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    desc,
    explode,
    expr,
    floor,
    lit,
    row_number,
    shiftright,
    when,
)
from pyspark.sql.types import IntegralType

from cataloom.operators.relational import count_by, lookup_join

# A 64-bit value is split into three radix digits: a signed 22-bit digit, then two 21-bit digits.
_DIGIT_BITS = 21
_DIGIT_SHIFTS = [42, 21, 0]


def value_positions(df: DataFrame, keys: Sequence[str], measure: str) -> DataFrame:
    """Compute `n_equal`, `n_above` and `n_group` per group and distinct integer `measure` value.

    Nulls sort below every value. A greater value has exactly one first differing digit, so
    `n_above` is the sum, over digits, of the rows that share the higher digits and are greater in
    that digit. Each such count is a running total over the values of one digit, so no window
    partition exceeds 2**22 rows, regardless of the group's cardinality.
    """
    if not isinstance(df.schema[measure].dataType, IntegralType):
        raise TypeError(f"{measure} must be an integer column")
    prefixes = (
        count_by(df, [*keys, measure], "n_equal")
        .withColumn("shift", explode(lit(_DIGIT_SHIFTS)))
        .withColumn("prefix", expr(f"shiftright(CAST(`{measure}` AS BIGINT), shift)"))
    )
    prefix_key = [*keys, "shift", "prefix"]
    parent_prefix = when(
        col("shift") < _DIGIT_SHIFTS[0], shiftright("prefix", _DIGIT_BITS)
    )
    running_window = Window.partitionBy(*keys, "shift", "earlier_digits").orderBy(
        desc("prefix")
    )
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    digit_counts = (
        prefixes.groupBy(*prefix_key)
        .agg(F.sum("n_equal").alias("n"))
        .withColumn("earlier_digits", parent_prefix)
        .select(
            *prefix_key,
            (F.sum("n").over(running_window) - col("n")).alias("n_above"),
            F.sum("n").over(full_window).alias("n_siblings"),
        )
    )
    return (
        lookup_join(prefixes, digit_counts, prefix_key)
        .groupBy(*keys, measure, "n_equal")
        .agg(F.sum("n_above").alias("n_above"), F.max("n_siblings").alias("n_group"))
    )


def rank_within(df: DataFrame, keys: Sequence[str], measure: str) -> DataFrame:
    """Add `rank`: 1 plus the number of rows in the group with a greater integer `measure`.

    Ties share a rank and leave a gap (1, 1, 3), and nulls tie for last. Without keys, all rows
    form one group.
    """
    ranks = value_positions(df, keys, measure).select(
        *keys, measure, (col("n_above") + 1).alias("rank")
    )
    return lookup_join(df, ranks, [*keys, measure])


def top_ranked(
    df: DataFrame, keys: Sequence[str], measure: str, limit: int
) -> DataFrame:
    """Return the rows of each group whose `rank` is at most `limit`, including ties.

    Only a group's top `limit` distinct values can qualify, and Spark applies that limit in
    every task before the window's shuffle.
    """
    rank_window = Window.partitionBy(*keys).orderBy(desc(measure))
    ranks = (
        count_by(df, [*keys, measure])
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= limit)
        .select(
            *keys, measure, (F.sum("n").over(rank_window) - col("n") + 1).alias("rank")
        )
        .filter(col("rank") <= limit)
    )
    return lookup_join(df, ranks, [*keys, measure])


def quantiles_within(
    df: DataFrame, keys: Sequence[str], measure: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return each group's size `n` and exact, linearly interpolated quantiles, one column each."""
    positions = value_positions(df.filter(col(measure).isNotNull()), keys, measure)
    end_index = col("n_group") - col("n_above")

    def value_at(index: Column) -> Column:
        contains_index = (end_index - col("n_equal") <= index) & (index < end_index)
        return F.max(when(contains_index, col(measure))).cast("double")

    def interpolate(fraction: float) -> Column:
        index = (col("n_group") - 1) * fraction
        low = value_at(floor(index))
        high = value_at(ceil(index))
        return low + (high - low) * (index - floor(index))

    return (
        positions.groupBy(*keys, "n_group")
        .agg(
            *(interpolate(fraction).alias(name) for name, fraction in quantiles.items())
        )
        .withColumnRenamed("n_group", "n")
    )
