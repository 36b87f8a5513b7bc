"""General-purpose aggregation, join and sort operators that tolerate key skew."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    desc,
    explode,
    lit,
    max_by,
    row_number,
    struct,
    xxhash64,
)

_MAX_BROADCAST_ROWS = 100_000
_MAX_LISTED_KEYS = 200
# IN lists up to this size are pushed down to Parquet value by value; longer ones only as a range.
_MAX_KEYS_PER_IN_LIST = 10


def union_all(frames: Iterable[DataFrame], allow_missing: bool = False) -> DataFrame:
    """Union one or more DataFrames by column name. Missing columns, if allowed, are null."""
    return reduce(lambda left, right: left.unionByName(right, allow_missing), frames)


def count_by(df: DataFrame, keys: Sequence[str], name: str = "n") -> DataFrame:
    """Count the rows per group. Null keys form their own group."""
    return df.groupBy(*keys).agg(count("*").alias(name))


def count_distinct_by(
    df: DataFrame, keys: Sequence[str | Column], column: str, name: str = "n"
) -> DataFrame:
    """Return the exact number of distinct non-null values per group.

    Spark deduplicates in a shuffle on keys *and* value, which spreads a skewed group across tasks.
    """
    return df.groupBy(*keys).agg(count_distinct(column).alias(name))


def global_max(df: DataFrame, column: str) -> DataFrame:
    """Return a single row with the maximum of `column`, or null if it has no values."""
    return df.agg(F.max(column).alias(f"max_{column}"))


def top_with_ties(df: DataFrame, column: str) -> DataFrame:
    """Return all rows where `column` equals its maximum."""
    return df.filter(col(column) == global_max(df, column).scalar())


def sort_by_count(df: DataFrame, column: str) -> DataFrame:
    """Sort by the count in `column`, descending. The order of ties is unspecified."""
    return df.orderBy(desc(column))


def sort_by_group_rank(df: DataFrame, key: str) -> DataFrame:
    """Sort by group (nulls first), then by `rank`.

    Ties are broken by `id`, which lets the sort spread a heavily tied rank across partitions.
    """
    return df.orderBy(key, "rank", "id")


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the latest row for each key, as defined by the greatest `order` columns.

    Spark also applies the row number limit before the shuffle, so each task emits at most one row
    per key. Streaming DataFrames do not support ranking windows and use an equivalent aggregate.
    """
    if df.isStreaming:
        value_cols = [column for column in df.columns if column not in keys]
        latest = max_by(struct(*value_cols), struct(*order)).alias("latest")
        return (
            df.groupBy(*keys).agg(latest).select(*keys, "latest.*").select(df.columns)
        )
    latest_first = Window.partitionBy(*keys).orderBy(*map(desc, order))
    return (
        df.withColumn("_age", row_number().over(latest_first))
        .filter("_age = 1")
        .drop("_age")
    )


def drop_duplicate_rows(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate identical rows by `key`. Cheaper than `dropDuplicates` for wide rows."""
    return latest_by(df, [key], [key])


def lookup_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to the lookup `table` on `keys`, using null-safe equality.

    Use this when `df` may be skewed on the join key. Adaptive query execution only splits a skewed
    join whose shuffles are not shared, and a plain join shares one with an adjacent aggregate on
    the same key. A null-safe join hashes different expressions, so it gets its own shuffles.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return df.join(table.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join `df` to `keys` on all columns of `keys`. Either side may be skewed.

    Use this to prefilter a large table before it becomes the nullable side of an outer join. Spark
    can broadcast a small key set here, whereas the outer join would shuffle the whole table. The
    hash in the join key keeps the join splittable when a `lookup_join` on the same columns follows.
    """
    cast_keys = keys.select(
        *(keys[name].cast(df.schema[name].dataType) for name in keys.columns)
    )
    sides = (
        side.withColumn("_hash", xxhash64(*keys.columns))
        for side in (df, cast_keys.distinct())
    )
    return lookup_join(*sides, ["_hash", *keys.columns], "left_semi").drop("_hash")


def exceeds_broadcast_limit(df: DataFrame) -> bool:
    """Return whether `df` has too many rows to broadcast. Stops scanning once past the limit."""
    return bool(df.select().offset(_MAX_BROADCAST_ROWS).take(1))


def disable_broadcast_if_large(df: DataFrame) -> DataFrame:
    """Add a sort-merge hint for the next join if `df` exceeds the broadcast row limit.

    Spark estimates a Parquet table's size from a fraction of its compressed file size, which can
    be a twentieth of the memory its rows need on the driver.
    """
    return df.hint("merge") if exceeds_broadcast_limit(df) else df


def build_pushdown_filter(keys: DataFrame) -> Column:
    """Build a pushdown predicate that keeps every row a `semi_join` on the non-null `keys` would.

    This lets Parquet skip files and pages of a table that is sorted by those columns.
    Low-cardinality columns are filtered with IN lists, and all others with a min/max range.
    """

    def build_predicate(column: str) -> Column:
        values_df = keys.select(column).dropna()
        values = [value for (value,) in values_df.distinct().take(_MAX_LISTED_KEYS + 1)]
        if len(values) > _MAX_LISTED_KEYS:
            return col(column).between(
                *values_df.agg(F.min(column), F.max(column)).first()
            )
        in_lists = (
            values[i : i + _MAX_KEYS_PER_IN_LIST]
            for i in range(0, len(values), _MAX_KEYS_PER_IN_LIST)
        )
        return reduce(or_, map(col(column).isin, in_lists), lit(False))

    return reduce(and_, map(build_predicate, keys.columns))


def repartition_for_reuse(df: DataFrame) -> DataFrame:
    """Repartition `df` evenly so that all downstream branches of a query reuse one exchange.

    Partitioning by all columns keeps the optimizer from pruning the branches into different plans.
    """
    return df.repartition(*df.columns)


def upsert(current: DataFrame, incoming: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return all `incoming` rows plus the `current` rows that have no match on `key`."""
    unmatched_df = current.join(incoming, list(key), "left_anti")
    return unmatched_df.unionByName(incoming).select(current.columns)


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like `withColumn`, but evaluate its expression only once per row.

    The optimizer inlines an ordinary column's expression into every filter that references it. It
    does not inline generator output, so this explodes a single-element array.
    """
    return df.withColumn(name, explode(array(value)))
