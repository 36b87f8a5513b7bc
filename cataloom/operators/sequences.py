"""Ordered per-key event processing that tolerates heavily skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, spark_partition_id, struct

from cataloom.operators.relational import lookup_join
from cataloom.sources.scratch import materialize


def assign_range_slices(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Add `slice`, which splits each key's ordered events into contiguous ranges of bounded size.

    Boundaries come from range partitioning, so they adapt to the data: a hot key gets many slices,
    even if its events share a timestamp, and nearly every other key gets one. Process each
    `(key, slice)` separately, then combine the results across slice boundaries.

    Slice ids are nondeterministic, so materialize the result before reusing it.
    """
    return df.repartitionByRange(key, *order).withColumn("slice", spark_partition_id())


def forward_asof_join(
    probes: DataFrame,
    events: DataFrame,
    key: str,
    probe_order: tuple[str, str],
    event_order: tuple[str, str],
) -> DataFrame:
    """Join each probe row to the first event with the same key at or after its timestamp.

    Each order is a time column and a tiebreaker id. The match is returned in the `event` struct,
    which is null if there is none. Probes and events are unioned and scanned in reverse time order,
    which avoids generating probe-event pairs.
    """
    payload = [
        *event_order,
        *(c for c in events.columns if c not in (key, *event_order)),
    ]

    def align_schema(
        df: DataFrame, order: tuple[str, str], is_event: bool, row: Column
    ) -> DataFrame:
        time = col(order[0]).alias("time")
        tiebreak = col(order[1]).alias("tiebreak")
        return df.select(key, time, lit(is_event).alias("is_event"), tiebreak, row)

    probe_rows = align_schema(
        probes, probe_order, False, struct(*probes.columns).alias("probe")
    )
    event_rows = align_schema(
        events, event_order, True, struct(*payload).alias("event")
    )
    merged = probe_rows.unionByName(event_rows, allowMissingColumns=True)
    sliced = materialize(
        assign_range_slices(merged, key, ["time", "is_event", "tiebreak"])
    )

    later_slices_window = (
        Window.partitionBy(key)
        .orderBy(desc("slice"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    next_slice_events = (
        sliced.groupBy(key, "slice")
        .agg(F.min("event").alias("first"))
        .select(key, "slice", F.min("first").over(later_slices_window).alias("beyond"))
        .dropna(subset="beyond")
    )
    slice_window = Window.partitionBy(key, "slice").orderBy(desc("time"))
    local_matches = sliced.withColumn(
        "event", F.min("event").over(slice_window)
    ).filter("NOT is_event")
    return lookup_join(local_matches, next_slice_events, [key, "slice"], "left").select(
        "probe.*", coalesce("event", "beyond").alias("event")
    )
