"""Source health metrics from the full response log: outages, content changes and schema drift.

The log can be skewed by a probe that polls one URL far more often than the others, so each URL's
history is processed in range slices and the partial results are merged.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    exp,
    inline,
    lag,
    lit,
    map_entries,
    schema_of_variant,
    sha2,
    struct,
    substring_index,
    transform_values,
    try_variant_get,
    unhex,
    unix_micros,
    when,
)

from cataloom.functions.documents import decode_object, is_successful
from cataloom.operators.documents import (
    FETCH_ORDER,
    drop_failed,
    prune_response_bodies,
    with_decoded,
)
from cataloom.operators.relational import count_by, global_max, semi_join
from cataloom.operators.sequences import assign_range_slices
from cataloom.sources.scratch import materialize

# Maps Spark variant types to JSON types. All unlisted types are numbers.
_JSON_TYPES = {
    "VOID": "null",
    "BOOLEAN": "boolean",
    "STRING": "string",
    "ARRAY": "array",
    "OBJECT": "object",
}
_MICROS_PER_DAY = 86_400_000_000


def url_outages(responses: DataFrame) -> DataFrame:
    """Find each run of consecutive failed fetches per URL, along with its recovery time.

    Most URLs never fail and are filtered out before sorting.
    """
    is_ok, is_failed = col("ok"), ~col("ok")
    log = responses.select("url", *FETCH_ORDER, is_successful().alias("ok"))
    fetches = semi_join(log, log.filter(is_failed).select("url")).distinct()

    # A segment (`piece`) is a run of failures within one slice, plus the success that ends it.
    slice_window = Window.partitionBy("url", "slice").orderBy(*FETCH_ORDER)
    segments = (
        assign_range_slices(fetches, "url", FETCH_ORDER)
        .withColumn("piece", count_if(is_ok).over(_preceding_rows(slice_window)))
        .groupBy("url", "slice", "piece")
        .agg(
            F.min(when(is_failed, struct(*FETCH_ORDER))).alias("first"),
            F.max(when(is_failed, col("fetched_at"))).alias("last_failed_at"),
            count_if(is_failed).alias("n_failures"),
            F.max(when(is_ok, col("fetched_at"))).alias("recovered_at"),
        )
        .filter("n_failures > 0 OR piece = 0")
    )

    # Only segments at a slice boundary can merge. Each interior segment is a complete outage.
    is_interior = (col("piece") > 0) & col("recovered_at").isNotNull()
    merge_window = Window.partitionBy("url", "alone").orderBy("slice", "piece")
    return (
        segments.withColumn("alone", when(is_interior, col("first.response_id")))
        .withColumn("outage", count("recovered_at").over(_preceding_rows(merge_window)))
        .groupBy("url", "alone", "outage")
        .agg(
            F.min("first").alias("first"),
            F.max("last_failed_at").alias("last_failed_at"),
            F.sum("n_failures").alias("n_failures"),
            F.max("recovered_at").alias("recovered_at"),
        )
        .filter("n_failures > 0")
        .select(
            col("first.response_id").alias("first_response_id"),
            "url",
            col("first.fetched_at").alias("started_at"),
            "last_failed_at",
            "n_failures",
            "recovered_at",
        )
    )


def document_changes(responses: DataFrame) -> DataFrame:
    """Count how often each URL's body changed between consecutive successful fetches.

    Returns `url, n_fetches, n_bodies, n_changes, last_changed_at` and the time range of those
    fetches, `first_fetched_at, last_fetched_at`. Bodies are compared by the SHA-256 of their full
    text, so they are never shuffled.
    """
    digest = unhex(sha2("body", 256)).alias("digest")
    # The final join implies this filter. Applying it here lets both sides share a scan and shuffle.
    successful = drop_failed(responses).filter("url IS NOT NULL")
    fetches = successful.select("url", *FETCH_ORDER, digest).distinct()

    slice_window = Window.partitionBy("url", "slice").orderBy(*FETCH_ORDER)
    fetch = struct(*FETCH_ORDER, "digest")
    slice_stats = (
        assign_range_slices(fetches, "url", FETCH_ORDER)
        .withColumn("changed", col("digest") != lag("digest").over(slice_window))
        .groupBy("url", "slice")
        .agg(
            count_if("changed").alias("n_changes"),
            F.max(when(col("changed"), col("fetched_at"))).alias("last_changed_at"),
            F.min(fetch).alias("first"),
            F.max(fetch).alias("last"),
        )
    )

    previous_digest = lag("last.digest").over(
        Window.partitionBy("url").orderBy("slice")
    )
    changed_at_start = when(
        col("first.digest") != previous_digest, col("first.fetched_at")
    )
    changes = (
        slice_stats.withColumn("changed_at_start", changed_at_start)
        .groupBy("url")
        .agg(
            (F.sum("n_changes") + count("changed_at_start")).alias("n_changes"),
            F.max(coalesce("last_changed_at", "changed_at_start")).alias(
                "last_changed_at"
            ),
            F.min("first.fetched_at").alias("first_fetched_at"),
            F.max("last.fetched_at").alias("last_fetched_at"),
        )
    )
    return (
        count_by(fetches, ["url", "digest"])
        .groupBy("url")
        .agg(F.sum("n").alias("n_fetches"), count("*").alias("n_bodies"))
        .join(changes, "url")
    )


def document_staleness(responses: DataFrame) -> DataFrame:
    """Return `url, changes_per_day, age_days, chance_stale` to prioritize an incremental crawl.

    Changes are modeled as a Poisson process with a per-URL rate. Each URL has few fetches, so its
    rate is smoothed by adding one change over the log-wide mean time between changes. Age is
    measured from a URL's last successful fetch to the last successful fetch of any URL.
    """
    change_stats = materialize(document_changes(responses))
    observed_days = _days_between("first_fetched_at", "last_fetched_at")
    mean_days_per_change = change_stats.agg(
        (F.sum(observed_days) + 1) / (F.sum("n_changes") + 1)
    ).scalar()
    max_fetched_at = global_max(change_stats, "last_fetched_at").scalar()
    return change_stats.select(
        "url",
        ((col("n_changes") + 1) / (observed_days + mean_days_per_change)).alias(
            "changes_per_day"
        ),
        _days_between("last_fetched_at", max_fetched_at).alias("age_days"),
    ).withColumn("chance_stale", 1 - exp(-col("changes_per_day") * col("age_days")))


def document_field_drift(responses: DataFrame) -> DataFrame:
    """Report the top-level fields of each document kind, their JSON types and when they were seen.

    Each body is reduced to its top-level schema before the shuffle, and each distinct schema is
    exploded once.
    """
    decode_fields = partial(decode_object, ddl="map<string, variant>")
    field_types = map_entries(
        transform_values("fields", lambda _, value: _variant_type(value))
    )
    successful = prune_response_bodies(drop_failed(responses))
    return (
        with_decoded(successful, "fields", decode_fields, keep_strings=False)
        .select("response_id", "kind", "fetched_at", field_types.alias("shape"))
        .distinct()
        .groupBy("kind", "shape")
        .agg(
            count("*").alias("n"),
            F.min("fetched_at").alias("first"),
            F.max("fetched_at").alias("last"),
        )
        .select("*", inline(array_distinct("shape")))
        .groupBy(
            "kind",
            col("key").alias("field"),
            _json_type(col("value")).alias("json_type"),
        )
        .agg(
            F.sum("n").alias("n_responses"),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
        )
    )


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _days_between(start: Column | str, end: Column | str) -> Column:
    return (unix_micros(end) - unix_micros(start)) / _MICROS_PER_DAY


def _variant_type(value: Column) -> Column:
    """Return the top-level type, checking for arrays first to avoid traversing their elements."""
    is_array = try_variant_get(value, "$[0]", "variant").isNotNull()
    return when(is_array, "ARRAY").otherwise(
        substring_index(schema_of_variant(value), "<", 1)
    )


def _json_type(variant_type: Column) -> Column:
    type_map = create_map(
        *(lit(type_name) for pair in _JSON_TYPES.items() for type_name in pair)
    )
    return coalesce(type_map[coalesce(variant_type, lit("VOID"))], lit("number"))
