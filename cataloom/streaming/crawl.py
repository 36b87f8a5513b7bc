"""Streaming jobs that monitor a crawl as responses arrive."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    lit,
    struct,
    unix_micros,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from cataloom.functions.documents import default_url, failure_reason
from cataloom.operators.documents import (
    decode_as_every_kind,
    latest_per_url,
    prune_response_bodies,
)
from cataloom.operators.relational import semi_join, upsert
from cataloom.operators.sequences import forward_asof_join
from cataloom.schemas import DEFAULT_LAYOUT, SourceLayout
from cataloom.sources.scratch import materialize
from cataloom.sources.snapshots import Patch, Snapshot, create_missing
from cataloom.streaming.runner import (
    CATCH_UP,
    StreamOptions,
    read_by_keys,
    publish_stream,
)

HOURLY_HEALTH = "hourly_health"
MATCHES = "matches"
MEMBER_LINKS = "member_links"
_EVENTS = "events"
_DETAILS = "details"
_REFERRERS = "referrers"


def fetch_health(
    responses: DataFrame,
    root: str,
    max_lateness: str | None = None,
    options: StreamOptions = CATCH_UP,
) -> StreamingQuery:
    """Maintain 'hourly_health' in `root`: fetches, failures and mean latency per UTC hour and kind.

    Late rows update their event-time window, and duplicate responses count once. Deduplication
    needs one state key per response. Setting `max_lateness`, such as '4 days', adds a watermark
    that evicts older state and drops rows arriving later than that.
    """
    columns = [
        "response_id",
        "kind",
        "fetched_at",
        "elapsed_ms",
        failure_reason().alias("failure"),
    ]
    fetches = responses.select(columns)
    if max_lateness:
        fetches = fetches.withWatermark("fetched_at", max_lateness)
    hourly = (
        fetches.dropDuplicates(["response_id", "fetched_at"])
        .groupBy(window("fetched_at", "1 hour"), "kind")
        .agg(
            count("*").alias("n_responses"),
            count_if(col("failure") == "transport_error").alias("n_transport_errors"),
            count_if(col("failure") == "http_error").alias("n_http_errors"),
            avg("elapsed_ms").alias("mean_elapsed_ms"),
        )
        .select(col("window.start").alias("hour_start"), "*")
        .drop("window")
    )

    def build_changes(_: Snapshot, batch: DataFrame) -> dict[str, Patch]:
        return {HOURLY_HEALTH: Patch(batch, ["hour_start", "kind"])}

    create_missing(responses.sparkSession, root, {HOURLY_HEALTH: hourly.schema})
    return publish_stream(hourly, root, build_changes, options)


def match_requests(
    requests: DataFrame,
    responses: DataFrame,
    root: str,
    tolerance: timedelta = timedelta(minutes=10),
    options: StreamOptions = CATCH_UP,
) -> StreamingQuery:
    """Maintain 'matches' in `root`, joining each request to its first response within `tolerance`.

    A stream-stream join would pair each request with every response in range, and could emit an
    unmatched request only after the watermark passes. Here a request is published immediately,
    matched or not, and rematched whenever a response arrives with its URL and a nearby timestamp.

    Both inputs are stored as events, bucketed by URL and by time period of length `tolerance`. A
    batch reads only its own and adjacent buckets, so a late row adds three buckets to the read
    rather than days of data.
    """
    tolerance_us = tolerance // timedelta(microseconds=1)

    def to_events(
        df: DataFrame, is_request: bool, id_col: str, time_col: str
    ) -> DataFrame:
        return df.selectExpr(
            f"unix_micros({time_col}) DIV {max(tolerance_us, 1)} AS period",
            "xxhash64(url) AS url_hash",
            f"{is_request} AS is_request",
            f"{id_col} AS event_id",
            "url",
            f"{time_col} AS happened_at",
            "CAST(NULL AS INT) AS status" if is_request else "status",
        )

    def get_buckets(events: DataFrame, *offsets: int) -> DataFrame:
        periods = explode(array(*(col("period") + offset for offset in offsets)))
        return events.select(periods.alias("period"), "url_hash")

    def build_changes(snapshot: Snapshot, batch: DataFrame) -> dict[str, Patch]:
        existing = read_by_keys(snapshot, _EVENTS, get_buckets(batch, -1, 0, 1))
        nearby_events = materialize(existing.unionByName(batch).distinct())
        affected = get_buckets(batch, 0).unionByName(
            get_buckets(batch.filter("NOT is_request"), -1)
        )
        to_match = semi_join(nearby_events.filter("is_request"), affected)
        candidates = semi_join(
            nearby_events.filter("NOT is_request"), get_buckets(to_match, 0, 1)
        )
        order = ("happened_at", "event_id")
        join_inputs = (
            to_match.select("url", *order),
            candidates.select("url", *order, "status"),
        )
        wait_us = unix_micros("event.happened_at") - unix_micros("happened_at")
        wait_ms = floor(wait_us / 1000).alias("wait_ms")
        response = struct(
            col("event.event_id").alias("response_id"), "event.status", wait_ms
        )
        matches = (
            forward_asof_join(*join_inputs, "url", order, order)
            .withColumn("answer", when(wait_us <= tolerance_us, response))
            .selectExpr(
                "event_id AS request_id",
                "url",
                "happened_at AS requested_at",
                "answer.*",
            )
        )
        return {
            MATCHES: Patch(matches, ["request_id"]),
            _EVENTS: Patch(
                batch.distinct(), ["period", "url_hash", "is_request", "event_id"]
            ),
        }

    events = to_events(requests, True, "request_id", "requested_at").unionByName(
        to_events(responses, False, "response_id", "fetched_at")
    )
    tables = {
        MATCHES: (
            "request_id bigint, url string, requested_at timestamp, "
            "response_id bigint, status int, wait_ms bigint"
        ),
        _EVENTS: events.schema,
    }
    create_missing(responses.sparkSession, root, tables)
    return publish_stream(events, root, build_changes, options)


def resolve_members(
    responses: DataFrame,
    root: str,
    layout: SourceLayout = DEFAULT_LAYOUT,
    options: StreamOptions = CATCH_UP,
) -> StreamingQuery:
    """Maintain 'member_links' in `root`, with columns `member_url, detail_url, state, id, name`.

    Members and details may arrive in any order. A newer response on either side updates the row,
    or deletes it if the URL is no longer a usable member.
    """
    detail = col("detail")
    valid = col("rejection").isNull()
    detail_state = (
        when(valid, "resolved").when(detail.isNull(), "unusable").otherwise("invalid")
    )
    referrer_key = ["detail_url", "member_url"]
    # Decode first so that the state store holds a few fields per URL instead of the full body.
    urls = latest_per_url(
        decode_as_every_kind(prune_response_bodies(responses), layout).select(
            "url",
            "fetched_at",
            "response_id",
            ((col("kind") == "member") & col("member").isNotNull()).alias("is_member"),
            default_url(col("member")).alias("detail_url"),
            detail_state.alias("state"),
            when(valid, detail["id"]).alias("id"),
            when(valid, detail["name"]).alias("name"),
        )
    )

    def build_changes(snapshot: Snapshot, batch: DataFrame) -> dict[str, Patch]:
        details = batch.select(col("url").alias("detail_url"), "state", "id", "name")
        members = batch.select(
            col("url").alias("member_url"), "detail_url", "is_member"
        )
        # Referrers are never deleted: a member stays listed for every detail it has ever linked to.
        referrers = materialize(
            read_by_keys(snapshot, _REFERRERS, details.select("detail_url"))
        )
        stale_links = (
            read_by_keys(snapshot, MEMBER_LINKS, referrers.select("member_url"))
            .join(details, "detail_url", "left_semi")
            .select("member_url", "detail_url", lit(True).alias("is_member"))
        )
        affected = materialize(upsert(stale_links, members, ["member_url"]))
        existing_details = read_by_keys(
            snapshot, _DETAILS, affected.select("detail_url")
        )
        unmatched_state = when(col("detail_url").isNull(), "no_default").otherwise(
            "waiting"
        )
        links = (
            affected.filter("is_member")
            .join(
                upsert(existing_details, details, ["detail_url"]), "detail_url", "left"
            )
            .withColumn("state", coalesce("state", unmatched_state))
            .select("member_url", *details.columns)
        )
        return {
            _DETAILS: Patch(details, ["detail_url"]),
            _REFERRERS: Patch(members.select(referrer_key).dropna(), referrer_key),
            MEMBER_LINKS: Patch(links, ["member_url"], scope=affected),
        }

    detail_ddl = "detail_url string, state string, id bigint, name string"
    tables = {
        _DETAILS: detail_ddl,
        _REFERRERS: "detail_url string, member_url string",
        MEMBER_LINKS: f"member_url string, {detail_ddl}",
    }
    create_missing(responses.sparkSession, root, tables)
    return publish_stream(urls, root, build_changes, options)
