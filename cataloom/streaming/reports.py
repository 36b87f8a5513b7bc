"""Streaming jobs that incrementally update reports as records arrive.

Alongside its report, each job maintains a narrow table of every entity's current contribution. A
batch looks up its entities' previous contributions and recomputes only that part of the report.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when
from pyspark.sql.streaming import StreamingQuery

from cataloom.functions.attributes import FOCUS_ATTRS, attr_total, has_dominant_focus
from cataloom.operators.entities import filter_dominant, per_single_tag, score_entities
from cataloom.operators.ranking import top_ranked
from cataloom.operators.records import (
    ENTITY_KEY,
    FEED_ORDER,
    with_attr_map,
    upsert_entities,
)
from cataloom.operators.relational import (
    count_by,
    latest_by,
    lookup_join,
    semi_join,
    top_with_ties,
    union_all,
)
from cataloom.sources.scratch import materialize, scratch_scope
from cataloom.sources.snapshots import Change, Patch, Snapshot, create_missing
from cataloom.streaming.runner import (
    CATCH_UP,
    StreamOptions,
    read_by_keys,
    publish_stream,
)

REPORT = "report"
_CONTRIBUTIONS = "contributions"
_COUNTS = "counts"
_SHORTLIST = "shortlist"


def count_by_tag(
    load_records: DataFrame,
    entity: DataFrame,
    root: str,
    options: StreamOptions = CATCH_UP,
) -> StreamingQuery:
    """Maintain 'report' in `root` with `n_entities` per `tag`, starting from the given entities."""
    return _maintain_counts(
        winners=_latest_contributions(load_records, "tags"),
        initial=entity.select("id", "tags"),
        group="tag",
        counted=per_single_tag,
        report=lambda counts: counts.withColumnRenamed("n", "n_entities"),
        root=root,
        options=options,
    )


def top_dominant_combinations(
    load_records: DataFrame,
    entity: DataFrame,
    attrs: DataFrame,
    root: str,
    focus: Sequence[str] = FOCUS_ATTRS,
    options: StreamOptions = CATCH_UP,
) -> StreamingQuery:
    """Maintain 'report' in `root` with the `tags` combinations with the highest `n_dominant`."""
    is_dominant = has_dominant_focus(col("attrs"), focus).alias("dominant")
    return _maintain_counts(
        winners=_latest_contributions(load_records, "tags", is_dominant),
        initial=score_entities(entity, attrs, focus).select("id", "tags", "dominant"),
        group="tags",
        counted=filter_dominant,
        report=lambda counts: top_with_ties(counts, "n").withColumnRenamed(
            "n", "n_dominant"
        ),
        root=root,
        options=options,
    )


def tag_leaderboard(
    load_records: DataFrame,
    root: str,
    limit: int = 10,
    reserve: int = 90,
    options: StreamOptions = CATCH_UP,
) -> StreamingQuery:
    """Maintain 'report' in `root` with the top totals per tag: `tag, id, name, total, rank`.

    Each tag has a shortlist of its top `limit` entities plus `reserve` runners-up, which are
    promoted when a top entity drops in rank. A batch is ranked against the shortlist only. All
    entities are rescanned only when a truncated shortlist falls below `limit` rows.
    """
    total = attr_total(col("attrs")).alias("total")
    latest = _latest_contributions(load_records, "name", "tags", total)

    def build_shortlist(candidates: DataFrame) -> DataFrame:
        return materialize(top_ranked(candidates, ["tag"], "total", limit + reserve))

    def build_changes(snapshot: Snapshot, batch: DataFrame) -> dict[str, Change]:
        previous = snapshot.read(_SHORTLIST).drop("rank")
        thresholds = previous.select("tag", "floor").dropna().distinct()
        incoming = lookup_join(_leaderboard_entries(batch), thresholds, ["tag"], "left")
        unchanged = previous.join(batch, "id", "left_anti")
        candidates = incoming.filter("floor IS NULL OR total >= floor").unionByName(
            unchanged
        )
        shortlist = build_shortlist(candidates)
        filled_tags = count_by(shortlist, ["tag"]).filter(col("n") >= limit)
        underfilled = thresholds.join(filled_tags, "tag", "left_anti").select("tag")
        if not underfilled.isEmpty():
            entries = _leaderboard_entries(
                upsert_entities(snapshot.read(_CONTRIBUTIONS), batch)
            )
            refill = semi_join(entries, underfilled).withColumn(
                "floor", lit(None).cast("bigint")
            )
            retained = lookup_join(
                shortlist.drop("rank"), underfilled, ["tag"], "left_anti"
            )
            shortlist = build_shortlist(retained.unionByName(refill))
        return {
            _CONTRIBUTIONS: Patch(batch, ENTITY_KEY),
            _SHORTLIST: _raise_shortlist_thresholds(shortlist, limit + reserve),
            REPORT: shortlist.filter(col("rank") <= limit).drop("floor"),
        }

    ddl = "tag string, id bigint, name string, total bigint, rank bigint"
    tables = {
        _CONTRIBUTIONS: latest.schema,
        _SHORTLIST: f"{ddl}, floor bigint",
        REPORT: ddl,
    }
    create_missing(load_records.sparkSession, root, tables)
    return publish_stream(latest, root, build_changes, options)


def _latest_contributions(load_records: DataFrame, *columns: Column | str) -> DataFrame:
    """Return `id` and `columns` of the latest record per id, projecting first to minimize state."""
    contributions = with_attr_map(load_records).select("id", *FEED_ORDER, *columns)
    return latest_by(contributions, ENTITY_KEY, FEED_ORDER).drop(*FEED_ORDER)


def _leaderboard_entries(entities: DataFrame) -> DataFrame:
    return per_single_tag(entities.dropna(subset="total")).select(
        "tag", "id", "name", "total"
    )


def _raise_shortlist_thresholds(shortlist: DataFrame, capacity: int) -> DataFrame:
    """Raise the `floor` threshold of each full shortlist to its minimum total.

    A shortlist contains all of its tag's entities with a total at or above the threshold. Until it
    first reaches `capacity`, the threshold is null and no entity is excluded.
    """
    new_threshold = when(count("*") >= capacity, F.min("total")).alias("raised")
    return (
        lookup_join(shortlist, shortlist.groupBy("tag").agg(new_threshold), ["tag"])
        .withColumn("floor", coalesce("raised", "floor"))
        .drop("raised")
    )


def _maintain_counts(
    winners: DataFrame,
    initial: DataFrame,
    group: str,
    counted: Callable[[DataFrame], DataFrame],
    report: Callable[[DataFrame], DataFrame],
    root: str,
    options: StreamOptions,
) -> StreamingQuery:
    """Incrementally count, per `group`, the rows `counted` derives from the current entities."""

    def to_deltas(entities: DataFrame, sign: int) -> DataFrame:
        return counted(entities).select(group, lit(sign).alias("n"))

    def build_changes(snapshot: Snapshot, batch: DataFrame) -> dict[str, Change]:
        previous = read_by_keys(snapshot, _CONTRIBUTIONS, batch.select("id"))
        combined = union_all(
            [snapshot.read(_COUNTS), to_deltas(batch, 1), to_deltas(previous, -1)]
        )
        counts = materialize(
            combined.groupBy(group).agg(F.sum("n").alias("n")).filter("n > 0")
        )
        return {
            _CONTRIBUTIONS: Patch(batch, ENTITY_KEY),
            _COUNTS: counts,
            REPORT: report(counts),
        }

    snapshot = Snapshot.open(winners.sparkSession, root)
    if REPORT not in snapshot.tables:
        with scratch_scope(winners.sparkSession):
            snapshot = snapshot.publish({_CONTRIBUTIONS: initial.sort("id")})
            counts = materialize(
                count_by(counted(snapshot.read(_CONTRIBUTIONS)), [group])
            )
            snapshot.publish({_COUNTS: counts, REPORT: report(counts)})
    return publish_stream(winners, root, build_changes, options)
