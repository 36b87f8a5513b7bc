"""The six standard catalogue reports, and the job that publishes them atomically."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from cataloom.functions.attributes import FOCUS_ATTRS
from cataloom.functions.general import label_when
from cataloom.functions.tags import SEPARATOR
from cataloom.operators.entities import (
    explode_tags,
    filter_dominant,
    drop_empty_tags,
    per_single_tag,
    score_entities,
    total_per_entity,
)
from cataloom.operators.ranking import rank_within
from cataloom.operators.relational import (
    repartition_for_reuse,
    count_by,
    sort_by_count,
    sort_by_group_rank,
    top_with_ties,
    union_all,
)
from cataloom.schemas import ENTITY, ENTITY_ATTR
from cataloom.sources.scratch import materialize, scratch_scope
from cataloom.sources.snapshots import Snapshot

# Labels for dominant and non-dominant entities, in that order.
DOMINANCE_LABELS = ("tanky", "not_tanky")


def count_by_combination(entity: DataFrame) -> DataFrame:
    """Count entities per raw `tags` value, largest first. 'x/y', 'y/x', '' and null all differ."""
    return sort_by_count(count_by(entity, ["tags"], "n_entities"), "n_entities")


def count_by_tag(entity: DataFrame, sep: str = SEPARATOR) -> DataFrame:
    """Count entities per tag, largest first. Each distinct combination is split only once."""
    per_tag = per_single_tag(count_by(entity, ["tags"]), sep).groupBy("tag")
    return sort_by_count(per_tag.agg(F.sum("n").alias("n_entities")), "n_entities")


def rank_in_combination(entity: DataFrame, attrs: DataFrame) -> DataFrame:
    """Rank entities by attribute total within each raw `tags` value."""
    return _rank_totals_by_combination(
        repartition_for_reuse(total_per_entity(entity, attrs))
    )


def rank_in_tag(entity: DataFrame, attrs: DataFrame, sep: str = SEPARATOR) -> DataFrame:
    """Rank entities by attribute total within each tag. Repeated tags are not deduplicated."""
    return _rank_totals_by_tag(
        repartition_for_reuse(total_per_entity(entity, attrs)), sep
    )


def classify_dominant(
    entity: DataFrame,
    attrs: DataFrame,
    focus_attrs: Sequence[str] = FOCUS_ATTRS,
    labels: tuple[str, str] = DOMINANCE_LABELS,
) -> DataFrame:
    """Label each entity that has attributes by whether its highest one is in `focus_attrs`."""
    return _label_dominance(score_entities(entity, attrs, focus_attrs), labels)


def top_dominant_combinations(
    entity: DataFrame, attrs: DataFrame, focus_attrs: Sequence[str] = FOCUS_ATTRS
) -> DataFrame:
    """Return the tag combinations with the most dominant entities, if any, including ties."""
    return _top_combinations_by_dominant_count(
        score_entities(entity, attrs, focus_attrs)
    )


def run_reports(
    entity: DataFrame,
    attrs: DataFrame,
    out_dir: str,
    focus_attrs: Sequence[str] = FOCUS_ATTRS,
    labels: tuple[str, str] = DOMINANCE_LABELS,
    sep: str = SEPARATOR,
) -> DataFrame:
    """Publish all six reports to `out_dir` and return the published counts as `report, n_rows`.

    The attribute table is read and joined once for the four reports that need it. The reports are
    replaced atomically: if one fails, the job fails and the previous reports are left in place.
    """
    spark = entity.sparkSession
    with scratch_scope(spark):
        scored = materialize(score_entities(entity, attrs, focus_attrs))
        reports = {
            "count_by_combination": count_by_combination(entity),
            "count_by_tag": count_by_tag(entity, sep),
            "rank_in_combination": _rank_totals_by_combination(scored),
            "rank_in_tag": _rank_totals_by_tag(scored, sep),
            "classify_dominant": _label_dominance(scored, labels),
            "top_dominant_combinations": _top_combinations_by_dominant_count(scored),
        }
        published = Snapshot.open(spark, out_dir).publish(reports)
    return union_all(
        published.read(name).agg(lit(name).alias("report"), count("*").alias("n_rows"))
        for name in reports
    )


def report_on_catalogue(
    spark: SparkSession,
    root: str,
    out_dir: str,
    focus_attrs: Sequence[str] = FOCUS_ATTRS,
) -> DataFrame:
    """Call `run_reports` on the latest snapshot in `root`. Safe to run concurrently with a load."""
    snapshot = Snapshot.open(spark, root)
    return run_reports(
        snapshot.read(ENTITY), snapshot.read(ENTITY_ATTR), out_dir, focus_attrs
    )


def _rank_totals_by_combination(totals: DataFrame) -> DataFrame:
    ranked = rank_within(
        totals.select("id", "name", "tags", "total"), ["tags"], "total"
    )
    return sort_by_group_rank(ranked, "tags")


def _rank_totals_by_tag(totals: DataFrame, sep: str) -> DataFrame:
    per_tag = drop_empty_tags(explode_tags(totals, sep)).select(
        "id", "name", "tag", "total"
    )
    return sort_by_group_rank(rank_within(per_tag, ["tag"], "total"), "tag")


def _label_dominance(scored: DataFrame, labels: tuple[str, str]) -> DataFrame:
    label = label_when(col("dominant"), *labels)
    return scored.select("id", "name", "tags", label.alias("label"))


def _top_combinations_by_dominant_count(scored: DataFrame) -> DataFrame:
    return top_with_ties(
        count_by(filter_dominant(scored), ["tags"], "n_dominant"), "n_dominant"
    )
