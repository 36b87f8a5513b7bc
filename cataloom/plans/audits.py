"""Data quality checks for the stored catalogue and reconciliation against its source."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    lower,
    map_entries,
    size,
    sort_array,
    struct,
    translate,
    trim,
    when,
)

from cataloom.functions.attributes import CORE_ATTRS, CORE_COLUMNS
from cataloom.functions.general import null_if_empty
from cataloom.functions.tags import distinct_tags
from cataloom.operators.entities import core_profiles, join_attrs
from cataloom.operators.graphs import connected_components
from cataloom.operators.links import last_record_per_id
from cataloom.operators.records import compare_attrs
from cataloom.operators.relational import count_by, latest_by, lookup_join, semi_join
from cataloom.plans.crawl_graph import trace_all_collections
from cataloom.schemas import DEFAULT_LAYOUT, SourceLayout
from cataloom.sources.scratch import materialize


def audit_stored_tables(entity: DataFrame, attrs: DataFrame) -> DataFrame:
    """Return `id, issue, n` for orphan rows and entities that reports would drop or misreport."""
    attr_counts = attrs.groupBy("entity_id").agg(
        count("*").alias("n_rows"),
        count_if(col("attr").isin(*CORE_ATTRS)).alias("n_core"),
        count_if(col("value").isNull()).alias("n_null"),
    )
    entity_flags = entity.select(
        "id",
        null_if_empty(col("name")).isNull().alias("no_name"),
        (size(distinct_tags(col("tags"))) == 0).alias("no_tags"),
    )
    entity_issues = {
        "no_name": col("no_name"),
        "no_tags": col("no_tags"),
        "no_attrs": col("n_rows").isNull(),
        "missing_core": len(CORE_ATTRS) - col("n_core"),
        "other_attrs": col("n_rows") - col("n_core"),
        "null_values": col("n_null"),
    }
    entity_exists = col("no_name").isNotNull()
    issue_counts = join_attrs(entity_flags, attr_counts, "full").select(
        "id",
        when(~entity_exists, col("n_rows")).alias("orphan_attrs"),
        *(
            when(entity_exists, n.cast("bigint")).alias(issue)
            for issue, n in entity_issues.items()
        ),
    )
    return issue_counts.unpivot("id", None, "issue", "n").filter("n > 0")


def find_misspelt_attrs(attrs: DataFrame) -> DataFrame:
    """Find attribute names that differ from a more common one only in case, spaces, '-' and '_'.

    Reports match names exactly, so these rows are left out of the focus set or double-counted in
    totals. Returns `attr, usual_attr, n_rows, n_clashes`, where `n_clashes` counts the entities
    that have both spellings.
    """
    normalized_name = lower(translate("attr", " -_", ""))
    spellings = count_by(attrs, ["attr"], "n_rows").withColumn(
        "bare_name", normalized_name
    )
    canonical = latest_by(spellings, ["bare_name"], ["n_rows", "attr"])
    name_mapping = lookup_join(
        spellings,
        canonical.selectExpr("bare_name", "attr AS usual_attr"),
        ["bare_name"],
    )
    misspelt = materialize(
        name_mapping.filter("attr <> usual_attr").select("attr", "usual_attr", "n_rows")
    )

    misspelt_rows = attrs.join(misspelt, "attr").select(
        "entity_id", "usual_attr", "attr"
    )
    canonical_rows = semi_join(
        attrs.selectExpr("entity_id", "attr AS usual_attr"), misspelt_rows.drop("attr")
    )
    conflicts = count_by(
        misspelt_rows.join(canonical_rows, canonical_rows.columns, "left_semi"),
        ["attr"],
        "n_clashes",
    )
    return misspelt.join(conflicts, "attr", "left").fillna({"n_clashes": 0})


def overwritten_details(
    sites: DataFrame, responses: DataFrame, layout: SourceLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Find the valid details that a load of all collections drops when deduplicating by id.

    Returns `detail_url, id, winning_url, same_content`. If `same_content` is false, the source has
    conflicting records, and link order determines which one is stored.
    """
    collections, traces = trace_all_collections(sites, responses, layout)
    attr_entries = sort_array(map_entries("record.attrs")).alias("entries")
    content = struct("record.name", "record.tags", attr_entries).alias("content")
    candidates = materialize(
        traces.withColumn("record", struct("detail_url", "record.id", content))
    )
    winners = last_record_per_id(collections, candidates).selectExpr(
        "id", "detail_url AS winning_url", "content AS winning_content"
    )
    return (
        lookup_join(
            candidates.filter("outcome = 'ok'").select("record.*"), winners, ["id"]
        )
        .filter("detail_url <> winning_url")
        .selectExpr(
            "detail_url",
            "id",
            "winning_url",
            "content = winning_content AS same_content",
        )
        .distinct()
    )


def reconcile_with_source(
    sites: DataFrame,
    responses: DataFrame,
    entity: DataFrame,
    attrs: DataFrame,
    layout: SourceLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Report whether each id is in the catalogue, the source or both, and which fields differ.

    This detects entities deleted from the source, which incremental loads retain.
    """
    records = materialize(
        last_record_per_id(*trace_all_collections(sites, responses, layout))
    )
    n_differences = (col("n_added") + col("n_removed") + col("n_updated")).alias("n")
    source = compare_attrs(records, attrs).select(
        "id", struct("name", "tags", n_differences).alias("source")
    )
    stored = entity.select("id", struct("name", "tags").alias("stored"))
    differences = {
        "name_differs": ~col("stored.name").eqNullSafe(col("source.name")),
        "tags_differ": ~col("stored.tags").eqNullSafe(col("source.tags")),
        "attrs_differ": col("source.n") > 0,
    }
    state = (
        when(col("source").isNull(), "only_stored")
        .when(col("stored").isNull(), "only_source")
        .when(greatest(*differences.values()), "differs")
        .otherwise("same")
    )
    exists_in_both = col("source").isNotNull() & col("stored").isNotNull()
    return stored.join(source, "id", "full").select(
        "id",
        state.alias("state"),
        *(
            when(exists_in_both, differs).alias(name)
            for name, differs in differences.items()
        ),
    )


def duplicate_entity_groups(entity: DataFrame, attrs: DataFrame) -> DataFrame:
    """Group entities that are transitively connected by matching names or core profiles.

    Only entities with a match are added to the graph. Returns `id, group_id, group_size`.
    """
    names = entity.select("id", lower(trim("name")).alias("name")).filter("name <> ''")
    profiles = core_profiles(entity.select("id"), attrs)
    edges = _build_star_edges(names, ["name"]).unionByName(
        _build_star_edges(profiles, list(CORE_COLUMNS))
    )
    components = materialize(
        connected_components(edges).withColumnRenamed("node", "id")
    )
    groups = components.groupBy("component").agg(
        F.min("id").alias("group_id"), count("*").alias("group_size")
    )
    return entity.join(
        lookup_join(components, groups, ["component"]), "id", "left"
    ).select(
        "id",
        coalesce("group_id", "id").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def _build_star_edges(df: DataFrame, keys: list[str]) -> DataFrame:
    """Link each id to the minimum id with the same keys, giving one edge per row, not per pair."""
    hubs = (
        df.groupBy(*keys)
        .agg(F.min("id").alias("b"), count("*").alias("n"))
        .filter("n > 1")
    )
    return lookup_join(df, hubs, keys).select(col("id").alias("a"), "b")
