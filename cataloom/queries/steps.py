"""Intermediate load and report steps, exposed as standalone queries for debugging."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, posexplode, size

from cataloom.functions import attributes, general, tags
from cataloom.operators import documents, entities, links, ranking, records, relational
from cataloom.plans.crawl_graph import list_first_page_collections
from cataloom.sources.tables import read_catalogue, read_crawl, read_table


def append_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each site's index URL by appending the index path to its base URL."""
    return links.index_urls(read_table(spark, data_dir, "api_sites"))


def filter_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the index entries to the default collections."""
    collections = list_first_page_collections(*read_crawl(spark, data_dir))
    return links.filter_collections(collections, links.DEFAULT_COLLECTIONS)


def drop_failed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the successful responses that have a body."""
    successful = documents.drop_failed(read_table(spark, data_dir, "responses"))
    return successful.select("response_id", "url", "kind", "status")


def valid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest detail records that pass validation, with their attribute counts."""
    details = documents.decode_latest_of_kind(
        read_table(spark, data_dir, "responses"), "detail"
    )
    return (
        documents.valid_records(details)
        .withColumn("n_attrs", size("attrs"))
        .drop("attrs")
    )


def join_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the tag combination for each parsed detail response, including superseded ones."""
    details = read_table(spark, data_dir, "responses").filter("kind = 'detail'")
    successful = documents.prune_response_bodies(documents.drop_failed(details))
    decoded = documents.decode_as(successful, "detail")
    combination = tags.join_tags(col("detail.types.type.name")).alias("tags")
    return (
        decoded.filter("detail IS NOT NULL")
        .select("response_id", "url", combination)
        .distinct()
    )


def attr_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each load record's attributes after resolving duplicate and null entries."""
    deduped = relational.drop_duplicate_rows(
        read_table(spark, data_dir, "load_records"), "record_id"
    )
    return records.with_attr_map(deduped).select(
        "record_id", explode("attrs").alias("attr", "value")
    )


def project_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entity rows that a sync would write."""
    return records.project_entities(_read_latest_records(spark, data_dir))


def unpivot_attrs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attribute rows that a sync would write."""
    return records.unpivot_attrs(_read_latest_records(spark, data_dir))


def existing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored attribute keys of the entities that a sync would replace."""
    attrs = read_table(spark, data_dir, "entity_attr")
    return records.existing_keys(attrs, read_table(spark, data_dir, "load_records"))


def distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct attribute keys listed for deletion."""
    return records.distinct_keys(read_table(spark, data_dir, "attr_deletes"))


def join_attrs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each attribute row to its entity."""
    return entities.join_attrs(*read_catalogue(spark, data_dir))


def split_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each entity's tag combination into raw tags with their positions."""
    raw_tags = posexplode(tags.split_tags(col("tags"))).alias("pos", "piece")
    return read_table(spark, data_dir, "entity").select("id", raw_tags)


def head_and_rest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each entity's tag combination at the first separator."""
    head, rest = general.split_once(col("tags"), tags.SEPARATOR)
    entity = read_table(spark, data_dir, "entity")
    return entity.select("id", head.alias("head"), rest.alias("rest"))


def normalize_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each distinct raw tag to its normalised form."""
    raw_tags = split_tags(spark, data_dir).select("piece").distinct()
    return raw_tags.withColumn("tag", tags.normalize_tag(col("piece")))


def explode_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each entity's normalised tags into rows, keeping empty and duplicate tags."""
    return entities.explode_tags(read_table(spark, data_dir, "entity"))


def nonempty_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per entity and non-empty tag occurrence."""
    return entities.drop_empty_tags(explode_tags(spark, data_dir))


def count_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored rows per attribute name."""
    return relational.count_by(
        read_table(spark, data_dir, "entity_attr"), ["attr"], "n_rows"
    )


def sort_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count entities per name, sorted by descending count."""
    counts = relational.count_by(
        read_table(spark, data_dir, "entity"), ["name"], "n_entities"
    )
    return relational.sort_by_count(counts, "n_entities")


def count_distinct_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact distinct entity count per tag across all load records."""
    tag_rows = entities.per_single_tag(read_table(spark, data_dir, "load_records"))
    return relational.count_distinct_by(tag_rows, ["tag"], "id", "n_entities")


def total_per_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the attribute values of each entity."""
    return entities.total_per_entity(*read_catalogue(spark, data_dir))


def global_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum attribute total in the catalogue."""
    return relational.global_max(total_per_entity(spark, data_dir), "total")


def top_with_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all entities tied for the maximum attribute total."""
    return relational.top_with_ties(total_per_entity(spark, data_dir), "total")


def focus_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two maximum values used to determine whether each entity is dominant."""
    return entities.aggregate_focus_stats(
        read_table(spark, data_dir, "entity_attr")
    ).drop("total")


def filter_dominant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entities whose highest attribute is `hp` or `defense`."""
    return entities.filter_dominant(
        entities.score_entities(*read_catalogue(spark, data_dir))
    )


def label_when(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each attribute row as `focus` (counts towards dominance) or `other`."""
    role = general.label_when(
        col("attr").isin(*attributes.FOCUS_ATTRS), "focus", "other"
    )
    return read_table(spark, data_dir, "entity_attr").withColumn("role", role)


def rank_within(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank attribute rows by value, partitioned by attribute name."""
    return ranking.rank_within(
        read_table(spark, data_dir, "entity_attr"), ["attr"], "value"
    )


def sort_by_group_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank entities by value within each attribute, sorted by attribute and rank."""
    values = join_attrs(spark, data_dir).select("attr", "id", "name", "value")
    return relational.sort_by_group_rank(
        ranking.rank_within(values, ["attr"], "value"), "attr"
    )


def _read_latest_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.latest_record_per_key(read_table(spark, data_dir, "load_records"))
