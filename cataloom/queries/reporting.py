"""Reports and analyses of the stored catalogue."""

from pyspark.sql import DataFrame, SparkSession

from cataloom.operators import entities
from cataloom.plans import analytics, audits, reports
from cataloom.sources.scratch import new_folder
from cataloom.sources.tables import read_catalogue, read_table


def count_by_combination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count entities per tag combination, sorted by descending count."""
    return reports.count_by_combination(read_table(spark, data_dir, "entity"))


def count_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count entities per tag, sorted by descending count."""
    return reports.count_by_tag(read_table(spark, data_dir, "entity"))


def rank_in_combination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank entities by attribute total within their tag combination."""
    return reports.rank_in_combination(*read_catalogue(spark, data_dir))


def rank_in_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank entities by attribute total within each of their tags."""
    return reports.rank_in_tag(*read_catalogue(spark, data_dir))


def classify_dominant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each entity by whether its highest attribute is `hp` or `defense`."""
    return reports.classify_dominant(*read_catalogue(spark, data_dir))


def top_dominant_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tag combinations with the most `hp`- or `defense`-dominant entities."""
    return reports.top_dominant_combinations(*read_catalogue(spark, data_dir))


def run_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the six standard reports and return their row counts."""
    return reports.run_reports(
        *read_catalogue(spark, data_dir), new_folder(spark, "reports")
    )


def dominant_share_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of dominant entities per tag and identify the top tags."""
    return analytics.dominant_share_by_tag(*read_catalogue(spark, data_dir))


def top_entities_per_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten entities per tag by attribute total, including ties."""
    return analytics.top_entities_per_tag(*read_catalogue(spark, data_dir))


def rank_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank entities by attribute total across the whole catalogue."""
    return analytics.rank_overall(*read_catalogue(spark, data_dir))


def attribute_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entities with the maximum value of each attribute."""
    return analytics.attribute_leaders(*read_catalogue(spark, data_dir))


def entity_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one wide row per entity with its core attributes, total and highest attribute."""
    return analytics.entity_profiles(*read_catalogue(spark, data_dir))


def tag_attribute_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each attribute, per tag and overall."""
    return analytics.tag_attribute_summary(*read_catalogue(spark, data_dir))


def total_quartiles_by_combination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles of the attribute total for each tag combination."""
    return analytics.total_quartiles_by_combination(*read_catalogue(spark, data_dir))


def tag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-occurring tag pairs and their lift."""
    return analytics.tag_pairs(read_table(spark, data_dir, "entity"))


def pareto_front_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tag's Pareto-optimal entities over the core attributes."""
    return analytics.pareto_front_by_tag(*read_catalogue(spark, data_dir))


def split_tags_recursive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each tag combination recursively and return every step."""
    return entities.split_tags_recursive(read_table(spark, data_dir, "entity"))


def audit_stored_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphan attribute rows and entities that would be dropped or misreported."""
    return audits.audit_stored_tables(*read_catalogue(spark, data_dir))


def misspelt_attrs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely misspellings of more frequent attribute names, with the affected rows."""
    return audits.find_misspelt_attrs(read_table(spark, data_dir, "entity_attr"))


def duplicate_entity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of potential duplicate entities with different IDs."""
    return audits.duplicate_entity_groups(*read_catalogue(spark, data_dir))
