"""Sketch-based approximate queries and ML models trained on the core attributes."""

from pyspark.sql import DataFrame, SparkSession

from cataloom.learning import (
    archetypes,
    components,
    imputation,
    plausibility,
    tag_prediction,
)
from cataloom.plans import analytics, estimates
from cataloom.sources.scratch import new_folder
from cataloom.sources.tables import read_catalogue, read_table


def approx_entities_per_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct entity counts per tag, for each load and overall (null `load_id`)."""
    load_records = read_table(spark, data_dir, "load_records")
    sketches = estimates.sketch_entities_per_tag(
        load_records, new_folder(spark, "sketches")
    )
    per_load = estimates.estimate_entities(sketches, ["tag", "load_id"])
    return per_load.unionByName(
        estimates.estimate_entities(sketches), allowMissingColumns=True
    )


def approx_attribute_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles for each stored attribute."""
    return estimates.approx_attribute_quantiles(
        read_table(spark, data_dir, "entity_attr")
    )


def approx_standing_in_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate, per entity and tag, the share of that tag's entities with a higher total."""
    return estimates.approx_standing_in_tag(*read_catalogue(spark, data_dir))


def approx_hot_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which URLs are heavy hitters in the response log."""
    return estimates.approx_hot_urls(read_table(spark, data_dir, "responses"))


def similar_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each entity's five nearest neighbours by core attributes."""
    return analytics.similar_entities(*read_catalogue(spark, data_dir))


def cluster_archetypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster entities into eight archetypes by their core attributes."""
    out_dir = new_folder(spark, "archetypes")
    return archetypes.cluster_archetypes(*read_catalogue(spark, data_dir), out_dir)


def predict_first_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each entity's first tag from its core attributes."""
    out_dir = new_folder(spark, "tag-model")
    return tag_prediction.predict_first_tag(*read_catalogue(spark, data_dir), out_dir)


def impute_missing_attrs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each core attribute from the entity's other five."""
    out_dir = new_folder(spark, "imputation")
    return imputation.impute_missing_attrs(*read_catalogue(spark, data_dir), out_dir)


def attribute_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the principal components of the core attributes."""
    return components.compute_principal_components(*read_catalogue(spark, data_dir))


def flag_suspect_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag anomalous incoming records that need review before syncing, with the reason."""
    return plausibility.flag_suspect_records(
        read_table(spark, data_dir, "load_records"),
        *read_catalogue(spark, data_dir),
        new_folder(spark, "plausibility"),
    )
