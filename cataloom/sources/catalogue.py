"""Catalogue storage: the `entity` and `entity_attr` tables, always published together."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cataloom.operators.entities import flatten_catalogue
from cataloom.schemas import ENTITY, ENTITY_ATTR, TABLE_SCHEMAS
from cataloom.sources.snapshots import Snapshot, create_missing


def create_tables(
    spark: SparkSession,
    root: str,
    entity: DataFrame | None = None,
    attrs: DataFrame | None = None,
) -> Snapshot:
    """Open the catalogue at `root`, creating it if it does not exist.

    New tables use their declared schemas and are populated from the given DataFrames, if any.
    Existing tables are not modified.
    """
    tables = {}
    for name, df in {ENTITY: entity, ENTITY_ATTR: attrs}.items():
        schema = StructType.fromDDL(TABLE_SCHEMAS[name])
        tables[name] = schema if df is None else df.to(schema)
    return create_missing(spark, root, tables)


def scan_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a table's latest version. Use one `Snapshot` for consistent reads across tables."""
    return Snapshot.open(spark, root).read(name)


def catalogue_rows(stored: Snapshot) -> DataFrame:
    """Flatten both tables of a snapshot into one DataFrame: `id, name, tags, attr, value`."""
    return flatten_catalogue(stored.read(ENTITY), stored.read(ENTITY_ATTR))
