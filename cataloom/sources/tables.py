"""Readers for input tables and helpers for creating DataFrames from local data."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cataloom.schemas import ENTITY, ENTITY_ATTR, TABLE_SCHEMAS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, a file or a folder of files, with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_catalogue(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the entity table and its attribute table."""
    return read_table(spark, data_dir, ENTITY), read_table(spark, data_dir, ENTITY_ATTR)


def read_crawl(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the configured sites and their response log."""
    return read_table(spark, data_dir, "api_sites"), read_table(
        spark, data_dir, "responses"
    )


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame. `limit(0)` tells the optimizer it is empty, so no tasks run."""
    return spark.createDataFrame([], schema).limit(0)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as model coefficients."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
