"""Helpers for building small tables and comparing results."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cataloom.operators import documents, relational
from cataloom.schemas import TABLE_SCHEMAS
from cataloom.sources.files import Folder


def write_rows(path: Path, table: str, rows: Iterable[Sequence]) -> None:
    """Write one Parquet file with the declared schema of `table`. Needs an active SparkSession."""
    schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table]))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write all input tables to `data_dir`. Any omitted from `tables` are written empty."""
    for table in TABLE_SCHEMAS:
        write_rows(data_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(data_dir)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB, with the tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(statement).to_arrow_table()


def sorted_rows(rows: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Return the rows as a sorted list of tuples, with nulls first."""
    if isinstance(rows, DataFrame):
        rows = rows.collect()
    elif isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns), strict=True)
    return sorted(map(tuple, rows), key=lambda row: [(v is not None, v) for v in row])


def assert_same_table(found: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order, with a float tolerance of 1e-9."""
    assert [(f.name, f.type) for f in found.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    found_rows = sorted_rows(found)
    expected_rows = sorted_rows(expected)
    for found_row, expected_row in zip(found_rows, expected_rows, strict=False):
        assert all(map(_same_value, found_row, expected_row)), (found_row, expected_row)
    assert len(found_rows) == len(expected_rows)


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def stop_before_publishing(version: int) -> Iterator[None]:
    """Simulate a crash after a job writes the tables for `version` but before its manifest."""
    original_create_text = Folder.create_text

    def create_text_or_fail(folder: Folder, name: str, text: str) -> None:
        if name.endswith(f"{version:08d}.json"):
            raise InterruptedError("made-up stop")
        original_create_text(folder, name, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "create_text", create_text_or_fail)
        yield


@contextmanager
def broadcasts_of_long_lists() -> Iterator[list[str]]:
    """Set operator broadcast limits to zero and record broadcasts planned for Parquet writes."""
    original_write = DataFrameWriter.parquet
    broadcast_nodes = []

    def record_and_write(writer: DataFrameWriter, path: str) -> None:
        plan = writer._df._jdf.queryExecution().sparkPlan().toString()
        broadcast_nodes.extend(
            line for line in plan.splitlines() if "Broadcast" in line
        )
        original_write(writer, path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(relational, "_MAX_BROADCAST_ROWS", 0)
        patch.setattr(documents, "_MAX_BROADCAST_BYTES", 0)
        patch.setattr(DataFrameWriter, "parquet", record_and_write)
        yield broadcast_nodes


def _same_value(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-9)
    return found == expected
