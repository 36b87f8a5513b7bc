"""Versioned Parquet tables in one folder, with atomic multi-table commits.

Files are never modified or deleted. A change is written to new subfolders and committed by
creating a numbered manifest that references them::

    <root>/_versions/00000002.json
    <root>/entity/v1-3f2a9c1e/part-*.parquet
    <root>/entity/v2-91b07d44/part-*.parquet

An interrupted job leaves only unreferenced folders, so readers still see the previous snapshot and
a restart needs no cleanup. A `Patch` writes only its own rows and is merged on read: readers drop
the superseded rows with an anti-join until `rewrite_patched` compacts the table.
"""

import json
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from cataloom.operators.relational import semi_join, union_all
from cataloom.sources.files import Folder
from cataloom.sources.scratch import run_concurrently
from cataloom.sources.tables import empty_table

# Spark underestimates the size of the keys in patch files, so prevent broadcasts above this size.
_MAX_BROADCAST_SCOPE_BYTES = 8 * 2**20


@dataclass(frozen=True)
class Partitioned:
    """A full table overwrite, partitioned by the column `by`.

    Each partition value in `as_tables` is also published as a table of that name, with the given
    columns. This populates several tables in a single pass over the data.
    """

    rows: DataFrame
    by: str
    as_tables: Mapping[str, Sequence[str]] = field(default_factory=dict)


@dataclass(frozen=True)
class Patch:
    """Rows to upsert into a table, replacing all existing rows with the same `key`.

    Attributes:
        rows: the new rows.
        key: non-null key columns, the same for every patch of a table. If empty, rows are appended.
        scope: the keys to replace, defaulting to those in `rows`. It must include every key in
            `rows`; any additional keys are deleted.
    """

    rows: DataFrame
    key: Sequence[str] = ()
    scope: DataFrame | None = None


Change = DataFrame | StructType | Partitioned | Patch


@dataclass(frozen=True)
class _Table:
    """A manifest entry: data folders (layers), oldest first, with a scope for all but the first."""

    schema: dict[str, Any]
    layers: list[str]
    scopes: list[str]
    key: list[str]


@dataclass(frozen=True)
class Snapshot:
    """An immutable version of the tables in a folder. It remains readable after later commits."""

    folder: Folder
    version: int
    tables: Mapping[str, _Table]
    properties: Mapping[str, Any]

    @classmethod
    def open(
        cls, spark: SparkSession, root: str, version: int | None = None
    ) -> "Snapshot":
        """Open the given version, or the latest. A new folder is at version 0 and has no tables."""
        folder = Folder(spark, root)
        if version is None:
            version = _find_latest_version(folder)
        if version == 0:
            return cls(folder, 0, {}, {})
        manifest = json.loads(folder.read_text(_manifest_name(version)))
        tables = {name: _Table(**entry) for name, entry in manifest["tables"].items()}
        return cls(folder, version, tables, manifest["properties"])

    @property
    def root(self) -> str:
        """The path of the folder that contains the tables."""
        return self.folder.path

    def read(self, name: str, keys: DataFrame | None = None) -> DataFrame:
        """Read a table using the schema declared in the manifest.

        If `keys`, a DataFrame of patch key columns, is given, return only the matching rows. The
        filter runs before patches are merged, so a small key set needs a scan but no shuffle.
        """
        if name not in self.tables:
            raise KeyError(
                f"no table {name!r} in {self.root}, which has {sorted(self.tables)}"
            )
        table = self.tables[name]
        if keys is not None and table.key and not set(keys.columns) <= set(table.key):
            raise ValueError(
                f"table {name!r} is patched by {table.key}, not by {keys.columns}"
            )
        schema = StructType.fromJson(table.schema)
        if not table.layers:
            return empty_table(self.folder.spark, schema)
        columns = ["`" + column.replace("`", "``") + "`" for column in schema.names]
        scan = self.folder.spark.read.schema(schema).parquet
        layers, scopes = (
            list(map(self.folder.path_of, xs)) for xs in (table.layers, table.scopes)
        )
        if not (table.key and scopes):
            return _filter_by_keys(scan(*layers), keys).select(columns)
        older = _filter_by_keys(
            _union_with_index(map(scan, layers[:-1]), "_layer"), keys
        )
        replaced = _filter_by_keys(_union_with_index(map(scan, scopes), "_up_to"), keys)
        if sum(map(self.folder.size, table.scopes)) > _MAX_BROADCAST_SCOPE_BYTES:
            replaced = replaced.hint("merge")
        stale = [
            *(older[key] == replaced[key] for key in table.key),
            expr("_layer <= _up_to"),
        ]
        retained = older.join(replaced, stale, "left_anti").select(columns)
        return retained.unionByName(_filter_by_keys(scan(layers[-1]), keys))

    def publish(self, changes: Mapping[str, Change], **properties: Any) -> "Snapshot":
        """Write all changes concurrently, then commit them atomically as the next version.

        A plain DataFrame overwrites its table, and a schema replaces it with an empty one. Other
        tables and properties carry over. Raises `FileExistsError` if another writer has already
        committed on top of this snapshot.
        """
        writes = [
            partial(self._apply, name, change) for name, change in changes.items()
        ]
        tables = dict(self.tables)
        for written in run_concurrently(self.folder.spark, writes):
            tables |= written
        properties = {**self.properties, **properties}
        manifest = {
            "tables": {name: asdict(table) for name, table in tables.items()},
            "properties": properties,
        }
        self.folder.create_text(_manifest_name(self.version + 1), json.dumps(manifest))
        return Snapshot(self.folder, self.version + 1, tables, properties)

    def unused_paths(self) -> list[str]:
        """List unreferenced folders from older versions and failed jobs, for retention cleanup."""
        return [
            self.folder.path_of(f"{name}/{layer}")
            for name, table in self.tables.items()
            for layer in self.folder.names(name)
            if f"{name}/{layer}" not in (*table.layers, *table.scopes)
            and _parse_layer_version(layer) <= self.version
        ]

    def _apply(self, name: str, change: Change) -> dict[str, _Table]:
        if isinstance(change, StructType):
            return {name: _Table(change.jsonValue(), [], [], [])}
        if isinstance(change, Partitioned):
            return self._partition(name, change)
        if not isinstance(change, Patch):
            return {name: self._replace(name, change)}
        if name not in self.tables:
            return {name: self._replace(name, change.rows)}
        return {name: self._patch(name, change)}

    def _replace(self, name: str, df: DataFrame, *partition_by: str) -> _Table:
        layer = self._write_layer(name, df, *partition_by)
        return _Table(df.schema.jsonValue(), [layer], [], [])

    def _partition(self, name: str, change: Partitioned) -> dict[str, _Table]:
        tables = {name: self._replace(name, change.rows, change.by)}
        for value, columns in change.as_tables.items():
            layer = f"{tables[name].layers[0]}/{change.by}={value}"
            self.folder.make_subfolder(layer)
            tables[value] = _Table(
                change.rows.select(*columns).schema.jsonValue(), [layer], [], []
            )
        return tables

    def _patch(self, name: str, patch: Patch) -> _Table:
        table, key = self.tables[name], list(patch.key)
        if (table.key or len(table.layers) > 1) and key != table.key:
            raise ValueError(f"table {name!r} is patched by {table.key}, not by {key}")
        declared = {
            f.name: f.dataType.simpleString() for f in StructType.fromJson(table.schema)
        }
        if dict(patch.rows.dtypes) != declared:
            raise ValueError(
                f"table {name!r} has columns {declared}, not {patch.rows.dtypes}"
            )
        if not table.layers:
            return _Table(table.schema, [self._write_layer(name, patch.rows)], [], key)
        writes = [partial(self._write_layer, name, patch.rows)]
        if patch.scope is not None:
            writes.append(
                partial(self._write_layer, name, patch.scope.select(key), label="keys-")
            )
        paths = run_concurrently(self.folder.spark, writes)
        return _Table(
            table.schema, [*table.layers, paths[0]], [*table.scopes, paths[-1]], key
        )

    def _write_layer(
        self, name: str, df: DataFrame, *partition_by: str, label: str = ""
    ) -> str:
        layer = f"{name}/{label}v{self.version + 1}-{uuid.uuid4().hex[:8]}"
        df.write.partitionBy(*partition_by).parquet(self.folder.path_of(layer))
        return layer


def publish_table(df: DataFrame, root: str, name: str) -> DataFrame:
    """Overwrite the table `name` in the folder `root` and read it back."""
    return Snapshot.open(df.sparkSession, root).publish({name: df}).read(name)


def create_missing(
    spark: SparkSession, root: str, tables: Mapping[str, DataFrame | StructType | str]
) -> Snapshot:
    """Open `root` and create any missing tables, either from a DataFrame or empty from a schema."""
    snapshot = Snapshot.open(spark, root)
    missing = {
        name: StructType.fromDDL(content) if isinstance(content, str) else content
        for name, content in tables.items()
        if name not in snapshot.tables
    }
    return snapshot.publish(missing) if missing else snapshot


def rewrite_patched(snapshot: Snapshot, min_patches: int = 1) -> Snapshot:
    """Compact each table with at least `min_patches` keyed patches into a single layer.

    Loads never trigger compaction. It removes the merge-on-read cost and sorts rows by key to
    enable Parquet data skipping. Append-only tables are not compacted.
    """
    compacted = {
        name: snapshot.read(name).sort(*table.key)
        for name, table in snapshot.tables.items()
        if table.key and len(table.scopes) >= min_patches
    }
    return snapshot.publish(compacted) if compacted else snapshot


def _filter_by_keys(df: DataFrame, keys: DataFrame | None) -> DataFrame:
    return df if keys is None else semi_join(df, keys)


def _union_with_index(frames: Iterable[DataFrame], name: str) -> DataFrame:
    return union_all(df.withColumn(name, lit(index)) for index, df in enumerate(frames))


def _manifest_name(version: int) -> str:
    return f"_versions/{version:08d}.json"


def _parse_layer_version(layer: str) -> int:
    return int(layer.split("-")[-2].removeprefix("v"))


def _find_latest_version(folder: Folder) -> int:
    """Use exponential search to avoid listing thousands of manifests. Versions are contiguous."""
    version, step = 0, 1
    while step:
        if folder.exists(_manifest_name(version + step)):
            version, step = version + step, step * 2
        else:
            step //= 2
    return version
