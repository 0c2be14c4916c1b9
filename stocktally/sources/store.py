"""A versioned store of Parquet tables with atomic multi-table commits.

Overwriting a Parquet folder is not crash-safe, and most jobs update several tables at once. Jobs therefore
only write new folders, then publish a small manifest that lists the folders making up each table.
Readers see all of a job's changes or none, and published data is never modified or deleted.

    <root>/<table>/<part>-<random>/*.parquet
    <root>/_versions/0000000001.json
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stocktally import schemas
from stocktally.sources.filesystem import SharedPath, escape_glob
from stocktally.sources.scratch import COMPRESSION, create_scratch_folder
from stocktally.sources.tables import TableFolder, UnreadableTableError, create_empty_df

_EMPTY_MANIFEST = json.dumps({"version": 0, "tables": {}, "marks": {}})


class CommitConflictError(Exception):
    """A concurrent job modified the same table first. Nothing was published, so the job is safe to retry."""


class WrittenParts(NamedTuple):
    table: str
    schema: StructType
    path_prefix: str


class Store:
    """Versioned tables made of named parts, plus marks: small values that track a job's progress."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(SharedPath(spark, root))
        self.reports = f"{self.root}/reports"
        self._seen = ""

    @classmethod
    def trial(
        cls, spark: SparkSession, folder: str, tables: Iterable[str] = ()
    ) -> Store:
        """Create a scratch store with shallow clones of the given tables, leaving ``folder`` unmodified."""
        store = cls(spark, create_scratch_folder(spark, "store"))
        store.attach(TableFolder(spark, folder), tables)
        return store

    def attach(self, folder: TableFolder, tables: Iterable[str]) -> None:
        """Shallow-clone tables from ``folder``. The clones reference the source files, so do not delete those."""
        with self.commit() as commit:
            for name in tables:
                commit.link(name, str(SharedPath(self.spark, folder.path(name))))

    def create(self, *names: str) -> None:
        """Create the given declared tables if they do not exist."""
        with self.commit() as commit:
            for name in names:
                commit.create(name)

    def has(self, name: str) -> bool:
        return name in self._state()["tables"]

    def parts(self, name: str) -> list[str]:
        return list(self._table(name)["parts"])

    def mark(self, name: str, default=None):
        return self._state()["marks"].get(name, default)

    def read(self, name: str, parts: Iterable[str] | None = None) -> DataFrame:
        """Read the current snapshot of a table or of selected parts. Later commits do not affect the result."""
        table = self._table(name)
        schema = StructType.fromJson(table["schema"])
        paths = self._paths(table, parts)
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_empty_df(self.spark, schema)
        )

    def stored_columns(self, name: str) -> list[str]:
        paths = self._paths(self._table(name))
        return (self.spark.read.parquet(*paths) if paths else self.read(name)).columns

    @contextmanager
    def commit(self) -> Iterator[Commit]:
        """Stage changes and publish them atomically if the block exits without an exception."""
        commit = Commit(self, self._state())
        yield commit
        while any(commit.changes.values()) and not self._publish(commit):
            continue
        for callback in commit.once_published:
            callback()

    def write_parts(self, name: str, df: DataFrame, partition_col: str) -> WrittenParts:
        """Write one part per value of ``partition_col`` in a single pass, for later commits to register."""
        df = (
            schemas.conform_to_schema(df, name, [partition_col])
            if name in schemas.TABLE_SCHEMAS
            else df
        )
        path = f"{name}/parts-{uuid4().hex}"
        df.write.partitionBy(partition_col).parquet(
            f"{self.root}/{path}", compression=COMPRESSION
        )
        return WrittenParts(
            name, df.drop(partition_col).schema, f"{path}/{partition_col}="
        )

    def _publish(self, commit: Commit) -> bool:
        manifest = self._state()
        for section, changes in commit.changes.items():
            for name, value in changes.items():
                if manifest[section].get(name) != commit.base[section].get(name):
                    raise CommitConflictError(
                        f"{name} in {self.root} was changed by another job"
                    )
                manifest[section][name] = value
        manifest["version"] += 1
        return self._version_file(manifest["version"]).publish_text(
            json.dumps(manifest)
        )

    def _state(self) -> dict:
        """Return the latest manifest. Only the first call lists the folder; later calls probe for newer versions."""
        if not self._seen:
            latest_path = SharedPath(
                self.spark, f"{escape_glob(self.root)}/_versions/[0-9]*.json"
            ).last_match()
            self._seen = (
                SharedPath(self.spark, latest_path).read_text()
                if latest_path
                else _EMPTY_MANIFEST
            )
        manifest = json.loads(self._seen)
        while (next_file := self._version_file(manifest["version"] + 1)).exists():
            self._seen = manifest_json = next_file.read_text()
            manifest = json.loads(manifest_json)
        return manifest

    def _version_file(self, version: int) -> SharedPath:
        return SharedPath(self.spark, f"{self.root}/_versions/{version:010d}.json")

    def _table(self, name: str) -> dict:
        table = self._state()["tables"].get(name)
        if table is None:
            raise UnreadableTableError(f"table {name} does not exist in {self.root}")
        return table

    def _paths(self, table: dict, parts: Iterable[str] | None = None) -> list[str]:
        selected = set(table["parts"] if parts is None else parts)
        paths = [
            path
            for part, entry in table["parts"].items()
            if part in selected
            for path in _list_part_folders(entry)
        ]
        return [
            escape_glob(path if ":/" in path else f"{self.root}/{path}")
            for path in paths
        ]


class Commit:
    """The staged changes of one job. Writes that return a DataFrame read it back from the new files."""

    def __init__(self, store: Store, base_manifest: dict):
        self._store = store
        self.base = base_manifest
        self.changes: dict[str, dict] = {"tables": {}, "marks": {}}
        self.once_published: list[Callable[[], object]] = []

    def create(self, name: str) -> None:
        """Create a declared table if it does not exist."""
        if self._table(name) is None:
            self.empty(name)

    def empty(self, name: str) -> None:
        """Create or truncate a table, using its declared schema."""
        self._set(name, StructType.fromDDL(schemas.get_ddl(name)), {})

    def link(self, name: str, path: str) -> None:
        """Point a declared table at external Parquet files."""
        self._set(name, StructType.fromDDL(schemas.get_ddl(name)), {"linked": path})

    def replace(self, name: str, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Overwrite a table with ``df``. Columns in ``keep`` are returned but excluded from the table schema."""
        written_df, path = self._write(name, df, "all", keep)
        self._set(name, written_df.drop(*keep).schema, {"all": path})
        return written_df

    def append(self, name: str, df: DataFrame, part: str | None = None) -> DataFrame:
        """Append rows to a table, creating it if needed. A named part overwrites any existing part of that name."""
        written_df, path = self._write(name, df, part or "added")
        self._add(name, written_df.schema, {part or uuid4().hex: path})
        return written_df

    def replace_parts(
        self, name: str, df: DataFrame, partition_col: str, parts: Iterable[str]
    ) -> None:
        """Overwrite the given parts of a table in a single pass; ``partition_col`` holds each row's part name."""
        written_parts = self._store.write_parts(name, df, partition_col)
        paths = {part: f"{written_parts.path_prefix}{part}" for part in parts}
        for path in paths.values():
            SharedPath(self._store.spark, f"{self._store.root}/{path}").make_folder()
        self._add(name, written_parts.schema, paths)

    def add_numbered(
        self, written_parts: WrittenParts, first: int, last: int, part: str
    ) -> None:
        """Register partitions ``first`` to ``last`` from `Store.write_parts` as one manifest entry named ``part``."""
        self._add(
            written_parts.table,
            written_parts.schema,
            {part: [written_parts.path_prefix, first, last]},
        )

    def drop_parts(self, name: str, parts: Sequence[str]) -> None:
        """Remove parts from a table. Their files are retained for readers of earlier versions."""
        table = self._table(name)
        remaining_parts = {
            part: path for part, path in table["parts"].items() if part not in parts
        }
        self._set(name, StructType.fromJson(table["schema"]), remaining_parts)

    def mark(self, name: str, value) -> None:
        self.changes["marks"][name] = value

    def _write(
        self, name: str, df: DataFrame, prefix: str, keep: Sequence[str] = ()
    ) -> tuple[DataFrame, str]:
        if name in schemas.TABLE_SCHEMAS:
            df = schemas.conform_to_schema(df, name, keep)
        path = f"{name}/{prefix}-{uuid4().hex}"
        folder = f"{self._store.root}/{path}"
        df.write.parquet(folder, compression=COMPRESSION)
        return (
            self._store.spark.read.schema(df.schema).parquet(escape_glob(folder)),
            path,
        )

    def _table(self, name: str) -> dict | None:
        return self.changes["tables"].get(name) or self.base["tables"].get(name)

    def _add(self, name: str, schema: StructType, parts: dict[str, str | list]) -> None:
        table = self._table(name)
        # Allow additive schema evolution: new columns read as null in existing parts.
        if table and not _column_signatures(
            StructType.fromJson(table["schema"])
        ) <= _column_signatures(schema):
            raise ValueError(
                f"rows of type {schema.simpleString()} do not fit table {name}"
            )
        self._set(name, schema, {**(table["parts"] if table else {}), **parts})

    def _set(self, name: str, schema: StructType, parts: dict[str, str | list]) -> None:
        self.changes["tables"][name] = {"schema": schema.jsonValue(), "parts": parts}


def _column_signatures(schema: StructType) -> set[str]:
    return {field.simpleString() for field in schema}


def _list_part_folders(entry: str | list) -> list[str]:
    """Expand a manifest entry into folders: a single path, or a numbered range from `Commit.add_numbered`."""
    if isinstance(entry, str):
        return [entry]
    prefix, first, last = entry
    return [f"{prefix}{number}" for number in range(first, last + 1)]
