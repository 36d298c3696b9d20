"""Atomic multi-table commits for Parquet tables.

Spark cannot overwrite a table that it is reading, and its overwrite deletes before it writes. So
every write goes to a new folder, and a small manifest, written last, lists the folders that
make up each table::

    <location>/stg_posts/00000002-1f0c.../part-*.parquet
    <location>/_commits/00000002.json

Readers use the latest manifest. A job that fails before writing its manifest leaves no visible
changes, and files are never overwritten or deleted. A store supports one writer at a time.

Columns prefixed with an underscore hold internal metadata and are hidden from readers.
"""

from __future__ import annotations

import json
import re
from collections.abc import Collection, Iterator, Mapping
from dataclasses import asdict, dataclass
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from feedmart.operators.frames import empty_dataframe
from feedmart.session import run_concurrently
from feedmart.sources.folders import Folder
from feedmart.sources.scratch import Scratch

_WRITE_NAME_PATTERN = re.compile(r"\d{8}-[0-9a-f]{32}")
# When appends push a table above this many folders, the smaller half of them is compacted.
_MAX_FOLDERS = 32


class StoreStateError(ValueError):
    """The store's existing state would cause a job to produce incorrect results."""


@dataclass(frozen=True)
class _TableMetadata:
    """A table's data folders with their row counts, and its schema as JSON."""

    folders: dict[str, int]
    schema: dict[str, Any]

    @property
    def rows(self) -> int:
        return sum(self.folders.values())

    def read(self, root: Folder, bookkeeping: bool = False) -> DataFrame:
        fields = StructType.fromJson(self.schema)
        visible_fields = [
            field for field in fields if bookkeeping or not field.name.startswith("_")
        ]
        reader = root.spark.read.schema(StructType(visible_fields))
        return reader.parquet(*(root / folder for folder in self.folders))


class Snapshot(Mapping[str, DataFrame]):
    """The tables of one commit, keyed by name, with the commit metadata in ``notes``."""

    def __init__(
        self,
        root: Folder,
        version: int,
        tables: dict[str, _TableMetadata],
        notes: dict[str, Any],
    ):
        self._root = root
        self._tables = tables
        self.version = version
        self.notes = notes

    def __getitem__(self, name: str) -> DataFrame:
        return self._tables[name].read(self._root)

    def __contains__(self, name: object) -> bool:
        return name in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def __len__(self) -> int:
        return len(self._tables)

    def with_bookkeeping(self, name: str) -> DataFrame:
        """Read the table, including its internal metadata columns."""
        return self._tables[name].read(self._root, bookkeeping=True)

    def written_in(self, name: str) -> int:
        """Return the version that last wrote to the table, or 0 if the table does not exist."""
        folders = self._tables[name].folders if name in self else ()
        return max(
            (int(folder.rpartition("/")[2][:8]) for folder in folders), default=0
        )

    def row_count(self, name: str) -> int:
        """Return the table's row count, as recorded at write time."""
        return self._tables[name].rows

    def folders(self, name: str) -> list[str]:
        """Return the table's Parquet folder paths, for external tools and retention jobs."""
        return [self._root / folder for folder in self._tables[name].folders]


class TableStore:
    """A versioned store of committed tables at one location.

    If no location is given, a temporary store is created in the shared folder. It lasts until the
    application ends.
    """

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = spark
        self._root = (
            Scratch(spark, "tables") if location is None else Folder(spark, location)
        )
        self._commits = Folder(spark, self._root / "_commits")
        self.location = self._root.location

    def latest(self) -> Snapshot:
        """Return the latest snapshot, or an empty one at version 0 if there are no commits."""
        manifest_name = self._commits.last_name(suffix=".json")
        if manifest_name is None:
            return Snapshot(self._root, 0, {}, {})
        manifest = json.loads(self._commits.read_text(manifest_name))
        tables = {
            name: _TableMetadata(**table) for name, table in manifest["tables"].items()
        }
        return Snapshot(self._root, manifest["version"], tables, manifest["notes"])

    def begin(self) -> Transaction:
        """Start a transaction based on the latest snapshot."""
        return Transaction(self._root, self._commits, self.latest())

    def publish(self, tables: Mapping[str, DataFrame], **notes: Any) -> Snapshot:
        """Replace the given tables in one commit, leaving other tables unchanged."""
        transaction = self.begin()
        run_concurrently(
            self.spark, lambda name: transaction.replace(name, tables[name]), tables
        )
        return transaction.commit(**notes)

    def publish_one(self, name: str, rows: DataFrame) -> DataFrame:
        """Replace one table and return its committed contents."""
        return self.publish({name: rows})[name]

    def unused_folders(self) -> list[str]:
        """List the folders of superseded or abandoned writes, for a retention job to delete.

        Folders of a transaction that may still be in progress are excluded. All manifests except
        the latest can also be deleted.
        """
        snapshot = self.latest()
        referenced_folders = {
            folder for name in snapshot for folder in snapshot.folders(name)
        }
        table_folders = [Folder(self.spark, self._root / name) for name in snapshot]
        return [
            table_folder / write_name
            for table_folder in table_folders
            for write_name in table_folder.names()
            if _WRITE_NAME_PATTERN.fullmatch(write_name)
            and int(write_name.split("-")[0]) <= snapshot.version
            and table_folder / write_name not in referenced_folders
        ]


class Transaction:
    """A set of table writes that are not visible to readers until :meth:`commit`.

    Different tables may be written from different threads. The ``notes`` metadata is inherited
    from the previous commit and committed along with the tables.
    """

    def __init__(self, root: Folder, commits: Folder, base: Snapshot):
        self._root = root
        self._commits = commits
        self._tables = dict(base._tables)
        self.spark = root.spark
        self.base = base
        self.version = base.version + 1
        self.notes = dict(base.notes)

    def __getitem__(self, name: str) -> DataFrame:
        """Read the table, including uncommitted writes."""
        return self._tables[name].read(self._root)

    def __contains__(self, name: object) -> bool:
        return name in self._tables

    def with_bookkeeping(self, name: str) -> DataFrame:
        """Read the table, including uncommitted writes and internal metadata columns."""
        return self._tables[name].read(self._root, bookkeeping=True)

    def row_count(self, name: str) -> int:
        """Return the table's row count, including uncommitted writes."""
        return self._tables[name].rows

    def folders(self, name: str) -> list[str]:
        """Return the table's Parquet folder paths, including uncommitted writes."""
        return [self._root / folder for folder in self._tables[name].folders]

    def rows_in(self, name: str, folders: Collection[str]) -> DataFrame:
        """Read a subset of the table's :meth:`folders`, including internal metadata columns."""
        schema = StructType.fromJson(self._tables[name].schema)
        if not folders:
            return empty_dataframe(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*sorted(folders))

    def replace(self, name: str, rows: DataFrame, **options: str) -> int:
        """Replace the table with ``rows``, using writer ``options``. Return the row count."""
        self._tables[name] = self._write(name, rows, options)
        return self._tables[name].rows

    def append(self, name: str, rows: DataFrame, **options: str) -> int:
        """Append ``rows`` without rewriting the table. Return the number of rows appended."""
        if name not in self._tables:
            return self.replace(name, rows, **options)
        existing = self._tables[name]
        expected_schema = StructType.fromJson(existing.schema).simpleString()
        if rows.schema.simpleString() != expected_schema:
            raise ValueError(
                f"{name} holds {expected_schema}, not {rows.schema.simpleString()}"
            )
        appended = self._write(name, rows, options)
        folders = existing.folders | (appended.folders if appended.rows else {})
        if len(folders) > _MAX_FOLDERS:
            smallest = sorted(folders, key=folders.get)[: _MAX_FOLDERS // 2]
            to_compact = _TableMetadata(
                {folder: folders.pop(folder) for folder in smallest}, existing.schema
            )
            folders |= self._write(
                name, to_compact.read(self._root, bookkeeping=True), options
            ).folders
        self._tables[name] = _TableMetadata(folders, existing.schema)
        return appended.rows

    def include(self, name: str, other: Transaction) -> None:
        """Add a table's rows from another transaction on this store by referencing its files."""
        current = self._tables.get(name, other._tables[name])
        self._tables[name] = _TableMetadata(
            other._tables[name].folders | current.folders, current.schema
        )

    def commit(self, **notes: Any) -> Snapshot:
        """Commit all writes atomically, merging ``notes`` into the commit metadata.

        Raises ``FileExistsError`` if another writer has committed since this transaction began.
        """
        notes = self.notes | notes
        tables = {name: asdict(table) for name, table in self._tables.items()}
        manifest = json.dumps(
            {"version": self.version, "notes": notes, "tables": tables}
        )
        self._commits.publish_text(f"{self.version:08d}.json", manifest)
        return Snapshot(self._root, self.version, dict(self._tables), notes)

    def _write(
        self, name: str, rows: DataFrame, options: dict[str, str]
    ) -> _TableMetadata:
        folder = f"{name}/{self.version:08d}-{uuid4().hex}"
        observation = Observation()
        observed_df = rows.observe(observation, count("*").alias("rows"))
        observed_df.write.options(**options).parquet(self._root / folder)
        return _TableMetadata(
            {folder: observation.get["rows"]}, rows.schema.jsonValue()
        )
