"""Layered warehouse of versioned Parquet tables with atomic overwrites.

Spark's overwrite mode deletes a table before writing the new data, so an interrupted job leaves it
corrupted, and a job cannot overwrite a table it reads from. Here every write goes to a new directory
and is then committed by publishing a small numbered manifest file::

    <root>/<layer>/<table>/data-<id>/part-*.parquet
    <root>/<layer>/<table>/versions/0000000002.json

Readers use the latest manifest, so unreferenced directories are never read. This module never deletes
versions; :meth:`Warehouse.unused_folders` lists the directories that a retention job can remove.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable
from contextlib import AbstractContextManager
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from shopstrata.sources.catalog import Catalog
from shopstrata.sources.files import FileStore
from shopstrata.sources.scratch import scratch_folder

LAYERS = ("raw", "staging", "mart", "quarantine")

# Partition value for rows without a month.
NO_MONTH = "none"
# Name of the partition that holds the rows from the latest full-table write.
WHOLE_TABLE = "all"
_MONTH_FOLDER = "stored_month"


class MissingTableError(LookupError):
    """Raised when reading a table that has never been published."""


@dataclass(frozen=True)
class TableVersion:
    """A published table snapshot. ``label`` is free-form text describing its source data."""

    number: int
    schema: dict
    folders: dict[str, str]
    label: str | None


class Warehouse:
    """Tables named ``layer.table`` under one root directory. Each table supports one writer at a time."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self._files = FileStore(spark, root)
        self.root = self._files.qualified(root)
        self._catalog = Catalog(spark, self.root)
        for layer in LAYERS:
            self._files.make_folder(f"{self.root}/{layer}")

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> Warehouse:
        """Open the warehouse at ``root``, or create one in the shared scratch directory if no root is given."""
        return cls(spark, root or scratch_folder(spark, "warehouse"))

    @classmethod
    def find(cls, spark: SparkSession, root: str) -> Warehouse | None:
        """Return the warehouse at ``root``, or None if it does not exist. Nothing is created."""
        file_store = FileStore(spark, root)
        return (
            cls(spark, root)
            if all(file_store.exists(f"{root}/{layer}") for layer in LAYERS)
            else None
        )

    def location(self, table: str) -> str:
        """Return the directory containing all data and metadata for ``table``."""
        layer, _, name = table.partition(".")
        if layer not in LAYERS or not name.isidentifier():
            raise ValueError(
                f"expected <layer>.<table> with a layer from {LAYERS}, got {table!r}"
            )
        return f"{self.root}/{layer}/{name}"

    def tables(self) -> list[str]:
        """List all published tables."""
        candidates = [
            f"{layer}.{name}"
            for layer in LAYERS
            for name in self._files.names_in(f"{self.root}/{layer}")
        ]
        return [table for table in candidates if self.version(table)]

    def version(
        self, table: str, version_number: int | None = None
    ) -> TableVersion | None:
        """Return the requested version. Defaults to the latest, or None if the table was never published."""
        version_number = version_number or self._latest_number(table)
        if not version_number:
            return None
        return TableVersion(
            **json.loads(self._files.read_text(self._pointer(table, version_number)))
        )

    def read(self, table: str, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the current version of a table, optionally limited to the given named or monthly partitions."""
        version = self.version(table)
        if version is None:
            raise MissingTableError(f"{table} has not been built in {self.root}")
        selected_partitions = (
            version.folders.keys()
            if partitions is None
            else version.folders.keys() & set(partitions)
        )
        paths = [
            f"{self.location(table)}/{version.folders[part]}"
            for part in sorted(selected_partitions)
        ]
        reader = self.spark.read.schema(StructType.fromJson(version.schema))
        return reader.parquet(*paths)

    def register(self, prefix: str = "") -> list[str]:
        """Register layers as databases and tables as views in the session catalog, and return the view names.

        Each subsequent write creates or updates its table's view. ``prefix`` is prepended to the
        database names so that several warehouses can share a catalog.
        """
        for layer in LAYERS:
            self._catalog.add_database(prefix + layer)
        tables = self.tables()
        for table in tables:
            self._show(table, self.version(table))
        return [prefix + table for table in tables]

    def workspace(self, table: str) -> AbstractContextManager[str]:
        """Provide a temporary directory in the table's location to stage files for :meth:`write` (see ``adopt``)."""
        return self._files.temporary_folder(self.location(table))

    def changed_months(self, table: str, since: int) -> set[str]:
        """Return the month partitions that were rewritten, added or removed after version ``since``."""
        previous = self.version(table, since).folders
        current = self.version(table).folders
        return {
            month
            for month in previous.keys() | current.keys()
            if previous.get(month) != current.get(month)
        }

    def unused_folders(self, table: str, keep: int = 2) -> list[str]:
        """List data directories unreferenced by the last ``keep`` versions. Do not call during a write to the table."""
        latest = self._latest_number(table)
        retained_versions = [
            self.version(table, number)
            for number in range(latest, 0, -1)[: max(keep, 1)]
        ]
        referenced = {
            folder.partition("/")[0]
            for version in retained_versions
            for folder in version.folders.values()
        }
        names = self._files.names_in(self.location(table))
        return [
            f"{self.location(table)}/{name}"
            for name in names
            if name.startswith("data-") and name not in referenced
        ]

    def declare(self, table: str, schema: StructType) -> None:
        """Create an empty ``table`` if it does not exist."""
        if self.version(table) is None:
            self._publish(table, schema, {}, None)

    def write(
        self,
        table: str,
        rows: DataFrame,
        label: str | None = None,
        audit: Callable[[DataFrame], None] | None = None,
        part: str | None = None,
        adopt: Iterable[str] = (),
    ) -> DataFrame:
        """Overwrite the table, or add or overwrite the partition named ``part``, and return the written rows.

        ``audit`` validates the written rows before they are published and can abort the commit by raising.
        ``adopt`` lists additional Parquet files to move into the table from a :meth:`workspace`.
        """
        folder = _generate_folder_name()
        output_dir = f"{self.location(table)}/{folder}"
        rows.write.parquet(output_dir)
        for path in adopt:
            self._files.rename(path, f"{output_dir}/{path.rpartition('/')[2]}")
        written_df = self.spark.read.schema(rows.schema).parquet(output_dir)
        if audit:
            audit(written_df)
        current_version = self.version(table) if part else None
        existing_folders = current_version.folders if current_version else {}
        self._publish(
            table, rows.schema, existing_folders | {part or WHOLE_TABLE: folder}, label
        )
        return written_df

    def write_months(
        self,
        table: str,
        rows: DataFrame,
        month_column: str,
        replacing: Iterable[str] | None = None,
        label: str | None = None,
        regroup: bool = True,
    ) -> None:
        """Write rows partitioned by ``month_column``, which contains ``yyyy-MM`` or :data:`NO_MONTH`.

        With ``replacing``, only those partitions are overwritten, and any that receive no rows are dropped;
        files in other partitions are left untouched. Without it the whole table is overwritten.
        Set ``regroup=False`` to skip rebalancing rows that are still partitioned as read from monthly files.
        """
        folder = _generate_folder_name()
        output_dir = f"{self.location(table)}/{folder}"
        # Rebalancing coalesces small months into few files and splits a skewed month across many tasks.
        output_df = rows.hint("rebalance", month_column) if regroup else rows
        output_df.withColumn(_MONTH_FOLDER, col(month_column)).write.partitionBy(
            _MONTH_FOLDER
        ).parquet(output_dir)

        folders = {}
        if replacing is not None and (current_version := self.version(table)):
            replaced_months = set(replacing)
            folders = {
                part: path
                for part, path in current_version.folders.items()
                if part not in replaced_months
            }
        for name in self._files.names_in(output_dir):
            if name.startswith(f"{_MONTH_FOLDER}="):
                folders[name.partition("=")[2]] = f"{folder}/{name}"
        self._publish(table, rows.schema, folders, label)

    def stream_target(self, table: str, schema: StructType) -> str:
        """Publish ``table`` as a directory that a streaming file sink appends to, and return its path."""
        folder = "appended"
        self._files.make_folder(f"{self.location(table)}/{folder}")
        if self.version(table) is None:
            self._publish(table, schema, {WHOLE_TABLE: folder}, None)
        return f"{self.location(table)}/{folder}"

    def _pointer(self, table: str, version_number: int) -> str:
        return f"{self.location(table)}/versions/{version_number:010d}.json"

    def _latest_number(self, table: str) -> int:
        """Binary search the contiguous version numbers for the latest, to avoid listing a stream's long history."""

        def is_unpublished(version_number: int) -> bool:
            return not self._files.exists(self._pointer(table, version_number))

        upper_bound = 1
        while not is_unpublished(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_unpublished
            )
            - 1
        )

    def _publish(
        self, table: str, schema: StructType, folders: dict[str, str], label: str | None
    ) -> None:
        version = TableVersion(
            self._latest_number(table) + 1, schema.jsonValue(), folders, label
        )
        self._files.publish(
            self._pointer(table, version.number), json.dumps(asdict(version)).encode()
        )
        self._show(table, version)

    def _show(self, table: str, version: TableVersion) -> None:
        (layer, name), location = table.split("."), self.location(table)
        for database in self._catalog.databases(layer):
            non_empty_folders = [
                path
                for path in version.folders.values()
                if self._files.has_entry(f"{location}/{path}", "part-")
            ]
            self._catalog.show(
                database,
                name,
                StructType.fromJson(version.schema),
                location,
                non_empty_folders,
            )


def _generate_folder_name() -> str:
    return f"data-{uuid.uuid4().hex}"
