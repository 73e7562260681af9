"""Append-only streaming tables whose write cost scales with batch size rather than table size."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from shopstrata.sources.warehouse import Warehouse

MAX_PARTS = 64


@dataclass(frozen=True)
class Journal:
    """A merge-on-read table that stores one part per micro-batch and merges all rows with ``fold``.

    ``fold`` must give the same result when some rows are pre-merged or duplicated. Once the table
    reaches ``max_parts`` parts, they are compacted into one.
    """

    table: str
    fold: Callable[[DataFrame], DataFrame] = lambda df: df.distinct()
    max_parts: int = MAX_PARTS

    def declare(self, warehouse: Warehouse, df: DataFrame) -> None:
        """Create the table with the schema of ``fold(df)`` if it does not exist."""
        warehouse.declare(self.table, self.fold(df).schema)

    def add(self, warehouse: Warehouse, df: DataFrame, batch_id: int) -> DataFrame:
        """Write and return the merged rows of a micro-batch. A replayed batch overwrites its own part."""
        part = f"batch-{batch_id}"
        existing_parts = warehouse.version(self.table).folders
        if part not in existing_parts and len(existing_parts) >= self.max_parts:
            warehouse.write(self.table, self.read(warehouse))
        return warehouse.write(self.table, self.fold(df), part=part)

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Return the current contents of the table, merged across all parts."""
        return self.fold(warehouse.read(self.table))
