"""Read the input tables in a data directory using their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstrata.sources import schemas
from shopstrata.sources.files import MAX_FILE_AGE
from shopstrata.sources.schemas import TableSpec
from shopstrata.sources.warehouse import Warehouse

# Approximate micro-batch size limit when a stream processes its backlog.
MAX_BATCH_BYTES = 32 * 1024**3


def table_name(spec: TableSpec) -> str:
    """Return the table's name in a data directory. Exports are prefixed with ``raw_``."""
    return f"raw_{spec.name}" if spec in schemas.EXPORTS else spec.name


def raw_table(spec: TableSpec) -> str:
    """Return the input's table name in the warehouse's raw layer."""
    return f"raw.{spec.name}"


def _table_property(spec: TableSpec) -> property:
    return property(lambda tables: tables.read(spec))


class Tables:
    """Reader for inputs stored as ``<table>.parquet`` files or directories, or in a warehouse's raw layer."""

    customers = _table_property(schemas.CUSTOMERS)
    orders = _table_property(schemas.ORDERS)
    items = _table_property(schemas.ORDER_ITEMS)
    payments = _table_property(schemas.PAYMENTS)
    products = _table_property(schemas.PRODUCTS)
    sellers = _table_property(schemas.SELLERS)
    geolocation = _table_property(schemas.GEOLOCATION)
    translations = _table_property(schemas.CATEGORY_TRANSLATION)
    reviews = _table_property(schemas.REVIEWS)
    regions = _table_property(schemas.STATE_REGIONS)
    order_updates = _table_property(schemas.ORDER_UPDATES)
    csv_lines = _table_property(schemas.CSV_LINES)

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder)
        self._warehouse = Warehouse.find(spark, self.folder)

    def read(self, spec: TableSpec) -> DataFrame:
        """Read the current table. Inputs not loaded by a build fall back to plain Parquet, even in a warehouse."""
        if self.edition(spec):
            return self._warehouse.read(raw_table(spec)).select(*spec.names)
        return self.spark.read.schema(spec.schema).parquet(
            f"{self.folder}/{table_name(spec)}.parquet"
        )

    def edition(self, spec: TableSpec) -> str | None:
        """Return the current snapshot ID of a loaded input, or None for an unversioned Parquet table."""
        version = self._warehouse and self._warehouse.version(raw_table(spec))
        return (
            version and f"{self._warehouse.location(raw_table(spec))}@{version.number}"
        )

    def derived(self, table: str, spec: TableSpec) -> DataFrame | None:
        """Read the warehouse ``table`` if its label matches the input's current :meth:`edition`, else return None."""
        snapshot_id = self.edition(spec)
        version = snapshot_id and self._warehouse.version(table)
        return (
            self._warehouse.read(table)
            if version and version.label == snapshot_id
            else None
        )

    def stream(
        self, spec: TableSpec, max_batch_bytes: int = MAX_BATCH_BYTES
    ) -> DataFrame:
        """Read the table as a stream of incoming Parquet files."""
        reader = self.spark.readStream.options(
            maxBytesPerTrigger=max_batch_bytes, maxFileAge=MAX_FILE_AGE
        )
        # A file stream requires a directory or a glob pattern, so use braces to turn the path into a glob.
        return reader.schema(spec.schema).parquet(
            f"{self.folder}/{{{table_name(spec)}.parquet}}"
        )
