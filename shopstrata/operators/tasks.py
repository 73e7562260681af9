"""Helpers for running this library's Python functions on executors over Arrow batches."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from shopstrata.sources.files import FileStore
from shopstrata.sources.scratch import application_folder

# Buffered rows are flushed to Spark when their estimated size reaches this threshold.
BATCH_BYTES = 4 * 1024**2
_ROW_OVERHEAD_BYTES = 256
# Above this task count, shuffle overhead outweighs the benefit of smaller tasks.
MAX_TASKS = 50_000

_PACKAGE_DIR = Path(__file__).parents[1]
_ARCHIVE_NAME = "shopstrata-tasks.zip"
_distribution_lock = threading.Lock()


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to executors once per application, so they can import it without installing it."""
    context = spark.sparkContext
    with _distribution_lock:
        # If the package is not a directory, it was already distributed through --py-files.
        if not _PACKAGE_DIR.is_dir() or any(
            name.endswith(_ARCHIVE_NAME) for name in context.listFiles
        ):
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    module.relative_to(_PACKAGE_DIR.parent).as_posix(),
                    module.read_bytes(),
                )
        app_dir = application_folder(spark)
        store = FileStore(spark, app_dir)
        store.publish(f"{app_dir}/{_ARCHIVE_NAME}", zip_buffer.getvalue())
        context.addPyFile(store.qualified(f"{app_dir}/{_ARCHIVE_NAME}"))


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Distribute this package to executors and apply ``func`` with ``mapInArrow``."""
    distribute_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Stream each partition through ``func``, which takes rows as dicts and yields tuples matching the DDL ``schema``."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for row in func(row for batch in batches for row in batch.to_pylist()):
            buffer.append(row)
            buffered_bytes += _ROW_OVERHEAD_BYTES + sum(
                len(value) for value in row if isinstance(value, (str, bytes))
            )
            if buffered_bytes >= BATCH_BYTES:
                yield pa.record_batch(list(zip(*buffer)), schema=arrow_schema)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.record_batch(list(zip(*buffer)), schema=arrow_schema)

    return map_batches(df, process_partition, schema)


def map_groups(
    df: DataFrame,
    group_id_column: str,
    num_groups: int,
    func: Callable,
    schema: str | DataType,
) -> DataFrame:
    """Apply ``func`` to each group's Arrow table. Groups have 0-based IDs and are distributed evenly across partitions."""
    distribute_package(df.sparkSession)
    grouped = df.repartitionById(min(num_groups, MAX_TASKS), group_id_column).groupBy(
        group_id_column
    )
    return grouped.applyInArrow(
        lambda table: func(table.drop_columns(group_id_column)), schema
    )
