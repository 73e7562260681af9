"""Shared helpers for the operators' Python tasks."""

from __future__ import annotations

import math
from collections.abc import Callable
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from shopstrata.operators.tasks import MAX_TASKS, distribute_package


def to_utf8_bytes(text: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def task_count(spark: SparkSession, total_work: float, work_per_task: float) -> int:
    """Return a task count that uses every core and, where possible, limits each task to ``work_per_task``."""
    return max(
        spark.sparkContext.defaultParallelism,
        min(math.ceil(total_work / work_per_task), MAX_TASKS),
    )


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Spark URI to an Arrow file system and path that a task can open."""
    scheme, _, rest = uri.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )


def is_arrow_accessible(uri: str) -> bool:
    """Check whether Arrow can find ``uri``. Arrow lacks some Hadoop file systems, and their config and credentials."""
    try:
        fs, path = resolve_filesystem(uri)
        return fs.get_file_info(path).type != FileType.NotFound
    except (pa.ArrowException, OSError):
        return False


def map_values(func: Callable, result_type: str, *columns: Column | str) -> Column:
    """Apply ``func`` to each row's values of ``columns`` using an Arrow UDF."""
    distribute_package(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def apply(*arrays: pa.Array) -> pa.Array:
        values = [(scalar.as_py() for scalar in array) for array in arrays]
        return pa.array(list(map(func, *values)), arrow_type)

    return arrow_udf(apply, result_type)(*columns)
