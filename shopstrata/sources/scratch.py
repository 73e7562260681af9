"""Materialize intermediate results in the cluster's shared checkpoint directory so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from shopstrata.session import is_local
from shopstrata.sources.files import FileStore

# At a few hundred bytes per row, this limits a broadcast to roughly 100 MB in memory.
MAX_BROADCAST_ROWS = 400_000

_step_folder: ContextVar[str | None] = ContextVar("step_folder", default=None)


def scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shopstrata-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path for a new scratch directory."""
    return f"{_step_folder.get() or application_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def application_folder(spark: SparkSession) -> str:
    """Return the scratch directory of the current Spark application."""
    return f"{scratch_root(spark)}/shopstrata/{spark.sparkContext.applicationId}"


@contextmanager
def temporary_scratch(spark: SparkSession, parent: str | None = None) -> Iterator[None]:
    """Redirect data materialized by this thread to a temporary directory that is deleted on exit.

    Use it for steps that end by writing a table. To move files into that table, pass its location as ``parent``.
    """
    parent = parent or application_folder(spark)
    with FileStore(spark, parent).temporary_folder(parent) as folder:
        token = _step_folder.set(folder)
        try:
            yield
        finally:
            _step_folder.reset(token)


def materialize(
    rows: DataFrame,
    purpose: str,
    options: dict[str, str] | None = None,
    partition_by: str | None = None,
) -> DataFrame:
    """Write ``rows`` to Parquet, optionally partitioned by ``partition_by``, and read them back.

    This truncates the lineage, makes non-deterministic values stable, and gives Spark accurate
    size statistics for deciding whether to broadcast the table in later joins.
    """
    return _write_and_read_back(
        rows, scratch_folder(rows.sparkSession, purpose), options, partition_by
    )


def materialize_step(
    spark: SparkSession, purpose: str, step: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``step`` and delete any intermediate data it materialized."""
    folder = scratch_folder(spark, purpose)
    with temporary_scratch(spark):
        return _write_and_read_back(step(), folder)


def _write_and_read_back(
    rows: DataFrame,
    folder: str,
    options: dict[str, str] | None = None,
    partition_by: str | None = None,
) -> DataFrame:
    rows.write.options(**(options or {})).parquet(folder, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialize_with_metric(
    rows: DataFrame, purpose: str, metric: Column, partition_by: str | None = None
) -> tuple[DataFrame, Any]:
    """Return the result of :func:`materialize` and the aggregate ``metric`` observed during the write."""
    observation = Observation()
    written_df = materialize(
        rows.observe(observation, metric.alias("measure")),
        purpose,
        partition_by=partition_by,
    )
    return written_df, observation.get["measure"]


def materialize_for_join(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize a narrow DataFrame for a join, adding a broadcast hint if its row count is small enough."""
    return broadcast_if_small(*materialize_with_metric(rows, purpose, F.count("*")))


def broadcast_if_small(rows: DataFrame, count: int) -> DataFrame:
    """Broadcast a narrow DataFrame if its row ``count`` is within the limit; otherwise leave it to a shuffle join."""
    return broadcast(rows) if count <= MAX_BROADCAST_ROWS else rows
