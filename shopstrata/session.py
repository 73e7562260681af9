"""SparkSession setup and concurrent execution of independent Spark jobs."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Static settings that can only be applied at session startup.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Split skewed join partitions even when their rows compress well or splitting adds a downstream shuffle.
SKEW_SETTINGS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

_LOCAL_PARTITION_BYTES = 8 * 1024**2
_MAX_HASH_JOIN_BYTES = 64 * 1024**2
# A task may hold a few partitions as hash tables at once, each several times its compressed size.
_HASH_JOIN_MEMORY_FACTOR = 32

MAX_CONCURRENT_JOBS = 12


def build_session(
    app_name: str = "shopstrata",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, it is taken from ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    tune_session(spark)
    return spark


def tune_session(spark: SparkSession) -> None:
    """Apply planner defaults tuned for these jobs without overriding explicitly configured values.

    These affect performance only: results are independent of planner settings, time zone and ANSI mode.
    """
    set_defaults(
        spark, SKEW_SETTINGS | (_local_settings(spark) if is_local(spark) else {})
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in a single JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def _local_settings(spark: SparkSession) -> dict[str, str]:
    """Return local-mode settings: smaller partitions, and shuffled hash joins when AQE finds one side fits in memory.

    Clusters keep sort-merge joins: a hash table cannot spill, and at that scale even a small compressed
    partition may contain many millions of duplicate rows.
    """
    amount, unit = re.match(
        r"\s*(\d+)([kmgt]?)", spark.conf.get("spark.driver.memory", "1g").lower()
    ).groups()
    task_memory = (
        int(amount)
        * 1024 ** "bkmgt".index(unit or "m")
        // spark.sparkContext.defaultParallelism
    )
    hash_join_bytes = min(_MAX_HASH_JOIN_BYTES, task_memory // _HASH_JOIN_MEMORY_FACTOR)
    partition_bytes = min(_LOCAL_PARTITION_BYTES, hash_join_bytes)
    return {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(
            partition_bytes
        ),
        "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": str(hash_join_bytes),
    }


def set_defaults(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    """Apply the ``settings`` not already set on the session and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job`` for each item in a thread pool, so that small tables do not queue behind large ones.

    Results are returned in input order. Jobs inherit the caller's job group, scheduler pool and
    scratch directory. Exceptions are raised only after all jobs have finished.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
    return [future.result() for future in futures]
