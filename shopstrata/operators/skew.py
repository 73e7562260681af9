"""Data skew handling: isolate hot keys so the remaining groups can use a simpler, faster plan.

Key sampling only selects the plan for each group: every row is processed, and all plans produce the
same result. The input is read again after sampling, so materialize expensive inputs first.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    isnull,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from shopstrata.sources.scratch import MAX_BROADCAST_ROWS, materialize_with_metric

# Approximate limit on the rows of one group processed by a single task.
MAX_GROUP_ROWS = 100_000
# Maximum number of hot keys tracked individually. Any other key has under 1% of the rows.
MAX_NAMED_GROUPS = 100
# A hot key is spread over at most this many tasks.
NUM_SALT_BUCKETS = 1024
# Expected sample count for a group at the threshold. A group twice that size is missed once in 10**14.
_SAMPLES_AT_THRESHOLD = 100

Transform = Callable[[DataFrame], DataFrame]


def find_hot_keys(df: DataFrame, key: str, max_rows: int = MAX_GROUP_ROWS) -> list:
    """Return up to ``MAX_NAMED_GROUPS + 1`` keys with an estimated ``max_rows`` rows or more, largest first."""
    fraction = min(1.0, _SAMPLES_AT_THRESHOLD / max_rows)
    sample_counts = (
        df.select(col(key).alias("key")).sample(fraction, seed=0).groupBy("key").count()
    )
    hot_key_counts = sample_counts.filter(col("count") >= fraction * max_rows)
    return [
        row["key"]
        for row in hot_key_counts.orderBy(desc("count")).take(MAX_NAMED_GROUPS + 1)
    ]


def is_in_null_safe(key: str, values: list) -> Column:
    """Return whether ``key`` is in ``values``, using null-safe equality."""
    return when(isnull(key), None in values).otherwise(
        col(key).isin([v for v in values if v is not None])
    )


def salt_column(key: str, hot_keys: list) -> Column:
    """Return a salt for ``hot_keys`` and 0 for other keys. It uses the partition ID, so it is stable across task retries."""
    return (
        when(
            is_in_null_safe(key, hot_keys), spark_partition_id() % NUM_SALT_BUCKETS
        ).otherwise(0)
        if hot_keys
        else lit(0)
    )


def transform_by_group_size(
    df: DataFrame,
    key: str,
    ordinary: Transform,
    huge: Transform,
    max_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Apply ``huge`` to groups with an estimated ``max_rows`` rows or more, and ``ordinary`` to the rest.

    If there are more than ``MAX_NAMED_GROUPS`` hot keys, ``huge`` is applied to all groups.
    """
    hot_keys = find_hot_keys(df, key, max_rows)
    if not hot_keys:
        return ordinary(df)
    if len(hot_keys) > MAX_NAMED_GROUPS:
        return huge(df)
    is_hot_key = is_in_null_safe(key, hot_keys)
    return ordinary(df.filter(~is_hot_key)).unionByName(huge(df.filter(is_hot_key)))


def will_be_broadcast(df: DataFrame) -> bool:
    """Return whether Spark estimates ``df`` to be small enough to broadcast, which avoids join key skew."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return estimated_bytes <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def salted_join(
    facts: DataFrame, dimension: DataFrame, key: str, how: str, hot_keys: list
) -> DataFrame:
    """Run an inner or left join, salting fact rows with ``hot_keys`` and replicating their dimension rows per salt."""
    if not hot_keys:
        return facts.join(dimension, key, how)
    salts = sequence(
        lit(0), when(is_in_null_safe(key, hot_keys), NUM_SALT_BUCKETS - 1).otherwise(0)
    )
    salted = facts.withColumn("_salt", salt_column(key, hot_keys))
    replicated = dimension.withColumn("_salt", explode(salts))
    return salted.join(replicated, [key, "_salt"], how).drop("_salt")


def adaptive_join(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str = "inner",
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    max_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Join facts to a narrow dimension table, broadcasting it if its row count allows and salting hot keys otherwise."""
    materialized, row_count = materialize_with_metric(dimension, "records", count("*"))
    if row_count <= max_broadcast_rows:
        return facts.join(broadcast(materialized), key, how)
    return salted_join(
        facts, materialized, key, how, find_hot_keys(facts, key, max_rows)
    )
