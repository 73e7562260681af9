"""Many-to-one joins that handle duplicate rows and hot keys.

Loads are append-only, so any row can be duplicated, and a plain join multiplies the duplicates on both
sides. These joins deduplicate the dimension first to prevent that fan-out. Where the multiplicity
is needed, it is carried in a weight column instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from shopstrata.operators.skew import (
    MAX_GROUP_ROWS,
    MAX_NAMED_GROUPS,
    find_hot_keys,
    is_in_null_safe,
    will_be_broadcast,
)

COPIES = "copies"


def row_weight(df: DataFrame) -> Column:
    """Return the number of identical rows each row represents: ``copies`` if present, otherwise 1."""
    return col(COPIES) if COPIES in df.columns else lit(1)


def lookup(
    facts: DataFrame, dimension: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``facts`` to the deduplicated ``dimension`` on ``key``."""
    return facts.join(
        _deduplicate_for_skew_join(dimension, key).drop("_matches"), key, how
    )


def weighted_join(facts: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Inner join on ``key``, recording in ``copies`` how many rows a plain join would have produced."""
    return _join_and_multiply_weights(
        facts, _deduplicate_for_skew_join(dimension, key), key
    )


def weighted_table_join(
    facts: DataFrame, dimension: DataFrame, key: str, max_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Join two stored tables like :func:`weighted_join`, shuffling a large dimension once instead of twice.

    The join reuses the deduplication shuffle, which prevents splitting skewed partitions. The keys of
    both tables are therefore sampled first, and hot keys go through :func:`weighted_join` instead.
    """
    if will_be_broadcast(dimension):
        return weighted_join(facts, dimension, key)
    hot_keys = find_hot_keys(
        facts.select(key).union(dimension.select(key)).dropna(), key, max_rows
    )
    if len(hot_keys) > MAX_NAMED_GROUPS:
        return weighted_join(facts, dimension, key)
    if not hot_keys:
        return _join_and_multiply_weights(
            facts, _deduplicate_with_counts(dimension.repartition(key)), key
        )
    is_hot = is_in_null_safe(key, hot_keys)
    non_skewed_df = _join_and_multiply_weights(
        facts.filter(~is_hot),
        _deduplicate_with_counts(dimension.filter(~is_hot).repartition(key)),
        key,
    )
    return non_skewed_df.unionByName(
        weighted_join(facts.filter(is_hot), dimension.filter(is_hot), key)
    )


def _join_and_multiply_weights(
    facts: DataFrame, deduped_dimension: DataFrame, key: str
) -> DataFrame:
    return (
        facts.join(deduped_dimension, key)
        .withColumn(COPIES, row_weight(facts) * col("_matches"))
        .drop("_matches")
    )


def _deduplicate_with_counts(dimension: DataFrame) -> DataFrame:
    """Deduplicate the dimension, storing each distinct row's weighted count in ``_matches``."""
    grouped = dimension.groupBy(*[name for name in dimension.columns if name != COPIES])
    return grouped.agg(F.sum(row_weight(dimension)).alias("_matches"))


def _deduplicate_for_skew_join(dimension: DataFrame, key: str) -> DataFrame:
    """Deduplicate with counts, keeping the downstream join eligible for skew join optimisation.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle.
    Spark would skip that shuffle if it knew the rows were already partitioned by the join key, so the
    key is wrapped in an always-true condition.
    """
    return _deduplicate_with_counts(dimension).withColumn(
        key, when(col("_matches") > 0, col(key))
    )
