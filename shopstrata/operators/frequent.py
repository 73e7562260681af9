"""Heavy-hitter detection and frequent itemset mining."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    inline,
    lit,
    size,
    sort_array,
    spark_partition_id,
    when,
)

from shopstrata.sources.scratch import materialize_with_metric

# Per-task sketches are first merged into this many shards, so that no single task has to merge them all.
_MERGE_SHARDS = 256
# The count error of a frequent-items sketch with m slots is at most 3.5 / m of the total row count.
_SKETCH_ERROR_FACTOR = 3.5


def find_heavy_hitters(
    df: DataFrame, group_col: str, value_col: str, share: float, tolerance: float
) -> DataFrame:
    """Find values that make up at least ``share`` of their group's non-null values, in one pass and fixed memory.

    Every such value is reported, and none below ``share - tolerance``. Returns ``group_col``, ``value_col``,
    the group's exact ``total`` and a count ``estimate`` with an error of at most ``total * tolerance / 2``.
    """
    sketch_size = math.ceil(_SKETCH_ERROR_FACTOR / (tolerance / 2))
    top_k = math.ceil(1 / (share - tolerance))
    non_null_df = df.filter(col(value_col).isNotNull()).withColumn(
        "_shard", spark_partition_id() % _MERGE_SHARDS
    )
    shard_sketches = non_null_df.groupBy(group_col, "_shard").agg(
        call_function(
            "approx_top_k_accumulate", col(value_col), lit(sketch_size)
        ).alias("sketch"),
        count("*").alias("total"),
    )
    group_sketches = shard_sketches.groupBy(group_col).agg(
        call_function("approx_top_k_combine", col("sketch"), lit(sketch_size)).alias(
            "sketch"
        ),
        F.sum("total").alias("total"),
    )
    top_values = inline(
        call_function("approx_top_k_estimate", col("sketch"), lit(top_k))
    )
    estimates = group_sketches.select(
        group_col, "total", top_values.alias(value_col, "estimate")
    )
    return estimates.filter(col("estimate") >= col("total") * (share - tolerance / 2))


def find_frequent_itemsets(
    baskets: DataFrame, min_count: int, min_share: Fraction
) -> DataFrame:
    """Find all itemsets of two or more items that occur in at least ``min_count`` and ``min_share`` of the baskets.

    Each basket is an array of distinct ``items`` from a vocabulary, such as categories. Returns the
    sorted ``items`` and their ``support``.
    """
    # Single-item baskets count towards the total but do not need to be mined.
    baskets = baskets.select(when(size("items") > 1, col("items")).alias("items"))
    materialized_df, (total_count, multi_item_count) = materialize_with_metric(
        baskets, "baskets", array(count("*"), count("items"))
    )
    min_support_count = max(min_count, math.ceil(min_share * total_count))
    if min_support_count > multi_item_count:
        return materialized_df.select(
            "items", lit(0).cast("long").alias("support")
        ).filter(lit(False))

    # FP-growth takes a fraction and rounds it up to a count. Subtract 0.5 so that it rounds to the exact threshold.
    model = FPGrowth(
        itemsCol="items", minSupport=(min_support_count - 0.5) / multi_item_count
    ).fit(materialized_df.dropna())
    itemsets = model.freqItemsets.filter(size("items") > 1)
    return itemsets.select(
        sort_array("items").alias("items"), col("freq").alias("support")
    )
