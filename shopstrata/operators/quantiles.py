"""Exact medians and percentiles for groups of any size.

Spark's exact ``percentile`` holds all distinct values of a group in one task. This module collects
and sorts only groups of bounded size. For larger groups, a histogram locates the bucket containing
each requested rank. Oversized buckets are subdivided until they are small enough, and only the
values in those few buckets are shuffled and sorted.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    col,
    collect_list,
    count_if,
    floor,
    get,
    lit,
    shiftright,
    sort_array,
    struct,
    when,
)

from shopstrata.operators.frames import any_of, join_null_safe
from shopstrata.operators.skew import MAX_GROUP_ROWS, transform_by_group_size
from shopstrata.sources.scratch import broadcast_if_small, materialize_with_metric

_SUBDIVISIONS = 1024

# Maps a group's value count to the 1-based rank of the requested value.
RankFunction = Callable[[Column], Column]


def percentile_rank(percentage: int) -> RankFunction:
    """Return a rank function for the smallest value with at least ``percentage`` percent of values at or below it."""
    return lambda count: call_function("div", count * percentage + 99, lit(100))


# The median is the mean of the values at these two ranks, which are equal for an odd count.
MEDIAN_RANKS: dict[str, RankFunction] = {
    "lower": percentile_rank(50),
    "upper": lambda count: shiftright(count, 1) + 1,
}


def compute_order_statistics(
    df: DataFrame,
    key: str,
    columns: Sequence[str],
    ranks: Mapping[str, RankFunction],
    grain: float,
    max_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Return one row per group, with each of ``columns`` as a struct of ``count``, ``mean`` and the values at ``ranks``.

    The columns must share a numeric type. Null values are ignored, an all-null column yields null,
    and null keys form one group. ``grain``, the initial histogram bucket width, only affects performance.
    """
    return transform_by_group_size(
        df,
        key,
        ordinary=lambda groups: _compute_by_sorting(groups, key, columns, ranks),
        huge=lambda groups: _compute_by_histogram(
            groups, key, columns, ranks, grain, max_rows
        ),
        max_rows=max_rows,
    )


def _compute_by_sorting(
    df: DataFrame, key: str, columns: Sequence[str], ranks: Mapping[str, RankFunction]
) -> DataFrame:
    def build_statistics(column: str) -> Column:
        count = F.count(column)
        sorted_values = sort_array(collect_list(column))
        rank_values = [
            get(sorted_values, (rank(count) - 1).cast("int")).alias(name)
            for name, rank in ranks.items()
        ]
        mean = avg(col(column).cast("double"))
        return when(
            count > 0, struct(count.alias("count"), mean.alias("mean"), *rank_values)
        ).alias(column)

    # Repartition first, since map-side aggregation of collect_list would not reduce the shuffle size.
    return df.repartition(key).groupBy(key).agg(*map(build_statistics, columns))


def _compute_by_histogram(
    df: DataFrame,
    key: str,
    columns: Sequence[str],
    ranks: Mapping[str, RankFunction],
    grain: float,
    max_rows: int,
) -> DataFrame:
    values = df.unpivot(key, list(columns), "_column", "_value").filter(
        col("_value").isNotNull()
    )
    column_stats = _refine_histogram(values, [key, "_column"], ranks, grain, max_rows)
    stats_struct = struct("count", "mean", *ranks)
    return column_stats.groupBy(key).agg(
        *[
            F.max(when(col("_column") == column, stats_struct)).alias(column)
            for column in columns
        ]
    )


def _refine_histogram(
    values: DataFrame,
    keys: Sequence[str],
    ranks: Mapping[str, RankFunction],
    grain: float,
    max_rows: int,
) -> DataFrame:
    double_value = col("_value").cast("double")
    histogram = values.groupBy(*keys, floor(double_value / grain)).agg(
        *_bucket_aggregates(), F.sum(double_value).alias("_sum")
    )
    count, total = (
        F.sum(name).over(Window.partitionBy(*keys)) for name in ("_rows", "_sum")
    )
    histogram = histogram.withColumns(
        {"_below": lit(0), "count": count, "mean": total / count}
    )
    buckets = _filter_buckets_with_ranks(histogram, keys, ranks)

    bucket_width = (col("_high") - col("_low")).cast("double")
    sub_bucket_id = floor(
        (col("_value") - col("_low")).cast("double") / bucket_width * _SUBDIVISIONS
    )
    metrics = struct(
        count_if(_has_multiple_values()),
        F.max(when(_has_multiple_values(), col("_rows"))),
    )
    while True:
        buckets, (num_splittable, max_bucket_rows) = materialize_with_metric(
            buckets, "rank-cells", metrics
        )
        if (max_bucket_rows or 0) <= max_rows:
            break
        buckets = _split_buckets(
            buckets, num_splittable, values, keys, ranks, sub_bucket_id
        )

    exact_buckets = _split_buckets(
        buckets, num_splittable, values, keys, ranks, col("_value")
    )
    rank_values = [
        F.max(when(_contains_rank(rank), col("_low"))).alias(name)
        for name, rank in ranks.items()
    ]
    return exact_buckets.groupBy(*keys, "count", "mean").agg(*rank_values)


def _split_buckets(
    buckets: DataFrame,
    num_splittable: int,
    values: DataFrame,
    keys: Sequence[str],
    ranks: Mapping[str, RankFunction],
    split_key: Column,
) -> DataFrame:
    """Split buckets with multiple distinct values, keeping the sub-buckets that contain a requested rank."""
    joined = join_null_safe(
        values,
        broadcast_if_small(buckets.filter(_has_multiple_values()), num_splittable),
        keys,
    )
    bucket_values = joined.filter(col("_value").between(col("_low"), col("_high")))
    sub_buckets = bucket_values.groupBy(
        *keys, "_below", "count", "mean", split_key
    ).agg(*_bucket_aggregates())
    return _filter_buckets_with_ranks(sub_buckets, keys, ranks).unionByName(
        buckets.filter(~_has_multiple_values())
    )


def _filter_buckets_with_ranks(
    buckets: DataFrame, keys: Sequence[str], ranks: Mapping[str, RankFunction]
) -> DataFrame:
    """Compute each bucket's rank offset from its parent's, and keep the buckets that contain a requested rank."""
    sibling_window = Window.partitionBy(*keys, "_below").orderBy("_low")
    rank_offset = col("_below") + F.sum("_rows").over(sibling_window) - col("_rows")
    with_offsets = buckets.select(
        *keys, "_low", "_high", "_rows", "count", "mean", rank_offset.alias("_below")
    )
    return with_offsets.filter(any_of(_contains_rank(rank) for rank in ranks.values()))


def _bucket_aggregates() -> list[Column]:
    return [
        F.min("_value").alias("_low"),
        F.max("_value").alias("_high"),
        F.count("*").alias("_rows"),
    ]


def _contains_rank(rank: RankFunction) -> Column:
    return (rank(col("count")) - col("_below")).between(1, col("_rows"))


def _has_multiple_values() -> Column:
    return col("_low") < col("_high")
