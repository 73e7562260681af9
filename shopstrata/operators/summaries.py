"""Shares, rankings and growth over aggregated rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lag, row_number

from shopstrata.functions.decimals import percent


def with_share(
    df: DataFrame,
    measure: str,
    share_column: str = "percentual",
    within: Sequence[str] = (),
    precision: int = 5,
) -> DataFrame:
    """Add each group's percentage of the total ``measure``, overall or partitioned by ``within``.

    All rows of a total are processed in one task, which suits low-cardinality dimensions such as state,
    status, category and month. For sellers or customers, use ``sequences.scan_in_chunks``.
    """
    with_total = df.withColumn(
        "_total", F.sum(measure).over(Window.partitionBy(*within))
    )
    return with_total.withColumn(
        share_column, percent(col(measure), col("_total"), precision)
    ).drop("_total")


def top_n(df: DataFrame, limit: int | None, measure: str, tiebreaker: str) -> DataFrame:
    """Return the top ``limit`` rows by descending ``measure``, or all rows if ``limit`` is None.

    Nulls sort last and ties are broken by ascending ``tiebreaker``, so the result is deterministic.
    """
    ordered = df.orderBy(desc(measure), tiebreaker)
    return ordered if limit is None else ordered.limit(limit)


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based row number in ``rank_column``.

    For limits up to 1000, Spark applies the group limit within each partition before the shuffle,
    so a skewed group is never sent to one task in full.
    """
    ranked = df.withColumn(
        rank_column, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(col(rank_column) <= limit)


def with_growth(
    df: DataFrame,
    period_column: str,
    measure: str,
    previous_column: str,
    growth_column: str,
    precision: int,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add the previous period's measure and the period-over-period growth percentage.

    ``df`` must have one row per period and series. Missing periods are skipped, not filled.
    """
    window = Window.partitionBy(*within).orderBy(period_column)
    lagged = df.withColumn(previous_column, lag(measure).over(window))
    return lagged.withColumn(
        growth_column,
        percent(col(measure) - col(previous_column), col(previous_column), precision),
    )
