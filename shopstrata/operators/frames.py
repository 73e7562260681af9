"""Helpers for reshaping and combining DataFrames."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from shopstrata.operators.joins import row_weight


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR. Evaluates to false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def join_null_safe(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join using null-safe equality, keeping the join key columns from ``left``."""
    aliases = {key: f"_right_{key}" for key in join_keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def compute_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, without re-evaluating expensive expressions in downstream filters.

    Catalyst pushes a predicate below a projection by inlining the projected expressions once per
    reference. Producing the values with a generator blocks this predicate pushdown.
    """
    passthrough_cols = [name for name in df.columns if name not in columns]
    values = struct(*[column.alias(name) for name, column in columns.items()])
    return df.select(*passthrough_cols, inline(array(values)))


def explode_cases(label: str, cases: Mapping[str, Mapping[str, Column]]) -> Column:
    """Return a generator column that emits one row per case, with its name in ``label`` and its values."""
    structs = [
        struct(
            lit(case).alias(label),
            *[value.alias(name) for name, value in values.items()],
        )
        for case, values in cases.items()
    ]
    return inline(array(*structs))


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str
) -> DataFrame:
    """Create a small DataFrame with a DDL ``schema``. Unlike ``createDataFrame``, this starts no Python workers."""
    values = array(*[struct(*map(lit, row)) for row in rows]).cast(
        f"array<struct<{schema}>>"
    )
    return spark.range(0, 1, 1, 1).select(inline(values))


def count_classes(df: DataFrame, label: str, classes: Sequence[str]) -> DataFrame:
    """Return the weighted row count (``qtd``) for each of ``classes`` in column ``label``, or 0 if absent."""
    counts = df.groupBy(label).agg(F.sum(row_weight(df)).alias("qtd"))
    totals = counts.agg(
        *[F.sum(when(col(label) == name, col("qtd"))).alias(name) for name in classes]
    )
    return totals.select(
        explode_cases(label, {name: {"qtd": zeroifnull(name)} for name in classes})
    )


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the name (``tabela``) and row count (``total``) of each table."""
    return union_all(
        df.agg(lit(name).alias("tabela"), count("*").alias("total"))
        for name, df in tables.items()
    )
