"""Data quality checks on the raw tables: row counts, string lengths, key uniqueness and referential integrity."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    get,
    inline,
    isnotnull,
    length,
    lit,
    split,
    struct,
    when,
    xxhash64,
)

from shopstrata.functions.parsing import exceeds_length
from shopstrata.functions.reviews import parse_score
from shopstrata.operators.frames import any_of, count_classes, row_counts, union_all
from shopstrata.session import run_concurrently
from shopstrata.sources import schemas
from shopstrata.sources.reviews import reject_reason
from shopstrata.sources.schemas import EXPORTS, TableSpec
from shopstrata.sources.scratch import materialize_for_join
from shopstrata.sources.tables import Tables, table_name
from shopstrata.sources.warehouse import Warehouse

DIMENSIONS = (schemas.CUSTOMERS, schemas.SELLERS, schemas.GEOLOCATION, schemas.PRODUCTS)

# Each entry is (parent table, parent key, [(child table, foreign key), ...]).
FOREIGN_KEYS = (
    (schemas.CUSTOMERS, "customer_id", [(schemas.ORDERS, "customer_id")]),
    (schemas.PRODUCTS, "product_id", [(schemas.ORDER_ITEMS, "product_id")]),
    (schemas.SELLERS, "seller_id", [(schemas.ORDER_ITEMS, "seller_id")]),
    (
        schemas.ORDERS,
        "order_id",
        [
            (schemas.ORDER_ITEMS, "order_id"),
            (schemas.PAYMENTS, "order_id"),
            (schemas.REVIEWS, "order_id"),
        ],
    ),
    (
        schemas.GEOLOCATION,
        "geolocation_zip_code_prefix",
        [
            (schemas.CUSTOMERS, "customer_zip_code_prefix"),
            (schemas.SELLERS, "seller_zip_code_prefix"),
        ],
    ),
)

REVIEW_OUTCOMES = (
    "missing_score",
    "not_integer",
    "out_of_range",
    "id_too_long",
    "bad_date",
    "kept",
)


def _with_table_name(spec: TableSpec, df: DataFrame) -> DataFrame:
    return df.select(lit(table_name(spec)).alias("tabela"), "*")


def run_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each raw table, as the first check after a load."""
    tables = Tables(spark, data_dir)
    return row_counts({spec.name: tables.read(spec) for spec in EXPORTS})


def split_by_length(
    df: DataFrame, max_lengths: Mapping[str, int]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into valid and rejected rows according to ``max_lengths``.

    Rejected rows keep their untruncated values and gain ``reason`` and ``violations`` columns.
    """
    too_long = {
        name: coalesce(exceeds_length(col(name), limit), lit(False))
        for name, limit in max_lengths.items()
    }

    def build_violation(name: str) -> Column:
        return struct(
            lit(name).alias("column_name"),
            col(name).alias("bad_value"),
            length(name).alias("value_length"),
            lit(max_lengths[name]).alias("max_length"),
        )

    violations = array_compact(
        array(*[when(too_long[name], build_violation(name)) for name in max_lengths])
    )
    is_rejected = any_of(too_long.values())
    rejection_cols = {"reason": lit("too_long"), "violations": violations}
    return df.filter(~is_rejected), df.filter(is_rejected).withColumns(rejection_cols)


def run_length_enforcement(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stage dimension rows that fit their declared lengths, quarantine the rest and return the violations."""
    warehouse = Warehouse.at(spark, target)
    tables = Tables(spark, data_dir)

    def enforce_lengths(spec: TableSpec) -> DataFrame:
        valid, rejected = split_by_length(tables.read(spec), spec.limits)
        quarantined = warehouse.write(
            f"quarantine.{spec.name}_overlong", rejected.hint("rebalance")
        )
        warehouse.write(f"staging.{spec.name}_checked", valid)
        return _with_table_name(spec, quarantined.select(inline("violations")))

    return union_all(run_concurrently(spark, enforce_lengths, DIMENSIONS))


def review_outcomes(reviews: DataFrame) -> DataFrame:
    """Count raw reviews by validation outcome, attributing each rejection to its first failed check."""
    score = col("review_score")
    outcome = (
        when(parse_score(score).isNotNull(), coalesce(reject_reason(), lit("kept")))
        .when(score.isNull() | score.rlike(r"\A\s*+\z"), "missing_score")
        .when(score.rlike(r"\A\s*+[+-]?[0-9]++\s*+\z"), "out_of_range")
        .otherwise("not_integer")
    )
    return count_classes(
        reviews.select(outcome.alias("outcome")), "outcome", REVIEW_OUTCOMES
    )


def run_review_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report validation outcome counts for all raw reviews."""
    return review_outcomes(Tables(spark, data_dir).reviews)


def repeated_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return duplicate non-null keys with their row count (``copies``) and distinct row count (``variants``)."""
    variant_counts = df.dropna(subset=list(key_cols)).groupBy(*df.columns).count()
    key_counts = variant_counts.groupBy(*key_cols).agg(
        F.sum("count").alias("copies"), count("*").alias("variants")
    )
    return key_counts.filter(col("copies") > 1).select(
        concat_ws("/", *key_cols).alias("key_value"), "copies", "variants"
    )


def run_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys that would cause join fan-out.

    Duplicates are rare, so key hashes are counted first, and full rows are shuffled only for
    hashes that occur more than once.
    """
    tables = Tables(spark, data_dir)
    keyed_specs = [spec for spec in EXPORTS if spec.key]
    hashed_dfs = [
        tables.read(spec).withColumn("hash", xxhash64(lit(spec.name), *spec.key))
        for spec in keyed_specs
    ]
    hash_counts = (
        union_all(df.select("hash") for df in hashed_dfs).groupBy("hash").count()
    )
    duplicate_hashes = materialize_for_join(
        hash_counts.filter(col("count") > 1).select("hash"), "repeated-hashes"
    )
    return union_all(
        _with_table_name(
            spec,
            repeated_keys(df.join(duplicate_hashes, "hash", "left_semi"), spec.key),
        )
        for spec, df in zip(keyed_specs, hashed_dfs)
    )


def orphans(parent: DataFrame, children: Mapping[str, DataFrame]) -> DataFrame:
    """Count total rows, null-key rows, orphan rows and distinct orphan keys for each ``child``.

    Each input must contain only its key column. All children share one aggregation, which avoids joins.
    """
    key_dfs = [parent, *children.values()]
    tagged_dfs = [
        df.toDF("key").withColumn("side", lit(side)) for side, df in enumerate(key_dfs)
    ]
    count_exprs = [
        expr(f"count_if(side = {side}) AS uses_{side}")
        for side in range(len(tagged_dfs))
    ]
    key_counts = (
        union_all(tagged_dfs)
        .groupBy("key")
        .agg(*count_exprs)
        .withColumn("orphan", expr("key IS NOT NULL AND uses_0 = 0"))
    )
    child_metrics = [
        struct(
            lit(name).alias("child"),
            expr(f"zeroifnull(sum(uses_{side})) AS child_rows"),
            expr(
                f"zeroifnull(sum(uses_{side}) FILTER (WHERE key IS NULL)) AS null_rows"
            ),
            expr(f"zeroifnull(sum(uses_{side}) FILTER (WHERE orphan)) AS orphan_rows"),
            expr(f"count_if(orphan AND uses_{side} > 0) AS orphan_keys"),
        )
        for side, name in enumerate(children, start=1)
    ]
    return key_counts.agg(array(*child_metrics).alias("findings")).select(
        inline("findings")
    )


def run_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity by counting the child rows each inner join would silently drop."""
    tables = Tables(spark, data_dir)
    orphan_counts = union_all(
        orphans(
            tables.read(parent).select(key),
            {
                f"{table_name(child)}.{column}": tables.read(child).select(column)
                for child, column in children
            },
        )
        for parent, key, children in FOREIGN_KEYS
    )
    child_parts = split("child", r"\.")
    return orphan_counts.select(
        child_parts[0].alias("child_table"), child_parts[1].alias("child_column"), "*"
    ).drop("child")


def column_profile(df: DataFrame) -> DataFrame:
    """Compute each column's row count, null count, exact distinct count and maximum string length in one scan."""
    # Preserve types when unpivoting: use one slot column per data type and populate only the matching one.
    dtypes = list(dict.fromkeys(["string", *(dtype for _, dtype in df.dtypes)]))
    slots = [f"slot_{index}" for index in range(len(dtypes))]
    stack_args = ", ".join(
        ", ".join(
            [
                str(position),
                *(f"`{name}`" if dtype == column_dtype else "NULL" for dtype in dtypes),
            ]
        )
        for position, (name, column_dtype) in enumerate(df.dtypes)
    )
    # An all-null row with zero weight keeps every column in the profile when the table is empty.
    placeholder = df.sparkSession.range(0, 1, 1, 1).toDF("weight")
    weighted = df.withColumn("weight", lit(1)).unionByName(
        placeholder, allowMissingColumns=True
    )
    stacked = weighted.selectExpr(
        "weight",
        f"stack({len(df.columns)}, {stack_args}) AS (position, {', '.join(slots)})",
    )
    frequencies = stacked.groupBy("position", *slots).agg(
        F.sum("weight").alias("weight")
    )

    has_value = any_of(isnotnull(slot) for slot in slots)
    column_stats = frequencies.groupBy("position").agg(
        F.sum("weight").alias("total"),
        F.sum(when(has_value, 0).otherwise(col("weight"))).alias("null_count"),
        count_if(has_value).alias("distinct_count"),
        F.max(length(slots[0])).alias("max_length"),
    )
    return column_stats.select(
        get(lit(df.columns), "position").alias("column_name"), "*"
    ).drop("position")


def run_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw column so the declared schemas can be checked against the data."""
    tables = Tables(spark, data_dir)
    return union_all(
        _with_table_name(spec, column_profile(tables.read(spec))) for spec in EXPORTS
    )
