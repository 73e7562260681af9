"""Deduplication of a warehouse in which append loads wrote the same rows more than once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, row_number, struct, zeroifnull

from shopstrata.functions.decimals import MONEY, money_or_zero
from shopstrata.operators.frames import create_literal_df, union_all
from shopstrata.plans.raw import load_reviews, make_writer
from shopstrata.plans.staging import STAGING_TABLES, stage_all
from shopstrata.session import run_concurrently, set_defaults
from shopstrata.sources import schemas
from shopstrata.sources.reviews import clean_reviews
from shopstrata.sources.schemas import TableSpec
from shopstrata.sources.scratch import materialize_with_metric, temporary_scratch
from shopstrata.sources.tables import raw_table
from shopstrata.sources.warehouse import Warehouse

# Geolocation is excluded: it has no key, and identical rows represent separate addresses.
REPAIRABLE_SPECS = tuple(
    spec for spec in schemas.EXPORTS if spec != schemas.GEOLOCATION
)
_AMOUNT_COLUMNS = {
    raw_table(schemas.ORDER_ITEMS): "price",
    raw_table(schemas.PAYMENTS): "payment_value",
}
_PRE_REPAIR_SCHEMA = f"layer string, tabela string, rows_before long, amount_before {MONEY.simpleString()}"


def duplicates_table(spec: TableSpec) -> str:
    """Return the name of the quarantine table that holds removed duplicates and their counts (``copies``)."""
    return f"quarantine.{spec.name}_copies"


def repair_duplicate_loads(warehouse: Warehouse) -> DataFrame:
    """Deduplicate the raw tables on all declared columns and rebuild the staging tables.

    Returns each raw and staging table's row count and total amount, where applicable, before and after.
    The repair is idempotent. Marts are not refreshed until the next build.
    """
    with _enable_concurrent_writers(warehouse.spark):
        raw_totals = run_concurrently(
            warehouse.spark,
            lambda spec: _deduplicate_table(warehouse, spec),
            REPAIRABLE_SPECS,
        )
    raw_totals_before = create_literal_df(
        warehouse.spark, raw_totals, _PRE_REPAIR_SCHEMA
    )
    totals_before = raw_totals_before.unionByName(
        _compute_table_totals(warehouse, "before", STAGING_TABLES)
    )
    stage_all(warehouse, lambda spec: warehouse.read(raw_table(spec)))
    if reviews_version := warehouse.version(raw_table(schemas.CLEAN_REVIEWS)):
        load_reviews(
            clean_reviews(warehouse.read(raw_table(schemas.REVIEWS))),
            make_writer(warehouse, reviews_version.label),
        )
    totals_after = _compute_table_totals(
        warehouse, "after", [*map(raw_table, REPAIRABLE_SPECS), *STAGING_TABLES]
    )
    comparison = totals_before.join(totals_after, ["layer", "tabela"])
    return comparison.select(
        "layer", "tabela", "rows_before", "rows_after", "amount_before", "amount_after"
    )


def _deduplicate_table(warehouse: Warehouse, spec: TableSpec) -> tuple:
    """Deduplicate one raw table in a single scan and return its original totals as a ``_PRE_REPAIR_SCHEMA`` tuple.

    Rows without duplicates are written to a separate partition. The repaired table reuses that partition's
    files, so only rows with duplicates are read and written again.
    """
    table = raw_table(spec)
    raw_df = warehouse.read(table)
    version = warehouse.version(table)
    counts_df = raw_df.groupBy(*raw_df.columns).count()
    # When duplicates span several source files, keep one row from the first file.
    lineage_columns = [name for name in raw_df.columns if name not in spec.names]
    is_retained = (
        row_number().over(Window.partitionBy(*spec.names).orderBy(*lineage_columns))
        == 1
        if lineage_columns
        else lit(True)
    )
    counts_df = (
        counts_df.withColumn("stays", is_retained)
        .withColumn("copies", expr("count - int(stays)"))
        .drop("count")
    )
    counts_df = counts_df.withColumn("has_copies", col("copies") > 0)
    original_count = expr("copies + int(stays)")
    metrics = struct(
        F.sum("copies"),
        zeroifnull(F.sum(original_count)),
        _weighted_amount_sum(table, original_count),
    )
    with temporary_scratch(warehouse.spark, warehouse.location(table)):
        counts_df, (duplicate_count, *totals) = materialize_with_metric(
            counts_df, "counted", metrics, partition_by="has_copies"
        )
        if duplicate_count:
            duplicated_df = counts_df.filter("has_copies").drop("has_copies")
            quarantine_df = duplicated_df.drop("stays").hint("rebalance")
            warehouse.write(
                duplicates_table(spec), quarantine_df, part=f"version-{version.number}"
            )
            reusable_files = [
                unquote(path)
                for path in counts_df.inputFiles()
                if path.split("/")[-2] == "has_copies=false"
            ]
            warehouse.write(
                table,
                duplicated_df.filter("stays").select(*raw_df.columns),
                version.label,
                adopt=reusable_files,
            )
    return *table.split("."), *totals


@contextmanager
def _enable_concurrent_writers(spark: SparkSession) -> Iterator[None]:
    """Let a task write two files concurrently. The limit is 3 because Spark falls back to sorting on reaching it."""
    applied_keys = set_defaults(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": "3"}
    )
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def _compute_table_totals(
    warehouse: Warehouse, suffix: str, tables: Iterable[str]
) -> DataFrame:
    def compute_totals(table: str) -> DataFrame:
        totals = warehouse.read(table).agg(
            *map(lit, table.split(".")), count("*"), _weighted_amount_sum(table)
        )
        return totals.toDF("layer", "tabela", f"rows_{suffix}", f"amount_{suffix}")

    return union_all(map(compute_totals, tables))


def _weighted_amount_sum(table: str, weight: Column | int = 1) -> Column:
    """Return an aggregate that sums the table's amount column times ``weight``, or null if it has no such column."""
    return (
        money_or_zero(F.sum(col(_AMOUNT_COLUMNS[table]) * weight))
        if table in _AMOUNT_COLUMNS
        else lit(None).cast(MONEY)
    )
