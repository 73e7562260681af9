"""The staging layer: orders joined to customers, and products with their English category."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from shopstrata import views
from shopstrata.operators.frames import row_counts, union_all
from shopstrata.operators.skew import find_hot_keys, salted_join, will_be_broadcast
from shopstrata.session import run_concurrently
from shopstrata.sources import schemas
from shopstrata.sources.schemas import TableSpec
from shopstrata.sources.tables import Tables
from shopstrata.sources.warehouse import Warehouse

ORDERS_TABLE = "staging.orders_clientes"
CATEGORIES_TABLE = "staging.products_categoria"

# Reads a raw input from a data directory or from the warehouse's raw layer.
RawReader = Callable[[TableSpec], DataFrame]


def orders_with_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Inner join purchases to customers on ``customer_id``. Duplicate rows on either side fan out."""
    customer_columns = ["cliente_id", "estado", "cidade"]
    purchases = views.purchases(orders)
    reporting_customers = views.to_reporting_customers(customers, *customer_columns)
    hot_keys = (
        []
        if will_be_broadcast(reporting_customers)
        else find_hot_keys(purchases, "customer_id")
    )
    joined = salted_join(
        purchases, reporting_customers, "customer_id", "inner", hot_keys
    )
    return joined.select(
        "order_id",
        *customer_columns,
        "status",
        "data_compra",
        "data_entrega",
        "data_estimada",
        "dias_entrega",
    )


# Maps each staging table to its transformation and that transformation's raw inputs.
STAGING_TABLES = {
    ORDERS_TABLE: (orders_with_customers, (schemas.ORDERS, schemas.CUSTOMERS)),
    CATEGORIES_TABLE: (
        views.product_categories,
        (schemas.PRODUCTS, schemas.CATEGORY_TRANSLATION),
    ),
}


def stage(
    warehouse: Warehouse, table: str, raw: RawReader, label: str | None = None
) -> DataFrame:
    """Overwrite one staging table and return the written rows."""
    transform, inputs = STAGING_TABLES[table]
    return warehouse.write(table, transform(*map(raw, inputs)), label)


def run_order_staging(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stage each order with its unique customer ID, location and delivery time in days."""
    return stage(
        Warehouse.at(spark, target), ORDERS_TABLE, Tables(spark, data_dir).read
    )


def run_category_staging(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stage each product with its category, including products whose category has no translation."""
    return stage(
        Warehouse.at(spark, target), CATEGORIES_TABLE, Tables(spark, data_dir).read
    )


def stage_all(warehouse: Warehouse, raw: RawReader) -> dict[str, DataFrame]:
    """Overwrite both staging tables concurrently and return the written rows, keyed by table name."""
    staged_dfs = run_concurrently(
        warehouse.spark, lambda table: stage(warehouse, table, raw), STAGING_TABLES
    )
    return dict(zip(STAGING_TABLES, staged_dfs))


def run_staging_layer(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild both staging tables and return their row counts."""
    staged_tables = stage_all(Warehouse.at(spark, target), Tables(spark, data_dir).read)
    return row_counts(
        {table.partition(".")[2]: df for table, df in staged_tables.items()}
    )


def run_staging_catalog(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild staging, register the warehouse in the catalog, and query each staging table's column and row counts."""
    warehouse = Warehouse.at(spark, target)
    stage_all(warehouse, Tables(spark, data_dir).read)
    # A trial run must not point the production databases at a scratch directory.
    prefix = "" if target else "trial_"
    warehouse.register(prefix)
    tables = {table: spark.table(prefix + table) for table in STAGING_TABLES}
    return union_all(
        df.agg(lit(name), lit(len(df.columns)), count("*")).toDF(
            "tabela", "column_count", "total"
        )
        for name, df in tables.items()
    )
