"""Shared business definitions of orders, sales, deliveries and reviews.

Duplicate rows are handled in two ways. The *staged* views preserve the fan-out of a plain join of the
raw tables, but represent it as a ``copies`` weight instead of materializing the rows.
The *distinct* views count every record once. Output columns keep their Portuguese names.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, lit, row_number

from shopstrata.functions.dates import Period, days_between
from shopstrata.functions.reviews import parse_score
from shopstrata.operators.joins import (
    COPIES,
    lookup,
    row_weight,
    weighted_join,
    weighted_table_join,
)
from shopstrata.operators.skew import MAX_GROUP_ROWS, transform_by_group_size
from shopstrata.operators.summaries import top_n_per_group

DELIVERED = "delivered"
CANCELED = "canceled"
UNAVAILABLE = "unavailable"
NO_CATEGORY = "sem_categoria"
UNKNOWN_REGION = "unknown"

# Default date range for the growth and backlog reports.
REPORTING_PERIOD = Period(date(2017, 1, 1), date(2019, 1, 1))

# Reporting names of the raw order and customer columns.
ORDER_COLUMN_ALIASES = {
    "order_status": "status",
    "order_purchase_timestamp": "data_compra",
    "order_approved_at": "data_aprovacao",
    "order_delivered_carrier_date": "data_envio",
    "order_delivered_customer_date": "data_entrega",
    "order_estimated_delivery_date": "data_estimada",
}
CUSTOMER_COLUMN_ALIASES = {
    "customer_unique_id": "cliente_id",
    "customer_state": "estado",
    "customer_city": "cidade",
    "customer_zip_code_prefix": "zip_prefix",
}


def is_delivered() -> Column:
    """Return whether the order status is delivered."""
    return col("status") == DELIVERED


def is_lost() -> Column:
    """Return whether the order is canceled or unavailable. A null status gives null, even when negated."""
    return col("status").isin(CANCELED, UNAVAILABLE)


def has_delivery_time() -> Column:
    """Return whether the order was delivered after its purchase date; same-day or earlier dates are invalid."""
    return is_delivered() & (col("dias_entrega") > 0)


def to_reporting_orders(orders: DataFrame) -> DataFrame:
    """Rename raw order columns to their reporting names and add the delivery time in days (``dias_entrega``)."""
    renamed = orders.withColumnsRenamed(ORDER_COLUMN_ALIASES)
    return renamed.withColumn(
        "dias_entrega", days_between("data_compra", "data_entrega")
    )


def purchases(orders: DataFrame) -> DataFrame:
    """Return orders with a non-null purchase timestamp, using reporting column names."""
    return to_reporting_orders(orders).filter(col("data_compra").isNotNull())


def to_reporting_customers(customers: DataFrame, *columns: str) -> DataFrame:
    """Select ``customer_id``, which is specific to one order, and ``columns`` by their reporting names."""
    return customers.withColumnsRenamed(CUSTOMER_COLUMN_ALIASES).select(
        "customer_id", *columns
    )


def staged_orders(
    orders: DataFrame, customers: DataFrame, *customer_columns: str
) -> DataFrame:
    """Return purchases with a matching customer, weighted by ``copies`` and including ``customer_columns``."""
    return weighted_table_join(
        purchases(orders),
        to_reporting_customers(customers, *customer_columns),
        "customer_id",
    )


def distinct_orders(orders: DataFrame, *columns: str) -> DataFrame:
    """Return one row per order with ``order_id`` and ``columns``. Filter beforehand to allow predicate pushdown.

    The output is partitioned by ``order_id``, which avoids a shuffle in downstream joins on that key.
    """
    return orders.select("order_id", *columns).dropDuplicates(["order_id"])


def deduplicate_items(
    items: DataFrame, *columns: str, by_order: bool = False
) -> DataFrame:
    """Return one row per unit sold, with ``order_id`` and ``columns``.

    With ``by_order``, the output is partitioned by ``order_id`` and sorted by that key and ``columns``, so
    windows and joins on it need no further shuffle or sort. All items of an order then go to a single task.
    """
    if by_order:
        units = items.select("order_id", *columns, "order_item_id").repartition(
            "order_id"
        )
        return top_n_per_group(units, units.columns, ["order_id"], 1, "_copy").select(
            "order_id", *columns
        )
    return (
        items.select("order_id", "order_item_id", *columns)
        .distinct()
        .drop("order_item_id")
    )


def aggregate_order_items(
    items: DataFrame,
    columns: Sequence[str],
    aggregations: Mapping[str, Column],
    per: Sequence[str] = (),
    max_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Compute ``aggregations`` over the ``columns`` of the deduplicated items, grouped by order and ``per``.

    Items are shuffled once, by ``order_id``. Only skewed orders, with roughly ``max_rows`` rows or more,
    are first distributed across all tasks.
    """
    keys = ["order_id", *per]

    def aggregate_regular(df: DataFrame) -> DataFrame:
        # The rows are already sorted, so a window can stream them; groupBy would build hash tables and sort again.
        window = Window.partitionBy(*keys).orderBy(*columns)
        unbounded_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        units = deduplicate_items(df, *per, *columns, by_order=True)
        measures = [
            expr.over(unbounded_window).alias(name)
            for name, expr in aggregations.items()
        ]
        aggregated = units.select(
            *keys, *measures, row_number().over(window).alias("_unit")
        )
        return aggregated.filter("_unit = 1").drop("_unit")

    def aggregate_skewed(df: DataFrame) -> DataFrame:
        units = deduplicate_items(df, *per, *columns)
        return units.groupBy(*keys).agg(
            *[expr.alias(name) for name, expr in aggregations.items()]
        )

    return transform_by_group_size(
        items, "order_id", aggregate_regular, aggregate_skewed, max_rows
    )


def deduplicate_payments(payments: DataFrame, *columns: str) -> DataFrame:
    """Return one row per payment, with its key and ``columns``."""
    return payments.select("order_id", "payment_sequential", *columns).distinct()


def with_category(products: DataFrame, translations: DataFrame) -> DataFrame:
    """Add ``categoria``: the English name, falling back to the source name and then :data:`NO_CATEGORY`."""
    names = translations.select(
        "product_category_name", "product_category_name_english"
    )
    category = coalesce(
        "product_category_name_english", "product_category_name", lit(NO_CATEGORY)
    )
    return products.join(names, "product_category_name", "left").withColumn(
        "categoria", category
    )


def product_categories(products: DataFrame, translations: DataFrame) -> DataFrame:
    """Return ``product_id`` and ``categoria`` for every product row."""
    return with_category(products, translations).select("product_id", "categoria")


def order_categories(items: DataFrame, categories: DataFrame) -> DataFrame:
    """Collect the distinct ``categories`` of each order's matched products; category cardinality bounds the array."""
    categorized_items = lookup(items, categories, "product_id")
    return categorized_items.groupBy("order_id").agg(
        collect_set("categoria").alias("categories")
    )


def get_delivered_items(
    items: DataFrame, staged: DataFrame, *order_columns: str
) -> DataFrame:
    """Return the items of delivered staged orders, weighted by ``copies`` and including ``order_columns``."""
    delivered = staged.filter(is_delivered()).select(
        "order_id", *order_columns, row_weight(staged).alias(COPIES)
    )
    return weighted_join(items, delivered, "order_id")


def get_delivered_items_with_category(
    items: DataFrame, staged: DataFrame, categories: DataFrame, *order_columns: str
) -> DataFrame:
    """Return delivered items with a matching product, weighted by ``copies`` and including ``categoria``."""
    return weighted_join(
        get_delivered_items(items, staged, *order_columns), categories, "product_id"
    )


def with_region(df: DataFrame, regions: DataFrame) -> DataFrame:
    """Add ``macro_region`` by joining on ``estado``; null and unmatched states get :data:`UNKNOWN_REGION`."""
    joined = df.join(
        regions.withColumnRenamed("state_code", "estado"), "estado", "left"
    )
    return joined.fillna({"macro_region": UNKNOWN_REGION})


def scored_reviews(reviews: DataFrame) -> DataFrame:
    """Parse ``review_score`` as a number and drop reviews without a valid score."""
    scored = reviews.withColumn("review_score", parse_score(col("review_score")))
    return scored.filter(col("review_score").isNotNull())


def get_lowest_order_scores(reviews: DataFrame) -> DataFrame:
    """Return the ``lowest_score`` of each order that has a valid review score."""
    return (
        scored_reviews(reviews)
        .groupBy("order_id")
        .agg(F.min("review_score").alias("lowest_score"))
    )
