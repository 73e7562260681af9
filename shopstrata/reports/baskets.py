"""Market basket analysis. A basket is the set of distinct products or categories in an order, with no size limit."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, size

from shopstrata import views
from shopstrata.functions.decimals import percent
from shopstrata.operators.components import connected_components
from shopstrata.operators.cooccurrence import find_top_cooccurrences
from shopstrata.operators.frequent import find_frequent_itemsets
from shopstrata.operators.joins import lookup
from shopstrata.sources.scratch import materialize
from shopstrata.sources.tables import Tables


def products_bought_together(items: DataFrame, limit: int = 5) -> DataFrame:
    """Return each product's top co-purchased products, with confidence (the share of its orders containing both)."""
    basket_items = items.select(
        col("order_id").alias("basket"), col("product_id").alias("item")
    )
    return find_top_cooccurrences(basket_items, limit).select(
        col("item").alias("product_id"),
        col("rank").alias("partner_rank"),
        col("partner").alias("partner_id"),
        col("shared").alias("shared_orders"),
        percent(col("shared"), col("baskets")).alias("confidence_pct"),
    )


def run_products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the five products most often ordered with each product."""
    return products_bought_together(Tables(spark, data_dir).items)


def copurchase_groups(items: DataFrame) -> DataFrame:
    """Assign each product to its connected component in the co-purchase graph, labeled by the smallest product ID."""
    order_products = items.select("order_id", "product_id").dropna()
    # Linking each product to one anchor per order yields the same components as generating all pairs.
    anchors = order_products.groupBy("order_id").agg(
        F.min("product_id").alias("a"), F.max("product_id").alias("last")
    )
    edges = lookup(
        order_products, anchors.filter(col("a") != col("last")).drop("last"), "order_id"
    )
    labels = connected_components(edges.select("a", col("product_id").alias("b")))

    labels = materialize(labels.withColumnRenamed("node", "product_id"), "components")
    groups = labels.groupBy("component").agg(
        F.min("product_id").alias("group_id"), count("*").alias("group_size")
    )
    products = items.select("product_id").dropna().distinct()
    return products.join(
        lookup(labels, groups, "component"), "product_id", "left"
    ).select(
        "product_id",
        coalesce("group_id", "product_id").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def run_copurchase_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report groups of products that are transitively linked by shared orders and could be stocked together."""
    return copurchase_groups(Tables(spark, data_dir).items)


def frequent_category_sets(
    items: DataFrame,
    categories: DataFrame,
    min_orders: int = 3,
    min_support: Fraction = Fraction(2, 10_000),
) -> DataFrame:
    """Find all itemsets of two or more categories that meet the minimum support thresholds."""
    baskets = views.order_categories(items, categories).select(
        col("categories").alias("items")
    )
    return find_frequent_itemsets(baskets, min_orders, min_support).select(
        col("items").alias("categories"), size("items").alias("set_size"), "support"
    )


def run_frequent_category_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report category combinations that frequently occur in the same order."""
    tables = Tables(spark, data_dir)
    return frequent_category_sets(
        tables.items, views.product_categories(tables.products, tables.translations)
    )
