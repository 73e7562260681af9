"""Seller performance and revenue concentration reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, lit, try_divide

from shopstrata import views
from shopstrata.functions.decimals import mean, money_or_zero
from shopstrata.operators.joins import lookup
from shopstrata.operators.sequences import ScanSpec, scan_in_chunks
from shopstrata.operators.skew import MAX_GROUP_ROWS
from shopstrata.sources.tables import Tables


def revenue_concentration(
    items: DataFrame, sellers: DataFrame, chunk_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Rank all known sellers with sales by revenue, with individual and cumulative revenue shares.

    Duplicate rows multiply revenue, as in the top sellers ranking; ties go to the smaller seller ID.
    """
    sales = items.groupBy("seller_id").agg(F.sum("price").alias("revenue"))
    matched_sales = sales.join(sellers.groupBy("seller_id").count(), "seller_id")
    revenue = matched_sales.select(
        "seller_id", money_or_zero(col("revenue") * col("count")).alias("receita_total")
    )
    ranking_spec = ScanSpec(
        keys=[],
        order=[desc("receita_total"), "seller_id"],
        running={"seller_rank": lit(1), "cumulative": col("receita_total")},
        totals={"total": col("receita_total")},
    )

    def percent_of_total(column_name: str) -> Column:
        return 100 * try_divide(
            col(column_name).cast("double"), col("total").cast("double")
        )

    return scan_in_chunks(revenue, ranking_spec, chunk_rows).select(
        "seller_id",
        "receita_total",
        "seller_rank",
        percent_of_total("receita_total").alias("share_pct"),
        percent_of_total("cumulative").alias("cumulative_pct"),
    )


def run_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how concentrated marketplace revenue is among sellers."""
    tables = Tables(spark, data_dir)
    return revenue_concentration(tables.items, tables.sellers)


def seller_scorecard(
    sellers: DataFrame, items: DataFrame, orders: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Return volume, revenue, cancellations, late handovers and mean score per seller, including those without sales.

    Duplicate rows count once, and an order with multiple sellers counts for each. A handover is late if it
    missed any of the seller's shipping deadlines in the order. Each order uses its lowest review score.
    """
    aggregates = {
        "items": count("*"),
        "revenue": F.sum("price"),
        "due": F.min("shipping_limit_date"),
    }
    shipments = views.aggregate_order_items(
        items, ["price", "shipping_limit_date"], aggregates, per=["seller_id"]
    )
    order_outcomes = views.distinct_orders(
        views.to_reporting_orders(orders), "status", "data_envio"
    )
    order_outcomes = order_outcomes.join(
        views.get_lowest_order_scores(reviews), "order_id", "left"
    )
    seller_metrics = (
        lookup(shipments, order_outcomes, "order_id")
        .groupBy("seller_id")
        .agg(
            count("*").alias("qtd_pedidos"),
            F.sum("items").alias("qtd_itens"),
            F.sum("revenue").alias("receita_total"),
            count_if(col("status") == views.CANCELED).alias("canceled_orders"),
            count_if(col("data_envio") > col("due")).alias("late_handovers"),
            mean("lowest_score", precision=5).alias("nota_media"),
        )
    )
    return (
        sellers.select("seller_id")
        .distinct()
        .join(seller_metrics, "seller_id", "left")
        .fillna(0, ["qtd_pedidos", "qtd_itens", "canceled_orders", "late_handovers"])
        .withColumn("receita_total", money_or_zero("receita_total"))
    )


def run_seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report volume, reliability and review metrics for every seller."""
    tables = Tables(spark, data_dir)
    return seller_scorecard(tables.sellers, tables.items, tables.orders, tables.reviews)
