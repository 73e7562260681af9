"""The ten standard business questions; the tenth is answered by two reports.

Duplicate rows are counted with the same multiplicity as in a regular join. ``staged`` may be the persisted
staging table or its weighted view, so the same code supports both the mart build and direct runs on raw tables.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_distinct, desc, when

from shopstrata import views
from shopstrata.functions.collation import (
    CASE_INSENSITIVE,
    apply_collation,
    normalize_text,
)
from shopstrata.functions.dates import Period, month_label, month_name, start_of_month
from shopstrata.functions.decimals import money_sum, percent, safe_divide
from shopstrata.functions.reviews import score_aggregates
from shopstrata.operators.joins import COPIES, row_weight, weighted_join
from shopstrata.operators.summaries import top_n, with_growth, with_share
from shopstrata.sources.reviews import clean_and_cast_reviews
from shopstrata.sources.tables import Tables

# The export has only partial data for these months, so their volumes are not comparable with the others.
INCOMPLETE_MONTHS = ("2018-09", "2018-10")


def payment_totals(payments: DataFrame, *keys: str) -> DataFrame:
    """Aggregate payment count and total value by payment type and any additional ``keys``."""
    return payments.groupBy(*keys, col("payment_type").alias("tipo_pagamento")).agg(
        count("*").alias("qtd_transacoes"),
        money_sum("payment_value").alias("valor_total"),
    )


def payment_mix(payments: DataFrame) -> DataFrame:
    """Return transaction count, value and share of transactions per payment type, most used first."""
    return top_n(
        with_share(payment_totals(payments), "qtd_transacoes"),
        None,
        "qtd_transacoes",
        "tipo_pagamento",
    )


def run_payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the most used payment types."""
    return payment_mix(Tables(spark, data_dir).payments)


def repeat_rate(staged: DataFrame) -> DataFrame:
    """Compute the repeat purchase rate. All orders with a null customer ID count as a single customer."""
    customers = staged.groupBy("cliente_id").agg(
        (F.min("order_id") != F.max("order_id")).alias("returned")
    )
    repeat_count = F.sum(col("returned").cast("int"))
    return customers.agg(
        count("*").alias("total_clientes"),
        F.sum((~col("returned")).cast("int")).alias("clientes_unico_pedido"),
        repeat_count.alias("clientes_recompraram"),
        percent(repeat_count, count("*")).alias("taxa_recompra_pct"),
    )


def run_repeat_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of customers who order more than once."""
    tables = Tables(spark, data_dir)
    return repeat_rate(
        views.staged_orders(tables.orders, tables.customers, "cliente_id")
    )


def top_states(staged: DataFrame, limit: int | None = 10) -> DataFrame:
    """Rank states by distinct customers, excluding lost orders. A customer active in two states counts in both."""
    states = (
        staged.filter(~views.is_lost())
        .groupBy("estado")
        .agg(
            count_distinct("cliente_id").alias("qtd_clientes"),
            count_distinct("order_id").alias("qtd_pedidos"),
        )
    )
    return top_n(with_share(states, "qtd_clientes"), limit, "qtd_clientes", "estado")


def run_top_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ten states with the most active customers."""
    tables = Tables(spark, data_dir)
    return top_states(
        views.staged_orders(tables.orders, tables.customers, "cliente_id", "estado")
    )


def monthly_orders(staged: DataFrame) -> DataFrame:
    """Count distinct orders (``pedidos``) per purchase ``month``."""
    return staged.groupBy(start_of_month("data_compra").alias("month")).agg(
        count_distinct("order_id").alias("pedidos")
    )


def top_months(staged: DataFrame, limit: int | None = 15) -> DataFrame:
    """Rank calendar months by order count across all statuses; ties go to the earlier month."""
    return rank_months(monthly_orders(staged), limit)


def rank_months(months: DataFrame, limit: int | None = 15) -> DataFrame:
    """Compute :func:`top_months` from the output of :func:`monthly_orders`."""
    labeled_months = months.select(
        month_label("month").alias("ano_mes"),
        col("pedidos").alias("qtd_pedidos"),
        month_name("month").alias("mes_extenso"),
    )
    return top_n(labeled_months, limit, "qtd_pedidos", "ano_mes")


def run_top_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fifteen months with the most orders."""
    tables = Tables(spark, data_dir)
    return top_months(views.staged_orders(tables.orders, tables.customers))


def top_categories(
    items: DataFrame, staged: DataFrame, categories: DataFrame, limit: int | None = 10
) -> DataFrame:
    """Rank categories by delivered items, with revenue and mean price excluding freight, and share of items."""
    revenue = money_sum(col("price") * col(COPIES))
    priced_item_count = F.sum(when(col("price").isNotNull(), col(COPIES)))
    category_sales = (
        views.get_delivered_items_with_category(items, staged, categories)
        .groupBy("categoria")
        .agg(
            F.sum(COPIES).alias("qtd_vendida"),
            revenue.alias("receita_total"),
            safe_divide(revenue, priced_item_count, precision=14, scale=6).alias(
                "preco_medio"
            ),
        )
    )
    return top_n(
        with_share(category_sales, "qtd_vendida"), limit, "qtd_vendida", "categoria"
    )


def run_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ten best-selling product categories."""
    tables = Tables(spark, data_dir)
    staged = views.staged_orders(tables.orders, tables.customers)
    return top_categories(
        tables.items,
        staged,
        views.product_categories(tables.products, tables.translations),
    )


def monthly_growth(
    staged: DataFrame,
    period: Period = views.REPORTING_PERIOD,
    excluded_months: Collection[str] = (),
) -> DataFrame:
    """Compute monthly order growth relative to the previous month in the result; growth above 9999.99% is null."""
    return monthly_growth_from_counts(
        monthly_orders(staged.filter(period.contains(col("data_compra")))),
        excluded_months,
    )


def monthly_growth_from_counts(
    months: DataFrame, excluded_months: Collection[str] = ()
) -> DataFrame:
    """Compute :func:`monthly_growth` from the output of :func:`monthly_orders`."""
    months = months.withColumn("ano_mes", month_label("month")).filter(
        ~col("ano_mes").isin(list(excluded_months))
    )
    growth = with_growth(
        months,
        "ano_mes",
        "pedidos",
        "pedidos_mes_anterior",
        "crescimento_mom_pct",
        precision=6,
    )
    change = (col("pedidos") - col("pedidos_mes_anterior")).alias("variacao_absoluta")
    return growth.select(
        "ano_mes", "pedidos", "pedidos_mes_anterior", change, "crescimento_mom_pct"
    ).orderBy("ano_mes")


def run_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report month-over-month order growth."""
    tables = Tables(spark, data_dir)
    return monthly_growth(views.staged_orders(tables.orders, tables.customers))


def run_complete_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly growth excluding the incomplete final months, which would show a false decline."""
    tables = Tables(spark, data_dir)
    return monthly_growth(
        views.staged_orders(tables.orders, tables.customers),
        excluded_months=INCOMPLETE_MONTHS,
    )


def delivery_time(staged: DataFrame) -> DataFrame:
    """Return mean, minimum and maximum delivery days per state, slowest first, excluding same-day deliveries."""
    days = col("dias_entrega")
    weight = row_weight(staged)
    states = (
        staged.filter(views.has_delivery_time())
        .groupBy("estado")
        .agg(
            F.sum(weight).alias("qtd_pedidos_entregues"),
            safe_divide(F.sum(days * weight), F.sum(weight), precision=10).alias(
                "media_dias_entrega"
            ),
            F.min(days).alias("minimo_dias"),
            F.max(days).alias("maximo_dias"),
        )
    )
    return top_n(states, None, "media_dias_entrega", "estado")


def run_delivery_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivery times by state."""
    tables = Tables(spark, data_dir)
    return delivery_time(views.staged_orders(tables.orders, tables.customers, "estado"))


def status_mix(staged: DataFrame) -> DataFrame:
    """Return the count and share of staged rows per order status, most frequent first."""
    status_counts = staged.groupBy("status").agg(F.sum(row_weight(staged)).alias("qtd"))
    return top_n(with_share(status_counts, "qtd"), None, "qtd", "status")


def run_status_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of orders by status."""
    tables = Tables(spark, data_dir)
    return status_mix(views.staged_orders(tables.orders, tables.customers))


def run_collated_status_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the status mix using a collation that ignores case and trailing spaces."""
    tables = Tables(spark, data_dir)
    orders, customers = (
        apply_collation(df, CASE_INSENSITIVE)
        for df in (tables.orders, tables.customers)
    )
    staged = views.staged_orders(orders, customers)
    return status_mix(staged).withColumn(
        "status", normalize_text(col("status").cast("string"))
    )


def top_sellers(items: DataFrame, sellers: DataFrame, limit: int = 10) -> DataFrame:
    """Rank known sellers by revenue excluding freight, across all order statuses.

    The ranking needs only sums, so the expensive distinct order count is computed for the top sellers only.
    """
    sales = items.groupBy("seller_id").agg(
        count("*").alias("items"),
        count("price").alias("priced"),
        F.sum("price").alias("revenue"),
    )
    seller_metrics = weighted_join(
        sales, sellers.select("seller_id", "seller_state", "seller_city"), "seller_id"
    ).select(
        "seller_id",
        col("seller_state").alias("estado_vendedor"),
        col("seller_city").alias("cidade_vendedor"),
        (col("items") * col(COPIES)).alias("qtd_itens_vendidos"),
        (col("revenue") * col(COPIES)).cast("decimal(15,2)").alias("receita_total"),
        safe_divide(col("revenue"), col("priced"), precision=10).alias("ticket_medio"),
    )
    top_ranked = top_n(seller_metrics, limit, "receita_total", "seller_id")
    # Safe to broadcast: the row count is bounded by the limit.
    top_seller_orders = items.select("seller_id", "order_id").join(
        broadcast(top_ranked), "seller_id"
    )
    with_order_counts = top_seller_orders.groupBy(*top_ranked.columns).agg(
        count_distinct("order_id").alias("qtd_pedidos")
    )
    return top_n(with_order_counts, limit, "receita_total", "seller_id").select(
        "seller_id",
        "estado_vendedor",
        "cidade_vendedor",
        "qtd_pedidos",
        "qtd_itens_vendidos",
        "receita_total",
        "ticket_medio",
    )


def run_top_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ten sellers with the highest revenue."""
    tables = Tables(spark, data_dir)
    return top_sellers(tables.items, tables.sellers)


def score_distribution(clean_reviews: DataFrame) -> DataFrame:
    """Return the count and share of reviews per score, highest score first."""
    score_counts = clean_reviews.groupBy(col("review_score").alias("nota")).agg(
        count("*").alias("qtd_avaliacoes")
    )
    return with_share(score_counts, "qtd_avaliacoes").orderBy(desc("nota"))


def run_score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of review scores from 1 to 5."""
    return score_distribution(clean_and_cast_reviews(Tables(spark, data_dir).reviews))


def satisfaction(clean_reviews: DataFrame) -> DataFrame:
    """Return one row summarizing the mean score and the satisfied, neutral and dissatisfied reviews."""
    return clean_reviews.agg(*score_aggregates(col("review_score")))


def run_satisfaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report overall customer satisfaction."""
    return satisfaction(clean_and_cast_reviews(Tables(spark, data_dir).reviews))
