"""Sales reports by product, category, region and time period."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    desc,
    grouping_id,
    lag,
    lit,
    rank,
    row_number,
    to_date,
    unix_date,
    when,
    zeroifnull,
)

from shopstrata import views
from shopstrata.functions.dates import Period, month_label, start_of_month
from shopstrata.functions.decimals import money_or_zero, percent, safe_divide
from shopstrata.operators.frames import join_null_safe, explode_cases
from shopstrata.operators.frequent import find_heavy_hitters
from shopstrata.operators.joins import COPIES
from shopstrata.operators.summaries import top_n_per_group, with_growth, with_share
from shopstrata.sources.tables import Tables

_ROLLUP_KEYS = ("macro_region", "estado", "ano_mes")


def _weighted_revenue() -> Column:
    return money_or_zero(F.sum(col("price") * col(COPIES)))


def category_ranking(
    items: DataFrame, staged: DataFrame, categories: DataFrame
) -> DataFrame:
    """Rank every category by delivered item count and by revenue; ties share a rank."""
    category_sales = (
        views.get_delivered_items_with_category(items, staged, categories)
        .groupBy("categoria")
        .agg(
            F.sum(COPIES).alias("qtd_vendida"),
            _weighted_revenue().alias("receita_total"),
        )
    )
    return with_share(
        category_sales, "receita_total", "revenue_pct", precision=18
    ).withColumns(
        {
            "revenue_rank": rank().over(Window.orderBy(desc("receita_total"))),
            "volume_rank": rank().over(Window.orderBy(desc("qtd_vendida"))),
        }
    )


def run_category_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how categories rank by sales volume and by revenue."""
    tables = Tables(spark, data_dir)
    staged = views.staged_orders(tables.orders, tables.customers)
    return category_ranking(
        tables.items,
        staged,
        views.product_categories(tables.products, tables.translations),
    )


def category_growth(
    items: DataFrame,
    staged: DataFrame,
    categories: DataFrame,
    period: Period = views.REPORTING_PERIOD,
) -> DataFrame:
    """Compare each category's delivered revenue per purchase month with its previous month with sales."""
    period_orders = staged.filter(period.contains(col("data_compra"))).withColumn(
        "month", start_of_month("data_compra")
    )
    monthly_revenue = (
        views.get_delivered_items_with_category(
            items, period_orders, categories, "month"
        )
        .groupBy("categoria", "month")
        .agg(_weighted_revenue().alias("receita"))
        .select("categoria", month_label("month").alias("ano_mes"), "receita")
    )
    return with_growth(
        monthly_revenue,
        "ano_mes",
        "receita",
        "receita_mes_anterior",
        "crescimento_mom_pct",
        precision=24,
        within=["categoria"],
    )


def run_category_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report month-over-month revenue growth by category."""
    tables = Tables(spark, data_dir)
    staged = views.staged_orders(tables.orders, tables.customers)
    return category_growth(
        tables.items,
        staged,
        views.product_categories(tables.products, tables.translations),
    )


def peak_days(
    staged: DataFrame, baseline_days: int = 28, peak_factor: int = 2
) -> DataFrame:
    """Compare daily order counts with the moving average of the preceding days; days without orders count as 0."""
    daily_orders = staged.groupBy(to_date("data_compra").alias("dia")).agg(
        count_distinct("order_id").alias("pedidos")
    )
    baseline_window = Window.orderBy(unix_date("dia")).rangeBetween(-baseline_days, -1)
    daily_orders = daily_orders.withColumn(
        "earlier", zeroifnull(F.sum("pedidos").over(baseline_window))
    )
    baseline_total = col("earlier")
    scaled_orders = col("pedidos") * baseline_days
    return daily_orders.select(
        "dia",
        "pedidos",
        safe_divide(baseline_total, lit(baseline_days), precision=18).alias("baseline"),
        safe_divide(scaled_orders, baseline_total, precision=18).alias("lift"),
        ((baseline_total > 0) & (scaled_orders >= baseline_total * peak_factor)).alias(
            "is_peak"
        ),
    )


def run_peak_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days, such as Black Friday, with at least twice the average daily orders of the previous four weeks."""
    tables = Tables(spark, data_dir)
    return peak_days(views.staged_orders(tables.orders, tables.customers))


def top_products_per_state(
    items: DataFrame, staged: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the top products per customer state by delivered items, with their share of the state's items."""
    product_sales = (
        views.get_delivered_items(
            items.filter(col("product_id").isNotNull()), staged, "estado"
        )
        .groupBy("estado", "product_id")
        .agg(F.sum(COPIES).alias("qtd_vendida"))
    )
    # Aggregate totals separately to avoid skew: a window would send all products of the largest state to one task.
    state_totals = product_sales.groupBy("estado").agg(
        F.sum("qtd_vendida").alias("state_total")
    )
    top_products = top_n_per_group(
        product_sales,
        ["estado"],
        [desc("qtd_vendida"), "product_id"],
        limit,
        "product_rank",
    )
    share = percent(col("qtd_vendida"), col("state_total")).alias("percentual")
    return join_null_safe(top_products, state_totals, ["estado"]).select(
        "estado", "product_rank", "product_id", "qtd_vendida", share
    )


def run_top_products_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ten best-selling products in each state."""
    tables = Tables(spark, data_dir)
    return top_products_per_state(
        tables.items, views.staged_orders(tables.orders, tables.customers, "estado")
    )


def sales_rollup(staged: DataFrame, items: DataFrame, regions: DataFrame) -> DataFrame:
    """Roll up delivered sales from region, state and month (``level`` 3) to the grand total (``level`` 0).

    Duplicate rows count once. Customer counts are distinct at each level, so they are not additive.
    """
    orders_with_month = staged.filter(views.is_delivered()).withColumn(
        "ano_mes", start_of_month("data_compra")
    )
    delivered = views.distinct_orders(
        orders_with_month, "cliente_id", "estado", "ano_mes"
    )
    order_totals = views.aggregate_order_items(
        items, ["price"], {"items": count("*"), "revenue": F.sum("price")}
    )
    # Pre-aggregate so each customer's window partition stays small regardless of their order count.
    customer_sales = (
        delivered.join(order_totals, "order_id")
        .groupBy("cliente_id", "estado", "ano_mes")
        .agg(
            count("*").alias("orders"),
            F.sum("items").alias("items"),
            F.sum("revenue").alias("revenue"),
        )
    )
    sales = views.with_region(customer_sales, regions).withColumn(
        "new_from", _first_occurrence_level()
    )
    # Count first occurrences, since a distinct count would shuffle every customer once per level.
    customer_count = count(when(col("new_from") <= _rollup_level(), col("cliente_id")))
    return _roll_up(
        sales,
        F.sum("orders"),
        customer_count,
        F.sum("items"),
        money_or_zero(F.sum("revenue")),
    )


def roll_up_order_items(delivered_items: DataFrame, regions: DataFrame) -> DataFrame:
    """Like :func:`sales_rollup`, but for weighted delivered items, where an order may have multiple customers."""
    sales = views.with_region(delivered_items, regions).withColumn(
        "ano_mes", start_of_month("data_compra")
    )
    order_count = count_distinct("order_id")
    customer_count = count_distinct("cliente_id")
    return _roll_up(
        sales, order_count, customer_count, F.sum(COPIES), _weighted_revenue()
    )


def _first_occurrence_level() -> Column:
    """Return the coarsest rollup level at which a row is the customer's first occurrence in its group.

    The row is then also the first occurrence at every finer level.
    """
    customer_window = Window.partitionBy("cliente_id").orderBy(*_ROLLUP_KEYS)
    first_level = when(row_number().over(customer_window) == 1, 0)
    for level, key in enumerate(_ROLLUP_KEYS, start=1):
        first_level = first_level.when(
            ~lag(key).over(customer_window).eqNullSafe(col(key)), level
        )
    return first_level


def _rollup_level() -> Column:
    return len(_ROLLUP_KEYS) - bit_count(grouping_id())


def _roll_up(
    sales: DataFrame,
    order_count: Column,
    customer_count: Column,
    item_count: Column,
    revenue: Column,
) -> DataFrame:
    measures = {
        "qtd_pedidos": order_count,
        "qtd_clientes": customer_count,
        "qtd_vendida": item_count,
        "receita_total": revenue,
    }
    return (
        sales.rollup(*_ROLLUP_KEYS)
        .agg(
            _rollup_level().alias("level"),
            *[measure.alias(name) for name, measure in measures.items()],
        )
        .withColumn("ano_mes", month_label("ano_mes"))
        .select("level", *_ROLLUP_KEYS, *measures)
    )


def run_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivered sales by region, state and month, with subtotals."""
    tables = Tables(spark, data_dir)
    staged = views.staged_orders(
        tables.orders, tables.customers, "cliente_id", "estado"
    )
    return sales_rollup(staged, tables.items, tables.regions)


def dominant_ids(
    items: DataFrame, min_share: float = 0.002, tolerance: float = 0.001
) -> DataFrame:
    """Find products and sellers whose share of item rows reaches ``min_share``, with approximate row counts."""
    id_columns_by_kind = {
        "product": {"heavy_id": col("product_id")},
        "seller": {"heavy_id": col("seller_id")},
    }
    heavy_hitters = find_heavy_hitters(
        items.select(explode_cases("kind", id_columns_by_kind)),
        "kind",
        "heavy_id",
        min_share,
        tolerance,
    )
    return heavy_hitters.select(
        "kind",
        "heavy_id",
        col("estimate").alias("approx_rows"),
        col("total").alias("total_rows"),
    )


def run_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the products and sellers that dominate sales, estimated in a single pass with bounded memory."""
    return dominant_ids(Tables(spark, data_dir).items)
