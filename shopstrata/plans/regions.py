"""The regional marts, which require the state-to-macro-region lookup table in addition to the exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct, zeroifnull

from shopstrata import views
from shopstrata.functions.decimals import money_or_zero
from shopstrata.operators.joins import weighted_join
from shopstrata.plans.marts import Mart
from shopstrata.plans.staging import ORDERS_TABLE
from shopstrata.reports.customers import region_share
from shopstrata.reports.delivery import delivery_disparity
from shopstrata.reports.sales import roll_up_order_items
from shopstrata.sources.schemas import CUSTOMERS, ORDER_ITEMS, ORDERS, STATE_REGIONS
from shopstrata.sources.warehouse import Warehouse

REGIONAL_INPUTS = (ORDERS, CUSTOMERS, ORDER_ITEMS, STATE_REGIONS)


def _build_raw_sales_rollup(*inputs: DataFrame) -> DataFrame:
    """Roll up raw sales, dropping only exact duplicates. Files enforce no keys, so distinct rows sharing one all count."""
    deduplicated_inputs = [
        df.select(*spec.names).distinct() for df, spec in zip(inputs, REGIONAL_INPUTS)
    ]
    orders, customers, items, regions = deduplicated_inputs
    staged_orders = weighted_join(
        views.purchases(orders),
        views.to_reporting_customers(customers, "cliente_id", "estado"),
        "customer_id",
    )
    return roll_up_order_items(
        views.get_delivered_items(
            items, staged_orders, "cliente_id", "estado", "data_compra"
        ),
        regions,
    )


REGION_SHARE_MART = Mart(
    "region_share", region_share, (ORDERS_TABLE, STATE_REGIONS), is_distribution=True
)
DELIVERY_DISPARITY_MART = Mart(
    "delivery_disparity", delivery_disparity, (ORDERS_TABLE, STATE_REGIONS)
)
SALES_ROLLUP_MART = Mart("sales_rollup", _build_raw_sales_rollup, REGIONAL_INPUTS)
REGIONAL_MARTS = (REGION_SHARE_MART, DELIVERY_DISPARITY_MART, SALES_ROLLUP_MART)


def summarize_regions(warehouse: Warehouse) -> DataFrame:
    """Return orders, customers, share and delivered sales per macro-region, with the overall fastest and slowest state."""
    sales = (
        warehouse.read(SALES_ROLLUP_MART.table)
        .filter("level = 1")
        .select("macro_region", "qtd_vendida", "receita_total")
    )
    extremes = warehouse.read(DELIVERY_DISPARITY_MART.table).select(
        struct("fastest_state", "slowest_state", "ratio")
    )
    regions = warehouse.read(REGION_SHARE_MART.table).join(
        sales, "macro_region", "left"
    )
    zero_filled_columns = {
        "qtd_vendida": zeroifnull("qtd_vendida"),
        "receita_total": money_or_zero("receita_total"),
    }
    return regions.withColumns(
        {**zero_filled_columns, "extremes": extremes.scalar()}
    ).select(*regions.columns, "extremes.*")
