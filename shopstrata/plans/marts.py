"""The mart layer: reports for the standard business questions, and a denormalized order fact table."""

from __future__ import annotations

import threading
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, max_by, struct, zeroifnull
from pyspark.sql.types import DateType, LongType

from shopstrata import views
from shopstrata.functions.collation import normalize_text, normalize_text_columns
from shopstrata.functions.decimals import MONEY, money_sum
from shopstrata.operators.frames import union_all
from shopstrata.operators.joins import lookup
from shopstrata.plans.staging import (
    CATEGORIES_TABLE,
    ORDERS_TABLE,
    STAGING_TABLES,
    RawReader,
    stage,
)
from shopstrata.quality.results import validate_share_total
from shopstrata.reports import questions
from shopstrata.session import run_concurrently
from shopstrata.sources.reviews import clean_and_cast_reviews
from shopstrata.sources.schemas import (
    CLEAN_REVIEWS,
    ORDER_ITEMS,
    PAYMENTS,
    REVIEWS,
    SELLERS,
    TableSpec,
)
from shopstrata.sources.scratch import materialize
from shopstrata.sources.tables import Tables
from shopstrata.sources.warehouse import Warehouse

ORDER_FACTS_TABLE = "mart.order_facts"
STAGED_REVIEWS_TABLE = "staging.reviews_limpo"
MONTHLY_ORDERS = TableSpec(
    "monthly_orders", {"month": DateType(), "pedidos": LongType()}
)


@dataclass(frozen=True)
class Mart:
    """A mart definition. ``inputs`` are raw table specs or warehouse table names, in ``report``'s argument order.

    ``is_distribution`` marks a report that includes every group, so its percentages must sum to 100.
    """

    name: str
    report: Callable[..., DataFrame]
    inputs: tuple[TableSpec | str, ...]
    is_distribution: bool = False

    @property
    def table(self) -> str:
        return f"mart.{self.name}"


def _compute_reporting_period_growth(months: DataFrame) -> DataFrame:
    return questions.monthly_growth_from_counts(
        months.filter(views.REPORTING_PERIOD.contains(col("month")))
    )


MARTS = (
    Mart("q01_payment_mix", questions.payment_mix, (PAYMENTS,), is_distribution=True),
    Mart("q02_repeat_rate", questions.repeat_rate, (ORDERS_TABLE,)),
    Mart("q03_top_states", questions.top_states, (ORDERS_TABLE,)),
    Mart("q04_top_months", questions.rank_months, (MONTHLY_ORDERS,)),
    Mart(
        "q05_top_categories",
        questions.top_categories,
        (ORDER_ITEMS, ORDERS_TABLE, CATEGORIES_TABLE),
    ),
    Mart("q06_mom_growth", _compute_reporting_period_growth, (MONTHLY_ORDERS,)),
    Mart("q07_delivery_time", questions.delivery_time, (ORDERS_TABLE,)),
    Mart("q08_status_mix", questions.status_mix, (ORDERS_TABLE,), is_distribution=True),
    Mart("q09_top_sellers", questions.top_sellers, (ORDER_ITEMS, SELLERS)),
    Mart(
        "q10a_score_distribution",
        questions.score_distribution,
        (CLEAN_REVIEWS,),
        is_distribution=True,
    ),
    Mart("q10b_satisfaction", questions.satisfaction, (CLEAN_REVIEWS,)),
)

# Each mart's key metric columns, as (label, count, amount, percentage).
_KEY_METRIC_COLUMNS = {
    "q01_payment_mix": (
        "tipo_pagamento",
        "qtd_transacoes",
        "valor_total",
        "percentual",
    ),
    "q02_repeat_rate": (None, "total_clientes", None, "taxa_recompra_pct"),
    "q03_top_states": ("estado", "qtd_clientes", None, "percentual"),
    "q04_top_months": ("ano_mes", "qtd_pedidos", None, None),
    "q05_top_categories": ("categoria", "qtd_vendida", "receita_total", "percentual"),
    "q06_mom_growth": ("ano_mes", "pedidos", None, "crescimento_mom_pct"),
    "q07_delivery_time": (
        "estado",
        "qtd_pedidos_entregues",
        "media_dias_entrega",
        None,
    ),
    "q08_status_mix": ("status", "qtd", None, "percentual"),
    "q09_top_sellers": ("seller_id", "qtd_itens_vendidos", "receita_total", None),
    "q10a_score_distribution": ("nota", "qtd_avaliacoes", None, "percentual"),
    "q10b_satisfaction": (None, "total_avaliacoes", "nota_media", "pct_satisfeitos"),
}


def with_monthly_orders(warehouse: Warehouse, raw: RawReader) -> RawReader:
    """Wrap a reader to also serve monthly staged order counts, computed on first use and shared by two marts."""
    lock = threading.Lock()
    get_monthly_orders = cache(
        lambda: materialize(
            questions.monthly_orders(warehouse.read(ORDERS_TABLE)), "months"
        )
    )

    def read(spec: TableSpec) -> DataFrame:
        if spec != MONTHLY_ORDERS:
            return raw(spec)
        with lock:
            return get_monthly_orders()

    return read


def publish(
    warehouse: Warehouse, mart: Mart, raw: RawReader, label: str | None = None
) -> DataFrame:
    """Overwrite one mart. If a distribution's percentages do not sum to 100, raise and keep the previous version."""
    inputs = [
        warehouse.read(source) if isinstance(source, str) else raw(source)
        for source in mart.inputs
    ]
    audit = (
        (lambda df: validate_share_total(mart.name, df))
        if mart.is_distribution
        else None
    )
    return warehouse.write(mart.table, mart.report(*inputs), label, audit)


def publish_marts(warehouse: Warehouse, raw: RawReader) -> None:
    """Stage the inputs and cleaned reviews once, then publish all marts. Raw and quarantine tables are unchanged."""

    def stage_table(table: str) -> DataFrame:
        if table == STAGED_REVIEWS_TABLE:
            return warehouse.write(table, clean_and_cast_reviews(raw(REVIEWS)))
        return stage(warehouse, table, raw)

    def read(spec: TableSpec) -> DataFrame:
        return (
            warehouse.read(STAGED_REVIEWS_TABLE) if spec == CLEAN_REVIEWS else raw(spec)
        )

    run_concurrently(
        warehouse.spark, stage_table, [*STAGING_TABLES, STAGED_REVIEWS_TABLE]
    )
    run_concurrently(
        warehouse.spark,
        partial(publish, warehouse, raw=with_monthly_orders(warehouse, read)),
        MARTS,
    )


def summarize_marts(warehouse: Warehouse) -> DataFrame:
    """Return each published mart's row count, with the sum of its count metric as a checksum."""
    return union_all(
        warehouse.read(f"mart.{name}").agg(
            lit(name).alias("mart"),
            F.count("*").alias("total"),
            zeroifnull(F.sum(count_column)).alias("checksum"),
        )
        for name, (_, count_column, _, _) in _KEY_METRIC_COLUMNS.items()
    )


def read_mart_key_metrics(warehouse: Warehouse) -> DataFrame:
    """Return the normalized ``label`` and the key count, amount and percentage of every published mart row."""

    def read_metrics(name: str) -> DataFrame:
        label, count, amount, share = (
            col(column) if column else lit(None) for column in _KEY_METRIC_COLUMNS[name]
        )
        values = (
            lit(name),
            normalize_text(label.cast("string")),
            count,
            amount.cast(MONEY),
            share.cast("decimal(6,2)"),
        )
        return (
            warehouse.read(f"mart.{name}")
            .select(*values)
            .toDF("mart", "label", "qtd", "amount", "pct")
        )

    return union_all(map(read_metrics, _KEY_METRIC_COLUMNS))


def run_mart_layer(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stage the raw tables once, publish all marts and return a summary of them."""
    warehouse = Warehouse.at(spark, target)
    publish_marts(warehouse, Tables(spark, data_dir).read)
    return summarize_marts(warehouse)


def run_collated_mart_layer(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish all marts, emulating a collation that ignores case and trailing spaces, and return their key metrics.

    Text columns, including IDs, are normalized on read so that joins and aggregations still use binary comparison.
    """
    warehouse = Warehouse.at(spark, target)
    tables = Tables(spark, data_dir)
    publish_marts(
        warehouse,
        lambda spec: (
            tables.reviews
            if spec == REVIEWS
            else normalize_text_columns(tables.read(spec))
        ),
    )
    return read_mart_key_metrics(warehouse)


def order_facts(
    orders: DataFrame,
    customers: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    reviews: DataFrame,
) -> DataFrame:
    """Return one row per order, with its customer, totals, main payment type and lowest review score.

    Each input is reduced to one row per order before the join to avoid double counting. The main
    payment is the largest one, with ties broken by the lowest sequence number.
    """
    item_totals = (
        views.deduplicate_items(items, "seller_id", "price", "freight_value")
        .groupBy("order_id")
        .agg(
            F.count("*").alias("item_count"),
            count_distinct("seller_id").alias("seller_count"),
            money_sum("price").alias("items_value"),
            money_sum("freight_value").alias("freight_value"),
        )
    )
    payment_priority = struct("payment_value", -col("payment_sequential").cast("long"))
    payment_totals = (
        views.deduplicate_payments(payments, "payment_type", "payment_value")
        .groupBy("order_id")
        .agg(
            money_sum("payment_value").alias("paid_value"),
            max_by("payment_type", payment_priority).alias("main_payment_type"),
        )
    )
    enriched_orders = lookup(
        views.to_reporting_orders(orders),
        views.to_reporting_customers(customers, "cliente_id", "estado"),
        "customer_id",
        "left",
    )
    return (
        views.distinct_orders(
            enriched_orders,
            "cliente_id",
            "estado",
            "status",
            "data_compra",
            "dias_entrega",
        )
        .join(item_totals, "order_id", "left")
        .join(payment_totals, "order_id", "left")
        .join(views.get_lowest_order_scores(reviews), "order_id", "left")
        .fillna(0, ["item_count", "seller_count"])
    )


def run_order_facts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write a denormalized table with one row per order, for analysts to query without joins."""
    tables = Tables(spark, data_dir)
    facts = order_facts(
        tables.orders, tables.customers, tables.items, tables.payments, tables.reviews
    )
    return Warehouse.at(spark, target).write(ORDER_FACTS_TABLE, facts)
