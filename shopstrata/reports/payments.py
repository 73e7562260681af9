"""Payment method and order cancellation reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from shopstrata import views
from shopstrata.functions.dates import month_label, start_of_month
from shopstrata.functions.decimals import mean, money_sum, percent
from shopstrata.operators.joins import lookup
from shopstrata.operators.summaries import with_share
from shopstrata.reports.questions import payment_totals
from shopstrata.sources.tables import Tables


def payment_share_by_month(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute payment count, value and share per purchase month and type. Duplicate orders cause no join fan-out."""
    order_months = views.purchases(orders).select(
        "order_id", start_of_month("data_compra").alias("ano_mes")
    )
    totals = payment_totals(lookup(payments, order_months, "order_id"), "ano_mes")
    return with_share(totals, "qtd_transacoes", within=["ano_mes"]).withColumn(
        "ano_mes", month_label("ano_mes")
    )


def run_payment_share_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the monthly share of each payment type."""
    tables = Tables(spark, data_dir)
    return payment_share_by_month(tables.payments, tables.orders)


def installment_mix(payments: DataFrame) -> DataFrame:
    """Aggregate credit card payments by number of installments, with shares of total count and value."""
    totals = (
        payments.filter(col("payment_type") == "credit_card")
        .groupBy(col("payment_installments").alias("installments"))
        .agg(
            count("*").alias("qtd_transacoes"),
            money_sum("payment_value").alias("valor_total"),
            mean("payment_value").alias("valor_medio"),
        )
    )
    return with_share(
        with_share(totals, "qtd_transacoes"), "valor_total", "value_pct", precision=18
    )


def run_installment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of credit card sales by number of installments."""
    return installment_mix(Tables(spark, data_dir).payments)


def cancellation_rates(staged: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute the rate of lost (canceled or unavailable) orders per state, per month and per payment type.

    An order is counted once under each payment type it used.
    """

    def build_group_key(dimension: str, value: Column) -> Column:
        return struct(lit(dimension).alias("dimension"), value.alias("dimension_value"))

    # Wrap the payment type in a struct because collect_set drops nulls.
    payment_types = payments.groupBy("order_id").agg(
        sort_array(collect_set(struct("payment_type"))).alias("types")
    )
    order_counts = (
        views.distinct_orders(
            staged.withColumn("month", start_of_month("data_compra")),
            "estado",
            "status",
            "month",
        )
        .join(payment_types, "order_id", "left")
        .groupBy("estado", "month", "status", "types")
        .count()
    )
    group_keys = concat(
        array(
            build_group_key("estado", col("estado")),
            build_group_key("ano_mes", month_label("month")),
        ),
        transform(
            coalesce("types.payment_type", array()),
            lambda payment_type: build_group_key("tipo_pagamento", payment_type),
        ),
    )
    canceled_count, unavailable_count = (
        F.sum(when(col("status") == status, col("count")).otherwise(0))
        for status in (views.CANCELED, views.UNAVAILABLE)
    )
    return (
        order_counts.select("status", "count", inline(group_keys))
        .groupBy("dimension", "dimension_value")
        .agg(
            F.sum("count").alias("qtd_pedidos"),
            canceled_count.alias("canceled"),
            unavailable_count.alias("unavailable"),
            percent(canceled_count + unavailable_count, F.sum("count")).alias(
                "lost_pct"
            ),
        )
    )


def run_cancellation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cancellation rates across dimensions, since the source data records no cancellation reason."""
    tables = Tables(spark, data_dir)
    return cancellation_rates(
        views.staged_orders(tables.orders, tables.customers, "estado"), tables.payments
    )
