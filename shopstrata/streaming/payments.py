"""Streaming aggregation of the payment mix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shopstrata.operators.summaries import with_share
from shopstrata.reports.questions import payment_totals
from shopstrata.sources.schemas import PAYMENTS
from shopstrata.sources.tables import Tables
from shopstrata.sources.warehouse import Warehouse
from shopstrata.streaming.sinks import Sinks, await_all
from shopstrata.streaming.totals import RunningTotals, start_running_totals

PAYMENT_MIX = RunningTotals(
    "mart.live_payment_mix",
    "tipo_pagamento string, qtd_transacoes long, valor_total decimal(20,2), percentual decimal(5,2)",
    keys=["tipo_pagamento"],
    finish=lambda totals: with_share(totals, "qtd_transacoes"),
)


def start_payment_mix(payments: DataFrame, sinks: Sinks) -> list[StreamingQuery]:
    """Maintain transaction count, total value and share by payment type, ignoring duplicate payments."""
    return [
        start_running_totals(
            PAYMENT_MIX, payments.drop("payment_installments"), payment_totals, sinks
        )
    ]


def run_payment_mix_stream(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Process all available payments and return the updated payment mix."""
    warehouse = Warehouse.at(spark, target)
    await_all(
        start_payment_mix(Tables(spark, data_dir).stream(PAYMENTS), Sinks(warehouse))
    )
    return warehouse.read(PAYMENT_MIX.table)
