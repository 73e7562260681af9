"""Streaming order counts and order status, computed from orders and their change events."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    lit,
    struct,
    to_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from shopstrata import views
from shopstrata.operators.joins import lookup
from shopstrata.plans.changes import winning_changes
from shopstrata.sources.schemas import ORDER_UPDATES, ORDERS
from shopstrata.sources.scratch import MAX_BROADCAST_ROWS, materialize_with_metric
from shopstrata.sources.tables import Tables
from shopstrata.sources.warehouse import Warehouse
from shopstrata.streaming.journals import Journal
from shopstrata.streaming.sinks import Sinks, await_all
from shopstrata.streaming.totals import RunningTotals, start_running_totals

DAILY_ORDERS = RunningTotals(
    "mart.live_daily_orders",
    "dia date, estado string, qtd_pedidos long, lost_orders long",
    keys=["dia", "estado"],
)
DAILY_CHANGES = RunningTotals(
    "mart.live_daily_changes",
    "dia date, on_time long, late long, delivered long, canceled long",
    keys=["dia"],
)
LATE_CHANGES = Journal("quarantine.late_order_updates")
ORDER_STATUS = Journal("staging.live_order_status", winning_changes)


def start_daily_orders(
    orders: DataFrame, customers: DataFrame, sinks: Sinks
) -> list[StreamingQuery]:
    """Maintain total and lost order counts by purchase date and state; ``customers`` is a static table.

    The streaming query only deduplicates. The join runs as a batch job so Spark can split skewed
    customer keys. Small batches prefilter customers with a broadcast semi join to avoid a full shuffle.
    """

    def count_orders(batch_df: DataFrame) -> DataFrame:
        new_orders, row_count = materialize_with_metric(
            batch_df.drop("order_id"), "new-orders", count("*")
        )
        customer_dim = views.to_reporting_customers(customers, "estado")
        if row_count <= MAX_BROADCAST_ROWS:
            customer_dim = customer_dim.join(
                broadcast(new_orders.select("customer_id")), "customer_id", "left_semi"
            )
        grouped = lookup(new_orders, customer_dim, "customer_id").groupBy(
            "dia", "estado"
        )
        return grouped.agg(
            count("*").alias("qtd_pedidos"),
            count_if(views.is_lost()).alias("lost_orders"),
        )

    events = views.purchases(orders).select(
        "order_id", "customer_id", "status", to_date("data_compra").alias("dia")
    )
    return [start_running_totals(DAILY_ORDERS, events, count_orders, sinks)]


def run_daily_order_stream(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Process all available orders and return the updated daily order counts."""
    warehouse = Warehouse.at(spark, target)
    tables = Tables(spark, data_dir)
    await_all(
        start_daily_orders(tables.stream(ORDERS), tables.customers, Sinks(warehouse))
    )
    return warehouse.read(DAILY_ORDERS.table)


def start_order_status(updates: DataFrame, sinks: Sinks) -> list[StreamingQuery]:
    """Maintain the latest change per order, regardless of arrival order. Each batch writes only its own latest.

    Deletes are retained as tombstones so that an older, late-arriving change cannot restore the order.
    """
    changes = views.to_reporting_orders(updates)
    changes = changes.select(
        "order_id", "update_id", "updated_at", "status", "dias_entrega", "is_deleted"
    )
    ORDER_STATUS.declare(sinks.warehouse, changes)
    return [
        sinks.each_batch(
            ORDER_STATUS.table, changes, partial(ORDER_STATUS.add, sinks.warehouse)
        )
    ]


def order_status(warehouse: Warehouse) -> DataFrame:
    """Return the stored status and delivery time of each order, excluding deleted orders."""
    return ORDER_STATUS.read(warehouse).filter(~col("is_deleted")).drop("is_deleted")


def run_order_status_stream(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Apply all available changes and return each order's current status and delivery time."""
    warehouse = Warehouse.at(spark, target)
    await_all(
        start_order_status(
            Tables(spark, data_dir).stream(ORDER_UPDATES), Sinks(warehouse)
        )
    )
    return order_status(warehouse)


def start_change_lateness(
    updates: DataFrame, sinks: Sinks, allowed_lateness: timedelta = timedelta(days=1)
) -> list[StreamingQuery]:
    """Maintain change counts by event date and quarantine late-arriving changes.

    Lateness is ``received_at - updated_at`` rather than watermark-based, so replays are deterministic.
    """
    is_late = col("received_at") - col("updated_at") > lit(allowed_lateness)
    events = updates.select(
        "update_id",
        to_date("updated_at").alias("dia"),
        is_late.alias("late"),
        when(~is_late & ~col("is_deleted"), col("order_status")).alias("status"),
        when(is_late, struct(*updates.columns)).alias("change"),
    )

    def quarantine_late_changes(changes: DataFrame, batch_id: int) -> None:
        LATE_CHANGES.add(
            sinks.warehouse, changes.filter("late").select("change.*"), batch_id
        )

    LATE_CHANGES.declare(sinks.warehouse, updates)
    return [
        start_running_totals(
            DAILY_CHANGES, events, _count_changes, sinks, quarantine_late_changes
        )
    ]


def _count_changes(changes: DataFrame) -> DataFrame:
    return changes.groupBy("dia").agg(
        count_if(~col("late")).alias("on_time"),
        count_if("late").alias("late"),
        count_if(views.is_delivered()).alias("delivered"),
        count_if(col("status") == views.CANCELED).alias("canceled"),
    )


def run_change_lateness_stream(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Update and return the daily counts of on-time and late order changes."""
    warehouse = Warehouse.at(spark, target)
    await_all(
        start_change_lateness(
            Tables(spark, data_dir).stream(ORDER_UPDATES), Sinks(warehouse)
        )
    )
    return warehouse.read(DAILY_CHANGES.table)
