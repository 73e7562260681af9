"""Delivery performance reports: delivery times, late orders, stage durations and backlog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    date_add,
    date_from_unix_date,
    date_sub,
    explode,
    greatest,
    inline,
    isnotnull,
    lead,
    least,
    lit,
    min_by,
    sequence,
    struct,
    to_date,
    unix_date,
    when,
)

from shopstrata import views
from shopstrata.functions.dates import Period, days_between, hours_between
from shopstrata.functions.decimals import mean, percent, safe_divide
from shopstrata.operators.frames import explode_cases
from shopstrata.operators.joins import lookup, row_weight
from shopstrata.operators.quantiles import compute_order_statistics, percentile_rank
from shopstrata.reports.questions import delivery_time
from shopstrata.sources.scratch import materialize
from shopstrata.sources.tables import Tables

# Start and end timestamp columns for each delivery stage.
STAGES = {
    "approval": ("data_compra", "data_aprovacao"),
    "handover": ("data_aprovacao", "data_envio"),
    "transit": ("data_envio", "data_entrega"),
}


def delivery_disparity(staged: DataFrame, regions: DataFrame) -> DataFrame:
    """Return the fastest and slowest states in ``regions`` by mean delivery days, or no rows if none has data."""
    mean_days = col("media_dias_entrega")
    state_stats = delivery_time(staged).join(
        regions.select(col("state_code").alias("estado")), "estado", "left_semi"
    )
    return state_stats.agg(
        min_by("estado", struct(mean_days, "estado")).alias("fastest_state"),
        F.min(mean_days).alias("fastest_days"),
        min_by("estado", struct(-mean_days, "estado")).alias("slowest_state"),
        F.max(mean_days).alias("slowest_days"),
        safe_divide(F.max(mean_days), F.min(mean_days), precision=10).alias("ratio"),
    ).filter(col("fastest_state").isNotNull())


def run_delivery_disparity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ratio of mean delivery times between the slowest and fastest states."""
    tables = Tables(spark, data_dir)
    return delivery_disparity(
        views.staged_orders(tables.orders, tables.customers, "estado"), tables.regions
    )


def delivery_percentiles(staged: DataFrame) -> DataFrame:
    """Compute the median, 90th and 99th percentiles of delivery days per state.

    Delivery days have low cardinality, so an exact per-state histogram is as compact and mergeable as a sketch.
    """
    histogram = (
        staged.filter(views.has_delivery_time())
        .groupBy("estado", "dias_entrega")
        .agg(F.sum(row_weight(staged)).alias("orders"))
    )
    state_window = Window.partitionBy("estado")
    histogram = histogram.withColumns(
        {
            "up_to": F.sum("orders").over(state_window.orderBy("dias_entrega")),
            "total": F.sum("orders").over(state_window),
        }
    )
    rank_conditions = {
        f"p{pct}": col("up_to") >= percentile_rank(pct)(col("total"))
        for pct in (50, 90, 99)
    }
    return histogram.groupBy("estado").agg(
        F.sum("orders").alias("qtd_pedidos_entregues"),
        *[
            F.min(when(condition, col("dias_entrega"))).alias(name)
            for name, condition in rank_conditions.items()
        ],
    )


def run_delivery_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivery time percentiles per state to show the long tail that the mean hides."""
    tables = Tables(spark, data_dir)
    return delivery_percentiles(
        views.staged_orders(tables.orders, tables.customers, "estado")
    )


def late_delivery_by_route(
    staged: DataFrame, items: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Compute mean delivery days and late orders by seller and customer state, counting each order once per route."""
    is_late = days_between("data_estimada", "data_entrega") > 0
    delivered = staged.filter(views.has_delivery_time()).withColumn("late", is_late)
    # Wrap the state in a struct because collect_set drops nulls.
    seller_states = collect_set(
        struct(col("seller_state").alias("estado_vendedor"))
    ).alias("origins")
    origins = (
        lookup(items, sellers.select("seller_id", "seller_state"), "seller_id")
        .groupBy("order_id")
        .agg(seller_states)
    )
    promised_count = count("late")
    late_count = count_if("late")
    return (
        views.distinct_orders(delivered, "estado", "dias_entrega", "late")
        .join(origins, "order_id")
        .select("*", inline("origins"))
        .groupBy("estado_vendedor", "estado")
        .agg(
            count("*").alias("qtd_pedidos"),
            mean("dias_entrega").alias("media_dias_entrega"),
            promised_count.alias("promised_orders"),
            late_count.alias("late_orders"),
            percent(late_count, promised_count).alias("late_pct"),
        )
    )


def run_late_delivery_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the late delivery rate for each state-to-state route."""
    tables = Tables(spark, data_dir)
    staged = views.staged_orders(tables.orders, tables.customers, "estado")
    return late_delivery_by_route(staged, tables.items, tables.sellers)


def stage_durations(staged: DataFrame) -> DataFrame:
    """Compute the mean, exact median and exact 90th percentile of hours per state and stage for delivered orders.

    An order is excluded from a stage if either timestamp is missing or the duration is negative.
    """
    stage_hours = {
        stage: hours_between(col(start), col(end))
        for stage, (start, end) in STAGES.items()
    }
    delivered = staged.filter(views.is_delivered())
    with_durations = delivered.withColumns(
        {stage: when(hours >= 0, hours) for stage, hours in stage_hours.items()}
    )
    durations = materialize(
        views.distinct_orders(with_durations, "estado", *STAGES).drop("order_id"),
        "stages",
    )

    ranks = {"p50_hours": percentile_rank(50), "p90_hours": percentile_rank(90)}
    state_stats = compute_order_statistics(
        durations, "estado", list(STAGES), ranks, grain=1
    )
    unpivoted = state_stats.unpivot("estado", list(STAGES), "stage", "found").filter(
        isnotnull("found")
    )
    column_mapping = {"count": "qtd_pedidos", "mean": "mean_hours"}
    return unpivoted.select("estado", "stage", "found.*").withColumnsRenamed(
        column_mapping
    )


def run_stage_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the time spent in approval, seller handover and carrier transit."""
    tables = Tables(spark, data_dir)
    return stage_durations(
        views.staged_orders(tables.orders, tables.customers, "estado")
    )


def order_backlog(
    staged: DataFrame, period: Period = views.REPORTING_PERIOD
) -> DataFrame:
    """Count open and overdue orders per day and state.

    A delivered order is open from its purchase date through the day before delivery, and overdue after
    its estimated delivery date. Counts are running sums of change events, so the cost per order does
    not depend on how long it stays open.
    """
    timestamp_cols = ["data_compra", "data_entrega", "data_estimada"]
    delivered = views.distinct_orders(
        staged.filter(views.has_delivery_time()), "estado", *timestamp_cols
    )
    start = greatest(to_date("data_compra"), lit(period.start))
    end = least(to_date("data_entrega"), lit(period.end))
    overdue_from = greatest(start, date_add(to_date("data_estimada"), 1))
    overdue_delta = (col("data_estimada").isNotNull() & (overdue_from < end)).cast(
        "int"
    )
    events = {
        "opens": {"day": start, "open": lit(1), "overdue": lit(0)},
        "gets_overdue": {
            "day": least(overdue_from, end),
            "open": lit(0),
            "overdue": overdue_delta,
        },
        "closes": {"day": end, "open": lit(-1), "overdue": -overdue_delta},
    }
    daily_deltas = (
        delivered.filter(start < end)
        .select("estado", explode_cases("event", events))
        .groupBy("estado", "day")
        .agg(F.sum("open").alias("open"), F.sum("overdue").alias("overdue"))
    )
    state_window = Window.partitionBy("estado").orderBy("day")
    running_totals = daily_deltas.withColumns(
        {
            "open_orders": F.sum("open").over(state_window),
            "overdue_orders": F.sum("overdue").over(state_window),
            "last_day": date_sub(lead("day").over(state_window), 1),
        }
    )
    days = explode(sequence(unix_date("day"), unix_date("last_day")))
    return (
        running_totals.filter(col("open_orders") > 0)
        .withColumn("dia", days)
        .select(
            date_from_unix_date("dia").alias("dia"),
            "estado",
            "open_orders",
            "overdue_orders",
        )
    )


def run_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily backlog of open and overdue orders."""
    tables = Tables(spark, data_dir)
    return order_backlog(views.staged_orders(tables.orders, tables.customers, "estado"))
