"""Top-down forecast of daily orders per state.

Most states have too few orders to model individually, so the total is forecast and then allocated by each
state's share. The total is a damped trend multiplied by day-of-week seasonality. The full history is used,
with exponentially decaying weights that halve every ``HALF_LIFE_WEEKS`` weeks.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_distinct,
    date_add,
    date_from_unix_date,
    datediff,
    explode,
    floor,
    greatest,
    least,
    lit,
    percentile,
    sequence,
    sqrt,
    to_date,
    transform,
    try_divide,
    unix_date,
    weekday,
    when,
    zeroifnull,
)

from shopstrata import views
from shopstrata.functions.dates import Period
from shopstrata.operators.frames import join_null_safe
from shopstrata.sources.scratch import materialize_with_metric
from shopstrata.sources.tables import Tables

FORECAST_PERIOD = Period(date(2018, 8, 1), date(2018, 9, 1))
HALF_LIFE_WEEKS = 6
TREND_DAMPING = 0.7
# Cap daily orders at this multiple of the weekday median (plus a noise margin) to avoid extrapolating promotions.
SPIKE_LIMIT = 1.5


def forecast_daily_orders(
    orders: DataFrame, period: Period = FORECAST_PERIOD
) -> DataFrame:
    """Return the ``forecast`` and actual order count for each day of ``period`` and each state seen before it.

    Only data from before the period is used for training. If the days leading up to the period have no orders
    in any state, the export is assumed to have stopped early, and the forecast continues from the last observed day.
    """
    daily = orders.groupBy(to_date("data_compra").alias("dia"), "estado")
    daily = daily.agg(count_distinct("order_id").alias("pedidos"))
    is_history = col("dia") < period.start
    last_day_offset = F.max(when(is_history, datediff("dia", lit(period.start))))
    daily, last_day_offset = materialize_with_metric(
        daily, "daily-orders", last_day_offset
    )
    history = daily.filter(is_history)
    end = period.start + timedelta(days=(last_day_offset or -1) + 1)

    states = history.groupBy("estado").agg(
        F.sum(col("pedidos") * _recency_weight(end)).alias("volume")
    )
    states = states.withColumn(
        "share", try_divide("volume", F.sum("volume").over(Window.partitionBy()))
    )
    days = states.withColumn("dia", explode(_date_range(lit(period.start), period.end)))
    days = days.withColumn("weekday", weekday("dia")).join(
        _fit_weekday_model(history, end), "weekday", "left"
    )

    weekly_total = col("level") + TREND_DAMPING * col("slope") * (
        _week_offset(period.start) - col("level_week")
    )
    forecast = greatest(weekly_total * col("weekday_share") * col("share"), lit(0.0))
    return join_null_safe(days, daily, ["dia", "estado"], "left").select(
        "dia",
        "estado",
        zeroifnull("pedidos").alias("pedidos"),
        forecast.alias("forecast"),
    )


def _date_range(start: Column, end: date) -> Column:
    epoch_days = sequence(unix_date(start), unix_date(lit(end)) - 1)
    return transform(epoch_days, lambda epoch_day: date_from_unix_date(epoch_day))


def _week_offset(start: date) -> Column:
    """Return the number of weeks from ``start`` to ``dia``, rounded down. Dates before ``start`` are negative."""
    return floor(datediff("dia", lit(start)) / 7)


def _recency_weight(end: date) -> Column:
    return F.pow(2.0, _week_offset(end) / HALF_LIFE_WEEKS)


def _fit_weekday_model(history: DataFrame, end: date) -> DataFrame:
    """Estimate each weekday's share of weekly orders and fit a weighted least-squares trend to the weekly totals."""
    first_day = date_add(lit(end), (F.min(_week_offset(end)) * 7).cast("int"))
    calendar = history.agg(explode(_date_range(first_day, end)).alias("dia"))
    totals = (
        calendar.join(history, "dia", "left")
        .groupBy("dia")
        .agg(zeroifnull(F.sum("pedidos")).alias("orders"))
    )

    # From here on there is one row per day. Scale the weights because percentile requires integer frequencies.
    median = percentile("orders", 0.5, ceil(_recency_weight(end) * 1e9)).over(
        Window.partitionBy(weekday("dia"))
    )
    noise_margin = 2 * sqrt(median + 1)
    totals = totals.withColumn(
        "orders", least("orders", SPIKE_LIMIT * median + noise_margin)
    )

    def weighted_sum(value: Column | int) -> Column:
        return F.sum(value * _recency_weight(end)).over(Window.partitionBy())

    def weighted_mean(value: Column) -> Column:
        return weighted_sum(value) / weighted_sum(1)

    week = _week_offset(end)
    weekly_rate = col("orders") * 7
    totals = totals.withColumns(
        {"level": weighted_mean(weekly_rate), "level_week": weighted_mean(week)}
    )
    centered_week = week - col("level_week")
    # Adding 1 regularizes the slope so that only a week or two of history cannot produce a steep trend.
    slope = weighted_mean(centered_week * weekly_rate) / (
        weighted_mean(centered_week * centered_week) + 1
    )
    totals = totals.withColumns(
        {
            "slope": slope,
            "share": try_divide(
                weekly_rate * _recency_weight(end), weighted_sum(weekly_rate)
            ),
        }
    )
    weekdays = totals.groupBy(
        weekday("dia").alias("weekday"), "level", "level_week", "slope"
    )
    return weekdays.agg(F.sum("share").alias("weekday_share"))


def run_order_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast a month of daily orders for every state."""
    tables = Tables(spark, data_dir)
    return forecast_daily_orders(
        views.staged_orders(tables.orders, tables.customers, "estado")
    )
