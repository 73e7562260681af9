"""Streaming satisfaction metrics and bad review alerts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from shopstrata import views
from shopstrata.functions.dates import month_label, start_of_month
from shopstrata.functions.reviews import (
    is_dissatisfied,
    parse_review_timestamp,
    score_aggregates,
)
from shopstrata.operators.skew import adaptive_join
from shopstrata.sources.schemas import ORDERS, REVIEWS
from shopstrata.sources.scratch import materialize_for_join, materialize
from shopstrata.sources.tables import Tables
from shopstrata.sources.warehouse import Warehouse
from shopstrata.streaming.journals import Journal
from shopstrata.streaming.sinks import Sinks, await_all

SATISFACTION_TABLE = "mart.live_monthly_satisfaction"


def _deduplicate_alerts(matches: DataFrame) -> DataFrame:
    grouped = matches.groupBy("order_id", "data_entrega")
    return grouped.agg(
        F.min("first_answer").alias("first_answer"),
        F.min("lowest_score").alias("lowest_score"),
    )


ALERTS = Journal("mart.bad_review_alerts", _deduplicate_alerts)
# Delivery events populate ``data_entrega``; bad review events populate the other alert columns.
ALERT_EVENTS = Journal("staging.alert_events")


def start_satisfaction(reviews: DataFrame, sinks: Sinks) -> list[StreamingQuery]:
    """Maintain the mean score and score bands by creation month; unparseable dates get a null month."""
    totals = (
        views.scored_reviews(reviews)
        .groupBy(
            start_of_month(parse_review_timestamp(col("review_creation_date"))).alias(
                "ano_mes"
            )
        )
        .agg(*score_aggregates(col("review_score")))
        .withColumn("ano_mes", month_label("ano_mes"))
        .drop("pct_satisfeitos", "pct_insatisfeitos")
    )
    return [sinks.replace(SATISFACTION_TABLE, totals)]


def run_satisfaction_stream(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Process all available reviews and return the updated monthly satisfaction metrics."""
    warehouse = Warehouse.at(spark, target)
    await_all(
        start_satisfaction(Tables(spark, data_dir).stream(REVIEWS), Sinks(warehouse))
    )
    return warehouse.read(SATISFACTION_TABLE)


def start_bad_review_alerts(
    orders: DataFrame,
    reviews: DataFrame,
    sinks: Sinks,
    max_delay: timedelta = timedelta(days=30),
) -> list[StreamingQuery]:
    """Maintain one alert per delivered order with a score of 1 or 2 submitted within ``max_delay`` after delivery.

    Either side may arrive first, so both deliveries and bad reviews are persisted. Each micro-batch
    then joins all stored events for its orders, using a batch join that can split skewed order keys.
    """
    deliveries = (
        views.to_reporting_orders(orders)
        .filter(views.is_delivered())
        .select("order_id", "data_entrega")
    )
    bad_reviews = (
        views.scored_reviews(reviews)
        .filter(is_dissatisfied(col("review_score")))
        .select(
            "order_id",
            parse_review_timestamp(col("review_answer_timestamp")).alias(
                "first_answer"
            ),
            col("review_score").alias("lowest_score"),
        )
    )
    events = deliveries.dropna().unionByName(
        bad_reviews.dropna(), allowMissingColumns=True
    )
    review_delay = col("first_answer") - col("data_entrega")
    warehouse = sinks.warehouse

    def write_alerts(df: DataFrame, batch_id: int) -> None:
        keys = materialize_for_join(
            ALERT_EVENTS.add(warehouse, df, batch_id).select("order_id").distinct(),
            "orders",
        )
        history = materialize(
            warehouse.read(ALERT_EVENTS.table).join(keys, "order_id", "left_semi"),
            "events",
        )
        delivery_events, review_events = (
            history.select(*side.columns).dropna() for side in (deliveries, bad_reviews)
        )
        matches = adaptive_join(review_events, delivery_events.distinct(), "order_id")
        ALERTS.add(
            warehouse,
            matches.filter(review_delay.between(lit(timedelta(0)), lit(max_delay))),
            batch_id,
        )

    for journal in (ALERT_EVENTS, ALERTS):
        journal.declare(warehouse, events)
    return [sinks.each_batch(ALERTS.table, events, write_alerts)]


def run_bad_review_alerts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return orders that received a bad review within 30 days after delivery, for support follow-up."""
    warehouse = Warehouse.at(spark, target)
    tables = Tables(spark, data_dir)
    await_all(
        start_bad_review_alerts(
            tables.stream(ORDERS), tables.stream(REVIEWS), Sinks(warehouse)
        )
    )
    return ALERTS.read(warehouse)
