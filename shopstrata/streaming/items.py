"""Streaming ingestion of order item CSV lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from shopstrata.sources.csv_lines import (
    is_acceptable,
    is_record,
    reject_reason,
    parse_record,
    strip_carriage_returns,
)
from shopstrata.sources.schemas import CSV_LINES, ORDER_ITEMS
from shopstrata.sources.tables import Tables
from shopstrata.sources.warehouse import Warehouse
from shopstrata.streaming.sinks import Sinks, await_all

ITEMS_TABLE = "raw.streamed_order_items"
REJECTS_TABLE = "quarantine.streamed_order_items"


def start_item_load(lines: DataFrame, sinks: Sinks) -> list[StreamingQuery]:
    """Append valid order item lines to the raw table and invalid ones to the quarantine table.

    No error budget is enforced: a file may span many micro-batches, so it is never known to be complete.
    """
    records = strip_carriage_returns(
        lines.filter(col("dataset") == ORDER_ITEMS.name)
    ).filter(is_record())
    accepted = records.filter(is_acceptable(ORDER_ITEMS)).withColumn(
        "item", parse_record(ORDER_ITEMS)
    )
    rejected = records.filter(~is_acceptable(ORDER_ITEMS)).withColumn(
        "reason", reject_reason(ORDER_ITEMS)
    )
    return [
        sinks.append(ITEMS_TABLE, accepted.select("file_name", "line_no", "item.*")),
        sinks.append(
            REJECTS_TABLE, rejected.select("file_name", "line_no", "reason", "line")
        ),
    ]


def run_item_stream(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Ingest all available order item lines exactly once and return the raw table."""
    warehouse = Warehouse.at(spark, target)
    await_all(
        start_item_load(Tables(spark, data_dir).stream(CSV_LINES), Sinks(warehouse))
    )
    return warehouse.read(ITEMS_TABLE)
