"""Running totals that count each record exactly once, however often or late its duplicates arrive."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shopstrata.sources.scratch import materialize
from shopstrata.streaming.sinks import Sinks

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class RunningTotals:
    """A small table of sums grouped by ``keys``. ``columns`` is its DDL schema; ``finish`` adds derived columns."""

    table: str
    columns: str
    keys: Sequence[str]
    finish: Transform = lambda sums: sums


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. Requires update mode.

    ``dropDuplicates`` would shuffle every duplicate of a row to the same task, whereas an aggregation
    combines them map-side first. A row is new if all of its occurrences come from a single batch.
    """
    grouped = stream_df.withColumn("_batch", current_timestamp()).groupBy(
        *stream_df.columns
    )
    return (
        grouped.agg((F.min("_batch") == F.max("_batch")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


def start_running_totals(
    totals: RunningTotals,
    stream_df: DataFrame,
    aggregate: Transform,
    sinks: Sinks,
    on_new_rows: Callable[[DataFrame, int], object] | None = None,
) -> StreamingQuery:
    """Apply ``aggregate`` to each micro-batch's new rows and add the result to the stored ``totals``.

    Each table version is labeled with its batch ID, so a replayed batch is not double-counted.
    ``on_new_rows`` receives the new rows and batch ID before the write, possibly more than once per batch.
    """
    warehouse = sinks.warehouse
    schema = StructType.fromDDL(totals.columns)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        if warehouse.version(totals.table).label == str(batch_id):
            # Spark only commits a batch's state when the batch is consumed.
            batch_df.write.format("noop").mode("overwrite").save()
            return
        if on_new_rows:
            batch_df = materialize(batch_df, "arrivals")
            on_new_rows(batch_df, batch_id)
        delta = aggregate(batch_df)
        combined = (
            warehouse.read(totals.table).select(*delta.columns).unionByName(delta)
        )
        sums = combined.groupBy(*totals.keys).agg(
            *[F.sum(col).alias(col) for col in delta.drop(*totals.keys).columns]
        )
        warehouse.write(
            totals.table, totals.finish(sums).to(schema), label=str(batch_id)
        )

    warehouse.declare(totals.table, schema)
    return sinks.each_batch(
        totals.table, deduplicate_stream(stream_df), merge_batch, mode="update"
    )
