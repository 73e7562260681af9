"""Idempotent streaming sinks for warehouse tables: replaying a micro-batch has no effect."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shopstrata.session import set_defaults
from shopstrata.sources.scratch import temporary_scratch
from shopstrata.sources.warehouse import Warehouse

# State store defaults, used unless the session overrides them: keep state on disk in RocksDB,
# checkpoint only the changelog, and skip the extra lookup per write that row count tracking needs.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_CHECKPOINT = "checkpoint"
# Prevents one thread from unsetting the state store config while another is starting a query.
_query_start_lock = threading.Lock()


@dataclass(frozen=True)
class Sinks:
    """Starts streaming queries that write to ``warehouse``, each checkpointed alongside its table.

    With a trigger ``interval`` such as ``"1 minute"``, queries run until stopped. Without one, they
    process all available input and terminate.
    """

    warehouse: Warehouse
    interval: str | None = None

    def append(self, table: str, stream_df: DataFrame) -> StreamingQuery:
        """Append each row exactly once, relying on the commit log of Spark's file sink."""
        path = self.warehouse.stream_target(table, stream_df.schema)
        return self._start(
            table, stream_df.writeStream.format("parquet").option("path", path)
        )

    def replace(self, table: str, totals: DataFrame) -> StreamingQuery:
        """Overwrite a small table with the complete result of a streaming aggregation after each micro-batch."""

        def overwrite_table(batch_df: DataFrame, _: int) -> None:
            self.warehouse.write(table, batch_df.repartition(1))

        self.warehouse.declare(table, totals.schema)
        return self.each_batch(table, totals, overwrite_table, mode="complete")

    def each_batch(
        self,
        table: str,
        stream_df: DataFrame,
        write_batch: Callable[[DataFrame, int], None],
        mode: str = "append",
        checkpoint: str = _CHECKPOINT,
    ) -> StreamingQuery:
        """Call ``write_batch`` with each micro-batch and its ID, cleaning up scratch tables after each call."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with temporary_scratch(self.warehouse.spark):
                write_batch(batch_df, batch_id)

        return self._start(
            table,
            stream_df.writeStream.outputMode(mode).foreachBatch(process_batch),
            checkpoint,
        )

    def _start(
        self, table: str, writer: DataStreamWriter, checkpoint: str = _CHECKPOINT
    ) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        with _query_start_lock, _apply_state_settings(self.warehouse.spark):
            return writer.trigger(**trigger).start(
                checkpointLocation=f"{self.warehouse.location(table)}/{checkpoint}"
            )


@contextmanager
def _apply_state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the state store defaults; a query copies the session config when it starts."""
    applied_keys = set_defaults(spark, STATE_SETTINGS)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def await_all(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in running:
            query.stop()
