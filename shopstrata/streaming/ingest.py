"""Incrementally ingest newly landed files into the raw layer without a full reload.

Files are tracked by path: a corrected file must land under a new name, and every file or multipart directory
must be fully written before it is moved into place. The stream contains only paths, so files loaded by the last
full build are skipped without being opened. Each micro-batch is validated like a full load and written to its
own partition in each table. Replaying a batch overwrites that partition, so writes are idempotent.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from shopstrata.plans.raw import (
    create_tables_if_missing,
    load_lines,
    load_target_table,
    file_audit_table,
)
from shopstrata.sources.files import FileStore
from shopstrata.sources.landing import file_name, scan_files, stream_paths
from shopstrata.sources.schemas import EXPORTS, TableSpec
from shopstrata.sources.warehouse import WHOLE_TABLE
from shopstrata.streaming.sinks import Sinks

_SERIES_PREFIX = "ingest-"


def start_ingest(
    landing_dir: str, sinks: Sinks, specs: Sequence[TableSpec] = EXPORTS
) -> list[StreamingQuery]:
    """Ingest each new file exactly once from the dataset subdirectories of ``landing_dir``, creating any missing."""
    file_store = FileStore(sinks.warehouse.spark, landing_dir)
    file_store.require(landing_dir)
    for spec in specs:
        file_store.make_folder(f"{landing_dir}/{spec.name}")
    return [
        _start(spec, file_store.qualified(f"{landing_dir}/{spec.name}"), sinks)
        for spec in specs
    ]


def _start(spec: TableSpec, location: str, sinks: Sinks) -> StreamingQuery:
    warehouse = sinks.warehouse
    table = load_target_table(spec)
    # A full build overwrites all earlier batches, so ingestion then restarts with a new ID and a fresh checkpoint.
    current_version = warehouse.version(table)
    is_resuming = current_version is not None and (
        current_version.label or ""
    ).startswith(_SERIES_PREFIX)
    ingest_id = (
        current_version.label if is_resuming else _SERIES_PREFIX + uuid.uuid4().hex
    )
    create_tables_if_missing(warehouse, spec)

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        loaded_files_df = warehouse.read(file_audit_table(spec), [WHOLE_TABLE]).filter(
            col("location") == location
        )
        new_files_df = batch_df.withColumn(
            "file_name", file_name(warehouse.spark, location)
        ).join(loaded_files_df, "file_name", "anti")
        if paths := [row["path"] for row in new_files_df.select("path").collect()]:
            load_lines(
                warehouse,
                scan_files(warehouse.spark, paths),
                spec,
                location,
                ingest_id,
                f"batch-{batch_id}",
            )

    return sinks.each_batch(
        table, stream_paths(warehouse.spark, location), load_batch, checkpoint=ingest_id
    )
