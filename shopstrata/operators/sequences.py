"""Running sums and lag/lead values over ordered groups of any size.

A window processes a whole group in one task. That is the fastest plan for small groups but a
bottleneck for skewed ones, so large groups are split into chunks of consecutive rows. Each chunk is
scanned independently, and one summary row per chunk propagates sums and lag/lead values across boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lag,
    lead,
    max_by,
    min_by,
    monotonically_increasing_id,
    struct,
    when,
    zeroifnull,
)

from shopstrata.operators.skew import MAX_GROUP_ROWS, transform_by_group_size
from shopstrata.sources.scratch import materialize


@dataclass(frozen=True)
class ScanSpec:
    """Window columns to add, partitioned by ``keys`` and sorted by ``order``; only identical rows may tie.

    Each mapping is from output column name to input expression: ``running`` sums up to and including the
    current row, ``totals`` sums the whole group, and ``previous`` and ``following`` apply lag and lead.
    Summed values must not be null.
    """

    keys: Sequence[str]
    order: Sequence[Column | str]
    running: Mapping[str, Column] = field(default_factory=dict)
    totals: Mapping[str, Column] = field(default_factory=dict)
    previous: Mapping[str, Column] = field(default_factory=dict)
    following: Mapping[str, Column] = field(default_factory=dict)


Scanner = Callable[[DataFrame, ScanSpec], DataFrame]


def scan_whole(rows: DataFrame, scan: ScanSpec) -> DataFrame:
    """Evaluate ``scan`` with standard window functions, for groups known to be small."""
    window = Window.partitionBy(*scan.keys).orderBy(*scan.order)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.withColumns(
        {
            name: F.sum(value).over(running_window)
            for name, value in scan.running.items()
        }
        | {
            name: F.sum(value).over(Window.partitionBy(*scan.keys))
            for name, value in scan.totals.items()
        }
        | {name: lag(value).over(window) for name, value in scan.previous.items()}
        | {name: lead(value).over(window) for name, value in scan.following.items()}
    )


def scan_in_chunks(
    rows: DataFrame, scan: ScanSpec, chunk_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Evaluate ``scan`` in chunks of at most ``chunk_rows`` rows. Keys must be non-null; the key list may be empty."""
    ordered = rows.orderBy(*scan.keys, *scan.order).withColumn(
        "_position", monotonically_increasing_id()
    )
    chunked = materialize(ordered, "ordered").withColumn(
        "_chunk", expr(f"_position div {chunk_rows}")
    )
    chunk_keys = [*scan.keys, "_chunk"]

    # Wrap lag/lead values in a struct to distinguish a chunk boundary from a null value.
    chunk_scan = replace(
        scan,
        keys=chunk_keys,
        order=["_position"],
        totals={},
        previous={
            name: struct(value.alias("value")) for name, value in scan.previous.items()
        },
        following={
            name: struct(value.alias("value")) for name, value in scan.following.items()
        },
    )
    joined = scan_whole(chunked, chunk_scan).join(_carried(chunked, scan), chunk_keys)

    carryover = col("_carried")
    sums = {name: col(name) + zeroifnull(carryover[name]) for name in scan.running}
    sums |= {name: carryover[name] for name in scan.totals}
    lag_lead_columns = {
        name: when(col(name).isNull(), carryover[name]).otherwise(col(name)["value"])
        for name in [*scan.previous, *scan.following]
    }
    return joined.withColumns(sums | lag_lead_columns).select(
        *rows.columns, *sums, *lag_lead_columns
    )


def _carried(chunked: DataFrame, scan: ScanSpec) -> DataFrame:
    """Return each chunk's running-sum offsets, group totals and boundary values from adjacent chunks."""
    summaries = chunked.groupBy(*scan.keys, "_chunk").agg(
        *[
            F.sum(value).alias(name)
            for name, value in {**scan.running, **scan.totals}.items()
        ],
        *[
            max_by(value, "_position").alias(name)
            for name, value in scan.previous.items()
        ],
        *[
            min_by(value, "_position").alias(name)
            for name, value in scan.following.items()
        ],
    )
    window = Window.partitionBy(*scan.keys).orderBy("_chunk")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    carryover = struct(
        *[F.sum(name).over(preceding_window).alias(name) for name in scan.running],
        *[
            F.sum(name).over(Window.partitionBy(*scan.keys)).alias(name)
            for name in scan.totals
        ],
        *[lag(name).over(window).alias(name) for name in scan.previous],
        *[lead(name).over(window).alias(name) for name in scan.following],
    )
    return summaries.select(*scan.keys, "_chunk", carryover.alias("_carried"))


def transform_sequences(
    rows: DataFrame,
    key: str,
    transform: Callable[[DataFrame, Scanner], DataFrame],
    chunk_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Apply ``transform(rows, scanner)`` to all groups of a non-null ``key``, chunking only the large ones."""
    chunked_scanner = partial(scan_in_chunks, chunk_rows=chunk_rows)
    return transform_by_group_size(
        rows,
        key,
        lambda groups: transform(groups, scan_whole),
        lambda groups: transform(groups, chunked_scanner),
        chunk_rows,
    )
