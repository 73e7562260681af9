"""Mix data sources to target weights using a low-discrepancy schedule.

Each source's documents are shuffled, concatenated for as many epochs as its target requires, and split
into fixed-size blocks. Each output slot maps to a point of the van der Corput sequence and is assigned to
the source whose cumulative weight range contains that point. A source's n-th slot receives its n-th block.
As a result, every source meets its target word count, and any contiguous range of the mix is proportional.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterable, Mapping
from fractions import Fraction
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    regexp_count,
    sequence,
    shiftright,
    struct,
    try_divide,
    xxhash64,
    zeroifnull,
)

from shopstrata.llm.tables import read_table
from shopstrata.llm.tasks import task_count
from shopstrata.operators.frames import join_null_safe
from shopstrata.operators.sequences import ScanSpec, scan_in_chunks
from shopstrata.sources.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
BLOCK_SIZE = 2048
MAX_EPOCHS = 3
# Sources are weighted individually and few in number, so their plan is built on the driver and broadcast.
MAX_SOURCES = 100_000
STANDARD_WEIGHTS = (5, 2, 1)

Source = str | None
Weights = Mapping[Source, float]

_SLOTS_PER_TASK = 2_000_000
_CELL_BITS = 12
_SOURCE_PLAN_SCHEMA = pa.schema(
    [("source", pa.string()), ("target", pa.float64())]
    + [
        (name, pa.int64())
        for name in ("source_size", "quota", "epochs", "first_point", "end_point")
    ]
)


class Mix(NamedTuple):
    """Three views of a source mix.

    ``documents`` reports the amount sampled (``taken``) per document, and ``pieces`` the word ranges in each ``slot``.
    ``rows`` repeats each input row, with all columns, once per time it is sampled; half or more counts as once.
    """

    documents: DataFrame
    pieces: DataFrame
    rows: DataFrame


def word_count(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return regexp_count(coalesce(text, lit("")), lit(WORD_PATTERN))


def cycled_weights(sources: Iterable[Source]) -> Weights:
    """Assign the standard weights round-robin to sources sorted by code point, nulls last."""
    return dict(
        zip(sorted(sources, key=_nulls_last_key), itertools.cycle(STANDARD_WEIGHTS))
    )


def _nulls_last_key(source: Source) -> tuple[bool, str]:
    return source is None, source or ""


def compute_capped_targets(
    sizes: Mapping[Source, int], weights: Weights, budget: float, max_epochs: float
) -> dict:
    """Allocate ``budget`` by weight, cap each source at ``max_epochs`` times its size, and redistribute the excess."""
    positive_weights = {
        source: Fraction(weights[source])
        for source in sizes
        if weights.get(source, 0) > 0
    }
    targets = dict.fromkeys(sizes, Fraction(0))
    remaining_budget = Fraction(budget)
    remaining_weight = sum(positive_weights.values())
    for source in sorted(
        positive_weights, key=lambda source: sizes[source] / positive_weights[source]
    ):
        targets[source] = min(
            remaining_budget * positive_weights[source] / remaining_weight,
            Fraction(max_epochs) * sizes[source],
        )
        remaining_budget = remaining_budget - targets[source]
        remaining_weight = remaining_weight - positive_weights[source]
    return targets


def mix_sources(
    documents: DataFrame,
    weights: Weights | Callable[[Iterable[Source]], Weights],
    share: float = 1.0,
    max_epochs: float = MAX_EPOCHS,
    block_size: int = BLOCK_SIZE,
    seed: int = 0,
    size: Column | None = None,
) -> Mix:
    """Mix ``documents`` (``doc_id``, ``source``, ``text``) to ``share`` of their total ``size`` (default: word count).

    Targets are rounded down, and one document per source may be truncated. Sources without a weight are not
    sampled. Null is a valid source and id. Null and empty texts have size 0 and are not sampled; long texts span
    multiple blocks. Rows with the same id and source count as one document with their combined size. Other columns
    are ignored, and empty input yields an empty mix. The result is deterministic for given rows and ``seed``.
    """
    row_sizes = documents.select(
        "doc_id", "source", (word_count("text") if size is None else size).alias("size")
    )
    doc_sizes = materialize(
        row_sizes.groupBy("doc_id", "source").agg(
            zeroifnull(F.sum("size")).alias("size")
        ),
        "sizes",
    )
    source_sizes = dict(doc_sizes.groupBy("source").sum("size").take(MAX_SOURCES + 1))
    if len(source_sizes) > MAX_SOURCES:
        raise ValueError(
            f"a mix can have {MAX_SOURCES} sources at most; merge the small ones"
        )

    weights = weights(source_sizes) if callable(weights) else weights
    targets = compute_capped_targets(
        source_sizes, weights, Fraction(share) * sum(source_sizes.values()), max_epochs
    )
    source_plan, num_slots = _plan_sources(
        documents.sparkSession, source_sizes, targets, block_size
    )
    planned_docs = join_null_safe(doc_sizes, broadcast(source_plan), ["source"])

    scheduled = _split_into_blocks(planned_docs, block_size, seed).join(
        schedule_slots(source_plan, num_slots), ["first_point", "block"]
    )
    pieces = scheduled.select(
        "slot", "offset", "source", "doc_id", "epoch", "start", "length"
    )
    sampled_sizes = pieces.groupBy("doc_id", "source").agg(
        F.sum("length").alias("taken")
    )
    report = join_null_safe(
        planned_docs, sampled_sizes, ["doc_id", "source"], "left"
    ).fillna({"taken": 0})
    report = report.select("doc_id", "size", "source_size", "target", "taken", "source")
    is_non_empty = col("text").rlike(WORD_PATTERN) if size is None else size > 0
    return Mix(
        report,
        pieces,
        _apply_sampling_cutoffs(documents.filter(is_non_empty), report, seed),
    )


def _plan_sources(
    spark: SparkSession, source_sizes: dict, targets: dict, block_size: int
) -> tuple[DataFrame, int]:
    """Return each source's plan, including its cumulative weight range in blocks, and the total block count."""
    rows, end_point = [], 0
    for source in sorted(source_sizes, key=_nulls_last_key):
        quota = math.floor(targets[source])
        first_point = end_point
        end_point = end_point + math.ceil(Fraction(quota, block_size))
        epochs = math.ceil(Fraction(quota, source_sizes[source] or 1))
        values = (
            source,
            float(targets[source]),
            source_sizes[source],
            quota,
            epochs,
            first_point,
            end_point,
        )
        rows.append(dict(zip(_SOURCE_PLAN_SCHEMA.names, values)))
    return (
        spark.createDataFrame(pa.Table.from_pylist(rows, _SOURCE_PLAN_SCHEMA)),
        end_point,
    )


def _shuffle_key(seed: int, epoch: Column) -> Column:
    """Return the pseudorandom sort key of a document within an epoch."""
    return xxhash64(lit(seed), epoch.cast("long"), "doc_id")


def _split_into_blocks(
    planned_docs: DataFrame, block_size: int, seed: int
) -> DataFrame:
    """Split documents into pieces across each source's numbered blocks. ``first_point`` identifies the source."""
    eligible = planned_docs.filter("size > 0 and quota > 0").drop(
        "target", "source_size", "end_point"
    )
    repeated = eligible.withColumn(
        "epoch", explode(sequence(lit(0), col("epochs") - 1))
    )
    with_sort_key = repeated.withColumn("draw", _shuffle_key(seed, col("epoch")))
    with_offsets = scan_in_chunks(
        with_sort_key,
        ScanSpec(["first_point"], ["epoch", "draw", "doc_id"], {"end": col("size")}),
    )

    doc_start = col("end") - col("size")
    doc_end = least("end", "quota")
    blocks = sequence(
        *[
            call_function("div", offset, lit(block_size))
            for offset in (doc_start, doc_end - 1)
        ]
    )
    block_start = col("block") * block_size
    piece_start = greatest(doc_start, block_start)
    piece_end = least(doc_end, block_start + block_size)
    doc_blocks = with_offsets.filter(doc_start < col("quota")).withColumn(
        "block", explode(blocks)
    )
    return doc_blocks.withColumns(
        {
            "offset": piece_start - block_start,
            "start": piece_start - doc_start,
            "length": piece_end - piece_start,
        }
    )


def schedule_slots(sources: DataFrame, num_slots: int) -> DataFrame:
    """Map each ``slot`` to its source's ``first_point`` and its rank among that source's slots (``block``).

    Scaled by a power of two, the van der Corput points are the bit-reversed sequence indices, so each
    integer in the range appears exactly once. Points past the last block are skipped. Ranks are computed
    directly from the points, which avoids sorting or grouping slots by source.
    """
    spark = sources.sparkSession
    num_bits = max(num_slots - 1, 1).bit_length()
    indices = spark.range(
        0,
        1 << num_bits,
        numPartitions=task_count(spark, 1 << num_bits, _SLOTS_PER_TASK),
    )
    bit_reversal_sql = " + ".join(
        f"shiftleft(shiftright(id, {bit}) & 1, {num_bits - 1 - bit})"
        for bit in range(num_bits)
    )
    points = indices.select(expr(bit_reversal_sql).alias("point")).filter(
        col("point") < num_slots
    )

    # Bin consecutive points into cells to turn the range join into an equi-join.
    shift = max(num_bits - _CELL_BITS, 0)
    cells = sequence(
        shiftright("first_point", shift), shiftright(col("end_point") - 1, shift)
    )
    ranges = sources.filter("first_point < end_point").select(
        "first_point", "end_point", explode(cells).alias("cell")
    )
    candidates = points.withColumn("cell", shiftright("point", shift)).join(
        broadcast(ranges), "cell"
    )
    return candidates.filter("first_point <= point and point < end_point").select(
        _count_earlier_points_below(f"{num_slots}L", num_bits).alias("slot"),
        "first_point",
        (
            _count_earlier_points_below("end_point", num_bits)
            - _count_earlier_points_below("first_point", num_bits)
        ).alias("block"),
    )


def _count_earlier_points_below(limit: str, num_bits: int) -> Column:
    """Count the points below ``limit`` that precede ``point`` in the sequence.

    For each set bit of ``point``, the points that match on all lower bits and have that bit unset come
    earlier. These are evenly spaced, so they can be counted with a division.
    """
    count_exprs = [
        f"getbit(point, {bit}) * shiftright({limit} - point % {1 << bit}L + {(2 << bit) - 1}L, {bit + 1})"
        for bit in range(num_bits)
    ]
    return expr(" + ".join(count_exprs))


def _apply_sampling_cutoffs(
    documents: DataFrame, report: DataFrame, seed: int
) -> DataFrame:
    """Repeat rows up to their source's (epoch, shuffle key) cutoff. Cutoffs are broadcast to avoid shuffling text."""
    last_epoch = (F.round(try_divide("taken", "size")) - 1).cast("int")
    cutoff = F.max(
        struct(last_epoch.alias("epoch"), _shuffle_key(seed, last_epoch).alias("draw"))
    ).alias("last")
    source_cutoffs = report.filter(last_epoch >= 0).groupBy("source").agg(cutoff)
    rows = documents.select("doc_id", "source", struct("*").alias("row"))
    num_copies = col("last.epoch") + (
        _shuffle_key(seed, col("last.epoch")) <= col("last.draw")
    ).cast("int")
    return join_null_safe(rows, broadcast(source_cutoffs), ["source"]).select(
        inline(array_repeat("row", num_copies))
    )


def run_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of words sampled per document for a corpus-sized mix with the standard weights."""
    return mix_sources(
        read_table(spark, data_dir, "documents"), cycled_weights
    ).documents
