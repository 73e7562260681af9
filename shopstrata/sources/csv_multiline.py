"""Parallel reader for CSV files with multiline quoted fields. Columns are resolved by header name.

Spark's ``multiLine`` mode reads each file in a single task. Here each input split assembles its own lines
into records. Only boundary lines, which may belong to a record in the next or previous split, are deferred
and assembled in a second pass.

A quote that opens a field must close at the end of a field. Otherwise only that line is treated as malformed
and parsing resumes on the next line, so every line belongs to exactly one record.
"""

from __future__ import annotations

import itertools
import re
from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    col,
    count,
    count_if,
    get,
    isnotnull,
    lit,
    min_by,
    size,
    struct,
    transform,
    when,
)

from shopstrata.functions import csv_text
from shopstrata.functions.parsing import empty_as_null
from shopstrata.operators.frames import compute_once
from shopstrata.operators.tasks import map_rows
from shopstrata.sources.landing import (
    SPLIT_KEY,
    line_number,
    summarize_splits,
    starts_file,
)
from shopstrata.sources.scratch import (
    broadcast_if_small,
    materialize,
    materialize_with_metric,
)

# A quote still open after this many lines is treated as unterminated, which bounds memory usage per record.
MAX_RECORD_LINES = 20_000

_MATCH_COMPLETE_RECORD = re.compile(csv_text.RECORD).fullmatch
_MATCH_QUOTED_TEXT = re.compile(csv_text.QUOTED_TEXT).match

# (line number, text). For a record, these are its first line number and its full text.
Line = tuple[int, str]


def read_records(
    scanned_df: DataFrame,
    location: str,
    column_names: Sequence[str],
    required: Sequence[str] | None = None,
    max_lines: int = MAX_RECORD_LINES,
) -> DataFrame:
    """Parse lines scanned from ``location`` into records with string ``column_names`` and two validation flags.

    Each row includes ``file_name``, the starting ``line_no`` and the raw text (``record``). ``well_formed`` is true
    if all quotes are closed and the field count matches the header. ``header_complete`` is true if the header has
    all ``required`` columns. Empty and missing fields are null, and line breaks are normalized to line feeds.
    """
    lines_df = scanned_df.select(
        *SPLIT_KEY, starts_file().alias("starts_file"), "ordinal", "line"
    )
    schema = "path string, offset long, ordinal long, record string, is_loose boolean, lines int, lead string"
    assembled_df = materialize(
        map_rows(lines_df, partial(_assemble_split_records, max_lines), schema),
        "records",
    )
    first_record = F.min(
        when(isnotnull("lead"), struct("ordinal", col("lead").alias("record")))
    ).alias("first")
    splits_df = summarize_splits(
        assembled_df,
        location,
        first_record,
        count_if("is_loose").alias("loose"),
        size=F.sum("lines"),
    )
    splits_df, (split_count, boundary_line_count) = materialize_with_metric(
        splits_df, "splits", struct(count("*"), F.sum("loose"))
    )

    record_columns = ["file_name", line_number().alias("line_no"), "record"]
    joined_df = assembled_df.join(broadcast_if_small(splits_df, split_count), SPLIT_KEY)
    records_df = joined_df.filter("NOT is_loose").select(*record_columns)
    header_candidates_df = splits_df.select("*", "first.*").select(*record_columns)
    if boundary_line_count:
        boundary_df = (
            joined_df.filter("is_loose")
            .select(*record_columns)
            .repartition("file_name")
        )
        boundary_df = boundary_df.sortWithinPartitions("file_name", "line_no")
        reassembled_df = materialize(
            map_rows(
                boundary_df,
                partial(_assemble_boundary_records, max_lines),
                boundary_df.schema.toDDL(),
            ),
            "edges",
        )
        records_df = records_df.unionByName(reassembled_df)
        header_candidates_df = header_candidates_df.unionByName(reassembled_df)

    layouts_df = broadcast_if_small(
        _parse_header_layouts(
            header_candidates_df, column_names, required or column_names
        ),
        split_count,
    )
    rows = records_df.join(layouts_df, "file_name").filter(
        "line_no > header_line AND record != ''"
    )
    rows = compute_once(rows, {"fields": csv_text.split_fields(col("record"))})
    values = [
        empty_as_null(csv_text.unquote(get("fields", get("positions", i))))
        for i in range(len(column_names))
    ]
    return rows.select(
        "file_name",
        "line_no",
        "record",
        *[value.alias(name) for name, value in zip(column_names, values)],
        (
            (size("fields") == col("width"))
            & csv_text.is_fully_parsed(col("fields"), col("record"))
        ).alias("well_formed"),
        "header_complete",
    )


def _parse_header_layouts(
    candidates_df: DataFrame, column_names: Sequence[str], required: Sequence[str]
) -> DataFrame:
    """Return each file's header line number, field count and the index of each column (-1 if missing)."""
    headers = candidates_df.filter("record != ''").groupBy("file_name")
    headers = headers.agg(
        F.min("line_no").alias("header_line"),
        min_by("record", "line_no").alias("header"),
    )
    headers = headers.withColumn(
        "found", transform(csv_text.split_fields(col("header")), csv_text.unquote)
    )
    return headers.select(
        "file_name",
        "header_line",
        size("found").alias("width"),
        array(
            *[(array_position("found", name) - 1).cast("int") for name in column_names]
        ).alias("positions"),
        (size(array_except(lit(list(required)), "found")) == 0).alias(
            "header_complete"
        ),
    )


def _ends_inside_quotes(line: str) -> bool:
    """Return whether the first line of a record ends inside a quoted field."""
    return '"' in line and not _MATCH_COMPLETE_RECORD(line)


def _classify_continuation_line(line: str) -> str:
    """Classify a line that starts inside a quoted field as ``closes``, ``continues`` or ``breaks`` (malformed)."""
    quote_index = _MATCH_QUOTED_TEXT(line).end()
    if quote_index == len(line):
        return "continues"
    if line[quote_index + 1 : quote_index + 2] not in ("", ","):
        return "breaks"
    return "continues" if _ends_inside_quotes(line[quote_index + 1 :]) else "closes"


def _join_lines(
    lines: Iterable[Line], buffer: deque[Line], max_lines: int
) -> Iterator[Line]:
    """Assemble consecutive lines into records, leaving the lines of an unterminated final record in ``buffer``."""
    for line_no, line in lines:
        if len(buffer) >= max_lines:
            yield buffer.popleft()
            while buffer and not _ends_inside_quotes(buffer[0][1]):
                yield buffer.popleft()
        status = _classify_continuation_line(line) if buffer else None
        if status == "closes":
            yield buffer[0][0], "\n".join([*(text for _, text in buffer), line])
            buffer.clear()
            continue
        if status == "breaks":
            yield from buffer
            buffer.clear()
        if buffer or _ends_inside_quotes(line):
            buffer.append((line_no, line))
        else:
            yield line_no, line


def _read_leading_boundary(
    lines: Iterator[Line], lookahead: list[Line], max_lines: int
) -> Iterator[Line]:
    """Yield a split's leading lines that may continue an earlier record. Other consumed lines stay in ``lookahead``."""
    for line_no, line in lines:
        lookahead.append((line_no, line))
        status = _classify_continuation_line(line)
        if status == "breaks" or len(lookahead) >= max_lines:
            return
        if status == "closes":
            yield from lookahead
            lookahead.clear()
            if not _ends_inside_quotes(line):
                return
    yield from lookahead
    lookahead.clear()


def _assemble_split_records(max_lines: int, rows: Iterator[dict]) -> Iterator[tuple]:
    """Yield each split's records and boundary lines (``is_loose``), copying its first non-empty record to ``lead``."""
    for (*split_key, is_first_split), split_rows in itertools.groupby(
        rows, itemgetter(*SPLIT_KEY, "starts_file")
    ):
        lines, lookahead, buffer = (
            ((row["ordinal"], row["line"].removesuffix("\r")) for row in split_rows),
            [],
            deque(),
        )
        if not is_first_split:
            yield from (
                (*split_key, *line, True, 1, None)
                for line in _read_leading_boundary(lines, lookahead, max_lines)
            )
        has_first_record = False
        for ordinal, record in _join_lines(
            itertools.chain(lookahead, lines), buffer, max_lines
        ):
            yield *split_key, ordinal, record, False, record.count("\n") + 1, (
                None if has_first_record else record or None
            )
            has_first_record = has_first_record or record != ""
        yield from ((*split_key, *line, True, 1, None) for line in buffer)


def _assemble_boundary_records(max_lines: int, rows: Iterator[dict]) -> Iterator[tuple]:
    """Assemble boundary lines into records. A record never spans a gap in line numbers."""
    runs = itertools.groupby(
        enumerate(rows),
        lambda item: (item[1]["file_name"], item[1]["line_no"] - item[0]),
    )
    for (file_name, _), run in runs:
        lines, buffer = ((row["line_no"], row["record"]) for _, row in run), deque()
        yield from (
            (file_name, *record) for record in _join_lines(lines, buffer, max_lines)
        )
        yield from ((file_name, *line) for line in buffer)
