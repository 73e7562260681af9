"""Validation of landed files before they are loaded.

The checks take a *lines* DataFrame: one row per physical line, with ``dataset``, ``file_name``,
``line_no`` and ``line``, as returned by :func:`shopstrata.sources.landing.read_landing`.
Undeclared datasets are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    coalesce,
    col,
    count,
    count_if,
    lit,
    transform,
    when,
)

from shopstrata.functions import csv_text
from shopstrata.functions.parsing import empty_as_null
from shopstrata.sources.csv_lines import (
    is_acceptable,
    is_record,
    reject_reason,
    strip_carriage_returns,
)
from shopstrata.sources.schemas import EXPORTS, LINE_EXPORTS, TableSpec
from shopstrata.sources.tables import Tables
from shopstrata.sources.warehouse import Warehouse

BAD_LINES_TABLE = "quarantine.bad_lines"
_FILE_KEY = ["dataset", "file_name"]


def _filter_datasets(lines: DataFrame, specs: Sequence[TableSpec]) -> DataFrame:
    return lines.filter(col("dataset").isin([spec.name for spec in specs]))


def _lookup_by_dataset(
    specs: Sequence[TableSpec], get_value: Callable[[TableSpec], object]
) -> Column:
    """Build a CASE expression that returns ``get_value(spec)`` for the spec matching each line's dataset."""
    first_spec, *other_specs = specs
    case_expr = when(col("dataset") == first_spec.name, lit(get_value(first_spec)))
    for spec in other_specs:
        case_expr = case_expr.when(col("dataset") == spec.name, lit(get_value(spec)))
    return case_expr


def _is_reject() -> Column:
    return is_record() & ~_lookup_by_dataset(LINE_EXPORTS, is_acceptable)


def bad_lines(lines: DataFrame) -> DataFrame:
    """Return every line that a load would reject, with its file, line number and ``reason``."""
    rejects = strip_carriage_returns(_filter_datasets(lines, LINE_EXPORTS)).filter(
        _is_reject()
    )
    return rejects.select(
        *_FILE_KEY,
        "line_no",
        _lookup_by_dataset(LINE_EXPORTS, reject_reason).alias("reason"),
        "line",
    )


def run_line_quarantine(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Quarantine the rejected lines so that they can be fixed and resubmitted."""
    rejects = bad_lines(Tables(spark, data_dir).csv_lines)
    return Warehouse.at(spark, target).write(BAD_LINES_TABLE, rejects.hint("rebalance"))


def check_reject_budgets(lines: DataFrame) -> DataFrame:
    """Return each file's record count, reject count, first rejected line number and error budget status."""
    flagged_lines = strip_carriage_returns(
        _filter_datasets(lines, LINE_EXPORTS)
    ).select(
        *_FILE_KEY,
        is_record().alias("is_record"),
        when(_is_reject(), col("line_no")).alias("bad_line"),
    )
    return flagged_lines.groupBy(*_FILE_KEY).agg(
        count_if("is_record").alias("records"),
        count("bad_line").alias("rejects"),
        (
            count("bad_line")
            <= _lookup_by_dataset(LINE_EXPORTS, lambda spec: spec.max_rejects)
        ).alias("within_budget"),
        F.min("bad_line").alias("first_bad_line"),
    )


def run_reject_budgets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each landed file's reject count against its error budget."""
    return check_reject_budgets(Tables(spark, data_dir).csv_lines)


def check_file_headers(lines: DataFrame) -> DataFrame:
    """Check that each file's header exactly matches the declared columns, and list missing or unexpected ones."""
    export_lines = _filter_datasets(lines, EXPORTS)
    headers = export_lines.filter(col("line_no") == 1).select(
        *_FILE_KEY, col("line").alias("header")
    )
    files = export_lines.select(*_FILE_KEY).distinct().join(headers, _FILE_KEY, "left")
    header_text = empty_as_null(
        csv_text.strip_carriage_return(csv_text.strip_byte_order_mark(col("header")))
    )
    column_names = transform(
        csv_text.split_fields_strictly(header_text), csv_text.unquote
    )
    files = files.withColumns(
        {
            "found": coalesce(column_names, array()),
            "declared": _lookup_by_dataset(EXPORTS, lambda spec: spec.names),
        }
    )
    return files.select(
        *_FILE_KEY,
        coalesce(col("header").startswith(csv_text.BYTE_ORDER_MARK), lit(False)).alias(
            "has_bom"
        ),
        (col("found") == col("declared")).alias("header_ok"),
        array_except("declared", "found").alias("missing"),
        F.filter("found", lambda name: ~array_contains("declared", name)).alias(
            "unexpected"
        ),
    )


def run_file_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find renamed or reordered columns, which a positional load would silently accept."""
    return check_file_headers(Tables(spark, data_dir).csv_lines)


def find_invalid_files(lines: DataFrame) -> DataFrame:
    """Return the files to fix before loading: those with an invalid header or that exceed their error budget."""
    files = check_file_headers(lines).join(
        check_reject_budgets(lines), _FILE_KEY, "left"
    )
    return files.filter(~col("header_ok") | ~col("within_budget")).drop("has_bom")
