"""Parse single-line CSV records by position against a declared schema, rejecting invalid lines with a reason.

The first matching reason is used: ``malformed`` for invalid quoting or a wrong field count, ``bad_value`` for
an unparseable or out-of-range number or timestamp, ``too_long`` for text over its length limit.
Empty fields are null and never an error, and nothing is trimmed. Spark's CSV parser would silently accept
many of these errors, so it only receives lines that have passed validation.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    count_if,
    expr,
    flatten,
    from_csv,
    isnotnull,
    isnull,
    min_by,
    struct,
    when,
)
from pyspark.sql.types import StringType

from shopstrata.functions.csv_text import (
    has_fields,
    text_field_pattern,
    value_field_pattern,
    strip_carriage_return,
)
from shopstrata.functions.parsing import pattern_for_type
from shopstrata.sources.files import FileStore
from shopstrata.sources.landing import (
    SPLIT_KEY,
    file_name,
    line_number,
    summarize_splits,
)
from shopstrata.sources.schemas import TableSpec
from shopstrata.sources.scratch import broadcast_if_small, materialize_with_metric

# RFC 4180 has no character for escaping the escape character. The parser requires one and defaults to
# NUL, so use a newline, which cannot occur within a line.
_CSV_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": "\n"}


class FileValidationResult(NamedTuple):
    """The typed rows with their ``file_name``, the rejected lines, and one validation result per file.

    Most accepted rows are in the ``finished`` Parquet files, which contain no other rows; ``accepted`` has the rest.
    """

    finished: list[str]
    accepted: DataFrame
    rejects: DataFrame
    verdicts: DataFrame


def strip_carriage_returns(lines: DataFrame) -> DataFrame:
    """Strip the trailing carriage return from each CRLF ``line``, as the other functions here expect."""
    return lines.withColumn("line", strip_carriage_return(col("line")))


def is_record() -> Column:
    """Return whether a numbered line is a data record, i.e. neither the header nor empty."""
    return (col("line_no") > 1) & (col("line") != "")


def is_acceptable(spec: TableSpec) -> Column:
    """Return whether ``line`` conforms to the declared schema."""
    return has_fields(col("line"), _field_patterns(spec, spec.limits))


def reject_reason(spec: TableSpec) -> Column:
    """Return the reason ``line`` fails schema validation, or null if it is valid."""
    return (
        when(is_acceptable(spec), None)
        .when(has_fields(col("line"), _field_patterns(spec, {})), "too_long")
        .when(
            has_fields(col("line"), [text_field_pattern()] * len(spec.names)),
            "bad_value",
        )
        .otherwise("malformed")
    )


def parse_record(spec: TableSpec) -> Column:
    """Parse a valid ``line`` into a struct of the declared columns."""
    return from_csv("line", spec.schema.simpleString(), _CSV_OPTIONS)


def check_files(
    scanned: DataFrame, spec: TableSpec, location: str, folder: str
) -> FileValidationResult:
    """Validate the lines ``scanned`` from ``location``. A file exceeding ``spec.max_rejects`` has no accepted rows.

    A file's reject count is known only once it has been fully read. The parsed lines are therefore written to a
    new ``folder``, partitioned by ``is_typed``, and only output files containing rows from a rejected file
    or a header parsed as data need to be filtered and rewritten.
    """
    parsed = _parse_lines(scanned, spec, location)
    parsed.write.partitionBy("is_typed").parquet(folder)
    lines = scanned.sparkSession.read.schema(parsed.schema).parquet(folder)
    lines = lines.withColumn("output", col("_metadata.file_name"))

    files_to_rewrite = array_distinct(
        flatten(collect_set(when(col("is_spoiled"), col("outputs"))))
    )
    splits, (split_count, files_to_rewrite) = materialize_with_metric(
        _validate_splits(lines, spec, location),
        "splits",
        struct(F.count("*"), files_to_rewrite),
    )
    lines_with_splits = lines.drop("file_name").join(
        broadcast_if_small(splits.drop("outputs"), split_count), SPLIT_KEY
    )
    records = lines_with_splits.withColumn("line_no", line_number()).filter(
        "line_no > 1 AND has_text"
    )
    accepted = records.filter("reason IS NULL AND within_budget")
    rows_to_rewrite = accepted.filter(
        col("is_typed") & col("output").isin(files_to_rewrite)
    )
    return FileValidationResult(
        finished=FileStore(scanned.sparkSession, folder).data_files(
            f"{folder}/is_typed=true", without=set(files_to_rewrite)
        ),
        accepted=accepted.filter("NOT is_typed")
        .unionByName(rows_to_rewrite)
        .select("file_name", *spec.names),
        rejects=records.filter("NOT is_typed AND reason IS NOT NULL").select(
            "file_name", "line_no", "reason", "line"
        ),
        verdicts=splits.filter("lines_before = 0").select(
            "file_name", "records", "rejects", "within_budget"
        ),
    )


def _parse_lines(scanned: DataFrame, spec: TableSpec, location: str) -> DataFrame:
    """Return each line's position with either its typed columns or its raw text and reject ``reason``.

    ``is_typed`` flags valid lines that do not look like a header.
    """
    validated = strip_carriage_returns(scanned).withColumn(
        "reason", reject_reason(spec)
    )
    parsed = validated.withColumn("record", when(isnull("reason"), parse_record(spec)))
    return parsed.select(
        *SPLIT_KEY,
        "ordinal",
        file_name(scanned.sparkSession, location).alias("file_name"),
        (col("line") != "").alias("has_text"),
        "reason",
        when(isnotnull("reason"), col("line")).alias("line"),
        "record.*",
        (isnull("reason") & ~col("line").contains(spec.names[0])).alias("is_typed"),
    )


def _validate_splits(lines: DataFrame, spec: TableSpec, location: str) -> DataFrame:
    """Return each split with its file-level ``records`` and ``rejects`` counts and ``within_budget`` flag.

    ``outputs`` lists the files holding the split's typed rows; ``is_spoiled`` means some of those rows must not be loaded.
    """
    conditions = {
        "records": col("has_text"),
        "rejects": expr("has_text AND reason IS NOT NULL"),
    }
    splits = summarize_splits(
        lines,
        location,
        *[
            count_if(condition).alias(metric)
            for metric, condition in conditions.items()
        ],
        *[
            min_by(condition, "ordinal").alias(f"starts_with_{metric}")
            for metric, condition in conditions.items()
        ],
        min_by("is_typed", "ordinal").alias("starts_typed"),
        collect_set(when(col("is_typed"), col("output"))).alias("outputs"),
    )
    # A file's first split starts with the header, which is neither a record nor a reject.
    counts_without_header = {
        metric: expr(f"{metric} - int(lines_before = 0 AND starts_with_{metric})")
        for metric in conditions
    }
    file_totals = {
        metric: F.sum(count).over(Window.partitionBy("file_name"))
        for metric, count in counts_without_header.items()
    }
    validated = splits.withColumns(file_totals).withColumn(
        "within_budget", col("rejects") <= spec.max_rejects
    )
    return validated.withColumn(
        "is_spoiled", expr("NOT within_budget OR (lines_before = 0 AND starts_typed)")
    )


def _field_patterns(spec: TableSpec, limits: dict[str, int]) -> list[str]:
    return [
        (
            text_field_pattern(limits.get(field.name))
            if isinstance(field.dataType, StringType)
            else value_field_pattern(pattern_for_type(field.dataType))
        )
        for field in spec.schema
    ]
