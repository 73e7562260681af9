"""Convert raw reviews to typed records in two steps.

*Cleaning* drops the comment columns, filters out reviews without a valid score and trims the timestamp strings.
*Casting* then applies the declared schema; rows that fail are rejected and count against an error budget.
Neither step deduplicates rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, when

from shopstrata.functions.parsing import empty_as_null, exceeds_length
from shopstrata.functions.reviews import (
    is_invalid_timestamp,
    parse_review_timestamp,
    trim_timestamp_text,
    parse_score,
)
from shopstrata.operators.frames import any_of
from shopstrata.sources.csv_lines import FileValidationResult
from shopstrata.sources.csv_multiline import read_records
from shopstrata.sources.files import FileStore
from shopstrata.sources.landing import scan_lines
from shopstrata.sources.schemas import CLEAN_REVIEWS, REVIEWS

ID_COLUMNS = ("review_id", "order_id")
TIME_COLUMNS = ("review_creation_date", "review_answer_timestamp")


def read_review_files(spark: SparkSession, location: str) -> DataFrame:
    """Read well-formed records from landed review files as strings, including comments and ``file_name``."""
    records_df = read_records(scan_lines(spark, location), location, REVIEWS.names)
    return records_df.filter("well_formed").select("file_name", *REVIEWS.names)


def parse_review_records(scanned: DataFrame, location: str) -> DataFrame:
    """Parse scanned review files into records with their source position, raw text and any skip reason.

    ``skipped`` is ``bad_header`` (the file lacks a required column), ``malformed``, ``bad_score`` or null.
    """
    skip_reason = (
        when(~col("header_complete"), "bad_header")
        .when(~col("well_formed"), "malformed")
        .when(parse_score(col("review_score")).isNull(), "bad_score")
    )
    records_df = read_records(
        scanned, location, REVIEWS.names, required=CLEAN_REVIEWS.names
    )
    return records_df.select(
        "file_name", "line_no", "record", *REVIEWS.names, skip_reason.alias("skipped")
    )


def check_review_files(
    scanned: DataFrame, location: str, folder: str
) -> FileValidationResult:
    """Write the records of scanned review files to a new ``folder`` and return the validation result.

    Every parseable record is accepted without cleaning. The rejects are the records that cleaning skips,
    including those with an invalid score, and do not count against an error budget.
    """
    is_parseable = isnull("skipped") | (col("skipped") == "bad_score")
    rejected_text = when(isnotnull("skipped"), col("record"))
    parsed_df = parse_review_records(scanned, location).withColumns(
        {"record": rejected_text, "is_read": is_parseable}
    )
    parsed_df.write.partitionBy("is_read").parquet(folder)
    records_df = scanned.sparkSession.read.schema(parsed_df.schema).parquet(folder)
    count_exprs = count("*").alias("records"), count("skipped").alias("rejects")
    return FileValidationResult(
        finished=FileStore(scanned.sparkSession, folder).data_files(
            f"{folder}/is_read=true"
        ),
        accepted=records_df.select("file_name", *REVIEWS.names).limit(0),
        rejects=records_df.filter("skipped IS NOT NULL").select(
            "file_name", "line_no", "skipped", "review_id", "record"
        ),
        verdicts=records_df.groupBy("file_name").agg(
            *count_exprs, lit(True).alias("within_budget")
        ),
    )


def clean_reviews(reviews_df: DataFrame) -> DataFrame:
    """Select the ID, score and timestamp columns of reviews with a valid score. Timestamps remain strings."""
    cleaned_df = reviews_df.select(
        *ID_COLUMNS,
        parse_score(col("review_score")).alias("review_score"),
        *[trim_timestamp_text(col(name)).alias(name) for name in TIME_COLUMNS],
    )
    return cleaned_df.filter(col("review_score").isNotNull())


def reject_reason() -> Column:
    """Return a review's schema violation (``id_too_long`` or ``bad_date``), or null if it is valid."""
    is_id_too_long = any_of(
        exceeds_length(col(name), limit) for name, limit in CLEAN_REVIEWS.limits.items()
    )
    has_invalid_date = any_of(is_invalid_timestamp(col(name)) for name in TIME_COLUMNS)
    return when(is_id_too_long, "id_too_long").when(has_invalid_date, "bad_date")


def get_rejected_reviews(cleaned_df: DataFrame) -> DataFrame:
    """Return the cleaned reviews that fail schema validation, with a ``reason`` column."""
    return cleaned_df.withColumn("reason", reject_reason()).filter(
        col("reason").isNotNull()
    )


def cast_valid_reviews(cleaned_df: DataFrame) -> DataFrame:
    """Cast the cleaned reviews that pass validation to the declared schema. Empty strings become null."""
    return cleaned_df.filter(reject_reason().isNull()).withColumns(
        {name: empty_as_null(col(name)) for name in ID_COLUMNS}
        | {name: parse_review_timestamp(col(name)) for name in TIME_COLUMNS}
    )


def clean_and_cast_reviews(reviews_df: DataFrame) -> DataFrame:
    """Clean and cast raw reviews without enforcing an error budget."""
    return cast_valid_reviews(clean_reviews(reviews_df))
