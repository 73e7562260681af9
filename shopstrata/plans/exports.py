"""CSV export of cleaned reviews, for downstream systems that cannot load free text."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull

from shopstrata.sources.landing import scan_lines
from shopstrata.sources.reviews import clean_reviews, parse_review_records
from shopstrata.sources.schemas import CLEAN_REVIEWS
from shopstrata.sources.scratch import temporary_scratch

log = logging.getLogger(__name__)

# Use RFC 4180 quoting and preserve whitespace so values round-trip unchanged.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_MAX_ROWS_PER_CSV_FILE = 1_000_000


def export_clean_reviews(spark: SparkSession, source_path: str, export_dir: str) -> int:
    """Clean the reviews in ``source_path``, write them as CSV to a new ``export_dir``, and return the exported count."""
    observation = Observation()
    counts = [
        count_if(isnull("skipped")).alias("exported"),
        count("skipped").alias("skipped"),
    ]
    with temporary_scratch(spark):
        records = parse_review_records(scan_lines(spark, source_path), source_path)
        records = records.observe(
            observation,
            *counts,
            count_if(col("skipped") == "bad_header").alias("bad_header"),
        )
        cleaned = clean_reviews(records.filter("skipped IS NULL"))
        cleaned.write.options(
            **_CSV_OPTIONS, maxRecordsPerFile=_MAX_ROWS_PER_CSV_FILE
        ).csv(export_dir)
    log.info("exported %(exported)d reviews and skipped %(skipped)d", observation.get)
    if observation.get["bad_header"]:
        log.warning(
            "%(bad_header)d of the skipped reviews are in files whose header lacks a column",
            observation.get,
        )
    return observation.get["exported"]


def read_exported_reviews(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read the output of :func:`export_clean_reviews`; each file is small enough for a single task."""
    schema = ", ".join(
        f"{name} {'int' if name == 'review_score' else 'string'}"
        for name in CLEAN_REVIEWS.names
    )
    return spark.read.options(**_CSV_OPTIONS, multiLine=True).csv(export_dir, schema)
