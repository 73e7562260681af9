"""The raw layer: landed files loaded into typed tables, with invalid input quarantined under an error budget.

A load publishes its raw table last, so a published raw table implies that the quarantine writes completed.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StringType, StructField, StructType

from shopstrata.operators.frames import union_all
from shopstrata.sources import reviews
from shopstrata.sources.csv_lines import check_files
from shopstrata.sources.files import FileStore
from shopstrata.sources.landing import scan_lines
from shopstrata.sources.schemas import CLEAN_REVIEWS, LINE_EXPORTS, REVIEWS, TableSpec
from shopstrata.sources.scratch import temporary_scratch
from shopstrata.sources.tables import Tables, raw_table
from shopstrata.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Writes a DataFrame to the named warehouse table and returns the written rows.
Writer = Callable[..., DataFrame]

FILE_AUDIT_SCHEMA = "file_name string, records long, rejects long, within_budget boolean, location string"


def make_writer(
    warehouse: Warehouse, label: str | None = None, part: str | None = None
) -> Writer:
    """Return a writer for whole tables, or one ``part`` of each, that tags its writes with ``label``."""
    return partial(warehouse.write, label=label, part=part)


def reject_table(spec: TableSpec) -> str:
    """Return the name of the quarantine table that holds rejected records and their reject reasons."""
    return f"quarantine.{spec.name}"


def file_audit_table(spec: TableSpec) -> str:
    """Return the name of the audit table that records each landed file's location and error budget status."""
    return f"quarantine.{spec.name}_files"


def load_target_table(spec: TableSpec) -> str:
    """Return the name of the raw table that an export's load publishes last: for reviews, the cleaned table."""
    return raw_table(CLEAN_REVIEWS if spec == REVIEWS else spec)


def create_tables_if_missing(warehouse: Warehouse, spec: TableSpec) -> None:
    """Create empty tables for an export that has not been loaded yet, so downstream steps can read them."""
    warehouse.declare(file_audit_table(spec), StructType.fromDDL(FILE_AUDIT_SCHEMA))
    warehouse.declare(
        raw_table(spec),
        StructType([StructField("file_name", StringType()), *spec.schema]),
    )
    if spec == REVIEWS:
        warehouse.declare(load_target_table(spec), CLEAN_REVIEWS.schema)


def load_files(
    warehouse: Warehouse, spec: TableSpec, location: str, label: str | None = None
) -> DataFrame:
    """Overwrite an export's raw table with the CSV files at ``location`` and return the written rows."""
    return load_lines(
        warehouse, scan_lines(warehouse.spark, location), spec, location, label
    )


def load_lines(
    warehouse: Warehouse,
    lines: DataFrame,
    spec: TableSpec,
    location: str,
    label: str | None,
    part: str | None = None,
) -> DataFrame:
    """Validate, cast and load the lines of whole files, and return the rows written to :func:`load_target_table`."""
    write = make_writer(warehouse, label, part)
    source_location = lit(FileStore(warehouse.spark, location).qualified(location))
    with temporary_scratch(warehouse.spark), warehouse.workspace(
        raw_table(spec)
    ) as workspace:
        validate = (
            reviews.check_review_files
            if spec == REVIEWS
            else partial(check_files, spec=spec)
        )
        validation = validate(lines, location=location, folder=f"{workspace}/lines")
        write(reject_table(spec), validation.rejects.hint("rebalance"))
        write(
            file_audit_table(spec),
            validation.verdicts.withColumn("location", source_location),
        )
        loaded_df = write(
            raw_table(spec), validation.accepted, adopt=validation.finished
        )
    return (
        load_reviews(reviews.clean_reviews(loaded_df), write)
        if spec == REVIEWS
        else loaded_df
    )


def build_load_report(
    warehouse: Warehouse, specs: Sequence[TableSpec] = LINE_EXPORTS
) -> DataFrame:
    """Count files, rejected files, loaded rows and rejected lines (including those in rejected files) per table."""
    metric_columns = ["files", "files_refused", "rows_loaded", "rows_rejected"]
    metric_dfs = []
    for spec in specs:
        audit_df = warehouse.read(file_audit_table(spec))
        raw_df = warehouse.read(raw_table(spec))
        name = f"'{spec.name}'"
        metric_dfs.append(
            audit_df.selectExpr(name, "1", "int(NOT within_budget)", "0", "rejects")
        )
        metric_dfs.append(raw_df.selectExpr(name, "0", "0", "count(*)", "0"))
    metrics = union_all(df.toDF("tabela", *metric_columns) for df in metric_dfs)
    return metrics.groupBy("tabela").agg(
        *[F.sum(name).alias(name) for name in metric_columns]
    )


def load_reviews(
    cleaned_df: DataFrame, write: Writer, max_rejects: int = CLEAN_REVIEWS.max_rejects
) -> DataFrame:
    """Cast, ``write`` and return the valid cleaned reviews. Load no rows if rejects exceed ``max_rejects``."""
    reject_metrics = Observation()
    load_metrics = Observation()
    row_count = count("*").alias("rows")
    rejects = (
        reviews.get_rejected_reviews(cleaned_df)
        .hint("rebalance")
        .observe(reject_metrics, row_count)
    )
    write(reject_table(CLEAN_REVIEWS), rejects)

    valid_df = reviews.cast_valid_reviews(cleaned_df)
    if reject_metrics.get["rows"] > max_rejects:
        log.error(
            "%d rejected reviews exceed the budget of %d",
            reject_metrics.get["rows"],
            max_rejects,
        )
        valid_df = valid_df.filter(lit(False))
    loaded_df = write(
        raw_table(CLEAN_REVIEWS), valid_df.observe(load_metrics, row_count)
    )
    log.info(
        "loaded %d reviews and rejected %d",
        load_metrics.get["rows"],
        reject_metrics.get["rows"],
    )
    return loaded_df


def run_review_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Clean the raw reviews and rebuild the typed review table under its error budget."""
    return load_reviews(
        reviews.clean_reviews(Tables(spark, data_dir).reviews),
        Warehouse.at(spark, target).write,
    )
