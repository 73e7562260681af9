"""Read landing zone text files as one row per line, using parallel input splits regardless of file size.

A dataset is a file or a directory of files. A multipart upload may land as a ``<name>.parts``
directory, whose files are split on line boundaries and form one logical file in path order.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    instr,
    length,
    lit,
    monotonically_increasing_id,
    replace,
    substr,
    substring_index,
    url_decode,
    when,
)

from shopstrata.operators.frames import union_all
from shopstrata.session import run_concurrently
from shopstrata.sources.files import MAX_FILE_AGE, FileStore
from shopstrata.sources.scratch import materialize_for_join, materialize

PARTS_SUFFIX = ".parts"
# Columns that identify an input split, the byte range of a file read by a single task.
SPLIT_KEY = ["path", "offset"]

_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": True}
_LINE_COLUMNS = (
    "_metadata.file_path AS path",
    "_metadata.file_block_start AS offset",
    "value AS line",
)


def scan_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read each ``line`` with its ``path``, split ``offset`` and ``ordinal`` within the split.

    Line feeds and each file's leading byte-order mark are stripped. A missing location returns no rows.
    Ordinals are non-deterministic across scans, so materialize the result before reusing it.
    """
    return _scan(
        spark, [location] if FileStore(spark, location).exists(location) else []
    )


def stream_paths(spark: SparkSession, location: str) -> DataFrame:
    """Stream the ``path`` of each file that arrives in ``location``, without opening the files."""
    reader = spark.readStream.format("binaryFile").options(
        maxFileAge=MAX_FILE_AGE, recursiveFileLookup=True
    )
    files_df = reader.schema(
        "path string, modificationTime timestamp, length long, content binary"
    ).load(location)
    return files_df.selectExpr("_metadata.file_path AS path")


def scan_files(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """Read the files returned by :func:`stream_paths`, with the same output as :func:`scan_lines`."""
    return _scan(
        spark, [re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(path)) for path in paths]
    )


def _scan(spark: SparkSession, patterns: Sequence[str]) -> DataFrame:
    lines_df = spark.read.text(patterns, **_TEXT_OPTIONS).selectExpr(*_LINE_COLUMNS)
    return lines_df.withColumn("ordinal", monotonically_increasing_id())


def starts_file() -> Column:
    """Flag splits known to start a file. Always false for multipart files, where the path alone is not enough."""
    return (col("offset") == 0) & ~col("path").contains(f"{PARTS_SUFFIX}/")


def file_name(spark: SparkSession, location: str) -> Column:
    """Derive the logical file name, relative to ``location``, from the ``path`` column."""
    parent = substring_index(
        "path", "/", FileStore(spark, location).qualified(location).count("/")
    )
    logical_path = substring_index(
        substr("path", length(parent) + 2), f"{PARTS_SUFFIX}/", 1
    )
    relative_path = substr(logical_path, instr(logical_path, "/") + 1)
    # Paths are percent-encoded, but unlike in form encoding a plus sign is literal.
    decoded_path = url_decode(replace(relative_path, lit("+"), lit("%2B")))
    return when(col("path").contains("%"), decoded_path).otherwise(relative_path)


def summarize_splits(
    lines_df: DataFrame, location: str, *agg_exprs: Column, size: Column | None = None
) -> DataFrame:
    """Aggregate materialized :func:`scan_lines` rows by split into ``file_name``, ``lines_before`` and ``agg_exprs``.

    Only these summaries are sorted, so :func:`line_number` can be computed without sorting the lines.
    Pass a ``size`` aggregate to count a split's lines when one row may represent several.
    """
    base_aggs = [
        (count("*") if size is None else size).alias("lines"),
        F.min("ordinal").alias("first_ordinal"),
    ]
    splits_df = lines_df.groupBy(*SPLIT_KEY).agg(*base_aggs, *agg_exprs)
    file_splits_df = splits_df.withColumn(
        "file_name", file_name(lines_df.sparkSession, location)
    )
    file_window = Window.partitionBy("file_name").orderBy(*SPLIT_KEY)
    return file_splits_df.withColumn(
        "lines_before", F.sum("lines").over(file_window) - col("lines")
    )


def line_number() -> Column:
    """Return the 1-based line number for lines joined to the output of :func:`summarize_splits`."""
    return expr("lines_before + ordinal - first_ordinal + 1")


def read_landing(
    spark: SparkSession, landing_dir: str, datasets: Iterable[str]
) -> DataFrame:
    """Read the dataset subdirectories of ``landing_dir`` as ``dataset``, ``file_name``, ``line_no`` and ``line``."""

    def read_dataset(dataset: str) -> DataFrame:
        location = f"{landing_dir}/{dataset}"
        lines_df = materialize(scan_lines(spark, location), "lines")
        joined_df = lines_df.join(
            materialize_for_join(summarize_splits(lines_df, location), "splits"),
            SPLIT_KEY,
        )
        return joined_df.select(
            lit(dataset).alias("dataset"),
            "file_name",
            line_number().alias("line_no"),
            "line",
        )

    return union_all(run_concurrently(spark, read_dataset, datasets))
