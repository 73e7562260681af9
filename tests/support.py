"""Test helpers for building small inputs and comparing results."""

from __future__ import annotations

import csv
import io
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shopstrata.sources import schemas
from shopstrata.sources.schemas import TableSpec
from shopstrata.sources.tables import table_name

INPUT_TABLES = (
    *schemas.EXPORTS,
    schemas.STATE_REGIONS,
    schemas.ORDER_UPDATES,
    schemas.CSV_LINES,
)


def make_arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    """Build an Arrow table, padding short rows with nulls. Timestamps and decimals may be given as strings."""
    rows = [(*row, *[None] * (len(schema) - len(row))) for row in rows]
    arrow_schema = to_arrow_schema(schema)
    columns = [
        pa.array([row[index] for row in rows]).cast(field.type)
        for index, field in enumerate(arrow_schema)
    ]
    return pa.Table.from_arrays(columns, schema=arrow_schema)


def make_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl_or_spec: str | TableSpec
) -> DataFrame:
    """Create a DataFrame using the schema from a DDL string or table spec."""
    schema = (
        StructType.fromDDL(ddl_or_spec)
        if isinstance(ddl_or_spec, str)
        else ddl_or_spec.schema
    )
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_tables(folder: Path, **rows: Iterable[Sequence]) -> str:
    """Write every input table as Parquet and return the directory. Tables not named in ``rows`` are empty."""
    folder.mkdir(exist_ok=True)
    for spec in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(rows.pop(spec.name, []), spec.schema),
            folder / f"{table_name(spec)}.parquet",
        )
    assert not rows, f"unknown tables: {list(rows)}"
    return str(folder)


def to_csv_text(records: Iterable[Sequence], **dialect: object) -> str:
    """Serialize records as CSV, with CRLF line endings by default."""
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows(records)
    return buffer.getvalue()


def write_files(folder: Path, files: Mapping[str, str]) -> str:
    """Write each file to its relative path under ``folder``, without newline translation."""
    for relative_path, text in files.items():
        (folder / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (folder / relative_path).write_bytes(text.encode())
    return str(folder)


def run_sql(data_dir: str, query: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the tables in ``data_dir`` and return the column names and rows."""
    connection = duckdb.connect()
    for name in map(table_name, INPUT_TABLES):
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    result = connection.execute(query)
    return [column[0] for column in result.description], result.fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, preserving order."""
    return [tuple(row) for row in df.collect()]


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, including duplicates. Only floats are compared with a tolerance."""
    actual_rows, expected_rows = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_is_close, left, right)
        ), f"got {left}, expected {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that ``df`` has the same columns and rows as the result of a DuckDB query."""
    columns, rows = run_sql(data_dir, query)
    assert df.columns == columns, f"got columns {df.columns}, expected {columns}"
    assert_same_rows(df, rows)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session configuration."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _sort_key(row: tuple) -> list[str]:
    non_floats = [value for value in row if not isinstance(value, float)]
    return [
        repr(value.as_integer_ratio() if isinstance(value, Decimal) else value)
        for value in non_floats
    ]


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
