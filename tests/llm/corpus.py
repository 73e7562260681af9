"""Small synthetic corpora and helpers for the tests."""

from __future__ import annotations

import random
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tests.support import make_arrow_table, assert_same_rows, make_df

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, source string, n_chars long",
    "labels": "doc_id long, quality int",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
    "embeddings": "vec_id long, embedding array<double>",
}

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """block copies count document draw fingerprint group key label length matches node payload row score
    shard size spans start taken words""".split()

_SYLLABLES = "an ble ça do er fü gi ha in jo ko la mi ñe or pe qua ri so tu".split()


def generate_text(num_words: int, seed: int) -> str:
    """Generate multiline text made of sentences of random synthetic words."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    ]
    sentences = [
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, num_words, 9)
    ]
    return "".join(sentence + rng.choice("  \n") for sentence in sentences).rstrip()


# Covers null, empty, blank, short, very long and special-character text, a duplicate row, and null IDs and sources.
EDGE_CASE_DOCUMENTS = [
    (-3, None, "a"),
    (1, "", "a"),
    (2, " \t\r\n\x0b\x0c", None),
    (3, "One", "b"),
    (4, "two WORDS", "b"),
    (5, "İSTANBUL K 🙂 é ß ΟΔΟΣ \x00 it's 12.5% <|endoftext|>", None),
    (6, generate_text(70_000, 6), "a"),
    (7, generate_text(40, 7), "é"),
    (7, generate_text(40, 7), "é"),
    (None, generate_text(40, 8), "b"),
    (2**62, generate_text(40, 9), "Z"),
]


def table(spark: SparkSession, name: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a corpus DataFrame with multiple partitions and extra columns that expose name collisions."""
    return (
        make_df(spark, rows, TABLE_SCHEMAS[name])
        .repartition(3)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("extra")))
    )


def write_data_dir(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write each named table to ``data_dir`` as Parquet and return the directory path."""
    data_dir.mkdir(exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(rows, StructType.fromDDL(TABLE_SCHEMAS[name])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def read_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table in ``data_dir`` as row tuples."""
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def assert_matches_sql(result: DataFrame, data_dir: str, name: str, query: str) -> None:
    """Assert that ``result`` has the same columns and rows as a DuckDB query over the named table."""
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
    )
    expected = connection.execute(query)
    assert result.columns == [column[0] for column in expected.description]
    assert_same_rows(result, expected.fetchall())


def brute_force_components(
    ids: Sequence[int | None], has_edge: Callable[[int, int], bool]
) -> list[tuple]:
    """Return each row's degree and the minimum ID in its connected component."""
    components = [{row} for row in range(len(ids))]
    degrees = [0] * len(ids)
    for left, right in combinations(range(len(ids)), 2):
        if has_edge(left, right):
            degrees[left] += 1
            degrees[right] += 1
            if components[left] is not components[right]:
                components[left] |= components[right]
                for row in components[right]:
                    components[row] = components[left]
    min_ids = [
        min((ids[row] for row in component if ids[row] is not None), default=None)
        for component in components
    ]
    return list(zip(degrees, min_ids))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as shown by ``explain``."""
    return df._jdf.queryExecution().executedPlan().toString()
