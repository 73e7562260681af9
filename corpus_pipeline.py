"""Pipeline that transforms raw documents into packed training sequences.

Each stage consumes the output of the previous one, and all but the last preserve the input columns.
Every stage accepts null and empty texts, null ids and sources, duplicate rows, extra columns and empty
tables; see the individual stages for how these are handled.
"""

from __future__ import annotations

import argparse
import uuid
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, length, struct, when

from shopstrata.llm import mixing, packing, quality, secrets, simhash
from shopstrata.llm.tables import read_table
from shopstrata.session import build_session
from shopstrata.sources.scratch import materialize_step, temporary_scratch
from shopstrata.sources.warehouse import Warehouse

SEQUENCES_TABLE = "mart.training_sequences"


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter rows with a quality classifier trained on the labels in ``sf_dir``. Without labels, keep all rows."""
    return quality.filter_by_quality(
        docs, quality.train(docs, quality.read_training_labels(spark, sf_dir))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest id. Texts with no words form one cluster."""
    return simhash.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a marker and recompute ``n_chars`` where the text changed. No rows are dropped."""
    redacted_df = secrets.redact_secrets(
        docs.select(struct("*").alias("document"), "text")
    )
    document = col("document").withField("text", col("text"))
    if "n_chars" in docs.columns:
        changed = col("text") != col("document.text")
        document = document.withField(
            "n_chars", when(changed, length("text")).otherwise(col("document.n_chars"))
        )
    return redacted_df.select(inline(array(document)))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero to three times to match the target source weights. Rows with no words are dropped."""
    return mixing.mix_sources(docs, mixing.cycled_weights).rows


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and return its chunks with their ids and sequence positions."""
    return packing.pack_documents(docs, packing.load_word_encoder())


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, materializing each result in the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_step(spark, name, partial(stage, spark, docs, sf_dir))
    return docs


def build(warehouse: Warehouse, data_dir: str, run_id: str) -> dict[str, int]:
    """Write each stage to ``staging.corpus_<stage>``, then the padded sequences, and return row counts by table.

    Pass the ``run_id`` of an interrupted build to resume after its last completed table.
    """
    steps = {f"staging.corpus_{name}": stage for name, stage in STAGES}
    steps[SEQUENCES_TABLE] = lambda spark, chunks_df, data_dir: packing.build_sequences(
        chunks_df
    )
    spark = warehouse.spark
    upstream = data_dir
    row_counts = {}
    df = read_table(spark, data_dir, "documents")
    for table, step in steps.items():
        label = f"run {run_id} from {upstream}"
        current_version = warehouse.version(table)
        if current_version is None or current_version.label != label:
            with temporary_scratch(spark):
                warehouse.write(table, step(spark, df, data_dir), label)
        df = warehouse.read(table)
        upstream = f"{table} version {warehouse.version(table).number}"
        row_counts[table] = df.count()
    return row_counts


def main(argv: Sequence[str] | None = None) -> None:
    """Turn a corpus into training sequences, and print how many rows each stage passed on."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "corpus", help="folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "warehouse", help="folder for the stages' tables and the sequences"
    )
    parser.add_argument(
        "--run-id",
        default=uuid.uuid4().hex,
        help="give the id of a stopped build to resume it",
    )
    args = parser.parse_args(argv)
    print(f"run id: {args.run_id}", flush=True)
    warehouse = Warehouse(build_session("corpus-pipeline"), args.warehouse)
    for table, count in build(warehouse, args.corpus, args.run_id).items():
        print(f"{table}: {count} rows")


if __name__ == "__main__":
    main()
