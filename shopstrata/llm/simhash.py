"""Near-duplicate detection with SimHash (Charikar, STOC 2002), using Golay-code fuzzy keys for bucketing.

All documents with the same fingerprint collapse into one graph node. Nodes that share a fuzzy key form a bucket,
within which Hamming distances are verified and only spanning-forest edges are kept. Nodes in oversized buckets
are rebucketed with finer keys, whose buckets have a fixed maximum size. Matching has no false negatives.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lower,
    lpad,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from shopstrata.llm import golay
from shopstrata.llm.groups import UnionFind, assign_component_ids
from shopstrata.llm.tables import read_table
from shopstrata.llm.tasks import map_values, task_count, to_utf8_bytes
from shopstrata.operators.skew import adaptive_join
from shopstrata.operators.tasks import map_batches
from shopstrata.sources.scratch import (
    broadcast_if_small,
    materialize,
    materialize_with_metric,
    materialize_step,
)

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
# At most this many fingerprints can match on all but three given hex digits, which bounds the sub-bucket size.
MAX_BUCKET = 16**3

_THREE_DIGIT_EXCLUSION_MASKS = ~np.array(
    [
        sum(0xF << 4 * digit for digit in digits)
        for digits in combinations(range(16), 3)
    ],
    np.uint64,
).view(np.int64)
_SHINGLE_BATCH_SIZE = 65_535
_FINGERPRINT_BATCH_SIZE = 2048
_KEYS_PER_TASK = 2_000_000
_SAMPLES_IN_FULL_BUCKET = 64


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return a signed 64-bit fingerprint in which a bit is set if it is set in over half of the shingle hashes.

    The text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``shingle_words`` words
    forms a single shingle, and a text with no words returns 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *[
                islice(words, start, None)
                for start in range(min(shingle_words, len(words)))
            ]
        ),
    )
    hashes = map(xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    shingle_count = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        shingle_count += len(batch)
    return int(np.packbits(2 * bit_counts > shingle_count).view(np.int64)[0])


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return a column with the :func:`simhash` of the full text, treating null as empty."""
    return map_values(
        partial(simhash, shingle_words=shingle_words), "long", to_utf8_bytes(text)
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the minimum id in its connected component).

    Fingerprints match if their Hamming distance is at most ``max_distance``. Null and empty texts have
    fingerprint 0 and are matched normally. Duplicate rows are preserved. Rows with a null id are matched but
    never supply the component id. Other columns are ignored, and empty input produces empty output.
    """
    fingerprints = documents.select(
        "doc_id", fingerprint("text", shingle_words).alias("fingerprint")
    )
    return group_fingerprints(fingerprints, max_distance)


def group_fingerprints(
    df: DataFrame, max_distance: int = MAX_DISTANCE, max_bucket: int = MAX_BUCKET
) -> DataFrame:
    """Add ``component_id`` to a narrow DataFrame with ``doc_id`` and ``fingerprint`` columns."""
    if not 0 <= max_distance <= golay.MAX_DISTANCE:
        raise ValueError(
            f"the fuzzy keys find distances from 0 to {golay.MAX_DISTANCE}, not {max_distance}"
        )
    fingerprints = materialize(df, "fingerprints")

    def build_component_labels() -> DataFrame:
        distinct = fingerprints.groupBy(col("fingerprint").alias("node"))
        distinct = distinct.agg(
            F.min("doc_id").alias("first_id"), count("*").alias("copies")
        )
        nodes, node_count = materialize_with_metric(distinct, "nodes", count("*"))
        edges = _find_links(nodes.select("node"), node_count, max_distance, max_bucket)
        return assign_component_ids(nodes, edges).withColumnRenamed(
            "node", "fingerprint"
        )

    labels = materialize_step(df.sparkSession, "groups", build_component_labels)
    labelled = adaptive_join(fingerprints, labels, "fingerprint", "left")
    return labelled.select(
        *df.columns, coalesce("component_id", "doc_id").alias("component_id")
    )


def _find_links(
    nodes: DataFrame, node_count: int, max_distance: int, max_bucket: int
) -> DataFrame:
    num_keys = node_count * golay.MEAN_KEYS
    keyed, num_tasks = _explode_bucket_keys(nodes, golay.fuzzy_keys, num_keys)

    # Sampling only selects the strategy for each bucket. Both strategies are exact.
    step = max(max_bucket // _SAMPLES_IN_FULL_BUCKET, 1)
    sample, _ = _explode_bucket_keys(
        nodes.filter(xxhash64("node") % step == 0), golay.fuzzy_keys, num_keys / step
    )
    hot_keys = (
        sample.groupBy("key")
        .count()
        .filter(col("count") * step > max_bucket)
        .select("key")
    )
    hot_keys, hot_key_count = materialize_with_metric(
        hot_keys, "full-buckets", count("*")
    )
    if not hot_key_count:
        return _verify_buckets(keyed, num_tasks, max_distance)

    hot_keys = broadcast_if_small(hot_keys, hot_key_count)
    hot_nodes = keyed.join(hot_keys, "key", "semi").select("node").distinct()
    hot_nodes, hot_node_count = materialize_with_metric(hot_nodes, "crowd", count("*"))
    sub_keyed, num_sub_tasks = _explode_bucket_keys(
        hot_nodes, _sub_bucket_keys, hot_node_count * len(_THREE_DIGIT_EXCLUSION_MASKS)
    )
    regular_edges = _verify_buckets(
        keyed.join(hot_keys, "key", "anti"), num_tasks, max_distance
    )
    return regular_edges.unionByName(
        _verify_buckets(sub_keyed, num_sub_tasks, max_distance)
    )


def _sub_bucket_keys(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Generate a key for each combination of three masked hex digits, salted per mask to separate their buckets."""
    salts = np.arange(len(_THREE_DIGIT_EXCLUSION_MASKS)) * 0x61C8864680B583EB
    return (values[:, None] & _THREE_DIGIT_EXCLUSION_MASKS ^ salts).ravel(), np.repeat(
        values, len(salts)
    )


def _explode_bucket_keys(
    nodes: DataFrame, key_func: Callable, expected_keys: float
) -> tuple[DataFrame, int]:
    """Return one row per ``key`` of each ``node``, and a task count sized for the expected number of rows."""

    def explode_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), _FINGERPRINT_BATCH_SIZE):
                values = batch["node"].slice(offset, _FINGERPRINT_BATCH_SIZE).to_numpy()
                yield pa.record_batch(list(key_func(values)), names=["key", "node"])

    num_tasks = task_count(nodes.sparkSession, expected_keys, _KEYS_PER_TASK)
    return (
        map_batches(nodes.repartition(num_tasks), explode_keys, "key long, node long"),
        num_tasks,
    )


def _verify_buckets(keyed: DataFrame, num_tasks: int, max_distance: int) -> DataFrame:
    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = nodes = np.empty(0, np.int64)
        for batch in batches:
            keys = np.append(keys, batch["key"])
            nodes = np.append(nodes, batch["node"])
            last_bucket_start = np.searchsorted(keys, keys[-1])
            yield _find_spanning_links(
                keys[:last_bucket_start], nodes[:last_bucket_start], max_distance
            )
            keys = keys[last_bucket_start:]
            nodes = nodes[last_bucket_start:]
        yield _find_spanning_links(keys, nodes, max_distance)

    return map_batches(
        keyed.repartition(num_tasks, "key").sortWithinPartitions("key"),
        verify_partition,
        "a long, b long",
    )


def _find_spanning_links(
    keys: np.ndarray, nodes: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Return spanning-forest edges between same-bucket nodes within ``max_distance``. ``keys`` must be sorted."""
    unique_nodes, node_indices = np.unique(nodes, return_inverse=True)
    forest = UnionFind(len(unique_nodes))
    bucket_ends = np.searchsorted(keys, keys, side="right")
    rows, offset = np.arange(len(keys)), 1
    while len(rows := rows[rows + offset < bucket_ends[rows]]):
        matches = rows[
            np.bitwise_count((nodes[rows] ^ nodes[rows + offset]).view(np.uint64))
            <= max_distance
        ]
        forest.unite(node_indices[matches], node_indices[matches + offset])
        offset += 1
    return pa.record_batch(
        [unique_nodes[endpoints] for endpoints in forest.links()], names=["a", "b"]
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the full row with the smallest ``doc_id`` in each group from :func:`find_near_duplicate_groups`.

    On ties, such as duplicate rows or null ids, one row is kept. Texts are shuffled only if the set of rows
    to drop is too large to broadcast.
    """
    # Use a composite key that sorts null ids last and distinguishes different texts with the same id.
    row_key = struct(
        isnull("doc_id").alias("nameless"),
        "doc_id",
        xxhash64("text").alias("text_hash"),
    )
    fingerprints = documents.select(
        row_key.alias("doc_id"), fingerprint("text", shingle_words).alias("fingerprint")
    )
    grouped = group_fingerprints(fingerprints, max_distance)
    is_canonical = (col("doc_id") == col("component_id")).alias("stays")
    duplicates = (
        grouped.groupBy(col("doc_id").alias("row"), is_canonical)
        .count()
        .filter("not stays or count > 1")
    )
    metrics_expr = struct(count("*").alias("rows"), count_if("stays").alias("repeated"))
    duplicates, metrics = materialize_with_metric(
        duplicates, "duplicates", metrics_expr
    )

    keyed = documents.select(row_key.alias("row"), struct("*").alias("document"))
    deduplicated = keyed.join(
        broadcast_if_small(duplicates, metrics["rows"]), "row", "anti"
    )
    if metrics["repeated"]:
        tied_rows = keyed.join(
            broadcast_if_small(duplicates.filter("stays"), metrics["repeated"]),
            "row",
            "semi",
        )
        deduplicated = deduplicated.unionByName(tied_rows.dropDuplicates(["row"]))
    return deduplicated.select("document.*")


def run_near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))
