"""Near-duplicate detection for embeddings, using one HNSW index per shard.

Identical vectors are deduplicated into a single node. Nodes are hash-partitioned into shards of bounded size,
so a large cluster of near-duplicates is spread across all shards. Each shard's graph is built once and written
to the shared scratch folder. Every vector then queries every shard, with one task per shard pair. Each task reads
its two graphs from that folder, counts links per row and emits only the edges needed to preserve connectivity.
If only Spark can access the folder, the graphs are shuffled to those tasks instead. The total number of
searches is the number of nodes times the number of shards.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    exists,
    explode,
    first,
    forall,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    size,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from shopstrata.llm.groups import UnionFind, assign_component_ids
from shopstrata.llm.hnsw import DEGREE, Graph
from shopstrata.llm.shard_search import SearchConfig, Shard, merge_links, query_shard
from shopstrata.llm.tables import read_table
from shopstrata.llm.tasks import is_arrow_accessible, resolve_filesystem
from shopstrata.operators.skew import adaptive_join
from shopstrata.operators.tasks import map_groups, map_rows
from shopstrata.sources.files import FileStore
from shopstrata.sources.scratch import (
    materialize,
    materialize_with_metric,
    materialize_step,
    scratch_folder,
)

# Total vector components per shard. A task holds two shards in memory, at about 30 bytes per component.
SHARD_COMPONENTS = 6_000_000

# Memory overhead of a node's links and key, measured in vector components.
_NODE_OVERHEAD = 16
_SEARCH_RESULT_SCHEMA = "node string, n_links long, root string, audit struct<query_shard int, shard int, beam int, recall double>"


class NearDuplicates(NamedTuple):
    """``groups`` has one row per vector. ``audits`` has the ``beam`` and ``recall`` of each shard search."""

    groups: DataFrame
    audits: DataFrame


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    search: SearchConfig = SearchConfig(),
    shard_components: int = SHARD_COMPONENTS,
) -> NearDuplicates:
    """Group near-duplicate ``embeddings`` (``vec_id``, ``embedding``) into connected components.

    Every link is verified by cosine similarity in double precision. Each row gets ``n_links``, the number of other
    rows directly linked to it; ``component_id``, the smallest id in its component; and ``kept``, whether that is
    its own id. Only vectors of the same dimension are linked. Null, empty and zero vectors, and those with a null
    or non-finite element, are never linked. Duplicate rows link to each other, and a row with a null id can be
    linked but is never kept. Other columns are ignored, and empty input gives empty output.
    """
    spark = embeddings.sparkSession
    hashed_df = embeddings.select("vec_id", "embedding", _hash_vector(col("embedding")))
    rows_df = materialize(
        hashed_df.select("vec_id", "node", size("embedding").alias("length")),
        "vector-rows",
    )
    distinct_nodes = rows_df.dropna(subset="node").groupBy("node", "length")
    distinct_nodes = distinct_nodes.agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies")
    )
    nodes_df, total_components = materialize_with_metric(
        distinct_nodes, "nodes", F.sum(col("length") + _NODE_OVERHEAD)
    )

    # Use the fewest shards that fit in memory while still giving enough shard pairs to keep every core busy.
    num_shards = max(
        math.ceil((total_components or 0) / shard_components),
        math.isqrt(2 * spark.sparkContext.defaultParallelism),
    )
    results_df = materialize_step(
        spark, "links", lambda: _search_shards(hashed_df, num_shards, search)
    )

    linked_df = results_df.dropna(subset="node")
    link_counts_df = linked_df.select("node", "n_links").union(
        nodes_df.where("copies > 1").selectExpr("node", "copies - 1")
    )
    labels_df = assign_component_ids(
        nodes_df, linked_df.selectExpr("node AS a", "root AS b")
    )
    labels_df = labels_df.join(
        link_counts_df.groupBy("node").agg(F.sum("n_links").alias("n_links")), "node"
    )
    component_id = coalesce("component_id", "vec_id")
    groups_df = adaptive_join(rows_df, labels_df, "node", "left").select(
        "vec_id",
        zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        coalesce(component_id == col("vec_id"), lit(False)).alias("kept"),
    )
    return NearDuplicates(
        groups_df, results_df.dropna(subset="audit").select("audit.*")
    )


def _hash_vector(vector: Column) -> Column:
    """Hash a vector to a 128-bit node key, or return null if it cannot be normalized."""
    is_finite = forall(vector, lambda component: F.abs(component) < math.inf)
    node_key = concat_ws("-", *[F.hex(xxhash64(lit(seed), vector)) for seed in (0, 1)])
    return when(
        is_finite & exists(vector, lambda component: component != 0), node_key
    ).alias("node")


def _build_shards(hashed_df: DataFrame, num_shards: int) -> DataFrame:
    """Return the deduplicated nodes with their ``shard`` and their per-layer ``links`` in its HNSW graph."""
    grouped = hashed_df.dropna(subset="node").groupBy("node")
    nodes_df = grouped.agg(
        F.count("*").alias("copies"), first("embedding").alias("embedding")
    )
    shard = pmod(F.hash("node"), lit(num_shards))
    schema = f"{nodes_df.schema.toDDL()}, links array<array<int>>"
    return map_groups(
        nodes_df.withColumn("shard", shard),
        "shard",
        num_shards,
        _build_shard_graphs,
        schema,
    ).withColumn("shard", shard)


def _build_shard_graphs(shard: pa.Table) -> pa.Table:
    graph_tables = []
    for table in _group_by_dimension(shard).values():
        layers = Graph.build(_to_unit_vectors(table), DEGREE).layers
        links = [
            [layer[node] for layer in layers if node < len(layer)]
            for node in range(len(table))
        ]
        graph_tables.append(
            table.append_column(
                "links", pa.array(links, pa.list_(pa.list_(pa.int32())))
            )
        )
    return pa.concat_tables(graph_tables)


def _group_by_dimension(table: pa.Table) -> dict[int, pa.Table]:
    """Group rows by vector dimension, sorted by node key for a pseudorandom order that is the same in every task."""
    dims = pc.list_value_length(table["embedding"])
    return {
        dim: table.filter(pc.equal(dims, dim)).sort_by("node")
        for dim in dims.unique().to_pylist()
    }


def _to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def _to_unit_vectors(table: pa.Table) -> np.ndarray:
    vectors = _to_matrix(table["embedding"]).astype(np.float64)
    # Scale first to avoid overflow and underflow when squaring the components.
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors


def _load_shard(table: pa.Table) -> Shard:
    vectors = _to_unit_vectors(table)
    layer_counts = pc.list_value_length(table["links"]).to_numpy()
    prefixes = [
        table["links"].slice(0, (layer_counts > level).sum())
        for level in range(layer_counts[0])
    ]
    layers = [
        _to_matrix(pc.list_element(prefix, level))
        for level, prefix in enumerate(prefixes)
    ]
    return Shard(vectors, Graph(vectors.astype(np.float32), layers))


def _search_shards(
    hashed_df: DataFrame, num_shards: int, search: SearchConfig
) -> DataFrame:
    spark = hashed_df.sparkSession
    graphs_df = _build_shards(hashed_df, num_shards)
    folder = scratch_folder(spark, "graphs")
    graphs_df.write.partitionBy("shard").parquet(folder)
    store = FileStore(spark, folder)
    if not is_arrow_accessible(store.qualified(folder)):
        return _search_shuffled_shards(
            spark.read.schema(graphs_df.schema).parquet(folder), num_shards, search
        )

    folders = [
        store.qualified(f"{folder}/{name}")
        for name in store.names_in(folder)
        if name.startswith("shard=")
    ]
    num_pairs = len(folders) * (len(folders) + 1) // 2
    return map_rows(
        spark.range(0, num_pairs, 1, max(num_pairs, 1)),
        partial(_search_stored_shards, folders, search),
        _SEARCH_RESULT_SCHEMA,
    )


def _search_stored_shards(
    folders: list[str], search: SearchConfig, pairs: Iterator[dict]
) -> Iterator[tuple]:
    for pair in pairs:
        high = (math.isqrt(8 * pair["id"] + 1) - 1) // 2
        shard_ids = sorted({pair["id"] - high * (high + 1) // 2, high})
        locations = [resolve_filesystem(folders[shard_id]) for shard_id in shard_ids]
        shard_tables = [
            _group_by_dimension(pq.read_table(path, filesystem=fs, partitioning=None))
            for fs, path in locations
        ]
        yield from _search_shard_pair(shard_tables, shard_ids, search)


def _search_shuffled_shards(
    graphs_df: DataFrame, num_shards: int, search: SearchConfig
) -> DataFrame:
    result_type = pa.struct(to_arrow_schema(DataType.fromDDL(_SEARCH_RESULT_SCHEMA)))

    def search_group(table: pa.Table) -> pa.Table:
        shard_ids = sorted({table["shard"][0].as_py(), table["other"][0].as_py()})
        shard_tables = [
            _group_by_dimension(table.filter(pc.equal(table["shard"], shard_id)))
            for shard_id in shard_ids
        ]
        return pa.Table.from_struct_array(
            pa.array(
                list(_search_shard_pair(shard_tables, shard_ids, search)), result_type
            )
        )

    low = least("shard", "other")
    high = greatest("shard", "other")
    replicated_df = graphs_df.withColumn(
        "other", explode(sequence(lit(0), lit(num_shards - 1)))
    )
    paired_df = replicated_df.withColumn("pair", shiftright(high * (high + 1), 1) + low)
    return map_groups(
        paired_df,
        "pair",
        num_shards * (num_shards + 1) // 2,
        search_group,
        _SEARCH_RESULT_SCHEMA,
    )


def _search_shard_pair(
    shard_tables: list[dict[int, pa.Table]], shard_ids: list[int], search: SearchConfig
) -> Iterator[tuple]:
    for dim in shard_tables[0].keys() & shard_tables[-1].keys():
        yield from _link_shards(
            [shard[dim] for shard in shard_tables], shard_ids, search
        )


def _link_shards(
    tables: list[pa.Table], shard_ids: list[int], search: SearchConfig
) -> Iterator[tuple]:
    """Search within one shard or between two, yielding each linked node's link count and root, then audit rows."""
    shards = [_load_shard(table) for table in tables]
    results = [
        query_shard(source.vectors, target, search)
        for source, target in zip(shards, shards[::-1])
    ]
    combined = pa.concat_tables(tables)
    copies = combined["copies"].to_numpy()
    right_offset = len(combined) - len(tables[-1])
    union_find = UnionFind(len(combined))
    link_counts = np.zeros(len(combined), np.int64)
    for left_rows, right_rows in merge_links(
        shards[0], shards[-1], results[0], results[-1], search.min_cosine
    ):
        # A search within one shard returns self-matches and both directions of each link, so filter out the extras.
        is_canonical = left_rows < right_rows + right_offset
        left_rows = left_rows[is_canonical]
        right_rows = right_rows[is_canonical] + right_offset
        np.add.at(link_counts, left_rows, copies[right_rows])
        np.add.at(link_counts, right_rows, copies[left_rows])
        union_find.unite(left_rows, right_rows)

    linked_rows = np.flatnonzero(link_counts)
    node_keys, roots = (
        combined["node"].take(rows).to_pylist()
        for rows in (linked_rows, union_find.roots[linked_rows])
    )
    for node_key, count, root in zip(
        node_keys, link_counts[linked_rows].tolist(), roots
    ):
        yield node_key, count, root, None
    for source, target, result in zip(shard_ids, shard_ids[::-1], results):
        yield None, None, None, (source, target, result.beam, result.recall)


def run_near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings with a cosine similarity of at least 0.95 and flag the row to keep in each group."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings")).groups
