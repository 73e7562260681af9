"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration splits the edges into partitions of bounded size and assigns the nodes new pseudo-random
ranks. Each node merges into the lowest-ranked node it is connected to within any partition. This
removes a constant fraction of the nodes on any graph, so even a long chain takes a logarithmic number
of iterations, each over fewer edges than the last. Edges are never grouped by node.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, struct

from shopstrata.sources.scratch import (
    materialize,
    materialize_with_metric,
    materialize_step,
)

BLOCK_EDGES = 250_000


def connected_components(
    edges: DataFrame, edges_per_partition: int = BLOCK_EDGES
) -> DataFrame:
    """Return ``node`` and ``component`` for every node connected to another node in ``edges`` (``a``, ``b``).

    Each component is identified by the ID of one of its nodes.
    """
    return materialize_step(
        edges.sparkSession,
        "components",
        lambda: _contract_graph(edges, edges_per_partition),
    )


def _contract_graph(edges: DataFrame, edges_per_partition: int) -> DataFrame:
    merge_maps: list[DataFrame] = []
    while True:
        distinct_edges, edge_count = _materialize_edges(edges)
        num_partitions = max(math.ceil(edge_count / edges_per_partition), 1)
        merge_maps.append(
            materialize(
                _find_merge_targets(
                    distinct_edges, num_partitions, seed=len(merge_maps)
                ),
                "merges",
            )
        )
        if num_partitions == 1:
            break
        edges = _relabel_edges(
            _relabel_edges(distinct_edges, "a", merge_maps[-1]), "b", merge_maps[-1]
        )

    # Compose the mappings in reverse order, starting with the smallest, to keep every join small.
    labels = merge_maps.pop()
    for merge_map in reversed(merge_maps):
        final_labels = labels.select(
            col("node").alias("component"), col("component").alias("_final")
        )
        joined = merge_map.join(final_labels, "component", "left")
        labels = joined.select(
            "node", coalesce("_final", "component").alias("component")
        )
    return labels


def _materialize_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    non_loop_edges = edges.where(col("a") != col("b"))
    distinct_edges = non_loop_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()
    return materialize_with_metric(distinct_edges, "edges", count("*"))


def _find_merge_targets(edges: DataFrame, num_partitions: int, seed: int) -> DataFrame:
    # Nested functions are pickled by value, so executors do not need this package installed.
    def find_local_components(
        batch_iter: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        if batches := list(batch_iter):
            endpoints, nodes = pd.factorize(
                pd.concat(
                    [
                        batch[endpoint_col]
                        for endpoint_col in ("a", "b")
                        for batch in batches
                    ]
                )
            )
            endpoints = endpoints.reshape(2, -1)
            root = np.arange(len(nodes))
            while (root[endpoints[0]] != root[endpoints[1]]).any():
                np.minimum.at(
                    root, root[endpoints].max(axis=0), root[endpoints].min(axis=0)
                )
                while (root != root[root]).any():
                    root = root[root]
            rank = pd.Series(
                pd.util.hash_array(
                    nodes.astype(str).to_numpy(), hash_key=f"{seed:016d}"
                ).view("int64")
            )
            min_rank_idx = rank.groupby(root).transform("idxmin").to_numpy()
            yield pd.DataFrame(
                {
                    "node": nodes,
                    "rank": rank.to_numpy()[min_rank_idx],
                    "component": nodes[min_rank_idx],
                }
            )

    node_type = edges.schema["a"].dataType.simpleString()
    candidates = edges.repartition(num_partitions, "a", "b").mapInPandas(
        find_local_components, f"node {node_type}, rank long, component {node_type}"
    )
    return candidates.groupBy("node").agg(
        F.min(struct("rank", "component"))["component"].alias("component")
    )


def _relabel_edges(
    edges: DataFrame, endpoint_col: str, merge_map: DataFrame
) -> DataFrame:
    joined = edges.join(merge_map.withColumnRenamed("node", endpoint_col), endpoint_col)
    return joined.drop(endpoint_col).withColumnRenamed("component", endpoint_col)
