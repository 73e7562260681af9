"""Build near-duplicate groups from the links between deduplicated records."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstrata.operators.components import connected_components
from shopstrata.operators.skew import adaptive_join
from shopstrata.sources.scratch import materialize


class UnionFind:
    """Union-find over the rows of one task. Reduces the input pairs to a minimal edge set with the same components."""

    def __init__(self, size: int) -> None:
        self.roots = np.arange(size)

    def unite(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets containing ``left[i]`` and ``right[i]`` for every ``i``."""
        roots = self.roots
        while (is_disjoint := roots[left] != roots[right]).any():
            left = roots[left[is_disjoint]]
            right = roots[right[is_disjoint]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := roots[roots]) != roots).any():
                roots[:] = grandparents

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the non-root rows and their roots. A root is the smallest row index in its set."""
        rows = np.flatnonzero(self.roots != np.arange(len(self.roots)))
        return rows, self.roots[rows]


def assign_component_ids(nodes_df: DataFrame, links_df: DataFrame) -> DataFrame:
    """Assign each ``node`` the smallest ``first_id`` reachable through ``links_df`` (``a``, ``b``) as ``component_id``.

    Most nodes have no links or additional ``copies``. These are omitted, as each forms a single-row group.
    """
    joined_df = adaptive_join(nodes_df, connected_components(links_df), "node", "left")
    duplicates_df = joined_df.filter("component IS NOT NULL OR copies > 1")
    members_df = materialize(
        duplicates_df.selectExpr(
            "node", "first_id", "coalesce(component, node) AS component"
        ),
        "members",
    )
    component_ids_df = members_df.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    return adaptive_join(members_df, component_ids_df, "component").select(
        "node", "component_id"
    )
