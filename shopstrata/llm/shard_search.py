"""Find similar vector pairs (links) within a shard or between two shards using their HNSW graphs."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from shopstrata.llm.hnsw import Graph

# Single precision is only used to generate candidates. This margin far exceeds its rounding error.
_ROUNDING_MARGIN = 1e-3
_CELLS_PER_BATCH = 2_000_000

Pairs = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class SearchConfig:
    """Cosine similarity threshold and recall check settings. Beyond ``max_beam``, search falls back to brute force."""

    min_cosine: float = 0.95
    min_recall: float = 0.98
    audit_queries: int = 256
    first_beam: int = 16
    max_beam: int = 512


class Shard(NamedTuple):
    """Double-precision unit vectors and their HNSW graph."""

    vectors: np.ndarray
    graph: Graph


class SearchResult(NamedTuple):
    """The chosen ``beam`` width, its ``recall``, verified (query, node) pairs, and a mask of queries to brute-force."""

    beam: int
    recall: float
    pairs: Pairs
    is_crowded: np.ndarray


def query_shard(
    queries: np.ndarray, shard: Shard, config: SearchConfig
) -> SearchResult:
    """Search with the smallest beam width that meets the recall target, measured against brute force.

    Recall is first measured on a sample of the queries. Since few of these may have links, it is also measured on
    shard vectors perturbed to just above the similarity threshold with their originals. The lower recall is used.
    """
    rng = np.random.default_rng(0)
    query_indices, vector_indices = (
        rng.permutation(len(rows))[: config.audit_queries]
        for rows in (queries, shard.vectors)
    )
    validation_sets = queries[query_indices], _perturb_vectors(
        shard.vectors[vector_indices], min(config.min_cosine + 1e-6, 1.0), rng
    )
    beam_width = config.first_beam
    while (
        recall := min(
            _estimate_recall(sample, shard, beam_width, config.min_cosine)
            for sample in validation_sets
        )
    ) < config.min_recall:
        if beam_width >= config.max_beam:
            return SearchResult(
                beam_width,
                recall,
                (np.empty(0, int), np.empty(0, int)),
                np.ones(len(queries), bool),
            )
        beam_width *= 2
    return SearchResult(
        beam_width,
        recall,
        *_find_verified_links(queries, shard, beam_width, config.min_cosine),
    )


def _perturb_vectors(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal -= vectors * np.einsum("ij,ij->i", vectors, orthogonal)[:, None]
    norms = np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-9)
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal / norms


def _estimate_recall(
    queries: np.ndarray, shard: Shard, beam_width: int, min_cosine: float
) -> float:
    """Return the fraction of true links found by graph search, excluding queries that fall back to brute force."""
    (matched_rows, _), is_crowded = _find_verified_links(
        queries, shard, beam_width, min_cosine
    )
    num_true_links = sum(
        len(rows)
        for rows, _ in _brute_force_search(
            queries, np.flatnonzero(~is_crowded), shard.vectors, min_cosine
        )
    )
    return min(len(matched_rows) / num_true_links, 1.0) if num_true_links else 1.0


def _find_verified_links(
    queries: np.ndarray, shard: Shard, beam_width: int, min_cosine: float
) -> tuple[Pairs, np.ndarray]:
    """Return verified links and a mask of queries whose candidates fill at least half the beam and may be incomplete."""
    pairs = []
    is_crowded = np.zeros(len(queries), bool)
    batch_size = max(_CELLS_PER_BATCH // (beam_width * queries.shape[1]), 64)
    for start in range(0, len(queries), batch_size):
        neighbors, scores = shard.graph.search(
            queries[start : start + batch_size], beam_width
        )
        is_candidate = scores >= min_cosine - _ROUNDING_MARGIN
        is_crowded[start : start + batch_size] = batch_is_crowded = (
            2 * is_candidate.sum(axis=1) >= beam_width
        )
        rows, ranks = np.nonzero(is_candidate & ~batch_is_crowded[:, None])
        candidates = np.array([start + rows, neighbors[rows, ranks]])
        pairs.append(
            candidates[
                :,
                np.einsum(
                    "ij,ij->i", queries[candidates[0]], shard.vectors[candidates[1]]
                )
                >= min_cosine,
            ]
        )
    return tuple(np.hstack(pairs)), is_crowded


def _brute_force_search(
    queries: np.ndarray,
    query_indices: np.ndarray,
    vectors: np.ndarray,
    min_cosine: float,
) -> Iterator[Pairs]:
    """Yield all links between the queries at ``query_indices`` and ``vectors``, in batches of bounded size."""
    batch_size = max(_CELLS_PER_BATCH // max(len(vectors), 1), 1)
    for start in range(0, len(query_indices), batch_size):
        batch_indices = query_indices[start : start + batch_size]
        matched_rows, nodes = np.nonzero(
            queries[batch_indices] @ vectors.T >= min_cosine
        )
        yield batch_indices[matched_rows], nodes


def merge_links(
    left: Shard,
    right: Shard,
    forward: SearchResult,
    backward: SearchResult,
    min_cosine: float,
) -> Iterator[Pairs]:
    """Yield deduplicated (left, right) pairs from both search directions, using brute force for ``is_crowded`` rows."""
    yield from _brute_force_search(
        left.vectors, np.flatnonzero(forward.is_crowded), right.vectors, min_cosine
    )
    unscanned_left = np.flatnonzero(~forward.is_crowded)
    for right_rows, left_rows in _brute_force_search(
        right.vectors,
        np.flatnonzero(backward.is_crowded),
        left.vectors[unscanned_left],
        min_cosine,
    ):
        yield unscanned_left[left_rows], right_rows
    left_rows, right_rows = np.unique(
        np.hstack([forward.pairs, backward.pairs[::-1]]), axis=1
    )
    is_unscanned = ~forward.is_crowded[left_rows] & ~backward.is_crowded[right_rows]
    yield left_rows[is_unscanned], right_rows[is_unscanned]
