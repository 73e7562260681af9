"""A hierarchical navigable small-world (HNSW) graph over one shard of unit vectors (Malkov and Yashunin, 2018).

Both queries and inserts are processed in batches so that all work is vectorized. Nodes must be
supplied in random order, because each layer is a prefix of the one below.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

DEGREE = 16
BUILD_BEAM = 48
NO_NEIGHBOUR = -1

_MAX_INSERT_BATCH_SIZE = 512
_QUERY_BATCH_SIZE = 2048
# Fetch neighbour vectors in batches of this many components so they stay in the CPU cache.
_COMPONENTS_PER_BATCH = 65_536

# A beam entry packs its distance, node and expanded flag into one integer that sorts nearest first.
_SCORE_STEPS = 2**20
_EMPTY_ENTRY = (4 * _SCORE_STEPS << 33) - 1


@dataclass(frozen=True)
class Graph:
    """An HNSW index whose layers hold one adjacency list per node, padded with ``NO_NEIGHBOUR``.

    ``layers[0]`` covers every vector, and each higher layer covers fewer.
    """

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(
        cls, vectors: np.ndarray, degree: int = DEGREE, beam_width: int = BUILD_BEAM
    ) -> Graph:
        """Index one or more vectors. Nodes get ``degree`` links, and up to twice as many in the base layer."""
        layer_sizes = [len(vectors)]
        while layer_sizes[-1] // degree > 1:
            layer_sizes.append(layer_sizes[-1] // degree)
        layers = [
            np.full((size, degree if level else 2 * degree), NO_NEIGHBOUR, np.int32)
            for level, size in enumerate(layer_sizes)
        ]
        graph, start = cls(vectors.astype(np.float32), layers), 1
        while start < len(vectors):
            top_level = max(
                level for level, size in enumerate(layer_sizes) if size > start
            )
            end = min(
                start + min(start, _MAX_INSERT_BATCH_SIZE), layer_sizes[top_level]
            )
            graph._insert(
                np.arange(start, end, dtype=np.int32), top_level, degree, beam_width
            )
            start = end
        return graph

    def search(
        self, queries: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's ``beam_width`` approximate nearest neighbours, best first, and their similarities."""
        neighbours = np.empty((len(queries), beam_width), np.int32)
        scores = np.empty((len(queries), beam_width), np.float32)
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            rows = slice(start, start + _QUERY_BATCH_SIZE)
            batch = queries[rows].astype(np.float32)
            neighbours[rows], scores[rows] = self._walk(
                batch, self._descend(batch, 0), 0, beam_width
            )
        return neighbours, scores

    def _descend(self, queries: np.ndarray, level: int) -> np.ndarray:
        """Find each query's entry point into ``level`` by greedy search through the higher layers."""
        entry_points = np.zeros(len(queries), np.int32)
        for upper_level in range(len(self.layers) - 1, level, -1):
            entry_points = self._walk(queries, entry_points, upper_level, 1)[0][:, 0]
        return entry_points

    def _scores(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        scores = np.empty((*nodes.shape, 1), np.float32)
        batch_size = max(
            _COMPONENTS_PER_BATCH // (nodes.shape[1] * queries.shape[1]), 1
        )
        for rows in (
            slice(start, start + batch_size)
            for start in range(0, len(nodes), batch_size)
        ):
            np.matmul(
                self.vectors.take(nodes[rows], axis=0),
                queries[rows, :, None],
                out=scores[rows],
            )
        return np.where(nodes == NO_NEIGHBOUR, -np.inf, scores[:, :, 0])

    def _walk(
        self, queries: np.ndarray, entry_points: np.ndarray, level: int, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a beam search on one layer, expanding each query's best unexpanded node until none remain.

        No visited set is needed, because a node evicted from a beam is too distant to re-enter it.
        """
        links, rows = self.layers[level], np.arange(len(queries))
        final_beams, beams = np.empty((len(queries), beam_width), np.int64), np.full(
            (len(queries), beam_width), _EMPTY_ENTRY
        )
        beams[:, 0] = _entries(
            self._scores(queries, entry_points[:, None])[:, 0], entry_points
        )
        while len(rows):
            is_expanded = beams & 1
            is_done, best = is_expanded.all(axis=1), is_expanded.argmin(axis=1)
            if is_done.any():
                final_beams[rows[is_done]] = beams[is_done]
                rows, beams, queries, best = (
                    values[~is_done] for values in (rows, beams, queries, best)
                )
            indices = np.arange(len(rows)), best
            beams[indices] |= 1
            self._offer(beams, queries, links[_unpack_nodes(beams[indices])])
        return _unpack_nodes(final_beams), _unpack_scores(final_beams)

    def _offer(
        self, beams: np.ndarray, queries: np.ndarray, neighbours: np.ndarray
    ) -> None:
        """Merge neighbours into each beam if they score above its worst entry and are not already present."""
        scores = self._scores(queries, neighbours)
        rows, columns = np.nonzero(
            scores > _unpack_scores(beams[:, -1:]) + 1 / _SCORE_STEPS
        )
        is_new = (_unpack_nodes(beams)[rows] != neighbours[rows, columns, None]).all(
            axis=1
        )
        indices = (rows[is_new], columns[is_new])
        new_entries = np.full(neighbours.shape, _EMPTY_ENTRY)
        new_entries[indices] = _entries(scores[indices], neighbours[indices])
        beams[:] = np.sort(np.hstack([beams, new_entries]), axis=1)[:, : beams.shape[1]]

    def _insert(
        self, new_nodes: np.ndarray, top_level: int, degree: int, beam_width: int
    ) -> None:
        vectors = self.vectors[new_nodes]
        # Nodes in the same batch are not yet reachable through the graph, so compare them pairwise.
        peers = np.where(np.eye(len(new_nodes), dtype=bool), NO_NEIGHBOUR, new_nodes)
        peer_scores = np.where(peers == NO_NEIGHBOUR, -np.inf, vectors @ vectors.T)
        entry_points = self._descend(vectors, top_level)
        for level in range(top_level, -1, -1):
            neighbours, scores = self._walk(vectors, entry_points, level, beam_width)
            candidates = np.hstack([neighbours, peers]).take(
                _top_k_indices(np.hstack([scores, peer_scores]), beam_width)
            )
            selected = self._diverse(new_nodes, candidates, degree)
            self.layers[level][new_nodes, : selected.shape[1]] = selected
            self._link_back(new_nodes, selected, self.layers[level])
            entry_points = neighbours[:, 0]

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, count: int
    ) -> np.ndarray:
        """Select ``count`` neighbours per node using the HNSW diversity heuristic.

        Candidates closer to the node than to any selected neighbour come first, followed by the nearest of the rest.
        This preserves links out of a cluster of near-duplicates, whose members would otherwise link only to each other.
        """
        scores = self._scores(self.vectors[nodes], candidates)
        order = _top_k_indices(scores, candidates.shape[1])
        scores = scores.take(order)
        candidates = candidates.take(order)
        vectors = self.vectors.take(candidates, axis=0)
        dominates = vectors @ vectors.transpose(0, 2, 1) >= scores[:, None]
        is_dominated = candidates == NO_NEIGHBOUR
        for rank in range(candidates.shape[1] - 1):
            is_dominated[:, rank + 1 :] |= (
                dominates[:, rank, rank + 1 :] & ~is_dominated[:, rank, None]
            )
        return np.take_along_axis(
            candidates,
            np.argsort(is_dominated, axis=1, kind="stable")[:, :count],
            axis=1,
        )

    def _link_back(
        self, new_nodes: np.ndarray, selected: np.ndarray, links: np.ndarray
    ) -> None:
        """Add reverse links from the selected neighbours to the new nodes, pruning adjacency lists that overflow."""
        sources = np.repeat(new_nodes, selected.shape[1])
        targets = selected.ravel()
        is_new = (targets != NO_NEIGHBOUR) & (links[targets] != sources[:, None]).all(
            axis=1
        )
        order = np.argsort(targets[is_new], kind="stable")
        sources = sources[is_new][order]
        targets = targets[is_new][order]
        max_degree = links.shape[1]
        batch_ids, offsets = np.divmod(
            np.arange(len(targets)) - np.searchsorted(targets, targets),
            max(max_degree // 4, 1),
        )
        for batch_id in np.unique(batch_ids):
            nodes, rows = np.unique(targets[batch_ids == batch_id], return_inverse=True)
            candidates = np.hstack(
                [
                    links[nodes],
                    np.full((len(nodes), offsets.max() + 1), NO_NEIGHBOUR, np.int32),
                ]
            )
            candidates[
                rows,
                (links[nodes] != NO_NEIGHBOUR).sum(axis=1)[rows]
                + offsets[batch_ids == batch_id],
            ] = sources[batch_ids == batch_id]
            overflows = candidates[:, max_degree] != NO_NEIGHBOUR
            candidates[overflows, :max_degree] = self._diverse(
                nodes[overflows], candidates[overflows], max_degree
            )
            links[nodes] = candidates[:, :max_degree]


def _entries(scores: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    return ((1 - scores) * _SCORE_STEPS).astype(np.int64) << 33 | nodes.astype(
        np.int64
    ) << 1


def _unpack_nodes(entries: np.ndarray) -> np.ndarray:
    return (entries >> 1).astype(np.int32)


def _unpack_scores(entries: np.ndarray) -> np.ndarray:
    return 1 - (entries >> 33).astype(np.float32) / _SCORE_STEPS


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the flat indices of each row's ``k`` highest scores, best first."""
    return (
        np.argsort(-scores, axis=1)[:, :k]
        + np.arange(len(scores))[:, None] * scores.shape[1]
    )
