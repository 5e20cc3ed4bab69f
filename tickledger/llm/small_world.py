"""A hierarchical navigable small-world (HNSW) graph (Malkov and Yashunin, 2018) over one shard's vectors.

Similarity is measured by inner product. Insertions and searches are batched, so that each traversal step takes only
a few vectorized array operations.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tickledger.llm.batches import concat_ranges, run_starts

NO_NODE = -1

_SEARCH_BATCH_SIZE = 512
_MAX_MAGNITUDE = 1e15
# Beam entries sort nearest first. Bit layout, high to low: 32-bit score, 31-bit node id, 1-bit expanded flag.
_EMPTY = np.iinfo(np.int64).max


@dataclass(frozen=True)
class Graph:
    """An HNSW graph. Layers are stored bottom-up, each with one adjacency row per node, padded with `NO_NODE`.

    Nodes are in random order and every layer contains a prefix of them, so node 0 is the entry point.
    """

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def from_flat(
        cls, vectors: np.ndarray, degree: int, neighbours: np.ndarray | None = None
    ) -> Graph:
        """Create a graph from the concatenated layers in `neighbours`, or a graph with no edges if omitted."""
        shapes = [(len(vectors), 2 * degree)]
        while shapes[-1][0] >= 2 * degree:
            shapes.append((shapes[-1][0] // degree, degree))
        layer_ends = np.cumsum([num_nodes * width for num_nodes, width in shapes])
        flat = (
            np.full(layer_ends[-1], NO_NODE, np.int32)
            if neighbours is None
            else neighbours
        )
        layers = [
            layer.reshape(shape)
            for layer, shape in zip(np.split(flat, layer_ends), shapes)
        ]
        # Scale by the median magnitude, so that one huge outlier cannot make the other vectors underflow in float32.
        scaled = vectors / np.median(np.abs(vectors).max(axis=1))
        return cls(
            scaled.clip(-_MAX_MAGNITUDE, _MAX_MAGNITUDE).astype(np.float32), layers
        )

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam_width: int) -> Graph:
        """Build a graph by inserting the vectors in order, in batches that are small relative to the current graph."""
        graph = cls.from_flat(vectors, degree)
        num_inserted = 1
        while num_inserted < len(vectors):
            stop = min(
                len(vectors),
                num_inserted + min(max(num_inserted // 2, degree), _SEARCH_BATCH_SIZE),
            )
            graph._insert(np.arange(num_inserted, stop), max(beam_width, 2 * degree))
            num_inserted = stop
        return graph

    def flat(self) -> np.ndarray:
        """Flatten all layers into one array."""
        return np.concatenate([layer.ravel() for layer in self.layers])

    def search(self, queries: np.ndarray, beam_width: int) -> np.ndarray:
        """Return `beam_width` approximate nearest neighbours per query, nearest first and padded with `NO_NODE`."""
        queries = (queries / np.abs(queries).max(axis=1, keepdims=True)).astype(
            np.float32
        )
        entry_points = np.zeros(len(queries), np.int64)
        for layer in self.layers[:0:-1]:
            entry_points = self._walk(layer, queries, entry_points, 1)[:, 0]
        return self._walk(self.layers[0], queries, entry_points, beam_width)

    def _insert(self, nodes: np.ndarray, beam_width: int) -> None:
        entry_points = np.zeros(len(nodes), np.int64)
        for layer in reversed(self.layers):
            layer_nodes = nodes[nodes < len(layer)]
            nearest = self._walk(
                layer,
                self.vectors[nodes],
                entry_points,
                beam_width if len(layer_nodes) else 1,
            )
            entry_points = nearest[:, 0]
            if len(layer_nodes):
                # The search cannot reach nodes in the same batch yet, so add them as candidates explicitly.
                batch_scores = self.vectors[layer_nodes] @ self.vectors[layer_nodes].T
                peers = layer_nodes[
                    np.argsort(-batch_scores, axis=1)[:, : layer.shape[1] + 1]
                ]
                candidates = np.hstack(
                    [
                        nearest[: len(layer_nodes)],
                        np.where(peers == layer_nodes[:, None], NO_NODE, peers),
                    ]
                )
                layer[layer_nodes] = self._choose(
                    layer_nodes, candidates, layer.shape[1]
                )
                self._link_back(layer, layer_nodes)

    def _link_back(self, layer: np.ndarray, new_nodes: np.ndarray) -> None:
        """Add reverse edges. Each neighbour of a new node reselects from its existing edges and the nearest new ones."""
        max_degree = layer.shape[1]
        sources = np.repeat(new_nodes, max_degree)
        targets = layer[new_nodes].ravel()
        is_new_edge = (targets != NO_NODE) & (layer[targets] != sources[:, None]).all(
            axis=1
        )
        sources = sources[is_new_edge]
        targets = targets[is_new_edge]
        order = np.lexsort(
            (
                -np.einsum("ij,ij->i", self.vectors[sources], self.vectors[targets]),
                targets,
            )
        )
        sources, targets = sources[order], targets[order]
        group_starts = run_starts(targets)
        counts = np.diff(np.r_[group_starts, len(targets)]).clip(max=max_degree)
        for batch in np.array_split(
            counts.argsort(kind="stable"), len(group_starts) // _SEARCH_BATCH_SIZE + 1
        ):
            nodes = targets[group_starts[batch]]
            offsets = concat_ranges(counts[batch])
            candidates = np.full((len(batch), counts[batch].max(initial=0)), NO_NODE)
            rows = np.repeat(np.arange(len(batch)), counts[batch])
            candidates[rows, offsets] = sources[group_starts[batch][rows] + offsets]
            layer[nodes] = self._choose(
                nodes, np.hstack([layer[nodes], candidates]), max_degree
            )

    def _choose(
        self, nodes: np.ndarray, candidates: np.ndarray, max_degree: int
    ) -> np.ndarray:
        """Select up to `max_degree` neighbours per node with the HNSW pruning heuristic.

        Prefer candidates that are nearer to the node than to any already selected, then fill up with the nearest others.
        """
        scores = self._scores(self.vectors[nodes], candidates)
        scores[candidates == NO_NODE] = -np.inf
        order = np.argsort(-scores, axis=1)
        candidates = np.take_along_axis(candidates, order, 1)
        scores = np.take_along_axis(scores, order, 1)
        candidate_vectors = self.vectors.take(candidates, axis=0)
        dominates = (
            candidate_vectors @ candidate_vectors.transpose(0, 2, 1).copy()
            > scores[:, None, :]
        )
        is_pruned = candidates == NO_NODE
        for rank in range(candidates.shape[1] - 1):
            is_pruned[:, rank + 1 :] |= (
                dominates[:, rank, rank + 1 :] & ~is_pruned[:, rank, None]
            )
        return np.take_along_axis(
            candidates, is_pruned.argsort(axis=1, kind="stable")[:, :max_degree], 1
        )

    def _walk(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam_width: int,
    ) -> np.ndarray:
        """Run a best-first search on one layer, expanding each beam's nearest unexpanded node until none remain."""
        active_ids = np.arange(len(queries))
        # One row of visited flags per query. `NO_NODE` indexes the previous row's sentinel column, which is always set.
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[active_ids, entry_points] = visited[:, -1] = True
        beams, results = np.full((2, len(queries), beam_width), _EMPTY)
        beams[:, :1] = self._entries(queries, entry_points[:, None])
        while len(active_ids):
            nearest_indices = (beams & 1).argmin(axis=1) + np.arange(
                len(active_ids)
            ) * beam_width
            nearest_entries = beams.take(nearest_indices)
            if (is_done := nearest_entries & 1 == 1).any():
                results[active_ids[is_done]] = beams[is_done]
                active_ids = active_ids[~is_done]
                queries = queries[~is_done]
                beams = beams[~is_done]
                continue
            beams.put(nearest_indices, nearest_entries | 1)
            neighbours = layer.take((nearest_entries & 0xFFFFFFFF) >> 1, axis=0).astype(
                np.int64
            )
            flag_indices = neighbours + active_ids[:, None] * visited.shape[1]
            new_entries = np.where(
                visited.take(flag_indices), _EMPTY, self._entries(queries, neighbours)
            )
            visited.put(flag_indices, True)
            merged = np.concatenate([beams, new_entries], axis=1)
            merged.sort(axis=1)
            beams[:] = merged[:, :beam_width]
        return np.where(results == _EMPTY, NO_NODE, (results & 0xFFFFFFFF) >> 1)

    def _scores(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return (self.vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]

    def _entries(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        score_bits = (-self._scores(queries, nodes)).view(np.int32)
        return (score_bits ^ (score_bits >> 31 & 0x7FFFFFFF)).astype(
            np.int64
        ) << 32 | nodes << 1
