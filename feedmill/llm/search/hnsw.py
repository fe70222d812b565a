"""A hierarchical navigable small-world (HNSW) graph (Malkov and Yashunin, 2018) over one shard's unit vectors.

Nodes are numbered from the highest level down, so each layer is a prefix of the nodes and stores its adjacency lists in
a matrix with one row per node. Searches and insertions traverse each layer in batches using vectorized operations.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from feedmill.llm.support.arrays import positions_in_runs, run_offsets

NO_NODE = -1
# Caps the size of the visited matrix, which has one cell per (query, node) pair.
_VISITED_CELLS = 1 << 24
_SEARCH_BATCH_SIZE = 256
_EXPANDED_PER_STEP = 4
_PAIR_BATCH_SIZE = 1024
# Use multiple entry points per layer so a search does not get stuck in a cluster of near-duplicates.
_NUM_ENTRY_POINTS = 8
_CANDIDATE_BEAM_WIDTHS = (128, 192, 256, 384, 512, 768, 1024, 1536, 2048, 3072, 4096)
_TRIAL_QUERIES, _TRIAL_NEIGHBOURS = 64, 10
_ROUNDING_TOLERANCE = 1e-15


class TuningResult(NamedTuple):
    """A search ``beam`` width and its measured ``recall``."""

    beam: int
    recall: float


@dataclass(frozen=True)
class Graph:
    """An HNSW graph. ``layers[0]`` contains all nodes and has twice the degree of the sparser upper layers."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(
        cls, vectors: np.ndarray, degree: int, beam: int, num_held_out: int = 0
    ) -> "Graph":
        """Build a graph, inserting all but the last ``num_held_out`` vectors. The vectors must be in random order."""
        layer_sizes = [len(vectors)]
        while layer_sizes[-1] >= degree:
            layer_sizes.append(layer_sizes[-1] // degree)
        graph = cls.from_flat(
            vectors,
            layer_sizes,
            np.full((layer_sizes[0] + sum(layer_sizes)) * degree, NO_NODE, np.int32),
        )
        graph._grow(1, len(vectors) - num_held_out, degree, beam)
        return graph

    @classmethod
    def tuned(
        cls, vectors: np.ndarray, degree: int, beam: int, target_recall: float
    ) -> tuple["Graph", TuningResult]:
        """Build a graph and increase its search beam width until it reaches ``target_recall``.

        The last few vectors are held out as trial queries and inserted afterwards, as their edges would inflate recall.
        """
        num_indexed = len(vectors) - min(
            _TRIAL_QUERIES, len(vectors) // (2 * _TRIAL_NEIGHBOURS)
        )
        graph = cls.build(vectors, degree, beam, len(vectors) - num_indexed)
        tuning = TuningResult(_CANDIDATE_BEAM_WIDTHS[0], 1.0)
        scores = vectors[num_indexed:] @ vectors[:num_indexed].T
        for width in _CANDIDATE_BEAM_WIDTHS if len(scores) else ():
            results = graph.search(vectors[num_indexed:], width)[:, :_TRIAL_NEIGHBOURS]
            threshold = (
                np.partition(scores, -_TRIAL_NEIGHBOURS, axis=1)[
                    :, -_TRIAL_NEIGHBOURS, None
                ]
                - _ROUNDING_TOLERANCE
            )
            is_hit = (np.take_along_axis(scores, results, axis=1) >= threshold) & (
                results != NO_NODE
            )
            tuning = TuningResult(width, is_hit.mean())
            if tuning.recall >= target_recall or width >= num_indexed:
                break
        graph._grow(num_indexed, len(vectors), degree, beam)
        return graph, tuning

    @classmethod
    def from_flat(
        cls, vectors: np.ndarray, layer_sizes: list[int], neighbours: np.ndarray
    ) -> "Graph":
        """Reconstruct a graph from the output of :meth:`flat` without copying the array."""
        rows = neighbours.reshape(layer_sizes[0] + sum(layer_sizes), -1)
        layers = np.split(rows, layer_sizes[0] + np.cumsum(layer_sizes[:-1], dtype=int))
        return cls(
            vectors,
            [layer.reshape(size, -1) for layer, size in zip(layers, layer_sizes)],
        )

    def flat(self) -> tuple[list[int], np.ndarray]:
        """Return the node count of each layer and the concatenated adjacency lists."""
        return [len(layer) for layer in self.layers], np.concatenate(
            [layer.ravel() for layer in self.layers]
        )

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return ``beam`` approximate nearest neighbours per query, nearest first and padded with ``NO_NODE``."""
        results = []
        for start in range(0, len(queries), self._batch_size()):
            batch = queries[start : start + self._batch_size()]
            nodes = np.zeros((len(batch), 1), np.int32)
            for level in reversed(range(len(self.layers))):
                nodes, _ = self._search_layer(
                    self.layers[level],
                    batch,
                    nodes,
                    min(_NUM_ENTRY_POINTS, beam) if level else beam,
                )
            results.append(nodes)
        return np.concatenate(results)

    def _batch_size(self) -> int:
        return max(min(_SEARCH_BATCH_SIZE, _VISITED_CELLS // len(self.vectors)), 1)

    def _grow(
        self, num_inserted: int, target_size: int, degree: int, beam: int
    ) -> None:
        """Insert nodes up to ``target_size``, in batches that are small relative to the current graph."""
        while num_inserted < target_size:
            end = min(
                num_inserted + min(num_inserted // 4 + 1, self._batch_size()),
                target_size,
            )
            self._insert(np.arange(num_inserted, end), degree, beam)
            num_inserted = end

    def _insert(self, new_nodes: np.ndarray, degree: int, beam: int) -> None:
        vectors = self.vectors[new_nodes]
        entry_points = np.zeros((len(new_nodes), 1), np.int32)
        for layer in reversed(self.layers):
            num_in_layer = np.count_nonzero(new_nodes < len(layer))
            entry_points[num_in_layer:], _ = self._search_layer(
                layer, vectors[num_in_layer:], entry_points[num_in_layer:], 1
            )
            if num_in_layer:
                nodes, scores = self._search_layer(
                    layer, vectors[:num_in_layer], entry_points[:num_in_layer], beam
                )
                entry_points[:num_in_layer] = nodes[:, :1]
                # Nodes in this batch are not in the graph yet, so add them as candidates for each other explicitly.
                batch_scores = vectors[:num_in_layer] @ vectors[:num_in_layer].T
                np.fill_diagonal(batch_scores, -np.inf)
                candidates = np.hstack(
                    [
                        nodes,
                        np.broadcast_to(new_nodes[:num_in_layer], batch_scores.shape),
                    ]
                )
                neighbours = self._diverse(
                    *_select_top_k(candidates, np.hstack([scores, batch_scores]), beam),
                    degree,
                )
                layer[new_nodes[:num_in_layer], : neighbours.shape[1]] = neighbours
                self._link_back(layer, new_nodes[:num_in_layer], neighbours)

    def _search_layer(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run best-first search from each query's entry points, nearest first, until every beam is fully expanded."""
        nodes = np.full((len(queries), beam), NO_NODE, np.int32)
        nodes[:, : entry_points.shape[1]] = entry_points
        scores = self._scored(queries, nodes)
        unexpanded = nodes != NO_NODE
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[:, NO_NODE] = visited[
            np.arange(len(queries))[:, None], entry_points
        ] = True

        while len(active := np.flatnonzero(unexpanded.any(axis=1))):
            discovered = []
            for _ in range(min(_EXPANDED_PER_STEP, beam)):
                best_indices = unexpanded[active].argmax(axis=1)
                unexpanded[active, best_indices] = False
                neighbours = layer[nodes[active, best_indices]]
                discovered.append(
                    np.where(visited[active[:, None], neighbours], NO_NODE, neighbours)
                )
                visited[active[:, None], neighbours] = True
            candidates = np.hstack(discovered)
            candidate_scores = self._scored(queries[active], candidates)
            order = np.argsort(
                -np.hstack([scores[active], candidate_scores]), axis=1, kind="stable"
            )[:, :beam]
            for current, added in (
                (nodes, candidates),
                (scores, candidate_scores),
                (unexpanded, candidates != NO_NODE),
            ):
                current[active] = np.take_along_axis(
                    np.hstack([current[active], added]), order, axis=1
                )
        return nodes, scores

    def _scored(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Compute the similarity between each query and every node in its row of ``nodes``."""
        scores = np.full(nodes.shape, -np.inf, self.vectors.dtype)
        rows, columns = np.nonzero(nodes != NO_NODE)
        scores[rows, columns] = self._similarities(queries, rows, nodes[rows, columns])
        return scores

    def _similarities(
        self, queries: np.ndarray, query_indices: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        scores = np.empty(len(query_indices), self.vectors.dtype)
        for start in range(0, len(query_indices), _PAIR_BATCH_SIZE):
            batch = slice(start, start + _PAIR_BATCH_SIZE)
            scores[batch] = np.einsum(
                "ij,ij->i",
                queries.take(query_indices[batch], 0),
                self.vectors.take(nodes[batch], 0),
            )
        return scores

    def _diverse(
        self, candidates: np.ndarray, scores: np.ndarray, max_degree: int
    ) -> np.ndarray:
        """Select neighbours from candidates sorted nearest first, using the HNSW diversity heuristic.

        A candidate that is closer to an already selected neighbour than to the node itself is only used to fill
        remaining slots, so that some edges connect to other clusters.
        """
        vectors = self.vectors[candidates]
        occludes = vectors @ vectors.transpose(0, 2, 1) > scores[:, None, :]
        preferred = candidates != NO_NODE
        for rank in range(candidates.shape[1] - 1):
            preferred[:, rank + 1 :] &= ~(
                preferred[:, rank, None] & occludes[:, rank, rank + 1 :]
            )
        return np.take_along_axis(
            candidates,
            np.argsort(~preferred, axis=1, kind="stable")[:, :max_degree],
            axis=1,
        )

    def _link_back(
        self, layer: np.ndarray, new_nodes: np.ndarray, neighbours: np.ndarray
    ) -> None:
        """Add reverse edges from ``neighbours`` to ``new_nodes`` and prune any adjacency lists that overflow."""
        sources = np.repeat(new_nodes, neighbours.shape[1])
        targets = neighbours.ravel()
        missing = np.flatnonzero(
            (targets != NO_NODE) & (layer[targets] != sources[:, None]).all(axis=1)
        )
        similarities = self._similarities(
            self.vectors, sources[missing], targets[missing]
        )
        missing = missing[np.lexsort([-similarities, targets[missing]])]
        offsets = run_offsets(targets[missing])
        max_degree = layer.shape[1]
        unique_targets = targets[missing][offsets[:-1]]
        columns = positions_in_runs(np.diff(offsets))
        rows = np.repeat(np.arange(len(unique_targets)), np.diff(offsets))

        adjacency = np.hstack(
            [
                layer[unique_targets],
                np.full((len(unique_targets), max_degree), NO_NODE, np.int32),
            ]
        )
        columns += np.count_nonzero(adjacency != NO_NODE, axis=1)[rows]
        in_bounds = columns < 2 * max_degree
        adjacency[rows[in_bounds], columns[in_bounds]] = sources[missing][in_bounds]
        layer[unique_targets] = adjacency[:, :max_degree]
        degrees = np.count_nonzero(adjacency != NO_NODE, axis=1)
        overflow_rows = np.argsort(-degrees, kind="stable")[
            : np.count_nonzero(degrees > max_degree)
        ]
        for start in range(0, len(overflow_rows), _SEARCH_BATCH_SIZE):
            batch = overflow_rows[start : start + _SEARCH_BATCH_SIZE]
            candidates = adjacency[batch, : degrees[batch[0]]]
            scores = self._scored(self.vectors[unique_targets[batch]], candidates)
            layer[unique_targets[batch]] = self._diverse(
                *_select_top_k(candidates, scores, candidates.shape[1]), max_degree
            )


def _select_top_k(
    nodes: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(-scores, axis=1)[:, :k]
    scores = np.take_along_axis(scores, order, axis=1)
    return (
        np.where(scores > -np.inf, np.take_along_axis(nodes, order, axis=1), NO_NODE),
        scores,
    )
