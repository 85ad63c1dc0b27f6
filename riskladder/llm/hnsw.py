"""A hierarchical navigable small-world (HNSW) graph over one shard of unit vectors (Malkov and Yashunin 2018).

Searches and insertions are batched so that numpy can vectorize them. The vectors arrive in random order, so the first
1/16 of a layer is an unbiased sample for the layer above.

A near-duplicate of an earlier vector is not inserted as a node. It is recorded as a *satellite* (cluster member) of
that *hub* (cluster representative). Otherwise a large group of near-duplicates would saturate any nearby search beam.
"""

from dataclasses import dataclass

import numpy as np

from riskladder.llm.batches import ranges, find_run_offsets

NO_NODE = -1
LAYER_RATIO = 16
BATCH = 512

# Tolerance for rounding error in single-precision cosine similarities.
_SLACK = 1e-4


@dataclass(frozen=True)
class Graph:
    """An HNSW index. ``layers`` are ordered top down; each holds the adjacency lists for a prefix of ``vectors``."""

    vectors: np.ndarray
    layers: list[np.ndarray]
    hubs: np.ndarray

    @classmethod
    def build(
        cls, vectors: np.ndarray, duplicate_cosine: float, degree: int, beam: int
    ) -> "Graph":
        links = np.full((len(vectors), degree), NO_NODE, np.int32)
        hubs = np.arange(len(vectors))
        layers = []
        n_inserted = 1
        layer_sizes = [len(vectors)]
        while layer_sizes[-1] >= 2 * LAYER_RATIO:
            layer_sizes.append(layer_sizes[-1] // LAYER_RATIO)
        for size in reversed(layer_sizes):
            while n_inserted < size:
                new_nodes = np.arange(
                    n_inserted, min(size, 2 * n_inserted, n_inserted + BATCH)
                )
                cls(vectors, [*layers, links], hubs)._insert(
                    new_nodes, duplicate_cosine, beam
                )
                n_inserted += len(new_nodes)
            layers.append(links[:size].copy())
        return cls(vectors, layers, hubs)

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``beam`` approximate nearest neighbours of each query, and their cosine similarities."""
        entry_points = np.zeros(len(queries), np.int32)
        for links in self.layers[:-1]:
            entry_points = self._walk(links, queries, entry_points, 1)[0][:, 0]
        return self._walk(self.layers[-1], queries, entry_points, beam)

    def hubs_in_reach(
        self, queries: np.ndarray, min_cosine: float, beam: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (query, hub) index pairs where the hub or one of its satellites may meet the ``min_cosine`` threshold.

        Queries whose beam is saturated with such hubs are retried with a wider beam. Once the beam can hold the whole
        shard, the search is exhaustive.
        """
        radii = np.zeros(len(self.hubs))
        np.maximum.at(
            radii,
            self.hubs,
            np.arccos(_rowwise_dot(self.vectors, self.vectors[self.hubs]).clip(-1, 1)),
        )
        thresholds = (
            np.cos(np.minimum(np.arccos(min_cosine) + radii + np.sqrt(_SLACK), np.pi))
            - _SLACK
        )
        pending = np.arange(len(queries))
        pairs = [np.empty((2, 0), np.int64)]
        while len(pending):
            saturated = []
            is_exhaustive = beam >= len(self.hubs)
            for batch in np.split(pending, range(BATCH, len(pending), BATCH)):
                nodes, cosines = (
                    self._all_hubs(queries[batch])
                    if is_exhaustive
                    else self.search(queries[batch], beam)
                )
                is_candidate = cosines >= thresholds[nodes]
                is_saturated = (2 * is_candidate.sum(axis=1) > beam) & (
                    not is_exhaustive
                )
                rows, columns = np.nonzero(is_candidate & ~is_saturated[:, None])
                pairs.append(np.stack([batch[rows], nodes[rows, columns]]))
                saturated.append(batch[is_saturated])
            pending = np.concatenate(saturated)
            beam = 2 * beam
        return tuple(np.hstack(pairs))

    def _all_hubs(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hubs = np.unique(self.hubs)
        return (
            np.broadcast_to(hubs, (len(queries), len(hubs))),
            queries @ self.vectors[hubs].T,
        )

    def _walk(
        self,
        links: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a best-first search of one layer, expanding each beam's best unexpanded node until none remain."""
        active = np.arange(len(queries))
        nodes = np.full((len(queries), beam), NO_NODE, np.int32)
        cosines = np.full(nodes.shape, -np.inf, np.float32)
        nodes[:, 0], cosines[:, 0] = entry_points, _rowwise_dot(
            queries, self.vectors[entry_points]
        )
        frontier = cosines.copy()
        visited = np.zeros((len(queries), len(links) + 1), bool)
        visited[:, NO_NODE], visited[active, entry_points] = True, True
        while len(active := active[frontier[active].max(axis=1) > -np.inf]):
            best = frontier[active].argmax(axis=1)
            frontier[active, best] = -np.inf
            neighbours = links[nodes[active, best]]
            scores = _cosine_similarities(queries[active], self.vectors[neighbours])
            scores[visited[active[:, None], neighbours]] = -np.inf
            visited[active[:, None], neighbours] = True
            top_k = np.argpartition(
                -np.hstack([cosines[active], scores]), beam - 1, axis=1
            )[:, :beam]
            for state, new_values in (
                (nodes, neighbours),
                (cosines, scores),
                (frontier, scores),
            ):
                state[active] = np.take_along_axis(
                    np.hstack([state[active], new_values]), top_k, axis=1
                )
        return nodes, cosines

    def _insert(
        self, new_nodes: np.ndarray, duplicate_cosine: float, beam: int
    ) -> None:
        """Insert a batch into the base layer. Its nodes aren't searchable yet, so they are also compared pairwise."""
        links = self.layers[-1]
        new_vectors = self.vectors[new_nodes]
        neighbours, cosines = self.search(new_vectors, beam)
        candidates = np.hstack(
            [neighbours, np.broadcast_to(new_nodes, (len(new_nodes), len(new_nodes)))]
        )
        cosines = np.hstack(
            [
                cosines,
                np.where(
                    new_nodes < new_nodes[:, None], new_vectors @ new_vectors.T, -np.inf
                ),
            ]
        )
        for row in np.flatnonzero(cosines.max(axis=1) >= duplicate_cosine):
            if cosines[row].max() >= duplicate_cosine:
                self.hubs[new_nodes[row]] = candidates[row, cosines[row].argmax()]
                cosines[:, beam + row] = -np.inf

        is_hub = self.hubs[new_nodes] == new_nodes
        top_k = np.argpartition(-cosines, beam - 1, axis=1)[:, :beam]
        candidates = np.take_along_axis(
            np.where(cosines > -np.inf, candidates, NO_NODE), top_k, axis=1
        )
        selected = self._diverse(
            new_nodes[is_hub], candidates[is_hub], links.shape[1] // 2
        )
        links[new_nodes[is_hub], : selected.shape[1]] = selected
        rows, columns = np.nonzero(selected != NO_NODE)
        self._link_back(selected[rows, columns], new_nodes[is_hub][rows])

    def _link_back(self, targets: np.ndarray, sources: np.ndarray) -> None:
        """Add reverse links by reselecting each target's neighbours from its existing ones and its nearest sources."""
        links = self.layers[-1]
        order = np.lexsort(
            [-_rowwise_dot(self.vectors[targets], self.vectors[sources]), targets]
        )
        offsets = find_run_offsets(targets[order])
        distinct_targets = targets[order][offsets[:-1]]
        n_incoming = np.minimum(np.diff(offsets), links.shape[1] // 2)
        incoming = np.full((len(distinct_targets), n_incoming.max(initial=0)), NO_NODE)
        incoming[np.arange(incoming.shape[1]) < n_incoming[:, None]] = sources[order][
            ranges(offsets[:-1], n_incoming)
        ]
        for start in range(0, len(distinct_targets), BATCH):
            batch = distinct_targets[start : start + BATCH]
            candidates = np.hstack([links[batch], incoming[start : start + BATCH]])
            links[batch] = self._diverse(batch, candidates, links.shape[1])

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, n_neighbours: int
    ) -> np.ndarray:
        """Select the nearest candidates, preferring those closer to their node than to any already selected."""
        cosines = np.where(
            candidates == NO_NODE,
            -np.inf,
            _cosine_similarities(self.vectors[nodes], self.vectors[candidates]),
        )
        order = np.argsort(-cosines, axis=1)
        candidates = np.take_along_axis(candidates, order, 1)
        cosines = np.take_along_axis(cosines, order, 1)
        candidate_vectors = self.vectors[candidates]
        dominates = (
            candidate_vectors @ candidate_vectors.transpose(0, 2, 1).copy()
            > cosines[:, None, :]
        )
        is_pruned = candidates == NO_NODE
        for column in range(candidates.shape[1]):
            is_pruned[:, column + 1 :] |= (
                dominates[:, column, column + 1 :] & ~is_pruned[:, column, None]
            )
        return np.take_along_axis(
            candidates,
            np.argsort(is_pruned, axis=1, kind="stable")[:, :n_neighbours],
            1,
        )


def _rowwise_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", left, right)


def _cosine_similarities(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Compute the cosine similarity between each query and its own row of candidates."""
    return (candidates @ queries[:, :, None])[:, :, 0]
