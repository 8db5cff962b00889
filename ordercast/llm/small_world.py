"""Hierarchical navigable small world (HNSW) index for inner-product search over one shard.

Based on Malkov and Yashunin (2018). Nodes arrive in random order, so each layer can be a prefix of
the layer below, stored as one flat array of neighbour indices. Searches run in lockstep and nodes
are inserted in batches, so every step is vectorised.
"""

from dataclasses import dataclass

import numpy as np

from ordercast.llm.words import enumerate_lists

NO_NODE = -1
BATCH_SIZE = 256
EXPANDED_PER_STEP = 4

# Queries scored at a time; small enough for their neighbours to fit in the CPU cache.
SCORING_BATCH_SIZE = 8


@dataclass(frozen=True)
class SmallWorld:
    """HNSW graph. ``layers[level][node]`` lists distinct neighbours, padded with ``NO_NODE``.

    The last slot of the bottom layer links all nodes in a ring, so every node is reachable.
    """

    points: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def unlinked(cls, points: np.ndarray, degree: int) -> "SmallWorld":
        """Create a graph with no edges. The bottom layer has twice the ``degree`` of the others."""
        shapes = [(len(points), 2 * degree + 1)]
        while shapes[-1][0] >= 2 * degree:
            shapes.append((shapes[-1][0] // degree, degree))
        return cls(points, [np.full(shape, NO_NODE, np.int32) for shape in shapes])

    @classmethod
    def build(cls, points: np.ndarray, degree: int, beam: int) -> "SmallWorld":
        """Build the graph, linking each point to ``degree`` of its ``beam`` nearest candidates."""
        graph = cls.unlinked(points, degree)
        build_view = cls(points, [graph.layers[0][:, :-1], *graph.layers[1:]])
        inserted = 1
        while inserted < len(points):
            layer_end = min(
                len(layer) for layer in graph.layers if len(layer) > inserted
            )
            batch_end = min(2 * inserted, inserted + BATCH_SIZE, layer_end)
            build_view._insert(np.arange(inserted, batch_end), degree, beam)
            inserted = batch_end
        bottom = graph.layers[0]
        successors = np.roll(np.arange(len(points)), -1)
        bottom[:, -1] = np.where(
            (bottom == successors[:, None]).any(1), NO_NODE, successors
        )
        return graph

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return the ``beam`` approximate nearest neighbours of each query, unordered."""
        nodes = np.zeros((len(queries), 1), np.int32)
        for layer in self.layers[:0:-1]:
            nodes = self._search_layer(layer, queries, nodes, EXPANDED_PER_STEP)[0]
        return self._search_layer(self.layers[0], queries, nodes, beam)[0]

    def _scores(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        products = np.empty(nodes.shape)
        for start in range(0, len(nodes), SCORING_BATCH_SIZE):
            rows = slice(start, start + SCORING_BATCH_SIZE)
            products[rows] = np.matvec(
                self.points.take(nodes[rows], 0, mode="clip"), queries[rows]
            )
        return np.where(nodes == NO_NODE, -np.inf, products)

    def _search_layer(
        self, layer: np.ndarray, queries: np.ndarray, nodes: np.ndarray, beam: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Beam-search one layer from the entry ``nodes`` until every beam is fully expanded."""
        row = np.arange(len(queries))[:, None]
        seen = np.zeros(len(queries) * (len(layer) + 1), bool)
        offset = row * (len(layer) + 1) + 1
        seen[offset + nodes] = True
        scores = self._scores(queries, nodes)
        frontier = scores.copy()
        while (frontier > -np.inf).any():
            discovered = []
            for slot in _top_k_indices(frontier, EXPANDED_PER_STEP).T[:, :, None]:
                neighbours = layer.take(nodes[row, slot][:, 0], axis=0)
                neighbours[frontier[row, slot][:, 0] == -np.inf] = NO_NODE
                seen_idx = offset + neighbours
                discovered.append(np.where(seen.take(seen_idx), NO_NODE, neighbours))
                seen[seen_idx], frontier[row, slot] = True, -np.inf
            new_nodes = np.sort(np.hstack(discovered), axis=1)
            new_nodes = new_nodes[:, (new_nodes != NO_NODE).any(0)]
            new_scores = self._scores(queries, new_nodes)
            nodes = np.hstack([nodes, new_nodes])
            scores = np.hstack([scores, new_scores])
            top_idx = row, _top_k_indices(scores, beam)
            nodes, scores = nodes[top_idx], scores[top_idx]
            frontier = np.hstack([frontier, new_scores])[top_idx]
        return nodes, scores

    def _insert(self, batch: np.ndarray, degree: int, beam: int) -> None:
        queries = self.points[batch]
        row = np.arange(len(batch))[:, None]
        # Earlier nodes in the same batch are not yet reachable in the graph, so score them directly.
        is_earlier = batch < batch[:, None]
        peers = np.where(is_earlier, batch, NO_NODE)
        peer_scores = np.where(is_earlier, queries @ queries.T, -np.inf)
        nodes = np.zeros((len(batch), 1), np.int32)
        for layer in reversed(self.layers):
            in_layer = batch[0] < len(layer)
            beam_width = beam if in_layer else EXPANDED_PER_STEP
            nodes, scores = self._search_layer(layer, queries, nodes, beam_width)
            if in_layer:
                top_idx = row, _top_k_indices(np.hstack([scores, peer_scores]), beam)
                neighbours = self._choose(
                    batch, np.hstack([nodes, peers])[top_idx], degree
                )
                layer[batch, : neighbours.shape[1]] = neighbours
                self._link_back(layer, batch, neighbours)

    def _link_back(
        self, layer: np.ndarray, batch: np.ndarray, neighbours: np.ndarray
    ) -> None:
        """Add reverse edges to the new nodes and prune any adjacency lists that overflow."""
        source, slot = np.nonzero(neighbours != NO_NODE)
        order = np.argsort(neighbours[source, slot], kind="stable")
        targets, edge_counts = np.unique(neighbours[source, slot], return_counts=True)
        reverse_edges = np.full((len(targets), edge_counts.max()), NO_NODE)
        reverse_edges[enumerate_lists(edge_counts)] = batch[source[order]]
        adjacency = np.sort(np.hstack([layer[targets], reverse_edges]), axis=1)[:, ::-1]
        max_degree = layer.shape[1]
        degrees = (adjacency != NO_NODE).sum(1)
        layer[targets] = adjacency[:, :max_degree]
        degree_order = np.argsort(degrees, kind="stable")
        overflow_rows = degree_order[degrees[degree_order] > max_degree]
        for start in range(0, len(overflow_rows), BATCH_SIZE):
            rows = overflow_rows[start : start + BATCH_SIZE]
            candidates = adjacency[rows, : degrees[rows].max()]
            layer[targets[rows]] = self._choose(targets[rows], candidates, max_degree)

    def _choose(
        self, nodes: np.ndarray, candidates: np.ndarray, count: int
    ) -> np.ndarray:
        """Select the nearest candidates, demoting those closer to an already selected neighbour."""
        row = np.arange(len(nodes))[:, None]
        scores = self._scores(self.points[nodes], candidates)
        nearest_first = row, np.argsort(-scores, axis=1, kind="stable")
        candidates = candidates[nearest_first]
        scores = scores[nearest_first]
        points = self.points[candidates]
        occludes = points @ points.transpose(0, 2, 1) > scores[:, None, :]
        occluded = candidates == NO_NODE
        for slot in range(candidates.shape[1] - 1):
            occluded[:, slot + 1 :] |= (
                occludes[:, slot, slot + 1 :] & ~occluded[:, slot, None]
            )
        return candidates[row, np.argsort(occluded, axis=1, kind="stable")[:, :count]]


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    k = min(k, scores.shape[1])
    return np.argpartition(scores, -k, axis=1)[:, -k:]
