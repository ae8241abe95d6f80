"""A vantage-point tree for batched maximum inner product search.

The tree follows Yianilos (SODA 1993). The inner product is not a metric, so each point is augmented
with one coordinate that puts it on the unit sphere (Bachrach et al., RecSys 2014). The nearest
neighbour of a normalised query is then the point with the largest inner product.
"""

from dataclasses import dataclass
from io import BytesIO

import numpy as np

from staymart.llm.tasks import lengths_to_offsets

# Floating-point tolerances, so that rounding errors never drop a tied candidate.
_COSINE_SLACK, _DISTANCE_SLACK = 1e-12, 1e-6


def _distance(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def _project_to_unit_sphere(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max()
    scaled /= np.linalg.norm(scaled, axis=1).max()
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    )


def _normalize_queries(queries: np.ndarray) -> np.ndarray:
    scaled = queries / np.abs(queries).max(axis=1, keepdims=True)
    return np.pad(
        scaled / np.linalg.norm(scaled, axis=1, keepdims=True), ((0, 0), (0, 1))
    )


@dataclass
class VantageTree:
    """An array-backed balanced tree. Node `n` has inner child `2n` and outer child `2n + 1`.

    Identical vectors are deduplicated into one point that keeps all their ids. Points are stored
    in leaf order.
    """

    vectors: np.ndarray
    ids: np.ndarray
    id_bounds: np.ndarray
    vantages: np.ndarray
    radii: np.ndarray
    leaf_bounds: np.ndarray

    @classmethod
    def build(
        cls, ids: np.ndarray, vectors: np.ndarray, leaf_size: int
    ) -> "VantageTree":
        unique_vectors, inverse = np.unique(vectors, axis=0, return_inverse=True)
        points = _project_to_unit_sphere(unique_vectors)
        order = np.arange(len(unique_vectors))
        n_leaves = 1 << max(0, (len(points) // leaf_size).bit_length() - 1)
        vantages = np.zeros((n_leaves, points.shape[1]))
        radii = np.zeros(n_leaves)
        ranges, random_choice = {1: (0, len(points))}, np.random.default_rng(0).choice
        for node in range(1, n_leaves):
            start, end = ranges.pop(node)
            members = order[start:end]
            middle = (start + end) // 2
            vantages[node] = points[random_choice(members)]
            distances = _distance(points[members] @ vantages[node])
            sort_idx = np.argsort(distances, kind="stable")
            order[start:end], radii[node] = (
                members[sort_idx],
                distances[sort_idx[middle - start]],
            )
            ranges |= {2 * node: (start, middle), 2 * node + 1: (middle, end)}
        leaf_bounds = np.array([0, *(end for _, end in ranges.values())])
        point_idx = np.argsort(order)[inverse]
        sorted_ids = ids[np.lexsort((ids, point_idx))]
        id_bounds = lengths_to_offsets(np.bincount(point_idx))
        return cls(
            unique_vectors[order], sorted_ids, id_bounds, vantages, radii, leaf_bounds
        )

    def to_bytes(self) -> bytes:
        buffer = BytesIO()
        np.savez(buffer, **vars(self))
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, content: bytes) -> "VantageTree":
        return cls(**np.load(BytesIO(content)))


class TreeSearch:
    """Top-`k` search over a single tree, excluding each query's own id.

    By the triangle inequality, the distance from a query to a node's boundary is a lower bound for
    all points on the far side. That subtree is pruned if `relaxation` times the bound exceeds the
    distance to the current worst neighbour. With a relaxation of 1 the search is exact.

    The reduction in search radius is capped at the same fraction of the node's radius. Otherwise,
    one large-norm vector could push all others into a small spherical cap, and every node would
    qualify for pruning.
    """

    def __init__(self, tree: VantageTree, k: int, relaxation: float):
        self._tree = tree
        self._k = k
        self._relaxation = relaxation
        self._points = _project_to_unit_sphere(tree.vectors)
        self._leaves = len(tree.radii)
        self.comparisons = 0

    def nearest(
        self, query_ids: np.ndarray, queries: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the query ids, neighbour ids and inner products of the top-`k` matches."""
        self._queries, self._seen = _normalize_queries(queries), []
        # Track the top k + 1 cosines per query, minimum first, as one may be a self-match.
        self._best = np.full((len(queries), self._k + 1), -np.inf)
        self._home = self._descend()
        for leaf in np.unique(self._home):
            self._scan(leaf, np.flatnonzero(self._home == leaf))
        self._visit(1, np.arange(len(queries)))
        query_idx, point_idx, cosines = map(np.concatenate, zip(*self._seen))
        is_candidate = cosines >= self._best[query_idx, 0] - _COSINE_SLACK
        return self._rank(
            query_ids, queries, query_idx[is_candidate], point_idx[is_candidate]
        )

    def _descend(self) -> np.ndarray:
        """Return the leaf each query falls into. Scanning it first gives a tight pruning bound."""
        nodes = np.ones(len(self._queries), np.intp)
        for _ in range(self._leaves.bit_length() - 1):
            distances = _distance(
                (self._queries * self._tree.vantages[nodes]).sum(axis=1)
            )
            nodes = 2 * nodes + (distances >= self._tree.radii[nodes])
        return nodes

    def _visit(self, node: int, query_idx: np.ndarray) -> None:
        if not len(query_idx):
            return
        if node >= self._leaves:
            self._scan(node, query_idx[self._home[query_idx] != node])
            return
        margin = (
            _distance(self._queries[query_idx] @ self._tree.vantages[node])
            - self._tree.radii[node]
        )
        for child, lower_bound in ((2 * node, margin), (2 * node + 1, -margin)):
            search_radius = _distance(self._best[query_idx, 0])
            search_radius -= (1 - 1 / self._relaxation) * np.minimum(
                search_radius, self._tree.radii[node]
            )
            self._visit(
                child, query_idx[lower_bound <= search_radius + _DISTANCE_SLACK]
            )

    def _scan(self, leaf: int, query_idx: np.ndarray) -> None:
        start, end = self._tree.leaf_bounds[leaf - self._leaves :][:2]
        cosines = self._queries[query_idx] @ self._points[start:end].T
        self.comparisons += cosines.size
        merged = np.partition(
            np.hstack([cosines, self._best[query_idx]]), end - start, axis=1
        )
        self._best[query_idx] = top_cosines = merged[:, end - start :]
        row, column = np.nonzero(cosines >= top_cosines[:, :1] - _COSINE_SLACK)
        self._seen.append((query_idx[row], start + column, cosines[row, column]))

    def _rank(self, query_ids, queries, query_idx, point_idx) -> tuple[np.ndarray, ...]:
        # Sum one dimension at a time so identical vectors get identical scores in every shard.
        scores = np.zeros(len(query_idx))
        tree = self._tree
        for query_coords, point_coords in zip(queries.T, tree.vectors.T):
            scores += query_coords[query_idx] * point_coords[point_idx]
        id_counts = np.minimum(np.diff(tree.id_bounds)[point_idx], self._k + 1)
        base_offsets = np.repeat(
            tree.id_bounds[point_idx] - lengths_to_offsets(id_counts)[:-1], id_counts
        )
        neighbour_ids = tree.ids[base_offsets + np.arange(len(base_offsets))]
        pair_query_ids = np.repeat(query_ids[query_idx], id_counts)
        scores = np.repeat(scores, id_counts)
        order = np.lexsort((neighbour_ids, -scores, pair_query_ids))
        order = order[neighbour_ids[order] != pair_query_ids[order]]
        ranks = np.arange(len(order)) - np.searchsorted(
            pair_query_ids[order], pair_query_ids[order]
        )
        order = order[ranks < self._k]
        return pair_query_ids[order], neighbour_ids[order], scores[order]
