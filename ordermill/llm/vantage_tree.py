"""A vantage-point tree for batched maximum inner product search (MIPS).

Inner products don't satisfy the triangle inequality, so vectors are divided by the largest norm and mapped onto the
unit sphere with an extra coordinate, which is 0 for queries (Bachrach et al., "Speeding up the Xbox recommender system
using a Euclidean transformation for inner-product spaces", 2014). A larger inner product then means a smaller distance.
"""

from typing import NamedTuple

import numpy as np

# Upper bounds on the rounding error of a distance on the unit sphere and of the inner product of two unit vectors.
_DISTANCE_TOLERANCE = 1e-6
_PRODUCT_TOLERANCE = 1e-12


class VantageTree(NamedTuple):
    """A complete binary tree: node ``i`` has the children ``2i + 1`` and ``2i + 2``, and only leaves hold vectors.

    Each internal node splits its range of ``vectors`` in half at its radius, the median distance from its vantage
    point. Its gap is the radius minus the largest distance in the inner half. A zero gap means that duplicate vectors
    may lie on both sides.
    """

    ids: np.ndarray
    vectors: np.ndarray
    vantages: np.ndarray
    radii: np.ndarray
    gaps: np.ndarray

    @classmethod
    def build(
        cls, ids: np.ndarray, vectors: np.ndarray, leaf_size: int
    ) -> "VantageTree":
        norms = np.linalg.norm(vectors, axis=1)
        augmented = (
            np.column_stack([vectors, np.sqrt(norms.max() ** 2 - norms**2)])
            / norms.max()
        )
        num_internal = (1 << ((len(ids) - 1) // leaf_size).bit_length()) - 1
        members = [np.lexsort((vectors.sum(axis=1), ids))]
        vantage_indices = []
        medians = np.empty((num_internal, 2))
        for node in range(num_internal):
            points = augmented[members[node]]
            # An outer vantage point gives a wider spread of distances than a central one.
            outermost = (points @ points.mean(axis=0)).argmin()
            distances = np.linalg.norm(points - points[outermost], axis=1)
            distance_order = np.argsort(distances, kind="stable")
            vantage_indices.append(members[node][outermost])
            mid = len(points) // 2
            medians[node] = distances[distance_order[mid - 1 : mid + 1]]
            members.extend(np.split(members[node][distance_order], [mid]))
        order = np.concatenate(members[num_internal:])
        return cls(
            ids[order],
            vectors[order],
            vectors[vantage_indices],
            medians[:, 1],
            medians[:, 1] - medians[:, 0],
        )


class KnnSearch:
    """Finds the top ``k`` vectors by inner product for each query, excluding those with the query's id.

    By the triangle inequality, the distance from a query to a node's sphere is a lower bound for every vector on the
    far side. That subtree is pruned unless it could beat the current k-th best by a factor of ``relaxation``, in
    distance or inner product. A factor of 1 gives an exact search. Nodes with a zero gap always use a factor of 1,
    which preserves the order of ties.
    """

    def __init__(
        self,
        tree: VantageTree,
        ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        relaxation: float,
    ):
        self._tree = tree
        self._ids = ids
        self._queries = queries
        self._k = k
        self._relaxation = relaxation
        self._scales = (
            np.linalg.norm(queries, axis=1) * np.linalg.norm(tree.vectors, axis=1).max()
        )
        self.scores = np.full((len(ids), k), -np.inf)
        self.neighbours = np.zeros((len(ids), k), np.int64)
        self.compared = 0
        # The first pass scans only the leaf each query falls into, to get a bound for pruning the other leaves.
        for is_first_pass in (True, False):
            self._visit(
                0,
                0,
                len(tree.ids),
                np.arange(len(ids)),
                np.ones(len(ids), bool),
                is_first_pass,
            )

    def _visit(
        self,
        node: int,
        start: int,
        end: int,
        query_indices: np.ndarray,
        on_primary_path: np.ndarray,
        is_first_pass: bool,
    ) -> None:
        if node >= len(self._tree.radii):
            self._scan(
                slice(start, end), query_indices[on_primary_path == is_first_pass]
            )
            return
        margins = (
            self._distances(
                self._queries[query_indices] @ self._tree.vantages[node], query_indices
            )
            - self._tree.radii[node]
        )
        relaxation = self._relaxation if self._tree.gaps[node] else 1
        crosses_boundary = (
            np.zeros(len(query_indices), bool)
            if is_first_pass
            else np.abs(margins) <= self._reach(query_indices, relaxation)
        )
        mid = (start + end) // 2
        for child, span, is_near_side in (
            (1, (start, mid), margins < 0),
            (2, (mid, end), margins >= 0),
        ):
            should_visit = is_near_side | crosses_boundary
            if should_visit.any():
                self._visit(
                    2 * node + child,
                    *span,
                    query_indices[should_visit],
                    (on_primary_path & is_near_side)[should_visit],
                    is_first_pass
                )

    def _reach(self, query_indices: np.ndarray, relaxation: float) -> np.ndarray:
        kth_scores = self.scores[query_indices, -1]
        product_radii = self._distances(
            np.maximum(kth_scores * relaxation, kth_scores / relaxation), query_indices
        )
        return (
            np.maximum(
                self._distances(kth_scores, query_indices) / relaxation, product_radii
            )
            + _DISTANCE_TOLERANCE
        )

    def _distances(self, products: np.ndarray, query_indices: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(2 - 2 * products / self._scales[query_indices], 0))

    def _scan(self, leaf: slice, query_indices: np.ndarray) -> None:
        ids = self._tree.ids[leaf]
        vectors = self._tree.vectors[leaf]
        k = self._k
        self.compared += len(query_indices) * len(ids)
        is_eligible = self._ids[query_indices, None] != ids
        approx_scores = np.where(
            is_eligible, self._queries[query_indices] @ vectors.T, -np.inf
        )
        kth_scores = np.partition(
            np.hstack([self.scores[query_indices], approx_scores]), -k, axis=1
        )[:, -k]
        rows, columns = (
            is_eligible
            & (
                approx_scores
                >= (kth_scores - _PRODUCT_TOLERANCE * self._scales[query_indices])[
                    :, None
                ]
            )
        ).nonzero()
        # Matmul rounding depends on position. Rescore row by row so equal vectors tie exactly and ids break the tie.
        exact_scores = (self._queries[query_indices[rows]] * vectors[columns]).sum(
            axis=1
        )
        rows = np.concatenate([np.repeat(np.arange(len(query_indices)), k), rows])
        scores = np.concatenate([self.scores[query_indices].ravel(), exact_scores])
        neighbours = np.concatenate(
            [self.neighbours[query_indices].ravel(), ids[columns]]
        )
        order = np.lexsort((neighbours, -scores, rows))
        top_k = order[
            np.searchsorted(rows[order], np.arange(len(query_indices)))[:, None]
            + np.arange(k)
        ]
        self.scores[query_indices], self.neighbours[query_indices] = (
            scores[top_k],
            neighbours[top_k],
        )
