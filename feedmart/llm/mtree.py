"""A per-shard M-tree (Ciaccia et al., 1997) for maximum inner product search.

The inner product is not a metric, so each vector is augmented with one coordinate that raises its
norm to the shard's maximum, and each query with a zero. A smaller Euclidean distance then always
means a higher inner product. Distances are only used for traversal and pruning. Results are ranked
by the exact integer inner products.

The tree is stored as a table of entries. Each entry has a ``page`` and a ``parent_distance`` to its
parent routing entry. It either points to a ``child`` page with a covering ``radius`` or is a leaf.
"""

import heapq
from itertools import count

import numpy as np
import pyarrow as pa

from feedmart.llm import arrays

ENTRY_SCHEMA = "page long, child long, radius double, parent_distance double, vec_id long, vector array<long>"

_LEAF = -1
_NO_SCORE = np.iinfo(np.int64).min + 1
# Slack on the pruning bounds, relative to the norms. Rounding error in a distance is far smaller.
_TOLERANCE = 1e-6


def to_matrix(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """Convert integer lists to a matrix, zero-padding or truncating each row to ``width``."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(lengths.max(initial=0), width or 0)), np.int64)
    matrix[arrays.expand_ranges(0, lengths)] = vectors.flatten().to_numpy()
    return matrix[:, :width]


def bulk_load(ids: np.ndarray, vectors: np.ndarray, page_size: int) -> list:
    """Build a tree and return its entries as columns, ordered by page. Page 0 is the root."""
    augmented, _ = _augment_vectors(vectors)
    entries = []
    pages = [(np.arange(len(ids)), np.zeros(len(ids)))]
    for page, (members, parent_distances) in enumerate(pages):
        if len(members) <= page_size:
            entries += [
                (page, _LEAF, 0.0, *entry) for entry in zip(parent_distances, members)
            ]
            continue
        # Assign members to the nearest of evenly spaced pivots, aiming for half-full child pages.
        fanout = min(page_size, -(-2 * len(members) // page_size))
        pivots = np.arange(fanout) * len(members) // fanout
        distances = _distances(augmented[members], augmented[members[pivots]])
        assignments = distances.argmin(axis=1)
        if np.bincount(assignments).max() > 0.75 * len(members):
            # Distance cannot separate duplicate vectors, so fall back to an even split.
            assignments = np.arange(len(members)) * fanout // len(members)
        for pivot in np.unique(assignments):
            child_distances = distances[assignments == pivot, pivot]
            row = pivots[pivot]
            entries.append(
                (
                    page,
                    len(pages),
                    child_distances.max(),
                    parent_distances[row],
                    members[row],
                )
            )
            pages.append((members[assignments == pivot], child_distances))
    *columns, indices = map(np.array, zip(*entries))
    offsets = np.arange(len(indices) + 1) * vectors.shape[1]
    return [
        *columns,
        ids[indices],
        pa.ListArray.from_arrays(offsets, vectors[indices].ravel()),
    ]


class BestFirstSearch:
    """Best-first top-k search of one tree for a block of queries, with batched page visits."""

    def __init__(
        self, entries: pa.Table, query_ids: np.ndarray, queries: pa.Array, k: int
    ):
        entries = entries.sort_by("page")
        page, self._child, self._radius, self._to_parent, self._ids = (
            entries[name].to_numpy()
            for name in ("page", "child", "radius", "parent_distance", "vec_id")
        )
        self._page_offsets = arrays.run_offsets(page)
        self._query_ids = query_ids
        vectors = to_matrix(entries["vector"].combine_chunks())
        queries = to_matrix(queries, vectors.shape[1])
        self._squares = (
            np.square(queries, dtype=float).sum(axis=1) + _augment_vectors(vectors)[1]
        )
        self._slack = _TOLERANCE * np.sqrt(self._squares)
        # Doubles multiply much faster and represent every partial sum exactly below 2**53.
        dtype = float if self._squares.max() < 2**53 else np.int64
        self._vectors = vectors.astype(dtype)
        self._queries = queries.astype(dtype)

        self._best_scores = np.full((len(queries), k), _NO_SCORE)
        self._best_ids = np.zeros((len(queries), k), np.int64)
        # Search radius per query: the maximum distance at which a vector can still enter its top k.
        self._reach = np.full(len(queries), np.inf)
        self._queue: list[tuple] = []
        self._arrivals = count()
        self.products = 0

    def run(self) -> list[np.ndarray]:
        """Return the query id, vector id and score of each top-k hit, excluding self-matches."""
        all_queries = np.arange(len(self._queries))
        root_distances = np.zeros(len(self._queries))
        self._visit(0, all_queries, root_distances)
        while self._queue:
            _, _, pivot, queries, distances = heapq.heappop(self._queue)
            in_range = distances - self._radius[pivot] <= self._reach[queries]
            if in_range.any():
                self._visit(self._child[pivot], queries[in_range], distances[in_range])
        hits = np.nonzero(self._best_scores > _NO_SCORE)
        return [self._query_ids[hits[0]], self._best_ids[hits], self._best_scores[hits]]

    def _visit(
        self, page: int, queries: np.ndarray, pivot_distances: np.ndarray
    ) -> None:
        entries = np.arange(*self._page_offsets[page : page + 2])
        is_leaf = self._child[entries[0]] == _LEAF
        # Prune with the triangle inequality: two known distances give a lower bound on the third.
        lower_bounds = (
            np.abs(pivot_distances[:, None] - self._to_parent[entries])
            - self._radius[entries]
        )
        in_range = lower_bounds <= self._reach[queries, None]
        queries = queries[in_range.any(axis=1)]
        entries = entries[in_range.any(axis=0)]
        if not len(queries):
            return
        scores = (self._queries[queries] @ self._vectors[entries].T).astype(np.int64)
        self.products += scores.size
        if is_leaf:
            self._offer(queries, self._ids[entries], scores)
        else:
            self._enqueue(queries, entries, self._distance(queries[:, None], scores))

    def _enqueue(
        self, queries: np.ndarray, pivots: np.ndarray, distances: np.ndarray
    ) -> None:
        """Enqueue each page by mean lower bound, batching queries it is nearest to separately."""
        nearest = distances.argmin(axis=1)
        for column, (pivot, pivot_distances) in enumerate(zip(pivots, distances.T)):
            lower_bounds = pivot_distances - self._radius[pivot]
            in_range = lower_bounds <= self._reach[queries]
            for mask in (
                in_range & (nearest == column),
                in_range & (nearest != column),
            ):
                if mask.any():
                    visit = (pivot, queries[mask], pivot_distances[mask])
                    heapq.heappush(
                        self._queue,
                        (lower_bounds[mask].mean(), next(self._arrivals), *visit),
                    )

    def _offer(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        scores[self._query_ids[queries, None] == ids] = _NO_SCORE
        can_improve = scores.max(axis=1) >= self._best_scores[queries, -1]
        queries = queries[can_improve]
        scores = scores[can_improve]
        ids = np.hstack([self._best_ids[queries], np.broadcast_to(ids, scores.shape)])
        scores = np.hstack([self._best_scores[queries], scores])
        top_k = np.lexsort((ids, -scores))[:, : self._best_ids.shape[1]]
        self._best_ids[queries] = np.take_along_axis(ids, top_k, axis=1)
        self._best_scores[queries] = np.take_along_axis(scores, top_k, axis=1)
        full = queries[self._best_scores[queries, -1] > _NO_SCORE]
        self._reach[full] = (
            self._distance(full, self._best_scores[full, -1]) + self._slack[full]
        )

    def _distance(self, queries: np.ndarray, scores: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(self._squares[queries] - 2.0 * scores, 0))


def _augment_vectors(vectors: np.ndarray) -> tuple[np.ndarray, float]:
    """Append a coordinate that equalises the norms. Return the vectors and their squared norm."""
    sq_norms = np.square(vectors).sum(axis=1)
    return np.column_stack([vectors, np.sqrt(sq_norms.max() - sq_norms)]), float(
        sq_norms.max()
    )


def _distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return pairwise Euclidean distances. All points must have the same norm."""
    return np.sqrt(np.maximum(2 * (points[0] @ points[0] - points @ others.T), 0))
