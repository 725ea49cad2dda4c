"""Cover trees (Beygelzimer et al., 2006) and dual-tree maximum inner product search (Curtin and Ram, 2014)."""

import io
import math
from typing import NamedTuple

import numpy as np

from flightlens.llm.batches import lengths_to_offsets, concat_ranges

NO_SCORE = np.iinfo(np.int64).min

# Distances concentrate in high dimensions, so halving the radius would make every point its own child.
_SCALE_BASE = 1.15
_LEAF_SIZE = 48


class CoverTree(NamedTuple):
    """A cover tree over integer vectors, stored in flat arrays. Node 0 is the root.

    Each node spans the rows in ``[start, stop)``. Its first row is the centre of both the node and its first
    child. The children cover the node at the next smaller scale, and their centres are separated by more than that
    scale. Small nodes have one child per row.
    """

    rows: np.ndarray
    ids: np.ndarray
    vectors: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    radii: np.ndarray
    child_offsets: np.ndarray

    @classmethod
    def build(
        cls, rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray
    ) -> "CoverTree":
        """Build a tree from at least one vector. ``rows`` and ``ids`` are reordered along with the vectors."""
        points = vectors.astype(float)
        order = np.arange(len(vectors))
        starts = [0]
        stops = [len(order)]
        radii = []
        child_counts = []
        for start, stop in zip(starts, stops):
            radius, sizes = 0.0, []
            if stop - start > 1:
                radius, children = _partition_points(points[order[start:stop]])
                order[start:stop] = order[start:stop][np.concatenate(children)]
                sizes = [len(child) for child in children]
                boundaries = (start + lengths_to_offsets(sizes)).tolist()
                starts += boundaries[:-1]
                stops += boundaries[1:]
            radii.append(radius)
            child_counts.append(len(sizes))
        min_dtype = np.min_scalar_type(
            min(vectors.min(initial=0), -1 - vectors.max(initial=0))
        )
        nodes = (
            np.array(starts),
            np.array(stops),
            np.array(radii),
            1 + lengths_to_offsets(child_counts),
        )
        return cls(rows[order], ids[order], vectors[order].astype(min_dtype), *nodes)

    def to_bytes(self) -> bytes:
        """Serialize the tree to bytes."""
        buffer = io.BytesIO()
        np.savez(buffer, **self._asdict())
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, payload: bytes) -> "CoverTree":
        """Deserialize a tree written by ``to_bytes``."""
        return cls(**np.load(io.BytesIO(payload)))


class DualTreeSearch:
    """Finds the top ``k`` ``scores`` and ``ids`` in the data for each query, breaking ties by the smaller id.

    Rows with the same id as the query are excluded, and unfilled result slots hold ``NO_SCORE``.
    """

    def __init__(self, queries: CoverTree, data: CoverTree, k: int):
        self._queries, self._data = queries, data
        self._query_norms, self._data_norms = (
            np.linalg.norm(tree.vectors, axis=1) for tree in (queries, data)
        )
        score_bound = self._query_norms.max() * self._data_norms.max()
        if score_bound >= 2**62:
            raise OverflowError(
                "The vectors are too long for their inner products to fit 64 bits"
            )
        exact_type = float if score_bound < 2**52 else np.int64
        self._query_vectors = queries.vectors.astype(exact_type)
        self._data_vectors = data.vectors.astype(exact_type)
        self._rounding = score_bound * 1e-9
        self.scores = np.full((len(queries.ids), k), NO_SCORE)
        self.ids = np.zeros_like(self.scores)
        self.pairs_scored = 0
        self._descend()

    def _descend(self) -> None:
        """Traverse both trees, pruning data nodes that cannot improve any result for the current query node."""
        queries, data = self._queries, self._data
        child_counts = np.diff(data.child_offsets)
        self._score(slice(None), np.array([0]))
        stack = [(0, np.flatnonzero(child_counts[:1]))]
        while stack:
            node, frontier = stack.pop()
            query_slice = slice(queries.starts[node], queries.stops[node])
            frontier = frontier[
                self._upper_bounds(node, frontier) >= self.scores[query_slice, -1].min()
            ]
            if not len(frontier):
                continue
            radii = data.radii[frontier]
            if (
                query_slice.stop - query_slice.start > _LEAF_SIZE
                and queries.radii[node] > radii.max()
            ):
                stack += [
                    (child, frontier)
                    for child in range(*queries.child_offsets[node : node + 2])
                ]
                continue
            should_expand = radii >= radii.max() / _SCALE_BASE
            first_children = data.child_offsets[frontier[should_expand]]
            counts = child_counts[frontier[should_expand]]
            self._score(
                query_slice, data.starts[concat_ranges(first_children + 1, counts - 1)]
            )
            children = concat_ranges(first_children, counts)
            stack.append(
                (
                    node,
                    np.concatenate(
                        [frontier[~should_expand], children[child_counts[children] > 0]]
                    ),
                )
            )

    def _upper_bounds(self, node: int, frontier: np.ndarray) -> np.ndarray:
        """Return an upper bound on the inner product between the query node's ball and each data node's ball."""
        centre = self._queries.starts[node]
        radius = self._queries.radii[node]
        centres = self._data.starts[frontier]
        radii = self._data.radii[frontier]
        centre_scores = self._data_vectors[centres] @ self._query_vectors[centre]
        margin = radius * self._data_norms[centres] + radii * (
            self._query_norms[centre] + radius
        )
        return centre_scores + margin + self._rounding

    def _score(self, query_slice: slice, positions: np.ndarray) -> None:
        """Score a slice of queries against the given data rows and update each query's top-k results."""
        k = self.scores.shape[1]
        ids = self._data.ids[positions]
        scores = (
            self._query_vectors[query_slice] @ self._data_vectors[positions].T
        ).astype(np.int64)
        scores[self._queries.ids[query_slice, None] == ids] = NO_SCORE
        self.pairs_scored += scores.size
        thresholds = np.partition(
            np.hstack([self.scores[query_slice], scores]), -k, axis=1
        )[:, -k, None]
        query_indices, data_indices = np.nonzero(scores >= thresholds)
        all_queries = np.concatenate(
            [np.repeat(np.arange(len(scores)), k), query_indices]
        )
        all_scores = np.concatenate(
            [self.scores[query_slice].ravel(), scores[query_indices, data_indices]]
        )
        all_ids = np.concatenate([self.ids[query_slice].ravel(), ids[data_indices]])
        top_k = np.lexsort((all_ids, ~all_scores, all_queries))[
            lengths_to_offsets(np.bincount(all_queries))[:-1, None] + np.arange(k)
        ]
        self.scores[query_slice], self.ids[query_slice] = (
            all_scores[top_k],
            all_ids[top_k],
        )


def _partition_points(points: np.ndarray) -> tuple[float, list[np.ndarray]]:
    """Return the covering radius around the first point and each child's point indices, with its centre first."""
    min_distances = np.linalg.norm(points - points[0], axis=1)
    radius = float(min_distances.max())
    if len(points) <= _LEAF_SIZE or radius == 0:
        return radius, list(np.arange(len(points))[:, None])
    scale = _SCALE_BASE ** (math.ceil(math.log(radius, _SCALE_BASE) - 1e-9) - 1)
    assignments = np.zeros(len(points), int)
    num_children = 1
    while min_distances.max() > scale:
        distances = np.linalg.norm(points - points[min_distances.argmax()], axis=1)
        assignments[distances < min_distances] = num_children
        min_distances = np.minimum(min_distances, distances)
        num_children = num_children + 1
    return radius, np.split(
        np.lexsort((min_distances, assignments)),
        np.cumsum(np.bincount(assignments))[:-1],
    )
