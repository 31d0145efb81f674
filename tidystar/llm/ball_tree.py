"""Exact search for the largest inner products between sparse vectors, by a ball tree.

Rows are split in halves along the line between two distant rows until a leaf is small.  Every
node keeps its centroid and its radius.  No row of a node can have a larger inner product with
a query q than ``q . centroid + |q| * radius``, so nodes are opened in descending order of that
bound until it falls under the worst result kept.  Bounds are widened by more than doubles can
lose; leaves are scored in 64-bit integers, so results are exact.
"""

from __future__ import annotations

import heapq

import numpy as np

LEAF_ROWS = 48
_SLACK = 1e-9


class SparseRows:
    """Rows of non-negative integer weights: row i has entries ``ends[i-1]:ends[i]``."""

    def __init__(self, terms: np.ndarray, weights: np.ndarray, starts: np.ndarray):
        self.terms, self.weights, self.starts = terms, weights, starts

    def __len__(self) -> int:
        return len(self.starts) - 1

    def dot(self, vector: np.ndarray) -> np.ndarray:
        """The inner product of every row with a dense vector, in the vector's type."""
        sums = np.zeros(len(self.terms) + 1, vector.dtype)
        np.cumsum(self.weights.astype(vector.dtype, copy=False) * vector[self.terms], out=sums[1:])
        return sums[self.starts[1:]] - sums[self.starts[:-1]]

    def squares(self) -> np.ndarray:
        sums = np.concatenate(([0.0], np.cumsum(self.weights.astype(float) ** 2)))
        return sums[self.starts[1:]] - sums[self.starts[:-1]]

    def take(self, rows: np.ndarray) -> SparseRows:
        sizes = self.starts[rows + 1] - self.starts[rows]
        starts = np.concatenate(([0], np.cumsum(sizes)))
        places = np.repeat(self.starts[rows] - starts[:-1], sizes) + np.arange(starts[-1])
        return SparseRows(self.terms[places], self.weights[places], starts)


class BallTree:
    """A ball tree over ``rows`` whose terms are below ``width``."""

    def __init__(self, rows: SparseRows, width: int, leaf_rows: int = LEAF_ROWS):
        self.centroids: list[np.ndarray] = []
        self.radii: list[float] = []
        self.children: list[tuple[int, int] | None] = []
        self.members: list[tuple[np.ndarray, SparseRows] | None] = []
        waiting = [(np.arange(len(rows)), rows, None)]
        while waiting:
            numbers, part, parent = waiting.pop()
            node = len(self.radii)
            if parent is not None:
                self.children[parent] = (*(self.children[parent] or ()), node)
            centroid = np.bincount(part.terms, part.weights, width) / len(part)
            squares = part.squares()
            distances = self._distances(part, squares, centroid)
            self.centroids.append(centroid)
            self.radii.append(float(np.sqrt(distances.max())))
            self.children.append(None)
            self.members.append(None)
            halves = self._split(part, squares, distances, width) if len(part) > leaf_rows else None
            if halves is None:
                self.members[node] = (numbers, part)
            else:
                waiting += [(numbers[half], part.take(half), node) for half in halves]
        self.matrix = np.array(self.centroids)

    @staticmethod
    def _distances(part: SparseRows, squares: np.ndarray, point: np.ndarray) -> np.ndarray:
        """Squared distances to ``point``, never below the true ones."""
        norm = float(point @ point)
        return np.maximum(squares - 2 * part.dot(point) + norm, 0) + _SLACK * (squares + norm)

    def _split(self, part: SparseRows, squares: np.ndarray, distances: np.ndarray, width: int
               ) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers of two halves around a row far from the centroid and one far from that."""
        def dense(row: int) -> np.ndarray:
            entries = slice(part.starts[row], part.starts[row + 1])
            return np.bincount(part.terms[entries], part.weights[entries], width)

        one = dense(int(distances.argmax()))
        other = dense(int(self._distances(part, squares, one).argmax()))
        order = np.argsort(part.dot(one - other), kind="stable")
        return order[:len(order) // 2], order[len(order) // 2:]

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """(query, node) upper bounds of the inner products with the rows below each node."""
        norms = np.sqrt((queries ** 2).sum(axis=1))
        return (queries @ self.matrix.T + norms[:, None] * np.array(self.radii)) * (1 + _SLACK) + 1

    def search(self, query: np.ndarray, bounds: np.ndarray, keep: list, size: int,
               labels: np.ndarray) -> None:
        """Add the best rows for an integer ``query`` to the heap ``keep`` of (score, -label).

        ``keep`` holds at most ``size`` results and may come from other trees; equal scores go
        to the smaller label.
        """
        queue = [(-bounds[0], 0)]
        while queue:
            bound, node = heapq.heappop(queue)
            if len(keep) == size and -bound < keep[0][0]:
                break
            if self.members[node] is None:
                for child in self.children[node]:
                    heapq.heappush(queue, (-bounds[child], child))
                continue
            numbers, part = self.members[node]
            scores = part.dot(query)
            least = keep[0][0] if len(keep) == size else 1
            for row in np.flatnonzero(scores >= max(least, 1)):
                found = (int(scores[row]), -int(labels[numbers[row]]))
                if len(keep) < size:
                    heapq.heappush(keep, found)
                elif found > keep[0]:
                    heapq.heapreplace(keep, found)
