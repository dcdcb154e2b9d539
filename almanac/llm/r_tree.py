"""An R-tree of labeled integer vectors, bulk-loaded with Sort-Tile-Recursive (Leutenegger et al., 1997).

A bounding box limits each coordinate's product with a query to an interval, and their sum bounds the scores in the box.
The search is best-first, popping boxes from a priority queue by upper bound (Hjaltason and Samet, 1999).

A batch of queries shares one queue, ordered by each box's highest upper bound divided by query norm. Each query
prunes boxes using its own windows and k-th scores, and the remaining queries score a leaf in one matrix product.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

LEAF_VECTORS = 128
FAN_OUT = 16
BUNCH_QUERIES = 256
LOWEST = np.iinfo(np.int64).min
HIGHEST = np.iinfo(np.int64).max


def packing_order(
    labels: np.ndarray, points: np.ndarray, leaf: int = LEAF_VECTORS
) -> np.ndarray:
    """Return the order in which vectors fill the leaves: sort along one axis, split into tiles, and recurse.

    The label is the first axis, so that most leaves hold one label. The other axes follow by descending variance.
    """
    axes = np.argsort(-points.std(axis=0), kind="stable")

    def sort_tile(rows: np.ndarray, depth: int) -> np.ndarray:
        num_leaves = math.ceil(len(rows) / leaf)
        if num_leaves == 1 or depth == len(axes):
            return rows
        rows = rows[np.argsort(points[rows, axes[depth]], kind="stable")]
        size = leaf * math.ceil(
            num_leaves / math.ceil(num_leaves ** (1 / (len(axes) - depth)))
        )
        return np.concatenate(
            [
                sort_tile(rows[start : start + size], depth + 1)
                for start in range(0, len(rows), size)
            ]
        )

    label_order = np.argsort(labels, kind="stable")
    label_boundaries = np.flatnonzero(np.diff(labels[label_order])) + 1
    split_points = (
        np.unique(np.append(label_boundaries // leaf, -(-label_boundaries // leaf)))
        * leaf
    )
    return np.concatenate(
        [
            sort_tile(rows, 0)
            for rows in np.split(label_order, split_points)
            if len(rows)
        ]
    )


class TopKWindows:
    """Tracks the top ``k`` rows found so far in each window, an inclusive range of scores.

    ``min_scores`` and ``max_scores`` have one row of windows per query. A full window's minimum is its k-th score.
    """

    def __init__(self, min_scores: np.ndarray, max_scores: np.ndarray, k: int):
        self._floors = np.maximum(min_scores, -HIGHEST)
        self._ceilings = max_scores
        self._k = k
        self._scores = np.full((min_scores.size, k), LOWEST)
        self._ids = np.full((min_scores.size, k), HIGHEST)

    def meet(
        self, query_indices: np.ndarray, lower: np.ndarray, upper: np.ndarray
    ) -> np.ndarray:
        """Return an overlap mask indexed by query, window and interval. Each query has one row of intervals."""
        min_scores = self._floors[query_indices, :, None]
        max_scores = self._ceilings[query_indices, :, None]
        return (upper[:, None] >= min_scores) & (lower[:, None] <= max_scores)

    def offer(
        self, query_indices: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        """Insert the rows that outrank a window's k-th row by score, breaking ties by lower id."""
        in_window = self.meet(query_indices, scores, scores)
        query, window, row = np.unravel_index(
            np.flatnonzero(in_window), in_window.shape
        )
        slots = query_indices[query] * in_window.shape[1] + window
        scores = scores[query, row]
        ids = ids[row]
        is_better = (scores > self._scores[slots, -1]) | (ids < self._ids[slots, -1])
        updated = np.unique(slots[is_better])
        slots = np.append(np.repeat(updated, self._k), slots[is_better])
        scores = np.append(self._scores[updated], scores[is_better])
        ids = np.append(self._ids[updated], ids[is_better])
        order = np.lexsort((ids, ~scores, slots))
        top_k = order[
            np.searchsorted(slots[order], updated)[:, None] + np.arange(self._k)
        ]
        self._scores[updated], self._ids[updated] = scores[top_k], ids[top_k]
        self._floors.flat[updated] = np.maximum(
            self._floors.flat[updated], scores[top_k[:, -1]]
        )

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the query, window, id and score of every result, best first within each window."""
        filled = np.nonzero(self._scores > LOWEST)
        return (
            *np.divmod(filled[0], self._floors.shape[1]),
            self._ids[filled],
            self._scores[filled],
        )


@dataclass(frozen=True)
class BoundingBoxes:
    """The minimum bounding boxes of one tree level. Column 0 bounds the labels."""

    lows: np.ndarray
    highs: np.ndarray

    def grouped(self, size: int) -> BoundingBoxes:
        starts = np.arange(0, len(self.lows), size)
        return BoundingBoxes(
            np.minimum.reduceat(self.lows, starts),
            np.maximum.reduceat(self.highs, starts),
        )

    def part(self, box_slice: slice) -> BoundingBoxes:
        return BoundingBoxes(self.lows[box_slice], self.highs[box_slice])

    def score_bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the lower and upper bounds on the inner product for each query and box."""
        split_by_sign = np.hstack((np.maximum(queries, 0), np.minimum(queries, 0)))
        lows, highs = self.lows[:, 1:], self.highs[:, 1:]
        return _products(split_by_sign, np.hstack((lows, highs))), _products(
            split_by_sign, np.hstack((highs, lows))
        )

    def may_hold(self, labels: np.ndarray, same_label: bool) -> np.ndarray:
        """Return, per label and box, whether the box may contain that label (or any other, if not ``same_label``)."""
        labels = labels[:, None]
        lows = self.lows[:, 0]
        highs = self.highs[:, 0]
        return (
            (lows <= labels) & (labels <= highs)
            if same_label
            else (lows != labels) | (highs != labels)
        )


class RTree:
    """An R-tree over vectors sorted by :func:`packing_order`. Nodes are fully packed, so children are found by index."""

    def __init__(
        self,
        ids: np.ndarray,
        labels: np.ndarray,
        points: np.ndarray,
        leaf: int = LEAF_VECTORS,
    ):
        self._ids = ids
        self._labels = labels
        self._points = points
        self._leaf = leaf
        labeled_points = np.column_stack((labels, points))
        self._levels = [BoundingBoxes(labeled_points, labeled_points).grouped(leaf)]
        while len(self._levels[-1].lows) > FAN_OUT:
            self._levels.append(self._levels[-1].grouped(FAN_OUT))

    def search(
        self,
        queries: np.ndarray,
        query_ids: np.ndarray,
        labels: np.ndarray,
        same_label: bool,
        windows: TopKWindows,
    ) -> int:
        """Fill each query's windows from rows with its label (or any other, if not ``same_label``), skipping its own id.

        Returns the number of leaf reads, counting a leaf once for each query that did not prune it.
        """
        # float64 multiplication is much faster than int64, and is exact as long as every sum fits in 53 bits.
        max_abs_score = (
            queries.shape[1]
            * int(np.abs(queries).max())
            * int(np.abs(self._points).max())
        )
        queries = queries.astype(np.float64 if max_abs_score < 2**53 else np.int64)
        leaves_read = 0
        for batch in np.array_split(
            np.arange(len(queries)), math.ceil(len(queries) / BUNCH_QUERIES)
        ):
            for leaf, active in self._open_leaves(
                batch, queries, labels, same_label, windows
            ):
                rows = slice(leaf * self._leaf, (leaf + 1) * self._leaf)
                scores = _products(queries[active], self._points[rows])
                ids = self._ids[rows]
                eligible = (
                    (self._labels[rows] == labels[active, None]) == same_label
                ) & (ids != query_ids[active, None])
                windows.offer(active, np.where(eligible, scores, LOWEST), ids)
                leaves_read += len(active)
        return leaves_read

    def _open_leaves(
        self,
        batch: np.ndarray,
        queries: np.ndarray,
        labels: np.ndarray,
        same_label: bool,
        windows: TopKWindows,
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield leaves best-first, each with the queries whose ``windows`` it can still improve when dequeued."""
        queue, norms = [], np.ones((len(queries), 1))
        norms[batch, 0] = np.maximum(np.linalg.norm(queries[batch], axis=1), 1)

        def enqueue_children(level: int, node: int, active: np.ndarray) -> None:
            children = self._levels[level].part(
                slice(node * FAN_OUT, (node + 1) * FAN_OUT)
            )
            lower, upper = children.score_bounds(queries[active])
            is_candidate = children.may_hold(labels[active], same_label) & windows.meet(
                active, lower, upper
            ).any(axis=1)
            priority = np.where(is_candidate, upper / norms[active], -np.inf).max(
                axis=0
            )
            for child in np.flatnonzero(is_candidate.any(axis=0)).tolist():
                query_mask = is_candidate[:, child]
                bounds = lower[query_mask, child, None], upper[query_mask, child, None]
                heapq.heappush(
                    queue,
                    (
                        -priority[child],
                        level,
                        node * FAN_OUT + child,
                        active[query_mask],
                        bounds,
                    ),
                )

        enqueue_children(len(self._levels) - 1, 0, batch)
        while queue:
            _, level, node, active, bounds = heapq.heappop(queue)
            active = active[windows.meet(active, *bounds).any(axis=(1, 2))]
            if len(active) and level:
                enqueue_children(level - 1, node, active)
            elif len(active):
                yield node, active


def _products(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    return (queries @ points.astype(queries.dtype).T).astype(np.int64)
