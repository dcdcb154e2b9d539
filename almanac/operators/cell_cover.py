"""The final levels of a k-nearest-neighbour search, run within a task on a single cell of bounded size.

The cell is recursively bisected until each subcell contains one position. Each subcell keeps only the candidates
that could be among the k nearest for some point in its bounding box.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAIRS_PER_STEP = 2**18


class CellBatch(NamedTuple):
    """A batch of cells stored as flat index arrays, concatenated in cell order.

    ``members`` holds position indices and ``listed`` holds candidate indices. ``sizes`` and ``lengths`` are their
    respective counts per cell.
    """

    members: np.ndarray
    sizes: np.ndarray
    listed: np.ndarray
    lengths: np.ndarray


def nearest_pairs(
    positions: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and squared distances of each position's ``k`` nearest candidates, or all if there are fewer.

    Both inputs have shape ``(2, n)``: latitudes in the first row, longitudes in the second. Ties go to the lower index.
    """
    (_, n_points), (_, n_candidates) = positions.shape, candidates.shape
    indices = np.zeros((n_points, min(k, n_candidates)), np.int64)
    distances = np.zeros((n_points, min(k, n_candidates)))
    stack = [
        CellBatch(
            np.arange(n_points),
            np.array([n_points]),
            np.arange(n_candidates),
            np.array([n_candidates]),
        )
    ]
    with np.errstate(over="ignore"):
        while indices.size and stack:
            cells, min_dist, is_wide = _prune_candidates(
                stack.pop(), positions, candidates, k
            )
            is_leaf = cells.sizes == 1
            in_leaf, lengths = np.repeat(is_leaf, cells.lengths), cells.lengths[is_leaf]
            order = np.lexsort((min_dist[in_leaf], _owners(lengths)))
            nearest = np.flatnonzero(in_leaf)[
                order[_start_offsets(lengths)[:, None] + np.arange(indices.shape[1])]
            ]
            rows = cells.members[_start_offsets(cells.sizes)[is_leaf]]
            indices[rows], distances[rows] = cells.listed[nearest], min_dist[nearest]
            stack += _split_cells(cells, positions, is_wide)
    return indices, distances


def _prune_candidates(
    cells: CellBatch, positions: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[CellBatch, np.ndarray, np.ndarray]:
    """Drop candidates whose minimum distance to a cell's bounding box exceeds the maximum distance of ``k`` others.

    Also returns the minimum squared distances of the remaining candidates, and whether each box is wider than it is
    tall. Both bounds use the same monotonic arithmetic as the distance itself, so rounding never drops a tie.
    """
    points = positions.take(cells.members, 1)
    cell_ids = _owners(cells.lengths)
    low, high = (
        ufunc.reduceat(points, _start_offsets(cells.sizes), 1)
        for ufunc in (np.minimum, np.maximum)
    )
    candidate_points = candidates.take(cells.listed, 1)
    below = low.take(cell_ids, 1) - candidate_points
    above = candidate_points - high.take(cell_ids, 1)
    min_dist = np.add(*np.square(np.maximum(np.maximum(below, above), 0)))
    max_dist = np.add(*np.square(np.minimum(below, above)))
    threshold = np.full(len(cells.sizes), -1.0)
    starts = _start_offsets(cells.lengths)
    for _ in range(k):
        threshold = np.minimum.reduceat(
            np.where(max_dist > threshold[cell_ids], max_dist, np.inf), starts
        )
    keep_mask = min_dist <= threshold[cell_ids]
    pruned_cells = cells._replace(
        listed=cells.listed[keep_mask], lengths=np.bincount(cell_ids[keep_mask])
    )
    return pruned_cells, min_dist[keep_mask], np.less(*(high - low))


def _split_cells(
    cells: CellBatch, positions: np.ndarray, is_wide: np.ndarray
) -> Iterator[CellBatch]:
    """Bisect each multi-position cell on its longer axis, yielding batches with a bounded number of pairs."""
    cell_ids = _owners(cells.sizes)
    members = cells.members[
        np.lexsort((positions[is_wide[cell_ids].astype(int), cells.members], cell_ids))
    ]
    splittable = np.flatnonzero(cells.sizes > 1)
    batch_ids = np.cumsum(cells.lengths[splittable]) // PAIRS_PER_STEP
    for batch in filter(
        len, np.split(splittable, np.flatnonzero(np.diff(batch_ids)) + 1)
    ):
        sizes = cells.sizes[batch]
        parent_ids = np.repeat(batch, 2)
        child_sizes = np.column_stack((sizes // 2, sizes - sizes // 2)).ravel()
        candidate_ids = cells.listed[_entry_indices(cells.lengths, parent_ids)]
        yield CellBatch(
            members[_entry_indices(cells.sizes, batch)],
            child_sizes,
            candidate_ids,
            cells.lengths[parent_ids],
        )


def _start_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.cumsum(lengths) - lengths


def _owners(lengths: np.ndarray) -> np.ndarray:
    return np.repeat(np.arange(len(lengths)), lengths)


def _entry_indices(lengths: np.ndarray, cell_ids: np.ndarray) -> np.ndarray:
    """Return the indices of the given cells' entries in a flat array with ``lengths`` entries per cell."""
    shifts = np.repeat(
        _start_offsets(lengths)[cell_ids] - _start_offsets(lengths[cell_ids]),
        lengths[cell_ids],
    )
    return shifts + np.arange(len(shifts))
