"""Exact nearest-neighbour search over sparse vectors using a block-max inverted index (Ding and Suel, 2011)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from almanac.llm.arrays import RaggedArray, concat_ranges, find_runs, slice_by_size

BLOCK_VECTORS = 32
# Budget for the number of postings and block upper bounds accessed by one batch of queries.
ENTRIES_PER_BATCH = 2**18


@dataclass(frozen=True)
class BlockMaxIndex:
    """An inverted index whose posting lists share block boundaries. A *cell* is one term's postings in one block.

    Only non-empty cells are stored, and a term's cells start at ``first_cells[term]``. Each cell records its block,
    its maximum weight, and the offset of its postings in ``places`` and ``weights``.
    """

    first_cells: np.ndarray
    blocks: np.ndarray
    maxima: np.ndarray
    first_postings: np.ndarray
    places: np.ndarray
    weights: np.ndarray
    block_count: int

    @classmethod
    def build(
        cls, terms: RaggedArray, weights: np.ndarray, term_count: int
    ) -> BlockMaxIndex:
        """Index vectors with positive ``weights``. Similar vectors should be adjacent to keep the bounds tight."""
        order = np.argsort(terms.values, kind="stable")
        term, weights, (block, offset) = (
            terms.values[order],
            weights[order],
            divmod(terms.owners[order], BLOCK_VECTORS),
        )
        starts, _ = find_runs(term, block)
        return cls(
            np.searchsorted(term[starts], np.arange(term_count + 1)).astype(np.int32),
            block[starts].astype(np.int32),
            np.maximum.reduceat(weights, starts),
            np.append(starts, len(term)).astype(np.int32),
            offset.astype(np.uint8),
            weights,
            len(terms) // BLOCK_VECTORS + 1,
        )

    def search(
        self, terms: RaggedArray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top ``k`` inner products in descending order, and the matching vector ids.

        Each query first scores the ``k`` blocks with the highest upper bounds, then any block whose bound is at least
        the k-th best score so far. Ties go to the lower vector id. Rows with fewer than ``k`` positive scores are
        padded with score 0 and id -1.
        """
        top_scores = np.zeros((len(terms), k))
        top_ids = np.full((len(terms), k), -1)
        posting_offsets = (
            self.first_postings[self.first_cells[terms.values + shift]]
            for shift in (1, 0)
        )
        costs = (
            terms.sum(np.subtract(*posting_offsets, dtype=np.int64))
            + self.block_count
            + k * BLOCK_VECTORS
        )
        for rows in slice_by_size(costs, ENTRIES_PER_BATCH):
            span = slice(terms.offsets[rows.start], terms.offsets[rows.stop])
            queries = RaggedArray(
                terms.values[span],
                terms.offsets[rows.start : rows.stop + 1] - span.start,
            )
            self._search_step(queries, weights[span], top_scores[rows], top_ids[rows])
        return top_scores, top_ids

    def _search_step(
        self,
        terms: RaggedArray,
        weights: np.ndarray,
        top_scores: np.ndarray,
        top_ids: np.ndarray,
    ) -> None:
        (num_queries, k), cell_starts = top_scores.shape, self.first_cells[terms.values]
        sizes = self.first_cells[terms.values + 1] - cell_starts
        cells = concat_ranges(cell_starts, sizes)
        query_weights = np.repeat(weights, sizes)
        pair_ids = (
            np.repeat(terms.owners * self.block_count, sizes) + self.blocks[cells]
        )
        bounds = np.bincount(
            pair_ids, query_weights * self.maxima[cells], num_queries * self.block_count
        ).reshape(num_queries, -1)

        first_pass = np.zeros(bounds.shape, bool)
        np.put_along_axis(
            first_pass,
            np.argpartition(-bounds, min(k, self.block_count) - 1)[:, :k],
            True,
            axis=1,
        )
        first_scores = self._score_blocks(first_pass, pair_ids, cells, query_weights)
        padded = np.hstack(
            (
                first_scores.reshape(num_queries, -1),
                np.full((num_queries, k), np.finfo(float).tiny),
            )
        )
        thresholds = np.partition(padded, -k)[:, -k]
        second_pass = (bounds >= thresholds[:, None]) & ~first_pass
        scores = np.vstack(
            (
                first_scores,
                self._score_blocks(second_pass, pair_ids, cells, query_weights),
            )
        )

        query, block = divmod(
            np.append(np.flatnonzero(first_pass), np.flatnonzero(second_pass)),
            self.block_count,
        )
        row, offset = divmod(
            np.flatnonzero(scores >= thresholds[query, None]), BLOCK_VECTORS
        )
        query = query[row]
        vector = block[row] * BLOCK_VECTORS + offset
        score = scores[row, offset]
        order = np.lexsort((vector, -score, query))
        starts, lengths = find_runs(query[order])
        best = order[concat_ranges(starts, np.minimum(lengths, k))]
        rank = concat_ranges(0, np.minimum(lengths, k))
        top_scores[query[best], rank], top_ids[query[best], rank] = (
            score[best],
            vector[best],
        )

    def _score_blocks(
        self,
        mask: np.ndarray,
        pair_ids: np.ndarray,
        cells: np.ndarray,
        query_weights: np.ndarray,
    ) -> np.ndarray:
        """For each (query, block) pair in ``mask``, return the query's inner product with every vector in the block."""
        selected = np.flatnonzero(mask.ravel()[pair_ids])
        starts = self.first_postings[cells[selected]]
        sizes = self.first_postings[cells[selected] + 1] - starts
        postings = concat_ranges(starts, sizes)
        rows = (np.cumsum(mask) - 1)[pair_ids[selected]]
        targets = np.repeat(rows * BLOCK_VECTORS, sizes) + self.places[postings]
        partial_scores = (
            np.repeat(query_weights[selected], sizes) * self.weights[postings]
        )
        return np.bincount(
            targets, partial_scores, np.count_nonzero(mask) * BLOCK_VECTORS
        ).reshape(-1, BLOCK_VECTORS)
