"""Depth-limited suffix array construction using two-stage sorting (Itoh and Tanaka, 1999)."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from almanac.llm.arrays import sliding_uint64_view, run_start_mask, find_runs

COMPARE_BATCH_BYTES = 2**19


class Suffixes:
    """The suffixes of ``data``, compared by their first ``depth`` bytes. The data is zero-padded at the end."""

    def __init__(self, data: np.ndarray, depth: int) -> None:
        self.data, self.depth = data, depth
        self._eights = sliding_uint64_view(
            np.concatenate((data, np.zeros(depth + 8, np.uint8)))
        )
        width = depth + -depth % 8
        self._heads = sliding_window_view(
            np.concatenate((data, np.zeros(width, np.uint8))), width
        )

    def sort(self, mask: np.ndarray) -> np.ndarray:
        """Return the positions selected by ``mask``, sorted by suffix.

        Only S-type suffixes (those smaller than their successors) are sorted by comparison. Each L-type suffix is
        induced from its successor, so a selected position also requires all positions up to the next S-type suffix.
        """
        mask = np.append(mask, False)
        is_s_type = self._smaller_than_successor()
        marked = np.flatnonzero(mask | is_s_type)
        needs_successor = np.repeat(
            ~is_s_type[marked], np.diff(marked, append=len(mask))
        )
        required = mask.copy()
        required[marked[0] + 1 :] |= needs_successor[:-1]

        order = self._induce(
            self._sort_directly(np.flatnonzero(required & is_s_type)),
            required & ~is_s_type,
        )
        return order[mask[order]]

    def common_prefixes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common prefix (LCP) length in bytes for each pair of suffixes, capped at ``depth``."""
        lcp = np.empty(len(left), np.int64)
        batch_size = max(1, COMPARE_BATCH_BYTES // self.depth)
        for start in range(0, len(left), batch_size):
            batch = slice(start, start + batch_size)
            differences = self._heads[left[batch]].view("<u8") ^ self._heads[
                right[batch]
            ].view("<u8")
            word_idx = (differences != 0).argmax(axis=1)
            bits = differences[np.arange(len(word_idx)), word_idx]
            lcp[batch] = np.where(
                bits,
                8 * word_idx + np.bitwise_count(~bits & (bits - 1)) // 8,
                self.depth,
            )
        return np.minimum(lcp, self.depth)

    def _smaller_than_successor(self) -> np.ndarray:
        """Return a mask of S-type suffixes, determined by the next differing byte. Trailing zeros count as S-type."""
        data = np.append(self.data, np.uint8(0))
        starts, lengths = find_runs(data)
        return np.repeat(np.append(data[starts[:-1]] < data[starts[1:]], True), lengths)

    def _sort_directly(self, order: np.ndarray) -> np.ndarray:
        """Sort suffixes eight bytes at a time, skipping the common prefix within each group of ties."""
        tied = np.arange(len(order))
        group = skip = np.zeros(len(order), np.int64)
        while len(tied):
            keys = self._eights[order[tied] + skip].byteswap()
            permutation = np.lexsort((keys, group)) if group[-1] else np.argsort(keys)
            order[tied] = positions = order[tied][permutation]
            is_group_start = run_start_mask(group, keys[permutation])

            lcp = np.full(len(tied), self.depth)
            non_first = np.flatnonzero(~is_group_start)
            lcp[non_first] = self.common_prefixes(
                positions[non_first - 1], positions[non_first]
            )
            group = np.cumsum(is_group_start) - 1
            skip = np.minimum.reduceat(lcp, np.flatnonzero(is_group_start))[group]
            unresolved = skip < self.depth
            tied = tied[unresolved]
            group = group[unresolved]
            skip = skip[unresolved]
        return order

    def _induce(self, sorted_s_type: np.ndarray, to_induce: np.ndarray) -> np.ndarray:
        """Induce the order of the L-type suffixes from the sorted S-type suffixes.

        First-byte buckets are scanned in ascending order, and each suffix enqueues its predecessor in the
        predecessor's bucket. Within a bucket, induced suffixes come first, in FIFO order.
        """
        data = np.append(self.data, np.uint8(0))
        queues: list[list[np.ndarray]] = [[] for _ in range(256)]
        scanned = [sorted_s_type[:0]]

        def scan(suffixes: np.ndarray) -> None:
            scanned.append(suffixes)
            predecessors = suffixes[to_induce[suffixes - 1]] - 1
            predecessors = predecessors[np.argsort(data[predecessors], kind="stable")]
            for start, length in zip(*find_runs(data[predecessors])):
                queues[data[predecessors[start]]].append(
                    predecessors[start : start + length]
                )

        bounds = np.searchsorted(data[sorted_s_type], np.arange(257))
        for byte, queue in enumerate(queues):
            while queue:
                pending = np.concatenate(queue)
                queue.clear()
                scan(pending)
            if bounds[byte] < bounds[byte + 1]:
                scan(sorted_s_type[bounds[byte] : bounds[byte + 1]])
        return np.concatenate(scanned)
