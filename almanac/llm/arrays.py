"""Ragged arrays backed by two flat NumPy arrays, and vectorised helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# 2^64 divided by the golden ratio: an odd multiplier with well-distributed bits.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

# Bitmasks that select the lowest 0 to 8 bytes of a 64-bit integer.
LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``. Strings are rows of bytes."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        return cls(values, np.concatenate(([0], np.cumsum(lengths, dtype=np.int64))))

    @classmethod
    def of_owners(
        cls, values: np.ndarray, row_indices: np.ndarray, rows: int
    ) -> RaggedArray:
        """Build from values and their row indices. The values must already be sorted by row index."""
        return cls.of_lengths(values, np.bincount(row_indices, minlength=rows))

    @classmethod
    def of_bytes(cls, column: pa.Array | pa.ChunkedArray) -> RaggedArray:
        """Build from the bytes of a string or binary column. Nulls become empty rows."""
        column = _combine_chunks(column.cast(pa.large_binary()).fill_null(b""))
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_lists(cls, column: pa.Array | pa.ChunkedArray) -> RaggedArray:
        """Build from a numeric list column. Null lists become empty rows."""
        column = _combine_chunks(column)
        lengths = column.value_lengths().fill_null(0).to_numpy()
        return cls.of_lengths(column.flatten().to_numpy(zero_copy_only=False), lengths)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return map(self.__getitem__, range(len(self)))

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, rows: np.ndarray) -> RaggedArray:
        starts = self.offsets[rows]
        lengths = self.offsets[rows + 1] - starts
        return RaggedArray.of_lengths(
            self.values[concat_ranges(starts, lengths)], lengths
        )

    def keep(self, mask: np.ndarray) -> RaggedArray:
        """Filter the values by a boolean ``mask``, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.offsets))

    def sum(self, weights: np.ndarray) -> np.ndarray:
        """Sum ``weights``, a numeric or boolean array aligned with ``values``, within each row."""
        totals = np.zeros(
            len(self), np.int64 if weights.dtype == bool else weights.dtype
        )
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(
            weights, self.offsets[:-1][non_empty], dtype=totals.dtype
        )
        return totals

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), pa.array(self.values)
        )

    def to_binary(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )


def _combine_chunks(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    indices = np.repeat(starts + lengths - np.cumsum(lengths), lengths)
    indices += np.arange(len(indices))
    return indices


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first position and wherever any column differs from its previous value."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices and lengths of the runs in which every column is constant."""
    starts = np.flatnonzero(run_start_mask(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def count_by_key(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys in ascending order and their counts."""
    keys = np.sort(keys)
    starts, counts = find_runs(keys)
    return keys[starts], counts


def lookup_indices(known_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in ``known_keys``, or -1 if it is not found."""
    return pc.index_in(pa.array(keys), pa.array(known_keys)).fill_null(-1).to_numpy()


def mix64(keys: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit keys with the bijective SplitMix64 finaliser."""
    keys = (keys ^ (keys >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    keys ^= keys >> 27
    keys *= np.uint64(0x94D049BB133111EB)
    keys ^= keys >> 31
    return keys


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return an array whose element ``i`` is bytes ``i`` to ``i + 7`` as a little-endian uint64, zero-padded."""
    return np.ndarray(
        len(data) + 1, "<u8", np.concatenate((data, np.zeros(8, np.uint8))), strides=1
    )


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split rows into consecutive slices, each exceeding ``target_size`` by at most the size of its last row."""
    starts, lengths = find_runs((np.cumsum(sizes) - sizes) // target_size)
    return map(slice, starts.tolist(), (starts + lengths).tolist())
