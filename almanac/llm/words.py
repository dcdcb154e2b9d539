"""Vectorized word tokenization and hashing for batches of texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from almanac.llm.arrays import (
    GOLDEN_GAMMA,
    LOW_BYTE_MASKS,
    RaggedArray,
    sliding_uint64_view,
    mix64,
    concat_ranges,
)


@dataclass(frozen=True)
class WordSpanIndex:
    """The start and length of every word in ``data``. ``offsets`` delimits the words of each text."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> RaggedArray:
        """Return a 64-bit hash of each word, grouped by text."""
        return RaggedArray(
            hash_spans(self.data, self.starts, self.lengths), self.offsets
        )


def between(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes in the ASCII range ``first`` to ``last``, inclusive."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def is_ascii_space(data: np.ndarray) -> np.ndarray:
    return (data == ord(" ")) | between(data, "\t", "\r")


def find_words(texts: RaggedArray, word_mask: np.ndarray) -> WordSpanIndex:
    """Find the maximal runs of bytes selected by ``word_mask``. Runs never cross text boundaries."""
    continues_word = np.zeros(len(word_mask) + 1, bool)
    continues_word[1:-1] = word_mask[:-1] & word_mask[1:]
    continues_word[texts.offsets] = False
    starts = np.flatnonzero(word_mask & ~continues_word[:-1])
    lengths = np.flatnonzero(word_mask & ~continues_word[1:]) + 1 - starts
    return WordSpanIndex(
        texts.values, starts, lengths, np.searchsorted(starts, texts.offsets)
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash byte strings of any length, eight bytes at a time."""
    uint64s = sliding_uint64_view(data)
    hashes = (
        mix64(uint64s[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * GOLDEN_GAMMA
    )

    long_spans = np.flatnonzero(lengths > 8)
    num_extra_chunks = (lengths[long_spans] - 1) // 8
    chunk_offsets = 8 * concat_ranges(1, num_extra_chunks)
    chunks = uint64s[np.repeat(starts[long_spans], num_extra_chunks) + chunk_offsets]
    chunks &= LOW_BYTE_MASKS[
        np.minimum(np.repeat(lengths[long_spans], num_extra_chunks) - chunk_offsets, 8)
    ]
    chunks = mix64(mix64(chunks) + chunk_offsets.astype(np.uint64) * GOLDEN_GAMMA)
    hashes[long_spans] += RaggedArray.of_lengths(chunks, num_extra_chunks).sum(chunks)
    return mix64(hashes)
