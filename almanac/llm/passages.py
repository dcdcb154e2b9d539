"""Hashed term counts for texts and their overlapping passages. Terms are words and word prefixes (stems)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from almanac.llm.arrays import RaggedArray, lookup_indices, concat_ranges, count_by_key
from almanac.llm.words import between, find_words, hash_spans

PASSAGE_WORDS = 64
STEM_BYTES = (4, 5, 6)
LOW_32_MASK = 2**32 - 1


@dataclass(frozen=True)
class WordSpans:
    """Spans of words, each given by its text index, its first word's offset in the batch, and its word count."""

    texts: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    def __getitem__(self, indices: np.ndarray) -> WordSpans:
        return WordSpans(
            self.texts[indices], self.starts[indices], self.lengths[indices]
        )


class TokenizedTexts:
    """A dictionary-encoded batch of lowercased texts: ``words`` holds word ids and ``terms`` the terms of each id.

    The first term of a word id is the hash of the whole word, and the rest are the hashes of its stems.
    """

    def __init__(self, column: pa.Array):
        texts = RaggedArray.of_bytes(pc.utf8_lower(column))
        data = texts.values
        in_word = between(data, "a", "z") | between(data, "0", "9") | (data >= 0x80)
        # Treat U+0080 to U+00BF and U+2000 to U+2FFF as separators: they hold spaces, quotes, dashes and symbols.
        for lead_byte, width in ((0xC2, 2), (0xE2, 3)):
            in_word[np.flatnonzero(data == lead_byte)[:, None] + np.arange(width)] = (
                False
            )

        words = find_words(texts, in_word)
        encoded = pa.array(words.hashes().values).dictionary_encode()
        word_ids = encoded.indices.to_numpy().astype(np.int64)
        occurrence = np.empty(len(encoded.dictionary), np.int64)
        occurrence[word_ids] = np.arange(len(word_ids))
        starts = words.starts[occurrence]
        lengths = words.lengths[occurrence]
        stems = [
            ~hash_spans(data, starts, np.minimum(lengths, size)) for size in STEM_BYTES
        ]
        has_term = lengths[:, None] >= (0, *STEM_BYTES)
        terms = np.column_stack((encoded.dictionary.to_numpy(), *stems))[has_term]
        self.words = RaggedArray(word_ids, words.offsets)
        self.terms = RaggedArray.of_lengths(terms.view(np.int64), has_term.sum(axis=1))

    @property
    def whole_words(self) -> np.ndarray:
        return self.terms.values[self.terms.offsets[:-1]]

    def among(self, terms: np.ndarray, words: np.ndarray | None = None) -> RaggedArray:
        """Look up each word id's terms in ``terms`` followed by ``words``. Stems are never matched in ``words``."""
        indices = lookup_indices(terms, self.terms.values).astype(np.int64)
        if words is not None and len(words):
            order = np.argsort(word_hashes := self.whole_words)
            positions = np.minimum(
                np.searchsorted(words, word_hashes[order]), len(words) - 1
            )
            matched = words[positions] == word_hashes[order]
            indices[self.terms.offsets[order[matched]]] = (
                len(terms) + positions[matched]
            )
        return RaggedArray(indices, self.terms.offsets).keep(indices >= 0)

    def whole_texts(self) -> WordSpans:
        return WordSpans(
            np.arange(len(self.words)), self.words.offsets[:-1], self.words.lengths
        )

    def passages(self) -> WordSpans:
        """Split every text into passages with 50% overlap. A short or empty text yields a single passage."""
        stride = PASSAGE_WORDS // 2
        offsets = self.words.offsets
        counts = np.maximum(-(-self.words.lengths // stride) - 1, 1)
        text_indices = np.repeat(np.arange(len(counts)), counts)
        starts = offsets[text_indices] + stride * concat_ranges(0, counts)
        return WordSpans(
            text_indices,
            starts,
            np.minimum(offsets[text_indices + 1] - starts, PASSAGE_WORDS),
        )

    def totals(self, spans: WordSpans, values_by_word_id: np.ndarray) -> np.ndarray:
        """Sum an integer value, given per word id, over the words of each span."""
        prefix_sums = np.append(0, np.cumsum(values_by_word_id[self.words.values]))
        return prefix_sums[spans.starts + spans.lengths] - prefix_sums[spans.starts]

    def count(
        self, spans: WordSpans, term_ids: RaggedArray
    ) -> tuple[RaggedArray, np.ndarray]:
        """Return each span's distinct term ids, ascending, and their counts. ``term_ids`` is indexed by word id."""
        words = RaggedArray.of_lengths(
            self.words.values[concat_ranges(spans.starts, spans.lengths)], spans.lengths
        )
        words = words.keep((term_ids.lengths > 0)[words.values])
        word_terms = term_ids.take(words.values)
        keys, counts = count_by_key(
            words.owners[word_terms.owners] << 32 | word_terms.values
        )
        return RaggedArray.of_owners(keys & LOW_32_MASK, keys >> 32, len(words)), counts
