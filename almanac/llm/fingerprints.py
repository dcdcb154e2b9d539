"""Document fingerprints based on locally consistent parsing.

A text's bytes are grouped into phrases, each phrase is hashed, and the hashes are grouped again until only one
remains. Phrase boundaries come from deterministic coin tossing (Cole and Vishkin, 1986; Mehlhorn et al., 1997),
which depends on only a few neighboring symbols. Equal substrings therefore produce equal phrases at every level
regardless of position, except near their ends. A fingerprint is a bottom-k sketch of a text's phrase hashes.

The same locality lets a long text be streamed through all levels in chunks without changing the result.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almanac.llm.arrays import (
    GOLDEN_GAMMA,
    RaggedArray,
    mix64,
    run_start_mask,
    concat_ranges,
    count_by_key,
)
from almanac.llm.tasks import batch_slices, batched_udf

FINGERPRINT_SIZE = 64
MIN_PHRASE_BYTES = 8

# Four rounds reduce any 64-bit symbols to labels below 6.
COIN_TOSS_ROUNDS = 4
PARSE_BATCH_BYTES = 2**17
MAX_BUFFERED_CHUNKS = 64


class Phrases(NamedTuple):
    """One parse level of a batch: each phrase's row index, byte offset, length in bytes and hash (``name``)."""

    row: np.ndarray
    start: np.ndarray
    length: np.ndarray
    name: np.ndarray


def fingerprint(
    text: Column | str, size: int = FINGERPRINT_SIZE, shortest: int = MIN_PHRASE_BYTES
) -> Column:
    """Return the ``size`` smallest distinct 32-bit phrase hashes of a text, in ascending order.

    Covers the whole text and its phrases of at least ``shortest`` bytes. The result depends only on the text.
    Null is treated as empty, and the empty text has the fingerprint ``[0]``.
    """
    return batched_udf(
        partial(_compute_fingerprints, size=size, shortest=shortest),
        "array<int>",
        PARSE_BATCH_BYTES,
    )(text)


def with_fingerprints(
    docs: DataFrame, size: int = FINGERPRINT_SIZE, shortest: int = MIN_PHRASE_BYTES
) -> DataFrame:
    """Add or replace the :func:`fingerprint` of ``text``, preserving other columns and all rows, including duplicates.

    Empty input gives an empty result.
    """
    return docs.withColumn("fingerprint", fingerprint("text", size, shortest))


def estimate_jaccard(
    left: Column | str, right: Column | str, size: int = FINGERPRINT_SIZE
) -> Column:
    """Estimate the Jaccard similarity (0 to 1) of two texts' phrase sets from their fingerprints of ``size`` hashes.

    The smallest hashes across both are a uniform sample of the union. Returns null if either fingerprint is null.
    """
    sample = F.slice(F.sort_array(F.array_union(left, right)), 1, size)
    return F.array_size(
        F.array_intersect(sample, F.array_intersect(left, right))
    ) / F.array_size(sample)


def phrase_signatures(docs: DataFrame, shortest: int = 64) -> DataFrame:
    """Return ``doc_id``, ``level``, ``start``, ``length`` and ``name`` for each phrase of at least ``shortest`` bytes.

    ``name`` is the phrase hash; join on it to find shared passages. Null and shorter texts produce no rows, and
    duplicate input rows produce duplicate output.
    """

    def extract_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in batch_slices(batch["text"], PARSE_BATCH_BYTES)
        ):
            for level, phrases in parse_in_chunks(RaggedArray.of_bytes(chunk["text"])):
                rows, starts, lengths, hashes = (
                    column[phrases.length >= shortest] for column in phrases
                )
                columns = [
                    chunk["doc_id"].take(rows),
                    np.full(len(rows), level, np.int32),
                    starts,
                    lengths,
                    hashes.view("i8"),
                ]
                yield pa.record_batch(
                    columns, ["doc_id", "level", "start", "length", "name"]
                )

    schema = "doc_id long, level int, start long, length long, name long"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        extract_phrases, schema
    )


def parse_in_chunks(
    texts: RaggedArray, chunk_bytes: int = PARSE_BATCH_BYTES
) -> Iterator[tuple[int, Phrases]]:
    """Yield the phrases of :func:`parse` with their level, in chunks whose size does not grow with text length."""
    is_long = texts.lengths > chunk_bytes
    short_rows = np.flatnonzero(~is_long)
    for level, phrases in enumerate(
        parse(texts.take(short_rows) if is_long.any() else texts), start=1
    ):
        yield level, phrases._replace(row=short_rows[phrases.row])
    for row in np.flatnonzero(is_long):
        parsers: defaultdict[int, _LevelParser] = defaultdict(
            partial(_LevelParser, row)
        )
        for offset in range(0, len(texts[row]), chunk_bytes):
            symbols = texts[row][offset : offset + chunk_bytes]
            is_last = offset + chunk_bytes >= len(texts[row])
            level = 0
            lengths = np.ones(len(symbols), np.int64)
            while len(symbols) and lengths[0] < len(texts[row]):
                level += 1
                yield level, (phrases := parsers[level].feed(symbols, lengths, is_last))
                symbols, lengths = phrases.name, phrases.length


class _LevelParser:
    """Incremental parser for one level of one text.

    Buffers the runs of the incomplete phrase, plus the few preceding runs needed to determine boundaries.
    """

    def __init__(self, row: int):
        self._row, self._start, self._context = row, 0, 0
        self._names = np.zeros(0, np.uint64)
        self._sizes = np.zeros((2, 0), np.int64)

    def feed(self, symbols: np.ndarray, lengths: np.ndarray, is_last: bool) -> Phrases:
        """Consume the next symbols from the level below and return the phrases they complete."""
        symbols = np.append(self._names, symbols)
        sizes = np.hstack((self._sizes, (np.ones_like(lengths), lengths)))
        run_starts = np.flatnonzero(run_start_mask(symbols))
        symbols = symbols[run_starts]
        sizes = np.add.reduceat(sizes, run_starts, axis=1)
        starts = _find_phrase_starts(symbols, np.zeros(1, np.int64))
        boundaries = np.concatenate(
            (
                [self._context],
                starts[starts > self._context],
                np.full(int(is_last), len(symbols)),
            )
        )
        starts, end = boundaries[:-1], boundaries[-1]

        run_lengths, lengths = sizes[:, :end]
        hashes = _hash_phrases(
            symbols[:end] + (run_lengths.view(np.uint64) << 32),
            starts,
            *_powers_and_inverses(end),
        )
        lengths = np.add.reduceat(lengths, starts)
        phrases = Phrases(
            np.full(len(starts), self._row),
            self._start + np.cumsum(lengths) - lengths,
            lengths,
            hashes,
        )
        self._start, self._context = self._start + lengths.sum(), min(
            end, COIN_TOSS_ROUNDS + 1
        )
        self._names, self._sizes = (
            symbols[end - self._context :],
            sizes[:, end - self._context :],
        )
        return phrases


def parse(texts: RaggedArray) -> Iterator[Phrases]:
    """Yield the phrases of all texts level by level. A text is finished once it is reduced to a single phrase."""
    rows = np.flatnonzero(texts.lengths)
    symbols = texts.values
    text_starts = texts.offsets[rows]
    boundaries = np.arange(len(symbols) + 1)
    powers = _powers_and_inverses(len(symbols))
    while len(rows):
        # Coin tossing requires adjacent symbols to differ, so run-length encode them first.
        is_run_start = run_start_mask(symbols)
        is_run_start[text_starts] = True
        run_starts = np.flatnonzero(is_run_start)
        run_lengths = np.diff(run_starts, append=len(symbols)).view(np.uint64)
        symbols = symbols[run_starts]
        text_starts = np.searchsorted(run_starts, text_starts)

        starts = _find_phrase_starts(symbols, text_starts)
        symbols = _hash_phrases(symbols + (run_lengths << 32), starts, *powers)
        text_starts = np.searchsorted(starts, text_starts)
        boundaries = np.append(boundaries[run_starts[starts]], boundaries[-1])
        counts = np.diff(text_starts, append=len(symbols))
        lengths = np.diff(boundaries)
        yield Phrases(
            np.repeat(rows, counts),
            boundaries[:-1] - np.repeat(boundaries[text_starts], counts),
            lengths,
            symbols,
        )

        if (done := counts == 1).any():
            symbols = np.delete(symbols, text_starts[done])
            lengths = np.delete(lengths, text_starts[done])
            rows, counts = rows[~done], counts[~done]
            text_starts = np.cumsum(counts) - counts
            boundaries = np.append(0, np.cumsum(lengths))


def _find_phrase_starts(symbols: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Return the phrase start indices: the start of each text and each local maximum of the coin-tossing labels.

    Each round replaces a label with the index and value of the lowest bit in which it differs from its left neighbor.
    """
    labels = symbols
    for _ in range(COIN_TOSS_ROUNDS):
        diff_bits = np.empty_like(labels)
        np.bitwise_xor(labels[1:], labels[:-1], out=diff_bits[1:])
        diff_bits[text_starts] = 1
        lowest_bit = diff_bits & -diff_bits
        labels = np.bitwise_count(lowest_bit - 1) << 1 | (labels & lowest_bit != 0)

    is_phrase_start = np.zeros(len(labels), bool)
    is_phrase_start[1:-1] = (labels[1:-1] > labels[:-2]) & (labels[1:-1] > labels[2:])
    is_phrase_start[text_starts - 1] = False
    is_phrase_start[text_starts] = True
    return np.flatnonzero(is_phrase_start)


def _hash_phrases(
    symbols: np.ndarray, starts: np.ndarray, powers: np.ndarray, inverses: np.ndarray
) -> np.ndarray:
    """Compute a polynomial hash of each phrase's symbols from prefix sums, finalized with ``mix64``."""
    prefix_sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(symbols * powers[: len(symbols)], out=prefix_sums[1:])
    return mix64(
        np.diff(prefix_sums[starts], append=prefix_sums[-1:]) * inverses[starts]
    )


def _powers_and_inverses(count: int) -> list[np.ndarray]:
    return [
        np.cumprod(np.full(count, base))
        for base in (GOLDEN_GAMMA, np.uint64(pow(int(GOLDEN_GAMMA), -1, 2**64)))
    ]


def _compute_fingerprints(column: pa.Array, size: int, shortest: int) -> pa.Array:
    texts = RaggedArray.of_bytes(column)
    min_lengths = np.minimum(texts.lengths, shortest)
    keys = [np.flatnonzero(min_lengths == 0) << 32 | 2**31]
    for _, phrases in parse_in_chunks(texts):
        eligible = np.flatnonzero(phrases.length >= min_lengths[phrases.row])
        keys.append(
            phrases.row[eligible] << 32 | (phrases.name[eligible] >> 32).view(np.int64)
        )
        if len(keys) > MAX_BUFFERED_CHUNKS:
            keys = [_bottom_k_per_row(keys, len(texts), size).values]
    bottom_k = _bottom_k_per_row(keys, len(texts), size)
    return RaggedArray(
        ((bottom_k.values & 2**32 - 1) - 2**31).astype(np.int32), bottom_k.offsets
    ).to_lists()


def _bottom_k_per_row(keys: list[np.ndarray], rows: int, size: int) -> RaggedArray:
    """Return the ``size`` smallest distinct keys of each row. Keys are packed as ``row << 32 | hash``."""
    distinct_keys, _ = count_by_key(np.concatenate(keys))
    keys_by_row = RaggedArray.of_owners(distinct_keys, distinct_keys >> 32, rows)
    counts = np.minimum(keys_by_row.lengths, size)
    return RaggedArray.of_lengths(
        distinct_keys[concat_ranges(keys_by_row.offsets[:-1], counts)], counts
    )
