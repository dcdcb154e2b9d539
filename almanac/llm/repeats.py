"""Exact substring deduplication of a corpus using sharded suffix arrays.

A *window* is ``length`` consecutive bytes of one text. Its *anchor* (minimizer) is the minimum hash among its
substrings of a fixed, shorter length. Equal windows have equal anchors, so sharding by anchor and building one
suffix array per shard finds every repeat. Consecutive windows with the same anchor are shuffled as one *piece*,
which is skipped if the anchor occurs only once in the corpus. Hashes are used only to partition the windows;
matches are determined by comparing bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almanac.llm.arrays import (
    GOLDEN_GAMMA,
    LOW_BYTE_MASKS,
    RaggedArray,
    sliding_uint64_view,
    mix64,
    run_start_mask,
    concat_ranges,
    slice_by_size,
)
from almanac.llm.corpus_counts import (
    BLOCKS_PER_CORE,
    CountLookup,
    apply_with_corpus_counts,
)
from almanac.llm.suffix_array import Suffixes
from almanac.llm.tasks import (
    BATCH_BYTES,
    truncate_lineage,
    partition_count,
    batch_slices,
    text_hash,
)
from almanac.llm.words import find_words
from almanac.operators.lookup import skew_safe_join

WINDOWS_PER_CHUNK = 2**18
WINDOWS_PER_PIECE = 512
SHARD_BYTES = 4 * 2**20
MAX_PIECES_PER_ANCHOR = 10_000

PIECES_SCHEMA = "anchor long, piece binary, text_key binary, start long, copies long"
SPANS_SCHEMA = "text_key binary, start long, end long"


class _Pieces(NamedTuple):
    """Pieces identified by source row and byte offset. ``sightings`` counts the anchor's occurrences in each piece."""

    anchor: np.ndarray
    row: np.ndarray
    start: np.ndarray
    size: np.ndarray
    sightings: np.ndarray


def remove_repeats(
    docs: DataFrame, length: int = 200, crowded_pieces: int = MAX_PIECES_PER_ANCHOR
) -> DataFrame:
    """Remove every UTF-8 byte of ``text`` covered by a ``length``-byte substring that occurs more than once.

    All occurrences are removed, including overlapping ones and those within a single text. Matches never cross
    text boundaries. Adds or replaces ``removed_spans`` (the maximal removed spans as ``start`` and ``end`` byte
    offsets), ``kept_bytes`` and ``kept_text``, which also omits any partially removed character.

    Every row is returned once, regardless of ``doc_id``. Duplicate rows count as repeats of each other. Nothing is
    removed from null or short texts; null text yields empty ``kept_bytes`` and null ``kept_text``. Empty input
    returns no rows. ``crowded_pieces`` affects performance only; see :func:`find_repeated_spans`.
    """
    row = F.col("row")
    for name in ("removed_spans", "kept_bytes", "kept_text"):
        row = row.withField(name, F.col(name))
    return (
        _with_removal_results(docs, length, crowded_pieces)
        .select(row.alias("row"))
        .select("row.*")
    )


def drop_repeated_passages(docs: DataFrame, length: int = 200) -> DataFrame:
    """Replace ``text`` with ``kept_text`` from :func:`remove_repeats`, dropping rows reduced to whitespace."""
    cleaned = _with_removal_results(docs, length, MAX_PIECES_PER_ANCHOR)
    cleaned = cleaned.where(
        (F.size("removed_spans") == 0)
        | F.col("kept_bytes").cast("string").rlike(r"[^\s\uFFFD]")
    )
    return cleaned.select(
        F.col("row").withField("text", F.col("kept_text")).alias("row")
    ).select("row.*")


def _with_removal_results(
    docs: DataFrame, length: int, crowded_pieces: int
) -> DataFrame:
    """Return each document as a ``row`` struct, along with ``removed_spans``, ``kept_bytes`` and ``kept_text``."""
    spans = find_repeated_spans(docs, length, crowded_pieces)
    keyed_docs = docs.select(
        F.struct("*").alias("row"), text_hash("text").alias("text_key")
    )
    removed_spans = F.coalesce("spans", F.array().cast(spans.schema["spans"].dataType))
    segments = _slice_between_spans(
        F.coalesce("row.text", F.lit("")).cast("binary"), removed_spans
    )
    decode_udf = F.arrow_udf(_decode_and_join, "string")
    return skew_safe_join(keyed_docs, spans, ["text_key"]).select(
        "row",
        removed_spans.alias("removed_spans"),
        F.array_join(segments.cast("array<string>"), "")
        .cast("binary")
        .alias("kept_bytes"),
        F.coalesce(
            decode_udf(F.when(F.isnotnull("spans"), segments)), "row.text"
        ).alias("kept_text"),
    )


def find_repeated_spans(
    docs: DataFrame, length: int = 200, crowded_pieces: int = MAX_PIECES_PER_ANCHOR
) -> DataFrame:
    """Return ``text_key`` and ``spans`` (the maximal repeated byte ranges) for each distinct text with repeats.

    An anchor with more than ``crowded_pieces`` pieces is a hot key that would skew its shard. Its pieces are
    deduplicated and split again using longer anchors, until no hot keys remain or anchors span the whole window.
    """
    if length < 1 or crowded_pieces < 1:
        raise ValueError("length and crowded_pieces must be positive")
    slack = length // 2
    pieces = apply_with_corpus_counts(
        _split_into_chunks(docs, length),
        partial(_extract_anchors, length=length, slack=slack),
        partial(_find_shared_pieces, length=length, slack=slack),
        PIECES_SCHEMA,
    )
    span_dfs = []
    while True:
        pieces = truncate_lineage(pieces)
        loads = pieces.groupBy("anchor").agg(
            F.count("*").alias("load"), F.sum(F.length("piece")).alias("bytes")
        )
        max_load, total_bytes = loads.agg(F.max("load"), F.sum("bytes")).first()
        if slack < 0 or (max_load or 0) <= crowded_pieces:
            span_dfs.append(_search_shards(pieces, length, total_bytes))
            break
        hot_keys = loads.where(F.col("load") > crowded_pieces).select("anchor")
        span_dfs.append(
            _search_shards(
                skew_safe_join(pieces, hot_keys, ["anchor"], "left_anti"),
                length,
                total_bytes,
            )
        )
        duplicate_spans, distinct = _deduplicate_pieces(
            skew_safe_join(pieces, hot_keys, ["anchor"], "left_semi")
        )
        span_dfs.append(duplicate_spans)
        slack = slack // 4 if slack else -1
        pieces = distinct.mapInArrow(
            partial(_resplit_pieces, length=length, slack=max(slack, 0)), PIECES_SCHEMA
        )

    by_text = (
        reduce(DataFrame.union, span_dfs)
        .where("text_key IS NOT NULL")
        .groupBy("text_key")
    )
    sorted_spans = by_text.agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans")
    )
    return truncate_lineage(
        sorted_spans.withColumn("spans", _merge_spans(F.col("spans")))
    )


def _split_into_chunks(docs: DataFrame, length: int) -> DataFrame:
    """Split texts into overlapping chunks so that long texts can span tasks. Each window is in exactly one chunk."""
    encoded = docs.where(F.octet_length("text") >= length).select(
        "doc_id",
        text_hash("text").alias("text_key"),
        F.col("text").cast("binary").alias("text"),
    )
    chunks = encoded.selectExpr(
        "*",
        f"explode_outer(sequence(0L, length(text) - {length}, {WINDOWS_PER_CHUNK})) AS start",
    )
    return chunks.withColumn(
        "text", F.expr(f"substring(text, start + 1, {WINDOWS_PER_CHUNK + length - 1})")
    )


def _split_by_anchors(texts: RaggedArray, length: int, slack: int) -> _Pieces:
    """Split texts of at least ``length`` bytes into pieces, using anchors of ``length - slack`` bytes."""
    lengths, results = texts.lengths, []
    for batch_slice in slice_by_size(lengths, BATCH_BYTES // 4):
        offsets = texts.offsets[batch_slice.start : batch_slice.stop + 1]
        hashes = _rolling_hashes(texts.values[offsets[0] : offsets[-1]], length - slack)
        min_hashes, covered = hashes, 1
        while covered <= slack:
            shift = min(covered, slack + 1 - covered)
            min_hashes = np.minimum(min_hashes[:-shift], min_hashes[shift:])
            covered = covered + shift

        offsets = offsets - offsets[0]
        is_boundary = np.append(run_start_mask(min_hashes), True)
        is_boundary[offsets[:-1]] = is_boundary[offsets[1:] - length + 1] = True
        bounds = np.flatnonzero(is_boundary)
        rows = np.searchsorted(offsets, bounds[:-1], "right") - 1
        within_text = bounds[:-1] + length <= offsets[rows + 1]
        starts, num_windows, rows = (
            bounds[:-1][within_text],
            np.diff(bounds)[within_text],
            rows[within_text],
        )

        # Cap the piece size: in periodic text, any number of consecutive windows can share an anchor.
        num_pieces = -(-num_windows // WINDOWS_PER_PIECE)
        piece_offsets = WINDOWS_PER_PIECE * concat_ranges(0, num_pieces)
        starts, num_windows, rows = (
            np.repeat(column, num_pieces) for column in (starts, num_windows, rows)
        )
        starts, num_windows = starts + piece_offsets, np.minimum(
            num_windows - piece_offsets, WINDOWS_PER_PIECE
        )

        # If an anchor slides out of the window and the minimum hash is unchanged, it occurs again further on.
        exits = np.flatnonzero(hashes[: len(min_hashes)] == min_hashes)
        recurrences = np.searchsorted(
            exits, starts + num_windows - 1
        ) - np.searchsorted(exits, starts)
        starts_in_text = starts - offsets[rows]
        sizes = num_windows + length - 1
        results.append(
            (
                mix64(min_hashes[starts]),
                rows + batch_slice.start,
                starts_in_text,
                sizes,
                1 + recurrences,
            )
        )
    return _Pieces(*map(np.concatenate, zip(*results)))


def _rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash the ``width`` bytes at every position by repeatedly combining the hashes of two shorter substrings."""
    covered = min(width, 8)
    hashes = (
        sliding_uint64_view(data)[: len(data) - covered + 1] & LOW_BYTE_MASKS[covered]
    )
    while covered < width:
        shift = min(covered, width - covered)
        combined = hashes[:-shift] * GOLDEN_GAMMA
        combined ^= combined >> 29
        combined += hashes[shift:]
        combined *= GOLDEN_GAMMA
        hashes, covered = combined, covered + shift
    return hashes


def _extract_anchors(block: pa.Table, length: int, slack: int) -> np.ndarray:
    pieces = _split_by_anchors(RaggedArray.of_bytes(block["text"]), length, slack)
    return np.repeat(pieces.anchor, np.minimum(pieces.sightings, 2))


def _find_shared_pieces(
    block: pa.Table, count_of: CountLookup, length: int, slack: int
) -> pa.Table:
    distinct = block.group_by(
        ["text_key", "start", "text"], use_threads=False
    ).aggregate([([], "count_all")])
    sources = distinct.rename_columns({"count_all": "copies"})
    texts = RaggedArray.of_bytes(sources["text"])
    pieces = _split_by_anchors(texts, length, slack)
    is_shared = count_of(pieces.anchor) > 1
    return _build_piece_table(
        sources, texts, _Pieces(*(column[is_shared] for column in pieces))
    )


def _resplit_pieces(
    batches: Iterator[pa.RecordBatch], length: int, slack: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in batch_slices(batch["piece"]):
            texts = RaggedArray.of_bytes(batch["piece"][rows])
            yield from _build_piece_table(
                batch[rows], texts, _split_by_anchors(texts, length, slack)
            ).to_batches()


def _build_piece_table(
    sources: pa.Table | pa.RecordBatch, texts: RaggedArray, pieces: _Pieces
) -> pa.Table:
    starts = texts.offsets[pieces.row] + pieces.start
    data = [
        texts.values[concat_ranges(starts[s], pieces.size[s])]
        for s in slice_by_size(pieces.size, BATCH_BYTES)
    ]
    return pa.table(
        {
            "anchor": pieces.anchor.view(np.int64),
            "piece": RaggedArray.of_lengths(
                np.concatenate([texts.values[:0], *data]), pieces.size
            ).to_binary(),
            "text_key": sources["text_key"].take(pieces.row),
            "start": sources["start"].to_numpy()[pieces.row] + pieces.start,
            "copies": sources["copies"].take(pieces.row),
        }
    )


def _deduplicate_pieces(pieces: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the spans of all duplicated pieces, and the distinct pieces for further matching.

    A distinct piece that represents several copies gets a null ``text_key``, since their spans are already known.
    """
    distinct = pieces.groupBy("piece").agg(
        F.min(F.struct("text_key", "start")).alias("at"), F.sum("copies").alias("n")
    )
    duplicates = skew_safe_join(
        pieces, distinct.where("n > 1").select("piece"), ["piece"], "left_semi"
    )
    return (
        duplicates.selectExpr("text_key", "start", "start + length(piece) AS end"),
        distinct.selectExpr(
            "piece",
            "if(n = 1, at.text_key, NULL) AS text_key",
            "at.start",
            "n AS copies",
        ),
    )


def _search_shards(
    pieces: DataFrame, length: int, total_bytes: int | None
) -> DataFrame:
    num_cores = pieces.sparkSession.sparkContext.defaultParallelism
    num_shards = max(
        partition_count(total_bytes, SHARD_BYTES), BLOCKS_PER_CORE * num_cores
    )
    sharded = pieces.withColumn("shard", F.pmod("anchor", F.lit(num_shards))).drop(
        "anchor"
    )
    return sharded.groupBy("shard").applyInArrow(
        lambda shard: _find_repeats_in_shard(shard, length), SPANS_SCHEMA
    )


def _find_repeats_in_shard(shard: pa.Table, length: int) -> pa.Table:
    """Find the repeated spans in one shard by sorting the suffixes that start a window.

    A window is repeated if it is a prefix of an adjacent suffix. Identical pieces are dictionary-encoded and stored
    once, so each of their suffixes represents several adjacent ones.
    """
    encoded = shard["piece"].combine_chunks().dictionary_encode()
    codes = encoded.indices.to_numpy()
    distinct = RaggedArray.of_bytes(encoded.dictionary)
    run_lengths = np.column_stack(
        (distinct.lengths - length + 1, np.full(len(distinct), length - 1))
    ).ravel()
    is_window_start = np.repeat(np.tile([True, False], len(distinct)), run_lengths)

    suffixes = Suffixes(distinct.values, length)
    order = suffixes.sort(is_window_start)
    matches = np.flatnonzero(suffixes.common_prefixes(order[:-1], order[1:]) == length)
    is_repeat = is_window_start & np.repeat(
        np.bincount(codes, shard["copies"].to_numpy()) > 1, distinct.lengths
    )
    is_repeat[order[matches]] = is_repeat[order[matches + 1]] = True

    runs = find_words(distinct, is_repeat)
    run_ids = RaggedArray(np.arange(len(runs.starts)), runs.offsets).take(codes)
    starts = (
        runs.starts[run_ids.values]
        + (shard["start"].to_numpy() - distinct.offsets[codes])[run_ids.owners]
    )
    ends = starts + runs.lengths[run_ids.values] + length - 1
    return pa.table(
        {
            "text_key": shard["text_key"].take(run_ids.owners),
            "start": starts,
            "end": ends,
        }
    )


def _merge_spans(spans: Column) -> Column:
    """Merge sorted spans that overlap or touch. Each covers a separate run of windows, so the ends are sorted too."""
    firsts = F.filter(
        spans,
        lambda span, i: F.coalesce(
            F.get(spans, i - 1)["end"] < span["start"], F.lit(True)
        ),
    )
    lasts = F.filter(
        spans,
        lambda span, i: F.coalesce(
            span["end"] < F.get(spans, i + 1)["start"], F.lit(True)
        ),
    )
    return F.zip_with(
        firsts, lasts, lambda first, last: first.withField("end", last["end"])
    )


def _slice_between_spans(data: Column, spans: Column) -> Column:
    starts = F.array_prepend(spans["end"], F.lit(0).cast("long"))
    ends = F.array_append(spans["start"], F.length(data).cast("long"))
    return F.zip_with(
        starts, ends, lambda start, end: F.substring(data, start + 1, end - start)
    )


def _decode_and_join(rows: pa.Array) -> pa.Array:
    texts = [
        parts and "".join(part.decode(errors="ignore") for part in parts)
        for parts in rows.to_pylist()
    ]
    return pa.array(texts, pa.string())
