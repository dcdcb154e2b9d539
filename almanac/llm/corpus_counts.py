"""Corpus-wide occurrence counts for each document's hashed features.

Documents are hash-partitioned into blocks of bounded size. Each block pre-aggregates its keys and sends one array
to every key bucket; each bucket sums the partial counts and returns only the keys that occur more than once.
A hot key found in a third of all documents therefore costs one entry per block, and the texts are shuffled once.

No sender writes to more than ``FAN_OUT`` receivers. With more buckets than that, counts are merged by tree
aggregation: each intermediate group covers a range of buckets and a subset of the senders, and the totals are
propagated back along the same path.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac.llm.arrays import RaggedArray, lookup_indices, find_runs, count_by_key
from almanac.llm.tasks import partition_count

BLOCK_BYTES = 4 * 2**20
BLOCKS_PER_CORE = 4
FAN_OUT = 1024

COUNTS_SCHEMA = "sender long, bucket long, keys array<int>, counts array<long>"

CountLookup = Callable[[np.ndarray], np.ndarray]


def apply_with_corpus_counts(
    docs: DataFrame,
    extract_keys: Callable[[pa.Table], np.ndarray],
    transform: Callable[[pa.Table, CountLookup], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``transform(block, lookup_counts)`` to each block of ``docs`` and return the resulting rows.

    ``extract_keys(block)`` returns a block's uniformly hashed unsigned 64-bit keys, and ``lookup_counts(keys)``
    returns each key's count across all blocks. Keys are truncated to 32 bits within a bucket, so collisions inflate
    about one count in several thousand. Counts are never too low, and a key has the same count in every block.
    """
    total_bytes = docs.agg(
        F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 8)
    ).first()[0]
    num_blocks = max(
        partition_count(total_bytes, BLOCK_BYTES),
        BLOCKS_PER_CORE * docs.sparkSession.sparkContext.defaultParallelism,
    )
    num_levels = math.ceil(math.log(num_blocks, FAN_OUT))
    spans = [
        math.ceil(num_blocks ** (1 / num_levels)) ** level
        for level in reversed(range(num_levels))
    ]

    def truncate_keys(keys: np.ndarray) -> np.ndarray:
        return (keys % np.uint64(num_blocks << 32)).astype(np.int64)

    def count_block_keys(group_key: tuple, block: pa.Table) -> pa.Table:
        keys, counts = count_by_key(truncate_keys(extract_keys(block)))
        return _pack_counts(
            np.full(len(keys), group_key[0].as_py()), keys, counts, spans[0]
        )

    def transform_block(block: pa.Table, totals: pa.Table) -> pa.Table:
        lookup_counts = _build_count_lookup(totals, spans[0])
        return transform(block, lambda keys: lookup_counts(truncate_keys(keys)))

    blocks = docs.withColumn(
        "block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(num_blocks))
    )
    totals = _answers(
        blocks.groupBy("block").applyInArrow(count_block_keys, COUNTS_SCHEMA), *spans
    )
    return (
        blocks.groupBy("block")
        .cogroup(totals.groupBy("sender"))
        .applyInArrow(transform_block, schema)
    )


def _answers(tallies: DataFrame, span: int, *finer: int) -> DataFrame:
    """Return the global counts of each sender's repeated keys. Each ``bucket`` here covers ``span`` leaf buckets."""

    def sum_counts(partial_counts: pa.Table) -> pa.Table:
        senders, keys, counts = _unpack_counts(partial_counts, span)
        key_indices = pa.array(keys).dictionary_encode().indices.to_numpy()
        return _pack_duplicate_counts(
            senders,
            keys,
            np.bincount(key_indices, counts).astype(np.int64)[key_indices],
            span,
        )

    def merge_partial_counts(group_key: tuple, partial_counts: pa.Table) -> pa.Table:
        _, keys, counts = _unpack_counts(partial_counts, span)
        keys, key_indices = np.unique(keys, return_inverse=True)
        return _pack_counts(
            np.full(len(keys), group_key[0].as_py()),
            keys,
            np.bincount(key_indices, counts).astype(np.int64),
            finer[0],
        )

    def propagate_totals(partial_counts: pa.Table, totals: pa.Table) -> pa.Table:
        senders, keys, _ = _unpack_counts(partial_counts, span)
        return _pack_duplicate_counts(
            senders, keys, _build_count_lookup(totals, finer[0])(keys), span
        )

    if not finer:
        return tallies.groupBy("bucket").applyInArrow(sum_counts, COUNTS_SCHEMA)
    salted = tallies.selectExpr("*", f"bucket * {span} + sender % {span} AS team")
    totals = _answers(
        salted.groupBy("team").applyInArrow(merge_partial_counts, COUNTS_SCHEMA), *finer
    )
    return (
        salted.groupBy("team")
        .cogroup(totals.groupBy("sender"))
        .applyInArrow(propagate_totals, COUNTS_SCHEMA)
    )


def _build_count_lookup(totals: pa.Table, span: int) -> CountLookup:
    _, duplicate_keys, counts = _unpack_counts(totals, span)
    counts_with_default = np.append(counts, 1)
    return lambda keys: counts_with_default[lookup_indices(duplicate_keys, keys)]


def _pack_duplicate_counts(
    senders: np.ndarray, keys: np.ndarray, totals: np.ndarray, span: int
) -> pa.Table:
    is_duplicate = totals > 1
    return _pack_counts(
        senders[is_duplicate], keys[is_duplicate], totals[is_duplicate], span
    )


def _pack_counts(
    senders: np.ndarray, keys: np.ndarray, counts: np.ndarray, span: int
) -> pa.Table:
    """Pack consecutive entries with the same sender and bucket into one row.

    A leaf bucket's id is the high 32 bits of its keys, so only the low 32 bits are stored at that level.
    """
    buckets = (keys >> 32) // span
    starts, lengths = find_runs(senders, buckets)
    packed_keys = (
        (keys.astype(np.int32), lengths)
        if span == 1
        else (keys.view(np.int32), 2 * lengths)
    )
    return pa.table(
        {
            "sender": senders[starts],
            "bucket": buckets[starts],
            "keys": RaggedArray.of_lengths(*packed_keys).to_lists(),
            "counts": RaggedArray.of_lengths(counts, lengths).to_lists(),
        }
    )


def _unpack_counts(
    tallies: pa.Table, span: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    packed_keys = RaggedArray.of_lists(tallies["keys"]).values
    counts = RaggedArray.of_lists(tallies["counts"])
    senders, buckets = (
        np.repeat(tallies[name].to_numpy(), counts.lengths)
        for name in ("sender", "bucket")
    )
    return (
        senders,
        (
            buckets << 32 | packed_keys.view(np.uint32)
            if span == 1
            else packed_keys.view(np.int64)
        ),
        counts.values,
    )
