"""Pack tokenised documents into training sequences using best-fit vector bin packing.

A sequence has three capacities: tokens, documents, and attention cost (the sum of its pieces' squared lengths).
Pieces are placed longest first, each into the sequence that fits it in all three dimensions with the smallest weighted
residual norm (Panigrahy et al., 2011). Pieces are hash-partitioned into pools of bounded size. Each pool is a uniform
sample of the corpus and is packed by one task, so it wastes little more than one partially filled sequence.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac.llm.arrays import RaggedArray, concat_ranges
from almanac.llm.bpe import ENCODE_BATCH_BYTES, encoder_factory
from almanac.llm.tasks import partition_count, batch_slices
from almanac.scratch import materialize

PIECES_PER_POOL = 8192
PACKED_ROW_COLUMN = "_packed_row"

PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long, token_ids array<int>"


@dataclass(frozen=True)
class SequenceCapacity:
    """Capacity limits of one sequence. The attention budget defaults to the cost of a single full-length document.

    ``weights`` set the penalties for unused tokens, documents and attention budget when scoring a placement.
    """

    tokens: int = 2048
    documents: int = 2048
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 1e-4, 1e-4)

    def vector(self) -> np.ndarray:
        return np.array(
            [
                self.tokens,
                self.documents,
                self.tokens**2 if self.attention is None else self.attention,
            ]
        )


def chunk_documents(
    docs: DataFrame, length: int = 2048, end_id: int = 0, tokenizer: str | None = None
) -> DataFrame:
    """Tokenise and chunk ``text`` into ``doc_id``, ``piece`` (0-based), ``start``, ``length``, ``ids_crc32``, ``token_ids``.

    Each document is encoded as its BPE ids followed by ``end_id``. It is split only if longer than ``length``, and only
    its first piece may be shorter. The checksum is computed over little-endian 32-bit ids. A null or empty text gives
    one piece containing only ``end_id``. Duplicate rows and null ids are chunked like any other; other columns are
    ignored. Empty input gives empty output.
    """
    make_encoder = encoder_factory(docs.sparkSession, tokenizer)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = make_encoder()
        for sub_batch in (
            batch[row_slice]
            for batch in batches
            for row_slice in batch_slices(batch["text"], ENCODE_BATCH_BYTES)
        ):
            token_ids = encoder.encode(RaggedArray.of_bytes(sub_batch["text"]))
            piece_counts = token_ids.lengths // length + 1
            row_indices = np.repeat(np.arange(len(token_ids)), piece_counts)
            piece_indices = concat_ranges(0, piece_counts)
            stops = token_ids.lengths[row_indices] % length + 1 + piece_indices * length
            sizes = np.minimum(stops, length)
            pieces = RaggedArray.of_lengths(
                np.insert(token_ids.values, token_ids.offsets[1:], end_id), sizes
            )
            checksums = pa.array(
                [zlib.crc32(piece.astype("<u4")) for piece in pieces], pa.int64()
            )
            position_columns = {
                "doc_id": sub_batch["doc_id"].take(row_indices),
                "piece": piece_indices.astype(np.int32),
                "start": stops - sizes,
            }
            yield pa.record_batch(
                {
                    **position_columns,
                    "length": sizes,
                    "ids_crc32": checksums,
                    "token_ids": pieces.to_lists(),
                }
            )

    return docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    ).mapInArrow(chunk_batches, PIECES_SCHEMA)


def pack_pieces(
    pieces: DataFrame,
    capacity: SequenceCapacity = SequenceCapacity(),
    pool_pieces: int = PIECES_PER_POOL,
) -> DataFrame:
    """Add or replace ``sequence_id`` and ``offset`` on rows that have ``doc_id``, ``piece`` and ``length``.

    Other columns are preserved without being sent to Python workers. Pieces of equal length are placed in ``doc_id``
    and ``piece`` order, and ties between sequences go to the oldest. Every row is placed, including duplicates; a null
    length counts as 0, and empty input gives empty output. Raises ``ValueError`` if a piece exceeds ``capacity``.
    """
    pieces = materialize(
        pieces.drop("sequence_id", "offset").withColumn(
            PACKED_ROW_COLUMN, F.monotonically_increasing_id()
        )
    )
    n_pieces, max_length = pieces.agg(
        F.count("*"), F.coalesce(F.max("length"), F.lit(0))
    ).first()
    if (_resource_demands(np.array([max_length])) > capacity.vector()).any():
        raise ValueError(f"A piece of {max_length} tokens exceeds {capacity}")

    def pack_pool(key: tuple, pool: pa.Table) -> pa.Table:
        pool = pool.sort_by(
            [
                ("length", "descending"),
                *(
                    (name, "ascending")
                    for name in ("doc_id", "piece", PACKED_ROW_COLUMN)
                ),
            ]
        )
        sequence_ids, offsets = pack_best_fit(
            pool["length"].fill_null(0).to_numpy().astype(np.int64), capacity
        )
        return pa.table(
            {
                PACKED_ROW_COLUMN: pool[PACKED_ROW_COLUMN],
                "sequence_id": (key[0].as_py() << 32) + sequence_ids,
                "offset": offsets,
            }
        )

    pool_id = F.pmod(
        F.xxhash64("doc_id", "piece", "length"),
        F.lit(partition_count(n_pieces, pool_pieces)),
    )
    pools = pieces.select(PACKED_ROW_COLUMN, "doc_id", "piece", "length").groupBy(
        pool_id
    )
    return pieces.join(
        pools.applyInArrow(
            pack_pool, f"{PACKED_ROW_COLUMN} long, sequence_id long, offset long"
        ),
        PACKED_ROW_COLUMN,
    ).drop(PACKED_ROW_COLUMN)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return ``sequence_id``, ``token_ids`` and ``segments`` (each piece's ``doc_id``, ``offset`` and ``length``)."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "token_ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            F.flatten("parts.token_ids").alias("token_ids"),
            F.transform("parts", lambda part: part.dropFields("token_ids")).alias(
                "segments"
            ),
        )
    )


def pack_best_fit(
    lengths: np.ndarray, capacity: SequenceCapacity
) -> tuple[np.ndarray, np.ndarray]:
    """Place pieces in the given order and return each piece's 0-based sequence id and its offset in that sequence."""
    limits = capacity.vector()
    demands = _resource_demands(lengths)
    scale = np.array(capacity.weights) / limits.astype(float) ** 2
    remaining = np.repeat(limits[:, None], len(lengths), axis=1)
    sequence_ids, offsets = np.empty((2, len(lengths)), np.int64)
    n_sequences = 0
    for index, demand in enumerate(demands):
        candidates = np.flatnonzero(remaining[0, :n_sequences] >= demand[0])
        residuals = remaining.take(candidates, axis=1) - demand[:, None]
        norms = np.where(
            residuals.min(axis=0) >= 0,
            scale @ np.square(residuals, dtype=float),
            np.inf,
        )
        best = (
            candidates[norms.argmin()]
            if norms.min(initial=np.inf) < np.inf
            else n_sequences
        )
        sequence_ids[index], offsets[index] = best, limits[0] - remaining[0, best]
        remaining[:, best] -= demand
        n_sequences = max(n_sequences, best + 1)
    return sequence_ids, offsets


def _resource_demands(lengths: np.ndarray) -> np.ndarray:
    return np.column_stack((lengths, np.ones_like(lengths), lengths**2))
