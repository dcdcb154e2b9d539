import zlib
from collections import defaultdict

import numpy as np
import pytest

from almanac.llm import queries
from almanac.llm.packing import (
    SequenceCapacity,
    assemble_sequences,
    pack_best_fit,
    chunk_documents,
    pack_pieces,
)
from tests.llm.samples import DOCS_SCHEMA, generate_text
from tests.samples import collect_sorted


@pytest.mark.parametrize(
    ("capacity", "lengths", "sequences"),
    [
        (SequenceCapacity(10), [6, 7, 3, 4], [0, 1, 1, 0]),
        (SequenceCapacity(10, documents=2), [1, 1, 1, 1, 1], [0, 0, 1, 1, 2]),
        (SequenceCapacity(10, attention=40), [5, 5, 3, 2], [0, 1, 0, 0]),
        (
            SequenceCapacity(10, documents=4, weights=(1, 0, 0)),
            [8, 3, 3, 1],
            [0, 1, 1, 0],
        ),
        (
            SequenceCapacity(10, documents=4, weights=(0, 1, 0)),
            [8, 3, 3, 1],
            [0, 1, 1, 1],
        ),
    ],
)
def test_best_fit_respects_capacity_limits_and_weights(capacity, lengths, sequences):
    assert pack_best_fit(np.array(lengths), capacity)[0].tolist() == sequences


@pytest.mark.parametrize("weights", [(1, 0, 0), (1, 0.5, 0.25), (0, 0, 1)])
def test_best_fit_matches_brute_force(weights):
    lengths = np.random.default_rng(0).integers(0, 33, 400)
    limits = (64, 4, 1024)

    def remaining_capacity(sequence):
        return [
            1 - used / limit
            for used, limit in zip(
                (sum(sequence), len(sequence), sum(n * n for n in sequence)), limits
            )
        ]

    sequences, expected = [], []
    for length in lengths.tolist():
        residuals = [remaining_capacity([*sequence, length]) for sequence in sequences]
        candidates = [
            (np.dot(weights, np.square(residual)), n)
            for n, residual in enumerate(residuals)
            if min(residual) >= 0
        ]
        sequences += [] if candidates else [[]]
        _, best_index = min(candidates, default=(0, len(sequences) - 1))
        expected.append((best_index, sum(sequences[best_index])))
        sequences[best_index].append(length)
    assert (
        list(zip(*pack_best_fit(lengths, SequenceCapacity(*limits, weights))))
        == expected
    )


def test_packing_preserves_all_tokens_within_capacity_limits(frame, tokenizer):
    texts = [
        None,
        "",
        " a" * 63,
        " a" * 64,
        generate_text(0, 20_000),
        *(generate_text(n, n % 25) for n in range(150)),
    ]
    rows = [*enumerate(texts), (None, "no id"), (9, texts[9])]
    chunks_df = chunk_documents(
        frame(f"{DOCS_SCHEMA}, length string, ids string", rows), 64
    ).selectExpr("*", "'old' AS offset")
    packed_df = pack_pieces(
        chunks_df, SequenceCapacity(64, documents=3), pool_pieces=400
    )

    expected = []
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "").ids, 0]
        expected += [
            (doc_id, token_ids[max(end - 64, 0) : end])
            for end in range(len(token_ids), 0, -64)
        ]
    actual = []
    for _, token_ids, segments in assemble_sequences(packed_df).collect():
        assert len(token_ids) <= 64 and len(segments) <= 3
        actual += [
            (
                segment.doc_id,
                token_ids[segment.offset : segment.offset + segment.length],
            )
            for segment in segments
        ]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_handles_empty_input_and_rejects_oversized_chunk(frame):
    assert pack_pieces(chunk_documents(frame(DOCS_SCHEMA, []))).isEmpty()
    with pytest.raises(ValueError, match="exceeds"):
        pack_pieces(
            frame("doc_id int, piece int, length int", [(1, 0, 9)]),
            SequenceCapacity(10, attention=80),
        )


def test_query_packs_efficiently_with_correct_token_checksums(
    spark, data_dir, tokenizer
):
    texts = dict(
        collect_sorted(
            queries.read_table(spark, data_dir, "documents"), "doc_id", "text"
        )
    )
    token_ids = {
        doc_id: [*encoded.ids, 0]
        for doc_id, encoded in zip(texts, tokenizer.encode_batch(list(texts.values())))
    }
    sequence_lengths = defaultdict(int)
    for row in (
        queries.packed_sequences(spark, data_dir)
        .orderBy("sequence_id", "offset")
        .collect()
    ):
        assert row.ids_crc32 == zlib.crc32(
            np.array(token_ids[row.doc_id][row.start : row.start + row.length], "<u4")
        )
        assert row.offset == sequence_lengths[row.sequence_id] and (
            row.piece == row.start == 0 or row.length == 2048
        )
        sequence_lengths[row.sequence_id] += row.length
    assert (
        sum(sequence_lengths.values()) == sum(map(len, token_ids.values()))
        and max(sequence_lengths.values()) <= 2048
    )
    assert len(sequence_lengths) <= 1.01 * sum(sequence_lengths.values()) / 2048
