import itertools
import tracemalloc

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from almanac.llm import fingerprints
from almanac.llm.arrays import GOLDEN_GAMMA, RaggedArray, mix64
from almanac.llm.fingerprints import (
    fingerprint,
    estimate_jaccard,
    parse,
    parse_in_chunks,
    phrase_signatures,
    with_fingerprints,
)
from tests.llm.samples import DOCS_SCHEMA, replace_words, generate_text
from tests.samples import collect_sorted


def reference_parse(data):
    """Parse a single text without vectorization, yielding each level as a list of (length, hash) pairs."""
    level = [(1, byte) for byte in data]
    while level:
        runs = [
            (symbol, [length for length, _ in run])
            for symbol, run in itertools.groupby(level, lambda x: x[1])
        ]
        labels = [symbol for symbol, _ in runs]
        for _ in range(4):
            bit_positions = [
                0,
                *(
                    ((a ^ b) & -(a ^ b)).bit_length() - 1
                    for a, b in itertools.pairwise(labels)
                ),
            ]
            labels = [
                2 * pos + (label >> pos & 1)
                for pos, label in zip(bit_positions, labels)
            ]
        local_maxima = [
            n
            for n in range(1, len(labels) - 1)
            if labels[n - 1] < labels[n] > labels[n + 1]
        ]
        level = []
        for phrase in (
            runs[start:end]
            for start, end in itertools.pairwise([0, *local_maxima, len(labels)])
        ):
            poly_hash = sum(
                (symbol + (len(run) << 32)) * int(GOLDEN_GAMMA) ** n
                for n, (symbol, run) in enumerate(phrase)
            )
            level.append(
                (
                    sum(sum(run) for _, run in phrase),
                    int(mix64(np.array([poly_hash % 2**64], np.uint64))[0]),
                )
            )
        yield level
        level = level if len(level) > 1 else []


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.text(max_size=80) | st.text("ab\0", max_size=80), max_size=6))
def test_batch_parse_matches_per_text_reference(texts):
    levels = list(parse(RaggedArray.of_bytes(pa.array(texts, pa.string()))))
    for row, text in enumerate(texts):
        row_levels = [
            list(zip(level.length[level.row == row], level.name[level.row == row]))
            for level in levels
        ]
        assert [level for level in row_levels if level] == list(
            reference_parse(text.encode())
        )


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text(max_size=200) | st.text("ab", min_size=40, max_size=300), max_size=3
    ),
    st.integers(1, 40),
)
def test_chunked_parse_matches_full_parse(texts, chunk_size):
    def flatten_phrases(levels):
        return sorted(
            (level, *phrase) for level, phrases in levels for phrase in zip(*phrases)
        )

    batch = RaggedArray.of_bytes(
        pa.array([*texts, generate_text(chunk_size, 30)], pa.string())
    )
    assert flatten_phrases(parse_in_chunks(batch, chunk_size)) == flatten_phrases(
        enumerate(parse(batch), start=1)
    )


def test_fingerprints_are_smallest_hashes_of_reference_parse(frame):
    def reference_fingerprint(data):
        hashes = {
            phrase_hash >> 32
            for level in reference_parse(data)
            for length, phrase_hash in level
            if length >= min(8, len(data))
        }
        return [phrase_hash - 2**31 for phrase_hash in sorted(hashes)[:64]]

    texts = [
        "é",
        "short",
        generate_text(1, 10),
        generate_text(2, 400),
        generate_text(3, 25_000),
    ]
    actual = collect_sorted(
        with_fingerprints(frame(DOCS_SCHEMA, enumerate(texts))), "doc_id", "fingerprint"
    )
    assert actual == [
        (n, reference_fingerprint(text.encode())) for n, text in enumerate(texts)
    ]


def test_fingerprints_50_mb_text_in_bounded_memory():
    text = pa.array(
        [np.random.default_rng(0).integers(97, 123, 50_000_000, np.uint8).tobytes()]
    )
    tracemalloc.start()
    actual = fingerprints._compute_fingerprints(text, 64, 8)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert len(actual[0]) == 64 and peak_bytes < 30_000_000


def test_interior_phrases_are_shift_invariant(frame):
    passage = generate_text(0, 600)
    prefixes = ["", "x", generate_text(1, 7), generate_text(2, 500)]
    docs = frame(
        DOCS_SCHEMA,
        [
            (n, prefix + passage + generate_text(n + 5, 10 * n))
            for n, prefix in enumerate(prefixes)
        ],
    )
    interior_phrases = [set() for _ in prefixes]
    for doc_id, level, start, length, phrase_hash in (
        phrase_signatures(docs, shortest=1).where("level <= 3").collect()
    ):
        if (
            300
            <= (offset := start - len(prefixes[doc_id].encode()))
            <= len(passage.encode()) - 300
        ):
            interior_phrases[doc_id].add((level, offset, length, phrase_hash))
    assert len(interior_phrases[0]) > 1000 and all(
        phrases == interior_phrases[0] for phrases in interior_phrases
    )


def test_estimate_jaccard_approximates_exact_similarity(frame):
    def hash_phrases(text):
        return {
            phrase_hash
            for level in reference_parse((text or "").encode())
            for length, phrase_hash in level
            if length >= 8
        }

    text = generate_text(0, 400)
    others = [
        text,
        "Shifted. " + replace_words(text, 1, 4),
        text[: len(text) // 2] + generate_text(1, 200),
        generate_text(2, 400),
        None,
    ]
    pairs_df = frame(
        "n int, a string, b string",
        [(n, text, other) for n, other in enumerate(others)],
    )
    estimates = collect_sorted(
        pairs_df.select("n", estimate_jaccard(fingerprint("a"), fingerprint("b")))
    )
    expected = [
        len(hash_phrases(text) & hash_phrases(other))
        / len(hash_phrases(text) | hash_phrases(other))
        for other in others
    ]
    assert (
        1
        == expected[0]
        > expected[1]
        > 0.75
        > 0.5
        > expected[2]
        > 0.2
        > 0.1
        > expected[3]
        >= expected[4]
        == 0
    )
    # Allow three standard errors for a sample of 64 phrases.
    assert all(
        abs(estimate - exact) <= 3 * (exact * (1 - exact) / 64) ** 0.5
        for (_, estimate), exact in zip(estimates, expected)
    )


def test_handles_edge_case_rows_and_conflicting_columns(frame):
    long_text = generate_text(1, 150_000)
    texts = [
        None,
        "",
        "a",
        "a",
        "a" * 100_000,
        "a" * 100_001,
        long_text,
        long_text + generate_text(2, 150_000),
    ]
    fingerprinted_df = with_fingerprints(
        frame("n int, text string, doc_id bigint, fingerprint int", enumerate(texts))
    )
    actual = [
        tuple(hashes)
        for _, hashes in collect_sorted(fingerprinted_df, "n", "fingerprint")
    ]
    assert (
        actual[0] == actual[1] == (0,)
        and actual[2] == actual[3]
        and len(set(actual)) == 6
        and len(actual[-1]) == 64
    )
    assert (
        with_fingerprints(frame(DOCS_SCHEMA, [])).collect()
        == phrase_signatures(frame(DOCS_SCHEMA, [(1, None)])).collect()
        == []
    )
