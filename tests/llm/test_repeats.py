import hashlib
import random
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from almanac.llm import queries
from almanac.llm.repeats import remove_repeats
from almanac.llm.suffix_array import Suffixes
from tests.llm.samples import DOCS_SCHEMA, replace_words, generate_text
from tests.samples import collect_sorted

FRAGMENTS = [b"\0", b"\xff", b"a", b"b", b"ab" * 9, b"b" * 20]


def brute_force_remove_repeats(texts, length):
    """Yield the removed spans and the remaining byte segments for each text."""
    encoded = [(text or "").encode() for text in texts]
    window_hashes = [
        [
            hash(data[offset : offset + length])
            for offset in range(len(data) - length + 1)
        ]
        for data in encoded
    ]
    counts = Counter(window for hashes in window_hashes for window in hashes)
    for data, hashes in zip(encoded, window_hashes):
        mask = bytearray(b"k" * len(data))
        for offset in (
            offset for offset, window in enumerate(hashes) if counts[window] > 1
        ):
            mask[offset : offset + length] = b"r" * length
        removed_spans, kept_spans = (
            [run.span() for run in re.finditer(pattern, mask)]
            for pattern in (b"r+", b"k+")
        )
        yield removed_spans, [data[start:end] for start, end in kept_spans]


def assert_removal_matches_reference(frame, texts, length, **options):
    rows = [(n // 2 or None, text, "old", n) for n, text in enumerate(texts)]
    cleaned_df = remove_repeats(
        frame(f"{DOCS_SCHEMA}, kept_text string, spans int", rows), length, **options
    ).sort("spans")
    actual = [
        (list(map(tuple, row.removed_spans)), row.kept_bytes, row.kept_text)
        for row in cleaned_df.collect()
    ]
    assert actual == [
        (
            spans,
            b"".join(parts),
            text and "".join(part.decode(errors="ignore") for part in parts),
        )
        for text, (spans, parts) in zip(
            texts, brute_force_remove_repeats(texts, length)
        )
    ]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.sampled_from(FRAGMENTS), min_size=1, max_size=30).map(b"".join),
    st.integers(1, 40),
    st.floats(0, 1.5),
)
def test_sorts_suffixes_and_computes_lcp_lengths(data, depth, sample_rate):
    mask = np.random.default_rng(depth).random(len(data)) < sample_rate
    suffixes = Suffixes(np.frombuffer(data, np.uint8), depth)
    order = suffixes.sort(mask)
    prefixes = [data[offset : offset + depth].ljust(depth, b"\0") for offset in order]
    assert sorted(order) == list(np.flatnonzero(mask)) and prefixes == sorted(prefixes)
    lcp_lengths = suffixes.common_prefixes(order[:-1], order[1:])
    assert list(lcp_lengths) == [
        len(commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])
    ]


def test_matches_brute_force_on_edge_case_texts(frame):
    passage = generate_text(1, 90)
    ascii_text = generate_text(2, 90).encode("ascii", "ignore").decode()
    texts = [
        None,
        "",
        "short",
        "short",
        "a" * 200,
        "b" * 201,
        "ab" * 150,
        generate_text(3),
        generate_text(3),
    ]
    texts += [
        f"<{ascii_text[:199]}>",
        f"[{ascii_text[:199]}]",
        ascii_text[:100],
        ascii_text[100:300],
        f"é{passage}é",
        f"©{passage}è",
    ]
    texts += [
        generate_text(4, 60) * 2,
        generate_text(5, 100_000) + passage,
        "c" * 300_000,
    ]
    assert_removal_matches_reference(frame, texts, 200)


def test_detects_passage_repeated_in_many_contexts_after_skew_splitting(frame):
    passage = generate_text(1, 60)
    texts = [
        generate_text(seed, seed % 30)
        + replace_words(passage, seed, seed % 3)
        + str(seed) * (seed % 4)
        for seed in range(90)
    ]
    assert_removal_matches_reference(
        frame, [*texts, *[passage] * 20], 200, crowded_pieces=3
    )


@pytest.mark.parametrize("length", [1, 13])
def test_matches_brute_force_with_short_windows_and_small_alphabet(frame, length):
    rng = random.Random(length)
    assert_removal_matches_reference(
        frame,
        ["".join(rng.choices("ab", k=n)) + chr(200 + n) for n in range(90)],
        length,
    )


def test_handles_empty_input(frame):
    assert remove_repeats(frame(DOCS_SCHEMA, [])).collect() == []


def test_query_matches_brute_force(spark, data_dir):
    doc_ids, texts = zip(
        *collect_sorted(
            queries.read_table(spark, data_dir, "documents"), "doc_id", "text"
        )
    )
    assert collect_sorted(queries.repeated_passages(spark, data_dir)) == [
        (
            doc_id,
            len(text.encode()),
            sum(end - start for start, end in spans),
            len(spans),
            hashlib.sha256(b"".join(parts)).hexdigest(),
        )
        for doc_id, text, (spans, parts) in zip(
            doc_ids, texts, brute_force_remove_repeats(texts, 200)
        )
    ]
