import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from almanac.llm import collocations, duckdb_sql, queries
from almanac.llm.arrays import RaggedArray
from almanac.llm.automata import OUTPUT_PREFIX, Automaton, PrefixTree, compose, union
from almanac.llm.collocations import (
    EMPTY_WORDS,
    PHRASES_SCHEMA,
    PartitionConfig,
    mine_collocations,
)
from tests.comparison import find_first_difference, run_reference_query

TEXTS_SCHEMA = "lang string, text string"
ALPHABET = pa.array([b"a", b"b", b"c", b"d", OUTPUT_PREFIX])
examples = settings(deadline=None, database=None, derandomize=True)
sequences = st.lists(st.integers(0, 3), min_size=1, max_size=3).map(tuple)
weighted_sequences = st.dictionaries(sequences, st.integers(1, 2**40))


def build_prefix_tree(weights):
    paths = np.array(
        [[*path, *[-1] * (4 - len(path))] for path in weights], np.int64
    ).reshape(-1, 4)
    return PrefixTree.of_paths(
        ALPHABET, paths, np.array(list(weights.values()), np.int64)
    )


def listed(alphabet, layers):
    labels = [ALPHABET.to_pylist().index(word) for word in alphabet.to_pylist()]
    return {
        tuple(labels[n] for n in path): weight
        for paths, weights in layers
        for path, weight in zip(paths, weights)
    }


def merge_automata(automata):
    tree, _ = union(
        [Automaton.from_bytes(automaton.to_bytes()) for automaton in automata],
        EMPTY_WORDS,
    )
    return listed(tree.alphabet, tree.paths())


def reference_collocations(rows, max_words=3, min_count=10, limit=2000):
    counts, ranked = Counter(), []
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for segment in re.split(
            "[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words = re.findall("[^ \t]+", segment)
            counts[lang, ()] += len(words)
            for size in range(1, max_words + 1):
                counts.update(
                    (lang, tuple(words[i : i + size]))
                    for i in range(len(words) - size + 1)
                )
    candidates = {
        key: freq
        for key, freq in counts.items()
        if len(key[1]) > 1 and freq >= min_count
    }
    subsumed = {
        (lang, words[start:stop])
        for (lang, words), freq in candidates.items()
        for stop in range(len(words) + 1)
        for start in range(stop)
        if stop - start < len(words) and 2 * freq >= counts[lang, words[start:stop]]
    }
    for (lang, words), freq in candidates.items():
        split_counts = [
            (counts[lang, words[:k]], counts[lang, words[k:]])
            for k in range(1, len(words))
        ]
        left, right = min(
            split_counts, key=lambda pair: 10**6 * freq * freq // (pair[0] * pair[1])
        )
        if (lang, words) not in subsumed:
            ranked.append(
                (
                    lang,
                    " ".join(words),
                    freq,
                    left,
                    right,
                    counts[lang, ()],
                    10**6 * freq * freq // (left * right),
                )
            )
    ranked.sort(key=lambda row: (-row[-1], -row[2], row[1].encode()))
    top_by_lang = [
        [row for row in ranked if row[0] == lang][:limit]
        for lang in sorted({row[0] for row in ranked})
    ]
    return [
        (lang, rank, *rest)
        for top_rows in top_by_lang
        for rank, (lang, *rest) in enumerate(top_rows, start=1)
    ]


def collect_collocations(docs, **options):
    return sorted(map(tuple, mine_collocations(docs, **options).collect()))


@examples
@given(st.lists(weighted_sequences, min_size=1, max_size=4))
def test_union_sums_weights(shards):
    assert merge_automata(
        [build_prefix_tree(shard).minimal() for shard in shards]
    ) == sum(map(Counter, shards), Counter())


@examples
@given(weighted_sequences)
def test_minimal_automaton_has_no_equivalent_states(weights):
    prefixes = {(), *(path[:size] for path in weights for size in range(4))}
    suffix_sets = {
        frozenset(
            (p[len(prefix) :], w)
            for p, w in weights.items()
            if p[: len(prefix)] == prefix
        )
        for prefix in prefixes
    }
    assert len(build_prefix_tree(weights).minimal().weights) == len(suffix_sets)


@examples
@given(weighted_sequences, st.sets(sequences, max_size=5).map(sorted))
def test_cut_assigns_each_sequence_to_its_range_partition(weights, splitters):
    bounds = RaggedArray.of_lengths(
        np.array(sum(splitters, ()), np.int64),
        np.array([*map(len, splitters)], np.int64),
    )
    actual = {
        (n, path): w
        for n, partition in build_prefix_tree(weights).cut(bounds)
        for path, w in merge_automata([partition]).items()
    }
    assert actual == {
        (sum(splitter <= (*path, 9) for splitter in splitters), path): w
        for path, w in weights.items()
    }


@examples
@given(weighted_sequences, st.sets(sequences))
def test_compose_returns_weights_of_queried_sequences(weights, query_paths):
    transducer = build_prefix_tree({(*path, 4): 1 for path in query_paths}).minimal()
    actual = listed(
        transducer.alphabet, compose(transducer, build_prefix_tree(weights).minimal())
    )
    assert actual == {
        (*path, 4): weights[path] for path in query_paths if path in weights
    }


def test_query_matches_duckdb_reference(spark, data_dir):
    actual = queries.phrase_collocations(spark, data_dir).toArrow()
    assert (
        len(actual)
        and find_first_difference(
            actual, run_reference_query(data_dir, duckdb_sql.PHRASE_COLLOCATIONS)
        )
        is None
    )


@pytest.mark.parametrize(
    ("max_words", "sizes"),
    [(3, PartitionConfig()), (4, PartitionConfig(shard_bytes=1500, fan_out=4))],
)
def test_handles_edge_cases_long_texts_and_ties_across_partition_configs(
    frame, max_words, sizes
):
    rng = random.Random(max_words)
    tokens = [
        *"a A b a\x01 É é x\xa0y 😀 ￿ of of the the".split(" "),
        ".",
        "\t",
        "\x0b",
        "New York City",
    ]
    rows = [
        (rng.choice([None, "und", "", "en"]), " ".join(rng.choices(tokens, k=90)))
        for _ in range(80)
    ]
    rows += [
        *rows[:5],
        ("en", None),
        ("xx", ""),
        ("de", "selten"),
        ("la", "la " * 4000),
        ("fr", "b a. a b. " * 10),
    ]
    docs = frame(f"{TEXTS_SCHEMA}, count int, range string, size int", rows)
    assert collect_collocations(
        docs, max_words=max_words, limit=40, sizes=sizes
    ) == reference_collocations(rows, max_words, limit=40)


@pytest.mark.parametrize(
    "rows", [[], [(None, None), ("en", " . "), ("en", "too rare")]]
)
def test_returns_no_rows_without_candidates(frame, rows):
    assert collect_collocations(frame(TEXTS_SCHEMA, rows)) == []


def test_scores_are_exact_beyond_64_bits(frame):
    count = 10**14 + 1
    split_counts_df = frame(
        PHRASES_SCHEMA, [(0, "en", "a", count), (0, "en", "b", count + 1)]
    )
    assert (
        collocations._join_split_counts(
            frame(PHRASES_SCHEMA, [(0, "en", "a b", count)]), split_counts_df
        )
        .first()
        .score
        == 999_999
    )
