import itertools
from fractions import Fraction

import numpy as np
import pyarrow as pa

from almanac.llm import corpus_counts, duckdb_sql, queries
from almanac.llm.arrays import RaggedArray
from almanac.llm.jaccard import (
    JaccardJoin,
    build_bitmaps,
    drop_near_duplicates,
    shingle_sets,
)
from tests.comparison import find_first_difference, run_reference_query
from tests.llm.samples import DOCS_SCHEMA, replace_words, generate_text, words
from tests.samples import collect_sorted

BASE_TEXT = generate_text(0, 100)
SLIDING_WINDOW_TEXTS = [
    " ".join(words(1, 400)[start : start + 94]) for start in range(0, 300, 10)
]
TEXTS = [
    *(
        None,
        "",
        " \t\n",
        "",
        "One",
        "one",
        "É a",
        "é a",
        "a\xa0b",
        "a b",
        "A\x0bb",
        "x " * 9,
        "x " * 5,
        "x " * 4,
    ),
    *[BASE_TEXT] * 5,
    *(replace_words(BASE_TEXT, seed, seed % 5) for seed in range(60)),
    *SLIDING_WINDOW_TEXTS,
    *(BASE_TEXT[:200] + generate_text(seed, seed % 9) for seed in range(30)),
    *(
        replace_words(generate_text(2, 40_000), seed, 300 * seed)
        for seed in range(1, 5)
    ),
]


def shingles(text):
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[start : start + 5])
        for start in range(max(len(tokens) - 4, bool(tokens)))
    }


def test_links_components_and_pairs_match_brute_force(frame, monkeypatch):
    monkeypatch.setattr(corpus_counts, "FAN_OUT", 4)
    sets = [shingles(text) for text in TEXTS]
    links = {
        (a, b): overlap
        for (a, left), (b, right) in itertools.permutations(enumerate(sets), 2)
        if (overlap := len(left & right))
        and Fraction(overlap, len(left) + len(right) - overlap) >= Fraction(4, 5)
    }
    component_ids = list(range(len(sets)))
    for _, (a, b) in itertools.product(SLIDING_WINDOW_TEXTS, links):
        component_ids[a] = min(component_ids[a], component_ids[b])
    expected = [
        (n, len(shingle_set), component_ids[n], sum(a == n for a, _ in links))
        for n, shingle_set in enumerate(sets)
    ]
    # Adjacent windows have a Jaccard similarity of exactly 0.8, so they form one connected component.
    assert len({component_ids[TEXTS.index(text)] for text in SLIDING_WINDOW_TEXTS}) == 1

    join = JaccardJoin(
        frame(f"{DOCS_SCHEMA}, block string, n_shingles string", enumerate(TEXTS)),
        band_sets=2,
    )
    assert collect_sorted(join.link_counts()) == expected
    assert collect_sorted(join.classes()) == [row[:3] for row in expected]
    representative_ids = [
        sets.index(shingle_set) if shingle_set else n
        for n, shingle_set in enumerate(sets)
    ]
    assert collect_sorted(join.membership(), "doc_id", "representative_id") == list(
        enumerate(representative_ids)
    )
    assert collect_sorted(
        join.pairs(),
        "least(left_id, right_id)",
        "greatest(left_id, right_id)",
        "overlap",
    ) == [
        (a, b, overlap)
        for (a, b), overlap in links.items()
        if representative_ids[a] == a < b == representative_ids[b]
    ]


def test_near_duplicates_skip_tiling_and_shared_paragraphs_need_few_tile_assignments(
    frame, monkeypatch
):
    assignments = []
    original = JaccardJoin._possible_seats
    monkeypatch.setattr(
        JaccardJoin,
        "_possible_seats",
        lambda *args: assignments.append(original(*args)) or assignments[0],
    )
    chained_texts = [
        " ".join(generate_text(1000 + n + part, 30) for part in range(6))
        for n in range(300)
    ]
    texts = [
        replace_words(generate_text(0, 200), seed, 1) for seed in range(400)
    ] + chained_texts
    actual = collect_sorted(
        JaccardJoin(frame(DOCS_SCHEMA, enumerate(texts)), band_sets=2).link_counts(),
        "component_id",
        "n_links",
    )
    assert actual == [(0, 399)] * 400 + [(n, 0) for n in range(400, 700)]
    # Of the 150 bands, a chained text can only be compared with its own and those of the ten texts it overlaps.
    assert assignments[0].count() <= 11 * len(chained_texts)


def test_receivers_per_block_do_not_exceed_fan_out(frame, monkeypatch):
    requests, original = [], corpus_counts._answers
    monkeypatch.setattr(corpus_counts, "FAN_OUT", 3)
    monkeypatch.setattr(
        corpus_counts,
        "_answers",
        lambda *args: requests.append(args[0]) or original(*args),
    )
    keys = np.random.default_rng(0).integers(0, 2**64, 5000, np.uint64)
    docs_df = frame(DOCS_SCHEMA, [(1, "a")])
    corpus_counts.apply_with_corpus_counts(
        docs_df, lambda block: keys, lambda block, get_counts: block, DOCS_SCHEMA
    )
    assert len(requests) > 1 and requests[0].count() <= 3


def test_bitmap_distance_lower_bounds_symmetric_difference_and_prunes_unrelated_sets():
    texts = [
        BASE_TEXT,
        *(replace_words(BASE_TEXT, seed, seed) for seed in range(20)),
        generate_text(5, 100),
    ]
    bitmaps = build_bitmaps(shingle_sets(RaggedArray.of_bytes(pa.array(texts)), 5))
    hamming_distances = np.bitwise_count(bitmaps ^ bitmaps[0]).sum(axis=1)
    assert (
        all(
            hamming_distances
            <= [len(shingles(text) ^ shingles(BASE_TEXT)) for text in texts]
        )
        and hamming_distances[-1] > 96
    )


def test_keeps_one_row_per_component_with_null_and_duplicate_ids(frame):
    rows = [
        (None, BASE_TEXT),
        (7, BASE_TEXT),
        (7, BASE_TEXT),
        (5, replace_words(BASE_TEXT, 1, 1)),
        (5, generate_text(1)),
    ]
    rows += [(None, generate_text(2)), (8, None), (9, "")]
    deduplicated_df = drop_near_duplicates(
        frame(f"{DOCS_SCHEMA}, row string, component_id string", rows)
    )
    assert deduplicated_df.columns == ["doc_id", "text", "row", "component_id"]
    assert collect_sorted(deduplicated_df, "doc_id", "text") == collect_sorted(
        frame(DOCS_SCHEMA, rows[3:])
    )


def test_handles_empty_input(frame):
    assert JaccardJoin(frame(DOCS_SCHEMA, [])).link_counts().isEmpty()


def test_query_matches_reference_sql(spark, data_dir):
    actual = queries.near_duplicate_links(spark, data_dir).toArrow()
    assert (
        find_first_difference(
            actual, run_reference_query(data_dir, duckdb_sql.NEAR_DUPLICATE_LINKS)
        )
        is None
    )
