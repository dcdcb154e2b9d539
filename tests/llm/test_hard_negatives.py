import numpy as np
import pytest

from almanac.llm import duckdb_sql, queries, r_tree
from almanac.llm.hard_negatives import mine_hard_negatives
from almanac.llm.r_tree import HIGHEST, RTree, TopKWindows, packing_order
from tests.comparison import find_first_difference, run_reference_query

VECTORS_SCHEMA = "vec_id bigint, label int, embedding array<bigint>"


def brute_force_hard_negatives(anchors, rows):
    def filter_valid(records):
        return [row for row in records if None not in row and None not in row[2]]

    triples = []
    for anchor_id, anchor_label, query in filter_valid(anchors):
        scored = sorted(
            (-sum(x * y for x, y in zip(query, v)), vec_id, label)
            for vec_id, label, v in filter_valid(rows)
            if vec_id != anchor_id
        )
        for pos_score, pos_id in [
            (-s, vec_id) for s, vec_id, label in scored if label == anchor_label
        ][:5]:
            negatives = [
                (vec_id, -s)
                for s, vec_id, label in scored
                if label != anchor_label
                and 30 * pos_score <= -100 * s <= 90 * pos_score
            ][:10]
            triples += [
                (anchor_id, pos_id, rank, neg_id, pos_score, neg_score)
                for rank, (neg_id, neg_score) in enumerate(negatives, start=1)
            ]
    return sorted(triples)


def collect_hard_negatives(frame, anchors, rows, schema=VECTORS_SCHEMA, **options):
    return sorted(
        map(
            tuple,
            mine_hard_negatives(
                frame(schema, anchors), frame(schema, rows), **options
            ).collect(),
        )
    )


def build_rtree(seed, num_points, num_dims, max_abs_value):
    rng = np.random.default_rng(seed)
    ids = rng.permutation(num_points)
    labels = rng.integers(0, 3, num_points)
    points = rng.integers(-max_abs_value, max_abs_value + 1, (num_points, num_dims))
    order = packing_order(labels, points, leaf=8)
    assert sorted(order) == list(range(num_points))
    return RTree(ids[order], labels[order], points[order], leaf=8), ids, labels, points


def make_windows(anchors, score_ranges, k):
    return TopKWindows(
        *np.tile(np.array(score_ranges).T[:, None], (len(anchors), 1)), k
    )


@pytest.mark.parametrize("same_label", [False, True])
@pytest.mark.parametrize(
    ("count", "width", "reach"),
    [(1, 1, 3), (700, 2, 2), (3000, 3, 50), (500, 40, 9), (300, 3, 2**30)],
)
def test_rtree_search_matches_full_scan(monkeypatch, count, width, reach, same_label):
    monkeypatch.setattr(r_tree, "BUNCH_QUERIES", 7)
    tree, ids, labels, points = build_rtree(count, count, width, reach)
    score_ranges = [(-HIGHEST, HIGHEST), (0, 0), (-reach, 3 * reach), (5, 4)]
    expected = []
    windows = make_windows(points[:15], score_ranges, 6)
    tree.search(points[:15], ids[:15], labels[:15], same_label, windows)
    for query_idx, query in enumerate(points[:15]):
        is_candidate = ((labels == labels[query_idx]) == same_label) & (
            ids != ids[query_idx]
        )
        ranked = sorted(zip(-(points @ query)[is_candidate], ids[is_candidate]))
        for window_idx, (low, high) in enumerate(score_ranges):
            expected += [
                (query_idx, window_idx, vec_id, -negated_score)
                for negated_score, vec_id in ranked
                if low <= -negated_score <= high
            ][:6]
    assert list(zip(*windows.found())) == expected


@pytest.mark.parametrize("count", [1, 200])
@pytest.mark.parametrize("window", [(-HIGHEST, HIGHEST), (300_000, 900_000)])
def test_search_prunes_boxes_above_window_or_below_kth_score(window, count):
    tree, *_ = build_rtree(0, 40_000, 2, 1000)
    rotated = (700 - 600j) * np.exp(2j * np.pi * np.arange(count) / count)
    anchors = np.column_stack((rotated.real, rotated.imag)).astype(np.int64)
    leaves_visited = tree.search(
        anchors,
        np.full(count, -1),
        np.zeros(count, int),
        False,
        make_windows(anchors, [window], 10),
    )
    assert 0 < leaves_visited / count < 0.03 * 40_000 / 8


def test_training_triples_match_duckdb_reference(spark, data_dir):
    actual = queries.training_triples(
        queries.read_table(spark, data_dir, "embeddings")
    ).toArrow()
    assert (
        len(actual)
        and find_first_difference(
            actual, run_reference_query(data_dir, duckdb_sql.TRAINING_TRIPLES)
        )
        is None
    )


def test_handles_edge_cases_ties_and_skew_across_partitions(frame):
    rng = np.random.default_rng(1)
    rows = [
        (
            n,
            n % 4 if n % 2 else 0,
            rng.integers(-4, 5, 3).tolist() if n % 3 else [2, 2, 1],
        )
        for n in range(600)
    ]
    edge_cases = [
        (600, None, [1]),
        (601, 1, None),
        (602, 1, [1, None]),
        (None, 1, [9]),
        (603, 1, []),
        (604, 3, [300]),
    ]
    edge_cases += [(605, 7, [1, 1, 1, 5]), (606, 8, [3, 0, 0]), (607, 8, [-3, 0, 0])]
    anchors = rows[::4] + edge_cases
    rows = rows + edge_cases + rows[:20]
    actual = collect_hard_negatives(
        frame,
        anchors + anchors[:3],
        rows,
        f"{VECTORS_SCHEMA}, slab string, score int",
        slab_numbers=600,
    )
    assert actual == brute_force_hard_negatives(anchors, rows)


def test_drops_rows_with_non_finite_components(frame):
    rows = [
        (0, 0, [1.0]),
        (1, 0, [1.0]),
        (2, 1, [0.5]),
        (3, 0, [float("inf")]),
        (4, 1, [0.5, float("nan")]),
    ]
    triples_df = queries.training_triples(
        frame("vec_id bigint, label int, embedding array<float>", rows)
    )
    assert list(map(tuple, triples_df.collect())) == [
        (0, 1, 1, 2, 256 * 256, 256 * 128)
    ]


def test_empty_input_returns_no_rows_and_overflow_raises(frame):
    assert (
        collect_hard_negatives(frame, [(0, 0, [1])], [])
        == collect_hard_negatives(frame, [], [(0, 0, [1])])
        == []
    )
    with pytest.raises(ValueError, match="fit a long"):
        collect_hard_negatives(frame, [(0, 0, [2**40])], [(1, 0, [2**40])])
