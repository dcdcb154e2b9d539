import math
import random

import numpy as np
import pytest

from almanac.operators import cell_cover, nearest
from almanac.operators.nearest import NearestJoin
from almanac.session import session_settings
from tests.brute_force import squared_distance, is_located
from tests.samples import INF, NAN, collect_sorted

POINTS_SCHEMA = "id int, zone int, latitude double, longitude double"
EDGE_CASE_POSITIONS = [
    (0.0, 0.0),
    (-0.0, 0.0),
    (101.0, 14.0),
    (None, 100.0),
    (NAN, 100.0),
    (14.0, INF),
    (-1e6, 1e6),
    (1e200, 0.0),
]


def generate_points(seed, count):
    """Generate points on a coarse grid (to produce exact distance ties), plus a dense cluster and edge cases."""
    rng = random.Random(seed)
    grid_points = [
        (rng.randrange(40, 160) / 8, rng.randrange(776, 840) / 8) for _ in range(count)
    ]
    clustered_points = [
        (13.75 + rng.random() * 1e-7, 100.5 + rng.random() * 1e-7)
        for _ in range(count // 2)
    ]
    points = grid_points + clustered_points + EDGE_CASE_POSITIONS
    rng.shuffle(points)
    return [
        (point_id, rng.choice([0, 0, 0, 1, 2]), *point)
        for point_id, point in enumerate(points)
    ]


def brute_force_nearest(queries, candidates, same_zone=False):
    results = []
    for query_id, zone, *position in queries:
        valid_candidates = [
            row
            for row in candidates
            if is_located(*row[2:]) and (row[1] == zone or not same_zone)
        ]
        distance_id_pairs = [
            (squared_distance(position, row[2:]), row[0])
            for row in valid_candidates
            if is_located(*position)
        ]
        results.append((query_id, *min(distance_id_pairs, default=(None, None))))
    return results


def collect_nearest_join(frame, queries, candidates, group_columns=()):
    join = NearestJoin(
        frame(POINTS_SCHEMA, candidates).withColumnRenamed("id", "found"),
        ["found"],
        group_columns,
    )
    return collect_sorted(
        join.attach_to(frame(POINTS_SCHEMA, queries), "found", "distance2"),
        "id",
        "distance2",
        "found",
    )


@pytest.mark.parametrize("count", [0, 1, 16, 17, 5000])
def test_nearest_join_matches_brute_force(frame, count):
    queries = generate_points(1, 120)
    candidates = [row for row in generate_points(2, count) if row[2] != 0][:count]
    assert collect_nearest_join(frame, queries, candidates) == brute_force_nearest(
        queries, candidates
    )


@pytest.mark.parametrize("k", [1, 2, 6, 400])
def test_nearest_pairs_finds_k_nearest_with_small_batch_size(monkeypatch, k):
    monkeypatch.setattr(cell_cover, "PAIRS_PER_STEP", 500)
    queries, candidates = (
        [row[2:] for row in generate_points(seed, 200) if is_located(*row[2:])]
        for seed in (5, 6)
    )
    indices, distances = cell_cover.nearest_pairs(
        np.array(queries).T, np.array(candidates).T, k
    )
    expected = [
        sorted(
            (squared_distance(query, candidate), n)
            for n, candidate in enumerate(candidates)
        )[:k]
        for query in queries
    ]
    assert [list(zip(*row)) for row in zip(distances, indices)] == expected


def test_oversized_cells_are_split_until_within_row_limit(frame, monkeypatch):
    cover_dfs, original_cover = [], NearestJoin._cover
    monkeypatch.setattr(nearest, "CELL_ROWS", 700)
    monkeypatch.setattr(
        NearestJoin,
        "_cover",
        lambda *args: cover_dfs.append(original_cover(*args)) or cover_dfs[0],
    )
    queries = generate_points(7, 200)
    candidates = generate_points(8, 900) + [(-n, 0, 14.0, 100.0) for n in range(1, 800)]
    result_df = NearestJoin(frame(POINTS_SCHEMA, candidates), ["id"]).with_neighbours(
        frame(POINTS_SCHEMA, queries), 3, "id"
    )
    valid_candidates = [row for row in candidates if is_located(*row[2:])]
    for (_, _, *position), (_, neighbour_ids) in zip(
        queries, collect_sorted(result_df, "id", "neighbours.id"), strict=True
    ):
        ranked = sorted(
            (squared_distance(position, row[2:]), row[0])
            for row in valid_candidates
            if is_located(*position)
        )
        assert neighbour_ids == (
            [candidate_id for _, candidate_id in ranked[:3]] or None
        )
    assert (
        max(size for _, size in cover_dfs[0].groupBy("_cell").count().collect()) <= 700
    )


@pytest.mark.parametrize("k", [1, 3])
def test_dense_candidates_have_bounded_replication_across_cells(frame, monkeypatch, k):
    cover_dfs, original_cover = [], NearestJoin._cover
    monkeypatch.setattr(nearest, "CELL_ROWS", 15_000)
    monkeypatch.setattr(
        NearestJoin,
        "_cover",
        lambda *args: cover_dfs.append(original_cover(*args)) or cover_dfs[0],
    )
    # Queries and candidates share one grid to produce many distance ties, including across cell boundaries.
    queries, candidates = (
        np.random.default_rng(count).integers(0, 400, (count, 2)) / 8
        for count in (1500, 20_000)
    )
    queries_df, candidates_df = (
        frame(
            POINTS_SCHEMA, [(n, 0, *point) for n, point in enumerate(points.tolist())]
        )
        for points in (queries, candidates)
    )
    actual = collect_sorted(
        NearestJoin(candidates_df, ["id"]).with_neighbours(queries_df, k, "id"),
        "id",
        "neighbours.id",
    )
    expected_ids = (
        np.argsort(np.square(candidates - query).sum(axis=1), kind="stable")[
            :k
        ].tolist()
        for query in queries
    )
    assert actual == list(enumerate(expected_ids))
    assert cover_dfs[0].where("NOT _asks").count() < 1.7 * len(candidates)


def test_split_does_not_sort_all_candidates_for_each_subcell(frame, monkeypatch):
    sort_input_dfs = []
    original_ranked = nearest._ranked
    monkeypatch.setattr(nearest, "CELL_ROWS", 4000)
    monkeypatch.setattr(
        nearest,
        "_ranked",
        lambda df, *args: sort_input_dfs.append(df) or original_ranked(df, *args),
    )
    points_df = frame(
        POINTS_SCHEMA,
        [
            (n, 0, *point)
            for n, point in enumerate(
                np.random.default_rng(1).random((2500, 2)).tolist()
            )
        ],
    )
    NearestJoin(points_df, ["id"]).with_neighbours(points_df, 3, "id")
    _, pairs_df = sort_input_dfs
    assert pairs_df.count() < 6 * 2500


def test_grouped_join_matches_brute_force_with_auto_broadcast_disabled(
    spark, frame, monkeypatch
):
    monkeypatch.setattr(nearest, "CELL_ROWS", 500)
    queries = generate_points(3, 120)
    candidates = [row for row in generate_points(4, 500) if row[1] != 2]
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert collect_nearest_join(
            frame, queries, candidates, ["zone"]
        ) == brute_force_nearest(queries, candidates, same_zone=True)


@pytest.mark.parametrize("k", [1, 3])
def test_outliers_do_not_cause_extra_splits_or_excessive_replication(
    frame, monkeypatch, k
):
    split_dfs, original_split = [], NearestJoin._split
    monkeypatch.setattr(nearest, "CELL_ROWS", 4000)
    monkeypatch.setattr(
        NearestJoin,
        "_split",
        lambda *args: split_dfs.append(original_split(*args)) or split_dfs[-1],
    )
    inliers, candidates = (
        np.random.default_rng(count).integers(0, 400, (count, 2)) / 8
        for count in (1500, 20_000)
    )
    queries = np.vstack(
        [inliers, [(25 + 300 * math.sin(n), 25 + 300 * math.cos(n)) for n in range(20)]]
    )
    queries_df, candidates_df = (
        frame(
            POINTS_SCHEMA, [(n, 0, *point) for n, point in enumerate(points.tolist())]
        )
        for points in (queries, candidates)
    )
    actual = collect_sorted(
        NearestJoin(candidates_df, ["id"]).with_neighbours(queries_df, k, "id"),
        "id",
        "neighbours.id",
    )
    expected_ids = (
        np.argsort(np.square(candidates - query).sum(axis=1), kind="stable")[
            :k
        ].tolist()
        for query in queries
    )
    assert actual == list(enumerate(expected_ids))
    assert len(split_dfs) == 1 and split_dfs[0].where("NOT _asks").count() < 3 * len(
        candidates
    )


def test_oversized_groups_handle_null_keys_duplicates_and_unmatched_keys(
    frame, monkeypatch
):
    monkeypatch.setattr(nearest, "CELL_ROWS", 200)

    def with_zone(zone, rows):
        return [(point_id, zone, *position) for point_id, _, *position in rows]

    out_of_bounds_queries = [(n, 3, -1.0 - n % 9, 90.0 + n // 9) for n in range(80)]
    queries = [
        *with_zone(None, generate_points(1, 60)),
        *with_zone(1, generate_points(2, 200)),
        *with_zone(4, generate_points(3, 10)),
        *out_of_bounds_queries,
    ]
    queries = [(n, *row[1:]) for n, row in enumerate(queries) for _ in range(2)]
    candidates = [
        row for zone in (None, 2, 4) for row in with_zone(zone, generate_points(4, 200))
    ] * 2
    candidates += [(n, 3, n % 20 / 2, 90.5 + n // 20) for n in range(200)]
    assert collect_nearest_join(
        frame, queries, candidates, ["zone"]
    ) == brute_force_nearest(queries, candidates, same_zone=True)


def test_matches_brute_force_when_no_bounding_box_can_be_pruned(frame):
    ring_candidates = [
        (n, 0, math.sin(n / 500), math.cos(n / 500)) for n in range(3140)
    ]
    centre_queries = [(n, 0, 1e-9 * math.sin(n), 1e-9 * math.cos(n)) for n in range(30)]
    assert collect_nearest_join(
        frame, centre_queries, ring_candidates
    ) == brute_force_nearest(centre_queries, ring_candidates)


def test_returns_nulls_when_no_query_has_coordinates(frame):
    assert collect_nearest_join(frame, [(1, 0, None, None)], [(1, 0, 1.0, 1.0)]) == [
        (1, None, None)
    ]
