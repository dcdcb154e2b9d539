import math

import numpy as np
import pyarrow as pa
import pytest

from almanac.llm import duckdb_sql, queries
from almanac.llm import top_k as search
from tests.comparison import find_first_difference, run_reference_query
from tests.samples import INF, NAN, collect_sorted

INTEGER_VECTORS_SCHEMA = (
    "vec_id bigint, embedding array<bigint>, score string, norm string"
)


def brute_force_top_k(query_rows, candidate_rows, k):
    results = []
    for query_id, query in query_rows:
        scored = sorted(
            (-sum(map(math.prod, zip(query, vector))), id_)
            for id_, vector in candidate_rows
            if id_ != query_id
        )
        results += [
            (query_id, rank, id_, -score)
            for rank, (score, id_) in enumerate(scored[:k], start=1)
        ]
    return sorted(results)


def test_matches_brute_force_across_shards_with_ties_and_edge_case_vectors(
    frame, monkeypatch
):
    monkeypatch.setattr(search, "ROUTING_LENGTHS", 2)
    rng = np.random.default_rng(1)
    vectors = (
        (rng.normal(size=(5000, 4)) * rng.lognormal(1, 1, (5000, 1)))
        .astype(int)
        .tolist()
    )
    candidate_rows = list(
        enumerate(
            [[0, 0, 0, 0], [], [2], [10**9 + 1] * 4, *[[90, 1, 1, 1]] * 1500, *vectors]
        )
    )
    query_rows = candidate_rows[:6] + candidate_rows[1500::60]
    candidate_rows += candidate_rows[3:5]
    invalid_rows = [(None, [9, 9, 9, 9]), (-1, None), (-2, [9, None, 9, 9])]
    result_df = search.top_k(
        frame(INTEGER_VECTORS_SCHEMA, query_rows + invalid_rows),
        frame(INTEGER_VECTORS_SCHEMA, candidate_rows + invalid_rows),
        5,
        tile_numbers=9000,
    )
    assert collect_sorted(result_df) == brute_force_top_k(query_rows, candidate_rows, 5)


def test_handles_negative_scores_and_fewer_than_k_candidates(frame):
    rows = [(1, [1.5, 0.0]), (2, [-2.0, 1.0]), (3, [-0.25, 0.0]), (4, [-0.25, 0.0])]
    vectors_df = frame(
        "vec_id int, embedding array<float>", [*rows, (5, [NAN, 1.0]), (6, [INF, 1.0])]
    )
    assert collect_sorted(
        search.top_k(vectors_df, vectors_df, 4, tile_numbers=2)
    ) == brute_force_top_k(rows, rows, 4)


def test_handles_empty_input(frame):
    assert search.top_k(
        frame(INTEGER_VECTORS_SCHEMA, [(1, [1])]), frame(INTEGER_VECTORS_SCHEMA, []), 3
    ).isEmpty()
    assert search.top_k(
        frame(INTEGER_VECTORS_SCHEMA, []), frame(INTEGER_VECTORS_SCHEMA, [(1, [1])]), 3
    ).isEmpty()


@pytest.mark.parametrize(
    ("query", "floor", "verified"),
    [([10, 1.0], 80.0, [[1], []]), ([5, 5.0], 40.0, [[], [0, 1]])],
)
def test_prunes_by_coordinates_at_high_cosine_threshold_and_by_norm_at_low(
    query, floor, verified
):
    query_vectors = np.array([query])
    bucket = np.array([[0.0, 10.0], [9.0, 0.0], [1.0, 1.0]])
    candidates = search.prune_bucket(
        query_vectors,
        np.hypot(*query_vectors.T),
        np.array([floor]),
        bucket,
        np.hypot(*bucket.T),
    )
    assert [columns.tolist() for _, columns in candidates] == verified


def test_pruning_skips_most_products_for_vectors_with_dominant_coordinate(monkeypatch):
    rng = np.random.default_rng(3)
    computed_products = []
    vectors = (
        rng.integers(-4, 5, (6000, 32))
        + 60 * np.eye(32, dtype=int)[rng.integers(0, 32, 6000)]
    )
    for name in ("inner_products", "paired_products"):
        original = getattr(search, name)
        monkeypatch.setattr(
            search,
            name,
            lambda *args, original=original: computed_products.append(original(*args))
            or computed_products[-1],
        )
    shard = pa.table(
        {
            "vec_id": range(6000),
            "embedding": list(vectors),
            "norm": np.linalg.norm(vectors, axis=1),
        }
    )
    actual = search._search_shard(
        shard[:200].append_column("floor", [[-INF] * 200]), shard, 5
    )

    scores = vectors[:200] @ vectors.T
    np.fill_diagonal(scores, -(2**31))
    assert (
        actual["vec_id"].to_pylist()
        == np.argsort(-scores, kind="stable")[:, :5].ravel().tolist()
    )
    assert sum(products.size for products in computed_products) < 0.25 * scores.size


@pytest.mark.parametrize("largest", [2**6, 2**24, 2**26, 2**29])
def test_integer_inner_products_are_exact_beyond_double_precision(largest):
    vectors = np.random.default_rng(2).integers(-largest, largest, (40, 8))
    assert (
        search.inner_products(vectors, vectors).tolist()
        == (vectors.astype(object) @ vectors.T).tolist()
    )


def test_paired_and_matrix_products_are_identical_for_doubles():
    vectors = np.random.default_rng(4).normal(size=(30, 67))
    rows, columns = np.indices((30, 30)).reshape(2, -1)
    paired = search.paired_products(vectors, rows, vectors, columns)
    assert paired.tolist() == search.inner_products(vectors, vectors).ravel().tolist()


def test_query_matches_reference_sql(spark, data_dir):
    actual = queries.highest_inner_products(spark, data_dir).toArrow()
    assert (
        find_first_difference(
            actual, run_reference_query(data_dir, duckdb_sql.HIGHEST_INNER_PRODUCTS)
        )
        is None
    )
