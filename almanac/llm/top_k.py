"""Exact top-k maximum inner product search over vectors bucketed by norm (Teflioudi et al., 2015).

Candidates are sorted by norm and partitioned into *slabs*, one per task, which are subdivided into *buckets*.
A query's current k-th best score (its *floor*) and a bucket's maximum norm give the minimum cosine similarity that
a better candidate in that bucket must have. If this threshold exceeds 1, the bucket and all later ones are skipped.
A high threshold prunes by the query's largest coordinates and a low one by norm alone; inner products are computed
for the remaining pairs. The slab with the largest norms is searched first, and each query is then routed only to
the slabs that could still improve its results.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from almanac.llm.arrays import RaggedArray, concat_ranges, find_runs
from almanac.llm.tasks import partition_count
from almanac.operators.frames import repartition_across_cores
from almanac.operators.numbering import with_row_numbers
from almanac.scratch import materialize

# Number of vector components per candidate slab and per query block.
VALUES_PER_TILE = 2**20
VECTORS_PER_BUCKET = 1024
QUERIES_PER_BATCH = 1024
VALUES_PER_PAIR_BATCH = 2**16
# Queries are routed using the maximum norms of at most this many evenly spaced slabs.
ROUTING_LENGTHS = 4096
# Relative tolerance that widens the bounds so that floating-point rounding never prunes a valid result.
TOLERANCE = 1e-6


def quantize(vector: Column | str, scale: int) -> Column:
    """Map each component to ``floor(scale * x)`` as a long. Null and non-finite components become null."""
    return F.transform(
        vector, lambda x: F.when(_is_finite(x), F.floor(x.cast("double") * scale))
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    tile_numbers: int = VALUES_PER_TILE,
) -> DataFrame:
    """Return ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score`` for each query's ``k`` highest inner products.

    Both inputs need an integer ``vec_id`` and an ``embedding``; other columns are ignored. A query never matches
    its own id, and ties go to the lower id. Scores are exact longs for integer vectors and doubles otherwise.
    Rows with a null id, a null vector, or a null or non-finite component are skipped. Shorter vectors are
    zero-padded. Duplicate candidates are not deduplicated, and queries with the same id share one ranking.
    If either input is empty, no rows are returned. ``tile_numbers`` affects performance only.
    """
    if k < 1:
        raise ValueError("k must be positive")
    element_types = (
        df.schema["embedding"].dataType.elementType for df in (queries, candidates)
    )
    score_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    queries = materialize(_filter_valid_vectors(queries, score_type))
    candidates = _filter_valid_vectors(candidates, score_type).withColumn(
        "descending", -F.col("norm")
    )
    candidates = with_row_numbers(
        candidates, ["descending", "vec_id"], "place", start=0
    )

    stats = (
        F.count("*"),
        F.coalesce(F.max(F.size("embedding")), F.lit(0)),
        F.coalesce(F.max("norm"), F.lit(0.0)),
    )
    num_queries, query_dim, max_query_norm = queries.agg(*stats).first()
    num_candidates, candidate_dim, max_candidate_norm = candidates.agg(*stats).first()
    if score_type == "long" and max_query_norm * max_candidate_norm >= 2**63:
        raise ValueError("The inner products of these vectors may not fit a long")
    vectors_per_tile = max(1, tile_numbers // max(1, candidate_dim, query_dim))
    num_blocks = partition_count(num_queries, vectors_per_tile)
    queries = queries.withColumn(
        "block", F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks))
    )
    candidates = candidates.selectExpr(
        "vec_id", "embedding", "norm", f"place div {vectors_per_tile} AS slab"
    )

    def search_tiles(probes: DataFrame, slabs: DataFrame) -> DataFrame:
        tiles = probes.groupBy("block", "slab").cogroup(slabs.groupBy("block", "slab"))
        schema = f"query_id long, vec_id long, score {score_type}"
        return tiles.applyInArrow(
            lambda block, slab: _search_shard(block, slab, k), schema
        )

    # Repartition before replicating rows to their tiles; otherwise the one task that reads a slab replicates all of it.
    all_blocks = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(num_blocks - 1)))
    first_slab = repartition_across_cores(
        candidates.where("slab = 0"), "vec_id"
    ).withColumn("block", all_blocks)
    initial_probes = queries.selectExpr(
        "*", "bigint(0) AS slab", "double('-inf') AS floor"
    )
    hits = materialize(search_tiles(initial_probes, first_slab))

    stride = partition_count(
        partition_count(num_candidates, vectors_per_tile), ROUTING_LENGTHS
    )
    sampled_slabs = candidates.where(f"slab > 0 AND (slab - 1) % {stride} = 0")
    max_norms = np.sort(
        sampled_slabs.groupBy("slab").agg(F.max("norm")).toArrow()[1].to_numpy()
    )
    if len(max_norms):
        floors = hits.groupBy(F.col("query_id").alias("vec_id")).agg(
            F.when(F.count("*") >= k, F.min("score").cast("double")).alias("floor")
        )
        probes = queries.join(floors, "vec_id", "left").fillna({"floor": float("-inf")})
        last_slab = stride * _make_shard_pruner(max_norms)("norm", "floor")
        probes = materialize(probes.withColumn("reach", last_slab)).where("reach > 0")
        slab_ids = F.explode(F.sequence(F.lit(1).cast("long"), "reach")).alias("slab")
        tile_keys = (
            probes.groupBy("block")
            .agg(F.max("reach").alias("reach"))
            .select("block", slab_ids)
        )
        slabs = candidates.join(
            tile_keys.toDF("visitor", "slab"), "slab"
        ).withColumnRenamed("visitor", "block")
        hits = hits.union(
            search_tiles(
                repartition_across_cores(probes, "vec_id").select("*", slab_ids), slabs
            )
        )

    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _is_finite(number: Column) -> Column:
    return F.abs(number.cast("double")) < float("inf")


def _filter_valid_vectors(vectors: DataFrame, number: str) -> DataFrame:
    norm = F.sqrt(
        F.aggregate("embedding", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )
    typed = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast(f"array<{number}>")
    )
    return typed.where(
        F.isnotnull("vec_id") & F.forall("embedding", _is_finite)
    ).withColumn("norm", norm)


def _make_shard_pruner(sorted_max_norms: np.ndarray) -> Callable[[str, str], Column]:
    @F.arrow_udf("long")
    def count_slabs_to_probe(norms: pa.Array, floors: pa.Array) -> pa.Array:
        min_norms = _min_candidate_norms(floors.to_numpy(), norms.to_numpy())
        return pa.array(
            len(sorted_max_norms) - np.searchsorted(sorted_max_norms, min_norms)
        )

    return count_slabs_to_probe


def _min_candidate_norms(floors: np.ndarray, norms: np.ndarray) -> np.ndarray:
    """Return the minimum norm a candidate needs to score at least ``floors`` against queries with these ``norms``."""
    return np.divide(
        floors * (1 - TOLERANCE),
        norms,
        out=np.zeros(len(norms)),
        where=(floors > 0) & (norms > 0),
    )


def _search_shard(block: pa.Table, slab: pa.Table, k: int) -> pa.Table:
    """Return each query's top ``k`` candidates in the slab, among those that score at least its ``floor``."""
    slab = slab.sort_by([("norm", "descending"), ("vec_id", "ascending")])
    embeddings = [RaggedArray.of_lists(table["embedding"]) for table in (block, slab)]
    dim = max(vectors.lengths.max(initial=1) for vectors in embeddings)
    queries, candidates = (_to_matrix(vectors, dim) for vectors in embeddings)
    query_ids = block["vec_id"].to_numpy()
    vec_ids = slab["vec_id"].to_numpy()
    norms = block["norm"].to_numpy()
    slab_norms = slab["norm"].to_numpy()
    floors = block["floor"].to_numpy().copy()

    results = [(query_ids[:0], vec_ids[:0], queries[:0, 0])]
    for batch_start in range(0, len(queries), QUERIES_PER_BATCH):
        rows = np.arange(
            batch_start, min(batch_start + QUERIES_PER_BATCH, len(queries))
        )
        best = results[0]
        for start in range(0, len(candidates), VECTORS_PER_BUCKET):
            bucket = (
                candidates[start : start + VECTORS_PER_BUCKET],
                slab_norms[start : start + VECTORS_PER_BUCKET],
            )
            rows = rows[
                _min_candidate_norms(floors[rows], norms[rows]) <= slab_norms[start]
            ]
            if not len(rows):
                break
            pairs, (dense_rows, dense_cols) = prune_bucket(
                queries[rows], norms[rows], floors[rows], *bucket
            )
            row, col = rows[pairs[0]], start + pairs[1]
            scores = paired_products(queries, row, candidates, col)
            is_hit = (scores >= floors[row]) & (query_ids[row] != vec_ids[col])
            pair_hits = row[is_hit], vec_ids[col[is_hit]], scores[is_hit]

            dense_rows = rows[dense_rows]
            dense_cols = start + dense_cols[np.argsort(vec_ids[start + dense_cols])]
            scores = inner_products(queries[dense_rows], candidates[dense_cols])
            eligible = (scores >= floors[dense_rows, None]) & (
                query_ids[dense_rows, None] != vec_ids[dense_cols]
            )
            row, col = _top_k_indices(scores, eligible, k)
            best = _merge_top_k(
                [
                    best,
                    pair_hits,
                    (dense_rows[row], vec_ids[dense_cols[col]], scores[row, col]),
                ],
                k,
                floors,
            )
        results.append(best)
    rows, hit_ids, scores = map(np.concatenate, zip(*results))
    return pa.table({"query_id": query_ids[rows], "vec_id": hit_ids, "score": scores})


def prune_bucket(
    queries: np.ndarray,
    norms: np.ndarray,
    floors: np.ndarray,
    bucket: np.ndarray,
    lengths: np.ndarray,
) -> tuple[tuple[np.ndarray, ...], tuple[np.ndarray, ...]]:
    """Return the query and bucket row indices whose inner products may reach the queries' ``floors``.

    ``lengths`` holds the bucket's norms and must be in descending order. The first result lists the individual pairs
    left by coordinate pruning; the second gives the rows and columns of the dense submatrix left by norm pruning.
    """
    min_norms = _min_candidate_norms(floors, norms)
    top_dims = np.argsort(-np.abs(queries), axis=1)[:, : max(1, queries.shape[1] // 8)]
    top_values = np.take_along_axis(queries, top_dims, axis=1).astype(float)
    residual_norms = np.sqrt(
        np.maximum(norms**2 - np.square(top_values).sum(axis=1), 0)
    )

    # Coordinate pruning is effective only if the query's other coordinates can't meet the cosine threshold alone.
    use_coordinates = min_norms * norms > residual_norms * lengths[0]
    rows = np.flatnonzero(use_coordinates)
    transposed = np.ascontiguousarray(bucket.T, float)
    products, squares = np.zeros((2, len(rows), len(bucket)))
    for dims, query_values in zip(top_dims[rows].T, top_values[rows].T):
        values = transposed[dims]
        products += query_values[:, None] * values
        squares += values * values
    upper_bounds = products + residual_norms[rows, None] * np.sqrt(
        np.maximum(lengths**2 - squares, 0)
    )
    may_qualify = (
        upper_bounds + TOLERANCE * norms[rows, None] * lengths >= floors[rows, None]
    )
    (row, col), dense_rows = np.nonzero(may_qualify), np.flatnonzero(~use_coordinates)
    return (rows[row], col), (
        dense_rows,
        np.flatnonzero(lengths >= min_norms[dense_rows].min(initial=np.inf)),
    )


def paired_products(
    queries: np.ndarray, rows: np.ndarray, candidates: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute the inner product of ``queries[rows[i]]`` and ``candidates[columns[i]]``, in size-limited batches."""
    num_batches = partition_count(len(rows) * queries.shape[1], VALUES_PER_PAIR_BATCH)
    batches = zip(
        np.array_split(rows, num_batches), np.array_split(columns, num_batches)
    )
    return np.concatenate(
        [np.einsum("nd,nd->n", queries[row], candidates[col]) for row, col in batches]
    )


def inner_products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Compute all pairwise inner products, such that equal vectors get identical scores regardless of position.

    Integer inputs use BLAS when their sums are exactly representable as doubles, since summation order then
    doesn't matter. All other inputs are summed in a fixed order.
    """
    left = queries.astype(float)
    right = candidates.astype(float)
    if (
        queries.dtype.kind == "i"
        and np.abs(left).sum(axis=1).max(initial=0) * np.abs(right).max(initial=0)
        < 2**52
    ):
        return (left @ right.T).astype(np.int64)
    return np.einsum("qd,cd->qc", queries, candidates)


def _top_k_indices(
    scores: np.ndarray, eligible: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each row's ``k`` highest eligible scores, without sorting. Ties go to the lower column."""
    if len(rows_over_k := np.flatnonzero(np.count_nonzero(eligible, axis=1) > k)):
        row_scores = scores[rows_over_k]
        mask = eligible[rows_over_k]
        kth = np.partition(
            np.where(mask, row_scores, row_scores[mask].min()), -k, axis=1
        )[:, -k, None]
        above = mask & (row_scores > kth)
        tied = mask & (row_scores == kth)
        remaining = k - np.count_nonzero(above, axis=1, keepdims=True)
        eligible = eligible.copy()
        eligible[rows_over_k] = above | (
            tied & (tied.cumsum(axis=1, dtype=np.int32) <= remaining)
        )
    return np.unravel_index(np.flatnonzero(eligible), eligible.shape)


def _merge_top_k(partial_results: list[tuple], k: int, floors: np.ndarray) -> tuple:
    """Merge ``(rows, ids, scores)`` into the top ``k`` per query, raising ``floors`` in place for those with ``k``."""
    rows, ids, scores = map(np.concatenate, zip(*partial_results))
    order = np.lexsort((ids, -scores, rows))
    starts, counts = find_runs(rows[order])
    kth = order[starts[counts >= k] + k - 1]
    floors[rows[kth]] = scores[kth]
    top_indices = order[concat_ranges(starts, np.minimum(counts, k))]
    return rows[top_indices], ids[top_indices], scores[top_indices]


def _to_matrix(vectors: RaggedArray, dim: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), dim), vectors.values.dtype)
    matrix[np.arange(dim) < vectors.lengths[:, None]] = vectors.values
    return matrix
