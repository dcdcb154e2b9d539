"""Hard negative mining for contrastive training: find rows of other labels that score just below an anchor's positives.

Spark performs the first slicing step of Sort-Tile-Recursive packing: it sorts the vectors by label and first
coordinate and splits them into shards (the ``slab`` column) of bounded size, even within large labels and groups of
identical vectors. Each shard is bulk-loaded into an R-tree once. Blocks of anchors then search the trees twice:
first for their positives, then for the negatives within each positive's score window.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from almanac.llm.arrays import RaggedArray
from almanac.llm.r_tree import HIGHEST, LOWEST, RTree, TopKWindows, packing_order
from almanac.llm.tasks import partition_count
from almanac.operators.frames import repartition_across_cores
from almanac.operators.lookup import skew_safe_join
from almanac.operators.numbering import with_row_numbers
from almanac.scratch import materialize

VALUES_PER_SHARD = 2**20
# Every tree is replicated to every anchor block, so blocks are as large as possible while keeping all cores busy.
ANCHORS_PER_BLOCK = 4096

TREES_SCHEMA = "slab long, ids array<long>, labels array<long>, points binary"
RESULT_COLUMNS = ("anchor_id", "window", "vec_id", "score")


def mine_hard_negatives(
    anchors: DataFrame,
    vectors: DataFrame,
    num_positives: int = 5,
    num_negatives: int = 10,
    window_percent: tuple[int, int] = (30, 90),
    slab_numbers: int = VALUES_PER_SHARD,
) -> DataFrame:
    """Mine (anchor, positive, hard negative) training triplets.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (1-based), ``negative_id``, ``positive_score`` and
    ``negative_score``.

    Both inputs need integer ``vec_id``, ``label`` and ``embedding`` columns; other columns are ignored. Rows are
    ranked by exact inner product with the anchor, with ties broken by lower id. Positives are the top rows with the
    anchor's label. Each is paired with the top rows of other labels that score within ``window_percent`` of its own
    score, inclusive. A positive with no such rows (e.g. one scoring below 0) produces no output, nor does empty input.

    Rows with a null id, label, vector or component are dropped. Shorter vectors are zero-padded. An anchor never
    matches its own id, and anchors are deduplicated by id, keeping the smallest (label, vector). Duplicate rows in
    ``vectors`` are ranked separately. Raises ``ValueError`` if a score could overflow a long.
    """
    if (
        min(num_positives, num_negatives) < 1
        or not 0 <= window_percent[0] <= window_percent[1] <= 100
    ):
        raise ValueError(
            "Ask for at least one positive and negative, in a window between 0 and 100 percent"
        )
    unique_anchors = (
        _filter_valid_vectors(anchors)
        .groupBy("vec_id")
        .agg(F.min(F.struct("label", "embedding")).alias("row"))
    )
    index = ShardedRTreeIndex(
        _filter_valid_vectors(vectors),
        unique_anchors.selectExpr("vec_id AS anchor_id", "row.*"),
        slab_numbers,
    )

    unbounded_window = F.expr(
        f"array(named_struct('window', 0L, 'floor', {-HIGHEST}L, 'ceiling', {HIGHEST}L))"
    )
    positives = index.search(
        index.anchors.withColumn("windows", unbounded_window),
        num_positives,
        same_label=True,
    )
    positives = materialize(
        positives.selectExpr("anchor_id", "vec_id AS positive_id", "score AS window")
    )

    lower_bound, upper_bound = (
        f"CAST(window AS decimal(19)) * {percent} / 100" for percent in window_percent
    )
    score_ranges = positives.selectExpr(
        "*",
        f"bigint(ceil({lower_bound})) AS floor",
        f"bigint(floor({upper_bound})) AS ceiling",
    )
    windows = F.collect_set(F.struct("window", "floor", "ceiling")).alias("windows")
    queries = index.anchors.join(
        score_ranges.where("floor <= ceiling").groupBy("anchor_id").agg(windows),
        "anchor_id",
    )
    return positives.join(
        index.search(queries, num_negatives, same_label=False), ["anchor_id", "window"]
    ).selectExpr(
        "anchor_id",
        "positive_id",
        "rank",
        "vec_id AS negative_id",
        "window AS positive_score",
        "score negative_score",
    )


class ShardedRTreeIndex:
    """One packed R-tree per shard of ``vectors``, materialized to shared storage, with anchors hashed into blocks."""

    def __init__(self, vectors: DataFrame, anchors: DataFrame, slab_numbers: int):
        anchors = materialize(anchors)
        (num_vectors, dim, max_abs), (num_anchors, anchor_dim, anchor_max_abs) = map(
            _compute_vector_stats, (vectors, anchors)
        )
        self._width = dim = max(dim, anchor_dim, 1)
        if dim * max_abs * anchor_max_abs >= HIGHEST:
            raise ValueError("The inner products of these vectors may not fit a long")
        self._number = dtype = np.min_scalar_type(-max_abs - 1)
        rows_per_shard = max(1, slab_numbers // dim)
        self._slabs = partition_count(num_vectors, rows_per_shard)
        num_cores = vectors.sparkSession.sparkContext.defaultParallelism
        self._blocks = max(
            partition_count(num_anchors, min(ANCHORS_PER_BLOCK, rows_per_shard)),
            partition_count(num_cores, self._slabs),
        )
        self.anchors = anchors.withColumn(
            "block", F.pmod(F.xxhash64("anchor_id"), F.lit(self._blocks))
        )

        def pack_tree(shard: pa.Table) -> pa.Table:
            shard = shard.sort_by("vec_id")
            ids = shard["vec_id"].to_numpy()
            labels = shard["label"].to_numpy()
            points = _to_matrix(shard, dim)
            order = packing_order(labels, points)
            tree = {
                "ids": [ids[order]],
                "labels": [labels[order]],
                "points": [points[order].astype(dtype).tobytes()],
            }
            return pa.table({"slab": shard["slab"][:1], **tree})

        numbered = with_row_numbers(
            vectors.withColumn("lead", F.get("embedding", 0)),
            ["label", "lead", "vec_id"],
            "place",
            0,
        )
        shards = numbered.withColumn("slab", F.expr(f"place div {rows_per_shard}"))
        self._labels = shards.select("label", "slab").distinct()
        self._trees = materialize(
            repartition_across_cores(shards, "slab")
            .groupBy("slab")
            .applyInArrow(pack_tree, TREES_SCHEMA)
        )

    def search(self, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
        """Return ``anchor_id``, ``window``, ``rank``, ``vec_id`` and ``score`` for the top ``k`` per score window."""
        dim, dtype = self._width, self._number

        def search_tree(block: pa.Table, shard: pa.Table) -> pa.Table:
            if not (len(block) and len(shard)):
                return pa.table(
                    list(np.zeros((len(RESULT_COLUMNS), 0), np.int64)), RESULT_COLUMNS
                )
            ids, labels = (
                RaggedArray.of_lists(shard[name]).values for name in ("ids", "labels")
            )
            points = (
                np.frombuffer(shard["points"][0].as_py(), dtype)
                .reshape(-1, dim)
                .astype(np.int64)
            )
            anchor_ids = block["anchor_id"].to_numpy()
            anchor_labels = block["label"].to_numpy()
            window_ids, lower_bounds, upper_bounds = _extract_window_fields(block)
            windows = TopKWindows(lower_bounds, upper_bounds, k)
            RTree(ids, labels, points).search(
                _to_matrix(block, dim), anchor_ids, anchor_labels, same_label, windows
            )
            anchor_idx, window_idx, *match_columns = windows.found()
            return pa.table(
                [
                    anchor_ids[anchor_idx],
                    window_ids[anchor_idx, window_idx],
                    *match_columns,
                ],
                RESULT_COLUMNS,
            )

        anchors = repartition_across_cores(anchors, "anchor_id")
        if same_label:
            probes = skew_safe_join(anchors, self._labels, ["label"], "inner")
        else:
            probes = anchors.selectExpr(
                "*", f"explode(sequence(0L, {self._slabs - 1}L)) AS slab"
            )
        trees = self._trees.selectExpr(
            "*", f"explode(sequence(0L, {self._blocks - 1}L)) AS block"
        )
        probes, trees = (
            repartition_across_cores(side, "block", "slab").groupBy("block", "slab")
            for side in (probes, trees)
        )
        candidates = probes.cogroup(trees).applyInArrow(
            search_tree, ", ".join(f"{name} long" for name in RESULT_COLUMNS)
        )
        rank = F.row_number().over(
            Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
        )
        return candidates.withColumn("rank", rank).where(F.col("rank") <= k)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    if dict(vectors.dtypes)["embedding"] not in (
        "array<tinyint>",
        "array<smallint>",
        "array<int>",
        "array<bigint>",
    ):
        raise TypeError("The embeddings must be integers; quantize them first")
    typed = vectors.selectExpr(
        "bigint(vec_id) vec_id", "bigint(label) label", "CAST(embedding AS array<long>)"
    )
    return typed.where(
        "vec_id IS NOT NULL AND label IS NOT NULL AND forall(embedding, x -> x IS NOT NULL)"
    )


def _compute_vector_stats(vectors: DataFrame) -> tuple[int, int, int]:
    """Return the vector count, the maximum dimension and the maximum absolute component value."""
    agg_exprs = (
        "count(*)",
        "max(size(embedding))",
        "min(array_min(embedding))",
        "max(array_max(embedding))",
    )
    count, dim, min_value, max_value = (
        stat or 0 for stat in vectors.selectExpr(*agg_exprs).first()
    )
    return count, dim, max(-min_value, max_value)


def _extract_window_fields(anchors: pa.Table) -> np.ndarray:
    """Return the ids, lower bounds and upper bounds of ``windows``, one row per anchor, padded with empty windows."""
    windows = anchors["windows"].combine_chunks()
    counts = windows.value_lengths().to_numpy()
    fields = np.full((len(counts), counts.max(), 3), (0, HIGHEST, LOWEST))
    fields[np.arange(counts.max()) < counts[:, None]] = np.column_stack(
        windows.flatten().flatten()
    )
    return np.moveaxis(fields, 2, 0)


def _to_matrix(rows: pa.Table, dim: int) -> np.ndarray:
    vectors = RaggedArray.of_lists(rows["embedding"])
    matrix = np.zeros((len(rows), dim), np.int64)
    matrix[np.arange(dim) < vectors.lengths[:, None]] = vectors.values
    return matrix
