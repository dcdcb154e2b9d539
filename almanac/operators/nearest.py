"""An exact k-nearest-neighbour join on planar coordinates, without a search radius or a cross join.

It builds a *cell cover*: query points are partitioned into cells, each holding every candidate that could be a nearest
neighbour of a point in it. A candidate is pruned from a cell when its minimum distance to the cell exceeds either the
maximum distance of k other candidates, or a search radius derived from grid tiles that each hold k candidates. Spark
splits oversized cells at the quartiles of their query points until each fits in one task, which subdivides further down
to single points. One equi-join on the coordinates then attaches the neighbours to every row.

A few outliers can widen a bounding box so much that almost nothing is pruned. Query points outside the candidates'
bounding box therefore get a separate cell, and a cell with few query points isn't split: its candidates are pruned by
searching them in chunks.

Both sides may have any size and spatial distribution.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac.functions.numbers import has_valid_coordinates, squared_distance
from almanac.operators.cell_cover import nearest_pairs
from almanac.operators.frames import RowMetrics, repartition_across_cores, union_by_name
from almanac.operators.lookup import skew_safe_join
from almanac.schemas import POSITION, quoted
from almanac.scratch import materialize

# Maximum rows (query points plus candidates) in a cell processed by one task.
CELL_ROWS = 2**16
# Maximum number of times a cell's sides are halved to find the smallest tiles with enough candidates.
GRID_LEVELS = 6
# Hash buckets per requested neighbour; enough that a bounding box's nearest candidates rarely collide.
LOTS_PER_NEIGHBOUR = 2
# Cell id suffix for query points outside the candidates' bounding box. Other child cells use a hex digit.
OUTLIER_CELL = "x"

BOUNDING_BOX_EXPRS = (
    "min(_lat) AS _south",
    "max(_lat) AS _north",
    "min(_lon) AS _west",
    "max(_lon) AS _east",
)


class NearestJoin:
    """Joins the rows of any DataFrame to their nearest neighbours in a fixed set of candidates.

    Both sides need ``latitude`` and ``longitude``; candidates without finite coordinates are ignored.
    Distance ties are broken by ``tie_break_columns``, ascending. With ``within``, a row only matches
    candidates that have the same values in those columns. Rows with the same coordinates share one search,
    so frequently repeated coordinates add no search cost.
    """

    def __init__(
        self,
        candidates: DataFrame,
        tie_break_columns: Sequence[str],
        within: Sequence[str] = (),
    ):
        self._candidates = candidates.where(has_valid_coordinates())
        self._tie_order = list(tie_break_columns)
        self._spot = [*within, *POSITION]
        self._cell = [*within, "_cell"]

    def attach_to(self, rows: DataFrame, *columns: str) -> DataFrame:
        """Add ``columns`` from each row's nearest candidate. Include ``distance2`` for the squared distance.

        The added columns are null for rows without valid coordinates or without a candidate.
        """
        nearest_columns = (F.col("neighbours")[0][name].alias(name) for name in columns)
        return skew_safe_join(
            rows,
            self._search(rows, 1, columns).select(*self._spot, *nearest_columns),
            self._spot,
        )

    def with_neighbours(self, rows: DataFrame, k: int, *columns: str) -> DataFrame:
        """Like :meth:`attach_to`, but add ``neighbours``: an array of up to ``k`` candidates, nearest first."""
        if k < 1:
            raise ValueError("Ask for at least one neighbour")
        return skew_safe_join(rows, self._search(rows, k, columns), self._spot)

    def _search(self, rows: DataFrame, k: int, columns: Sequence[str]) -> DataFrame:
        point_key = self._spot
        tie_break_columns = self._tie_order
        find_nearest = self._matcher(k)

        def search_cell(cell: pa.Table) -> pa.Table:
            queries, candidates, indices, distances = find_nearest(cell)
            neighbours = candidates.take(indices.ravel()).append_column(
                "distance2", [distances.ravel()]
            )
            structs = pa.StructArray.from_arrays(
                [neighbours[name].combine_chunks() for name in columns], columns
            )
            offsets = np.arange(len(queries) + 1, dtype=np.int32) * indices.shape[1]
            return queries.append_column(
                "neighbours", pa.ListArray.from_arrays(offsets, structs)
            )

        candidate_columns = [
            name
            for name in dict.fromkeys([*point_key, *tie_break_columns, *columns])
            if name != "distance2"
        ]
        query_points = rows.where(has_valid_coordinates()).selectExpr(
            *point_key, "true AS _asks"
        )
        points = union_by_name(
            [
                self._candidates.selectExpr(*candidate_columns, "false AS _asks"),
                query_points,
            ]
        )
        cover = self._cover(
            _ranked(points, [*point_key, "_asks"], tie_break_columns, k).where(
                "_rank = 1 OR NOT _asks"
            ),
            k,
        )
        output_template = cover.selectExpr("*", "0D AS distance2").select(
            *point_key, F.array(F.struct(*columns)).alias("neighbours")
        )
        return cover.groupBy(*self._cell).applyInArrow(
            search_cell, output_template.schema.simpleString()
        )

    def _matcher(
        self, k: int
    ) -> Callable[[pa.Table], tuple[pa.Table, pa.Table, np.ndarray, np.ndarray]]:
        """Build the function that searches one cell on an executor.

        It returns the query points, the candidates in tie-break order, and the neighbour indices and squared distances.
        """
        point_key = self._spot
        tie_break_columns = self._tie_order

        def find_nearest(
            cell: pa.Table,
        ) -> tuple[pa.Table, pa.Table, np.ndarray, np.ndarray]:
            candidates = cell.filter(pc.invert(cell["_asks"]))
            candidates = candidates.sort_by(
                [(name, "ascending") for name in tie_break_columns],
                null_placement="at_start",
            )
            queries = cell.filter(cell["_asks"]).select(point_key)[
                : len(cell) if len(candidates) else 0
            ]
            coordinates = (
                np.array([table[name].to_numpy() for name in point_key[-2:]], float)
                for table in (queries, candidates)
            )
            return queries, candidates, *nearest_pairs(*coordinates, k)

        return find_nearest

    def _cover(self, points: DataFrame, k: int) -> DataFrame:
        """Assign query points and candidates to a ``_cell`` that fits in one task. A candidate may be in several cells."""
        cells, finished = points.selectExpr("* EXCEPT (_rank)", "'' AS _cell"), []
        while True:
            metrics = RowMetrics(cells)
            cells = materialize(metrics.rows)
            if (
                metrics.count <= CELL_ROWS
                or (oversized := materialize(self._crowded(cells))).isEmpty()
            ):
                return union_by_name([*finished, cells])
            finished.append(skew_safe_join(cells, oversized, self._cell, "left_anti"))
            has_few_queries = F.col("_positions") * k <= CELL_ROWS // 4
            strategies = (
                (self._thinned, oversized.where(has_few_queries)),
                (self._split, oversized.where(~has_few_queries)),
            )
            cells = union_by_name(
                [
                    refine(cells, selected, k)
                    for refine, selected in strategies
                    if not selected.isEmpty()
                ]
            )

    def _crowded(self, cells: DataFrame) -> DataFrame:
        """Return statistics for the cells that exceed ``CELL_ROWS`` and span more than a single point.

        These include the count, bounding box and quartiles of the query points, and the candidates' bounding box.
        """
        quartiles = (
            f"approx_percentile({name}, array(0.25, 0.5, 0.75), 100) AS {name}s"
            for name in ("_lat", "_lon")
        )
        candidate_bounds = (
            f"{agg}({name}) FILTER (WHERE NOT _asks) _{agg}_{name}"
            for name in POSITION
            for agg in ("min", "max")
        )
        aggregates = map(
            F.expr,
            (
                "count(*) AS _size",
                "count_if(_asks) AS _positions",
                *BOUNDING_BOX_EXPRS,
                *quartiles,
                *candidate_bounds,
            ),
        )
        cell_stats = _with_query_position(cells).groupBy(*self._cell).agg(*aggregates)
        return cell_stats.where(
            f"_size > {CELL_ROWS} AND (_south = _north AND _west = _east) IS NOT TRUE"
        )

    def _thinned(self, cells: DataFrame, oversized: DataFrame, k: int) -> DataFrame:
        """Prune oversized cells to the candidates that are among some query point's ``k`` nearest within their chunk.

        Each chunk holds about half of ``CELL_ROWS`` candidates and is searched against all of the cell's query points.
        There must be few enough query points that at most half of a chunk is kept.
        """
        find_nearest = self._matcher(k)

        def prune_chunk(chunk: pa.Table) -> pa.Table:
            _, candidates, indices, _ = find_nearest(chunk)
            return candidates.take(np.unique(indices)).drop_columns("_piece")

        chunk_counts = oversized.selectExpr(
            *self._cell, f"ceil((_size - _positions) / {CELL_ROWS // 2}) AS _pieces"
        )
        points = skew_safe_join(cells, chunk_counts, self._cell, "inner")
        candidate_chunk = F.array(F.pmod(F.xxhash64(*POSITION), F.col("_pieces")))
        chunk_id = F.explode(
            F.when(F.col("_asks"), F.expr("sequence(0, _pieces - 1)")).otherwise(
                candidate_chunk
            )
        )
        chunks = repartition_across_cores(
            points.select(*cells.columns, chunk_id.alias("_piece")),
            *self._cell,
            "_piece",
        )
        retained_candidates = chunks.groupBy(*self._cell, "_piece").applyInArrow(
            prune_chunk, cells.schema
        )
        return union_by_name(
            [points.where("_asks").drop("_pieces"), retained_candidates]
        )

    def _split(self, cells: DataFrame, oversized: DataFrame, k: int) -> DataFrame:
        """Split each oversized cell's query points into up to 17 child cells, each with its own candidates.

        Outliers are separated only once, and are then split like any other query points.
        """

        def build_quartile_expr(name: str, low: str, high: str) -> str:
            """Return SQL for the quartile index. Min and max are always separated, whatever the quartiles are."""
            return f"CASE {name} WHEN {low} THEN 0 WHEN {high} THEN 3 ELSE size(filter({name}s, q -> q < {name})) END"

        child_suffix = f"hex(4 * {build_quartile_expr('_lat', '_south', '_north')} + {build_quartile_expr('_lon', '_west', '_east')})"
        in_candidate_box = " AND ".join(
            f"{name} BETWEEN _min_{name} AND _max_{name}" for name in POSITION
        )
        child_id = f"concat(_cell, if(NOT ({in_candidate_box} OR contains(_cell, '{OUTLIER_CELL}')), '{OUTLIER_CELL}', {child_suffix}))"
        queries = skew_safe_join(
            _with_query_position(cells.where("_asks")), oversized, self._cell, "inner"
        )
        queries = queries.selectExpr(
            *cells.columns, "_lat", "_lon", f"{child_id} AS _child"
        )
        boxes = materialize(
            queries.groupBy(*self._cell, "_child").agg(*map(F.expr, BOUNDING_BOX_EXPRS))
        )

        pairs = self._pairs(
            repartition_across_cores(cells.where("NOT _asks"), *POSITION), boxes, k
        )
        lower_bound, upper_bound = (
            F.struct(F.col(name).alias("distance2"), *self._tie_order)
            for name in ("_at_least", "_at_most")
        )
        child_key = [*self._cell, "_child"]
        top_k = _ranked(pairs, child_key, ["_at_most", *self._tie_order], k)
        kth_upper_bounds = top_k.groupBy(*child_key).agg(
            F.max(upper_bound).alias("_assured")
        )
        points_in_box = union_by_name(
            [
                skew_safe_join(queries, boxes, child_key, "inner"),
                pairs.where("_at_least = 0"),
            ]
        )
        bounds = materialize(
            skew_safe_join(
                kth_upper_bounds,
                _compute_search_radius(points_in_box, child_key, k),
                child_key,
            )
        )
        candidates = (
            skew_safe_join(pairs, bounds, child_key, "inner")
            .where(lower_bound <= F.col("_assured"))
            .where("_at_least <= _reach")
        )
        return (
            union_by_name([queries, candidates])
            .withColumn("_cell", F.col("_child"))
            .select(*cells.columns)
        )

    def _pairs(self, candidates: DataFrame, boxes: DataFrame, k: int) -> DataFrame:
        """Pair candidates with the boxes they may match, adding squared distance bounds ``_at_least`` and ``_at_most``.

        Candidates are hashed into buckets, and the k-th smallest bucket minimum bounds each box's search distance. This
        needs only a ``min`` aggregate, so the pairs beyond the bound, which are the majority, are never sorted or shuffled.
        """
        child_key = [*self._cell, "_child"]
        axis_offsets = (
            "_south - latitude, latitude - _north",
            "_west - longitude, longitude - _east",
        )
        distance_bounds = {
            "_at_least": squared_distance(
                *(f"greatest({offsets}, 0D)" for offsets in axis_offsets)
            ),
            "_at_most": squared_distance(
                *(f"least({offsets})" for offsets in axis_offsets)
            ),
        }
        bucketed = candidates.withColumn(
            "_lot", F.pmod(F.xxhash64(*POSITION), F.lit(LOTS_PER_NEIGHBOUR * k))
        )
        by_bucket = skew_safe_join(bucketed, boxes, self._cell, "inner").groupBy(
            *child_key, "_lot"
        )
        kth_smallest = F.expr(
            f"coalesce(get(sort_array(collect_list(_best)), {k - 1}), double('inf')) AS _bound"
        )
        bounds = (
            by_bucket.agg(F.min(distance_bounds["_at_most"]).alias("_best"))
            .groupBy(*child_key)
            .agg(kth_smallest)
        )
        boxes_with_bounds = materialize(
            skew_safe_join(boxes, bounds, child_key, "inner")
        )
        return (
            skew_safe_join(candidates, boxes_with_bounds, self._cell, "inner")
            .withColumns(distance_bounds)
            .where("_at_least <= _bound")
        )


def _compute_search_radius(
    points: DataFrame, cell_key: Sequence[str], k: int
) -> DataFrame:
    """Compute each cell's ``_reach``: a squared distance within which every query point has ``k`` candidates.

    Grids of several resolutions divide the cell's bounding box into tiles. If every tile with a query point has ``k``
    candidates, no query needs to search beyond the diagonal of the bounding box of its tile's points. The diagonal uses
    the same formula as the distance, so no tie is lost to rounding. If no grid qualifies, the radius is infinite.
    """

    def build_grid_index_expr(name: str, low: str, high: str) -> str:
        fraction = f"try_divide({name} - {low}, {high} - {low})"
        return f"least(try_cast({fraction} * {2**GRID_LEVELS} AS int), {2**GRID_LEVELS - 1})"

    def aggregate_tiles(rows: DataFrame, *tile_key: str) -> DataFrame:
        box_exprs = (
            "min(_south) _south",
            "max(_north) _north",
            "min(_west) _west",
            "max(_east) _east",
        )
        aggregates = map(
            F.expr, ("max(_asks) _asks", "sum(_offered) _offered", *box_exprs)
        )
        return rows.groupBy(*cell_key, *map(F.expr, tile_key)).agg(*aggregates)

    grid_points = points.selectExpr(
        *cell_key,
        f"{build_grid_index_expr('latitude', '_south', '_north')} AS _row",
        f"{build_grid_index_expr('longitude', '_west', '_east')} AS _column",
        *("_asks", "int(NOT _asks) _offered"),
        *("latitude _south", "latitude _north", "longitude _west", "longitude _east"),
    )
    finest_tiles = aggregate_tiles(grid_points, "_row", "_column").selectExpr(
        "*", f"explode(sequence(0, {GRID_LEVELS - 1})) AS _level"
    )
    query_tiles = aggregate_tiles(
        finest_tiles,
        "_level",
        "shiftright(_row, _level)",
        "shiftright(_column, _level)",
    ).where("_asks")
    diagonal = F.when(
        F.col("_offered") >= k, squared_distance("_north - _south", "_east - _west")
    ).otherwise(np.inf)
    radius_per_level = query_tiles.groupBy(*cell_key, "_level").agg(
        F.max(diagonal).alias("_reach")
    )
    return radius_per_level.groupBy(*cell_key).agg(F.min("_reach").alias("_reach"))


def _ranked(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], k: int
) -> DataFrame:
    """Return the first ``k`` rows per key with their ``_rank``. The limit also applies map-side, which avoids skew."""
    rank_expr = f"row_number() OVER (PARTITION BY {quoted(*key)} ORDER BY {quoted(*order)}) AS _rank"
    return rows.selectExpr("*", rank_expr).where(f"_rank <= {k}")


def _with_query_position(cells: DataFrame) -> DataFrame:
    return cells.selectExpr(
        "*", "if(_asks, latitude, NULL) AS _lat", "if(_asks, longitude, NULL) AS _lon"
    )
