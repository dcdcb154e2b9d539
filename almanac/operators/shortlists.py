"""K-nearest-neighbour search across many timestamps, over fixed sites that may have no data at some of them.

The spatial search runs once and gives each point a shortlist of more than ``k`` candidate sites. At any timestamp, the
first available sites on that shortlist are the point's exact nearest neighbours. Nearby points are grouped into tiles
and each task handles one tile and time bucket, so a site's rows are shuffled once per tile rather than once per point.

If too few shortlisted sites are available, the lookup is unresolved. The tile's other rows then give the point a search
radius that contains enough rows, and the caller falls back to searching all rows for that timestamp within the radius.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from almanac.functions.numbers import has_valid_coordinates, squared_distance
from almanac.operators.cell_cover import nearest_pairs
from almanac.operators.frames import repartition_across_cores
from almanac.operators.lookup import skew_safe_join
from almanac.operators.nearest import NearestJoin
from almanac.schemas import POSITION
from almanac.scratch import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

TILE_POINTS = 1024
TIMES_PER_SHARE = 32
TASK_KEY = ("_tile", "_share")


class NearestMatches(NamedTuple):
    """Per query: the nearest row indices (-1 if missing), their shortlist positions, and whether the result is exact."""

    rows: np.ndarray
    places: np.ndarray
    is_settled: np.ndarray


def shortlist_length(k: int) -> int:
    """Return a length that almost always yields ``k`` available sites when only half of all sites have data."""
    return 4 * k + 12


def count_time_buckets(num_timestamps: int) -> int:
    return num_timestamps // TIMES_PER_SHARE + 1


def time_bucket(time: str, num_buckets: int) -> Column:
    return F.pmod(F.xxhash64(time), F.lit(num_buckets)).cast("int").alias("_share")


def assign_tiles(points: DataFrame) -> DataFrame:
    """Add a unique ``_site`` id and a ``_tile`` id that groups points, west to east, within a latitude band.

    Points without valid coordinates get separate tiles, so all shortlists in a tile have the same length.
    """
    points = materialize(points)
    latitude_bands = points.repartitionByRange(
        math.isqrt(points.count() // TILE_POINTS) + 1, *POSITION
    )
    with_site_ids = latitude_bands.sortWithinPartitions("longitude").withColumn(
        "_site", F.monotonically_increasing_id()
    )
    tile_id = F.expr(f"_site div {TILE_POINTS}")
    return materialize(
        with_site_ids.withColumn(
            "_tile", F.when(has_valid_coordinates(), tile_id).otherwise(-1 - tile_id)
        )
    )


def with_shortlists(
    points: DataFrame, sites: DataFrame, tiebreak_cols: Sequence[str], k: int
) -> DataFrame:
    """Add each point's candidate ``_sites`` for a ``k``-nearest-neighbour search, and their squared ``_distances``."""
    if k < 1:
        raise ValueError("Ask for at least one neighbour")
    neighbours = NearestJoin(sites, tiebreak_cols).with_neighbours(
        points, shortlist_length(k), "_site", "distance2"
    )
    return neighbours.selectExpr(
        *points.columns,
        "neighbours._site AS _sites",
        "neighbours.distance2 AS _distances",
    )


def replicate_to_tiles(
    rows: DataFrame, sites: DataFrame, shortlists: DataFrame
) -> DataFrame:
    """Add ``_site`` to each row and replicate the row to every ``_tile`` whose shortlists include that site."""
    tile_site_ids = shortlists.select(
        "_tile", F.explode("_sites").alias("_site")
    ).distinct()
    tile_sites = tile_site_ids.join(sites.drop("_tile"), "_site")
    # There are far fewer sites than rows, and a shuffle hash join avoids sorting the rows.
    return skew_safe_join(
        rows,
        tile_sites.hint("shuffle_hash"),
        sites.drop("_tile", "_site").columns,
        "inner",
    )


def apply_per_tile(
    queries: DataFrame,
    candidates: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType,
) -> DataFrame:
    """Cogroup both inputs by ``_tile`` and ``_share``, apply ``func`` to each group, and materialize the result."""
    query_groups, candidate_groups = (
        repartition_across_cores(df.toDF(*df.columns), *TASK_KEY).groupBy(*TASK_KEY)
        for df in (queries, candidates)
    )
    return materialize(
        query_groups.cogroup(candidate_groups).applyInArrow(func, schema.toNullable())
    )


def within_reach(
    rows: DataFrame, unsettled: DataFrame, moment: Sequence[str]
) -> DataFrame:
    """Keep rows within ``_reach`` of the bounding box of any tile's ``unsettled`` points with the same ``moment`` key."""
    bound_exprs = (
        "min(latitude) _south",
        "max(latitude) _north",
        "min(longitude) _west",
        "max(longitude) _east",
    )
    by_tile = unsettled.groupBy(
        "_tile", *(F.col(name).alias(f"_at_{name}") for name in moment)
    )
    bounding_boxes = materialize(
        by_tile.agg(*map(F.expr, (*bound_exprs, "max(_reach) _reach")))
    )
    axis_gaps = (
        "_south - latitude, latitude - _north",
        "_west - longitude, longitude - _east",
    )
    in_radius = squared_distance(
        *(f"greatest({gap}, 0D)" for gap in axis_gaps)
    ) <= F.col("_reach")
    return rows.join(
        bounding_boxes,
        [*(F.col(name).eqNullSafe(F.col(f"_at_{name}")) for name in moment), in_radius],
        "left_semi",
    )


def as_matrix(list_column: pa.ChunkedArray) -> np.ndarray:
    """Convert a list column to a 2D array. The lists must all have the same length or all be null."""
    return pc.list_flatten(list_column).to_numpy().reshape(len(list_column), -1)


def find_nearest_available(
    shortlists: np.ndarray,
    points: np.ndarray,
    asked: np.ndarray,
    row_sites: np.ndarray,
    row_times: np.ndarray,
    k: int,
) -> NearestMatches:
    """Find up to ``k`` nearest rows for each of ``points`` at its query time in ``asked``.

    Candidate rows are described by ``row_sites`` and ``row_times``. ``points`` holds indices into ``shortlists``, and
    times are zero-based indices. Queries are left unresolved at any time for which a site has more than one row.
    """
    unique_sites, site_indices = np.unique(
        np.append(shortlists, row_sites), return_inverse=True
    )
    shortlists, row_sites = (
        site_indices[: shortlists.size].astype(np.int32).reshape(shortlists.shape),
        site_indices[shortlists.size :],
    )
    row_lookup = np.full(
        (np.append(asked, row_times).max() + 1, len(unique_sites)), -1, np.int32
    )
    row_lookup[row_times, row_sites] = row_indices = np.arange(len(row_sites))
    candidate_rows = row_lookup[asked[:, None], shortlists[points]]
    shortlist_positions = np.argsort(candidate_rows < 0, axis=1, kind="stable")[
        :, :k
    ].copy()
    nearest_rows = np.take_along_axis(candidate_rows, shortlist_positions, 1)
    is_complete = ((nearest_rows >= 0).sum(axis=1) == k) | (
        shortlists.shape[1] < shortlist_length(k)
    )
    return NearestMatches(
        nearest_rows,
        shortlist_positions,
        is_complete
        & ~np.isin(asked, row_times[row_lookup[row_times, row_sites] != row_indices]),
    )


def kth_nearest_distances(
    points: pa.Table, asked: np.ndarray, rows: pa.Table, row_times: np.ndarray, k: int
) -> np.ndarray:
    """Return each point's squared distance to the ``k``-th nearest row at its ``asked`` time, or infinity if none."""
    point_coords, row_coords = (
        np.array([table[name].to_numpy() for name in POSITION], float)
        for table in (points, rows)
    )
    kth_distances = np.full(len(asked), np.inf)
    for time_index in np.unique(asked):
        point_mask = asked == time_index
        row_mask = row_times == time_index
        if row_mask.sum() >= k:
            _, distances = nearest_pairs(
                point_coords[:, point_mask], row_coords[:, row_mask], k
            )
            kth_distances[point_mask] = distances[:, -1]
    return kth_distances
