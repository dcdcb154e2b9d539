"""Detect near-duplicate forecast locations so that each location is fetched only once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac.functions.numbers import has_valid_coordinates
from almanac.operators.components import with_component_groups
from almanac.operators.lookup import skew_safe_join
from almanac.operators.nearest import NearestJoin
from almanac.schemas import POSITION
from almanac.scratch import materialize

DUPLICATE_RADIUS_DEGREES = 0.001

# With 1.5 cells per radius, a cell's diagonal is shorter than the radius and matches are at most two cells apart.
CELLS_PER_RADIUS = 1.5
FORWARD_CELL_OFFSETS = [
    (dy, dx) for dy in range(3) for dx in range(-2, 3) if (dy, dx) > (0, 0)
]
CELL_KEY = ("cell_y", "cell_x")


def group_duplicate_locations(
    coordinates: DataFrame, radius: float = DUPLICATE_RADIUS_DEGREES
) -> DataFrame:
    """Return ``id``, ``group_id`` and ``group_size`` for the connected components of locations within ``radius``.

    A grid avoids enumerating point pairs. All points in a cell are within the radius of each other, so
    each cell is a single graph node, identified by its lowest id. Two cells share an edge if a point in
    one is within the radius of its nearest neighbour in the other.
    """
    cell_size = radius / CELLS_PER_RADIUS
    gridded_points = coordinates.where(has_valid_coordinates()).select(
        "id",
        *POSITION,
        *(
            F.rint(F.col(coord_col) / cell_size).alias(cell_col)
            for cell_col, coord_col in zip(CELL_KEY, POSITION)
        ),
    )
    cells = materialize(
        gridded_points.groupBy(*CELL_KEY).agg(F.min("id").alias("anchor"))
    )
    points = skew_safe_join(gridded_points, cells, CELL_KEY, "inner").drop(*CELL_KEY)

    neighbour_keys_sql = ", ".join(
        f"struct(cell_y + {dy} AS cell_y, cell_x + {dx} AS cell_x)"
        for dy, dx in FORWARD_CELL_OFFSETS
    )
    neighbour_keys = cells.selectExpr(
        "anchor AS own_anchor", f"inline(array({neighbour_keys_sql}))"
    )
    cell_pairs = materialize(neighbour_keys.join(cells, list(CELL_KEY)).drop(*CELL_KEY))

    probes = skew_safe_join(
        points.selectExpr("anchor AS own_anchor", *POSITION).distinct(),
        cell_pairs,
        ["own_anchor"],
        "inner",
    )
    candidates = skew_safe_join(points, cell_pairs, ["anchor"], "left_semi")
    nearest = NearestJoin(candidates, ["id"], within=["anchor"]).attach_to(
        probes, "distance2"
    )
    edges = (
        nearest.where(F.col("distance2") <= radius * radius)
        .select("own_anchor", "anchor")
        .distinct()
    )
    return with_component_groups(points.select("id", "anchor"), "anchor", edges).drop(
        "anchor"
    )
