"""The forecast grid, from JSON documents that map point ids to positions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac.functions.documents import type_of, with_document
from almanac.functions.numbers import parse_number, to_six_places
from almanac.operators.dedupe import last_per_key
from almanac.operators.nearest import NearestJoin
from almanac.schemas import POSITION, typed

GRID_ORDER = ("file_id", "entry_no")


def grid_entries(source_files: DataFrame) -> DataFrame:
    """One row per entry of each grid file, with a ``problem`` if it is rejected. A malformed file leaves one row.

    The entries are read as a map, since that keeps their order and repeats where a variant would not.
    """
    files = with_document(
        source_files.where("kind = 'grid'"), {"coordinates": "map<string, variant>"}
    )
    entries = (
        files.selectExpr(
            "file_id",
            "file_path",
            "document IS NOT NULL AS well_formed",
            "document.coordinates",
        )
        .selectExpr(
            "* EXCEPT (coordinates)",
            "posexplode_outer(coordinates) AS (entry_no, key, point)",
        )
        .where("entry_no IS NOT NULL OR NOT well_formed")
        .withColumn(
            "point", F.try_variant_get("point", "$", type_of(typed("string", POSITION)))
        )
        .withColumns({name: parse_number(f"point.{name}") for name in POSITION})
    )
    problem = F.when(~F.col("well_formed"), "malformed_file")
    for name in POSITION:
        problem = problem.when(
            F.expr(f"point.{name} IS NOT NULL AND {name} IS NULL"), f"unreadable_{name}"
        )
    return entries.select(
        *GRID_ORDER,
        "file_path",
        F.concat(F.lit("COOR"), "key").alias("id"),
        *(to_six_places(name).alias(name) for name in POSITION),
        problem.alias("problem"),
    )


def grid_points(entries: DataFrame) -> DataFrame:
    """The last accepted entry of each id, with its place in grid order."""
    return last_per_key(
        entries.where("problem IS NULL").select("id", *POSITION, *GRID_ORDER),
        ["id"],
        GRID_ORDER,
    )


class Grid:
    """The grid points, for snapping any number of tables to them."""

    def __init__(self, points: DataFrame):
        self._nearest = NearestJoin(
            points.withColumnRenamed("id", "coordinate_id"), GRID_ORDER
        )

    def snap(self, rows: DataFrame) -> DataFrame:
        """Add the ``coordinate_id`` of the nearest point; of equally near ones, the first in grid order."""
        return self._nearest.attach_to(rows, "coordinate_id")
