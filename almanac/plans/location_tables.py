"""Build the six location tables from raw files and the place list, and export them as CSV."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac.operators.frames import (
    conform_to_schema,
    union_by_name,
    with_audit_columns,
)
from almanac.places import areas
from almanac.places.grid import Grid, parse_grid_entries, get_latest_grid_points
from almanac.places.hierarchy import Hierarchy, find_name_conflicts
from almanac.places.stations import (
    province_ids_by_thai_name,
    parse_station_entries,
    build_station_table,
)
from almanac.schemas import POSITION, columns_of_type
from almanac.scratch import materialize
from almanac.session import run_concurrently
from almanac.sources.files import write_csv
from almanac.sources.inputs import TablesByName
from almanac.sources.store import Run

DIRECTORY_SCHEMA = {
    **columns_of_type(
        "string", ("table_name", "id", "parent_id", "name_en", "name_th")
    ),
    **POSITION,
    "coordinate_id": "string",
}

# Child table -> (foreign key column, parent table).
PARENT_REFERENCES = {
    "provinces": ("region_id", "regions"),
    "districts": ("province_id", "provinces"),
    "subdistricts": ("district_id", "districts"),
    "stations": ("province_id", "provinces"),
}


class LocationTables:
    """Exports location tables to ``folder`` with consistent ids and the same audit timestamps.

    ``inputs`` supplies ``source_files``, ``places``, ``geocodes`` and ``regions``; only those needed by the
    requested tables are read. Each export returns its rows as read back from the files, and saves rejected
    records as side outputs of the run.
    """

    def __init__(self, run: Run, inputs: TablesByName, folder: str, run_time: datetime):
        self._run = run
        self._inputs = inputs
        self._folder = folder
        self._run_time = run_time

    def refresh(self) -> DataFrame:
        """Export all six tables, report unresolved foreign keys, and return their union in ``DIRECTORY_SCHEMA``."""
        run_concurrently(self._run.spark, lambda: self._grid, self.numbered_places)
        exports = (
            self.grid,
            self.regions,
            self.provinces,
            self.districts,
            self.subdistricts,
            self.stations,
        )
        exported_tables = zip(
            (export.__name__ for export in exports),
            run_concurrently(self._run.spark, *exports),
        )
        directory = union_by_name(
            _to_directory_rows(name, rows) for name, rows in exported_tables
        )
        self._run.set_aside("unresolved_ids", _find_unresolved_ids(directory))
        return directory

    def numbered_places(self) -> DataFrame:
        """Return the place list with its three ids. Names with conflicting Thai spellings go to a side output."""
        spelling_conflicts = find_name_conflicts(
            self._hierarchy.places, ("province_spelling", "district_spelling")
        )
        return self._while_listing(
            "ambiguous_spellings", spelling_conflicts, lambda: self._hierarchy.rows
        )

    def grid(self) -> DataFrame:
        points = get_latest_grid_points(self._grid_entries).select("id", *POSITION)
        rejected = self._grid_entries.where("problem IS NOT NULL")
        return self._while_listing(
            "rejected_grid_entries", rejected, lambda: self._export("grid", points)
        )

    def regions(self) -> DataFrame:
        return self._export(
            "regions", self._inputs["regions"].select("id", "name_en", "name_th")
        )

    def provinces(self) -> DataFrame:
        snapped = self._snapped(
            lambda: areas.provinces(
                self._hierarchy, self._inputs["geocodes"], self._inputs["regions"]
            )
        )
        return self._export(
            "provinces", areas.with_postal_codes(snapped, self._hierarchy)
        )

    def districts(self) -> DataFrame:
        def build_districts() -> DataFrame:
            return areas.with_parent_province(
                areas.districts(self._hierarchy, self._inputs["geocodes"]),
                self._hierarchy,
            )

        # Snapping to the grid reads its input twice, so materialize it to avoid recomputing the joins.
        return self._export(
            "districts", self._snapped(lambda: materialize(build_districts()))
        )

    def subdistricts(self) -> DataFrame:
        snapped = self._snapped(lambda: areas.subdistricts(self._hierarchy))
        orphans = areas.parentless_subdistricts(self._hierarchy)
        return self._while_listing(
            "parentless_subdistricts",
            orphans,
            lambda: self._export("subdistricts", snapped),
        )

    def stations(self) -> DataFrame:
        entries, province_lookup = run_concurrently(
            self._run.spark,
            lambda: materialize(parse_station_entries(self._inputs["source_files"])),
            lambda: province_ids_by_thai_name(self._hierarchy),
        )
        exported, _, _ = run_concurrently(
            self._run.spark,
            lambda: self._export(
                "stations", build_station_table(entries, self._hierarchy)
            ),
            lambda: self._run.set_aside(
                "malformed_station_lists",
                entries.where("NOT well_formed").select("file_id", "file_path"),
            ),
            lambda: self._run.set_aside(
                "ambiguous_thai_provinces", province_lookup.where("ids > 1")
            ),
        )
        return exported

    @cached_property
    def _hierarchy(self) -> Hierarchy:
        return Hierarchy(self._inputs["places"])

    @cached_property
    def _grid_entries(self) -> DataFrame:
        return materialize(parse_grid_entries(self._inputs["source_files"]))

    @cached_property
    def _grid(self) -> Grid:
        return Grid(get_latest_grid_points(self._grid_entries))

    def _snapped(self, build_rows: Callable[[], DataFrame]) -> DataFrame:
        grid, rows = run_concurrently(self._run.spark, lambda: self._grid, build_rows)
        return grid.snap(rows)

    def _while_listing(
        self, name: str, side_output: DataFrame, task: Callable[[], DataFrame]
    ) -> DataFrame:
        return run_concurrently(
            self._run.spark, task, lambda: self._run.set_aside(name, side_output)
        )[0]

    def _export(self, name: str, rows: DataFrame) -> DataFrame:
        return write_csv(
            with_audit_columns(rows, self._run_time), f"{self._folder}/{name}"
        )


def _to_directory_rows(table_name: str, rows: DataFrame) -> DataFrame:
    column_mapping = (
        {"parent_id": PARENT_REFERENCES[table_name][0]}
        if table_name in PARENT_REFERENCES
        else {}
    )
    return conform_to_schema(
        rows.withColumn("table_name", F.lit(table_name)),
        DIRECTORY_SCHEMA,
        column_mapping,
    )


def _find_unresolved_ids(directory: DataFrame) -> DataFrame:
    """Return each table's parent and grid ids that are missing from their ``target`` table, with row counts."""
    when_clauses = " ".join(
        f"WHEN '{name}' THEN '{parent}'"
        for name, (_, parent) in PARENT_REFERENCES.items()
    )
    foreign_keys_expr = f"stack(2, CASE table_name {when_clauses} END, parent_id, 'grid', coordinate_id) AS (target, id)"
    references = (
        directory.selectExpr("table_name", foreign_keys_expr)
        .dropna()
        .groupBy("table_name", "target", "id")
        .count()
    )
    return references.join(
        directory.selectExpr("table_name AS target", "id").distinct(),
        ["target", "id"],
        "left_anti",
    )
