"""Entry points for the location jobs and reports, each run against a directory of input tables.

They use a fixed run timestamp, write only to scratch directories and return a DataFrame. To change the settings
or keep the exports, call the underlying functions directly.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from almanac.places import areas
from almanac.places.clustering import cluster_places
from almanac.places.grid import parse_grid_entries
from almanac.places.hierarchy import Hierarchy, find_name_conflicts
from almanac.places.stations import get_observing_stations, parse_station_entries
from almanac.plans.location_tables import LocationTables
from almanac.scratch import materialize, create_scratch_folder
from almanac.sources.inputs import Inputs
from almanac.sources.store import Store
from almanac.weather.locations import filter_active

RUN_TIME = datetime(2024, 1, 30, 7, 30)


def _location_tables(spark: SparkSession, data_dir: str) -> LocationTables:
    run = Store.scratch(spark).run("location_tables")
    return LocationTables(
        run, Inputs(spark, data_dir), create_scratch_folder(spark, "export"), RUN_TIME
    )


def location_tables_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all six location tables from raw files, export them as CSV and read them back as one DataFrame."""
    return _location_tables(spark, data_dir).refresh()


def build_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the forecast grid table from JSON documents keyed by point id."""
    return _location_tables(spark, data_dir).grid()


def build_location_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the place list with province, district and subdistrict ids assigned in first-seen order."""
    return _location_tables(spark, data_dir).numbered_places()


def build_provinces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the province table with postal codes, coordinates, region and nearest grid point. Also writes the regions."""
    tables = _location_tables(spark, data_dir)
    tables.regions()
    return tables.provinces()


def build_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the district table: geocode each district, apply manual corrections and snap to the grid."""
    return _location_tables(spark, data_dir).districts()


def build_subdistricts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the subdistrict table with full English and Thai addresses and the nearest grid point."""
    return _location_tables(spark, data_dir).subdistricts()


def build_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the station table with numeric coordinates and a province id looked up by Thai name."""
    return _location_tables(spark, data_dir).stations()


def grid_file_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all grid file entries, including superseded ones, with the reason for any rejected entry or file."""
    return parse_grid_entries(Inputs(spark, data_dir)["source_files"])


def geocode_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return geocoded or manually corrected coordinates for each province and district name, including unmatched ones."""
    inputs = Inputs(spark, data_dir)
    return areas.resolve_positions(inputs["places"], inputs["geocodes"])


def province_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and region for each province spelling in the place list, including those with no region."""
    inputs = Inputs(spark, data_dir)
    province_counts = (
        inputs["places"]
        .groupBy("province")
        .count()
        .withColumnRenamed("count", "place_rows")
    )
    return areas.assign_regions(province_counts, inputs["regions"], "province")


def nearest_coordinate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each place's nearest active forecast location and the squared distance to it."""
    inputs = Inputs(spark, data_dir)
    snapped = areas.with_nearest_location(
        inputs["places"], filter_active(inputs["coordinates"])
    )
    return snapped.select("row_no", "coordinate_id", "distance2")


def station_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station, keyed as in the observation feed, with its coordinates and nearest forecast location."""
    inputs = Inputs(spark, data_dir)
    stations = materialize(
        get_observing_stations(parse_station_entries(inputs["source_files"]))
    )
    return areas.with_nearest_location(stations, inputs["coordinates"]).drop(
        "distance2"
    )


def hierarchy_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the names in the place list that make a province or district lookup ambiguous."""
    return find_name_conflicts(Inputs(spark, data_dir)["places"])


def geocode_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each district's distance from its subdistricts' median coordinates, flagging any to correct manually."""
    inputs = Inputs(spark, data_dir)
    return areas.audit_geocodes(Hierarchy(inputs["places"]), inputs["geocodes"])


def cluster_forecast_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed one forecast point per province and refine the points with up to ten k-means iterations over the places."""
    return cluster_places(Inputs(spark, data_dir)["places"])
