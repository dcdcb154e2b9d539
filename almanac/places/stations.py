"""Parse landed station lists and build the weather station tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac.functions.documents import (
    json_type,
    json_scalar_to_string,
    parse_json_body,
)
from almanac.functions.numbers import has_valid_coordinates, parse_number
from almanac.functions.text import trim_whitespace
from almanac.operators.dedupe import last_per_key
from almanac.operators.lookup import skew_safe_join
from almanac.operators.merge import has_non_null_key
from almanac.places.hierarchy import PROVINCE_KEY, Hierarchy
from almanac.schemas import POSITION, columns_of_type

# Output column name -> source field name in the station list.
TEXT_FIELDS = {
    "id": "StationID",
    "wmo_station_number": "WmoCode",
    "name_th": "StationNameThai",
    "name_en": "StationNameEnglish",
    "province_thai": "Province",
}
POSITION_FIELDS = {"latitude": "Latitude", "longitude": "Longitude"}

STATION_ORDER = ("file_id", "entry_no")


def parse_station_entries(source_files: DataFrame) -> DataFrame:
    """Parse station lists into one typed row per station. A file with no stations yields a null ``entry_no`` row."""
    entry_schema = columns_of_type(
        "variant", (*TEXT_FIELDS.values(), *POSITION_FIELDS.values())
    )
    file_columns = ("file_id", "file_path")
    entries = parse_json_body(
        source_files.where("kind = 'stations'"), {"Station": [entry_schema]}
    ).selectExpr(
        *file_columns,
        "document IS NOT NULL AS well_formed",
        "posexplode_outer(document.Station) AS (position, entry)",
    )
    names_are_text = (json_type("entry.StationNameThai") == "text") & (
        json_type("entry.Province") == "text"
    )
    return entries.select(
        *file_columns,
        "well_formed",
        F.expr("if(entry IS NULL, NULL, position) AS entry_no"),
        *(
            json_scalar_to_string(f"entry.{field}").alias(name)
            for name, field in TEXT_FIELDS.items()
        ),
        *(
            parse_number(f"string(entry.{field})").alias(name)
            for name, field in POSITION_FIELDS.items()
        ),
        names_are_text.alias("names_are_text"),
    )


def province_ids_by_thai_name(hierarchy: Hierarchy) -> DataFrame:
    """Return the first ``province_id`` (by ``row_no``) and the id count (``ids``) for each Thai province name."""
    named_provinces = hierarchy.provinces.where(has_non_null_key(PROVINCE_KEY))
    return named_provinces.groupBy("province_thai").agg(
        F.min_by("province_id", "row_no").alias("province_id"),
        F.count("*").alias("ids"),
    )


def build_station_table(entries: DataFrame, hierarchy: Hierarchy) -> DataFrame:
    """Return all stations, including duplicates, with ``province_id`` looked up by Thai province name."""
    stations = skew_safe_join(
        entries.where("entry_no IS NOT NULL"),
        province_ids_by_thai_name(hierarchy),
        ["province_thai"],
    )
    return stations.select(
        *STATION_ORDER,
        "id",
        "wmo_station_number",
        *POSITION,
        "name_th",
        "name_en",
        "province_id",
    )


def get_observing_stations(entries: DataFrame) -> DataFrame:
    """Return the latest valid entry per trimmed station name and province, the observation feed's join key."""
    trimmed = entries.where(F.col("names_are_text") & has_valid_coordinates()).select(
        trim_whitespace("name_th").alias("station_name_th"),
        trim_whitespace("province_thai").alias("province"),
        F.col("id").alias("station_id"),
        *POSITION,
        *STATION_ORDER,
    )
    valid_stations = trimmed.where("station_name_th != '' AND province != ''")
    return last_per_key(
        valid_stations, ["station_name_th", "province"], STATION_ORDER
    ).drop(*STATION_ORDER)
