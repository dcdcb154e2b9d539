"""Build the province, district and subdistrict tables, and map places to forecast locations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almanac.functions.numbers import has_valid_coordinates, squared_distance
from almanac.functions.text import concat_ws_strict
from almanac.operators.dedupe import last_per_key
from almanac.operators.lookup import skew_safe_join
from almanac.operators.merge import has_non_null_key
from almanac.operators.nearest import NearestJoin
from almanac.operators.numbering import exact_medians
from almanac.places.hierarchy import DISTRICT_KEY, PROVINCE_KEY, Hierarchy
from almanac.schemas import POSITION

# Country suffix for English and Thai addresses.
COUNTRY_EN = "Thailand"
COUNTRY_TH = "ประเทศไทย"

SUSPECT_DISTANCE_DEGREES = 0.5

# Postal codes are sorted in blocks of 2^16 source rows.
ROW_BLOCK_BITS = 16


def names_to_geocode(places: DataFrame) -> DataFrame:
    """Return the distinct English province and district names in a place list as ``name_en``."""
    return (
        places.selectExpr("explode(array(province, district)) AS name_en")
        .dropna()
        .distinct()
    )


def geocoder_query(name_col: str) -> Column:
    """Build the geocoder query string from a place's English name."""
    return concat_ws_strict(", ", name_col, f"'{COUNTRY_EN}'")


def _apply_latest_geocode(
    rows: DataFrame, geocodes: DataFrame, origin: str, query: Column, flag_col: str
) -> DataFrame:
    """Overwrite coordinates with the latest valid geocode for ``query`` from ``origin``; ``flag_col`` marks matches."""
    latest_geocodes = last_per_key(
        geocodes.where((F.col("origin") == origin) & has_valid_coordinates()),
        ["query_text"],
        ["geocode_id"],
    )
    joined = skew_safe_join(
        rows.withColumn("query_text", query),
        latest_geocodes.select("query_text", F.struct(*POSITION).alias("answer")),
        ["query_text"],
    )
    updated_coords = {name: F.coalesce(f"answer.{name}", name) for name in POSITION}
    return joined.withColumns(
        {**updated_coords, flag_col: F.col("answer").isNotNull()}
    ).drop("query_text", "answer")


def geocode(rows: DataFrame, geocodes: DataFrame) -> DataFrame:
    """Add the stored coordinates for ``name_en``. Unmatched rows default to (0, 0) with ``geocoded`` set to false."""
    with_defaults = rows.withColumns(dict.fromkeys(POSITION, F.lit(0.0)))
    return _apply_latest_geocode(
        with_defaults, geocodes, "geocoder", geocoder_query("name_en"), "geocoded"
    )


def apply_corrections(rows: DataFrame, geocodes: DataFrame) -> DataFrame:
    """Override the coordinates of rows whose ``name_en`` has a manual correction, and flag them as ``corrected``."""
    return _apply_latest_geocode(
        rows, geocodes, "manual", F.col("name_en"), "corrected"
    )


def resolve_positions(places: DataFrame, geocodes: DataFrame) -> DataFrame:
    """Return the final coordinates per ``level`` and ``name_en``. Manual corrections apply only to districts."""
    provinces, districts = (
        geocode(
            places.select(F.lit(level).alias("level"), F.col(level).alias("name_en"))
            .dropna()
            .distinct(),
            geocodes,
        )
        for level in ("province", "district")
    )
    return provinces.withColumn("corrected", F.lit(False)).unionByName(
        apply_corrections(districts, geocodes)
    )


def assign_regions(rows: DataFrame, regions: DataFrame, province_col: str) -> DataFrame:
    """Add ``region_id``: the lowest id of any region listing the exact province name, or an empty string if none does."""
    region_provinces = regions.select(
        "id", F.explode("provinces").alias(province_col)
    ).dropna()
    region_lookup = region_provinces.groupBy(province_col).agg(
        F.min("id").alias("region_id")
    )
    return skew_safe_join(rows, region_lookup, [province_col]).fillna("", ["region_id"])


def collect_postal_codes(places: DataFrame) -> DataFrame:
    """Collect each province's postal codes in source row order, keeping duplicates and nulls.

    Blocks of rows are sorted in parallel, so the final per-province aggregation only concatenates their arrays.
    """
    blocks = places.groupBy(
        *PROVINCE_KEY, F.shiftright("row_no", ROW_BLOCK_BITS).alias("stretch")
    ).agg(
        F.expr(
            "sort_array(collect_list(struct(row_no, postal_code))).postal_code AS codes"
        )
    )
    return blocks.groupBy(*PROVINCE_KEY).agg(
        F.expr(
            "flatten(sort_array(collect_list(struct(stretch, codes))).codes) AS postal_code"
        )
    )


def provinces(
    hierarchy: Hierarchy, geocodes: DataFrame, regions: DataFrame
) -> DataFrame:
    """Return the provinces that have both an English and a Thai name, with their coordinates and region."""
    valid_provinces = hierarchy.provinces.where(has_non_null_key(PROVINCE_KEY))
    province_rows = valid_provinces.selectExpr(
        "province_id AS id", "province_thai AS name_th", "province AS name_en"
    )
    return assign_regions(geocode(province_rows, geocodes), regions, "name_en")


def with_postal_codes(province_rows: DataFrame, hierarchy: Hierarchy) -> DataFrame:
    """Add the ``postal_code`` array after the name columns. Call this last so other steps don't carry the array."""
    postal_codes = collect_postal_codes(
        hierarchy.places.where(has_non_null_key(PROVINCE_KEY))
    ).toDF("name_en", "name_th", "postal_code")
    leading_cols = ["id", "name_th", "name_en", "postal_code"]
    other_cols = [name for name in province_rows.columns if name not in leading_cols]
    return province_rows.join(postal_codes, ["name_en", "name_th"]).select(
        *leading_cols, *other_cols
    )


def districts(hierarchy: Hierarchy, geocodes: DataFrame) -> DataFrame:
    """Return all districts with coordinates from a manual correction, falling back to the geocoder and then (0, 0)."""
    district_rows = hierarchy.districts.selectExpr(
        "district_id AS id",
        "postal_code",
        "district_thai AS name_th",
        "district AS name_en",
        "row_no",
    )
    return apply_corrections(geocode(district_rows, geocodes), geocodes)


def with_parent_province(district_rows: DataFrame, hierarchy: Hierarchy) -> DataFrame:
    """Replace each district's first ``row_no`` with the ``province_id`` of that row."""
    first_rows = district_rows.join(
        hierarchy.places.select("row_no", *PROVINCE_KEY), "row_no"
    )
    with_ids = skew_safe_join(
        first_rows, hierarchy.provinces.drop("row_no"), PROVINCE_KEY
    )
    return with_ids.select(
        *("province_id" if name == "row_no" else name for name in district_rows.columns)
    )


def subdistricts(hierarchy: Hierarchy) -> DataFrame:
    """Return the rows whose province is in the province table, with full English and Thai addresses."""
    address_en = concat_ws_strict(
        ", ", "subdistrict", "district", "province", f"'{COUNTRY_EN}'"
    )
    address_th = concat_ws_strict(
        ", ", "subdistrict_thai", "district_thai", "province_thai", f"'{COUNTRY_TH}'"
    )
    return hierarchy.rows.where(has_non_null_key(PROVINCE_KEY)).select(
        F.col("subdistrict_id").alias("id"),
        "province_id",
        "district_id",
        "postal_code",
        F.col("subdistrict").alias("name_en"),
        F.col("subdistrict_thai").alias("name_th"),
        *POSITION,
        address_en.alias("full_address_eng"),
        address_th.alias("full_address_th"),
    )


def parentless_subdistricts(hierarchy: Hierarchy) -> DataFrame:
    """Return the rows excluded from the subdistrict table because their English or Thai province name is null."""
    return hierarchy.rows.where(~has_non_null_key(PROVINCE_KEY))


def audit_geocodes(
    hierarchy: Hierarchy,
    geocodes: DataFrame,
    threshold_degrees: float = SUSPECT_DISTANCE_DEGREES,
) -> DataFrame:
    """Compute each district's distance from the median coordinates of its places, and flag outliers as ``suspect``."""
    valid_places = skew_safe_join(
        hierarchy.places.where(has_valid_coordinates()),
        hierarchy.districts.drop("row_no"),
        DISTRICT_KEY,
        "inner",
    )
    unpivoted = valid_places.unpivot(
        [F.col("district_id").alias("id"), "row_no"], list(POSITION), "axis", "degrees"
    )
    median_coords = (
        exact_medians(unpivoted, ["id", "axis"], "degrees", "row_no")
        .groupBy("id")
        .agg(
            F.max("count").alias("located_places"),
            *(
                F.expr(f"max(median) FILTER (WHERE axis = '{axis}') AS centre_{axis}")
                for axis in POSITION
            ),
        )
    )
    distance = F.sqrt(
        squared_distance("latitude - centre_latitude", "longitude - centre_longitude")
    )
    return (
        districts(hierarchy, geocodes)
        .select("id", "name_en", *POSITION)
        .join(median_coords, "id", "left")
        .fillna(0, ["located_places"])
        .withColumns({"distance": distance, "suspect": distance > threshold_degrees})
    )


def with_nearest_location(rows: DataFrame, coordinates: DataFrame) -> DataFrame:
    """Add ``coordinate_id`` and ``distance2`` for the nearest location in ``coordinates``, breaking ties by lowest id."""
    candidates = coordinates.selectExpr("id AS coordinate_id", *POSITION)
    return NearestJoin(candidates, ["coordinate_id"]).attach_to(
        rows, "coordinate_id", "distance2"
    )


def map_locations_to_areas(
    coordinates: DataFrame, places: DataFrame, regions: DataFrame
) -> DataFrame:
    """Map each ``coordinate_id`` with valid coordinates to the ``province`` and ``region_id`` of its nearest place."""
    candidates = places.where("province IS NOT NULL").select(
        "row_no", "province", *POSITION
    )
    valid_locations = coordinates.where(has_valid_coordinates()).selectExpr(
        "id AS coordinate_id", *POSITION
    )
    matched = (
        NearestJoin(candidates, ["row_no"])
        .attach_to(valid_locations, "province")
        .where("province IS NOT NULL")
    )
    return assign_regions(matched.drop(*POSITION), regions, "province")
