"""Independent DuckDB SQL reference implementations of the location queries, run against the input tables."""

from almanac.functions.duckdb_sql import (
    HAS_VALID_COORDINATES,
    squared_distance,
    document,
    elements,
    nearest_value,
    parse_number,
    trim_whitespace,
    nan_to_null,
)

_AUDIT_TIMES = "TIMESTAMP '2024-01-30 07:30:00' AS created_at, TIMESTAMP '2024-01-30 07:30:00' AS updated_at"
_GRID_POINT = (
    f"{nearest_value('area', 'grid', 'c.id', 'c.file_id, c.entry_no')} AS coordinate_id"
)
ACTIVE_COORDINATES = "(FROM coordinates WHERE is_active)"

_GRID = f"""
raw_entries AS (
    SELECT file_id, file_path, unnest(json_keys(points)) AS key, unnest(json_extract(points, '$.*')) AS point,
        (generate_subscripts(json_keys(points), 1) - 1)::INT AS entry_no
    FROM (SELECT *, ({document("body")}) -> 'coordinates' AS points FROM source_files WHERE kind = 'grid')
),
grid_entries AS (
    SELECT file_id, entry_no, file_path, 'COOR' || key AS id,
        round_even({parse_number("(point ->> 'latitude')")} * 1e6, 0) / 1e6 AS latitude,
        round_even({parse_number("(point ->> 'longitude')")} * 1e6, 0) / 1e6 AS longitude,
        CASE WHEN latitude IS NULL AND (point ->> 'latitude') IS NOT NULL THEN 'unreadable_latitude'
            WHEN longitude IS NULL AND (point ->> 'longitude') IS NOT NULL THEN 'unreadable_longitude' END AS problem
    FROM raw_entries
),
grid AS (
    FROM grid_entries WHERE problem IS NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_id DESC, entry_no DESC) = 1
)"""

_HIERARCHY = f"""
hierarchy AS (
    SELECT * EXCLUDE (province_row, district_row) REPLACE ({nan_to_null("latitude", "longitude")}),
        'PROV' || dense_rank() OVER (ORDER BY province_row) AS province_id,
        'DIST' || dense_rank() OVER (ORDER BY district_row) AS district_id,
        'SUBDIST' || row_number() OVER (ORDER BY row_no) AS subdistrict_id
    FROM (
        SELECT *, min(row_no) OVER (PARTITION BY province, province_thai) AS province_row,
            min(row_no) OVER (PARTITION BY district, postal_code, district_thai) AS district_row
        FROM places)
)"""

_AREAS = f"""{_HIERARCHY},
answers AS (
    FROM geocodes WHERE {HAS_VALID_COORDINATES}
    QUALIFY row_number() OVER (PARTITION BY origin, query_text ORDER BY geocode_id DESC) = 1
),
provinces AS (
    SELECT p.*, coalesce(latitude, 0) AS latitude, coalesce(longitude, 0) AS longitude, origin IS NOT NULL AS geocoded,
        coalesce((SELECT min(r.id) FROM regions r WHERE list_contains(r.provinces, p.name_en)), '') AS region_id
    FROM (
        SELECT province_id AS id, province_thai AS name_th, province AS name_en,
            list(postal_code ORDER BY row_no) AS postal_code
        FROM hierarchy WHERE province IS NOT NULL AND province_thai IS NOT NULL GROUP BY 1, 2, 3) p
    LEFT JOIN answers ON origin = 'geocoder' AND query_text = name_en || ', Thailand'
),
districts AS (
    SELECT district_id AS id, postal_code, district_thai AS name_th, district AS name_en, province_id,
        coalesce(m.latitude, g.latitude, 0) AS latitude, coalesce(m.longitude, g.longitude, 0) AS longitude,
        g.origin IS NOT NULL AS geocoded, m.origin IS NOT NULL AS corrected
    FROM (FROM hierarchy QUALIFY row_number() OVER (PARTITION BY district_id ORDER BY row_no) = 1)
    LEFT JOIN answers g ON g.origin = 'geocoder' AND g.query_text = district || ', Thailand'
    LEFT JOIN answers m ON m.origin = 'manual' AND m.query_text = district
),
subdistricts AS (
    SELECT subdistrict_id AS id, province_id, district_id, postal_code, subdistrict AS name_en,
        subdistrict_thai AS name_th, latitude, longitude,
        subdistrict || ', ' || district || ', ' || province || ', Thailand' AS full_address_eng,
        subdistrict_thai || ', ' || district_thai || ', ' || province_thai || ', ประเทศไทย' AS full_address_th
    FROM hierarchy WHERE province IS NOT NULL AND province_thai IS NOT NULL
)"""


def _json_scalar(field: str) -> str:
    return f"CASE WHEN json_type(entry, '$.{field}') NOT IN ('OBJECT', 'ARRAY') THEN entry ->> '{field}' END"


STATIONS = f"""
listed_stations AS (
    SELECT file_id, entry_no, {_json_scalar("StationID")} AS id, {_json_scalar("WmoCode")} AS wmo_station_number,
        {parse_number("(entry ->> 'Latitude')")} AS latitude, {parse_number("(entry ->> 'Longitude')")} AS longitude,
        {_json_scalar("StationNameThai")} AS name_th, {_json_scalar("StationNameEnglish")} AS name_en,
        {_json_scalar("Province")} AS province_thai,
        json_type(entry, ['$.StationNameThai', '$.Province']) = ['VARCHAR', 'VARCHAR'] AS names_are_text
    FROM (
        SELECT file_id, {elements(f"({document('body')}) -> 'Station'", "entry", "entry_no")}
        FROM source_files WHERE kind = 'stations')
    WHERE json_type(entry) = 'OBJECT'
),
observing_stations AS (
    SELECT {trim_whitespace("name_th")} AS station_name_th, {trim_whitespace("province_thai")} AS province, id AS station_id,
        latitude, longitude, {nearest_value("s", "coordinates", "c.id", "c.id")} AS coordinate_id
    FROM listed_stations s WHERE {HAS_VALID_COORDINATES} AND names_are_text AND station_name_th != '' AND province != ''
    QUALIFY row_number() OVER (PARTITION BY station_name_th, province ORDER BY file_id DESC, entry_no DESC) = 1
)"""

GRID_TABLE = f"WITH {_GRID} SELECT id, latitude, longitude, {_AUDIT_TIMES} FROM grid"
NUMBERED_PLACES = f"WITH {_HIERARCHY} FROM hierarchy"
PROVINCE_TABLE = f"WITH {_GRID}, {_AREAS} SELECT *, {_GRID_POINT}, {_AUDIT_TIMES} FROM provinces area"
DISTRICT_TABLE = f"WITH {_GRID}, {_AREAS} SELECT *, {_GRID_POINT}, {_AUDIT_TIMES} FROM districts area"
SUBDISTRICT_TABLE = f"WITH {_GRID}, {_AREAS} SELECT *, {_GRID_POINT}, {_AUDIT_TIMES} FROM subdistricts area"

GRID_ENTRIES = f"""
WITH {_GRID} FROM grid_entries
UNION ALL BY NAME
SELECT file_id, file_path, 'malformed_file' AS problem FROM source_files
WHERE kind = 'grid' AND json_type({document("body")}) IS DISTINCT FROM 'OBJECT'
"""

GEOCODED_NAMES = f"""
WITH {_AREAS}
SELECT level, name_en, coalesce(m.latitude, g.latitude, 0) AS latitude,
    coalesce(m.longitude, g.longitude, 0) AS longitude, g.origin IS NOT NULL AS geocoded,
    m.origin IS NOT NULL AS corrected
FROM (SELECT 'province' AS level, province AS name_en FROM places UNION SELECT 'district', district FROM places)
LEFT JOIN answers g ON g.origin = 'geocoder' AND g.query_text = name_en || ', Thailand'
LEFT JOIN answers m ON m.origin = 'manual' AND m.query_text = name_en AND level = 'district'
WHERE name_en IS NOT NULL"""

STATION_TABLE = f"""
WITH {STATIONS}, {_HIERARCHY}
SELECT * EXCLUDE (province_thai, names_are_text),
    (SELECT arg_min(province_id, row_no) FROM hierarchy h
     WHERE h.province_thai = s.province_thai AND province IS NOT NULL) AS province_id,
    {_AUDIT_TIMES}
FROM listed_stations s"""

LOCATION_DIRECTORY = f"""
SELECT table_name, id, parent_id, name_en, name_th, latitude, longitude, coordinate_id FROM (
    SELECT 'grid' AS table_name, * FROM ({GRID_TABLE})
    UNION ALL BY NAME SELECT 'regions' AS table_name, id, name_en, name_th FROM regions
    UNION ALL BY NAME SELECT 'provinces' AS table_name, region_id AS parent_id, * EXCLUDE (postal_code)
        FROM ({PROVINCE_TABLE})
    UNION ALL BY NAME SELECT 'districts' AS table_name, province_id AS parent_id, * FROM ({DISTRICT_TABLE})
    UNION ALL BY NAME SELECT 'subdistricts' AS table_name, district_id AS parent_id, * FROM ({SUBDISTRICT_TABLE})
    UNION ALL BY NAME SELECT 'stations' AS table_name, province_id AS parent_id, * FROM ({STATION_TABLE}))"""

NEAREST_ACTIVE_LOCATIONS = f"""
SELECT row_no, {nearest_value("p", ACTIVE_COORDINATES, "c.id", "c.id")} AS coordinate_id,
    {nearest_value("p", ACTIVE_COORDINATES, squared_distance("p", "c"), "c.id")} AS distance2
FROM places p"""

OBSERVING_STATIONS = f"WITH {STATIONS} FROM observing_stations"

PROVINCE_REGIONS = """
SELECT province, count(*) AS place_rows,
    coalesce((SELECT min(id) FROM regions WHERE list_contains(provinces, province)), '') AS region_id
FROM places GROUP BY province"""

NAME_CONFLICTS = """
WITH lookups(kind, name, postal_code, value, row_no) AS (
    SELECT 'district_spelling', district, postal_code, district_thai, row_no FROM places
    UNION ALL SELECT 'district_parent', district, postal_code, province, row_no FROM places
    UNION ALL SELECT 'province_spelling', province, NULL, province_thai, row_no FROM places
    UNION ALL SELECT 'province_translation', province_thai, NULL, province, row_no FROM places
)
SELECT kind, min(first_row) AS first_row_no, name, postal_code, count(*) AS variants, sum(uses)::BIGINT AS place_rows,
    first(value ORDER BY uses DESC, first_row) AS usual_value
FROM (SELECT kind, name, postal_code, value, count(*) AS uses, min(row_no) AS first_row FROM lookups GROUP BY ALL)
GROUP BY kind, name, postal_code HAVING count(*) > 1"""

GEOCODE_DISTANCES = f"""
WITH {_AREAS},
centres AS (
    SELECT district_id AS id, count(*) AS located, median(latitude) AS latitude, median(longitude) AS longitude
    FROM hierarchy WHERE {HAS_VALID_COORDINATES} GROUP BY 1
)
SELECT id, name_en, d.latitude, d.longitude, coalesce(located, 0) AS located_places, c.latitude AS centre_latitude,
    c.longitude AS centre_longitude, sqrt({squared_distance("d", "c")}) AS distance, distance > 0.5 AS suspect
FROM districts d LEFT JOIN centres c USING (id)"""
