"""Independent DuckDB SQL reference implementations of the weather queries, run against the input tables.

DuckDB can't parse XML, so the statements in the last section also require the ``xml_payloads`` table.
It holds each XML payload's ``payload_id`` and, unless the payload is malformed, its content as a JSON ``body``.
"""

from almanac.functions.duckdb_sql import (
    HAS_VALID_COORDINATES,
    COMPASS_POINTS_SQL,
    compass_label,
    squared_distance,
    document,
    elements,
    parse_local_time,
    nearest_value,
    parse_number,
    compass_sector,
    trim_whitespace,
    nan_to_null,
)
from almanac.places.duckdb_sql import ACTIVE_COORDINATES, STATIONS
from almanac.schemas import CONTINUOUS_MEASURES, FORECAST_VALUES, WIND_LEVELS

VALUE_COLUMNS_SQL = ", ".join(FORECAST_VALUES)
LATEST_FIRST_ORDER = "run_ts DESC, response_id DESC, block_no DESC, step_no DESC"
AUDIT_TIMESTAMPS_SQL = "date_trunc('second', run_ts) AS created_at, date_trunc('second', run_ts) AS updated_at"
_KEY_COLUMNS = "coordinate_id, forecast_datetime"
_FETCH_KEY_COLUMNS = "feed, run_ts, coordinate_id"
_ROW_COLUMNS = f"{_KEY_COLUMNS}, {VALUE_COLUMNS_SQL}, created_at, updated_at"

STEPS_CTES = f"""
calls AS (SELECT *, CASE WHEN status = 200 THEN {document("body")} END AS doc
    FROM (SELECT DISTINCT * FROM forecast_responses)),
blocks AS (SELECT response_id, {_FETCH_KEY_COLUMNS}, lat, lon, {elements("doc -> 'WeatherForecasts'", "block", "block_no")}
    FROM calls),
raw_steps AS (
    SELECT *, step -> 'data' AS data FROM (
        SELECT * EXCLUDE (block), block -> 'location' AS location, {elements("block -> 'forecasts'", "step", "step_no")}
        FROM blocks)
    WHERE json_type(step) = 'OBJECT'
),
steps AS (
    SELECT * REPLACE (CASE WHEN cond = floor(cond) THEN try_cast(cond AS INT) END AS cond,
        coalesce(wdfn, {compass_label("wd10m")}) AS wdfn)
    FROM (
        SELECT response_id, block_no, step_no, {_FETCH_KEY_COLUMNS},
            coalesce({parse_number("(location ->> 'lat')")}, lat) AS lat,
            coalesce({parse_number("(location ->> 'lon')")}, lon) AS lon,
            {parse_local_time("(step ->> 'time')")} AS forecast_datetime,
            {", ".join(parse_number(f"(data ->> '{name}')") + f" AS {name}" for name in (*CONTINUOUS_MEASURES, "cond"))},
            data ->> 'wdfn' AS wdfn
        FROM raw_steps)
)"""

_LOAD_CTES = f"""{STEPS_CTES},
outcomes AS (
    SELECT response_id, {_FETCH_KEY_COLUMNS}, request_date, request_hour, attempts::INT AS attempts, status,
        coalesce(json_type(doc) = 'OBJECT', false) AS ok, [0, 1, 2.5][attempts]::DOUBLE AS backoff_seconds
    FROM (
        SELECT *, row_number() OVER request AS attempts, lead(response_id) OVER request IS NULL AS is_last,
            coalesce(status != 429 AND status < 500, false) AS is_final,
            count(*) FILTER (status != 429 AND status < 500) OVER request AS finals
        FROM calls WINDOW request AS (PARTITION BY {_FETCH_KEY_COLUMNS}, request_date, request_hour ORDER BY response_id))
    WHERE attempts <= 3 AND ((is_final AND finals = 1) OR (finals = 0 AND (is_last OR attempts = 3)))
),
fetches AS (
    SELECT {_FETCH_KEY_COLUMNS}, bool_and(ok) AND coordinate_id IN (SELECT id FROM coordinates WHERE {HAS_VALID_COORDINATES}) AS is_accepted
    FROM outcomes GROUP BY {_FETCH_KEY_COLUMNS}
),
accepted AS (
    SELECT steps.*, {AUDIT_TIMESTAMPS_SQL} FROM steps JOIN fetches USING ({_FETCH_KEY_COLUMNS})
    WHERE is_accepted AND forecast_datetime IS NOT NULL AND response_id IN (SELECT response_id FROM outcomes)
),
batch AS (
    SELECT *, row_number() OVER (PARTITION BY {_KEY_COLUMNS} ORDER BY {LATEST_FIRST_ORDER}) AS age,
        count(*) OVER (PARTITION BY {_KEY_COLUMNS}) AS versions
    FROM accepted WHERE feed = 'hourly'
),
hourly AS (SELECT {_ROW_COLUMNS} FROM batch WHERE age = 1 UNION ALL FROM weather_forecast ANTI JOIN batch USING ({_KEY_COLUMNS})),
ten_day AS (
    SELECT coordinate_id, forecast_datetime::DATE AS forecast_date, {VALUE_COLUMNS_SQL}, created_at, updated_at
    FROM accepted WHERE feed = 'daily'
    QUALIFY row_number() OVER (PARTITION BY coordinate_id, forecast_date ORDER BY {LATEST_FIRST_ORDER}) = 1
)"""


def _build_quality_check_sql(table: str, since: str) -> str:
    return f"""
    SELECT count(*) AS recent_records, 100 * count(tc) / nullif(count(*), 0) AS temperature_pct,
        100 * count(rh) / nullif(count(*), 0) AS humidity_pct, 100 * count(slp) / nullif(count(*), 0) AS pressure_pct,
        (temperature_pct + humidity_pct + pressure_pct) / 3 AS quality_score,
        100 - least(temperature_pct, humidity_pct, pressure_pct) AS missing_pct,
        recent_records >= 100 AND quality_score >= 80 AND missing_pct <= 20 AS passed
    FROM {table} WHERE created_at >= '{since}'"""


FORECAST_STEPS = f"WITH {STEPS_CTES} FROM steps"
REQUEST_OUTCOMES = f"WITH {_LOAD_CTES} FROM outcomes"
HOURLY_TABLE = f"WITH {_LOAD_CTES} FROM hourly"
TEN_DAY_TABLE = f"WITH {_LOAD_CTES} FROM ten_day"

DATABASE_FORECASTS = f"""
WITH {_LOAD_CTES}
SELECT unnest(['hourly', 'mirror']) AS table_name, coordinate_id, forecast_datetime AS valid_time, {VALUE_COLUMNS_SQL},
    created_at, updated_at
FROM batch WHERE age = 1
UNION ALL SELECT 'ten_day', coordinate_id, forecast_date::TIMESTAMP, {VALUE_COLUMNS_SQL}, created_at, updated_at FROM ten_day"""

VIEW_READINGS = f"""
WITH {_LOAD_CTES},
seen AS (
    SELECT 'before' AS reading, DATE '2024-01-30' AS today, * FROM weather_forecast
    UNION ALL SELECT 'loaded', DATE '2024-01-30', * FROM hourly
    UNION ALL SELECT 'next_day', DATE '2024-01-31', * FROM hourly
)
SELECT reading, view_name, date, count(*) AS total_records, count(tc) AS records_with_temperature,
    count(rh) AS records_with_humidity, count(slp) AS records_with_pressure
FROM (
    SELECT *, 'latest_forecasts' AS view_name, forecast_datetime::DATE AS date FROM seen
    WHERE forecast_datetime >= today AND coordinate_id IN (SELECT id FROM coordinates WHERE is_active)
    UNION ALL SELECT *, 'forecast_data_quality', created_at::DATE FROM seen WHERE created_at >= today - 7)
GROUP BY ALL"""

ACCEPTED_STEPS = f"""
WITH {_LOAD_CTES}
SELECT feed, run_ts, response_id, block_no, step_no, {_ROW_COLUMNS} FROM accepted WHERE feed IN ('hourly', 'daily')"""

FETCHES_WITH_FIVE_FIELDS = f"""
WITH {STEPS_CTES},
chosen AS (
    SELECT id AS coordinate_id, if((SELECT bool_or(is_active) FROM coordinates), 'active', 'default') AS source
    FROM coordinates WHERE {HAS_VALID_COORDINATES} AND if(source = 'active', is_active, id BETWEEN 1 AND 5)
),
fetches AS (
    SELECT DISTINCT {_FETCH_KEY_COLUMNS}, source FROM calls JOIN chosen USING (coordinate_id) WHERE feed IN ('hourly', 'daily')
),
planned AS (
    SELECT {_FETCH_KEY_COLUMNS}, source, run_ts::DATE AS request_date, -1 AS hour FROM fetches WHERE feed = 'daily'
    UNION ALL
    SELECT {_FETCH_KEY_COLUMNS}, source, run_ts::DATE + (h // 24)::INT, h % 24
    FROM (SELECT *, unnest(range(hour(run_ts), hour(run_ts) + 48)) AS h FROM fetches WHERE feed = 'hourly')
    WHERE (h - if(h < 24, hour(run_ts), 0)) % 12 = 0
),
outcomes AS (
    SELECT {_FETCH_KEY_COLUMNS}, request_date, coalesce(request_hour, -1) AS hour, response_id, attempts, json_type(doc) AS kind
    FROM (SELECT *, rank() OVER (PARTITION BY {_FETCH_KEY_COLUMNS}, request_date, request_hour ORDER BY response_id) AS attempts
        FROM calls QUALIFY attempts <= 4)
    QUALIFY 1 = rank() OVER (PARTITION BY {_FETCH_KEY_COLUMNS}, request_date, request_hour
        ORDER BY if(status != 429 AND status < 500, attempts, 9 - attempts))
),
sent AS (
    SELECT *, kind IS DISTINCT FROM 'OBJECT' AS failed
    FROM planned LEFT JOIN outcomes USING ({_FETCH_KEY_COLUMNS}, request_date, hour)
    QUALIFY sum(failed::INT) OVER (PARTITION BY {_FETCH_KEY_COLUMNS} ORDER BY request_date, hour) = failed::INT
),
totals AS (
    SELECT {_FETCH_KEY_COLUMNS}, source, coalesce(sum(attempts), 0)::BIGINT AS calls,
        coalesce(sum(2 ** (attempts - 1) - 1), 0) AS backoff_seconds, NOT bool_or(failed) AS ok
    FROM sent GROUP BY {_FETCH_KEY_COLUMNS}, source
),
submitted AS (
    SELECT {_FETCH_KEY_COLUMNS}, list_count([tc, rh, rain, ws10m, wd10m]) AS measures, 1 = row_number() OVER (
        PARTITION BY feed, coordinate_id, if(feed = 'daily', forecast_datetime::DATE, forecast_datetime)
        ORDER BY {LATEST_FIRST_ORDER}) AS wins
    FROM steps JOIN totals USING ({_FETCH_KEY_COLUMNS})
    WHERE ok AND forecast_datetime IS NOT NULL AND response_id IN (SELECT response_id FROM sent)
)
SELECT {_FETCH_KEY_COLUMNS}, source, calls, backoff_seconds, ok, count(wins) AS rows_submitted,
    count(*) FILTER (wins) AS rows_stored, coalesce(sum(measures) FILTER (wins), 0)::BIGINT AS values_stored
FROM totals LEFT JOIN submitted USING ({_FETCH_KEY_COLUMNS}) GROUP BY ALL"""

MIRROR_TABLE_FOR_LISTED_LOCATIONS = f"""
WITH {_LOAD_CTES}
SELECT coordinate_id, forecast_datetime AS observation_datetime, {VALUE_COLUMNS_SQL}, created_at, updated_at
FROM batch WHERE age = 1 AND coordinate_id IN (678, 2994, 2789, 503)"""

HOURLY_TABLE_AFTER_INSERT_MISSING = f"""
WITH {_LOAD_CTES}
FROM weather_forecast UNION ALL SELECT {_ROW_COLUMNS} FROM batch ANTI JOIN weather_forecast USING ({_KEY_COLUMNS})
WHERE age = versions"""

HOURLY_TABLE_AFTER_PARTIAL_UPSERT = f"""
WITH {_LOAD_CTES},
inserted AS (
    SELECT *, 1 AS conflicts_from FROM weather_forecast
    UNION ALL SELECT {_ROW_COLUMNS}, 2 FROM batch ANTI JOIN weather_forecast USING ({_KEY_COLUMNS}) WHERE age = versions
)
SELECT i.* EXCLUDE (conflicts_from) REPLACE (
    {", ".join(f"if(versions > 0, b.{name}, i.{name}) AS {name}" for name in ("tc", "rh", "slp", "rain"))},
    if(versions >= conflicts_from, TIMESTAMP '2024-02-04 07:30:00', i.updated_at) AS updated_at)
FROM inserted i LEFT JOIN (FROM batch WHERE age = 1) b USING ({_KEY_COLUMNS})"""

INGEST_CYCLE_SUMMARY = f"""
WITH {_LOAD_CTES},
chosen AS (SELECT id AS coordinate_id FROM coordinates WHERE is_active AND {HAS_VALID_COORDINATES}),
submitted AS (FROM batch SEMI JOIN chosen USING (coordinate_id)),
loaded AS (SELECT {_ROW_COLUMNS} FROM submitted WHERE age = 1 UNION ALL
    FROM weather_forecast ANTI JOIN submitted USING ({_KEY_COLUMNS})),
tried AS (FROM fetches SEMI JOIN chosen USING (coordinate_id) WHERE feed = 'hourly')
SELECT (SELECT count(*) FROM chosen) AS locations, (SELECT count(*) FROM tried WHERE is_accepted) AS fetches_ok,
    (SELECT count(*) FROM tried WHERE NOT is_accepted) AS fetches_failed,
    (SELECT count(*) FROM submitted) AS rows_submitted, recent_records, quality_score, passed,
    (SELECT count(*) FROM loaded WHERE created_at < '2024-01-04') AS rows_deleted,
    (SELECT count(*) FROM loaded WHERE created_at >= '2024-01-04' OR created_at IS NULL) AS rows_left
FROM ({_build_quality_check_sql("loaded", "2024-01-27")})"""

FAILED_FETCHES = f"""
WITH {_LOAD_CTES}
SELECT * EXCLUDE (discarded_steps), CASE WHEN status IS NULL THEN 'network' WHEN status = 429 THEN 'rate_limited'
    WHEN status >= 500 THEN 'server_error' WHEN status = 200 THEN 'bad_body'
    ELSE 'refused' END AS reason, discarded_steps
FROM (
    SELECT {_FETCH_KEY_COLUMNS}, count(*) AS requests, count(*) FILTER (NOT ok) AS failed_requests,
        first(status ORDER BY ok, response_id) AS status, first(attempts ORDER BY ok, response_id) AS attempts,
        coalesce(sum(step_count), 0)::BIGINT AS discarded_steps
    FROM outcomes LEFT JOIN (SELECT response_id, count(*) AS step_count FROM raw_steps GROUP BY 1) USING (response_id)
    GROUP BY {_FETCH_KEY_COLUMNS} HAVING NOT bool_and(ok))"""

LOAD_METRICS = f"""
WITH {_LOAD_CTES},
events AS (
    SELECT run_ts, if(is_accepted, 'accepted', 'failed') AS event FROM fetches WHERE feed = 'hourly'
    UNION ALL
    SELECT run_ts, CASE WHEN age > 1 THEN 'superseded' WHEN w.coordinate_id IS NULL THEN 'inserted' ELSE 'updated' END
    FROM batch LEFT JOIN weather_forecast w USING ({_KEY_COLUMNS})
)
SELECT run_ts::DATE AS run_date, count(*) FILTER (event IN ('accepted', 'failed')) AS fetches,
    count(*) FILTER (event = 'accepted') AS accepted_fetches,
    count(*) FILTER (event NOT IN ('accepted', 'failed')) AS rows_submitted,
    count(*) FILTER (event = 'inserted') AS rows_inserted, count(*) FILTER (event = 'updated') AS rows_updated,
    count(*) FILTER (event = 'superseded') AS rows_superseded
FROM events GROUP BY 1"""

FIELD_DRIFT = f"""
WITH {STEPS_CTES}
SELECT feed, run_ts::DATE AS run_date, field, count(*) AS steps, count(*) FILTER (kind = 'NULL') AS null_values,
    count(*) FILTER (kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS number_values,
    count(*) FILTER (kind = 'VARCHAR') AS text_values,
    count(*) FILTER (kind IN ('BOOLEAN', 'OBJECT', 'ARRAY')) AS other_values, field IN {list(FORECAST_VALUES)} AS stored
FROM (SELECT feed, run_ts, unnest(json_keys(data)) AS field, unnest(json_type(data, '$.*')) AS kind FROM raw_steps)
GROUP BY 1, 2, 3"""

REVISION_HISTORY = f"""
WITH {_LOAD_CTES}
SELECT {_KEY_COLUMNS}, run_ts, (row_number() OVER runs)::INT AS revision, lead(run_ts) OVER runs AS superseded_at,
    date_diff('hour', run_ts, forecast_datetime)::INT AS lead_hours, tc, rain, lag(tc) OVER runs AS previous_tc
FROM (FROM batch QUALIFY row_number() OVER (PARTITION BY {_KEY_COLUMNS}, run_ts ORDER BY age) = 1)
WINDOW runs AS (PARTITION BY {_KEY_COLUMNS} ORDER BY run_ts)"""

BLENDED_OUTLOOK = f"""
WITH {_LOAD_CTES},
days AS (
    SELECT coordinate_id, forecast_datetime::DATE AS date, count(DISTINCT hour(forecast_datetime)) AS hours,
        avg(tc) AS tc, avg(rh) AS rh, sum(rain) AS rain
    FROM hourly GROUP BY 1, 2
)
SELECT coordinate_id, date,
    CASE WHEN h.hours = 24 THEN 'hourly' WHEN forecast_date IS NOT NULL THEN 'daily' ELSE 'partial' END AS source,
    coalesce(h.hours, 0)::INT AS hours,
    {", ".join(f"if(source = 'daily', d.{name}, h.{name}) AS {name}" for name in ("tc", "rh", "rain"))}
FROM days h FULL JOIN (SELECT *, forecast_date AS date FROM ten_day) d USING (coordinate_id, date)
WHERE date >= '2024-01-30'"""

FORECASTS_BY_HOUR = f"""
SELECT row_number() OVER (ORDER BY {_KEY_COLUMNS}) AS id, coordinate_id, forecast_datetime::DATE AS date,
    hour(forecast_datetime)::INT AS hour, tc, rh, slp, rain,
    {", ".join(f"{part}{level} AS {part}_{level}" for part in ("ws", "wd") for level in WIND_LEVELS)},
    cloudlow, cloudmed, cloudhigh, cond, wdfn, created_at, updated_at
FROM (
    FROM weather_forecast WHERE coordinate_id IN (SELECT id FROM coordinates) AND coalesce(length(wdfn), 0) <= 50
    QUALIFY row_number() OVER (PARTITION BY coordinate_id, date_trunc('hour', forecast_datetime)
        ORDER BY forecast_datetime) = 1)"""

RETAINED_FORECASTS = (
    "FROM weather_forecast WHERE created_at IS NULL OR created_at >= '2023-12-31'"
)

UPCOMING_FORECASTS = f"""
SELECT f.*, forecast_datetime::DATE AS date, hour(forecast_datetime)::INT AS hour, location_name,
    {nan_to_null("latitude", "longitude")}
FROM weather_forecast f JOIN coordinates ON coordinate_id = id WHERE is_active AND forecast_datetime >= '2024-01-30'"""

FIRST_UPCOMING_FORECASTS = f"""
SELECT (row_number() OVER (ORDER BY {_KEY_COLUMNS}))::INT AS position, {_KEY_COLUMNS}, date, hour, location_name, {VALUE_COLUMNS_SQL}
FROM ({UPCOMING_FORECASTS}) QUALIFY position <= 100"""

DAILY_COMPLETENESS = """
SELECT created_at::DATE AS ingestion_date, count(*) AS total_records, count(tc) AS records_with_temperature,
    count(rh) AS records_with_humidity, count(slp) AS records_with_pressure,
    (count(tc) * 100000 // count(*) + 5) // 10 / 100 AS temperature_completeness_pct,
    (count(rh) * 100000 // count(*) + 5) // 10 / 100 AS humidity_completeness_pct,
    (count(slp) * 100000 // count(*) + 5) // 10 / 100 AS pressure_completeness_pct
FROM weather_forecast WHERE created_at >= '2024-01-23' GROUP BY 1"""

LATEST_COMPLETENESS = f"""
SELECT (row_number() OVER (ORDER BY ingestion_date DESC))::INT AS position, *
FROM ({DAILY_COMPLETENESS}) QUALIFY position <= 7"""

QUALITY_CHECK_RESULT = _build_quality_check_sql("weather_forecast", "2024-01-23")

SELECTED_LOCATIONS = """
WITH chosen(setting, id, source) AS (
    SELECT 'explicit', unnest([1, 3, 5]), 'list'
    UNION ALL SELECT 'daily', id, 'active' FROM coordinates WHERE is_active
    UNION ALL SELECT 'daily', range, 'default' FROM range(1, 6) WHERE NOT EXISTS (FROM coordinates WHERE is_active)
    UNION ALL SELECT 'outage', range, 'default' FROM range(1, 6)
)
SELECT chosen.*, if(setting = 'outage', NULL, location_name) AS location_name FROM chosen
LEFT JOIN coordinates USING (id)"""

LOCATION_STATUS = """
SELECT id, location_name, if(id IN (6, 7), NOT flag, flag) AS is_active, created_at,
    if(unserved OR id IN (6, 7), TIMESTAMP '2024-01-30 07:30:00', updated_at) AS updated_at
FROM (
    SELECT *, if(unserved, false, is_active) AS flag
    FROM (SELECT *, id NOT IN (SELECT coordinate_id FROM weather_forecast) AS unserved FROM coordinates))"""

ADDED_LOCATIONS = f"""
SELECT (SELECT coalesce(max(id), 0) FROM coordinates) + row_number() OVER (ORDER BY row_no) AS id, latitude, longitude,
    subdistrict AS location_name, true AS is_active, TIMESTAMP '2024-01-30 07:30:00' AS created_at,
    created_at AS updated_at
FROM (
    FROM places ANTI JOIN coordinates USING (latitude, longitude) WHERE {HAS_VALID_COORDINATES}
    QUALIFY row_number() OVER (PARTITION BY latitude, longitude ORDER BY row_no) = 1)"""

LOCATIONS_TO_REFETCH = f"""
SELECT id, latitude, longitude, latitude::VARCHAR AS lat, longitude::VARCHAR AS lon FROM coordinates
WHERE is_active AND {HAS_VALID_COORDINATES} AND id NOT IN (SELECT coordinate_id FROM weather_forecast
    WHERE forecast_datetime >= '2024-02-01')"""

DUPLICATE_LOCATION_GROUPS = f"""
WITH RECURSIVE points AS (FROM coordinates WHERE {HAS_VALID_COORDINATES}),
links AS (SELECT a.id AS one, b.id AS other FROM points a, points b WHERE {squared_distance("a", "b")} <= 1e-6),
reach AS (FROM links UNION SELECT reach.one, links.other FROM reach JOIN links ON reach.other = links.one)
SELECT one AS id, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY 1"""

PLANNED_REQUESTS = """
WITH RECURSIVE runs AS (SELECT unnest(['2024-01-30', '2024-01-30 07:30:00',
    '2024-01-30 23:59:59']::TIMESTAMP[]) AS run_ts),
pieces(run_ts, segment_no, opening, remaining, duration) AS (
    SELECT run_ts, 1, date_trunc('hour', run_ts), 48::BIGINT, least(12, 24 - hour(run_ts)) FROM runs
    UNION ALL
    SELECT run_ts, segment_no + 1, opening + to_hours(duration), remaining - duration,
        least(12, remaining - duration, 24 - hour(opening + to_hours(duration)))
    FROM pieces WHERE remaining > duration
)
SELECT feed, run_ts, id AS coordinate_id, segment_no, latitude AS lat, longitude AS lon, opening::DATE AS request_date,
    if(feed = 'hourly', hour(opening), NULL)::INT AS request_hour, duration::INT AS duration
FROM coordinates, (
    SELECT 'hourly' AS feed, run_ts, segment_no, opening, duration FROM pieces
    UNION ALL SELECT 'daily', run_ts, 1, run_ts, 10 FROM runs)
WHERE isfinite(latitude) AND isfinite(longitude)"""

CONSTRAINT_VIOLATIONS = """
SELECT 'weather_forecast' AS table_name, 'foreign_key' AS rule, coordinate_id AS row_id, forecast_datetime AS row_time
FROM weather_forecast WHERE coordinate_id NOT IN (SELECT id FROM coordinates)
UNION ALL SELECT 'weather_forecast', 'length', coordinate_id, forecast_datetime FROM weather_forecast
WHERE length(wdfn) > 50
UNION ALL SELECT 'weather_forecast', 'unique', coordinate_id, forecast_datetime FROM weather_forecast
    QUALIFY count(*) OVER (PARTITION BY coordinate_id, date_trunc('hour', forecast_datetime)) > 1
UNION ALL SELECT 'coordinates', 'not_null', id, NULL FROM coordinates WHERE latitude IS NULL OR longitude IS NULL
UNION ALL SELECT 'coordinates', 'length', id, NULL FROM coordinates WHERE length(location_name) > 255
UNION ALL SELECT 'daily_product_prices', 'unique', row_seq, NULL FROM daily_product_prices
    WHERE date_time IS NOT NULL AND product_id IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY date_time, product_id) > 1
UNION ALL SELECT 'fact_daily_prices', 'unique', row_seq, NULL FROM fact_daily_prices
    WHERE price_date IS NOT NULL AND product_id IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY price_date, product_id) > 1
UNION ALL SELECT 'price_dimensions', 'not_null', row_seq, NULL FROM price_dimensions WHERE id IS NULL
UNION ALL SELECT 'price_dimensions', 'unique', row_seq, NULL FROM price_dimensions
    WHERE id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY dim_table, snapshot_date, id) > 1"""

ORPHAN_FORECASTS = """
SELECT coordinate_id, count(*) AS forecast_rows, min(forecast_datetime) AS first_forecast,
    max(forecast_datetime) AS last_forecast, max(created_at) AS last_loaded
FROM weather_forecast WHERE coordinate_id NOT IN (SELECT id FROM coordinates) GROUP BY 1"""

MISSING_HOURS = """
SELECT coordinate_id, stored + INTERVAL 1 HOUR AS gap_start,
    lead(stored) OVER (PARTITION BY coordinate_id ORDER BY stored) - INTERVAL 1 HOUR AS gap_end,
    date_diff('hour', stored, gap_end) AS missing_hours
FROM (SELECT DISTINCT coordinate_id, date_trunc('hour', forecast_datetime) AS stored FROM weather_forecast)
QUALIFY missing_hours > 0"""

REFETCH_REQUESTS = f"""
WITH hours AS (
    SELECT coordinate_id, gap_start, latitude AS lat, longitude AS lon,
        unnest(generate_series(gap_start, gap_end, INTERVAL 1 HOUR)) AS missing
    FROM ({MISSING_HOURS}) JOIN coordinates ON id = coordinate_id WHERE is_active AND {HAS_VALID_COORDINATES}
)
SELECT coordinate_id, gap_start,
    (row_number() OVER (PARTITION BY coordinate_id, gap_start ORDER BY min(missing)))::INT AS segment_no, lat, lon,
    missing::DATE AS request_date, hour(min(missing))::INT AS request_hour, count(*)::INT AS duration
FROM hours
GROUP BY coordinate_id, gap_start, lat, lon, request_date,
    date_diff('hour', greatest(gap_start, missing::DATE), missing) // 12"""

COVERAGE = """
SELECT id AS coordinate_id, max(f.created_at) AS last_loaded, max(forecast_datetime) AS last_forecast,
    (count(DISTINCT date_trunc('hour', forecast_datetime))
        FILTER (forecast_datetime >= '2024-01-30 07:00:00'
            AND forecast_datetime < '2024-02-01 07:00:00'))::INT AS hours_covered,
    CASE WHEN last_forecast IS NULL THEN 'never' WHEN hours_covered = 0 THEN 'stale'
        WHEN hours_covered = 48 THEN 'complete' ELSE 'partial' END AS status
FROM coordinates LEFT JOIN weather_forecast f ON f.coordinate_id = id WHERE is_active GROUP BY id"""

WIND_LABELS = f"""
SELECT {_KEY_COLUMNS}, wd10m, {compass_label('wd10m')} AS compass, coalesce(wdfn, compass) AS wdfn FROM weather_forecast"""

DAILY_SUMMARY = f"""
WITH hours AS (SELECT *, forecast_datetime::DATE AS date, {compass_sector("wd10m")} AS sector FROM weather_forecast)
SELECT coordinate_id, date, count(*) AS steps, min(tc) AS tc_min, max(tc) AS tc_max, avg(tc) AS tc_mean,
    avg(rh) AS rh_mean, sum(rain) AS rain_total, max(ws10m) AS ws_max,
    {COMPASS_POINTS_SQL}[first(sector ORDER BY same_sector DESC, sector) + 1] AS prevailing_wind,
    first(cond ORDER BY same_cond DESC, cond DESC) AS main_cond
FROM (
    SELECT *, count(sector) OVER (PARTITION BY coordinate_id, date, sector) AS same_sector,
        count(cond) OVER (PARTITION BY coordinate_id, date, cond) AS same_cond
    FROM hours)
GROUP BY 1, 2"""

PLACE_OUTLOOKS = f"""
WITH snapped AS (SELECT row_no, subdistrict, {nearest_value("p", ACTIVE_COORDINATES, "c.id", "c.id")} AS coordinate_id
    FROM places p)
SELECT row_no, date, subdistrict, s.coordinate_id, count(forecast_datetime) AS steps, min(tc) AS tc_min,
    max(tc) AS tc_max, sum(rain) AS rain_total
FROM (SELECT *, unnest(['2024-01-30', '2024-01-31', '2024-02-01']::DATE[]) AS date FROM snapped) s
LEFT JOIN weather_forecast f ON f.coordinate_id = s.coordinate_id AND forecast_datetime::DATE = date
GROUP BY ALL"""

AREA_SUMMARY = f"""
WITH placed AS (
    SELECT id, {nearest_value("p", "(FROM places WHERE province IS NOT NULL)", "c.province", "c.row_no")} AS province
    FROM coordinates p
),
areas AS (
    SELECT *, coalesce((SELECT min(r.id) FROM regions r WHERE list_contains(provinces, province)), '') AS region_id
    FROM placed WHERE province IS NOT NULL
)
SELECT forecast_datetime::DATE AS date,
    CASE WHEN province IS NOT NULL THEN 'province' WHEN region_id IS NOT NULL THEN 'region' ELSE 'country' END AS level,
    coalesce(province, region_id, 'all') AS area, count(DISTINCT id) AS locations, count(*) AS steps,
    avg(tc) AS tc_mean, min(tc) AS tc_min, max(tc) AS tc_max, avg(rain) AS rain_mean
FROM weather_forecast JOIN areas ON coordinate_id = id
GROUP BY GROUPING SETS ((date, province), (date, region_id), (date))"""

RAIN_SPELLS = """
SELECT coordinate_id, min(time) AS spell_start, max(time) AS spell_end, count(*) AS hours, sum(rain) AS rain_total,
    max(rain) AS peak_rain, first(time ORDER BY rain DESC, time) AS peak_time
FROM (
    SELECT coordinate_id, forecast_datetime AS time, rain,
        time - to_hours(row_number() OVER (PARTITION BY coordinate_id ORDER BY time)) AS spell
    FROM weather_forecast
    WHERE rain > 0 AND time = date_trunc('hour', time)
    AND coordinate_id IN (SELECT id FROM coordinates WHERE is_active))
GROUP BY coordinate_id, spell"""


def _trim_or_empty_sql(value: str) -> str:
    return f"coalesce({trim_whitespace(f'({value})')}, '')"


def _build_observation_ctes(payloads_sql: str) -> str:
    """Build the ``documents`` and ``observations`` CTEs from a query of ``payload_id``, ``format`` and JSON ``body``."""
    measure_fields = {
        "slp": "MeanSeaLevelPressure",
        "tc": "Temperature",
        "max_tc": "MaxTemperature",
        "min_tc": "MinTemperature",
        "rh": "RelativeHumidity",
        "wd10m": "WindDirection",
        "ws10m": "WindSpeed",
        "rain": "Rainfall",
    }
    station_array_cases = (
        f"WHEN json_type(doc, '$.{name}') = 'ARRAY' THEN doc -> '{name}'"
        for name in ("Stations", "stations", "data")
    )
    return f"""
documents AS (SELECT payload_id, format, {document("body")} AS doc FROM ({payloads_sql})),
reporting AS (
    SELECT *, if(coalesce((station -> 'Observation')::VARCHAR, 'null') IN ('null', '""', '[]', '{{}}'),
        station -> 'Observations', station -> 'Observation') AS reports
    FROM (
        SELECT payload_id, format, {elements(f"CASE {' '.join(station_array_cases)} END", "station", "station_no")}
        FROM documents)
),
observations AS (
    SELECT format, payload_id, station_no, observation_no, {_trim_or_empty_sql("station ->> 'StationNameThai'")} AS station_name_th,
        {_trim_or_empty_sql("station ->> 'Province'")} AS province, {_trim_or_empty_sql("report ->> 'DateTime'")} AS time_text,
        {parse_local_time("time_text")} AS observation_time,
        {", ".join(parse_number(f"(report ->> '{field}')") + f" AS {name}" for name, field in measure_fields.items())}
    FROM (
        SELECT *,
            {elements("if(json_type(reports) = 'OBJECT', json_array(reports), reports)", "report", "observation_no")}
        FROM reporting)
    WHERE json_type(report) = 'OBJECT'
)"""


_JSON_PAYLOADS = """
SELECT DISTINCT payload_id, 'json' AS format, body FROM observation_payloads WHERE content_type ILIKE '%json%'"""

JSON_OBSERVATIONS = f"WITH {_build_observation_ctes(_JSON_PAYLOADS)} SELECT * EXCLUDE (format) FROM observations"

# The statements below also require the xml_payloads table.

OBSERVATION_CTES = f"""{_build_observation_ctes(f"{_JSON_PAYLOADS} UNION ALL SELECT payload_id, 'xml', body FROM xml_payloads")},
kept AS (
    FROM observations WHERE observation_time IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY station_name_th, province, observation_time ORDER BY payload_id, station_no, observation_no) = 1
)"""

_FORECAST_PAIR_CTES = f"""{OBSERVATION_CTES}, {STATIONS},
pairs AS (
    SELECT o, f FROM kept o JOIN observing_stations s USING (station_name_th, province)
    JOIN weather_forecast f ON f.coordinate_id = s.coordinate_id AND forecast_datetime = observation_time
)"""

ALL_OBSERVATIONS = f"WITH {OBSERVATION_CTES} FROM observations"
XML_OBSERVATIONS = f"WITH {OBSERVATION_CTES} SELECT * EXCLUDE (format) FROM observations WHERE format = 'xml'"

OBSERVATION_TABLE = f"""
WITH {OBSERVATION_CTES} SELECT * EXCLUDE (format, payload_id, station_no, observation_no, time_text) FROM kept"""

PAYLOAD_AUDIT = f"""
WITH {OBSERVATION_CTES},
counted AS (
    SELECT d.*, (SELECT count(*) FROM observation_payloads WHERE payload_id = d.payload_id) AS deliveries,
        (SELECT count(*) FROM observations WHERE payload_id = d.payload_id) AS total,
        (SELECT count(*) FROM observations WHERE payload_id = d.payload_id
            AND observation_time IS NULL) AS without_time,
        (SELECT count(*) FROM kept WHERE payload_id = d.payload_id) AS inserted
    FROM documents d
)
SELECT payload_id, deliveries, format,
    CASE WHEN doc IS NULL THEN 'malformed' WHEN total = 0 THEN 'no_rows' ELSE 'parsed' END AS outcome,
    total AS observations, without_time, inserted, total - without_time - inserted AS repeated
FROM counted"""

FORECASTS_AND_OBSERVATIONS = f"""
WITH {OBSERVATION_CTES}
SELECT source, valid_time, coordinate_id, station_name_th, province, slp, tc, max_tc, min_tc, rh, wd10m, ws10m, rain,
    cond, wdfn
FROM (
    SELECT 'forecast' AS source, forecast_datetime AS valid_time, * FROM weather_forecast
    UNION ALL BY NAME SELECT format AS source, observation_time AS valid_time, * FROM observations)"""

FORECAST_ERRORS = f"""
WITH {_FORECAST_PAIR_CTES}
SELECT province, measure, count(*) AS pairs, avg(forecast) AS forecast_mean, avg(observed) AS observed_mean,
    avg(abs(forecast - observed)) AS mae, sqrt(avg(pow(forecast - observed, 2))) AS rmse
FROM (
    SELECT o.province, unnest(['tc', 'rh', 'slp', 'ws10m', 'rain']) AS measure,
        unnest([f.tc, f.rh, f.slp, f.ws10m, f.rain]) AS forecast,
        unnest([o.tc, o.rh, o.slp, o.ws10m, o.rain]) AS observed
    FROM pairs)
WHERE forecast IS NOT NULL AND observed IS NOT NULL GROUP BY 1, 2"""

TEMPERATURES_TO_CORRECT = f"""
WITH {_FORECAST_PAIR_CTES}
SELECT o.station_name_th, o.province, o.observation_time, f.tc AS forecast_tc, o.tc AS observed_tc
FROM pairs WHERE f.tc IS NOT NULL AND o.tc BETWEEN -10 AND 55 AND o.observation_time >= '2024-01-30'"""

CURRENT_WEATHER = f"""
WITH {OBSERVATION_CTES}, {STATIONS},
live AS (
    SELECT station_name_th, province, latitude, longitude,
        struct_pack(station_name_th, province, observation_time, tc, rh, rain) AS reading
    FROM kept JOIN observing_stations USING (station_name_th, province)
    WHERE tc IS NOT NULL AND observation_time BETWEEN '2024-01-30 01:30:00' AND '2024-01-30 07:30:00'
    QUALIFY row_number() OVER (PARTITION BY station_name_th, province ORDER BY observation_time DESC) = 1
)
SELECT row_no, reading.*
FROM (SELECT row_no, {nearest_value("p", "live", "c.reading", "c.station_name_th, c.province")} AS reading FROM places p)"""

_SCREENING_CTES = f"""
placed AS MATERIALIZED (
    SELECT kept.*, latitude, longitude FROM kept LEFT JOIN observing_stations USING (station_name_th, province)
),
single AS MATERIALIZED (FROM placed UNPIVOT (value FOR measure IN (tc, rh, slp, rain))),
around AS (
    SELECT r.station_name_th, r.province, r.observation_time, r.measure, r.value, r.latitude, r.longitude,
        other.value AS other_value
    FROM single r LEFT JOIN single other ON r.observation_time = other.observation_time AND r.measure = other.measure
        AND r.latitude + other.latitude IS NOT NULL
        AND (r.station_name_th != other.station_name_th OR r.province != other.province)
    QUALIFY row_number() OVER (
        PARTITION BY r.station_name_th, r.province, r.observation_time, r.measure
        ORDER BY {squared_distance("r", "other")}, other.station_name_th, other.province) <= 5
),
screened AS (
    SELECT *, measure != 'rain' AND neighbours >= 3
        AND abs(value - neighbour_median) > if(measure = 'rh', 40, 10) AS suspect
    FROM (
        SELECT * EXCLUDE (other_value), count(other_value)::INT AS neighbours, median(other_value) AS neighbour_median
        FROM around GROUP BY ALL)
)"""

SCREENED_READINGS = f"""
WITH {OBSERVATION_CTES}, {STATIONS}, {_SCREENING_CTES}
SELECT * EXCLUDE (latitude, longitude) FROM screened WHERE measure != 'rain'"""

OBSERVED_WEATHER_TABLE = f"""
WITH {OBSERVATION_CTES}, {STATIONS}, {_SCREENING_CTES},
sources AS (
    SELECT c.id AS coordinate_id, t.observation_time AS observation_datetime, measure, value,
        {squared_distance("c", "s")} AS distance2
    FROM (FROM coordinates WHERE is_active AND {HAS_VALID_COORDINATES}) c
    CROSS JOIN (SELECT DISTINCT observation_time FROM placed WHERE latitude IS NOT NULL) t
    LEFT JOIN (FROM screened WHERE latitude IS NOT NULL AND NOT suspect) s ON s.observation_time = t.observation_time
    QUALIFY row_number() OVER (
        PARTITION BY c.id, t.observation_time, measure ORDER BY distance2, station_name_th, province) <= 5
),
estimates AS (
    SELECT coordinate_id, observation_datetime, measure,
        coalesce(avg(value) FILTER (distance2 = 0), sum(value / distance2) / sum(1 / distance2)) AS estimate
    FROM sources GROUP BY ALL
)
SELECT coordinate_id, observation_datetime,
    {", ".join(f"max(estimate) FILTER (measure = '{name}') AS {name}" for name in ("tc", "rh", "slp", "rain"))}
FROM estimates GROUP BY ALL"""
