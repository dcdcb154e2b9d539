"""DuckDB batch queries for the expected output of each stream once it has processed all input."""

from almanac.prices.duckdb_sql import translation_sql, unit_sql
from almanac.weather.duckdb_sql import (
    LATEST_FIRST_ORDER,
    OBSERVATION_CTES,
    AUDIT_TIMESTAMPS_SQL,
    STEPS_CTES,
    VALUE_COLUMNS_SQL,
)

LIVE_FORECAST_TABLE = f"""
WITH {STEPS_CTES},
newest AS (
    SELECT coordinate_id, forecast_datetime, {VALUE_COLUMNS_SQL}, {AUDIT_TIMESTAMPS_SQL}
    FROM steps WHERE feed = 'hourly' AND forecast_datetime IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY coordinate_id, forecast_datetime ORDER BY {LATEST_FIRST_ORDER}) = 1
)
FROM newest UNION ALL FROM weather_forecast ANTI JOIN newest USING (coordinate_id, forecast_datetime)"""

LIVE_PRICE_TABLE = f"""
SELECT product_id, date_trunc('second', date_time) AS date, row_seq, if(isnan(min_price), NULL, min_price) AS price_min,
    if(isnan(max_price), NULL, max_price) AS price_max, product_name AS name_th,
    {translation_sql("name_en", "m.name_th", "product_name")} AS name_en, unit_name AS unit_th, {unit_sql()} AS unit
FROM daily_product_prices WHERE product_id IS NOT NULL AND date_time IS NOT NULL
QUALIFY row_seq = max(row_seq) OVER (PARTITION BY product_id, date)"""

FEED_QUALITY = f"""
WITH {STEPS_CTES}
SELECT feed, run_ts::DATE AS run_date, count(*) AS total_records, count(tc) AS records_with_temperature,
    count(rh) AS records_with_humidity, count(slp) AS records_with_pressure,
    100 * (count(tc) + count(rh) + count(slp)) / count(*) / 3 AS quality_score
FROM steps GROUP BY 1, 2"""

FETCH_HEALTH = """
SELECT feed, date_trunc('hour', received_at) AS window_start, count(*) AS calls,
    count(*) FILTER (status = 200) AS answered,
    count(*) FILTER (status = 429) AS rate_limited, count(*) FILTER (status >= 500) AS server_errors,
    count(*) FILTER (status IS NULL) AS network_errors,
    calls - answered - rate_limited - server_errors - network_errors AS refused
FROM (SELECT DISTINCT response_id, feed, received_at, status FROM forecast_responses) GROUP BY 1, 2"""

# The queries below also require xml_payloads; see almanac.weather.duckdb_sql.

LIVE_OBSERVATION_TABLE = f"""
WITH {OBSERVATION_CTES}
SELECT * EXCLUDE (format, payload_id, station_no, observation_no, time_text), payload_id FROM kept"""

STATION_SESSIONS = f"""
WITH {OBSERVATION_CTES},
marked AS (
    SELECT station_name_th, province, observation_time AS time,
        time - lag(time) OVER (PARTITION BY station_name_th, province ORDER BY time) > INTERVAL 6 HOUR AS after_silence
    FROM kept
)
SELECT station_name_th, province, min(time) AS session_start, max(time) AS session_end, count(*) AS observations
FROM (SELECT *, count(*) FILTER (after_silence) OVER (PARTITION BY station_name_th, province ORDER BY time) AS period
    FROM marked)
GROUP BY station_name_th, province, period"""
