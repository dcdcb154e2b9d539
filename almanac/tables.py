"""Specs for the tables that the jobs maintain."""

from __future__ import annotations

from almanac.schemas import (
    AUDIT_TIMES,
    FORECAST_VALUES,
    INPUT_SCHEMAS,
    PRICES,
    WIND_LEVELS,
    TableSpec,
    columns_of_type,
)

# Minimum bucket count for a dimension table. The count increases as the table grows.
KEY_BUCKETS = 8

COORDINATES = TableSpec(
    "coordinates",
    INPUT_SCHEMAS["coordinates"],
    ("id",),
    id_column="id",
    buckets=KEY_BUCKETS,
)


def _log_table_spec(name: str, day_column: str | None = None) -> TableSpec:
    """Build the spec for an append-only log of service responses. It enforces no key; its first column is the sequence ID."""
    return TableSpec(
        name,
        INPUT_SCHEMAS[name],
        day_column=day_column,
        id_column=next(iter(INPUT_SCHEMAS[name])),
    )


FORECAST_RESPONSES = _log_table_spec("forecast_responses", "run_ts")
OBSERVATION_PAYLOADS = _log_table_spec("observation_payloads", "fetched_at")
SOURCE_FILES = _log_table_spec("source_files")
GEOCODES = _log_table_spec("geocodes")


def _build_forecast_table_spec(
    name: str, time_column: str, time_type: str
) -> TableSpec:
    schema = {
        "coordinate_id": "bigint",
        time_column: time_type,
        **FORECAST_VALUES,
        **AUDIT_TIMES,
    }
    return TableSpec(name, schema, ("coordinate_id", time_column), time_column)


HOURLY_FORECASTS = _build_forecast_table_spec(
    "weather_forecast", "forecast_datetime", "timestamp_ntz"
)
FORECAST_MIRROR = _build_forecast_table_spec(
    "weather_forecast_mirror", "observation_datetime", "timestamp_ntz"
)
TEN_DAY_FORECASTS = _build_forecast_table_spec(
    "weather_forecast_10days", "forecast_date", "date"
)

FORECASTS_BY_HOUR = TableSpec(
    "forecasts",
    {
        "id": "bigint",
        "coordinate_id": "bigint",
        "date": "date",
        "hour": "int",
        **columns_of_type("double", ("tc", "rh", "slp", "rain")),
        **columns_of_type(
            "double",
            (f"{prefix}_{level}" for prefix in ("ws", "wd") for level in WIND_LEVELS),
        ),
        **columns_of_type("double", ("cloudlow", "cloudmed", "cloudhigh")),
        "cond": "int",
        "wdfn": "string",
        **AUDIT_TIMES,
    },
    ("coordinate_id", "date", "hour"),
    "date",
)

OBSERVATIONS = TableSpec(
    "weather_current",
    {
        "station_name_th": "string",
        "province": "string",
        "observation_time": "timestamp_ntz",
        **columns_of_type(
            "double", ("slp", "tc", "max_tc", "min_tc", "rh", "wd10m", "ws10m", "rain")
        ),
    },
    ("station_name_th", "province", "observation_time"),
    "observation_time",
)

ESTIMATED_MEASURES = ("tc", "rh", "slp", "rain")

OBSERVED_WEATHER = TableSpec(
    "observed_weather",
    {
        "coordinate_id": "bigint",
        "observation_datetime": "timestamp_ntz",
        **columns_of_type("double", ESTIMATED_MEASURES),
    },
    ("coordinate_id", "observation_datetime"),
    "observation_datetime",
)

DIMENSION = TableSpec(
    "dimension",
    columns_of_type("string", ("id", "name_th", "name_en", "category_id")),
    ("id",),
    buckets=KEY_BUCKETS,
)
DIMENSION_SNAPSHOT = TableSpec("dimension_snapshot", INPUT_SCHEMAS["price_dimensions"])

PRICE_FACTS = TableSpec(
    "fact_daily_prices",
    {"price_date": "date", "product_id": "string", "unit_id": "string", **PRICES},
    ("price_date", "product_id"),
    "price_date",
)

# The replica retains row_seq because downstream tables depend on the extract order.
DAILY_PRODUCT_PRICES = TableSpec(
    "daily_product_prices",
    INPUT_SCHEMAS["daily_product_prices"],
    ("date_time", "product_id"),
    "date_time",
)

MAPPING_LIST = TableSpec(
    "mapping_list", INPUT_SCHEMAS["mapping_list"], ("id",), buckets=KEY_BUCKETS
)

PRODUCT_AUDIT_COLUMNS = columns_of_type(
    "timestamp_ntz", ("created_datetime", "updated_datetime")
)

PRODUCTS = TableSpec(
    "products",
    {
        **columns_of_type("string", ("id", "name_th", "group_name", "category_name")),
        **columns_of_type(
            "string",
            (
                "name_en",
                "group_name_en",
                "category_name_en",
                "product_desc_en",
                "product_desc_th",
            ),
        ),
        **PRODUCT_AUDIT_COLUMNS,
    },
    ("id",),
    buckets=KEY_BUCKETS,
)

PRODUCT_PRICES = TableSpec(
    "products_price",
    {
        "id": "bigint",
        "product_id": "string",
        "date": "timestamp_ntz",
        "price_max": "double",
        "price_min": "double",
        "unit_th": "string",
        "unit": "string",
        **PRODUCT_AUDIT_COLUMNS,
    },
    ("product_id", "date"),
    "date",
    id_column="id",
)

PRODUCT_SKETCHES = TableSpec(
    "product_sketches",
    {
        "date": "date",
        "category_id": "string",
        "price_rows": "bigint",
        "sketch": "binary",
    },
    ("date", "category_id"),
)
