"""Table specifications and input table schemas.

A schema is an ordered mapping of column names to Spark SQL types.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace
from typing import Literal

Schema = Mapping[str, str]

# All stored timestamps are wall-clock times in this time zone, regardless of the session time zone.
LOCAL_ZONE = "Asia/Bangkok"

# Each bucket is merged by a single task.
KEYS_PER_BUCKET = 500_000


@dataclass(frozen=True)
class TableSpec:
    """A table's declared schema and unique key.

    The table is partitioned by the date of ``day_column``, a key column, with one partition per ``period``: day,
    month or year. A table without ``day_column`` may be hash-partitioned by key into ``buckets``; once stored, its
    bucket count increases only as it grows. The maximum of ``id_column`` is tracked as a high-water mark. For tables
    updated by streams, ``preference`` holds the SQL sort expressions that rank each key's preferred row first.
    """

    name: str
    schema: Schema
    key: tuple[str, ...] = ()
    day_column: str | None = None
    period: Literal["day", "month", "year"] = "day"
    id_column: str | None = None
    preference: tuple[str, ...] = ()
    buckets: int = 0

    def __post_init__(self) -> None:
        if self.key and self.day_column and self.day_column not in self.key:
            raise ValueError(
                f"{self.name}: the day must follow from the key, or an update could miss its row"
            )
        if self.buckets and (self.day_column or not self.key):
            raise ValueError(
                f"{self.name}: buckets are for a table that has a key and no days"
            )

    def named(self, name: str) -> TableSpec:
        """Return a copy of this spec with a different table name."""
        return replace(self, name=name)

    def sized_for(self, num_keys: int) -> TableSpec:
        """Return a copy with enough buckets for ``num_keys`` keys. Only takes effect when the table is created."""
        return replace(self, buckets=max(self.buckets, -(-num_keys // KEYS_PER_BUCKET)))

    def widened_by(self, other: TableSpec) -> TableSpec:
        """Return a copy with the additional columns of ``other``, which must otherwise be compatible with this spec."""
        widened = replace(self, schema={**self.schema, **other.schema})
        if widened != replace(
            other, schema={**other.schema, **self.schema}, buckets=self.buckets
        ):
            raise ValueError(
                f"The table {self.name} is stored with another key, layout or column type"
            )
        return widened


def quoted(*names: str) -> str:
    """Return the column names as comma-separated, backtick-quoted SQL identifiers."""
    return ", ".join(f"`{name.replace('`', '``')}`" for name in names)


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string that Spark's readers accept."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in schema.items()
    )


def columns_of_type(data_type: str, names: Iterable[str]) -> dict[str, str]:
    """Build a schema in which every column has the same type."""
    return dict.fromkeys(names, data_type)


# The fields of the forecast service: temperature, humidity, pressure, rain, wind speed and direction
# at 10 m and at five pressure levels, cloud cover, and the condition code.
WIND_LEVELS = ("10m", "925", "850", "700", "500", "200")
CONTINUOUS_MEASURES = (
    *("tc", "rh", "slp", "rain"),
    *(f"{prefix}{level}" for level in WIND_LEVELS for prefix in ("ws", "wd")),
    *("cloudlow", "cloudmed", "cloudhigh"),
)
MEASURES = {**columns_of_type("double", CONTINUOUS_MEASURES), "cond": "int"}
FORECAST_VALUES = {**MEASURES, "wdfn": "string"}

AUDIT_TIMES = columns_of_type("timestamp_ntz", ("created_at", "updated_at"))
POSITION = columns_of_type("double", ("latitude", "longitude"))
PRICES = columns_of_type("double", ("min_price", "max_price", "avg_price"))

# Maximum length, in characters, of each dictionary column.
MAPPING_MAX_LENGTHS = {
    "id": 50,
    "name_th": 255,
    "app_name_th": 255,
    "name_en": 128,
    "app_name_en": 128,
    "group_type_th": 255,
    "group_type_en": 255,
    "category_th": 255,
    "category_en": 255,
    "unit_th": 50,
    "unit_en": 50,
}
LOCATION_NAME_MAX_LENGTH = 255
WIND_LABEL_MAX_LENGTH = 50

INPUT_SCHEMAS: dict[str, Schema] = {
    "coordinates": {
        "id": "bigint",
        **POSITION,
        "location_name": "string",
        "is_active": "boolean",
        **AUDIT_TIMES,
    },
    "weather_forecast": {
        "coordinate_id": "bigint",
        "forecast_datetime": "timestamp_ntz",
        **FORECAST_VALUES,
        **AUDIT_TIMES,
    },
    "forecast_responses": {
        "response_id": "bigint",
        "feed": "string",
        "run_ts": "timestamp_ntz",
        "coordinate_id": "bigint",
        "lat": "double",
        "lon": "double",
        "request_date": "date",
        "request_hour": "int",
        "duration": "int",
        "status": "int",
        "error": "string",
        "received_at": "timestamp_ntz",
        "body": "string",
    },
    "observation_payloads": {
        "payload_id": "bigint",
        "fetched_at": "timestamp_ntz",
        "content_type": "string",
        "body": "string",
    },
    "daily_product_prices": {
        "row_seq": "bigint",
        "date_time": "timestamp_ntz",
        **columns_of_type(
            "string",
            ("country_code", "category_id", "category_name", "category_name_en"),
        ),
        **columns_of_type(
            "string",
            (
                "price_type",
                "price_type_en",
                "product_id",
                "product_name",
                "product_name_en",
            ),
        ),
        "currency_code": "string",
        **PRICES,
        **columns_of_type("string", ("unit_id", "unit_name", "unit_name_en")),
    },
    "fact_daily_prices": {
        "row_seq": "bigint",
        "price_date": "date",
        "product_id": "string",
        "unit_id": "string",
        **PRICES,
    },
    "price_dimensions": {
        "row_seq": "bigint",
        "dim_table": "string",
        "snapshot_date": "date",
        **columns_of_type("string", ("id", "name_th", "name_en", "category_id")),
    },
    "mapping_list": columns_of_type("string", MAPPING_MAX_LENGTHS),
    "places": {
        "row_no": "bigint",
        **columns_of_type(
            "string", ("province", "province_thai", "district", "district_thai")
        ),
        **columns_of_type("string", ("subdistrict", "subdistrict_thai", "postal_code")),
        **POSITION,
    },
    "geocodes": {
        "geocode_id": "bigint",
        "origin": "string",
        "query_text": "string",
        **POSITION,
    },
    "source_files": {
        "file_id": "bigint",
        "kind": "string",
        "file_path": "string",
        "body": "string",
    },
    "regions": {
        "id": "string",
        "name_en": "string",
        "name_th": "string",
        "provinces": "array<string>",
    },
    "service_answers": {
        "answer_id": "bigint",
        **columns_of_type("string", ("service", "request")),
        "received_at": "timestamp_ntz",
        "status": "int",
        **columns_of_type("string", ("error", "content_type")),
        "body": "binary",
    },
}
