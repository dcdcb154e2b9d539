"""Shared test helpers and builders for synthetic feed rows."""

from __future__ import annotations

import json
from datetime import date, datetime

from pyspark.sql import DataFrame

NAN, INF = float("nan"), float("inf")
RUN_TS = datetime(2024, 3, 9, 7, 30, 5, 250000)
NEXT_RUN_TS = datetime(2024, 3, 10, 2, 30)


def collect_sorted(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in ascending order with nulls first, selecting only `columns` if given."""
    collected = map(tuple, (rows.selectExpr(*columns) if columns else rows).collect())
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def make_forecast_body(temperatures: dict[str | None, float | None]) -> str:
    forecasts = [
        {"time": time, "data": {"tc": tc, "rh": 70, "slp": 1010}}
        for time, tc in temperatures.items()
    ]
    return json.dumps({"WeatherForecasts": [{"forecasts": forecasts}]})


def make_response(response_id: int, body: str | None = "{}", **columns) -> dict:
    return {
        "response_id": response_id,
        "feed": "hourly",
        "run_ts": RUN_TS,
        "coordinate_id": 1,
        "lat": 13.5,
        "lon": 100.5,
        "request_date": date(2024, 3, 9),
        "request_hour": 7,
        "duration": 12,
        "status": 200,
        "received_at": RUN_TS,
        "body": body,
        **columns,
    }


def make_station_payload(
    payload_id: int, temperatures: dict[str, float | None], name: str = "A"
) -> dict:
    observations = [
        {"DateTime": time, "Temperature": tc} for time, tc in temperatures.items()
    ]
    body = json.dumps(
        {
            "Stations": [
                {"StationNameThai": name, "Province": "P", "Observation": observations}
            ]
        }
    )
    return {
        "payload_id": payload_id,
        "fetched_at": RUN_TS,
        "content_type": "application/json",
        "body": body,
    }
