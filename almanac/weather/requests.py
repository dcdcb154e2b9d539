"""Plan the API requests for a forecast run."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac.functions.times import hour_number, local_literal
from almanac.operators.lookup import skew_safe_join
from almanac.schemas import MEASURES

HOURLY, DAILY = "hourly", "daily"

SEGMENT_COLUMNS = (
    "segment_no",
    "lat",
    "lon",
    "request_date",
    "request_hour",
    "duration",
)


@dataclass(frozen=True)
class Horizon:
    """The forecast horizon of each feed and the maximum number of hours the service returns per response."""

    hours: int = 48
    hours_per_request: int = 12
    days: int = 10

    def __post_init__(self) -> None:
        if self.hours_per_request < 1:
            raise ValueError("hours_per_request must be at least 1")


def plan_requests(
    locations: DataFrame, run_times: Iterable[datetime], horizon: Horizon = Horizon()
) -> DataFrame:
    """Return one request per location, run and segment of each feed's horizon.

    Segments are exploded from each location row, so the plan needs no join or shuffle.
    """
    runs = locations.select(
        F.explode(
            F.array(*map(local_literal, run_times)).cast("array<timestamp_ntz>")
        ).alias("run_ts"),
        F.col("id").alias("coordinate_id"),
        F.col("latitude").alias("lat"),
        F.col("longitude").alias("lon"),
    )
    return _build_request_plan(runs, runs, horizon)


def plan_fetches(
    fetches: DataFrame, locations: DataFrame, horizon: Horizon = Horizon()
) -> DataFrame:
    """Like :func:`plan_requests`, but for explicit fetches keyed by ``feed``, ``run_ts`` and ``coordinate_id``."""
    with_positions = _add_positions(fetches, locations)
    return _build_request_plan(
        *(
            with_positions.where(F.col("feed") == feed).drop("feed")
            for feed in (HOURLY, DAILY)
        ),
        horizon,
    )


def plan_refetch(
    gaps: DataFrame, locations: DataFrame, horizon: Horizon = Horizon()
) -> DataFrame:
    """Return the hourly requests needed to backfill all gaps of the given locations."""
    gap_hours = hour_number("gap_end") - hour_number("gap_start") + 1
    gap_windows = gaps.select("coordinate_id", "gap_start", gap_hours.alias("hours"))
    segments = _split_hourly_windows(
        _add_positions(gap_windows, locations),
        "gap_start",
        "hours",
        horizon.hours_per_request,
    )
    return segments.selectExpr("coordinate_id", "gap_start", *SEGMENT_COLUMNS)


def _add_positions(rows: DataFrame, locations: DataFrame) -> DataFrame:
    positions = locations.selectExpr(
        "id AS coordinate_id", "latitude AS lat", "longitude AS lon"
    )
    return skew_safe_join(rows, positions, ["coordinate_id"], "inner")


def _build_request_plan(
    hourly_runs: DataFrame, daily_runs: DataFrame, horizon: Horizon
) -> DataFrame:
    daily_requests = daily_runs.selectExpr(
        "*",
        f"'{DAILY}' AS feed",
        "1 AS segment_no",
        "date(run_ts) AS request_date",
        "int(NULL) AS request_hour",
        f"{horizon.days:d} AS duration",
    )
    hourly_requests = _split_hourly_windows(
        hourly_runs, "run_ts", f"{horizon.hours:d}", horizon.hours_per_request
    )
    return hourly_requests.unionByName(daily_requests).selectExpr(
        "feed", "run_ts", "coordinate_id", *SEGMENT_COLUMNS
    )


def _split_hourly_windows(
    windows: DataFrame, start_col: str, hours_expr: str, max_hours: int
) -> DataFrame:
    """Split each row's time window into segments of at most ``max_hours`` hours that never cross midnight.

    Hours are offsets from midnight of the start date. The window is split into days, then each day at fixed intervals.
    """

    def build_segment_count_expr(length_expr: str) -> str:
        return f"(({length_expr} + {max_hours - 1:d}) div {max_hours:d})"

    segment_offset = f"if(day = 0, 0, {build_segment_count_expr('24 - opening')} + (day - 1) * {build_segment_count_expr('24')})"
    return (
        windows.where(f"{hours_expr} > 0")
        .selectExpr(
            "*",
            f"hour({start_col}) AS opening",
            f"hour({start_col}) + {hours_expr} AS closing",
        )
        .selectExpr("*", "explode(sequence(0, int((closing - 1) div 24))) AS day")
        .selectExpr(
            "*",
            "if(day = 0, opening, 0) AS from_hour",
            "int(least(closing - 24 * day, 24)) AS to_hour",
        )
        .selectExpr(
            "*",
            f"posexplode(sequence(from_hour, to_hour - 1, {max_hours:d})) AS (piece, request_hour)",
        )
        .selectExpr(
            *windows.columns,
            f"'{HOURLY}' AS feed",
            f"int({segment_offset} + piece + 1) AS segment_no",
            f"date_add(date({start_col}), day) AS request_date",
            "request_hour",
            f"least({max_hours:d}, to_hour - request_hour) AS duration",
        )
    )


def add_query_parameters(
    requests: DataFrame, fields: Iterable[str] = MEASURES
) -> DataFrame:
    """Add the query ``parameters`` that the service expects. The daily feed's hour is null and isn't sent."""
    param_columns = {
        "lat": F.col("lat"),
        "lon": F.col("lon"),
        "fields": F.lit(",".join(fields)),
        "date": F.col("request_date"),
        "hour": F.when(F.col("feed") == HOURLY, F.col("request_hour")),
        "duration": F.col("duration"),
    }
    parameters = F.create_map(
        *(
            column
            for name, value in param_columns.items()
            for column in (F.lit(name), value.cast("string"))
        )
    )
    return requests.withColumn("parameters", parameters)
