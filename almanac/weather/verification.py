"""Join station observations to forecasts for verification, and to places for current weather."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac.functions.times import local_literal
from almanac.operators.dedupe import last_per_key
from almanac.operators.lookup import skew_safe_join
from almanac.operators.nearest import NearestJoin
from almanac.schemas import POSITION
from almanac.scratch import materialize
from almanac.weather.observations import STATION_KEY

VERIFIED_MEASURES = ("tc", "rh", "slp", "ws10m", "rain")
MAX_OBSERVATION_AGE = timedelta(hours=6)


def join_observations_to_forecasts(
    observations: DataFrame, stations: DataFrame, forecasts: DataFrame
) -> DataFrame:
    """Join each observation to the forecast with the same timestamp and its station's ``coordinate_id``.

    Measures are returned as ``observed_<name>`` and ``forecast_<name>`` columns.
    """
    observed_df = observations.selectExpr(
        *STATION_KEY,
        "observation_time",
        *(f"{name} AS observed_{name}" for name in VERIFIED_MEASURES),
    )
    forecast_df = forecasts.selectExpr(
        "coordinate_id",
        "forecast_datetime AS observation_time",
        *(f"{name} AS forecast_{name}" for name in VERIFIED_MEASURES),
    )
    enriched_df = skew_safe_join(
        observed_df,
        stations.select(*STATION_KEY, "coordinate_id"),
        STATION_KEY,
        "inner",
    )
    return enriched_df.join(forecast_df, ["coordinate_id", "observation_time"])


def compute_forecast_errors(pairs_df: DataFrame) -> DataFrame:
    """Compute the pair count, forecast and observed means, MAE and RMSE per province and measure."""
    stack_args = ", ".join(
        f"'{name}', forecast_{name}, observed_{name}" for name in VERIFIED_MEASURES
    )
    unpivoted_df = pairs_df.selectExpr(
        "province",
        f"stack({len(VERIFIED_MEASURES)}, {stack_args}) AS (measure, forecast, observed)",
    )
    error = F.col("forecast") - F.col("observed")
    return (
        unpivoted_df.where(error.isNotNull())
        .groupBy("province", "measure")
        .agg(
            F.count("*").alias("pairs"),
            F.avg("forecast").alias("forecast_mean"),
            F.avg("observed").alias("observed_mean"),
            F.avg(F.abs(error)).alias("mae"),
            F.sqrt(F.avg(error * error)).alias("rmse"),
        )
    )


def get_current_weather(
    places: DataFrame,
    stations: DataFrame,
    observations: DataFrame,
    now: datetime,
    max_age: timedelta = MAX_OBSERVATION_AGE,
) -> DataFrame:
    """Return, per place, the latest observation from the nearest station with a temperature within ``max_age``."""
    is_recent = F.col("observation_time").between(
        local_literal(now - max_age), local_literal(now)
    )
    observation_cols = (*STATION_KEY, "observation_time", "tc", "rh", "rain")
    latest_df = last_per_key(
        observations.where(is_recent & F.col("tc").isNotNull()),
        STATION_KEY,
        ["observation_time"],
    )
    active_stations_df = materialize(
        latest_df.select(*observation_cols).join(
            stations.select(*STATION_KEY, *POSITION), list(STATION_KEY)
        )
    )
    return (
        NearestJoin(active_stations_df, STATION_KEY)
        .attach_to(places.select("row_no", *POSITION), *observation_cols)
        .drop(*POSITION)
    )
