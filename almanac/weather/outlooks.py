"""Serving views over the stored forecasts: upcoming hours, daily summaries, rain spells and revision history."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac.functions.times import (
    cut_to_hour,
    to_local_date,
    hour_number,
    hour_start,
    local_literal,
)
from almanac.functions.wind import compass_sector, sector_label, wind_compass
from almanac.operators.dedupe import last_per_key
from almanac.operators.frames import replace_nan_with_null
from almanac.operators.lookup import skew_safe_join
from almanac.operators.numbering import with_neighbours
from almanac.operators.series import find_consecutive_runs
from almanac.schemas import POSITION
from almanac.weather.locations import filter_active
from almanac.weather.responses import FORECAST_KEY, STEP_ORDER, filter_by_locations

LOCATION_DAY_KEY = ("coordinate_id", "date")


def filter_from_date(forecasts: DataFrame, start_date: date) -> DataFrame:
    """Return the forecasts on or after ``start_date``."""
    return forecasts.where(F.col("forecast_datetime") >= local_literal(start_date))


def _aggregate_by_location_day(forecasts: DataFrame, *agg_exprs: str) -> DataFrame:
    return forecasts.groupBy(
        "coordinate_id", to_local_date("forecast_datetime").alias("date")
    ).agg(*map(F.expr, agg_exprs))


def get_upcoming_forecasts(
    forecasts: DataFrame, coordinates: DataFrame, as_of: date
) -> DataFrame:
    """Return forecasts for active locations on or after ``as_of``, with date, hour, location name and coordinates."""
    locations = replace_nan_with_null(filter_active(coordinates)).selectExpr(
        "id AS coordinate_id", "location_name", *POSITION
    )
    upcoming = filter_from_date(forecasts, as_of).selectExpr(
        "*", "date(forecast_datetime) AS date", "hour(forecast_datetime) AS hour"
    )
    return upcoming.join(locations, "coordinate_id")


def add_wind_labels(forecasts: DataFrame) -> DataFrame:
    """Derive each forecast's ``compass`` label and use it to fill null ``wdfn`` values."""
    labelled = forecasts.withColumn("compass", wind_compass("wd10m"))
    return labelled.select(
        *FORECAST_KEY, "wd10m", "compass", F.coalesce("wdfn", "compass").alias("wdfn")
    )


def summarize_by_day(forecasts: DataFrame) -> DataFrame:
    """Aggregate forecasts to one row per location and day.

    Ties for the mode resolve to the first wind direction clockwise from north and to the highest condition code.
    """
    daily_stats = _aggregate_by_location_day(
        forecasts.withColumn("sector", compass_sector("wd10m")),
        "count(*) AS steps",
        "min(tc) AS tc_min",
        "max(tc) AS tc_max",
        "avg(tc) AS tc_mean",
        "avg(rh) AS rh_mean",
        "sum(rain) AS rain_total",
        "max(ws10m) AS ws_max",
        "mode(sector, true) AS prevailing_wind",
        "int(-mode(-bigint(cond), true)) AS main_cond",
    )
    return daily_stats.withColumn("prevailing_wind", sector_label("prevailing_wind"))


def build_place_outlooks(
    snapped_places: DataFrame, forecasts: DataFrame, start_date: date, days: int = 3
) -> DataFrame:
    """Return the daily temperature range and total rainfall for each place, joined on its ``coordinate_id``."""
    end_date = start_date + timedelta(days)
    forecasts_in_range = filter_from_date(forecasts, start_date).where(
        F.col("forecast_datetime") < local_literal(end_date)
    )
    daily_stats = _aggregate_by_location_day(
        forecasts_in_range,
        "count(*) AS steps",
        "min(tc) AS tc_min",
        "max(tc) AS tc_max",
        "sum(rain) AS rain_total",
    )
    place_days = snapped_places.withColumn(
        "date", F.explode(F.sequence(F.lit(start_date), F.lit(end_date - timedelta(1))))
    )
    return skew_safe_join(place_days, daily_stats, LOCATION_DAY_KEY).fillna(
        0, ["steps"]
    )


def summarize_by_area(forecasts: DataFrame, areas: DataFrame) -> DataFrame:
    """Roll up daily weather to province, region and country level.

    ``areas`` maps each ``coordinate_id`` to its province and region. Pre-aggregating by location and day reduces the
    join input and avoids a distinct count of locations.
    """
    daily_stats = _aggregate_by_location_day(
        forecasts,
        "count(*) AS steps",
        "min(tc) AS tc_min",
        "max(tc) AS tc_max",
        *(
            f"{agg_func}({name}) AS {name}_{agg_func}"
            for name in ("tc", "rain")
            for agg_func in ("sum", "count")
        ),
    )
    levels_expr = "stack(3, 'province', province, 'region', region_id, 'country', 'all') AS (level, area)"
    agg_exprs = (
        "count(*) AS locations",
        "sum(steps) AS steps",
        "try_divide(sum(tc_sum), sum(tc_count)) AS tc_mean",
        "min(tc_min) AS tc_min",
        "max(tc_max) AS tc_max",
        "try_divide(sum(rain_sum), sum(rain_count)) AS rain_mean",
    )
    return (
        daily_stats.join(areas, "coordinate_id")
        .selectExpr("*", levels_expr)
        .groupBy("date", "level", "area")
        .agg(*map(F.expr, agg_exprs))
    )


def build_blended_outlook(
    hourly: DataFrame, ten_day: DataFrame, start_date: date
) -> DataFrame:
    """Blend the hourly and ten-day forecasts into one row per location and day.

    Uses the hourly data if it covers all 24 hours, otherwise the ten-day forecast, and falls back to partial hourly
    data if there is no ten-day row.
    """
    hourly_stats = _aggregate_by_location_day(
        filter_from_date(hourly, start_date),
        "bit_count(bit_or(shiftleft(1, hour(forecast_datetime)))) AS hours",
        "struct(avg(tc) AS tc, avg(rh) AS rh, sum(rain) AS rain) AS hourly",
    )
    daily_forecasts = ten_day.where(F.col("forecast_date") >= start_date).selectExpr(
        "coordinate_id", "forecast_date AS date", "struct(tc, rh, rain) AS daily"
    )
    source = (
        F.when(F.col("hours") == 24, "hourly")
        .when(F.col("daily").isNotNull(), "daily")
        .otherwise("partial")
    )
    return (
        hourly_stats.join(daily_forecasts, list(LOCATION_DAY_KEY), "full")
        .withColumn("source", source)
        .withColumn("chosen", F.expr("if(source = 'daily', daily, hourly)"))
        .selectExpr(
            *LOCATION_DAY_KEY, "source", "coalesce(hours, 0) AS hours", "chosen.*"
        )
    )


def rain_spells(forecasts: DataFrame, coordinates: DataFrame) -> DataFrame:
    """Find runs of consecutive rainy hours per active location, with each run's total rainfall and earliest peak.

    Only forecasts that fall exactly on the hour are considered.
    """
    forecast_time = F.col("forecast_datetime")
    rainy_forecasts = filter_by_locations(
        forecasts.where(
            (F.col("rain") > 0) & (forecast_time == cut_to_hour("forecast_datetime"))
        ),
        filter_active(coordinates),
    )
    rainy_hours = rainy_forecasts.select(
        "coordinate_id",
        hour_number("forecast_datetime").alias("hour"),
        F.col("rain").alias("rain_total"),
        F.struct(
            (-F.col("rain")).alias("negated_rain"), forecast_time.alias("time")
        ).alias("peak"),
    )
    return find_consecutive_runs(
        rainy_hours, ["coordinate_id"], "hour", {"rain_total": F.sum, "peak": F.min}
    ).select(
        "coordinate_id",
        hour_start("first_tick").alias("spell_start"),
        hour_start("last_tick").alias("spell_end"),
        F.expr("last_tick - first_tick + 1 AS hours"),
        "rain_total",
        F.expr("-peak.negated_rain AS peak_rain"),
        F.expr("peak.time AS peak_time"),
    )


def build_revision_history(steps: DataFrame) -> DataFrame:
    """Return each run's forecast per location and hour, with its revision number and the time it was superseded."""
    versions = last_per_key(steps, [*FORECAST_KEY, "run_ts"], STEP_ORDER).select(
        *FORECAST_KEY, "run_ts", "tc", "rain"
    )
    return with_neighbours(versions, FORECAST_KEY, "run_ts", ["run_ts", "tc"]).select(
        *FORECAST_KEY,
        "run_ts",
        F.col("position").cast("int").alias("revision"),
        F.col("following.run_ts").alias("superseded_at"),
        (hour_number("forecast_datetime") - hour_number("run_ts"))
        .cast("int")
        .alias("lead_hours"),
        "tc",
        "rain",
        F.col("previous.tc").alias("previous_tc"),
    )
