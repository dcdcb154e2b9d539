"""Data quality checks for the completeness, freshness and plausibility of stored forecasts."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almanac.functions.numbers import rounded_percentage
from almanac.functions.times import (
    to_local_date,
    hour_number,
    hour_start,
    local_literal,
)
from almanac.operators.series import find_missing_runs
from almanac.schemas import CONTINUOUS_MEASURES
from almanac.scratch import materialize
from almanac.weather.locations import filter_active

log = logging.getLogger(__name__)

MONITORED_MEASURES = {"temperature": "tc", "humidity": "rh", "pressure": "slp"}
RECENT_DAYS = 7

# The relative rank error of an approximate quantile is at most 1 / PROFILE_ACCURACY.
PROFILE_ACCURACY = 1000


@dataclass(frozen=True)
class QualityThresholds:
    """Quality thresholds for recent loads. ``rules`` adds named aggregate conditions, such as ``F.max("rh") <= 100``."""

    min_records: int = 100
    min_score: float = 80.0
    max_missing_pct: float = 20.0
    rules: Mapping[str, Column] = field(default_factory=dict)


def is_loaded_before(as_of: date, days: int) -> Column:
    """Return whether a row was loaded before the cutoff date ``as_of - days``, or null if ``created_at`` is null."""
    return F.col("created_at") < local_literal(as_of - timedelta(days))


def compute_daily_completeness(
    forecasts: DataFrame, as_of: date, days: int = RECENT_DAYS
) -> DataFrame:
    """Compute the non-null count and percentage of each monitored measure per recent ingestion date."""
    recent = forecasts.where(~is_loaded_before(as_of, days))
    counts = recent.groupBy(to_local_date("created_at").alias("ingestion_date")).agg(
        F.count("*").alias("total_records"),
        *(
            F.count(column).alias(f"records_with_{name}")
            for name, column in MONITORED_MEASURES.items()
        ),
    )
    return counts.withColumns(
        {
            f"{name}_completeness_pct": rounded_percentage(
                f"records_with_{name}", "total_records"
            )
            for name in MONITORED_MEASURES
        }
    )


def assess_quality(
    forecasts: DataFrame,
    as_of: date,
    thresholds: QualityThresholds = QualityThresholds(),
    days: int = RECENT_DAYS,
) -> DataFrame:
    """Return one row of quality metrics for recent loads with a ``passed`` flag. Logs a warning per failed check."""
    completeness_pcts = {
        f"{name}_pct": F.try_divide(F.count(column) * 100, F.count("*"))
        for name, column in MONITORED_MEASURES.items()
    }
    metrics = {
        "recent_records": F.count("*"),
        **completeness_pcts,
        "quality_score": sum(completeness_pcts.values()) / len(completeness_pcts),
        "missing_pct": 100 - F.least(*completeness_pcts.values()),
    }
    checks = {
        f"at least {thresholds.min_records} recent records": metrics["recent_records"]
        >= thresholds.min_records,
        f"a quality score of at least {thresholds.min_score}": metrics["quality_score"]
        >= thresholds.min_score,
        f"at most {thresholds.max_missing_pct}% missing": metrics["missing_pct"]
        <= thresholds.max_missing_pct,
        **thresholds.rules,
    }
    failed_checks = F.array_compact(
        F.array(
            *(F.when(~check.eqNullSafe(True), name) for name, check in checks.items())
        )
    )
    recent = forecasts.where(~is_loaded_before(as_of, days))
    result = materialize(
        recent.agg(
            *(metric.alias(name) for name, metric in metrics.items()),
            failed_checks.alias("missed"),
        )
    )
    for name in result.first().missed:
        log.warning("Forecast quality as of %s misses the requirement: %s", as_of, name)
    return result.select(*metrics, (F.size("missed") == 0).alias("passed"))


def summarize_orphan_forecasts(
    forecasts: DataFrame, coordinates: DataFrame
) -> DataFrame:
    """Report the forecast count, time range and last load time for each location missing from ``coordinates``."""
    location_stats = forecasts.groupBy("coordinate_id").agg(
        F.count("*").alias("forecast_rows"),
        F.min("forecast_datetime").alias("first_forecast"),
        F.max("forecast_datetime").alias("last_forecast"),
        F.max("created_at").alias("last_loaded"),
    )
    return location_stats.join(
        coordinates, F.col("coordinate_id") == F.col("id"), "left_anti"
    )


def find_missing_hours(forecasts: DataFrame) -> DataFrame:
    """Find gaps in each location's hourly series between its first and last stored hour."""
    hours = forecasts.select(
        "coordinate_id", hour_number("forecast_datetime").alias("hour")
    )
    return find_missing_runs(hours, ["coordinate_id"], "hour").select(
        "coordinate_id",
        hour_start("first_tick").alias("gap_start"),
        hour_start("last_tick").alias("gap_end"),
        F.expr("last_tick - first_tick + 1 AS missing_hours"),
    )


def compute_coverage(
    forecasts: DataFrame, coordinates: DataFrame, start: datetime, hours: int = 48
) -> DataFrame:
    """Compute each active location's forecast freshness and its coverage of the ``hours`` hours from ``start``.

    Covered hours are tracked in bitmasks, so the distinct count runs in the same pass as the other aggregates.
    """
    with_offsets = forecasts.withColumn(
        "ahead",
        hour_number("forecast_datetime") - hour_number(f"TIMESTAMP_NTZ '{start}'"),
    )
    hours_covered_expr = " + ".join(
        f"bit_count(bit_or(if(ahead BETWEEN {offset} AND {min(offset + 64, hours) - 1}, shiftleft(1L, int(ahead % 64)), 0L)))"
        for offset in range(0, hours, 64)
    )
    location_stats = with_offsets.groupBy("coordinate_id").agg(
        F.max("created_at").alias("last_loaded"),
        F.max("forecast_datetime").alias("last_forecast"),
        F.expr(hours_covered_expr).alias("hours_covered"),
    )
    status = (
        F.when(F.col("last_forecast").isNull(), "never")
        .when(F.col("hours_covered") == 0, "stale")
        .when(F.col("hours_covered") == hours, "complete")
        .otherwise("partial")
    )
    locations = filter_active(coordinates).select(F.col("id").alias("coordinate_id"))
    return (
        locations.join(location_stats, "coordinate_id", "left")
        .fillna(0, ["hours_covered"])
        .withColumn("status", status)
    )


def profile_measures(forecasts: DataFrame) -> DataFrame:
    """Profile each measure per ingestion date: counts, exact min and max, and approximate p01, p50 and p99.

    All measures are aggregated in a single pass, and only the small aggregated result is unpivoted.
    """
    profile_exprs = (
        f"""struct(
            '{name}' AS measure, count({name}) AS value_count, count(*) - count({name}) AS null_count,
            min({name}) AS min_value, max({name}) AS max_value,
            approx_percentile({name}, array(0.01, 0.5, 0.99), {PROFILE_ACCURACY}) AS quantiles)"""
        for name in CONTINUOUS_MEASURES
    )
    return (
        forecasts.where("created_at IS NOT NULL")
        .groupBy(to_local_date("created_at").alias("ingestion_date"))
        .agg(F.expr(f"array({', '.join(profile_exprs)}) AS profiles"))
        .selectExpr("ingestion_date", "inline(profiles)")
        .selectExpr(
            "* EXCEPT (quantiles)",
            "quantiles[0] AS p01",
            "quantiles[1] AS p50",
            "quantiles[2] AS p99",
        )
    )
