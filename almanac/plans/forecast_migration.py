"""Migrate stored forecasts to the table keyed by location, date and hour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac.operators.frames import conform_to_schema
from almanac.operators.lookup import skew_safe_join
from almanac.operators.numbering import assign_incremental_ids
from almanac.schemas import WIND_LABEL_MAX_LENGTH, WIND_LEVELS
from almanac.scratch import materialize, scratch_scope
from almanac.session import run_concurrently
from almanac.sources.store import Run
from almanac.tables import FORECASTS_BY_HOUR

KEY = list(FORECASTS_BY_HOUR.key)
LEGACY_COLUMN_NAMES = {
    f"{prefix}_{level}": f"{prefix}{level}"
    for prefix in ("ws", "wd")
    for level in WIND_LEVELS
}


@scratch_scope()
def migrate_forecasts(
    run: Run, forecasts: DataFrame, coordinates: DataFrame
) -> DataFrame:
    """Append the rows that satisfy the new table's constraints and aren't in it yet, and return the table.

    Invalid rows are quarantined with a reason. Ids continue without gaps, ordered by location, date and hour.
    """
    table = run.table(FORECASTS_BY_HOUR)
    validated = _with_rejection_reason(forecasts, coordinates)
    existing_rows = table.read()
    new_rows = conform_to_schema(
        validated.where("reason IS NULL").join(existing_rows, KEY, "left_anti"),
        table.spec.schema,
        LEGACY_COLUMN_NAMES,
    )
    rejected_rows = validated.where("reason IS NOT NULL").selectExpr(
        *forecasts.columns, "reason"
    )
    run_concurrently(
        run.spark,
        lambda: table.append(assign_incremental_ids(new_rows, KEY, existing_rows)),
        lambda: run.set_aside("refused_forecasts", rejected_rows),
    )
    return table.read()


def _with_rejection_reason(forecasts: DataFrame, coordinates: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` for an unknown location, an overlong wind label, or a later duplicate in an hour."""
    known_locations = coordinates.selectExpr("id AS coordinate_id", "true AS known")
    validated = skew_safe_join(
        forecasts, known_locations, ["coordinate_id"]
    ).selectExpr(
        "*",
        "date(forecast_datetime) AS date",
        "hour(forecast_datetime) AS hour",
        f"if(known, if(length(wdfn) > {WIND_LABEL_MAX_LENGTH}, 'length', NULL), 'foreign_key') AS reason",
    )
    # Duplicate keys are rare. Finding them from the key columns alone avoids sorting the wide rows.
    duplicate_keys = materialize(
        validated.where("reason IS NULL")
        .groupBy(*KEY)
        .agg(F.count("*").alias("rows"), F.min("forecast_datetime").alias("earliest"))
        .where("rows > 1")
    )
    reason = F.expr(
        "coalesce(reason, if(forecast_datetime > earliest, 'unique', NULL))"
    )
    return skew_safe_join(validated, duplicate_keys, KEY).withColumn("reason", reason)
