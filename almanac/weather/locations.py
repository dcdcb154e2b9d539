"""Select the locations to include in a forecast run."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.functions.numbers import has_valid_coordinates
from almanac.operators.lookup import skew_safe_join
from almanac.sources.jdbc import Database

DEFAULT_LOCATION_IDS = (1, 2, 3, 4, 5)

# A comma-separated string, an iterable of integers, or a DataFrame with the ids in its first column.
Ids = str | Iterable[int] | DataFrame


def parse_id_list(text: str) -> list[int]:
    """Parse a comma-separated string into sorted, distinct ids. Skip blanks and raise ``ValueError`` on non-integers."""
    entries = [entry.strip() for entry in text.split(",") if entry.strip()]
    if invalid_entries := [
        entry for entry in entries if not re.fullmatch(r"[+-]?[0-9]+", entry)
    ]:
        raise ValueError(f"Location ids must be integers: {invalid_entries}")
    return sorted({int(entry) for entry in entries})


def _format_id_literals(ids: str | Iterable[int]) -> str:
    return ", ".join(
        f"{value:d}"
        for value in (parse_id_list(ids) if isinstance(ids, str) else sorted(set(ids)))
    )


def build_id_df(spark: SparkSession, ids: Ids) -> DataFrame:
    """Return the distinct ids as a DataFrame with a single ``id`` column."""
    if isinstance(ids, DataFrame):
        return ids.select(ids[0].alias("id")).distinct()
    return spark.sql(
        f"SELECT explode(CAST(array({_format_id_literals(ids)}) AS array<bigint>)) AS id"
    )


def filter_by_ids(rows: DataFrame, column: str, ids: Ids | None) -> DataFrame:
    """Keep rows whose ``column`` is in ``ids``.

    ``None`` keeps all rows and an empty list keeps none. Literal id lists are pushed down to the scan.
    """
    if ids is None:
        return rows
    if isinstance(ids, DataFrame):
        return skew_safe_join(
            rows,
            build_id_df(rows.sparkSession, ids).toDF(column),
            [column],
            "left_semi",
        )
    return rows.where(f"`{column}` IN ({_format_id_literals(ids) or 'NULL'})")


def filter_active(coordinates: DataFrame) -> DataFrame:
    """Keep active locations, treating a null ``is_active`` as inactive."""
    return coordinates.where("is_active")


def get_usable_locations(coordinates: DataFrame, ids: Ids | None = None) -> DataFrame:
    """Return locations with valid coordinates, optionally filtered by ``ids``."""
    return filter_by_ids(coordinates.where(has_valid_coordinates()), "id", ids)


def resolve_locations(
    coordinates: DataFrame,
    ids: Ids | None = None,
    default_ids: Ids = DEFAULT_LOCATION_IDS,
) -> DataFrame:
    """Return ``id``, ``source`` and ``location_name`` for ``ids``, falling back to active locations, then defaults."""
    resolved_ids, source = _resolve_location_ids(coordinates, ids, default_ids)
    if resolved_ids is None:
        locations = filter_active(coordinates)
    else:
        locations = build_id_df(coordinates.sparkSession, resolved_ids).join(
            coordinates, "id", "left"
        )
    return locations.select("id", F.lit(source).alias("source"), "location_name")


def get_run_locations(
    coordinates: DataFrame,
    ids: Ids | None = None,
    default_ids: Ids = DEFAULT_LOCATION_IDS,
) -> tuple[DataFrame, str]:
    """Return the locations selected by :func:`resolve_locations` that have valid coordinates, and their ``source``."""
    resolved_ids, source = _resolve_location_ids(coordinates, ids, default_ids)
    return (
        get_usable_locations(
            filter_active(coordinates) if resolved_ids is None else coordinates,
            resolved_ids,
        ),
        source,
    )


def _resolve_location_ids(
    coordinates: DataFrame, ids: Ids | None, default_ids: Ids
) -> tuple[Ids | None, str]:
    """Return the ids to use (``None`` for all active locations) and their source label."""
    if ids is not None:
        return ids, "list"
    return (
        (default_ids, "default")
        if filter_active(coordinates).isEmpty()
        else (None, "active")
    )


def read_locations_from_database(
    spark: SparkSession, database: Database, statement: str
) -> DataFrame:
    """Like :func:`read_locations_from_sql`, but query a source database with a parallel read partitioned by id range."""
    _validate_required_columns(database.read_query(spark, statement))
    return _to_locations(database.read_query(spark, statement, split_by="id"))


def read_locations_from_sql(
    spark: SparkSession, statement: str, parameters: Mapping[str, Any] | None = None
) -> DataFrame:
    """Run ``statement`` and return rows with valid coordinates, adding ``lat`` and ``lon`` strings for API requests.

    ``parameters`` are bound to the statement's ``:name`` markers, never interpolated into the SQL.
    """
    return _to_locations(spark.sql(statement, args=dict(parameters or {})))


def _validate_required_columns(rows: DataFrame) -> None:
    if missing_columns := {"id", "latitude", "longitude"} - {
        name.lower() for name in rows.columns
    }:
        raise ValueError(
            f"The location statement lacks the columns {sorted(missing_columns)}"
        )


def _to_locations(rows: DataFrame) -> DataFrame:
    _validate_required_columns(rows)
    return rows.where(has_valid_coordinates()).selectExpr(
        "id",
        "latitude",
        "longitude",
        "string(latitude) AS lat",
        "string(longitude) AS lon",
    )


def find_ids_without_forecasts(
    coordinates: DataFrame, forecasts: DataFrame
) -> DataFrame:
    """Return the ids of locations that have no stored forecasts."""
    ids_with_forecasts = forecasts.select(F.col("coordinate_id").alias("id")).distinct()
    return coordinates.select("id").join(ids_with_forecasts, "id", "left_anti")
