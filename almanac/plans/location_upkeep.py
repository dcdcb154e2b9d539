"""Inserts and updates for the forecast locations table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almanac.functions.numbers import has_valid_coordinates
from almanac.functions.times import local_literal
from almanac.operators.dedupe import first_per_key
from almanac.operators.frames import with_defaults
from almanac.operators.numbering import with_row_numbers
from almanac.schemas import AUDIT_TIMES, POSITION
from almanac.sources.table import StoredTable
from almanac.weather.locations import Ids, filter_by_ids


def set_active(
    table: StoredTable, ids: Ids, is_active: bool, run_time: datetime
) -> int:
    """Set ``is_active`` for the given locations and return the number of matched rows."""
    return _update_flag(table, ids, F.lit(is_active), run_time)


def toggle_active(table: StoredTable, ids: Ids, run_time: datetime) -> int:
    """Toggle ``is_active`` for the given locations and return the number of matched rows. A null flag stays null."""
    return _update_flag(table, ids, ~F.col("is_active"), run_time)


def _update_flag(table: StoredTable, ids: Ids, flag: Column, run_time: datetime) -> int:
    """Set ``is_active`` and ``updated_at`` on matched rows, even if the flag is unchanged. Unknown ids are ignored."""
    updates = filter_by_ids(table.read(), "id", ids).select(
        "id", flag.alias("is_active")
    )
    return table.upsert(updates, on_update={"updated_at": local_literal(run_time)})


def add_locations(
    table: StoredTable, batch: DataFrame, order: Sequence[str], run_time: datetime
) -> DataFrame:
    """Append locations with sequential ids and defaults for ``is_active`` and audit timestamps; return the new rows."""
    last_id = table.create().highest_id()
    defaults = {
        "is_active": F.lit(True),
        **dict.fromkeys(AUDIT_TIMES, local_literal(run_time)),
    }
    table.append(
        with_defaults(with_row_numbers(batch, order, "id", last_id + 1), defaults)
    )
    return table.read().where(F.col("id") > last_id)


def register_places(
    table: StoredTable, places: DataFrame, run_time: datetime
) -> DataFrame:
    """Add a location for each new coordinate pair in ``places``, named after the first place at those coordinates."""
    deduplicated = first_per_key(
        places.where(has_valid_coordinates()), list(POSITION), ["row_no"]
    )
    new_places = deduplicated.join(
        table.read().select(*POSITION).distinct(), list(POSITION), "left_anti"
    )
    return add_locations(
        table,
        new_places.selectExpr("row_no", *POSITION, "subdistrict AS location_name"),
        ["row_no"],
        run_time,
    )
