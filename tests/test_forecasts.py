import json
import logging
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from almanac.plans import location_upkeep
from almanac.plans.forecast_migration import migrate_forecasts
from almanac.tables import COORDINATES, HOURLY_FORECASTS
from almanac.weather import locations, quality, responses
from almanac.weather.requests import plan_refetch
from tests.samples import NAN, NEXT_RUN_TS, RUN_TS, make_response, collect_sorted

NOON_ISO = "2024-03-10T12:00:00+07:00"
NOON_LOCAL = datetime(2024, 3, 10, 12)


@pytest.fixture
def coordinates(frame):
    return frame(
        "coordinates",
        [
            (1, 13.0, 100.0, "a", True),
            (2, 14.0, 100.0, "b", False),
            (3, NAN, 100.0, "c", None),
        ],
    )


def test_invalid_value_does_not_affect_other_fields(frame):
    # Synthetic payload with invalid data at every nesting level.
    steps = [
        {
            "time": NOON_ISO,
            "data": {
                "tc": " 180 ",
                "TC": 1,
                "rh": True,
                "slp": {"v": 1},
                "wd10m": -90,
                "cond": 2.0,
            },
        },
        "skipped",
        {
            "time": 5,
            "data": {"tc": "NaN", "rh": 1e2, "wd10m": 10, "wdfn": "", "cond": 2.5},
        },
        {"data": []},
    ]
    body = json.dumps(
        {
            "WeatherForecasts": [
                7,
                {"forecasts": {}},
                {"location": {"lat": "9.5"}, "forecasts": steps},
            ]
        }
    )
    log_rows = [
        make_response(1, body),
        make_response(1, body),
        make_response(2, body + "}"),
        make_response(3, body, status=500),
    ]
    flattened_df = responses.flatten_responses(frame("forecast_responses", log_rows))
    columns = (
        "block_no",
        "step_no",
        "lat",
        "lon",
        "forecast_datetime",
        "tc",
        "rh",
        "slp",
        "cond",
        "wdfn",
    )
    assert collect_sorted(flattened_df, *columns) == [
        (2, 0, 9.5, 100.5, NOON_LOCAL, 180.0, None, None, 2, "W"),
        (2, 2, 9.5, 100.5, None, None, 100.0, None, None, ""),
        (2, 3, 9.5, 100.5, None, None, None, None, None, None),
    ]
    step_counts_df = responses.count_steps(
        frame("forecast_responses", log_rows[1:]), ["tc", "slp"]
    )
    assert collect_sorted(step_counts_df, "response_id", "steps", "tc", "slp") == [
        (1, 3, 1, 0)
    ]


def test_request_ends_at_first_non_retryable_response_or_third_attempt(frame):
    statuses_by_coordinate = {
        1: [429, 200],
        2: [404, 200],
        3: [500, None, 503, 200],
        4: [None],
        5: [200, 500],
    }
    log_rows = [
        make_response(
            10 * coordinate_id + attempt,
            coordinate_id=coordinate_id,
            status=status,
            request_hour=None,
        )
        for coordinate_id in statuses_by_coordinate
        for attempt, status in enumerate(statuses_by_coordinate[coordinate_id])
    ]
    outcomes_df = responses.get_request_outcomes(
        frame(
            "forecast_responses",
            [*log_rows, *log_rows, make_response(60, "[]", coordinate_id=6)],
        )
    )
    assert collect_sorted(
        outcomes_df, "response_id", "attempts", "ok", "backoff_seconds"
    ) == [
        (11, 2, True, 1),
        (20, 1, False, 0),
        (32, 3, False, 2.5),
        (40, 1, False, 0),
        (50, 1, True, 0),
        (60, 1, False, 0),
    ]


def test_ok_is_false_rather_than_null_for_missing_or_malformed_body(frame):
    # Synthetic missing, empty and truncated bodies, each ingested twice.
    log_rows = [
        make_response(n, body, coordinate_id=n or None)
        for n, body in enumerate([None, "", "{", "null", "{}"])
    ] * 2
    outcomes_df = responses.get_request_outcomes(
        frame("forecast_responses", [*log_rows, make_response(None, coordinate_id=9)])
    )
    assert collect_sorted(outcomes_df, "response_id", "ok") == [
        (n, n == 4) for n in (None, 0, 1, 2, 3, 4)
    ]
    assert responses.get_request_outcomes(frame("forecast_responses", [])).isEmpty()


def test_missing_hours_are_refetched_regardless_of_date(frame, coordinates):
    stored_hours = [(1, datetime(2024, 3, 5, 9)), (1, datetime(2024, 3, 6, 2))]
    stored_hours += [(2, datetime(1999, 1, 1)), (2, datetime(1999, 1, 1, 2))]
    requests_df = plan_refetch(
        quality.find_missing_hours(frame("weather_forecast", stored_hours)), coordinates
    )
    assert collect_sorted(
        requests_df, "coordinate_id", "string(request_date)", "request_hour", "duration"
    ) == [
        (1, "2024-03-05", 10, 12),
        (1, "2024-03-05", 22, 2),
        (1, "2024-03-06", 0, 2),
        (2, "1999-01-01", 1, 1),
    ]


def test_parse_id_list_deduplicates_and_rejects_invalid_ids():
    assert locations.parse_id_list(" 7,3 , 7,") == [3, 7]
    for text in ("1; DROP", "1.5", "1_000"):
        with pytest.raises(ValueError):
            locations.parse_id_list(text)


def test_read_locations_from_sql_rejects_missing_columns(spark):
    with pytest.raises(ValueError, match="longitude"):
        locations.read_locations_from_sql(
            spark, "SELECT 1 AS id, :north AS latitude", {"north": 1.0}
        )


def test_migration_quarantines_invalid_rows_and_is_idempotent(
    store, frame, coordinates
):
    half_past_noon = NOON_LOCAL.replace(minute=30)
    too_long_row = {
        "coordinate_id": 2,
        "forecast_datetime": NOON_LOCAL,
        "wdfn": "x" * 51,
    }
    forecasts_df = frame(
        "weather_forecast",
        [
            (1, half_past_noon),
            (1, NOON_LOCAL, 1.0),
            too_long_row,
            (2, half_past_noon, 2.0),
            (9, NOON_LOCAL),
        ],
    )
    for _ in range(2):
        run = store.run("migration")
        assert collect_sorted(
            migrate_forecasts(run, forecasts_df, coordinates),
            "id",
            "coordinate_id",
            "hour",
            "tc",
        ) == [(1, 1, 12, 1.0), (2, 2, 12, 2.0)]
    assert collect_sorted(
        run.listing("refused_forecasts"), "coordinate_id", "reason"
    ) == [(1, "unique"), (2, "length"), (9, "foreign_key")]


def test_toggle_active_and_register_places_update_coordinates(
    store, frame, coordinates
):
    table = store.table(COORDINATES).replace(coordinates)
    assert location_upkeep.toggle_active(table, "2, 2, 3, 99", NEXT_RUN_TS) == 2
    places_df = frame(
        "row_no bigint, subdistrict string, latitude double, longitude double",
        [(1, "known", 13.0, 100.0), (2, "new", 5.0, 5.0), (3, "copy", 5.0, 5.0)],
    )
    assert [
        location_upkeep.register_places(table, places_df, RUN_TS).count()
        for _ in range(2)
    ] == [1, 0]
    assert collect_sorted(
        table.read(), "id", "location_name", "is_active", "updated_at"
    ) == [
        (1, "a", True, None),
        (2, "b", True, NEXT_RUN_TS),
        (3, "c", None, NEXT_RUN_TS),
        (4, "new", True, RUN_TS),
    ]


def test_assess_quality_logs_warning_for_each_failed_check(frame, caplog):
    forecasts_df = frame(
        "created_at timestamp_ntz, tc double, rh double, slp double",
        [(RUN_TS, 1.0, 999.0, 1.0)] * 4 + [(RUN_TS,)],
    )
    assert collect_sorted(
        quality.assess_quality(
            forecasts_df, RUN_TS.date(), quality.QualityThresholds(min_records=5)
        )
    ) == [(5, 80, 80, 80, 80, 20, True)]
    with caplog.at_level(logging.WARNING, "almanac"):
        strict_thresholds = quality.QualityThresholds(
            rules={"plausible humidity": F.max("rh") <= 100}
        )
        assert (
            not quality.assess_quality(forecasts_df, RUN_TS.date(), strict_thresholds)
            .first()
            .passed
        )
    assert [message.rpartition(": ")[2] for message in caplog.messages] == [
        "at least 100 recent records",
        "plausible humidity",
    ]
    assert collect_sorted(quality.assess_quality(forecasts_df, date(2025, 1, 1))) == [
        (0, None, None, None, None, None, False)
    ]
