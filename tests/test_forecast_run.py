"""End-to-end tests of a forecast run's read cost and reported metrics. The service and all responses are synthetic."""

from dataclasses import replace
from datetime import timedelta

import pytest

from almanac.operators.lookup import skew_safe_join
from almanac.plans import forecast_run
from almanac.plans.feed_landing import ForecastService, land_forecasts
from almanac.scratch import materialize
from almanac.sources.http import CallPolicy, ReplayClient
from almanac.tables import HOURLY_FORECASTS, TEN_DAY_FORECASTS
from almanac.weather.requests import Horizon
from almanac.weather.responses import REQUEST_KEY, build_replay_requests
from tests.counters import counting
from tests.samples import RUN_TS, make_forecast_body, make_response, collect_sorted
from tests.shuffle_loss import losing_shuffles

SERVICE = ForecastService(
    "https://weather.example/{feed}",
    "made-up",
    ReplayClient(),
    CallPolicy().unthrottled(),
)
DAILY_FEED_OVERRIDES = {"feed": "daily", "request_hour": None}


@pytest.fixture
def replay(frame):
    """Return a function that replays a response log, one request per fetch, and returns the run summary."""

    def replay_responses(run, responses):
        log_df = frame("forecast_responses", responses)
        coordinates_df = frame("coordinates", [(n, 1.0, 2.0) for n in (1, 2)])
        recorded_df = build_replay_requests(log_df).select(*REQUEST_KEY, "recorded")
        fetch_scope = forecast_run.Coverage(horizon=Horizon(hours=1))
        return forecast_run.fetch_and_load(
            run,
            coordinates_df,
            log_df,
            SERVICE,
            fetch_scope,
            lambda requests_df: skew_safe_join(requests_df, recorded_df, REQUEST_KEY),
        )

    return replay_responses


def test_parsed_steps_are_read_once_for_validation_and_once_for_load(
    spark, store, replay
):
    body = make_forecast_body(
        {str(RUN_TS + timedelta(minutes=n)): 20.0 for n in range(1000)}
    )
    with counting(spark) as metrics:
        summary_df = replay(
            store.run("forecasts"),
            [make_response(1, body), make_response(2, body, **DAILY_FEED_OVERRIDES)],
        )
    assert collect_sorted(summary_df, "feed", "rows_submitted", "rows_stored") == [
        ("daily", 1000, 2),
        ("hourly", 1000, 1000),
    ]
    assert metrics["rows_read"] // 2000 == 2


@pytest.fixture
def requests(frame):
    """Return 100 recorded requests that each succeed on the second attempt."""
    responses = [
        make_response(n, coordinate_id=n // 2, status=200 if n % 2 else None)
        for n in range(200)
    ]
    return materialize(build_replay_requests(frame("forecast_responses", responses)))


def test_calls_are_counted_without_extra_scan(spark, store, requests):
    with counting(spark) as metrics:
        assert land_forecasts(store.run("fetch"), requests, SERVICE) == {
            "calls": 200,
            "answered": 100,
        }
    # Requests are read twice (to count and to send them); call records are read once, to write the landing table.
    assert metrics["rows_read"] == 2 * 100 + 200


def test_calls_are_not_double_counted_after_shuffle_loss(spark, store, requests):
    with losing_shuffles(spark):
        report = land_forecasts(
            store.run("fetch"),
            requests,
            replace(SERVICE, wave_requests=25),
            end_at_failure=True,
        )
    assert report == {"calls": 200, "answered": 100}


def test_stored_rows_are_attributed_to_latest_fetch_despite_duplicate_and_invalid_responses(
    store, replay
):
    noon = "2024-03-09 12:00:00"
    one_pm = "2024-03-09 13:00:00"
    later_run_ts = RUN_TS + timedelta(microseconds=1)
    responses = [
        make_response(1, make_forecast_body({noon: 1.0, one_pm: 2.0, None: 3.0})),
        make_response(2, make_forecast_body({noon: None}), run_ts=later_run_ts),
        make_response(
            3,
            make_forecast_body({noon: 4.0, one_pm: 5.0, "soon": 6.0}),
            **DAILY_FEED_OVERRIDES
        ),
        make_response(4, None, coordinate_id=2),
        make_response(5, "{}", coordinate_id=2, **DAILY_FEED_OVERRIDES),
        make_response(6, feed=None),
    ]
    run = store.run("forecasts")
    assert collect_sorted(
        replay(run, responses * 2).drop("source", "calls", "backoff_seconds")
    ) == [
        ("daily", RUN_TS, 1, True, 2, 1, 3),
        ("daily", RUN_TS, 2, True, 0, 0, 0),
        ("hourly", RUN_TS, 1, True, 2, 1, 3),
        ("hourly", RUN_TS, 2, False, 0, 0, 0),
        ("hourly", later_run_ts, 1, True, 1, 1, 2),
    ]
    assert collect_sorted(store.table(HOURLY_FORECASTS).read(), "tc") == [
        (None,),
        (2.0,),
    ]
    assert collect_sorted(store.table(TEN_DAY_FORECASTS).read(), "tc") == [(5.0,)]
    assert collect_sorted(run.listing("untimed_steps")) == [
        ("daily", RUN_TS, 1, 3, 0, 2, "soon"),
        ("hourly", RUN_TS, 1, 1, 0, 2, None),
    ]


@pytest.mark.parametrize(
    "answers", [[], [make_response(1, request_hour=20)]], ids=["no fetch", "no answer"]
)
def test_run_without_landed_responses_stores_nothing(store, replay, answers):
    summary_df = replay(store.run("forecasts"), answers)
    assert collect_sorted(
        summary_df, "calls", "ok", "rows_stored", "values_stored"
    ) == [(0, False, 0, 0)] * len(answers)
