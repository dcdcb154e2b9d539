"""Tests for planning and sending HTTP requests. All URLs, tokens and keys are fake."""

import io
import json
import sys
import urllib.error
import urllib.request
from dataclasses import replace
from datetime import timedelta
from email.message import Message
from itertools import pairwise
from urllib.response import addinfourl

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from almanac.plans import feed_landing
from almanac.plans.forecast_run import Coverage, fetch_and_load
from almanac.plans.observation_load import load_observations
from almanac.scratch import materialize
from almanac.sources.charsets import decode_body
from almanac.sources.http import (
    HttpResponse,
    HttpRequest,
    CallPolicy,
    Endpoint,
    SharedBackoff,
    TaskRateLimiter,
    HttpClient,
    format_bearer_token,
    call_service,
    parse_retry_after,
)
from almanac.sources.table import StoredTable
from almanac.tables import (
    FORECAST_RESPONSES,
    GEOCODES,
    OBSERVATION_PAYLOADS,
    OBSERVATIONS,
    SOURCE_FILES,
)
from almanac.weather import queries as weather
from almanac.weather.requests import Horizon, plan_requests
from tests.brute_force import parse_number, read_rows
from tests.counters import counting
from tests.samples import RUN_TS, make_forecast_body, collect_sorted

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class EchoingService:
    """Fake client that returns a scripted status sequence per location and echoes request details in the body."""

    STATUSES = {1: [200], 2: [429, None, 200], 3: [404, 200], 4: [500, 503, 502, 200]}

    def __init__(self):
        self.waits = []

    def send(self, call):
        is_authorised = call.endpoint.headers["Authorization"] == "Bearer made-up-token"
        request_details = {
            "url": call.url,
            "timeout": call.timeout_seconds,
            "waited": self.waits[-2] if call.attempt > 1 else None,
        }
        status = self.STATUSES[call.request["coordinate_id"]][call.attempt - 1]
        return HttpResponse(
            status if is_authorised else 401, json.dumps(request_details)
        )

    def wait(self, seconds):
        self.waits.append(seconds)

    def now(self):
        return sum(self.waits)


class ThrottlingService(EchoingService):
    """Simulates latency on a fake clock and echoes call start times. Every fifth request gets a 429 on attempt 1."""

    def send(self, call):
        request_id = call.request["id"]
        start_time = str(self.now())
        self.wait(request_id % 3 / 7)
        return (
            HttpResponse(429, start_time, retry_after=20)
            if (request_id % 5, call.attempt) == (0, 1)
            else HttpResponse(200, start_time)
        )


class CannedResponseService(EchoingService):
    ANSWERS = {
        "Nan, Thailand": HttpResponse(
            200, '[{"lat": "0", "lat": "18.8", "lon": "100.8"}]'
        ),
        "Nowhere, Thailand": HttpResponse(200, "[]"),
        "Down, Thailand": HttpResponse(503),
        "json": HttpResponse(200, "{}"),
        None: HttpResponse(200, "<Feed/>", "text/xml"),
    }

    def send(self, call):
        return self.ANSWERS[call.parameters.get("q", call.parameters.get("format"))]


class WeatherService(EchoingService):
    """Returns one forecast step at the requested time, but truncates the body of location 2's second request."""

    def send(self, call):
        params = call.parameters
        body = make_forecast_body(
            {
                f"{params['date']} {params.get('hour', '0'):0>2}:00:00": len(
                    params["fields"]
                )
            }
        )
        return HttpResponse(
            200,
            (
                body[:-1]
                if (call.request["coordinate_id"], call.request["segment_no"]) == (2, 2)
                else body
            ),
        )


SERVICE = feed_landing.ForecastService(
    "https://weather.example/{feed}", "made-up-token", EchoingService()
)
OUTCOME_COLUMNS = ("request", "calls", "cause")


@pytest.mark.parametrize(
    ("hours", "limit"), [(48, 12), (50, 7), (30, 100), (3, 1), (0, 12)]
)
def test_hourly_segments_cover_horizon_without_gaps_or_overlaps(frame, hours, limit):
    run_timestamps = [RUN_TS.replace(hour=hour) for hour in range(24)]
    expected = []
    for run_ts in run_timestamps:
        start, remaining, segment_no = run_ts, hours, 1
        while remaining:
            duration = min(remaining, limit, 24 - start.hour)
            expected.append((run_ts, segment_no, start.date(), start.hour, duration))
            start = start + timedelta(hours=duration)
            remaining = remaining - duration
            segment_no = segment_no + 1
    requests_df = plan_requests(
        frame("coordinates", [(1, 1.0, 2.0)]), run_timestamps, Horizon(hours, limit)
    ).where("feed = 'hourly'")
    assert (
        collect_sorted(
            requests_df,
            "run_ts",
            "segment_no",
            "request_date",
            "request_hour",
            "duration",
        )
        == expected
    )


def test_rejects_limits_below_one():
    with pytest.raises(ValueError):
        Horizon(hours_per_request=0)
    with pytest.raises(ValueError):
        CallPolicy(max_calls=0)


def test_bearer_prefix_is_added_only_if_missing():
    assert [
        format_bearer_token(token) for token in (" abc ", "bearer abc", "Bearerabc")
    ] == ["Bearer abc", "bearer abc", "Bearer Bearerabc"]


def test_calls_are_retried_landed_and_not_repeated(store, frame):
    requests_df = plan_requests(
        frame("coordinates", [(n, 13.5, 100.25) for n in (1, 2, 3, 4)]),
        [RUN_TS],
        Horizon(hours=2),
    )

    def fetch(df, **overrides):
        return feed_landing.land_forecasts(
            store.run("fetch"), df, replace(SERVICE, **overrides)
        )

    assert fetch(requests_df, token=" ") == {"calls": 0, "answered": 0}
    assert fetch(requests_df.where("feed = 'hourly'")) == {"calls": 8, "answered": 2}
    assert fetch(requests_df, wave_requests=2) == {"calls": 8, "answered": 2}
    assert fetch(requests_df) == {"calls": 0, "answered": 0}

    responses = store.table(FORECAST_RESPONSES).read().orderBy("response_id").collect()
    assert [row.response_id for row in responses] == list(range(1, 17))
    assert [row.status for row in responses[:8]] == [
        200,
        429,
        None,
        200,
        404,
        500,
        503,
        502,
    ]
    echoed_calls = [json.loads(row.body) for row in responses]
    assert [(call["waited"], call["timeout"]) for call in echoed_calls[1:4]] == [
        (None, 30),
        (1, 30),
        (1.5, 30),
    ]
    assert echoed_calls[0]["url"].startswith(
        "https://weather.example/hourly?lat=13.5&lon=100.25&fields=tc%2Crh%2C"
    )
    assert echoed_calls[0]["url"].endswith("cond&date=2024-03-09&hour=7&duration=2")
    assert echoed_calls[8]["url"].endswith("cond&date=2024-03-09&duration=10")
    assert "made-up-token" not in repr(responses)


@pytest.mark.parametrize(
    ("connections", "max_calls"), [(1, 1), (3, 3), (None, 3), (24, 3)]
)
def test_respects_rate_limit_and_retry_after_at_any_parallelism(
    spark, connections, max_calls
):
    requests_df = spark.range(120).selectExpr("id", "map('q', 'x') AS parameters")
    policy = CallPolicy(
        max_calls, pause_seconds=0, connections=connections, calls_per_second=4
    )
    calls_df = call_service(
        requests_df, Endpoint("https://a.example"), ThrottlingService(), policy
    )
    calls = collect_sorted(calls_df, "spark_partition_id()", "double(body)", "status")
    assert len(calls) == (144 if max_calls > 1 else 120)
    assert min(
        next_ts - ts for ts, next_ts in pairwise(sorted(ts for _, ts, _ in calls))
    ) == pytest.approx(1 / 4)
    assert all(
        next_ts >= ts + 20
        for (partition, ts, status), (next_partition, next_ts, _) in pairwise(calls)
        if partition == next_partition and status == 429
    )


def test_shared_backoff_applies_to_already_waiting_task(tmp_path):
    (backoff_dir := tmp_path / "all holds").mkdir()
    throttled_limiter = TaskRateLimiter(
        EchoingService(), 4, 0, 2, SharedBackoff(f"file:{backoff_dir}")
    )

    class BackoffDuringWaitService(EchoingService):
        def wait(self, seconds):
            throttled_limiter.hold_all(20)
            throttled_limiter.hold_all(5)
            super().wait(seconds)

    client = BackoffDuringWaitService()
    TaskRateLimiter(
        client, 4, 1, 2, SharedBackoff(f"file:{backoff_dir}")
    ).wait_for_turn()
    assert client.now() == 20.25 and len(list(backoff_dir.iterdir())) == 1


@pytest.mark.parametrize(
    "folder", [None, "unknown://host/holds", "file:/no/such/folder"]
)
def test_falls_back_to_local_backoff_without_shared_directory(folder):
    client = EchoingService()
    limiter = TaskRateLimiter(client, 4, 0, 2, SharedBackoff(folder))
    limiter.hold_all(20)
    limiter.wait_for_turn()
    assert client.now() == 20


class RetryAfterService(EchoingService):
    """Echoes each call's time on a fake clock and sets Retry-After to the remainder of the first minute."""

    def send(self, call):
        return HttpResponse(200, str(self.now()), retry_after=max(60 - self.now(), 0))


def test_retry_after_delays_tasks_in_later_batches(store, frame):
    run = store.run("fetch")
    locations_df = frame("coordinates", [(n, 13.5, 100.25) for n in range(12)])
    requests_df = plan_requests(locations_df, [RUN_TS], Horizon(hours=1))
    service = replace(
        SERVICE,
        client=RetryAfterService(),
        policy=CallPolicy(connections=1),
        wave_requests=12,
    )
    assert feed_landing.land_forecasts(run, requests_df, service)["calls"] == 24
    assert (
        store.table(FORECAST_RESPONSES).read().where("double(body) < 59").count() == 1
    )


def test_task_count_is_capped_by_rate_limit():
    assert [
        CallPolicy().tasks(4000),
        CallPolicy().tasks(8),
        CallPolicy().unthrottled().tasks(4000),
    ] == [150, 8, 4000]


def test_parses_retry_after_as_seconds_or_http_date(monkeypatch):
    headers = [
        None,
        " 120 ",
        "-5",
        "soon",
        "Thu, 01 Jan 1970 00:02:00 GMT",
        "Thu, 01 Jan 1970 00:00:01 GMT",
    ]
    assert [parse_retry_after(header, now=100) for header in headers] == [
        0,
        120,
        0,
        0,
        20,
        0,
    ]
    throttled_response = addinfourl(io.BytesIO(), {"Retry-After": "7"}, "", 429)
    monkeypatch.setattr(urllib.request, "urlopen", lambda *_, **__: throttled_response)
    assert (
        HttpClient()
        .send(HttpRequest(Endpoint("https://a.example"), {}, 5, 1, {}))
        .retry_after
        == 7
    )


def test_interrupted_fetch_resumes_after_landed_batches(store, frame, monkeypatch):
    locations_df = frame("coordinates", [(n, 13.5, 100.25) for n in range(12)])
    original_append = StoredTable.append

    def fetch():
        run = store.run("fetch", "today")
        requests_df = plan_requests(locations_df, [run.start_time()], Horizon(hours=1))
        return feed_landing.land_forecasts(
            run,
            requests_df,
            replace(SERVICE, client=WeatherService(), wave_requests=12),
        )

    def append_then_interrupt(table, df):
        original_append(table, df)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoredTable, "append", append_then_interrupt)
        fetch()
    landed_count = store.table(FORECAST_RESPONSES).read().count()
    assert 0 < landed_count < 24 and fetch()["calls"] == 24 - landed_count


def test_batches_read_only_their_own_requests_and_never_split_a_fetch(
    spark, store, frame, monkeypatch
):
    requests_df = materialize(
        plan_requests(
            frame("coordinates", [(n, 13.5, 100.25) for n in range(100)]), [RUN_TS]
        )
    )
    service = replace(
        SERVICE,
        client=WeatherService(),
        policy=CallPolicy(connections=1),
        wave_requests=50,
    )
    batch_boundaries = []
    original_append = StoredTable.append
    monkeypatch.setattr(
        StoredTable,
        "append",
        lambda *args: batch_boundaries.append(args[0].highest_id())
        or original_append(*args),
    )
    with counting(spark) as metrics:
        assert (
            feed_landing.land_forecasts(store.run("fetch"), requests_df, service)[
                "calls"
            ]
            == 600
        )
    assert len(batch_boundaries) == 12 and 600 < metrics["rows_read"] < 12 * 600
    responses_by_fetch = (
        store.table(FORECAST_RESPONSES).read().groupBy("feed", "coordinate_id")
    )
    for (ids,) in collect_sorted(
        responses_by_fetch.agg(F.collect_list("response_id").alias("ids")), "ids"
    ):
        assert not any(min(ids) <= boundary < max(ids) for boundary in batch_boundaries)


@pytest.mark.parametrize("wave_requests", [1, 100])
def test_null_and_duplicate_requests_are_sent_then_skipped_on_rerun(
    store, frame, wave_requests
):
    locations_df = frame(
        "coordinates", [(None, None, None), (1, 13.5, 100.25), (1, 13.5, 100.25)]
    )
    requests_df = plan_requests(locations_df, [RUN_TS], Horizon(hours=0))
    service = replace(SERVICE, client=WeatherService(), wave_requests=wave_requests)
    input_dfs = (requests_df.limit(0), requests_df, requests_df)
    assert [
        feed_landing.land_forecasts(store.run("fetch"), df, service)["calls"]
        for df in input_dfs
    ] == [0, 3, 0]
    assert collect_sorted(store.table(FORECAST_RESPONSES).read(), "coordinate_id") == [
        (None,),
        (1,),
        (1,),
    ]


def test_run_selects_locations_and_fields_and_aborts_fetch_on_first_failure(
    store, frame
):
    coordinates_df = frame(
        "coordinates",
        [(1, 13.0, 100.0), (2, 14.0, 100.0), (3, None, None), (9, 15.0, 100.0)],
    )
    service = replace(SERVICE, client=WeatherService(), fields=("tc", "slp"))
    for _ in range(2):
        summary_df = fetch_and_load(
            store.run("forecasts", "today"), coordinates_df, RUN_TS, service
        )
        assert collect_sorted(
            summary_df,
            "feed",
            "coordinate_id",
            "source",
            "calls",
            "ok",
            "rows_stored",
            "values_stored",
        ) == [
            ("daily", 1, "default", 1, True, 1, 2),
            ("daily", 2, "default", 1, True, 1, 2),
            ("hourly", 1, "default", 5, True, 5, 10),
            ("hourly", 2, "default", 2, False, 0, 0),
        ]
    assert store.table(FORECAST_RESPONSES).read().count() == 9
    for table_name in ("weather_forecast", "weather_forecast_mirror"):
        assert (
            collect_sorted(
                store.tables()[table_name].read(), "coordinate_id", "tc", "rh"
            )
            == [(1, len("tc,slp"), None)] * 5
        )
    assert fetch_and_load(
        store.run("forecasts"), coordinates_df, RUN_TS, service, Coverage(ids="3")
    ).isEmpty()


def test_only_failed_geocoder_queries_are_retried(store, frame):
    queries_df = feed_landing.build_geocoder_queries(
        frame("places", [(1, "Nan", None, "Nowhere"), (2, "Nan", None, "Down"), (3,)])
    )
    for expected_count in (2, 0):
        run = store.run("geocode")
        assert feed_landing.land_geocodes(
            run, queries_df, Endpoint("https://geo.example"), CannedResponseService()
        ) == {"landed": expected_count}
        assert ("Down, Thailand", 1, "status_503") in collect_sorted(
            run.listing("geocoder_requests"), *OUTCOME_COLUMNS
        )
    assert collect_sorted(store.table(GEOCODES).read()) == [
        (1, "geocoder", "Nan, Thailand", 18.8, 100.8),
        (2, "geocoder", "Nowhere, Thailand", None, None),
    ]


def test_station_responses_land_exactly_once_across_restart(
    spark, store, stop_before_record
):
    args = (
        store.run("poll"),
        feed_landing.build_poll_request(spark),
        Endpoint("https://stations.example"),
        CannedResponseService(),
    )
    stop_before_record("observation_feed")
    with pytest.raises(InterruptedError):
        feed_landing.land_observations(*args)
    assert feed_landing.land_observations(*args[:-1], client=None) == {"landed": 1}
    assert feed_landing.land_station_lists(*args) == {"landed": 0}
    assert collect_sorted(args[0].listing("stations_requests"), *OUTCOME_COLUMNS) == [
        ("poll", 1, "malformed")
    ]
    feed_landing.land_station_lists(
        store.run("poll"),
        feed_landing.build_poll_request(spark, {"format": "json"}),
        *args[2:],
    )
    assert collect_sorted(
        store.table(OBSERVATION_PAYLOADS).read().drop("fetched_at")
    ) == [(1, "text/xml", "<Feed/>")]
    assert collect_sorted(store.table(SOURCE_FILES).read().drop("file_path")) == [
        (1, "stations", "{}")
    ]


@pytest.mark.parametrize(
    ("outcome", "answer"),
    [
        (
            urllib.error.HTTPError(
                "", 429, "slow down", Message(), io.BytesIO("ช้า".encode())
            ),
            HttpResponse(429, "ช้า"),
        ),
        (urllib.error.URLError(TimeoutError()), HttpResponse(None, error="timeout")),
        (ConnectionResetError("key=made-up"), HttpResponse(None, error="connection")),
    ],
)
def test_http_client_converts_exceptions_to_responses(monkeypatch, outcome, answer):
    def failing_urlopen(request, timeout):
        assert (request.full_url, request.get_header("Accept"), timeout) == (
            "https://a.example/?v=2&key=made-up&q=a+b",
            "x",
            5,
        )
        raise outcome

    monkeypatch.setattr(urllib.request, "urlopen", failing_urlopen)
    http_request = HttpRequest(
        Endpoint("https://a.example/?v=2", {"Accept": "x"}, {"key": "made-up"}),
        {"q": "a b"},
        5,
        1,
        {},
    )
    assert HttpClient().send(http_request) == answer
    assert "made-up" not in repr(http_request)


THAI_XML = """<?xml version="1.0" encoding="TIS-620"?><Feed><Stations><Station><Province>น่าน</Province>
    <Observation><DateTime>2024-03-09 07:00:00</DateTime></Observation></Station></Stations></Feed>"""


@pytest.mark.parametrize(
    ("body", "content_type", "text"),
    [
        ("น่าน".encode("cp874"), 'text/plain; CHARSET="Windows-874"', "น่าน"),
        (THAI_XML.encode("tis-620"), None, THAI_XML),
        (THAI_XML.encode(), "text/xml;charset=utf-8", THAI_XML),
        ("น่าน".encode(), "text/plain; charset=no-such", "น่าน"),
        ("น่าน".encode(), "text/plain; charset=base64", "น่าน"),
        ("น่าน".encode("cp874"), "application/json", None),
    ],
    ids=[
        "alias",
        "declaration",
        "header first",
        "unknown label",
        "not a charset",
        "undecodable",
    ],
)
def test_body_is_decoded_with_declared_charset(monkeypatch, body, content_type, text):
    headers = {"Content-Type": content_type}
    monkeypatch.setattr(
        urllib.request,
        "urlopen",
        lambda *_, **__: addinfourl(io.BytesIO(body), headers, "", 200),
    )
    response = HttpClient().send(
        HttpRequest(Endpoint("https://a.example"), {}, 5, 1, {})
    )
    assert decode_body(body, content_type) == text
    assert response == HttpResponse(
        200, text, content_type, None if text else "undecodable"
    )


def test_saved_files_in_any_encoding_are_loaded_or_quarantined(store, tmp_path):
    (input_dir := tmp_path / "saved").mkdir()
    (input_dir / "thai.xml").write_bytes(THAI_XML.encode("tis-620"))
    # Deliberately corrupted.
    (input_dir / "broken.xml").write_bytes(b"<Feed>\xff\xfe</Feed>")
    run = store.run("observations")
    assert feed_landing.land_payload_files(run, str(input_dir)) == {"landed": 2}
    load_observations(run, store.table(OBSERVATION_PAYLOADS).read())
    assert collect_sorted(store.table(OBSERVATIONS).read(), "province") == [("น่าน",)]
    assert run.listing("malformed_payloads").count() == 1
    assert feed_landing.land_files(run, "grid", str(input_dir)) == {"landed": 1}
    assert (
        run.listing("undecodable_grid_files").first().file_path.endswith("broken.xml")
    )


def test_parallel_replay_of_recorded_requests_matches_sequential_reference(
    spark, data_dir, monkeypatch
):
    recorded_responses = {}
    expected = []
    task_counts = []
    for row in sorted(
        read_rows(data_dir, "service_answers"), key=lambda row: row["answer_id"]
    ):
        recorded_responses.setdefault((row["service"], row["request"]), {})[
            row["answer_id"]
        ] = row
    place_names = {
        row[level]
        for row in read_rows(data_dir, "places")
        for level in ("province", "district")
    } - {None}
    cached_queries = {
        row["query_text"]
        for row in read_rows(data_dir, "geocodes")
        if row["origin"] == "geocoder"
    }
    pending_requests = [
        ("geocoder", query)
        for query in {f"{name}, Thailand" for name in place_names} - cached_queries
    ]

    def parse_response(service, response):
        body = (
            response["status"] == 200
            and response["body"]
            and decode_body(response["body"], response["content_type"])
        )
        try:
            document = body and service != "observations" and json.loads(body)
        except ValueError:
            return None
        if service != "geocoder":
            return body and ((response["content_type"] or "").lower(), body, None, None)
        if not isinstance(document, list):
            return None
        lat_lon = [
            parse_number(hit.get(axis))
            for hit in document[:1]
            if isinstance(hit, dict)
            for axis in ("lat", "lon")
        ]
        return None, None, *(lat_lon if lat_lon and None not in lat_lon else [None] * 2)

    for service, request in sorted(
        [key for key in recorded_responses if key[0] != "geocoder"] + pending_requests
    ):
        responses = list(recorded_responses.get((service, request), {}).values())[
            : 5 if service == "geocoder" else 1
        ]
        attempts = responses[
            : next(
                (
                    n
                    for n, response in enumerate(responses, start=1)
                    if response["error"] != "timeout"
                ),
                5,
            )
        ]
        parsed, last_id = (
            (parse_response(service, attempts[-1]), attempts[-1]["answer_id"])
            if attempts
            else (None, None)
        )
        expected.append(
            (
                service,
                request,
                len(attempts),
                last_id,
                bool(parsed),
                *(parsed or [None] * 4),
            )
        )

    original_tasks = CallPolicy.tasks
    monkeypatch.setattr(
        CallPolicy,
        "tasks",
        lambda *args: task_counts.append(original_tasks(*args))
        or original_tasks(*args),
    )
    assert collect_sorted(weather.land_live_feeds(spark, data_dir)) == expected
    assert task_counts == [spark.sparkContext.defaultParallelism] * 3
