"""Streaming tests with late, duplicate and out-of-order input. Each stream restarts between input batches."""

from datetime import datetime
from functools import partial
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from almanac.schemas import INPUT_SCHEMAS
from almanac.session import session_settings
from almanac.sources.table import StoredTable
from almanac.streaming import loads, monitors, sessions
from almanac.streaming.landing import read_landing_stream
from almanac.tables import HOURLY_FORECASTS
from tests.samples import (
    NEXT_RUN_TS,
    RUN_TS,
    make_forecast_body,
    make_response,
    make_station_payload,
    collect_sorted,
)

NOON = "2024-03-10 12:00:00"
EVENING = "2024-03-11 18:00:00"


@pytest.fixture
def deliver(spark, frame, store, tmp_path):
    def write_and_run_stream(job, table_name, rows):
        landing_dir = str(tmp_path / "landed")
        frame(table_name, rows).coalesce(1).write.mode("append").parquet(landing_dir)
        with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
            job(
                read_landing_stream(spark, landing_dir, INPUT_SCHEMAS[table_name]),
                store=store,
            ).awaitTermination()

    return write_and_run_stream


def test_late_older_run_does_not_overwrite_newer_forecasts(deliver, store, frame):
    existing_rows = [(1, datetime(2024, 3, day, 12), 5.0) for day in (9, 10)]
    store.table(HOURLY_FORECASTS).replace(frame("weather_forecast", existing_rows))
    newer_response = make_response(
        1, make_forecast_body({NOON: None}), run_ts=NEXT_RUN_TS
    )
    deliver(loads.stream_forecasts, "forecast_responses", [newer_response])
    late_responses = [
        make_response(2, make_forecast_body({NOON: 20.0, EVENING: 21.0, None: 0.0})),
        newer_response,
        make_response(3, "<html>"),
    ]
    deliver(loads.stream_forecasts, "forecast_responses", late_responses)

    assert collect_sorted(
        store.table(loads.LIVE_FORECASTS).read(), "day(forecast_datetime)", "tc"
    ) == [(9, 5.0), (10, None), (11, 21.0)]
    run = store.run(loads.LIVE_FORECASTS.name, "batch-1")
    assert collect_sorted(run.listing("malformed_bodies"), "response_id") == [(3,)]
    assert collect_sorted(run.listing("untimed_steps"), "response_id", "step_no") == [
        (2, 2)
    ]


def test_keeps_lowest_payload_id_regardless_of_arrival_order(deliver, store):
    deliver(
        loads.stream_observations,
        "observation_payloads",
        [make_station_payload(5, {NOON: 5.0, EVENING: 5.0})],
    )
    deliver(
        loads.stream_observations,
        "observation_payloads",
        [
            make_station_payload(1, {NOON: None}),
            make_station_payload(9, {EVENING: 9.0}),
        ],
    )
    assert collect_sorted(
        store.table(loads.LIVE_OBSERVATIONS).read(), "payload_id", "tc"
    ) == [(1, None), (5, 5.0)]


def test_keeps_latest_price_record_regardless_of_arrival_order(deliver, store, frame):
    job = partial(loads.stream_prices, dictionary=frame("mapping_list", []))
    deliver(
        job,
        "daily_product_prices",
        [{"row_seq": 5, "product_id": "P", "date_time": RUN_TS}],
    )
    deliver(
        job,
        "daily_product_prices",
        [
            {
                "row_seq": 4,
                "product_id": "P",
                "date_time": RUN_TS.replace(microsecond=1),
            },
            (6, RUN_TS),
        ],
    )
    assert collect_sorted(store.table(loads.LIVE_PRICES).read(), "row_seq") == [(5,)]
    assert collect_sorted(
        store.run(loads.LIVE_PRICES.name, "batch-1").listing("prices_without_key"),
        "row_seq",
    ) == [(6,)]


def test_batch_replay_after_crash_is_idempotent(deliver, store, monkeypatch):
    original_upsert = StoredTable.upsert

    def upsert_then_fail(table, batch_df):
        original_upsert(table, batch_df)
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(StoredTable, "upsert", upsert_then_fail)
        deliver(
            monitors.watch_fetch_health,
            "forecast_responses",
            [make_response(1), make_response(2, status=None)],
        )
    deliver(
        monitors.watch_fetch_health,
        "forecast_responses",
        [make_response(1), make_response(3, status=404)],
    )
    assert collect_sorted(store.table(monitors.FETCH_HEALTH).read()) == [
        ("hourly", datetime(2024, 3, 9, 7), 3, 1, 0, 0, 1, 1)
    ]


def test_feed_quality_deduplicates_responses_across_restart(deliver, store):
    first_response = make_response(1, make_forecast_body({NOON: 20.0, EVENING: None}))
    deliver(
        monitors.watch_feed_quality,
        "forecast_responses",
        [first_response, make_response(2, "{}", run_ts=NEXT_RUN_TS)],
    )
    assert collect_sorted(store.table(monitors.FEED_QUALITY).read()) == [
        ("hourly", RUN_TS.date(), 2, 1, 2, 2, 500 / 6)
    ]
    late_response = make_response(3, make_forecast_body({None: None, NOON: None}))
    deliver(
        monitors.watch_feed_quality,
        "forecast_responses",
        [first_response, late_response],
    )
    assert collect_sorted(store.table(monitors.FEED_QUALITY).read()) == [
        ("hourly", RUN_TS.date(), 4, 1, 4, 4, 75)
    ]


def test_invalid_utf8_payload_does_not_fail_stream(deliver, store, tmp_path):
    # Deliberately corrupt input: TIS-620 (Thai) bytes in a column declared as UTF-8.
    body = pa.array(["<a>น่าน</a>".encode("tis-620")]).view(pa.string())
    (tmp_path / "landed").mkdir()
    pq.write_table(
        pa.table({"payload_id": [1], "body": body}), tmp_path / "landed/corrupt.parquet"
    )
    job = partial(loads.stream_observations, compact_every=1)
    deliver(job, "observation_payloads", [make_station_payload(2, {NOON: 5.0})])
    assert collect_sorted(
        store.table(loads.LIVE_OBSERVATIONS).read(), "payload_id"
    ) == [(2,)]
    assert collect_sorted(
        store.run(loads.LIVE_OBSERVATIONS.name, "batch-0").listing("malformed_payloads")
    ) == [(1, "xml")]


def test_late_observations_merge_adjacent_sessions(
    deliver, store, tmp_path, monkeypatch
):
    def ingest_and_collect_sessions(*observation_times):
        observations = dict.fromkeys(f"2024-03-10 {time}" for time in observation_times)
        deliver(
            sessions.watch_station_sessions,
            "observation_payloads",
            [make_station_payload(len(observation_times), observations)],
        )
        return collect_sorted(
            store.table(sessions.STATION_SESSIONS).read(),
            "hour(session_start)",
            "hour(session_end)",
            "observations",
        )

    assert ingest_and_collect_sessions("00:00:00", "12:00:00", "18:00:00.000001") == [
        (0, 0, 1),
        (12, 12, 1),
        (18, 18, 1),
    ]
    assert ingest_and_collect_sessions("06:00:00", "12:00:00") == [
        (0, 12, 3),
        (18, 18, 1),
    ]

    first_day_files = set(
        (tmp_path / "store/tables/station_sessions").rglob("*.parquet")
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(StoredTable, "append", Mock(side_effect=OSError("power cut")))
        deliver(
            sessions.watch_station_sessions,
            "observation_payloads",
            [make_station_payload(8, {EVENING: None})],
        )
    midnight_payload = make_station_payload(9, {"2024-03-12 00:00:00": None})
    deliver(sessions.watch_station_sessions, "observation_payloads", [midnight_payload])
    assert collect_sorted(
        store.table(sessions.STATION_SESSIONS).read(),
        "day(session_end)",
        "observations",
    ) == [(10, 1), (10, 3), (12, 2)]
    assert first_day_files and all(file.exists() for file in first_day_files)
