"""Tests for station payload processing. All payloads are synthetic, and some are intentionally malformed."""

import json
from datetime import datetime

from almanac.plans.observation_load import load_observations
from almanac.tables import OBSERVATIONS
from almanac.weather import observations, verification
from tests.samples import RUN_TS, make_station_payload, collect_sorted

SEVEN = "2024-03-09T07:00:00+07:00"
TEN = "2024-03-09 10:00:00"


def parse_bodies(frame, content_type, bodies):
    payloads_df = frame(
        "observation_payloads",
        [
            (payload_id, RUN_TS, content_type, body)
            for payload_id, body in enumerate(bodies)
        ],
    )
    return observations.parse_payloads(payloads_df.union(payloads_df))


def test_parses_json_variants(frame):
    report_with_time = {"DateTime": SEVEN, "Temperature": "1"}
    report_without_time = {"Temperature": 2}
    documents = [
        {
            "Stations": "none",
            "stations": [
                "offline",
                {
                    "Province": " P ",
                    "Observation": report_with_time,
                    "Observations": report_without_time,
                },
            ],
        },
        {"Stations": [], "data": [{"Observation": report_with_time}]},
        {
            "data": [
                {"Observation": value, "Observations": [7, report_without_time]}
                for value in ({}, [], "", None, 0, "text")
            ]
        },
        {"Stations": [{"Observation": {"Unknown": 1}}]},
        [{"Observation": report_with_time}],
    ]
    parsed_df = parse_bodies(
        frame, "Application/JSON", [*map(json.dumps, documents), '{"Stations": [', None]
    )
    observations_df = observations.get_observation_rows(parsed_df)
    assert collect_sorted(
        observations_df, *observations.ARRIVAL_ORDER, "province", "time_text", "tc"
    ) == [
        (0, 1, 0, "P", SEVEN, 1.0),
        *[(2, station_no, 1, "", "", 2.0) for station_no in range(4)],
        (3, 0, 0, "", "", None),
    ]
    assert collect_sorted(observations.malformed_payloads(parsed_df)) == [
        (5, "json"),
        (6, "json"),
    ]


def test_parses_xml_variants(frame):
    nested_xml = """<?xml version="1.0" encoding="TIS-620"?><Feed><Station><Observation/></Station>
        <Result><Stations><Station><Province> A &amp; <![CDATA[<ไทย>]]> </Province>
            <Stations><Station><Observation><Temperature>3</Temperature></Observation></Station></Stations>
            <Observation><Temperature unit="c">1</Temperature><Temperature>9</Temperature></Observation>
        </Station><Station><Observation/><Observation><temperature>5</temperature></Observation></Station>
        </Stations></Result></Feed>"""
    root_stations_xml = "<Stations><Station><Observation/></Station></Stations>"
    parsed_df = parse_bodies(
        frame,
        None,
        [nested_xml, root_stations_xml, nested_xml + "<Feed/>", nested_xml[:-3], ""],
    )
    assert collect_sorted(
        observations.get_observation_rows(parsed_df),
        *observations.ARRIVAL_ORDER,
        "province",
        "tc"
    ) == [
        (0, 0, 0, "A & <ไทย>", 1.0),
        (0, 1, 0, "", 3.0),
        (0, 2, 0, "", None),
        (0, 2, 1, "", None),
    ]
    assert collect_sorted(observations.malformed_payloads(parsed_df)) == [
        (2, "xml"),
        (3, "xml"),
        (4, "xml"),
    ]


def test_load_observations_inserts_only_new_rows(store, frame):
    first_batch = [
        make_station_payload(2, {"2024-03-09T00:00:00Z": 2.0}),
        make_station_payload(1, {SEVEN: None, "unknown": 5.0}),
    ]
    second_batch = [
        *first_batch,
        make_station_payload(0, {SEVEN: 0.0, TEN: 3.0}),
        (3, RUN_TS, "text/html", "<p>"),
    ]
    assert load_observations(
        store.run("load"), frame("observation_payloads", first_batch)
    ) == {"rows_submitted": 2}
    run = store.run("load")
    assert load_observations(run, frame("observation_payloads", second_batch)) == {
        "rows_submitted": 4
    }
    assert collect_sorted(
        store.table(OBSERVATIONS).read(), "observation_time", "tc"
    ) == [(datetime(2024, 3, 9, 7), None), (datetime(2024, 3, 9, 10), 3.0)]
    assert collect_sorted(run.listing("malformed_payloads")) == [(3, "xml")]
    assert collect_sorted(
        run.listing("untimed_observations"), "payload_id", "time_text"
    ) == [(1, "unknown")]


def test_audit_payloads_accounts_for_every_observation(frame):
    first_payload = make_station_payload(1, {SEVEN: 1.0, "": 2.0})
    second_payload = make_station_payload(2, {SEVEN: 3.0, TEN: 4.0})
    payloads_df = frame(
        "observation_payloads",
        [
            first_payload,
            first_payload,
            second_payload,
            (3, RUN_TS, "json", "[]"),
            (4, RUN_TS, None, None),
        ],
    )
    assert collect_sorted(
        observations.audit_payloads(
            payloads_df, observations.parse_payloads(payloads_df)
        )
    ) == [
        (1, 2, "json", "parsed", 2, 1, 1, 0),
        (2, 1, "json", "parsed", 2, 0, 1, 1),
        (3, 1, "json", "no_rows", 0, 0, 0, 0),
        (4, 1, "xml", "malformed", 0, 0, 0, 0),
    ]


def test_computes_forecast_errors_and_current_weather_from_observations(frame):
    payloads = [
        make_station_payload(1, {SEVEN: 21.0, TEN: 20.0}),
        make_station_payload(2, {SEVEN: None}, name="B"),
    ]
    observations_df = observations.deduplicate_observations(
        observations.parse_payloads(frame("observation_payloads", payloads))
    )
    stations_df = frame(
        "station_name_th string, province string, latitude double, longitude double, coordinate_id bigint",
        [("A", "P", 9.0, 9.0, 1), ("B", "P", 1.0, 1.0, 1), ("C", "P", 1.0, 1.0, None)],
    )
    forecasts_df = frame(
        "weather_forecast",
        [(1, datetime(2024, 3, 9, 7), 20.0), (1, datetime(2024, 3, 9, 10), 27.0)],
    )
    errors_df = verification.compute_forecast_errors(
        verification.join_observations_to_forecasts(
            observations_df, stations_df, forecasts_df
        )
    )
    assert collect_sorted(errors_df) == [("P", "tc", 2, 23.5, 20.5, 4.0, 5.0)]

    places_df = frame(
        "row_no bigint, latitude double, longitude double",
        [(1, 1.0, 1.0), (2, None, 1.0)],
    )
    current_weather_df = verification.get_current_weather(
        places_df, stations_df, observations_df, RUN_TS
    )
    assert collect_sorted(current_weather_df, "row_no", "station_name_th", "tc") == [
        (1, "A", 21.0),
        (2, None, None),
    ]
