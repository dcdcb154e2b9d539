"""Fuzz tests that compare the parsers with Python's standard library on randomly corrupted synthetic documents."""

import csv
import io
import json
import random
import re
from datetime import datetime, timedelta, timezone

import pytest

from almanac.prices.dictionary import parse_dictionary_records
from almanac.sources import csv_records
from almanac.weather import observations, station_xml
from almanac.weather.responses import flatten_responses, get_request_outcomes
from tests.brute_force import parse_number
from tests.samples import RUN_TS, make_response, collect_sorted

FUZZ_VALUES = [
    None,
    "",
    " 7 ",
    "1e2",
    "1d",
    "NaN",
    True,
    0,
    -2.5,
    3.0,
    10**30,
    1e-7,
    [],
    {},
    [1],
    [{}],
    {"x": [None]},
]
TIMESTAMP_STRINGS = [
    "2024-01-29T17:00:00Z",
    "2024-01-30 07:00:00.5",
    " 2024-01-30T07:00:00-03:30 ",
    "2024-02-30T00:00:00",
    "x",
]


def fuzz_value(value, rng):
    """Return ``value`` with random elements replaced, wrapped in an array, unwrapped or dropped."""
    if rng.random() < 0.04:
        return rng.choice(
            [*FUZZ_VALUES, [value], value[0] if isinstance(value, list) else value]
        )
    if isinstance(value, dict):
        return {
            key: fuzz_value(item, rng)
            for key, item in value.items()
            if rng.random() > 0.02
        }
    return (
        [fuzz_value(item, rng) for item in value] if isinstance(value, list) else value
    )


def generate_fuzzed_bodies(make_document, count=3000):
    rng = random.Random(11)
    for _ in range(count):
        text = json.dumps(fuzz_value(make_document(rng), rng))
        if rng.random() < 0.25:
            offset = rng.choice([len(text), rng.randrange(len(text))])
            text = (
                text[:offset]
                + rng.choice(["", *'{}[],:"\\ \n0e-', ",{}", "]}"])
                + text[offset + rng.randrange(2) :]
            )
        yield text


def try_parse_json(text):
    try:
        return json.loads(text)
    except ValueError:
        return None


def get_field(value, name):
    return value.get(name) if isinstance(value, dict) else None


def enumerate_objects(value):
    return [
        (index, item)
        for index, item in enumerate(value if isinstance(value, list) else [])
        if isinstance(item, dict)
    ]


def to_local_time(value):
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?",
        str(value).strip(),
    ):
        return None
    try:
        ts = datetime.fromisoformat(value.strip())
    except ValueError:
        return None
    return (
        ts.astimezone(timezone(timedelta(hours=7))).replace(tzinfo=None)
        if ts.tzinfo
        else ts
    )


def test_forecast_parsing_matches_python_json(frame):
    def make_document(rng):
        steps = [
            {
                "time": rng.choice(TIMESTAMP_STRINGS),
                "data": {"tc": rng.random() * 40, "x": [1]},
            }
            for _ in range(2)
        ]
        return {
            "WeatherForecasts": [{"location": {"lat": 9.25}, "forecasts": steps}] * 2
        }

    bodies = list(generate_fuzzed_bodies(make_document))
    expected = []
    for response_id, body in enumerate(bodies):
        for block_no, block in enumerate_objects(
            get_field(try_parse_json(body), "WeatherForecasts")
        ):
            lat = parse_number(get_field(block.get("location"), "lat"))
            for step_no, step in enumerate_objects(block.get("forecasts")):
                values = (
                    to_local_time(step.get("time")),
                    parse_number(get_field(step.get("data"), "tc")),
                )
                expected.append(
                    (
                        response_id,
                        block_no,
                        step_no,
                        13.5 if lat is None else lat,
                        *values,
                    )
                )

    log_df = frame(
        "forecast_responses",
        [make_response(n, body, coordinate_id=n) for n, body in enumerate(bodies)],
    )
    assert (
        collect_sorted(
            flatten_responses(log_df),
            "response_id",
            "block_no",
            "step_no",
            "lat",
            "forecast_datetime",
            "tc",
        )
        == expected
    )
    expected_ok = [isinstance(try_parse_json(body), dict) for body in bodies]
    assert collect_sorted(get_request_outcomes(log_df), "response_id", "ok") == list(
        enumerate(expected_ok)
    )


def test_station_payload_parsing_matches_python_json(frame):
    def make_document(rng):
        report = {
            "DateTime": rng.choice(TIMESTAMP_STRINGS),
            "Temperature": f"{rng.random():.2f}",
        }
        return {
            key: [{"Observation": report, "Observations": [report] * 2}]
            for key in ("data", "Stations")
        }

    bodies = list(generate_fuzzed_bodies(make_document))
    expected = []
    for payload_id, body in enumerate(bodies):
        station_fields = [
            get_field(try_parse_json(body), key)
            for key in observations.STATION_JSON_KEYS
        ]
        for station_no, station in enumerate_objects(
            next((field for field in station_fields if isinstance(field, list)), None)
        ):
            report_fields = [
                station.get(key) for key in observations.OBSERVATION_JSON_KEYS
            ]
            reports = next(
                (field for field in report_fields if field not in (None, "", [], {})),
                None,
            )
            for report_no, report in enumerate_objects(
                [reports] if isinstance(reports, dict) else reports
            ):
                values = (
                    to_local_time(report.get("DateTime")),
                    parse_number(report.get("Temperature")),
                )
                expected.append((payload_id, station_no, report_no, *values))

    payloads_df = frame(
        "observation_payloads",
        [(n, RUN_TS, "json", body) for n, body in enumerate(bodies)],
    )
    observations_df = observations.get_observation_rows(
        observations.parse_payloads(payloads_df)
    )
    assert (
        collect_sorted(
            observations_df, *observations.ARRIVAL_ORDER, "observation_time", "tc"
        )
        == expected
    )


def test_spark_xml_fast_path_matches_python_fallback(frame, monkeypatch):
    rng = random.Random(13)
    texts = [
        "",
        " 1.5\n",
        "ก &amp; ข",
        "a <![CDATA[<b> ]]> c",
        "2",
        "<![CDATA[]]>",
        "a\r\nb",
        "null",
        "&lt; &gt;",
    ]
    fuzz_tokens = [
        *"<>/&\"' x\x01",
        "",
        "<!-- -->",
        "<!---->",
        "]]>",
        "&#49;",
        "<b/>",
        ' a="1"',
        "<Station/>",
        "<Stations/>",
    ]

    def make_element(name, content):
        start_tag = name + rng.choice(["", "", ' unit="c"'])
        tail = rng.choice(["", "", "\n ", "<!-- ok -->"])
        return (
            f"<{start_tag}>{content}</{name}>"
            if content or rng.random() < 0.5
            else f"<{start_tag}/>"
        ) + tail

    def repeat_randomly(make_fragment):
        return "".join(make_fragment() for _ in range(rng.randrange(4)))

    def make_fields(*names):
        return repeat_randomly(
            lambda: make_element(
                rng.choice([*names * 9, names[0].lower(), "Other"]), rng.choice(texts)
            )
        )

    def make_station():
        reports = repeat_randomly(
            lambda: make_element("Observation", make_fields("Temperature", "DateTime"))
        )
        return make_element(
            "Station",
            make_fields("Province")
            + reports
            + make_fields("StationNameThai", "Temperature"),
        )

    def make_body():
        text = rng.choice(["", '<?xml version="1.0" encoding="TIS-620"?>\n'])
        text += make_element(
            "Feed", make_element("Stations", repeat_randomly(make_station))
        )
        offset = rng.choice(
            [
                len(text),
                rng.randrange(len(text)),
                text.find("<", rng.randrange(len(text))),
            ]
        )
        return (
            text
            if rng.random() < 0.5
            else text[:offset]
            + rng.choice(fuzz_tokens)
            + text[offset + rng.randrange(2) :]
        )

    payloads_df = frame(
        "observation_payloads", [(n, RUN_TS, "xml", make_body()) for n in range(3000)]
    )
    fast_path_pattern = station_xml.usual_layout(
        ["Temperature", "DateTime", "Province", "StationNameThai"]
    )
    assert (
        1000
        < payloads_df.where(payloads_df.body.rlike(fast_path_pattern)).count()
        < 2000
    )
    actual = collect_sorted(observations.parse_raw_payloads(payloads_df))
    monkeypatch.setattr(station_xml, "usual_layout", lambda fields: "(?!)")
    assert actual == collect_sorted(observations.parse_raw_payloads(payloads_df))


@pytest.mark.parametrize("block_characters", [1, 9, csv_records.BLOCK_CHARACTERS])
def test_dictionary_parsing_matches_python_csv(frame, monkeypatch, block_characters):
    monkeypatch.setattr(csv_records, "BLOCK_CHARACTERS", block_characters)
    rng = random.Random(12)
    tokens = ["a", "ข", " ", "\\", ",", ",", '"', '"', '""', "\n", "\r\n"]
    bodies = [
        "header\n" + "".join(rng.choices(tokens, k=rng.randrange(25)))
        for _ in range(3000)
    ]
    expected = [
        (file_id, record_no, *(cell or None for cell in [*cells, "", ""][:3]))
        for file_id, body in enumerate(bodies)
        for record_no, cells in enumerate(
            filter(None, csv.reader(io.StringIO(body, newline="")))
        )
        if record_no
    ]
    records_df = parse_dictionary_records(
        frame(
            "source_files",
            [(n, "mapping", "m.csv", body) for n, body in enumerate(bodies)],
        )
    )
    assert (
        collect_sorted(
            records_df, "file_id", "record_no", "id", "name_th", "app_name_th"
        )
        == expected
    )
