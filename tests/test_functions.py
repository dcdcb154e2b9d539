from datetime import datetime

import pytest

from almanac.functions import documents, numbers, text, times, wind
from almanac.prices.dictionary import short_unit
from tests.samples import INF, NAN


@pytest.fixture
def check(frame):
    def assert_cases(column_fn, data_type, cases):
        rows = (
            frame(f"x {data_type}", [(value,) for value in cases])
            .select(column_fn("x"))
            .collect()
        )
        assert dict(zip(cases, (row[0] for row in rows))) == cases

    return assert_cases


def test_parse_number_accepts_only_finite_decimal_strings(check):
    valid_cases = {
        ".96": 0.96,
        " 2.5 ": 2.5,
        "\N{IDEOGRAPHIC SPACE}-7.\n": -7.0,
        "+1E3": 1000.0,
    }
    invalid_inputs = [
        None,
        "",
        "{}",
        "1d",
        "1f",
        "12,5",
        "NaN",
        "Infinity",
        "1e999",
        "-1e999",
        "0x10",
        "1 2",
        ".",
        "๑๒",
        "true",
    ]
    check(numbers.parse_number, "string", valid_cases | dict.fromkeys(invalid_inputs))


def test_whole_number_returns_null_for_fractional_or_out_of_range_values(check):
    check(
        numbers.whole_number,
        "double",
        {3.0: 3, -0.0: 0, 2.5: None, 1e12: None, NAN: None, None: None},
    )


def test_rounded_percentage_rounds_half_up_exactly(check):
    check(
        lambda numerator: numbers.rounded_percentage(numerator, "32"),
        "bigint",
        {1: 3.13, 0: 0.0, 32: 100.0},
    )
    check(
        lambda numerator: numbers.rounded_percentage(numerator, "20000"),
        "bigint",
        {201: 1.01, 29: 0.15},
    )


def test_to_six_places_rounds_half_to_even(check):
    check(
        numbers.to_six_places,
        "double",
        {0.0000005: 0.0, 0.0000015: 0.000002, 13.12345678: 13.123457},
    )


def test_clean_text_strips_only_unicode_whitespace(check):
    zero_width = "\N{ZERO WIDTH SPACE}a"
    check(
        text.clean_text,
        "string",
        {"\t\N{NO-BREAK SPACE}a b\r\n": "a b", None: "", zero_width: zero_width},
    )


def test_concat_ws_strict_returns_null_if_any_input_is_null(check):
    check(
        lambda column: text.concat_ws_strict(", ", column, "'end'"),
        "string",
        {"a": "a, end", "": ", end", None: None},
    )


def test_short_unit_extracts_unit_after_first_slash(check):
    check(
        short_unit,
        "string",
        {
            "บาท/กก.": "กก",
            "บาท": None,
            "a/ b.c /d": "bc",
            "a/": "",
            "a/b .": "b ",
            None: None,
        },
    )


def test_wind_compass_assigns_boundaries_to_next_sector(check):
    non_negative_cases = {
        0: "N",
        11.24: "N",
        11.25: "NNE",
        348.74: "NNW",
        348.75: "N",
        360: "N",
        725: "N",
        180: "S",
    }
    negative_cases = {
        -90: "W",
        -11.25: "N",
        -11.26: "NNW",
        -1e-300: "N",
        -348.75: "NNE",
    }
    check(
        wind.wind_compass,
        "double",
        non_negative_cases | negative_cases | dict.fromkeys([None, NAN, INF, -INF]),
    )


def test_parse_local_time_converts_offsets_and_rejects_invalid_timestamps(check):
    valid_cases = {
        "2024-01-29T17:00:00Z": datetime(2024, 1, 30),
        " 2024-01-30T07:00:00+07:00\t": datetime(2024, 1, 30, 7),
        "2024-01-30T00:00:00-00:30": datetime(2024, 1, 30, 7, 30),
        "2024-03-10 02:30:00.1234567": datetime(2024, 3, 10, 2, 30, 0, 123456),
    }
    invalid_inputs = [
        None,
        "",
        "soon",
        "2024-01-30",
        "2024-01-30T07:00",
        "2023-02-29T00:00:00Z",
        "2024-01-30T24:00:00",
    ]
    check(
        times.parse_local_time,
        "string",
        valid_cases | dict.fromkeys([*invalid_inputs, "2024-01-30T07:00:00+0700"]),
    )
    check(
        lambda column: times.parse_local_time(column, "Asia/Tokyo"),
        "string",
        {"2024-01-29T17:00:00Z": datetime(2024, 1, 30, 2)},
    )


def test_timestamp_truncation_ignores_session_time_zone_dst_gap(check):
    timestamps = [
        datetime(2024, 3, 10, 2, 30, 59, 999999),
        datetime(1969, 12, 31, 23, 59, 59, 500000),
    ]
    check(
        times.cut_to_second,
        "timestamp_ntz",
        {ts: ts.replace(microsecond=0) for ts in timestamps},
    )
    check(
        times.cut_to_hour,
        "timestamp_ntz",
        {ts: datetime(*ts.timetuple()[:4]) for ts in timestamps},
    )
    check(times.hour_number, "timestamp_ntz", dict(zip(timestamps, [475010, -1])))
    check(times.hour_start, "bigint", {475010: datetime(2024, 3, 10, 2)})


def test_parse_json_body_requires_entire_body_to_be_valid_json(frame):
    # Intentionally malformed.
    malformed_bodies = [
        None,
        "",
        '{"a": 1} x',
        '{"a": 1}]',
        "{}, {}",
        "{}, 1]",
        '{"a": [1',
        "{'a': 1}",
        '{"a": NaN}',
        "[1",
    ]
    valid_cases = {
        ' {"a": 1, "a": 2}\n': "object",
        "[]": "array",
        "null": "null",
        '"1"': "text",
        "1.5": "number",
        "true": "boolean",
    }
    df = frame("body string", [(body,) for body in [*valid_cases, *malformed_bodies]])
    json_types_df = documents.parse_json_body(df).select(
        "body", documents.json_type("document")
    )
    assert dict(json_types_df.collect()) == valid_cases | dict.fromkeys(
        malformed_bodies
    )
    objects_df = documents.parse_json_body(df, {"a": "double"}).dropna(
        subset="document"
    )
    assert [row.document.a for row in objects_df.collect()] == [2.0]
