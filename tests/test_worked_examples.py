"""End-to-end query tests on small synthetic datasets with hand-calculated expected results."""

import json
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from almanac.catalog import QUERIES
from tests.samples import (
    NAN,
    NEXT_RUN_TS,
    RUN_TS,
    make_forecast_body,
    make_response,
    collect_sorted,
)

JAN_28, JAN_29, JAN_30, JAN_31 = (date(2024, 1, day) for day in (28, 29, 30, 31))
COORDINATES = [
    (1, 10.0, 100.0, "a", True),
    (2, 12.0, 100.0, "b", True),
    (3, 20.0, 100.0, "c", False),
    (4, NAN, 1.0),
]
SNAPSHOTS = [
    (9, "dim_units", JAN_28, "kg", "old", "old"),
    (8, "dim_units", JAN_28, "gone", "last", "last"),
    (1, "dim_units", JAN_29, "kg", "first", "first"),
    (2, "dim_units", JAN_29, "kg", "second", None),
    (3, "dim_units", JAN_29, None),
    (4, "dim_products", JAN_28, "P1"),
    (5, "dim_unlisted", JAN_30, "X"),
]


@pytest.fixture
def query(spark, frame, tmp_path):
    def run_query(query_name, **tables):
        for table_name, rows in tables.items():
            pq.write_table(
                frame(table_name, rows).toArrow(), tmp_path / f"{table_name}.parquet"
            )
        return QUERIES[query_name](spark, str(tmp_path))

    return run_query


def make_forecast(coordinate_id, day, hour, tc=None, rain=None):
    return {
        "coordinate_id": coordinate_id,
        "forecast_datetime": datetime(2024, 1, day, hour),
        "tc": tc,
        "rain": rain,
    }


def make_place(row_no, latitude, province=None):
    return {
        "row_no": row_no,
        "province": province,
        "latitude": latitude,
        "longitude": 100.0,
    }


def create_quotes_df(*rows):
    """Build price records from (product ID, day of January, price[, dict of extra columns]) tuples."""
    return [
        dict(
            *extra_columns,
            row_seq=row_seq,
            product_id=product_id,
            date_time=datetime(2024, 1, day),
            avg_price=price,
        )
        for row_seq, (product_id, day, price, *extra_columns) in enumerate(rows)
    ]


def test_unresolved_keys_are_classified_as_retired_or_unknown(query):
    fact_rows = [
        (1, JAN_28, "P1", "gone"),
        (2, JAN_30, "P1", "gone"),
        (3, None, "p1", "kg"),
        (4, JAN_29, None, None),
    ]
    assert collect_sorted(
        query(
            "unresolved_price_keys",
            fact_daily_prices=fact_rows,
            price_dimensions=SNAPSHOTS,
        )
    ) == [
        ("dim_products", "p1", "unknown", 1, None, None),
        ("dim_units", "gone", "retired", 2, JAN_28, JAN_30),
    ]


def test_outlook_prefers_complete_hourly_days_then_daily_feed(query):
    stored_forecasts = [
        make_forecast(1, 29, 0),
        *(make_forecast(1, 30, hour, 10.0, 1.0) for hour in range(23)),
        make_forecast(1, 31, 0, 5.0),
    ]
    responses = [
        make_response(
            1,
            make_forecast_body(
                {"2024-01-30 23:00:00": 34.0, "2024-02-01 00:00:00": 7.0}
            ),
        ),
        make_response(
            2,
            make_forecast_body(
                {"2024-01-30 00:00:00": 99.0, "2024-01-31 00:00:00": None}
            ),
            feed="daily",
        ),
    ]
    outlook_df = query(
        "ten_day_outlook",
        forecast_responses=responses,
        coordinates=COORDINATES,
        weather_forecast=stored_forecasts,
    )
    assert collect_sorted(outlook_df) == [
        (1, JAN_30, "hourly", 24, 11.0, 70.0, 23.0),
        (1, JAN_31, "daily", 1, None, 70.0, None),
        (1, date(2024, 2, 1), "partial", 1, 7.0, 70.0, None),
    ]


def test_area_means_weight_forecast_steps_equally(query):
    summary_df = query(
        "area_daily_weather",
        weather_forecast=[
            make_forecast(coordinate_id, 30, hour, tc)
            for hour, (coordinate_id, tc) in enumerate(
                [(1, 10), (1, 20), (3, 60), (4, 0)]
            )
        ],
        coordinates=COORDINATES,
        places=[
            make_place(1, 10.0),
            make_place(2, 9.0, "South"),
            make_place(3, 11.0, "North"),
        ],
        regions=[("RE2", "", "", ["South"]), ("RE1", "", "", ["South", "north"])],
    )
    assert collect_sorted(
        summary_df, "level", "area", "locations", "steps", "tc_mean", "rain_mean"
    ) == [
        ("country", "all", 2, 3, 30.0, None),
        ("province", "North", 1, 1, 60.0, None),
        ("province", "South", 1, 2, 15.0, None),
        ("region", "", 1, 1, 60.0, None),
        ("region", "RE1", 1, 2, 15.0, None),
    ]


def test_place_maps_to_nearest_active_location_even_without_forecasts(query):
    outlook_df = query(
        "subdistrict_forecasts",
        places=[make_place(1, 11.0), make_place(2, 20.0), make_place(3, None)],
        coordinates=COORDINATES,
        weather_forecast=[
            make_forecast(1, 31, 0, 8.0, 1.5),
            make_forecast(1, 31, 5, 3.0),
            make_forecast(3, 31, 0, 9.0),
        ],
    )
    actual_rows = collect_sorted(
        outlook_df,
        "date",
        "row_no",
        "coordinate_id",
        "steps",
        "tc_min",
        "tc_max",
        "rain_total",
    )
    assert len(actual_rows) == 9 and [
        row[1:] for row in actual_rows if row[0] == JAN_31
    ] == [
        (1, 1, 2, 3.0, 8.0, 1.5),
        (2, 2, 0, None, None, None),
        (3, None, 0, None, None, None),
    ]


def test_every_submitted_step_is_inserted_updated_or_superseded(query):
    hour_1, hour_2, hour_3 = (f"2024-01-30 0{hour}:00:00" for hour in (1, 2, 3))
    first_response = make_response(
        1, make_forecast_body({hour_1: 1.0, hour_2: 1.0, hour_3: 1.0, "never": 1.0})
    )
    responses = [
        first_response,
        first_response,
        make_response(2, coordinate_id=2, status=404),
    ]
    responses.append(
        make_response(3, make_forecast_body({hour_1: 1.0}), coordinate_id=4)
    )
    responses.append(
        make_response(4, make_forecast_body({hour_3: 2.0}), run_ts=NEXT_RUN_TS)
    )
    stored_forecasts = [make_forecast(1, 30, 1)]
    summary_df = query(
        "load_summary",
        forecast_responses=responses,
        coordinates=COORDINATES,
        weather_forecast=stored_forecasts,
    )
    assert collect_sorted(summary_df) == [
        (RUN_TS.date(), 3, 1, 3, 1, 1, 1),
        (NEXT_RUN_TS.date(), 1, 1, 1, 1, 0, 0),
    ]


def test_field_drift_counts_by_case_sensitive_name_and_json_type(query):
    data_values = [
        {"tc": 1, "TC": None},
        {"tc": "1"},
        {"tc": None},
        {"tc": [1]},
        "not an object",
    ]
    response = make_response(
        1,
        json.dumps(
            {
                "WeatherForecasts": [
                    {"forecasts": [{"data": data} for data in data_values]}
                ]
            }
        ),
    )
    assert [
        row[2:]
        for row in collect_sorted(
            query("forecast_field_drift", forecast_responses=[response, response])
        )
    ] == [("TC", 1, 1, 0, 0, 0, False), ("tc", 4, 1, 1, 1, 1, True)]


def test_price_board_uses_latest_two_valid_daily_prices(query):
    rice_columns = {"product_name": "ข้าว"}
    prices = create_quotes_df(
        *[
            ("A", 1, 1.0),
            ("A", 3, 9.0),
            ("A", 3, 4.0),
            ("A", 20, 6.0, rice_columns),
            ("A", 21, 0.0),
            ("A", 31, 7.0),
        ],
        ("B", 30, 2.0),
    )
    board_df = query(
        "latest_price_board",
        daily_product_prices=prices,
        mapping_list=[("M1", "ข้าว", None, "Rice")],
    )
    assert collect_sorted(
        board_df,
        "product_id",
        "name_en",
        "price",
        "age_days",
        "day(previous_date)",
        "price_ratio",
    ) == [("A", "Rice", 6.0, 10, 3, 1.5), ("B", None, 2.0, 0, None, None)]


def test_mapping_conflicts_count_null_translations_and_resolve_to_max_id(query):
    mapping_rows = [
        {
            "id": "M10",
            "name_th": "ข้าว",
            "name_en": "Rice",
            "unit_th": "บาท/กก.",
            "unit_en": "kg",
        },
        {
            "id": "M11",
            "name_th": "ข้าว",
            "name_en": "Rice",
            "unit_th": "กก",
            "unit_en": "x",
        },
        {
            "id": "M9",
            "name_th": "ข้าว",
            "name_en": None,
            "unit_th": "$/ กก",
            "unit_en": "KG",
        },
    ]
    assert collect_sorted(query("mapping_conflicts", mapping_list=mapping_rows)) == [
        ("name", "ข้าว", 3, 2, "M9", None, 1),
        ("unit", "กก", 2, 2, "M9", "KG", 1),
    ]


def test_translation_gaps_report_missing_mappings_and_null_translations(query):
    product_rows = [
        ("A", 1, "ข้าว"),
        ("A", 2, "ไข่"),
        ("B", 5, "ไข่"),
        (None, 3, "ไข่"),
        ("C", 4, "ข้าว "),
    ]
    gaps_df = query(
        "translation_gaps",
        daily_product_prices=create_quotes_df(
            *(
                (product_id, day, None, {"product_name": name})
                for product_id, day, name in product_rows
            )
        ),
        mapping_list=[
            ("M1", "ข้าว", None, "Rice"),
            ("M2", "ไข่", None, "Egg"),
            ("M3", "ไข่"),
        ],
    )
    assert collect_sorted(
        gaps_df, "term", "reason", "price_rows", "products", "day(last_seen)"
    ) == [("ข้าว ", "no_row", 1, 1, 4), ("ไข่", "null_value", 3, 2, 5)]


def test_markup_compares_mean_prices_for_same_product_name_and_unit(query):
    def make_price_columns(price_type, unit="kg"):
        return {
            "price_type_en": price_type,
            "product_name": "rice",
            "unit_name": unit,
            "currency_code": "THB",
        }

    prices = create_quotes_df(
        *[
            ("R1", 1, 10.0, make_price_columns("RETAIL")),
            ("R2", 1, 20.0, make_price_columns("RETAIL")),
            ("R3", 1, 99.0, make_price_columns("RETAIL", "t")),
        ],
        *[
            ("W", 1, 30.0, make_price_columns("WHOLESALE")),
            ("F", 1, 1.0, make_price_columns("FARM GATE")),
            ("W", 2, 30.0, make_price_columns("WHOLESALE")),
        ],
    )
    assert [
        row[4:]
        for row in collect_sorted(
            query("retail_wholesale_spread", daily_product_prices=prices)
        )
    ] == [(2, 1, 15.0, 30.0, 0.5)]
