"""Tests for reports, using small inputs whose results can be verified by hand."""

from datetime import date, datetime

import pytest

from almanac.prices import audits, products, series
from almanac.weather import outlooks, quality
from tests.samples import INF, NAN, collect_sorted


def january_date(day):
    return date(2024, 1, day)


@pytest.fixture
def quotes(frame):
    def build_quotes(*rows):
        """Build a prices DataFrame from (product, day of January, price[, extra columns]) tuples."""
        return frame(
            "daily_product_prices",
            [
                dict(
                    *extra_columns,
                    row_seq=row_seq,
                    product_id=product,
                    date_time=datetime(2024, 1, day),
                    avg_price=price,
                )
                for row_seq, (product, day, price, *extra_columns) in enumerate(rows)
            ],
        )

    return build_quotes


def test_forward_fills_missing_days_with_last_valid_quote(quotes):
    prices_df = quotes(
        ("P", 1, 9.0),
        ("P", 1, 2.0),
        ("P", 1, NAN),
        ("P", 2, 0.0),
        ("P", 3, 8.0),
        ("P", 4, INF),
        (None, 1, 1.0),
    )
    assert collect_sorted(
        series.fill_calendar(series.get_closing_prices(prices_df))
    ) == [
        ("P", january_date(1), 2.0, 0, 2.0),
        ("P", january_date(2), 2.0, 1, 2.0),
        ("P", january_date(3), 8.0, 0, 4.0),
    ]


def test_outliers_require_five_days_of_history_and_exceed_the_threshold(quotes):
    last_prices = {"high": 30.5, "at the limit": 30.0, "low": 3.0}
    history = [(product, day, 10.0) for product in last_prices for day in range(1, 6)]
    short_history = [("short", day, 10.0) for day in range(1, 5)] + [("short", 5, 99.0)]
    prices_df = quotes(
        *history,
        *short_history,
        *((product, 31, price) for product, price in last_prices.items()),
    )
    outliers_df = series.find_outliers(series.get_closing_prices(prices_df))
    assert collect_sorted(outliers_df, "product_id", "history_days", "direction") == [
        ("high", 5, "high"),
        ("low", 5, "low"),
    ]


def test_category_index_ignores_unit_changes_and_non_consecutive_days(quotes):
    per_kg = {"category_id": "C"}
    per_tonne = {"category_id": "C", "unit_id": "t"}
    prices_df = quotes(
        *[
            ("A", 1, 1.0, per_kg),
            ("A", 2, 8.0, per_kg),
            ("A", 3, 8000.0, per_tonne),
            ("A", 4, 4000.0, per_tonne),
        ],
        *[("B", 1, 50.0, per_kg), ("B", 2, 100.0, per_kg), ("B", 4, 1.0, per_kg)],
    )
    index_df = series.compute_category_index(series.get_closing_prices(prices_df))
    assert collect_sorted(index_df, "day(date)", "products", "price_index") == [
        pytest.approx((2, 2, 400)),
        pytest.approx((4, 1, 200)),
    ]


def test_reverting_to_an_earlier_name_creates_a_new_version(quotes):
    names_by_day = {1: None, 5: None, 6: "rice", 9: None}
    versions_df = products.build_product_versions(
        quotes(
            *(
                ("P", day, None, {"product_name": name})
                for day, name in names_by_day.items()
            )
        )
    )
    assert collect_sorted(
        versions_df, "version", "valid_from", "valid_to", "days_seen"
    ) == [
        (1, january_date(1), january_date(6), 2),
        (2, january_date(6), january_date(9), 1),
        (3, january_date(9), None, 1),
    ]


def test_reconciliation_treats_nan_as_null_and_covers_only_fact_dates(quotes, frame):
    facts_df = frame(
        "fact_daily_prices",
        [
            (1, january_date(2), "same"),
            (2, january_date(2), "other"),
            (3, january_date(3), "other"),
        ],
    )
    gold_df = quotes(
        ("same", 2, NAN), ("other", 2, 1.0), ("same", 3, None), ("same", 4, 1.0)
    )
    assert collect_sorted(
        audits.reconcile(facts_df, gold_df), "day(price_date)", "product_id", "status"
    ) == [(2, "other", "differs"), (3, "other", "only_fact"), (3, "same", "only_gold")]


def test_daily_summary_breaks_ties_by_first_wind_direction_and_highest_condition_code(
    frame,
):
    hourly_values = [{"wd10m": 270.0, "cond": 2}, {"wd10m": 450.0, "cond": 7}, {}, {}]
    forecasts_df = frame(
        "weather_forecast",
        [
            dict(values, coordinate_id=1, forecast_datetime=datetime(2024, 1, 1, hour))
            for hour, values in enumerate(hourly_values)
        ],
    )
    assert collect_sorted(
        outlooks.summarize_by_day(forecasts_df),
        "steps",
        "rain_total",
        "prevailing_wind",
        "main_cond",
    ) == [(4, None, "E", 7)]


def test_coverage_counts_distinct_hours_over_a_long_horizon(frame):
    times = [(1, 6, 59), (1, 7, 0), (1, 7, 30), (4, 7, 0), (5, 10, 0), (5, 11, 0)]
    forecasts_df = frame(
        "weather_forecast",
        [(1, datetime(2024, 1, *time)) for time in times] + [(2, datetime(2023, 1, 1))],
    )
    coordinates_df = frame(
        "id bigint, is_active boolean", [(1, True), (2, True), (3, True), (4, None)]
    )
    coverage_df = quality.compute_coverage(
        forecasts_df, coordinates_df, datetime(2024, 1, 1, 7, 30), hours=100
    )
    assert collect_sorted(coverage_df, "coordinate_id", "hours_covered", "status") == [
        (1, 3, "partial"),
        (2, 0, "stale"),
        (3, 0, "never"),
    ]
