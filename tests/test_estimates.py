"""Tests that validate sketches against exact results and models against holdout data."""

import math
from datetime import date, datetime, timedelta

import pytest

from almanac.prices import duckdb_sql as price_sql
from almanac.prices import queries as prices
from almanac.prices.models import predict_prices
from almanac.prices.sketches import (
    build_daily_product_sketches,
    estimate_distinct_products,
    estimate_price_quantiles,
)
from almanac.schemas import CONTINUOUS_MEASURES
from almanac.weather import duckdb_sql as weather_sql
from almanac.weather import queries as weather
from almanac.weather.models import correct_temperatures, predict_conditions
from almanac.weather.quality import profile_measures
from tests.comparison import find_first_difference, run_reference_query
from tests.samples import INF, NAN, RUN_TS, collect_sorted

PAIR_SCHEMA = "station_name_th string, province string, observation_time timestamp_ntz, forecast_tc double, observed_tc double"


def grouped(data_dir, query):
    return {
        tuple(row.values())[:-1]: tuple(row.values())[-1]
        for row in run_reference_query(data_dir, query).to_pylist()
    }


def get_quantile_window(values, quantile, tolerance):
    return values[
        max(math.floor((quantile - tolerance) * len(values)) - 1, 0) : math.ceil(
            (quantile + tolerance) * len(values)
        )
    ]


def test_price_quantiles_are_within_rank_error(spark, data_dir):
    exact = grouped(
        data_dir,
        """SELECT date_trunc('month', date_time)::DATE, category_id, price_type, currency_code,
        list_sort(list(avg_price))
        FROM daily_product_prices WHERE isfinite(avg_price) AND avg_price > 0 GROUP BY ALL""",
    )
    rows = prices.approx_price_quantiles(spark, data_dir).collect()
    assert {row[:4]: row.price_rows for row in rows} == {
        key: len(values) for key, values in exact.items() if None not in key
    }
    for row in rows:
        assert all(
            estimate in get_quantile_window(exact[row[:4]], q, 0.01)
            for estimate, q in zip(row[5:], (0.05, 0.5, 0.95))
        )


def test_measure_profiles_are_within_rank_error(spark, data_dir):
    exact = grouped(
        data_dir,
        f"""SELECT created_at::DATE, measure, list(reading)
        FROM weather_forecast UNPIVOT INCLUDE NULLS (reading FOR measure IN ({", ".join(CONTINUOUS_MEASURES)}))
        WHERE created_at IS NOT NULL GROUP BY ALL""",
    )
    rows = weather.approx_measure_profile(spark, data_dir).collect()
    assert {row[:2]: row.null_count for row in rows} == {
        key: values.count(None) for key, values in exact.items()
    }
    for row in rows:
        values = sorted(value for value in exact[row[:2]] if value is not None)
        assert (row.value_count, row.min_value, row.max_value) == (
            len(values),
            min(values, default=None),
            max(values, default=None),
        )
        assert all(
            estimate in get_quantile_window(values or [None], q, 0.005)
            for estimate, q in zip(row[6:], (0.01, 0.5, 0.99))
        )


def test_distinct_product_estimates_are_within_five_percent(spark, data_dir):
    exact = grouped(
        data_dir,
        """SELECT grain, date_trunc(grain, date_time)::DATE, category_id, [count(*), count(DISTINCT product_id)]
        FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM daily_product_prices)
        WHERE date_time IS NOT NULL AND category_id IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL""",
    )
    assert {
        row[:3]: row[3:]
        for row in prices.approx_distinct_products(spark, data_dir).collect()
    } == {
        key: (row_count, pytest.approx(product_count, rel=0.05, abs=2))
        for key, (row_count, product_count) in exact.items()
    }


def test_sketches_handle_null_and_invalid_values(frame):
    base_row = {
        "date_time": RUN_TS,
        "category_id": "C",
        "price_type": "retail",
        "currency_code": "THB",
        "product_id": "",
    }
    rows = [
        base_row | {"avg_price": price}
        for price in (7.0, 7.0, NAN, INF, 0.0, -1.0, None)
    ]
    prices_df = frame(
        "daily_product_prices",
        [*rows, base_row | {"date_time": None}, base_row | {"category_id": None}],
    )
    assert collect_sorted(
        estimate_price_quantiles(prices_df), "price_rows", "p05", "p50", "p95"
    ) == [(2, 7.0, 7.0, 7.0)]
    assert collect_sorted(
        estimate_distinct_products(build_daily_product_sketches(prices_df)),
        "day(period_start)",
        "price_rows",
        "products",
    ) == [(1, 7, 1), (4, 7, 1), (9, 7, 1)]

    forecasts_df = frame(
        "weather_forecast",
        [{"created_at": RUN_TS, "rh": 999.0}, {"created_at": RUN_TS}, {"rh": 1.0}],
    )
    profiles_df = (
        profile_measures(forecasts_df)
        .where("measure IN ('rh', 'tc')")
        .drop("ingestion_date")
    )
    assert collect_sorted(profiles_df) == [
        ("rh", 1, 1, *[999.0] * 5),
        ("tc", 0, 2, *[None] * 5),
    ]


def test_high_cardinality_daily_sketches_merge_into_weekly_estimate(spark):
    prices_df = spark.range(300_000).selectExpr(
        "DATE '2024-01-01' + int(id % 7) AS date_time",
        "'C' AS category_id",
        "string(id div 3) AS product_id",
    )
    weekly_row = (
        estimate_distinct_products(build_daily_product_sketches(prices_df))
        .where("grain = 'week'")
        .first()
    )
    assert weekly_row.products == pytest.approx(100_000, rel=0.05)


def test_temperature_correction_reduces_forecast_error(spark, data_dir):
    result = weather.learn_temperature_correction(spark, data_dir).toArrow()
    holdout = run_reference_query(data_dir, weather_sql.TEMPERATURES_TO_CORRECT)
    assert find_first_difference(result.drop_columns("corrected_tc"), holdout) is None
    result_pdf = result.to_pandas()
    mae = (
        result_pdf[["corrected_tc", "forecast_tc"]]
        .sub(result_pdf.observed_tc, axis=0)
        .abs()
        .mean(skipna=False)
    )
    assert mae.corrected_tc <= 0.75 * mae.forecast_tc


def test_condition_model_meets_accuracy_threshold(spark, data_dir):
    result = weather.learn_condition_code(spark, data_dir).toArrow()
    holdout_query = """SELECT coordinate_id, forecast_datetime, cond FROM weather_forecast
        WHERE cond IS NULL OR forecast_datetime >= '2024-01-30'"""
    assert (
        find_first_difference(
            result.drop_columns("predicted_cond"),
            run_reference_query(data_dir, holdout_query),
        )
        is None
    )
    assert result["predicted_cond"].null_count == 0
    labeled_pdf = result.drop_null().to_pandas()
    assert (labeled_pdf.cond == labeled_pdf.predicted_cond).mean() >= 0.65


def test_condition_model_learns_rule_and_handles_null_features(frame):
    def make_forecast(coordinate_id, forecast_ts, rain, cond):
        return {
            "coordinate_id": coordinate_id,
            "forecast_datetime": forecast_ts,
            "rain": rain,
            "cond": cond,
        }

    train_rows = [
        make_forecast(n, datetime(2024, 1, 1), n % 2 * 5.0, -7 if n % 2 else 1000)
        for n in range(60)
    ]
    holdout_rows = [
        make_forecast(1, RUN_TS, 0.0, -7),
        make_forecast(2, RUN_TS, 9.0, None),
        make_forecast(3, RUN_TS, None, 4),
    ]
    predictions_df = predict_conditions(
        frame("weather_forecast", train_rows + holdout_rows), RUN_TS.date()
    )
    assert collect_sorted(
        predictions_df, "coordinate_id", "cond", "predicted_cond"
    ) == [(1, -7, 1000), (2, None, -7), (3, 4, 1000)]


def test_condition_model_preserves_labels_with_many_classes(frame):
    rows = [
        (code, datetime(2024, 1, 1), code)
        for code in range(70)
        for _ in range(20 if code < 64 else 12)
    ]
    rows += [(code, RUN_TS, None) for code in range(70)]
    forecasts = [
        {"coordinate_id": n, "forecast_datetime": ts, "rain": n, "cond": cond}
        for n, ts, cond in rows
    ]
    predictions_df = predict_conditions(
        frame("weather_forecast", forecasts), RUN_TS.date()
    )
    assert collect_sorted(predictions_df, "coordinate_id", "predicted_cond") == [
        (code, code) for code in range(70)
    ]


def test_station_bias_correction_is_robust_to_outliers(frame):
    days = [datetime(2024, 1, 1) + timedelta(day) for day in range(40)]
    train_rows = [
        (name, "P", day, 20.0, 20.0 + bias)
        for day in days
        for name, bias in (("warm", 3), ("cold", -3))
    ]
    bad_rows = [
        ("warm", "P", days[0].replace(hour=3), 20.0, 99.9),
        ("cold", "P", days[0].replace(hour=3), None, 5.0),
    ]
    holdout_rows = [
        (name, "P", datetime(2024, 3, 9), 10.0, 50.0) for name in ("warm", "cold", "")
    ]
    corrected_df = correct_temperatures(
        frame(PAIR_SCHEMA, train_rows + bad_rows + holdout_rows), RUN_TS.date()
    )
    assert dict(
        collect_sorted(corrected_df, "station_name_th", "corrected_tc")
    ) == pytest.approx({"warm": 13, "cold": 7, "": 10}, abs=0.2)


def test_price_model_outperforms_previous_price_baseline(spark, data_dir):
    result_df = prices.learn_next_price(spark, data_dir)
    assert (
        find_first_difference(
            result_df.drop("predicted_price").toArrow(),
            run_reference_query(data_dir, price_sql.PRICES_TO_PREDICT),
        )
        is None
    )
    model_error, baseline_error, invalid_count = result_df.selectExpr(
        "avg(abs(ln(predicted_price / price)))",
        "avg(abs(ln(previous_price / price)))",
        "count_if((predicted_price > 0) IS NOT TRUE)",
    ).first()
    assert model_error <= 0.8 * baseline_error and not invalid_count


def test_price_prediction_has_no_target_leakage(frame):
    history = [
        ("P", date(2024, 1, 1) + timedelta(day), 10.0 + day % 3) for day in range(30)
    ]

    def get_predictions(last_price):
        closing_df = frame(
            "product_id string, date date, price double",
            [*history, ("P", date(2024, 2, 1), last_price)],
        )
        return [
            price
            for _, price in collect_sorted(
                predict_prices(closing_df, date(2024, 1, 28)), "date", "predicted_price"
            )
        ]

    assert get_predictions(10.0) == pytest.approx(get_predictions(1e6))


def test_models_fall_back_to_baseline_without_training_data(frame):
    early_cutoff = date(2000, 1, 1)
    closing_df = frame(
        "product_id string, date date, price double",
        [("P", date(2024, 1, day), day * 1.0) for day in (1, 2)],
    )
    assert collect_sorted(
        predict_prices(closing_df, early_cutoff), "predicted_price"
    ) == [(1.0,)]
    assert collect_sorted(
        predict_conditions(frame("weather_forecast", [(1, RUN_TS)]), early_cutoff),
        "predicted_cond",
    ) == [(None,)]
    assert collect_sorted(
        correct_temperatures(
            frame(PAIR_SCHEMA, [("A", "P", datetime(2024, 1, 1), 20.0, 25.0)]),
            early_cutoff,
        ),
        "corrected_tc",
    ) == [(20.0,)]
