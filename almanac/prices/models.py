"""Forecast a product's next daily price, to impute prices that arrive late."""

from __future__ import annotations

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac.prices.series import sorted_array_median, product_window
from almanac.scratch import materialize

# One week of history, covering each weekday once.
LAGS = 7

# In natural log units. Larger deviations from the level, such as a misplaced decimal point, are clipped to this.
MAX_DEVIATION = 0.15

# Keeps predictions finite and positive for any input prices.
MAX_LOG_PRICE = 700


def predict_prices(closing_prices: DataFrame, train_before: date) -> DataFrame:
    """Train on daily prices before ``train_before`` and predict each remaining price one step ahead.

    Prices are log-transformed and centered on the product's recent level, the median of its previous week.
    This puts all products on the same scale, so a single ridge regression can learn the autoregressive and
    day-of-week effects. Falls back to the previous price if there is no training data.
    """
    examples = materialize(_build_examples(closing_prices))
    is_training = F.col("date") < train_before
    features_df = examples.withColumn(
        "features",
        array_to_vector(F.expr(f"array({', '.join(_feature_expressions())})")),
    )
    train_df = features_df.where(is_training)
    test_df = features_df.where(~is_training)

    if train_df.where("label != 0").isEmpty():
        predictions = test_df.withColumn("predicted_price", F.col("previous_price"))
    else:
        model = LinearRegression(solver="normal", regParam=1e-4).fit(train_df)
        log_price = (
            f"greatest(least(level + prediction, {MAX_LOG_PRICE}), -{MAX_LOG_PRICE})"
        )
        predictions = model.transform(test_df).withColumn(
            "predicted_price", F.expr(f"exp({log_price})")
        )
    return predictions.select(
        "product_id", "date", "price", "previous_price", "predicted_price"
    )


def _build_examples(closing_prices: DataFrame) -> DataFrame:
    """Build a labeled example for each daily price after a product's first, with features from earlier days only."""
    window = product_window()
    return (
        closing_prices.select(
            "product_id",
            "date",
            "price",
            F.lag("date").over(window).alias("previous_date"),
            F.lag("price").over(window).alias("previous_price"),
            F.collect_list(F.log("price"))
            .over(window.rowsBetween(-LAGS, -1))
            .alias("recent"),
        )
        .where("previous_price IS NOT NULL")
        .withColumn("ordered", F.sort_array("recent"))
        .withColumn("level", sorted_array_median("ordered"))
        .withColumn("label", F.expr(_clipped_deviation("ln(price)")))
        .drop("ordered")
    )


def _clipped_deviation(log_price: str) -> str:
    return f"greatest(least(coalesce({log_price} - level, 0D), {MAX_DEVIATION}D), -{MAX_DEVIATION}D)"


def _feature_expressions() -> list[str]:
    lag_features = [
        _clipped_deviation(f"try_element_at(recent, -{lag})")
        for lag in range(1, LAGS + 1)
    ]
    weekday_features = [
        f"double(weekday({column}) = {weekday})"
        for column in ("date", "previous_date")
        for weekday in range(7)
    ]
    return lag_features + weekday_features
