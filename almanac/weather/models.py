"""Models for temperature bias correction and condition code prediction."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac.functions.times import local_literal
from almanac.operators.lookup import skew_safe_join
from almanac.scratch import materialize
from almanac.weather.observations import OBSERVATION_KEY, STATION_KEY
from almanac.weather.responses import FORECAST_KEY

VALID_CELSIUS_RANGE = (-10.0, 55.0)

# Pseudo-count of zero-error pairs that shrinks each effect toward zero, to avoid overfitting small samples.
PRIOR_PAIRS = 2

# Larger errors are treated as faulty readings and clipped to this magnitude.
MAX_ERROR_CELSIUS = 15.0

# Features for what the condition code describes: rain, cloud cover, temperature and storm activity.
CONDITION_FEATURES = {
    **{
        name: name
        for name in (
            "rain",
            "tc",
            "rh",
            "slp",
            "ws10m",
            "cloudlow",
            "cloudmed",
            "cloudhigh",
        )
    },
    "cloud_cover": "(cloudlow + cloudmed + cloudhigh) / 3",
}

# Lower than any valid reading, so the tree can isolate missing values with a split.
MISSING_VALUE_SENTINEL = -9999.0

# Each tree node keeps a count per class, bin and feature, so more classes than this would exhaust task memory.
TREE_CLASS_CAPACITY = 1024


def correct_temperatures(pairs: DataFrame, train_before: date) -> DataFrame:
    """Fit the forecast bias on pairs before ``train_before`` and return the remaining pairs with ``corrected_tc``.

    The error is modelled as an hour-of-day effect plus a station effect fitted on the residuals, each
    estimated as a mean shrunk toward zero. The model is stored as two DataFrames, so it scales to any
    number of stations. Hours and stations unseen in training have an effect of zero.
    """
    valid_pairs = pairs.where(
        F.col("forecast_tc").isNotNull()
        & F.col("observed_tc").between(*VALID_CELSIUS_RANGE)
    )
    valid_pairs = materialize(
        valid_pairs.select(
            *OBSERVATION_KEY,
            "forecast_tc",
            "observed_tc",
            F.hour("observation_time").alias("hour"),
        )
    )
    is_training = F.col("observation_time") < local_literal(train_before)

    clipped_error = F.expr(
        f"greatest(least(observed_tc - forecast_tc, {MAX_ERROR_CELSIUS}D), -{MAX_ERROR_CELSIUS}D)"
    )
    station_hour_errors = (
        valid_pairs.where(is_training)
        .groupBy(*STATION_KEY, "hour")
        .agg(F.sum(clipped_error).alias("error"), F.count("*").alias("pairs"))
    )
    hour_effects = station_hour_errors.groupBy("hour").agg(
        F.expr(f"sum(error) / (sum(pairs) + {PRIOR_PAIRS}) AS hour_effect")
    )
    station_effects = (
        station_hour_errors.join(hour_effects, "hour")
        .groupBy(*STATION_KEY)
        .agg(
            F.expr(
                f"sum(error - pairs * hour_effect) / (sum(pairs) + {PRIOR_PAIRS}) AS station_effect"
            )
        )
    )

    scoring_df = skew_safe_join(
        skew_safe_join(valid_pairs.where(~is_training), hour_effects, ["hour"]),
        station_effects,
        STATION_KEY,
    )
    corrected_tc_sql = "forecast_tc + coalesce(hour_effect, 0) + coalesce(station_effect, 0) AS corrected_tc"
    return scoring_df.selectExpr(
        *OBSERVATION_KEY, "forecast_tc", "observed_tc", corrected_tc_sql
    )


def predict_conditions(forecasts: DataFrame, train_before: date) -> DataFrame:
    """Train on rows with a ``cond`` before ``train_before`` and return all other rows with ``predicted_cond``.

    Condition codes are determined by thresholds on a few measures, which suits a decision tree. Each code
    is a separate class, and the tree's depth and bin count scale with the number of classes. Raises
    ``ValueError`` if the training data has more than ``TREE_CLASS_CAPACITY`` distinct codes.
    """
    is_training = F.col("cond").isNotNull() & (
        F.col("forecast_datetime") < local_literal(train_before)
    )
    imputed_df = forecasts.selectExpr(
        *FORECAST_KEY,
        "cond",
        *(
            f"coalesce({expr}, {MISSING_VALUE_SENTINEL}D) AS {name}"
            for name, expr in CONDITION_FEATURES.items()
        ),
    )
    features_df = VectorAssembler(
        inputCols=list(CONDITION_FEATURES), outputCol="features"
    ).transform(imputed_df)
    training_df = features_df.where(is_training)
    scoring_df = features_df.where(~is_training)

    code_counts = training_df.groupBy("cond").count().orderBy(F.desc("count"), "cond")
    codes = [row.cond for row in code_counts.take(TREE_CLASS_CAPACITY + 1)]
    if len(codes) > TREE_CLASS_CAPACITY:
        raise ValueError(
            f"The forecasts have more than {TREE_CLASS_CAPACITY} condition codes; clean them first"
        )
    if len(codes) < 2:
        return scoring_df.select(
            *FORECAST_KEY,
            "cond",
            F.lit(codes[0] if codes else None).cast("int").alias("predicted_cond"),
        )

    codes_array = F.lit(codes)
    label = (F.array_position(codes_array, F.col("cond")) - 1).cast("double")
    labelled_df = training_df.select(
        "features",
        label.alias(
            "label", metadata={"ml_attr": {"type": "nominal", "num_vals": len(codes)}}
        ),
    )
    classifier = DecisionTreeClassifier(
        impurity="entropy",
        maxDepth=max(8, len(codes).bit_length() + 4),
        maxBins=max(128, 2 * len(codes)),
        minInstancesPerNode=5,
        seed=1,
        probabilityCol="",
        rawPredictionCol="",
    )
    predicted_code = F.get(codes_array, F.col("prediction").cast("int"))
    return (
        classifier.fit(labelled_df)
        .transform(scoring_df)
        .select(*FORECAST_KEY, "cond", predicted_code.alias("predicted_cond"))
    )
