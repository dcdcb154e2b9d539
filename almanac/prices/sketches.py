"""Approximate aggregations using mergeable sketches, whose size doesn't grow with the number of prices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac.functions.times import to_local_date
from almanac.operators.merge import has_non_null_key
from almanac.prices.series import has_usable_price

# A quantile's rank error is at most 1 / QUANTILE_ACCURACY of the group size.
QUANTILE_ACCURACY = 1000

# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def estimate_price_quantiles(prices: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th and 95th price percentiles per month, category, price type and currency."""
    group_cols = ["category_id", "price_type", "currency_code"]
    return (
        prices.where(has_non_null_key(["date_time", *group_cols]) & has_usable_price())
        .groupBy(
            F.trunc(to_local_date("date_time"), "month").alias("month"), *group_cols
        )
        .agg(
            F.count("*").alias("price_rows"),
            F.approx_percentile(
                "avg_price", [0.05, 0.5, 0.95], QUANTILE_ACCURACY
            ).alias("at"),
        )
        .selectExpr(
            "month",
            *group_cols,
            "price_rows",
            "at[0] AS p05",
            "at[1] AS p50",
            "at[2] AS p95",
        )
    )


def build_daily_product_sketches(prices: DataFrame) -> DataFrame:
    """Compute the row count and a HyperLogLog sketch of product ids per date and category.

    Ids are hashed first because the sketch ignores empty strings.
    """
    return (
        prices.where(has_non_null_key(["date_time", "category_id", "product_id"]))
        .groupBy(to_local_date("date_time").alias("date"), "category_id")
        .agg(
            F.count("*").alias("price_rows"),
            F.hll_sketch_agg(F.xxhash64("product_id"), HLL_LG_CONFIG_K).alias("sketch"),
        )
    )


def estimate_distinct_products(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate the distinct product count per category by day, week and month."""
    periods_expr = "stack(3, 'day', date, 'week', trunc(date, 'week'), 'month', trunc(date, 'month'))"
    return (
        sketches.selectExpr("*", f"{periods_expr} AS (grain, period_start)")
        .groupBy("grain", "period_start", "category_id")
        .agg(
            F.sum("price_rows").alias("price_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("products"),
        )
    )
