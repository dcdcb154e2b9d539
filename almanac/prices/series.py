"""Daily price series and the metrics derived from them.

A product's *closing row* for a date is its last row of that day with a usable average price, and that
price is the *closing price*. Closing rows are selected with partial aggregation before the shuffle, so a
frequently quoted product causes no downstream skew: every window here has at most one row per date.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from almanac.functions.numbers import is_finite
from almanac.functions.times import to_local_date
from almanac.operators.dedupe import last_per_key
from almanac.prices.dictionary import translate, build_translation_lookup

HISTORY_DAYS = 30
MIN_HISTORY = 5
OUTLIER_FACTOR = 3


def has_usable_price() -> Column:
    """Check whether a row's average price is finite and positive."""
    return is_finite("avg_price") & (F.col("avg_price") > 0)


def get_latest_daily_rows(prices: DataFrame) -> DataFrame:
    """Return the latest row per product and ``date``, breaking timestamp ties by ``row_seq``."""
    dated_prices = prices.where(
        "product_id IS NOT NULL AND date_time IS NOT NULL"
    ).withColumn("date", to_local_date("date_time"))
    return last_per_key(dated_prices, ["product_id", "date"], ["date_time", "row_seq"])


def get_closing_prices(prices: DataFrame) -> DataFrame:
    """Return one row per product and ``date`` that has a usable price, with the closing price in ``price``."""
    return get_latest_daily_rows(prices.where(has_usable_price())).withColumnRenamed(
        "avg_price", "price"
    )


def product_window() -> WindowSpec:
    """Return a window partitioned by product and ordered by date."""
    return Window.partitionBy("product_id").orderBy("date")


def sorted_array_median(array_col: str) -> Column:
    """Return the median of a sorted array column, or null if the array is empty."""
    lower, upper = (
        f"get({array_col}, int((size({array_col}) - {offset}) div 2))"
        for offset in (1, 0)
    )
    return F.expr(f"({lower} + {upper}) / 2")


def build_price_board(
    closing_prices: DataFrame, dictionary: DataFrame, as_of: date
) -> DataFrame:
    """Return each product's latest and previous closing prices up to ``as_of``, with its English name."""
    newest_first = Window.partitionBy("product_id").orderBy(F.desc("date"))
    ranked = closing_prices.where(F.col("date") <= as_of).withColumn(
        "age", F.row_number().over(newest_first)
    )
    previous_cols = {
        f"previous_{name}": F.lead(name).over(newest_first)
        for name in ("date", "price")
    }
    # The first filter is pushed down as a window group limit, pruning each product to two rows before the shuffle.
    latest = ranked.where("age <= 2").withColumns(previous_cols).where("age = 1")
    return translate(
        latest, build_translation_lookup(dictionary, "name"), "product_name", "name_en"
    ).select(
        "product_id",
        "product_name",
        "name_en",
        "unit_name",
        "currency_code",
        F.col("date").alias("price_date"),
        "price",
        F.datediff(F.lit(as_of), "date").alias("age_days"),
        "previous_date",
        "previous_price",
        F.expr("price / previous_price AS price_ratio"),
    )


def fill_calendar(closing_prices: DataFrame) -> DataFrame:
    """Forward-fill the gaps between each product's closing prices, adding their age and a seven-day moving average."""
    gap_days = F.coalesce(
        F.datediff(F.lead("date").over(product_window()), "date") - 1, F.lit(0)
    )
    return (
        closing_prices.select("product_id", "date", "price", gap_days.alias("last_age"))
        .selectExpr("*", "explode(sequence(0, last_age)) AS age_days")
        .selectExpr(
            "product_id", "date_add(date, age_days) AS date", "price", "age_days"
        )
        .withColumn("mean_7d", F.avg("price").over(product_window().rowsBetween(-6, 0)))
    )


def find_outliers(
    closing_prices: DataFrame,
    factor: float = OUTLIER_FACTOR,
    lookback_days: int = HISTORY_DAYS,
    min_history: int = MIN_HISTORY,
) -> DataFrame:
    """Find prices more than ``factor`` times above or below the product's median over the prior ``lookback_days``."""
    lookback_window = (
        Window.partitionBy("product_id")
        .orderBy(F.unix_date("date"))
        .rangeBetween(-lookback_days, -1)
    )
    price = F.col("price")
    median = F.col("median_price")
    # The median lies between the min and max, so most rows can be filtered out without sorting their history.
    is_candidate = (price > F.array_min("history") * factor) | (
        price < F.array_max("history") / factor
    )
    return (
        closing_prices.select(
            "product_id",
            "date",
            "price",
            F.collect_list("price").over(lookback_window).alias("history"),
        )
        .where((F.size("history") >= min_history) & is_candidate)
        .withColumn("history", F.sort_array("history"))
        .withColumns(
            {
                "history_days": F.size("history").cast("bigint"),
                "median_price": sorted_array_median("history"),
            }
        )
        .withColumn(
            "direction",
            F.when(price > median * factor, "high").when(
                price < median / factor, "low"
            ),
        )
        .where("direction IS NOT NULL")
        .drop("history")
    )


def summarise_by_month(closing_prices: DataFrame) -> DataFrame:
    """Compute the open, close, low, high, mean and median price per product and month (at most 31 rows per group)."""
    monthly_stats = closing_prices.groupBy(
        "product_id", F.trunc("date", "month").alias("month")
    ).agg(
        F.count("*").alias("priced_days"),
        F.min_by("price", "date").alias("open_price"),
        F.max_by("price", "date").alias("close_price"),
        F.min("price").alias("low_price"),
        F.max("price").alias("high_price"),
        F.avg("price").alias("mean_price"),
        F.sort_array(F.collect_list("price")).alias("prices"),
    )
    return monthly_stats.withColumn("median_price", sorted_array_median("prices")).drop(
        "prices"
    )


def compute_category_index(closing_prices: DataFrame) -> DataFrame:
    """Compute a chained Jevons index per category from the geometric mean of day-over-day price ratios.

    Only ratios between consecutive days with the same unit and currency are included.
    """
    unit_and_currency = F.struct("unit_id", "currency_code")
    previous_row = F.lag(
        F.struct("date", "price", unit_and_currency.alias("terms"))
    ).over(product_window())
    daily_factors = (
        closing_prices.withColumn("before", previous_row)
        .where(
            F.expr("category_id IS NOT NULL AND datediff(date, before.date) = 1")
            & (unit_and_currency == F.col("before.terms"))
        )
        .groupBy("category_id", "date")
        .agg(
            F.count("*").alias("products"),
            F.expr("avg(ln(price) - ln(before.price)) AS log_factor"),
        )
    )
    cumulative_log_factor = F.sum("log_factor").over(
        Window.partitionBy("category_id").orderBy("date")
    )
    index_cols = {
        "daily_factor": F.exp("log_factor"),
        "price_index": 100 * F.exp(cumulative_log_factor),
    }
    return daily_factors.withColumns(index_cols).drop("log_factor")


def compute_retail_markups(closing_prices: DataFrame) -> DataFrame:
    """Compute the mean retail and wholesale closing prices and their ratio for each date and item that has both."""
    item_cols = ["product_name", "unit_name", "currency_code"]
    price_type_filters = {
        "retail": "price_type_en = 'RETAIL'",
        "wholesale": "price_type_en = 'WHOLESALE'",
    }
    return (
        closing_prices.dropna(subset=item_cols)
        .where(" OR ".join(price_type_filters.values()))
        .groupBy("date", *item_cols)
        .agg(
            *(
                F.expr(f"count_if({condition}) AS {price_type}_products")
                for price_type, condition in price_type_filters.items()
            ),
            *(
                F.expr(f"avg(price) FILTER (WHERE {condition}) AS {price_type}_price")
                for price_type, condition in price_type_filters.items()
            ),
        )
        .where("retail_products > 0 AND wholesale_products > 0")
        .withColumn("markup", F.expr("retail_price / wholesale_price"))
    )
