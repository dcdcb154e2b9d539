"""Transformations that derive the product and product price tables, product history and aliases from prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from almanac.functions.text import trim_whitespace
from almanac.functions.times import cut_to_second
from almanac.operators.components import with_component_groups
from almanac.operators.dedupe import distinct_with_min_order
from almanac.operators.frames import replace_nan_with_null
from almanac.operators.lookup import skew_safe_join
from almanac.operators.numbering import with_row_numbers
from almanac.prices.dictionary import (
    translate,
    translate_units,
    build_translation_lookup,
)
from almanac.prices.series import get_latest_daily_rows
from almanac.scratch import materialize

TRACKED_ATTRIBUTES = ("product_name", "category_name", "price_type", "unit_name")
QUOTE_COLUMNS = (
    "date_time",
    "product_id",
    "max_price",
    "min_price",
    "unit_name",
    "currency_code",
    "unit_name_en",
)


def build_product_descriptions(prices: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return each distinct product description, translated, with the ``row_seq`` of its first occurrence.

    The warehouse's category maps to the product's group, and its price type maps to the product's category.
    """
    descriptions = distinct_with_min_order(
        prices, ["category_name", "price_type", "product_id", "product_name"], "row_seq"
    ).selectExpr(
        "product_id AS id",
        "product_name AS name_th",
        "category_name AS group_name",
        "price_type AS category_name",
        "row_seq",
    )
    descriptions = translate(
        descriptions, build_translation_lookup(dictionary, "name"), "name_th", "name_en"
    )
    descriptions = translate(
        descriptions,
        build_translation_lookup(dictionary, "group"),
        "group_name",
        "group_name_en",
    )
    return translate(
        descriptions,
        build_translation_lookup(dictionary, "category"),
        "category_name",
        "category_name_en",
    )


def with_price_date(quotes: DataFrame) -> DataFrame:
    """Add the ``date`` key column: the quote's timestamp truncated to whole seconds."""
    return quotes.withColumn("date", cut_to_second("date_time"))


def number_distinct_quotes(prices: DataFrame, first_id: int) -> DataFrame:
    """Deduplicate quotes, add their ``date``, and assign consecutive ids in order of first occurrence."""
    quotes = distinct_with_min_order(
        replace_nan_with_null(prices), QUOTE_COLUMNS, "row_seq"
    )
    return with_price_date(with_row_numbers(quotes, ["row_seq"], "id", first_id))


def to_product_prices(
    quotes: DataFrame, unit_lookup: DataFrame, unit_fallback: bool = True
) -> DataFrame:
    """Translate each quote's unit and rename columns to match the product price table."""
    translated = translate_units(quotes, unit_lookup, unit_fallback)
    return translated.withColumnsRenamed(
        {"max_price": "price_max", "min_price": "price_min", "unit_name": "unit_th"}
    )


def build_product_versions(prices: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each product's name, category, price type and unit.

    Prices are first deduplicated to one row per product and date, so the number of days bounds each window partition.
    """
    date_window = Window.partitionBy("product_id").orderBy("date")
    full_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    attributes = F.struct(*TRACKED_ATTRIBUTES)
    daily_rows = get_latest_daily_rows(prices).select(
        "product_id",
        "date",
        *TRACKED_ATTRIBUTES,
        F.row_number().over(date_window).alias("day_no"),
        F.count("*").over(full_window).alias("days"),
        attributes.eqNullSafe(F.lag(attributes).over(date_window)).alias("unchanged"),
    )
    return daily_rows.where("NOT unchanged").select(
        "product_id",
        F.row_number().over(date_window).alias("version"),
        F.col("date").alias("valid_from"),
        F.lead("date").over(date_window).alias("valid_to"),
        (
            F.coalesce(F.lead("day_no").over(date_window), F.col("days") + 1)
            - F.col("day_no")
        ).alias("days_seen"),
        *TRACKED_ATTRIBUTES,
    )


def find_alias_groups(prices: DataFrame) -> DataFrame:
    """Group products that ever shared a name within a price type into connected components.

    Returns ``product_id``, ``group_id`` and ``group_size``. Each product is linked only to the lowest product id
    with the same name, which avoids a quadratic number of edges for common names.
    """
    join_keys = ["price_type", "name"]
    raw_names = (
        prices.where("product_id IS NOT NULL")
        .select("product_id", "price_type", "product_name")
        .distinct()
    )
    names = materialize(
        raw_names.select(
            "product_id", "price_type", trim_whitespace("product_name").alias("name")
        )
    )
    valid_names = names.where("price_type IS NOT NULL AND name != ''")
    min_ids = valid_names.groupBy(*join_keys).agg(F.min("product_id").alias("lowest"))
    edges = skew_safe_join(valid_names, min_ids, join_keys, "inner").select(
        "product_id", "lowest"
    )
    return with_component_groups(
        names.select("product_id").distinct(), "product_id", edges
    )
