"""Parsing, lookups and data quality checks for the manually maintained Thai-to-English dictionary.

Translation is an exact, null-safe match on the Thai term. If several rows share a term, the one with the
highest id takes precedence, even if its translation is null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.functions.text import concat_ws_strict, trim_whitespace
from almanac.operators.dedupe import first_per_key, last_per_key
from almanac.operators.lookup import skew_safe_join
from almanac.operators.spelling import find_fuzzy_matches
from almanac.schemas import MAPPING_MAX_LENGTHS
from almanac.scratch import materialize
from almanac.sources import csv_records

# Maps each field to (price column to look up, dictionary term column, dictionary translation column).
FIELDS = {
    "name": ("product_name", "name_th", "name_en"),
    "group": ("category_name", "group_type_th", "group_type_en"),
    "category": ("price_type", "category_th", "category_en"),
    "unit": ("unit_name", "short_unit", "unit_en"),
}


def short_unit(unit: str) -> Column:
    """Extract the unit from text like ``baht / kg.``: the second segment, trimmed and without dots; null if no slash."""
    return F.replace(trim_whitespace(f"get(split({unit}, '/'), 1)"), F.lit("."))


def parse_dictionary_records(source_files: DataFrame) -> DataFrame:
    """Parse landed mapping CSV files into records numbered by ``record_no``, setting ``problem`` on invalid ones."""
    return _validate_records(
        csv_records.split_into_records(source_files.where("kind = 'mapping'"))
    )


def read_dictionary_records(spark: SparkSession, path: str) -> DataFrame:
    """Like :func:`parse_dictionary_records`, but read from ``path``, as files may be too large for a column value."""
    return _validate_records(csv_records.read_records(spark, path))


def _validate_records(records: DataFrame) -> DataFrame:
    records = records.where("record_no > 0").withColumn(
        "cells", csv_records.parse_cells("record")
    )
    column_exprs = (
        f"nullif(get(cells, {index}), '') AS {name}"
        for index, name in enumerate(MAPPING_MAX_LENGTHS)
    )
    parsed = records.selectExpr("*", *column_exprs)
    problem = F.when(F.size("cells") > len(MAPPING_MAX_LENGTHS), "too_many_cells").when(
        F.col("id").isNull(), "missing_id"
    )
    for name, max_length in MAPPING_MAX_LENGTHS.items():
        problem = problem.when(F.length(name) > max_length, f"{name}_too_long")
    return parsed.withColumn("problem", problem).drop("cells")


def build_translation_lookup(dictionary: DataFrame, field: str) -> DataFrame:
    """Build a lookup table for ``field`` that maps each ``term`` to the ``translation`` with the highest id."""
    _, term_column, value_column = FIELDS[field]
    entries = dictionary.withColumn("short_unit", short_unit("unit_th"))
    return entries.groupBy(F.col(term_column).alias("term")).agg(
        F.max_by(value_column, "id").alias("translation")
    )


def translate(
    rows: DataFrame, lookup: DataFrame, column: str, translated_column: str
) -> DataFrame:
    """Add ``translated_column`` by joining ``column`` to a :func:`build_translation_lookup` table; null if unmatched."""
    return skew_safe_join(rows, lookup.toDF(column, translated_column), [column])


def translate_units(
    prices: DataFrame, unit_lookup: DataFrame, fallback: bool = True
) -> DataFrame:
    """Add the translated ``unit``. With ``fallback``, untranslated units default to the warehouse's ``currency/unit``."""
    translated = translate(prices, unit_lookup, "unit_name", "unit")
    if not fallback:
        return translated
    return translated.withColumn(
        "unit",
        F.coalesce("unit", concat_ws_strict("/", "currency_code", "unit_name_en")),
    )


def _unpivot_dictionary(dictionary: DataFrame) -> DataFrame:
    """Unpivot the four dictionary fields into rows of ``id``, ``field``, non-null ``term`` and ``value``."""
    stack_args = ", ".join(
        f"'{field}', {term}, {value}" for field, (_, term, value) in FIELDS.items()
    )
    entries = dictionary.withColumn("short_unit", short_unit("unit_th"))
    unpivoted = entries.selectExpr(
        "id", f"stack({len(FIELDS)}, {stack_args}) AS (field, term, value)"
    )
    return unpivoted.where("term IS NOT NULL")


def get_effective_entries(dictionary: DataFrame) -> DataFrame:
    """Return the ``id`` and ``value`` of the row used to translate each ``field`` and non-null ``term``."""
    return last_per_key(_unpivot_dictionary(dictionary), ["field", "term"], ["id"])


def find_conflicting_terms(dictionary: DataFrame) -> DataFrame:
    """Return terms with multiple translations, along with the effective one and the number of rows matching it."""
    value_counts = (
        _unpivot_dictionary(dictionary)
        .groupBy("field", "term", "value")
        .agg(F.count("*").alias("rows"), F.max("id").alias("id"))
    )
    return (
        value_counts.groupBy("field", "term")
        .agg(
            F.sum("rows").alias("mapping_rows"),
            F.count("*").alias("translations"),
            F.max("id").alias("winning_id"),
            F.max_by("value", "id").alias("winning_value"),
            F.max_by("rows", "id").alias("agreeing_rows"),
        )
        .where("translations > 1")
    )


def find_untranslated_terms(prices: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return terms in the prices that have no translation, with the reason and usage statistics."""
    columns = {field: column for field, (column, _, _) in FIELDS.items()}
    combinations = prices.groupBy("product_id", *columns.values()).agg(
        F.count("*").alias("rows"), F.max("date_time").alias("seen")
    )
    stack_args = ", ".join(f"'{field}', {column}" for field, column in columns.items())
    usage = (
        combinations.selectExpr(
            "product_id",
            "rows",
            "seen",
            f"stack({len(FIELDS)}, {stack_args}) AS (field, term)",
        )
        .where("term IS NOT NULL")
        .groupBy("field", "term")
        .agg(
            F.sum("rows").alias("price_rows"),
            F.count_distinct("product_id").alias("products"),
            F.max("seen").alias("last_seen"),
        )
    )
    return (
        usage.join(get_effective_entries(dictionary), ["field", "term"], "left")
        .where("value IS NULL")
        .selectExpr(
            "field",
            "term",
            "if(id IS NULL, 'no_row', 'null_value') AS reason",
            "price_rows",
            "products",
            "last_seen",
        )
    )


def suggest_entries(
    prices: DataFrame, dictionary: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Fuzzy match each product name missing from the dictionary to the closest translated entry within ``max_edits``."""
    names = prices.select("product_name").dropna().distinct()
    unmatched_names = materialize(
        names.join(
            dictionary.selectExpr("name_th AS product_name").distinct(),
            "product_name",
            "left_anti",
        )
    )
    translated = dictionary.selectExpr(
        "id AS mapping_id", "name_th", "name_en"
    ).dropna()
    entries = last_per_key(translated, ["name_th"], ["mapping_id"])

    candidates = find_fuzzy_matches(
        unmatched_names, entries.select("name_th"), max_edits
    ).toDF("product_name", "name_th", "distance")
    best_matches = first_per_key(
        skew_safe_join(candidates, entries, ["name_th"], "inner"),
        ["product_name"],
        ["distance", "mapping_id DESC"],
    )
    return unmatched_names.join(best_matches, "product_name", "left").select(
        "product_name", "mapping_id", "name_th", "name_en", "distance"
    )
