"""Assign province, district and subdistrict ids to a flat place list."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac.operators.dedupe import distinct_with_min_order
from almanac.operators.frames import (
    conform_to_schema,
    normalize_headers,
    replace_nan_with_null,
)
from almanac.operators.lookup import skew_safe_join
from almanac.operators.numbering import with_row_numbers
from almanac.schemas import INPUT_SCHEMAS
from almanac.session import run_concurrently

# Natural keys for provinces and districts. Comparisons are exact and null-safe.
PROVINCE_KEY = ("province", "province_thai")
DISTRICT_KEY = ("district", "postal_code", "district_thai")

# Conflict kind -> (name, postal code, value). Each name and postal code should map to exactly one value.
CONFLICT_KINDS = {
    "province_spelling": ("province", "string(NULL)", "province_thai"),
    "province_translation": ("province_thai", "string(NULL)", "province"),
    "district_spelling": ("district", "postal_code", "district_thai"),
    "district_parent": ("district", "postal_code", "province"),
}


def normalize_place_columns(raw_places: DataFrame) -> DataFrame:
    """The place list under its standard column names; a header such as ``Province (Thai)`` is understood."""
    renamed = normalize_headers(raw_places)
    renamed = renamed.toDF(
        *(name.replace("(", "").replace(")", "") for name in renamed.columns)
    )
    if missing_cols := set(INPUT_SCHEMAS["places"]) - set(renamed.columns):
        raise ValueError(f"The place list lacks the columns {sorted(missing_cols)}")
    return replace_nan_with_null(conform_to_schema(renamed, INPUT_SCHEMAS["places"]))


class Hierarchy:
    """Surrogate keys for a place list, assigned in first-seen order. Each level is computed lazily and cached."""

    def __init__(self, raw_places: DataFrame):
        self.places = normalize_place_columns(raw_places)

    @cached_property
    def provinces(self) -> DataFrame:
        """The names, ``province_id`` and first ``row_no`` of each province."""
        return _with_ids(
            distinct_with_min_order(self.places, PROVINCE_KEY, "row_no"),
            "PROV",
            "province_id",
        )

    @cached_property
    def districts(self) -> DataFrame:
        """The names, postal code, ``district_id`` and first ``row_no`` of each district."""
        return _with_ids(
            distinct_with_min_order(self.places, DISTRICT_KEY, "row_no"),
            "DIST",
            "district_id",
        )

    @cached_property
    def rows(self) -> DataFrame:
        """All place rows, including duplicates, with their province, district and subdistrict ids."""
        subdistricts, provinces, districts = run_concurrently(
            self.places.sparkSession,
            lambda: _with_ids(self.places, "SUBDIST", "subdistrict_id"),
            lambda: self.provinces,
            lambda: self.districts,
        )
        with_parents = skew_safe_join(
            skew_safe_join(subdistricts, provinces.drop("row_no"), PROVINCE_KEY),
            districts.drop("row_no"),
            DISTRICT_KEY,
        )
        return with_parents.select(
            *self.places.columns, "province_id", "district_id", "subdistrict_id"
        )


def _with_ids(rows: DataFrame, prefix: str, id_col: str) -> DataFrame:
    return with_row_numbers(rows, ["row_no"], id_col).withColumn(
        id_col, F.concat(F.lit(prefix), F.col(id_col).cast("string"))
    )


def find_name_conflicts(
    places: DataFrame, kinds: Sequence[str] = tuple(CONFLICT_KINDS)
) -> DataFrame:
    """Find names that map to more than one spelling or parent, and report the most frequent value for each."""
    agg_exprs = (
        F.sum("place_rows").alias("place_rows"),
        F.min("first_row_no").alias("first_row_no"),
    )
    with_counts = places.selectExpr("*", "1L AS place_rows", "row_no AS first_row_no")
    key_counts = with_counts.groupBy(*PROVINCE_KEY, *DISTRICT_KEY).agg(*agg_exprs)
    stack_args = ", ".join(
        f"'{kind}', {', '.join(CONFLICT_KINDS[kind])}" for kind in kinds
    )
    return (
        key_counts.selectExpr(
            "place_rows",
            "first_row_no",
            f"stack({len(kinds)}, {stack_args}) AS (kind, name, postal_code, value)",
        )
        .groupBy("kind", "name", "postal_code", "value")
        .agg(*agg_exprs)
        .groupBy("kind", "name", "postal_code")
        .agg(
            F.count("*").alias("variants"),
            F.expr("min_by(value, struct(-place_rows, first_row_no)) AS usual_value"),
            *agg_exprs,
        )
        .where("variants > 1")
        .select(
            "kind",
            "first_row_no",
            "name",
            "postal_code",
            "variants",
            "place_rows",
            "usual_value",
        )
    )
