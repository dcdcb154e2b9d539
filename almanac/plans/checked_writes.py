"""Validate rows against table constraints before writing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac.functions.times import hour_number
from almanac.operators.constraints import (
    Constraint,
    foreign_key,
    max_length,
    not_null,
    unique,
    find_violations,
)
from almanac.operators.frames import union_by_name
from almanac.operators.lookup import skew_safe_join
from almanac.operators.merge import has_non_null_key
from almanac.schemas import LOCATION_NAME_MAX_LENGTH, POSITION, WIND_LABEL_MAX_LENGTH
from almanac.scratch import materialize
from almanac.sources.inputs import TablesByName
from almanac.sources.store import Run
from almanac.sources.table import StoredTable
from almanac.tables import DAILY_PRODUCT_PRICES, PRICE_FACTS


def find_input_violations(inputs: TablesByName) -> DataFrame:
    """Return one row per constraint violation: ``table_name``, ``rule``, ``row_id`` and, for forecasts, ``row_time``."""

    def validate_table(
        name: str,
        *constraints: Constraint,
        rows: DataFrame | None = None,
        time_expr: str = "NULL",
    ) -> DataFrame:
        rows = inputs[name] if rows is None else rows
        id_columns = [
            F.col(rows.columns[0]).alias("row_id"),
            F.expr(f"CAST({time_expr} AS timestamp_ntz) AS row_time"),
        ]
        return find_violations(rows, constraints, id_columns).select(
            F.lit(name).alias("table_name"), "*"
        )

    return union_by_name(
        [
            validate_table(
                "coordinates",
                not_null(*POSITION),
                max_length("location_name", LOCATION_NAME_MAX_LENGTH),
            ),
            validate_table(
                "weather_forecast",
                foreign_key("coordinate_id", inputs["coordinates"]),
                max_length("wdfn", WIND_LABEL_MAX_LENGTH),
                unique("coordinate_id", "hour"),
                rows=inputs["weather_forecast"].withColumn(
                    "hour", hour_number("forecast_datetime")
                ),
                time_expr="forecast_datetime",
            ),
            validate_table("daily_product_prices", unique(*DAILY_PRODUCT_PRICES.key)),
            validate_table("fact_daily_prices", unique(*PRICE_FACTS.key)),
            validate_table(
                "price_dimensions",
                not_null("id"),
                unique("dim_table", "snapshot_date", "id"),
            ),
        ]
    )


def append_batches(run: Run, table: StoredTable, rows: DataFrame) -> DataFrame:
    """Append each ``batch`` of ``rows`` in full, or reject it entirely if it would violate the table's unique key.

    A batch is rejected if any of its keys is already stored or is submitted more than once; those keys are saved
    as a side output of the run. Returns ``batch``, ``batch_rows`` and ``repeated_keys`` (0 for an appended batch).
    """
    key = list(table.spec.key)
    batch_key_counts = rows.where(has_non_null_key(key)).groupBy(*key, "batch").count()
    existing_keys = (
        table.read_around(rows)
        .where(has_non_null_key(key))
        .select(*key, F.lit(1).alias("count"))
    )
    key_counts = (
        batch_key_counts.drop("batch")
        .unionByName(existing_keys)
        .groupBy(*key)
        .agg(F.sum("count").alias("times"))
    )
    run.set_aside(
        "repeated_keys",
        skew_safe_join(
            batch_key_counts.drop("count"), key_counts.where("times > 1"), key, "inner"
        ),
    )

    rejected_batches = materialize(
        run.listing("repeated_keys")
        .groupBy("batch")
        .agg(F.count("*").alias("repeated_keys"))
    )
    table.append(skew_safe_join(rows, rejected_batches, ["batch"], "left_anti"))
    batch_sizes = rows.groupBy("batch").agg(F.count("*").alias("batch_rows"))
    return skew_safe_join(batch_sizes, rejected_batches, ["batch"]).fillna(
        0, ["repeated_keys"]
    )
