"""Reconciliation and referential integrity checks for the warehouse's price tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac.operators.dedupe import last_per_key
from almanac.operators.frames import replace_nan_with_null
from almanac.operators.lookup import skew_safe_join
from almanac.operators.merge import has_non_null_key
from almanac.prices.series import get_latest_daily_rows
from almanac.schemas import PRICES

FACT_KEY = ("price_date", "product_id")

# The dimension table referenced by each foreign key of the fact table.
DIMENSION_BY_FOREIGN_KEY = {"product_id": "dim_products", "unit_id": "dim_units"}


def reconcile(facts: DataFrame, gold_prices: DataFrame) -> DataFrame:
    """Return the product and date pairs where fact and gold prices differ, within the facts' date range."""
    valid_facts = facts.where(has_non_null_key(FACT_KEY))
    # Collect the bounds as literals so the filter can be pushed down to the scan of the much larger gold table.
    min_date, max_date = valid_facts.selectExpr(
        "string(min(price_date))", "string(max(price_date))"
    ).first()
    start = F.lit(min_date).cast("timestamp_ntz")
    end = F.date_add(F.lit(max_date), 1).cast("timestamp_ntz")
    gold_in_range = gold_prices.where(
        (F.col("date_time") >= start) & (F.col("date_time") < end)
    )

    def select_price_struct(df: DataFrame, name: str) -> DataFrame:
        return replace_nan_with_null(df).select(
            *FACT_KEY, F.struct(*PRICES).alias(name)
        )

    fact = select_price_struct(
        last_per_key(valid_facts, ["product_id", "price_date"], ["row_seq"]), "fact"
    )
    gold = select_price_struct(
        get_latest_daily_rows(gold_in_range).withColumnRenamed("date", "price_date"),
        "gold",
    )
    return (
        fact.join(gold, list(FACT_KEY), "full")
        .where("fact IS DISTINCT FROM gold")
        .selectExpr(
            *FACT_KEY,
            "CASE WHEN gold IS NULL THEN 'only_fact' WHEN fact IS NULL THEN 'only_gold' ELSE 'differs' END AS status",
            *(
                f"{name}.{stat}_price AS {name}_{stat}"
                for name in ("fact", "gold")
                for stat in ("min", "max", "avg")
            ),
        )
    )


def find_unresolved_keys(facts: DataFrame, dimensions: DataFrame) -> DataFrame:
    """Return the facts' product and unit keys missing from the latest snapshot, as ``retired`` or ``unknown``."""
    stack_args = ", ".join(
        f"'{dimension}', {column}"
        for column, dimension in DIMENSION_BY_FOREIGN_KEY.items()
    )
    referenced_keys = (
        facts.selectExpr(
            "price_date",
            f"stack({len(DIMENSION_BY_FOREIGN_KEY)}, {stack_args}) AS (dim_table, id)",
        )
        .where("id IS NOT NULL")
        .groupBy("dim_table", "id")
        .agg(
            F.count("*").alias("fact_rows"),
            F.min("price_date").alias("first_date"),
            F.max("price_date").alias("last_date"),
        )
    )
    snapshots = dimensions.where(
        F.col("dim_table").isin(*DIMENSION_BY_FOREIGN_KEY.values())
    )
    last_listed = snapshots.groupBy("dim_table", "id").agg(
        F.max("snapshot_date").alias("last_listed")
    )
    latest_dates = snapshots.groupBy("dim_table").agg(
        F.max("snapshot_date").alias("latest")
    )
    return (
        skew_safe_join(
            referenced_keys.join(last_listed, ["dim_table", "id"], "left"),
            latest_dates,
            ["dim_table"],
        )
        .where("last_listed IS NULL OR last_listed < latest")
        .selectExpr(
            "dim_table",
            "id",
            "if(last_listed IS NULL, 'unknown', 'retired') AS status",
            "fact_rows",
            "first_date",
            "last_date",
        )
    )
