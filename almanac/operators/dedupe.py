"""Deduplication to one row per key, using an explicit ordering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac.operators.frames import ensure_min_parallelism
from almanac.operators.lookup import skew_safe_join
from almanac.schemas import quoted
from almanac.scratch import materialize


def first_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key by the SQL sort expressions in ``order``. Nulls in the key compare as equal.

    Spark plans a filter on ``row_number`` as a window group limit that also runs before the shuffle. Each
    map task therefore emits one row per key, so a hot key doesn't cause skew.
    """
    rank_expr = (
        f"row_number() OVER (PARTITION BY {quoted(*key)} ORDER BY {', '.join(order)})"
    )
    return (
        rows.selectExpr("*", f"{rank_expr} AS _rank").where("_rank = 1").drop("_rank")
    )


def last_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row per key by the ``order`` columns, treating nulls as earliest."""
    return first_per_key(rows, key, [f"{quoted(name)} DESC" for name in order])


def distinct_with_min_order(
    rows: DataFrame, columns: Sequence[str], order: str
) -> DataFrame:
    """Return the distinct combinations of ``columns``, each with its minimum ``order`` value."""
    return rows.groupBy(*columns).agg(F.min(order).alias(order))


def deduplicate_by_id(rows: DataFrame, id_column: str) -> DataFrame:
    """Return one row per id from a log of large rows, assuming rows with the same id are identical.

    Duplicates are detected from the ids alone, and only those rows are shuffled and sorted. Materializing the
    duplicate ids gives Spark their actual size, so it can broadcast them if they are small.
    """
    duplicate_ids = materialize(
        rows.groupBy(id_column).count().where("count > 1").select(id_column)
    )
    unique_rows = skew_safe_join(
        ensure_min_parallelism(rows, id_column), duplicate_ids, [id_column], "left_anti"
    )
    return unique_rows.unionByName(
        first_per_key(
            skew_safe_join(rows, duplicate_ids, [id_column], "left_semi"),
            [id_column],
            [id_column],
        )
    )
