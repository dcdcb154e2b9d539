"""Row numbering and ranking without sorting a whole table or group in a single task.

Rows are range-partitioned and sorted within partitions, which also spreads skewed groups across tasks.
A summary of each partition is enough to convert a local row index into a global row number.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from almanac.operators.frames import ROW_INDEX_BITS
from almanac.operators.lookup import skew_safe_join
from almanac.scratch import materialize


def _range_partition_and_sort(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Sort by ``order`` and add the partition id ``_slice`` and the local row index ``_row``.

    The result is materialized because every job resamples the range boundaries.
    """
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    sorted_rows = sorted_rows.withColumn("_mark", F.monotonically_increasing_id())
    indexed = sorted_rows.selectExpr(
        "*",
        f"int(shiftright(_mark, {ROW_INDEX_BITS})) AS _slice",
        f"_mark & {2**ROW_INDEX_BITS - 1} AS _row",
    )
    return materialize(indexed.drop("_mark"))


def with_row_numbers(
    rows: DataFrame, order: Sequence[str], column: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers from ``start`` as ``column``. ``order`` should have no ties."""
    partitioned = _range_partition_and_sort(rows, order)
    partition_sizes = dict(partitioned.groupBy("_slice").count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=start,
    )
    row_number = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[_slice] + _row"
    )
    return partitioned.withColumn(column, row_number).drop("_slice", "_row")


def get_top_rows(
    rows: DataFrame, order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows with a leading ``position`` column. Each task keeps only that many, avoiding a full sort."""
    return (
        rows.orderBy(*order)
        .limit(limit)
        .select(F.row_number().over(Window.orderBy(*order)).alias("position"), "*")
    )


def get_max_id(stored: DataFrame, column: str = "id") -> int:
    """Return the maximum stored id, or 0 for an empty table."""
    return stored.agg(F.max(column)).first()[0] or 0


def assign_incremental_ids(
    rows: DataFrame, order: Sequence[str], stored: DataFrame, column: str = "id"
) -> DataFrame:
    """Assign consecutive ids to ``rows``, starting after the maximum id in ``stored``."""
    return with_row_numbers(rows, order, column, start=get_max_id(stored, column) + 1)


def with_neighbours(
    rows: DataFrame, key: Sequence[str], order: str, value_columns: Sequence[str]
) -> DataFrame:
    """Compute ``row_number``, ``lag`` and ``lead`` per key, for groups of any size.

    Adds ``position`` (1-based) and the structs ``previous`` and ``following``, which hold the ``value_columns``
    of the adjacent rows and are null at the group boundaries.
    """
    partitioned = _range_partition_and_sort(rows, [*key, order])
    values = F.struct(*value_columns)

    # A key that spans partitions is the first key of some partition, so both broadcasts have at most two rows per partition.
    boundary_keys = partitioned.where("_row = 0").select(*key)
    segments = (
        skew_safe_join(partitioned, F.broadcast(boundary_keys), key, "left_semi")
        .groupBy("_slice", *key)
        .agg(
            F.count("*").alias("size"),
            F.min_by(values, "_row").alias("head"),
            F.max_by(values, "_row").alias("tail"),
        )
    )
    segment_window = Window.partitionBy(*key).orderBy("_slice")
    boundaries = segments.select(
        "_slice",
        *key,
        (F.sum("size").over(segment_window) - F.col("size")).alias("_rows_before"),
        F.lag("tail").over(segment_window).alias("_before"),
        F.lead("head").over(segment_window).alias("_after"),
    )

    local_window = Window.partitionBy("_slice", *key).orderBy("_row")
    return skew_safe_join(
        partitioned, F.broadcast(boundaries), ["_slice", *key]
    ).select(
        *rows.columns,
        (
            F.row_number().over(local_window) + F.coalesce("_rows_before", F.lit(0))
        ).alias("position"),
        F.coalesce(F.lag(values).over(local_window), "_before").alias("previous"),
        F.coalesce(F.lead(values).over(local_window), "_after").alias("following"),
    )


def exact_medians(
    rows: DataFrame, key: Sequence[str], value_column: str, tie_break_column: str
) -> DataFrame:
    """Return the ``count`` and exact ``median`` of the non-null values per key. Even counts average the middle two.

    Spark's built-in ``median`` holds all distinct values of a group in one task's memory.
    """
    values = rows.where(F.col(value_column).isNotNull()).select(
        *key, value_column, tie_break_column
    )
    ranked = with_row_numbers(
        values, [*key, value_column, tie_break_column], "_position"
    )
    group_stats = ranked.groupBy(*key).agg(
        (F.min("_position") + F.max("_position")).alias("_twice_middle"),
        F.count("*").alias("count"),
    )
    middle_rows = skew_safe_join(ranked, group_stats, key, "inner").where(
        "abs(2 * _position - _twice_middle) <= 1"
    )
    return middle_rows.groupBy(*key, "count").agg(F.avg(value_column).alias("median"))
