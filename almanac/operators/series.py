"""Gaps-and-islands detection on series of integer time steps (ticks), such as hours.

Each series is partitioned into blocks of ticks, and only results at block boundaries are combined across a key.
However long a key's series is, a task processes either one block of it or at most two rows per block.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_BITS = 10


def find_consecutive_runs(
    rows: DataFrame,
    key: Sequence[str],
    tick_column: str,
    aggregations: Mapping[str, Callable[[str], Column]],
    block_bits: int = BLOCK_BITS,
) -> DataFrame:
    """Return one row per maximal run of consecutive ticks: ``key``, ``first_tick``, ``last_tick`` and ``aggregations``.

    Ticks must be unique per key. ``aggregations`` maps a column to an aggregate function that can be reapplied
    to its own partial results, such as ``F.sum`` or ``F.max``.
    """
    aggregates = [agg_func(name).alias(name) for name, agg_func in aggregations.items()]
    block_window = Window.partitionBy(*key, "_block").orderBy(tick_column)
    partial_runs = (
        rows.withColumn("_block", F.shiftright(tick_column, block_bits))
        .withColumn("_piece", F.col(tick_column) - F.row_number().over(block_window))
        .groupBy(*key, "_block", "_piece")
        .agg(
            F.min(tick_column).alias("first_tick"),
            F.max(tick_column).alias("last_tick"),
            *aggregates,
        )
    )

    first_tick = F.col("first_tick")
    last_tick = F.col("last_tick")
    is_block_interior = F.shiftright(first_tick - 1, block_bits) == F.shiftright(
        last_tick + 1, block_bits
    )
    merge_window = Window.partitionBy(*key, "_lane").orderBy(first_tick)
    continues_previous = F.lag(last_tick).over(merge_window).eqNullSafe(first_tick - 1)
    return (
        partial_runs.withColumn("_lane", F.when(is_block_interior, F.col("_block")))
        .withColumn("_opening", F.when(~continues_previous, first_tick))
        .withColumn("_run", F.max("_opening").over(merge_window))
        .groupBy(*key, "_lane", "_run")
        .agg(
            F.min(first_tick).alias("first_tick"),
            F.max(last_tick).alias("last_tick"),
            *aggregates,
        )
        .drop("_lane", "_run")
    )


def find_missing_runs(
    rows: DataFrame, key: Sequence[str], tick_column: str, block_bits: int = BLOCK_BITS
) -> DataFrame:
    """Return ``key``, ``first_tick`` and ``last_tick`` for each gap (maximal run of missing ticks) inside a key's series."""
    blocks = rows.groupBy(
        *key, F.shiftright(tick_column, block_bits).alias("_block")
    ).agg(F.sort_array(F.collect_set(tick_column)).alias("_ticks"))
    shifted_ticks = blocks.selectExpr(
        *key, "_ticks AS before", "slice(_ticks, 2, size(_ticks)) AS after"
    )
    within_block_pairs = shifted_ticks.select(
        *key, F.inline(F.arrays_zip("before", "after"))
    )
    block_bounds = blocks.selectExpr(
        *key, "_ticks[0] AS after", "element_at(_ticks, -1) AS _last"
    )
    cross_block_pairs = block_bounds.select(
        *key,
        F.lag("_last").over(Window.partitionBy(*key).orderBy("after")).alias("before"),
        "after",
    )
    return (
        within_block_pairs.unionByName(cross_block_pairs)
        .where("after - before > 1")
        .selectExpr(*key, "before + 1 AS first_tick", "after - 1 AS last_tick")
    )
