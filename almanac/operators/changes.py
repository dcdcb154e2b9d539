"""Change detection for a load: compare partition digests first, then find the changed rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac.operators.merge import has_non_null_key, repartition_to_buckets
from almanac.schemas import quoted

CHANGE_COLUMN = "_change"
INSERT = "insert"
UPDATE = "update"
APPEND = "append"


def compute_partition_digests(
    rows: DataFrame, partition_column: str, key: Sequence[str], values: Sequence[str]
) -> dict[str | None, tuple[int, int]]:
    """Return the row count and a 64-bit digest per ``partition_column`` value, ignoring rows with a null key column.

    Keys must be unique. The digest is independent of row order, and only the digests are shuffled.
    """
    # xxhash64 skips nulls, so add a null flag per column to tell which column is null.
    hash_inputs = ", ".join(
        f"{expr}, {expr} IS NULL" for expr in _comparable_exprs(rows, [*key, *values])
    )
    by_partition = rows.where(has_non_null_key(key)).groupBy(
        F.col(partition_column).cast("string")
    )
    digests = by_partition.agg(
        F.count("*"), F.expr(f"bit_xor(xxhash64({hash_inputs}))")
    )
    return {
        partition: (count, digest) for partition, count, digest in digests.collect()
    }


def changed_rows(
    stored: DataFrame,
    winners: DataFrame,
    key: Sequence[str],
    values: Sequence[str],
    buckets: int = 0,
) -> DataFrame:
    """Return the rows of ``winners`` that are new or differ in ``values``, with the change type in ``_change``.

    ``winners`` must have unique, non-null keys. Values are compared with exact, null-safe equality.
    ``stored`` is not shuffled if it is bucketed by key into ``buckets`` buckets.
    """
    values_struct = (
        f"struct({', '.join(['true', *_comparable_exprs(winners, values)])})"
    )
    stored_values = stored.selectExpr(*map(quoted, key), f"{values_struct} AS _before")
    changed = (
        repartition_to_buckets(winners, key, buckets)
        .join(stored_values, list(key), "left")
        .where(f"NOT _before <=> {values_struct}")
    )
    return changed.selectExpr(
        *map(quoted, winners.columns),
        f"if(_before IS NULL, '{INSERT}', '{UPDATE}') AS {CHANGE_COLUMN}",
    )


def _comparable_exprs(rows: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return SQL expressions for comparing and hashing ``columns``, with nested types serialized to JSON.

    Maps and variants don't support equality, and hashing skips nulls inside other nested values.
    """
    nested_columns = {
        name
        for name, dtype in rows.dtypes
        if dtype.startswith(("array", "map", "struct", "variant"))
    }
    return [
        f"to_json({quoted(name)})" if name in nested_columns else quoted(name)
        for name in columns
    ]
