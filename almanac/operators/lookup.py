"""Lookup joins. A left join against unique keys never duplicates or drops rows.

No broadcast is forced. Spark broadcasts a side that is under its size threshold, and
otherwise shuffles both sides and splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac.schemas import quoted


def skew_safe_join(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join possibly skewed ``rows`` to a ``lookup`` with one or a few rows per key, using null-safe equality.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle and no later
    step relies on the join's partitioning. A plain join next to an aggregate or window on the same columns
    breaks those conditions. A null-safe join shuffles on its own derived keys, so it always meets them.
    """
    key_aliases = {name: f"_key_{name}" for name in key}
    aliased_lookup = lookup.toDF(
        *(key_aliases.get(name, name) for name in lookup.columns)
    )
    join_condition = F.expr(
        " AND ".join(
            f"{quoted(name)} <=> {quoted(alias)}" for name, alias in key_aliases.items()
        )
    )
    return rows.join(aliased_lookup, join_condition, how).drop(*key_aliases.values())
