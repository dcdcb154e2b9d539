"""Upserts and other merges, equivalent to applying a batch row by row under a unique key constraint.

As in SQL, a key containing a null never conflicts, so such rows are always inserted. A null in any
other column is a regular value and overwrites the stored one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almanac.operators.dedupe import first_per_key, last_per_key
from almanac.operators.frames import conform_to_schema, union_by_name
from almanac.operators.lookup import skew_safe_join
from almanac.schemas import quoted


def has_non_null_key(key: Sequence[str]) -> Column:
    """Return a condition that is true where all key columns are non-null."""
    return F.expr(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in key))


def repartition_to_buckets(
    rows: DataFrame, key: Sequence[str], buckets: int
) -> DataFrame:
    """Repartition ``rows`` to match a bucketed table, so a join doesn't shuffle the table. No-op if ``buckets`` is 0."""
    return rows.repartition(buckets, *map(quoted, key)) if buckets else rows


def upsert(
    stored: DataFrame,
    batch: DataFrame,
    key: Sequence[str],
    order: Sequence[str] = (),
    update_columns: Sequence[str] | None = None,
    on_update: Mapping[str, Column] | None = None,
    buckets: int = 0,
) -> DataFrame:
    """Return ``stored`` with new keys inserted and existing keys updated, applying ``batch`` in ascending ``order``.

    A conflict overwrites ``update_columns`` (by default, every stored non-key column in the batch)
    and sets the constants in ``on_update`` whether or not a value changed. Omit ``order`` only if the batch's
    keys are unique. If ``stored`` is bucketed by key into ``buckets`` buckets, it is merged without being shuffled.
    """
    insert_cols = [
        name for name in stored.columns if name in batch.columns and name not in key
    ]
    update_cols = insert_cols if update_columns is None else list(update_columns)
    if invalid_cols := set(update_cols) - set(insert_cols):
        raise ValueError(
            f"Can't update columns that are keys or that table or batch lacks: {sorted(invalid_cols)}"
        )

    keyed = batch.where(has_non_null_key(key))
    if buckets or on_update or {*key, *update_cols} != set(stored.columns):
        stored_types = dict(stored.dtypes)
        keyed = conform_to_schema(
            keyed,
            {
                name: stored_types[name] if name in key else dtype
                for name, dtype in keyed.dtypes
            },
        )
        changes = repartition_to_buckets(
            _first_and_last_per_key(keyed, key, order, insert_cols, update_cols),
            key,
            buckets,
        )
        merged_dfs = [
            _upsert_columns(
                stored, changes, key, insert_cols, update_cols, on_update or {}
            )
        ]
    else:
        unchanged = skew_safe_join(
            stored, keyed.selectExpr(*map(quoted, key)).distinct(), key, "left_anti"
        )
        merged_dfs = [unchanged, last_per_key(keyed, key, order) if order else keyed]
    return union_by_name([*merged_dfs, batch.where(~has_non_null_key(key))]).selectExpr(
        *map(quoted, stored.columns)
    )


def _first_and_last_per_key(
    batch: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    insert_cols: Sequence[str],
    update_cols: Sequence[str],
) -> DataFrame:
    sort_key = f"struct({quoted(*order or key)})"
    return batch.groupBy(*map(quoted, key)).agg(
        F.expr(f"min_by(struct({quoted(*key, *insert_cols)}), {sort_key}) AS _first"),
        F.expr(f"max_by(struct({quoted(*key, *update_cols)}), {sort_key}) AS _last"),
        F.expr("count(*) AS _rows"),
    )


def _upsert_columns(
    stored: DataFrame,
    changes: DataFrame,
    key: Sequence[str],
    insert_cols: Sequence[str],
    update_cols: Sequence[str],
    on_update: Mapping[str, Column],
) -> DataFrame:
    """Merge column by column. A new key is inserted from its first row; every other batch row is a conflict."""
    has_conflict = "_rows > if(_stored, 0, 1)"

    def build_merge_expr(name: str) -> str:
        column = quoted(name)
        base_value = f"if(_stored, {column}, {f'_first.{column}' if name in insert_cols else 'NULL'})"
        return (
            f"if({has_conflict}, _last.{column}, {base_value}) AS {column}"
            if name in update_cols
            else f"{base_value} AS {column}"
        )

    joined = stored.selectExpr("*", "true AS _stored").join(changes, list(key), "full")
    value_exprs = (build_merge_expr(name) for name in stored.columns if name not in key)
    rows = joined.selectExpr(*map(quoted, key), *value_exprs, f"{has_conflict} AS _hit")
    return rows.withColumns(
        {
            name: F.when(rows["_hit"], value).otherwise(rows[name])
            for name, value in on_update.items()
        }
    )


def get_rows_to_insert(
    stored: DataFrame, batch: DataFrame, key: Sequence[str], order: Sequence[str] = ()
) -> DataFrame:
    """Return the rows ``ON CONFLICT DO NOTHING`` would insert: the first per new key, plus all with a null key column."""
    keyed = batch.where(has_non_null_key(key))
    deduplicated = first_per_key(keyed, key, order) if order else keyed
    return deduplicated.join(stored.select(*key), list(key), "left_anti").unionByName(
        batch.where(~has_non_null_key(key))
    )


def get_preferred_rows(
    stored: DataFrame, batch: DataFrame, key: Sequence[str], preference: Sequence[str]
) -> DataFrame:
    """Return the batch's first row per key by ``preference``, if it ranks ahead of all stored rows with that key.

    Stored rows are ranked the same way and win ties, so loads are idempotent and independent of batch order.
    Only the key and ``preference`` columns are read from ``stored``.
    """
    sort_columns = [sort_expr.split()[0] for sort_expr in preference]
    matching_stored = stored.select(*key, *sort_columns).join(
        batch.select(*key).distinct(), list(key), "left_semi"
    )
    candidates = union_by_name(
        [batch.selectExpr("*", "true AS _is_new"), matching_stored]
    )
    return (
        first_per_key(candidates, key, [*preference, "_is_new NULLS FIRST"])
        .where("_is_new")
        .drop("_is_new")
    )
