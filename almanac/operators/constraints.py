"""Declarative table constraints that report which rows a database would reject, and under which rule."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almanac.operators.frames import union_by_name
from almanac.operators.lookup import skew_safe_join
from almanac.operators.merge import has_non_null_key


@dataclass(frozen=True)
class Constraint:
    """A named rule and the function that returns the rows violating it."""

    rule: str
    offenders: Callable[[DataFrame], DataFrame]


def check(rule: str, condition: Column) -> Constraint:
    """Build a constraint that fails where ``condition`` is false. As in SQL, a null condition passes."""
    return Constraint(rule, lambda rows: rows.where(~condition))


def not_null(*columns: str) -> Constraint:
    """Require all ``columns`` to be non-null. Each row is reported at most once."""
    return check("not_null", has_non_null_key(columns))


def max_length(column: str, max_chars: int) -> Constraint:
    """Require ``column`` to be at most ``max_chars`` code points long."""
    return check("length", F.length(column) <= max_chars)


def unique(*key: str) -> Constraint:
    """Require a unique ``key``. All duplicates are reported, including the first. Keys with a null never conflict."""

    def find_duplicates(rows: DataFrame) -> DataFrame:
        keyed = rows.where(has_non_null_key(key))
        return skew_safe_join(
            keyed, keyed.groupBy(*key).count().where("count > 1"), key, "left_semi"
        )

    return Constraint("unique", find_duplicates)


def foreign_key(
    column: str, parent_table: DataFrame, parent_column: str = "id"
) -> Constraint:
    """Require every non-null value of ``column`` to exist among the parent table's keys."""
    parent_keys = parent_table.select(F.col(parent_column).alias(column))
    return Constraint(
        "foreign_key",
        lambda rows: rows.where(has_non_null_key([column])).join(
            parent_keys, column, "left_anti"
        ),
    )


def find_violations(
    rows: DataFrame,
    constraints: Iterable[Constraint],
    id_columns: Sequence[Column | str],
) -> DataFrame:
    """Return one row per input row and violated constraint, with ``rule`` and the ``id_columns``."""
    return union_by_name(
        constraint.offenders(rows).select(
            F.lit(constraint.rule).alias("rule"), *id_columns
        )
        for constraint in constraints
    )
