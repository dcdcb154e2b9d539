"""Small reshaping steps that every job needs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date, datetime
from functools import cached_property, reduce
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from almanac.functions.numbers import nan_to_null
from almanac.functions.times import local_literal
from almanac.schemas import AUDIT_TIMES, Schema, quoted
from almanac.session import SHUFFLE_PARTITIONS

# monotonically_increasing_id holds the partition in its upper bits and the row in its lower 33.
ROW_INDEX_BITS = 33


class RowMetrics:
    """Counts ``rows``, and finds the highest value of a column, while an action consumes them.

    Ask for the figures only after that action, and before its input changes. They cost no job of their own unless a
    partition was computed twice, as after the loss of an executor. Spark then adds its rows twice, which shows in
    its first row turning up again, and they are counted anew.
    """

    def __init__(self, rows: DataFrame, column: str | None = None):
        self._observation = Observation()
        self._plain = rows
        opening = f"if(_place & {2**ROW_INDEX_BITS - 1} = 0, _place, NULL)"
        figures = [
            "count(*) AS count",
            f"count({opening}) > size(collect_set({opening})) AS repeated",
        ]
        figures += [f"max({quoted(column)}) AS highest"] if column else []
        placed = rows.selectExpr("*", "monotonically_increasing_id() AS _place")
        self.rows = placed.observe(self._observation, *map(F.expr, figures)).drop(
            "_place"
        )

    @cached_property
    def count(self) -> int:
        return (
            self._plain.count()
            if self._figures.get("repeated")
            else self._figures.get("count", 0)
        )

    @property
    def highest(self) -> Any:
        return self._figures.get("highest")

    @cached_property
    def _figures(self) -> dict[str, Any]:
        """Spark drops a branch that it finds empty, and then reports a row without columns, which Python can't read."""
        return self._observation.get if self._observation._jo.getRow().length() else {}


def conform_to_schema(
    rows: DataFrame, schema: Schema, sources: Mapping[str, str] | None = None
) -> DataFrame:
    """Give ``rows`` exactly the columns of ``schema``: extras are dropped and missing ones are null.

    ``sources`` names the input column behind a target column. All renames happen at once, so one may
    take the name that another gives up.
    """
    present = set(rows.columns)

    def source_of(name: str) -> str:
        source = (sources or {}).get(name, name)
        return quoted(source) if source in present else "NULL"

    return rows.selectExpr(
        *(
            f"CAST({source_of(name)} AS {kind}) AS {quoted(name)}"
            for name, kind in schema.items()
        )
    )


def no_rows(spark: SparkSession, schema: Schema) -> DataFrame:
    """An empty frame that the optimizer knows to be empty."""
    columns = ", ".join(
        f"CAST(NULL AS {kind}) AS {quoted(name)}" for name, kind in schema.items()
    )
    return spark.sql(f"SELECT {columns} WHERE false")


def normalize_headers(rows: DataFrame) -> DataFrame:
    """Spreadsheet headers as column names: trimmed, in lower case, with underscores for spaces."""
    return rows.toDF(*(name.strip().lower().replace(" ", "_") for name in rows.columns))


def with_audit_columns(
    rows: DataFrame, run_time: datetime, columns: Iterable[str] = AUDIT_TIMES
) -> DataFrame:
    """Set the audit columns to the run's time, in whole seconds."""
    return rows.withColumns(
        dict.fromkeys(columns, local_literal(run_time.replace(microsecond=0)))
    )


def with_defaults(rows: DataFrame, defaults: Mapping[str, Column]) -> DataFrame:
    """Fill the columns that ``rows`` omits. A null in a column that is there stays null."""
    return rows.withColumns(
        {name: value for name, value in defaults.items() if name not in rows.columns}
    )


def replace_nan_with_null(rows: DataFrame) -> DataFrame:
    """Turn NaN into null in every floating-point column."""
    floating = {name: kind for name, kind in rows.dtypes if kind in ("double", "float")}
    return rows.withColumns(
        {name: nan_to_null(quoted(name)).cast(kind) for name, kind in floating.items()}
    )


def filter_date_range(
    rows: DataFrame, column: str, start: date | None, end: date | None
) -> DataFrame:
    """Rows from ``start`` to ``end`` inclusive, or all rows unless both bounds are given.

    On a time column the bounds are midnights, so later times on the last day are out. The bounds take
    the column's own type, which lets the filter reach the scan.
    """
    if start is None or end is None:
        return rows
    kind = dict(rows.dtypes)[column]
    return rows.where(
        f"{quoted(column)} BETWEEN {kind} '{start.isoformat()}' AND {kind} '{end.isoformat()}'"
    )


def union_by_name(batches: Iterable[DataFrame]) -> DataFrame:
    """All rows of all batches, with columns matched by name and null where a batch lacks one."""
    return reduce(
        lambda stacked, batch: stacked.unionByName(batch, allowMissingColumns=True),
        batches,
    )


def repartition_across_cores(rows: DataFrame, *columns: Column | str) -> DataFrame:
    """Hash ``rows`` over at least every core, ahead of work that costs far more than their size suggests.

    Adaptive execution sizes tasks by bytes and would otherwise give such work to a few of them.
    """
    spark = rows.sparkSession
    tasks = max(
        spark.sparkContext.defaultParallelism, int(spark.conf.get(SHUFFLE_PARTITIONS))
    )
    return rows.repartition(tasks, *columns)


def ensure_min_parallelism(scan: DataFrame, column: str) -> DataFrame:
    """A scan as it is, unless its files make fewer tasks than there are cores; then hashed over all of them."""
    cores = scan.sparkSession.sparkContext.defaultParallelism
    return (
        scan
        if scan.rdd.getNumPartitions() >= cores
        else scan.repartition(cores, column)
    )
