"""Incremental loads that publish a change log for downstream readers. Cost scales with the amount of changed data.

A load's change log is written before the table is modified and becomes valid once the load is marked complete. The
table records the load in the same commit as its rows, so a restart neither diffs against nor reapplies its own changes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac.operators.changes import CHANGE_COLUMN
from almanac.operators.frames import replace_nan_with_null
from almanac.plans.price_sync import key_counts, snapshot, snapshot_dates
from almanac.schemas import TableSpec
from almanac.session import run_concurrently
from almanac.sources.store import Run
from almanac.sources.warehouse import EXTRACT_ORDER
from almanac.tables import DIMENSION

STAGE, LISTING = "sync", "changes"


def sync_table(
    run: Run,
    spec: TableSpec,
    rows: DataFrame,
    order: Sequence[str],
    ignored_columns: Sequence[str],
    log_changes: bool,
) -> dict[str, int]:
    """Apply :meth:`almanac.sources.table.StoredTable.sync` once per run, treating NaN as null; return its report."""

    def persist_changes(changes: DataFrame) -> DataFrame:
        run.set_aside(LISTING, changes)
        return run.listing(LISTING)

    sync_args = (order, ignored_columns, persist_changes if log_changes else None)
    return run.load_once(
        STAGE, spec, lambda table: table.sync(replace_nan_with_null(rows), *sync_args)
    )


def sync_loads(
    run: Run, spec: TableSpec, loads: Iterable[DataFrame]
) -> list[dict[str, int]]:
    """Sync extracts into one table sequentially and return each load's submitted, changed and rewritten row counts.

    Each load keeps the row with the highest ``row_seq`` per key. Change detection ignores ``row_seq``.
    """
    order = (EXTRACT_ORDER,)
    return [
        sync_table(step, spec, rows, order, order, True)
        for step, rows in zip(_iter_load_steps(run, spec.name), loads)
    ]


def sync_snapshots(run: Run, extracts: DataFrame) -> dict[str, list[dict[str, int]]]:
    """Run :func:`sync_loads` on each dimension's snapshots in date order. Rows with a null id are quarantined."""
    dates_by_dimension = snapshot_dates(extracts)
    num_keys = key_counts(extracts)
    valid_rows = extracts.where("id IS NOT NULL")

    def sync_dimension(name: str) -> list[dict[str, int]]:
        loads = (
            snapshot(valid_rows, name, snapshot_date)
            for snapshot_date in dates_by_dimension[name]
        )
        return sync_loads(run, DIMENSION.named(name).sized_for(num_keys[name]), loads)

    quarantine_null_ids = partial(
        run.set_aside, "dimension_rows_without_id", extracts.where("id IS NULL")
    )
    *reports, _ = run_concurrently(
        run.spark,
        *(partial(sync_dimension, name) for name in dates_by_dimension),
        quarantine_null_ids,
    )
    return dict(zip(dates_by_dimension, reports))


def read_change_lists(run: Run, table_name: str) -> Iterator[DataFrame]:
    """Yield the change log of each load that :func:`sync_loads` completed for a table.

    Each has ``table_name``, ``load_no``, the row's columns and ``change``.
    """
    for load_no, step in enumerate(_iter_load_steps(run, table_name), start=1):
        if step.report(STAGE) is None:
            return
        changes = step.listing(LISTING).withColumnRenamed(CHANGE_COLUMN, "change")
        yield changes.select(
            F.lit(table_name).alias("table_name"), F.lit(load_no).alias("load_no"), "*"
        )


def _iter_load_steps(run: Run, table_name: str) -> Iterator[Run]:
    return (run.step(table_name).step(f"load-{load_no}") for load_no in count(1))
