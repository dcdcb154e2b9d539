"""Copy arbitrary warehouse tables, with all their columns, into serving tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from almanac.operators.frames import filter_date_range
from almanac.plans.change_lists import sync_table
from almanac.plans.serving import Target, copy_to_database
from almanac.scratch import scratch_scope
from almanac.sources.inputs import TablesByName
from almanac.sources.jdbc import Database
from almanac.sources.store import Run
from almanac.sources.warehouse import (
    ADDED_BY_EXTRACT,
    EXTRACT_ORDER,
    LandedWarehouse,
    SourceTable,
    Warehouse,
)


def copy_tables(
    run: Run,
    source: Warehouse | TablesByName,
    dimensions: Sequence[SourceTable] = (),
    facts: Sequence[SourceTable] = (),
    finished: Sequence[SourceTable] = (),
    start: date | None = None,
    end: date | None = None,
    *,
    database: Database | None = None,
    list_changes: bool = False,
) -> dict[str, int]:
    """Copy the dimensions, then a date range of the fact and gold (``finished``) tables, using :func:`copy_table`.

    Filter conditions are validated before anything is written. A failed copy leaves its table unchanged and
    stops later copies; retrying with the same run and date range resumes from that table. Returns the number
    of rows submitted per table.
    """
    warehouse = source if isinstance(source, Warehouse) else LandedWarehouse(source)
    tables = (*dimensions, *facts, *finished)
    for table in (table for table in tables if table.where):
        warehouse.check(table, table in finished)
    run.setting("copied_range", f"{start} to {end}", None)

    @scratch_scope()
    def extract_and_copy(table: SourceTable) -> dict[str, int]:
        extract = warehouse.extract(table, start, end, table in finished)
        return copy_table(
            run,
            extract,
            table,
            start,
            end,
            database=database,
            list_changes=list_changes,
        )

    row_counts: dict[str, int] = {}
    for table in tables:
        row_counts |= run.once(table.copy_name, partial(extract_and_copy, table))
    return row_counts


def copy_table(
    run: Run,
    extract: DataFrame,
    table: SourceTable,
    start: date | None = None,
    end: date | None = None,
    *,
    database: Database | None = None,
    list_changes: bool = False,
) -> dict[str, int]:
    """Upsert an extract into its target table and return the number of rows submitted.

    If the table has a date column and both bounds are given, only that range is copied. The target is created
    with the extract's schema, and NaN is stored as null. A target in the store gains any new columns, retains
    data missing from the extract, and has only its changed date partitions or buckets rewritten. If ``database``
    is given, the target is a table in that database, and rows with a null in any key column are quarantined.
    """
    df = (
        filter_date_range(extract, table.date_column, start, end)
        if table.date_column
        else extract
    )
    order_by = table.order or (
        (EXTRACT_ORDER,) if EXTRACT_ORDER in extract.columns else table.key
    )
    spec = table.spec_for(extract)
    step = run.step(table.copy_name)
    if database:
        report = copy_to_database(step, df, Target(database, spec), order_by)
    else:
        added_columns = [
            column.name
            for column in extract.schema
            if column.metadata.get(ADDED_BY_EXTRACT)
        ]
        report = sync_table(step, spec, df, order_by, added_columns, list_changes)
    return {table.copy_name: report["rows_submitted"]}
