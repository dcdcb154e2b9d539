"""End-to-end price pipeline, from warehouse extracts to translated product and price tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame

from almanac.operators.frames import conform_to_schema, no_rows
from almanac.plans.price_sync import DIMENSION_TABLES, copy_dimensions, table_names
from almanac.plans.price_tables import (
    derive_product_prices,
    derive_products,
    load_dictionary,
)
from almanac.plans.warehouse_copy import copy_tables
from almanac.scratch import scratch_scope
from almanac.session import run_concurrently
from almanac.sources.inputs import TablesByName
from almanac.sources.store import Run, Store
from almanac.sources.warehouse import SourceTable, Warehouse
from almanac.tables import (
    MAPPING_LIST,
    DAILY_PRODUCT_PRICES,
    PRICE_FACTS,
    PRODUCT_PRICES,
    PRODUCTS,
)


@dataclass(frozen=True)
class Copies:
    """Configures which warehouse tables a refresh copies."""

    dimensions: Sequence[SourceTable] = tuple(
        map(SourceTable, table_names(DIMENSION_TABLES))
    )
    facts: Sequence[SourceTable] = (SourceTable.parse(PRICE_FACTS.name, dated=True),)
    finished: Sequence[SourceTable] = (
        SourceTable.parse(DAILY_PRODUCT_PRICES.name, dated=True),
    )
    skip_dimensions: bool = False
    skip_facts: bool = False
    skip_finished: bool = False

    def wanted(self) -> tuple[list[SourceTable], ...]:
        """Return the dimension, fact and gold (``finished``) tables to copy, with skipped groups left empty."""
        skip_flags = (self.skip_dimensions, self.skip_facts, self.skip_finished)
        table_groups = (self.dimensions, self.facts, self.finished)
        return tuple(
            [] if skip else list(tables)
            for skip, tables in zip(skip_flags, table_groups)
        )


@scratch_scope()
def refresh_prices(
    run: Run,
    inputs: TablesByName,
    start: date | None = None,
    end: date | None = None,
    run_time: datetime | None = None,
    copies: Copies = Copies(),
    warehouse: Warehouse | None = None,
) -> dict[str, int]:
    """Copy dimensions, facts and gold prices, load the dictionary, then derive products and their prices.

    Tables are read from ``warehouse`` if given, otherwise from their extracts in ``inputs``. ``start`` and
    ``end`` each default to the day before the run. Returns the number of rows submitted per table.

    A failed stage leaves its table unchanged and stops later stages. Retrying the same run at any later time
    reuses the original run time, date range and tables, and gives the same result as an uninterrupted run.
    """
    run_time = run.start_time(run_time)
    yesterday = run_time.date() - timedelta(days=1)
    start, end = (
        date.fromisoformat(run.setting(*bound, yesterday))
        for bound in (("start", start), ("end", end))
    )
    run.setting("tables", copies.wanted(), None)
    dimensions, facts, gold_tables = copies.wanted()

    row_counts: dict[str, int] = {}
    if dimensions and not warehouse:
        names, dimensions = [table.name for table in dimensions], []
        row_counts |= run.once(
            "dimensions",
            lambda: copy_dimensions(run, inputs["price_dimensions"], names),
        )
    row_counts |= copy_tables(
        run, warehouse or inputs, dimensions, facts, gold_tables, start, end
    )
    row_counts |= run.once(
        MAPPING_LIST.name, lambda: load_dictionary(run, inputs["source_files"])
    )

    job_args = (
        run,
        _read_copied_prices(run.store, start, end),
        run.table(MAPPING_LIST).read(),
        start,
        end,
        run_time,
    )
    product_counts, price_counts = run_concurrently(
        run.spark,
        lambda: run.once(PRODUCTS.name, partial(derive_products, *job_args)),
        lambda: derive_product_prices(*job_args),
    )
    return row_counts | product_counts | price_counts


def _read_copied_prices(store: Store, start: date, end: date) -> DataFrame:
    """Read the copied prices, converting the warehouse's schema to the declared one that derived tables expect."""
    table = store.table(replace(DAILY_PRODUCT_PRICES, schema={}))
    df = (
        table.read(start, end)
        if table.is_loaded()
        else no_rows(store.spark, DAILY_PRODUCT_PRICES.schema)
    )
    return conform_to_schema(df, DAILY_PRODUCT_PRICES.schema)


def join_prices_to_products(store: Store) -> DataFrame:
    """Return stored prices with a non-null product id, joined to the product's Thai name and English attributes."""
    prices = store.table(PRODUCT_PRICES).read()
    products = store.table(PRODUCTS).read()
    product_names = products.selectExpr(
        "id AS product_id", "name_th", "name_en", "group_name_en", "category_name_en"
    )
    return (
        prices.where("product_id IS NOT NULL")
        .selectExpr(
            "product_id", "date", "id AS price_id", "price_min", "price_max", "unit"
        )
        .join(product_names, "product_id", "left")
    )
