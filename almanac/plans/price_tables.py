"""Jobs that load the dictionary and derive the translated product and price tables from gold prices.

Each job returns the number of rows submitted to its table.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame

from almanac.operators.frames import (
    conform_to_schema,
    filter_date_range,
    with_audit_columns,
)
from almanac.operators.merge import upsert
from almanac.prices.dictionary import (
    parse_dictionary_records,
    read_dictionary_records,
    build_translation_lookup,
)
from almanac.prices.products import (
    to_product_prices,
    number_distinct_quotes,
    build_product_descriptions,
)
from almanac.scratch import materialize, scratch_scope
from almanac.session import run_concurrently
from almanac.sources.store import Run
from almanac.sources.table import StoredTable
from almanac.tables import MAPPING_LIST, PRODUCT_AUDIT_COLUMNS, PRODUCT_PRICES, PRODUCTS


@scratch_scope()
def load_dictionary(run: Run, files: DataFrame | str) -> dict[str, int]:
    """Upsert valid mapping CSV records from landed files or a path, keeping the newest file's last record per key."""
    is_path = isinstance(files, str)
    order_by = ["file_id", "file_path", "record_no"]
    records = materialize(
        read_dictionary_records(run.spark, files)
        if is_path
        else parse_dictionary_records(files)
    )
    rejected = records.where("problem IS NOT NULL").select(
        *order_by, "problem", "record"
    )
    row_count, _ = run_concurrently(
        run.spark,
        lambda: run.table(MAPPING_LIST).upsert(
            records.where("problem IS NULL"), order_by
        ),
        lambda: run.set_aside("rejected_dictionary_records", rejected),
    )
    return run.complete(MAPPING_LIST.name, {MAPPING_LIST.name: row_count})


@scratch_scope()
def derive_products(
    run: Run,
    prices: DataFrame,
    dictionary: DataFrame,
    start: date | None,
    end: date | None,
    run_time: datetime,
) -> dict[str, int]:
    """Upsert each product priced in the date range, using the description whose first occurrence is latest."""
    descriptions = materialize(
        build_product_descriptions(
            filter_date_range(prices, "date_time", start, end), dictionary
        )
    )
    batch = conform_to_schema(
        with_audit_columns(descriptions, run_time, PRODUCT_AUDIT_COLUMNS),
        {**PRODUCTS.schema, "row_seq": "bigint"},
    )
    row_count, _ = run_concurrently(
        run.spark,
        lambda: run.table(PRODUCTS).upsert(batch.where("id IS NOT NULL"), ["row_seq"]),
        lambda: run.set_aside(
            "descriptions_without_product", descriptions.where("id IS NULL")
        ),
    )
    return run.complete(PRODUCTS.name, {PRODUCTS.name: row_count})


@scratch_scope()
def derive_product_prices(
    run: Run,
    prices: DataFrame,
    dictionary: DataFrame,
    start: date | None,
    end: date | None,
    run_time: datetime,
    *,
    unit_fallback: bool = True,
    stable_ids: bool = False,
) -> dict[str, int]:
    """Upsert the distinct quotes in the date range, keyed by product and timestamp in whole seconds.

    Ids continue from the highest stored id. A reloaded price is fully overwritten and so gets a new id,
    unless ``stable_ids`` is set.
    """
    preserved_columns = (
        (*PRODUCT_PRICES.key, "id", "created_datetime")
        if stable_ids
        else PRODUCT_PRICES.key
    )
    update_columns = [
        name for name in PRODUCT_PRICES.schema if name not in preserved_columns
    ]

    def upsert_prices(table: StoredTable) -> dict[str, int]:
        quotes, unit_lookup = run_concurrently(
            run.spark,
            lambda: number_distinct_quotes(
                filter_date_range(prices, "date_time", start, end),
                first_id=table.highest_id() + 1,
            ),
            # Even a large dictionary has few units. Materialize them so the size is known and the join avoids a shuffle.
            lambda: materialize(build_translation_lookup(dictionary, "unit")),
        )
        batch = with_audit_columns(
            to_product_prices(quotes, unit_lookup, unit_fallback),
            run_time,
            PRODUCT_AUDIT_COLUMNS,
        )
        # Find the affected date partitions from the untranslated quotes, so the unit join runs only once.
        row_count = table.rewrite(
            quotes,
            lambda existing: upsert(
                existing, batch, PRODUCT_PRICES.key, ["id"], update_columns
            ),
        )
        return {PRODUCT_PRICES.name: row_count}

    return run.load_once(PRODUCT_PRICES.name, PRODUCT_PRICES, upsert_prices)
