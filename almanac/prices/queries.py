"""Entry points for the price jobs and reports, each runnable on a directory of input tables.

They use the fixed dates of one sample season, write only to a scratch store and return their result. To
use other settings or persist the tables, call the underlying functions directly.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.operators.dedupe import first_per_key
from almanac.operators.frames import conform_to_schema, no_rows, union_by_name
from almanac.operators.merge import has_non_null_key
from almanac.plans import change_lists, price_tables
from almanac.plans.checked_writes import append_batches
from almanac.plans.price_refresh import join_prices_to_products, refresh_prices
from almanac.plans.warehouse_copy import copy_table, copy_tables
from almanac.prices import audits, dictionary, models, products, series, sketches
from almanac.session import run_concurrently
from almanac.sources.inputs import Inputs
from almanac.sources.store import Store
from almanac.sources.warehouse import SourceTable
from almanac.tables import (
    MAPPING_LIST,
    DIMENSION,
    DIMENSION_SNAPSHOT,
    DAILY_PRODUCT_PRICES,
    PRICE_FACTS,
    PRODUCT_PRICES,
    PRODUCT_SKETCHES,
    PRODUCTS,
)

SEASON_START = date(2023, 10, 1)
FACTS_START = date(2023, 12, 1)
AS_OF = date(2024, 1, 30)
RUN_TIME = datetime(2024, 1, 31, 7, 30)

PRICE_EXTRACTS = {
    "trade": "price_type_en <> 'RETAIL' AND date_time >= DATE '2023-12-01'",
    "suspect": "min_price <= 0 OR product_id IS NULL OR product_name LIKE '% '",
    "listed": "product_id IN (SELECT id FROM price_dimensions WHERE dim_table = 'dim_products')",
}

CHANGE_LIST_SCHEMA = {
    "table_name": "string",
    "load_no": "int",
    "row_seq": "bigint",
    "change": "string",
    **DIMENSION.schema,
    **PRICE_FACTS.schema,
}


def _read_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir)["daily_product_prices"]


def _read_prices_and_dictionary(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return _read_prices(spark, data_dir), Inputs(spark, data_dir)["mapping_list"]


def _read_closing_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.get_closing_prices(_read_prices(spark, data_dir))


# Loads


def market_price_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full price load and return every product price joined to its translated product."""
    inputs = Inputs(spark, data_dir)
    store = Store.scratch(spark)
    store.table(MAPPING_LIST).replace(inputs["mapping_list"])
    refresh_prices(store.run("price_refresh"), inputs, SEASON_START, AS_OF, RUN_TIME)
    return join_prices_to_products(store)


def sync_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the price facts in two runs with overlapping date ranges and return the serving table."""
    facts = Inputs(spark, data_dir)["fact_daily_prices"]
    store = Store.scratch(spark)
    table = SourceTable.parse(PRICE_FACTS.name, dated=True)
    copy_table(store.run("facts"), facts, table, FACTS_START, date(2024, 1, 20))
    copy_table(store.run("facts"), facts, table, date(2024, 1, 15), AS_OF)
    return store.table(PRICE_FACTS).read().drop("row_seq")


def sync_gold_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the season's gold prices into the serving table and return it."""
    run = Store.scratch(spark).run("finished_prices")
    copy_table(
        run,
        _read_prices(spark, data_dir),
        SourceTable.parse(DAILY_PRODUCT_PRICES.name, dated=True),
        SEASON_START,
        AS_OF,
    )
    return run.table(DAILY_PRODUCT_PRICES).read().drop("row_seq")


def copy_warehouse_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy two dimension and two fact tables, each with its own schema, and return the union of the serving copies."""
    dimensions = [
        SourceTable("customer", ("c_custkey",)),
        SourceTable("part", ("p_partkey",)),
    ]
    facts = [
        SourceTable(
            "orders",
            ("o_orderdate", "o_custkey"),
            "o_orderdate",
            ("o_orderkey",),
            period="month",
        ),
        SourceTable(PRICE_FACTS.name, PRICE_FACTS.key, "price_date", ("row_seq",)),
    ]
    store = Store.scratch(spark)
    copied = copy_tables(
        store.run("copy"),
        Inputs(spark, data_dir),
        dimensions,
        facts,
        (),
        date(1995, 1, 1),
        AS_OF,
    )
    tables = store.tables()
    return union_by_name(
        tables[name].read().select(F.lit(name).alias("table_name"), "*")
        for name in copied
    )


def extract_by_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the gold prices into three serving tables, one per SQL condition, and return their union."""
    prices = SourceTable(
        DAILY_PRODUCT_PRICES.name,
        DAILY_PRODUCT_PRICES.key,
        "date_time",
        ("row_seq",),
        period="month",
    )
    extracts = [
        replace(prices, condition=condition, target=name)
        for name, condition in PRICE_EXTRACTS.items()
    ]
    store = Store.scratch(spark)
    copy_tables(store.run("extract"), Inputs(spark, data_dir), finished=extracts)
    return union_by_name(
        table.read().select(F.lit(name).alias("extract_name"), "*")
        for name, table in store.tables().items()
    )


def sync_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes made by each dimension snapshot and by three fact loads: initial, full and repeated."""
    inputs = Inputs(spark, data_dir)
    run = Store.scratch(spark).run("price_changes")
    facts = inputs["fact_daily_prices"].where("price_date IS NOT NULL")
    earlier_facts = facts.where(
        has_non_null_key(PRICE_FACTS.key) & (F.col("price_date") < AS_OF)
    )
    loads = [first_per_key(earlier_facts, PRICE_FACTS.key, ["row_seq"]), facts, facts]
    dimensions, _ = run_concurrently(
        spark,
        lambda: change_lists.sync_snapshots(run, inputs["price_dimensions"]),
        lambda: change_lists.sync_loads(run, PRICE_FACTS, loads),
    )
    change_dfs = (
        changes
        for name in (*dimensions, PRICE_FACTS.name)
        for changes in change_lists.read_change_lists(run, name)
    )
    return union_by_name(
        conform_to_schema(changes, CHANGE_LIST_SCHEMA) for changes in change_dfs
    )


def insert_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each daily batch of price facts could be appended in full without violating the unique key."""
    run = Store.scratch(spark).run("append_facts")
    table = run.table(PRICE_FACTS)
    batch = F.expr("coalesce(string(price_date), 'undated') AS batch")
    report = append_batches(
        run, table, Inputs(spark, data_dir)["fact_daily_prices"].select("*", batch)
    )
    stored_counts = table.read().groupBy(batch).agg(F.count("*").alias("rows_stored"))
    return report.join(stored_counts, "batch", "left").fillna(0, ["rows_stored"])


def load_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the valid records of the manually maintained CSV files into the dictionary and return it."""
    inputs = Inputs(spark, data_dir)
    run = Store.scratch(spark).run("dictionary")
    table = run.table(MAPPING_LIST).replace(inputs["mapping_list"])
    price_tables.load_dictionary(run, inputs["source_files"])
    return table.read()


def build_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product table from the season's prices, with English names, groups and categories."""
    run = Store.scratch(spark).run("products")
    price_tables.derive_products(
        run,
        *_read_prices_and_dictionary(spark, data_dir),
        SEASON_START,
        AS_OF,
        RUN_TIME,
    )
    return run.table(PRODUCTS).read()


def build_product_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product price table from the season's prices, with translated units and consecutive ids."""
    run = Store.scratch(spark).run("product_prices")
    price_tables.derive_product_prices(
        run,
        *_read_prices_and_dictionary(spark, data_dir),
        SEASON_START,
        AS_OF,
        RUN_TIME,
    )
    return run.table(PRODUCT_PRICES).read()


def reload_product_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the product price table in two runs with overlapping date ranges; the second continues the id sequence."""
    sources = _read_prices_and_dictionary(spark, data_dir)
    store = Store.scratch(spark)
    for run_args in (
        (SEASON_START, date(2024, 1, 15), datetime(2024, 1, 16, 7, 30)),
        (date(2024, 1, 1), AS_OF, RUN_TIME),
    ):
        price_tables.derive_product_prices(
            store.run("product_prices"), *sources, *run_args
        )
    return store.table(PRODUCT_PRICES).read()


# Audits


def dictionary_file_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every record of the manually maintained CSV files, with the rejection reason for invalid records."""
    return dictionary.parse_dictionary_records(
        Inputs(spark, data_dir)["source_files"]
    ).drop("record")


def translation_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the names, groups, categories and units in the prices that have no dictionary translation."""
    return dictionary.find_untranslated_terms(
        *_read_prices_and_dictionary(spark, data_dir)
    )


def effective_translations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the effective translation of each Thai term and the id of the dictionary row that defines it."""
    effective_entries = dictionary.get_effective_entries(
        Inputs(spark, data_dir)["mapping_list"]
    )
    return effective_entries.selectExpr(
        "field", "term", "value AS translation", "id AS mapping_id"
    )


def mapping_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the Thai terms with conflicting dictionary translations, and which translation takes precedence."""
    return dictionary.find_conflicting_terms(Inputs(spark, data_dir)["mapping_list"])


def translation_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a dictionary entry within edit distance 2, if one exists, for each unknown product name."""
    return dictionary.suggest_entries(*_read_prices_and_dictionary(spark, data_dir))


def product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change history of each product's name, category, price type and unit."""
    return products.build_product_versions(_read_prices(spark, data_dir))


def product_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the groups of product ids that are connected by shared names."""
    return products.find_alias_groups(_read_prices(spark, data_dir))


def fact_gold_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the products and dates for which the warehouse's fact table and gold prices differ."""
    inputs = Inputs(spark, data_dir)
    return audits.reconcile(inputs["fact_daily_prices"], inputs["daily_product_prices"])


def unresolved_price_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the product and unit keys in the facts that were never in the dimensions or have since been removed."""
    inputs = Inputs(spark, data_dir)
    return audits.find_unresolved_keys(
        inputs["fact_daily_prices"], inputs["price_dimensions"]
    )


# Price series


def latest_price_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's latest price, its change from the previous price, and its English name."""
    return series.build_price_board(
        _read_closing_prices(spark, data_dir),
        Inputs(spark, data_dir)["mapping_list"],
        AS_OF,
    )


def price_calendar_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each product's prices into a daily series with a seven-day moving average."""
    return series.fill_calendar(_read_closing_prices(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find closing prices far from their product's trailing median, such as those with a misplaced decimal point."""
    return series.find_outliers(_read_closing_prices(spark, data_dir))


def monthly_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each product's closing prices by calendar month."""
    return series.summarise_by_month(_read_closing_prices(spark, data_dir))


def category_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily chained price index for each category."""
    return series.compute_category_index(_read_closing_prices(spark, data_dir))


def retail_wholesale_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the retail and wholesale prices of the same item on the same day."""
    return series.compute_retail_markups(_read_closing_prices(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quantiles of quoted prices per category, price type and month."""
    return sketches.estimate_price_quantiles(_read_prices(spark, data_dir))


def approx_distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct product count per category by day, week and month from stored daily sketches."""
    table = (
        Store.scratch(spark)
        .table(PRODUCT_SKETCHES)
        .replace(sketches.build_daily_product_sketches(_read_prices(spark, data_dir)))
    )
    return sketches.estimate_distinct_products(table.read())


def learn_next_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted closing prices from 2024 onwards, using a model trained on earlier data."""
    return models.predict_prices(
        _read_closing_prices(spark, data_dir), date(2024, 1, 1)
    )
