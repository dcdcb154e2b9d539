from datetime import date, datetime

import pytest

from almanac.plans import price_refresh
from almanac.plans.checked_writes import append_batches
from almanac.plans.price_tables import derive_product_prices
from almanac.plans.warehouse_copy import copy_table, copy_tables
from almanac.sources.store import Store
from almanac.sources.warehouse import SourceTable
from almanac.tables import DAILY_PRODUCT_PRICES, PRICE_FACTS, PRODUCT_PRICES, PRODUCTS
from tests.samples import NAN, NEXT_RUN_TS, RUN_TS, collect_sorted

YESTERDAY = date(2024, 3, 8)
MIDNIGHT = datetime(2024, 3, 8)


def make_price_row(row_seq, product_id="P1", date_time=MIDNIGHT, **columns):
    return {
        "row_seq": row_seq,
        "product_id": product_id,
        "date_time": date_time,
        "product_name": "ข้าว",
        **columns,
    }


def test_refresh_stops_at_failed_stage_and_completes_on_restart(store, frame):
    inputs = {
        "fact_daily_prices": frame(
            "fact_daily_prices", [(1, YESTERDAY, None), (2, date(2024, 3, 7), "P1")]
        ),
        "daily_product_prices": frame(
            "daily_product_prices",
            [make_price_row(1, min_price=1.0), make_price_row(2, min_price=NAN)],
        ),
    }
    refresh_kwargs = {
        "inputs": inputs,
        "run_time": RUN_TS,
        "copies": price_refresh.Copies(skip_dimensions=True),
    }
    with pytest.raises(KeyError, match="source_files"):
        price_refresh.refresh_prices(store.run("prices", "today"), **refresh_kwargs)
    assert (
        store.table(DAILY_PRODUCT_PRICES).is_loaded()
        and not store.table(PRODUCTS).is_loaded()
    )

    inputs["source_files"] = frame(
        "source_files", [(1, "mapping", "m.csv", "header\nM1,ข้าว,,Rice")]
    )
    submitted_counts = price_refresh.refresh_prices(
        store.run("prices", "today"), **refresh_kwargs
    )
    assert submitted_counts == {
        "fact_daily_prices": 1,
        "daily_product_prices": 2,
        "mapping_list": 1,
        "products": 1,
        "products_price": 1,
    }
    assert store.table(PRICE_FACTS).read().count() == 1
    assert collect_sorted(
        price_refresh.join_prices_to_products(store),
        "product_id",
        "price_id",
        "price_min",
        "name_en",
    ) == [("P1", 1, None, "Rice")]


def test_refresh_interrupted_at_each_stage_and_resumed_after_midnight_matches_uninterrupted_run(
    spark, store, frame, tmp_path, monkeypatch, stop_before_record
):
    inputs = {
        "price_dimensions": frame(
            "price_dimensions", [(1, "dim_units", YESTERDAY, "U1")]
        ),
        "fact_daily_prices": frame(
            "fact_daily_prices", [(1, YESTERDAY, None), (2, YESTERDAY, "P1")]
        ),
        "daily_product_prices": frame(
            "daily_product_prices",
            [make_price_row(1), make_price_row(2, None), make_price_row(3, "P2")],
        ),
        "source_files": frame(
            "source_files", [(1, "mapping", "m.csv", "header\nM1,ข้าว,,Rice")]
        ),
    }
    copy_config = price_refresh.Copies([SourceTable("dim_units")])
    baseline_store = Store(spark, str(tmp_path / "unbroken"))

    def refresh_at(now, target_store, **overrides):
        monkeypatch.setattr("almanac.sources.store.local_now", lambda zone: now)
        return price_refresh.refresh_prices(
            target_store.run("prices", "nightly"),
            inputs,
            **{"copies": copy_config, **overrides}
        )

    now, after_midnight = datetime(2024, 3, 9, 23, 50), datetime(2024, 3, 10, 0, 10)
    submitted_counts = refresh_at(now, baseline_store)
    parallel_stages = [PRODUCTS.name, PRODUCT_PRICES.name]
    for stages in (
        ["dimensions"],
        [PRICE_FACTS.name],
        [DAILY_PRODUCT_PRICES.name],
        ["mapping_list"],
        parallel_stages,
    ):
        stop_before_record(*stages)
        with pytest.raises(InterruptedError, match=stages[0]):
            refresh_at(now, store)
        now = after_midnight

    assert (
        refresh_at(now, store) == submitted_counts
        and submitted_counts["products_price"] == 3
    )
    for name, table in baseline_store.tables().items():
        assert collect_sorted(store.tables()[name].read()) == collect_sorted(
            table.read()
        )
    for conflicting_kwargs in (
        {"end": date(2024, 3, 9)},
        {"run_time": now},
        {"copies": price_refresh.Copies()},
    ):
        with pytest.raises(ValueError, match="began with"):
            refresh_at(now, store, **conflicting_kwargs)


def test_copy_supports_schema_evolution_but_rejects_type_changes(store, frame):
    def copy_shops(schema, rows):
        return copy_tables(
            store.run("copy"),
            {"shops": frame(schema, rows)},
            [SourceTable.parse("shops:code:version")],
        )

    assert copy_shops(
        "code int, version int, day string",
        [(1, 2, "new"), (1, 1, "old"), (2, 1, "stays")],
    ) == {"shops": 3}
    copy_shops("code int, version int, `size (m.2)` float", [(1, 3, 1.5), (3, 1, NAN)])
    with pytest.raises(ValueError, match="column type"):
        copy_shops("code int, version string", [(1, "4")])
    assert collect_sorted(store.tables()["shops"].read()) == [
        (1, 3, "new", 1.5),
        (2, 1, "stays", None),
        (3, 1, None, None),
    ]


def test_copy_filters_by_date_only_when_both_bounds_are_given(store, frame):
    facts_df = frame("fact_daily_prices", [(1, YESTERDAY, "P1"), (2, None, "P1")])
    source_table = SourceTable.parse(PRICE_FACTS.name, dated=True)
    future_date = date(2030, 1, 1)
    assert copy_table(
        store.run("facts"), facts_df, source_table, future_date, future_date
    ) == {PRICE_FACTS.name: 0}
    assert not store.table(PRICE_FACTS).is_loaded()
    assert copy_table(store.run("facts"), facts_df, source_table, future_date) == {
        PRICE_FACTS.name: 2
    }


@pytest.mark.parametrize(
    ("stable_ids", "reloaded"),
    [(False, (2, NEXT_RUN_TS)), (True, (1, RUN_TS.replace(microsecond=0)))],
)
def test_reloaded_prices_keep_ids_only_with_stable_ids(
    store, frame, stable_ids, reloaded
):
    for run_time, price in ((RUN_TS, 1.0), (NEXT_RUN_TS, 2.0)):
        source_dfs = frame(
            "daily_product_prices", [make_price_row(1, min_price=price)]
        ), frame("mapping_list", [])
        derive_product_prices(
            store.run("prices"),
            *source_dfs,
            None,
            None,
            run_time,
            stable_ids=stable_ids
        )
    assert collect_sorted(
        store.table(PRODUCT_PRICES).read(), "id", "created_datetime", "price_min"
    ) == [(*reloaded, 2.0)]


def test_append_rejects_batches_with_duplicate_or_existing_keys(store, frame):
    run = store.run("append")
    table = run.table(PRICE_FACTS).replace(
        frame("fact_daily_prices", [(0, YESTERDAY, "stored")])
    )
    keys_by_batch = {
        "clean": ["a", None, None],
        "clashing": ["b", "stored"],
        "repeating": ["c", "c", "d"],
    }
    batches_df = frame(
        "batch string, price_date date, product_id string",
        [
            (batch, YESTERDAY, key)
            for batch in keys_by_batch
            for key in keys_by_batch[batch]
        ],
    )
    assert collect_sorted(append_batches(run, table, batches_df)) == [
        ("clashing", 2, 1),
        ("clean", 3, 0),
        ("repeating", 3, 1),
    ]
    assert collect_sorted(table.read(), "product_id") == [
        (None,),
        (None,),
        ("a",),
        ("stored",),
    ]
    assert collect_sorted(run.listing("repeated_keys"), "batch", "product_id") == [
        ("clashing", "stored"),
        ("repeating", "c"),
    ]
