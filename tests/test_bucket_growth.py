"""Test that a table's bucket count grows with its key count without readers or writers losing rows."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from almanac.schemas import TableSpec
from almanac.session import create_isolated_session
from almanac.sources.catalog_entries import passing_table
from almanac.sources.table_files import TableFiles
from almanac.tables import MAPPING_LIST, PRODUCTS
from tests.samples import collect_sorted

BUCKETED_SPEC = TableSpec("things", {"k": "bigint", "v": "string"}, ("k",), buckets=2)


@pytest.fixture(autouse=True)
def small_buckets(monkeypatch):
    monkeypatch.setattr("almanac.schemas.KEYS_PER_BUCKET", 50)


@pytest.fixture
def things(spark):
    return lambda start, end, value: spark.range(start, end, 1, 2).selectExpr(
        "int(id) AS k", f"'{value}' AS v"
    )


def list_data_files(store) -> set[Path]:
    return set(Path(store.folder.path, "tables").glob("*/data/**/*.parquet"))


def count_by_value(table) -> dict[str, int]:
    return dict(collect_sorted(table.read().groupBy("v").count()))


@pytest.mark.parametrize(
    ("method", "outcome", "stored"),
    [
        ("upsert", 250, {"old": 50, "new": 250}),
        ("insert_ignore", 250, {"old": 60, "new": 240}),
        (
            "sync",
            {"rows_submitted": 250, "rows_changed": 250, "rows_rewritten": 60},
            {"old": 50, "new": 250},
        ),
    ],
)
def test_large_batch_adds_buckets_and_single_row_upsert_rewrites_one_bucket(
    store, things, method, outcome, stored
):
    stale_handle = store.table(BUCKETED_SPEC).replace(things(0, 60, "old"))
    assert (
        getattr(store.table(BUCKETED_SPEC), method)(things(50, 300, "new"), ["k"])
        == outcome
    )
    assert (
        store.table(BUCKETED_SPEC).spec.buckets == 6
        and count_by_value(stale_handle) == stored
    )
    rebucketed_files = list_data_files(store)
    assert (
        len(rebucketed_files) == 6
        and max(pq.read_metadata(file).num_rows for file in rebucketed_files) < 100
    )

    assert (7, "old") in collect_sorted(stale_handle.read_around(things(7, 8, "")))
    stale_handle.upsert(things(7, 8, "one"))
    assert len(rebucketed_files - list_data_files(store)) == 1 and count_by_value(
        stale_handle
    ) == {**stored, "old": stored["old"] - 1, "one": 1}


def test_initial_upsert_creates_enough_buckets(store, things):
    store.table(BUCKETED_SPEC).upsert(things(0, 400, "new"))
    assert store.tables()["things"].spec.buckets == len(list_data_files(store)) == 8


def test_hot_key_and_null_keys_do_not_add_buckets(spark, store, things):
    table = store.table(BUCKETED_SPEC).replace(things(0, 60, "old"))
    table.upsert(
        spark.range(900).selectExpr("if(id < 600, 7, NULL) AS k", "'new' AS v", "id"),
        ["id"],
    )
    assert store.table(BUCKETED_SPEC).spec.buckets == 2 and count_by_value(table) == {
        "old": 59,
        "new": 301,
    }


def test_write_that_reads_its_target_table_can_add_buckets(store, things):
    delete_table, upsert_table = (
        store.table(BUCKETED_SPEC.named(name)) for name in ("deleting", "updating")
    )
    for table in (delete_table, upsert_table):
        table.append(things(0, 300, "old"))
    assert delete_table.delete(F.col("k") == 7) == upsert_table.upsert(
        upsert_table.read().where("k = 7").replace("old", "new")
    )
    assert (count_by_value(delete_table), count_by_value(upsert_table)) == (
        {"old": 299},
        {"old": 299, "new": 1},
    )
    assert delete_table.spec.buckets == upsert_table.spec.buckets == 6


@pytest.mark.parametrize(
    ("step", "buckets", "rows"), [("stage", 2, 60), ("_swap", 6, 300)]
)
def test_bucket_count_and_rows_commit_atomically_when_interrupted(
    store, things, monkeypatch, step, buckets, rows
):
    table = store.table(BUCKETED_SPEC).replace(things(0, 60, "old"))
    original = getattr(TableFiles, step)

    def interrupt_after_step(*args, **kwargs):
        original(*args, **kwargs)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(TableFiles, step, interrupt_after_step)
        table.upsert(things(50, 300, "old"))
    assert (store.table(BUCKETED_SPEC).spec.buckets, count_by_value(table)) == (
        buckets,
        {"old": rows},
    )
    table.upsert(things(0, 20, "next"))
    assert (store.table(BUCKETED_SPEC).spec.buckets, count_by_value(table)) == (
        buckets,
        {"old": rows - 20, "next": 20},
    )


def test_catalog_reader_finds_keys_after_rebucketing(spark, store, things):
    table = store.table(BUCKETED_SPEC).replace(things(0, 60, "old"))
    reader_session = create_isolated_session(spark)
    with passing_table(spark) as name:
        table.register(name)
        table.upsert(things(0, 300, "new"))
        result_df = reader_session.sql(
            f"SELECT k, max(v) FROM {name} WHERE k IN (1, 2, 3, 299) GROUP BY k"
        )
        assert collect_sorted(result_df) == [(k, "new") for k in (1, 2, 3, 299)]


@pytest.mark.parametrize("spec", [MAPPING_LIST, PRODUCTS], ids=lambda spec: spec.name)
def test_upserting_one_translation_or_product_rewrites_one_file(spark, store, spec):
    table = store.table(spec).replace(
        spark.range(200).selectExpr("id", "'old' AS name_en")
    )
    files_before = list_data_files(store)
    table.upsert(spark.range(1).selectExpr("id", "'new' AS name_en"))
    assert (
        len(files_before) == spec.buckets
        and len(files_before - list_data_files(store)) == 1
    )
    assert collect_sorted(table.read().groupBy("name_en").count()) == [
        ("new", 1),
        ("old", 199),
    ]
