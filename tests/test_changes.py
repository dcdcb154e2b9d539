"""Tests that load cost (Spark jobs, files moved or rewritten, rows shuffled) scales with the changed data."""

import json
import re
import uuid
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from almanac.plans.change_lists import read_change_lists, sync_loads
from almanac.plans.warehouse_copy import copy_table
from almanac.schemas import TableSpec, to_ddl
from almanac.session import session_settings
from almanac.sources import table as table_module
from almanac.sources.filesystem import Location
from almanac.sources.table_files import TableFiles
from almanac.sources.warehouse import SourceTable
from almanac.tables import PRICE_FACTS
from tests.samples import NAN, collect_sorted

SERIES_SPEC = TableSpec(
    "series",
    {"at": "date", "k": "bigint", "a": "string", "b": "string"},
    ("at", "k"),
    "at",
)
DIMENSION_SPEC = TableSpec(
    "things", {"k": "bigint", "a": "string", "b": "string"}, ("k",), buckets=4
)
DAY = date(2024, 1, 2)


def make_series_df(spark, days, a="'x'", b="string(NULL)"):
    date_expr = f"date_add(DATE '2024-01-01', int(id % {days})) AS at"
    return spark.range(0, 5 * days, 1, 1).selectExpr(
        date_expr, "id AS k", f"{a} AS a", f"{b} AS b"
    )


def list_data_files(store) -> set[Path]:
    return set(Path(store.folder.path, "tables").rglob("*.parquet"))


def count_spark_jobs(spark, action) -> int:
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "counted")
    action()
    sc.setJobGroup("", "")
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group))


def test_reload_uses_constant_job_count_and_moves_only_directories(
    spark, store, monkeypatch
):
    is_dir_flags, original_move = [], Location.move_to
    monkeypatch.setattr(
        Location,
        "move_to",
        lambda *args: is_dir_flags.append(Path(args[0].path).is_dir())
        or original_move(*args),
    )
    job_counts = []
    for days in (2, 30):
        table = store.table(SERIES_SPEC.named(f"days_{days}")).replace(
            make_series_df(spark, days)
        )
        upsert_jobs = count_spark_jobs(
            spark, lambda: table.upsert(make_series_df(spark, days, "'y'"))
        )
        sync_jobs = count_spark_jobs(
            spark, lambda: table.sync(make_series_df(spark, days, "'z'"), ["k"])
        )
        job_counts.append((upsert_jobs, sync_jobs))
        assert collect_sorted(table.read().groupBy("a").count()) == [("z", 5 * days)]
    table.append(make_series_df(spark, 2).withColumn("k", F.lit(None)))
    assert job_counts[0] == job_counts[1] and is_dir_flags == [True] * 4


def test_sync_rewrites_only_changed_partitions(spark, store, frame, monkeypatch):
    compared_counts = []
    original_changed_rows = table_module.changed_rows
    monkeypatch.setattr(
        table_module,
        "changed_rows",
        lambda *args: compared_counts.append(args[1].count())
        or original_changed_rows(*args),
    )
    table = store.table(SERIES_SPEC)
    null_key_df = frame(to_ddl(SERIES_SPEC.schema), [(DAY, None), (None, 1)])

    def run_sync(df):
        files_before = list_data_files(store)
        report = table.sync(df, ["k"])
        return *report.values(), {
            re.search("partition_day=([^/]*)", str(path))[1]
            for path in files_before - list_data_files(store)
        }

    assert run_sync(make_series_df(spark, 4).union(null_key_df)) == (22, 22, 0, set())
    assert run_sync(
        make_series_df(spark, 4)
        .orderBy(F.desc("k"))
        .union(make_series_df(spark, 4))
        .union(null_key_df)
    ) == (42, 2, 0, set())
    assert run_sync(make_series_df(spark, 4).where("k != 3")) == (19, 0, 0, set())
    assert run_sync(
        make_series_df(spark, 4, "if(id = 1, NULL, 'x')", "if(id = 1, 'x', NULL)")
    ) == (20, 1, 7, {str(DAY)})
    assert (
        run_sync(null_key_df.limit(0))
        == run_sync(make_series_df(spark, 4).where("hash(k) = 0"))
        == (0, 0, 0, set())
    )
    assert compared_counts[:3] == [0, 4, 5]
    assert table.read().count() == 24 and collect_sorted(
        table.read().where("b = 'x'")
    ) == [(DAY, 1, None, "x")]


def test_sync_detects_changes_in_nested_columns(store, frame):
    spec = TableSpec(
        "nested", {"k": "int", "tags": "map<string,int>", "list": "array<int>"}, ("k",)
    )
    batches = (
        [(1, [("a", 1)], [1, None]), (2, [], [])],
        [(1, [("a", 1)], [None, 1]), (2, [], [])],
    )
    assert [
        store.table(spec).sync(frame(to_ddl(spec.schema), rows), ["k"])["rows_changed"]
        for rows in batches
    ] == [2, 1]


@pytest.mark.parametrize("method", ["upsert", "sync"])
def test_single_row_update_rewrites_one_bucket_without_shuffling_target(
    spark, store, frame, monkeypatch, method
):
    table = store.table(DIMENSION_SPEC).replace(
        spark.range(400).selectExpr("id AS k", "'x' AS a", "'kept' AS b")
    )
    files_before = list_data_files(store)
    plans = []
    original_write = TableFiles._write

    def capture_plan_and_write(table_files, df, *args):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        original_write(table_files, df, *args)

    monkeypatch.setattr(TableFiles, "_write", capture_plan_and_write)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        getattr(table, method)(frame("k int, a string", [(7, "y")]), ["k"])
    assert (
        len(files_before) == len(list_data_files(store)) == 4
        and len(files_before - list_data_files(store)) == 1
    )
    plan_above_scan, bucketed_scan, _ = plans[0].partition("Bucketed: true")
    assert (
        bucketed_scan
        and "Join" in plan_above_scan
        and "Exchange" not in plan_above_scan
    )
    assert collect_sorted(table.read().groupBy("a", "b").count()) == [
        ("x", "kept", 399),
        ("y", "kept", 1),
    ]
    assert not spark.catalog.listTables(pattern="almanac_*")
    assert store.table(replace(DIMENSION_SPEC, buckets=64)).spec.buckets == 4


def test_copy_table_scales_bucket_count_with_extract_size(spark, store, monkeypatch):
    monkeypatch.setattr("almanac.schemas.KEYS_PER_BUCKET", 10)
    for num_keys, num_buckets in ((115, 12), (125, 12), (300, 30)):
        copy_table(store.run("copy"), spark.range(num_keys), SourceTable("things"))
        assert (
            store.tables()["things"].spec.buckets,
            store.tables()["things"].read().count(),
        ) == (num_buckets, num_keys)


def test_append_collects_row_count_and_max_id_in_single_job(spark, store):
    table = store.table(TableSpec("log", {"id": "bigint"}, id_column="id"))
    row_counts = []
    assert (
        count_spark_jobs(
            spark, lambda: row_counts.append(table.append(spark.range(10, 30)))
        )
        == 1
    )
    assert (row_counts, table.highest_id()) == ([20], 29)


def test_initial_upsert_counts_rows_during_write_and_keeps_latest_per_key(
    spark, store, frame
):
    rows = [
        (DAY, 1, "1", "old"),
        (DAY, 1, "2", "new"),
        (None, 1, "3", "loose"),
        (None, 1, "3", "loose"),
    ]
    batch_df = frame(to_ddl(SERIES_SPEC.schema), rows)
    table = store.table(SERIES_SPEC)
    submitted_counts = []
    insert_jobs = count_spark_jobs(
        spark,
        lambda: store.table(SERIES_SPEC.named("other")).insert_ignore(batch_df, ["a"]),
    )
    assert (
        count_spark_jobs(
            spark, lambda: submitted_counts.append(table.upsert(batch_df, ["a"]))
        )
        == insert_jobs
    )
    assert submitted_counts == [4] and collect_sorted(table.read(), "b") == [
        ("loose",),
        ("loose",),
        ("new",),
    ]


def test_idempotency_label_is_retained_until_stage_is_recorded(
    spark, store, stop_before_record
):
    spec = TableSpec("log", {"id": "bigint"})

    def run_load(run_id):
        return store.run("job", run_id).load_once(
            "load", spec, lambda table: {"rows": table.append(spark.range(1))}
        )

    def read_applied_labels():
        return set(
            json.loads(Path(store.folder.path, "tables/log/loaded.json").read_text())[
                "applied"
            ]
        )

    stop_before_record("load")
    with pytest.raises(InterruptedError):
        run_load("stopped")
    assert [run_load(run_id) for run_id in "abc"] and read_applied_labels() == {
        "job/stopped/load",
        "job/c/load",
    }
    assert run_load("stopped") == run_load("a") == run_load("d") == {"rows": 1}
    assert store.table(spec).read().count() == 5 and read_applied_labels() == {
        "job/d/load"
    }


def test_restart_records_changes_exactly_once(store, frame, stop_before_record):
    first_df = frame(
        "fact_daily_prices", [(1, DAY, "same", None, NAN), (2, DAY, "moved", None, 1.0)]
    )
    second_df = frame(
        "fact_daily_prices",
        [(3, DAY, "same"), (4, DAY, "moved", None, 2.0), (5, DAY, None)],
    )
    run = store.run("changes", "today")

    def collect_changes():
        return [
            collect_sorted(df, "load_no", "row_seq", "change")
            for df in read_change_lists(run, PRICE_FACTS.name)
        ]

    with pytest.raises(Exception, match="bad row"):
        sync_loads(
            run,
            PRICE_FACTS,
            [
                first_df,
                second_df.withColumn(
                    "unit_id", F.raise_error("bad row").cast("string")
                ),
            ],
        )
    stop_before_record("sync")
    with pytest.raises(InterruptedError):
        sync_loads(run, PRICE_FACTS, [first_df, second_df])
    assert collect_changes() == [[(1, 1, "insert"), (1, 2, "insert")]]

    reports = sync_loads(run, PRICE_FACTS, [first_df, second_df])
    assert reports[1] == {"rows_submitted": 3, "rows_changed": 2, "rows_rewritten": 2}
    assert (
        collect_changes()[1] == [(2, 4, "update"), (2, 5, "append")]
        and store.table(PRICE_FACTS).read().count() == 3
    )
