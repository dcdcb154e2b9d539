from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from almanac.schemas import TableSpec
from almanac.sources.filesystem import Location
from almanac.sources.store import Store
from almanac.sources.table_files import TableFiles
from tests.samples import collect_sorted

SPEC = TableSpec(
    "readings", {"at": "date", "k": "int", "v": "string"}, ("at", "k"), "at"
)
LAYOUTS = {
    "by day": SPEC,
    "by month": replace(SPEC, period="month"),
    "in buckets": replace(SPEC, day_column=None, buckets=4),
    "whole": replace(SPEC, day_column=None),
}
ROW_SCHEMA = "at date, k int, v string"
MON, TUE, WED, THU = (date(2024, 1, day) for day in (1, 2, 3, 4))
STORED_ROWS = [(None, 1, "undated"), (MON, 1, "old"), (TUE, 1, "old"), (TUE, 2, "kept")]
UPSERT_ROWS = [(TUE, 1, None), (WED, 1, "new")]
ROWS_AFTER_UPSERT = [
    *STORED_ROWS[:2],
    (TUE, 1, None),
    (TUE, 2, "kept"),
    (WED, 1, "new"),
]


@pytest.fixture(params=LAYOUTS)
def table(request, store, frame):
    return store.table(LAYOUTS[request.param]).replace(frame(ROW_SCHEMA, STORED_ROWS))


def list_data_files(directory: Path) -> set[Path]:
    return set(directory.rglob("*.parquet"))


def test_upsert_and_insert(table, frame):
    assert table.upsert(frame(ROW_SCHEMA, UPSERT_ROWS)) == 2
    assert (
        table.insert_ignore(
            frame(ROW_SCHEMA, [(MON, 1, "ignored"), (WED, 2, "a"), (WED, 2, "b")]),
            ["v"],
        )
        == 3
    )
    assert collect_sorted(table.read()) == [*ROWS_AFTER_UPSERT, (WED, 2, "a")]
    if table.spec.day_column:
        assert collect_sorted(table.read(TUE, TUE)) == ROWS_AFTER_UPSERT[2:4]


def test_empty_batches_write_nothing(table, frame, tmp_path):
    files_before = list_data_files(tmp_path)
    assert (
        table.upsert(frame(ROW_SCHEMA, []))
        == table.insert_ignore(frame(ROW_SCHEMA, []))
        == table.delete(F.lit(False))
        == 0
    )
    assert list_data_files(tmp_path) == files_before


def test_delete_removes_rows_from_data_files(table, tmp_path):
    assert table.delete(F.when(F.col("v") != "kept", True)) == 3
    assert collect_sorted(table.read()) == [(TUE, 2, "kept")]
    assert [
        row["v"]
        for file in list_data_files(tmp_path)
        for row in pq.ParquetFile(file).read().to_pylist()
    ] == ["kept"]


def test_failed_upsert_leaves_table_unchanged(table, frame, tmp_path):
    files_before = list_data_files(tmp_path)
    with pytest.raises(Exception, match="bad row"):
        table.upsert(
            frame(ROW_SCHEMA, UPSERT_ROWS).withColumn(
                "v", F.coalesce("v", F.raise_error("bad row"))
            )
        )
    assert list_data_files(tmp_path) == files_before


def upsert_and_interrupt_after(target_class, method_name, table, batch_df, monkeypatch):
    original_method = getattr(target_class, method_name)

    def call_then_interrupt(*args):
        original_method(*args)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(target_class, method_name, call_then_interrupt)
        table.upsert(batch_df)


def test_uncommitted_writes_are_not_visible(store, frame, monkeypatch):
    table = store.table(SPEC).replace(frame(ROW_SCHEMA, STORED_ROWS))
    upsert_and_interrupt_after(
        TableFiles, "_write", table, frame(ROW_SCHEMA, [(WED, 1, "lost")]), monkeypatch
    )
    assert collect_sorted(table.read()) == STORED_ROWS
    table.upsert(frame(ROW_SCHEMA, [(THU, 1, "next")]))
    assert collect_sorted(table.read()) == [*STORED_ROWS, (THU, 1, "next")]


def test_interruption_between_file_moves_loses_no_data(store, frame, monkeypatch):
    table = store.table(SPEC).replace(frame(ROW_SCHEMA, STORED_ROWS))
    upsert_and_interrupt_after(
        Location,
        "move_to",
        table,
        frame(ROW_SCHEMA, [*UPSERT_ROWS, (THU, 1, "new")]),
        monkeypatch,
    )
    assert (
        collect_sorted(table.read())
        == collect_sorted(table.create().read())
        == [*ROWS_AFTER_UPSERT, (THU, 1, "new")]
    )


@pytest.mark.parametrize("torn", [False, True], ids=["swapped", "half swapped"])
def test_interruption_during_publish_loses_no_data(
    table, frame, monkeypatch, tmp_path, torn
):
    files_before = list_data_files(data_path := tmp_path / "store/tables/readings/data")
    upsert_and_interrupt_after(
        TableFiles, "_swap", table, frame(ROW_SCHEMA, UPSERT_ROWS), monkeypatch
    )
    for new_file in list_data_files(data_path) - files_before if torn else ():
        new_file.unlink()
    assert collect_sorted(table.read()) == ROWS_AFTER_UPSERT
    table.append(frame(ROW_SCHEMA, [(WED, 2, "later")]))
    assert collect_sorted(table.read()) == [*ROWS_AFTER_UPSERT, (WED, 2, "later")]


def test_upsert_rewrites_only_affected_partitions(store, frame, tmp_path):
    table = store.table(SPEC).replace(frame(ROW_SCHEMA, STORED_ROWS))
    files_before = list_data_files(
        monday_partition := tmp_path
        / "store/tables/readings/data/partition_day=2024-01-01"
    )
    table.upsert(frame(ROW_SCHEMA, UPSERT_ROWS))
    assert files_before and list_data_files(monday_partition) == files_before
    assert collect_sorted(table.read()) == ROWS_AFTER_UPSERT


def test_upsert_evaluates_batch_once(spark, store, frame):
    rows_evaluated = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_evaluated.add(batch.num_rows)
            yield batch

    store.table(SPEC).replace(frame(ROW_SCHEMA, STORED_ROWS)).upsert(
        frame(ROW_SCHEMA, UPSERT_ROWS).mapInArrow(count_rows, ROW_SCHEMA), ["v"]
    )
    assert rows_evaluated.value == len(UPSERT_ROWS)


def test_keep_best_appends_only_higher_ranked_rows_and_is_idempotent(
    spark, store, frame, tmp_path
):
    large_partition_df = spark.range(50_000).selectExpr(
        f"DATE '{MON}' AS at", "id AS k", "'b' AS v"
    )
    table = store.table(replace(SPEC, preference=("v DESC",))).replace(
        large_partition_df
    )
    files_before = list_data_files(tmp_path)
    batch_df = frame(
        ROW_SCHEMA, [(MON, 1, "a"), (MON, 2, "b"), (MON, 3, "c"), (MON, 3, "d")]
    )
    for _ in range(2):
        table.keep_best(batch_df)
        assert files_before < list_data_files(tmp_path) and [
            pq.read_metadata(new_file).num_rows
            for new_file in list_data_files(tmp_path) - files_before
        ] == [1]
    assert collect_sorted(store.tables()["readings"].read().groupBy("v").count()) == [
        ("b", 49_999),
        ("d", 1),
    ]

    assert [table.compact(), table.compact()] == [1, 0]
    assert (
        sum(pq.read_metadata(file).num_rows for file in list_data_files(tmp_path))
        == 50_000
    )
    assert collect_sorted(table.read().where("v != 'b'")) == [(MON, 3, "d")]


def test_highest_id_is_tracked_across_writes(store, frame):
    table = store.table(replace(SPEC, id_column="k"))
    assert table.highest_id() == 0
    table.append(frame(ROW_SCHEMA, [(MON, 7)]))
    table.upsert(frame(ROW_SCHEMA, [(TUE, 3)]))
    assert (
        table.highest_id() == 7
        and table.replace(frame(ROW_SCHEMA, STORED_ROWS)).highest_id() == 2
    )


def test_replace_refuses_to_overwrite_non_table_directory(spark, frame, tmp_path):
    unrelated_file = tmp_path / "tables/readings/data/notes.txt"
    unrelated_file.parent.mkdir(parents=True)
    unrelated_file.write_text("not a table")
    with pytest.raises(ValueError, match="something other"):
        Store(spark, str(tmp_path)).table(SPEC).replace(frame(ROW_SCHEMA, STORED_ROWS))
    assert unrelated_file.exists()


def test_table_names_do_not_allow_path_traversal(spark, tmp_path):
    for name in ("../up", "..", "", "A", "a"):
        Store(spark, str(tmp_path)).table(SPEC.named(name)).create()
    assert len(list(tmp_path.glob("tables/*/table.json"))) == 5
