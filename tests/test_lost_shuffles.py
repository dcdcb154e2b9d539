"""Tests that results and reported counts stay exact when Spark recomputes parts of a job."""

import pytest

from almanac.operators.frames import RowMetrics
from almanac.operators.numbering import with_row_numbers
from almanac.schemas import TableSpec
from tests.samples import collect_sorted
from tests.shuffle_loss import losing_shuffles

SERIES_SPEC = TableSpec(
    "series",
    {"at": "date", "k": "bigint", "seq": "bigint"},
    ("at", "k"),
    "at",
    id_column="seq",
)


def test_row_metrics_do_not_double_count_recomputed_rows(spark):
    metrics = RowMetrics(spark.range(0, 1000, 1, 7), "id")
    metrics.rows.repartitionByRange(3, "id").write.format("noop").mode(
        "overwrite"
    ).save()
    assert (metrics.count, metrics.highest) == (1000, 999)


@pytest.mark.parametrize(
    ("method", "first_kept"), [("upsert", 500), ("insert_ignore", 0)]
)
def test_initial_load_counts_each_row_once(spark, store, method, first_kept):
    date_expr = "date_add(DATE '2024-01-01', int(id % 5)) AS at"
    batch_df = spark.range(0, 1000, 1, 4).selectExpr(
        date_expr, "id % 500 AS k", "id AS seq"
    )
    table = store.table(SERIES_SPEC)
    with losing_shuffles(spark):
        assert getattr(table, method)(batch_df.repartition(32, "seq"), ["seq"]) == 1000
    assert collect_sorted(table.read(), "seq") == [
        (seq,) for seq in range(first_kept, first_kept + 500)
    ]
    assert table.highest_id() == first_kept + 499


def test_row_numbers_have_no_gaps(spark):
    df = (
        spark.range(0, 3000, 1, 4)
        .selectExpr("id * 7 % 3000 AS value")
        .repartition(32, "value")
    )
    with losing_shuffles(spark):
        assert collect_sorted(with_row_numbers(df, ["value"], "number", start=0)) == [
            (n, n) for n in range(3000)
        ]
