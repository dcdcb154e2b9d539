"""Tests for row numbering, lag/lead, medians, and gaps and islands on data skewed towards one key."""

import random
import statistics
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from almanac.operators import numbering, series
from almanac.session import session_settings
from tests.samples import collect_sorted


@pytest.fixture(autouse=True)
def several_slices(spark):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture
def skewed():
    rng = random.Random(1)
    sizes = {None: 7, "a": 1, "b": 2, "hot": 240, "z": 40}
    return {
        key: sorted(rng.sample(range(-150, 150), size)) for key, size in sizes.items()
    }


@pytest.fixture
def rows(frame, skewed):
    return frame(
        "k string, t bigint",
        [(key, tick) for key, ticks in skewed.items() for tick in ticks],
    ).repartition(5)


def runs_of(ticks):
    return [
        [tick for _, tick in run]
        for _, run in groupby(enumerate(ticks), lambda pair: pair[1] - pair[0])
    ]


def test_row_numbers_are_contiguous_across_partitions(rows):
    assert collect_sorted(numbering.with_row_numbers(rows, ["k", "t"], "n", 42)) == [
        (*row, n) for n, row in enumerate(collect_sorted(rows), 42)
    ]


def test_ids_continue_after_the_stored_maximum(frame):
    batch_df = frame("seq int", [(7,), (3,)])
    assert collect_sorted(
        numbering.assign_incremental_ids(batch_df, ["seq"], frame("id bigint", []))
    ) == [(3, 1), (7, 2)]
    assert collect_sorted(
        numbering.assign_incremental_ids(
            batch_df, ["seq"], frame("id bigint", [(2**40,)])
        )
    ) == [(3, 2**40 + 1), (7, 2**40 + 2)]
    assert numbering.with_row_numbers(batch_df.limit(0), ["seq"], "id").isEmpty()


def test_lag_and_lead_cross_partition_boundaries(rows, skewed):
    result_df = numbering.with_neighbours(rows, ["k"], "t", ["t"])
    assert collect_sorted(
        result_df, "k", "t", "position", "previous.t", "following.t"
    ) == [
        (key, *row)
        for key, ticks in skewed.items()
        for row in zip(ticks, range(1, 999), [None, *ticks], [*ticks[1:], None])
    ]


def test_medians_are_exact(rows, skewed):
    values_df = rows.selectExpr("*", "if(t % 7 = 0, NULL, double(t div 3)) AS v")
    groups = {
        key: [int(tick / 3) for tick in ticks if tick % 7]
        for key, ticks in skewed.items()
    }
    expected = [
        (key, len(values), statistics.median(values))
        for key, values in groups.items()
        if values
    ]
    assert (
        collect_sorted(numbering.exact_medians(values_df, ["k"], "v", "t")) == expected
    )


@pytest.mark.parametrize("block_bits", [1, 3, 10])
def test_runs_and_gaps_do_not_depend_on_block_size(rows, skewed, block_bits):
    runs_df = series.find_consecutive_runs(
        rows.withColumn("total", F.col("t")), ["k"], "t", {"total": F.sum}, block_bits
    )
    assert collect_sorted(runs_df) == [
        (key, run[0], run[-1], sum(run))
        for key, ticks in skewed.items()
        for run in runs_of(ticks)
    ]

    missing_ticks = {
        key: sorted(set(range(ticks[0], ticks[-1])) - set(ticks))
        for key, ticks in skewed.items()
    }
    gaps_df = series.find_missing_runs(rows.union(rows), ["k"], "t", block_bits)
    assert collect_sorted(gaps_df) == [
        (key, run[0], run[-1])
        for key, ticks in missing_ticks.items()
        for run in runs_of(ticks)
    ]
