"""Size-balanced document sharding using longest-processing-time (LPT) scheduling (Graham, 1969).

Groups of rows that must share a shard are assigned, largest first, to the least-loaded shard. Groups of equal size
are interchangeable, so the heap-based planner iterates over distinct sizes and their counts rather than over groups.
The distinct positive sizes sum to at most the total size, so there are at most ``sqrt(2 * total)`` of them.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almanac.llm.tasks import text_hash
from almanac.operators.lookup import skew_safe_join
from almanac.operators.numbering import with_row_numbers
from almanac.scratch import materialize

RANKS_PER_PAGE = 256


def shard_documents(docs: DataFrame, num_shards: int) -> DataFrame:
    """Run :func:`assign_shards`, grouping by text and weighting by :func:`text_size`. Null text is treated as empty."""
    return assign_shards(docs, num_shards, text_hash("text"), text_size("text"))


def text_size(text_col: str) -> Column:
    """Return the text length in UTF-8 bytes, plus one for the separator."""
    return F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long") + 1


def assign_shards(
    rows: DataFrame, num_shards: int, group: Column, size: Column, order: str = "doc_id"
) -> DataFrame:
    """Add or replace ``shard`` and ``slot``, the row number within the shard sorted by ``order``. Both are 0-based.

    Rows with the same ``group``, including null, share a shard. A null or negative ``size`` is treated as 0.
    Groups of equal size are assigned in key order, and ties in shard load go to the lowest shard number.
    Every row gets its own slot, including duplicate rows and null ids; null ids sort first.
    Empty input returns no rows.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    weight = F.greatest(size.cast("long"), F.lit(0))
    keyed = materialize(
        rows.select(
            F.struct("*").alias("row"), group.alias("group"), weight.alias("size")
        )
    )
    groups = keyed.groupBy("group").agg(F.sum("size").alias("size"))
    ranked = with_row_numbers(
        groups.withColumn("descending", -F.col("size")),
        ["descending", "group"],
        "rank",
        start=0,
    )

    size_counts = (
        ranked.groupBy("size").count().toArrow().sort_by([("size", "descending")])
    )
    plan = np.fromiter(
        plan_shard_ranges(zip(*size_counts.to_pydict().values()), num_shards),
        (np.int64, 3),
    )
    plan = rows.sparkSession.createDataFrame(
        pa.table(list(plan.T), ["first", "last", "shard"])
    )
    pages = plan.withColumn(
        "page",
        F.expr(
            f"explode(sequence(first div {RANKS_PER_PAGE}, last div {RANKS_PER_PAGE}))"
        ),
    )
    assigned = ranked.join(
        pages,
        F.expr(f"rank div {RANKS_PER_PAGE} = page AND rank BETWEEN first AND last"),
    )

    sharded = skew_safe_join(
        keyed, assigned.select("group", "shard"), ["group"]
    ).withColumn("order", F.col("row")[order])
    numbered = with_row_numbers(sharded, ["shard", "order", "group"], "place")
    # Small enough to broadcast: one row per shard.
    shard_offsets = F.broadcast(
        numbered.groupBy("shard").agg(F.min("place").alias("opening"))
    )
    row = (
        F.col("row")
        .withField("shard", F.col("shard").cast("int"))
        .withField("slot", F.expr("place - opening"))
    )
    return (
        numbered.join(shard_offsets, "shard").select(row.alias("row")).select("row.*")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by ``shard``. Each file holds a sorted range of slots."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def plan_shard_ranges(
    size_counts: Iterable[tuple[int, int]], num_shards: int
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(first_rank, last_rank, shard)`` assignments for ``(size, group_count)`` pairs sorted largest first."""
    heap = [(0, shard) for shard in range(num_shards)]
    rank = 0
    for size, count in size_counts:
        group_counts: Counter[int] = Counter()
        while count:
            # Assign in bulk: these shards receive groups round-robin until their loads catch up with the rest.
            least_loaded = [heapq.heappop(heap)]
            while (
                heap
                and len(least_loaded) < count
                and heap[0] < (least_loaded[0][0] + size, least_loaded[0][1])
            ):
                least_loaded.append(heapq.heappop(heap))
            groups_per_shard = count // len(least_loaded)
            if heap and size:
                groups_per_shard = min(
                    groups_per_shard, max(1, (heap[0][0] - least_loaded[-1][0]) // size)
                )
            for load, shard in least_loaded:
                heapq.heappush(heap, (load + groups_per_shard * size, shard))
                group_counts[shard] += groups_per_shard
            count -= groups_per_shard * len(least_loaded)
        for shard, num_groups in group_counts.items():
            yield rank, rank + num_groups - 1, shard
            rank += num_groups
