"""Sort-based exact deduplication of document texts.

The normalized texts are range-partitioned on sampled bounds, Spark's external sort makes duplicates adjacent,
and a single pass compares each text byte for byte with the previous one.

The partition key is a text's prefix, checksum and id. This keeps the range bounds small regardless of text length,
and avoids skew from shared prefixes or large duplicate groups, since both can be split across partitions. The
checksum is only used for partitioning and sorting, never to decide equality. Runs at partition boundaries keep
their text, which is used to merge groups that span partitions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almanac.llm.tasks import BATCH_BYTES, batch_slices
from almanac.operators.lookup import skew_safe_join
from almanac.schemas import quoted
from almanac.scratch import materialize

SPLITTER_BYTES = 32

# Matches whitespace that is not already a single space.
UNNORMALIZED_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"

RUN_MARKERS_SCHEMA = (
    "run long, first_id long, opens boolean, digest binary, edge binary"
)


def normalize_text(text: Column | str) -> Column:
    """Collapse each run of ASCII whitespace to one space and return the UTF-8 bytes. Null is treated as empty."""
    return F.regexp_replace(
        F.coalesce(text, F.lit("")), UNNORMALIZED_WHITESPACE_PATTERN, " "
    ).cast("binary")


def exact_duplicate_groups(
    docs: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Assign each document to a group of exact duplicates.

    Returns one row per input row, with ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` (the SHA-256
    of the normalized ``text``). Empty input gives an empty result. Each group keeps the row with the smallest id,
    with null ids sorted last. Null and empty texts are equal. Identical rows each count towards the group size, and
    at most one of them is kept. Other columns are ignored. ``num_partitions`` overrides the session default.
    """
    runs = _assign_duplicate_runs(docs, F.lit(True), num_partitions)
    duplicate_counts = (
        runs.groupBy("run").agg(F.count("*").alias("copies")).where("copies > 1")
    )
    group_size = F.coalesce("copies", F.lit(1)).alias("group_size")
    return skew_safe_join(runs, duplicate_counts, ["run"]).select(
        "doc_id", "keep_id", group_size, "kept", "digest"
    )


def drop_exact_duplicates(
    docs: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Return the rows that :func:`exact_duplicate_groups` keeps, with their original text and columns."""
    return (
        _assign_duplicate_runs(
            docs, F.expr(f"struct({quoted(*docs.columns)})"), num_partitions
        )
        .where("kept")
        .select("carried.*")
    )


def _checksum(content: str) -> Column:
    return F.xxhash64(content)


def _assign_duplicate_runs(
    docs: DataFrame, payload: Column, num_partitions: int | None
) -> DataFrame:
    """Tag each row with a ``run`` id unique to its normalized text, the run's ``keep_id`` and a ``kept`` flag."""
    texts = docs.select(
        F.col("doc_id").cast("long"),
        payload.alias("carried"),
        normalize_text("text").alias("content"),
    )
    keyed = texts.withColumns(
        {
            "head": F.substring("content", 1, SPLITTER_BYTES),
            "checksum": _checksum("content"),
        }
    )
    id_order = F.asc_nulls_last("doc_id")
    partitioned = keyed.repartitionByRange(
        *filter(None, [num_partitions]), "head", "checksum", id_order
    )
    schema = f"{texts.drop('content').schema.toDDL()}, {RUN_MARKERS_SCHEMA}"
    marked = partitioned.sortWithinPartitions(
        "head", "checksum", "content", id_order
    ).mapInArrow(_mark_runs, schema)
    # Materialize, because each job would otherwise sample different range bounds.
    runs = materialize(
        marked.withColumn(
            "run", F.shiftleft(F.spark_partition_id().cast("long"), 40) + F.col("run")
        )
    )

    boundary_runs = (
        runs.where("edge IS NOT NULL").select("edge", "run", "first_id").distinct()
    )
    merged_runs = boundary_runs.groupBy("edge").agg(
        F.min("run").alias("first_run"), F.min("first_id").alias("least_id")
    )
    joined = skew_safe_join(
        runs,
        boundary_runs.join(merged_runs, "edge")
        .where("run > first_run")
        .drop("edge", "first_id"),
        ["run"],
    )
    return joined.selectExpr(
        "doc_id",
        "carried",
        "digest",
        "coalesce(first_run, run) AS run",
        "coalesce(least_id, first_id) AS keep_id",
        "opens AND first_run IS NULL AS kept",
    )


def _mark_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the runs of equal texts in a sorted partition, processing one chunk at a time.

    Only texts that share the partition's first or last ``head`` and ``checksum`` can span partitions. The first row
    of each such run keeps its text as ``edge``, and is buffered until it is known whether the partition ends there.
    """
    last_row = first_row = None
    buffered: list[pa.RecordBatch] = []
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in batch_slices(batch["content"], 8 * BATCH_BYTES)
    ):
        marked = _compare_adjacent_rows(chunk, last_row)
        last_row = marked.take([len(marked) - 1])
        first_row = marked.take([0]) if first_row is None else first_row
        pending, buffered = [*buffered, marked], []
        for rows in pending:
            at_end = pc.and_(rows["opens"], _matches_sort_key(rows, last_row))
            buffered += [rows.filter(at_end)] if pc.any(at_end).as_py() else []
            ready = rows.filter(pc.invert(at_end))
            yield _drop_text_columns(
                ready, pc.and_(ready["opens"], _matches_sort_key(ready, first_row))
            )
    yield from (_drop_text_columns(rows, rows["opens"]) for rows in buffered)


def _compare_adjacent_rows(
    part: pa.RecordBatch, previous_row: pa.RecordBatch | None
) -> pa.RecordBatch:
    """Add each row's run number, first id and digest. ``previous_row`` is the already marked row before ``part``."""
    content = part["content"]
    continues_run = previous_row is not None and content[0].equals(
        previous_row["content"][0]
    )
    is_run_start = np.append(
        True, pc.not_equal(content[1:], content[:-1]).to_numpy(zero_copy_only=False)
    )
    starts = np.flatnonzero(is_run_start)
    run_ids = np.cumsum(is_run_start) - 1
    first_ids = part["doc_id"].take(starts)
    if continues_run:
        is_run_start[0], first_ids = False, pa.concat_arrays(
            [previous_row["first_id"], first_ids[1:]]
        )
    digests = pa.array(
        [hashlib.sha256(content[start].as_buffer()).digest() for start in starts],
        pa.binary(),
    )
    run_offset = (
        0
        if previous_row is None
        else previous_row["run"][0].as_py() + (not continues_run)
    )
    markers = {
        "run": run_ids + run_offset,
        "first_id": first_ids.take(run_ids),
        "opens": is_run_start,
        "digest": digests.take(run_ids),
    }
    return pa.record_batch({**dict(zip(part.column_names, part.columns)), **markers})


def _matches_sort_key(rows: pa.RecordBatch, one: pa.RecordBatch) -> pa.Array:
    return pc.and_(
        *(pc.equal(rows[name], one[name][0]) for name in ("head", "checksum"))
    )


def _drop_text_columns(rows: pa.RecordBatch, is_boundary: pa.Array) -> pa.RecordBatch:
    boundary_text = pc.if_else(is_boundary, rows["content"], None)
    return rows.drop_columns(["content", "head", "checksum"]).append_column(
        "edge", boundary_text
    )
