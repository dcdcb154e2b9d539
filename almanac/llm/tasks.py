"""Shared helpers for batching rows into NumPy, sizing partitions and checkpointing intermediate results."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almanac.llm.arrays import slice_by_size
from almanac.scratch import get_shared_folder
from almanac.session import session_settings

# Approximate input size per batch. Kept small because intermediate arrays use tens of bytes per byte of text.
BATCH_BYTES = 2**20

SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def batch_slices(
    column: pa.Array | pa.ChunkedArray, size: int = BATCH_BYTES
) -> Iterator[slice]:
    """Yield slices of a text or list column with about ``size`` bytes or elements each. Rows are never split."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    )
    return slice_by_size(length_fn(column).fill_null(0).to_numpy(), size)


def rebatch(batches: Iterable[pa.Array], size: int = BATCH_BYTES) -> Iterator[pa.Array]:
    """Split the Arrow batches of a column into smaller batches using :func:`batch_slices`."""
    return (
        batch[batch_slice]
        for batch in batches
        for batch_slice in batch_slices(batch, size)
    )


def batched_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, size: int = BATCH_BYTES
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to size-limited batches of a text or list column."""

    def apply_in_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(func, rebatch(batches, size))

    return F.arrow_udf(apply_in_batches, return_type)


def to_struct_array(**fields: object) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing existing columns with the same names."""
    field_names = rows.select(struct).schema[0].dataType.names
    return rows.withColumns({name: struct[name] for name in field_names})


def text_hash(text_col: str) -> Column:
    """Return the first 128 bits of the text's SHA-256, for use as a shuffle key. Null hashes as the empty string."""
    return F.unhex(F.substring(F.sha2(F.coalesce(text_col, F.lit("")), 256), 1, 32))


def partition_count(total: int | None, max_per_partition: int) -> int:
    """Return the number of partitions (at least one) needed so that none exceeds ``max_per_partition``."""
    return max(1, math.ceil((total or 0) / max_per_partition))


def truncate_lineage(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to shared storage and clean up the upstream shuffle files.

    Use after stages that shuffle full texts, whose shuffle files would otherwise accumulate on executor disks.
    """
    spark = rows.sparkSession
    checkpoint_dir = get_shared_folder(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    # Spark reads this setting when the DataFrame is created, not when it is executed.
    with session_settings(spark, SHUFFLE_CLEANUP_CONF):
        df_with_cleanup = rows.select("*")
    return df_with_cleanup.checkpoint()
