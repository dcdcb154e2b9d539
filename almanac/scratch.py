"""Materialize intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from almanac.session import is_local
from almanac.sources.filesystem import Location, ManagedFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
NO_SUCCESS_MARKER = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}

_scoped_folders: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "made_in_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="almanac-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder on shared storage, deleted when the scratch scope (or, if none, the application) exits."""
    folder = Location(spark, get_shared_folder(spark)).make_subfolder(
        f"almanac-{label}"
    )
    if (scope_folders := _scoped_folders.get()) is None:
        folder.remove_at_exit()
    else:
        scope_folders.append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created inside a ``with`` block or decorated job when it exits."""
    scope_folders: list[ManagedFolder] = []
    token = _scoped_folders.set(scope_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in scope_folders:
            folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and return a DataFrame that reads it back.

    This truncates the lineage and survives executor loss. Downstream reads also benefit from column
    pruning, and the planner can use the actual data size when deciding what to broadcast.
    """
    spark = rows.sparkSession
    folder = create_scratch_folder(spark, "rows")
    rows.write.mode("append").options(**NO_SUCCESS_MARKER).parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def materialize_partitioned(rows: DataFrame, *partition_cols: str) -> DataFrame:
    """Like :func:`materialize`, but partitioned by ``partition_cols`` to enable partition pruning.

    Each task writes one file per partition value that it holds. Empty-string partition values are read back as null.
    """
    spark = rows.sparkSession
    folder = create_scratch_folder(spark, "rows")
    rows.write.mode("append").options(**NO_SUCCESS_MARKER).partitionBy(
        *partition_cols
    ).parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def kept(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within a ``with`` block. Lineage is preserved, so lost partitions can be recomputed."""
    if rows.is_cached:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
