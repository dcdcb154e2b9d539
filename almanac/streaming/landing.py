"""Read landing-zone files as streams."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from almanac.schemas import Schema, to_ddl
from almanac.scratch import create_scratch_folder
from almanac.session import SHUFFLE_PARTITIONS, session_settings


def read_landing_stream(
    spark: SparkSession, folder: str, schema: Schema, files_per_batch: int | None = None
) -> DataFrame:
    """Read existing and newly arriving Parquet files in ``folder`` as a stream with an explicit schema."""
    reader = spark.readStream.schema(to_ddl(schema)).option("recursiveFileLookup", True)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(folder)


def replay(
    log_df: DataFrame,
    arrival_order: Sequence[str],
    start_job: Callable[[DataFrame], StreamingQuery],
    num_batches: int = 3,
    state_partitions: int | None = None,
) -> None:
    """Replay an archived log, unchanged, through a job in about ``num_batches`` micro-batches and await termination.

    Use this to test a streaming job on historical data. Rows that arrived together share a file, but file order
    is not guaranteed. Every state partition writes its own checkpoint files for each batch;
    ``state_partitions`` sets the partition count, which defaults to the session's number of shuffle partitions.
    """
    spark = log_df.sparkSession
    folder = create_scratch_folder(spark, "replay")
    num_partitions = max(spark.sparkContext.defaultParallelism, num_batches)
    log_df.repartitionByRange(num_partitions, *arrival_order).write.mode(
        "append"
    ).parquet(folder)

    num_files = len(spark.read.schema(log_df.schema).parquet(folder).inputFiles())
    stream_df = read_landing_stream(
        spark, folder, dict(log_df.dtypes), max(math.ceil(num_files / num_batches), 1)
    )
    with session_settings(
        spark, {SHUFFLE_PARTITIONS: str(state_partitions)} if state_partitions else {}
    ):
        query = start_job(stream_df)
    query.awaitTermination()
