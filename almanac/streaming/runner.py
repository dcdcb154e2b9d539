"""Start streaming queries that write micro-batches to stored tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from almanac.session import session_settings
from almanac.sources.store import Store

STREAM_SETTINGS = {
    # Without a watermark, state is never evicted, so it must be kept on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Merge sessions within each task before the shuffle to reduce skew from high-volume stations.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}


def start_stream(
    rows: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start the stream called ``name``, or resume it from its checkpoint in the store.

    ``every`` is the trigger interval, such as ``"1 minute"``; without it, the query processes available data and stops.
    The last batch may be replayed after a restart, so ``process_batch`` must be idempotent.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        rows.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    with session_settings(rows.sparkSession, STREAM_SETTINGS):
        return writer.option(
            "checkpointLocation", store.checkpoint_folder(name)
        ).start()
