"""Running feed metrics, aggregated in Spark's checkpointed state and published after each micro-batch.

There is no watermark, because late rows must be counted and duplicates dropped no matter how late they
arrive. Metrics are published as totals rather than increments, so publishing is idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from almanac.functions.times import cut_to_hour, to_local_date
from almanac.schemas import TableSpec, columns_of_type
from almanac.sources.http import HTTP_OK, HTTP_SERVER_ERROR_MIN, HTTP_TOO_MANY_REQUESTS
from almanac.sources.store import Store
from almanac.streaming.runner import start_stream
from almanac.weather.quality import MONITORED_MEASURES
from almanac.weather.responses import count_steps

CALL_OUTCOMES = {
    "answered": f"status = {HTTP_OK}",
    "rate_limited": f"status = {HTTP_TOO_MANY_REQUESTS}",
    "server_errors": f"status >= {HTTP_SERVER_ERROR_MIN}",
    "network_errors": "status IS NULL",
    "refused": f"status < {HTTP_SERVER_ERROR_MIN} AND status NOT IN ({HTTP_OK}, {HTTP_TOO_MANY_REQUESTS})",
}
NON_NULL_COUNT_COLUMNS = [f"records_with_{name}" for name in MONITORED_MEASURES]

FEED_QUALITY = TableSpec(
    "feed_quality",
    {
        "feed": "string",
        "run_date": "date",
        **columns_of_type("bigint", ("total_records", *NON_NULL_COUNT_COLUMNS)),
        "quality_score": "double",
    },
    ("feed", "run_date"),
)
FETCH_HEALTH = TableSpec(
    "fetch_health",
    {
        "feed": "string",
        "window_start": "timestamp_ntz",
        **columns_of_type("bigint", ("calls", *CALL_OUTCOMES)),
    },
    ("feed", "window_start"),
)


def watch_feed_quality(
    responses: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Track the count and completeness of forecast steps per feed and run date."""
    # Reduce each response body to counts before the shuffle, so that the bodies are never shuffled.
    step_counts_df = count_steps(
        responses.select("response_id", "feed", "run_ts", "status", "body"),
        MONITORED_MEASURES.values(),
    )
    non_null_totals = (
        F.sum(measure).alias(name)
        for name, measure in zip(NON_NULL_COUNT_COLUMNS, MONITORED_MEASURES.values())
    )
    daily_counts_df = (
        step_counts_df.dropDuplicates(["response_id"])
        .groupBy("feed", to_local_date("run_ts").alias("run_date"))
        .agg(F.sum("steps").alias("total_records"), *non_null_totals)
    )
    score = F.expr(
        f"100D * ({' + '.join(NON_NULL_COUNT_COLUMNS)}) / ({len(NON_NULL_COUNT_COLUMNS)} * total_records)"
    )
    return _publish_updates(
        daily_counts_df.withColumn("quality_score", score), store, FEED_QUALITY, every
    )


def watch_fetch_health(
    responses: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Count forecast API calls by outcome per feed and clock hour."""
    calls_df = responses.select(
        "response_id", "feed", "received_at", "status"
    ).dropDuplicates(["response_id"])
    hourly_counts_df = calls_df.groupBy(
        "feed", cut_to_hour("received_at").alias("window_start")
    ).agg(
        F.count("*").alias("calls"),
        *(
            F.expr(f"count_if({condition}) AS {name}")
            for name, condition in CALL_OUTCOMES.items()
        ),
    )
    return _publish_updates(hourly_counts_df, store, FETCH_HEALTH, every)


def _publish_updates(
    metrics_df: DataFrame, store: Store, spec: TableSpec, every: str | None
) -> StreamingQuery:
    table = store.table(spec).create()

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(batch_df)

    return start_stream(metrics_df, store, spec.name, upsert_batch, every, "update")
