"""Incrementally sessionize station observations into continuous reporting periods as payloads land.

State is kept in two stored tables: the distinct report times, and the sessions, partitioned by end date.
A batch reads only sessions that end no earlier than the session gap before its new report times, and rewrites
only the partitions of the sessions that it merges or extends. Late data is never dropped.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from almanac.operators.lookup import skew_safe_join
from almanac.schemas import LOCAL_ZONE, TableSpec, columns_of_type
from almanac.scratch import materialize, scratch_scope
from almanac.sources.store import Store
from almanac.sources.table import IdempotencyKey, StoredTable
from almanac.streaming.runner import start_stream
from almanac.weather.observations import (
    OBSERVATION_KEY,
    STATION_KEY,
    parse_raw_payloads,
    timed_observations,
)

SESSION_GAP = timedelta(hours=6)

REPORT_TIMES = TableSpec(
    "station_report_times",
    {**columns_of_type("string", STATION_KEY), "observation_time": "timestamp_ntz"},
    OBSERVATION_KEY,
    "observation_time",
)
STATION_SESSIONS = TableSpec(
    "station_sessions",
    {
        **columns_of_type("string", STATION_KEY),
        **columns_of_type("timestamp_ntz", ("session_start", "session_end")),
        "observations": "bigint",
    },
    (*STATION_KEY, "session_end"),
    "session_end",
)


def watch_station_sessions(
    payloads: DataFrame,
    store: Store,
    zone: str = LOCAL_ZONE,
    max_silence: timedelta = SESSION_GAP,
    every: str | None = None,
) -> StreamingQuery:
    """Keep the sessions table up to date. Late data that fills a gap merges the sessions on either side."""
    times_table = store.table(REPORT_TIMES).create()

    @scratch_scope()
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_times_df = materialize(
            timed_observations(parse_raw_payloads(batch_df, zone))
            .select(*OBSERVATION_KEY)
            .distinct()
        )
        new_times_df = materialize(
            batch_times_df.join(
                times_table.read_around(batch_times_df),
                list(OBSERVATION_KEY),
                "left_anti",
            )
        )
        # A batch retried before its times were stored sees them as new; the idempotency key prevents a second merge.
        # All earlier batches are already committed to the checkpoint.
        query_id = store.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        idempotency_key = IdempotencyKey(
            f"{query_id}/{batch_id}", is_recorded=lambda earlier_batch: True
        )
        sessions_table = store.table(STATION_SESSIONS, idempotency_key).create()
        _merge_into_sessions(sessions_table, new_times_df, max_silence)
        times_table.append(new_times_df)

    return start_stream(payloads, store, STATION_SESSIONS.name, process_batch, every)


def _merge_into_sessions(
    sessions_table: StoredTable, new_times_df: DataFrame, max_silence: timedelta
) -> None:
    bounds_df = new_times_df.groupBy(*STATION_KEY).agg(
        (F.min("observation_time") - max_silence).alias("earliest"),
        (F.max("observation_time") + max_silence).alias("latest"),
    )
    num_stations, start_date = bounds_df.selectExpr(
        "count(*)", f"greatest(date(min(earliest)), DATE '{date.min}')"
    ).first()
    if not num_stations:
        return
    affected_df = skew_safe_join(
        sessions_table.read(start_date), bounds_df, STATION_KEY, "inner"
    )
    affected_df = materialize(
        affected_df.where("session_end >= earliest AND session_start <= latest").drop(
            "earliest", "latest"
        )
    )

    new_sessions_df = new_times_df.selectExpr(
        *STATION_KEY, "observation_time", "observation_time", "1L"
    )
    gap_seconds_sql = f"CAST(session_end - session_start AS decimal(18, 6)) + {max_silence.total_seconds()}"
    session_window = F.session_window(
        "session_start", F.expr(f"make_interval(0, 0, 0, 0, 0, 0, {gap_seconds_sql})")
    )
    merged_df = (
        affected_df.union(new_sessions_df)
        .groupBy(*STATION_KEY, session_window)
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("observations").alias("observations"),
        )
    )
    merged_df, join_key = materialize(merged_df.drop("session_window")), list(
        STATION_SESSIONS.key
    )
    sessions_table.rewrite(
        affected_df.union(merged_df),
        lambda existing_df: existing_df.join(
            affected_df, join_key, "left_anti"
        ).unionByName(merged_df),
    )
