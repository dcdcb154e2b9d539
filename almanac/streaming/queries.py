"""Queries that run each streaming job to completion over a replay of its input table."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from almanac.sources.inputs import Inputs
from almanac.sources.store import Store
from almanac.streaming import loads, monitors, sessions
from almanac.streaming.landing import replay
from almanac.tables import HOURLY_FORECASTS, OBSERVATIONS

ARRIVAL_ORDER = {
    "forecast_responses": ("received_at", "response_id"),
    "observation_payloads": ("fetched_at", "payload_id"),
    "daily_product_prices": ("row_seq",),
}


def _replay_into_store(
    inputs: Inputs,
    table_name: str,
    job: Callable[..., StreamingQuery],
    store: Store | None = None,
) -> Store:
    store = store or Store.scratch(inputs.spark)
    parallelism = inputs.spark.sparkContext.defaultParallelism
    replay(
        inputs[table_name],
        ARRIVAL_ORDER[table_name],
        partial(job, store=store),
        state_partitions=parallelism,
    )
    return store


def stream_forecast_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly forecast table after streaming all responses into it, keeping the latest run per key."""
    inputs = Inputs(spark, data_dir)
    store = Store.scratch(spark)
    table = store.table(loads.LIVE_FORECASTS).replace(inputs["weather_forecast"])
    _replay_into_store(inputs, "forecast_responses", loads.stream_forecasts, store)
    return table.read().selectExpr(*HOURLY_FORECASTS.schema)


def stream_observation_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observation table, with each row's payload ID, after streaming all payloads into it."""
    store = _replay_into_store(
        Inputs(spark, data_dir), "observation_payloads", loads.stream_observations
    )
    return (
        store.table(loads.LIVE_OBSERVATIONS)
        .read()
        .selectExpr(*OBSERVATIONS.schema, "payload_id")
    )


def stream_product_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the translated price table after streaming all warehouse rows and restatements into it."""
    inputs = Inputs(spark, data_dir)
    job = partial(loads.stream_prices, dictionary=inputs["mapping_list"])
    return (
        _replay_into_store(inputs, "daily_product_prices", job)
        .table(loads.LIVE_PRICES)
        .read()
    )


def stream_forecast_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final completeness metrics per feed and run date."""
    store = _replay_into_store(
        Inputs(spark, data_dir), "forecast_responses", monitors.watch_feed_quality
    )
    return store.table(monitors.FEED_QUALITY).read()


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final hourly counts of forecast API calls by outcome."""
    store = _replay_into_store(
        Inputs(spark, data_dir), "forecast_responses", monitors.watch_fetch_health
    )
    return store.table(monitors.FETCH_HEALTH).read()


def stream_station_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final sessions (continuous reporting periods) for each station."""
    store = _replay_into_store(
        Inputs(spark, data_dir), "observation_payloads", sessions.watch_station_sessions
    )
    return store.table(sessions.STATION_SESSIONS).read()
