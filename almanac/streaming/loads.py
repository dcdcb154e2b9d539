"""Streaming jobs that upsert landed files into tables.

The target table is the only state. Each row is stored with its source ordering columns, and an incoming row
replaces it only if it takes precedence in that order. The result is therefore independent of batch boundaries,
late or duplicate deliveries and replayed batches, and no watermark is needed to drop late data.

A batch only appends the rows that take precedence, so its cost scales with the batch rather than with the stored
partitions. Every ``compact_every`` batches, the day partitions that were appended to are compacted to remove
superseded rows. Invalid input is quarantined once per delivery.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from almanac.operators.frames import ensure_min_parallelism, replace_nan_with_null
from almanac.operators.merge import has_non_null_key
from almanac.prices.dictionary import translate, build_translation_lookup
from almanac.prices.products import QUOTE_COLUMNS, to_product_prices, with_price_date
from almanac.schemas import LOCAL_ZONE, TableSpec, columns_of_type
from almanac.scratch import kept, materialize, scratch_scope
from almanac.session import run_concurrently
from almanac.sources.http import HTTP_OK
from almanac.sources.store import Store
from almanac.streaming.runner import start_stream
from almanac.tables import HOURLY_FORECASTS, OBSERVATIONS
from almanac.weather import observations, responses
from almanac.weather.requests import HOURLY

LIVE_FORECASTS = replace(
    HOURLY_FORECASTS,
    name="weather_forecast_live",
    schema={
        **HOURLY_FORECASTS.schema,
        "run_ts": "timestamp_ntz",
        "response_id": "bigint",
        "block_no": "int",
        "step_no": "int",
    },
    preference=tuple(f"{name} DESC NULLS LAST" for name in responses.STEP_ORDER),
)

LIVE_OBSERVATIONS = replace(
    OBSERVATIONS,
    name="weather_current_live",
    schema={
        **OBSERVATIONS.schema,
        "payload_id": "bigint",
        "station_no": "int",
        "observation_no": "int",
    },
    preference=observations.ARRIVAL_ORDER,
)

LIVE_PRICES = TableSpec(
    "products_price_live",
    {
        "product_id": "string",
        "date": "timestamp_ntz",
        "row_seq": "bigint",
        **columns_of_type("double", ("price_min", "price_max")),
        **columns_of_type("string", ("name_th", "name_en", "unit_th", "unit")),
    },
    ("product_id", "date"),
    "date",
    preference=("row_seq DESC",),
)

COMPACTION_INTERVAL = 100

# A transformation that selects rows from a micro-batch, which is parsed only once.
Selection = Callable[[DataFrame], DataFrame]


def stream_forecasts(
    landed: DataFrame,
    store: Store,
    zone: str = LOCAL_ZONE,
    every: str | None = None,
    compact_every: int = COMPACTION_INTERVAL,
) -> StreamingQuery:
    """Upsert the forecast step from the latest run for each location and hour.

    The table is seeded from the store's hourly table, if there is one. Any streamed step supersedes a seeded row.
    """
    live_table = store.table(LIVE_FORECASTS).create()
    batch_table = store.table(HOURLY_FORECASTS)
    if batch_table.is_loaded() and not live_table.is_loaded():
        live_table.replace(batch_table.read())
    process_batch = _make_batch_loader(
        store,
        LIVE_FORECASTS,
        compact_every,
        parse=lambda batch_df: responses.parse_responses(
            ensure_min_parallelism(batch_df, "response_id"), zone
        ),
        submit=lambda steps_df: responses.add_audit_timestamps(
            steps_df.where("forecast_datetime IS NOT NULL")
        ),
        malformed_bodies=responses.malformed_bodies,
        untimed_steps=responses.untimed_steps,
    )
    responses_df = landed.select(
        "response_id", *responses.FETCH_KEY, "status", "lat", "lon", "body"
    )
    successful_df = responses_df.where(
        (F.col("feed") == HOURLY) & (F.col("status") == HTTP_OK)
    )
    return start_stream(successful_df, store, LIVE_FORECASTS.name, process_batch, every)


def stream_observations(
    landed: DataFrame,
    store: Store,
    zone: str = LOCAL_ZONE,
    every: str | None = None,
    compact_every: int = COMPACTION_INTERVAL,
) -> StreamingQuery:
    """Load deduplicated observations, keeping each from the earliest payload in the log even if it arrives late."""
    process_batch = _make_batch_loader(
        store,
        LIVE_OBSERVATIONS,
        compact_every,
        parse=lambda batch_df: observations.parse_raw_payloads(
            ensure_min_parallelism(batch_df, "payload_id"), zone
        ),
        submit=observations.timed_observations,
        malformed_payloads=observations.malformed_payloads,
        untimed_observations=observations.untimed_observations,
    )
    return start_stream(landed, store, LIVE_OBSERVATIONS.name, process_batch, every)


def stream_prices(
    landed: DataFrame,
    dictionary: DataFrame,
    store: Store,
    every: str | None = None,
    compact_every: int = COMPACTION_INTERVAL,
) -> StreamingQuery:
    """Upsert the latest warehouse price for each product and second, with names and units translated."""
    has_key = has_non_null_key(["product_id", "date_time"])
    # Materialize the lookups, since the dictionary's files may be replaced while the stream is running.
    name_lookup, unit_lookup = (
        materialize(build_translation_lookup(dictionary, field))
        for field in ("name", "unit")
    )

    def translate_prices(batch_df: DataFrame) -> DataFrame:
        quotes_df = with_price_date(
            replace_nan_with_null(batch_df.where(has_key))
        ).withColumnRenamed("product_name", "name_th")
        return to_product_prices(
            translate(quotes_df, name_lookup, "name_th", "name_en"), unit_lookup
        )

    process_batch = _make_batch_loader(
        store,
        LIVE_PRICES,
        compact_every,
        parse=lambda batch_df: batch_df,
        submit=translate_prices,
        prices_without_key=lambda batch_df: batch_df.where(~has_key),
    )
    return start_stream(
        landed.select("row_seq", "product_name", *QUOTE_COLUMNS),
        store,
        LIVE_PRICES.name,
        process_batch,
        every,
    )


def _make_batch_loader(
    store: Store,
    spec: TableSpec,
    compact_every: int,
    parse: Selection,
    submit: Selection,
    **quarantine_rules: Selection,
) -> Callable[[DataFrame, int], None]:
    table = store.table(spec).create()

    @scratch_scope()
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        run = store.run(spec.name, f"batch-{batch_id}")
        with kept(parse(batch_df)) as parsed_df:
            parsed_df.count()
            quarantine_tasks = (
                partial(run.set_aside, name, rule(parsed_df))
                for name, rule in quarantine_rules.items()
            )
            run_concurrently(
                store.spark,
                partial(table.keep_best, submit(parsed_df)),
                *quarantine_tasks,
            )
        if (batch_id + 1) % compact_every == 0:
            table.compact()

    return process_batch
