"""End-to-end forecast job: select locations, plan requests, fetch and load."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac.operators.frames import conform_to_schema, no_rows, union_by_name
from almanac.operators.lookup import skew_safe_join
from almanac.plans.feed_landing import ForecastService, land_forecasts
from almanac.plans.forecast_load import TableNames, store_newest
from almanac.schemas import LOCAL_ZONE, MEASURES, TableSpec, columns_of_type
from almanac.scratch import materialize, materialize_partitioned, scratch_scope
from almanac.session import run_concurrently, session_settings
from almanac.sources.jdbc import Database
from almanac.sources.store import Run
from almanac.tables import FORECAST_RESPONSES
from almanac.weather import responses
from almanac.weather.locations import Ids, get_run_locations
from almanac.weather.requests import Horizon, plan_fetches, plan_requests
from almanac.weather.responses import FETCH_KEY, REQUEST_KEY

log = logging.getLogger(__name__)

SUMMARY_SCHEMA = {
    "feed": "string",
    "run_ts": "timestamp_ntz",
    "coordinate_id": "bigint",
    "source": "string",
    "calls": "bigint",
    "backoff_seconds": "double",
    "ok": "boolean",
    **columns_of_type("bigint", ("rows_submitted", "rows_stored", "values_stored")),
}


@dataclass(frozen=True)
class Coverage:
    """Scope of a run: the given ``ids``, falling back to the active locations, then to the default locations."""

    ids: Ids | None = None
    horizon: Horizon = Horizon()
    zone: str = LOCAL_ZONE


@scratch_scope()
def fetch_and_load(
    run: Run,
    coordinates: DataFrame,
    schedule: datetime | DataFrame,
    service: ForecastService,
    coverage: Coverage = Coverage(),
    prepare: Callable[[DataFrame], DataFrame] | None = None,
    names: TableNames = TableNames(),
    database: Database | None = None,
) -> DataFrame:
    """Fetch both feeds for the selected locations and upsert the hourly table, its mirror and the ten-day table.

    ``schedule`` is the run time, or a DataFrame of fetches to backfill. ``prepare`` adds any extra columns the
    service's client needs to the planned requests. If ``database`` is given, the three tables are loaded there. A
    restart skips landed requests and must use the same fields and horizon. Returns the run summary with one row per
    fetch, which is empty if there are no locations or no token.
    """
    run.setting("asked_for", (tuple(service.fields), coverage.horizon), None)
    locations, source = get_run_locations(coordinates, coverage.ids)
    if not service.has_token or (locations := materialize(locations)).isEmpty():
        log.warning(
            "Skipping the forecast run: there is no token, or no location is left"
        )
        return _summarise(run, no_rows(run.spark, SUMMARY_SCHEMA), source)

    if isinstance(schedule, DataFrame):
        requests = materialize(
            plan_fetches(
                schedule.select(*FETCH_KEY).distinct(), locations, coverage.horizon
            )
        )
    else:
        requests = plan_requests(locations, [schedule], coverage.horizon)
    land_forecasts(
        run,
        prepare(requests) if prepare else requests,
        service,
        coverage.zone,
        end_at_failure=True,
        plan=requests,
    )

    landed = skew_safe_join(
        run.table(FORECAST_RESPONSES).read_around(requests),
        requests,
        REQUEST_KEY,
        "left_semi",
    )
    calls = _materialize_calls(
        responses.parse_requested_fields(
            landed, service.fields, coverage.zone, service.policy
        )
    )
    fetches = materialize(_fetch_outcomes(requests, calls, service))
    valid_steps = skew_safe_join(
        calls.where("is_timed"), fetches.where("ok"), FETCH_KEY, "left_semi"
    )
    steps = responses.add_audit_timestamps(valid_steps)

    def load_feed(feed: str, targets: list[TableSpec]) -> DataFrame:
        counts = store_newest(
            run,
            steps.where(F.col("feed") == feed),
            targets,
            database,
            _count_stored_per_fetch,
        )
        return counts.withColumn("feed", F.lit(feed))

    *stored_counts, _ = run_concurrently(
        run.spark,
        *(
            partial(load_feed, feed, targets)
            for feed, targets in names.by_feed().items()
        ),
        lambda: run.set_aside(
            "untimed_steps", responses.untimed_steps(calls.where("NOT is_timed"))
        ),
    )
    return _summarise(
        run,
        fetches.join(union_by_name(stored_counts), list(FETCH_KEY), "left").fillna(0),
        source,
    )


def _materialize_calls(calls: DataFrame) -> DataFrame:
    """Materialize parsed calls partitioned by ``feed`` and ``is_timed``, so downstream reads can prune partitions."""
    flagged = calls.withColumn("is_timed", F.col("forecast_datetime").isNotNull())
    # With more concurrent writers than output partitions, tasks skip the sort before writing.
    with session_settings(
        calls.sparkSession, {"spark.sql.maxConcurrentOutputFileWriters": "8"}
    ):
        return materialize_partitioned(flagged, "feed", "is_timed")


def _fetch_outcomes(
    requests: DataFrame, calls: DataFrame, service: ForecastService
) -> DataFrame:
    """Aggregate call metrics per fetch. A fetch is ``ok`` only if every planned request got a well-formed response."""
    by_request = calls.groupBy(*FETCH_KEY, "response_id", "attempts", "well_formed")
    request_stats = by_request.agg(F.count("forecast_datetime").alias("timed"))
    totals = request_stats.groupBy(*FETCH_KEY).agg(
        F.sum("attempts").alias("calls"),
        F.sum(responses.backoff_seconds(service.policy)).alias("backoff_seconds"),
        F.count_if("well_formed").alias("answered"),
        F.sum("timed").alias("timed"),
    )
    outcomes = (
        requests.groupBy(*FETCH_KEY).count().join(totals, list(FETCH_KEY), "left")
    )
    return outcomes.selectExpr(
        "*",
        "answered <=> count AS ok",
        "if(answered <=> count, timed, 0) AS rows_submitted",
    )


def _count_stored_per_fetch(winners: DataFrame) -> DataFrame:
    """Count the rows and non-null measure values per fetch in one feed's stored forecast steps."""
    non_null_count = F.array_size(F.array_compact(F.array(*MEASURES)))
    by_fetch = winners.groupBy("run_ts", "coordinate_id")
    return by_fetch.agg(
        F.count("*").alias("rows_stored"), F.sum(non_null_count).alias("values_stored")
    )


def _summarise(run: Run, fetches: DataFrame, source: str) -> DataFrame:
    run.set_aside(
        "summary",
        conform_to_schema(fetches.withColumn("source", F.lit(source)), SUMMARY_SCHEMA),
    )
    summary = run.listing("summary")
    totals = summary.selectExpr(
        "count_if(ok) AS fetches_ok", "count_if(NOT ok) AS fetches_failed"
    ).first()
    run.complete("forecast_run", {"source": source, **totals.asDict()})
    return summary
