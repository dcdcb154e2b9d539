"""Call external services and land their raw responses for the parsing jobs."""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from almanac.functions.documents import parse_json_body
from almanac.functions.numbers import parse_number
from almanac.functions.times import to_local_time
from almanac.operators.dedupe import last_per_key, deduplicate_by_id
from almanac.operators.lookup import skew_safe_join
from almanac.operators.numbering import with_row_numbers
from almanac.places.areas import geocoder_query, names_to_geocode
from almanac.schemas import LOCAL_ZONE, MEASURES
from almanac.scratch import (
    materialize,
    materialize_partitioned,
    create_scratch_folder,
    scratch_scope,
)
from almanac.sources.files import read_documents
from almanac.sources.filesystem import Location
from almanac.sources.http import (
    HTTP_OK,
    CallPolicy,
    Client,
    Endpoint,
    HttpClient,
    format_bearer_token,
    call_service,
)
from almanac.sources.store import Run
from almanac.sources.table import StoredTable
from almanac.tables import (
    FORECAST_RESPONSES,
    GEOCODES,
    OBSERVATION_PAYLOADS,
    SOURCE_FILES,
)
from almanac.weather.requests import add_query_parameters
from almanac.weather.responses import FETCH_KEY, REQUEST_KEY

log = logging.getLogger(__name__)

IS_SUCCESSFUL = f"status <=> {HTTP_OK}"
CALL_COUNTS = {
    "made": "count(*)",
    "recorded": "count(log_id)",
    "answered": f"count_if({IS_SUCCESSFUL})",
}

# The station services return the whole country in one slow response. No retries: the next poll covers a failed one.
STATION_POLICY = CallPolicy(max_calls=1, timeout_seconds=300, connections=1)

# Public geocoders have a rate limit of one call per second.
GEOCODER_POLICY = CallPolicy(
    max_calls=5, connections=1, calls_per_second=1, only_timeouts=True
)


@dataclass(frozen=True)
class ForecastService:
    """Forecast API configuration. ``{feed}`` in the URL is a placeholder for ``hourly`` or ``daily``.

    Responses are landed in batches (waves) of about ``wave_requests`` requests, so an interruption loses at most one.
    """

    url: str
    token: str | None = field(repr=False)
    client: Client = HttpClient()
    policy: CallPolicy = CallPolicy()
    fields: Sequence[str] = tuple(MEASURES)
    wave_requests: int = 10_000

    def __post_init__(self) -> None:
        if unknown_fields := set(self.fields) - set(MEASURES):
            raise ValueError(
                f"The forecast tables have no place for the fields {sorted(unknown_fields)}"
            )

    @property
    def has_token(self) -> bool:
        return bool(self.token and self.token.strip())


@scratch_scope()
def land_forecasts(
    run: Run,
    requests: DataFrame,
    service: ForecastService,
    zone: str = LOCAL_ZONE,
    end_at_failure: bool = False,
    plan: DataFrame | None = None,
) -> dict:
    """Send the planned requests that aren't in the response log yet, and append every call to the log.

    The run is skipped if there is no token. With ``end_at_failure``, each fetch sends its requests in time order and
    stops at the first failure, since the load would discard the rest. A ``Retry-After`` header pauses all tasks.
    If ``requests`` only adds columns to a ``plan`` that is cheaper to read, pass it too and it is counted instead.
    """
    if not service.has_token:
        log.warning("Skipping the forecast fetch: there is no token")
        return {"calls": 0, "answered": 0}

    table = run.table(FORECAST_RESPONSES)
    endpoint = Endpoint(
        service.url,
        {
            "Accept": "application/json",
            "Authorization": format_bearer_token(service.token),
        },
    )
    # Batches contain whole fetches and land atomically, so any logged call marks an aborted fetch as already attempted.
    join_key, call_options = (
        (FETCH_KEY, {"series": FETCH_KEY, "order": REQUEST_KEY})
        if end_at_failure
        else (REQUEST_KEY, {})
    )
    plan = requests if plan is None else plan
    landed_keys = table.read_around(plan).select(*join_key).distinct()
    pending_count = skew_safe_join(plan, landed_keys, join_key, "left_anti").count()
    batches = _split_into_waves(
        skew_safe_join(requests, landed_keys, join_key, "left_anti"),
        math.ceil(pending_count / service.wave_requests),
    )
    if service.policy.calls_per_second:
        call_options["hold_folder"] = Location(
            run.spark, create_scratch_folder(run.spark, "holds")
        ).qualified_path

    @scratch_scope()
    def land_batch(batch: DataFrame) -> tuple[int, int]:
        batch_requests = add_query_parameters(batch, service.fields)
        metrics = Observation()
        calls = call_service(
            batch_requests,
            endpoint,
            service.client,
            service.policy,
            zone,
            **call_options,
        )
        # Collect the metrics in the write tasks: Spark counts each write task once, even if it ran twice.
        calls = materialize(
            calls.observe(
                metrics,
                *(
                    F.expr(count_expr).alias(name)
                    for name, count_expr in CALL_COUNTS.items()
                ),
            )
        )
        call_count, recorded_count, success_count = (
            metrics.get[name] for name in CALL_COUNTS
        )
        if recorded_count < call_count:
            _append_to_log(table, calls, [*REQUEST_KEY, "attempt"])
        else:
            table.append(calls.withColumnRenamed("log_id", "response_id"))
        return call_count, success_count

    call_count, success_count = map(sum, zip((0, 0), *map(land_batch, batches)))
    return run.complete(
        "forecast_fetch", {"calls": call_count, "answered": success_count}
    )


def _split_into_waves(requests: DataFrame, count: int) -> Iterable[DataFrame]:
    """Split requests into ``count`` batches by equal hash ranges of the fetch key. Each reads only its own partition."""
    if count < 2:
        return [requests] * count
    unsigned_hash = F.hash(*FETCH_KEY).cast("long") + 2**31
    bucketed = requests.withColumn(
        "wave", F.shiftright((unsigned_hash + 1) * count - 1, 32)
    )
    # Without the shuffle, every task would write a small file for every batch.
    partitioned = materialize_partitioned(bucketed.hint("rebalance", "wave"), "wave")
    return (
        partitioned.where(F.col("wave") == batch_no).drop("wave")
        for batch_no in range(count)
    )


def get_recorded_responses(
    responses: DataFrame, service: str, policy: CallPolicy
) -> DataFrame:
    """Return each recorded ``request`` to a service, with the responses for a ``ReplayClient`` in ``recorded``."""
    attempt_expr = (
        "row_number() OVER (PARTITION BY request ORDER BY answer_id) AS attempt"
    )
    calls = deduplicate_by_id(
        responses.where(F.col("service") == service), "answer_id"
    ).selectExpr("*", attempt_expr)
    response_struct = F.struct(
        F.col("answer_id").alias("log_id"),
        "status",
        "error",
        "received_at",
        "content_type",
        "body",
    )
    allowed_calls = calls.where(F.col("attempt") <= policy.max_calls)
    return allowed_calls.groupBy("request").agg(
        F.sort_array(F.collect_list(response_struct)).alias("recorded")
    )


def build_geocoder_queries(places: DataFrame) -> DataFrame:
    """Return the distinct ``query_text`` values for the provinces and districts in a place list."""
    return names_to_geocode(places).select(
        geocoder_query("name_en").alias("query_text")
    )


@scratch_scope()
def land_geocodes(
    run: Run,
    queries: DataFrame,
    geocoder: Endpoint,
    client: Client = HttpClient(),
    policy: CallPolicy = GEOCODER_POLICY,
) -> dict:
    """Geocode each ``query_text`` that has no cached geocoder result, and save the first hit.

    "Not found" results and hits missing either coordinate are cached with null coordinates. Failed requests and
    responses that aren't JSON arrays are not cached, so the next run retries them.
    """
    cached_queries = (
        run.table(GEOCODES)
        .read()
        .where("origin = 'geocoder'")
        .select("query_text")
        .distinct()
    )
    pending_queries = queries.join(
        cached_queries, "query_text", "left_anti"
    ).withColumnRenamed("query_text", "request")
    requests = pending_queries.selectExpr(
        "*", "map('q', request, 'format', 'json', 'limit', '1') AS parameters"
    )
    send_requests = partial(
        call_service, endpoint=geocoder, client=client, policy=policy
    )
    responses = _fetch_valid_responses(
        run,
        "geocoder",
        requests,
        send_requests,
        "try_cast(document AS array<variant>) IS NOT NULL",
    )
    geocodes = with_first_hit(responses).selectExpr(
        "*", "'geocoder' AS origin", "request AS query_text"
    )
    return run.load_once(
        "geocoder",
        GEOCODES,
        lambda table: _append_to_log(table, geocodes, ["query_text"]),
    )


def with_first_hit(responses: DataFrame) -> DataFrame:
    """Add ``latitude`` and ``longitude`` from the first geocoder hit in ``body``. Both are null if either is missing."""
    parsed_coordinates = {
        name: parse_number(f"try_variant_get(document, '$[0].{name}', 'string')")
        for name in ("lat", "lon")
    }
    coordinate_exprs = (
        "if(lon IS NULL, NULL, lat) AS latitude",
        "if(lat IS NULL, NULL, lon) AS longitude",
    )
    return (
        parse_json_body(responses)
        .withColumns(parsed_coordinates)
        .selectExpr(*responses.columns, *coordinate_exprs)
    )


def build_poll_request(
    spark: SparkSession, parameters: Mapping[str, str] | None = None
) -> DataFrame:
    """Build a single request for services that return all stations in one response."""
    query_params = F.create_map(
        *(F.lit(part) for pair in (parameters or {}).items() for part in pair)
    )
    return spark.sql("SELECT 'poll' AS request").withColumn(
        "parameters", query_params.cast("map<string, string>")
    )


@scratch_scope()
def land_observations(
    run: Run,
    polls: DataFrame,
    feed: Endpoint,
    client: Client = HttpClient(),
    policy: CallPolicy = STATION_POLICY,
    zone: str = LOCAL_ZONE,
) -> dict:
    """Poll the observation feed and append the responses, with their content types, to the payload log."""
    send_requests = partial(
        call_service, endpoint=feed, client=client, policy=policy, zone=zone
    )
    responses = _fetch_valid_responses(
        run, "observations", polls, send_requests
    ).withColumnRenamed("received_at", "fetched_at")
    append_responses = partial(
        _append_to_log, rows=responses, order=["fetched_at", "request"]
    )
    return run.load_once("observation_feed", OBSERVATION_PAYLOADS, append_responses)


@scratch_scope()
def land_station_lists(
    run: Run,
    polls: DataFrame,
    service: Endpoint,
    client: Client = HttpClient(),
    policy: CallPolicy = STATION_POLICY,
) -> dict:
    """Poll the station-list service and append the valid JSON responses to the source files table."""
    send_requests = partial(
        call_service, endpoint=service, client=client, policy=policy
    )
    files = _fetch_valid_responses(
        run, "stations", polls, send_requests, "document IS NOT NULL"
    ).selectExpr(
        "'stations' AS kind",
        "concat('stations/', date(received_at), '/', request) AS file_path",
        "body",
        "request",
    )
    return run.load_once(
        "station_lists",
        SOURCE_FILES,
        lambda table: _append_to_log(table, files, ["request"]),
    )


@scratch_scope()
def land_files(run: Run, kind: str, path: str) -> dict:
    """Append new or changed files under ``path`` to the source files table, oldest first.

    ``kind`` is ``grid``, ``stations`` or ``mapping``. An edited file is landed again as the latest version.
    Paths of files that can't be decoded as text are saved as a side output of the run.
    """
    table = run.table(SOURCE_FILES)
    digest = F.expr("sha2(body, 256) AS digest")
    landed_files = (
        table.read().where(F.col("kind") == kind).select("file_id", "file_path", digest)
    )
    latest_versions = last_per_key(landed_files, ["file_path"], ["file_id"])
    files = materialize(read_documents(run.spark, path)).select(
        "*", F.lit(kind).alias("kind"), digest
    )
    run.set_aside(
        f"undecodable_{kind}_files", files.where("body IS NULL").select("file_path")
    )
    changed_files = files.where("body IS NOT NULL").join(
        latest_versions, ["file_path", "digest"], "left_anti"
    )
    return run.complete(
        f"{kind}_files",
        _append_to_log(table, changed_files, ["modified_at", "file_path"]),
    )


@scratch_scope()
def land_payload_files(run: Run, path: str, zone: str = LOCAL_ZONE) -> dict:
    """Append saved observation feed responses to the payload log. ``.json`` files are JSON; all others are XML.

    Landing a file twice is safe because observations are deduplicated on load. A file that can't be decoded as text
    lands with a null body, and the load reports it as malformed.
    """
    payloads = read_documents(run.spark, path).select(
        "file_path",
        "body",
        to_local_time("modified_at", zone).alias("fetched_at"),
        F.expr(
            "if(file_path ILIKE '%.json', 'application/json', 'application/xml') AS content_type"
        ),
    )
    report = _append_to_log(
        run.table(OBSERVATION_PAYLOADS), payloads, ["fetched_at", "file_path"]
    )
    return run.complete("payload_files", report)


def _fetch_valid_responses(
    run: Run,
    service: str,
    requests: DataFrame,
    send_requests: Callable[[DataFrame], DataFrame],
    valid_condition: str | None = None,
) -> DataFrame:
    """Send the requests once per run and return the valid responses.

    The ``<service>_requests`` side output has every ``request`` with its number of ``calls``, its last response and
    any failure ``cause``. ``valid_condition`` is a SQL predicate on ``document``, for services that must return JSON.
    """

    def fetch_and_validate() -> dict:
        last_attempts = last_per_key(
            materialize(send_requests(requests)), ["request"], ["attempt"]
        )
        outcomes = requests.select("request").join(last_attempts, "request", "left")
        cause_expr = f"""CASE
            WHEN attempt IS NULL THEN 'no_answer'
            WHEN status IS NULL THEN coalesce(error, 'connection')
            WHEN status != {HTTP_OK} THEN concat('status_', status)
            WHEN coalesce(body, '') = '' THEN coalesce(error, 'empty')
            WHEN NOT ({valid_condition or True}) THEN 'malformed'
        END AS cause"""
        response_exprs = (
            "log_id AS answer_id",
            "received_at",
            "lower(coalesce(content_type, '')) AS content_type",
            "body",
        )
        parsed = parse_json_body(outcomes) if valid_condition else outcomes
        run.set_aside(
            f"{service}_requests",
            parsed.selectExpr(
                "request", "nvl(attempt, 0) AS calls", cause_expr, *response_exprs
            ),
        )
        return {
            "failed": run.listing(f"{service}_requests")
            .where("cause IS NOT NULL")
            .count()
        }

    run.once(f"{service}_calls", fetch_and_validate)
    return run.listing(f"{service}_requests").where("cause IS NULL")


def _append_to_log(table: StoredTable, rows: DataFrame, order: Sequence[str]) -> dict:
    """Append rows to a log table with sequential ids that continue from its highest id."""
    numbered = with_row_numbers(
        rows, order, table.spec.id_column, table.highest_id() + 1
    )
    return {"landed": table.append(numbered)}
