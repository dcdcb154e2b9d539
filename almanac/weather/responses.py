"""From the log of calls to the forecast service to typed forecast steps.

A *fetch* is one run's work for one location and feed. It consists of *requests*, each of which ends
with its last *call*. A body holds location *blocks*, which hold time *steps*. A fetch counts only as a
whole: if one request fails, the location gets nothing from that run.
"""

from __future__ import annotations

from collections.abc import Collection
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almanac.functions.documents import JsonSchema, json_type, parse_json_body
from almanac.functions.numbers import finite_or_null, whole_number
from almanac.functions.times import cut_to_second, to_local_date, parse_local_time
from almanac.functions.wind import wind_label
from almanac.operators.dedupe import first_per_key, last_per_key, deduplicate_by_id
from almanac.operators.lookup import skew_safe_join
from almanac.schemas import (
    AUDIT_TIMES,
    FORECAST_VALUES,
    LOCAL_ZONE,
    MEASURES,
    columns_of_type,
)
from almanac.sources.http import (
    HTTP_OK,
    HTTP_SERVER_ERROR_MIN,
    HTTP_TOO_MANY_REQUESTS,
    CallPolicy,
)

FETCH_KEY = ("feed", "run_ts", "coordinate_id")
REQUEST_KEY = (*FETCH_KEY, "request_date", "request_hour")
FORECAST_KEY = ("coordinate_id", "forecast_datetime")

# Of two steps for one time, the later in this order is the newer forecast.
STEP_ORDER = ("run_ts", "response_id", "block_no", "step_no")


def get_allowed_calls(
    responses: DataFrame, policy: CallPolicy = CallPolicy()
) -> DataFrame:
    """The first calls of each request, as many as the policy allows, numbered in ``attempts``. Reads no body."""
    calls = responses.selectExpr("response_id", *REQUEST_KEY, "status").distinct()
    attempts = f"row_number() OVER (PARTITION BY {', '.join(REQUEST_KEY)} ORDER BY response_id) AS attempts"
    return calls.selectExpr("*", attempts).where(f"attempts <= {policy.max_calls}")


def get_last_calls(
    responses: DataFrame, policy: CallPolicy = CallPolicy()
) -> DataFrame:
    """The call that ended each request: the first not worth repeating, else the last one allowed."""
    is_final = (
        f"status != {HTTP_TOO_MANY_REQUESTS} AND status < {HTTP_SERVER_ERROR_MIN}"
    )
    order = [f"if({is_final}, attempts, NULL) NULLS LAST", "attempts DESC"]
    return first_per_key(get_allowed_calls(responses, policy), REQUEST_KEY, order)


def get_request_outcomes(
    responses: DataFrame, policy: CallPolicy = CallPolicy()
) -> DataFrame:
    """One row per request: its last call, whether that gave a JSON object, and the waits due before it."""
    # Bodies are judged where they are read, so that only the verdicts are shuffled.
    judged = parse_json_body(responses, shape={}).withColumn(
        "ok", F.col("document").isNotNull()
    )
    calls = _join_response_bodies(get_last_calls(responses, policy), judged, ["ok"])
    ok = F.expr("ok IS TRUE AS ok")
    waited = backoff_seconds(policy).alias("backoff_seconds")
    return calls.select("response_id", *REQUEST_KEY, "attempts", "status", ok, waited)


def backoff_seconds(policy: CallPolicy) -> Column:
    """The waits that are due between as many calls as ``attempts`` says."""
    waited = list(
        accumulate(
            (policy.backoff(attempt) for attempt in range(1, policy.max_calls)),
            initial=0.0,
        )
    )
    return F.element_at(F.lit(waited), F.col("attempts"))


def get_successful_responses(responses: DataFrame) -> DataFrame:
    """The responses with status 200, once each however often they were landed."""
    return deduplicate_by_id(responses.where(F.col("status") == HTTP_OK), "response_id")


def _join_response_bodies(
    calls: DataFrame,
    responses: DataFrame,
    parts: Collection[str] = ("lat", "lon", "body"),
) -> DataFrame:
    """Bodies are the bulk of the log, so they are read once, and lose their copies in the shuffle that joins them."""
    bodies = responses.where(F.col("status") == HTTP_OK).select("response_id", *parts)
    return first_per_key(
        calls.hint("shuffle_hash").join(bodies, "response_id", "left"),
        ["response_id"],
        ["attempts"],
    )


def _build_body_shape(data: JsonSchema) -> dict[str, JsonSchema]:
    block = {
        "location": {"lat": "double", "lon": "double"},
        "forecasts": [{"time": "string", "data": data}],
    }
    return {"WeatherForecasts": [block]}


def _explode_steps(responses: DataFrame, data: JsonSchema) -> DataFrame:
    """Turn each body into rows with ``well_formed``, ``location`` and ``step``, null where it has none."""
    kept = [name for name in responses.columns if name != "body"]
    return (
        parse_json_body(responses, _build_body_shape(data))
        .selectExpr(
            *kept,
            "document IS NOT NULL AS well_formed",
            "document.WeatherForecasts AS blocks",
        )
        .selectExpr(
            "* EXCEPT (blocks)", "posexplode_outer(blocks) AS (block_no, block)"
        )
        .selectExpr("* EXCEPT (block)", "block.*")
        .selectExpr(
            "* EXCEPT (forecasts)", "posexplode_outer(forecasts) AS (step_no, step)"
        )
    )


def parse_responses(
    responses: DataFrame,
    zone: str = LOCAL_ZONE,
    values: Collection[str] = FORECAST_VALUES,
) -> DataFrame:
    """Replace each body by its typed steps, with ``well_formed`` saying whether it was a JSON object.

    No response is lost: one without steps leaves a row whose ``step_no`` is null. A bad value spoils
    only itself. Asking for fewer ``values`` makes parsing faster; ``wdfn`` needs ``wd10m``.
    """
    measures = [name for name in values if name in MEASURES]
    steps = _explode_steps(
        responses, {**columns_of_type("double", measures), "wdfn": "string"}
    ).withColumns(
        {
            "step_no": F.expr("if(step IS NULL, NULL, step_no)"),
            **{
                name: F.coalesce(finite_or_null(f"location.{name}"), name)
                for name in ("lat", "lon")
            },
            "time_text": F.expr("step.time"),
            "forecast_datetime": parse_local_time("step.time", zone),
            **{name: finite_or_null(f"step.data.{name}") for name in measures},
        }
    )
    derived = {
        "cond": whole_number("cond"),
        "wdfn": wind_label("step.data.wdfn", "wd10m"),
    }
    return steps.withColumns(
        {name: derived[name] for name in derived if name in values}
    ).drop("location", "step")


def flatten_responses(responses: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """One typed row per step of every answered response, whatever became of its fetch."""
    steps = parse_responses(get_successful_responses(responses), zone).where(
        "step_no IS NOT NULL"
    )
    return steps.selectExpr(
        "response_id",
        "block_no",
        "step_no",
        *FETCH_KEY,
        "lat",
        "lon",
        "forecast_datetime",
        *FORECAST_VALUES,
    )


def count_steps(responses: DataFrame, measures: Collection[str]) -> DataFrame:
    """Replace each answered body by the number of its ``steps`` and, per measure, of those that have a value."""
    documents = parse_json_body(
        responses.where(f"status = {HTTP_OK}"),
        _build_body_shape(columns_of_type("double", measures)),
    )
    steps = documents.selectExpr(
        "*", "flatten(array_compact(document.WeatherForecasts.forecasts)) AS steps"
    )
    counts = {
        name: F.expr(
            f"size(filter(steps.data.{name}, value -> abs(value) < double('inf')))"
        )
        for name in measures
    }
    counted = steps.withColumns({**counts, "steps": F.size(F.array_compact("steps"))})
    return counted.where("steps > 0").drop("body", "document")


def filter_by_locations(rows: DataFrame, locations: DataFrame) -> DataFrame:
    """The rows whose ``coordinate_id`` is one of the locations."""
    return skew_safe_join(
        rows,
        locations.selectExpr("id AS coordinate_id"),
        ["coordinate_id"],
        "left_semi",
    )


def parse_last_calls(
    responses: DataFrame,
    locations: DataFrame | None = None,
    zone: str = LOCAL_ZONE,
    values: Collection[str] = FORECAST_VALUES,
    policy: CallPolicy = CallPolicy(),
) -> DataFrame:
    """:func:`parse_responses` of the call that ended each request, for all locations or the given ones.

    The functions below start from this frame and read it more than once, so materialize it first.
    """
    calls = get_last_calls(
        responses if locations is None else filter_by_locations(responses, locations),
        policy,
    )
    with_bodies = _join_response_bodies(
        calls.drop("request_date", "request_hour"), responses
    )
    return parse_responses(with_bodies, zone, values).drop("lat", "lon")


def parse_requested_fields(
    responses: DataFrame, fields: Collection[str], zone: str, policy: CallPolicy
) -> DataFrame:
    """:func:`parse_last_calls` with every value, as if the service had sent only the requested ``fields``."""
    calls = parse_last_calls(responses, zone=zone, values=fields, policy=policy)
    unrequested = {
        name: F.lit(None).cast(kind)
        for name, kind in FORECAST_VALUES.items()
        if name not in fields
    }
    return calls.withColumns(unrequested).withColumn(
        "wdfn", wind_label("wdfn", "wd10m")
    )


def compute_fetch_status(calls: DataFrame) -> DataFrame:
    """One row per fetch: whether it is ``ok`` throughout, and its ``timed_steps``."""
    return calls.groupBy(*FETCH_KEY).agg(
        F.bool_and("well_formed").alias("ok"),
        F.count("forecast_datetime").alias("timed_steps"),
    )


def get_accepted_steps(calls: DataFrame) -> DataFrame:
    """The steps with a time from the fetches in which nothing failed, stamped with their run's time."""
    failed = calls.where("NOT well_formed").select(*FETCH_KEY).distinct()
    return add_audit_timestamps(
        skew_safe_join(
            calls.where("forecast_datetime IS NOT NULL"), failed, FETCH_KEY, "left_anti"
        )
    )


def get_latest_per_date(steps: DataFrame) -> DataFrame:
    """The newest step per location and local ``forecast_date``, which is what the ten-day table holds."""
    dated = steps.withColumn("forecast_date", to_local_date("forecast_datetime"))
    return last_per_key(dated, ["coordinate_id", "forecast_date"], STEP_ORDER)


def add_audit_timestamps(steps: DataFrame) -> DataFrame:
    """Steps with both audit times set to their run's start, in whole seconds."""
    return steps.withColumns(dict.fromkeys(AUDIT_TIMES, cut_to_second("run_ts")))


def malformed_bodies(parsed: DataFrame) -> DataFrame:
    """The responses whose body isn't a JSON object. The bodies themselves stay in the log."""
    return parsed.where("NOT well_formed").select("response_id", *FETCH_KEY)


def untimed_steps(calls: DataFrame) -> DataFrame:
    """The steps that can't be stored because their time is missing or unreadable."""
    steps = calls.where("step_no IS NOT NULL AND forecast_datetime IS NULL")
    return steps.select(*FETCH_KEY, "response_id", "block_no", "step_no", "time_text")


def get_failed_fetches(calls: DataFrame) -> DataFrame:
    """One row per fetch with a failed request: the first failure's cause and the good steps lost with it."""
    requests = calls.groupBy(
        *FETCH_KEY, "response_id", "status", "attempts", "well_formed"
    ).agg(F.count("step_no").alias("steps"))
    fetches = requests.groupBy(*FETCH_KEY).agg(
        F.count("*").alias("requests"),
        F.expr("count_if(NOT well_formed) AS failed_requests"),
        F.expr(
            "min(struct(response_id, status, attempts)) FILTER (WHERE NOT well_formed) AS failure"
        ),
        F.sum("steps").alias("discarded_steps"),
    )
    status = F.col("failure.status")
    reason = (
        F.when(status.isNull(), "network")
        .when(status == HTTP_TOO_MANY_REQUESTS, "rate_limited")
        .when(status >= HTTP_SERVER_ERROR_MIN, "server_error")
        .when(status == HTTP_OK, "bad_body")
        .otherwise("refused")
    )
    return fetches.where("failed_requests > 0").select(
        *FETCH_KEY,
        "requests",
        "failed_requests",
        status,
        "failure.attempts",
        reason.alias("reason"),
        "discarded_steps",
    )


def compute_load_metrics(
    responses: DataFrame, calls: DataFrame, stored: DataFrame
) -> DataFrame:
    """Per run date, the fetches in ``responses`` and what loading ``calls`` into ``stored`` makes of their steps."""
    run_date = to_local_date("run_ts").alias("run_date")
    tried = (
        responses.select(*FETCH_KEY)
        .distinct()
        .groupBy(run_date)
        .agg(F.count("*").alias("fetches"))
    )
    accepted = (
        compute_fetch_status(calls)
        .where("ok")
        .groupBy(run_date)
        .agg(
            F.count("*").alias("accepted_fetches"),
            F.sum("timed_steps").alias("rows_submitted"),
        )
    )
    won = (
        last_per_key(get_accepted_steps(calls), FORECAST_KEY, STEP_ORDER)
        .join(
            stored.selectExpr(*FORECAST_KEY, "true AS was_stored"),
            list(FORECAST_KEY),
            "left",
        )
        .groupBy(run_date)
        .agg(
            F.expr("count_if(was_stored IS NULL) AS rows_inserted"),
            F.count("was_stored").alias("rows_updated"),
        )
    )
    accounts = (
        tried.join(accepted, "run_date", "left").join(won, "run_date", "left").fillna(0)
    )
    return accounts.withColumn(
        "rows_superseded", F.expr("rows_submitted - rows_inserted - rows_updated")
    )


def compute_field_drift(responses: DataFrame) -> DataFrame:
    """Per feed, run date and member of the steps' data: how often it came, and as what kind of value."""
    bodies = get_successful_responses(responses).selectExpr(
        "feed", "date(run_ts) AS run_date", "body"
    )
    members = _explode_steps(bodies, "variant").selectExpr(
        "feed",
        "run_date",
        "explode(try_cast(step.data AS map<string, variant>)) AS (field, value)",
    )
    kinds = members.groupBy(
        "feed", "run_date", "field", json_type("value").alias("kind")
    ).count()
    tallies = {
        "steps": "true",
        "null_values": "kind = 'null'",
        "number_values": "kind = 'number'",
        "text_values": "kind = 'text'",
        "other_values": "kind NOT IN ('null', 'number', 'text')",
    }
    return (
        kinds.groupBy("feed", "run_date", "field")
        .agg(
            *(
                F.expr(f"sum(if({condition}, count, 0)) AS {name}")
                for name, condition in tallies.items()
            )
        )
        .withColumn("stored", F.col("field").isin(*FORECAST_VALUES))
    )


def build_replay_requests(
    responses: DataFrame, policy: CallPolicy = CallPolicy()
) -> DataFrame:
    """The requests behind a log, each with the answers that a ``ReplayClient`` is to give in ``recorded``."""
    allowed = get_allowed_calls(responses, policy).hint("shuffle_hash")
    calls = deduplicate_by_id(responses, "response_id").join(
        allowed, "response_id", "left_semi"
    )
    answer = F.struct(
        F.col("response_id").alias("log_id"), "status", "error", "received_at", "body"
    )
    return calls.groupBy(*REQUEST_KEY).agg(
        *(
            F.min_by(name, "response_id").alias(name)
            for name in ("lat", "lon", "duration")
        ),
        F.sort_array(F.collect_list(answer)).alias("recorded"),
    )
