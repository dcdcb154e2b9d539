"""Entry points for the weather jobs and reports, each runnable on a directory of input tables.

They use the fixed dates and ID lists of one sample week, write only to a scratch store and return their result.
To use other settings or persist the tables, call the underlying functions directly.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.functions.times import local_literal
from almanac.operators import merge
from almanac.operators.frames import union_by_name
from almanac.operators.lookup import skew_safe_join
from almanac.operators.numbering import get_top_rows
from almanac.places.areas import map_locations_to_areas, with_nearest_location
from almanac.places.stations import get_observing_stations, parse_station_entries
from almanac.plans import feed_landing, location_upkeep
from almanac.plans.checked_writes import find_input_violations
from almanac.plans.forecast_migration import migrate_forecasts
from almanac.plans.forecast_run import fetch_and_load
from almanac.plans.observation_load import load_observations
from almanac.plans.observed_weather import load_observed_weather
from almanac.schemas import AUDIT_TIMES, FORECAST_VALUES, POSITION, TableSpec
from almanac.scratch import materialize
from almanac.session import run_concurrently, create_isolated_session
from almanac.sources.catalog_entries import passing_namespace
from almanac.sources.http import CallPolicy, Endpoint, ReplayClient
from almanac.sources.inputs import Inputs
from almanac.sources.store import Run, Store
from almanac.tables import (
    COORDINATES,
    FORECAST_MIRROR,
    FORECAST_RESPONSES,
    GEOCODES,
    HOURLY_FORECASTS,
    OBSERVATIONS,
    OBSERVED_WEATHER,
    TEN_DAY_FORECASTS,
)
from almanac.weather import (
    duplicates,
    locations,
    models,
    neighbours,
    observations,
    outlooks,
    quality,
    responses,
    verification,
    views,
)
from almanac.weather.requests import DAILY, HOURLY, plan_refetch, plan_requests
from almanac.weather.responses import FORECAST_KEY, STEP_ORDER

AS_OF = date(2024, 1, 30)
RUN_TIME = datetime(2024, 1, 30, 7, 30)
ADHOC_IDS = "678, 2994, 2789, 503"
REPLAY_SERVICE = feed_landing.ForecastService(
    "https://forecast.example/{feed}",
    "replay",
    ReplayClient(),
    CallPolicy().unthrottled(),
)

ACTIVE_WITHOUT_FORECASTS_SINCE = """
    WITH served AS (
        SELECT DISTINCT coordinate_id FROM weather_forecast WHERE forecast_datetime >= CAST(:since AS timestamp_ntz)
    )
    SELECT id, latitude, longitude FROM coordinates ANTI JOIN served ON id = coordinate_id WHERE is_active
"""


def _create_store_with_forecasts(inputs: Inputs) -> Store:
    """Create a scratch store seeded with a copy of the stored hourly forecasts."""
    store = Store.scratch(inputs.spark)
    store.table(HOURLY_FORECASTS).replace(inputs["weather_forecast"])
    return store


def _parse_input_calls(
    inputs: Inputs,
    feeds: tuple[str, ...] = (HOURLY,),
    values: tuple[str, ...] = tuple(FORECAST_VALUES),
) -> DataFrame:
    """Parse and materialize the last call of each request for the usable locations, extracting only ``values``."""
    feed_responses = inputs["forecast_responses"].where(F.col("feed").isin(*feeds))
    usable_locations = locations.get_usable_locations(inputs["coordinates"])
    return materialize(
        responses.parse_last_calls(
            feed_responses, usable_locations, values=values
        ).drop("time_text")
    )


def _prepare_run_and_batch(inputs: Inputs, job_name: str) -> tuple[Run, DataFrame]:
    """Return a run on a copy of the hourly table and the batch of accepted hourly steps to load into it."""
    store, calls = run_concurrently(
        inputs.spark,
        lambda: _create_store_with_forecasts(inputs),
        lambda: _parse_input_calls(inputs),
    )
    return store.run(job_name), responses.get_accepted_steps(calls)


def _build_forecast_pairs(inputs: Inputs) -> DataFrame:
    observations_df = observations.deduplicate_observations(
        observations.parse_payloads(inputs["observation_payloads"])
    )
    stations = materialize(
        get_observing_stations(parse_station_entries(inputs["source_files"]))
    )
    return verification.join_observations_to_forecasts(
        observations_df,
        with_nearest_location(stations, inputs["coordinates"]),
        inputs["weather_forecast"],
    )


# Load jobs


def current_observations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all landed station payloads and return the observation table."""
    run = Store.scratch(spark).run("observations")
    load_observations(run, Inputs(spark, data_dir)["observation_payloads"])
    return run.table(OBSERVATIONS).read()


def observed_weather_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the weather per active location and observation time from the five nearest valid stations."""
    inputs = Inputs(spark, data_dir)
    run = Store.scratch(spark).run("observed_weather")
    load_observed_weather(
        run,
        inputs["observation_payloads"],
        inputs["source_files"],
        inputs["coordinates"],
    )
    return run.table(OBSERVED_WEATHER).read()


def migrate_forecast_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the stored forecasts to a table keyed by location, date and hour, and return that table."""
    inputs = Inputs(spark, data_dir)
    return migrate_forecasts(
        Store.scratch(spark).run("migration"),
        inputs["weather_forecast"],
        inputs["coordinates"],
    )


def upsert_listed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly table after an upsert that updates only temperature, humidity, pressure and rain on match."""
    run, steps = _prepare_run_and_batch(Inputs(spark, data_dir), "revise")
    table = run.table(HOURLY_FORECASTS)
    audit_updates = {"updated_at": local_literal(datetime(2024, 2, 4, 7, 30))}
    table.upsert(steps, STEP_ORDER, ["tc", "rh", "slp", "rain"], audit_updates)
    return table.read()


def insert_ignore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly table after inserting only the missing keys, using the first step received for each."""
    run, steps = _prepare_run_and_batch(Inputs(spark, data_dir), "fill_holes")
    table = run.table(HOURLY_FORECASTS)
    run.complete("insert", {"rows_submitted": table.insert_ignore(steps, STEP_ORDER)})
    return table.read()


# Locations and requests


def select_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the locations selected for an explicit ID list, a regular daily run and a location table outage."""
    coordinates = Inputs(spark, data_dir)["coordinates"]
    locations_by_setting = {
        "explicit": locations.resolve_locations(coordinates, "1,3,5"),
        "daily": locations.resolve_locations(coordinates),
        "outage": locations.resolve_locations(coordinates.where("false")),
    }
    return union_by_name(
        df.select(F.lit(setting).alias("setting"), "*")
        for setting, df in locations_by_setting.items()
    )


def set_location_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deactivate all locations without forecasts, then toggle two by ID and return the location table."""
    inputs = Inputs(spark, data_dir)
    table = Store.scratch(spark).table(COORDINATES).replace(inputs["coordinates"])
    ids_without_forecasts = materialize(
        locations.find_ids_without_forecasts(table.read(), inputs["weather_forecast"])
    )
    location_upkeep.set_active(table, ids_without_forecasts, False, RUN_TIME)
    location_upkeep.toggle_active(table, "6,7", RUN_TIME)
    return table.read().drop(*POSITION)


def load_with_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add forecast locations for the places that have none and return the new rows."""
    inputs = Inputs(spark, data_dir)
    table = Store.scratch(spark).table(COORDINATES).replace(inputs["coordinates"])
    return location_upkeep.register_places(table, inputs["places"], RUN_TIME)


def scan_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a SQL query that selects the active locations with no forecasts from February onward."""
    inputs = Inputs(spark, data_dir)
    for name in ("coordinates", "weather_forecast"):
        inputs[name].createOrReplaceTempView(name)
    return locations.read_locations_from_sql(
        spark, ACTIVE_WITHOUT_FORECASTS_SINCE, {"since": "2024-02-01 00:00:00"}
    )


def duplicate_coordinate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each forecast location that has coordinates to a group of duplicates at the same position."""
    return duplicates.group_duplicate_locations(Inputs(spark, data_dir)["coordinates"])


def plan_forecast_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the requests of both feeds for runs at midnight, in the morning and in the last second of the day."""
    run_times = [datetime(2024, 1, 30), RUN_TIME, datetime(2024, 1, 30, 23, 59, 59)]
    return plan_requests(
        locations.get_usable_locations(Inputs(spark, data_dir)["coordinates"]),
        run_times,
    )


def plan_gap_refetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the requests needed to backfill gaps in the active locations' stored time series."""
    inputs = Inputs(spark, data_dir)
    usable_locations = locations.get_usable_locations(
        locations.filter_active(inputs["coordinates"])
    )
    return plan_refetch(
        quality.find_missing_hours(inputs["weather_forecast"]), usable_locations
    )


def fetch_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay every logged request against its recorded responses and return the outcomes."""
    run = Store.scratch(spark).run("forecast_fetch")
    requests = responses.build_replay_requests(
        Inputs(spark, data_dir)["forecast_responses"]
    )
    feed_landing.land_forecasts(run, requests, REPLAY_SERVICE)
    return responses.get_request_outcomes(run.table(FORECAST_RESPONSES).read())


def fetch_and_load_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each logged fetch for five fields with up to four calls per request, and return cost and load metrics."""
    inputs = Inputs(spark, data_dir)
    policy = CallPolicy(max_calls=4, backoff_base=2).unthrottled()
    service = replace(
        REPLAY_SERVICE, policy=policy, fields=("tc", "rh", "rain", "ws10m", "wd10m")
    )
    recorded = responses.build_replay_requests(
        inputs["forecast_responses"], policy
    ).select(*responses.REQUEST_KEY, "recorded")
    return fetch_and_load(
        _create_store_with_forecasts(inputs).run("forecasts"),
        inputs["coordinates"],
        inputs["forecast_responses"],
        service,
        prepare=lambda requests: skew_safe_join(
            requests, recorded, responses.REQUEST_KEY
        ),
    )


def land_live_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the observation, station-list and geocoder jobs on recorded responses and return each request's outcome."""
    inputs = Inputs(spark, data_dir)
    run = Store.scratch(spark).run("live_feeds")
    replay_args = (Endpoint("https://service.example"), ReplayClient())
    station_policy = feed_landing.STATION_POLICY.unthrottled()
    geocoder_policy = feed_landing.GEOCODER_POLICY.unthrottled()
    run.table(GEOCODES).replace(inputs["geocodes"])

    def build_poll_requests(service: str) -> DataFrame:
        recorded = feed_landing.get_recorded_responses(
            inputs["service_answers"], service, station_policy
        )
        return recorded.selectExpr("*", "map('format', 'json') AS parameters")

    def build_geocoder_requests() -> DataFrame:
        recorded = feed_landing.get_recorded_responses(
            inputs["service_answers"], "geocoder", geocoder_policy
        )
        queries = feed_landing.build_geocoder_queries(inputs["places"])
        return skew_safe_join(
            queries, recorded.withColumnRenamed("request", "query_text"), ["query_text"]
        )

    def get_outcomes(service: str) -> DataFrame:
        payload_exprs = (
            f"if(cause IS NULL, {name}, NULL) AS {name}"
            for name in ("content_type", "body")
        )
        outcomes = run.listing(f"{service}_requests").selectExpr(
            f"'{service}' AS service",
            "request",
            "calls",
            "answer_id",
            "cause IS NULL AS landed",
            *payload_exprs,
        )
        return (
            feed_landing.with_first_hit(outcomes).drop("content_type", "body")
            if service == "geocoder"
            else outcomes
        )

    run_concurrently(
        spark,
        lambda: feed_landing.land_observations(
            run, build_poll_requests("observations"), *replay_args, station_policy
        ),
        lambda: feed_landing.land_station_lists(
            run, build_poll_requests("stations"), *replay_args, station_policy
        ),
        lambda: feed_landing.land_geocodes(
            run, build_geocoder_requests(), *replay_args, geocoder_policy
        ),
    )
    return union_by_name(map(get_outcomes, ("observations", "stations", "geocoder")))


# Feed parsing and auditing


def flatten_forecast_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten successful responses into one typed row per location block and time step."""
    return responses.flatten_responses(Inputs(spark, data_dir)["forecast_responses"])


def failed_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's failed locations, with the failure reason and the number of valid steps discarded."""
    calls = responses.parse_last_calls(
        Inputs(spark, data_dir)["forecast_responses"], values=()
    )
    return responses.get_failed_fetches(calls)


def accepted_forecast_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run both loads and return the steps they would submit, excluding fetches with a failed request."""
    steps = responses.get_accepted_steps(
        _parse_input_calls(Inputs(spark, data_dir), (HOURLY, DAILY))
    )
    return steps.selectExpr("feed", *STEP_ORDER, *HOURLY_FORECASTS.schema)


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hourly fetches attempted and the rows inserted, updated or superseded per day."""
    inputs = Inputs(spark, data_dir)
    hourly_responses = inputs["forecast_responses"].where(F.col("feed") == HOURLY)
    return responses.compute_load_metrics(
        hourly_responses,
        _parse_input_calls(inputs, values=()),
        inputs["weather_forecast"],
    )


def forecast_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift: the fields received each day, their value types, and whether the loader stores them."""
    return responses.compute_field_drift(Inputs(spark, data_dir)["forecast_responses"])


def parse_observations_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the JSON station payloads into one row per observation."""
    parsed = observations.parse_payloads(
        Inputs(spark, data_dir)["observation_payloads"], formats=("json",)
    )
    return observations.get_observation_rows(parsed).drop("format")


def parse_observations_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the XML station payloads into one row per observation."""
    parsed = observations.parse_payloads(
        Inputs(spark, data_dir)["observation_payloads"], formats=("xml",)
    )
    return observations.get_observation_rows(parsed).drop("format")


def parse_observations_mixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all station payloads into one row per observation, choosing the format by content type."""
    return observations.get_observation_rows(
        observations.parse_payloads(Inputs(spark, data_dir)["observation_payloads"])
    )


def observation_payload_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each station payload's format, parse status and number of new observations."""
    payloads = Inputs(spark, data_dir)["observation_payloads"]
    parsed = materialize(
        observations.parse_payloads(payloads).drop(
            "time_text", *observations.MEASURE_FIELDS
        )
    )
    return observations.audit_payloads(payloads, parsed)


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all stored forecasts and parsed observations into one weather table."""
    inputs = Inputs(spark, data_dir)
    return observations.union_with_forecasts(
        observations.parse_payloads(inputs["observation_payloads"]),
        inputs["weather_forecast"],
    )


# Data quality


def forecast_data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the completeness of temperature, humidity and pressure per ingestion date over the last week."""
    return views.register_data_quality(
        Inputs(spark, data_dir)["weather_forecast"], AS_OF
    )


def recent_quality_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completeness metrics for the seven most recent ingestion dates."""
    daily_completeness = quality.compute_daily_completeness(
        Inputs(spark, data_dir)["weather_forecast"], AS_OF
    )
    return get_top_rows(daily_completeness, [F.desc("ingestion_date")], 7)


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether last week's loads meet the volume and completeness thresholds."""
    return quality.assess_quality(Inputs(spark, data_dir)["weather_forecast"], AS_OF)


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the weather and price input rows that would violate a constraint of their target table."""
    return find_input_violations(Inputs(spark, data_dir))


def find_orphan_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize, per location, the stored forecasts whose location no longer exists."""
    inputs = Inputs(spark, data_dir)
    return quality.summarize_orphan_forecasts(
        inputs["weather_forecast"], inputs["coordinates"]
    )


def forecast_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of missing hours within each location's time series, for backfilling."""
    return quality.find_missing_hours(Inputs(spark, data_dir)["weather_forecast"])


def forecast_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report forecast freshness and coverage of the next 48 hours for each active location."""
    inputs = Inputs(spark, data_dir)
    return quality.compute_coverage(
        inputs["weather_forecast"], inputs["coordinates"], RUN_TIME
    )


def approx_measure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the range and approximate percentiles of each measure per ingestion date to detect drift."""
    return quality.profile_measures(Inputs(spark, data_dir)["weather_forecast"])


def screen_station_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare temperature, humidity and pressure readings with the concurrent median of the five nearest stations."""
    inputs = Inputs(spark, data_dir)
    screening_config = neighbours.Screening()
    observations_df = observations.deduplicate_observations(
        observations.parse_payloads(inputs["observation_payloads"])
    )
    with_positions = neighbours.add_station_positions(
        observations_df,
        get_observing_stations(parse_station_entries(inputs["source_files"])),
    )
    readings = materialize(
        neighbours.unpivot_readings(with_positions, screening_config.limits)
    )
    return neighbours.screen_readings(readings, screening_config).drop(*POSITION)


def forecast_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error of the stored forecasts against station observations, by province and measure."""
    return verification.compute_forecast_errors(
        _build_forecast_pairs(Inputs(spark, data_dir))
    )


# Serving


def latest_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active locations' forecasts from today onward."""
    inputs = Inputs(spark, data_dir)
    return views.register_latest_forecasts(
        inputs["weather_forecast"], inputs["coordinates"], AS_OF
    )


def first_upcoming_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 100 upcoming forecasts, ordered by location and time."""
    inputs = Inputs(spark, data_dir)
    upcoming = outlooks.get_upcoming_forecasts(
        inputs["weather_forecast"], inputs["coordinates"], AS_OF
    )
    return get_top_rows(
        upcoming.select(
            *FORECAST_KEY, "date", "hour", "location_name", *FORECAST_VALUES
        ),
        FORECAST_KEY,
        100,
    )


def fill_wind_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a 16-point wind label to every stored forecast, keeping any label supplied by the service."""
    return outlooks.add_wind_labels(Inputs(spark, data_dir)["weather_forecast"])


def daily_weather_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stored hourly forecasts to one row per location and day."""
    return outlooks.summarize_by_day(Inputs(spark, data_dir)["weather_forecast"])


def subdistrict_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a three-day outlook for each subdistrict from its nearest active forecast location."""
    inputs = Inputs(spark, data_dir)
    matched_places = with_nearest_location(
        inputs["places"], locations.filter_active(inputs["coordinates"])
    )
    outlook = outlooks.build_place_outlooks(
        matched_places, inputs["weather_forecast"], AS_OF
    )
    return outlook.select(
        "row_no",
        "date",
        "subdistrict",
        "coordinate_id",
        "steps",
        "tc_min",
        "tc_max",
        "rain_total",
    )


def area_daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the stored forecasts by day to province, region and country level."""
    inputs = Inputs(spark, data_dir)
    areas = map_locations_to_areas(
        inputs["coordinates"], inputs["places"], inputs["regions"]
    )
    return outlooks.summarize_by_area(inputs["weather_forecast"], areas)


def ten_day_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily outlook per location from what both loads would store, preferring days with full hourly data."""
    inputs = Inputs(spark, data_dir)
    values = ("tc", "rh", "rain")
    steps = outlooks.filter_from_date(
        responses.get_accepted_steps(
            _parse_input_calls(inputs, (HOURLY, DAILY), values)
        ),
        AS_OF,
    )
    stored_forecasts = inputs["weather_forecast"].select(*FORECAST_KEY, *values)
    hourly_forecasts = merge.upsert(
        stored_forecasts, steps.where(F.col("feed") == HOURLY), FORECAST_KEY, STEP_ORDER
    )
    return outlooks.build_blended_outlook(
        hourly_forecasts,
        responses.get_latest_per_date(steps.where(F.col("feed") == DAILY)),
        AS_OF,
    )


def forecast_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each hourly forecast, including those that the upsert overwrites."""
    calls = _parse_input_calls(Inputs(spark, data_dir), values=("tc", "rain"))
    return outlooks.build_revision_history(responses.get_accepted_steps(calls))


def rain_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the continuous periods of forecast rain at each active location."""
    inputs = Inputs(spark, data_dir)
    return outlooks.rain_spells(inputs["weather_forecast"], inputs["coordinates"])


def place_current_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, for each place, the latest reading from the nearest station that reported in the last six hours."""
    inputs = Inputs(spark, data_dir)
    observations_df = observations.deduplicate_observations(
        observations.parse_payloads(inputs["observation_payloads"])
    )
    stations = get_observing_stations(parse_station_entries(inputs["source_files"]))
    return verification.get_current_weather(
        inputs["places"], stations, observations_df, RUN_TIME
    )


# Models


def learn_temperature_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct forecast temperatures from today onward using each station's historical errors."""
    return models.correct_temperatures(
        _build_forecast_pairs(Inputs(spark, data_dir)), AS_OF
    )


def learn_condition_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a condition code for forecasts from today onward and for earlier ones that lack a code."""
    return models.predict_conditions(Inputs(spark, data_dir)["weather_forecast"], AS_OF)
