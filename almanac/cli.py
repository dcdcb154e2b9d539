"""Run the almanac's jobs. Each command prints its report as one line of JSON."""

from __future__ import annotations

import argparse
import json
import logging
import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac import tables
from almanac.catalog import QUERIES
from almanac.plans import feed_landing, forecast_load, location_upkeep
from almanac.plans.forecast_migration import migrate_forecasts
from almanac.plans.forecast_run import Coverage, fetch_and_load
from almanac.plans.location_tables import LocationTables
from almanac.plans.observation_load import load_observations
from almanac.plans.observed_weather import load_observed_weather
from almanac.plans.price_refresh import Copies, refresh_prices
from almanac.plans.price_tables import load_dictionary
from almanac.plans.serving import RULES, Target, copy_to_database
from almanac.plans.warehouse_copy import copy_tables
from almanac.schemas import INPUT_SCHEMAS, LOCAL_ZONE, MEASURES
from almanac.session import build_session
from almanac.sources.http import CallPolicy, Endpoint
from almanac.sources.inputs import Inputs
from almanac.sources.jdbc import Database
from almanac.sources.store import Run, Store
from almanac.sources.table import StoredTable
from almanac.sources.warehouse import SourceTable, Warehouse
from almanac.streaming import loads, monitors, sessions
from almanac.streaming.landing import read_landing_stream
from almanac.weather import views
from almanac.weather.locations import (
    DEFAULT_LOCATION_IDS,
    read_locations_from_database,
    read_locations_from_sql,
    parse_id_list,
    get_run_locations,
)
from almanac.weather.neighbours import NUM_SOURCE_STATIONS, Screening
from almanac.weather.requests import DAILY, HOURLY, Horizon, plan_requests

# Secrets come from the environment, so that they show in no process list.
TOKEN_ENV_VAR = "ALMANAC_FORECAST_TOKEN"
SERVICE_KEYS_ENV_VAR = "ALMANAC_SERVICE_KEYS"

# Inputs that the jobs can also keep themselves. Once the store has one, it is read from there.
STORED_INPUT_TABLES = {
    spec.name: spec
    for spec in (
        tables.COORDINATES,
        tables.HOURLY_FORECASTS,
        tables.FORECAST_RESPONSES,
        tables.OBSERVATION_PAYLOADS,
        tables.SOURCE_FILES,
        tables.GEOCODES,
        tables.MAPPING_LIST,
    )
}

# Each stream, the input whose files it reads, and what else it needs.
STREAMS = {
    "forecasts": (loads.stream_forecasts, "forecast_responses", ["zone"]),
    "observations": (loads.stream_observations, "observation_payloads", ["zone"]),
    "prices": (loads.stream_prices, "daily_product_prices", ["dictionary"]),
    "feed-quality": (monitors.watch_feed_quality, "forecast_responses", []),
    "fetch-health": (monitors.watch_fetch_health, "forecast_responses", []),
    "station-sessions": (
        sessions.watch_station_sessions,
        "observation_payloads",
        ["zone"],
    ),
}


@dataclass(frozen=True)
class Job:
    """What a command works with: its options, its run, and its input tables by name."""

    options: argparse.Namespace
    run: Run

    def __getitem__(self, name: str) -> DataFrame:
        return self.read(name)

    def __contains__(self, name: str) -> bool:
        is_kept = (
            name in STORED_INPUT_TABLES
            and self.run.store.table(STORED_INPUT_TABLES[name]).is_loaded()
        )
        return is_kept or (
            bool(self.options.inputs)
            and name in Inputs(self.run.spark, self.options.inputs)
        )

    def read(self, name: str, since: date | None = None) -> DataFrame:
        """An input from the store if it is there, else from the input folder; of a log, the days from ``since``."""
        spec = STORED_INPUT_TABLES.get(name)
        if spec and (table := self.run.store.table(spec)).is_loaded():
            return table.read(since)
        if not self.options.inputs:
            raise SystemExit(
                f"The store has no table {name}; name a folder that has with --inputs"
            )
        rows = Inputs(self.run.spark, self.options.inputs)[name]
        return (
            rows.where(f"{spec.day_column} >= TIMESTAMP_NTZ '{since}'")
            if since
            else rows
        )

    def stored(self, name: str) -> StoredTable:
        if not (table := self.run.store.loaded_tables().get(name)):
            raise SystemExit(f"The store has no table {name}")
        return table

    def database(self, name: str) -> Database:
        if not (database := Database.configured(self.run.spark, name)):
            raise SystemExit(
                f"Name the database in the setting spark.almanac.{name}.url"
            )
        return database

    def register_views(self, forecasts: str = tables.HOURLY_FORECASTS.name) -> None:
        """Make the input tables, the stored tables and the two monitoring views available to SQL by name."""
        inputs = (
            Inputs(self.run.spark, self.options.inputs).available()
            if self.options.inputs
            else {}
        )
        sources = inputs | {
            name: table.read() for name, table in self.run.store.loaded_tables().items()
        }
        for name, rows in sources.items():
            rows.createOrReplaceTempView(f"`{name}`")
        if forecasts in sources:
            views.register_data_quality(sources[forecasts], self.now.date())
            if "coordinates" in sources:
                views.register_latest_forecasts(
                    sources[forecasts], sources["coordinates"], self.now.date()
                )

    def candidates(self) -> DataFrame:
        """The locations to choose from: the coordinates, or all that a statement gives."""
        spark, options = self.run.spark, self.options
        if options.locations_query:
            rows = read_locations_from_database(
                spark, self.database("locations"), options.locations_query
            )
        elif options.locations_sql:
            self.register_views()
            rows = read_locations_from_sql(spark, options.locations_sql)
        else:
            return self["coordinates"]
        return rows.withColumn("is_active", F.lit(True))

    def forecast_service(self) -> feed_landing.ForecastService:
        options = self.options
        return feed_landing.ForecastService(
            options.url,
            os.environ.get(TOKEN_ENV_VAR),
            policy=CallPolicy(
                options.max_calls,
                options.backoff,
                options.timeout,
                options.pause,
                options.connections,
                options.rate,
            ),
            fields=options.fields,
            wave_requests=options.wave_requests,
        )

    def target_database(self) -> Database | None:
        return self.database("serving") if self.options.to_database else None

    def warehouse(self) -> Warehouse | None:
        database = Database.configured(self.run.spark, "warehouse")
        return database and Warehouse(self.run.spark, database, *self.options.schemas)

    @property
    def horizon(self) -> Horizon:
        return Horizon(
            self.options.hours, self.options.hours_per_request, self.options.days
        )

    @property
    def now(self) -> datetime:
        """The time at which the run began, also when it is resumed."""
        return self.run.start_time(self.options.now, self.options.zone)


def seed(job: Job) -> dict:
    """Fill stored tables from the input tables of the same names, replacing what they hold."""
    if not job.options.inputs:
        raise SystemExit("Name the folder to seed from with --inputs")
    inputs = Inputs(job.run.spark, job.options.inputs)
    return {
        name: job.run.table(STORED_INPUT_TABLES[name])
        .replace(inputs[name])
        .read()
        .count()
        for name in job.options.tables
    }


def fetch(job: Job) -> dict:
    """Call one feed of the forecast service for the chosen locations and land the answers."""
    chosen, source = get_run_locations(job.candidates(), job.options.ids)
    requests = plan_requests(chosen, [job.now], job.horizon).where(
        F.col("feed") == job.options.feed
    )
    report = feed_landing.land_forecasts(
        job.run, requests, job.forecast_service(), job.options.zone
    )
    return {**report, "source": source}


def forecasts(job: Job) -> dict:
    """Fetch both feeds for the chosen locations and load them into the hourly, mirror and ten-day tables."""
    coverage = Coverage(job.options.ids, job.horizon, job.options.zone)
    targets = {
        "names": forecast_load.TableNames(*job.options.tables),
        "database": job.target_database(),
    }
    fetch_and_load(
        job.run, job.candidates(), job.now, job.forecast_service(), coverage, **targets
    )
    return job.run.report("forecast_run")


def land(job: Job) -> dict:
    """Call the observation feed, the station-list service or the geocoder, and land the answers."""
    run, options = job.run, job.options
    endpoint = Endpoint(
        options.url, parameters=json.loads(os.environ.get(SERVICE_KEYS_ENV_VAR, "{}"))
    )
    if options.service == "geocoder":
        return feed_landing.land_geocodes(
            run, feed_landing.build_geocoder_queries(job["places"]), endpoint
        )
    if options.service == "stations":
        return feed_landing.land_station_lists(
            run,
            feed_landing.build_poll_request(run.spark, {"format": "json"}),
            endpoint,
        )
    return feed_landing.land_observations(
        run, feed_landing.build_poll_request(run.spark), endpoint, zone=options.zone
    )


def land_files(job: Job) -> dict:
    """Land new or edited grid, station-list or dictionary files, or saved observation payloads."""
    if job.options.kind == "observations":
        return feed_landing.land_payload_files(
            job.run, job.options.path, job.options.zone
        )
    return feed_landing.land_files(job.run, job.options.kind, job.options.path)


def load_forecasts(job: Job) -> dict:
    """Load landed responses into the hourly table and its mirror, or into the ten-day table."""
    options = job.options
    load = (
        forecast_load.load_hourly_forecasts
        if options.feed == HOURLY
        else forecast_load.load_ten_day_forecasts
    )
    responses = job.read("forecast_responses", options.since)
    targets = dict(
        zip(
            ("target", "mirror"),
            forecast_load.TableNames(*options.tables).by_feed()[options.feed],
        )
    )
    settings = {
        "zone": options.zone,
        "ids": options.ids,
        "policy": CallPolicy(options.max_calls),
    }
    return load(
        job.run,
        responses,
        job["coordinates"],
        database=job.target_database(),
        **targets,
        **settings,
    )


def observations(job: Job) -> dict:
    """Insert the new observations from landed station payloads."""
    return load_observations(
        job.run,
        job.read("observation_payloads", job.options.since),
        zone=job.options.zone,
    )


def observed_weather(job: Job) -> dict:
    """Estimate the weather at every active location from the stations around it, leaving out suspect readings."""
    options = job.options
    limits = {
        **Screening().limits,
        **{name: float(limit) for name, limit in options.limit},
    }
    inputs = (
        job.read("observation_payloads", options.since),
        job["source_files"],
        job["coordinates"],
    )
    return load_observed_weather(
        job.run,
        *inputs,
        options.sources,
        Screening(options.neighbours, limits),
        options.zone,
    )


def cycle(job: Job) -> dict:
    """Load the chosen locations' hourly forecasts, check their quality and drop expired rows."""
    options = job.options
    responses = job.read("forecast_responses", options.since)
    settings = {
        "retention_days": options.keep_days,
        "ids": options.ids,
        "default_ids": DEFAULT_LOCATION_IDS,
    }
    summary = forecast_load.run_ingest_cycle(
        job.run, responses, job["coordinates"], job.now.date(), **settings
    )
    return summary.first().asDict()


def retention(job: Job) -> dict:
    """Delete the forecasts that were loaded too long ago."""
    target = job.stored(job.options.forecasts).spec
    return forecast_load.remove_expired(
        job.run, job.now.date(), job.options.keep_days, target
    )


def compact(job: Job) -> dict:
    """Rewrite the days that a stopped stream added to, without the rows that were superseded."""
    return {"days": job.stored(job.options.table).compact()}


def migrate(job: Job) -> dict:
    """Move the hourly forecasts into the table keyed by location, date and hour."""
    return {
        "rows": migrate_forecasts(
            job.run, job["weather_forecast"], job["coordinates"]
        ).count()
    }


def switch(job: Job) -> dict:
    """Switch stored locations on or off, or toggle them."""
    table = job.run.table(tables.COORDINATES)
    options = job.options
    if options.state == "toggle":
        return {"locations": location_upkeep.toggle_active(table, options.ids, job.now)}
    return {
        "locations": location_upkeep.set_active(
            table, options.ids, options.state == "on", job.now
        )
    }


def prices(job: Job) -> dict:
    """Copy the warehouse's price tables and derive translated products and prices."""
    options = job.options
    skips = {f"skip_{stage}": True for stage in options.skip}
    copies = Copies(options.dimensions, options.facts, options.finished, **skips)
    return refresh_prices(
        job.run, job, options.start, options.end, job.now, copies, job.warehouse()
    )


def dictionary(job: Job) -> dict:
    """Upsert the valid records of the dictionary's CSV files: the landed ones, or those under a path."""
    return load_dictionary(job.run, job.options.path or job["source_files"])


def copy(job: Job) -> dict:
    """Upsert any warehouse tables, with all their columns, into serving tables of the same names."""
    options = job.options
    listed = (options.dimensions, options.facts, options.finished)
    settings = {"database": job.target_database(), "list_changes": options.list_changes}
    return copy_tables(
        job.run, job.warehouse() or job, *listed, options.start, options.end, **settings
    )


def extract(job: Job) -> dict:
    """Upsert the rows of a warehouse table that meet a SQL condition into a serving table."""
    options = job.options
    chosen = {
        "schema": options.schema,
        "condition": options.where,
        "target": options.to,
        "buckets": options.buckets,
    }
    table = replace(SourceTable.parse(options.table, options.dated), **chosen)
    settings = {"database": job.target_database(), "list_changes": options.list_changes}
    return copy_tables(job.run, job.warehouse() or job, [table], **settings)


def share(job: Job) -> dict:
    """Enter the forecast and location tables in Spark's catalog, with views of them that any session can read."""
    options = job.options
    spec = loads.LIVE_FORECASTS if options.live else tables.HOURLY_FORECASTS
    views.register_shared_views(job.run.store, options.namespace, spec, options.zone)
    return {
        "views": [
            f"{options.namespace}.{name}" for name in (views.LATEST, views.QUALITY)
        ]
    }


def publish(job: Job) -> dict:
    """Load a stored table, or some days of it, into the serving database."""
    options = job.options
    table = job.stored(job.options.table)
    spec = replace(
        table.spec,
        name=options.to or options.table,
        key=options.key or table.spec.key,
        day_column=None,
    )
    target = Target(job.database("serving"), spec, options.rule, options.update_columns)
    return copy_to_database(
        job.run,
        table.read(options.start, options.end),
        target,
        options.order or table.spec.key,
    )


def locations(job: Job) -> dict:
    """Build the six location tables and export them as CSV."""
    directory = LocationTables(job.run, job, job.options.output, job.now).refresh()
    return dict(directory.groupBy("table_name").count().collect())


def stream(job: Job) -> dict:
    """Run a streaming job on a folder in which Parquet files land."""
    options = job.options
    start, log, needs = STREAMS[options.name]
    settings = {
        need: options.zone if need == "zone" else job["mapping_list"] for need in needs
    }
    landed = read_landing_stream(
        job.run.spark, options.folder, INPUT_SCHEMAS[log], options.files_per_batch
    )
    query = start(landed, store=job.run.store, every=options.every, **settings)
    query.awaitTermination()
    return {"last_batch": query.lastProgress and query.lastProgress["batchId"]}


def sql(job: Job) -> dict:
    """Run a statement over the tables and the views latest_forecasts and forecast_data_quality."""
    job.register_views(job.options.forecasts)
    result = job.run.spark.sql(job.options.statement)
    _show_or_save(result, job.options.output)
    return {"columns": result.columns}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="almanac", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True, metavar="command")

    def command(work: Callable[[Job], dict]) -> Callable[..., argparse.Action]:
        added = commands.add_parser(
            work.__name__.replace("_", "-"), help=work.__doc__, description=work.__doc__
        )
        added.set_defaults(work=work)
        added.add_argument("--store", required=True, help="folder of the stored tables")
        added.add_argument(
            "--inputs", help="folder of the input tables that the store doesn't keep"
        )
        added.add_argument(
            "--run-id", help="name of the run; repeat it to resume after a stop"
        )
        added.add_argument("--zone", default=LOCAL_ZONE, help="zone of all local times")
        added.add_argument(
            "--now",
            type=datetime.fromisoformat,
            help="local time of the run, if not the clock's",
        )
        return added.add_argument

    feed = {"choices": (HOURLY, DAILY), "default": HOURLY}
    ids = {"type": parse_id_list, "help": "comma-separated location ids"}
    since = {"type": date.fromisoformat, "help": "read the log only from this day on"}
    output = {"help": "new folder to write the result to, as Parquet"}
    keep_days = {"type": int, "default": forecast_load.RETENTION_DAYS}
    max_calls = {
        "type": int,
        "default": CallPolicy.max_calls,
        "help": "most calls per request",
    }
    forecast_table = {
        "default": tables.HOURLY_FORECASTS.name,
        "help": f"table, such as {loads.LIVE_FORECASTS.name}",
    }
    to_database = {
        "action": "store_true",
        "help": "load the serving database in place of the store",
    }
    table_names = {
        "nargs": 3,
        "default": (),
        "metavar": ("HOURLY", "MIRROR", "TEN_DAY"),
        "help": "the tables' names",
    }
    list_changes = {"action": "store_true", "help": "list the changed rows in the run"}
    schemas = {
        "nargs": 2,
        "default": (),
        "metavar": ("SOURCE", "FINISHED"),
        "help": "schemas in the warehouse",
    }

    option = command(seed)
    option("tables", nargs="+", choices=STORED_INPUT_TABLES)

    for work in (fetch, forecasts):
        option = command(work)
        option(
            "url",
            help=f"address of the service; the token is read from {TOKEN_ENV_VAR}",
        )
        option("--ids", **ids)
        option(
            "--locations-sql",
            help="Spark statement that gives the locations' id, latitude and longitude",
        )
        option(
            "--locations-query",
            help="the same for the database in spark.almanac.locations.url to run",
        )
        option(
            "--fields",
            type=_names,
            default=tuple(MEASURES),
            help="comma-separated measures to ask for",
        )
        option(
            "--wave-requests",
            type=int,
            default=feed_landing.ForecastService.wave_requests,
        )
        option("--hours", type=int, default=Horizon.hours)
        option("--hours-per-request", type=int, default=Horizon.hours_per_request)
        option("--days", type=int, default=Horizon.days)
        option("--max-calls", **max_calls)
        option(
            "--backoff",
            type=float,
            default=CallPolicy.backoff_base,
            help="factor by which the waits grow",
        )
        option(
            "--timeout", type=float, default=CallPolicy.timeout_seconds, help="seconds"
        )
        option(
            "--pause",
            type=float,
            default=CallPolicy.pause_seconds,
            help="seconds between a task's requests",
        )
        option("--connections", type=int, help="tasks that call at the same time")
        option(
            "--rate",
            type=float,
            default=CallPolicy.calls_per_second,
            help="calls a second, of all tasks together",
        )
        if work is fetch:
            option("--feed", **feed)
        else:
            option("--to-database", **to_database)
            option("--tables", **table_names)

    option = command(land)
    option("service", choices=("observations", "stations", "geocoder"))
    option(
        "url",
        help=f"address of the service; query keys are read as a JSON object from {SERVICE_KEYS_ENV_VAR}",
    )

    option = command(land_files)
    option("kind", choices=("grid", "stations", "mapping", "observations"))
    option("path")

    option = command(load_forecasts)
    option("--feed", **feed)
    option("--ids", **ids)
    option("--since", **since)
    option("--max-calls", **max_calls)
    option("--to-database", **to_database)
    option("--tables", **table_names)

    option = command(observations)
    option("--since", **since)

    option = command(observed_weather)
    option("--since", **since)
    option(
        "--sources",
        type=int,
        default=NUM_SOURCE_STATIONS,
        help="stations behind each estimate",
    )
    option(
        "--neighbours",
        type=int,
        default=Screening.neighbours,
        help="stations that each reading is checked against",
    )
    option(
        "--limit",
        nargs=2,
        action="append",
        default=[],
        metavar=("MEASURE", "LIMIT"),
        help="how far it may be off",
    )

    option = command(cycle)
    option("--ids", **ids)
    option("--since", **since)
    option("--keep-days", **keep_days)

    option = command(retention)
    option("--keep-days", **keep_days)
    option("--forecasts", **forecast_table)

    option = command(compact)
    option("table")

    command(migrate)

    option = command(switch)
    option("state", choices=("on", "off", "toggle"))
    option("ids", **ids)

    option = command(dictionary)
    option("path", nargs="?")

    listing = {"nargs": "*", "metavar": "NAME[:KEYS[:ORDER[:PERIOD]]]"}
    dated = partial(SourceTable.parse, dated=True)
    for work, usual in ((prices, Copies()), (copy, Copies((), (), ()))):
        option = command(work)
        option(
            "--start",
            type=date.fromisoformat,
            help="first day; prices are by default yesterday's",
        )
        option("--end", type=date.fromisoformat, help="last day")
        option(
            "--dimensions", type=SourceTable.parse, default=usual.dimensions, **listing
        )
        option("--facts", type=dated, default=usual.facts, **listing)
        option("--finished", type=dated, default=usual.finished, **listing)
        option("--schemas", **schemas)
        if work is prices:
            option(
                "--skip",
                nargs="*",
                default=(),
                choices=("dimensions", "facts", "finished"),
            )
        else:
            option("--to-database", **to_database)
            option("--list-changes", **list_changes)

    option = command(extract)
    option("table", metavar=listing["metavar"])
    option("--where", help="SQL condition, which a source database evaluates itself")
    option("--to", help="name of the serving table, if another")
    option("--schema", help="schema of the table, if not the warehouse's source schema")
    option("--schemas", **schemas)
    option(
        "--dated",
        action="store_true",
        help="partition the copy by its first key column, a date or time",
    )
    option(
        "--buckets",
        type=int,
        default=SourceTable.buckets,
        help="key buckets of a new copy that isn't dated",
    )
    option("--to-database", **to_database)
    option("--list-changes", **list_changes)

    option = command(share)
    option("--namespace", default="default")
    option("--live", action="store_true", help="show the stream's forecast table")

    option = command(publish)
    option("table")
    option("--to", help="name of the database table, if another")
    option(
        "--rule",
        choices=RULES,
        default=Target.rule,
        help="what to do with a key that is there already",
    )
    option(
        "--key",
        type=_names,
        help="comma-separated key columns, if not the stored table's",
    )
    option(
        "--order",
        type=_names,
        help="comma-separated columns that order the rows of one key",
    )
    option(
        "--update-columns",
        type=_names,
        help="comma-separated columns that an update overwrites",
    )
    option("--start", type=date.fromisoformat, help="first day")
    option("--end", type=date.fromisoformat, help="last day")

    option = command(locations)
    option("output", help="folder for the CSV tables")

    option = command(stream)
    option("name", choices=STREAMS)
    option("folder")
    option(
        "--every",
        help='keep running with a batch every "1 minute", say; by default stop once caught up',
    )
    option("--files-per-batch", type=int)

    option = command(sql)
    option("statement")
    option("--forecasts", **forecast_table)
    option("--output", **output)

    query = commands.add_parser(
        "query", help="Show or save a ready-made query's result, or list the queries."
    )
    query.add_argument("name", nargs="?", choices=QUERIES, metavar="name")
    query.add_argument("--inputs", help="folder of the input tables")
    query.add_argument("--output", **output)
    return parser


def _names(text: str) -> tuple[str, ...]:
    return tuple(name.strip() for name in text.split(",") if name.strip())


def _show_or_save(result: DataFrame, output: str | None) -> None:
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=40)


def _execute(spark: SparkSession, options: argparse.Namespace) -> None:
    if options.command == "query":
        _show_or_save(QUERIES[options.name](spark, options.inputs), options.output)
    else:
        run = Store(spark, options.store).run(options.command, options.run_id)
        print(json.dumps(options.work(Job(options, run))))


def main(arguments: Sequence[str] | None = None) -> None:
    parser = build_parser()
    options = parser.parse_args(arguments)
    if options.command == "query" and not options.name:
        print("\n".join(f"{name:30}{query.__doc__}" for name, query in QUERIES.items()))
        return
    if options.command == "query" and not options.inputs:
        parser.error("a query needs --inputs")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("almanac").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        f"almanac-{options.command}"
    )
    try:
        _execute(spark, options)
    except AnalysisException as mistake:
        raise SystemExit(f"almanac: {mistake.getMessage()}") from mistake
