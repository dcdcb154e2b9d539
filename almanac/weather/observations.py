"""From landed station payloads, JSON or XML, to typed observations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almanac.functions.documents import type_of, with_document
from almanac.functions.numbers import parse_number
from almanac.functions.text import clean_text
from almanac.functions.times import parse_local_time
from almanac.operators.dedupe import first_per_key, without_copies
from almanac.operators.frames import stack
from almanac.schemas import LOCAL_ZONE, typed
from almanac.weather.station_xml import extract_observations

# Column names, and the feed's names for them.
STATION_FIELDS = {"station_name_th": "StationNameThai", "province": "Province"}
TIME_FIELD = "DateTime"
READINGS = {
    "slp": "MeanSeaLevelPressure",
    "tc": "Temperature",
    "max_tc": "MaxTemperature",
    "min_tc": "MinTemperature",
    "rh": "RelativeHumidity",
    "wd10m": "WindDirection",
    "ws10m": "WindSpeed",
    "rain": "Rainfall",
}

# The members under which JSON payloads put their stations and observations, in order of preference.
STATION_MEMBERS = ("Stations", "stations", "data")
OBSERVATION_MEMBERS = ("Observation", "Observations")

STATION = tuple(STATION_FIELDS)
OBSERVATION_KEY = (*STATION, "observation_time")
ARRIVAL_ORDER = ("payload_id", "station_no", "observation_no")
FORMATS = ("json", "xml")


def payload_format() -> Column:
    """``json`` if the content type says so, in any case; everything else is taken for ``xml``."""
    return F.when(F.lower("content_type").contains("json"), "json").otherwise("xml")


def parse_payloads(
    payloads: DataFrame, zone: str = LOCAL_ZONE, formats: tuple[str, ...] = FORMATS
) -> DataFrame:
    """:func:`parse_deliveries` of each payload once, however often it was landed."""
    return parse_deliveries(without_copies(payloads, "payload_id"), zone, formats)


def parse_deliveries(
    payloads: DataFrame, zone: str = LOCAL_ZONE, formats: tuple[str, ...] = FORMATS
) -> DataFrame:
    """The typed observations in each row's body, with its ``format`` and whether it is ``well_formed``.

    No payload is lost: one without observations leaves a row whose ``observation_no`` is null. A body
    that isn't valid UTF-8 is malformed.
    """
    bodies = payloads.select(
        "payload_id",
        payload_format().alias("format"),
        F.try_validate_utf8("body").alias("body"),
    )
    readers = {"json": _json_observations, "xml": _xml_observations}
    untyped = stack(
        readers[name](bodies.where(F.col("format") == name)) for name in formats
    )
    return untyped.select(
        "format",
        "well_formed",
        *ARRIVAL_ORDER,
        *(clean_text(field).alias(name) for name, field in STATION_FIELDS.items()),
        clean_text(TIME_FIELD).alias("time_text"),
        parse_local_time(TIME_FIELD, zone).alias("observation_time"),
        *(parse_number(field).alias(name) for name, field in READINGS.items()),
    )


def _xml_observations(payloads: DataFrame) -> DataFrame:
    found = extract_observations(
        payloads, list(STATION_FIELDS.values()), [TIME_FIELD, *READINGS.values()]
    )
    flagged = found.withColumn("well_formed", F.col("observations").isNotNull())
    return flagged.select(
        "payload_id", "format", "well_formed", F.inline_outer("observations")
    )


def _json_observations(payloads: DataFrame) -> DataFrame:
    station_list = type_of(
        [
            {
                **typed("string", STATION_FIELDS.values()),
                **typed("variant", OBSERVATION_MEMBERS),
            }
        ]
    )
    stations = F.coalesce(
        *(
            F.try_variant_get("document", f"$.{name}", station_list)
            for name in STATION_MEMBERS
        )
    )
    observations = F.coalesce(
        *(_observation_list(f"station.{name}") for name in OBSERVATION_MEMBERS)
    )

    payload = ("payload_id", "format", "well_formed")
    station = (*payload, "station_no", *STATION_FIELDS.values())
    return (
        with_document(payloads)
        .select(
            "payload_id",
            "format",
            F.expr("document IS NOT NULL AS well_formed"),
            stations.alias("stations"),
        )
        .selectExpr(*payload, "posexplode_outer(stations) AS (station_no, station)")
        .select(
            *payload,
            "station_no",
            *(f"station.{field}" for field in STATION_FIELDS.values()),
            observations.alias("list"),
        )
        .selectExpr(*station, "posexplode_outer(list) AS (position, observation)")
        .selectExpr(
            *station,
            "if(observation IS NULL, NULL, position) AS observation_no",
            "observation.*",
        )
    )


def _observation_list(member: str) -> Column:
    """A member's observations: a lone object is one and a scalar is none. Null if it is missing or empty."""
    observation = type_of(typed("string", [TIME_FIELD, *READINGS.values()]))
    return F.expr(f"""CASE
            WHEN try_variant_get({member}, '$[0]') IS NOT NULL
                THEN try_variant_get({member}, '$', 'array<{observation}>')
            WHEN size(try_variant_get({member}, '$', 'map<string, variant>')) > 0
                THEN array(try_variant_get({member}, '$', '{observation}'))
            WHEN to_json({member}) NOT IN ('null', '""', '[]', '{{}}')
                THEN array()
        END""")


def observation_rows(parsed: DataFrame) -> DataFrame:
    """One row per observation, with or without a readable time."""
    return parsed.where("observation_no IS NOT NULL").drop("well_formed")


def untimed_observations(parsed: DataFrame) -> DataFrame:
    """The observations that can't be stored because their time is missing or unreadable."""
    return observation_rows(parsed).where("observation_time IS NULL")


def timed_observations(parsed: DataFrame) -> DataFrame:
    """The observations that can be stored, repeats included."""
    return parsed.where("observation_time IS NOT NULL")


def first_observations(parsed: DataFrame) -> DataFrame:
    """Each station's observation for each time, as it first arrived."""
    return first_per_key(timed_observations(parsed), OBSERVATION_KEY, ARRIVAL_ORDER)


def malformed_payloads(parsed: DataFrame) -> DataFrame:
    """The payloads that aren't well-formed in the format they claim. Their bodies stay in the log."""
    return parsed.where("NOT well_formed").select("payload_id", "format")


def payload_audit(payloads: DataFrame, parsed: DataFrame) -> DataFrame:
    """Per payload: how often it was delivered, whether it parsed, and what became of its observations."""
    deliveries = payloads.groupBy("payload_id").agg(F.count("*").alias("deliveries"))
    inserted = (
        first_observations(parsed)
        .groupBy("payload_id")
        .agg(F.count("*").alias("inserted"))
    )
    contents = parsed.groupBy("payload_id").agg(
        F.first("format").alias("format"),
        F.first("well_formed").alias("well_formed"),
        F.count("observation_no").alias("observations"),
        F.count("observation_time").alias("timed"),
    )
    return (
        deliveries.join(contents, "payload_id")
        .join(inserted, "payload_id", "left")
        .fillna(0, ["inserted"])
        .selectExpr(
            "payload_id",
            "deliveries",
            "format",
            "if(well_formed, if(observations > 0, 'parsed', 'no_rows'), 'malformed') AS outcome",
            "observations",
            "observations - timed AS without_time",
            "inserted",
            "timed - inserted AS repeated",
        )
    )


def with_forecasts(parsed: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Every forecast and every observation in one table, told apart by ``source``."""
    predicted = forecasts.withColumn("source", F.lit("forecast")).withColumnRenamed(
        "forecast_datetime", "valid_time"
    )
    observed = observation_rows(parsed).withColumnsRenamed(
        {"format": "source", "observation_time": "valid_time"}
    )
    return stack([predicted, observed]).select(
        "source", "valid_time", "coordinate_id", *STATION, *READINGS, "cond", "wdfn"
    )
