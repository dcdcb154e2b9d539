"""Extract observations from XML station payloads.

Spark's ``from_xml`` parses the standard layout, in which the station list is a direct child of the root. It needs a
fixed path and tolerates some malformed input, so it only receives payloads that a regex confirms are well-formed and
in that layout. The few others, which are malformed or may have stations at any depth, fall back to Python's parser
in the same pass.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from xml.etree import ElementTree

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Limits how many payloads are held in memory as Python objects at a time.
PAYLOAD_BATCH_SIZE = 512

# Regexes for a subset of the XML grammar. The first lists the characters that are illegal in any document.
FORBIDDEN_CHARS = r"\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}"
DECLARATION_PATTERN = (
    r"""(?:<\?xml version="1\.0"(?: encoding="[A-Za-z][\w-]*+")?+ ?\?>)?+"""
)
NAME_PATTERN = r"(?!(?i:xml))[A-Za-z]\w{0,63}+"
ATTRIBUTE_PATTERN = rf"""(?: {NAME_PATTERN}="[^"<&{FORBIDDEN_CHARS}]*+")?+ ?"""
TEXT_PATTERN = rf"(?:[^<>&{FORBIDDEN_CHARS}]++|&(?:amp|lt|gt|quot|apos);|<!\[CDATA\[[^\]{FORBIDDEN_CHARS}]*+]]>)*+"
WHITESPACE_OR_COMMENT_PATTERN = rf"(?:[ \t\r\n]++|<!--[^\-{FORBIDDEN_CHARS}]*+-->)*+"


def extract_observations(
    payloads: DataFrame, station_fields: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Replace ``body`` with ``observations``, an array of structs of raw strings that is null for malformed XML."""
    # Wrapping the match in a generator makes Spark evaluate the regex once, and only after bodies are repartitioned.
    is_standard_layout = (
        F.col("body").rlike(usual_layout([*station_fields, *fields])).eqNullSafe(True)
    )
    flagged_payloads = payloads.withColumn(
        "is_usual", F.explode_outer(F.array(is_standard_layout))
    )
    # Spark evaluates the Python UDF for every row regardless of the branch, so pass null for standard-layout payloads.
    fallback_result = _parse_any(
        F.when(~F.col("is_usual"), F.col("body")), station_fields, fields
    )
    observations = F.when(
        F.col("is_usual"), _parse_usual(F.col("body"), station_fields, fields)
    ).otherwise(fallback_result)
    return flagged_payloads.withColumn("observations", observations).drop(
        "body", "is_usual"
    )


def usual_layout(fields: Sequence[str]) -> str:
    """Build a regex matching a well-formed payload with one station list under its root and text-only fields."""

    def build_element_pattern(name: str, content: str) -> str:
        return f"<{name}{ATTRIBUTE_PATTERN}(?:/>|>{WHITESPACE_OR_COMMENT_PATTERN}(?:{content})*+</{name}>){WHITESPACE_OR_COMMENT_PATTERN}"

    def build_field_pattern(group_name: str) -> str:
        """Match a text-only element. Spark ignores case, so reject names that differ from a known one only by case."""
        name = rf"(?:{'|'.join(fields)})\b|(?!(?i:{'|'.join(fields)}|Stations?|Observation)\b){NAME_PATTERN}"
        return rf"<(?<{group_name}>{name}){ATTRIBUTE_PATTERN}(?:/>|>{TEXT_PATTERN}</\k<{group_name}>>){WHITESPACE_OR_COMMENT_PATTERN}"

    stations_pattern = build_element_pattern(
        "Stations",
        build_element_pattern(
            "Station",
            f"{build_element_pattern('Observation', build_field_pattern('inner'))}|{build_field_pattern('outer')}",
        ),
    )
    return rf"\A{DECLARATION_PATTERN}{WHITESPACE_OR_COMMENT_PATTERN}<(?<root>{NAME_PATTERN}){ATTRIBUTE_PATTERN}>{WHITESPACE_OR_COMMENT_PATTERN}{stations_pattern}</\k<root>>{WHITESPACE_OR_COMMENT_PATTERN}\z"


def _parse_usual(
    body: Column, station_fields: Sequence[str], fields: Sequence[str]
) -> Column:
    """Parse the standard layout with ``from_xml``, reading fields as arrays to keep the first of any repeats."""
    station_ddl, observation_ddl = (
        ", ".join(f"{name} array<string>" for name in names)
        for names in (station_fields, fields)
    )
    schema = f"Stations struct<Station array<struct<{station_ddl}, Observation array<struct<{observation_ddl}>>>>>"

    def build_observation_structs(station: Column, station_no: Column) -> Column:
        return F.transform(
            station["Observation"],
            lambda observation, observation_no: F.struct(
                station_no.alias("station_no"),
                observation_no.alias("observation_no"),
                *(F.get(station[name], 0).alias(name) for name in station_fields),
                *(F.get(observation[name], 0).alias(name) for name in fields),
            ),
        )

    stations = F.from_xml(body, schema, {"excludeAttribute": "true"})["Stations"][
        "Station"
    ]
    return F.coalesce(
        F.flatten(F.array_compact(F.transform(stations, build_observation_structs))),
        F.array(),
    )


def _parse_any(
    body: Column, station_fields: Sequence[str], fields: Sequence[str]
) -> Column:
    index_fields = [(name, pa.int32()) for name in ("station_no", "observation_no")]
    result_type = pa.list_(
        pa.struct(
            index_fields + [(name, pa.string()) for name in (*station_fields, *fields)]
        )
    )

    def parse_payload(text: str) -> list[tuple] | None:
        try:
            root = ElementTree.fromstring(text)
        except ElementTree.ParseError:
            return None
        matched_stations = set(root.iterfind(".//Stations/Station"))
        stations_in_document_order = (
            station for station in root.iter("Station") if station in matched_stations
        )
        return [
            (
                station_no,
                observation_no,
                *map(station.findtext, station_fields),
                *map(observation.findtext, fields),
            )
            for station_no, station in enumerate(stations_in_document_order)
            for observation_no, observation in enumerate(station.findall("Observation"))
        ]

    def parse_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for offset in range(0, len(batch), PAYLOAD_BATCH_SIZE):
                texts = batch.slice(offset, PAYLOAD_BATCH_SIZE).to_pylist()
                yield pa.array(
                    [parse_payload(text) if text else None for text in texts],
                    result_type,
                )

    return F.arrow_udf(parse_batches, from_arrow_type(result_type))(body)
