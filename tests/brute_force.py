"""Brute-force reference implementations of the library's Spark logic, in plain Python."""

from __future__ import annotations

import csv
import io
import json
import math
import re
from collections.abc import Hashable, Iterable
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import pyarrow as pa
import pyarrow.parquet as pq

from almanac.schemas import MAPPING_MAX_LENGTHS


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def parse_number(value: object) -> float | None:
    text = str(value).strip()
    is_number = re.fullmatch(
        r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text
    ) and math.isfinite(float(text))
    return float(text) if is_number else None


def is_located(latitude: float | None, longitude: float | None) -> bool:
    return all(
        coord is not None and math.isfinite(coord) for coord in (latitude, longitude)
    )


def squared_distance(a: tuple[float, float], b: tuple[float, float]) -> float:
    return (a[0] - b[0]) * (a[0] - b[0]) + (a[1] - b[1]) * (a[1] - b[1])


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def find_connected_components(edges: Iterable[tuple[Hashable, Hashable]]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components: dict = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def convert_xml_payloads_to_json(data_dir: str) -> pa.Table:
    """Convert each XML payload to a JSON body, or to null if the XML is malformed."""

    def get_child_elements(element: minidom.Element) -> list[minidom.Element]:
        return [
            child
            for child in element.childNodes
            if child.nodeType == child.ELEMENT_NODE
        ]

    def extract_fields(element: minidom.Element) -> dict:
        return {
            child.tagName: "".join(
                node.data for node in child.childNodes if isinstance(node, minidom.Text)
            )
            for child in reversed(get_child_elements(element))
        }

    def xml_to_json(body: str | None) -> str | None:
        try:
            root = minidom.parseString(body or "").documentElement
        except ExpatError:
            return None
        stations = [
            {
                **extract_fields(station),
                "Observation": [
                    extract_fields(child)
                    for child in get_child_elements(station)
                    if child.tagName == "Observation"
                ],
            }
            for station in root.getElementsByTagName("Station")
            if station.parentNode.tagName == "Stations"
            and station.parentNode is not root
        ]
        return json.dumps({"Stations": stations})

    payloads = read_rows(data_dir, "observation_payloads")
    xml_bodies = {
        row["payload_id"]: row["body"]
        for row in payloads
        if "json" not in (row["content_type"] or "").lower()
    }
    return pa.table(
        {
            "payload_id": pa.array(xml_bodies.keys(), pa.int64()),
            "body": pa.array(map(xml_to_json, xml_bodies.values()), pa.string()),
        }
    )


def loaded_dictionary(data_dir: str) -> pa.Table:
    """Return the mapping list after upserting each valid record from the mapping CSV files, in file order."""
    entries = {row["id"]: row for row in read_rows(data_dir, "mapping_list")}
    files = [
        row for row in read_rows(data_dir, "source_files") if row["kind"] == "mapping"
    ]
    for file in sorted(files, key=lambda row: row["file_id"]):
        text = file["body"].removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}")
        for fields in [
            fields for fields in csv.reader(io.StringIO(text, newline="")) if fields
        ][1:]:
            has_valid_lengths = all(
                len(field) <= limit
                for field, limit in zip(fields, MAPPING_MAX_LENGTHS.values())
            )
            if (
                fields[0]
                and has_valid_lengths
                and len(fields) <= len(MAPPING_MAX_LENGTHS)
            ):
                entries[fields[0]] = {
                    name: field or None
                    for name, field in zip(MAPPING_MAX_LENGTHS, fields)
                }
    return pa.Table.from_pylist(
        list(entries.values()),
        pa.schema((name, pa.string()) for name in MAPPING_MAX_LENGTHS),
    )
