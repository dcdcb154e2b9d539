"""Helpers for comparing Spark results with DuckDB reference queries over the same tables."""

from __future__ import annotations

import math
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa

from tests import brute_force


@cache
def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a connection with a view per input table, plus two pre-parsed tables for inputs DuckDB cannot parse."""
    connection = duckdb.connect()
    for file in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(file)).create_view(file.stem)
    connection.from_arrow(brute_force.convert_xml_payloads_to_json(data_dir)).create(
        "xml_payloads"
    )
    connection.from_arrow(brute_force.loaded_dictionary(data_dir)).create(
        "loaded_dictionary"
    )
    return connection


def run_reference_query(data_dir: str, query: str) -> pa.Table:
    return connect(data_dir).cursor().sql(query).to_arrow_table()


def find_first_difference(actual: pa.Table, expected: pa.Table) -> str | None:
    """Describe the first schema or row mismatch, ignoring row order. Return None if the tables match."""
    schemas = [
        [(field.name, _type_name(field.type)) for field in table.schema]
        for table in (actual, expected)
    ]
    if schemas[0] != schemas[1]:
        return f"columns {schemas[0]} instead of {schemas[1]}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        if not all(map(_values_match, actual_row, expected_row)):
            return f"row {actual_row} instead of {expected_row}"
    return (
        None
        if actual.num_rows == expected.num_rows
        else f"{actual.num_rows} rows instead of {expected.num_rows}"
    )


def _type_name(data_type: pa.DataType) -> str:
    return (
        f"list<{data_type.value_type}>"
        if pa.types.is_list(data_type)
        else str(data_type)
    )


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Sort rows with floating-point columns last in the sort key, since sums may differ by rounding error."""
    sort_key_indices = sorted(
        range(table.num_columns),
        key=lambda index: pa.types.is_floating(table.field(index).type),
    )
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows, key=lambda row: [repr(row[index]) for index in sort_key_indices]
    )


def _values_match(ours: object, theirs: object) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-10, abs_tol=1e-12) or (
            math.isnan(ours) and math.isnan(theirs)
        )
    return ours == theirs
