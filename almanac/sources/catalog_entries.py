"""Register Parquet folders in the Spark catalog. All tables are external, so dropping one deletes no files."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from almanac.schemas import Schema, to_ddl
from almanac.scratch import create_scratch_folder
from almanac.sources.filesystem import Location

FOLDER_PROPERTY = "almanac.folder"


def register_external_table(
    name: str, folder: Location, schema: Schema, layout_clause: str = ""
) -> None:
    """Create the external table ``name`` over ``folder``, or add any missing columns if it already exists.

    Partitions are discovered whenever the table is resolved, so writers don't need to update the catalog.
    Raises ``ValueError`` if a table with that name exists but wasn't registered for ``folder``.
    """
    spark = folder.spark
    path = _sql_string_literal(folder.qualified_path)
    if not spark.catalog.tableExists(name):
        location_clause = (
            f"LOCATION {path} TBLPROPERTIES ('{FOLDER_PROPERTY}' = {path})"
        )
        spark.sql(
            f"CREATE TABLE {name} ({to_ddl(schema)}) USING parquet {layout_clause} {location_clause}"
        )
        return
    if (
        spark.sql(f"SHOW TBLPROPERTIES {name} ('{FOLDER_PROPERTY}')").first().value
        != folder.qualified_path
    ):
        raise ValueError(f"The catalog's table {name} is not the one in {folder.path}")
    existing_cols = spark.table(name).columns
    if missing_cols := {
        column: data_type
        for column, data_type in schema.items()
        if column not in existing_cols
    }:
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({to_ddl(missing_cols)})")


@contextmanager
def passing_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for a temporary external table, and drop the table on exit."""
    name = f"almanac_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


@contextmanager
def passing_namespace(spark: SparkSession) -> Iterator[str]:
    """Create a temporary namespace in scratch storage, and drop it along with its tables on exit."""
    name = f"almanac_{uuid.uuid4().hex}"
    folder = Location(spark, create_scratch_folder(spark, "namespace"))
    spark.sql(
        f"CREATE NAMESPACE {name} LOCATION {_sql_string_literal(folder.qualified_path)}"
    )
    try:
        yield name
    finally:
        spark.sql(f"DROP NAMESPACE {name} CASCADE")


def _sql_string_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
