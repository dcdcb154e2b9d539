"""Readers for whole text documents, and a reader and writer for CSV files with headers."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.schemas import Schema, to_ddl
from almanac.sources.charsets import decode_body
from almanac.sources.filesystem import Location

# RFC 4180: quotes are escaped by doubling them, and whitespace is part of the field.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# By default the reader also parses "" as null. With nullValue set to a sentinel that never occurs in
# the data (two Unicode noncharacters), only unquoted empty fields are read as null.
NULL_SENTINEL = "\ufdd0\ufdd1"


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read each file under ``path`` as one row: ``file_path``, ``modified_at`` and the full text as ``body``.

    Files are decoded as UTF-8 unless their XML declaration says otherwise. ``body`` is null if decoding fails.
    """

    @F.arrow_udf("string")
    def decode_contents(contents: pa.Array) -> pa.Array:
        return pa.array(map(decode_body, contents.to_pylist()), pa.string())

    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    renamed_df = files_df.selectExpr(
        "path AS file_path", "modificationTime AS modified_at", "content AS body"
    )
    return renamed_df.withColumn("body", decode_contents("body"))


def read_csv(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read CSV with a header and an explicit schema. Fields may span lines, and array columns are parsed from JSON."""
    array_types = {
        name: dtype for name, dtype in schema.items() if dtype.startswith("array")
    }
    csv_ddl = to_ddl({**schema, **dict.fromkeys(array_types, "string")})
    df = spark.read.csv(
        path, csv_ddl, multiLine=True, nullValue=NULL_SENTINEL, **CSV_DIALECT
    )
    return df.withColumns(
        {name: F.from_json(name, dtype) for name, dtype in array_types.items()}
    )


def write_csv(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to a folder of CSV files with headers and return a DataFrame that reads them back.

    Overwrites a previous export at ``path``, even an incomplete one, and raises for any other existing folder.
    A sidecar file next to the folder stores the schema and identifies the folder as an export.
    """
    spark = rows.sparkSession
    schema = dict(rows.dtypes)
    schema_file = Location(spark, f"{path.rstrip('/')}.schema.json")
    if Location(spark, path).exists() and not schema_file.exists():
        raise FileExistsError(f"{path} exists and is not an earlier export")
    schema_file.write_note(schema)
    csv_df = rows.withColumns(
        {
            name: F.to_json(name)
            for name, dtype in schema.items()
            if dtype.startswith("array")
        }
    )
    csv_df.write.csv(path, mode="overwrite", **CSV_DIALECT)
    return read_csv(spark, path, schema)
