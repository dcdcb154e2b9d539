"""Access to the input tables in the landing folder."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from almanac.schemas import INPUT_SCHEMAS, to_ddl
from almanac.session import prepare_session
from almanac.sources.filesystem import Location


class TablesByName(Protocol):
    """Looks up a job's input tables by name. Implemented by :class:`Inputs` or a dictionary of DataFrames."""

    def __getitem__(self, name: str, /) -> DataFrame: ...

    def __contains__(self, name: str, /) -> bool: ...


@dataclass(frozen=True)
class Inputs:
    """A folder with one Parquet file or folder, ``<name>.parquet``, per input table.

    Creating an instance also configures the Spark session, since the predefined queries may be given any session.
    """

    spark: SparkSession
    folder: str

    def __post_init__(self) -> None:
        prepare_session(self.spark)

    def __getitem__(self, name: str) -> DataFrame:
        """Read a table with its declared schema, or infer the schema from its files if none is declared."""
        reader = (
            self.spark.read.schema(to_ddl(INPUT_SCHEMAS[name]))
            if name in INPUT_SCHEMAS
            else self.spark.read
        )
        return reader.parquet(self._location(name).path)

    def __contains__(self, name: str) -> bool:
        return self._location(name).exists()

    def available(self) -> dict[str, DataFrame]:
        """Return the declared input tables that exist in the folder, by name."""
        return {name: self[name] for name in INPUT_SCHEMAS if name in self}

    def _location(self, name: str) -> Location:
        return Location(self.spark, self.folder) / f"{name}.parquet"
