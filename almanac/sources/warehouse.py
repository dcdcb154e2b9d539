"""Extract warehouse tables, either directly from the database or from landed files."""

from __future__ import annotations

import re
from dataclasses import dataclass, replace
from datetime import date
from typing import Literal

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.schemas import TableSpec, quoted
from almanac.scratch import materialize
from almanac.sources.inputs import TablesByName
from almanac.sources.jdbc import Database, DayRange
from almanac.tables import DIMENSION, DAILY_PRODUCT_PRICES, PRICE_FACTS

EXTRACT_ORDER = "row_seq"
# Column metadata key that flags a sequence column generated during extraction, which is not part of the row's content.
ADDED_BY_EXTRACT = "added_by_extract"
DEFAULT_KEYS = {spec.name: spec.key for spec in (PRICE_FACTS, DAILY_PRODUCT_PRICES)}


class InvalidCondition(ValueError):
    """Raised when a source cannot evaluate an extract's filter condition."""


@dataclass(frozen=True)
class SourceTable:
    """Configuration for replicating a source table. The schema is inferred from the source.

    Rows are filtered by the SQL ``condition``; a blank one selects all rows. Deduplication by key keeps the row with
    the highest ``order`` values or, without an order, the last row extracted. The replica is named ``target``, which
    defaults to the source name. With a ``date_column`` it is partitioned by ``period``; otherwise it is bucketed by
    key into at least ``buckets`` buckets, or more if the first extract is large.
    """

    name: str
    key: tuple[str, ...] = ("id",)
    date_column: str | None = None
    order: tuple[str, ...] = ()
    period: Literal["day", "month", "year"] = "day"
    schema: str | None = None
    condition: str | None = None
    target: str | None = None
    buckets: int = DIMENSION.buckets

    @classmethod
    def parse(cls, text: str, dated: bool = False) -> SourceTable:
        """Parse ``name[:key,key[:order[:period]]]``. If ``dated``, the first key column is the date column."""
        name, key, order, period = (
            part.strip() for part in f"{text}:::".split(":")[:4]
        )
        key_columns = (
            tuple(key.split(","))
            if key
            else DEFAULT_KEYS.get(name, PRICE_FACTS.key if dated else cls.key)
        )
        return cls(
            name,
            key_columns,
            key_columns[0] if dated else None,
            tuple(filter(None, order.split(","))),
            period or "day",
        )

    @property
    def copy_name(self) -> str:
        return self.target or self.name

    @property
    def where(self) -> str:
        """The WHERE clause, or an empty string. The newline terminates any trailing SQL comment in the condition."""
        return f"WHERE ({self.condition}\n)" if (self.condition or "").strip() else ""

    def spec_for(self, extract_df: DataFrame) -> TableSpec:
        """Build the spec for a target table with every column of ``extract_df``."""
        spec = TableSpec(
            self.copy_name,
            dict(extract_df.dtypes),
            self.key,
            self.date_column,
            self.period,
        )
        return (
            spec
            if self.date_column
            else replace(spec, buckets=self.buckets).sized_for(extract_df.count())
        )


@dataclass(frozen=True)
class Warehouse:
    """A database with dimensions and facts in ``source_schema`` and curated tables in ``finished_schema``."""

    spark: SparkSession
    database: Database
    source_schema: str = "silver"
    finished_schema: str = "gold"

    def check(self, table: SourceTable, curated: bool = False) -> None:
        """Validate the table's filter condition in the database without reading any rows."""
        try:
            with self.database.transaction(self.spark) as connection:
                connection.createStatement().executeQuery(
                    f"SELECT * FROM {self._rows(table, curated)} WHERE 1 = 0"
                )
        except Py4JJavaError as error:
            raise InvalidCondition(
                f"{table.name}: {error.java_exception.getMessage()}"
            ) from None

    def extract(
        self,
        table: SourceTable,
        start: date | None,
        end: date | None,
        curated: bool = False,
    ) -> DataFrame:
        """Read a table with its source schema over parallel connections, pushing filters down to the database.

        A table with no order columns gets a ``row_seq`` column holding each row's position in the extract.
        """
        date_range = (
            DayRange(table.date_column, start, end)
            if table.date_column and start and end
            else None
        )
        df = self.database.read_table(
            self.spark, self._rows(table, curated), date_range, split_by=table.key[-1]
        )
        if not (table.order or EXTRACT_ORDER in df.columns):
            df = df.select(
                "*",
                F.monotonically_increasing_id().alias(
                    EXTRACT_ORDER, metadata={ADDED_BY_EXTRACT: True}
                ),
            )
        # The source has no guaranteed row order and may change. Materialize to get a stable snapshot from a single read.
        return materialize(df)

    def _rows(self, table: SourceTable, curated: bool) -> str:
        qualified_name = f"{table.schema or (self.finished_schema if curated else self.source_schema)}.{table.name}"
        return (
            f"(SELECT * FROM {qualified_name} {table.where}) chosen"
            if table.where
            else qualified_name
        )


@dataclass(frozen=True)
class LandedWarehouse:
    """A warehouse backed by landed extracts. Each schema is a folder of tables, and Spark evaluates the filters."""

    tables: TablesByName

    def check(self, table: SourceTable, curated: bool = False) -> None:
        """Validate the table's filter condition with Spark's analyzer without reading any rows."""
        try:
            self.extract(table, None, None)
        except AnalysisException as error:
            raise InvalidCondition(f"{table.name}: {error.getMessage()}") from None

    def extract(
        self,
        table: SourceTable,
        start: date | None,
        end: date | None,
        curated: bool = False,
    ) -> DataFrame:
        """Return the rows that match the filter condition, whose subqueries may reference any table in the same schema."""
        folder = f"{table.schema}/" if table.schema else ""
        df = self.tables[folder + table.name]
        if not table.where:
            return df
        tokens = dict.fromkeys([table.name, *re.findall(r"\w+", table.where.lower())])
        referenced_tables = {
            name: self.tables[folder + name]
            for name in tokens
            if folder + name in self.tables
        }
        ctes = ", ".join(
            f"{quoted(name)} AS (SELECT * FROM {{t{i}}})"
            for i, name in enumerate(referenced_tables)
        )
        escaped_where = table.where.replace("{", "{{").replace("}", "}}")
        bindings = {
            f"t{i}": table_df for i, table_df in enumerate(referenced_tables.values())
        }
        return df.sparkSession.sql(
            f"WITH {ctes} SELECT * FROM {quoted(table.name)} {escaped_where}",
            **bindings,
        )
