from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from almanac.schemas import INPUT_SCHEMAS, to_ddl
from almanac.session import build_session
from almanac.sources.filesystem import Location
from almanac.sources.store import Store

TEST_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    # Use a time zone with DST, far from the data's own, to expose any dependence on the session time zone.
    "spark.sql.session.timeZone": "America/New_York",
    # The tests run thousands of tiny jobs, so tune the JVM for fast warm-up.
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m -Xmn600m"
        " -XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages"
    ),
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session("almanac-tests", "local[*]", TEST_SETTINGS)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def frame(spark: SparkSession) -> Callable[[str, Iterable], DataFrame]:
    """Return a DataFrame factory taking an input table name or DDL schema, and tuples or dicts. Missing fields are null."""

    def create_df(schema: str, rows: Iterable[tuple | dict]) -> DataFrame:
        struct = StructType.fromDDL(
            to_ddl(INPUT_SCHEMAS[schema]) if schema in INPUT_SCHEMAS else schema
        )
        records = [
            row if isinstance(row, dict) else dict(zip(struct.names, row))
            for row in rows
        ]
        return spark.createDataFrame(
            pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
        )

    return create_df


@pytest.fixture
def store(spark: SparkSession, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def stop_before_record(monkeypatch) -> Callable[..., None]:
    """Inject one failure per named stage, after its work completes but before its checkpoint is written."""
    pending_failures = set()
    original_write_note = Location.write_note

    def write_or_fail(location: Location, note: object) -> None:
        if location.name in pending_failures:
            pending_failures.remove(location.name)
            raise InterruptedError(location.name)
        original_write_note(location, note)

    monkeypatch.setattr(Location, "write_note", write_or_fail)
    return lambda *stages: pending_failures.update(f"{stage}.json" for stage in stages)
