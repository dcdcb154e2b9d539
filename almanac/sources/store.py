"""Storage for job tables, quarantined rows and run metadata."""

from __future__ import annotations

import hashlib
import logging
import re
import uuid
from collections.abc import Callable
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from almanac.functions.times import local_now
from almanac.schemas import LOCAL_ZONE, TableSpec
from almanac.scratch import create_scratch_folder
from almanac.sources.filesystem import Location
from almanac.sources.table import IdempotencyKey, StoredTable
from almanac.sources.table_files import TableFiles, declared_in

log = logging.getLogger(__name__)


class Store:
    """A folder on shared storage containing ``tables/<name>``, ``runs/<job>/<run id>`` and ``checkpoints``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = Location(spark, folder)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Store:
        """Create an empty temporary store for trial runs. It lasts until the application exits."""
        return cls(spark, create_scratch_folder(spark, "store"))

    def table(
        self, spec: TableSpec, idempotency_key: IdempotencyKey | None = None
    ) -> StoredTable:
        """Return the table for ``spec``. An ``idempotency_key`` prevents a write from being applied twice."""
        return StoredTable(
            TableFiles(self.folder / "tables" / _safe_folder_name(spec.name), spec),
            idempotency_key,
        )

    def tables(self) -> dict[str, StoredTable]:
        """Return all tables that have been created, by name."""
        specs = filter(None, map(declared_in, (self.folder / "tables").children()))
        return {spec.name: self.table(spec) for spec in specs}

    def loaded_tables(self) -> dict[str, StoredTable]:
        """Return all tables that have been written to, by name."""
        return {
            name: table for name, table in self.tables().items() if table.is_loaded()
        }

    def checkpoint_folder(self, stream_name: str) -> str:
        """Return the checkpoint location for the named stream."""
        return (self.folder / "checkpoints" / _safe_folder_name(stream_name)).path

    def run(self, job: str, run_id: str | None = None) -> Run:
        """Start a new run of ``job``, or resume the run with ``run_id`` if it already exists."""
        run_id = run_id or f"{local_now():%Y%m%d-%H%M%S}-{uuid.uuid4().hex[:8]}"
        return Run(self, f"{_safe_folder_name(job)}/{_safe_folder_name(run_id)}")


class Run:
    """A single run of a job against a store. Tracks its side outputs and completed stages."""

    def __init__(self, store: Store, name: str):
        self.store = store
        self.spark = store.spark
        self._name = name
        self._folder = store.folder / "runs" / name

    def table(self, spec: TableSpec) -> StoredTable:
        """Return a table from the run's store, creating it if it is missing."""
        return self.store.table(spec).create()

    def step(self, name: str) -> Run:
        """Return a nested run with its own side outputs and stages."""
        return Run(self.store, f"{self._name}/{_safe_folder_name(name)}")

    def load_once(
        self,
        stage: str,
        spec: TableSpec,
        load_fn: Callable[[StoredTable], dict[str, Any]],
    ) -> dict[str, Any]:
        """Like :meth:`once`, for a single table write. A crash before the stage is recorded won't repeat the write."""

        def is_recorded(name: str) -> bool:
            return (self.store.folder / "runs" / f"{name}.json").read_note() is not None

        idempotency_key = IdempotencyKey(
            f"{self._name}/{_safe_folder_name(stage)}", is_recorded
        )
        return self.once(
            stage, lambda: load_fn(self.store.table(spec, idempotency_key).create())
        )

    def setting(self, name: str, value: object | None, default: object) -> str:
        """Pin a setting to ``value``, or else ``default``, on first use and return it as a string.

        A restart that passes None gets the pinned value. Passing a different value raises ``ValueError``.
        """
        pinned = self.once(
            f"setting_{name}", lambda: {name: str(default if value is None else value)}
        )[name]
        if value is not None and str(value) != pinned:
            raise ValueError(
                f"This run began with {name} = {pinned}; start a new one for {value}"
            )
        return pinned

    def start_time(
        self, value: datetime | None = None, zone: str = LOCAL_ZONE
    ) -> datetime:
        """Return the run's local start time, which defaults to the time of the first call."""
        return datetime.fromisoformat(
            self.setting("start_time", value, local_now(zone))
        )

    def set_aside(self, name: str, rows: DataFrame) -> None:
        """Write rows that were rejected or need review to a side output. A restart overwrites it."""
        # Each task has only a few of these rows, so rebalance to avoid writing many small files.
        rows.hint("rebalance").write.mode("overwrite").parquet(
            (self._folder / _safe_folder_name(name)).path
        )

    def listing(self, name: str) -> DataFrame:
        """Read the side output written under ``name``."""
        return self.spark.read.parquet((self._folder / _safe_folder_name(name)).path)

    def complete(self, stage: str, report: dict[str, Any]) -> dict[str, Any]:
        """Mark ``stage`` as complete and save its report."""
        self._note(stage).write_note(report)
        log.info("Completed %s: %s", stage, report)
        return report

    def report(self, stage: str) -> dict[str, Any] | None:
        """Return the report for ``stage``, or None if it hasn't completed."""
        return self._note(stage).read_note()

    def once(
        self, stage: str, stage_fn: Callable[[], dict[str, Any]]
    ) -> dict[str, Any]:
        """Run a stage unless this run has already completed it. Return its report in either case."""
        if self.report(stage) is None and (report := stage_fn()) != self.report(stage):
            self.complete(stage, report)
        return self.report(stage)

    def _note(self, stage: str) -> Location:
        return self._folder / f"{_safe_folder_name(stage)}.json"


def _safe_folder_name(name: str) -> str:
    """Return a simple name unchanged. Sanitize any other name and append a hash, to prevent path traversal."""
    if re.fullmatch(r"[a-z0-9][a-z0-9_-]{0,99}", name):
        return name
    return f"x{re.sub(r'[^a-z0-9]+', '_', name.lower())[:40]}.{hashlib.sha256(name.encode()).hexdigest()[:16]}"
