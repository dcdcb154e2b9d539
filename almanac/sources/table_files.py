"""The file layout of a stored table and its crash-safe commit protocol.

Time series are partitioned by day and large dimensions by key bucket. A write reads and rewrites only the partitions
(days or buckets) that it affects.

New rows are written to a staging folder and recorded as a pending commit. A single dynamic partition overwrite then
replaces the affected partitions, and the remaining staged partitions are moved in as whole folders. A run that fails
before recording the commit changes nothing; after that, readers see the whole commit and the next writer finishes
publishing it. A table supports only one writer at a time.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame

from almanac.operators.frames import RowMetrics, conform_to_schema, no_rows
from almanac.schemas import TableSpec, to_ddl, quoted
from almanac.scratch import NO_SUCCESS_MARKER
from almanac.session import run_concurrently
from almanac.sources.catalog_entries import passing_table, register_external_table
from almanac.sources.filesystem import Location, ManagedFolder

log = logging.getLogger(__name__)

DAY, BUCKET = "partition_day", "partition_bucket"
DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
DECLARATION = "table.json"
LOADED = "loaded.json"
PENDING = "pending.json"

# ISO dates or bucket numbers as strings; None is the null partition. The date range and bucket count bound the size.
Partitions = Collection[str | None]
PartitionPredicate = Callable[[str | None], bool]


def declared_in(folder: Location) -> TableSpec | None:
    """Return the table spec stored in ``folder``, with its current bucket count, or None if there is none."""
    if not (spec_json := (folder / DECLARATION).read_note()):
        return None
    spec = TableSpec(
        **{
            name: tuple(value) if isinstance(value, list) else value
            for name, value in spec_json.items()
        }
    )
    return replace(
        spec,
        buckets=spec.buckets
        and _read_table_metadata(folder).get("buckets", spec.buckets),
    )


def _read_table_metadata(folder: Location) -> dict[str, Any]:
    pending = (folder / PENDING).read_note()
    return pending["facts"] if pending else (folder / LOADED).read_note() or {}


@dataclass(frozen=True)
class StagedWrite:
    """Staged, uncommitted data and the metrics collected while writing it."""

    folder: ManagedFolder
    rows: int
    highest_id: int | None


class TableFiles:
    """A table stored as plain Parquet under ``data``, readable by any tool, plus small JSON metadata files.

    The schema is the one stored in the folder, extended with any additional columns in ``spec``.
    """

    def __init__(self, folder: Location, spec: TableSpec):
        stored_spec = declared_in(folder)
        self.spec = stored_spec.widened_by(spec) if stored_spec else spec
        self.part_column, self._part_type = (
            (BUCKET, "int") if self.spec.buckets else (DAY, "date")
        )
        self._partitions = (
            [self.part_column] if self.spec.buckets or self.spec.day_column else []
        )
        self.is_outgrown = False
        self._spark = folder.spark
        self._schema = {**self.spec.schema, self.part_column: self._part_type}
        self._folder = folder
        self._data = folder / "data"
        self._loaded = folder / LOADED
        self._pending = folder / PENDING

    @property
    def part(self) -> str:
        """SQL expression for a row's partition: its key bucket, its date, or the first day of its month or year."""
        if self.spec.buckets:
            key_sql = ", ".join(
                f"CAST({quoted(name)} AS {self.spec.schema[name]})"
                for name in self.spec.key
            )
            return f"pmod(hash({key_sql}), {self.spec.buckets})"
        day_sql = f"CAST({quoted(self.spec.day_column) if self.spec.day_column else 'NULL'} AS date)"
        return (
            day_sql
            if self.spec.period == "day"
            else f"trunc({day_sql}, '{self.spec.period}')"
        )

    def in_parts(self, partitions: Partitions) -> str:
        """Build a SQL predicate on the partition column that selects ``partitions``."""
        values = ", ".join(
            f"{self._part_type}('{partition}')" for partition in partitions if partition
        )
        in_clause = f"{self.part_column} IN ({values})" if values else "false"
        return (
            f"({in_clause} OR {self.part_column} IS NULL)"
            if None in partitions
            else f"({in_clause})"
        )

    def is_loaded(self) -> bool:
        return self._loaded.exists() or bool(self._pending.read_note())

    def facts(self) -> dict[str, Any]:
        """Return the latest commit's metadata, which becomes visible atomically with that commit's rows."""
        return _read_table_metadata(self._folder)

    def stored_parts(self) -> list[str | None]:
        return self._parts_under(self._data)

    def refresh(self) -> TableSpec | None:
        """Reload the bucket count, which another writer may have increased, and return the stored spec."""
        stored_spec = declared_in(self._folder)
        if stored_spec and stored_spec.buckets and self.spec.buckets:
            self.spec, self.is_outgrown = (
                replace(self.spec, buckets=stored_spec.buckets),
                False,
            )
        return stored_spec

    def grow_to(self, num_buckets: int) -> None:
        """Set the bucket count for the current write, which must then overwrite the whole table."""
        self.spec, self.is_outgrown = replace(self.spec, buckets=num_buckets), True

    def declare(self) -> None:
        """Save the table spec. Reject a folder that holds anything else, since its data would be overwritten."""
        stored_spec = self.refresh()
        if (
            stored_spec.widened_by(self.spec) != self.spec
            if stored_spec
            else self._data.exists()
        ):
            raise ValueError(
                f"{self._folder.path} holds something other than the table {self.spec.name}"
            )
        if stored_spec != self.spec:
            (self._folder / DECLARATION).write_note(asdict(self.spec))

    def register(self, name: str) -> None:
        """Register the files in the catalog as an external table, including the partition column.

        Bucketing is omitted: if the bucket count later increased, a key lookup would read the wrong bucket.
        """
        schema = self._schema if self._partitions else self.spec.schema
        register_external_table(
            name,
            self._data,
            schema,
            f"OPTIONS (recursiveFileLookup = {not self._partitions})",
        )

    def scan(self, partition_filter: PartitionPredicate | None = None) -> DataFrame:
        """Read at least the matching partitions, with the partition column, including any pending commit."""
        if not (pending := self._pending.read_note()):
            return self._published(partition_filter)
        staged_df = self._read(self._folder / pending["staged"] / "data")
        if pending["replaced"] is None:
            return staged_df
        return (
            self._published(partition_filter)
            .where(f"{self.in_parts(pending['replaced'])} IS NOT TRUE")
            .unionByName(staged_df)
        )

    def stage(self, rows: DataFrame, in_buckets: bool = False) -> StagedWrite:
        """Stage ``rows`` in their final layout. Set ``in_buckets`` to skip the shuffle if a merge already bucketed them.

        Rebalancing writes one file for a small partition and splits a large one into many.
        """
        rows = conform_to_schema(rows, self.spec.schema).selectExpr(
            "*", f"{self.part} AS {self.part_column}"
        )
        if self._partitions and not in_buckets:
            rows = rows.hint("rebalance", self.part_column)
        metrics = RowMetrics(rows, self.spec.id_column)
        folder = self._folder.make_subfolder("staged")
        try:
            self._write(metrics.rows, folder / "data")
        except Exception:
            folder.remove()
            raise
        return StagedWrite(folder, metrics.count, metrics.highest)

    def commit(
        self, staged: StagedWrite, replaced: Partitions | None, facts: dict[str, Any]
    ) -> None:
        """Overwrite the ``replaced`` partitions (all if None) with the staged rows and save ``facts`` as metadata."""
        if self.is_outgrown:
            facts, self.is_outgrown = {**facts, "buckets": self.spec.buckets}, False
        if replaced:
            replaced = (
                [
                    partition
                    for partition in self.stored_parts()
                    if partition in replaced
                ]
                if self._partitions
                else None
            )
        if replaced is None or replaced or staged.rows:
            overwrite_all = replaced is None and self._data.exists()
            pending = {
                "staged": staged.folder.name,
                "replaced": None if overwrite_all else replaced or [],
                "facts": facts,
            }
            self._pending.write_note(pending)
            self._publish(**pending)
        staged.folder.remove()

    def prepare_change(self) -> None:
        """Save the table spec and finish publishing any commit left pending by an interrupted writer."""
        self.declare()
        if pending := self._pending.read_note():
            self._publish(**pending)
            log.warning(
                "Finished a stopped change of %s; its folder %s can go",
                self.spec.name,
                pending["staged"],
            )

    def _published(self, partition_filter: PartitionPredicate | None) -> DataFrame:
        """Read the published data. Only a scan through the catalog exposes bucketing to the planner."""
        if not (partition_filter and self.spec.buckets and self.stored_parts()):
            return self._read(self._data, partition_filter)
        bucket_clause = (
            f"CLUSTERED BY ({quoted(*self.spec.key)}) INTO {self.spec.buckets} BUCKETS"
        )
        with passing_table(self._spark) as temp_table:
            register_external_table(temp_table, self._data, self._schema, bucket_clause)
            return self._spark.table(temp_table)

    def _read(
        self, root: Location, partition_filter: PartitionPredicate | None = None
    ) -> DataFrame:
        """Read matching partitions by path. Given only the root, Spark would list all files before pruning."""
        if partition_filter:
            folders = [
                self._folder_of(partition, root)
                for partition in self._parts_under(root)
                if partition_filter(partition)
            ]
        else:
            folders = [root] if root.exists() else []
        if not folders:
            return no_rows(self._spark, self._schema)
        options = (
            {"basePath": root.path}
            if self._partitions
            else {"recursiveFileLookup": True}
        )
        reader = self._spark.read.schema(to_ddl(self._schema)).options(**options)
        return reader.parquet(*(folder.path for folder in folders))

    def _parts_under(self, root: Location) -> list[str | None]:
        if not self._partitions:
            return [None] if root.exists() else []
        split_names = (child.name.partition("=") for child in root.children())
        return [
            None if value == DEFAULT_PARTITION else value
            for column, _, value in split_names
            if column == self.part_column
        ]

    def _folder_of(self, partition: str | None, root: Location) -> Location:
        return (
            root / f"{self.part_column}={partition or DEFAULT_PARTITION}"
            if self._partitions
            else root
        )

    def _write(
        self, rows: DataFrame, root: Location, overwrite_mode: str = "static"
    ) -> None:
        """Write files sorted by key, overwriting all of ``root`` or, if ``dynamic``, only the partitions in ``rows``."""
        if self._partitions:
            rows = rows.sortWithinPartitions(
                self.part_column, *map(quoted, self.spec.key)
            )
        else:
            rows = rows.drop(self.part_column)
        writer = rows.write.mode("overwrite").options(
            partitionOverwriteMode=overwrite_mode, **NO_SUCCESS_MARKER
        )
        if not self.spec.buckets:
            writer.parquet(root.path, partitionBy=self._partitions)
            return
        with passing_table(self._spark) as temp_table:
            bucketed_writer = writer.bucketBy(self.spec.buckets, *self.spec.key)
            bucketed_writer.saveAsTable(
                temp_table,
                "parquet",
                partitionBy=self._partitions,
                path=root.qualified_path,
            )

    def _publish(
        self, staged: str, replaced: Partitions | None, facts: dict[str, Any]
    ) -> None:
        """Publish a commit. Each step is safe to retry: overwrites keep the staged files, and moves take whole folders."""
        source = self._folder / staged / "data"
        if replaced is None:
            self._swap(source, None)
        else:
            staged_partitions = self._parts_under(source)
            if overwritten := set(replaced).intersection(staged_partitions):
                self._swap(source, overwritten)
            run_concurrently(
                self._spark,
                *(
                    partial(self._empty, partition)
                    for partition in replaced
                    if partition not in overwritten
                ),
            )
            self._add(
                source,
                [
                    partition
                    for partition in staged_partitions
                    if partition not in overwritten
                ],
                staged,
            )
        self._loaded.write_note(facts)
        self._pending.write_note(None)

    def _swap(self, source: Location, partitions: Partitions | None) -> None:
        if partitions is None:
            self._write(self._read(source), self._data)
        else:
            self._write(
                self._read(source, lambda partition: partition in partitions),
                self._data,
                "dynamic",
            )

    def _empty(self, partition: str | None) -> None:
        """Truncate a partition with no rows left, which a dynamic overwrite would skip. The empty write leaves no data file."""
        empty_df = no_rows(self._spark, {"row": "int", "part": "int"})
        empty_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "static"
        ).parquet(self._folder_of(partition, self._data).path, partitionBy="part")

    def _add(
        self, source: Location, partitions: Partitions, subfolder_name: str
    ) -> None:
        """Move a new table or partition into place. Rows appended to an existing partition go into a subfolder."""
        if partitions and not self._data.exists():
            source.move_to(self._data)
            return
        existing = self.stored_parts() if partitions else []
        for partition in partitions:
            target = self._folder_of(partition, self._data)
            self._folder_of(partition, source).move_to(
                target / subfolder_name if partition in existing else target
            )
