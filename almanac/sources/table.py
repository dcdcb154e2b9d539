"""Keyed Parquet tables with support for incremental updates."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import wraps
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almanac.operators import merge
from almanac.operators.changes import (
    APPEND,
    CHANGE_COLUMN,
    UPDATE,
    changed_rows,
    compute_partition_digests,
)
from almanac.operators.dedupe import first_per_key, last_per_key
from almanac.operators.frames import RowMetrics, conform_to_schema
from almanac.schemas import TableSpec, quoted
from almanac.scratch import kept, materialize, scratch_scope
from almanac.sources.table_files import Partitions, TableFiles

# Length of the ISO date prefix that identifies a day, month or year.
PERIOD_PREFIX_LENGTHS = {"day": 10, "month": 7, "year": 4}


@dataclass(frozen=True)
class IdempotencyKey:
    """Identifies a write that must not be applied twice. The table retains the key until it ``is_recorded`` elsewhere."""

    name: str
    is_recorded: Callable[[str], bool]


def _change[**Given, Outcome](
    apply: Callable[Given, Outcome],
) -> Callable[Given, Outcome]:
    """Decorate a write to prepare the table first and return the saved result if its idempotency key was applied."""

    @wraps(apply)
    def apply_once(table: StoredTable, *args: Any, **kwargs: Any) -> Outcome:
        table.create()
        applied = table._files.facts().get("applied", {}) if table._label else {}
        if table._label and table._label.name in applied:
            return applied[table._label.name]
        return apply(table, *args, **kwargs)

    return apply_once


class StoredTable:
    """A Parquet table that supports upserts, inserts and deletes. It reads as empty until the first write.

    An ``idempotency_key`` is committed atomically with the data, and a write is skipped if its key was already
    applied. The number of key buckets grows with the table so that each bucket fits in a single task.
    """

    def __init__(
        self, files: TableFiles, idempotency_key: IdempotencyKey | None = None
    ):
        self._files = files
        self._label = idempotency_key

    @property
    def spec(self) -> TableSpec:
        return self._files.spec

    def is_loaded(self) -> bool:
        """Return whether a write has ever completed."""
        return self._files.is_loaded()

    def create(self) -> StoredTable:
        """Prepare the table for writing: create it if it is missing, and recover from any interrupted write.

        Fails if the folder contains anything other than this table.
        """
        self._files.prepare_change()
        return self

    def register(self, name: str) -> None:
        """Register the table in the catalog as ``name``. Registering again adds new columns and preserves all rows."""
        self._files.declare()
        self._files.register(name)

    def highest_id(self) -> int:
        """Return the id column's high-water mark, or 0. It is saved with each commit, so no scan is needed."""
        return self._files.facts().get("highest_id") or 0

    def read(self, start: date | None = None, end: date | None = None) -> DataFrame:
        """Read the table. A time series can be filtered to the dates from ``start`` to ``end`` inclusive."""
        if not (start or end):
            return self._current(self._files.scan())
        if not self.spec.day_column:
            raise ValueError(f"{self.spec.name} is not a time series")
        min_date = str(start or date.min)
        max_date = str(end or date.max)
        df = self._files.scan(
            lambda day: day is not None
            and min_date[: PERIOD_PREFIX_LENGTHS[self.spec.period]] <= day <= max_date
        )
        return self._current(df).where(
            f"date({quoted(self.spec.day_column)}) BETWEEN '{min_date}' AND '{max_date}'"
        )

    def read_around(self, batch: DataFrame) -> DataFrame:
        """Read only the partitions that ``batch`` touches, which include every stored row with a matching key."""
        self._files.refresh()
        return (
            self._read_parts(self._rows_per_part(batch))
            if self.is_loaded()
            else self.read()
        )

    @_change
    def upsert(
        self,
        batch: DataFrame,
        order: Sequence[str] = (),
        update_columns: Sequence[str] | None = None,
        on_update: Mapping[str, Column] | None = None,
    ) -> int:
        """Apply :func:`almanac.operators.merge.upsert` and return the number of rows submitted."""
        if update_columns is None and not (
            on_update or self.spec.buckets or self.is_loaded()
        ):
            return self._fill(batch, order, last_per_key)
        merge_args = (self.spec.key, order, update_columns, on_update)
        with kept(batch) as batch_df:
            return self.rewrite(
                batch_df,
                lambda stored_df: merge.upsert(
                    stored_df, batch_df, *merge_args, self.spec.buckets
                ),
            )

    @_change
    @scratch_scope()
    def sync(
        self,
        batch: DataFrame,
        order: Sequence[str],
        ignore_columns: Sequence[str] = (),
        record_changes: Callable[[DataFrame], DataFrame] | None = None,
    ) -> dict[str, int]:
        """Upsert the last row per key, writing only what changed. Intended for extracts that are mostly unchanged.

        Partitions whose digest matches the stored data are skipped; the rest are compared row by row on all columns
        except ``ignore_columns``. Only partitions with an updated row are rewritten. New keys, and all rows with a null
        key column, are appended. Before the write, ``record_changes`` may persist the changed rows and return a scan
        of them. Returns ``rows_submitted``, ``rows_changed`` and ``rows_rewritten`` (the number of existing rows in
        the rewritten partitions).
        """
        key = self.spec.key
        batch = conform_to_schema(
            batch,
            {name: self.spec.schema.get(name, dtype) for name, dtype in batch.dtypes},
        )
        keyed, null_keyed = self._gauged(batch)
        df, change_counts, capacity_metadata = (
            last_per_key(keyed.rows, key, order).unionByName(null_keyed.rows),
            [],
            {},
        )
        if detect_changes := bool(record_changes) or self.is_loaded():
            deduped_df = materialize(df)
            capacity_metadata = self._make_room(deduped_df, keyed.count)
            df = (record_changes or materialize)(
                self._changes(deduped_df, ignore_columns)
            )
            change_counts = (
                df.groupBy(F.expr(f"string({self._files.part})"), CHANGE_COLUMN)
                .count()
                .collect()
            )
        update_counts = {
            partition: count
            for partition, change_type, count in change_counts
            if change_type == UPDATE
        }

        def build_sync_metrics(num_written: int) -> dict[str, int]:
            num_changed = (
                sum(count for *_, count in change_counts)
                if detect_changes
                else num_written
            )
            num_rewritten = num_written - num_changed + sum(update_counts.values())
            return {
                "rows_submitted": keyed.count + null_keyed.count,
                "rows_changed": num_changed,
                "rows_rewritten": num_rewritten,
            }

        if update_counts:
            df = merge.upsert(
                self._read_parts(update_counts), df, key, buckets=self.spec.buckets
            )
        return self._commit(
            df, list(update_counts), build_sync_metrics, **capacity_metadata
        )

    @_change
    def keep_best(self, batch: DataFrame) -> None:
        """Append the rows of ``batch`` that rank first for their key by the table's ``preference``. Keys must be non-null.

        This is merge-on-read: no existing file is rewritten, and a batch with no preferred rows writes nothing.
        Superseded rows are hidden from :meth:`read` immediately and physically removed by :meth:`compact`.
        """
        leading_key = F.col(quoted(self.spec.key[0]))
        key_type = self.spec.schema[self.spec.key[0]]
        partitions_agg = F.expr(f"collect_set(array(string({self._files.part})))")
        partitions, *bounds = batch.select(
            partitions_agg,
            F.min(leading_key).cast("string"),
            F.max(leading_key).cast("string"),
        ).first()
        days = {day for (day,) in partitions}
        # Files are sorted by key, so the range filter skips most row groups.
        stored_df = self._files.scan(lambda day: day in days).where(
            leading_key.between(*(F.lit(bound).cast(key_type) for bound in bounds))
        )
        revised_days = {
            *self._files.facts().get("revised_days", ()),
            *days.intersection(self._files.stored_parts()),
        }
        preferred_df = merge.get_preferred_rows(
            stored_df, batch, self.spec.key, self.spec.preference
        )
        self._commit(preferred_df, [], revised_days=sorted(revised_days))

    @_change
    def compact(self) -> int:
        """Remove superseded rows from the partitions that :meth:`keep_best` appended to; return the partition count."""
        if revised_days := self._files.facts().get("revised_days", []):
            self._commit(
                self._read_parts(revised_days),
                revised_days,
                lambda _: len(revised_days),
                revised_days=[],
            )
        return len(revised_days)

    @_change
    def delete(self, condition: Column) -> int:
        """Physically delete the rows that match ``condition`` and return the number deleted."""
        return self.rewrite(
            self.read().where(condition),
            lambda stored_df: stored_df.where(~condition.eqNullSafe(True)),
        )

    @_change
    def rewrite(
        self, affected_df: DataFrame, change: Callable[[DataFrame], DataFrame]
    ) -> int:
        """Overwrite the partitions that ``affected_df`` touches with the result of applying ``change`` to their rows.

        Returns the number of rows in ``affected_df``. If it is empty, nothing is written.
        """
        partition_counts, capacity_metadata = self._place(affected_df)
        if num_submitted := sum(partition_counts.values()):
            self._commit(
                change(self._read_parts(partition_counts)),
                list(partition_counts),
                lambda _: num_submitted,
                **capacity_metadata,
            )
        return num_submitted

    @_change
    def insert_ignore(self, batch: DataFrame, order: Sequence[str] = ()) -> int:
        """Append the first row of each new key and return the number of rows submitted."""
        if not self.is_loaded():
            return self._fill(batch, order, first_per_key)
        with kept(batch) as batch_df:
            partition_counts, capacity_metadata = self._place(batch_df)
            if num_submitted := sum(partition_counts.values()):
                inserts_df = merge.get_rows_to_insert(
                    self._read_parts(partition_counts), batch_df, self.spec.key, order
                )
                self._commit(
                    inserts_df, [], lambda _: num_submitted, **capacity_metadata
                )
        return num_submitted

    @_change
    def append(self, rows: DataFrame) -> int:
        """Append ``rows`` and return the row count. The caller must ensure that their keys are new."""
        return self._commit(rows, [])

    def replace(self, rows: DataFrame) -> StoredTable:
        """Overwrite the entire table with ``rows``."""
        self.create()._commit(rows, None, highest_id=None, revised_days=[])
        return self

    def _fill(
        self,
        batch: DataFrame,
        order: Sequence[str],
        dedupe_fn: Callable[..., DataFrame],
    ) -> int:
        """Run the initial load. There are no partitions to look up, so submitted rows are counted during the write."""
        keyed, null_keyed = self._gauged(batch)
        deduped_df = (
            dedupe_fn(keyed.rows, self.spec.key, order) if order else keyed.rows
        )
        return self._commit(
            deduped_df.unionByName(null_keyed.rows),
            [],
            lambda _: keyed.count + null_keyed.count,
        )

    def _commit(
        self,
        rows: DataFrame,
        partitions: Partitions | None,
        result_fn: Callable[[int], Any] = int,
        **extra_metadata: Any,
    ) -> Any:
        """Replace ``partitions`` with ``rows``, save the metadata, and return ``result_fn`` of the written row count."""
        if self._files.is_outgrown:
            untouched_df = self._placed(self.read()).where(
                f"NOT {self._files.in_parts(partitions)}"
            )
            rows = conform_to_schema(rows, self.spec.schema).union(
                conform_to_schema(untouched_df, self.spec.schema)
            )
            partitions = None
            extra_metadata = {**extra_metadata, "revised_days": []}
        staged = self._files.stage(
            rows, in_buckets=bool(self.spec.buckets and partitions)
        )
        metadata = {**self._files.facts(), **extra_metadata}
        result = result_fn(staged.rows)
        metadata["highest_id"] = max(
            {staged.highest_id, metadata.get("highest_id")} - {None}, default=None
        )
        if self.spec.buckets and "keys_at_most" not in extra_metadata:
            metadata["keys_at_most"] = staged.rows + (
                0 if partitions is None else metadata.get("keys_at_most", 0)
            )
        if idempotency_key := self._label:
            unrecorded = {
                name: saved
                for name, saved in metadata.get("applied", {}).items()
                if not idempotency_key.is_recorded(name)
            }
            metadata["applied"] = {**unrecorded, idempotency_key.name: result}
        self._files.commit(staged, partitions, metadata)
        return result

    def _place(self, batch: DataFrame) -> tuple[dict[str | None, int], dict[str, int]]:
        """Call :meth:`_make_room`, then return the per-partition row counts of ``batch`` and the metadata to commit."""
        partition_counts = self._rows_per_part(batch)
        previous_buckets = self.spec.buckets
        capacity_metadata = self._make_room(batch, sum(partition_counts.values()))
        return (
            partition_counts
            if self.spec.buckets == previous_buckets
            else self._rows_per_part(batch)
        ), capacity_metadata

    def _make_room(self, batch: DataFrame, num_incoming: int) -> dict[str, int]:
        """Add buckets if merging ``num_incoming`` rows would exceed capacity. Return metadata for the merge to commit.

        The table tracks an upper bound on its key count by treating every incoming row as a new key. Distinct keys are
        counted only when that bound exceeds twice the bucket capacity. A merge that adds buckets rewrites the whole
        table and at least doubles the bucket count, so both steps have amortized constant cost per row. Duplicate and
        null keys never add buckets.
        """
        spec = self.spec
        if not (spec.buckets and num_incoming):
            return {}
        num_keys = self._files.facts().get("keys_at_most", 0) + num_incoming
        if spec.sized_for(num_keys).buckets > 2 * spec.buckets:
            key_schema = {name: spec.schema[name] for name in spec.key}
            all_keys_df = conform_to_schema(self.read(), key_schema).union(
                conform_to_schema(batch, key_schema)
            )
            num_keys = (
                all_keys_df.where(merge.has_non_null_key(spec.key)).distinct().count()
            )
            if (required_buckets := spec.sized_for(num_keys).buckets) > spec.buckets:
                self._files.grow_to(max(required_buckets, 2 * spec.buckets))
        return {"keys_at_most": num_keys}

    def _gauged(self, batch: DataFrame) -> tuple[RowMetrics, RowMetrics]:
        """Split ``batch`` into rows with a complete key and rows with a null key column, each counted during the write."""
        is_keyed = merge.has_non_null_key(self.spec.key)
        return RowMetrics(batch.where(is_keyed)), RowMetrics(batch.where(~is_keyed))

    def _changes(
        self, deduped_df: DataFrame, ignore_columns: Sequence[str]
    ) -> DataFrame:
        key = self.spec.key
        files = self._files
        add_partition_column = self._placed
        value_columns = [
            name
            for name in self.spec.schema
            if name in deduped_df.columns and name not in (*key, *ignore_columns)
        ]
        batch_digests = compute_partition_digests(
            add_partition_column(deduped_df), files.part_column, key, value_columns
        )
        stored_digests = compute_partition_digests(
            add_partition_column(self._read_parts(batch_digests)),
            files.part_column,
            key,
            value_columns,
        )
        mismatched_partitions = {
            partition
            for partition, digest in batch_digests.items()
            if stored_digests.get(partition) != digest
        }
        candidates_df = (
            add_partition_column(deduped_df)
            .where(merge.has_non_null_key(key))
            .where(files.in_parts(mismatched_partitions))
            .drop(files.part_column)
        )
        changed_df = changed_rows(
            self._read_parts(mismatched_partitions),
            candidates_df,
            key,
            value_columns,
            self.spec.buckets,
        )
        return changed_df.unionByName(
            deduped_df.where(~merge.has_non_null_key(key)).withColumn(
                CHANGE_COLUMN, F.lit(APPEND)
            )
        )

    def _rows_per_part(self, rows: DataFrame) -> dict[str | None, int]:
        counts_df = rows.groupBy(F.expr(self._files.part).alias("part")).count()
        return dict(counts_df.selectExpr("string(part)", "count").collect())

    def _placed(self, rows: DataFrame) -> DataFrame:
        return rows.selectExpr("*", f"{self._files.part} AS {self._files.part_column}")

    def _read_parts(self, partitions: Partitions) -> DataFrame:
        if self._files.is_outgrown:
            return (
                self._placed(self.read())
                .where(self._files.in_parts(partitions))
                .drop(self._files.part_column)
            )
        return self._current(
            self._files.scan(lambda partition: partition in partitions).where(
                self._files.in_parts(partitions)
            )
        )

    def _current(self, rows: DataFrame) -> DataFrame:
        if revised_days := self._files.facts().get("revised_days"):
            is_revised = self._files.in_parts(revised_days)
            preferred_df = first_per_key(
                rows.where(is_revised), self.spec.key, self.spec.preference
            )
            rows = rows.where(f"{is_revised} IS NOT TRUE").unionByName(preferred_df)
        return rows.drop(self._files.part_column)
