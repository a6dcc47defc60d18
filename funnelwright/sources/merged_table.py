"""A Parquet table with one row per id that supports batch upserts.

It is a plain table, partitioned by id range, that stores only its current rows. A merge uses partition pruning to scan
only the ranges the batch touches, and overwrites those in which a row changes. Ranges sized for a small first batch
would be far too wide later on, so the partition layout is recomputed whenever the table has grown fourfold.

Spark overwrites partitions one at a time, so an interruption could lose rows. New partitions are therefore written to a
staging folder, and a marker commits the batch before they are copied in. If the copy is interrupted, reads use the
staged data until the next merge retries it. Only this case leaves a staging folder, which can be deleted after the retry.

Merging queued batches one by one would rewrite the same partitions repeatedly. Instead, each batch commits only its
changed rows to a change log, and the partitions are rewritten once after the last batch. Until then, reads apply the logs.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from itertools import islice
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from funnelwright.operators.cleaning import first_per_key
from funnelwright.operators.reshape import create_empty_df, union_by_name
from funnelwright.sources.ledger import JsonMetadataStore
from funnelwright.sources.parquet import write_parquet
from funnelwright.sources.paths import resolve_hadoop_path
from funnelwright.workspace import materialize, scratch_scope

ID_RANGE = "id_range"

PART_ROWS_SETTING = "spark.funnelwright.partRows"
DEFAULT_PART_ROWS = 1_000_000

_LAYOUT_GROWTH_FACTOR = 4

# Range numbers wrap at the count needed for that growth, or at this minimum, so scattered ids can't add more partitions.
_MIN_RANGES = 1024

# Each batch reads the change logs of the batches before it, so cap how many can accumulate.
_BATCHES_PER_REWRITE = 32


@dataclass(frozen=True)
class CommitMarker:
    """Commit metadata for a batch. A row's partition is `(id >> shift) mod ranges`; `ranges` is 0 for an empty table.

    `rows` is the row count; the table is repartitioned once it exceeds `max_rows`. `revision` counts the batches that
    changed a row. `staged` is the staging folder for this batch's partitions, which replace the entire table if
    `is_whole` is set. `logs` lists the change log folders that are committed but not yet compacted into the partitions.
    """

    batch: int = -1
    revision: int = 0
    shift: int = 0
    ranges: int = 0
    rows: int = 0
    max_rows: int = 0
    staged: str | None = None
    is_whole: bool = False
    logs: list[str] = field(default_factory=list)
    notes: dict[str, Any] = field(default_factory=dict)


class UpsertTable:
    """A table at `<folder>/rows` that keeps the first row by `order` for each `key`, a non-null integer column.

    This makes the result independent of input batching, ordering and duplicates. Concurrent writers are not
    supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: str,
        order: Sequence[Column],
    ):
        self._spark = spark
        self._folder = folder
        self._schema = StructType.fromDDL(schema)
        self._key = key
        self._order = order
        self._markers = JsonMetadataStore(spark, f"{folder}/_batches")
        self._copied = JsonMetadataStore(spark, f"{folder}/_copied")

    def marker(self) -> CommitMarker:
        """Return the latest commit marker. Batches are numbered from 0, and a log compaction counts as a batch."""
        last_batch = self._markers.last_number()
        return (
            CommitMarker()
            if last_batch is None
            else CommitMarker(**self._markers.read(str(last_batch)))
        )

    def read(self) -> DataFrame:
        """Read the table as of the last commit. A merge replaces files, so call this again after each merge."""
        last_marker = self.marker()
        if not last_marker.ranges:
            return create_empty_df(self._spark, self._schema)
        if last_marker.logs:
            return self._with_changes(
                self._scan("rows"), self._logged_rows(last_marker)
            ).select(self._schema.names)
        if not self._awaits_copy(last_marker):
            return self._scan("rows").drop(ID_RANGE)
        df = self._scan(last_marker.staged)
        if not last_marker.is_whole:
            df = self._scan("rows").where(~_id_range_filter(df)).unionByName(df)
        return df.drop(ID_RANGE)

    def merge(self, rows: DataFrame, **notes: Any) -> None:
        """Upsert `rows` as the next batch and store `notes`, such as the source offset, in its commit marker."""
        self.recover()
        marker = self._next_marker(notes)
        rows = rows.to(self._schema)
        if marker.ranges:
            self._update(rows, marker)
        else:
            self._fill(rows, replace(marker, **self._choose_ranges(rows)))

    def merge_in_turn(
        self,
        rows: DataFrame,
        batch_col: str,
        batches: Iterable[tuple[Any, dict[str, Any]]],
    ) -> None:
        """Upsert and commit `batches` in order. Each is a pair of its `batch_col` value in `rows` and its notes.

        The table goes through the same states as with one `merge` per batch, but the batches share partition rewrites.
        """
        pending_batches = iter(batches)
        while batch_group := dict(
            islice(pending_batches, _BATCHES_PER_REWRITE if self.marker().ranges else 1)
        ):
            if len(batch_group) > 1:
                self._merge_series(rows, F.col(batch_col), batch_group)
            else:
                batch_value, notes = batch_group.popitem()
                self.merge(rows.where(F.col(batch_col) == batch_value), **notes)

    def recover(self) -> None:
        """Apply any committed change logs or staged partitions that are not yet in the table's partitions."""
        last_marker = self.marker()
        if last_marker.logs:
            with scratch_scope(self._spark):
                changed_df = materialize(self._logged_rows(last_marker), "changed-rows")
                self._rewrite(
                    changed_df, replace(self._next_marker(last_marker.notes), logs=[])
                )
        elif self._awaits_copy(last_marker):
            self._write(
                self._scan(last_marker.staged),
                "rows",
                "static" if last_marker.is_whole else "dynamic",
            )
            self._copied.record(str(last_marker.batch))

    def _fill(self, rows: DataFrame, marker: CommitMarker) -> None:
        if marker.ranges:
            self._write(
                self._winners(rows, marker).hint("rebalance", ID_RANGE),
                "rows",
                "static",
            )
            row_count = self._scan("rows").count()
            marker = replace(
                marker,
                revision=marker.revision + 1,
                rows=row_count,
                max_rows=self._max_rows(row_count),
            )
        self._commit(marker)

    def _update(self, rows: DataFrame, marker: CommitMarker) -> None:
        with scratch_scope(self._spark):
            changed_df = materialize(
                self._changed_rows(rows, self._scan("rows"), marker), "changed-rows"
            )
            if updated_marker := _update_marker(marker, changed_df):
                self._rewrite(changed_df.drop("_is_insert"), updated_marker)
            else:
                self._commit(marker)

    def _merge_series(
        self, rows: DataFrame, batch: Column, batch_group: Mapping[Any, dict[str, Any]]
    ) -> None:
        """Fetch the existing rows for all batches in one scan, write a change log per batch, then compact once."""
        self.recover()
        keys_df = self._with_range(
            rows.where(batch.isin(list(batch_group))).select(self._key).distinct(),
            self.marker(),
        )
        log_names = {
            batch_value: f"log-{uuid.uuid4().hex}" for batch_value in batch_group
        }
        try:
            with scratch_scope(self._spark):
                existing_df = materialize(
                    _repartition_by_id_range(self._rivals(keys_df, self._scan("rows"))),
                    "rival-rows",
                )
                for batch_value, notes in batch_group.items():
                    self._log(
                        rows.where(batch == batch_value).to(self._schema),
                        existing_df,
                        log_names[batch_value],
                        notes,
                    )
            self.recover()
        finally:
            for log_name in set(log_names.values()).difference(self.marker().logs):
                fs, log_path = resolve_hadoop_path(
                    self._spark, f"{self._folder}/{log_name}"
                )
                fs.delete(log_path, True)

    def _log(
        self,
        rows: DataFrame,
        existing_df: DataFrame,
        log_name: str,
        notes: dict[str, Any],
    ) -> None:
        """Commit the inserts and updates relative to `existing_df` and earlier logs as the change log `log_name`."""
        marker = self._next_marker(notes)
        current_df = (
            existing_df.unionByName(self._scan(*marker.logs))
            if marker.logs
            else existing_df
        )
        with scratch_scope(self._spark):
            changed_df = write_parquet(
                _repartition_by_id_range(self._changed_rows(rows, current_df, marker)),
                f"{self._folder}/{log_name}",
            )
        updated_marker = _update_marker(marker, changed_df)
        self._commit(
            replace(updated_marker, logs=[*marker.logs, log_name])
            if updated_marker
            else marker
        )

    def _logged_rows(self, marker: CommitMarker) -> DataFrame:
        return first_per_key(self._scan(*marker.logs), [self._key], self._order)

    def _rewrite(self, changed: DataFrame, marker: CommitMarker) -> None:
        table_df = self._scan("rows")
        if marker.rows <= marker.max_rows:
            self._replace_ranges(
                self._with_changes(table_df.where(_id_range_filter(changed)), changed),
                marker,
            )
        else:
            self._divide_anew(self._with_changes(table_df, changed), marker)

    def _with_changes(self, table: DataFrame, changed: DataFrame) -> DataFrame:
        return table.join(
            changed.select(self._key), self._key, "left_anti"
        ).unionByName(changed)

    def _rivals(self, incoming_df: DataFrame, table: DataFrame) -> DataFrame:
        return table.where(_id_range_filter(incoming_df)).join(
            incoming_df.select(self._key), self._key, "left_semi"
        )

    def _changed_rows(
        self, rows: DataFrame, table: DataFrame, marker: CommitMarker
    ) -> DataFrame:
        """Return the rows that supersede the existing row for their key, plus new keys flagged with `_is_insert`."""
        key = self._key
        incoming_df = materialize(self._winners(rows, marker), "arrived-rows")
        combined_df = union_by_name(
            [
                self._rivals(incoming_df, table),
                incoming_df.withColumn("_is_new", F.lit(True)),
            ]
        )
        combined_df = combined_df.withColumn(
            "_is_insert", F.count("*").over(Window.partitionBy(key)) == 1
        )
        deduplicated_df = first_per_key(
            combined_df, [key], [*self._order, F.asc_nulls_first("_is_new")]
        )
        return deduplicated_df.where("_is_new").drop("_is_new")

    def _divide_anew(self, rows: DataFrame, marker: CommitMarker) -> None:
        marker = replace(
            marker,
            **self._choose_ranges(rows),
            max_rows=self._max_rows(marker.rows),
            is_whole=True,
        )
        self._replace_ranges(self._with_range(rows, marker), marker)

    def _replace_ranges(self, rows: DataFrame, marker: CommitMarker) -> None:
        staging_name = f"staged-{uuid.uuid4().hex}"
        try:
            self._write(rows.hint("rebalance", ID_RANGE), staging_name, "static")
            self._commit(replace(marker, staged=staging_name))
            self.recover()
        finally:
            if not self._awaits_copy(self.marker()):
                fs, staging_path = resolve_hadoop_path(
                    self._spark, f"{self._folder}/{staging_name}"
                )
                fs.delete(staging_path, True)

    def _choose_ranges(self, rows: DataFrame) -> dict[str, int]:
        """Choose the narrowest id ranges with about `spark.funnelwright.partRows` rows each, even for sparse ids."""
        rows_per_partition = self._part_rows()
        shifts = range(round(math.log2(rows_per_partition)), 64, 2)
        range_counts_df = rows.groupBy(
            F.shiftright(self._key, shifts[0]).alias("range")
        ).count()
        distinct_exprs = (
            F.approx_count_distinct(F.shiftright("range", shift - shifts[0]), 0.1)
            for shift in shifts
        )
        row_count, *partition_counts = range_counts_df.agg(
            F.sum("count"), *distinct_exprs
        ).first()
        if not row_count:
            return {}
        target_partitions = math.ceil(row_count / rows_per_partition)
        shift = next(
            (
                shift
                for shift, n in zip(shifts, partition_counts)
                if n <= 2 * target_partitions
            ),
            shifts[-1],
        )
        return {
            "shift": shift,
            "ranges": max(2 * target_partitions * _LAYOUT_GROWTH_FACTOR, _MIN_RANGES),
        }

    def _part_rows(self) -> int:
        return int(self._spark.conf.get(PART_ROWS_SETTING, str(DEFAULT_PART_ROWS)))

    def _max_rows(self, count: int) -> int:
        return _LAYOUT_GROWTH_FACTOR * max(count, self._part_rows())

    def _winners(self, rows: DataFrame, marker: CommitMarker) -> DataFrame:
        return self._with_range(first_per_key(rows, [self._key], self._order), marker)

    def _with_range(self, rows: DataFrame, marker: CommitMarker) -> DataFrame:
        id_range = F.pmod(F.shiftright(self._key, marker.shift), F.lit(marker.ranges))
        return rows.withColumn(ID_RANGE, id_range.cast("int"))

    def _awaits_copy(self, marker: CommitMarker) -> bool:
        return marker.staged is not None and not self._copied.has(str(marker.batch))

    def _next_marker(self, notes: dict[str, Any]) -> CommitMarker:
        last_marker = self.marker()
        return replace(
            last_marker,
            batch=last_marker.batch + 1,
            staged=None,
            is_whole=False,
            notes=notes,
        )

    def _commit(self, marker: CommitMarker) -> None:
        self._markers.record(str(marker.batch), **asdict(marker))

    def _scan(self, *names: str) -> DataFrame:
        reader = self._spark.read.schema(f"{self._schema.toDDL()}, {ID_RANGE} int")
        return reader.parquet(*(f"{self._folder}/{name}" for name in names))

    def _write(self, rows: DataFrame, name: str, overwrite_mode: str) -> None:
        writer = rows.sortWithinPartitions(ID_RANGE, self._key).write.option(
            "partitionOverwriteMode", overwrite_mode
        )
        writer.parquet(f"{self._folder}/{name}", mode="overwrite", partitionBy=ID_RANGE)


def _update_marker(marker: CommitMarker, changed: DataFrame) -> CommitMarker | None:
    """Return `marker` with its revision and row count updated for `changed`, or None if no rows changed."""
    change_count, insert_count = changed.agg(
        F.count("*"), F.count_if("_is_insert")
    ).first()
    return (
        replace(marker, revision=marker.revision + 1, rows=marker.rows + insert_count)
        if change_count
        else None
    )


def _repartition_by_id_range(rows: DataFrame) -> DataFrame:
    """Cluster `rows` by id range, so they are written to few files and later batches can skip irrelevant ranges."""
    return rows.hint("rebalance", ID_RANGE).sortWithinPartitions(ID_RANGE)


def _id_range_filter(rows: DataFrame) -> Column:
    """Build a partition pruning filter for the id ranges in `rows`. The table's range count bounds the IN list."""
    return F.col(ID_RANGE).isin(
        [id_range for (id_range,) in rows.select(ID_RANGE).distinct().collect()]
    )
