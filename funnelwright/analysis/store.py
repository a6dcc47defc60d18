"""Persisted tables of cleaned candidates and offers, updated incrementally from imports and change records.

Each row stores the columns that determine its merge precedence: the raw channel for a candidate, the latest change for
an offer. Incoming rows are ranked against those, so merges are idempotent and independent of batching and order.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelwright.analysis import changes
from funnelwright.analysis.cleaning import clean_offers, standardize_channel
from funnelwright.operators.reshape import digests, split_by_range
from funnelwright.sources.merged_table import UpsertTable
from funnelwright.sources.schemas import CLEAN_SCHEMAS, DATE, RAW_SCHEMAS


class _Store:
    def __init__(self, table: UpsertTable):
        self._table = table

    def is_started(self) -> bool:
        """Return whether the initial snapshot has been written."""
        return self._table.marker().batch >= 0

    def revision(self) -> int:
        """Return the revision number, which increases if and only if a stored row changes."""
        return self._table.marker().revision

    def _resume(self) -> dict[str, Any]:
        """Recover the last batch if it was interrupted, and return its checkpoint metadata."""
        if not self.is_started():
            raise ValueError("The store has no starting table yet.")
        self._table.recover()
        return self._table.marker().notes


class CandidateStore(_Store):
    """Stores one cleaned row per candidate, with the `batch_date` of its source import."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = f"{RAW_SCHEMAS['candidate_imports'].toDDL()}, entered_channel string"
        order = changes.earliest_application_order("entered_channel")
        super().__init__(
            UpsertTable(spark, f"{folder}/candidates", schema, "candidate_id", order)
        )

    def read(self) -> DataFrame:
        """Read the cleaned candidates table."""
        return self._table.read().drop("entered_channel")

    def start(self, candidates: DataFrame) -> None:
        """Write the initial snapshot if it does not exist yet."""
        if not self.is_started():
            self._merge_batch(
                candidates.withColumn("batch_date", F.lit(None).cast(DATE)), {}
            )

    def merge(self, imports: DataFrame, one_by_one: bool = True) -> None:
        """Upsert the imports for each new or changed batch date, either in date order or as a single batch."""
        merged_digests = self._resume()["merged"]
        pending_digests = _find_changed_days(
            imports, F.col("batch_date"), merged_digests
        )
        if one_by_one:
            self._table.merge_in_turn(
                _to_store_schema(imports),
                "batch_date",
                _iter_pending_days(merged_digests, pending_digests),
            )
        elif pending_digests:
            self._merge_batch(
                imports.where(F.col("batch_date").isin(list(pending_digests))),
                merged_digests | pending_digests,
            )

    def _merge_batch(
        self, batch_df: DataFrame, merged_digests: Mapping[str, str]
    ) -> None:
        self._table.merge(_to_store_schema(batch_df), merged=merged_digests)


class OfferStore(_Store):
    """Stores one cleaned row per offer. Deletes leave an `is_deleted` tombstone so older changes cannot undo them."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = f"{CLEAN_SCHEMAS['offers'].toDDL()}, change_id bigint, changed_at timestamp_ntz, is_deleted boolean"
        super().__init__(
            UpsertTable(
                spark,
                f"{folder}/offers",
                schema,
                "offer_id",
                changes.latest_change_order(),
            )
        )

    def read(self) -> DataFrame:
        """Read the cleaned offers table, excluding deleted offers."""
        return (
            self._table.read()
            .where(~F.col("is_deleted"))
            .select(CLEAN_SCHEMAS["offers"].names)
        )

    def start(self, offers: DataFrame) -> None:
        """Write the initial snapshot if it does not exist yet."""
        if not self.is_started():
            self._table.merge(
                clean_offers(changes.as_initial_changes(offers)), merged={}
            )

    def merge(self, offer_changes: DataFrame, batches: int = 1) -> None:
        """Apply the change records for each new or changed day, in arrival order.

        An interrupted run with the same input resumes at the first incomplete batch. If the input has grown since, all
        of its batches are reapplied, which is safe because the merge is idempotent.
        """
        checkpoint = self._resume()
        change_date = F.to_date("changed_at")
        pending_digests = _find_changed_days(
            offer_changes, change_date, checkpoint["merged"]
        )
        plan = {"days": pending_digests, "batches": batches}
        completed_steps = checkpoint["step"] if checkpoint.get("plan") == plan else 0
        batch_dfs = split_by_range(
            offer_changes.where(change_date.isin(list(pending_digests))),
            F.col("change_id"),
            batches,
        )
        for step, batch_df in enumerate(
            batch_dfs[completed_steps:], start=completed_steps + 1
        ):
            merged_digests = checkpoint["merged"] | (
                pending_digests if step == batches else {}
            )
            self._table.merge(
                clean_offers(batch_df), merged=merged_digests, plan=plan, step=step
            )


def _to_store_schema(candidates: DataFrame) -> DataFrame:
    return standardize_channel(
        candidates.withColumn("entered_channel", F.col("source_channel"))
    )


def _iter_pending_days(
    merged_digests: dict[str, str], pending_digests: Mapping[str, str]
) -> Iterator[tuple[str, dict[str, Any]]]:
    """Yield each pending day with the checkpoint metadata to commit once it is merged."""
    for day, digest in pending_digests.items():
        merged_digests = merged_digests | {day: digest}
        yield day, {"merged": merged_digests}


def _find_changed_days(
    df: DataFrame, date_col: Column, merged_digests: Mapping[str, str]
) -> dict[str, str]:
    """Return the new digest for each day whose digest differs from `merged_digests`, in date order."""
    incoming_digests = {
        day.isoformat(): digest for day, digest in sorted(digests(df, date_col).items())
    }
    return {
        day: digest
        for day, digest in incoming_digests.items()
        if digest != merged_digests.get(day)
    }
