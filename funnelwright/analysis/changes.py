"""Conflict resolution rules for merging imports and corrections into the stored tables.

Each rule is a fixed precedence order, so the result doesn't depend on how rows are batched or duplicated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelwright.analysis.cleaning import DEDUP_ORDER_COLUMNS
from funnelwright.operators.reshape import alias_columns
from funnelwright.operators.sequences import Sequences, lead_scan, lag_scan, prefix_sum
from funnelwright.sources.schemas import BIGINT, RAW_SCHEMAS, TIMESTAMP

_OFFER_COLUMNS = RAW_SCHEMAS["offers"].names


def earliest_application_order(raw_channel_col: str) -> list[Column]:
    """Return the sort order for a candidate's rows: earliest application, then earliest batch, then raw values."""
    date_col, *tiebreak_cols = (
        raw_channel_col if name == "source_channel" else name
        for name in DEDUP_ORDER_COLUMNS
    )
    return [
        F.asc_nulls_last(date_col),
        F.asc_nulls_first("batch_date"),
        *map(F.asc_nulls_last, tiebreak_cols),
    ]


def latest_change_order() -> list[Column]:
    """Return the sort order for an offer's changes, latest first."""
    return [F.desc_nulls_last("changed_at"), F.desc_nulls_last("change_id")]


def as_initial_changes(offers: DataFrame) -> DataFrame:
    """Convert offers to the change log schema. Their null `changed_at` ranks them as older than any real change."""
    change_metadata = alias_columns(
        change_id=F.lit(None).cast(BIGINT),
        changed_at=F.lit(None).cast(TIMESTAMP),
        is_deleted=F.lit(False),
    )
    return offers.select(*change_metadata, *_OFFER_COLUMNS)


def offer_version_history(offers: DataFrame, changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each offer, with a validity period per version. No-op changes add no version."""
    is_deleted = F.col("is_deleted")
    state = F.struct(
        is_deleted,
        *[F.when(~is_deleted, F.col(name)).alias(name) for name in _OFFER_COLUMNS[1:]],
    )
    change_log = as_initial_changes(offers).unionByName(changes)
    states = change_log.select(
        "offer_id", "changed_at", "change_id", state.alias("state")
    )
    versions = (
        Sequences.of(states, "offer_id", ["changed_at", "change_id"])
        .scan(previous=lag_scan("state"))
        .where(~F.col("state").eqNullSafe(F.col("previous")))
        .scan(earlier_versions=prefix_sum(F.lit(1)), valid_to=lead_scan("changed_at"))
        .rows()
    )
    version_no = (F.col("earlier_versions") + 1).cast("int")
    return versions.select(
        "offer_id",
        *alias_columns(version_no=version_no, valid_from="changed_at"),
        "valid_to",
        "state.*",
    )
