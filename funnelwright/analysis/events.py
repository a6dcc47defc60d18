"""Event log views shared by several analyses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelwright.analysis.vocabulary import (
    FAIL,
    FINAL_STAGE,
    LOSS_OUTCOMES,
    NO_REASON,
    PASS,
)
from funnelwright.operators.reshape import alias_columns
from funnelwright.operators.sequences import Sequences, lead_scan
from funnelwright.operators.skew import COPIES_COL, hot_keys, lookup


def is_final_pass() -> Column:
    """Return whether an event is a pass at the final stage."""
    return (F.col("stage_name") == FINAL_STAGE) & (F.col("outcome") == PASS)


def is_loss(outcome_col: str = "outcome") -> Column:
    """Return whether an outcome drops the candidate from the funnel. Never null."""
    return F.coalesce(F.col(outcome_col).isin(*LOSS_OUTCOMES), F.lit(False))


def build_timelines(
    events: DataFrame, *columns: Column | str, distinct: bool = True
) -> Sequences:
    """Build each candidate's sequence of dated events, ordered by date and event id and including `columns`.

    Each row represents `copies` deliveries of its event. With `distinct`, each event has at most one row.
    """
    dated_events = events.where(F.col("event_date").isNotNull()).select(
        "candidate_id", "event_date", "event_id", *columns
    )
    return Sequences.of(
        dated_events, "candidate_id", ["event_date", "event_id"], distinct=distinct
    )


def stage_gaps(
    events: DataFrame, *columns: str, count_repeats: bool = False
) -> DataFrame:
    """Compute the `days` between a candidate's consecutive events, with the earlier event's date and `columns`.

    The `gaps` column is the row's frequency weight. With `count_repeats`, each duplicate delivery adds a 0-day gap.
    """
    timeline_events = (
        build_timelines(events, *columns, distinct=not count_repeats)
        .scan(next_date=lead_scan("event_date"))
        .rows()
    )
    next_gap = F.array(
        F.struct(
            *alias_columns(
                days=F.datediff("next_date", "event_date"), gaps=F.lit(1).cast("long")
            )
        )
    )
    duplicate_gaps = F.struct(*alias_columns(days=F.lit(0), gaps=F.col(COPIES_COL) - 1))
    gaps = (
        F.when(
            F.col(COPIES_COL) > 1, F.array_append(next_gap, duplicate_gaps)
        ).otherwise(next_gap)
        if count_repeats
        else next_gap
    )
    return timeline_events.select("event_date", *columns, F.inline(gaps)).where(
        F.col("days").isNotNull()
    )


def recruiter_engagements(events: DataFrame) -> DataFrame:
    """Return `first_date`, `last_date`, their `span` in days and the `events` row count per recruiter and candidate."""
    valid_events = events.where(
        F.col("recruiter_id").isNotNull() & F.col("candidate_id").isNotNull()
    )
    return (
        valid_events.groupBy("recruiter_id", "candidate_id")
        .agg(
            *alias_columns(
                first_date=F.min("event_date"),
                last_date=F.max("event_date"),
                events=F.count("*"),
            )
        )
        .withColumn("span", F.datediff("last_date", "first_date"))
    )


def recruiter_names(recruiters: DataFrame, *columns: str) -> DataFrame:
    """Select `recruiter_id`, `recruiter_name` and `columns` as a lookup table.

    The table grows with the company, so joins omit the broadcast hint and let Spark choose based on size. Aggregate per
    recruiter before joining where possible; otherwise use `join_recruiters`.
    """
    return recruiters.select(
        "recruiter_id", F.col("name").alias("recruiter_name"), *columns
    )


def join_recruiters(
    df: DataFrame, recruiters: DataFrame, events: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join rows derived from `events` to recruiters, handling skew from hot keys such as an intake desk."""
    skewed_keys = hot_keys(events, "recruiter_id")
    return lookup(
        df,
        recruiters,
        "recruiter_id",
        how,
        skewed_keys.with_null() if how == "left" else skewed_keys,
    )


def count_rejections_with_reason(
    events: DataFrame, recruiters: DataFrame, *columns: str
) -> DataFrame:
    """Count `rejections` that have a recorded reason, grouped by known recruiter, reason and `columns`."""
    rejections = events.where(
        (F.col("outcome") == FAIL) & (F.col("reject_reason") != NO_REASON)
    )
    counts = rejections.groupBy("recruiter_id", "reject_reason", *columns).agg(
        F.count("*").alias("rejections")
    )
    return counts.join(recruiter_names(recruiters), "recruiter_id")
