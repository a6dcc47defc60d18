"""Data extracts for the four dashboard pages.

Every extract includes `recruiter_id` and `recruiter_name`, and its counts and day totals are additive. A dashboard can
therefore filter on any set of recruiters and still derive exact rates and means. Precomputed rates and medians are
non-additive and valid only for their own row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelwright.analysis.events import (
    recruiter_engagements,
    recruiter_names,
    build_timelines,
)
from funnelwright.analysis.offers import union_applications_and_hires
from funnelwright.analysis.vocabulary import OUTCOME_COUNTS
from funnelwright.functions.numbers import percent, rounded_ratio, total
from funnelwright.functions.periods import period_start
from funnelwright.operators.cleaning import first_per_key
from funnelwright.operators.quantiles import MEDIAN, describe
from funnelwright.operators.reshape import alias_columns
from funnelwright.operators.sequences import lead_scan
from funnelwright.workspace import materialize

_OUTCOME_COLUMNS = ("applications", "offered", "hired", "timed_hires", "days_to_hire")


def build_dashboard_extracts(
    applicants: DataFrame, events: DataFrame, offers: DataFrame, recruiters: DataFrame
) -> dict[str, DataFrame]:
    """Build the `summary`, `channels`, `funnel` and `recruiters` extracts, keeping rows with null or unknown recruiters."""
    outcomes = materialize(
        _outcomes_by_recruiter(applicants, events, offers), "dashboard-outcomes"
    )
    extracts = {
        "summary": _with_rates(_aggregate_outcomes(outcomes, "department", "month")),
        "channels": _with_rates(_aggregate_outcomes(outcomes, "source_channel")),
        "funnel": _build_funnel_extract(events),
        "recruiters": _build_recruiter_extract(events),
    }
    recruiter_dim = recruiter_names(recruiters, "team", "region")
    return {
        page: df.join(recruiter_dim, "recruiter_id", "left").select(
            *recruiter_dim.columns, *df.drop("recruiter_id").columns
        )
        for page, df in extracts.items()
    }


def _outcomes_by_recruiter(
    applicants: DataFrame, events: DataFrame, offers: DataFrame
) -> DataFrame:
    """Aggregate outcomes, counting each candidate once under their latest recruiter and their application month."""
    recruiter_events = events.where(F.col("recruiter_id").isNotNull())
    latest_events = first_per_key(
        recruiter_events,
        ["candidate_id"],
        [F.desc_nulls_last("event_date"), F.desc("event_id")],
    )
    attributed_applicants = applicants.join(
        latest_events.select("candidate_id", "recruiter_id"), "candidate_id", "left"
    )
    days, hires = F.col("days"), F.col("hires")
    facts = union_applications_and_hires(attributed_applicants, offers).withColumns(
        {
            "month": period_start("application_date", "month"),
            "timed_hires": F.when(days.isNotNull(), hires),
            "days_to_hire": days * hires,
        }
    )
    return _aggregate_outcomes(facts, "department", "source_channel", "month")


def _with_rates(outcomes: DataFrame) -> DataFrame:
    return outcomes.withColumns(
        {
            "acceptance_pct": percent("hired", "offered"),
            "hired_pct": percent("hired", "applications", 2),
            "mean_days_to_hire": rounded_ratio("days_to_hire", "timed_hires", 1),
        }
    )


def _aggregate_outcomes(outcomes: DataFrame, *by: str) -> DataFrame:
    return outcomes.groupBy("recruiter_id", *by).agg(
        *[total(name).alias(name) for name in _OUTCOME_COLUMNS]
    )


def _build_funnel_extract(events: DataFrame) -> DataFrame:
    """Count distinct dated events per recruiter and stage, with outcome counts and wait times to the next event."""
    timeline_events = (
        build_timelines(events, "recruiter_id", "stage_name", "outcome")
        .scan(next_date=lead_scan("event_date"))
        .rows()
    )
    outcome_flags = {
        name: (F.col("outcome") == outcome).cast("int")
        for name, outcome in OUTCOME_COUNTS.items()
    }
    count_cols = {"events": F.lit(1), **outcome_flags}
    wait_days = F.datediff("next_date", "event_date")
    stage_stats = describe(
        timeline_events.withColumns(count_cols),
        ["recruiter_id", "stage_name"],
        wait_days,
        sums=list(count_cols),
        median=MEDIAN,
    )
    wait_cols = alias_columns(waits="n", days_waited="total", median_wait_days="median")
    return stage_stats.select("recruiter_id", "stage_name", *count_cols, *wait_cols)


def _build_recruiter_extract(events: DataFrame) -> DataFrame:
    engagements = recruiter_engagements(events).withColumn(
        "candidates_handled", F.lit(1)
    )
    span_stats = describe(
        engagements,
        ["recruiter_id"],
        "span",
        sums=["candidates_handled"],
        median=MEDIAN,
    )
    span_cols = alias_columns(spans="n", days_held="total", median_days_held="median")
    return span_stats.select("recruiter_id", "candidates_handled", *span_cols)
