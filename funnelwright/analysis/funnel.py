"""Funnel analyses: stage conversion, transitions and candidate drop-off."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelwright.analysis.cleaning import application_dates
from funnelwright.analysis.events import (
    is_final_pass,
    is_loss,
    join_recruiters,
    recruiter_names,
    build_timelines,
)
from funnelwright.analysis.offers import count_offers
from funnelwright.analysis.vocabulary import AS_OF, FAIL, FINAL_STAGE, PASS, WITHDRAWN
from funnelwright.functions.numbers import percent, total
from funnelwright.operators.cleaning import first_per_key
from funnelwright.operators.durations import survival_curve
from funnelwright.operators.markov import success_probability
from funnelwright.operators.reshape import alias_columns
from funnelwright.operators.sequences import lead_scan, concat_fold, last, sum_fold
from funnelwright.operators.skew import broadcast_if_small, lookup
from funnelwright.workspace import materialize

# Minimum applicants per channel. Below this, rates are too noisy to report.
MIN_APPLICATIONS = 10


def stage_conversion(events: DataFrame, recruiters: DataFrame) -> DataFrame:
    """Compute the share of distinct candidates who passed at least once, per known recruiter and stage."""
    has_passed = F.bool_or(F.col("outcome") == PASS).alias("passed")
    per_candidate = events.groupBy("recruiter_id", "stage_name", "candidate_id").agg(
        has_passed
    )
    counts = per_candidate.groupBy("recruiter_id", "stage_name").agg(
        F.count("candidate_id").alias("total_candidates"),
        F.count(F.when(F.col("passed"), F.col("candidate_id"))).alias("passed"),
    )
    recruiter_counts = recruiter_names(recruiters).join(counts, "recruiter_id")
    return recruiter_counts.withColumn(
        "conversion_pct", percent("passed", "total_candidates")
    )


def source_quality(
    applicants: DataFrame, offers: DataFrame, min_applications: int = MIN_APPLICATIONS
) -> DataFrame:
    """Count candidates who applied, got an offer and accepted, per channel. The quality index is hires per 100 applicants."""
    channel_counts = (
        applicants.join(count_offers(offers), "candidate_id", "left")
        .groupBy("source_channel")
        .agg(
            F.count("*").alias("applications"),
            F.count("offers").alias("offers_extended"),
            F.count_if(F.col("accepted") > 0).alias("offers_accepted"),
        )
    )
    return channel_counts.where(F.col("applications") >= min_applications).withColumns(
        {
            "offer_rate_pct": percent("offers_extended", "applications"),
            "acceptance_rate_pct": percent("offers_accepted", "offers_extended"),
            "source_quality_index": percent("offers_accepted", "applications", 2),
        }
    )


def stage_completers(events: DataFrame, stage: str = FINAL_STAGE) -> DataFrame:
    """Return candidates who passed `stage`, with the date of their latest event of any kind."""
    has_passed = F.bool_or((F.col("stage_name") == stage) & (F.col("outcome") == PASS))
    grouped = events.where(F.col("candidate_id").isNotNull()).groupBy("candidate_id")
    return (
        grouped.agg(
            *alias_columns(last_event_date=F.max("event_date"), passed=has_passed)
        )
        .where("passed")
        .drop("passed")
    )


def stage_losses(
    applicants: DataFrame, events: DataFrame, stages: DataFrame
) -> DataFrame:
    """Count the candidates who reached each stage and those who failed or withdrew there, per department.

    A candidate's final outcome is their latest event at their furthest stage, so a skipped stage counts as reached.
    """
    events_with_stage_order = events.join(broadcast_if_small(stages), "stage_name")
    furthest_stage_first = [
        F.desc("stage_order"),
        F.desc_nulls_last("event_date"),
        F.desc("event_id"),
    ]
    final_outcome_counts = (
        first_per_key(events_with_stage_order, ["candidate_id"], furthest_stage_first)
        .join(applicants, "candidate_id")
        .groupBy(
            "department",
            "outcome",
            *alias_columns(last_stage="stage_name", last_order="stage_order"),
        )
        .count()
    )
    all_stages = stages.select(
        F.collect_list(F.struct("stage_name", "stage_order"))
    ).scalar()
    candidate_count = F.col("count")
    is_last_stage = F.col("last_stage") == F.col("stage_name")
    return (
        final_outcome_counts.withColumn("funnel", all_stages)
        .select("*", F.inline("funnel"))
        .groupBy("department", "stage_name", "stage_order")
        .agg(
            total(
                F.when(F.col("last_order") >= F.col("stage_order"), candidate_count)
            ).alias("reached"),
            total(
                F.when(is_last_stage & (F.col("outcome") == FAIL), candidate_count)
            ).alias("failed"),
            total(
                F.when(is_last_stage & (F.col("outcome") == WITHDRAWN), candidate_count)
            ).alias("withdrawn"),
        )
        .withColumn(
            "lost_pct", percent(F.col("failed") + F.col("withdrawn"), "reached")
        )
    )


def stage_transitions(events: DataFrame) -> DataFrame:
    """Aggregate observed stage transitions, with their mean wait time and recruiter handovers."""
    timelines = build_timelines(events, "stage_name", "recruiter_id").scan(
        next=lead_scan(F.struct("stage_name", "recruiter_id", "event_date"))
    )
    per_candidate = (
        timelines.rows()
        .where(F.col("next").isNotNull())
        .groupBy(
            "candidate_id",
            *alias_columns(from_stage="stage_name", to_stage="next.stage_name"),
        )
        .agg(
            F.count("*").alias("moves"),
            F.count_if(F.col("recruiter_id") != F.col("next.recruiter_id")).alias(
                "handovers"
            ),
            F.sum(F.datediff("next.event_date", "event_date")).alias("days"),
        )
    )
    transitions = per_candidate.groupBy("from_stage", "to_stage").agg(
        F.sum("moves").alias("moves"),
        F.count("*").alias("candidates"),
        F.sum("handovers").alias("handovers"),
        (F.sum("days") / F.sum("moves")).alias("mean_days"),
    )
    return transitions.withColumn(
        "share", F.col("moves") / F.sum("moves").over(Window.partitionBy("from_stage"))
    )


def stage_completion_probability(events: DataFrame) -> DataFrame:
    """Estimate the probability of eventually passing the final stage from each stage, using a Markov chain per recruiter."""
    # The prefix gives a null stage its own state, distinct from the null that marks the end of a timeline.
    state = F.coalesce(F.concat(F.lit(":"), "stage_name"), F.lit("")).alias("state")
    timeline_events = (
        build_timelines(events, "recruiter_id", "stage_name", "outcome")
        .scan(target=lead_scan(state))
        .rows()
    )
    has_next_event = F.col("target").isNotNull()
    transitions = materialize(
        timeline_events.where(
            F.col("recruiter_id").isNotNull()
            & (has_next_event | is_loss() | is_final_pass())
        )
        .groupBy(F.col("recruiter_id").alias("chain"), "stage_name", state, "target")
        .agg(
            *alias_columns(
                weight=F.count("*"), gain=F.count_if(~has_next_event & is_final_pass())
            )
        ),
        "stage-moves",
    )
    return (
        transitions.groupBy("chain", "state", "stage_name")
        .agg(F.sum("weight").alias("moves"))
        .join(success_probability(transitions), ["chain", "state"])
        .withColumnsRenamed(
            {"chain": "recruiter_id", "probability": "completion_probability"}
        )
        .drop("state")
    )


def candidate_journeys(
    candidates: DataFrame, events: DataFrame, offers: DataFrame, recruiters: DataFrame
) -> DataFrame:
    """Return one row per candidate with their stage path, last recruiter and status."""
    timeline_summaries = build_timelines(
        events, "stage_name", "recruiter_id", "outcome"
    ).fold(
        events=sum_fold(F.lit(1)),
        path=concat_fold("stage_name", " > "),
        latest=last(F.struct("event_date", "recruiter_id", "outcome")),
    )
    status = (
        F.when(F.col("accepted") > 0, "hired")
        .when(F.col("offers") > F.col("declined"), "offer_pending")
        .when(F.col("offers") > 0, "declined")
        .when(F.col("events").isNull(), "no_events")
        .when(F.col("outcome") == FAIL, "rejected")
        .when(F.col("outcome") == WITHDRAWN, "withdrawn")
        .otherwise("in_progress")
    )
    journeys = (
        application_dates(candidates)
        .join(
            timeline_summaries.select("candidate_id", "events", "path", "latest.*"),
            "candidate_id",
            "left",
        )
        .join(count_offers(offers), "candidate_id", "left")
    )
    return join_recruiters(
        journeys, recruiter_names(recruiters), events, "left"
    ).select(
        "candidate_id",
        "application_date",
        F.coalesce("events", F.lit(0)).alias("events"),
        F.coalesce("path", F.lit("")).alias("path"),
        F.col("event_date").alias("last_event_date"),
        F.col("recruiter_name").alias("last_recruiter_name"),
        F.coalesce("offers", F.lit(0)).alias("offers"),
        status.alias("status"),
    )


def expected_hires_in_flight(
    applicants: DataFrame, events: DataFrame, offers: DataFrame
) -> DataFrame:
    """Estimate hires from open candidates, using the hire rate of closed cases for the same department and stage."""
    latest_event = F.max(
        F.struct("event_date", "event_id", "stage_name", is_loss().alias("lost"))
    )
    dated_events = events.dropna(subset=["candidate_id", "event_date"])
    stage_visits = materialize(
        dated_events.groupBy("candidate_id", "stage_name").agg(
            latest_event.alias("latest")
        ),
        "stage-visits",
    )
    status_cols = alias_columns(
        current_stage="latest.stage_name",
        hired=F.coalesce(F.col("accepted") > 0, F.lit(False)),
        lost=F.coalesce(F.col("declined") == F.col("offers"), "latest.lost"),
    )
    candidate_statuses = (
        stage_visits.groupBy("candidate_id")
        .agg(F.max("latest").alias("latest"))
        .join(applicants, "candidate_id")
        .join(count_offers(offers), "candidate_id", "left")
        .select("candidate_id", "department", *status_cols)
    )
    hired = F.col("hired")
    lost = F.col("lost")
    is_current_stage = F.col("stage_name").eqNullSafe(F.col("current_stage"))
    stage_counts = (
        lookup(stage_visits.drop("latest"), candidate_statuses, "candidate_id", "inner")
        .groupBy("department", "stage_name")
        .agg(
            F.count_if(is_current_stage & ~hired & ~lost).alias("open_candidates"),
            F.count_if(hired | lost).alias("past_candidates"),
            F.count_if(hired).alias("past_hires"),
        )
    )
    expected_hires = F.try_divide(
        F.col("open_candidates").cast("double") * F.col("past_hires"), "past_candidates"
    )
    return stage_counts.where(F.col("open_candidates") > 0).withColumn(
        "expected_hires", expected_hires
    )


def time_in_funnel_survival(
    applicants: DataFrame, events: DataFrame, as_of: date = AS_OF
) -> DataFrame:
    """Compute each department's survival curve for days in the funnel. Open cases are right-censored at `as_of`."""
    exit_dates = (
        events.where((is_loss() | is_final_pass()) & (F.col("event_date") <= as_of))
        .select("candidate_id", "event_date")
        .distinct()
    )
    first_exit_date = F.min(
        F.when(F.col("event_date") >= F.col("application_date"), F.col("event_date"))
    )
    durations = (
        applicants.where(F.col("application_date") <= as_of)
        .join(exit_dates, "candidate_id", "left")
        .groupBy("candidate_id", "department", "application_date")
        .agg(
            F.datediff(
                F.coalesce(first_exit_date, F.lit(as_of)), "application_date"
            ).alias("days"),
            first_exit_date.isNotNull().alias("exited"),
        )
    )
    return survival_curve(durations, "days", "exited", ["department"])
