"""Candidate wait times between events. Each wait is attributed to the earlier event's stage, recruiter and date."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelwright.analysis.events import (
    is_loss,
    recruiter_names,
    stage_gaps,
    build_timelines,
)
from funnelwright.analysis.hires import with_days_to_first_hire
from funnelwright.analysis.vocabulary import AS_OF, TECHNICAL_STAGE
from funnelwright.functions.numbers import total
from funnelwright.functions.periods import period_start
from funnelwright.operators.effects import fit_unit_effects
from funnelwright.operators.quantiles import (
    MEDIAN,
    describe,
    interpolated_quantile,
    nearest_rank_quantile,
)
from funnelwright.operators.reshape import alias_columns
from funnelwright.operators.sequences import lead_scan
from funnelwright.workspace import materialize

# A wait after the technical stage is a warning if it exceeds WARN_DAYS, and an SLA breach if it exceeds SLA_DAYS.
WARN_DAYS = 3
SLA_DAYS = 5


def time_in_stage(events: DataFrame, percentiles: Sequence[int] = (90,)) -> DataFrame:
    """Compute the exact median and `percentiles` of wait time per stage. `n_candidates` is the number of waits."""
    quantiles = {
        "median_days": MEDIAN,
        **{f"p{pct}_days": interpolated_quantile(pct / 100) for pct in percentiles},
    }
    stage_stats = describe(
        stage_gaps(events, "stage_name", count_repeats=True),
        ["stage_name"],
        "days",
        "gaps",
        **quantiles,
    )
    return stage_stats.select(
        "stage_name",
        *alias_columns(
            **{name: F.round(name, 1) for name in quantiles}, n_candidates="n"
        ),
    )


def stage_time_by_period(events: DataFrame, grain: str = "quarter") -> DataFrame:
    """Compute the median wait per period, stage and recruiter, plus rollup rows with a null `recruiter_id`."""
    gaps = stage_gaps(events, "stage_name", "recruiter_id", count_repeats=True)
    exploded_gaps = gaps.withColumn(
        grain, period_start("event_date", grain)
    ).withColumn("recruiter_id", _explode_with_overall(F.col("recruiter_id")))
    group_cols = [grain, "stage_name", "recruiter_id"]
    return describe(
        exploded_gaps, group_cols, "days", "gaps", median_days=MEDIAN
    ).select(*group_cols, F.col("n").alias("gaps"), "median_days")


def wait_percentiles(events: DataFrame) -> DataFrame:
    """Compute p50, p90 and p99 waits in whole days per stage and month, plus rollup rows with a null `month`.

    A histogram of day counts is as compact as a quantile sketch and has no approximation error.
    """
    gaps = stage_gaps(events, "stage_name", count_repeats=True)
    exploded_gaps = gaps.withColumn(
        "month", _explode_with_overall(period_start("event_date", "month"))
    )
    percentiles = {
        f"p{pct}_days": nearest_rank_quantile(pct / 100) for pct in (50, 90, 99)
    }
    monthly_stats = describe(
        exploded_gaps, ["stage_name", "month"], "days", "gaps", **percentiles
    )
    return monthly_stats.select(
        "stage_name", "month", F.col("n").alias("gaps"), *percentiles
    )


def _explode_with_overall(group_key: Column) -> Column:
    """Emit each row once with a null key for the overall rollup, and once with its `group_key` if that is not null."""
    return F.explode(
        F.when(group_key.isNull(), F.array(group_key)).otherwise(
            F.array(group_key, F.lit(None))
        )
    )


def stage_sla_flags(
    events: DataFrame,
    stage: str = TECHNICAL_STAGE,
    as_of: date = AS_OF,
    warn_days: int = WARN_DAYS,
    sla_days: int = SLA_DAYS,
) -> DataFrame:
    """Classify each wait after `stage` as ok, warning or breach. Open waits are measured up to `as_of`."""
    events_to_date = events.where(F.col("event_date") <= as_of)
    flags = alias_columns(watched=F.col("stage_name") == stage, lost=is_loss())
    transitions = (
        build_timelines(events_to_date, "recruiter_id", *flags)
        .scan(next_date=lead_scan("event_date"))
        .rows()
    )
    still_open = F.col("next_date").isNull()
    wait_days = F.datediff(F.coalesce("next_date", F.lit(as_of)), "event_date")
    status = (
        F.when(wait_days > sla_days, "breach")
        .when(wait_days > warn_days, "warning")
        .otherwise("ok")
    )
    return transitions.where(F.col("watched") & ~(still_open & F.col("lost"))).select(
        "event_id",
        "candidate_id",
        "recruiter_id",
        *alias_columns(wait_days=wait_days, still_open=still_open, status=status),
    )


def sla_time_saved(
    applicants: DataFrame,
    events: DataFrame,
    offers: DataFrame,
    stage: str = TECHNICAL_STAGE,
    sla_days: int = SLA_DAYS,
) -> DataFrame:
    """Compute mean time to hire per department, both actual and with waits after `stage` capped at `sla_days`.

    Each candidate counts once, using their first hire and the waits between their application and that offer. All else
    is held constant, so the saving is an upper bound on the benefit of enforcing the SLA.
    """
    is_sla_stage = (F.col("stage_name") == stage).alias("watched")
    transitions = (
        build_timelines(events, is_sla_stage, distinct=False)
        .scan(next_date=lead_scan("event_date"))
        .rows()
    )
    excess_days = F.datediff("next_date", "event_date") - sla_days
    # A candidate's breaches cannot overlap, so the date range bounds the number of rows per join key.
    breaches = transitions.where(F.col("watched") & (excess_days > 0))
    days_to_hire = F.col("days_to_hire")
    days_saved = F.col("days_saved")
    applicant_hires = with_days_to_first_hire(
        applicants.select("candidate_id", "department", "application_date"), offers
    )
    application_date = F.col("application_date")
    in_hiring_window = (F.col("event_date") >= application_date) & (
        F.col("next_date") <= F.date_add(application_date, days_to_hire)
    )
    return (
        applicant_hires.where(days_to_hire.isNotNull())
        .join(breaches, "candidate_id", "left")
        .groupBy(applicant_hires.columns)
        .agg(total(F.when(in_hiring_window, excess_days)).alias("days_saved"))
        .groupBy("department")
        .agg(
            *alias_columns(hired=F.count("*"), delayed=F.count_if(days_saved > 0)),
            *alias_columns(
                mean_tth_days=F.avg(days_to_hire),
                mean_tth_days_within_sla=F.avg(days_to_hire - days_saved),
            ),
        )
    )


def stage_bottleneck_recruiters(
    events: DataFrame, recruiters: DataFrame, top: int = 10, min_gaps: int = 10
) -> DataFrame:
    """Return the `top` slowest recruiters per stage by median wait, along with the overall stage median."""
    gaps = stage_gaps(events, "stage_name", "recruiter_id").where(
        F.col("stage_name").isNotNull()
    )
    histograms = materialize(
        gaps.groupBy("stage_name", "recruiter_id", "days").count(), "wait-histograms"
    )
    stage_medians = describe(
        histograms, ["stage_name"], "days", "count", stage_median_days=MEDIAN
    ).drop("n", "total")
    rank_window = Window.partitionBy("stage_name").orderBy(
        F.desc("median_days"), F.desc("gaps"), "recruiter_id"
    )
    return (
        describe(
            histograms,
            ["stage_name", "recruiter_id"],
            "days",
            "count",
            median_days=MEDIAN,
        )
        .withColumnRenamed("n", "gaps")
        .where(F.col("gaps") >= min_gaps)
        .join(recruiter_names(recruiters), "recruiter_id")
        .withColumn("slow_rank", F.row_number().over(rank_window))
        .where(F.col("slow_rank") <= top)
        .join(stage_medians, "stage_name")
        .select(
            "stage_name",
            "slow_rank",
            "recruiter_id",
            "recruiter_name",
            "gaps",
            "median_days",
            "stage_median_days",
        )
    )


def recruiter_stage_effects(events: DataFrame, penalty: float = 10.0) -> DataFrame:
    """Compute each recruiter's mean wait, both unadjusted and adjusted for stage and quarter.

    `penalty` shrinks small-sample estimates toward the overall mean, like adding that many average observations.
    """
    gaps = stage_gaps(events, "stage_name", "recruiter_id").where(
        F.col("recruiter_id").isNotNull()
    )
    stratum = F.struct(
        "stage_name", period_start("event_date", "quarter").alias("quarter")
    )
    return fit_unit_effects(gaps, "recruiter_id", stratum, "days", penalty).select(
        "recruiter_id",
        *alias_columns(
            gaps="n",
            mean_days="mean",
            adjusted_days=F.col("overall_mean") + F.col("effect"),
        ),
    )
