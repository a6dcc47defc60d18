"""Approximate distinct candidate counts per recruiting team.

Distinct counts are not additive across months, but HyperLogLog sketches are mergeable. Storing one per team and month
allows any longer period to be rolled up without rescanning the events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelwright.analysis.events import join_recruiters
from funnelwright.functions.periods import period_start
from funnelwright.operators.reshape import alias_columns

# 2^15 registers: at most 32 KiB per sketch, with a standard error of 0.6%.
_HLL_LG_CONFIG_K = 15


def monthly_sketches(events: DataFrame, recruiters: DataFrame) -> DataFrame:
    """Return the number of `events` and an HLL `sketch` of candidate ids per `team` and `month`."""
    valid_events = events.select(
        "recruiter_id",
        "candidate_id",
        period_start("event_date", "month").alias("month"),
    ).dropna()
    return (
        join_recruiters(valid_events, recruiters.select("recruiter_id", "team"), events)
        .groupBy("team", "month")
        .agg(
            *alias_columns(
                events=F.count("*"),
                sketch=F.hll_sketch_agg("candidate_id", _HLL_LG_CONFIG_K),
            )
        )
    )


def candidates_reached(sketches: DataFrame) -> DataFrame:
    """Roll up exact `events` and estimated distinct `candidates` per team by month, quarter and all time."""
    periods = {
        "month": F.col("month"),
        "quarter": period_start("month", "quarter"),
        "all": F.lit(None).cast("date"),
    }
    rollup_keys = F.array(
        *[
            F.struct(*alias_columns(grain=F.lit(grain), period_start=start))
            for grain, start in periods.items()
        ]
    )
    return (
        sketches.select("*", F.inline(rollup_keys))
        .groupBy("team", "grain", "period_start")
        .agg(
            *alias_columns(
                events=F.sum("events"),
                candidates=F.hll_sketch_estimate(F.hll_union_agg("sketch")),
            )
        )
    )
