"""Track how published metrics change after late-arriving data and corrections."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelwright.analysis.acceptance import acceptance_by_segment, acceptance_trend
from funnelwright.analysis.funnel import source_quality
from funnelwright.analysis.hires import time_to_hire
from funnelwright.operators.reshape import alias_columns, union_by_name

# The (segment, period) key columns of each report derived from candidates and offers.
REPORT_KEY_COLUMNS = {
    "source_quality": ("source_channel", None),
    "acceptance_trend": (None, "month"),
    "time_to_hire": ("department", None),
    "acceptance_by_level": ("role_level", "quarter"),
}


def build_offer_reports(
    candidates: DataFrame, offers: DataFrame
) -> dict[str, DataFrame]:
    """Build the reports listed in `REPORT_KEY_COLUMNS` from one snapshot of the clean tables."""
    return {
        "source_quality": source_quality(candidates, offers),
        "acceptance_trend": acceptance_trend(offers),
        "time_to_hire": time_to_hire(candidates, offers),
        "acceptance_by_level": acceptance_by_segment(candidates, offers),
    }


def diff_reports(
    old: Mapping[str, DataFrame], new: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the old and new value of every metric in either version, as `added`, `removed`, `changed` or `unchanged`."""
    is_new, value = F.col("is_new"), F.col("value")
    old_value = F.max(F.when(~is_new, value))
    new_value = F.max(F.when(is_new, value))
    status = (
        F.when(F.bool_and(is_new), "added")
        .when(~F.bool_or(is_new), "removed")
        .when(old_value.eqNullSafe(new_value), "unchanged")
        .otherwise("changed")
    )
    unpivoted = union_by_name(
        _unpivot_report(name, report).withColumn("is_new", F.lit(is_new_version))
        for reports, is_new_version in ((old, False), (new, True))
        for name, report in reports.items()
    )
    diff_aggs = alias_columns(old_value=old_value, new_value=new_value, status=status)
    return unpivoted.groupBy("report", "segment", "period", "metric").agg(*diff_aggs)


def _unpivot_report(name: str, report: DataFrame) -> DataFrame:
    segment, period = (
        F.col(key) if key else F.lit(None) for key in REPORT_KEY_COLUMNS[name]
    )
    id_cols = alias_columns(
        report=F.lit(name), segment=segment.cast("string"), period=period.cast("date")
    )
    value_cols = [
        F.col(metric).cast("double").alias(metric)
        for metric in report.columns
        if metric not in REPORT_KEY_COLUMNS[name]
    ]
    return report.unpivot(id_cols, value_cols, "metric", "value")
