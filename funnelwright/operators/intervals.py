"""Date range aggregations that use running totals instead of range joins."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelwright.functions.numbers import total
from funnelwright.functions.periods import add_periods, period_range, period_start
from funnelwright.operators.reshape import alias_columns, union_by_name
from funnelwright.workspace import materialize


def sum_over_date_ranges(
    ranges: DataFrame,
    start_col: str,
    end_col: str,
    facts: DataFrame,
    date_col: str,
    on: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """For each row of `ranges`, sum the `measures` of the matching `facts` from `start_col` to `end_col`, inclusive.

    A null end date means an open-ended range. A null start date, fact date or join key matches nothing. To avoid a
    range join, each sum is the running total at the end date minus the running total on the day before the start date.
    """
    ranges = ranges.withColumns(
        {"_eve": F.date_sub(start_col, 1), "_end": F.coalesce(end_col, F.lit(date.max))}
    )
    boundaries = ranges.select(*on, F.explode(F.array("_eve", "_end")).alias(date_col))
    daily = (
        union_by_name([facts.select(*on, date_col, *measures), boundaries])
        .dropna(subset=[*on, date_col])
        .groupBy(*on, date_col)
        .agg(*[total(name).alias(name) for name in measures])
    )
    window = Window.partitionBy(*on).orderBy(date_col)
    cumulative = daily.select(
        *on,
        date_col,
        F.struct(*[F.sum(name).over(window).alias(name) for name in measures]),
    )
    # All open-ended ranges of a key share one end date. AQE can split this skewed join only against a stored table.
    cumulative = materialize(cumulative.toDF(*on, date_col, "totals"), "running-totals")
    joined = ranges.join(
        cumulative.toDF(*on, "_eve", "_before"), [*on, "_eve"], "left"
    ).join(cumulative.toDF(*on, "_end", "_through"), [*on, "_end"], "left")
    is_valid = F.col("_before").isNotNull() & (F.col("_eve") < F.col("_end"))
    sums = {
        name: F.when(
            is_valid, F.col("_through")[name] - F.col("_before")[name]
        ).otherwise(0)
        for name in measures
    }
    return joined.withColumns(sums).drop("_eve", "_end", "_before", "_through")


def count_active_intervals(
    intervals: DataFrame, start_col: str, end_col: str, by: Sequence[str], grain: str
) -> DataFrame:
    """Per group and period, count the intervals active at any time (`held`), and those that `started` and `ended`.

    Only the two endpoints of each interval are shuffled. Periods with no changes are gap-filled afterwards.
    """
    endpoints = F.stack(
        F.lit(2),
        period_start(start_col, grain),
        F.lit(1),
        F.lit(0),
        period_start(end_col, grain),
        F.lit(0),
        F.lit(1),
    )
    changes = (
        intervals.select(*by, endpoints.alias("changed", "started", "ended"))
        .groupBy(*by, "changed")
        .agg(*alias_columns(started=F.sum("started"), ended=F.sum("ended")))
    )
    window = Window.partitionBy(*by).orderBy("changed")
    open_count = F.sum(F.col("started") - F.col("ended")).over(window)
    fill_until = F.when(
        open_count > 0, add_periods(F.lead("changed").over(window), -1, grain)
    )
    periods = changes.withColumns(
        {"open": open_count, "until": F.coalesce(fill_until, "changed")}
    ).withColumn(grain, F.explode(period_range("changed", "until", grain)))
    is_gap_filled = F.col(grain) != F.col("changed")
    started, ended = (
        F.when(is_gap_filled, 0).otherwise(F.col(name)) for name in ("started", "ended")
    )
    return periods.select(
        *by,
        grain,
        *alias_columns(held=F.col("open") + ended, started=started, ended=ended),
    )
