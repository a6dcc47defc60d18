"""Exact quantiles, computed from each group's cumulative histogram.

Day counts have low cardinality. Counting rows per value before the shuffle gives each group a histogram whose size is
bounded by the date range, regardless of row count. Continuous values may all be distinct, so `operators.selection`
compresses their histogram, keeping individual values only where a quantile needs them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ByteType, IntegerType, ShortType

from funnelwright.functions.numbers import total
from funnelwright.operators.reshape import sum_by_key, alias_columns
from funnelwright.operators.selection import compress_histogram


class Quantile(NamedTuple):
    """A quantile definition. `read` aggregates a histogram, given bin value, inclusive cumulative count and total count."""

    fraction: float
    read: Callable[[Column, Column, Column], Column]


def interpolated_quantile(fraction: float) -> Quantile:
    """Define the quantile at zero-based position `fraction * (n - 1)`, linearly interpolated between adjacent values."""

    def interpolate(value: Column, cumulative_count: Column, n: Column) -> Column:
        position = (n - 1) * float(fraction)
        lower = F.min(F.when(cumulative_count > F.floor(position), value)).cast(
            "double"
        )
        upper = F.min(F.when(cumulative_count > F.ceil(position), value))
        return F.when(lower == upper, lower).otherwise(
            lower + (upper - lower) * F.max(position - F.floor(position))
        )

    return Quantile(fraction, interpolate)


def nearest_rank_quantile(fraction: float) -> Quantile:
    """Define the quantile as the smallest value with at least `fraction` of the rows at or below it."""
    return Quantile(
        fraction,
        lambda value, cumulative_count, n: F.min(
            F.when(F.try_divide(cumulative_count, n) >= fraction, value)
        ),
    )


MEDIAN = interpolated_quantile(0.5)


def describe(
    rows: DataFrame,
    group_cols: Sequence[str],
    value: Column | str,
    weight: Column | str | None = None,
    sums: Sequence[str] = (),
    **quantiles: Quantile,
) -> DataFrame:
    """Return one row per group with the count `n` and `total` of non-null values, and one column per quantile.

    Each row counts `weight` times. The columns in `sums` are also summed, including rows where the value is null.

    An `int` or narrower value, such as a date difference, is assumed to have low cardinality and takes one pass.
    Wider types are treated as continuous: they take a few passes, which run eagerly, and their `total` is a double.
    """
    bin_value, count = F.col("_value"), F.col("_rows")
    values = rows.select(
        *group_cols,
        *alias_columns(_value=value, _rows=F.lit(1) if weight is None else weight),
        *sums,
    )
    frequency = F.when(bin_value.isNotNull() & (count > 0), count)
    if values.schema["_value"].dataType in (ByteType(), ShortType(), IntegerType()):
        bins = sum_by_key(values, [*group_cols, "_value"]).withColumn(
            "_total", bin_value * frequency
        )
    else:
        helper_cols = alias_columns(
            _group=F.struct(F.lit(True).alias("_is_group"), *group_cols),
            _total=bin_value.cast("double") * frequency,
        )
        fractions = {quantile.fraction for quantile in quantiles.values()}
        bins = compress_histogram(
            values.select(*helper_cols, bin_value, count, *sums),
            fractions,
            ["_total", *sums],
        )
        bins = bins.select("*", "_group.*")
    window = Window.partitionBy(*group_cols).orderBy(bin_value)
    histogram = bins.withColumns(
        {
            "_up_to": F.sum(frequency).over(
                window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
            "_n": F.sum(frequency).over(
                window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            ),
        }
    )
    return histogram.groupBy(*group_cols).agg(
        total(frequency).alias("n"),
        F.sum("_total").alias("total"),
        *[
            quantile.read(bin_value, F.col("_up_to"), F.col("_n")).alias(name)
            for name, quantile in quantiles.items()
        ],
        *[total(name).alias(name) for name in sums],
    )
