"""Select values by rank in groups of any size, without sorting or shuffling the values.

The first pass counts each group's values in coarse bins. Cumulative counts identify the bins containing the target
ranks. Only the values in those bins go to the next pass, which uses finer bins, until each target bin holds one value.
Only the counts are shuffled, and the width of the numeric type bounds the number of both bins and passes.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelwright.operators.reshape import alias_columns
from funnelwright.operators.skew import size_aware_lookup
from funnelwright.workspace import materialize, scratch_scope

_INITIAL_BINS_PER_DOUBLING = 64
_REFINEMENT_BINS = 4096


def compress_histogram(
    values: DataFrame, fractions: Collection[float], sums: Sequence[str] = ()
) -> DataFrame:
    """Compress `(_group, _value, _rows, *sums)` rows into a few bins that preserve the quantiles at `fractions`.

    Each row represents `_rows` occurrences of a numeric `_value`. A bin totals `_rows` and `sums` over a range of
    values and uses the maximum as its `_value`. Bins within one rank of a target position hold a single value. Null
    values and rows without a positive count go into one bin with a null value.
    """
    value = F.col("_value")
    low = F.col("_low")
    high = F.col("_high")

    def aggregate_bins(df: DataFrame, *bin_keys: Column) -> DataFrame:
        totals = [F.sum(name).alias(name) for name in ("_rows", *sums)]
        grouped = df.groupBy("_group", F.struct(*bin_keys).alias("_band"))
        return grouped.agg(
            *alias_columns(_low=F.min(value), _high=F.max(value)), *totals
        ).drop("_band")

    with scratch_scope(values.sparkSession) as keep:
        values = materialize(
            values.withColumn("_value", F.when(F.col("_rows") > 0, value)), "values"
        )
        double_value = value.cast("double")
        bins = aggregate_bins(
            values,
            F.signum(double_value),
            F.rint(_INITIAL_BINS_PER_DOUBLING * F.log2(F.abs(double_value))),
        )
        while True:
            bins = materialize(
                bins.withColumn("_is_open", _needs_refinement(fractions)), "value-bands"
            )
            ranges = bins.where("_is_open").select("_group", low, high)
            if ranges.isEmpty():
                return keep(
                    bins.select("_group", high.alias("_value"), "_rows", *sums),
                    "value-bands",
                )
            values = materialize(
                _within(values.drop("_low", "_high"), ranges), "values"
            )
            sub_bin = F.floor(
                (value - low).cast("double")
                / (high - low).cast("double")
                * _REFINEMENT_BINS
            )
            bins = (
                bins.where(~F.col("_is_open"))
                .drop("_is_open")
                .unionByName(aggregate_bins(values, low, sub_bin))
            )


def _needs_refinement(fractions: Collection[float]) -> Column:
    """Return whether a bin holds multiple distinct values and lies within one rank of a target position."""
    frequency = F.when(F.col("_low").isNotNull(), F.col("_rows"))
    window = Window.partitionBy("_group").orderBy("_low")
    cumulative_count = F.sum(frequency).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    last_rank = (
        F.sum(frequency).over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )
        - 1
    )
    is_near_target = (
        (last_rank * fraction).between(
            cumulative_count - frequency - 1, cumulative_count
        )
        for fraction in fractions
    )
    return F.coalesce(
        reduce(or_, is_near_target, F.lit(False)) & (F.col("_low") < F.col("_high")),
        F.lit(False),
    )


def _within(values: DataFrame, ranges: DataFrame) -> DataFrame:
    """Keep the values that fall in one of their group's few `ranges`, and attach that range's bounds."""
    joined = size_aware_lookup(values, ranges, "_group", "inner")
    return joined.where(F.col("_value").between(F.col("_low"), F.col("_high")))
