"""Ratio and rounding helpers that are robust to floating-point error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPSILON = 1e-9


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, passing existing Columns through unchanged."""
    return F.col(value) if isinstance(value, str) else value


def rounded_ratio(
    numerator: Column | str, denominator: Column | str, decimals: int
) -> Column:
    """Divide an integer by a count, rounding half away from zero. Return null if the count is 0.

    Integer arithmetic keeps ties exact: as a double, 23 / 80 * 100 is just below 28.75 and would round to 28.7.
    """
    scale = 10**decimals
    dividend = as_column(numerator).cast("long")
    divisor = F.nullif(as_column(denominator).cast("long"), F.lit(0))
    rounding_offset = F.when(dividend < 0, -divisor).otherwise(divisor)
    return F.call_function(
        "div", dividend * (2 * scale) + rounding_offset, divisor * 2
    ) / float(scale)


def percent(
    numerator: Column | str, denominator: Column | str, decimals: int = 1
) -> Column:
    """Return 100 * numerator / denominator for two counts, rounded as in `rounded_ratio`."""
    return rounded_ratio(as_column(numerator).cast("long") * 100, denominator, decimals)


def snap_to_zero(value: Column | str) -> Column:
    """Replace values within `EPSILON` of zero with exactly 0 to remove floating-point noise."""
    value = as_column(value)
    return F.when(F.abs(value) <= EPSILON, 0.0).otherwise(value)


def clip_lower(value: Column, lower_bound: float) -> Column:
    """Clip `value` to a minimum of `lower_bound`. Unlike `greatest`, this preserves nulls."""
    return F.when(value < lower_bound, float(lower_bound)).otherwise(value)


def total(value: Column | str) -> Column:
    """Aggregate function: sum `value`, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))
