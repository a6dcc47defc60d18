"""Calendar period helpers. Periods are identified by their start date, and weeks start on Monday."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MONTHS_PER_GRAIN = {"month": 1, "quarter": 3, "year": 12}
GRAINS = ("week", *_MONTHS_PER_GRAIN)


def period_start(date_col: Column | str, grain: str) -> Column:
    """Truncate `date_col` to the first day of its period."""
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}, not {grain!r}")
    return F.trunc(date_col, grain)


def add_periods(start: Column | str, num_periods: Column | int, grain: str) -> Column:
    """Return the period that is `num_periods` after `start`."""
    if grain == "week":
        return F.date_add(start, num_periods * 7)
    return F.add_months(start, num_periods * _MONTHS_PER_GRAIN[grain])


def explode_current_and_next_period(date_col: Column | str, grain: str) -> Column:
    """Generate two rows per input row: (true, current period) and (false, next period).

    Grouping by the second column then combines each period's rows with those of the previous period.
    """
    current_period = period_start(date_col, grain)
    return F.stack(
        F.lit(2),
        F.lit(True),
        current_period,
        F.lit(False),
        add_periods(current_period, 1, grain),
    )


def periods_between(start: Column | str, end: Column | str, grain: str) -> Column:
    """Return the number of periods from `start` to `end`."""
    if grain == "week":
        return (F.datediff(end, start) / 7).cast("int")
    months = (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)
    return (months / _MONTHS_PER_GRAIN[grain]).cast("int")


def period_range(start: Column | str, end: Column | str, grain: str) -> Column:
    """Return an array of all periods from `start` to `end`, inclusive."""
    offsets = F.sequence(F.lit(0), periods_between(start, end, grain))
    return F.transform(offsets, lambda offset: add_periods(start, offset, grain))


def microseconds_since(start_date: Column | str, timestamp: Column | str) -> Column:
    """Return the microseconds from midnight on `start_date` to a timezone-naive `timestamp`.

    Every day counts as 24 hours, regardless of the session time zone.
    """
    minutes = (
        F.datediff(F.to_date(timestamp), start_date).cast("long") * 24
        + F.hour(timestamp)
    ) * 60 + F.minute(timestamp)
    return minutes * 60_000_000 + (
        F.extract(F.lit("SECOND"), timestamp) * 1_000_000
    ).cast("long")
