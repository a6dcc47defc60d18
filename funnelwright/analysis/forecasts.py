"""Hiring velocity and linear forecasts. These extrapolate the current trend and are not predictions of actual outcomes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelwright.analysis.cleaning import DEFAULT_HEADCOUNT, application_dates
from funnelwright.analysis.offers import union_applications_and_hires, count_offers
from funnelwright.functions.numbers import snap_to_zero, total
from funnelwright.functions.periods import period_start, periods_between
from funnelwright.operators import trends
from funnelwright.operators.intervals import sum_over_date_ranges
from funnelwright.operators.reshape import alias_columns, union_by_name
from funnelwright.operators.statistics import correlation
from funnelwright.workspace import materialize

# Hiring target for the next quarter, and the forecast horizon in months.
QUARTER_TARGET = 18
HORIZON_MONTHS = 6

_COUNT_COLUMNS = ("applications", "hires")


def monthly_velocity(
    candidates: DataFrame, offers: DataFrame, spine: str = "observed"
) -> DataFrame:
    """Count company-wide `applications` and `hires` per `month`, indexed by `month_num`.

    The `observed` spine includes only months with applications: it collapses gaps and excludes hires in other months.
    The `calendar` spine includes every month from the first to the last application or hire.
    """
    applications = trends.count_by_period(
        application_dates(candidates), "application_date", "applications"
    )
    hires = trends.count_by_period(offers.where("accepted"), "offer_date", "hires")
    monthly_counts = (
        union_by_name([applications, hires])
        .groupBy("month")
        .agg(*[total(name).alias(name) for name in _COUNT_COLUMNS])
    )
    return _fill_month_spine(monthly_counts, spine)


def _fill_month_spine(
    monthly_counts: DataFrame, spine: str, by: Sequence[str] = ()
) -> DataFrame:
    if spine not in ("observed", "calendar"):
        raise ValueError(f"spine must be 'observed' or 'calendar', not {spine!r}")
    spine_counts = (
        monthly_counts.where(F.col("applications") > 0)
        if spine == "observed"
        else trends.fill_missing_periods(monthly_counts, "month", by)
    )
    return trends.with_period_index(spine_counts, "month", "month_num", by)


def _segment_counts(
    applicants: DataFrame, offers: DataFrame, by: Sequence[str], grain: str
) -> DataFrame:
    """Count `applications` and `hires` per segment and period. Rows with a null date are grouped under a null period."""
    grouped = union_applications_and_hires(applicants, offers).groupBy(
        *by, period_start("day", grain).alias(grain)
    )
    return grouped.agg(*[F.sum(name).alias(name) for name in _COUNT_COLUMNS])


def _department_velocity(applicants: DataFrame, offers: DataFrame) -> DataFrame:
    return _fill_month_spine(
        _segment_counts(applicants, offers, ["department"], "month").dropna(),
        "observed",
        ["department"],
    )


def _application_period_bounds(
    counts: DataFrame, grain: str
) -> tuple[Column, Column, int]:
    """Return the first and last periods with applications, as literals, and the number of periods they span."""
    first_period = F.min(grain)
    last_period = F.max(grain)
    bounds = (
        counts.where(F.col("applications") > 0)
        .agg(
            first_period,
            last_period,
            periods_between(first_period, last_period, grain) + 1,
        )
        .first()
    )
    return F.lit(bounds[0]).cast("date"), F.lit(bounds[1]).cast("date"), bounds[2] or 0


def forecast_summary(velocity: DataFrame, target: float = QUARTER_TARGET) -> DataFrame:
    """Summarize the monthly hiring trend in one row and compare it with the target for the next three months."""
    trend = trends.target_attainment(
        trends.fit_trend(velocity, "month_num", "hires"), target
    )
    return trend.select(
        *alias_columns(months="periods", mean_hires="mean"),
        "slope",
        "intercept",
        "r_squared",
        "residual_sd",
        *alias_columns(target=F.lit(float(target)), projected_hires="projected"),
        "shortfall",
        "at_risk",
        "required_pace",
    )


def hiring_forecast(
    velocity: DataFrame, target: float = QUARTER_TARGET, horizon: int = HORIZON_MONTHS
) -> DataFrame:
    """Return historical months with fitted hires, plus projected months with a forecast band and target attainment."""
    history = trends.trend_residuals(velocity, "month_num", "hires")
    trend = trends.target_attainment(
        trends.fit_trend(velocity, "month_num", "hires"), target
    )
    forecast = trends.with_forecast_band(
        trends.with_cumulative_forecast(trends.forecast_trend(trend, horizon))
    )
    forecast_cols = alias_columns(
        predicted_hires="predicted", cumulative_hires="cumulative"
    )
    return union_by_name(
        [
            history.select(
                "month", *_COUNT_COLUMNS, F.col("fitted").alias("predicted_hires")
            ),
            forecast.select(
                "month", *forecast_cols, "band_low", "band_high", "shortfall", "at_risk"
            ),
        ]
    )


def leading_indicator_trend(velocity: DataFrame) -> DataFrame:
    """Fit a linear trend to monthly applications, a leading indicator of hires. The forecast doesn't use it."""
    return (
        monthly_trend_fit(velocity)
        .where(F.col("series") == "applications")
        .drop("series")
    )


def monthly_trend_fit(velocity: DataFrame) -> DataFrame:
    """Fit linear trends to hires and to applications, their leading indicator, with each month's residual."""
    series = velocity.unpivot(
        ["month", "month_num"], list(_COUNT_COLUMNS), "series", "actual"
    )
    fitted = trends.trend_residuals(
        series, "month_num", "actual", ["series"]
    ).withColumnRenamed("mean", "mean_actual")
    estimate_cols = (
        "fitted",
        "residual",
        "mean_actual",
        "slope",
        "intercept",
        "r_squared",
    )
    snapped = fitted.withColumns({name: snap_to_zero(name) for name in estimate_cols})
    return snapped.select("series", "month", "month_num", "actual", *estimate_cols)


def segment_forecasts(
    applicants: DataFrame,
    offers: DataFrame,
    by: Sequence[str] = ("source_channel", "department", "role_level"),
    horizon: int = HORIZON_MONTHS,
) -> DataFrame:
    """Forecast each segment that has hires. All are fitted on the same months, from the first to the last application."""
    counts = materialize(
        _segment_counts(applicants, offers, by, "month"), "segment-months"
    )
    first_month, last_month, num_months = _application_period_bounds(counts, "month")
    hires = counts.where(
        (F.col("hires") > 0) & F.col("month").between(first_month, last_month)
    )
    indexed_hires = hires.withColumn(
        "month_num", periods_between(first_month, "month", "month")
    )
    segment_trends = trends.fit_sparse_trend(
        indexed_hires, "month_num", "hires", by, num_months
    )
    forecast = trends.with_cumulative_forecast(
        trends.forecast_trend(
            segment_trends.withColumn("last_period", last_month), horizon
        )
    )
    forecast_cols = alias_columns(
        predicted_hires="predicted", cumulative_hires="cumulative"
    )
    return forecast.select(
        *by, "month", *forecast_cols, snap_to_zero("residual_sd").alias("residual_sd")
    )


def forecast_backtest(
    applicants: DataFrame, offers: DataFrame, horizon: int = HORIZON_MONTHS
) -> DataFrame:
    """Run a rolling-origin backtest of each department's forecast, comparing predicted with actual hires."""
    velocity = _department_velocity(applicants, offers)
    return trends.backtest_trend(
        velocity, "month_num", "hires", ["department"], horizon=horizon
    ).select(
        "department",
        F.col("month").alias("origin_month"),
        "horizon",
        *alias_columns(predicted_hires="predicted", actual_hires="actual"),
        snap_to_zero(F.col("predicted") - F.col("actual")).alias("error"),
    )


def open_headcount_gap(
    roles: DataFrame, applicants: DataFrame, offers: DataFrame
) -> DataFrame:
    """Compare each department's open headcount with its projected hires for the next three months."""
    headcount = F.coalesce("headcount_target", F.lit(DEFAULT_HEADCOUNT))
    demand = (
        roles.where(F.col("closed_date").isNull() & F.col("department").isNotNull())
        .groupBy("department")
        .agg(*alias_columns(open_roles=F.count("*"), open_headcount=F.sum(headcount)))
    )
    department_trends = trends.fit_trend(
        _department_velocity(applicants, offers), "month_num", "hires", ["department"]
    )
    gaps = trends.target_attainment(
        demand.join(department_trends, "department", "left"), F.col("open_headcount")
    )
    return gaps.select(
        *demand.columns,
        *alias_columns(projected_hires="projected"),
        "shortfall",
        "at_risk",
        "required_pace",
    )


def application_lead_correlation(
    applicants: DataFrame, offers: DataFrame, max_lag_weeks: int = 12
) -> DataFrame:
    """Compute each department's correlation between weekly applications and hires 0 to `max_lag_weeks` weeks later."""
    counts = materialize(
        _segment_counts(applicants, offers, ["department"], "week"), "department-weeks"
    )
    first_week, last_week, _ = _application_period_bounds(counts, "week")
    weekly_counts = trends.fill_missing_periods(
        counts.where(F.col("department").isNotNull()),
        "week",
        ["department"],
        (first_week, last_week),
    )
    window = Window.partitionBy("department").orderBy("week")
    future_hires = F.array(
        *[F.lead("hires", lag).over(window) for lag in range(max_lag_weeks + 1)]
    )
    lagged_pairs = weekly_counts.withColumn("later", future_hires).select(
        "*", F.posexplode("later").alias("lag_weeks", "later_hires")
    )
    correlations = correlation(
        lagged_pairs, "applications", "later_hires", ["department", "lag_weeks"]
    )
    return correlations.withColumnRenamed("n", "weeks")


def role_applicant_pool(
    roles: DataFrame, applicants: DataFrame, offers: DataFrame
) -> DataFrame:
    """Count each role's applicants and hires, matching on department, level and applying while the role was open."""
    flagged_applicants = applicants.join(
        count_offers(offers.where("accepted")), "candidate_id", "left"
    ).withColumns(
        {
            "level": F.col("role_level"),
            "applicants": F.lit(1),
            "hired": F.col("offers").isNotNull().cast("int"),
        }
    )
    pools = sum_over_date_ranges(
        roles,
        "open_date",
        "closed_date",
        flagged_applicants,
        "application_date",
        ["department", "level"],
        ["applicants", "hired"],
    )
    headcount = F.coalesce("headcount_target", F.lit(DEFAULT_HEADCOUNT))
    applicants_per_seat = F.when(headcount >= 1, F.col("applicants") / headcount).alias(
        "applicants_per_seat"
    )
    return pools.select("role_id", "applicants", "hired", applicants_per_seat)
