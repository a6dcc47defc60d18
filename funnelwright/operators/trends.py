"""Linear trends and forecasts for multiple time series at once.

`by` lists the columns that identify a series. Each series has one row per period, so window partition size is bounded
by the number of periods, regardless of how many source rows were aggregated.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelwright.functions.numbers import clip_lower, snap_to_zero, total
from funnelwright.functions.periods import add_periods, period_range, period_start
from funnelwright.operators.reshape import alias_columns, union_by_name


class _RegressionSums(NamedTuple):
    """Sufficient statistics for a least-squares fit. The sums are exact for count data.

    Points are shifted by the origin from `_with_origin` to avoid catastrophic cancellation with large values.
    """

    n: Column
    x: Column
    y: Column
    xx: Column
    xy: Column
    yy: Column

    @classmethod
    def of(
        cls, x: str, y: str, sum_func: Callable[[Column], Column] = F.sum
    ) -> _RegressionSums:
        dx = F.col(x).cast("double") - F.col("_x0")
        dy = F.col(y).cast("double") - F.col("_y0")
        return cls(*map(sum_func, (F.lit(1.0), dx, dy, dx * dx, dx * dy, dy * dy)))

    def packed(self) -> Column:
        return F.struct(*alias_columns(**self._asdict())).alias("_sums")


def _with_origin(series_df: DataFrame, x: str, y: str, by: Sequence[str]) -> DataFrame:
    series_window = Window.partitionBy(*by)
    return series_df.withColumns(
        {"_x0": F.min(x).over(series_window), "_y0": F.min(y).over(series_window)}
    )


def _with_fitted_line(df: DataFrame) -> DataFrame:
    """Replace the `_sums` struct with regression coefficients and fit statistics. A single point has slope 0."""
    n, x, y, xx, xy, yy = (F.col("_sums")[name] for name in _RegressionSums._fields)
    scaled_var_x = n * xx - x * x
    scaled_var_y = n * yy - y * y
    scaled_cov = n * xy - x * y
    slope = F.when(n == 1, 0.0).otherwise(F.try_divide(scaled_cov, scaled_var_x))
    residual_ss = clip_lower(
        F.try_divide(
            scaled_var_x * scaled_var_y - scaled_cov * scaled_cov, n * scaled_var_x
        ),
        0,
    )
    r_squared = F.coalesce(
        F.try_divide(scaled_cov * scaled_cov, scaled_var_x * scaled_var_y), F.lit(1.0)
    )
    fit_cols = {
        "periods": n.cast("long"),
        "mean": (y + n * F.col("_y0")) / n,
        "slope": slope,
        "intercept": (y + n * F.col("_y0") - slope * (x + n * F.col("_x0"))) / n,
        "r_squared": F.when(n > 1, r_squared),
        "residual_sd": F.sqrt(F.try_divide(residual_ss, n - 1)),
    }
    return df.withColumns(fit_cols).drop("_sums", "_x0", "_y0")


def _evaluate_line(x: Column) -> Column:
    return F.col("intercept") + F.col("slope") * x


def count_by_period(
    df: DataFrame,
    date_col: str,
    output_col: str,
    grain: str = "month",
    by: Sequence[str] = (),
) -> DataFrame:
    """Count rows with a non-null date per period, as `output_col`. The period column is named after `grain`."""
    dated_df = df.where(F.col(date_col).isNotNull())
    return dated_df.groupBy(*by, period_start(date_col, grain).alias(grain)).agg(
        F.count("*").alias(output_col)
    )


def fill_missing_periods(
    series_df: DataFrame,
    grain: str,
    by: Sequence[str] = (),
    date_range: tuple[Column, Column] | None = None,
) -> DataFrame:
    """Return one row per period in `date_range`, filling gaps with zeros. Defaults to each series' own date range.

    If the given bounds are null, each series keeps one row with a null period so that it is not dropped.
    """
    start, end = date_range or (F.min(grain), F.max(grain))
    bounds_df = series_df.groupBy(*by).agg(start.alias("first"), end.alias("last"))
    explode_func = F.explode_outer if date_range else F.explode
    date_spine_df = bounds_df.select(
        *by, explode_func(period_range("first", "last", grain)).alias(grain)
    )
    in_range_df = (
        series_df.where(F.col(grain).between(start, end)) if date_range else series_df
    )
    count_cols = [name for name in series_df.columns if name not in (*by, grain)]
    return (
        union_by_name([in_range_df, date_spine_df])
        .groupBy(*by, grain)
        .agg(*[total(name).alias(name) for name in count_cols])
    )


def with_period_index(
    series_df: DataFrame, period_col: str, output_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add a consecutive zero-based index to each series in chronological order, ignoring gaps between periods."""
    return series_df.withColumn(
        output_col, F.row_number().over(Window.partitionBy(*by).orderBy(period_col)) - 1
    )


def mean_per_period(
    series_df: DataFrame, value: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the `mean` of `value` across the periods of each series."""
    return series_df.groupBy(*by).agg(F.avg(value).alias("mean"))


def fit_trend(
    series_df: DataFrame, x: str, y: str, by: Sequence[str] = (), grain: str = "month"
) -> DataFrame:
    """Fit a least-squares line to each series.

    Returns `periods`, `mean`, `slope`, `intercept`, `r_squared` (1 for a constant series), `residual_sd`, and the end
    of the series as `last_x` and `last_period`.
    """
    end_exprs = alias_columns(last_x=F.max(x), last_period=F.max(grain))
    sums_df = (
        _with_origin(series_df, x, y, by)
        .groupBy(*by, "_x0", "_y0")
        .agg(*end_exprs, _RegressionSums.of(x, y).packed())
    )
    return _with_fitted_line(sums_df.where(F.col("last_x").isNotNull()))


def fit_sparse_trend(
    series_df: DataFrame, x: str, y: str, by: Sequence[str], periods: int
) -> DataFrame:
    """Like `fit_trend`, but for sparse series that span x = 0 to `periods` - 1 and store only non-zero points.

    The sums over x have closed forms and zeros don't contribute to the other sums, so zero rows are never generated.
    """
    sums = _RegressionSums.of(x, y)._replace(
        n=F.lit(float(periods)),
        x=F.lit(periods * (periods - 1) / 2),
        xx=F.lit(periods * (periods - 1) * (2 * periods - 1) / 6),
    )
    series_window = Window.partitionBy(*by)
    y_origin = F.when(
        F.count("*").over(series_window) == periods, F.min(y).over(series_window)
    ).otherwise(0)
    grouped = series_df.withColumns({"_x0": F.lit(0), "_y0": y_origin}).groupBy(
        *by, "_x0", "_y0"
    )
    return _with_fitted_line(
        grouped.agg(F.lit(periods - 1).alias("last_x"), sums.packed())
    )


def trend_residuals(
    series_df: DataFrame, x: str, y: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return every point with the trend of its series, the unclipped `fitted` value and the `residual`."""
    series_window = Window.partitionBy(*by)
    sums = _RegressionSums.of(x, y, lambda term: F.sum(term).over(series_window))
    fitted = _evaluate_line(F.col(x))
    trends_df = _with_fitted_line(
        _with_origin(series_df, x, y, by).select("*", sums.packed())
    )
    return trends_df.withColumns({"fitted": fitted, "residual": F.col(y) - fitted})


def forecast_trend(
    trends_df: DataFrame, horizon: int = 6, floor: float = 0, grain: str = "month"
) -> DataFrame:
    """Extrapolate each trend from `fit_trend` by `horizon` periods.

    Adds `step`, the period column and `predicted`, which has `floor` as its lower bound.
    """
    step = F.col("step")
    return trends_df.withColumn(
        "step", F.explode(F.sequence(F.lit(1), F.lit(horizon)))
    ).withColumns(
        {
            grain: add_periods("last_period", step, grain),
            "predicted": _prediction(step, floor),
        }
    )


def _prediction(step: Column, floor: float) -> Column:
    return snap_to_zero(clip_lower(_evaluate_line(F.col("last_x") + step), floor))


def _predicted_total(num_steps: Column, floor: float) -> Column:
    """Sum the first `num_steps` predictions directly from the trend coefficients, so no window is needed."""
    return F.aggregate(
        F.sequence(F.lit(1), num_steps),
        F.lit(0.0),
        lambda acc, step: acc + _prediction(step, floor),
    )


def with_cumulative_forecast(forecast_df: DataFrame, floor: float = 0) -> DataFrame:
    """Add `cumulative`, the running total of the predictions from `forecast_trend`."""
    return forecast_df.withColumn("cumulative", _predicted_total(F.col("step"), floor))


def with_forecast_band(forecast_df: DataFrame) -> DataFrame:
    """Add unclipped `band_low` and `band_high`: the prediction minus and plus one residual standard deviation."""
    predicted = F.col("predicted")
    residual_sd = F.col("residual_sd")
    return forecast_df.withColumns(
        {"band_low": predicted - residual_sd, "band_high": predicted + residual_sd}
    )


def target_attainment(
    trends_df: DataFrame, target: Column | float, periods: int = 3, floor: float = 0
) -> DataFrame:
    """Compare each trend's projected total for the next `periods` periods with `target`.

    Adds `required_pace`, plus `projected`, `shortfall` and `at_risk`, which are null for rows without a fitted trend.
    """
    target = F.lit(target)
    return (
        trends_df.withColumn("projected", _predicted_total(F.lit(periods), floor))
        .withColumn("shortfall", snap_to_zero(target - F.col("projected")))
        .withColumns(
            {"at_risk": F.col("shortfall") > 0, "required_pace": target / periods}
        )
    )


def backtest_trend(
    series_df: DataFrame,
    x: str,
    y: str,
    by: Sequence[str] = (),
    min_periods: int = 6,
    horizon: int = 6,
    floor: float = 0,
) -> DataFrame:
    """Run an expanding-window backtest from each past period. `x` must be a consecutive period index.

    Returns one row per forecast origin and `horizon` step within the series, with `predicted` and `actual`. Running
    sums fit the trends for all origins in a single pass.
    """
    ordered_window = Window.partitionBy(*by).orderBy(x)
    expanding_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    actuals_by_step = {
        step: F.lead(y, step).over(ordered_window) for step in range(1, horizon + 1)
    }
    actuals = F.array(
        *[
            F.struct(*alias_columns(horizon=F.lit(step), actual=actual))
            for step, actual in actuals_by_step.items()
        ]
    )
    sums = _RegressionSums.of(x, y, lambda term: F.sum(term).over(expanding_window))
    origins_df = _with_fitted_line(
        _with_origin(series_df, x, y, by).select(
            "*", sums.packed(), actuals.alias("ahead")
        )
    )
    return (
        origins_df.where(F.col("periods") >= min_periods)
        .select(*series_df.columns, "slope", "intercept", F.inline("ahead"))
        .where(F.col("actual").isNotNull())
        .withColumn(
            "predicted",
            snap_to_zero(
                clip_lower(_evaluate_line(F.col(x) + F.col("horizon")), floor)
            ),
        )
    )


def previous_period_value(
    value: Column | str, grain: str, by: Sequence[str] = ()
) -> Column:
    """Return `value` from the previous calendar period of the same series, or null if that period is missing."""
    ordered_window = Window.partitionBy(*by).orderBy(grain)
    is_consecutive = F.lag(grain).over(ordered_window) == add_periods(grain, -1, grain)
    return F.when(is_consecutive, F.lag(value).over(ordered_window))


def with_period_change(
    series_df: DataFrame, grain: str, value: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add the absolute (`change`) and percentage (`change_pct`) change in `value` since the previous calendar period."""
    return (
        series_df.withColumn("_previous", previous_period_value(value, grain, by))
        .withColumn("change", F.col(value) - F.col("_previous"))
        .withColumn("change_pct", F.try_divide(100 * F.col("change"), "_previous"))
        .drop("_previous")
    )
