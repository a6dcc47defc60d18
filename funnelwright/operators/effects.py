"""Distributed ridge regression on two crossed factors, neither of which has to fit on one machine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelwright.functions.numbers import total
from funnelwright.operators.reshape import alias_columns
from funnelwright.workspace import materialize, scratch_scope

MAX_ITERATIONS = 500


def fit_unit_effects(
    df: DataFrame,
    unit_col: str,
    cell: Column,
    value_col: str,
    penalty: float,
    tolerance: float = 5e-4,
) -> DataFrame:
    """Model `value_col` as the sum of a per-cell baseline and a per-unit effect.

    Minimises the squared errors plus `penalty` times the squared effects. Each effect is accurate to `tolerance`.
    Returns one row per unit with its value count `n`, its `mean`, its `effect`, and the `overall_mean`.
    """
    if penalty <= 0:
        raise ValueError(
            "The penalty must be positive, or baselines and effects can't be told apart."
        )
    sums = df.groupBy(F.col(unit_col).alias("unit"), cell.alias("cell")).agg(
        *alias_columns(n=F.count(value_col), sum=F.sum(value_col))
    )
    unit_cells = materialize(
        sums.withColumn("unit_n", _sum_per_unit(F.col("n"))), "unit-cells"
    )
    max_unit_size, overall_mean = unit_cells.agg(
        F.max("unit_n"), F.try_divide(F.sum("sum"), F.sum("n"))
    ).first()

    # The squared error of the effects is at most the scaled residual times (max_unit_size + penalty) / penalty^2.
    threshold = (tolerance * penalty) ** 2 / ((max_unit_size or 0) + penalty)
    with scratch_scope(df.sparkSession) as materialize_result:
        baselines = materialize_result(
            _solve_baselines(unit_cells, penalty, threshold), "baselines"
        )
    residual_sum = F.sum(F.col("sum") - F.col("n") * F.col("baseline"))
    return (
        unit_cells.join(baselines, "cell")
        .groupBy(F.col("unit").alias(unit_col))
        .agg(
            *alias_columns(
                n=F.sum("n"),
                mean=F.sum("sum") / F.sum("n"),
                effect=residual_sum / (F.sum("n") + penalty),
            )
        )
        .withColumn("overall_mean", F.lit(overall_mean).cast("double"))
    )


def _sum_per_unit(value: Column) -> Column:
    """Sum `value` over each unit's window partition, which holds at most one row per cell."""
    return F.sum(value).over(Window.partitionBy("unit"))


def _solve_baselines(
    unit_cells: DataFrame, penalty: float, threshold: float
) -> DataFrame:
    """Solve for the baselines by conjugate gradients, with the effects eliminated and cell sizes as preconditioner.

    Each iteration is one pass over `unit_cells`. All vectors stay distributed; only their dot products are collected.
    """
    n, size = F.col("n"), F.col("size")
    baseline, residual, direction, matvec = map(
        F.col, ("baseline", "residual", "direction", "image")
    )
    weight = n / (F.col("unit_n") + penalty)

    cells = unit_cells.groupBy("cell").agg(
        *alias_columns(size=F.sum(n), baseline=F.sum("sum") / F.sum(n))
    )
    state = (
        unit_cells.join(cells, "cell")
        .withColumn("explained", weight * _sum_per_unit(F.col("sum") - n * baseline))
        .groupBy(cells.columns)
        .agg((-F.sum("explained")).alias("residual"))
    )
    state = materialize(state.withColumn("direction", residual / size), "baselines")

    for _ in range(MAX_ITERATIONS):
        terms = unit_cells.join(state, "cell").withColumn(
            "image", n * direction - weight * _sum_per_unit(n * direction)
        )
        state = materialize(
            terms.groupBy(state.columns).agg(F.sum(matvec).alias("image")), "baselines"
        )
        error, curvature, cross_term, matvec_sq_norm = state.agg(
            total(residual * residual / size),
            total(direction * matvec),
            total(residual * matvec / size),
            total(matvec * matvec / size),
        ).first()
        if error <= threshold:
            return state.select("cell", baseline)
        alpha = error / curvature
        next_error = error - 2 * alpha * cross_term + alpha**2 * matvec_sq_norm
        state = state.withColumns(
            {
                "baseline": baseline + alpha * direction,
                "residual": residual - alpha * matvec,
            }
        )
        if next_error <= threshold:
            return state.select("cell", baseline)
        state = state.withColumn(
            "direction", residual / size + next_error / error * direction
        ).drop("image")
    raise RuntimeError(f"The effects did not converge in {MAX_ITERATIONS} steps.")
