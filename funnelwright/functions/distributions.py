"""Tail probabilities, computed with the Apache Commons Math library bundled with Spark.

These functions use JVM reflection, so apply them to aggregated rows (one per test) rather than to raw observations.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Above this many degrees of freedom, the normal approximations are more accurate than the continued fractions.
_LARGE_DOF = 1e7


def _call_special_function(qualified_name: str, *args: Column) -> Column:
    class_name, method_name = qualified_name.split(".")
    double_args = [arg.cast("double") for arg in args]
    return F.reflect(
        F.lit(f"org.apache.commons.math3.special.{class_name}"),
        F.lit(method_name),
        *double_args,
    ).cast("double")


def _normal_tail(z: Column) -> Column:
    return _call_special_function("Erf.erfc", z / 2**0.5) / 2


def normal_p_value(z: Column) -> Column:
    """Return the two-sided p-value for a z-score, or null if `z` is null."""
    return F.when(z.isNotNull(), 2 * _normal_tail(F.abs(z)))


def student_t_p_value(t: Column, dof: Column) -> Column:
    """Return the two-sided p-value for Student's t, or null if either input is null or `dof` is not positive."""
    exact = _call_special_function(
        "Beta.regularizedBeta", dof / (dof + t * t), dof / 2, F.lit(0.5)
    )
    return F.when(
        t.isNotNull() & (dof > 0),
        F.when(dof > _LARGE_DOF, normal_p_value(t)).otherwise(exact),
    )


def chi_square_p_value(statistic: Column, dof: Column) -> Column:
    """Return the upper-tail probability of the chi-square distribution, or 1 if `dof` is 0."""
    exact = _call_special_function("Gamma.regularizedGammaQ", dof / 2, statistic / 2)
    # Wilson and Hilferty (1931): the cube root of statistic / dof is approximately normal.
    variance = 2 / (9 * dof)
    normal_approx = _normal_tail(
        (F.cbrt(statistic / dof) - 1 + variance) / F.sqrt(variance)
    )
    p_value = (
        F.when(dof == 0, 1.0).when(dof > _LARGE_DOF, normal_approx).when(dof > 0, exact)
    )
    return F.when(statistic.isNotNull(), p_value)
