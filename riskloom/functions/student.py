"""Student's two-sample t-test from counts, means and variances, using built-in expressions."""

import math
from typing import NamedTuple

from numpy.polynomial.legendre import leggauss
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    atan,
    exp,
    expr,
    isnan,
    least,
    lit,
    log1p,
    sqrt,
    tan,
    try_divide,
    var_samp,
    when,
)

_QUADRATURE_POINTS = 48

# Integrate the density over this many standard deviations; relative truncation error is < 1e-20.
_INTEGRATION_RANGE = 10.0


class SampleStats(NamedTuple):
    """Summary statistics for one sample in the t-test."""

    size: Column
    mean: Column
    variance: Column


def sample_variance(value: Column) -> Column:
    """Compute the sample variance, returning exactly 0 when all values are equal.

    Merging per-partition moments otherwise leaves rounding error that the t-test would divide by.
    """
    variance = var_samp(value)
    return when(F.min(value) == F.max(value), 0 * variance).otherwise(variance)


def degrees_of_freedom(first: SampleStats, second: SampleStats) -> Column:
    """Return the degrees of freedom of the pooled t-test."""
    return first.size + second.size - 2


def pooled_t_statistic(first: SampleStats, second: SampleStats) -> Column:
    """Compute t for `first` minus `second`; null if either size is < 2 or pooled variance is 0."""
    sum_of_squares = (first.size - 1) * first.variance + (
        second.size - 1
    ) * second.variance
    pooled_variance = sum_of_squares / degrees_of_freedom(first, second)
    standard_error = sqrt(pooled_variance * (1 / first.size + 1 / second.size))
    has_min_size = (first.size >= 2) & (second.size >= 2)
    return when(has_min_size, try_divide(first.mean - second.mean, standard_error))


def two_sided_p_value(t: Column, dof: Column) -> Column:
    """Compute the two-sided p-value of `t` with `dof` degrees of freedom.

    With t = sqrt(v) * tan(a), Student's density is proportional to cos(a)^(v - 1). This is smooth
    for every integer v, so Gauss-Legendre quadrature gives about twelve significant digits, even
    in the far tail, at a cost that does not grow with the degrees of freedom.
    """
    start_angle = atan(F.abs(t) / sqrt(dof))
    p_value = _integrate_tail(start_angle, dof) / _integrate_tail(lit(0.0), dof)
    return when(t.isNotNull() & ~isnan(t), least(p_value, lit(1.0)))


def _integrate_tail(start_angle: Column, dof: Column) -> Column:
    width = least(math.pi / 2 - start_angle, _INTEGRATION_RANGE / sqrt(dof))
    nodes_sql = ", ".join(
        f"named_struct('at', {(x + 1) / 2:.17g}D, 'weight', {weight / 2:.17g}D)"
        for x, weight in zip(*leggauss(_QUADRATURE_POINTS))
    )

    def add_node(acc: Column, node: Column) -> Column:
        log_secant = log1p(F.pow(tan(start_angle + width * node["at"]), 2)) / 2
        return acc + node["weight"] * exp((1 - dof) * log_secant)

    return width * aggregate(expr(f"array({nodes_sql})"), lit(0.0), add_node)
