"""Tail probabilities for the drift tests."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    exp,
    greatest,
    lit,
    log,
    sequence,
    sqrt,
    try_divide,
    when,
)

_KOLMOGOROV_TERMS = 100
_KOLMOGOROV_FLOOR = 0.2
_STIRLING_SHIFT = 16


def ks_p_value(statistic: Column, n: Column, m: Column) -> Column:
    """Compute the asymptotic p-value of a Kolmogorov-Smirnov statistic for sample sizes n and m."""
    scaled = statistic * sqrt(try_divide(n.cast("double") * m, n + m))
    series = aggregate(
        sequence(lit(1), lit(_KOLMOGOROV_TERMS)),
        lit(0.0),
        lambda acc, k: acc - 2 * F.pow(-1.0, k) * exp(-2 * F.pow(k * scaled, 2)),
    )
    return when(scaled < _KOLMOGOROV_FLOOR, 1.0).otherwise(series)


def chi_square_p_value(statistic: Column, dof: Column) -> Column:
    """Compute the chi-square upper-tail probability, or 1 for zero degrees of freedom.

    The result is one minus the power series of the regularized lower incomplete gamma function,
    with the number of terms scaled to ``dof``. Where the tail is below double precision, 0 is
    returned directly, because the truncated series would report extreme drift as no drift.
    """
    shape, x = dof / 2.0, statistic / 2.0
    cutoff_margin = 12 * sqrt(shape) + 60
    series = aggregate(
        sequence(ceil(3 * cutoff_margin), lit(1), lit(-1)),
        lit(1.0),
        lambda acc, j: 1 + acc * x / (shape + j),
    )
    lower_tail = series * exp(shape * log(x) - x - log_gamma(shape + 1))
    return (
        when((dof == 0) | (x <= 0), 1.0)
        .when(x > shape + cutoff_margin, 0.0)
        .when(x.isNotNull() & dof.isNotNull(), greatest(1 - lower_tail, lit(0.0)))
    )


def log_gamma(value: Column) -> Column:
    """Compute ``ln(gamma(value))`` for ``value > 0`` by Stirling's series at a shifted argument."""
    z = value + _STIRLING_SHIFT
    correction = 1 / (12 * z) - 1 / (360 * F.pow(z, 3)) + 1 / (1260 * F.pow(z, 5))
    log_gamma_z = (z - 0.5) * log(z) - z + math.log(2 * math.pi) / 2 + correction
    offsets = sequence(lit(0), lit(_STIRLING_SHIFT - 1))
    return aggregate(
        offsets, log_gamma_z, lambda acc, offset: acc - log(value + offset)
    )
