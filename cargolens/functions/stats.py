"""Statistical aggregate expressions that are safe on degenerate input."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def varies(x: Column) -> Column:
    """Whether a column has two different values.

    Its standard deviation doesn't tell: partial results of a constant column can merge into one just above 0.
    """
    return F.min(x) < F.max(x)


def pearson(x: Column, y: Column) -> Column:
    """Pearson correlation over rows where both sides are present.

    Null (not an error) when either side is constant or fewer than two rows
    exist; Spark's ``corr`` would divide by zero there.
    """
    both = x.isNotNull() & y.isNotNull()
    xm, ym = F.when(both, x.cast("double")), F.when(both, y.cast("double"))
    denom = F.stddev_pop(xm) * F.stddev_pop(ym)
    return F.when(varies(xm) & varies(ym), F.try_divide(F.covar_pop(xm, ym), denom))


def population_skewness(x: Column) -> Column:
    """m3 / m2^1.5 (Spark's ``skewness``), null when undefined."""
    return F.when(varies(x), F.skewness(x))


def excess_kurtosis(x: Column) -> Column:
    """m4 / m2^2 - 3 (Spark's ``kurtosis``), null when undefined."""
    return F.when(varies(x), F.kurtosis(x))


def sample_std(x: Column) -> Column:
    """Standard deviation with divisor n - 1; null for fewer than two values and exactly 0 for equal ones."""
    return F.when(F.count(x) >= 2, F.when(varies(x), F.stddev_samp(x)).otherwise(0.0))


def normal_upper_tail(z: Column) -> Column:
    """P(Z > z) of the standard normal, as an expression; absolute error below 1e-7 (Abramowitz and Stegun, 26.2.17)."""
    t = 1 / (1 + 0.2316419 * F.abs(z))
    series = F.lit(0.0)
    for b in (1.330274429, -1.821255978, 1.781477937, -0.356563782, 0.319381530):
        series = t * (series + b)
    tail = F.exp(-z * z / 2) / math.sqrt(2 * math.pi) * series
    return F.when(z >= 0, tail).otherwise(1 - tail)
