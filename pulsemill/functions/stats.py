"""Statistical expressions that are not built into Spark."""

import math
from functools import reduce
from operator import mul

from pyspark.sql import Column
from pyspark.sql import functions as F


def log_gamma(x: Column) -> Column:
    """Compute the log-gamma function for positive ``x``, accurate to about ten digits.

    Stirling's series is evaluated at ``x + 6``, where it converges quickly, and shifted back.
    """
    shift = 6
    z = x + shift
    series = (
        1 / 12 - (1 / 360 - (1 / 1260 - 1 / 1680 / (z * z)) / (z * z)) / (z * z)
    ) / z
    stirling = (z - 0.5) * F.log(z) - z + math.log(2 * math.pi) / 2 + series
    return stirling - F.log(reduce(mul, (x + float(offset) for offset in range(shift))))


def logit(probability: Column) -> Column:
    """Convert a probability to log odds. Inverse of :func:`logistic`."""
    return F.log(probability / (1 - probability))


def logistic(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))


def smoothed_rate(
    successes: Column,
    trials: Column,
    prior_mean: Column | float,
    prior_strength: Column | float,
) -> Column:
    """Shrink a rate towards ``prior_mean`` by adding ``prior_strength`` pseudo-observations."""
    return (successes + prior_mean * prior_strength) / (trials + prior_strength)


def two_sided_p_value(z: Column) -> Column:
    """Return the two-sided p-value of a standard normal z-score, floored at 1e-12.

    Computes erfc(|z| / sqrt 2) to about twelve digits by applying the trapezoidal rule to its
    integral form (Chiarella and Reichel, 1968). Near zero, a linear approximation is used instead
    to avoid catastrophic cancellation.
    """
    x = F.least(F.abs(z) / math.sqrt(2), F.lit(6.0))
    step = 0.5
    squares = [(n * step) ** 2 for n in range(1, 13)]
    terms = sum(
        (2 * math.exp(-square) / (square + x * x) for square in squares), 1 / (x * x)
    )
    tail = step / math.pi * x * F.exp(-x * x) * terms - 2 / F.expm1(
        2 * math.pi / step * x
    )
    linear_approx = 1 - 2 / math.sqrt(math.pi) * x
    return F.when(x < 1e-4, linear_approx).when(
        z.isNotNull(), F.greatest(tail, F.lit(1e-12))
    )
