"""Student's t distribution as a column expression.

The probability is a regularised incomplete beta function.  It is evaluated as
a continued fraction by Lentz's method, a fixed number of steps per row, with
Spark's array functions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Steps of the continued fraction; its terms settle after about the square root of the degrees of freedom.
STEPS = 400
TINY = 1e-300
#: Stirling's series for the logarithm of the gamma function: coefficients of 1/x, 1/x^3, 1/x^5, ...
STIRLING = (1 / 12, -1 / 360, 1 / 1260, -1 / 1680, 1 / 1188, -691 / 360360, 1 / 156)
SHIFT = 8


def log_gamma(x: Column) -> Column:
    """Natural logarithm of the gamma function for x > 0."""
    # Stirling's series is exact enough from 8 on, so smaller arguments are raised by 8 and the factors taken off again.
    z = x + SHIFT
    factors = x
    for i in range(1, SHIFT):
        factors = factors * (x + i)
    series = sum((F.lit(c) / F.pow(z, F.lit(2 * i + 1)) for i, c in enumerate(STIRLING)), F.lit(0.0))
    return (z - 0.5) * F.ln(z) - z + F.lit(0.9189385332046727) + series - F.ln(factors)


def _fraction(x: Column, a: Column, b: Column) -> Column:
    """The continued fraction of the incomplete beta function, from its first step on."""
    away_from_zero = lambda v: F.when(F.abs(v) < TINY, F.lit(TINY)).otherwise(v)
    start = F.lit(1.0) / away_from_zero(1 - (a + b) * x / (a + 1))
    state = F.struct(F.lit(1.0).alias("c"), start.alias("d"), start.alias("h"))

    def half(s: Column, factor: Column) -> Column:
        d = F.lit(1.0) / away_from_zero(1 + factor * s["d"])
        c = away_from_zero(1 + factor / s["c"])
        return F.struct(c.alias("c"), d.alias("d"), (s["h"] * c * d).alias("h"))

    # Each step multiplies by two fractions.  Even and odd ones are steps of their own, so that none is computed twice.
    def step(s: Column, i: Column) -> Column:
        m = F.floor(i / 2).cast("double")
        even = m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m))
        odd = -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))
        return half(s, F.when(i % 2 == 0, even).otherwise(odd))

    return F.aggregate(F.sequence(F.lit(2), F.lit(2 * STEPS + 1)), state, step)["h"]


def incomplete_beta(x: Column, rest: Column, a: Column, b: Column) -> Column:
    """Regularised incomplete beta function I_x(a, b) for a, b > 0; ``rest`` is 1 - x, which may be too small to subtract."""
    front = F.exp(log_gamma(a + b) - log_gamma(a) - log_gamma(b) + a * F.ln(x) + b * F.ln(rest))
    low = front * _fraction(x, a, b) / a
    high = 1 - front * _fraction(rest, b, a) / b
    return F.when(x <= 0, 0.0).when(rest <= 0, 1.0).when(x < (a + 1) / (a + b + 2), low).otherwise(high)


def t_test_p_value(t: Column, freedom: Column) -> Column:
    """Two-sided p-value of ``t`` under Student's t distribution with ``freedom`` > 0 degrees of freedom."""
    n = freedom.cast("double")
    return incomplete_beta(n / (n + t * t), t * t / (n + t * t), n / 2, F.lit(0.5))
