"""Standard normal tail probabilities as native column expressions.

Spark has no ``erf``.  The upper tail ``Q(a) = 1 - Phi(a)`` for ``a >= 0`` is built from
two published forms, both evaluated with Horner's rule:

* ``a < 4``: Hart's (1968) rational approximation, in the form given by West (2005),
  "Better approximations to cumulative normal functions";
* ``a >= 4``: the continued fraction of Mills' ratio,
  ``Q(a) = phi(a) / (a + 1/(a + 2/(a + 3/(a + ...))))``, cut after ``CF_TERMS`` terms.

Together they keep better than 3e-13 relative accuracy until ``exp(-a^2/2)`` underflows
(``a`` near 38, tails below 1e-300).
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hart's rational approximation: numerator and denominator coefficients, highest power first.
HART_NUMERATOR = (
    3.52624965998911e-02, 0.700383064443688, 6.37396220353165, 33.912866078383,
    112.079291497871, 221.213596169931, 220.206867912376,
)
HART_DENOMINATOR = (
    8.83883476483184e-02, 1.75566716318264, 16.064177579207, 86.7807322029461,
    296.564248779674, 637.333633378831, 793.826512519948, 440.413735824752,
)
# Where the continued fraction takes over, and how many of its terms are kept.
CF_FROM = 4.0
CF_TERMS = 40
SQRT_2PI = math.sqrt(2.0 * math.pi)


def _lit(v: float) -> Column:
    return F.lit(float(v))


def _horner(coefficients: tuple[float, ...], a: Column) -> Column:
    acc = _lit(coefficients[0])
    for c in coefficients[1:]:
        acc = acc * a + _lit(c)
    return acc


def _mills_denominator(a: Column) -> Column:
    d = a
    for k in range(CF_TERMS, 0, -1):
        d = a + _lit(k) / d
    return d


def upper_tail_abs(a: Column) -> Column:
    """``Q(a)`` for a non-negative column ``a``; NULL stays NULL."""
    density = F.exp(-(a * a) / _lit(2.0))
    rational = density * _horner(HART_NUMERATOR, a) / _horner(HART_DENOMINATOR, a)
    fraction = density / _mills_denominator(a) / _lit(SQRT_2PI)
    return F.when(a < _lit(CF_FROM), rational).otherwise(fraction)


def normal_tails(z: Column, mu: float = 0.0, sigma: float = 1.0) -> tuple[Column, Column]:
    """``(P(X <= z), P(X > z))`` for ``X ~ N(mu, sigma^2)``; each tail keeps its relative accuracy."""
    if not sigma > 0:
        raise ValueError("sigma must be positive")
    s = (z - _lit(mu)) / _lit(sigma) if (mu != 0.0 or sigma != 1.0) else z
    q = upper_tail_abs(F.abs(s))
    below = F.when(s < 0, q).otherwise(_lit(1.0) - q)
    above = F.when(s < 0, _lit(1.0) - q).otherwise(q)
    return below, above


def two_sided_p(z: Column) -> Column:
    """``2 * (1 - Phi(|z|))``: the two-sided p-value of a z-score."""
    return _lit(2.0) * upper_tail_abs(F.abs(z))


def sql_upper_tail_abs(a: str) -> str:
    """The same ``Q(a)`` as SQL text over a non-negative expression ``a`` (for tests in SQL engines)."""

    def horner(coefficients: tuple[float, ...]) -> str:
        acc = repr(coefficients[0])
        for c in coefficients[1:]:
            acc = f"({acc} * {a} + {c!r})"
        return acc

    d = a
    for k in range(CF_TERMS, 0, -1):
        d = f"({a} + {float(k)!r} / {d})"
    density = f"exp(-({a} * {a}) / 2.0e0)"
    return (
        f"(CASE WHEN {a} < {CF_FROM!r} THEN {density} * {horner(HART_NUMERATOR)} / {horner(HART_DENOMINATOR)}"
        f" ELSE {density} / {d} / {SQRT_2PI!r} END)"
    )
