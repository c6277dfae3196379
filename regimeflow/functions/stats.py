"""Tail probabilities as Spark expressions.

Spark SQL has no gamma, beta or distribution functions. The tests used here
have integer degrees of freedom, for which both tail probabilities are finite
sums (Abramowitz and Stegun, Handbook of Mathematical Functions, 26.6-26.7),
so they are written as ordinary column expressions and evaluated inside the
aggregation plan.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def t_test_p_from_r(r: Column, n: Column) -> Column:
    """Two-sided p-value of the t test of a correlation coefficient.

    ``t = r * sqrt(v / (1 - r^2))`` with ``v = n - 2`` degrees of freedom.
    With ``a = |r|`` and ``c = 1 - a^2`` the Student-t distribution gives

    * v even: ``p = 1 - a * z``
    * v odd:  ``p = 1 - (2/pi) * (asin(a) + a * sqrt(c) * z)``

    where ``z`` sums the first ``floor(v/2)`` terms of ``t_1 = 1``,
    ``t_(j+1) = t_j * c * (2j - 1 + o) / (2j + o)`` and ``o = v mod 2``.
    The whole series makes p 0. Where p is small, it is therefore summed from
    the terms left out of ``z``, which keeps its digits; with ``a^2 * v >= 20``
    the next ``2 * v`` of them suffice. NULL when n < 3 or r is NULL; clamped
    to [0, 1].
    """
    v = (n - 2).cast("long")
    a = F.least(F.abs(r), F.lit(1.0))
    c = F.lit(1.0) - a * a
    o = F.pmod(v, F.lit(2))
    terms = F.floor(v / 2).cast("int")
    small = a * a * v >= 20
    last = F.when(small, terms + 2 * v).otherwise(terms).cast("int")
    # (sum, term) carried through j = 1 .. last.
    z = F.when(
        terms >= 1,
        F.aggregate(
            F.sequence(F.lit(1), F.greatest(last, F.lit(1))),
            F.struct(F.lit(0.0).alias("s"), F.lit(1.0).alias("t")),
            lambda acc, j: F.struct(
                (acc["s"] + F.when(small & (j <= terms), 0.0).otherwise(acc["t"])).alias("s"),
                (acc["t"] * c * (2 * j - 1 + o) / (2 * j + o)).alias("t"),
            ),
            lambda acc: acc["s"],
        ),
    ).otherwise(F.lit(0.0))
    part = z * F.when(o == 0, a).otherwise(F.lit(2.0 / math.pi) * a * F.sqrt(c))
    whole = F.when(o == 0, 1.0).otherwise(F.lit(1.0) - F.lit(2.0 / math.pi) * F.asin(a))
    p = F.when(small, part).otherwise(whole - part)
    p = F.least(F.greatest(p, F.lit(0.0)), F.lit(1.0))
    return F.when((n >= 3) & r.isNotNull() & ~F.isnan(r), p)


def f_test_p_four_groups(f: Column, d: Column) -> Column:
    """Upper tail of the F distribution with 4 and d degrees of freedom.

    ``P(F > f) = I_x(d/2, 2)`` with ``x = d / (d + 4f)``, and for a second
    shape parameter of 2 the regularized incomplete beta function is
    ``x^a * (1 + a * (1 - x))``. Valid only for five groups.
    """
    half = d / 2.0
    four_f = f * 4.0
    return F.exp(-half * F.log1p(four_f / d)) * (F.lit(1.0) + half * four_f / (d + four_f))


def significant(p: Column, alpha: float) -> Column:
    """p < alpha; false when p is NULL."""
    return F.coalesce(p < F.lit(alpha), F.lit(False))
