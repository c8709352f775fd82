"""Tail probabilities of the normal, Student t and chi-square distributions.

Spark SQL has no CDF functions, so each tail is an expression evaluated on
the one aggregated row of a test: numeric integration with ``aggregate`` over
a ``sequence`` for the normal and t tails, and the closed-form finite series
for chi-square with whole degrees of freedom. They are meant for small result
tables (one row per test), not for per-row use on large inputs.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_PANELS = 2000  # Simpson panels; even.


def _simpson(lower: Column, upper: Column, density) -> Column:
    """Simpson's rule for the integral of ``density`` over [lower, upper]."""
    h = (upper - lower) / F.lit(float(_PANELS))

    def step(acc, i):
        weight = (F.when((i == 0) | (i == _PANELS), F.lit(1.0))
                  .when(i % 2 == 1, F.lit(4.0)).otherwise(F.lit(2.0)))
        return acc + weight * density(lower + i.cast("double") * h)

    total = F.aggregate(F.sequence(F.lit(0), F.lit(_PANELS)), F.lit(0.0), step)
    return total * h / F.lit(3.0)


def normal_two_sided_p(z: Column) -> Column:
    """P(|Z| >= |z|) for a standard normal Z."""
    a = F.abs(z)
    inv_sqrt_2pi = 1.0 / math.sqrt(2.0 * math.pi)
    tail = _simpson(a, a + F.lit(12.0), lambda x: F.lit(inv_sqrt_2pi) * F.exp(-x * x / F.lit(2.0)))
    return F.when(z.isNull() | F.isnan(z), F.lit(None).cast("double")).otherwise(
        F.least(F.lit(1.0), F.lit(2.0) * tail))


def student_t_two_sided_p(t: Column, dof: Column) -> Column:
    """P(|T| >= |t|) for Student's t with (possibly fractional) ``dof`` degrees of freedom.

    With t = sqrt(v) tan(theta) the density becomes proportional to cos(theta)^(v-1)
    on (0, pi/2), so the tail is a ratio of two integrals of that power; the upper
    limit is cut where the power has fallen below e^-72.
    """
    v = dof
    power = v - F.lit(1.0)
    upper = F.least(F.lit(math.pi / 2.0), F.lit(12.0) / F.sqrt(F.greatest(power, F.lit(1.0))))
    a = F.least(upper, F.atan(F.abs(t) / F.sqrt(v)))

    def density(theta):
        return F.exp(power * F.log(F.greatest(F.cos(theta), F.lit(1e-300))))

    ratio = _simpson(a, upper, density) / _simpson(F.lit(0.0), upper, density)
    bad = t.isNull() | v.isNull() | F.isnan(t) | F.isnan(v) | (v <= F.lit(0.0))
    return F.when(bad, F.lit(None).cast("double")).otherwise(
        F.least(F.lit(1.0), F.greatest(F.lit(0.0), ratio)))


def chi_square_upper_p(x: Column, dof: Column) -> Column:
    """P(X >= x) for chi-square with whole ``dof``, by the finite series for even and odd dof.

    Terms are built in log space, so large statistics and many degrees of
    freedom neither overflow nor lose the sum.
    """
    k = dof.cast("int")
    half_x = x / F.lit(2.0)
    # Even dof: exp(-x/2) * sum_{i=0}^{k/2-1} (x/2)^i / i!
    m_even = (k / F.lit(2)).cast("int") - F.lit(1)
    even = F.aggregate(
        F.sequence(F.lit(1), F.greatest(m_even, F.lit(1))),
        F.struct((F.lit(0.0) - half_x).alias("lt"), F.exp(-half_x).alias("s")),
        lambda acc, i: F.struct(
            (acc["lt"] + F.log(half_x) - F.log(i.cast("double"))).alias("lt"),
            (acc["s"] + F.when(i <= m_even, F.exp(acc["lt"] + F.log(half_x) - F.log(i.cast("double"))))
             .otherwise(F.lit(0.0))).alias("s")),
        lambda acc: acc["s"])
    # Odd dof: 2 Q(sqrt x) + sqrt(2/pi) exp(-x/2) sum_{r=1}^{(k-1)/2} x^(r-1/2) / (1*3*...*(2r-1))
    m_odd = ((k - F.lit(1)) / F.lit(2)).cast("int")
    chi = F.sqrt(x)
    log_c = math.log(math.sqrt(2.0 / math.pi))
    odd_series = F.aggregate(
        F.sequence(F.lit(1), F.greatest(m_odd, F.lit(1))),
        F.struct(F.lit(0.0).alias("lt"), F.lit(0.0).alias("s")),
        lambda acc, r: F.struct(
            F.when(r == 1, F.log(chi)).otherwise(acc["lt"] + F.log(x) - F.log((r * 2 - 1).cast("double")))
            .alias("lt"),
            (acc["s"] + F.when(r <= m_odd, F.exp(
                F.when(r == 1, F.log(chi)).otherwise(acc["lt"] + F.log(x) - F.log((r * 2 - 1).cast("double")))
                - half_x + F.lit(log_c))).otherwise(F.lit(0.0))).alias("s")),
        lambda acc: acc["s"])
    odd = normal_two_sided_p(chi) + odd_series
    value = F.when(k % 2 == 0, even).otherwise(odd)
    return (F.when(x.isNull() | k.isNull(), F.lit(None).cast("double"))
            .when(k <= 0, F.lit(1.0))
            .when(x <= F.lit(0.0), F.lit(1.0))
            .otherwise(F.least(F.lit(1.0), F.greatest(F.lit(0.0), value))))
