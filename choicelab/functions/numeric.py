"""Numeric column expressions: ratios, rounding, Student t and normal densities."""

from __future__ import annotations

import math
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_ratio(k: Column, n: Column, empty: float | None = None) -> Column:
    """``k / n`` as a double; NULL (or ``empty``) when ``n`` is 0 or NULL."""
    r = F.try_divide(k.cast("double"), n.cast("double"))
    return r if empty is None else F.coalesce(r, F.lit(float(empty)))


def round_places(x: Column, places: int) -> Column:
    """Round to ``places`` decimals, halves to even, on the scaled double.

    ``rint(x * 10**d) / 10**d`` is what a report wants; Spark's ``round`` works on
    the decimal expansion and ``bround`` differs on some binary fractions.
    """
    scale = float(10**places)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def regularized_beta(x: Column, a: Column, b: Column) -> Column:
    """The regularized incomplete beta function ``I_x(a, b)``, computed in the JVM.

    Commons Math ships with Spark, so ``try_reflect`` calls it without a Python round
    trip; NULL inputs give NULL.
    """
    args = [c.cast("double") for c in (x, a, b)]
    call = F.call_function("try_reflect", F.lit("org.apache.commons.math3.special.Beta"), F.lit("regularizedBeta"), *args)
    return F.when(x.isNotNull() & a.isNotNull() & b.isNotNull(), call.cast("double"))


def student_t_two_sided(t: Column, df: Column) -> Column:
    """P(|T_df| >= |t|): ``I_x(df/2, 1/2)`` at ``x = df / (df + t^2)``."""
    return regularized_beta(df / (df + t * t), df / F.lit(2.0), F.lit(0.5))


def f_upper_tail(f: Column, df_above: Column, df_below: Column) -> Column:
    """P(F >= f) for the F distribution: ``I_x(df_below/2, df_above/2)`` at ``x = df_below / (df_below + df_above f)``."""
    return regularized_beta(df_below / (df_below + df_above * f), df_below / F.lit(2.0), df_above / F.lit(2.0))


def normal_pdf(x: Column, mu: Column, sigma: Column) -> Column:
    """Normal density; NULL when ``sigma`` is 0 or NULL."""
    z = (x - mu) / sigma
    dens = F.exp(-(z * z) / F.lit(2.0)) / (sigma * F.lit(math.sqrt(2.0 * math.pi)))
    return F.when(sigma > F.lit(0.0), dens)


def normal_quantile(q: float) -> float:
    """Quantile of the standard normal, a driver-side constant."""
    return NormalDist().inv_cdf(q)


def unit_uniform(*cols: Column) -> Column:
    """A uniform number in [0, 1) from a 64-bit hash of ``cols``.

    The value depends only on the inputs, never on partitioning or task order,
    which makes seeded sampling repeatable on any cluster layout.
    """
    h = F.xxhash64(*cols)
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))
