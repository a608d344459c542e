"""Correlations: between preferences, and between preferences and development indicators.

Every plan first reduces the responses to one row per respondent or country. The pairs of
factors are then columns of one more aggregation, so no unit is joined with another.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from choicelab.functions.factors import SIX_FACTORS
from choicelab.functions.numeric import student_t_two_sided


def correlation(x: Column, y: Column) -> Column:
    """Pearson correlation over the rows with both values; NULL where either is the same in all of them.

    Spark's own ``corr`` divides by zero there, which is an error under ANSI rules.
    """
    both = x.isNotNull() & y.isNotNull()
    x, y = F.when(both, x), F.when(both, y)
    varies = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(varies, F.try_divide(F.covar_pop(x, y), F.sqrt(F.var_pop(x) * F.var_pop(y))))


def share_correlations(units: DataFrame, factors=SIX_FACTORS) -> DataFrame:
    """``factor_a, factor_b, units, correlation`` for each pair of factors, over units with a share ``p_<f>`` for both.

    ``factor_a`` comes before ``factor_b`` in the alphabet. Pairs without units are left out; the
    correlation is NULL for a single unit and where a share is the same in all of them.
    """
    pairs = []
    for a, b in combinations(sorted(f.name for f in factors), 2):
        x, y = F.col(f"p_{a}"), F.col(f"p_{b}")
        both = x.isNotNull() & y.isNotNull()
        pairs.append(F.struct(F.lit(a).alias("factor_a"), F.lit(b).alias("factor_b"), F.count_if(both).alias("units"), correlation(x, y).alias("correlation")))
    return units.agg(F.array(*pairs).alias("pairs")).select(F.inline("pairs")).where("units > 0")


def rank_correlations(units: DataFrame, by: list[str], x: str, y: str) -> DataFrame:
    """``by..., countries, correlation, p_value``: the rank correlation of ``x`` and ``y`` over the units of each group.

    Ties take the mean of their ranks. ``p_value`` is that of a two-sided t-test. Both are NULL
    for fewer than three units and where ``x`` or ``y`` is the same in all of them. A group is
    ranked in one place, so it must be bounded, as the countries are.
    """
    rank = lambda c: F.rank().over(Window.partitionBy(*by).orderBy(c)) + (F.count("*").over(Window.partitionBy(*by, c)) - 1) / 2
    ranked = units.withColumns({"_x": rank(x), "_y": rank(y)})
    found = ranked.groupBy(*by).agg(F.count("*").alias("countries"), F.when(F.count("*") >= 3, correlation(F.col("_x"), F.col("_y"))).alias("r"))
    # Rounding may leave a perfect correlation just short of 1 or beyond it.
    r = F.when(F.abs("r") > 1 - 1e-12, F.signum("r")).otherwise(F.col("r"))
    freedom = F.col("countries") - 2
    t = F.col("correlation") * F.sqrt(F.try_divide(freedom, 1 - F.col("correlation") * F.col("correlation")))
    p = F.when(F.abs("correlation") == 1, F.lit(0.0)).otherwise(student_t_two_sided(t, freedom))
    return found.withColumn("correlation", r).select(*by, "countries", "correlation", p.alias("p_value"))
