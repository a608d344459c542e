"""Respondents as units: per-respondent shares, tests between clusters and bootstrap intervals.

These plans grow with the number of respondents, not countries. Each starts with
one aggregation of the responses keyed by respondent (partial aggregation before
the shuffle), and joins only the fixed country map, whose size Spark checks
against its broadcast threshold before choosing a broadcast.
"""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from choicelab.functions.factors import SIX_FACTORS
from choicelab.functions.numeric import f_upper_tail, unit_uniform
from choicelab.operators.groups import cluster_map
from choicelab.operators.inference import welch_between_clusters
from choicelab.operators.preferences import COUNTRY, count_columns, to_long, with_share

# Cumulative probabilities of a Poisson(1) count, P(X <= j) for j = 0..11.
_POISSON1_CDF = tuple(accumulate(math.exp(-1.0) / math.factorial(j) for j in range(12)))


def user_factor_scores(responses: DataFrame, factors=SIX_FACTORS) -> DataFrame:
    """Per respondent and factor with ``n > 0``: ``k``, ``n``, ``p`` and the respondent's country.

    The country is the most frequent non-NULL code over the respondent's rows,
    ties to the smallest code (``mode`` with deterministic ties), computed in the
    same aggregation as the counts.
    """
    wide = responses.groupBy("UserID").agg(
        F.mode(F.col(COUNTRY), True).alias(COUNTRY), *count_columns(factors)
    )
    long = with_share(to_long(wide, ["UserID", COUNTRY], factors).where(F.col("n") > 0))
    return long.select("UserID", "factor", COUNTRY, "k", "n", "p")


def cluster_tests_user_units(scores: DataFrame, countries: DataFrame) -> DataFrame:
    """Welch tests between clusters with respondents as units, per factor."""
    units = scores.join(cluster_map(countries).withColumnRenamed("ISO3", COUNTRY), COUNTRY)
    return welch_between_clusters(units.select("factor", "cluster", "p"))


def variance_by_geography(scores: DataFrame, countries: DataFrame) -> DataFrame:
    """Per factor, how much of the respondents' variance lies between clusters, between countries and within countries.

    Respondents are reduced to a count, mean and variance per country first. ``f`` tests
    whether countries differ at all; it and its ``p_value`` are NULL where it has no
    degrees of freedom or nothing varies within countries.
    """
    units = scores.join(cluster_map(countries).withColumnRenamed("ISO3", COUNTRY), COUNTRY)
    per_country = units.groupBy("factor", "cluster", COUNTRY).agg(
        F.count("p").alias("n"), F.avg("p").alias("m"), (F.var_pop("p") * F.count("p")).alias("within"))
    mean = lambda *by: F.sum(F.col("n") * F.col("m")).over(Window.partitionBy(*by)) / F.sum("n").over(Window.partitionBy(*by))
    placed = per_country.withColumns({"all": mean("factor"), "group": mean("factor", "cluster")})
    square = lambda a, b: F.sum(F.col("n") * F.pow(F.col(a) - F.col(b), F.lit(2.0)))
    sums = placed.groupBy("factor").agg(
        F.sum("n").alias("users"), F.count("*").alias("countries"), F.count_distinct("cluster").alias("clusters"),
        square("group", "all").alias("b"), square("m", "group").alias("c"), F.sum("within").alias("w"))
    total = F.col("b") + F.col("c") + F.col("w")
    above, below = F.col("countries") - 1, F.col("users") - F.col("countries")
    f = F.when((above > 0) & (below > 0) & (F.col("w") > 0), (F.col("b") + F.col("c")) / above / (F.col("w") / below))
    share = lambda part: F.when(total > 0, F.col(part) / total)
    return sums.select(
        "factor", "users", "countries", "clusters", share("b").alias("cluster_share"), share("c").alias("country_share"),
        share("w").alias("user_share"), f.alias("f"), f_upper_tail(f, above, below).alias("p_value"))


def poisson1(u):
    """A Poisson(1) count from a uniform number, by inverting its cumulative distribution."""
    count = F.lit(0)
    for c in _POISSON1_CDF:
        count = count + F.when(u >= F.lit(c), 1).otherwise(0)
    return count


def bootstrap_preference_intervals(
    responses: DataFrame,
    countries: DataFrame,
    replicates: int = 200,
    level: float = 0.95,
    seed: int = 0,
    factors=SIX_FACTORS,
) -> DataFrame:
    """Per listed country and factor, a percentile interval for the preference share.

    Respondents are drawn with replacement by the Poisson bootstrap: in each
    replicate every respondent of a country gets an independent Poisson(1) weight
    from a hash of the seed, replicate, country and respondent. That needs no
    group to be held in one place: each respondent's counts are weighted where they
    are, and the weighted sums per country and replicate are aggregated partially
    before the shuffle. Weights stop at 12, which one draw in 10**10 would exceed.
    A listed country without eligible responses has ``n`` 0 and no interval.
    """
    per_user = responses.where(F.col(COUNTRY).isNotNull()).groupBy(COUNTRY, "UserID").agg(*count_columns(factors))
    counted = [f"{c}_{f.name}" for f in factors for c in ("k", "n")]
    reps = per_user.withColumn("b", F.explode(F.sequence(F.lit(0), F.lit(replicates - 1))))
    w = poisson1(unit_uniform(F.lit(seed), F.col("b"), F.col(COUNTRY), F.col("UserID")))
    weighted = reps.withColumn("w", w).groupBy(COUNTRY, "b").agg(*[F.sum(F.col("w") * F.col(c)).alias(c) for c in counted])
    sums = to_long(weighted, [COUNTRY, "b"], factors).withColumnsRenamed({"k": "wk", "n": "wn"})
    long = to_long(per_user, [COUNTRY, "UserID"], factors).where(F.col("n") > 0)
    alpha = (1.0 - level) / 2.0
    shares = sums.select(COUNTRY, "factor", F.try_divide(F.col("wk").cast("double"), F.col("wn")).alias("pb"))
    bounds = shares.groupBy(COUNTRY, "factor").agg(
        F.percentile("pb", F.array(F.lit(alpha), F.lit(1.0 - alpha))).alias("_q"),
        F.count("pb").alias("replicates"),
    )
    point = with_share(long.groupBy(COUNTRY, "factor").agg(F.sum("k").alias("k"), F.sum("n").alias("n")))
    stats = point.join(bounds, [COUNTRY, "factor"], "left").withColumnRenamed(COUNTRY, "ISO3")
    names = F.explode(F.array(*[F.lit(f.name) for f in factors])).alias("factor")
    listed = countries.select("ISO3").where(F.col("ISO3").isNotNull()).distinct().select("ISO3", names)
    return listed.join(stats, ["ISO3", "factor"], "left").select(
        "ISO3", "factor", F.coalesce(F.col("k"), F.lit(0)).cast("bigint").alias("k"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"), "p",
        F.col("_q")[0].alias("lower"), F.col("_q")[1].alias("upper"), F.coalesce("replicates", F.lit(0)).alias("replicates"),
    )
