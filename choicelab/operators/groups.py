"""Countries as units of a cluster comparison, and per-cluster summaries.

All inputs here are already aggregated (one row per country and factor), so the
joins and windows work on tables whose size is bounded by the country list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from choicelab.functions.factors import SIX_FACTORS
from choicelab.operators.preferences import COUNTRY, preference_counts, to_long, with_share

# Names of the three cultural clusters of the country map.
CLUSTER_NAMES = {0: "West", 1: "East", 2: "South"}


def cluster_name(c: str | Column = "cluster") -> Column:
    """The name of a cluster id, NULL for ids outside the map."""
    x = F.col(c) if isinstance(c, str) else c
    expr = F.when(x == 0, F.lit(CLUSTER_NAMES[0]))
    for k in (1, 2):
        expr = expr.when(x == k, F.lit(CLUSTER_NAMES[k]))
    return expr


def cluster_map(countries: DataFrame) -> DataFrame:
    """Distinct ``ISO3, cluster`` pairs with a known cluster; a code listed twice counts once."""
    return (
        countries.where(F.col("Cluster").isNotNull())
        .select("ISO3", F.col("Cluster").cast("int").alias("cluster"))
        .dropDuplicates(["ISO3"])
    )


def country_counts_long(responses: DataFrame, factors=SIX_FACTORS) -> DataFrame:
    """``UserCountry3, factor, k, n, p`` for every non-NULL country and factor with ``n > 0``."""
    wide = preference_counts(responses.where(F.col(COUNTRY).isNotNull()), [COUNTRY], factors)
    return with_share(to_long(wide, [COUNTRY], factors).where(F.col("n") > 0))


def usable_countries(responses: DataFrame, countries: DataFrame, factors=SIX_FACTORS) -> DataFrame:
    """Units of the comparison: listed countries with a cluster and a non-empty sample.

    ``ISO3, cluster, factor, p, n``; a country empty for one factor stays for the others.
    """
    long = country_counts_long(responses, factors).withColumnRenamed(COUNTRY, "ISO3")
    return long.join(cluster_map(countries), "ISO3").select("ISO3", "cluster", "factor", "p", "n")


def country_weights(units: DataFrame) -> DataFrame:
    """Add each unit's share of its cluster's responses for the factor."""
    w = Window.partitionBy("cluster", "factor")
    return units.withColumn("weight", F.try_divide(F.col("n").cast("double"), F.sum("n").over(w).cast("double")))


def cluster_totals(units: DataFrame) -> DataFrame:
    """Per cluster and factor: number of units and their total responses."""
    return units.groupBy("cluster", "factor").agg(
        F.count("*").alias("countries"), F.sum("n").cast("bigint").alias("responses")
    ).select("cluster", cluster_name().alias("cluster_name"), "factor", "countries", "responses")


def cluster_weighted_mean(units: DataFrame) -> DataFrame:
    """Per cluster and factor: the response-weighted mean of unit shares."""
    return units.groupBy("cluster", "factor").agg(
        F.try_divide(F.sum(F.col("p") * F.col("n")), F.sum("n").cast("double")).alias("weighted_mean")
    ).select("cluster", cluster_name().alias("cluster_name"), "factor", "weighted_mean")


def cluster_moments(units: DataFrame) -> DataFrame:
    """Per cluster and factor: units, mean, population deviation, minimum and maximum of shares."""
    return units.groupBy("cluster", "factor").agg(
        F.count("p").alias("units"),
        F.avg("p").alias("mean"),
        F.stddev_pop("p").alias("std_pop"),
        F.min("p").alias("min_p"),
        F.max("p").alias("max_p"),
    ).select("cluster", cluster_name().alias("cluster_name"), "factor", "units", "mean", "std_pop", "min_p", "max_p")


def group_preferences_pooled(responses: DataFrame, countries: DataFrame, factors=SIX_FACTORS) -> DataFrame:
    """Preference shares pooled over all respondents of each cluster.

    Counts are added up per country first and only then mapped to clusters, so the
    join never touches individual responses.
    """
    wide = preference_counts(responses.where(F.col(COUNTRY).isNotNull()), [COUNTRY], factors)
    joined = wide.withColumnRenamed(COUNTRY, "ISO3").join(cluster_map(countries), "ISO3")
    sums = [F.sum(c).cast("bigint").alias(c) for c in wide.columns if c != COUNTRY]
    per_cluster = joined.groupBy("cluster").agg(*sums)
    long = with_share(to_long(per_cluster, ["cluster"], factors).where(F.col("n") > 0))
    return long.select("cluster", cluster_name().alias("cluster_name"), "factor", "k", "n", "p")
