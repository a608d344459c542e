"""Histograms, fitted normal curves and evaluation grids of unit shares per cluster.

These are the numbers behind distribution figures, computed as tables: the grid
points and bins are generated with ``sequence`` inside Spark, one small group
(a cluster and factor) at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from choicelab.functions.numeric import normal_pdf, normal_quantile


def density_histogram(units: DataFrame, bins: int = 10) -> DataFrame:
    """Per cluster and factor, a density histogram of ``p`` over the group's own range.

    Range ``[lo, hi]`` is the minimum and maximum (widened by 0.5 each way when they
    are equal). Bin ``i`` holds ``lo + i*w <= x < lo + (i+1)*w`` with edges computed
    as ``lo + i * ((hi - lo) / bins)``; the last bin also holds ``hi``. Empty bins
    are kept, and ``density = count / (total * w)``.
    """
    if bins < 1:
        raise ValueError("bins must be at least 1")
    vals = units.where(F.col("p").isNotNull()).select("cluster", "factor", "p")
    bounds = vals.groupBy("cluster", "factor").agg(
        F.min("p").alias("lo0"), F.max("p").alias("hi0"), F.count("*").alias("total")
    )
    same = F.col("lo0") == F.col("hi0")
    bounds = bounds.select(
        "cluster", "factor", "total",
        F.when(same, F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo"),
        F.when(same, F.col("hi0") + 0.5).otherwise(F.col("hi0")).alias("hi"),
    )
    step = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    if bins == 1:
        index = F.lit(0)
    else:
        index = F.size(F.filter(F.sequence(F.lit(1), F.lit(bins - 1)),
                                lambda i: F.col("p") >= F.col("lo") + i * step))
    counted = (
        vals.join(bounds.select("cluster", "factor", "lo", "hi"), ["cluster", "factor"])
        .select("cluster", "factor", index.cast("int").alias("bin"))
        .groupBy("cluster", "factor", "bin")
        .agg(F.count("*").alias("count"))
    )
    grid = bounds.select("cluster", "factor", "lo", "hi", "total",
                         F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    return grid.join(counted, ["cluster", "factor", "bin"], "left").select(
        "cluster", "factor", "bin", "lo", "hi",
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        (F.coalesce(F.col("count"), F.lit(0)) / (F.col("total") * width)).alias("density"),
    )


def normal_curve(moments: DataFrame, points: int = 100, pad: float = 0.1) -> DataFrame:
    """The fitted normal density of each cluster and factor on an evenly spaced grid.

    The grid spans ``[min_p - pad, max_p + pad]`` with both ends included. The
    density is NULL where the deviation is 0.
    """
    lo = F.col("min_p") - F.lit(pad)
    hi = F.col("max_p") + F.lit(pad)
    g = moments.select("cluster", "factor", "mean", "std_pop", lo.alias("lo"), hi.alias("hi"),
                       F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("i"))
    x = F.col("lo") + F.col("i") * ((F.col("hi") - F.col("lo")) / F.lit(float(points - 1)))
    g = g.withColumn("x", x)
    return g.select("cluster", "factor", F.col("i").cast("int").alias("i"), "x",
                    normal_pdf(F.col("x"), F.col("mean"), F.col("std_pop")).alias("density"))


def normal_bounds(moments: DataFrame, q: float = 0.001) -> DataFrame:
    """The ``q`` and ``1 - q`` quantiles of each cluster's normal fit."""
    z = normal_quantile(q)
    return moments.select(
        "cluster", "factor",
        (F.col("mean") + F.lit(z) * F.col("std_pop")).alias("lower"),
        (F.col("mean") - F.lit(z) * F.col("std_pop")).alias("upper"),
    )


def evaluation_grid(units: DataFrame, points: int = 100) -> DataFrame:
    """Per cluster with units, ``points`` evenly spaced values over [0, 1], ends included."""
    clusters = units.select("cluster").distinct()
    g = clusters.select("cluster", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("i"))
    return g.select("cluster", F.col("i").cast("int").alias("i"),
                    (F.col("i") * F.lit(1.0 / (points - 1))).alias("x"))
