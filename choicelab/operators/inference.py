"""Welch t-tests between groups, and the p-value reports built from them.

A test needs only ``(count, mean, sample variance)`` per group, so the units are
first reduced per group with Spark's mergeable moment aggregates, whatever their
number (countries or millions of respondents). The pairwise step then joins the
small per-group summaries with themselves on ``group_a < group_b``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from choicelab.functions.numeric import student_t_two_sided
from choicelab.operators.groups import CLUSTER_NAMES, cluster_name


def group_summary(units: DataFrame, by: Sequence[str], group: str, value: str = "p",
                  weight: str | None = None) -> DataFrame:
    """``by..., group, c, m, s2`` per group: count, mean and sample variance of ``value``.

    With ``weight``, each unit stands for ``weight`` identical values (a frequency
    weight, as the draw counts of a resample), without expanding them.
    """
    if weight is None:
        return units.groupBy(*by, group).agg(
            F.count(value).alias("c"), F.avg(value).alias("m"), F.var_samp(value).alias("s2")
        )
    w = F.col(weight).cast("double")
    v = F.col(value)
    s = units.where(F.col(value).isNotNull()).groupBy(*by, group).agg(
        F.sum(w).alias("_w"), F.sum(w * v).alias("_wx"), F.sum(w * v * v).alias("_wxx")
    )
    m = F.try_divide(F.col("_wx"), F.col("_w"))
    ss = F.greatest(F.col("_wxx") - F.col("_wx") * m, F.lit(0.0))
    return s.select(
        *by,
        group,
        F.col("_w").cast("bigint").alias("c"),
        m.alias("m"),
        F.when(F.col("_w") >= 2, ss / (F.col("_w") - F.lit(1.0))).alias("s2"),
    )


def welch_from_summary(summary: DataFrame, by: Sequence[str], group: str,
                       a_name: str = "group_a", b_name: str = "group_b") -> DataFrame:
    """Pairwise two-sided Welch tests from per-group summaries.

    One row per ``by`` and pair of groups ``a < b``; ``difference`` is the mean of ``a``
    minus that of ``b``. ``t``, ``df`` and ``p_value`` are NULL when a side has fewer
    than 2 units or both variances are 0.
    """
    a = summary.select(*by, F.col(group).alias(a_name), F.col("c").alias("units_a"),
                       F.col("m").alias("m_a"), F.col("s2").alias("s2_a"))
    b = summary.select(*by, F.col(group).alias(b_name), F.col("c").alias("units_b"),
                       F.col("m").alias("m_b"), F.col("s2").alias("s2_b"))
    pairs = a.join(b, list(by)).where(F.col(a_name) < F.col(b_name))
    e_a = F.col("s2_a") / F.col("units_a")
    e_b = F.col("s2_b") / F.col("units_b")
    valid = (F.col("units_a") >= 2) & (F.col("units_b") >= 2) & ((e_a + e_b) > 0)
    t = F.when(valid, (F.col("m_a") - F.col("m_b")) / F.sqrt(e_a + e_b))
    df = F.when(
        valid,
        (e_a + e_b) * (e_a + e_b)
        / (e_a * e_a / (F.col("units_a") - 1) + e_b * e_b / (F.col("units_b") - 1)),
    )
    stats = pairs.select(*by, a_name, b_name, F.col("units_a").cast("bigint"), F.col("units_b").cast("bigint"),
                         (F.col("m_a") - F.col("m_b")).alias("difference"), t.alias("t"), df.alias("df"))
    return stats.withColumn("p_value", student_t_two_sided(F.col("t"), F.col("df")))


def welch_pairs(units: DataFrame, by: Sequence[str], group: str, value: str = "p",
                a_name: str = "group_a", b_name: str = "group_b", weight: str | None = None) -> DataFrame:
    """Welch tests of ``value`` between every pair of ``group`` values, per ``by``."""
    return welch_from_summary(group_summary(units, by, group, value, weight), by, group, a_name, b_name).drop("difference")


def welch_between_clusters(units: DataFrame, value: str = "p", weight: str | None = None) -> DataFrame:
    """``factor, cluster_a, cluster_b, units_a, units_b, t, df, p_value`` over units keyed by cluster."""
    return welch_pairs(units, ["factor"], "cluster", value, "cluster_a", "cluster_b", weight)


def _named_grid(factors: Sequence[str]) -> DataFrame | Column:
    return F.array(*[F.struct(F.lit(f).alias("factor"), F.lit(c).alias("row_cluster"))
                     for f in factors for c in sorted(CLUSTER_NAMES)])


def pvalue_matrix(tests: DataFrame, factors: Sequence[str]) -> DataFrame:
    """Per factor, the symmetric cluster-by-cluster matrix of p-values.

    Three rows per factor (West, East, South) and one column per cluster; the
    diagonal is 0 and a pair without a value is NULL. ``tests`` holds
    ``factor, cluster_a, cluster_b, p_value``.
    """
    spark = tests.sparkSession
    grid = spark.range(1).select(F.inline(_named_grid(factors)))
    # each pair fills two cells, (a, b) and (b, a); one pass emits both
    cells = F.array(
        F.struct(F.col("cluster_a").alias("row_cluster"), F.col("cluster_b").alias("col_cluster"), "p_value"),
        F.struct(F.col("cluster_b").alias("row_cluster"), F.col("cluster_a").alias("col_cluster"), "p_value"),
    )
    both = tests.select("factor", F.inline(cells))
    joined = grid.join(both, ["factor", "row_cluster"], "left")
    cols = []
    for cid, name in sorted(CLUSTER_NAMES.items()):
        off = F.max(F.when(F.col("col_cluster") == cid, F.col("p_value")))
        cols.append(F.when(F.col("row_cluster") == cid, F.lit(0.0)).otherwise(off).alias(name))
    out = joined.groupBy("factor", "row_cluster").agg(*cols)
    return out.select("factor", cluster_name("row_cluster").alias("cluster_name"),
                      *[CLUSTER_NAMES[c] for c in sorted(CLUSTER_NAMES)])


def significance(tests: DataFrame, alpha: float = 0.10) -> DataFrame:
    """Mark tests below ``alpha`` and give each pair its smallest p-value over all factors."""
    w = Window.partitionBy("cluster_a", "cluster_b")
    return tests.select(
        "factor", "cluster_a", "cluster_b", "p_value",
        (F.col("p_value") < F.lit(alpha)).alias("significant"),
        F.min("p_value").over(w).alias("pair_min_p"),
    )
