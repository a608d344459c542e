"""Changes of preferences within groups of respondents over the years."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from choicelab.functions.factors import SIX_FACTORS
from choicelab.operators.preferences import preference_counts, to_long


def changes_by_year(responses: DataFrame, group: str, year: str = "year", factors: Sequence = SIX_FACTORS) -> DataFrame:
    """``group, year, factor, k, n, p, change, std_error`` for groups and years with ``n > 0``.

    ``change`` is the difference from the group's first year with answers for the factor.
    Its error allows for respondents who answer often, and for those who answer in both
    years. It follows from each respondent's distance from the expected count, as a share of
    all answers: the sum of squares of both years less twice the sum of products. That is one
    aggregation by respondent, whatever the number of years.
    """
    keys = [group, year, "factor"]
    own = to_long(preference_counts(responses, ["UserID", group, year], factors), ["UserID", group, year], factors).where("n > 0")
    first = Window.partitionBy(group, "factor").orderBy(year)
    totals = own.groupBy(*keys).agg(F.sum("k").alias("k"), F.sum("n").alias("n")).withColumn("p", F.col("k") / F.col("n"))
    totals = totals.withColumns({"first_year": F.first(year).over(first), "p0": F.first("p").over(first)})

    apart = own.join(totals.select(*keys, F.col("n").alias("all"), "p", "first_year"), keys)
    apart = apart.withColumn("e", (F.col("k") - F.col("p") * F.col("n")) / F.col("all"))
    before = F.max(F.when(F.col(year) == F.col("first_year"), F.col("e"))).over(Window.partitionBy("UserID", group, "factor"))
    squares = apart.withColumn("e0", F.coalesce(before, F.lit(0.0))).groupBy(*keys).agg(
        F.sum(F.col("e") * F.col("e")).alias("own"), F.sum(F.col("e") * F.col("e0")).alias("shared"))
    found = totals.join(squares, keys).withColumn("start", F.first("own").over(first))
    later = F.col(year) > F.col("first_year")
    error = F.sqrt(F.greatest(F.col("own") + F.col("start") - 2 * F.col("shared"), F.lit(0.0)))
    return found.select(
        *keys, "k", "n", "p", F.when(later, F.col("p") - F.col("p0")).otherwise(0.0).alias("change"), F.when(later, error).otherwise(0.0).alias("std_error"))
