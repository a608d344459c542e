"""Development indicators: a raw sheet turned into scores, percentile groups and tests.

The sheet and the country list are fixed-size tables (one row per country), so
the joins here are between small tables; only the preference counts they meet
come from the responses, already reduced to one row per country.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from choicelab.operators.groups import country_counts_long
from choicelab.operators.inference import welch_pairs
from choicelab.operators.preferences import COUNTRY

# Indicator names and the sheet columns holding them.
INDICATOR_COLUMNS = (("gii", "gii_2015"), ("gini", "gini_2015"), ("cpi", "cpi_2015"))


def _name_key(c: str):
    return F.lower(F.trim(F.col(c)))


def indicator_scores(sheet: DataFrame, countries: DataFrame) -> DataFrame:
    """One numeric score per sheet row, country code and indicator.

    A row's code is its ``country_code``, else every distinct code of the country
    list whose name matches after trimming and ignoring case. Rows without a code
    (the description row, aggregates, unknown names) are dropped, as are missing
    or unreadable values.
    """
    rows = sheet
    coded = rows.where(F.col("country_code").isNotNull()).withColumn("ISO3", F.col("country_code"))
    names = countries.select("ISO3", _name_key("Country").alias("_name")).distinct()
    named = rows.where(F.col("country_code").isNull()).withColumn("_name", _name_key("country")).join(
        names, "_name").drop("_name")
    both = coded.unionByName(named)
    values = F.array(*[F.struct(F.lit(name).alias("indicator"), F.col(col).alias("raw"))
                       for name, col in INDICATOR_COLUMNS])
    return (
        both.select("ISO3", F.inline(values))
        .select("ISO3", "indicator", F.trim(F.col("raw")).try_cast("double").alias("score"))
        .where(F.col("score").isNotNull() & ~F.isnan("score"))
    )


def percentile_groups(scores: DataFrame, groups: int = 4) -> DataFrame:
    """Split each indicator's countries into ``groups`` equal-sized groups by score.

    One score per code and indicator (the smallest when a code has several); rows
    are ordered by score then code, and the first ``m mod groups`` groups get one
    extra row, which is what ``ntile`` does. A window partition is one indicator's
    countries, bounded by the country list.
    """
    per_code = scores.groupBy("indicator", "ISO3").agg(F.min("score").alias("score"))
    w = Window.partitionBy("indicator").orderBy("score", "ISO3")
    return per_code.select("indicator", "ISO3", "score", F.ntile(groups).over(w).cast("int").alias("group"))


def indicator_group_tests(responses: DataFrame, groups: DataFrame) -> DataFrame:
    """Welch tests of country shares between indicator groups, per indicator and factor.

    Units are the grouped countries with a non-empty sample for the factor, listed
    in the country map or not.
    """
    prefs = country_counts_long(responses).withColumnRenamed(COUNTRY, "ISO3")
    units = groups.join(prefs, "ISO3").select("indicator", "factor", "group", "ISO3", "p", "n")
    return welch_pairs(units, ["indicator", "factor"], "group", "p", "group_a", "group_b").select(
        "indicator", "factor", "group_a", "group_b", "units_a", "units_b", "t", "df", "p_value")
