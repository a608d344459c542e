"""Respondent profiles, demographic tallies and distinct-user counts.

A profile is one distinct combination of respondent, country and the six stated
demographics, with the number of rows carrying it. Profiles are built by one
grouped aggregation; every tally below works on profiles, never on raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from choicelab.functions.codes import code, stated_age
from choicelab.functions.factors import SIX_FACTORS, Factor
from choicelab.operators.preferences import count_columns, to_long

PROFILE_KEYS = (
    "UserID",
    "UserCountry3",
    "Review_age",
    "Review_education",
    "Review_gender",
    "Review_income",
    "Review_political",
    "Review_religious",
)


def user_profiles(responses: DataFrame) -> DataFrame:
    """One row per distinct profile (raw text, NULLs grouped together) with its row count."""
    return responses.groupBy(*PROFILE_KEYS).agg(F.count("*").alias("rows"))


def demographic_counts(profiles: DataFrame) -> DataFrame:
    """Per country, attribute ('gender', 'age') and raw value, the profiles with non-NULL text.

    Counting the value itself makes the NULL group show 0, as a tally of stated
    answers does.
    """
    pairs = F.array(
        F.struct(F.lit("gender").alias("attribute"), F.col("Review_gender").alias("value")),
        F.struct(F.lit("age").alias("attribute"), F.col("Review_age").alias("value")),
    )
    return (
        profiles.select("UserCountry3", F.inline(pairs))
        .groupBy("UserCountry3", "attribute", "value")
        .agg(F.count("value").alias("profiles"))
    )


def users_by_country(profiles: DataFrame) -> DataFrame:
    """Per country (NULL its own group), the number of profiles with a respondent id."""
    return profiles.groupBy("UserCountry3").agg(F.count("UserID").alias("users"))


def top_countries(users: DataFrame, limit: int = 50, minimum: int = 20) -> DataFrame:
    """The ``limit`` countries with most users among those with more than ``minimum``.

    Ties go to the smaller code, the NULL country last; ``rank`` is 1-based.
    """
    order = [F.col("users").desc(), F.col("UserCountry3").asc_nulls_last()]
    top = users.where(F.col("users") > minimum).orderBy(*order).limit(limit)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "UserCountry3", "users")


def user_mean_saved(responses: DataFrame) -> DataFrame:
    """Per respondent, the mean of the readable ``Saved`` codes and how many there are."""
    saved = code("Saved")
    return responses.groupBy("UserID").agg(F.avg(saved).alias("mean_saved"), F.count(saved).alias("answered"))


def stated_age_distribution(profiles: DataFrame) -> DataFrame:
    """Per country, the number of profiles stating each usable age."""
    return (
        profiles.select("UserCountry3", stated_age("Review_age").alias("age"))
        .where(F.col("age").isNotNull())
        .groupBy("UserCountry3", "age")
        .agg(F.count("*").alias("profiles"))
    )


def distinct_users_by_country(responses: DataFrame) -> DataFrame:
    """Exact distinct respondents per country.

    Spark plans the distinct count as an aggregation on ``(country, user)`` first,
    so a large country's respondents are spread over many tasks.
    """
    return responses.groupBy("UserCountry3").agg(F.count_distinct("UserID").alias("users"))


def approx_distinct_users_by_country(responses: DataFrame, log_registers: int = 14) -> DataFrame:
    """Approximate distinct respondents per country with a mergeable HyperLogLog sketch, near exact for small groups."""
    return responses.groupBy("UserCountry3").agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("UserID", log_registers)), F.lit(0)).cast("bigint").alias("users_estimate")
    )


def approx_age_quantiles(profiles: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of stated ages per country (rank error about ``1 / accuracy``)."""
    ages = profiles.select("UserCountry3", stated_age("Review_age").alias("age")).where(F.col("age").isNotNull())
    q = F.percentile_approx("age", [0.25, 0.5, 0.75], accuracy)
    return ages.groupBy("UserCountry3").agg(q.alias("_q"), F.count("*").alias("m")).select(
        "UserCountry3",
        F.col("_q")[0].cast("int").alias("q1"),
        F.col("_q")[1].cast("int").alias("median"),
        F.col("_q")[2].cast("int").alias("q3"),
        "m",
    )


def retest_agreement(responses: DataFrame, factors: Sequence[Factor] = SIX_FACTORS) -> DataFrame:
    """Per factor, the first and second scored session of each respondent compared.

    A session's score is the favouring share of its eligible rows. Sessions are ordered
    by their earliest answer, then by id.
    """
    sessions = responses.groupBy("UserID", "ExtendedSessionID").agg(F.min("submitted_at").alias("at"), *count_columns(factors))
    scored = to_long(sessions, ["UserID", "ExtendedSessionID", "at"], factors).where(F.col("n") > 0).withColumn("p", F.col("k") / F.col("n"))
    order = Window.partitionBy("UserID", "factor").orderBy("at", "ExtendedSessionID")
    pairs = scored.withColumns({"number": F.row_number().over(order), "second": F.lead("p").over(order)}).where("number = 1 AND second IS NOT NULL")
    varies = (F.min("p") < F.max("p")) & (F.min("second") < F.max("second"))
    return pairs.groupBy("factor").agg(
        F.count("*").alias("respondents"), F.avg("p").alias("mean_first"), F.avg("second").alias("mean_second"),
        F.avg(F.abs(F.col("second") - F.col("p"))).alias("mean_change"), F.when(varies, F.corr("p", "second")).alias("correlation"))
