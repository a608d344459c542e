"""The cluster comparison under every combination of analysis choices, to see which conclusions depend on them.

Four choices with two values each: how answers are counted (``paired`` or
``first_arm``), whether repeated rows are ``kept`` or ``dropped``, whether ``all``
sessions or only ``complete`` ones take part, and whether ``countries`` or
``respondents`` are the units. The responses are reduced once to counts per
respondent and country; the combinations only choose among those counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from choicelab.functions.codes import code
from choicelab.functions.factors import SIX_FACTORS
from choicelab.functions.numeric import safe_ratio
from choicelab.operators.groups import cluster_map
from choicelab.operators.inference import group_summary, welch_from_summary
from choicelab.operators.preferences import COUNTRY
from choicelab.operators.quality import mark_repeats

COUNTINGS = ("paired", "first_arm")
REPEATS = ("kept", "dropped")
CHOICES = ("counting", "repeats", "sessions", "units")


def choice_counts(responses: DataFrame, factors=SIX_FACTORS, full_length: int = 13) -> DataFrame:
    """``repeats, sessions, UserID, UserCountry3`` with ``rows`` and per factor ``n_<f>``, ``paired_<f>`` and ``first_arm_<f>``.

    Copies of a panel meet in one group, so a panel without its repeats counts 1 wherever
    the panel with them counts more than 0. Only panels that may have copies get a group of
    their own; the other rows of a session are summed at once.
    """
    counts = {f"n_{f.name}": f.eligible_flag() for f in factors}
    counts |= {f"{mode}_{f.name}": f.numerator(mode) for mode in COUNTINGS for f in factors}
    names = ["rows", *counts]
    who = ["ExtendedSessionID", "UserID", COUNTRY]
    panel = ["ResponseID", "side"]
    rows = mark_repeats(responses.withColumn("side", code("LeftHand")), panel)
    apart = [F.when(F.col("_marked"), F.col(c)).alias(c) for c in panel]
    panels = rows.groupBy("_marked", *apart, *who).agg(
        F.count("*").alias("rows"), *[F.count_if(flag).alias(c) for c, flag in counts.items()])
    once = lambda c: F.when(F.col("_marked"), F.least(F.col(c), F.lit(1))).otherwise(F.col(c))
    both = {"kept": {c: F.sum(c) for c in names}, "dropped": {c: F.sum(once(c)) for c in names}}
    sessions = panels.groupBy(*who).agg(*[total.alias(f"{r}_{c}") for r in REPEATS for c, total in both[r].items()])
    scenarios = responses.select("ExtendedSessionID", "ResponseID").distinct().groupBy("ExtendedSessionID").count()
    complete = scenarios.select("ExtendedSessionID", (F.col("count") >= full_length).alias("complete"))
    taking_part = F.when(F.col("complete"), F.array(F.lit("all"), F.lit("complete"))).otherwise(F.array(F.lit("all")))
    variants = F.array(*[F.struct(F.lit(r).alias("repeats"), *[F.col(f"{r}_{c}").alias(c) for c in names]) for r in REPEATS])
    return (
        sessions.join(complete, "ExtendedSessionID")
        .select("UserID", COUNTRY, F.explode(taking_part).alias("sessions"), variants.alias("variants"))
        .select("UserID", COUNTRY, "sessions", F.inline("variants"))
        .groupBy("repeats", "sessions", "UserID", COUNTRY).agg(*[F.sum(c).alias(c) for c in names])
    )


def _shares(counts: DataFrame, units: str, factors) -> DataFrame:
    """One share per unit, counting and factor: ``counting, repeats, sessions, units, UserCountry3, factor, p``."""
    cells = F.array(*[
        F.struct(F.lit(mode).alias("counting"), F.lit(f.name).alias("factor"),
                 F.col(f"{mode}_{f.name}").alias("k"), F.col(f"n_{f.name}").alias("n"))
        for mode in COUNTINGS for f in factors])
    long = counts.select("repeats", "sessions", F.lit(units).alias("units"), COUNTRY, F.inline(cells)).where("n > 0")
    return long.select(*CHOICES, COUNTRY, "factor", safe_ratio(F.col("k"), F.col("n")).alias("p"))


def conclusion_robustness(counts: DataFrame, countries: DataFrame, factors=SIX_FACTORS) -> DataFrame:
    """``counting, repeats, sessions, units, factor, cluster_a, cluster_b, difference, p_value`` from ``choice_counts``.

    ``difference`` is the mean share of ``cluster_a`` minus that of ``cluster_b``. A
    respondent belongs to the country that most of the rows kept name, ties to the
    smallest code. ``p_value`` is the Welch test's and NULL where that has no value.
    """
    sums = [F.sum(c).alias(c) for c in counts.columns if c not in ("repeats", "sessions", "UserID", COUNTRY)]
    by_country = counts.where(F.col(COUNTRY).isNotNull()).groupBy("repeats", "sessions", COUNTRY).agg(*sums)
    rank = F.when(F.col(COUNTRY).isNotNull(), F.struct(-F.col("rows"), F.col(COUNTRY)))
    by_respondent = counts.groupBy("repeats", "sessions", "UserID").agg(F.min(rank)[COUNTRY].alias(COUNTRY), *sums)
    shares = _shares(by_country, "countries", factors).unionByName(_shares(by_respondent, "respondents", factors))
    by = [*CHOICES, "factor"]
    summary = group_summary(shares.join(cluster_map(countries).withColumnRenamed("ISO3", COUNTRY), COUNTRY), by, "cluster")
    return welch_from_summary(summary, by, "cluster", "cluster_a", "cluster_b").select(
        *by, "cluster_a", "cluster_b", "difference", "p_value")
