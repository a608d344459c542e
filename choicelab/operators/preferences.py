"""Preference shares: how strongly a group favours the default side of each factor.

Everything here is one scan and one grouped aggregation of conditional counts,
whatever the number of groups and factors. The partial (map-side) aggregation
turns each task's rows into one row per group before the shuffle, so a country
holding a third of all rows costs no more than any other.

Wide form: ``keys..., k_<f>, n_<f>`` per factor. Long form: ``keys..., factor, k, n``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from choicelab.functions.factors import MODES, SIX_FACTORS, Factor, factor_named
from choicelab.functions.numeric import round_places, safe_ratio

COUNTRY = "UserCountry3"


def factor_flags(responses: DataFrame, factors: Sequence[Factor] = SIX_FACTORS, mode: str = "paired") -> DataFrame:
    """Add ``eligible_<f>`` and ``favours_<f>`` booleans (never NULL) for each factor."""
    cols: dict[str, Column] = {}
    for f in factors:
        cols[f"eligible_{f.name}"] = f.eligible_flag()
        cols[f"favours_{f.name}"] = f.numerator(mode)
    return responses.withColumns(cols)


def count_columns(factors: Sequence[Factor], mode: str = "paired") -> list[Column]:
    """Aggregate expressions ``k_<f>`` and ``n_<f>`` for each factor."""
    aggs: list[Column] = []
    for f in factors:
        aggs.append(F.count_if(f.numerator(mode)).alias(f"k_{f.name}"))
        aggs.append(F.count_if(f.eligible_flag()).alias(f"n_{f.name}"))
    return aggs


def preference_counts(
    responses: DataFrame,
    keys: Sequence[str | Column],
    factors: Sequence[Factor] = SIX_FACTORS,
    mode: str = "paired",
) -> DataFrame:
    """Wide counts per group: one aggregation with two conditional counts per factor."""
    if mode not in MODES:
        raise ValueError(f"unknown counting mode {mode!r}; expected one of {MODES}")
    return responses.groupBy(*keys).agg(*count_columns(factors, mode))


def answer_counts(responses: DataFrame, keys: Sequence[str], factors: Sequence[Factor] = SIX_FACTORS) -> DataFrame:
    """Wide counts per group of answers instead of rows: ``k_<f>`` and ``n_<f>`` count scenarios.

    A scenario is eligible for a factor, or favours it, if any of its panel rows does, so
    both panels and their copies count once.
    """
    flags = {f"{c}_{f.name}": f"{kind}_{f.name}" for f in factors for c, kind in (("k", "favours"), ("n", "eligible"))}
    answers = factor_flags(responses, factors).groupBy(*keys, "ResponseID").agg(*[F.bool_or(c).alias(c) for c in flags.values()])
    return answers.groupBy(*keys).agg(*[F.count_if(c).alias(name) for name, c in flags.items()])


def to_long(wide: DataFrame, keys: Sequence[str], factors: Sequence[Factor] = SIX_FACTORS,
            prefix_k: str = "k_", prefix_n: str = "n_") -> DataFrame:
    """One row per group and factor: ``keys..., factor, k, n``."""
    rows = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("factor"),
                F.col(f"{prefix_k}{f.name}").alias("k"),
                F.col(f"{prefix_n}{f.name}").alias("n"),
            )
            for f in factors
        ]
    )
    return wide.select(*keys, F.inline(rows))


def with_share(long: DataFrame) -> DataFrame:
    """Add ``p = k / n``, NULL when ``n`` is 0."""
    return long.withColumn("p", safe_ratio(F.col("k"), F.col("n")))


def group_preferences(
    responses: DataFrame,
    keys: Sequence[str],
    factors: Sequence[Factor] = SIX_FACTORS,
    mode: str = "paired",
) -> DataFrame:
    """Long preferences per group: ``keys..., factor, k, n, p`` for groups with ``n > 0``."""
    wide = preference_counts(responses, keys, factors, mode)
    return with_share(to_long(wide, list(keys), factors).where(F.col("n") > 0)).select(
        *keys, "factor", "k", "n", "p"
    )


def factor_preference(
    responses: DataFrame, factor: Factor | str, mode: str = "paired", places: int | None = None
) -> DataFrame:
    """One factor's preference over a whole frame: one row of ``factor, k, n, p`` and level names."""
    f = factor_named(factor) if isinstance(factor, str) else factor
    k = F.count_if(f.numerator(mode))
    n = F.count_if(f.eligible_flag())
    p = safe_ratio(k, n)
    if places is not None:
        p = round_places(p, places)
    return responses.agg(
        F.lit(f.name).alias("factor"), k.alias("k"), n.alias("n"), p.alias("p"),
        F.lit(f.default_level).cast("string").alias("default_level"),
        F.lit(f.other_level).cast("string").alias("other_level"),
    )


def report_columns(factors: Sequence[Factor] = SIX_FACTORS) -> list[str]:
    cols = ["ISO3"]
    for f in factors:
        cols += [f"p_{f.name}", f"n_{f.name}"]
    return cols


def country_preferences(
    responses: DataFrame,
    countries: DataFrame,
    factors: Sequence[Factor] = SIX_FACTORS,
    mode: str = "paired",
    places: int | None = None,
    empty: float | None = None,
) -> DataFrame:
    """The country report: per listed country, ``p_<f>`` and ``n_<f>`` for each factor.

    ``countries`` is the country list (column ``ISO3``); every row of it gives one
    report row, so a code listed twice is reported twice, and a listed country
    without responses gets ``n`` 0 and a NULL share (or ``empty``). Responses of
    unlisted or NULL countries are aggregated but never reach the report. The
    aggregation happens before the join, so the join sees one row per country.
    """
    counts = preference_counts(responses.where(F.col(COUNTRY).isNotNull()), [COUNTRY], factors, mode)
    joined = countries.select("ISO3").join(counts.withColumnRenamed(COUNTRY, "ISO3"), "ISO3", "left")
    out = [F.col("ISO3")]
    for f in factors:
        n = F.coalesce(F.col(f"n_{f.name}"), F.lit(0)).cast("bigint")
        p = safe_ratio(F.coalesce(F.col(f"k_{f.name}"), F.lit(0)), n, empty)
        if places is not None:
            p = round_places(p, places)
        out += [p.alias(f"p_{f.name}"), n.alias(f"n_{f.name}")]
    return joined.select(*out)


def country_preferences_by_period(
    responses: DataFrame,
    countries: DataFrame,
    period: Column,
    periods: Sequence[str],
    factors: Sequence[Factor] = SIX_FACTORS,
) -> DataFrame:
    """Country reports of several periods stacked: ``period`` then the report columns.

    ``period`` labels each response with one of ``periods`` (or NULL to leave it
    out). One aggregation keyed by period and country serves every period; each
    period reports every row of the country list.
    """
    counts = preference_counts(
        responses.where(F.col(COUNTRY).isNotNull()).withColumn("period", period).where(F.col("period").isNotNull()),
        ["period", COUNTRY], factors)
    grid = countries.select(F.explode(F.array(*[F.lit(p) for p in periods])).alias("period"), "ISO3")
    joined = grid.join(counts.withColumnRenamed(COUNTRY, "ISO3"), ["period", "ISO3"], "left")
    out = [F.col("period"), F.col("ISO3")]
    for f in factors:
        n = F.coalesce(F.col(f"n_{f.name}"), F.lit(0)).cast("bigint")
        out += [safe_ratio(F.coalesce(F.col(f"k_{f.name}"), F.lit(0)), n).alias(f"p_{f.name}"), n.alias(f"n_{f.name}")]
    return joined.select(*out)


def complete_countries(report: DataFrame, factors: Sequence[Factor] = SIX_FACTORS) -> DataFrame:
    """Keep report rows whose every factor has a non-empty sample."""
    cond = F.lit(True)
    for f in factors:
        cond = cond & (F.col(f"n_{f.name}") > 0)
    return report.where(cond)


def rounded(report: DataFrame, places: int = 4, factors: Sequence[Factor] = SIX_FACTORS) -> DataFrame:
    """Round every share of a report to ``places`` decimals, halves to even."""
    return report.withColumns({f"p_{f.name}": round_places(F.col(f"p_{f.name}"), places) for f in factors})


def report_long(report: DataFrame, factors: Sequence[Factor] = SIX_FACTORS) -> DataFrame:
    """The report in long form: ``ISO3, factor, p, n``, one row per report row and factor."""
    rows = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("factor"),
                F.col(f"p_{f.name}").alias("p"),
                F.col(f"n_{f.name}").alias("n"),
            )
            for f in factors
        ]
    )
    return report.select("ISO3", F.inline(rows))


def report_wide(long: DataFrame, factors: Sequence[Factor] = SIX_FACTORS) -> DataFrame:
    """Lay long ``ISO3, factor, p, n`` rows side by side as ``p_<f>``, ``n_<f>``."""
    aggs = []
    for f in factors:
        aggs.append(F.max(F.when(F.col("factor") == f.name, F.col("p"))).alias(f"p_{f.name}"))
        aggs.append(F.max(F.when(F.col("factor") == f.name, F.col("n"))).alias(f"n_{f.name}"))
    return long.groupBy("ISO3").agg(*aggs)


def all_modes(responses: DataFrame, factors: Sequence[Factor] = SIX_FACTORS) -> DataFrame:
    """Whole-survey preference per factor under every counting mode, with level names.

    One global aggregation computes the eligible count and the three numerators of
    every factor at once.
    """
    aggs = []
    for f in factors:
        aggs.append(F.count_if(f.eligible_flag()).alias(f"n_{f.name}"))
        for i, m in enumerate(MODES):
            aggs.append(F.count_if(f.numerator(m)).alias(f"k{i}_{f.name}"))
    totals = responses.agg(*aggs)
    rows = []
    for f in factors:
        for i, m in enumerate(MODES):
            rows.append(
                F.struct(
                    F.lit(f.name).alias("factor"),
                    F.lit(m).alias("mode"),
                    F.col(f"k{i}_{f.name}").alias("k"),
                    F.col(f"n_{f.name}").alias("n"),
                    F.lit(f.default_level).cast("string").alias("default_level"),
                    F.lit(f.other_level).cast("string").alias("other_level"),
                )
            )
    return totals.select(F.inline(F.array(*rows))).select(
        "factor", "mode", "k", "n", safe_ratio(F.col("k"), F.col("n")).alias("p"), "default_level", "other_level"
    )


def favoured_rows(responses: DataFrame, factor: str) -> DataFrame:
    """Rows that are eligible for ``factor`` and favour its default side."""
    f = factor_named(factor)
    return responses.where(f.numerator("paired"))


def custom_factor_preferences(
    responses: DataFrame, countries: DataFrame, factors: Sequence[Factor]
) -> DataFrame:
    """Long country preferences (``ISO3, factor, k, n, p``) for caller-defined factors."""
    counts = preference_counts(responses.where(F.col(COUNTRY).isNotNull()), [COUNTRY], factors)
    joined = countries.select("ISO3").join(counts.withColumnRenamed(COUNTRY, "ISO3"), "ISO3", "left")
    long = to_long(joined, ["ISO3"], factors)
    return long.select(
        "ISO3",
        "factor",
        F.coalesce("k", F.lit(0)).cast("bigint").alias("k"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
    ).withColumn("p", safe_ratio(F.col("k"), F.col("n")))


def standardised(responses: DataFrame, strata: Sequence[str], factors: Sequence[Factor] = SIX_FACTORS) -> DataFrame:
    """Country shares directly standardised to the mix of ``strata`` over all countries.

    A stratum weighs as much as its share of all eligible rows. ``p_standardised`` is the
    weighted mean of the country's own shares per stratum, over the strata in which it
    has eligible rows; ``coverage`` is the weight of those. Everything after the one
    aggregation of the responses works on counts.
    """
    counts = preference_counts(responses.where(F.col(COUNTRY).isNotNull()), [COUNTRY, *strata], factors)
    cells = to_long(counts, [COUNTRY, *strata], factors).where(F.col("n") > 0)
    stratum, whole = Window.partitionBy("factor", *strata), Window.partitionBy("factor")
    weighted = cells.withColumn("w", F.sum("n").over(stratum) / F.sum("n").over(whole))
    share = F.sum(F.col("w") * F.col("k") / F.col("n")) / F.sum("w")
    return weighted.groupBy(COUNTRY, "factor").agg(
        F.sum("n").alias("n"), (F.sum("k") / F.sum("n")).alias("p"), share.alias("p_standardised"), F.sum("w").alias("coverage"))


def preference_cube(responses: DataFrame, attributes: Sequence[str], factors: Sequence[Factor] = SIX_FACTORS) -> DataFrame:
    """Shares for every combination of ``attributes`` with all subtotals: ``grouped_by, attributes..., factor, k, n, p``.

    ``grouped_by`` joins the names of the attributes that a row is grouped by with '+';
    the others are NULL, and a NULL among those is a group of its own. Responses are
    counted once, at the finest level; subtotals add up those counts.
    """
    finest = preference_counts(responses, attributes, factors)
    counts = [c for c in finest.columns if c not in attributes]
    used = F.concat_ws("+", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in attributes])
    cube = finest.cube(*attributes).agg(used.alias("grouped_by"), *[F.sum(c).alias(c) for c in counts])
    keys = ["grouped_by", *attributes]
    return with_share(to_long(cube, keys, factors).where("n > 0")).select(*keys, "factor", "k", "n", "p")
