"""Named studies: models of respondents, of their choices and of differences between groups.

Like ``queries``, each function takes a session and the folder of the survey tables. Tables
that a study reads more than once, and the reports it saves, lie in the folder of its run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from choicelab.functions.codes import stated_age, unstated, utc_day
from choicelab.functions.factors import SIX_FACTORS
from choicelab.functions.numeric import round_places
from choicelab.operators import cohorts, correlations, effects, groups, indicators, inference, permutation, predictions, robustness, shifts, shrinkage, tree
from choicelab.operators import preferences as prefs
from choicelab.operators import respondent_types as types_ops
from choicelab.plans import queries
from choicelab.plans.jobs import read_text_report, write_text_report
from choicelab.plans.workspace import run_folder
from choicelab.sources.tables import read_clusters, read_indices, read_responses

INDICATOR_GROUPS = 4


def _stored(df: DataFrame, folder: str, name: str) -> DataFrame:
    df.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/{name}.parquet")


def demographic_effects(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each preference moves with gender, age, politics and religion, among respondents of the same country."""
    folder = run_folder(spark, "demographic_effects")
    return effects.demographic_effects(_stored(effects.trait_counts(read_responses(spark, base_dir)), folder, "counts"))


def choice_predictions(spark: SparkSession, base_dir: str, run: str | None = None) -> DataFrame:
    """Which panel each respondent spares, predicted with and without their country, to see what geography adds.

    The losses of both predictions are saved side by side as ``losses.parquet``.
    """
    folder = run_folder(spark, "choice_predictions", run)
    scenarios = _stored(predictions.decided_scenarios(read_responses(spark, base_dir)), folder, "scenarios")
    predicted = _stored(predictions.predict_choices(scenarios), folder, "predictions")
    _stored(predictions.prediction_losses(predicted), folder, "losses")
    return predicted


def respondent_types(spark: SparkSession, base_dir: str, types: int = 3, run: str | None = None) -> DataFrame:
    """Respondents sorted into a few types by how they answer over all factors together.

    The weight and the six shares of each type are saved as ``profiles.parquet``.
    """
    folder = run_folder(spark, "respondent_types", run)
    counts = _stored(types_ops.respondent_counts(read_responses(spark, base_dir)), folder, "counts")
    weights, shares = types_ops.fit_types(counts, types)
    rows = [(i, float(w), *map(float, q)) for i, (w, q) in enumerate(zip(weights, shares))]
    schema = "type int, weight double, " + ", ".join(f"p_{f.name} double" for f in SIX_FACTORS)
    _stored(spark.createDataFrame(rows, schema).coalesce(1), folder, "profiles")
    return types_ops.assign_types(counts, weights, shares)


def cluster_permutation_tests(spark: SparkSession, base_dir: str, draws: int = 10_000) -> DataFrame:
    """Whether response-weighted cluster means differ by more than chance, with countries as units."""
    return permutation.cluster_permutation_tests(groups.usable_countries(read_responses(spark, base_dir), read_clusters(spark, base_dir)), draws)


def adjusted_significance(spark: SparkSession, base_dir: str, run: str | None = None) -> DataFrame:
    """Which preferences differ between clusters and between development groups, allowing for the number of tests.

    The table is saved as the text report ``significance.md`` and read back.
    """
    folder = run_folder(spark, "adjusted_significance", run)
    countries = read_clusters(spark, base_dir)
    shares = _stored(groups.country_counts_long(read_responses(spark, base_dir)).withColumnRenamed("UserCountry3", "ISO3"), folder, "shares")
    clusters = groups.cluster_map(countries).select(F.lit("cluster").alias("grouping"), "ISO3", F.col("cluster").alias("group"))
    scores = indicators.indicator_scores(read_indices(spark, base_dir), countries)
    developed = indicators.percentile_groups(scores, INDICATOR_GROUPS).select(F.col("indicator").alias("grouping"), "ISO3", "group")
    units = clusters.unionByName(developed).join(shares, "ISO3")
    keys = ["grouping", "factor"]
    means = units.groupBy(*keys, "group").agg(F.avg("p").alias("mean"))
    side = lambda x: means.withColumnsRenamed({"group": f"group_{x}", "mean": f"mean_{x}"})
    tests = inference.welch_pairs(units, keys, "group").join(side("a"), [*keys, "group_a"]).join(side("b"), [*keys, "group_b"])
    tests = tests.select(*keys, "group_a", "group_b", (F.col("mean_a") - F.col("mean_b")).alias("difference"), "p_value")
    table = permutation.adjust_for_many_tests(tests)
    write_text_report(table, f"{folder}/significance.md", "Differences between groups of countries", [*keys, "group_a", "group_b"])
    return read_text_report(spark, f"{folder}/significance.md", table.schema)


def preference_change_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """The dates on which a preference shifted, per country and in the whole survey (country NULL)."""
    folder = run_folder(spark, "preference_change_points")
    days = read_responses(spark, base_dir).withColumn("day", utc_day("submitted_at"))
    keys = ["UserCountry3", "day"]
    daily = _stored(prefs.to_long(prefs.answer_counts(days, keys), keys), folder, "daily")
    everyone = daily.groupBy("day", "factor").agg(F.sum("k").alias("k"), F.sum("n").alias("n")).withColumn("UserCountry3", F.lit(None).cast("string"))
    return shifts.change_points(daily.where("UserCountry3 IS NOT NULL").unionByName(everyone))


def shrunken_country_preferences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Country shares drawn towards the level of all countries, the more so the fewer their answers."""
    answers = prefs.answer_counts(read_responses(spark, base_dir).where("UserCountry3 IS NOT NULL"), ["UserCountry3"]).withColumnRenamed("UserCountry3", "ISO3")
    listed = read_clusters(spark, base_dir).select("ISO3").distinct().join(answers, "ISO3", "left").fillna(0)
    folder = run_folder(spark, "shrunken_country_preferences")
    return shrinkage.shrink_shares(_stored(prefs.to_long(listed, ["ISO3"]).select("ISO3", "factor", "k", "n"), folder, "counts"))


def demographic_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """Preference shares for every combination of country, gender, age band and education, with all subtotals."""
    stated = lambda c: F.when(~unstated(c), F.lower(F.trim(c)))
    band = (F.floor(stated_age("Review_age") / 10) * 10).cast("int")
    rows = read_responses(spark, base_dir).withColumns(
        {"country": F.col("UserCountry3"), "gender": stated("Review_gender"), "age_band": band, "education": stated("Review_education")})
    return prefs.preference_cube(rows, ["country", "gender", "age_band", "education"])


def factor_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether the six preferences go together, among respondents and among countries."""
    responses, countries = read_responses(spark, base_dir), read_clusters(spark, base_dir)
    counts = prefs.preference_counts(responses, ["UserID"])
    respondents = counts.select(*[F.try_divide(F.col(f"k_{f.name}"), F.col(f"n_{f.name}")).alias(f"p_{f.name}") for f in SIX_FACTORS])
    listed = prefs.country_preferences(responses, countries.select("ISO3").distinct())
    levels = [correlations.share_correlations(units).select(F.lit(level).alias("level"), "*") for level, units in (("respondent", respondents), ("country", listed))]
    return levels[0].unionByName(levels[1])


def indicator_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether countries' preferences rise or fall with each development indicator."""
    scores = indicators.indicator_scores(read_indices(spark, base_dir), read_clusters(spark, base_dir))
    scores = scores.groupBy("indicator", "ISO3").agg(F.min("score").alias("score"))
    shares = groups.country_counts_long(read_responses(spark, base_dir)).withColumnRenamed("UserCountry3", "ISO3")
    return correlations.rank_correlations(scores.join(shares, "ISO3"), ["indicator", "factor"], "score", "p")


def preferences_over_time_by_age_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the preferences of each age band change over the survey's years, to tell ageing from change of mind."""
    band = (F.floor(stated_age("Review_age") / 10) * 10).cast("int")
    rows = read_responses(spark, base_dir).withColumns({"age_band": band, "year": F.year(utc_day("submitted_at"))})
    return cohorts.changes_by_year(rows.where("age_band IS NOT NULL"), "age_band")


def country_tree(spark: SparkSession, base_dir: str) -> DataFrame:
    """The backbone of the cultural map: the fewest and shortest links that join all countries by likeness of preferences."""
    pairs = queries.country_preference_distance(spark, base_dir).where("distance IS NOT NULL")
    folder = run_folder(spark, "country_tree")
    rounded = pairs.withColumn("distance", round_places(F.col("distance"), 9))
    return tree.shortest_links(rounded, "ISO3_a", "ISO3_b", "distance", lambda df, name: _stored(df, folder, name))


def conclusion_robustness(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cluster comparison under all combinations of four analysis choices, to see which conclusions depend on them."""
    counts = robustness.choice_counts(read_responses(spark, base_dir))
    stored = _stored(counts, run_folder(spark, "conclusion_robustness"), "counts")
    return robustness.conclusion_robustness(stored, read_clusters(spark, base_dir))
