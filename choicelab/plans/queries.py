"""Named queries over a folder holding the survey tables.

Each function takes a session and the folder holding ``responses.parquet``,
``country_clusters.parquet`` and ``country_indices.parquet`` and returns a
DataFrame. Jobs that write keep their output under a new run folder of the
session's checkpoint root. Parameters the report fixes (a country, a cap, a
seed) are module constants below.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from choicelab.functions.factors import FITNESS, SPECIES
from choicelab.operators import distributions as dist
from choicelab.operators import groups, indicators, inference, quality, respondents, sampling, selection
from choicelab.operators import preferences as prefs
from choicelab.operators import respondent_units as units_ops
from choicelab.plans import jobs
from choicelab.plans.country_report import run_country_report
from choicelab.plans.workspace import run_folder
from choicelab.sources.tables import read_clusters, read_indices, read_responses, table_path
from choicelab.streaming import preferences as streams
from choicelab.streaming import visits as visit_streams

# Parameters of the named queries.
EXAMPLE_COUNTRY = "MEN"
EXAMPLE_SCENARIO_TYPE = "Gender"
EXAMPLE_FACTOR = "gender"
PREFIX_SIZE = 10_000
COUNTRY_CAP = 10_000
REPORT_CAP = 39_000
PERIOD_CUT = dt.datetime(2018, 6, 1, tzinfo=dt.timezone.utc)
SAMPLE_FRACTION = 0.1
SEED = 42
EXTRACT_LINES = 10_000
HISTOGRAM_BINS = 10
INDICATOR_GROUPS = 4
COMPARISON_FACTOR = "gender"

ROW_COLUMNS = ("ResponseID", "LeftHand", "UserID", "UserCountry3", "Saved", "submitted_at")


def _responses(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_responses(spark, base_dir)


def _report(spark: SparkSession, base_dir: str, mode: str = "paired") -> DataFrame:
    return prefs.country_preferences(_responses(spark, base_dir), read_clusters(spark, base_dir), mode=mode)


def _units(spark: SparkSession, base_dir: str) -> DataFrame:
    return groups.usable_countries(_responses(spark, base_dir), read_clusters(spark, base_dir))


# ---- country preferences -------------------------------------------------


def country_preferences(spark: SparkSession, base_dir: str, staging_dir: str | None = None) -> DataFrame:
    """Flagship report: six factor shares per listed country, saved as CSV and mirrored.

    The responses are looked up first in ``staging_dir``, if given, and then in the
    shared table, the first that exists being read.
    """
    run = run_folder(spark, "country_preferences")
    result = run_country_report(
        spark,
        [table_path(d, "responses") for d in (staging_dir, base_dir) if d],
        read_clusters(spark, base_dir),
        f"{run}/report",
        f"{run}/mirror",
    )
    return result.report


def country_preferences_first_arm(spark: SparkSession, base_dir: str) -> DataFrame:
    """Country report counting only the first (default-saved) arm."""
    return _report(spark, base_dir, "first_arm")


def country_preferences_unscoped(spark: SparkSession, base_dir: str) -> DataFrame:
    """Country report whose numerator counts first-arm rows whether eligible or not."""
    return _report(spark, base_dir, "first_arm_unscoped")


def complete_countries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Country report rows with a sample for every factor."""
    return prefs.complete_countries(_report(spark, base_dir))


def rounded_preferences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Country report with shares rounded to four places."""
    return prefs.rounded(_report(spark, base_dir), 4)


def preferences_long(spark: SparkSession, base_dir: str) -> DataFrame:
    """Country report in long form."""
    return prefs.report_long(_report(spark, base_dir))


def factor_preferences_all_modes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole-survey preference per factor under the three counting modes."""
    return prefs.all_modes(_responses(spark, base_dir))


def custom_factor_preferences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Country preferences for the species and fitness factors."""
    return prefs.custom_factor_preferences(_responses(spark, base_dir), read_clusters(spark, base_dir),
                                           (SPECIES, FITNESS))


def capped_country_preferences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Country report over at most the earliest 39,000 rows of each country."""
    capped = sampling.earliest_per_group(_responses(spark, base_dir), "UserCountry3", REPORT_CAP)
    return prefs.country_preferences(capped, read_clusters(spark, base_dir))


def append_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Country reports before and after a cut time, stacked with every row kept."""
    cut = F.lit(PERIOD_CUT).cast("timestamp")
    period = F.when(F.col("submitted_at") < cut, F.lit("before")).when(F.col("submitted_at") >= cut, F.lit("after"))
    return prefs.country_preferences_by_period(_responses(spark, base_dir), read_clusters(spark, base_dir), period,
                                               ["before", "after"])


def daily_country_preferences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Preference shares per UTC day, country and factor."""
    from choicelab.functions.codes import utc_day

    r = _responses(spark, base_dir).where(F.col("UserCountry3").isNotNull()).withColumn(
        "day", utc_day("submitted_at"))
    return prefs.group_preferences(r, ["day", "UserCountry3"])


def preferences_by_gender(spark: SparkSession, base_dir: str) -> DataFrame:
    """Preference shares per stated respondent gender."""
    from choicelab.functions.codes import unstated

    g = F.when(~unstated("Review_gender"), F.lower(F.trim(F.col("Review_gender"))))
    r = _responses(spark, base_dir).withColumn("gender", g)
    return prefs.group_preferences(r, ["gender"])


def preferences_by_age_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """Preference shares per ten-year band of stated age."""
    from choicelab.functions.codes import stated_age

    band = (F.floor(stated_age("Review_age") / 10) * 10).cast("int")
    r = _responses(spark, base_dir).withColumn("age_band", band)
    return prefs.group_preferences(r, ["age_band"])


def preferences_by_device(spark: SparkSession, base_dir: str) -> DataFrame:
    """Preference shares per answering device."""
    return prefs.group_preferences(_responses(spark, base_dir), ["Template"])


def preferences_by_education(spark: SparkSession, base_dir: str) -> DataFrame:
    """Preference shares per stated education level (trimmed, lower-cased; unstated is NULL)."""
    from choicelab.functions.codes import unstated

    edu = F.when(~unstated("Review_education"), F.lower(F.trim(F.col("Review_education"))))
    return prefs.group_preferences(_responses(spark, base_dir).withColumn("education", edu), ["education"])


def _slider_band(column: str):
    """Fifth of a 0-to-1 slider: band ``b`` holds ``[b/5, (b+1)/5)``, 1 in the last band, else NULL."""
    v = F.trim(F.col(column)).try_cast("double")
    return F.when((v >= 0) & (v <= 1), F.least(F.floor(v * 5), F.lit(4)).cast("int"))


def preferences_by_political_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """Preference shares per fifth of the political slider (0 conservative to 1 progressive).

    Values outside [0, 1] or unreadable are unstated (NULL band).
    """
    band = _slider_band("Review_political")
    return prefs.group_preferences(_responses(spark, base_dir).withColumn("political_band", band),
                                   ["political_band"])


#: Income bands from the lowest, as the survey names them.
INCOME_BANDS = ("under5k", "5k-10k", "10k-15k", "15k-25k", "25k-35k", "35k-50k", "50k-80k", "80k-100k", "over100k")


def preferences_by_income_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """Preference shares per stated income band, with the band's position from the lowest."""
    from choicelab.functions.codes import unstated

    band = F.when(~unstated("Review_income"), F.lower(F.trim(F.col("Review_income"))))
    position = F.array_position(F.array(*[F.lit(b) for b in INCOME_BANDS]), F.col("income_band"))
    shares = prefs.group_preferences(_responses(spark, base_dir).withColumn("income_band", band), ["income_band"])
    return shares.select("income_band", F.when(position > 0, position).cast("int").alias("position"), "factor", "k", "n", "p")


def country_preference_distance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Euclidean distance between the six shares of each two listed countries, NULL if either lacks one.

    The pairs are bounded by the country list.
    """
    shares = [F.col(f"p_{name}") for name in _factor_names()]
    points = _report(spark, base_dir).dropDuplicates(["ISO3"]).select("ISO3", F.array(*shares).alias("at"))
    a, b = (points.select(F.col("ISO3").alias(f"ISO3_{x}"), F.col("at").alias(x)) for x in "ab")
    squares = F.transform(F.arrays_zip("a", "b"), lambda p: (p["a"] - p["b"]) * (p["a"] - p["b"]))
    distance = F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x))
    return a.join(b, F.col("ISO3_a") < F.col("ISO3_b")).select("ISO3_a", "ISO3_b", distance.alias("distance"))


def preferences_by_religiosity_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """Preference shares per fifth of the religiosity slider (0 not religious to 1 very religious)."""
    band = _slider_band("Review_religious")
    return prefs.group_preferences(_responses(spark, base_dir).withColumn("religiosity_band", band),
                                   ["religiosity_band"])


def preferences_by_scenario_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Preference shares by the scenario's position in its session (1 to 13, else NULL).

    Shows whether answers drift as a session goes on.
    """
    from choicelab.functions.codes import whole_code

    order = whole_code("ScenarioOrder")
    pos = F.when((order >= 1) & (order <= 13), order)
    return prefs.group_preferences(_responses(spark, base_dir).withColumn("scenario_order", pos), ["scenario_order"])


def standardised_country_preferences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Country preferences as they would be with the whole survey's mix of gender and age."""
    from choicelab.functions.codes import stated_age, unstated

    gender = F.when(~unstated("Review_gender"), F.lower(F.trim(F.col("Review_gender"))))
    band = (F.floor(stated_age("Review_age") / 10) * 10).cast("int")
    rows = _responses(spark, base_dir).withColumns({"gender": gender, "age_band": band})
    return prefs.standardised(rows.where("gender IS NOT NULL AND age_band IS NOT NULL"), ["gender", "age_band"])


def spared_side_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per country, how often the left panel is the one spared, to check for a position bias.

    Over scenarios with two panels and exactly one spared; ``left_share`` near 0.5
    means the side of the screen does not sway choices.
    """
    pairs = quality.pair_panels(_responses(spark, base_dir))
    decided = pairs.where((F.col("panels") == 2) & (F.col("left_saved") + F.col("right_saved") == 1))
    return decided.groupBy("UserCountry3").agg(
        F.count("*").alias("scenarios"),
        F.count_if(F.col("left_saved") == 1).alias("left_spared"),
    ).withColumn("left_share", F.col("left_spared") / F.col("scenarios"))


def preferences_by_cluster(spark: SparkSession, base_dir: str) -> DataFrame:
    """Preference shares pooled over each country cluster's respondents."""
    return groups.group_preferences_pooled(_responses(spark, base_dir), read_clusters(spark, base_dir))


def user_factor_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per respondent and factor: counts, share and most frequent country."""
    return units_ops.user_factor_scores(_responses(spark, base_dir))


# ---- cluster comparison --------------------------------------------------


def usable_countries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listed countries with a cluster and a sample, per factor."""
    return _units(spark, base_dir)


def country_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each usable country's share of its cluster's responses."""
    return groups.country_weights(_units(spark, base_dir))


def cluster_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return groups.cluster_totals(_units(spark, base_dir))


def cluster_weighted_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    return groups.cluster_weighted_mean(_units(spark, base_dir))


def cluster_moments(spark: SparkSession, base_dir: str) -> DataFrame:
    return groups.cluster_moments(_units(spark, base_dir))


def welch_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """Welch tests between clusters on unweighted country shares."""
    return inference.welch_between_clusters(_units(spark, base_dir))


def _factor_names() -> list[str]:
    from choicelab.functions.factors import SIX_FACTORS

    return [f.name for f in SIX_FACTORS]


def pvalue_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return inference.pvalue_matrix(welch_means(spark, base_dir), _factor_names())


def significance_by_factor(spark: SparkSession, base_dir: str) -> DataFrame:
    return inference.significance(welch_means(spark, base_dir))


def _saved_matrix(tests: DataFrame, run: str, name: str, title: str, factor: str = COMPARISON_FACTOR) -> DataFrame:
    """The p-value matrix of one factor, saved as a text report and read back."""
    matrix = inference.pvalue_matrix(tests, [factor]).drop("factor")
    jobs.write_matrix_report(matrix, f"{run}/{name}.md", f"Welch p-values, {factor}, {title}")
    return jobs.read_text_report(tests.sparkSession, f"{run}/{name}.md", matrix.schema)


def cluster_comparison_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gender-factor p-value matrix between clusters, saved as a text report."""
    tests = inference.welch_between_clusters(_units(spark, base_dir).where(F.col("factor") == COMPARISON_FACTOR))
    return _saved_matrix(tests, run_folder(spark, "cluster_comparison_means"), "matrix", "country means")


def weighted_resample(spark: SparkSession, base_dir: str) -> DataFrame:
    """Response-weighted draws of country shares, as draw counts per country."""
    return sampling.weighted_resample(_units(spark, base_dir), SEED).select(
        "cluster", "factor", "ISO3", "p", "n", "draws")


def weighted_resample_units(spark: SparkSession, base_dir: str) -> DataFrame:
    """One response-weighted draw per country of each cluster."""
    return sampling.weighted_resample(_units(spark, base_dir), SEED, per_unit=True).select(
        "cluster", "factor", "ISO3", "p", "n", "weight", "draws")


def welch_resampled(spark: SparkSession, base_dir: str) -> DataFrame:
    """Welch tests between clusters on the weighted draws of country shares.

    The draws are frequency weights, so the test sees every draw without one row
    per draw. With as many draws as responses the standard errors shrink with the
    number of responses, not countries, and p-values come out near 0.
    """
    draws = sampling.weighted_resample(_units(spark, base_dir), SEED)
    return inference.welch_between_clusters(draws, weight="draws")


def cluster_comparison_resampled(spark: SparkSession, base_dir: str) -> DataFrame:
    """The resampling comparison of the gender factor as a named p-value matrix, saved as a text report."""
    draws = sampling.weighted_resample(_units(spark, base_dir).where(F.col("factor") == COMPARISON_FACTOR), SEED)
    tests = inference.welch_between_clusters(draws, weight="draws")
    return _saved_matrix(tests, run_folder(spark, "cluster_comparison_resampled"), "matrix", "response-weighted draws")


def comparison_reports(spark: SparkSession, base_dir: str, factor: str = COMPARISON_FACTOR, run: str | None = None) -> DataFrame:
    """Both comparisons of a factor, on country shares and on weighted draws, as text reports read back cell by cell.

    The reports are ``means.md`` and ``draws.md`` in the folder of ``run``.
    """
    folder = run_folder(spark, "comparison_reports", run)
    _units(spark, base_dir).where(F.col("factor") == factor).write.mode("overwrite").parquet(f"{folder}/units.parquet")
    units = spark.read.parquet(f"{folder}/units.parquet")
    means = _saved_matrix(inference.welch_between_clusters(units), folder, "means", "country means", factor)
    drawn = inference.welch_between_clusters(sampling.weighted_resample(units, SEED), weight="draws")
    draws = _saved_matrix(drawn, folder, "draws", "response-weighted draws", factor)

    def cells(matrix: DataFrame, value: str) -> DataFrame:
        names = [c for c in matrix.columns if c != "cluster_name"]
        return matrix.unpivot("cluster_name", names, "column_cluster", value).withColumnRenamed("cluster_name", "row_cluster")

    return cells(means, "p_means").join(cells(draws, "p_draws"), ["row_cluster", "column_cluster"])


def density_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return dist.density_histogram(_units(spark, base_dir), HISTOGRAM_BINS)


def normal_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    return dist.normal_curve(groups.cluster_moments(_units(spark, base_dir)))


def normal_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    return dist.normal_bounds(groups.cluster_moments(_units(spark, base_dir)))


def evaluation_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    return dist.evaluation_grid(_units(spark, base_dir))


def cluster_tests_user_units(spark: SparkSession, base_dir: str) -> DataFrame:
    """Welch tests between clusters with respondents as units."""
    scores = units_ops.user_factor_scores(_responses(spark, base_dir))
    return units_ops.cluster_tests_user_units(scores, read_clusters(spark, base_dir))


def variance_by_geography(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shares of the variance between respondents that clusters and countries account for, per factor."""
    scores = units_ops.user_factor_scores(_responses(spark, base_dir))
    return units_ops.variance_by_geography(scores, read_clusters(spark, base_dir))


def bootstrap_preference_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Poisson-bootstrap intervals of each listed country's factor shares."""
    return units_ops.bootstrap_preference_intervals(_responses(spark, base_dir), read_clusters(spark, base_dir),
                                                    seed=SEED)


# ---- indicators ------------------------------------------------------------


def indicator_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return indicators.indicator_scores(read_indices(spark, base_dir), read_clusters(spark, base_dir))


def indicator_percentile_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    return indicators.percentile_groups(indicator_scores(spark, base_dir), INDICATOR_GROUPS)


def indicator_group_tests(spark: SparkSession, base_dir: str) -> DataFrame:
    return indicators.indicator_group_tests(_responses(spark, base_dir),
                                            indicator_percentile_groups(spark, base_dir))


# ---- loading and quality -----------------------------------------------------


def ingest_responses(spark: SparkSession, base_dir: str, run: str | None = None) -> DataFrame:
    """Typed, country-partitioned responses written by the ingest job, read back; repeating a named ``run`` replaces its output."""
    folder = run_folder(spark, "ingest_responses", run)
    return jobs.ingest_responses(spark, table_path(base_dir, "responses"), folder).typed


def quarantine_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.quarantined(_responses(spark, base_dir)).select(
        "ResponseID", "UserID", "ScenarioOrder", "Saved", "Intervention", "PedPed", "Barrier",
        "CrossingSignal", "LeftHand", "reason")


def dedupe_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.dedupe_panels(_responses(spark, base_dir))


def pair_panels(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.pair_panels(_responses(spark, base_dir))


def session_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.session_summary(_responses(spark, base_dir))


def data_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.data_quality_report(_responses(spark, base_dir))


def head_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """A trial extract of the first rows, written under its derived name and read back.

    The table folder is treated as read-only, so the extract is written to a run
    folder instead of beside the source.
    """
    run = run_folder(spark, "head_extract")
    back, _ = jobs.write_head_extract(spark, table_path(base_dir, "responses"), EXTRACT_LINES, run)
    return back


def export_responses_by_country(spark: SparkSession, base_dir: str, run: str | None = None) -> DataFrame:
    """Responses written partitioned by country and read back unchanged; repeating a named ``run`` replaces its output."""
    folder = run_folder(spark, "export_responses_by_country", run)
    back = jobs.export_by_country(_responses(spark, base_dir), f"{folder}/responses_by_country.parquet")
    return back.select("ResponseID", "LeftHand", "UserID", "UserCountry3", "Saved", "Review_age", "submitted_at")


# ---- respondents -------------------------------------------------------------


def _profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return respondents.user_profiles(_responses(spark, base_dir))


def user_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return _profiles(spark, base_dir)


def demographic_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return respondents.demographic_counts(_profiles(spark, base_dir))


def users_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    return respondents.users_by_country(_profiles(spark, base_dir))


def top_countries(spark: SparkSession, base_dir: str) -> DataFrame:
    return respondents.top_countries(respondents.users_by_country(_profiles(spark, base_dir)))


def user_mean_saved(spark: SparkSession, base_dir: str) -> DataFrame:
    return respondents.user_mean_saved(_responses(spark, base_dir))


def stated_age_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return respondents.stated_age_distribution(_profiles(spark, base_dir))


def distinct_users_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    return respondents.distinct_users_by_country(_responses(spark, base_dir))


def approx_distinct_users_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    return respondents.approx_distinct_users_by_country(_responses(spark, base_dir))


def approx_age_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return respondents.approx_age_quantiles(_profiles(spark, base_dir))


def retest_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far respondents repeat their first session's answers in their second, per factor."""
    return respondents.retest_agreement(_responses(spark, base_dir))


def respondent_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """About a tenth of the rows, seeded and independent of partitioning."""
    return sampling.row_sample(_responses(spark, base_dir), SAMPLE_FRACTION, SEED).select(*ROW_COLUMNS)


def respondent_profiling(spark: SparkSession, base_dir: str) -> DataFrame:
    """The profiling flow on a tenth of the rows: sample, profiles, tallies, top countries.

    The demographic tallies are saved beside the run; the top countries are returned.
    """
    sample = sampling.row_sample(_responses(spark, base_dir), SAMPLE_FRACTION, SEED)
    run = run_folder(spark, "respondent_profiling")
    respondents.user_profiles(sample).write.mode("overwrite").parquet(f"{run}/profiles.parquet")
    profiles = spark.read.parquet(f"{run}/profiles.parquet")
    respondents.demographic_counts(profiles).write.mode("overwrite").parquet(f"{run}/demographics.parquet")
    return respondents.top_countries(respondents.users_by_country(profiles))


# ---- row selections ------------------------------------------------------------


def country_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return selection.country_rows(_responses(spark, base_dir), EXAMPLE_COUNTRY)


def scenario_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return selection.scenario_rows(_responses(spark, base_dir), EXAMPLE_SCENARIO_TYPE).select(
        "ResponseID", "LeftHand", "ScenarioType", "AttributeLevel", "Saved", "UserCountry3")


def legality_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return selection.legality_rows(_responses(spark, base_dir)).select(
        "ResponseID", "LeftHand", "PedPed", "CrossingSignal", "Saved", "UserCountry3")


def intervention_agreement_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return selection.intervention_agreement_rows(_responses(spark, base_dir)).select(
        "ResponseID", "LeftHand", "Saved", "Intervention", "UserCountry3")


def favoured_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return prefs.favoured_rows(_responses(spark, base_dir), EXAMPLE_FACTOR).select(
        "ResponseID", "LeftHand", "ScenarioType", "AttributeLevel", "Saved", "UserCountry3")


def factor_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    flags = prefs.factor_flags(_responses(spark, base_dir))
    cols = ["ResponseID", "LeftHand"]
    for f in _factor_names():
        cols += [f"eligible_{f}", f"favours_{f}"]
    return flags.select(*cols)


def row_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return selection.row_count(_responses(spark, base_dir))


def limit_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return sampling.limit_rows(_responses(spark, base_dir), PREFIX_SIZE).select(*ROW_COLUMNS)


def cap_per_country(spark: SparkSession, base_dir: str) -> DataFrame:
    return sampling.earliest_per_group(_responses(spark, base_dir), "UserCountry3", COUNTRY_CAP).select(
        *ROW_COLUMNS)


# ---- streams -------------------------------------------------------------------


def _stream_settings(spark: SparkSession, base_dir: str, job: str, named: str | None) -> streams.StreamSettings:
    """A named run goes on where it stopped, as its table and its checkpoint are found again."""
    run = run_folder(spark, job, named)
    # A brace glob names the one file while letting the file source treat its folder as the stream.
    source = f"{base_dir.rstrip('/')}/{{responses.parquet}}"
    return streams.StreamSettings(source, f"{run}/table", f"{run}/checkpoint")


def streaming_country_preferences(spark: SparkSession, base_dir: str, run: str | None = None) -> DataFrame:
    s = _stream_settings(spark, base_dir, "streaming_country_preferences", run)
    streams.run_to_end(streams.start_country_preferences(spark, s))
    return streams.country_preferences_result(spark, s.table_dir)


def streaming_daily_preferences(spark: SparkSession, base_dir: str, run: str | None = None) -> DataFrame:
    s = _stream_settings(spark, base_dir, "streaming_daily_preferences", run)
    streams.run_to_end(streams.start_daily_preferences(spark, s))
    return streams.daily_preferences_result(spark, s.table_dir)


def streaming_distinct_users(spark: SparkSession, base_dir: str, run: str | None = None) -> DataFrame:
    s = _stream_settings(spark, base_dir, "streaming_distinct_users", run)
    streams.run_to_end(streams.start_distinct_users(spark, s))
    return streams.distinct_users_result(spark, s.table_dir)


def streaming_sessions(spark: SparkSession, base_dir: str, run: str | None = None) -> DataFrame:
    """Respondents' visits, found from the times of their answers as these arrive."""
    s = _stream_settings(spark, base_dir, "streaming_sessions", run)
    streams.run_to_end(visit_streams.start_visits(spark, s))
    return visit_streams.visits_result(spark, s.table_dir)
