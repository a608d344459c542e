"""Physical plans: one scan for the report, no Python in the hot paths, pushed filters."""

from choicelab.operators import preferences as prefs
from choicelab.operators import selection
from choicelab.operators.respondent_units import user_factor_scores
from choicelab.sources.tables import read_clusters, read_responses


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_country_report_scans_responses_once_without_python(spark, data_root):
    base = f"{data_root}/sf0.001"
    report = prefs.country_preferences(read_responses(spark, base), read_clusters(spark, base))
    physical = _plan(report)
    scans = [ln for ln in physical.splitlines() if "FileScan parquet" in ln]
    assert len(scans) == 2 and sum("Saved" in ln for ln in scans) == 1
    assert "Python" not in physical and "ArrowEval" not in physical
    assert "HashAggregate" in physical


def test_report_reads_only_needed_columns(spark, data_root):
    base = f"{data_root}/sf0.001"
    report = prefs.country_preferences(read_responses(spark, base), read_clusters(spark, base))
    physical = _plan(report)
    assert "Review_religious" not in physical and "ExtendedSessionID" not in physical


def test_country_filter_is_pushed_to_the_scan(spark, data_root):
    rows = selection.country_rows(read_responses(spark, f"{data_root}/sf0.001"), "MEN").select("ResponseID")
    assert "PushedFilters: [IsNotNull(UserCountry3), EqualTo(UserCountry3,MEN)]" in _plan(rows)


def test_respondent_scores_have_no_python(spark, data_root):
    plan = _plan(user_factor_scores(read_responses(spark, f"{data_root}/sf0.001")))
    assert "Python" not in plan
