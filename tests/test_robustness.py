"""The cluster comparison under all analysis choices, against the single comparisons on rows filtered beforehand."""

import pytest
from pyspark.sql import functions as F

from choicelab.functions.factors import SIX_FACTORS
from choicelab.operators import groups, inference, quality, robustness
from choicelab.operators import preferences as prefs
from choicelab.operators import respondent_units as units_ops
from choicelab.sources.tables import read_clusters, read_responses
from tests.helpers import as_bag, response_rows

KEY = ["factor", "cluster_a", "cluster_b", "p_value"]


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return read_responses(spark, f"{data_root}/odd").persist(), read_clusters(spark, f"{data_root}/odd")


@pytest.fixture(scope="module")
def result(tables):
    responses, countries = tables
    return robustness.conclusion_robustness(robustness.choice_counts(responses), countries).persist()


def _rows(tables, repeats, sessions):
    rows, _ = tables
    if sessions == "complete":
        rows = rows.join(quality.session_summary(rows).where("complete"), "ExtendedSessionID", "left_semi")
    return quality.dedupe_panels(rows) if repeats == "dropped" else rows


@pytest.mark.parametrize("repeats", ["kept", "dropped"])
@pytest.mark.parametrize("sessions", ["all", "complete"])
def test_each_choice_equals_the_comparison_of_the_rows_it_keeps(tables, result, repeats, sessions):
    rows, countries = _rows(tables, repeats, sessions), tables[1]
    mine = result.where((F.col("repeats") == repeats) & (F.col("sessions") == sessions))
    respondents = units_ops.cluster_tests_user_units(units_ops.user_factor_scores(rows), countries)
    paired = mine.where("counting = 'paired'")
    assert as_bag(paired.where("units = 'respondents'").select(KEY).collect()) == as_bag(respondents.select(KEY).collect())
    for counting in ("paired", "first_arm"):
        report = prefs.country_preferences(rows, countries.select("ISO3").distinct(), SIX_FACTORS, counting)
        units = prefs.report_long(report).where("n > 0").join(groups.cluster_map(countries), "ISO3")
        want = inference.welch_between_clusters(units)
        got = mine.where((F.col("counting") == counting) & (F.col("units") == "countries"))
        assert as_bag(got.select(KEY).collect()) == as_bag(want.select(KEY).collect())
        means = {(r.factor, r.cluster): r.m for r in units.groupBy("factor", "cluster").agg(F.avg("p").alias("m")).collect()}
        for r in got.collect():
            assert r.difference == pytest.approx(means[r.factor, r.cluster_a] - means[r.factor, r.cluster_b])


def test_all_sixteen_combinations(result):
    assert result.select(*robustness.CHOICES).distinct().count() == 16


def test_no_responses(tables):
    responses, countries = tables
    assert robustness.conclusion_robustness(robustness.choice_counts(responses.limit(0)), countries).count() == 0


@pytest.mark.parametrize("places", [1, quality.MARKED_PLACES])
def test_counts_of_copies_that_disagree_and_of_missing_keys(spark, monkeypatch, places):
    monkeypatch.setattr(quality, "MARKED_PLACES", places)
    more, less = ({"ScenarioType": "Utilitarian", "AttributeLevel": level, "Saved": saved} for level, saved in (("More", "1"), ("Less", "1")))
    rows = [
        {"ResponseID": "r1", "LeftHand": "1", **more}, {"ResponseID": "r1", "LeftHand": " 1.0", **more},
        {"ResponseID": "r1", "LeftHand": "1", "ScenarioType": "Gender", "AttributeLevel": "Male", "Saved": "1"},
        {"ResponseID": "r1", "LeftHand": "0", **less}, {"ResponseID": "r1", "LeftHand": "1", "UserID": None, **more},
        {"ResponseID": "r2", "LeftHand": "-0", **less}, {"ResponseID": "r2", "LeftHand": "0", **more},
    ] + [{"ResponseID": None, "LeftHand": None, **more}] * 2 + [{"ResponseID": "r3", "ExtendedSessionID": None, **more}]
    counts = robustness.choice_counts(response_rows(spark, rows), full_length=4)
    found = {(r.repeats, r.UserID): (r.rows, r.n_util, r.paired_util, r.n_gender) for r in counts.collect()}
    assert found == {("kept", "u1"): (8, 7, 5, 1), ("dropped", "u1"): (4, 4, 3, 1), ("kept", None): (1, 1, 1, 0), ("dropped", None): (1, 1, 1, 0)}


def test_panels_without_copies_get_no_group_of_their_own(spark):
    plan = robustness.choice_counts(response_rows(spark, [{}]))._jdf.queryExecution().optimizedPlan().toString()
    grouped = [line.partition("Aggregate [")[2].partition("]") for line in plan.splitlines() if "Aggregate [" in line]
    counting = [keys for keys, _, results in grouped if "count(" in results]
    assert counting and not any("ResponseID" in keys for keys in counting)
