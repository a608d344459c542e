"""Exact small cases for the three counting modes, code reading and the country report."""

import pytest
from pyspark.sql import functions as F

from choicelab.functions.factors import SIX_FACTORS, factor_named
from choicelab.operators import preferences as prefs
from tests.helpers import response_rows

# Fourteen invented panels: two lone panels (rows 9 and 12), a missing Saved (row 11),
# 'Other' scenarios reusing utilitarian levels (rows 7-9), an unlisted and a NULL country.
CASES = [
    dict(UserCountry3="AAA", Saved="1", Intervention="1", CrossingSignal="1", PedPed="1", ScenarioType="Gender", AttributeLevel="Male"),
    dict(UserCountry3="AAA", Saved="0", Intervention="0", CrossingSignal="2", PedPed="1", ScenarioType="Gender", AttributeLevel="Female"),
    dict(UserCountry3="AAA", Saved="0", Intervention="1", CrossingSignal="0", PedPed="1", ScenarioType="Gender", AttributeLevel="Male"),
    dict(UserCountry3="AAA", Saved="1.0", Intervention="0", CrossingSignal="0", PedPed="1", ScenarioType="Gender", AttributeLevel="Female"),
    dict(UserCountry3="AAA", Saved=" 1 ", Intervention="0", CrossingSignal="2.0", PedPed="1", ScenarioType="Utilitarian", AttributeLevel="More"),
    dict(UserCountry3="AAA", Saved="0", Intervention="1", CrossingSignal="1", PedPed="1", ScenarioType="Utilitarian", AttributeLevel="Less"),
    dict(UserCountry3="AAA", Saved="1", Intervention="1", CrossingSignal="1", PedPed="0", ScenarioType="Other", AttributeLevel="More"),
    dict(UserCountry3="AAA", Saved="0", Intervention="0", CrossingSignal="0", PedPed="0", ScenarioType="Other", AttributeLevel="Less"),
    dict(UserCountry3="AAA", Saved="1", Intervention="0", CrossingSignal="1", PedPed="0", ScenarioType="Other", AttributeLevel="More"),
    dict(UserCountry3="BBB", Saved="1", Intervention="1", CrossingSignal="0", PedPed="0", ScenarioType="Age", AttributeLevel="Young"),
    dict(UserCountry3="BBB", Saved="", Intervention="0", CrossingSignal="NA", PedPed="0", ScenarioType="Age", AttributeLevel="Old"),
    dict(UserCountry3="BBB", Saved="0", Intervention="1", CrossingSignal="0", PedPed="0", ScenarioType="Social Status", AttributeLevel="Low"),
    dict(UserCountry3="ZZZ", Saved="1", Intervention="1", CrossingSignal="0", PedPed="0", ScenarioType="Age", AttributeLevel="Young"),
    dict(UserCountry3=None, Saved="1", Intervention="0", CrossingSignal="0", PedPed="0", ScenarioType="Age", AttributeLevel="Old"),
]

EXPECTED = {  # (country, factor): {mode: (k, n)}
    ("AAA", "intervention"): {"paired": (4, 9), "first_arm": (4, 9), "first_arm_unscoped": (4, 9)},
    ("AAA", "legality"): {"paired": (2, 4), "first_arm": (1, 4), "first_arm_unscoped": (3, 4)},
    ("AAA", "util"): {"paired": (2, 2), "first_arm": (1, 2), "first_arm_unscoped": (3, 2)},
    ("AAA", "gender"): {"paired": (2, 4), "first_arm": (1, 4), "first_arm_unscoped": (1, 4)},
    ("BBB", "intervention"): {"paired": (1, 3), "first_arm": (1, 3), "first_arm_unscoped": (1, 3)},
    ("BBB", "social"): {"paired": (1, 1), "first_arm": (0, 1), "first_arm_unscoped": (0, 1)},
    ("BBB", "age"): {"paired": (1, 2), "first_arm": (1, 2), "first_arm_unscoped": (1, 2)},
}


@pytest.fixture(scope="module")
def cases(spark):
    return response_rows(spark, CASES)


@pytest.fixture(scope="module")
def country_list(spark):
    return spark.createDataFrame([("AAA",), ("BBB",), ("CCC",), ("AAA",)], "ISO3 string")


@pytest.mark.parametrize("mode", ["paired", "first_arm", "first_arm_unscoped"])
def test_modes_match_hand_counts(spark, cases, country_list, mode):
    report = prefs.country_preferences(cases, country_list, mode=mode).collect()
    assert len(report) == 4  # a code listed twice is reported twice
    by_code = {}
    for r in report:
        by_code.setdefault(r["ISO3"], []).append(r)
    for code, rows in by_code.items():
        for row in rows:
            for f in SIX_FACTORS:
                k, n = EXPECTED.get((code, f.name), {}).get(mode, (0, 0))
                assert row[f"n_{f.name}"] == n, (code, f.name)
                if n == 0:
                    assert row[f"p_{f.name}"] is None
                else:
                    assert row[f"p_{f.name}"] == pytest.approx(k / n), (code, f.name, mode)


def test_report_columns_and_unlisted_countries(spark, cases, country_list):
    report = prefs.country_preferences(cases, country_list)
    assert report.columns == prefs.report_columns()
    assert {r["ISO3"] for r in report.collect()} == {"AAA", "BBB", "CCC"}


def test_long_and_wide_round_trip(spark, cases, country_list):
    report = prefs.country_preferences(cases, country_list.distinct())
    long = prefs.report_long(report)
    assert long.count() == 6 * 3
    wide = prefs.report_wide(long).select(*report.columns)
    assert sorted(map(tuple, wide.collect()), key=repr) == sorted(map(tuple, report.collect()), key=repr)


def test_flags_are_never_null(spark, cases):
    flags = prefs.factor_flags(cases)
    for f in SIX_FACTORS:
        assert flags.where(F.col(f"eligible_{f.name}").isNull() | F.col(f"favours_{f.name}").isNull()).count() == 0
    # the row with a missing Saved code is eligible for age but does not favour it
    row = flags.where(F.col("Saved") == "").first()
    assert row["eligible_age"] is True and row["favours_age"] is False


def test_all_modes_has_eighteen_rows(spark, cases):
    out = {(r["factor"], r["mode"]): r for r in prefs.all_modes(cases).collect()}
    assert len(out) == 18
    assert out[("util", "paired")]["default_level"] == "More"
    assert out[("legality", "paired")]["default_level"] is None
    assert (out[("util", "first_arm_unscoped")]["k"], out[("util", "first_arm_unscoped")]["n"]) == (3, 2)


def test_complete_and_rounded(spark, cases, country_list):
    report = prefs.country_preferences(cases, country_list)
    assert prefs.complete_countries(report).count() == 0
    r = prefs.rounded(report.where(F.col("ISO3") == "BBB"), 4).first()
    assert r["p_intervention"] == 0.3333


def test_unknown_factor_and_mode_are_errors(spark, cases):
    with pytest.raises(ValueError):
        factor_named("species_of_bird")
    with pytest.raises(ValueError):
        prefs.preference_counts(cases, ["UserCountry3"], mode="halved")


def test_custom_factors(spark, country_list):
    from choicelab.functions.factors import FITNESS, SPECIES

    rows = response_rows(spark, [
        dict(UserCountry3="AAA", Saved="1", ScenarioType="Species", AttributeLevel="Hoomans"),
        dict(UserCountry3="AAA", Saved="1", ScenarioType="Species", AttributeLevel="Pets"),
        dict(UserCountry3="AAA", Saved="0.0", ScenarioType="Fitness", AttributeLevel="Unfit"),
    ])
    out = {(r["ISO3"], r["factor"]): r for r in
           prefs.custom_factor_preferences(rows, country_list.distinct(), (SPECIES, FITNESS)).collect()}
    assert (out[("AAA", "species")]["k"], out[("AAA", "species")]["n"]) == (1, 2)
    assert (out[("AAA", "fitness")]["k"], out[("AAA", "fitness")]["n"]) == (1, 1)
    assert out[("CCC", "fitness")]["p"] is None
