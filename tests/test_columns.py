"""Column steps and the single-factor share."""

import pytest

from choicelab.operators import columns
from choicelab.operators.preferences import factor_preference
from tests.helpers import response_rows


@pytest.fixture(scope="module")
def rows(spark):
    return response_rows(spark, [
        dict(UserCountry3="A", Saved="1", ScenarioType="Utilitarian", AttributeLevel="More", Review_gender="male"),
        dict(UserCountry3="A", Saved="0", ScenarioType="Utilitarian", AttributeLevel="Less", Review_gender="null"),
        dict(UserCountry3="A", Saved="1.0", ScenarioType="Utilitarian", AttributeLevel="Less", Review_gender=""),
        dict(UserCountry3="A", Saved=None, ScenarioType="Utilitarian", AttributeLevel="More", Review_gender=None),
    ])


def test_projection_and_rename(rows):
    assert columns.project_columns(rows).columns == list(columns.ANALYSIS_COLUMNS)
    assert len(columns.project_columns(rows, "profile").columns) == 14
    assert columns.project_columns(rows, "Saved").columns == ["Saved"]
    assert columns.rename_columns(rows.select("Saved", "UserID"), {"Saved": "s"}).columns == ["s", "UserID"]
    assert columns.rename_columns(rows.select("Saved", "UserID"), ["a", "b"]).columns == ["a", "b"]


def test_cast_and_filters(rows, spark):
    typed = columns.cast_codes(rows, ["Saved"]).select("Saved").collect()
    assert [r[0] for r in typed] == [1, 0, 1, None]
    assert columns.filter_stated(rows, ["Review_gender"]).count() == 1
    long = spark.createDataFrame([("a", 0.5, 3), ("b", None, 0), ("c", 0.1, 0)], "k string, p double, n long")
    assert [r["k"] for r in columns.drop_unusable_groups(long).collect()] == ["a"]


@pytest.mark.parametrize("mode,k", [("paired", 2), ("first_arm", 1), ("first_arm_unscoped", 1)])
def test_single_factor_share(rows, mode, k):
    r = factor_preference(rows, "util", mode, places=4).first()
    assert (r["k"], r["n"], r["default_level"]) == (k, 4, "More")
    assert r["p"] == round(k / 4, 4)
