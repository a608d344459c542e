"""Respondent tallies: approximate counts within their bounds, profile edge cases."""

import math

import pytest
from pyspark.sql import functions as F

from choicelab.functions.codes import stated_age
from choicelab.operators import respondents
from choicelab.sources.tables import read_responses
from tests.helpers import response_rows


def test_approx_distinct_within_five_percent(spark, data_root):
    r = read_responses(spark, f"{data_root}/sf0.01")
    exact = {x["UserCountry3"]: x["users"] for x in respondents.distinct_users_by_country(r).collect()}
    approx = {x["UserCountry3"]: x["users_estimate"] for x in respondents.approx_distinct_users_by_country(r).collect()}
    assert exact.keys() == approx.keys()
    assert all(abs(approx[k] - v) <= 0.05 * v for k, v in exact.items())


def test_age_quantiles_rank_error(spark, data_root):
    r = read_responses(spark, f"{data_root}/odd")
    prof = respondents.user_profiles(r)
    got = {x["UserCountry3"]: x for x in respondents.approx_age_quantiles(prof).collect()}
    ages = prof.select("UserCountry3", stated_age("Review_age").alias("a")).where("a IS NOT NULL").collect()
    by = {}
    for x in ages:
        by.setdefault(x["UserCountry3"], []).append(x["a"])
    for c, vals in by.items():
        vals.sort()
        m = len(vals)
        assert got[c]["m"] == m
        for q, col in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
            target = math.ceil(q * m)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got[c][col]]
            assert ranks and min(abs(rk - target) for rk in ranks) <= 0.01 * m + 1e-9


@pytest.mark.parametrize("text,age", [
    (" 27 ", 27), ("0027", 27), ("120", 120), ("121", None), ("0", None), ("34.5", None), ("1e2", None),
    ("twenty", None), ("41 years", None), ("null", None), ("", None), (None, None), ("999", None),
    ("9" * 40, None),
])
def test_stated_age(spark, text, age):
    got = spark.createDataFrame([(text,)], "a string").select(stated_age("a").alias("x")).first()["x"]
    assert got == age


def test_demographic_null_group_counts_zero(spark):
    rows = response_rows(spark, [dict(UserCountry3="A", Review_gender=None), dict(UserCountry3="A", Review_gender="null"),
                                 dict(UserCountry3="A", Review_gender="male", UserID="u2")])
    d = {(r["attribute"], r["value"]): r["profiles"] for r in
         respondents.demographic_counts(respondents.user_profiles(rows)).collect()}
    assert d[("gender", None)] == 0 and d[("gender", "null")] == 1 and d[("gender", "male")] == 1


def test_top_countries_ties_and_null_last(spark):
    users = spark.createDataFrame([("B", 30), (None, 30), ("A", 30), ("C", 21), ("D", 20)], "UserCountry3 string, users long")
    top = [(r["rank"], r["UserCountry3"]) for r in respondents.top_countries(users).collect()]
    assert top == [(1, "A"), (2, "B"), (3, None), (4, "C")]
    assert respondents.top_countries(users, limit=2).count() == 2


def test_user_mean_saved(spark):
    rows = response_rows(spark, [dict(Saved="1.0"), dict(Saved="0"), dict(Saved="NA"), dict(Saved=None),
                                 dict(UserID="u9", Saved="")])
    got = {r["UserID"]: (r["mean_saved"], r["answered"]) for r in respondents.user_mean_saved(rows).collect()}
    assert got == {"u1": (0.5, 2), "u9": (None, 0)}
    assert F is not None


def test_variance_by_geography_by_hand(spark):
    """Three countries in two clusters; with two degrees of freedom above, the F tail has a closed form."""
    from choicelab.operators.respondent_units import variance_by_geography

    shares = {"AAA": [0.0, 0.5, 0.4], "BBB": [1.0, 0.5], "CCC": [0.2, 0.4, 0.9, 1.0]}
    clusters = {"AAA": 0, "BBB": 0, "CCC": 1}
    scores = spark.createDataFrame([("age", c, p) for c, own in shares.items() for p in own] + [("age", "ZZZ", 0.1)], "factor string, UserCountry3 string, p double")
    countries = spark.createDataFrame([*clusters.items(), ("AAA", 0)], "ISO3 string, Cluster int")
    got = variance_by_geography(scores, countries).first()
    mean = lambda x: sum(x) / len(x)
    every = [p for own in shares.values() for p in own]
    cluster = {k: mean([p for c, own in shares.items() if clusters[c] == k for p in own]) for k in (0, 1)}
    b = sum(len(own) * (cluster[clusters[c]] - mean(every)) ** 2 for c, own in shares.items())
    c = sum(len(own) * (mean(own) - cluster[clusters[k]]) ** 2 for k, own in shares.items())
    w = sum((p - mean(own)) ** 2 for own in shares.values() for p in own)
    f = (b + c) / 2 / (w / 6)
    assert (got.users, got.countries, got.clusters) == (9, 3, 2)
    want = [b / (b + c + w), c / (b + c + w), w / (b + c + w), f, (1 + 2 * f / 6) ** -3]
    assert [got.cluster_share, got.country_share, got.user_share, got.f, got.p_value] == pytest.approx(want)
