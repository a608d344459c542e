"""Correlations, changes over the years and types of CSV columns against direct computations."""

import datetime as dt
import math
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from choicelab.operators.correlations import rank_correlations
from choicelab.plans import queries, studies
from choicelab.sources.typed_csv import column_types, load_typed_csv


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def pearson(x, y):
    return float(np.corrcoef(x, y)[0, 1]) if len(x) > 1 and len({*x}) > 1 and len({*y}) > 1 else None


def test_factor_correlations_equal_a_direct_computation(spark, folder):
    shares = {"respondent": defaultdict(dict), "country": defaultdict(dict)}
    for r in queries.user_factor_scores(spark, folder).collect():
        shares["respondent"][r.factor][r.UserID] = r.p
    for r in queries.preferences_long(spark, folder).where("p IS NOT NULL").collect():
        shares["country"][r.factor][r.ISO3] = r.p
    want = {}
    for level, own in shares.items():
        for a, b in combinations(sorted(own), 2):
            if both := sorted(own[a].keys() & own[b].keys()):
                want[level, a, b] = (len(both), pearson([own[a][u] for u in both], [own[b][u] for u in both]))
    got = {(r.level, r.factor_a, r.factor_b): (r.units, r.correlation) for r in studies.factor_correlations(spark, folder).collect()}
    assert got.keys() == want.keys()
    for key, (units, r) in want.items():
        assert got[key] == (units, r if r is None else pytest.approx(r, abs=1e-9))


def test_rank_correlations_of_ties_and_small_groups(spark):
    rows = [("a", x, y) for x, y in [(1, 2), (2, 2), (2, 5), (3, 7), (9, 6)]]
    rows += [("up", x, x**3) for x in range(5)] + [("flat", x, 1) for x in range(5)] + [("two", 1, 2), ("two", 2, 1)]
    got = {r.g: tuple(r)[1:] for r in rank_correlations(spark.createDataFrame([(g, float(x), float(y)) for g, x, y in rows], "g string, x double, y double"), ["g"], "x", "y").collect()}
    # Ranks 1, 2.5, 2.5, 4, 5 and 1.5, 1.5, 3, 5, 4; with 3 degrees of freedom the t tail has a closed form.
    r = pearson([1, 2.5, 2.5, 4, 5], [1.5, 1.5, 3, 5, 4])
    t = r * math.sqrt(3 / (1 - r * r)) / math.sqrt(3)
    tail = 1 - 2 / math.pi * (math.atan(t) + t / (1 + t * t))
    assert got["a"] == (5, pytest.approx(r), pytest.approx(tail))
    assert got["up"] == (5, 1.0, 0.0)
    assert got["flat"] == (5, None, None) and got["two"] == (2, None, None)


def test_indicator_correlations_use_each_country_once(spark, folder):
    got = studies.indicator_correlations(spark, folder)
    assert got.columns == ["indicator", "factor", "countries", "correlation", "p_value"]
    rows = got.collect()
    assert len(rows) == len({(r.indicator, r.factor) for r in rows}) > 0
    assert all(-1 <= r.correlation <= 1 and 0 <= r.p_value <= 1 for r in rows if r.correlation is not None)


def test_changes_by_year_equal_a_direct_computation(spark, folder):
    got = {(r.age_band, r.year, r.factor): r for r in studies.preferences_over_time_by_age_band(spark, folder).collect()}
    bands = {(r.age_band, r.factor): (r.k, r.n) for r in queries.preferences_by_age_band(spark, folder).where("age_band IS NOT NULL").collect()}
    sums = defaultdict(lambda: np.zeros(2, int))
    for (band, _, factor), r in got.items():
        sums[band, factor] += (r.k, r.n)
    assert {key: tuple(map(int, s)) for key, s in sums.items()} == bands

    # The intervention factor counts every row, favoured if the spared side is the one of the swerve.
    own = defaultdict(lambda: defaultdict(lambda: np.zeros(2)))
    number = lambda t: float(t) if t and t.strip().replace(".", "", 1).isdigit() else None
    for r in queries._responses(spark, folder).select("UserID", "Review_age", "Saved", "Intervention", "submitted_at").collect():
        age = (r.Review_age or "").strip(" ")
        if age.isascii() and age.isdigit() and 1 <= int(age) <= 120:
            year = r.submitted_at.astimezone(dt.timezone.utc).year
            saved, swerve = number(r.Saved), number(r.Intervention)
            own[int(age) // 10 * 10, year][r.UserID] += (saved in (0, 1) and saved == swerve, 1)
    for (band, year), users in own.items():
        start = own[band, min(y for b, y in own if b == band)]
        n, n0 = (sum(u[1] for u in x.values()) for x in (users, start))
        p, p0 = (sum(u[0] for u in x.values()) / m for x, m in ((users, n), (start, n0)))
        error = lambda x, u, p, n: (x[u][0] - p * x[u][1]) / n if u in x else 0.0
        variance = sum((error(users, u, p, n) - error(start, u, p0, n0)) ** 2 for u in {*users, *start})
        r = got[band, year, "intervention"]
        assert (r.n, r.p, r.change) == (n, pytest.approx(p), pytest.approx(p - p0))
        assert r.std_error == pytest.approx(math.sqrt(variance), abs=1e-7)


def test_csv_types_are_found_and_applied(spark, scratch):
    columns = {
        "whole": ["1", " -2 ", "+3", "NA"], "big": ["1", "99999999999999999999", "", "2"], "real": ["1", ".5", "2e3", "null"],
        "when": ["2017-03-01T12:00:00Z", "2017-03-01 12:00", "", ""], "day": ["2017-03-01", "", "", ""], "mixed": ["1", "2017-03-01T12:00:00Z", "", ""],
        "text": ["nan", " x ", "", "1"], "none": ["", "NA", "null", " "], "index": ["1", "2", "3", ".."], "a.b": ["1", "2", "3", "4"],
    }
    raw = spark.createDataFrame([*zip(*columns.values())], ", ".join(f"`{c}` string" for c in columns))
    raw.write.options(header=True, emptyValue="", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(f"{scratch}/made.csv")
    report = load_typed_csv(spark, {"made": f"{scratch}/made.csv"}, f"{scratch}/tables")
    assert {r.column_name: (r.data_type, r.filled, r.missing) for r in report.collect()} == {
        "whole": ("bigint", 3, 1), "big": ("double", 3, 1), "real": ("double", 3, 1), "when": ("timestamp", 2, 2), "day": ("string", 1, 3),
        "mixed": ("string", 2, 2), "text": ("string", 3, 1), "none": ("string", 0, 4), "index": ("string", 4, 0), "a.b": ("bigint", 4, 0)}
    table = spark.read.parquet(f"{scratch}/tables/made.parquet")
    assert dict(table.dtypes)["when"] == "timestamp"
    assert sorted((r.whole is None, r.whole, r.real, r.text) for r in table.collect()) == [(False, -2, 0.5, " x "), (False, 1, 1.0, "nan"), (False, 3, 2000.0, None), (True, None, None, "1")]
    assert [tuple(r) for r in column_types(raw.select("whole").limit(0)).collect()] == [("whole", "string", 0, 0)]
