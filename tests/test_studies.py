"""Models of respondents and their choices against direct fits on small tables, and on planted cases."""

import datetime as dt
import math
import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from choicelab.operators import effects, permutation, predictions, shrinkage
from choicelab.operators import respondent_types as types_ops
from choicelab.plans import queries, studies
from tests.helpers import response_rows


def panels(scenario, user, country, left_spared, **more):
    """Both panels of a made-up gender scenario, the man on the left."""
    both = {"ResponseID": scenario, "UserID": user, "UserCountry3": country, "ScenarioType": "Gender", **more}
    return [{**both, "LeftHand": "1", "AttributeLevel": "Male", "Saved": str(int(left_spared)), "Intervention": "1"},
            {**both, "LeftHand": "0", "AttributeLevel": "Female", "Saved": str(int(not left_spared)), "Intervention": "0"}]


def direct_fit(rows):
    """Slopes and clustered errors of y on x with a column for each country; rows hold user, country, x and y."""
    countries = sorted({c for _, c, _, _ in rows})
    x = np.array([[*x, *(c == own for c in countries)] for _, own, x, _ in rows], float)
    y = np.array([y for *_, y in rows], float)
    beta = np.linalg.lstsq(x, y, rcond=None)[0]
    inverse, scores = np.linalg.inv(x.T @ x), defaultdict(lambda: 0)
    for (user, *_), own, left in zip(rows, x, y - x @ beta):
        scores[user] = scores[user] + own * left
    cov = inverse @ sum(np.outer(s, s) for s in scores.values()) @ inverse
    return beta[:4], np.sqrt(np.diag(cov))[:4]


def test_demographic_effects_equal_a_direct_fit(spark):
    rng, rows, expected = random.Random(4), [], []
    for u in range(60):
        country = rng.choice(["AAA", "AAA", "BBB", "CCC"])
        for s in range(rng.randint(1, 4)):
            age, politics, faith, male = rng.randint(18, 80), rng.randint(0, 10) / 10, rng.randint(0, 10) / 10, rng.random() < 0.5
            traits = {"Review_age": f" {age} ", "Review_political": str(politics), "Review_religious": str(faith), "Review_gender": " Male" if male else "female"}
            spared = rng.random() < 0.3 + 0.4 * male
            rows += panels(f"r{u}-{s}", f"u{u}", country, spared, **traits)
            expected += [(f"u{u}", country, (male, age, politics, faith), spared)] * 2
    # Rows that lack a trait or a country take no part.
    rows += panels("x1", "u1", None, True, **traits) + panels("x2", "u2", "AAA", True, **{**traits, "Review_gender": "other"})
    rows += panels("x3", "u3", "AAA", True, **{**traits, "Review_political": "1.2"}) + panels("x4", "u4", "AAA", True, **{**traits, "Review_age": "old"})
    got = {(r.factor, r.predictor): r for r in effects.demographic_effects(effects.trait_counts(response_rows(spark, rows))).collect()}
    assert {f for f, _ in got} == {"gender", "intervention"}
    slopes, errors = direct_fit(expected)
    for i, trait in enumerate(effects.TRAITS):
        row = got["gender", trait]
        assert (row.coefficient, row.std_error) == pytest.approx((slopes[i], errors[i]), rel=1e-8)
        assert (row.n, row.users) == (len(expected), 60)


def test_demographic_effects_without_variation_are_null(spark):
    traits = {"Review_age": "30", "Review_political": "0.1", "Review_religious": "0.3", "Review_gender": "male"}
    rows = [p for i in range(9) for p in panels(f"r{i}", f"u{i % 3}", "AAA", i % 2, **traits)]
    got = effects.demographic_effects(effects.trait_counts(response_rows(spark, rows))).collect()
    assert len(got) == 8 and {(r.coefficient, r.std_error, r.n, r.users) for r in got} == {(None, None, 18, 3)}
    assert effects.demographic_effects(effects.trait_counts(response_rows(spark, []))).count() == 0


def test_choice_predictions_beat_the_level_table(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = {r.ResponseID: r for r in studies.choice_predictions(spark, folder).collect()}
    scenarios = predictions.decided_scenarios(studies.read_responses(spark, folder)).collect()
    assert len(got) == len(scenarios) and all(0 < p < 1 for r in got.values() for p in (r.p_base, r.p_country))
    cells = defaultdict(list)
    for s in scenarios:
        cells[s.left_level, s.right_level].append(s.left_spared)
    table = -sum(n * math.log(n / len(v)) for v in cells.values() for n in (sum(v), len(v) - sum(v)) if n) / len(scenarios)
    for column in ("p_base", "p_country"):
        loss = -np.mean([math.log(r[column] if r.left_spared else 1 - r[column]) for r in got.values()])
        assert loss <= table + 0.01


def test_choice_predictions_ignore_own_answers(spark):
    """Whoever answers otherwise than all others is predicted like the others."""
    rows = [p for i in range(200) for p in panels(f"r{i}", f"u{i}", "AAA" if i % 2 else None, True)]
    rows += [p for i in range(13) for p in panels(f"own{i}", "odd", "BBB", False)] + panels("lone", "u1", "AAA", True)[:1]
    rows += panels("r1", "u1", "AAA", True)
    got = predictions.predict_choices(predictions.decided_scenarios(response_rows(spark, rows))).collect()
    assert len(got) == 213 and all(r.p_base > 0.9 and r.p_country > 0.9 for r in got if r.ResponseID.startswith("own"))
    losses = predictions.prediction_losses(predictions.predict_choices(predictions.decided_scenarios(response_rows(spark, rows)))).first()
    assert losses.scenarios == 213 and losses.loss_base > 0


def likelihood(k, n, weights, shares):
    fit = k @ np.log(shares).T + (n - k) @ np.log1p(-shares).T + np.log(weights)
    return np.logaddexp.reduce(fit, axis=1).mean()


def test_respondent_types_recover_planted_types(spark):
    rng = np.random.default_rng(8)
    planted = np.array([[0.9, 0.8, 0.9, 0.5, 0.7, 0.9], [0.2, 0.3, 0.9, 0.5, 0.2, 0.1], [0.5, 0.9, 0.1, 0.9, 0.9, 0.5]])
    own = rng.choice(3, 3000, p=[0.5, 0.3, 0.2])
    n = rng.integers(0, 9, (3000, 6))
    k = rng.binomial(n, planted[own])
    columns = [c for pair in zip(types_ops.K, types_ops.N) for c in pair]
    rows = [(f"u{i}", *[int(x) for pair in zip(k[i], n[i]) for x in pair]) for i in range(3000)]
    counts = spark.createDataFrame(rows, "UserID string, " + ", ".join(f"{c} long" for c in columns))
    weights, shares = types_ops.fit_types(counts)
    order = [int(np.abs(shares - p).sum(axis=1).argmin()) for p in planted]
    assert sorted(order) == [0, 1, 2]
    assert np.abs(shares[order] - planted).max() < 0.06 and np.abs(weights[order] - [0.5, 0.3, 0.2]).max() < 0.03
    found = types_ops.assign_types(counts, weights, shares).toPandas().pivot(index="UserID", columns="type", values="probability")
    assert np.allclose(found.sum(axis=1), 1)
    hit = found.loc[[f"u{i}" for i in range(3000)]].to_numpy()[:, order].argmax(axis=1) == own
    assert hit.mean() > 0.85


def test_overlapping_types_are_fitted_in_few_passes(spark, monkeypatch):
    rng = np.random.default_rng(3)
    planted = np.array([[0.7, 0.6, 0.8, 0.5, 0.6, 0.7], [0.4, 0.5, 0.7, 0.5, 0.4, 0.4]])
    n = rng.integers(0, 7, (2000, 6))
    k = rng.binomial(n, planted[rng.choice(2, 2000)])
    table = {"UserID": [f"u{i}" for i in range(2000)]} | {c: x[:, f] for x, names in ((k, types_ops.K), (n, types_ops.N)) for f, c in enumerate(names)}
    start = np.full(2, 0.5), np.array([np.full(6, 0.55), np.full(6, 0.5)])
    found, plain, last, fit = start, 0, -np.inf, likelihood(k, n, *start)
    while fit - last >= types_ops.LEAST_GAIN:
        chance, _ = types_ops.memberships(k, n, *found)
        found = types_ops.next_types(np.column_stack([chance.sum(axis=0), chance.T @ k, chance.T @ n]), 2000)
        last, fit, plain = fit, likelihood(k, n, *found), plain + 1
    passes, following = [], types_ops.next_types
    monkeypatch.setattr(types_ops, "start_types", lambda *_: start)
    monkeypatch.setattr(types_ops, "next_types", lambda *a: passes.append(1) or following(*a))
    got = types_ops.fit_types(spark.createDataFrame(pd.DataFrame(table)), 2)
    assert likelihood(k, n, *got) > fit - 1e-5
    assert len(passes) < 0.8 * plain


def test_respondent_types_keep_every_respondent(spark, data_root):
    folder = f"{data_root}/odd"
    got = studies.respondent_types(spark, folder, run="types-test").toPandas()
    users = studies.read_responses(spark, folder).select("UserID").distinct().count()
    assert len(got) == 3 * users and np.allclose(got.groupby("UserID").probability.sum(), 1)
    counts = types_ops.respondent_counts(studies.read_responses(spark, folder)).toPandas().set_index("UserID").sort_index()
    k, n = counts[types_ops.K].to_numpy(float), counts[types_ops.N].to_numpy(float)
    chance = got.pivot(index="UserID", columns="type", values="probability").sort_index().to_numpy()
    shares = np.clip((chance.T @ k) / (chance.T @ n), 1e-12, 1 - 1e-12)
    fit = likelihood(k, n, chance.mean(axis=0), shares)
    assert fit > max(likelihood(k, n, *types_ops.start_types(k, n, 3, seed)) for seed in range(3)) - 0.002


def test_an_answer_counts_once_per_scenario(spark):
    rows = panels("r1", "u1", "AAA", True) + panels("r1", "u1", "AAA", True) + panels("r2", "u1", "AAA", False)[:1]
    got = types_ops.respondent_counts(response_rows(spark, rows)).first()
    assert (got.k_gender, got.n_gender, got.n_util) == (1, 2, 0)


UNITS = "ISO3 string, cluster int, factor string, p double, n long"


def test_permutation_tests_match_all_divisions(spark):
    rng = np.random.default_rng(2)
    units = [(f"c{i}", i % 2 + (i == 8), f, float(rng.random() / 2 + 0.3 * (i % 2) * (f == "age")), int(rng.integers(1, 90))) for f in ("age", "util") for i in range(9)]
    got = permutation.cluster_permutation_tests(spark.createDataFrame(units, UNITS), 4000).collect()
    again = permutation.cluster_permutation_tests(spark.createDataFrame(units[::-1], UNITS).repartition(5), 4000).collect()
    assert sorted(got) == sorted(again) and len(got) == 2
    for r in got:
        own = [(c, p, n) for _, c, f, p, n in units if f == r.factor]
        mean = lambda rows: sum(p * n for _, p, n in rows) / sum(n for *_, n in rows)
        gap = lambda inside: mean([own[i] for i in inside]) - mean([x for i, x in enumerate(own) if i not in inside])
        actual = gap([i for i, x in enumerate(own) if x[0] == 0])
        every = [abs(gap(i)) >= abs(actual) - 1e-12 for i in combinations(range(9), r.units_a)]
        share = sum(every) / len(every)
        assert (r.cluster_a, r.cluster_b, r.units_a, r.units_b) == (0, 1, 4, 5)
        assert r.difference == pytest.approx(actual) and abs(r.p_value - share) <= 0.001 + 5 * math.sqrt(share * (1 - share) / 4000)


def test_adjusted_p_values_equal_a_worked_example(spark):
    ps = [0.01, 0.04, 0.04, 0.03, 0.5, None]
    tests = spark.createDataFrame(list(enumerate(ps)), "id int, p_value double")
    got = {r.id: (r.adjusted_p, r.significant) for r in permutation.adjust_for_many_tests(tests, 0.05).collect()}
    # Five tests: 5 * 0.01 / 1; the three from 0.03 on share 5 * 0.04 / 4.
    expected = {0: (0.05, False), 1: (0.05, False), 2: (0.05, False), 3: (0.05, False), 4: (0.5, False), 5: (None, None)}
    assert {i: (p and round(p, 12), s) for i, (p, s) in got.items()} == expected


def test_significance_report_agrees_with_its_tests(spark, data_root):
    folder = f"{data_root}/odd"
    got = {(r.grouping, r.factor, r.group_a, r.group_b): r for r in studies.adjusted_significance(spark, folder).collect()}
    single = {("cluster", r.factor, r.cluster_a, r.cluster_b): r.p_value for r in queries.welch_means(spark, folder).collect()}
    single |= {(r.indicator, r.factor, r.group_a, r.group_b): r.p_value for r in queries.indicator_group_tests(spark, folder).collect()}
    assert {k: r.p_value for k, r in got.items()} == pytest.approx(single)
    assert all(r.adjusted_p >= r.p_value for r in got.values() if r.p_value is not None)


def brute_segments(k, n, penalty):
    """The best cut of a short series among all there are, as (cost, segments, cuts)."""
    best = None
    for m in range(len(k)):
        for cuts in combinations(range(1, len(k)), m):
            edges, cost = [0, *cuts, len(k)], 0.0
            for a, b in zip(edges, edges[1:]):
                hit, total = sum(k[a:b]), sum(n[a:b])
                cost += penalty - sum(x * math.log(x / total) for x in (hit, total - hit) if x)
            if best is None or cost < best[0] - 1e-9:
                best = (cost, [0, *cuts])
    return best[1]


def test_shrunken_shares_are_nearer_to_the_truth(spark):
    rng = np.random.default_rng(3)
    truth = rng.beta(12, 8, 150)
    n = rng.integers(0, 30, 150)
    k = rng.binomial(n, truth)
    counts = spark.createDataFrame([(f"c{i}", "age", int(k[i]), int(n[i])) for i in range(150)] + [("c0", "util", 0, 0)], "ISO3 string, factor string, k long, n long")
    got = {(r.ISO3, r.factor): r for r in shrinkage.shrink_shares(counts).collect()}
    shrunk = np.array([got[f"c{i}", "age"].p_shrunken for i in range(150)])
    raw = np.where(n > 0, k / np.maximum(n, 1), shrunk)
    assert np.square(shrunk - truth).mean() < 0.6 * np.square(raw - truth).mean()
    assert got["c0", "util"][4:] == (None, None, None)
    mean, strength = shrinkage.fit_prior(k[n > 0].astype(float), n[n > 0].astype(float))
    fit = lambda m, s: shrinkage._fits(np.array([m]), np.array([s]), k, n)[0]
    assert all(fit(mean, strength) >= fit(mean + a, strength * b) for a in (-0.01, 0, 0.01) for b in (0.9, 1, 1.1))
    assert abs(mean - 0.6) < 0.05


@pytest.mark.parametrize("k, expected", [([0, 0], 0.0), ([4, 7], 1.0)])
def test_unanimous_countries_share_one_level(k, expected):
    assert shrinkage.fit_prior(np.array(k, float), np.array([4.0, 7.0]))[0] == expected
