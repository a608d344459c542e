"""Group summaries, Welch tests, p-value reports and distributions on small exact cases."""

import math

import pytest
from pyspark.sql import functions as F

from choicelab.functions.numeric import student_t_two_sided
from choicelab.operators import distributions as dist
from choicelab.operators import groups, inference

UNITS = [
    ("A1", 0, 0.40, 100), ("A2", 0, 0.50, 300), ("A3", 0, 0.60, 100),
    ("B1", 1, 0.60, 50), ("B2", 1, 0.70, 50), ("B3", 1, 0.80, 100), ("B4", 1, 0.90, 200),
    ("C1", 2, 0.25, 10), ("C2", 2, 0.75, 30),
]


@pytest.fixture(scope="module")
def units(spark):
    return spark.createDataFrame([(c, k, "gender", p, n) for c, k, p, n in UNITS],
                                 "ISO3 string, cluster int, factor string, p double, n bigint")


def test_moments_and_weighted_means(units):
    m = {r["cluster"]: r for r in groups.cluster_moments(units).collect()}
    assert m[0]["units"] == 3 and m[0]["mean"] == pytest.approx(0.5) and m[0]["std_pop"] == pytest.approx(0.081650, abs=1e-6)
    assert m[1]["std_pop"] == pytest.approx(0.111803, abs=1e-6) and m[1]["cluster_name"] == "East"
    assert m[2]["min_p"] == 0.25 and m[2]["max_p"] == 0.75
    w = {r["cluster"]: r["weighted_mean"] for r in groups.cluster_weighted_mean(units).collect()}
    assert w == pytest.approx({0: 0.5, 1: 0.8125, 2: 0.625})
    t = {r["cluster"]: (r["countries"], r["responses"]) for r in groups.cluster_totals(units).collect()}
    assert t == {0: (3, 500), 1: (4, 400), 2: (2, 40)}


def test_weights_sum_to_one(units):
    sums = groups.country_weights(units).groupBy("cluster").agg(F.sum("weight").alias("s")).collect()
    assert all(r["s"] == pytest.approx(1.0) for r in sums)


def test_welch_pairs(units):
    rows = {(r["cluster_a"], r["cluster_b"]): r for r in inference.welch_between_clusters(units).collect()}
    assert set(rows) == {(0, 1), (0, 2), (1, 2)}
    assert rows[(0, 1)]["t"] == pytest.approx(-2.886751, abs=1e-6)
    assert rows[(0, 1)]["df"] == pytest.approx(4.959184, abs=1e-6)
    assert rows[(0, 1)]["p_value"] == pytest.approx(0.034648, abs=1e-6)
    assert rows[(0, 2)]["t"] == 0 and rows[(0, 2)]["p_value"] == pytest.approx(1.0)
    assert rows[(1, 2)]["p_value"] == pytest.approx(0.494278, abs=1e-6)


def test_welch_is_null_for_single_units_and_zero_variance(spark):
    u = spark.createDataFrame([("a", 0, "f", 0.5, 1), ("b", 1, "f", 0.4, 1), ("c", 1, "f", 0.6, 1),
                               ("d", 2, "f", 0.3, 1), ("e", 2, "f", 0.3, 1)],
                              "ISO3 string, cluster int, factor string, p double, n bigint")
    rows = {(r["cluster_a"], r["cluster_b"]): r for r in inference.welch_between_clusters(u).collect()}
    assert rows[(0, 1)]["p_value"] is None and rows[(0, 1)]["units_a"] == 1
    assert rows[(1, 2)]["p_value"] is not None
    z = spark.createDataFrame([("d", 0, "f", 0.3, 1), ("e", 0, "f", 0.3, 1), ("f", 1, "f", 0.3, 1),
                               ("g", 1, "f", 0.3, 1)], u.schema)
    assert inference.welch_between_clusters(z).first()["t"] is None


@pytest.mark.parametrize("t,df,p", [
    (0.0, 5.0, 1.0), (1.0, 1.0, 0.5), (2.0, 2.0, 1 - 2 / math.sqrt(6)), (2.228138851986, 10.0, 0.05),
    (1.7, 37.3, 0.097457), (1.96, 300000.0, 0.049997), (60.0, 300000.0, 0.0),
])
def test_student_t_probabilities(spark, t, df, p):
    got = spark.createDataFrame([(t, df)], "t double, df double").select(
        student_t_two_sided(F.col("t"), F.col("df")).alias("p")).first()["p"]
    assert got == pytest.approx(p, abs=1e-6)


def test_weighted_summary_equals_expanded_values(spark):
    vals = spark.createDataFrame([("a", 0, "f", 0.2, 3), ("b", 0, "f", 0.5, 1), ("c", 1, "f", 0.9, 2),
                                  ("d", 1, "f", 0.1, 2)], "ISO3 string, cluster int, factor string, p double, draws bigint")
    expanded = vals.select("cluster", "factor", "p", F.explode(F.sequence(F.lit(1), F.col("draws"))).alias("_"))
    w = {r["cluster_a"]: r for r in inference.welch_between_clusters(vals, weight="draws").collect()}
    e = {r["cluster_a"]: r for r in inference.welch_between_clusters(expanded).collect()}
    assert w[0]["t"] == pytest.approx(e[0]["t"]) and w[0]["p_value"] == pytest.approx(e[0]["p_value"])
    assert w[0]["units_a"] == 4


def test_pvalue_matrix_and_significance(units):
    tests = inference.welch_between_clusters(units)
    m = {r["cluster_name"]: r for r in inference.pvalue_matrix(tests, ["gender", "age"]).where(
        F.col("factor") == "gender").collect()}
    assert m["West"]["West"] == 0.0 and m["West"]["East"] == m["East"]["West"]
    assert m["South"]["East"] == pytest.approx(0.494278, abs=1e-6)
    empty = inference.pvalue_matrix(tests, ["gender", "age"]).where(F.col("factor") == "age").collect()
    assert len(empty) == 3 and all(r["East"] is None or r["cluster_name"] == "East" for r in empty)
    s = {(r["cluster_a"], r["cluster_b"]): r for r in inference.significance(tests).collect()}
    assert s[(0, 1)]["significant"] is True and s[(0, 2)]["significant"] is False
    assert s[(0, 1)]["pair_min_p"] == pytest.approx(0.034648, abs=1e-6)


def test_histogram_matches_numpy(spark):
    np = pytest.importorskip("numpy")
    rng = np.random.default_rng(3)
    rows = []
    for g in range(6):
        vals = np.round(rng.uniform(0, 1, 25), 1) if g % 2 else rng.uniform(0, 1, 25)
        if g == 5:
            vals = np.full(4, 0.3)
        rows += [("x", g, "f", float(v), 1) for v in vals]
    u = spark.createDataFrame(rows, "ISO3 string, cluster int, factor string, p double, n bigint")
    got = {(r["cluster"], r["bin"]): r for r in dist.density_histogram(u, 10).collect()}
    for g in range(6):
        vals = [r[3] for r in rows if r[1] == g]
        counts, edges = np.histogram(vals, bins=10)
        dens, _ = np.histogram(vals, bins=10, density=True)
        for i in range(10):
            assert got[(g, i)]["count"] == counts[i], (g, i)
            assert got[(g, i)]["density"] == pytest.approx(dens[i])
        assert got[(g, 0)]["lo"] == pytest.approx(edges[0])


def test_normal_curve_bounds_and_grid(spark, units):
    m = groups.cluster_moments(units)
    curve = dist.normal_curve(m)
    assert curve.count() == 300
    r = curve.where((F.col("cluster") == 0) & (F.col("i") == 0)).first()
    assert r["x"] == pytest.approx(0.3)
    mu, s = 0.5, math.sqrt(2 / 300)
    assert r["density"] == pytest.approx(math.exp(-((0.3 - mu) / s) ** 2 / 2) / (s * math.sqrt(2 * math.pi)))
    b = {x["cluster"]: x for x in dist.normal_bounds(m).collect()}
    assert b[0]["lower"] == pytest.approx(0.5 - 3.090232 * s, abs=1e-6)
    g = dist.evaluation_grid(units).where(F.col("cluster") == 1).orderBy("i").collect()
    assert len(g) == 100 and g[0]["x"] == 0 and g[-1]["x"] == pytest.approx(1.0)
