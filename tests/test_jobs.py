"""Write-side jobs: the country report with fallback and mirror, the matrix report, models."""

import glob

import pytest
from pyspark.sql import functions as F

from choicelab.operators import groups, inference
from choicelab.operators import respondent_units as ru
from choicelab.operators.preferences import country_preferences, report_columns
from choicelab.plans.country_report import run_country_report
from choicelab.plans.jobs import read_text_report, write_matrix_report, write_text_report
from choicelab.sources.tables import read_clusters, read_responses, table_path
from tests.helpers import as_bag


def test_country_report_job(spark, data_root, scratch):
    base = f"{data_root}/odd"
    res = run_country_report(spark, [f"{scratch}/missing/responses.parquet", table_path(base, "responses")],
                             read_clusters(spark, base), f"{scratch}/out", f"{scratch}/mirror")
    assert res.source.endswith("responses.parquet") and res.mirrored
    want = country_preferences(read_responses(spark, base), read_clusters(spark, base))
    assert as_bag(res.report.collect()) == as_bag(want.collect())
    parts = glob.glob(f"{scratch}/out/country_preferences.csv/part-*")
    assert len(parts) == 1
    lines = open(parts[0]).read().splitlines()
    assert lines[0] == ",".join(report_columns())
    codes = [ln.split(",")[0] for ln in lines[1:]]
    assert codes == sorted(codes) and len(codes) == read_clusters(spark, base).count()
    assert len(glob.glob(f"{scratch}/mirror/country_preferences.csv/part-*")) == 1


def test_matrix_report_text(spark, scratch):
    units = spark.createDataFrame([("a", 0, "gender", 0.4, 1), ("b", 0, "gender", 0.5, 1), ("c", 1, "gender", 0.7, 1),
                                   ("d", 1, "gender", 0.8, 1)], "ISO3 string, cluster int, factor string, p double, n bigint")
    m = inference.pvalue_matrix(inference.welch_between_clusters(units), ["gender"]).drop("factor")
    write_matrix_report(m, f"{scratch}/m.md", "title")
    text = open(glob.glob(f"{scratch}/m.md/part-*")[0]).read().splitlines()
    assert text[0] == "title" and text[1].startswith("| cluster_name | West | East | South")
    assert text[3].startswith("| West | 0.0 |") and len(text) == 6
    assert as_bag(read_text_report(spark, f"{scratch}/m.md", m.schema).collect(), 17) == as_bag(m.collect(), 17)


def test_text_report_reads_back_to_the_same_values(spark, scratch):
    rows = [("b", 1e-9, None, 3), ("a", 0.1 + 0.2, True, None), ("--- c", 1.2345678901234567e-300, False, -1)]
    table = spark.createDataFrame(rows, "name string, p double, significant boolean, n int")
    write_text_report(table, f"{scratch}/r.md", "A title", ["name"])
    assert set(map(tuple, read_text_report(spark, f"{scratch}/r.md", table.schema).collect())) == set(rows)


def test_bootstrap_intervals_cover_point_and_repeat(spark, data_root):
    base = f"{data_root}/odd"
    r, c = read_responses(spark, base), read_clusters(spark, base)
    a = ru.bootstrap_preference_intervals(r, c, replicates=50, seed=3)
    rows = a.where(F.col("n") >= 30).collect()
    assert rows and all(x["lower"] <= x["upper"] for x in rows)
    inside = sum(x["lower"] - 1e-12 <= x["p"] <= x["upper"] + 1e-12 for x in rows)
    assert inside >= 0.9 * len(rows)
    b = ru.bootstrap_preference_intervals(r.repartition(5), c, replicates=50, seed=3)
    assert as_bag(a.collect()) == as_bag(b.collect())
    absent = a.where("n = 0").collect()
    assert absent and all(x["lower"] is None and x["replicates"] == 0 for x in absent)
    assert a.count() == 6 * c.select("ISO3").distinct().count()


def test_cluster_tests_with_respondents_as_units(spark, data_root):
    base = f"{data_root}/odd"
    scores = ru.user_factor_scores(read_responses(spark, base))
    tests = ru.cluster_tests_user_units(scores, read_clusters(spark, base)).collect()
    assert {(t["cluster_a"], t["cluster_b"]) for t in tests} == {(0, 1), (0, 2), (1, 2)}
    assert all(t["units_a"] >= 2 for t in tests)
    assert groups.CLUSTER_NAMES[0] == "West"


@pytest.mark.parametrize("bins", [1, 3])
def test_histogram_other_bin_counts(spark, bins):
    from choicelab.operators.distributions import density_histogram

    u = spark.createDataFrame([("a", 0, "f", 0.1, 1), ("b", 0, "f", 0.5, 1), ("c", 0, "f", 0.9, 1)],
                              "ISO3 string, cluster int, factor string, p double, n bigint")
    h = density_histogram(u, bins).collect()
    assert len(h) == bins and sum(x["count"] for x in h) == 3
    assert sum(x["density"] * (x["hi"] - x["lo"]) / bins for x in h) == pytest.approx(1.0)
