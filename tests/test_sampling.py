"""Seeded draws, samples, prefixes and per-group caps against brute-force versions."""

import datetime as dt
import math
import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from choicelab.operators import sampling
from tests.helpers import as_bag, response_rows


@pytest.fixture(scope="module")
def units(spark):
    rows = [("A1", 0, "f", 0.4, 100), ("A2", 0, "f", 0.5, 300), ("A3", 0, "f", 0.6, 5),
            ("B1", 1, "f", 0.6, 50), ("C1", 2, "f", 0.2, 7), ("C2", 2, "f", 0.9, 1)]
    return spark.createDataFrame(rows, "ISO3 string, cluster int, factor string, p double, n bigint")


def test_resample_is_exact_and_bounded(units):
    out = sampling.weighted_resample(units, seed=7).collect()
    totals = {}
    for r in out:
        totals.setdefault(r["cluster"], [0, 0])
        totals[r["cluster"]][0] += r["draws"]
        totals[r["cluster"]][1] += r["n"]
    assert all(d == n for d, n in totals.values())
    for r in out:
        big_n = totals[r["cluster"]][1]
        assert abs(r["draws"] - r["n"]) <= 6 * math.sqrt(r["n"] * (1 - r["n"] / big_n)) + 1e-9
    assert [r["draws"] for r in out if r["cluster"] == 1] == [50]


def test_resample_ignores_partitioning(units):
    a = sampling.weighted_resample(units, seed=7).select("ISO3", "draws")
    b = sampling.weighted_resample(units.repartition(5).orderBy(F.rand(1)), seed=7).select("ISO3", "draws")
    assert as_bag(a.collect()) == as_bag(b.collect())
    c = sampling.weighted_resample(units, seed=8).select("ISO3", "draws")
    assert as_bag(a.collect()) != as_bag(c.collect())


def test_resample_per_unit(units):
    out = sampling.weighted_resample(units, seed=1, per_unit=True).collect()
    per = {}
    for r in out:
        per[r["cluster"]] = per.get(r["cluster"], 0) + r["draws"]
    assert per == {0: 3, 1: 1, 2: 2}


@pytest.fixture(scope="module")
def timed(spark):
    base = dt.datetime(2018, 1, 1, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(400):
        country = "BIG" if i % 4 else ("MID" if i % 8 else None)
        # many ties in time: same second, same microsecond, and copies of one panel
        t = base + dt.timedelta(days=i // 50, seconds=(i % 50) // 5, microseconds=(i % 3))
        rows.append(dict(UserCountry3=country, submitted_at=t, ResponseID=f"r{(i * 7919) % 97:03d}",
                         LeftHand=str(i % 2)))
    rows.append(dict(UserCountry3="ONE", ResponseID="only", LeftHand="0"))
    return response_rows(spark, rows)


@pytest.mark.parametrize("cap", [0, 1, 7, 55, 137, 299, 10_000])
def test_earliest_per_group_matches_window(timed, cap):
    cols = ["UserCountry3", "submitted_at", "ResponseID", "LeftHand"]
    got = sampling.earliest_per_group(timed, "UserCountry3", cap).select(*cols)
    w = Window.partitionBy("UserCountry3").orderBy("submitted_at", "ResponseID", "LeftHand")
    want = timed.where(F.col("UserCountry3").isNotNull()).withColumn("r", F.row_number().over(w)).where(
        F.col("r") <= cap).select(*cols)
    assert as_bag(got.collect()) == as_bag(want.collect())


def test_limit_rows_takes_ordered_prefix(timed):
    allrows = timed.orderBy("submitted_at", "ResponseID", "LeftHand").collect()
    for size in (1, 11, 50, 203):
        assert as_bag(sampling.limit_rows(timed, size).collect()) == as_bag(allrows[:size])
    assert sampling.limit_rows(timed, 0).count() == 0
    assert sampling.limit_rows(timed, 10**6).count() == timed.count()


def test_row_sample_is_repeatable_and_sized(spark):
    rows = [dict(ResponseID=f"r{i % 1500}", LeftHand=str(i % 2), UserCountry3="X") for i in range(6000)]
    df = response_rows(spark, rows).drop("submitted_at").withColumn("submitted_at", F.lit(None).cast("timestamp"))
    a = sampling.row_sample(df, 0.1, seed=3)
    b = sampling.row_sample(df.repartition(7), 0.1, seed=3)
    assert as_bag(a.collect()) == as_bag(b.collect())
    n = a.count()
    assert abs(n - 600) <= 5 * math.sqrt(6000 * 0.1 * 0.9)
    # identical copies are decided independently: some keys keep one copy of two
    kept = a.groupBy("ResponseID", "LeftHand").count()
    assert kept.where("count = 1").count() > 0


def test_row_sample_ignores_files_and_formats(spark, data_root, scratch):
    from choicelab.sources.files import read_by_extension, write_by_extension
    from choicelab.sources.tables import RESPONSES_SCHEMA, read_responses

    cols = ["ResponseID", "LeftHand", "UserID"]
    r = read_responses(spark, f"{data_root}/odd")
    want = as_bag(sampling.row_sample(r, 0.1, seed=5).select(cols).collect())
    for name, parts in (("one.parquet", 1), ("four.parquet", 4), ("three.csv", 3)):
        write_by_extension(r.repartition(parts), f"{scratch}/{name}")
        copy = read_by_extension(spark, f"{scratch}/{name}", RESPONSES_SCHEMA)
        assert as_bag(sampling.row_sample(copy, 0.1, seed=5).select(cols).collect()) == want
    assert abs(len(want) - 0.1 * r.count()) <= 5 * math.sqrt(r.count() * 0.1 * 0.9)


def test_caps_and_prefixes_never_gather_raw_rows(spark, data_root):
    """With a broadcast limit below the responses' size, raw rows move only by group and second."""
    from choicelab.sources.tables import read_responses

    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "20000")
    try:
        r = read_responses(spark, f"{data_root}/odd")
        for df, keys in ((sampling.earliest_per_group(r, "UserCountry3", 50), r"UserCountry3#\d+, _sec#\d+L"), (sampling.limit_rows(r, 500), r"_sec#\d+L")):
            plan = df._jdf.queryExecution().executedPlan().toString()
            moves = re.findall(r"Exchange (\w+)\((.*?), \d+\)", plan)
            assert moves and all(kind == "hashpartitioning" and re.fullmatch(keys, by) for kind, by in moves), plan
    finally:
        spark.conf.set(limit, before)
