"""Deliveries with repeats, overlaps, bad rows and a stop halfway, against the report over all good panels at once."""

import pytest
from pyspark.sql import functions as F

from choicelab.operators import quality
from choicelab.sources.tables import read_clusters, read_responses
from choicelab.streaming import deliveries
from choicelab.streaming.deliveries import current_report, delivery_log, load_delivery, panel_report, rows_set_aside
from tests.helpers import as_bag, response_rows


def listed(spark):
    return spark.createDataFrame([("AAA", 0), ("BBB", 1), ("BBB", 1)], "ISO3 string, Cluster int")


def intervention(spark, store):
    return {r.ISO3: (r.k, r.n, r.respondents) for r in current_report(spark, store).where("factor = 'intervention'").collect()}


def test_overlapping_deliveries_give_the_report_of_all_rows(spark, data_root, scratch):
    rows, countries = read_responses(spark, f"{data_root}/odd"), read_clusters(spark, f"{data_root}/odd")
    late = F.year("submitted_at") >= 2019
    for name, part in (("late", rows.where(late)), ("half", rows.where(F.month("submitted_at") > 6)), ("all", rows)):
        assert load_delivery(spark, scratch, name, part, countries)
    good = quality.dedupe_panels(rows.where(quality.failure_reason().isNull()))
    got = {(r.ISO3, r.factor): r for r in current_report(spark, scratch).collect()}
    want = panel_report(good, countries).collect()
    assert as_bag(got.values()) == as_bag(want)
    people = good.where("ScenarioType = 'Gender'").groupBy("UserCountry3").agg(F.count("*"), F.count_distinct("UserID")).collect()
    for country, n, respondents in people:
        if (country, "gender") in got:
            assert (got[country, "gender"].n, got[country, "gender"].respondents) == (n, respondents)
    log = {r.delivery: r for r in delivery_log(spark, scratch).collect()}
    assert sum(r.new for r in log.values()) == good.count()
    assert all(r.received == r.new + r.repeated + r.set_aside for r in log.values())


def test_log_and_rows_set_aside(spark, scratch):
    first = response_rows(spark, [
        {"ResponseID": "a", "LeftHand": "1", "UserCountry3": "AAA", "Saved": "1", "Intervention": "1"},
        {"ResponseID": "a", "LeftHand": "1.0", "UserCountry3": "AAA", "Saved": "1", "Intervention": "1"},
        {"ResponseID": "b", "UserCountry3": "AAA", "Saved": "7"},
    ])
    load_delivery(spark, scratch, "one", first, listed(spark))
    load_delivery(spark, scratch, "two", first, listed(spark))
    assert not load_delivery(spark, scratch, "two", first, listed(spark))
    log = delivery_log(spark, scratch).orderBy("number").select("delivery", "received", "new", "repeated", "set_aside").collect()
    assert [tuple(r) for r in log] == [("one", 3, 1, 1, 1), ("two", 3, 0, 2, 1)]
    assert sorted((r.delivery, r.ResponseID, r.reason) for r in rows_set_aside(spark, scratch).collect()) == [
        ("one", "b", "Saved"), ("two", "b", "Saved")]
    assert intervention(spark, scratch) == {"AAA": (1, 1, 1), "BBB": (0, 0, 0)}


def test_a_load_that_stopped_halfway_counts_once(spark, scratch, monkeypatch):
    row = {"UserCountry3": "AAA", "Saved": "1", "Intervention": "0"}
    load_delivery(spark, scratch, "one", response_rows(spark, [{"ResponseID": "a", **row}]), listed(spark))
    second = response_rows(spark, [{"ResponseID": "b", "UserID": "u2", **row}])

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(deliveries, "panel_report", stop)  # its panels are written by then
        with pytest.raises(RuntimeError):
            load_delivery(spark, scratch, "two", second, listed(spark))
    assert intervention(spark, scratch)["AAA"] == (0, 1, 1)
    assert load_delivery(spark, scratch, "two", second, listed(spark))
    assert intervention(spark, scratch)["AAA"] == (0, 2, 2)


def test_empty_delivery(spark, scratch):
    assert current_report(spark, scratch).count() == 0
    load_delivery(spark, scratch, "none", response_rows(spark, [{}]).limit(0), listed(spark))
    assert intervention(spark, scratch) == {"AAA": (0, 0, 0), "BBB": (0, 0, 0)}
