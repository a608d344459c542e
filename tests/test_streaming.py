"""Streams over split response files, with a restart, against the batch results."""

import os

import pytest
from pyspark.sql import functions as F

from choicelab.functions.codes import utc_day
from choicelab.operators import preferences as prefs
from choicelab.operators import respondents
from choicelab.sources.tables import read_responses
from choicelab.streaming import preferences as streams
from choicelab.streaming.upsert import current_counts, merge_batch
from tests.helpers import as_bag


@pytest.fixture(scope="module")
def split_source(spark, data_root):
    """The odd responses split by answer year into files, written in a shuffled order."""
    import tempfile

    folder = tempfile.mkdtemp(prefix="choicelab-stream-src-")
    src = read_responses(spark, f"{data_root}/odd")
    years = [r[0] for r in src.select(F.year("submitted_at")).distinct().collect()]
    for i, y in enumerate(sorted(years, key=lambda v: (v * 7) % 5)):
        src.where(F.year("submitted_at") == y).coalesce(1).write.parquet(f"{folder}/part{i}.parquet")
    return folder, src


def _settings(folder, scratch, **kw):
    return streams.StreamSettings(f"{folder}/*.parquet", f"{scratch}/table", f"{scratch}/ck", **kw)


def test_country_stream_with_restart(spark, split_source, scratch):
    folder, src = split_source
    s = _settings(folder, scratch, max_files_per_trigger=2)
    q = streams.start_country_preferences(spark, s)
    streams.run_to_end(q)
    # a restart over the same checkpoint reads nothing twice
    streams.run_to_end(streams.start_country_preferences(spark, s))
    got = streams.country_preferences_result(spark, s.table_dir)
    want = prefs.group_preferences(src.where(F.col("UserCountry3").isNotNull()), ["UserCountry3"])
    assert as_bag(got.collect()) == as_bag(want.collect())


def test_daily_stream_counts_late_rows_in_their_day(spark, data_root, scratch):
    """The responses in five files in order of arrival, in which some rows come up to 20 days late."""
    src = read_responses(spark, f"{data_root}/sf0.001")
    part = F.floor(F.col("_metadata.row_index") * 5 / src.count())
    numbered = src.withColumn("part", part)
    for i in range(5):
        numbered.where(F.col("part") == i).drop("part").write.parquet(f"{scratch}/src/p{i}.parquet")
    bounds = numbered.groupBy("part").agg(F.min("submitted_at").alias("a"), F.max("submitted_at").alias("b")).orderBy("part").collect()
    assert any(later.a < earlier.b for earlier, later in zip(bounds, bounds[1:]))
    s = _settings(f"{scratch}/src", scratch, max_files_per_trigger=1)
    streams.run_to_end(streams.start_daily_preferences(spark, s))
    got = streams.daily_preferences_result(spark, s.table_dir)
    want = prefs.group_preferences(
        src.where(F.col("UserCountry3").isNotNull()).withColumn("day", utc_day("submitted_at")), ["day", "UserCountry3"])
    assert as_bag(got.collect()) == as_bag(want.collect())


def test_csv_stream_finds_columns_by_name(spark, data_root, scratch):
    src = read_responses(spark, f"{data_root}/odd")
    src.select(*reversed(src.columns)).write.options(header=True, escape='"', timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").csv(f"{scratch}/src/a.csv")
    s = streams.StreamSettings(f"{scratch}/src/*.csv", f"{scratch}/table", f"{scratch}/ck", file_format="csv")
    streams.run_to_end(streams.start_country_preferences(spark, s))
    want = prefs.group_preferences(src.where(F.col("UserCountry3").isNotNull()), ["UserCountry3"])
    assert as_bag(streams.country_preferences_result(spark, s.table_dir).collect()) == as_bag(want.collect())


def test_daily_stream_in_arrival_order_is_complete(spark, data_root, scratch):
    src = read_responses(spark, f"{data_root}/odd")
    folder = f"{scratch}/src"
    # arrival order: each file holds one half-year, written in time order
    halves = src.select(F.floor(F.unix_seconds("submitted_at") / (182 * 86400)).alias("h")).distinct().collect()
    for i, h in enumerate(sorted(r[0] for r in halves)):
        src.where(F.floor(F.unix_seconds("submitted_at") / (182 * 86400)) == h).write.parquet(f"{folder}/p{i:03d}.parquet")
    s = streams.StreamSettings(f"{folder}/*.parquet", f"{scratch}/table", f"{scratch}/ck", max_files_per_trigger=1)
    streams.run_to_end(streams.start_daily_preferences(spark, s))
    got = streams.daily_preferences_result(spark, s.table_dir)
    want = prefs.group_preferences(
        src.where(F.col("UserCountry3").isNotNull()).withColumn("day", utc_day("submitted_at")), ["day", "UserCountry3"])
    assert as_bag(got.collect()) == as_bag(want.collect())


def test_distinct_users_stream(spark, split_source, scratch):
    folder, src = split_source
    s = _settings(folder, scratch, max_files_per_trigger=1)
    streams.run_to_end(streams.start_distinct_users(spark, s))
    got = streams.distinct_users_result(spark, s.table_dir)
    want = respondents.distinct_users_by_country(src.where(F.col("UserCountry3").isNotNull()))
    assert as_bag(got.collect()) == as_bag(want.collect())


def test_upsert_in_any_order_and_idempotent(spark, data_root, scratch):
    src = read_responses(spark, f"{data_root}/odd")
    store = f"{scratch}/store"
    month = F.month("submitted_at") % 3
    for b in (2, 0, 1):
        assert merge_batch(spark, store, src.where(month == b), f"m{b}")
    assert not merge_batch(spark, store, src.where(month == 1), "m1")
    got = current_counts(spark, store)
    want = prefs.group_preferences(src.where(F.col("UserCountry3").isNotNull()), ["UserCountry3"])
    assert as_bag(got.collect()) == as_bag(want.collect())
    # a merge that never committed is ignored
    os.makedirs(f"{store}/data/unfinished/counts")
    assert as_bag(current_counts(spark, store).collect()) == as_bag(want.collect())


def test_second_commit_of_a_version_fails(spark, data_root, scratch, monkeypatch):
    """Two merges that start from the same version: the later one is an error, not a lost batch."""
    from choicelab.streaming import upsert

    src = read_responses(spark, f"{data_root}/odd").limit(50)
    store = f"{scratch}/store"
    assert merge_batch(spark, store, src, "a")
    old = upsert.stored_counts(spark, store)
    assert merge_batch(spark, store, src, "b")
    monkeypatch.setattr(upsert, "stored_counts", lambda *_: old)
    with pytest.raises(Exception, match="exist"):
        merge_batch(spark, store, src, "c")
