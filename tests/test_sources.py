"""Round trips through every format, fallback locations and mirrored writes."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from choicelab.plans import jobs
from choicelab.sources import csv_records, files
from tests.helpers import as_bag, response_rows


@pytest.fixture(scope="module")
def rows(spark):
    t = dt.datetime(2019, 5, 4, 3, 2, 1, 123456, tzinfo=dt.timezone.utc)
    return response_rows(spark, [
        dict(UserCountry3="AAA", Saved="1", Review_age="", submitted_at=t),
        dict(UserCountry3="AAA", Saved=None, Review_age=None),
        dict(UserCountry3=None, Saved="0.0", Review_age=" 27 "),
        dict(UserCountry3="BBB", Saved="", Review_age="null"),
        # Made up for the test: an empty country, and text that CSV could break on.
        dict(UserCountry3="", Saved="1", Review_age='a "b", c\r\nd\\ \\N %0A'),
        dict(UserCountry3="CCC", Saved="1", Review_age="\\N"),
    ])


@pytest.mark.parametrize("uri,fmt", [
    ("a/b.csv", "csv"), ("a/b.v2.csv", "csv"), ("a/b.json.gz", "json"), ("x.parquet", "parquet"),
    ("s3://bucket/y.orc.zst", "orc"), ("z.csv.bz2", "csv"),
])
def test_format_from_suffix(uri, fmt):
    assert files.format_for_path(uri) == fmt


def test_unknown_suffix_is_an_error():
    with pytest.raises(ValueError):
        files.format_for_path("data.txt")


@pytest.mark.parametrize("name", ["out.parquet", "out.orc", "out.json", "out.csv", "out.csv.gz"])
def test_partitioned_round_trip_keeps_values(rows, scratch, name):
    back = jobs.export_by_country(rows, f"{scratch}/{name}")
    assert back.schema == rows.schema
    assert as_bag(back.collect()) == as_bag(rows.collect())


def test_fallback_reads_first_existing(spark, rows, scratch):
    files.write_by_extension(rows, f"{scratch}/second.parquet")
    df, used = files.read_with_fallback(spark, [f"{scratch}/first.parquet", f"{scratch}/second.parquet"])
    assert used.endswith("second.parquet") and df.count() == 6
    with pytest.raises(FileNotFoundError):
        files.read_with_fallback(spark, [f"{scratch}/none.parquet"])


def test_mirror_success_and_failure(spark, rows, scratch):
    ok = files.write_mirrored(rows, f"{scratch}/p.parquet", f"{scratch}/m.parquet")
    assert ok and spark.read.parquet(f"{scratch}/m.parquet").count() == 6
    blocker = f"{scratch}/blocker"
    with open(blocker, "w") as fh:
        fh.write("a file where the mirror folder should go")
    ok = files.write_mirrored(rows, f"{scratch}/p2.parquet", f"{blocker}/m.parquet")
    assert ok is False and spark.read.parquet(f"{scratch}/p2.parquet").count() == 6


def test_csv_report_is_one_sorted_file(spark, scratch):
    df = spark.createDataFrame([("b", 1), ("a", 2), ("c", 3)], "ISO3 string, v int")
    files.write_csv_report(df, f"{scratch}/r.csv", ["ISO3"])
    parts = [p for p in os.listdir(f"{scratch}/r.csv") if p.startswith("part-")]
    assert len(parts) == 1
    lines = open(f"{scratch}/r.csv/{parts[0]}").read().splitlines()
    assert lines == ["ISO3,v", "a,2", "b,1", "c,3"]


def test_head_extract_name_and_rows(spark, rows, scratch):
    src = f"{scratch}/answers.csv"
    files.write_by_extension(rows, src)
    back, target = jobs.write_head_extract(spark, src, 3)
    assert target == f"{scratch}/answers_3.csv"
    assert back.count() == 2
    assert jobs.extract_name("/d/responses.parquet", 10000) == "/d/responses_10000.parquet"
    with pytest.raises(TypeError):
        jobs.head_extract(rows, "10000")
    assert jobs.head_extract(rows, 1).count() == 0


def test_ingest_quarantines_and_types(spark, scratch):
    raw = response_rows(spark, [
        dict(UserCountry3="AAA", Saved="1.0", ScenarioOrder="13", LeftHand="0"),
        dict(UserCountry3="", Saved="NA", ScenarioOrder=" 2 ", LeftHand="1"),
        dict(UserCountry3="AAA", Saved="2", ScenarioOrder="1", LeftHand="1"),
        dict(UserCountry3="null", Saved="1", ScenarioOrder="14", LeftHand="1"),
    ])
    src = f"{scratch}/raw.parquet"
    raw.write.parquet(src)
    res = jobs.ingest_responses(spark, src, f"{scratch}/out")
    typed = res.typed.orderBy("ResponseID").collect()
    assert [r["Saved"] for r in typed] == [1, None]
    assert typed[1]["UserCountry3"] is None and typed[1]["ScenarioOrder"] == 2
    reasons = sorted(r["reason"] for r in res.quarantine.collect())
    assert reasons == ["Saved", "ScenarioOrder"]
    again = jobs.ingest_responses(spark, src, f"{scratch}/out")
    assert again.typed.count() == 2
    assert any(d.startswith("UserCountry3=") for d in os.listdir(res.typed_uri))


def test_csv_columns_are_found_by_name(spark, rows, scratch):
    from choicelab.sources.tables import RESPONSES_SCHEMA

    whole = rows.where("UserCountry3 <> ''")
    turned = whole.select(*reversed(whole.columns))
    files.write_by_extension(whole.where("Saved = '1'"), f"{scratch}/a.csv")
    files.write_by_extension(turned.where("Saved <> '1'"), f"{scratch}/b.csv")
    back = files.read_csv_files(spark, [f"{scratch}/a.csv", f"{scratch}/b.csv"], RESPONSES_SCHEMA)
    assert back.schema == RESPONSES_SCHEMA
    empty_is_null = whole.where("Saved IS NOT NULL").replace("", None)
    assert as_bag(back.collect()) == as_bag(empty_is_null.collect())
    files.write_by_extension(turned.drop("Saved"), f"{scratch}/c.csv")
    with pytest.raises(ValueError, match="Saved"):
        files.read_by_extension(spark, f"{scratch}/c.csv", RESPONSES_SCHEMA)


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_large_csv_files_are_read_in_splits(spark, scratch, monkeypatch, end):
    # Fields made up for the test: line breaks, doubled and stray quotes, text after a closing quote, blank lines.
    fields = ["1", "", '"a,b"', f'"x{end}y"', f'"""{end}{end}"""', '5" pipe', '"shut" tail', '"say ""so"""', f'"{end}"', '"é"', " pad ", '"\n,"",\r\n"']
    lines = [",".join([str(i), fields[i % 12], fields[i * 7 // 5 % 12], fields[i // 3 % 12]]) for i in range(600)]
    lines[50:50] = ["", f'7000,"{("long " * 100 + end) * 9}",,', '7001,"",x']
    for name, own in (("a", lines), ("b", lines[:200]), ("c", lines[:20])):
        os.makedirs(f"{scratch}/made.csv", exist_ok=True)
        with open(f"{scratch}/made.csv/{name}.csv", "w", newline="") as out:
            out.write(end.join(["id,p,q,r", *own]) + end * (name == "a"))
    want = files.read_csv_files(spark, [f"{scratch}/made.csv"], multi_line=True)
    monkeypatch.setattr(csv_records, "WHOLE_FILE_BYTES", 2000)
    size = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "1500")
    try:
        got = files.read_csv_files(spark, [f"{scratch}/made.csv"], multi_line=True)
        assert as_bag(got.collect()) == as_bag(want.collect())
        assert got.count() == 602 + 199 + 20 and got.rdd.getNumPartitions() > 8 > want.rdd.getNumPartitions()
    finally:
        spark.conf.set(size, before)


def test_large_countries_are_written_by_several_tasks(spark, scratch):
    raw = response_rows(spark, [dict(UserCountry3="AAA" if i % 4 else "BBB", Saved="1", ScenarioOrder="1", LeftHand="0") for i in range(4000)])
    raw.write.parquet(f"{scratch}/raw.parquet")
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    count = lambda uri: len([f for f in os.listdir(f"{uri}/UserCountry3=AAA") if f.startswith("part-")])
    small = count(jobs.ingest_responses(spark, f"{scratch}/raw.parquet", f"{scratch}/one").typed_uri)
    before = spark.conf.get(size)
    spark.conf.set(size, "10000")
    try:
        split = count(jobs.ingest_responses(spark, f"{scratch}/raw.parquet", f"{scratch}/many").typed_uri)
    finally:
        spark.conf.set(size, before)
    assert small == 1 and split > 1
