"""The corpus pipeline from raw tables to shards, with odd rows among them."""

import corpus_pipeline

from .made_up import text, words


def test_pipeline_keeps_one_of_each_clean_document(spark, scratch):
    item = text(40, 900)
    copy = words(60, 904)
    docs = [(i, text(60, i)) for i in range(200)]
    docs += [(200, " ".join(copy)), (201, " ".join([*copy[:-1], "other"])), (202, f"{text(30, 901)} {item} {text(30, 902)}")]
    docs += [docs[5], docs[5], (None, text(60, 903)), (None, text(60, 903)), (300, None), (301, "")]
    # Made up for the test: bad texts are of another vocabulary.
    docs += [(i, text(60, i, "south")) for i in range(400, 500)]
    rows = [(i, t, "en", f"s{(i or 0) % 3}", len(t or "")) for i, t in docs]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    labels = [(i, int(i < 400), 0) for i in [*range(0, 150), *range(400, 480)]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")

    kept, stages = spark.read.parquet(f"{scratch}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        before = kept.columns
        kept = corpus_pipeline.stored(stage(spark, kept, scratch), name)
        assert kept.columns[: len(before)] == before
        stages[name] = [r.doc_id for r in kept.select("doc_id").collect()]
    assert not [i for i in stages["quality"] if i and i >= 400]
    assert {*range(200)} <= {*stages["quality"]}
    near = stages["near copies"]
    assert 201 not in near and near.count(5) == near.count(200) == near.count(None) == 1
    assert {*near} - {*stages["benchmark leaks"]} == {202}
    assert sorted(stages["mixing"], key=str) == sorted(stages["sharding"], key=str)
    sizes = [r["count"] for r in kept.groupBy("shard").count().collect()]
    assert max(sizes) - min(sizes) <= 1
    again = corpus_pipeline.run(spark, scratch)
    assert sorted(map(str, again.collect())) == sorted(map(str, kept.collect()))


def test_texts_stay_in_place_when_near_copies_are_dropped(spark, capsys):
    docs = corpus_pipeline.stored(spark.createDataFrame([(i, text(60, i // 2)) for i in range(20)], "doc_id long, text string"), "twins")
    size = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(size)
    # As with tables too large for Spark to broadcast unasked.
    spark.conf.set(size, "-1")
    try:
        kept = corpus_pipeline.distinct_documents(spark, docs, "")
        kept.explain()
        assert sorted(r.doc_id for r in kept.collect()) == [*range(0, 20, 2)]
    finally:
        spark.conf.set(size, before)
    plan = capsys.readouterr().out
    assert "LeftAnti" in plan and "Exchange hashpartitioning" not in plan
