"""Mixing, sharding, vector search and web archives."""

import hashlib
import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from choicelab.llm.balanced_shards import assign_shards, propagate
from choicelab.llm.source_mixing import CLOSE, DIMENSIONS, mix_sources, rake, unmet_targets
from choicelab.llm.vector_search import DIMENSIONS_PER_BLOCK, nearest_vectors
from choicelab.llm.web_archive import read_records, unpack_record, write_archives
from corpus_pipeline import sharded_documents

from .made_up import ODD_TEXTS, text

DOCS = "doc_id long, text string, source string, lang string, topic string, shard long, probability double"


def frame(spark, rows):
    """Documents with extra columns named like the operators' own."""
    return spark.createDataFrame([(i, t, source, lang, "old", 99, 5.0) for i, t, source, lang in rows], DOCS)


def test_mixing_meets_given_targets(spark):
    rows = [(i, text(20, i % 50), "big" if i % 10 else "small", ("en", "fr")[i % 3 == 0]) for i in range(6000)]
    docs = frame(spark, rows)
    targets = {"source": {"big": 0.8, "small": 0.2}, "lang": {"en": 0.5, "fr": 0.5}, "topic": {"note": 1.0}}
    kept = mix_sources(docs, targets=targets, fraction=0.4)
    assert kept.columns == [c for c in docs.columns if c != "probability"] + ["n_tokens", "probability"]
    got = kept.select("doc_id", "source", "lang", "n_tokens").collect()
    total = sum(r.n_tokens for r in got)
    assert total / (20 * 6000) == pytest.approx(0.4, abs=0.03)
    assert sum(r.n_tokens for r in got if r.source == "small") / total == pytest.approx(0.2, abs=0.03)
    assert sum(r.n_tokens for r in got if r.lang == "fr") / total == pytest.approx(0.5, abs=0.03)
    again = mix_sources(docs.repartition(5), targets=targets, fraction=0.4)
    assert {r.doc_id for r in again.collect()} == {r.doc_id for r in got}


def test_mixing_lifts_small_sources_and_takes_odd_rows(spark):
    rows = [(i, text(20, i), "big" if i % 20 else "small", "en") for i in range(2000)]
    rows += [(5000 + i, t, None, None) for i, t in enumerate(ODD_TEXTS)]
    kept = mix_sources(frame(spark, rows), fraction=0.5).groupBy("source").agg(F.avg("probability").alias("p")).collect()
    chance = {r.source: r.p for r in kept}
    assert chance["small"] > chance["big"]
    assert mix_sources(frame(spark, [])).count() == 0
    blank = mix_sources(frame(spark, [(i, None, "a", "b") for i in range(400)]), fraction=0.5).count()
    assert 140 < blank < 260


def raked_by_hand(cells, goals, fraction):
    """A plain fit of capped weights over many rounds."""
    total = sum(cells.values())
    cap = {c: n / (total * fraction) for c, n in cells.items()}
    weight = {c: n / total for c, n in cells.items()}
    for _ in range(3000):
        for d, shares in enumerate(goals):
            held = Counter()
            for c, w in weight.items():
                held[c[d]] += w
            weight = {c: min(cap[c], w * shares[c[d]] / held[c[d]]) for c, w in weight.items()}
    return weight


@pytest.mark.parametrize("small, met", [(0.2, True), (0.8, False)])
def test_raked_weights_equal_a_plain_fit_and_misses_are_reported(spark, small, met):
    cells = {(s, g, t): 100 * (i + 1) * (1 if s == "small" else 6) for i, (s, g, t) in enumerate(
        (s, g, t) for s in ("big", "small") for g in ("en", "fr") for t in ("note", "article"))}
    goals = [{"big": 1 - small, "small": small}, {"en": 0.45, "fr": 0.55}, {"note": 0.4, "article": 0.6}]
    rows = [(*c, n, *[goal[v] for goal, v in zip(goals, c)]) for c, n in cells.items()]
    table = spark.createDataFrame(rows, "source string, lang string, topic string, tokens long, to_source double, to_lang double, to_topic double")
    fitted = rake(table, DIMENSIONS, 0.5)
    want = raked_by_hand(cells, goals, 0.5)
    for r in fitted.collect():
        assert r.weight == pytest.approx(want[r.source, r.lang, r.topic], abs=2 * CLOSE)
    missed = {(r.dimension, r.value) for r in unmet_targets(fitted).collect()}
    assert missed == set() if met else ("source", "small") in missed


@pytest.mark.parametrize("count", [0, 5, 16, 700])
def test_shards_are_even_and_keep_groups(spark, count):
    texts = [ODD_TEXTS[i % 7] if i % 10 == 0 and i < 70 else "hot" if i % 6 == 0 else text(8, i // 8 if i % 2 else i + 9000) for i in range(count)]
    rows = assign_shards(frame(spark, [(i, t, "s", "en") for i, t in enumerate(texts)])).collect()
    assert sorted(r.doc_id for r in rows) == list(range(count))
    slots, homes = defaultdict(list), defaultdict(set)
    for r in rows:
        slots[r.shard].append(r.slot)
        homes[texts[r.doc_id] or ""].add(r.shard)
        assert r.size == len((texts[r.doc_id] or "").encode()) + 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    sizes = [len(slots[s]) for s in range(16)]
    assert max(sizes) - min(sizes) <= 1
    if count == 700:
        repeated = [t for t, n in Counter(t or "" for t in texts).items() if 1 < n < 10]
        assert sum(len(homes[t]) == 1 for t in repeated) > 0.9 * len(repeated)


def test_a_large_group_moves_whole_where_it_has_room(spark):
    cells = spark.createDataFrame([(1, 0, 90), (1, 1, 100), (2, 0, 3), (2, 1, 4)], "group long, shard int, n long")
    got = propagate(cells, [200, 200], slices=8).collect()
    assert {(r.group, r.shard, r.n) for r in got} == {(1, 1, 190), (2, 1, 7)}


def test_sharding_keeps_rows_without_an_id_and_repeated_rows(spark):
    rows = [(None, "a"), (None, "b"), (7, "c"), (7, "c"), (8, None), *[(i, text(5, i)) for i in range(20, 60)]]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sharded_documents(spark, docs, "").collect()
    assert Counter((r.doc_id, r.text) for r in got) == Counter(rows)
    assert len({(r.shard, r.slot) for r in got}) == len(rows)


def brute_nearest(vectors, top):
    whole = {}
    for i, v in vectors:
        if i is not None and v and all(x is not None and math.isfinite(x) for x in v):
            whole[i] = [math.floor(64 * x) for x in v]
    out = []
    for q in sorted(i for i in whole if i % 4 == 0):
        scores = [(-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q and len(v) == len(whole[q])]
        out += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:top])]
    return out


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    size = 2 * DIMENSIONS_PER_BLOCK + 3
    vectors = [(i, rng.normal(0, 0.3, size).astype(np.float32).tolist()) for i in range(200)]
    vectors += [(300 + i, vectors[4][1]) for i in range(30)]
    vectors += [(400, None), (404, []), (408, [None] * size), (412, [float("nan")] * size), (416, [float("inf")] * size), (420, [1.0, 2.0]), (424, [0.5, -2.0]), (428, [0.0] * size), (None, [1.0, 1.0])]
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<float>").withColumn("score", F.lit(3)).repartition(3)
    got = nearest_vectors(df, df.where("vec_id % 4 = 0"), top=7).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in got] == brute_nearest(vectors, 7)
    assert nearest_vectors(df.limit(0), df.limit(0)).count() == 0


def test_archives_round_trip(spark):
    body = text(300, 1)
    bodies = [*ODD_TEXTS, body, body, "short", "short", "head\r\n\r\nWARC/1.1\r\n\r\ntail" * 60, body]
    pages = spark.createDataFrame([(i, None if i == 3 else f"http://a.example/{i}\n", b, 1) for i, b in enumerate(bodies)], "page_id long, url string, html string, offset int")
    index = write_archives(pages.repartition(3))
    got = {r.page_id: r for r in read_records(index).collect()}
    last = len(bodies) - 1
    assert len(got) == len(bodies)
    for i, b in enumerate(bodies):
        data, r = (b or "").encode(), got[i]
        again = b == body and i != last
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", last) if again else ("response", None))
        assert r.payload == ("" if again else b or "")
        assert r.url == ("" if i == 3 else f"http://a.example/{i}%0A")
    some = read_records(index.where("page_id IN (2, 9)")).collect()
    assert sorted(r.page_id for r in some) == [2, 9]
    row = index.where(F.col("page_id") == last).first()
    with open(row.file.removeprefix("file:"), "rb") as f:
        f.seek(row.offset)
        assert unpack_record(f.read(row.length))[1].decode() == body
    assert write_archives(pages.limit(0)).count() == 0


def test_archive_takes_a_page_without_id(spark):
    pages = spark.createDataFrame([(None, "u", "x")], "page_id long, url string, html string")
    assert [(r.page_id, r.payload) for r in read_records(write_archives(pages)).collect()] == [(None, "x")]
