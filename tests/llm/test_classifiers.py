"""Language, quality and toxicity: accuracy on texts not learned from, and odd rows."""

import pytest
from pyspark.sql import functions as F

from choicelab.llm.language_profiles import fit_profiles, identify_language
from choicelab.llm.quality_model import fit_quality, keep_quality, score_quality
from choicelab.llm.toxic_terms import EXACT, MENTIONED, MISSPELT, build_automaton, fit_lexicon, score_texts, score_toxicity

from .made_up import ODD_TEXTS, text, words

DOCS = "doc_id long, text string, lang string, score double"


def frame(spark, rows):
    """Documents with an extra column named like an operator's output."""
    return spark.createDataFrame([(i, t, lang, 9.0) for i, t, lang in rows], DOCS)


def test_language_of_unseen_texts(spark):
    rows = [(i, text(40, i, kind), kind) for i in range(60) for kind in (("north", "south")[i % 2],)]
    profiles = fit_profiles(frame(spark, rows[:40]))
    got = identify_language(frame(spark, rows[40:]), profiles).collect()
    assert len(got) == 20
    assert all(r.lang_pred == ("north", "south")[r.doc_id % 2] and 0 < r.score <= 1 for r in got)


def test_language_of_odd_texts(spark):
    profiles = fit_profiles(frame(spark, [(1, text(50, 1), "north"), (2, None, "south"), (3, "ab", None)]))
    assert profiles.languages == ["north"]
    got = {r.doc_id: r for r in identify_language(frame(spark, [(i, t, None) for i, t in enumerate(ODD_TEXTS)]), profiles).collect()}
    assert [got[i].lang_pred for i in range(7)] == ["und", "und", "und", "north", "und", "north", "north"]
    assert got[0].score == 0


def test_language_without_rows(spark):
    empty = frame(spark, [])
    profiles = fit_profiles(empty)
    assert identify_language(empty, profiles).count() == 0
    assert identify_language(frame(spark, [(1, "word", None)]), profiles).first().lang_pred == "und"


def quality_rows(start, n):
    """Good prose, and bad texts that shout or repeat a word."""
    good = [(start + i, text(60, start + i), 1) for i in range(0, n, 2)]
    bad = [(start + i, text(60, start + i).upper().replace(" ", "!! ") if i % 4 == 1 else f"{words(1, start + i)[0]} " * 60, 0) for i in range(1, n, 2)]
    return good + bad


def test_quality_of_unseen_texts(spark):
    known, new = quality_rows(0, 200), quality_rows(1000, 60)
    docs = frame(spark, [(i, t, None) for i, t, _ in known + new])
    labels = spark.createDataFrame([(i, y, "x") for i, _, y in known], "doc_id long, quality int, text string")
    model = fit_quality(docs, labels)
    truth = {i: y for i, _, y in new}
    got = {r.doc_id: r.score for r in score_quality(docs, model).collect()}
    assert all((got[i] >= 0.5) == bool(y) for i, y in truth.items())
    kept = keep_quality(docs, model, 0.5)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.where("doc_id >= 1000").collect()} == {i for i, y in truth.items() if y}


def test_quality_of_odd_texts_and_labels(spark):
    docs = frame(spark, [(i, t, None) for i, t in enumerate(ODD_TEXTS)])
    none = spark.createDataFrame([(1, None), (2, 7)], "doc_id long, quality int")
    got = score_quality(docs, fit_quality(docs, none)).collect()
    assert [r.score for r in got] == [0.5] * 7
    one = spark.createDataFrame([(3, 1)], "doc_id long, quality int")
    assert all(r.score > 0.99 for r in score_quality(docs, fit_quality(docs, one)).collect())
    assert score_quality(docs.limit(0), fit_quality(docs.limit(0), none)).count() == 0


@pytest.mark.parametrize(("word", "found"), [("grumpf", 1), ("grumf", 1), ("grumppf", 1), ("gr*mpf", 1), ("grxmxf", 0), ("zok", 1), ("zak", 0), ("grumpfer", 0)])
def test_automaton_takes_one_error_in_long_terms(word, found):
    import pyarrow as pa

    automaton = build_automaton(["grumpf", "zok"], {"grumpf"})
    _, counts = score_texts(pa.array([f"a {word}, b"]), automaton)
    assert counts.tolist() == [found]


def test_mentions_count_less_than_abuse():
    import pyarrow as pa

    automaton = build_automaton(["grumpf"], {"grumpf"})
    rows = pa.array(["you grumpf", "you grumppf", 'the label "grumpf" is old', "she said grumpf", None, "", "GRUMPF", "grumpf grumpf"])
    scores, _ = score_texts(rows, automaton)
    want = [EXACT, MISSPELT, EXACT * MENTIONED, EXACT * MENTIONED, 0, 0, EXACT, 1 - (1 - EXACT) ** 2]
    assert scores.tolist() == pytest.approx(want)


def test_toxicity_learned_from_labels(spark):
    def row(i):
        own = words(80, i)
        if i % 3 == 0:
            own[10 + i % 50] = ("grumpf", "blarg")[i % 2]
        return i, " ".join(own), None

    docs = frame(spark, [row(i) for i in range(150)] + [(1000 + i, t, None) for i, t in enumerate(ODD_TEXTS)])
    labels = docs.where("doc_id < 90").select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("toxic"))
    labels = labels.unionByName(spark.createDataFrame([(1000, None)], "doc_id long, toxic int"))
    got = {r.doc_id: r for r in score_toxicity(docs, fit_lexicon(docs, labels)).collect()}
    assert len(got) == 157
    assert all((got[i].score >= 0.7) == (i % 3 == 0) for i in range(150))
    assert all(got[1000 + i].score == 0 for i in range(7))
    clean = fit_lexicon(docs, labels.where("toxic = 0"))
    assert score_toxicity(docs, clean).agg(F.max("score")).first()[0] == 0
