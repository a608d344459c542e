"""Hard negatives, ranked documents and token counts against brute force."""

import math
import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from choicelab.llm import hard_negatives, ranked_search
from choicelab.llm.hard_negatives import mine_negatives
from choicelab.llm.ranked_search import rank_documents
from choicelab.llm.token_counts import count_tokens, load_vocabulary, token_counts

from .made_up import ODD_TEXTS, text

VECTORS = "vec_id long, embedding array<float>, label int, id string, v string, score long, windows string"


def hardest(rows, top=5, most=3):
    """The expected rows for anchors whose id is divisible by 10."""
    own = [(i, np.floor(256 * np.array(v, np.float32).astype(float)), c) for i, v, c in rows if c is not None and v and all(x is not None and np.isfinite(x) for x in v)]
    out = set()
    for a, x, label in own:
        if a % 10:
            continue
        scored = sorted((-int(x @ y), i, c) for i, y, c in own if i != a and len(y) == len(x))
        for positive, p, _ in [s for s in scored if s[2] == label][:top]:
            fits = [(-s, i) for s, i, c in scored if c != label and 50 * -positive <= 100 * -s <= 95 * -positive]
            out |= {(a, p, rank, i, -positive, s) for rank, (s, i) in enumerate(fits[:most], 1)}
    return out


@pytest.mark.parametrize("per_block", [1 << 15, 60])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, per_block):
    monkeypatch.setattr(hard_negatives, "ROWS_PER_BLOCK", per_block)
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_PART", 20)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(4, 20))
    rows = [(i, (centres[i % 4] + rng.normal(size=20) * rng.choice([0.2, 1.5])).tolist(), int(rng.integers(0, 4))) for i in range(400)]
    rows += [(400 + i, rows[i % 3][1], 1) for i in range(30)]
    rows += [(500, None, 1), (510, [], 1), (520, [float("nan")] * 20, 1), (530, [None] * 20, 1), (540, rows[0][1], None), (550, [1.0, 2.0, 3.0], 1), (551, [1.0, 2.0, 2.0], 1), (552, [0.5, 1.0, 2.0], 2)]
    df = spark.createDataFrame([(*r, "x", "x", 7, "x") for r in rows], VECTORS)
    got = mine_negatives(df, F.col("vec_id") % 10 == 0)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(map(tuple, got.collect())) == sorted(hardest(rows))


def test_hard_negatives_of_repeated_and_no_rows(spark):
    rows = [(0, [1.0, 0.0], 1), (0, [1.0, 0.0], 1), (1, [0.9, 0.0], 1), (2, [0.8, 0.0], 2), (2, [0.8, 0.0], 2), (None, [1.0, 0.0], 2)]
    df = spark.createDataFrame([(*r, "x", "x", 7, "x") for r in rows], VECTORS)
    got = sorted(map(tuple, mine_negatives(df, F.col("vec_id") == 0).collect()))
    assert [r[:4] for r in got] == [(0, 1, 1, 2), (0, 1, 2, 2)]
    assert mine_negatives(df.limit(0), F.col("vec_id") == 0).count() == 0


def terms(t):
    return [bytes(w).lower() for w in re.findall(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (t or "").encode())]


def best_ranked(docs, items, top=10):
    """The expected ranking, by scoring every document for every item."""
    bags = [(i, Counter(terms(t))) for i, t in docs]
    bags = [(i, b) for i, b in bags if b]
    n, total, df = len(bags), sum(sum(b.values()) for _, b in bags), Counter(w for _, b in bags for w in b)
    out = set()
    for item, t in items:
        scored = []
        for i, bag in bags:
            m = 25 + 75 * sum(bag.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) * (10**9 * bag[w] // (1000 * bag[w] + 8 * m)) for w in terms(t) if w in bag)
            scored.append((-score, i))
        out |= {(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scored)[:top], 1) if s < 0}
    return out


@pytest.mark.parametrize("per_block", [1 << 21, 3000])
def test_ranked_documents_equal_brute_force(spark, monkeypatch, per_block):
    monkeypatch.setattr(ranked_search, "MATCHES_PER_BLOCK", per_block)
    common = [text(4, 99), "The", "of,", "of"]
    docs = [(i, " ".join([text(5 + i % 40, i % 150), *common[: i % 5]])) for i in range(600)]
    docs += [(1000 + i, t) for i, t in enumerate(ODD_TEXTS)]
    items = [(i, f"{text(12, i)} {common[i % 4]} the OF") for i in range(25)] + [(50, "of the"), (51, None), (52, "?"), (53, "漢字 é"), (54, "absent-term")]
    df = spark.createDataFrame([(*d, 1, 2) for d in docs], "doc_id long, text string, n int, score int")
    asked = spark.createDataFrame([(*i, 1) for i in items + items[:1]], "item_id int, text string, doc_id int")
    got = rank_documents(df, asked)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect())) == sorted(best_ranked(docs, items))


def test_ranked_documents_of_repeated_and_no_rows(spark):
    schema = "doc_id long, text string"
    docs = spark.createDataFrame([(1, "red fox"), (1, "red fox"), (None, "red fox"), (2, "grey wolf"), (3, "grey hare"), (4, "hare")], schema)
    asked = spark.createDataFrame([(7, "fox"), (None, "fox")], "item_id int, text string")
    assert [tuple(r)[:3] for r in rank_documents(docs, asked).orderBy("rank").collect()] == [(7, 1, 1), (7, 2, 1)]
    assert rank_documents(docs.limit(0), asked).count() == 0
    assert rank_documents(docs, asked.limit(0)).count() == 0


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_token_counts_equal_the_encoder(model):
    rng = np.random.default_rng(5)
    pieces = [p.replace("▁", " ") for p in load_vocabulary(model)[1].scores]
    texts = [" ".join(rng.choice(pieces, 3)) + "".join(rng.choice(pieces, 4)) for _ in range(2000)]
    texts += ["".join(rng.choice(list("aeinrst  .\n"), 60)) for _ in range(2000)]
    texts += [c * n for c in (" ", "a", "0", "=", "\n", "é", "🙂", "▁") for n in (1, 2, 15, 16, 17, 33, 1000)]
    texts += ["<s> </s> <unk> <0x41>", "é", "\x00", *[t or "" for t in ODD_TEXTS]]
    expected = [len(x) for x in SentencePieceProcessor(model_file=model).encode(texts)]
    assert token_counts(texts, model).tolist() == expected


def test_token_counts_start_anew_when_full(model, monkeypatch):
    expected = token_counts(["some words to count twice"] * 2, model).tolist()
    monkeypatch.setattr("choicelab.llm.token_counts.MOST_STATES", 3)
    assert token_counts(["some words to count twice"] * 2, model).tolist() == expected


def test_token_counts_keep_rows_and_columns(spark, model):
    rows = [(i, t, 5, "x") for i, t in enumerate([*ODD_TEXTS, "one", "one"])] + [(None, "one", 5, "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int, tokens string")
    got = count_tokens(df, model)
    assert got.columns == ["doc_id", "text", "tokens", "n_tokens"]
    assert {r.doc_id: r.n_tokens for r in got.where("text IS NULL OR text = ''").collect()} == {0: 0, 1: 0}
    assert [r.n_tokens for r in got.where("text = 'one'").collect()] == [1] * 4
    assert count_tokens(df.limit(0), model).count() == 0
