"""Text quality scores from supervised subword embeddings.

Words, character n-grams (three and four bytes, letter case and punctuation kept)
and a mark for each word that repeats the one before it are hashed to buckets. Each
bucket has a learned vector; a text is the average of its vectors, and a softmax over
that average gives the chance of either label. Vectors and output weights are learned
together by stochastic gradient descent on a bounded sample of labelled texts.

The softmax is linear in the average, so scoring needs one number a bucket: how far
its vector moves the log-odds. Every text is read whole, without a shuffle.

Edge cases: a NULL or empty text has no vectors and gets the score of the bias alone.
If the sample is empty or has only one label, every score is that label's share (0.5
for no labels). Rows with a NULL label are not learned from.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .labelled import labelled_sample
from .text_arrays import Block, find_words, text_blocks

BUCKETS = 1 << 17
WIDTH = 12
SAMPLE = 4000
EPOCHS = 4
RATE = 0.5
SHIFT = np.uint64(64 - 17)
SPREAD = np.uint64(0x9E3779B97F4A7C15)
REPEATED = 0


@dataclass
class QualityModel:
    """Change of the log-odds of label 1 for a text made of one bucket only, and the bias."""

    weights: np.ndarray
    bias: float


def features(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all features of a block's texts, and the text each belongs to."""
    words = find_words(block, lower=False)
    owner = np.repeat(np.arange(len(block.offsets) - 1), np.diff(words.bounds))
    repeated = np.flatnonzero((words.hash[1:] == words.hash[:-1]) & (owner[1:] == owner[:-1])) + 1
    data = block.data.astype(np.uint64)
    three = data[:-2] | data[1:-1] << np.uint64(8) | data[2:] << np.uint64(16) if len(data) > 2 else data[:0]
    four = three[:-1] | data[3:] << np.uint64(24) if len(data) > 3 else data[:0]
    of_byte = np.repeat(np.arange(len(block.offsets) - 1), np.diff(block.offsets))
    in_three = of_byte[: len(three)] == of_byte[2:] if len(three) else np.zeros(0, dtype=bool)
    in_four = of_byte[: len(four)] == of_byte[3:] if len(four) else np.zeros(0, dtype=bool)
    ids = np.concatenate([
        words.hash >> SHIFT,
        np.full(len(repeated), REPEATED, dtype=np.uint64),
        ((three[in_three] + np.uint64(1)) * SPREAD) >> SHIFT,
        ((four[in_four] + np.uint64(1 << 33)) * SPREAD) >> SHIFT,
    ]).astype(np.int64)
    return ids, np.concatenate([owner, owner[repeated], of_byte[: len(three)][in_three], of_byte[: len(four)][in_four]])


def train(texts: pa.Array, labels: np.ndarray, epochs: int = EPOCHS, rate: float = RATE, seed: int = 7) -> QualityModel:
    """Learns vectors and softmax weights from texts with labels 0 or 1."""
    share = float(labels.mean()) if len(labels) else 0.5
    if share in (0.0, 1.0) or not len(labels):
        odds = np.clip(share, 1e-6, 1 - 1e-6)
        return QualityModel(np.zeros(BUCKETS, np.float32), float(np.log(odds / (1 - odds))))
    bags = []
    for block in text_blocks(texts):
        ids, owner = features(block)
        found, n = np.unique(owner * BUCKETS + ids, return_counts=True)
        cuts = np.searchsorted(found, np.arange(1, len(block.offsets) - 1) * BUCKETS)
        for own, count in zip(np.split(found % BUCKETS, cuts), np.split(n, cuts)):
            bags.append((own, (count / max(count.sum(), 1)).astype(np.float32)))
    rng = np.random.default_rng(seed)
    vectors = np.zeros((BUCKETS, WIDTH), dtype=np.float32)
    out = rng.normal(0, 1, (WIDTH, 2)).astype(np.float32)
    bias = np.log(np.array([1 - share, share], dtype=np.float32))
    steps, step = epochs * len(bags), 0
    for _ in range(epochs):
        for i in rng.permutation(len(bags)):
            ids, part = bags[i]
            mean = part @ vectors[ids]
            logits = mean @ out + bias
            chance = np.exp(logits - logits.max())
            error = chance / chance.sum()
            error[labels[i]] -= 1
            now = np.float32(rate * (1 - step / steps))
            back = out @ error
            out -= now * 0.1 * np.outer(mean, error)
            bias -= now * 0.01 * error
            vectors[ids] -= (now * 40 * part)[:, None] * back
            step += 1
    return QualityModel((vectors @ (out[:, 1] - out[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", key: str = "doc_id", sample: int = SAMPLE) -> QualityModel:
    """A model from about ``sample`` texts of ``docs`` that ``labels`` (``key``, ``label``) marks 0 or 1, up to half of them 0."""
    known, _ = labelled_sample(docs, labels, label, {0: sample // 2, 1: sample // 2}, key)
    rows = known.toArrow()
    rows = rows.sort_by([(key, "ascending")])
    return train(rows["text"].combine_chunks(), rows[label].to_numpy())


def score_texts(texts: pa.Array, model: QualityModel) -> np.ndarray:
    """The chance of label 1 for each text."""
    scores = []
    for block in text_blocks(texts):
        ids, owner = features(block)
        n = len(block.offsets) - 1
        total = np.bincount(owner, weights=model.weights[ids], minlength=n)
        scores.append(total / np.maximum(np.bincount(owner, minlength=n), 1) + model.bias)
    return 1 / (1 + np.exp(-np.clip(np.concatenate(scores), -30, 30))) if scores else np.zeros(0)


def score_quality(docs: DataFrame, model: QualityModel, key: str = "doc_id") -> DataFrame:
    """``key`` and ``score``, the chance from 0 to 1 that label 1 applies, for every row of ``docs``."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch[key], pa.array(score_texts(batch["text"], model), pa.float64())], names=[key, "score"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, "text").mapInArrow(score, f"`{key}` {kind}, score double")


def keep_quality(docs: DataFrame, model: QualityModel, least: float) -> DataFrame:
    """The rows of ``docs`` that score ``least`` or more, all columns kept; texts are scored in place."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(score_texts(batch["text"], model) >= least))

    return docs.mapInArrow(keep, docs.schema)
