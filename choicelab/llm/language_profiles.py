"""Language identification by rank-order profiles of character n-grams.

A profile is the list of a language's most frequent letter n-grams (one to three
letters, a word's ends marked), most frequent first. A text is given the language
whose profile is nearest by out-of-place distance: the sum, over the text's own
most frequent n-grams, of how far each one's rank lies from its rank in the
profile, or the profile's length where the profile lacks it.

Profiles are counted by Spark over a bounded sample of labelled texts; scoring reads
each text once, whole, without a shuffle.

Edge cases: a text that is NULL or has no letter is ``und`` with score 0. Languages
that tie go to the first in alphabetical order; n-grams that tie in a text's or
profile's counts are ranked by code point. Without labelled texts every text is
``und``. Repeated rows are scored alike; only the key and text columns are read.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PROFILE_SIZE = 400
SAMPLE_PER_LANGUAGE = 2000
UNDETERMINED = "und"
CODE_POINTS = 0x110000
CHUNK = 1 << 20
ONE, TWO = 3 * 10**18, 2 * 10**18


@dataclass
class Profiles:
    """Languages in order, the n-grams of all profiles (sorted), and each one's rank per language."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    size: int


@cache
def _letters() -> np.ndarray:
    """For every code point, whether it is a letter (2), a mark that joins letters (1) or neither."""
    kinds = {"L": 2, "M": 1}
    return np.fromiter((kinds.get(unicodedata.category(chr(i))[0], 0) for i in range(CODE_POINTS)), np.uint8, CODE_POINTS)


def gram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of one to three letters of the whole text, as sorted codes, and their counts."""
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    kind = _letters()[points]
    if not (kind == 2).any():
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    word = kind > 0
    keep = word.copy()
    keep[1:] |= word[:-1]
    line = np.zeros(int(keep.sum()) + 3, dtype=np.int64)
    line[1:-2] = np.where(word, points, 0)[keep]
    grams, counts = [], []
    for at in range(0, len(line) - 2, CHUNK):
        a = line[at : at + CHUNK + 2]
        first, second, third = a[:-2], a[1:-1], a[2:]
        inner = second > 0
        own = np.concatenate([
            ONE + second[inner],
            TWO + (first * CODE_POINTS + second)[inner | (first > 0)],
            ((first * CODE_POINTS + second) * CODE_POINTS + third)[inner],
        ])
        found, n = np.unique(own, return_counts=True)
        grams.append(found)
        counts.append(n)
    if len(grams) == 1:
        return grams[0], counts[0]
    found, where = np.unique(np.concatenate(grams), return_inverse=True)
    return found, np.bincount(where, weights=np.concatenate(counts)).astype(np.int64)


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        by_language: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}
        for language, text in zip(batch["lang"].to_pylist(), batch["text"]):
            by_language.setdefault(language, []).append(gram_counts(text.as_py()))
        for language, parts in by_language.items():
            grams, where = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
            n = np.bincount(where, weights=np.concatenate([c for _, c in parts]), minlength=len(grams)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(grams), pa.string()), pa.array(grams), pa.array(n)], names=["lang", "gram", "n"])


def fit_profiles(labelled: DataFrame, key: str = "doc_id", size: int = PROFILE_SIZE, sample: int = SAMPLE_PER_LANGUAGE) -> Profiles:
    """Profiles of the languages in ``labelled`` (``key``, ``text``, ``lang``).

    Counts about ``sample`` texts of each language, chosen by a hash of the key;
    a language with fewer is counted whole. Only the profiles reach Spark's driver.
    """
    known = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    totals = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not totals:
        return Profiles([], np.zeros(0, np.int64), np.zeros((1, 0), np.float32), size)
    share = F.create_map(*[F.lit(x) for lang, n in sorted(totals.items()) for x in (lang, min(1.0, sample / n))])
    chosen = known.where(F.pmod(F.xxhash64(F.col(key), F.lit("profile")), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))
    counts = chosen.select("lang", "text").mapInArrow(_count_batches, "lang string, gram long, n long")
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")).withColumn("rank", F.row_number().over(order) - 1).where(F.col("rank") < size)
    rows = top.select("lang", "gram", "rank").collect()
    languages = sorted({r["lang"] for r in rows})
    grams = np.unique(np.array([r["gram"] for r in rows], dtype=np.int64))
    ranks = np.full((len(grams) + 1, len(languages)), -1, dtype=np.float32)
    for r in rows:
        ranks[np.searchsorted(grams, r["gram"]), languages.index(r["lang"])] = r["rank"]
    return Profiles(languages, grams, ranks, size)


def nearest_language(text: str | None, profiles: Profiles) -> tuple[str, float]:
    """The language with the least out-of-place distance and its share of all languages' nearness."""
    grams, counts = gram_counts(text)
    if not len(grams) or not profiles.languages:
        return UNDETERMINED, 0.0
    top = grams[np.argsort(-counts, kind="stable")[: profiles.size]]
    at = np.searchsorted(profiles.grams, top)
    at[(at == len(profiles.grams)) | (profiles.grams[np.minimum(at, len(profiles.grams) - 1)] != top)] = len(profiles.grams)
    ranks = profiles.ranks[at]
    apart = np.where(ranks < 0, profiles.size, np.abs(ranks - np.arange(len(top), dtype=np.float32)[:, None]))
    near = 1 - apart.sum(axis=0, dtype=np.float64) / (profiles.size * len(top))
    best = int(np.argmax(near))
    return profiles.languages[best], float(near[best] / near.sum()) if near[best] > 0 else 0.0


def identify_language(docs: DataFrame, profiles: Profiles, key: str = "doc_id") -> DataFrame:
    """``key``, ``lang_pred`` and ``score`` (0 to 1) for every row of ``docs``."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [nearest_language(text.as_py(), profiles) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch[key], pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())],
                names=[key, "lang_pred", "score"],
            )

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, "text").mapInArrow(score, f"`{key}` {kind}, lang_pred string, score double")
