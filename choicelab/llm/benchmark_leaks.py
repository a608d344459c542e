"""Finds documents that contain the items of a benchmark.

Each item has a 64-bit SimHash fingerprint of its five-word runs. Documents are read
as windows as long as an item; a window's fingerprint is compared with those of all
items at once, and items within the radius are then compared exactly, by the
weighted Jaccard similarity of their runs. A run that several different texts of the
whole benchmark share weighs less, and a changed run weighs like those it replaces.

The radius leaves the decision to the exact comparison: of windows with a similarity of
0.8, fewer than three in a million are further away, and fewer still of more similar ones.

Windows are laid where a run of words also occurs in the benchmark, so that an item's
start falls on a window's start; a window without such a run has similarity 0.

The benchmark goes to the tasks in parts of at most ``ITEMS_PER_PASS`` items, each part
one pass over the documents, so no task holds more than one part.

Edge cases: NULL, empty and wordless items or documents match nothing, nor do items
with fewer than five words, which any clean text may contain. Repeated items all match,
as do repeated documents; of several matches of an item in a document the most similar,
then the first, is returned. Case of A to Z and the kind of white space don't matter.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .stored import stored
from .text_arrays import find_words, text_blocks, word_runs

WORDS = 5
SIMILARITY = 0.8
RADIUS = 24
ITEMS_PER_PASS = 5000
SIEVE_BITS = 20
ONE = np.uint64(1)


@dataclass
class Item:
    """A benchmark item: its id, length in words, runs in order and with their counts, and fingerprint."""

    id: int
    words: int
    runs: np.ndarray
    bag: Counter[int]
    fingerprint: int


@dataclass
class Index:
    """The items; the item lengths and offsets at which each run occurs; each run's weight; all fingerprints."""

    items: list[Item]
    places: dict[int, list[tuple[int, int]]]
    sieve: np.ndarray
    weight: dict[int, float]
    fingerprints: np.ndarray


def fingerprint(runs: np.ndarray) -> int:
    """SimHash: each bit is the majority of that bit over all runs."""
    bits = (runs[:, None] >> np.arange(64, dtype=np.uint64)) & ONE
    return int(((2 * bits.sum(axis=0) > len(runs)).astype(np.uint64) << np.arange(64, dtype=np.uint64)).sum(dtype=np.uint64))


def item_runs(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Row and runs, in order, of each text that has at least ``WORDS`` words."""
    at = 0
    for block in text_blocks(texts):
        words = find_words(block)
        runs = word_runs(words, WORDS)
        for lo, hi in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
            if hi - lo >= WORDS:
                yield at, runs[lo : hi - WORDS + 1]
            at += 1


def _item_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, own in item_runs(batch["text"]):
            same = int.from_bytes(blake2b(own.tobytes(), digest_size=8).digest(), "big", signed=True)
            own = np.unique(own).view(np.int64)
            part = np.full(len(own), batch["part"][row].as_py(), dtype=np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(own), pa.array(np.full(len(own), same))], names=["part", "run", "same"])


def shared_runs(items: DataFrame) -> DataFrame:
    """``part``, ``run`` and ``texts`` for the runs that several different texts of ``items`` (``part``, ``text``) hold."""
    runs = items.select("part", "text").mapInArrow(_item_runs, "part long, run long, same long")
    return runs.groupBy("run").agg(F.countDistinct("same").alias("texts"), F.collect_set("part").alias("parts")).where("texts > 1").select(F.explode("parts").alias("part"), "run", "texts")


def build_index(ids: list[int], texts: pa.Array, weight: dict[int, float] | None = None) -> Index:
    """An index of the items that have at least ``WORDS`` words; runs without a ``weight`` weigh 1."""
    items = [Item(ids[at], len(own) + WORDS - 1, own, Counter(own.tolist()), fingerprint(own)) for at, own in item_runs(texts)]
    places: dict[int, list[tuple[int, int]]] = defaultdict(list)
    for item in items:
        for offset, run in enumerate(item.runs.tolist()):
            if (item.words, offset) not in places[run]:
                places[run].append((item.words, offset))
    sieve = np.zeros(1 << SIEVE_BITS, dtype=bool)
    sieve[np.fromiter(places, np.uint64, len(places)) >> np.uint64(64 - SIEVE_BITS)] = True
    return Index(items, dict(places), sieve, weight or {}, np.array([item.fingerprint for item in items], dtype=np.uint64))


def within_radius(print_: int, index: Index) -> list[int]:
    """Every item whose fingerprint differs from ``print_`` in at most ``RADIUS`` bits."""
    return np.flatnonzero(np.bitwise_count(index.fingerprints ^ np.uint64(print_)) <= RADIUS).tolist()


def weighted_similarity(window: Counter[int], item: Counter[int], weight: dict[int, float]) -> float:
    """Weighted Jaccard similarity of two bags of runs.

    What the window has instead of the item's runs weighs as much, on average, as those.
    """
    both = {run: min(window[run], item[run]) for run in window.keys() & item.keys()}
    if not both:
        return 0.0
    shared = sum(n * weight.get(run, 1.0) for run, n in both.items())
    gone = {run: n - both.get(run, 0) for run, n in item.items() if n > both.get(run, 0)}
    lost = sum(n * weight.get(run, 1.0) for run, n in gone.items())
    other = window.total() - sum(both.values())
    each = lost / sum(gone.values()) if gone else shared / sum(both.values())
    return shared / (shared + lost + other * each)


def leaks_in(texts: pa.Array, index: Index, least: float) -> Iterator[tuple[int, int, float, int]]:
    """Row, item id, similarity and first word of the best window of each item found in each text."""
    row = 0
    for block in text_blocks(texts):
        words = find_words(block)
        runs = word_runs(words, WORDS)
        at = np.flatnonzero(index.sieve[runs >> np.uint64(64 - SIEVE_BITS)])
        owner = np.searchsorted(words.bounds, at, side="right") - 1
        windows: set[tuple[int, int, int]] = set()
        for place, run, own in zip(at.tolist(), runs[at].tolist(), owner.tolist()):
            lo, hi = int(words.bounds[own]), int(words.bounds[own + 1])
            for length, offset in index.places.get(run, ()):
                start = max(lo, min(place - offset, hi - length))
                if place + WORDS <= hi and hi - start >= WORDS:
                    windows.add((own, start, min(start + length, hi)))
        best: dict[tuple[int, int], tuple[float, int]] = {}
        for own, start, end in sorted(windows):
            window = runs[start : end - WORDS + 1]
            bag = Counter(window.tolist())
            for i in within_radius(fingerprint(window), index):
                near = weighted_similarity(bag, index.items[i].bag, index.weight)
                if near >= least and near > best.get((own, i), (0.0, 0))[0]:
                    best[own, i] = near, start - int(words.bounds[own])
        for (own, i), (near, start) in best.items():
            yield row + own, index.items[i].id, near, start
        row += len(block.offsets) - 1


def find_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", item: str = "item_id", least: float = SIMILARITY) -> DataFrame:
    """``key``, ``item``, ``similarity`` and ``first_word`` (its place in the text) for each benchmark item found in each document."""
    kind = docs.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, `{item}` bigint, similarity double, first_word bigint"
    items = benchmark.where(F.length(F.trim("text")) > 0).select(F.col(item).cast("long").alias(item), "text")
    parts = max(1, -(-items.count() // ITEMS_PER_PASS))
    items = items.withColumn("part", F.pmod(F.xxhash64(item, "text"), F.lit(parts)))
    shared = stored(shared_runs(items), "benchmark-runs")
    passes = []
    for part in range(parts):
        own = items.where(F.col("part") == part).toArrow().sort_by(item)
        common = shared.where(F.col("part") == part).toArrow()
        weight = {run: 1 / n for run, n in zip(common["run"].to_numpy().view(np.uint64).tolist(), common["texts"].to_pylist())}
        index = build_index(own[item].to_pylist(), own["text"], weight)

        def search(batches: Iterator[pa.RecordBatch], index: Index = index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                hits = list(leaks_in(batch["text"], index, least))
                rows, ids, near, start = (list(x) for x in zip(*hits)) if hits else ([], [], [], [])
                yield pa.RecordBatch.from_arrays(
                    [batch[key].take(pa.array(rows, pa.int64())), pa.array(ids, pa.int64()), pa.array(near, pa.float64()), pa.array(start, pa.int64())],
                    names=[key, item, "similarity", "first_word"],
                )

        passes.append(docs.select(key, "text").mapInArrow(search, schema))
    return reduce(DataFrame.unionByName, passes)


def without_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` that contain no benchmark item, all columns kept."""
    leaked = find_leaks(docs, benchmark, key).select(F.col(key).alias("_leaked")).distinct()
    return docs.join(leaked, F.col(key) == F.col("_leaked"), "left_anti")
