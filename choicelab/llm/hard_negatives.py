"""Mines hard negatives: vectors of another label that score just below an anchor's positives.

Scores are inner products of vectors made of whole numbers. Each vector is stored with the
mean and the deviation of each of its segments. Over a segment of n components, the inner
product of two vectors is n times the product of their means, plus or minus at most n times
the product of their deviations. A search starts with one segment for the whole vector, drops
every candidate whose bounds rule it out, and halves the segments for the rest; only what is
left after the finest segments is scored exactly. No result is approximate.

Anchors and candidates meet in blocks, so no task or driver holds all of either.

Edge cases: rows without a key, a label or a vector, and vectors that are empty or hold NULL,
NaN or infinite components, take no part. Vectors of different lengths never meet. Of rows
that repeat an anchor's key, one is the anchor and none is a candidate for it; repeated
candidates all compete. Ties go to the smaller key. An anchor without positives, and a
positive without negatives in its window, give no rows. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .block_pairs import block_count, compare_blocks
from .stored import stored

SCALE = 256
SEGMENTS = 8
ANCHORS_PER_PART = 1 << 15
ROWS_PER_BLOCK = 1 << 15
FOUND = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"


@dataclass
class Level:
    """Per vector the ``mean`` and ``deviation`` of each segment; ``size`` is the segments' length."""

    size: np.ndarray
    mean: np.ndarray
    deviation: np.ndarray

    def halved(self) -> Level:
        """The level with neighbouring segments joined."""
        size = self.size[::2] + self.size[1::2]
        total = self.size * self.mean
        squares = self.size * (self.deviation**2 + self.mean**2)
        mean = (total[:, ::2] + total[:, 1::2]) / size
        return Level(size, mean, np.sqrt(np.maximum((squares[:, ::2] + squares[:, 1::2]) / size - mean**2, 0)))


def segment_sizes(length: int) -> np.ndarray:
    """Lengths of the finest segments of a vector: a power of two of them, none empty."""
    segments = min(SEGMENTS, 1 << (length.bit_length() - 1))
    return np.diff(np.arange(segments + 1) * length // segments)


def summarise(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean and deviation of the finest segments of each vector."""
    size = segment_sizes(vectors.shape[1])
    starts = np.concatenate(([0], np.cumsum(size)[:-1]))
    mean = np.add.reduceat(vectors, starts, axis=1) / size
    apart = vectors - np.repeat(mean, size, axis=1)
    return mean, np.sqrt(np.add.reduceat(apart * apart, starts, axis=1) / size)


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = np.diff(batch["v"].offsets.to_numpy())
        for length in np.unique(lengths).tolist():
            own = batch.filter(pa.array(lengths == length))
            mean, deviation = summarise(_matrix(own["v"]))
            lists = [pa.array(list(x), pa.list_(pa.float64())) for x in (mean, deviation)]
            yield pa.RecordBatch.from_arrays([own["id"], own["label"], own["v"], *lists], names=["id", "label", "v", "mean", "deviation"])


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def levels(table: pa.Table, length: int) -> list[Level]:
    """The segment levels of a block's vectors, from one segment to the finest."""
    found = [Level(segment_sizes(length), _matrix(table["mean"]), _matrix(table["deviation"]))]
    while len(found[0].size) > 1:
        found.insert(0, found[0].halved())
    return found


def survivors(anchor: list[Level], rows: list[Level], i: int, alive: np.ndarray, windows: list[tuple[float, float]], top: int, margin: float) -> np.ndarray:
    """Those of the rows ``alive`` that may be among the ``top`` best for anchor ``i`` within any of the windows of scores."""
    for own, other in zip(anchor, rows):
        middle = other.mean[alive] @ (own.size * own.mean[i])
        slack = other.deviation[alive] @ (own.size * own.deviation[i]) + margin
        least, most = middle - slack, middle + slack
        stay = np.zeros(len(alive), dtype=bool)
        for low, high in windows:
            sure = least[(least >= low) & (most <= high)]
            if len(sure) >= top:
                low = np.partition(sure, -top)[-top]
            stay |= (most >= low) & (least <= high)
        alive = alive[stay]
    return alive


def _search(anchors: pa.Table, rows: pa.Table, top: int, same_label: bool) -> pa.Table:
    """The block's ``top`` best rows for each anchor and each of its windows."""
    ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
    found = []
    lengths = np.array(rows["length"])
    for length in np.unique(lengths).tolist():
        mine, theirs = anchors.filter(pa.array(np.array(anchors["length"]) == length)), np.flatnonzero(lengths == length)
        if not len(mine):
            continue
        block = rows.take(pa.array(theirs))
        own_vectors, vectors = _matrix(mine["v"]), _matrix(block["v"])
        own_levels, block_levels = levels(mine, length), levels(block, length)
        longest = np.sqrt((vectors * vectors).sum(axis=1).max())
        for i, anchor in enumerate(mine.select(["id", "label", "windows"]).to_pylist()):
            wanted = (labels[theirs] == anchor["label"]) == same_label
            alive = np.flatnonzero(wanted & (ids[theirs] != anchor["id"]))
            windows = [(-np.inf if w["low"] is None else w["low"], np.inf if w["high"] is None else w["high"]) for w in anchor["windows"]]
            margin = 1e-9 * longest * np.sqrt(own_vectors[i] @ own_vectors[i])
            alive = survivors(own_levels, block_levels, i, alive, windows, top, margin)
            score = vectors[alive] @ own_vectors[i]
            order = np.lexsort((ids[theirs[alive]], -score))
            alive, score = alive[order], score[order]
            for (low, high), window in zip(windows, anchor["windows"]):
                best = np.flatnonzero((score >= low) & (score <= high))[:top]
                found += [(anchor["id"], window["id"], window["score"], x, int(s)) for x, s in zip(ids[theirs[alive[best]]].tolist(), score[best])]
    names = ["anchor_id", "positive_id", "positive_score", "vec_id", "score"]
    return pa.table([pa.array(c, pa.int64()) for c in (zip(*found) if found else [[]] * 5)], names=names)


def whole_vector(vector: Column, scale: int) -> Column:
    """The components as floor(scale * x), x taken as double; NULL if there are none or any is missing or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.when(finite & (F.size(vector) > 0), F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double")))


def mine_negatives(
    vectors: DataFrame, is_anchor: Column, key: str = "vec_id", vector: str = "embedding", label: str = "label",
    positives: int = 5, negatives: int = 3, window: tuple[int, int] = (50, 95), scale: int = SCALE,
) -> DataFrame:
    """The hardest ``negatives`` for each anchor and each of its ``positives`` best rows of the same label.

    A negative has another label and a score within ``window`` percent of the positive's.
    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id`` and both
    scores. Scores are exact while they stay below 2**53.
    """
    cast = vectors.select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), whole_vector(F.col(vector), scale).alias("v"), is_anchor.alias("is_anchor"))
    cast = cast.where("id IS NOT NULL AND label IS NOT NULL AND v IS NOT NULL")
    rows = cast.select("id", "label", "v").mapInArrow(_summaries, "id long, label long, v array<double>, mean array<double>, deviation array<double>")
    rows = stored(rows.withColumn("length", F.size("v")), "vector-summaries")
    chosen = cast.where("is_anchor").groupBy("id").agg(F.min(F.struct("label", "v")).alias("own"))
    anchors = chosen.select("id", "own.label", "own.v").mapInArrow(_summaries, "id long, label long, v array<double>, mean array<double>, deviation array<double>")
    anchors = stored(anchors.withColumn("length", F.size("v")), "anchor-summaries")
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    counts = -(-anchors.count() // ANCHORS_PER_PART) or 1, block_count(rows.count(), ROWS_PER_BLOCK, cores)

    anything = F.array(F.struct(*[F.lit(None).cast("long").alias(c) for c in ("id", "score", "low", "high")]))
    near = compare_blocks(anchors.withColumn("windows", anything), rows, ("id", "id"), counts, lambda a, r: _search(a, r, positives, True), FOUND)
    best = near.withColumn("at", F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id"))).where(F.col("at") <= positives)

    low, high = window
    bounds = F.struct(F.col("vec_id").alias("id"), "score", F.expr(f"-floor(-{low} * score / 100)").alias("low"), F.expr(f"floor({high} * score / 100)").alias("high"))
    windows = best.select("anchor_id", bounds.alias("w")).where("w.low <= w.high").groupBy("anchor_id").agg(F.collect_list("w").alias("windows"))
    asked = stored(anchors.join(windows, F.col("id") == F.col("anchor_id")).drop("anchor_id"), "anchor-windows")
    far = compare_blocks(asked, rows, ("id", "id"), counts, lambda a, r: _search(a, r, negatives, False), FOUND)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    ranked = far.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    return ranked.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
