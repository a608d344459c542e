"""Exact nearest vectors by inner product, searched column by column with bounds.

Components are made whole numbers, floor(64 x), and stored by dimension. A query adds up
its products a block of dimensions at a time over all candidates of a task. After each
block the rest of a candidate's score is bounded by the lengths of the two vectors'
remaining parts; candidates that can't reach the current k-th best lower bound are
dropped and the survivors compacted, so later blocks touch few rows. No result is
approximate.

Queries go to the tasks in parts of at most ``QUERIES_PER_PASS``, each one pass over the
vectors; each task returns its own k best a query, and the best of those are ranked.

Edge cases: vectors without an id, and vectors that are NULL, empty, or hold NULL, NaN or infinite components take
no part, as query or candidate. Vectors with another number of dimensions than a query
are no candidates for it. Ties go to the smaller id; equal vectors all compete. With
fewer than k candidates all are returned.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TOP = 20
SCALE = 64
DIMENSIONS_PER_BLOCK = 16
CANDIDATES_PER_BLOCK = 1 << 14
QUERIES_PER_PASS = 20_000


def whole_components(vector: Column) -> Column:
    """The vector's components as floor(64 x), x taken as double; NULL if any is missing or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.when(finite & (F.size(vector) > 0), F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE).cast("double")))


def top_products(query: np.ndarray, own: int, ids: np.ndarray, columns: np.ndarray, rest: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``top`` best candidates of one query, without the candidate ``own``.

    ``columns`` holds the candidates by dimension; ``rest[b]`` the lengths of their
    parts from block ``b`` on.
    """
    alive = np.flatnonzero(ids != own)
    score = np.zeros(len(alive))
    for b, first in enumerate(range(0, len(query), DIMENSIONS_PER_BLOCK)):
        last = first + DIMENSIONS_PER_BLOCK
        part = columns[first:last] if len(alive) == columns.shape[1] else columns[first:last, alive]
        score = score + query[first:last] @ part
        if len(alive) > top and last < len(query):
            slack = rest[b + 1][alive] * np.sqrt(query[last:] @ query[last:]) * (1 + 1e-9)
            least = np.partition(score - slack, -top)[-top]
            stay = score + slack >= least
            alive, score = alive[stay], score[stay]
    best = np.lexsort((ids[alive], -score))[:top]
    return ids[alive][best], score[best]


def _search(batches: Iterator[pa.RecordBatch], queries: dict[int, tuple[np.ndarray, np.ndarray]], top: int) -> Iterator[pa.RecordBatch]:
    """The best candidates of each block of vectors for each query; ``queries`` by number of dimensions."""
    for batch in batches:
        sizes = np.diff(batch["v"].offsets.to_numpy())
        values, starts = batch["v"].values.to_numpy(), batch["v"].offsets.to_numpy()[:-1]
        ids = batch["id"].to_numpy()
        for size in np.unique(sizes).tolist():
            if size not in queries:
                continue
            rows = np.flatnonzero(sizes == size)
            own_ids, vectors = queries[size]
            for at in range(0, len(rows), CANDIDATES_PER_BLOCK):
                some = rows[at : at + CANDIDATES_PER_BLOCK]
                columns = np.ascontiguousarray(values[starts[some] + np.arange(size)[:, None]])
                squares = np.add.reduceat(columns * columns, np.arange(0, size, DIMENSIONS_PER_BLOCK), axis=0)
                rest = np.sqrt(np.cumsum(squares[::-1], axis=0)[::-1])
                found = [top_products(q, own, ids[some], columns, rest, top) for own, q in zip(own_ids.tolist(), vectors)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.repeat(own_ids, [len(x) for x, _ in found])),
                        pa.array(np.concatenate([x for x, _ in found])),
                        pa.array(np.concatenate([s for _, s in found]).astype(np.int64)),
                    ],
                    names=["query_id", "vec_id", "score"],
                )


def nearest_vectors(vectors: DataFrame, queries: DataFrame, key: str = "vec_id", vector: str = "embedding", top: int = TOP) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's ``top`` best other vectors.

    Scores are exact while they stay below 2**53.
    """
    cast = lambda df: df.select(F.col(key).cast("long").alias("id"), whole_components(F.col(vector)).alias("v")).where("id IS NOT NULL AND v IS NOT NULL")
    candidates, asked = cast(vectors), cast(queries)
    parts = max(1, -(-asked.count() // QUERIES_PER_PASS))
    passes = []
    for part in range(parts):
        own = asked.where(F.pmod(F.xxhash64("id"), F.lit(parts)) == part).toArrow().sort_by("id")
        by_size: dict[int, list[tuple[int, list[float]]]] = {}
        for i, v in zip(own["id"].to_pylist(), own["v"].to_pylist()):
            by_size.setdefault(len(v), []).append((i, v))
        packed = {n: (np.array([i for i, _ in rows], np.int64), np.array([v for _, v in rows])) for n, rows in by_size.items()}
        passes.append(candidates.mapInArrow(lambda batches, packed=packed: _search(batches, packed, top), "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = reduce(DataFrame.unionByName, passes).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")
