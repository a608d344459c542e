"""Ranks documents for each query text by how well its terms describe them.

A term is a run of letters, digits and characters beyond ASCII; only A to Z are lower-cased.
It weighs more the fewer documents hold it, and counts less with each repeat and in longer
documents (the BM25 formula in whole numbers, so that scores are the same everywhere).

Queries meet the documents in blocks. In a block, each query reads its short lists of
documents completely and adds them up. The sums then act as one more list, beside the long
ones. Every list has a bound on what it can add to a score. The best sums, scored in full, give
a score to beat; documents that are only in lists whose bounds add up to less are skipped,
and the other lists are looked up only for documents that can still reach it. No result is
approximate.

Edge cases: NULL texts and texts without a term match nothing and do not count as documents.
Rows without a key are counted but never returned. Repeated rows are ranked one by one. Rows
of queries that share a key are one query with all their different texts. A query with fewer
matches than asked for returns them all. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .block_pairs import block_count, compare_blocks
from .stored import stored
from .text_arrays import find_words, text_blocks

TOP = 10
#: A block's list is short if it holds at most this part of the block's documents.
SHORT = 1 / 16
TERMS_PER_PART = 1 << 18
MATCHES_PER_BLOCK = 1 << 21

#: ASCII characters that end a term: all but letters and digits.
BREAKS = np.zeros(256, dtype=bool)
BREAKS[[*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = True


@dataclass
class Postings:
    """The documents (by number, ascending) that hold a term, what it adds to each, and the most it adds to any."""

    docs: np.ndarray
    adds: np.ndarray
    bound: int

    def added(self, docs: np.ndarray) -> np.ndarray:
        """What the term adds to each of ``docs``."""
        at = np.minimum(np.searchsorted(self.docs, docs), len(self.docs) - 1)
        return np.where(self.docs[at] == docs, self.adds[at], 0)


def summed(lists: list[Postings]) -> Postings:
    """One list with the sums of several."""
    docs, at = np.unique(np.concatenate([x.docs for x in lists]), return_inverse=True)
    adds = np.zeros(len(docs), dtype=np.int64)
    np.add.at(adds, at, np.concatenate([x.adds for x in lists]))
    return Postings(docs, adds, int(adds.max()))


def best_documents(lists: list[Postings], size: int, top: int) -> tuple[np.ndarray, np.ndarray]:
    """Numbers and scores of the ``top`` best of ``size`` documents, ties to the smaller number."""
    short = [x for x in lists if len(x.docs) <= SHORT * size]
    merged = [x for x in lists if len(x.docs) > SHORT * size]
    if short:
        merged.append(summed(short))
    if not merged:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    merged.sort(key=lambda x: x.bound)
    # The score to beat: that of the best documents of the strongest list.
    strongest = merged[-1]
    some = strongest.docs[np.argsort(-strongest.adds, kind="stable")[:top]]
    known = sum(x.added(some) for x in merged)
    beat = int(known.min()) if len(some) == top else 1
    # Lists whose bounds add up to less can't bring a document in by themselves.
    optional, reach = 0, 0
    while optional < len(merged) - 1 and reach + merged[optional].bound < beat:
        reach += merged[optional].bound
        optional += 1
    found = summed(merged[optional:])
    docs, score = found.docs, found.adds
    for x in reversed(merged[:optional]):
        stay = score + reach >= beat
        docs, score = docs[stay], score[stay]
        score = score + x.added(docs)
        reach -= x.bound
    best = np.lexsort((docs, -score))[:top]
    best = best[score[best] > 0]
    return docs[best], score[best]


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per text its number of terms, and each different one (hashed) with its number of occurrences."""
    for batch in batches:
        for block in text_blocks(batch["text"]):
            words = find_words(block, breaks=BREAKS)
            sizes = np.diff(words.bounds)
            text = np.repeat(np.arange(len(sizes)), sizes)
            order = np.lexsort((words.hash, text))
            text, term = text[order], words.hash[order].view(np.int64)
            first = np.flatnonzero(np.concatenate(([True], (text[1:] != text[:-1]) | (term[1:] != term[:-1])))[: len(text)])
            times = np.diff(np.append(first, len(text)))
            offsets = pa.array(np.searchsorted(text[first], np.arange(len(sizes) + 1)), pa.int32())
            lists = [pa.ListArray.from_arrays(offsets, pa.array(x, pa.int64())) for x in (term[first], times)]
            own = batch.slice(block.first, len(sizes))
            yield pa.RecordBatch.from_arrays([own["key"], pa.array(sizes, pa.int64()), *lists], names=["key", "n", "terms", "times"])


def text_terms(df: DataFrame, key: str, text: str) -> DataFrame:
    """``key``, number of terms ``n``, and lists ``terms`` (hashed) and ``times``, of every row."""
    df = df.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    return df.mapInArrow(_terms, f"key {df.schema['key'].dataType.simpleString()}, n long, terms array<long>, times array<long>")


def _rank_block(queries: pa.Table, matches: pa.Table, top: int) -> pa.Table:
    """The ``top`` best documents of a block for each query."""
    row, first, doc = np.unique(matches["row"].to_numpy(), return_index=True, return_inverse=True)
    order = np.argsort(matches["doc_id"].to_numpy()[first], kind="stable")
    number = np.empty(len(row), dtype=np.int64)
    number[order] = np.arange(len(row))
    ids, doc, term = matches["doc_id"].to_numpy()[first][order], number[doc], matches["term"].to_numpy()
    order = np.lexsort((doc, term))
    doc, term, adds = doc[order], term[order], matches["adds"].to_numpy()[order]
    terms, starts = np.unique(term, return_index=True)
    ends = np.append(starts[1:], len(term))

    queries = queries.sort_by("key")
    keys = queries["key"].combine_chunks()
    codes = keys.dictionary_encode().indices.to_numpy()
    cuts = np.flatnonzero(np.concatenate(([True], codes[1:] != codes[:-1], [True]))) if len(codes) else np.zeros(1, int)
    wanted, weight = queries["term"].to_numpy(), queries["weight"].to_numpy()
    at = np.minimum(np.searchsorted(terms, wanted), max(len(terms) - 1, 0))
    held = terms[at] == wanted if len(terms) else np.zeros(len(wanted), dtype=bool)
    owners, docs, scores = [], [], []
    for lo, hi in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
        lists = []
        for i in (lo + np.flatnonzero(held[lo:hi] & (weight[lo:hi] > 0))).tolist():
            part = slice(starts[at[i]], ends[at[i]])
            own = adds[part] * weight[i]
            lists.append(Postings(doc[part], own, int(own.max())))
        found, score = best_documents(lists, len(row), top)
        owners.append(np.full(len(found), lo))
        docs.append(ids[found])
        scores.append(score)
    join = lambda parts: np.concatenate(parts) if parts else np.zeros(0, dtype=np.int64)
    return pa.table([keys.take(pa.array(join(owners))), pa.array(join(docs), pa.int64()), pa.array(join(scores), pa.int64())], names=["key", "doc_id", "score"])


def rank_documents(docs: DataFrame, queries: DataFrame, key: str = "doc_id", query_key: str = "item_id", text: str = "text", top: int = TOP) -> DataFrame:
    """``query_key``, ``rank`` (from 1), ``key`` and ``score`` of the ``top`` best documents of each query.

    With N documents, L terms in all of them, and df documents that hold a term, the term
    weighs floor(1000 ln((2N + 2) / (2df + 1))). It adds that weight times
    1000000000 tf div (1000 tf + 8m) to a document that holds it tf times among n terms,
    where m is 25 + 75nN div L, for each time that the query has it.
    """
    spark = docs.sparkSession
    asked = text_terms(queries.select(query_key, text).dropDuplicates(), query_key, text)
    asked = asked.select("key", F.explode(F.arrays_zip("terms", "times")).alias("t")).groupBy("key", F.col("t.terms").alias("term")).agg(F.sum("t.times").alias("repeats"))
    asked = stored(asked.where("key IS NOT NULL"), "query-terms")

    found = stored(text_terms(docs.withColumn(key, F.col(key).cast("long")), key, text).where("n > 0").withColumn("row", F.monotonically_increasing_id()), "document-terms")
    totals = found.agg(F.count("*").alias("docs"), F.sum("n").alias("terms")).first()
    count, length = totals["docs"], totals["terms"] or 1
    each = found.select("row", F.col("key").alias("doc_id"), "n", F.explode(F.arrays_zip("terms", "times")).alias("t"))
    matches = each.select("row", "doc_id", "n", F.col("t.terms").alias("term"), F.col("t.times").alias("tf")).join(asked.select("term").distinct(), "term")
    adds = F.expr(f"(1000000000 * tf) div (1000 * tf + 8 * (25 + (75 * n * {count}L) div {length}L))")
    matches = stored(matches.select("row", "doc_id", "term", adds.alias("adds")), "term-matches")

    weight = F.floor(1000 * F.log((F.lit(2.0) * count + 2) / (F.lit(2.0) * F.col("df") + 1)))
    weighted = stored(asked.join(matches.groupBy("term").agg(F.count("*").alias("df")), "term").select("key", "term", (weight * F.col("repeats")).cast("long").alias("weight")), "query-weights")
    cores = spark.sparkContext.defaultParallelism
    counts = -(-weighted.count() // TERMS_PER_PART) or 1, block_count(matches.count(), MATCHES_PER_BLOCK, cores, 20_000)
    kind = weighted.schema["key"].dataType.simpleString()
    best = compare_blocks(weighted, matches.where("doc_id IS NOT NULL"), ("key", "row"), counts, lambda q, m: _rank_block(q, m, top), f"key {kind}, doc_id long, score long")
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("key").orderBy(F.desc("score"), "doc_id"))).where(F.col("rank") <= top)
    return ranked.select(F.col("key").alias(query_key), "rank", F.col("doc_id").alias(key), "score")
