"""Bounded samples of labelled texts to learn from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FINE = 1 << 20


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: dict[int, int], key: str = "doc_id") -> tuple[DataFrame, dict[int, int]]:
    """Texts with ``label``, and how many were sampled of each of its values.

    About ``most[value]`` rows are chosen by a hash of the key among the labels alone.
    As that bounds their number, they are broadcast to the documents, whose texts are
    then read in place.
    """
    known = labels.where(F.col(label).isin(*most)).select(key, F.col(label).cast("int").alias(label))
    sizes = {r[label]: r["n"] for r in known.groupBy(label).agg(F.count("*").alias("n")).collect()}
    part = F.lit(0.0)
    for value, limit in most.items():
        part = F.when(F.col(label) == value, F.lit(min(1.0, limit / sizes.get(value, limit)))).otherwise(part)
    chosen = known.where(F.pmod(F.xxhash64(F.col(key), F.lit(label)), F.lit(FINE)) < part * FINE)
    taken = {value: min(limit, sizes.get(value, 0)) for value, limit in most.items()}
    return docs.select(key, "text").join(F.broadcast(chosen), key), taken
