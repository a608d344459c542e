"""Connected components of a graph of any size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .stored import stored

#: A graph with at most so many links (16 bytes each) is settled by one task.
AT_ONCE = 1 << 21


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The components of all links of a task: each node takes the least label beside it until none changes."""
    links = [np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches]
    if not links:
        return
    ids, ends = np.unique(np.concatenate(links, axis=1), return_inverse=True)
    a, b = ends.reshape(2, -1)
    label = np.arange(len(ids))
    while (label[a] != label[b]).any():
        least = np.minimum(label[a], label[b])
        for end in (label[a], label[b], a, b):
            np.minimum.at(label, end, least)
        label = label[label]
    yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(ids[label])], names=["id", "component"])


def connected_components(edges: DataFrame, most_rounds: int = 50) -> DataFrame:
    """``id`` and ``component`` (smallest id reachable) of every node of ``edges`` (``a``, ``b``).

    Alternates two steps until nothing changes: each node links its larger neighbours,
    then its smaller ones, to the smallest node it knows. Every step is an aggregation
    and a join, so a node with very many neighbours is no single task's burden. The
    number of rounds grows with the logarithm of the longest chain. Once there are few
    links, one task settles them. Nodes without an edge to another node are not returned.
    """
    now = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links-0")
    for i in range(1, most_rounds + 1):
        if now.count() <= AT_ONCE:
            return stored(now.coalesce(1).mapInArrow(_settle, "id long, component long"), "components")
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
        wide = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        least = wide.groupBy("a").agg(F.min("b").alias("m"))
        ends = F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))
        now = stored(wide.join(least, "a").select(F.inline(ends)).where("a > b").distinct(), f"links-{i}")
        # Done when every node has one link, and to a node that has none of its own.
        ends = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        if ends.groupBy("a").agg(F.count("*").alias("n"), F.min("b").alias("b")).where("n > 1 AND b < a").isEmpty():
            break
    else:
        raise RuntimeError(f"components did not settle in {most_rounds} rounds")
    return now.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(now.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
