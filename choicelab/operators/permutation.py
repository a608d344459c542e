"""Tests between clusters that hold whatever the shares' distribution, and corrections for many tests."""

from __future__ import annotations

import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Draws that one task makes for a factor.
DRAWS_PER_TASK = 1000
#: Differences this close count as equal.
SAME = 1e-12


def _difference(chosen: np.ndarray, p: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Weighted mean of the chosen countries less that of the others, for each row of ``chosen``."""
    inside, held = chosen @ n, chosen @ (p * n)
    return held / inside - ((p * n).sum() - held) / (n.sum() - inside)


def _count_extremes(units: pa.Table, seed: int) -> pa.Table:
    """For every pair of clusters of one factor, how many random divisions differ as much as the actual one."""
    units = units.sort_by("ISO3")
    cluster, p, n = units["cluster"].to_numpy(), units["p"].to_numpy(), units["n"].to_numpy().astype(float)
    factor, task, draws = (units[c][0].as_py() for c in ("factor", "task", "draws"))
    rows = []
    for a, b in combinations(np.unique(cluster).tolist(), 2):
        own = (cluster == a) | (cluster == b)
        inside = cluster[own] == a
        size, actual = int(inside.sum()), float(_difference(inside[None].astype(float), p[own], n[own])[0])
        rng = np.random.default_rng([seed, task, a, b, zlib.crc32(factor.encode())])
        chosen = np.zeros((draws, own.sum()))
        np.put_along_axis(chosen, rng.random(chosen.shape).argsort(axis=1)[:, :size], 1, axis=1)
        hits = int((np.abs(_difference(chosen, p[own], n[own])) >= abs(actual) - SAME).sum())
        rows.append((factor, a, b, size, int(own.sum()) - size, actual, hits, draws))
    names = ["factor", "cluster_a", "cluster_b", "units_a", "units_b", "difference", "hits", "draws"]
    kinds = [pa.string(), pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64()]
    return pa.table([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 8, kinds)], names=names)


def cluster_permutation_tests(units: DataFrame, draws: int = 10_000, seed: int = 42) -> DataFrame:
    """Per factor and pair of clusters, how often chance alone sets their response-weighted means as far apart.

    ``units`` are countries with ``factor``, ``cluster``, share ``p`` and responses ``n``. A
    pair's countries are divided at random into groups of the clusters' sizes; the
    p-value is the share of such divisions, the actual one included, whose means differ at
    least as much. Countries are the units, so many responses do not make it small by
    themselves. Draws are spread over tasks; a task holds one factor's countries.
    """
    tasks = -(-draws // DRAWS_PER_TASK)
    own = F.least(F.lit(DRAWS_PER_TASK), F.lit(draws) - F.col("task") * DRAWS_PER_TASK)
    spread = units.select("ISO3", "cluster", "factor", "p", "n", F.explode(F.sequence(F.lit(0), F.lit(tasks - 1))).alias("task")).withColumn("draws", own)
    schema = "factor string, cluster_a int, cluster_b int, units_a long, units_b long, difference double, hits long, draws long"
    counted = spread.groupBy("factor", "task").applyInArrow(lambda table: _count_extremes(table, seed), schema)
    keys = ["factor", "cluster_a", "cluster_b", "units_a", "units_b"]
    return counted.groupBy(*keys).agg(F.min("difference").alias("difference"), ((F.sum("hits") + 1) / (F.sum("draws") + 1)).alias("p_value"))


def adjust_for_many_tests(tests: DataFrame, alpha: float = 0.10) -> DataFrame:
    """Add ``adjusted_p`` and ``significant`` to a small table of tests with a ``p_value``.

    With m tests in ascending order of p-value, the j-th has the value m p / j; a test's
    adjusted p-value is the least of these from itself on. Calling those below ``alpha``
    significant keeps the expected share of false ones among them below ``alpha``. Tests
    without a p-value stay and do not count.
    """
    known = F.col("p_value").isNotNull()
    upto = F.count("p_value").over(Window.partitionBy(known).orderBy("p_value"))
    total = F.count("p_value").over(Window.partitionBy(known))
    valued = tests.withColumn("_value", F.when(known, F.least(F.lit(1.0), F.greatest("p_value", total * F.col("p_value") / upto))))
    after = Window.partitionBy(known).orderBy("p_value").rangeBetween(Window.currentRow, Window.unboundedFollowing)
    adjusted = valued.withColumn("adjusted_p", F.min("_value").over(after)).drop("_value")
    return adjusted.withColumn("significant", F.col("adjusted_p") < alpha)
