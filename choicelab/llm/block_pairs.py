"""Comparing a large set of queries with a larger table, block by block."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def block_count(total: int, most: int, cores: int, least: int = 1000) -> int:
    """Blocks of at most about ``most`` of ``total`` rows; enough to keep all ``cores`` busy unless they get tiny."""
    return max(-(-total // most), min(4 * cores, total // least), 1)


def compare_blocks(queries: DataFrame, rows: DataFrame, keys: tuple[str, str], counts: tuple[int, int], compare: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """``compare`` applied to every pair of a part of ``queries`` and a block of ``rows``.

    ``keys`` deal both sides out by hash, into ``counts`` parts and blocks. A task holds one
    part and one block at a time, and nothing passes through the driver.
    """
    parts, blocks = counts
    place = lambda key, n: F.pmod(F.xxhash64(F.col(key), F.lit("block")), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = queries.withColumn("_part", place(keys[0], parts)).withColumn("_block", every(blocks))
    right = rows.withColumn("_block", place(keys[1], blocks)).withColumn("_part", every(parts))
    return left.groupBy("_part", "_block").cogroup(right.groupBy("_part", "_block")).applyInArrow(compare, schema)
