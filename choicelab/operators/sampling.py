"""Seeded sampling, ordered prefixes and per-group caps.

Every random choice here is a function of the seed and of the data's own keys,
never of partitioning or task order, so a rerun on another cluster layout gives
the same rows.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from choicelab.functions.numeric import unit_uniform
from choicelab.plans.workspace import run_folder

# Order of "first" rows: answer time, then scenario id, then the panel's side as text.
ARRIVAL_ORDER = ("submitted_at", "ResponseID", "LeftHand")
MICROS = 1_000_000


def limit_rows(responses: DataFrame, size: int, order: Sequence[str] = ARRIVAL_ORDER) -> DataFrame:
    """The first ``size`` rows in a fixed order, found without sorting or gathering them.

    Rows are counted by day, then by second within the boundary day. The result is a
    filter on time that reaches the scan, and a ranking of each second by itself.
    """
    if size < 0:
        raise ValueError("size must be non-negative")
    if size == 0:
        return responses.limit(0)
    keyed = responses.withColumn("_all", F.lit(0))
    cut = _boundaries(keyed, "_all", size, order[0]).first()
    if cut is None:
        return responses
    time = F.col(order[0])
    upto = responses.where(time.isNull() | (time < F.timestamp_micros(F.lit((cut["cut"] + 1) * MICROS))))
    return _within_boundary(upto.withColumns({"cut": F.lit(cut["cut"]), "left": F.lit(cut["left"])}), [], order).select(responses.columns)


def row_sample(responses: DataFrame, fraction: float = 0.1, seed: int = 0,
               key: Sequence[str] = ("ResponseID", "LeftHand")) -> DataFrame:
    """Keep each row independently with probability ``fraction``, repeatably.

    A row is decided by a hash of the seed, its ``key`` and the number of its copy
    among rows of that key, so neither files nor partitions matter and identical
    copies are decided independently. Numbering the copies takes a shuffle by
    ``key``, a handful of rows each.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must be within [0, 1]")
    w = Window.partitionBy(*key).orderBy(*[F.col(c).asc_nulls_first() for c in responses.columns])
    numbered = responses.withColumn("_copy", F.row_number().over(w))
    u = unit_uniform(F.lit(seed), *[F.col(c) for c in key], F.col("_copy"))
    return numbered.where(u < F.lit(fraction)).drop("_copy")


def _multinomial_draws(seed: int, size_col: str):
    """A grouped-map function drawing a seeded multinomial over the group's units."""

    def draw(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ISO3", kind="mergesort").reset_index(drop=True)
        cluster = int(pdf["cluster"].iloc[0])
        factor = str(pdf["factor"].iloc[0])
        n = pdf["n"].to_numpy(dtype="float64")
        total = int(pdf[size_col].iloc[0])
        rng = np.random.default_rng([seed & 0xFFFFFFFF, cluster & 0xFFFFFFFF, zlib.crc32(factor.encode())])
        probs = n / n.sum()
        draws = rng.multinomial(total, probs) if total > 0 else np.zeros(len(n), dtype="int64")
        out = pdf[["cluster", "factor", "ISO3", "p", "n"]].copy()
        out["weight"] = probs
        out["draws"] = draws.astype("int64")
        return out

    return draw


_DRAW_SCHEMA = T.StructType([
    T.StructField("cluster", T.IntegerType()),
    T.StructField("factor", T.StringType()),
    T.StructField("ISO3", T.StringType()),
    T.StructField("p", T.DoubleType()),
    T.StructField("n", T.LongType()),
    T.StructField("weight", T.DoubleType()),
    T.StructField("draws", T.LongType()),
])


def weighted_resample(units: DataFrame, seed: int = 0, per_unit: bool = False) -> DataFrame:
    """Draw unit shares with replacement, each unit with probability ``n / sum(n)``.

    Per cluster and factor the number of draws is the cluster's total responses
    (or, with ``per_unit``, its number of units). The result keeps one row per
    unit with its draw count instead of one row per draw, which is all a test on
    the draws needs. A group here is the countries of one cluster, a table bounded
    by the country list, so each group is drawn in one Arrow batch with NumPy's
    multinomial, seeded by the seed, the cluster and the factor and ordered by code.
    """
    w = Window.partitionBy("cluster", "factor")
    size = F.count("*").over(w) if per_unit else F.sum("n").over(w)
    sized = units.where(F.col("n") > 0).select("cluster", "factor", "ISO3", "p", "n", size.alias("_size"))
    return sized.groupBy("cluster", "factor").applyInPandas(_multinomial_draws(seed, "_size"), _DRAW_SCHEMA)


def _second(time_col: str) -> Column:
    """Whole seconds since 1970, before all others when the time is missing."""
    return F.coalesce(F.floor(F.unix_micros(F.col(time_col)) / F.lit(MICROS)), F.lit(-(1 << 40)))


def _boundaries(df: DataFrame, group: str, cap: int, time_col: str) -> DataFrame:
    """For each group with more than ``cap`` rows, the second ``cut`` in which row ``cap`` falls and how many rows are ``left`` for it.

    The table has at most a row a group and is stored, so that Spark knows its size
    when it picks a join.
    """

    def crossing(counts: DataFrame, bucket: str, quota: Column) -> DataFrame:
        w = Window.partitionBy(group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, 0)
        summed = counts.withColumn("_upto", F.sum("cnt").over(w))
        first = F.min_by(F.struct(F.col(bucket).alias("cut"), (quota - F.col("_upto") + F.col("cnt")).alias("left")), bucket)
        return summed.where(F.col("_upto") > quota).groupBy(group).agg(first.alias("b")).select(group, "b.*")

    day = F.floor(F.col("_sec") / 86_400)
    keyed = df.select(group, _second(time_col).alias("_sec"))
    days = crossing(keyed.groupBy(group, day.alias("_day")).agg(F.count("*").alias("cnt")), "_day", F.lit(cap))
    days = _small_table(days.select(group, F.col("cut").alias("_day"), F.col("left").alias("_quota")))
    seconds = keyed.join(days, group).where(day == F.col("_day")).groupBy(group, "_sec", "_quota").agg(F.count("*").alias("cnt"))
    # Row number _quota of the boundary day may end a second exactly; the next one then has nothing left.
    return _small_table(crossing(seconds, "_sec", F.col("_quota")))


def _small_table(df: DataFrame) -> DataFrame:
    folder = run_folder(df.sparkSession, "boundaries")
    df.coalesce(1).write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _within_boundary(tagged: DataFrame, group: list[str], order: Sequence[str]) -> DataFrame:
    """Rows before their ``cut`` second and the first ``left`` rows of it; all rows where there is no cut."""
    kept = tagged.withColumn("_sec", _second(order[0])).where(F.col("cut").isNull() | (F.col("_sec") <= F.col("cut")))
    rank = F.row_number().over(Window.partitionBy(*group, "_sec").orderBy(*[F.col(c).asc_nulls_first() for c in order]))
    return kept.withColumn("_rank", rank).where(F.col("cut").isNull() | (F.col("_sec") < F.col("cut")) | (F.col("_rank") <= F.col("left")))


def earliest_per_group(
    df: DataFrame,
    group: str,
    cap: int,
    order: Sequence[str] = ARRIVAL_ORDER,
) -> DataFrame:
    """The first ``cap`` rows of each non-NULL ``group`` in ``order``, whose first column is a time.

    A plain window would sort a whole group in one task, and a group may hold a third
    of all rows. Instead a small table of each group's boundary second is built from
    counts; one scan drops what lies behind it, and the rest is ranked by group and
    second.
    """
    if cap < 0:
        raise ValueError("cap must be non-negative")
    base = df.where(F.col(group).isNotNull())
    if cap == 0:
        return base.limit(0)
    tagged = base.join(_boundaries(base, group, cap, order[0]), group, "left")
    return _within_boundary(tagged, [group], order).select(df.columns)
